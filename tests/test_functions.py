"""Column functions: dates, the activity rule, durations and JSON rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tether.functions import activity_flag, calendar_date, duration_label, format_date, parse_ymd, rows_to_json


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "day, active",
    [
        (dt.date(2007, 12, 5), False),
        (dt.date(2017, 1, 1), False),
        (dt.date(2016, 12, 5), False),
        (dt.date(2017, 2, 1), True),
        (dt.date(2017, 1, 15), True),
        (dt.date(2017, 1, 4), True),
        (dt.date(2017, 1, 3), False),
        (dt.date(2017, 3, 1), True),
    ],
)
def test_activity_flag_is_strictly_after_cutoff(spark, day, active):
    assert one(spark, activity_flag, day, "date") is active


def test_activity_flag_of_null_is_null(spark):
    assert one(spark, activity_flag, None, "date") is None


def test_cutoff_day_late_evening_is_inactive(spark):
    ts = dt.datetime(2017, 1, 3, 23, 59, 59)
    day = one(spark, calendar_date, ts, "timestamp_ntz")
    assert day == dt.date(2017, 1, 3)
    assert one(spark, lambda c: activity_flag(calendar_date(c)), ts, "timestamp_ntz") is False


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2017-1-4", dt.date(2017, 1, 4)),
        ("2017-01-04", dt.date(2017, 1, 4)),
        ("2017-02-30", None),
        ("2017-01-04T00:00:00", None),
        ("", None),
        (None, None),
        ("2017-001-04", None),
        ("17-1-4", None),
        (" 2017-01-04", None),
    ],
)
def test_parse_ymd(spark, text, expected):
    assert one(spark, parse_ymd, text, "string") == expected


def test_format_date_of_date_and_timestamp(spark):
    assert one(spark, format_date, dt.date(2007, 12, 5), "date") == "2007-12-05"
    assert one(spark, format_date, dt.datetime(2017, 2, 2, 0, 0, 0), "timestamp_ntz") == "2017-02-02"


@pytest.mark.parametrize(
    "seconds, label",
    [
        (59, "59 seconds"),
        (90, "1 minute, 30 seconds"),
        (120, "2 minutes"),
        (5600, "1 hour, 33 minutes, 20 seconds"),
        (0, ""),
        (59.9, "59 seconds"),
        (694861, "1 week, 1 day, 1 hour, 1 minute, 1 second"),
        (60480000, "100 weeks"),
        (101 * 604800 + 4 * 86400, "101 weeks, 4 days"),
        (-1, None),
        (None, None),
    ],
)
def test_duration_label(spark, seconds, label):
    got = one(spark, duration_label, None if seconds is None else float(seconds), "double")
    assert got == label


def test_duration_label_matches_python_rule(spark):
    import random

    rng = random.Random(7)
    values = [rng.randrange(0, 10**9) for _ in range(300)] + [1, 60, 3600, 86400, 604800, 604801]

    def words(s):
        parts = []
        for name, size, wrap in (("week", 604800, None), ("day", 86400, 7), ("hour", 3600, 24), ("minute", 60, 60), ("second", 1, 60)):
            n = s // size if wrap is None else (s // size) % wrap
            if n:
                parts.append(f"{n} {name}" + ("" if n == 1 else "s"))
        return ", ".join(parts)

    df = spark.createDataFrame([(v,) for v in values], "s bigint")
    got = {r["s"]: r["l"] for r in df.select("s", duration_label("s").alias("l")).collect()}
    assert all(got[v] == words(v) for v in values)


def test_rows_to_json_sorted_camel_keys_and_nulls(spark):
    import json

    # A made-up record.
    df = spark.createDataFrame(
        [(7, "Zoë", None, dt.date(2017, 1, 4), True, None)],
        "id bigint, firstname string, practice_location string, last_active_date date, active boolean, user_id bigint",
    )
    text = df.select(rows_to_json(df.columns).alias("j")).first()["j"]
    parsed = json.loads(text)
    assert list(parsed) == sorted(parsed)
    assert parsed == {
        "active": True, "firstName": "Zoë", "id": 7, "lastActiveDate": "2017-01-04",
        "practiceLocation": None, "userId": None,
    }
    assert "\n" not in text and "Zoë" in text
