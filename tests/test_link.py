"""The link on a hand-built edge fixture, and the salted join against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tether.operators.link import link_records, salted_join
from tether.operators.metrics import match_summary
from tether.operators.users import join_practices, user_reference

D = dt.date

# People, practices and vendor rows below are made up for the test.
PRACTICES = [(1, "north"), (2, "south"), (3, None)]
USERS = [
    (0, 1, "Ana", "Diaz", "cardio", dt.datetime(2017, 1, 4, 8, 0)),
    (2, 1, "Bo", "Ek", "derm", dt.datetime(2017, 1, 3, 23, 59, 59)),
    (3, 2, "Cy", "Fox", "neuro", dt.datetime(2017, 2, 1)),
    (4, 2, "Cy", "Fox", "neuro", dt.datetime(2016, 12, 5)),
    (5, 3, "Di", "Gil", None, dt.datetime(2017, 1, 15)),
    (6, 9, "Ed", "Hu", "derm", dt.datetime(2017, 1, 15)),
    (7, 1, "Flo", "Ito", "derm", dt.datetime(2017, 1, 1)),
    (8, 9, "Gus", "Orphan", "derm", None),
]
# (page, pos, id, firstname, lastname, practice_location, specialty, date, active)
VENDOR = [
    (1, 0, 101, "Ana", "Diaz", "north", "cardio", D(2017, 1, 3), False),
    (1, 1, 102, "Bo", "Ek", "north", "derm", D(2017, 1, 4), True),
    (1, 2, 103, "Cy", "Fox", "south", "neuro", D(2017, 3, 1), True),
    (1, 3, 104, "Di", "Gil", None, None, D(2017, 1, 15), True),
    (1, 4, 105, "Ed", "Hu", None, "derm", D(2017, 1, 15), True),
    (2, 0, 106, "ana", "Diaz", "north", "cardio", D(2017, 1, 15), True),
    (2, 1, 107, "Bo", "Ek ", "north", "derm", D(2016, 12, 5), False),
    (2, 2, 108, "Ana", "Diaz", "north", "cardio", D(2017, 2, 1), True),
]
VENDOR_DDL = (
    "page bigint, pos int, id bigint, firstname string, lastname string, practice_location string, "
    "specialty string, last_active_date date, active boolean"
)
USER_DDL = "id bigint, practice_id bigint, firstname string, lastname string, specialty string, last_active_date timestamp_ntz"


def frames(spark):
    practices = spark.createDataFrame(PRACTICES, "id bigint, location string")
    users = spark.createDataFrame(USERS, USER_DDL)
    vendor = spark.createDataFrame(VENDOR, VENDOR_DDL).withColumn("user_type_classification", F.lit(None).cast("string"))
    return practices, users, vendor


def test_edge_fixture_link(spark):
    practices, users, vendor = frames(spark)
    ref = user_reference(join_practices(users, practices))
    got = sorted(
        (r["id"], r["user_id"], r["user_active"])
        for r in link_records(vendor, ref).collect()
    )
    assert got == sorted(
        [
            (101, 0, True),
            (102, 2, False),
            (103, 3, True),
            (103, 4, False),
            (104, 5, True),
            (105, None, None),
            (106, None, None),
            (107, None, None),
            (108, 0, True),
        ]
    )


def test_edge_fixture_summary(spark):
    practices, users, vendor = frames(spark)
    ref = user_reference(join_practices(users, practices))
    row = match_summary(users, vendor, ref).first().asDict()
    assert row == {
        "total_users": 8, "total_vendor_users": 8, "total_enriched": 9, "total_matches": 6,
        "matches_vendor_active": 5, "matches_vendor_inactive": 1,
        "matches_db_active": 4, "matches_db_inactive": 2,
    }


def test_orphan_without_date_does_not_stop_the_link(spark):
    """User 8 has no date and no practice; no filter may reach it."""
    practices, users, vendor = frames(spark)
    ref = user_reference(join_practices(users, practices))
    enriched = link_records(vendor, ref)
    assert enriched.where(F.col("user_id").isNotNull()).count() == 6


def test_matched_user_without_date_stops_the_link(spark):
    import pytest

    practices, users, vendor = frames(spark)
    undated = spark.createDataFrame([(9, 2, "Cy", "Fox", "neuro", None)], USER_DDL)
    ref = user_reference(join_practices(users.unionByName(undated), practices))
    with pytest.raises(Exception, match="no last_active_date"):
        link_records(vendor, ref).collect()


def brute_force(left_rows, right_rows):
    out = []
    for lr in left_rows:
        hits = [rr for rr in right_rows if all(lr[i] == rr[i] for i in range(2))]
        if hits:
            out.extend((lr[2], rr[2]) for rr in hits)
        else:
            out.append((lr[2], None))
    return sorted(out, key=lambda t: (t[0], -1 if t[1] is None else t[1]))


def test_salted_join_equals_brute_force_with_hot_keys(spark):
    rng = random.Random(3)
    # A hot key on both sides, null key parts, and cold keys.
    keys = [("a", "x"), ("b", None), (None, None), ("c", "y")]
    weights = [60, 10, 10, 20]
    left_rows = [(*rng.choices(keys, weights)[0], i) for i in range(400)]
    right_rows = [(*rng.choices(keys, weights)[0], 10_000 + i) for i in range(150)]
    right_rows += [("z", "z", 20_000)]
    left = spark.createDataFrame(left_rows, "k1 string, k2 string, rid bigint")
    right = spark.createDataFrame(right_rows, "j1 string, j2 string, user_id bigint")
    pairs = [("k1", "j1"), ("k2", "j2")]
    for hot_rows in (5, 40, None):
        got = salted_join(left, right, pairs, "left", hot_rows=hot_rows)
        rows = sorted(
            ((r["rid"], r["user_id"]) for r in got.collect()),
            key=lambda t: (t[0], -1 if t[1] is None else t[1]),
        )
        assert rows == brute_force(left_rows, right_rows), hot_rows


def test_salted_anti_and_semi(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, rid int")
    right = spark.createDataFrame([("a",), (None,)], "j string")
    anti = salted_join(left, right, [("k", "j")], "left_anti")
    semi = salted_join(left, right, [("k", "j")], "left_semi")
    assert sorted(r["rid"] for r in anti.collect()) == [3]
    assert sorted(r["rid"] for r in semi.collect()) == [1, 2]


def test_activity_filter_counts_null_as_inactive(spark):
    from tether.operators.metrics import activity_filter

    df = spark.createDataFrame([(True,), (False,), (None,)], "user_active boolean")
    assert activity_filter(df, "user_active").count() == 1
    assert activity_filter(df, "user_active", active=False).count() == 2


def test_row_sharing_a_hot_key_hash_but_not_its_key_survives(spark):
    """("a", null) and (null, "a") hash alike; only the first is a hot user key."""
    left = spark.createDataFrame([("a", None, 1), (None, "a", 2)], "k1 string, k2 string, rid int")
    right = spark.createDataFrame([("a", None, i) for i in range(50)], "j1 string, j2 string, user_id bigint")
    got = salted_join(left, right, [("k1", "j1"), ("k2", "j2")], "left", hot_rows=5)
    rows = got.collect()
    assert sum(1 for r in rows if r["rid"] == 1) == 50
    assert [(r["rid"], r["user_id"]) for r in rows if r["rid"] == 2] == [(2, None)]


def test_first_matches_equal_sample_of_all_pairs(spark):
    from tether.operators.metrics import first_matches, sample_matches

    practices, users, vendor = frames(spark)
    # More users on one key and repeated vendor ids, so the cut at ten matters.
    extra_users = spark.createDataFrame(
        [(100 + i, 2, "Cy", "Fox", "neuro", dt.datetime(2017, 1, 20)) for i in range(12)], USER_DDL
    )
    extra_vendor = spark.createDataFrame(
        [(3, i, 103, "Cy", "Fox", "south", "neuro", D(2017, 1, 9), True) for i in range(3)], VENDOR_DDL
    ).withColumn("user_type_classification", F.lit(None).cast("string"))
    all_users = users.unionByName(extra_users)
    ref = user_reference(join_practices(all_users, practices))
    v = vendor.unionByName(extra_vendor)
    for n in (1, 3, 10, 40):
        want = [tuple(r) for r in sample_matches(link_records(v, ref), n).collect()]
        got = [tuple(r) for r in first_matches(v, ref, n).collect()]
        assert got == want, n


def test_rule_counts_without_pairs_equal_rule_counts_of_pairs(spark):
    from tether.operators.metrics import constraint_check, constraint_check_by_counts

    practices, users, vendor = frames(spark)
    # Made-up rows breaking the rules: a huge id, long text, a repeated id.
    odd_vendor = spark.createDataFrame(
        [
            (4, 0, 2**40, "Cy", "Fox", "south", "neuro", D(2017, 1, 9), True),
            (4, 1, None, "Bo", "Ek", "north", "derm", D(2017, 1, 9), True),
            (4, 2, 101, "Ana", "Diaz", "north", "x" * 60, D(2017, 1, 9), True),
            (4, 3, 109, "L" * 300, "Diaz", "north", "cardio", D(2017, 1, 9), True),
        ],
        VENDOR_DDL,
    ).withColumn("user_type_classification", F.lit("t" * 51))
    v = vendor.unionByName(odd_vendor)
    ref = user_reference(join_practices(users, practices))
    # A linkable user unknown to the users table, and one with an id beyond 32 bits.
    ghost = spark.createDataFrame(
        [(3_000_000_000, 2, "Cy", "Fox", "neuro", dt.datetime(2017, 1, 20))], USER_DDL
    )
    ref = ref.unionByName(user_reference(join_practices(ghost, practices)))
    got = {r["rule"]: r["violations"] for r in constraint_check_by_counts(v, ref, users).collect()}
    want = {r["rule"]: r["violations"] for r in constraint_check(link_records(v, ref), users).collect()}
    assert got == want
    assert got["unknown_user_id"] > 0 and got["id_out_of_range"] > 0 and got["repeated_id"] > 0


def test_hot_keys_are_exact_and_counted_without_their_texts(spark):
    from tether.operators.link import hot_keys

    rows = spark.createDataFrame([("a", None)] * 5 + [(None, "a")] * 2 + [("b", "c")] * 3, "k string, l string")
    assert {tuple(r) for r in hot_keys(rows, ["k", "l"], 3).collect()} == {("a", None, 5)}
    none = hot_keys(rows, ["k", "l"], 5)
    assert none.isEmpty() and none.columns == ["k", "l", "count"]
    assert "Exchange" not in none._jdf.queryExecution().executedPlan().toString()
