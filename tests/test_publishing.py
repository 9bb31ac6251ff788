"""Loads that can be repeated, the published table, refreshed links and the date check.

All people below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from tests.test_pages import at, body, log, rec
from tether.operators.metrics import constraint_check
from tether.plans import history, linking, publishing
from tether.sinks.loads import TABLE_DDL, finish_load, finished_loads, read_vendor_user, stage_load

USERS = "id bigint, practice_id bigint, firstname string, lastname string, specialty string, last_active_date timestamp_ntz"
WEEK = dt.datetime(2017, 1, 26)


def tables(spark, folder, users=(), records=(), loads=()):
    """The landed tables of one practice, 'north', with the given users and one page of records."""
    everyone = [(1, 1, "Al", "Diaz", "cardio", at(0)), (2, 1, "Al", "Diaz", "cardio", at(24 * 60)), *users]
    page = body(1, [rec(1, last="Diaz", loc="north", spec="cardio"), rec(2), *records])
    for name, table in {
        "user_practice": spark.createDataFrame([(1, "north")], "id bigint, location string"),
        "app_user": spark.createDataFrame(everyone, USERS),
        "vendor_page": log(spark, [(1, 200, at(0), page)]),
        "vendor_user_load": spark.createDataFrame(loads, TABLE_DDL),
    }.items():
        table.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_users_without_a_practice_need_no_date(spark, scratch):
    tables(spark, scratch, users=[(4, 9, "Not", "Linkable", "derm", None)])
    assert linking.reconcile_vendor_users(spark, scratch).count() == 3


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root):
    folder = str(data_root / "sf0.001")
    jobs = [linking.incremental_reconcile, history.vendor_user_load_diff, publishing.repeatable_vendor_user_load, publishing.refresh_vendor_user_links]
    found = []
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append([normalized(job(spark, folder).collect()) for job in jobs])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] == found[2] and all(found[0])


def test_a_failing_run_leaves_the_table_as_it_was(spark, data_root, scratch):
    table = os.path.join(scratch, "vendor_user")
    publishing.repeatable_vendor_user_load(spark, str(data_root / "sf0.001"), table)
    before = normalized(read_vendor_user(spark, table).collect())
    broken = tables(spark, os.path.join(scratch, "broken"), records=[rec(3, date="soon")])
    with pytest.raises(Exception, match="unreadable last_active_date"):
        publishing.repeatable_vendor_user_load(spark, broken, table, dt.datetime(2017, 2, 9))
    assert normalized(read_vendor_user(spark, table).collect()) == before
    assert finished_loads(spark, table).where(F.col("create_date") > publishing.LOAD_TIME).isEmpty()


def test_a_load_without_rows_is_finished_but_not_listed(spark, scratch):
    folder, table = tables(spark, scratch), os.path.join(scratch, "vendor_user")
    log(spark, []).write.mode("overwrite").parquet(os.path.join(folder, "vendor_page.parquet"))
    assert publishing.repeatable_vendor_user_load(spark, folder, table).collect() == []
    tables(spark, folder)
    assert publishing.repeatable_vendor_user_load(spark, folder, table).collect() == []
    assert publishing.repeatable_vendor_user_load(spark, folder, table, WEEK).first()["row_count"] == 3


def test_links_are_refreshed_in_place(spark, scratch):
    day, later, other = at(0).date(), at(24 * 60).date(), dt.date(2015, 1, 1)
    row = lambda id, first, user, active=None, seen=None, when=WEEK: (id, first, "Diaz", "north", "cardio", None, day, True, user, active, seen, when)
    loads = [
        row(1, "Al", 1, True, day), row(1, "Al", 1, True, day), row(1, "Al", 7, True, day),  # user 2 is new, user 7 gone
        row(2, "Al", 1, True, day), row(2, "Al", 1, True, other), row(2, "Al", 2, None, later),  # one row of user 1 is out of date
        row(3, "Gone", 7, True, day), row(4, "Al", 9, True, day, WEEK - dt.timedelta(days=7)),
    ]
    folder, table = tables(spark, scratch, loads=loads), os.path.join(scratch, "vendor_user")
    time = dt.datetime(2017, 2, 2)
    found = {(r["id"], r["user_id"], r["change"]): r["user_last_active_date"] for r in publishing.refresh_vendor_user_links(spark, folder, table, time).collect()}
    assert found == {
        (1, 2, "added"): later, (1, 7, "removed"): None, (2, 1, "updated"): day, (2, 2, "updated"): later, (3, 7, "removed"): None,
    }
    refreshed = read_vendor_user(spark, table, time).drop("load")
    assert {(r["id"], r["user_id"]) for r in refreshed.collect()} == {(1, 1), (1, 2), (2, 1), (2, 2), (3, None)}
    tables(spark, folder, loads=refreshed.collect())
    assert publishing.refresh_vendor_user_links(spark, folder).isEmpty()


def test_faulty_input_is_set_aside(spark, scratch):
    folder = tables(spark, scratch, users=[(3, 1, "Al", "Undated", "cardio", None), (4, 9, "Not", "Linkable", "derm", None)])
    good = [rec(1, last="Diaz", loc="north", spec="cardio"), rec(2, last="Undated", loc="north", spec="cardio")]
    log(spark, [
        (1, 200, at(0), None), (1, 200, at(1), "<html/>"), (1, 200, at(2), body(1, [*good, "text", rec("x"), rec(3, date=None), rec(4, date="soon")])),
        (1, 200, at(3), body(1, [rec(9)])), (2, 200, at(4), '{"page": 2}'), (3, 500, at(5), ""),
    ]).write.mode("overwrite").parquet(os.path.join(folder, "vendor_page.parquet"))
    run = publishing.run_with_quarantine(spark, folder, os.path.join(scratch, "out"))
    assert {(r["id"], r["user_id"]) for r in run["rows"].collect()} == {(1, 1), (1, 2), (2, None)}
    assert run["summary"]["total_users"] == 4 and run["summary"]["total_matches"] == len(run["sample"]) == 2
    aside = {(r["kind"], r["page"], r["position"], r["user_id"], r["reason"]) for r in run["set_aside"].collect()}
    assert aside == {
        ("response", 1, None, None, "not_page"), ("response", 2, None, None, "not_page"), ("user", None, None, 3, "no_last_active_date"),
        *(("record", 1, k, None, why) for k, why in ((2, "not_object"), (3, "id_missing"), (4, "date_missing"), (5, "date_unreadable"))),
    }


def test_without_faults_nothing_is_set_aside(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    run = publishing.run_with_quarantine(spark, folder, scratch)
    assert run["set_aside"].isEmpty()
    assert normalized(run["rows"].drop("create_date").collect()) == normalized(linking.reconcile_vendor_users(spark, folder).collect())


class AnswersTwice:
    """A made-up API that may give two responses to one request."""

    def __init__(self, responses):
        self.responses = responses

    def last_page(self):
        return 1

    def request(self, pages):
        return self.responses.join(pages, "page").select("page", "status", "fetched_at", "body")


@pytest.mark.parametrize("twice", [False, True])
def test_fetched_bodies_are_moved_only_where_a_page_answered_twice(spark, scratch, monkeypatch, twice):
    runs, report = [], linking.report_run
    monkeypatch.setattr(linking, "report_run", lambda run, *rest: runs.append(run.vendor) or report(run, *rest))
    rows = [(0, 200, at(1), body(0, [rec(1)])), (1, 200, at(2), body(1, [rec(2)]))] + [(1, 200, at(3), body(1, [rec(3)]))] * twice
    practices = spark.createDataFrame([(1, "north")], "id bigint, location string")
    run = linking.run_from_sources(spark.createDataFrame([], USERS), practices, AnswersTwice(log(spark, rows)), scratch)
    assert sorted(r["id"] for r in run["rows"].collect()) == [1, 2]
    assert ("Exchange" in runs[0]._jdf.queryExecution().executedPlan().toString()) == twice


def test_linked_rows_are_written_once_and_enter_the_table_last(spark, scratch):
    table, time = f"{scratch}/vendor_user", dt.datetime(2017, 2, 2, 11)
    rows = spark.createDataFrame([(1, *[None] * 10)], TABLE_DDL.rsplit(",", 1)[0])
    staged, copy = stage_load(rows, table, time)
    assert copy.collect() == rows.collect() and read_vendor_user(spark, table).isEmpty()
    for _ in range(2):
        finish_load(spark, staged, table, time)
        assert read_vendor_user(spark, table, time).count() == 1
    assert [tuple(r) for r in finished_loads(spark, table).collect()] == [(time, 1, 0)]
