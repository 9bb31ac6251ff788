"""Attempts per page, differences between loads, and components of long chains."""

from __future__ import annotations

import datetime as dt
import os

from tether.operators.graph import connected_components
from tether.plans import history

DAY = dt.datetime(2017, 2, 2)


def test_timeline_counts_copies_once_and_shows_gaps(spark, scratch):
    rows = [(3, 500, DAY, "x"), (3, 200, DAY + dt.timedelta(seconds=7.9), "y"), (3, 500, DAY, "x"), (4, None, DAY, None)]
    spark.createDataFrame(rows, "page long, status int, fetched_at timestamp_ntz, body string").write.parquet(os.path.join(scratch, "vendor_page.parquet"))
    got = sorted((r["page"], r["attempt"], r["status"], r["gap_seconds"]) for r in history.page_fetch_timeline(spark, scratch).collect())
    assert got == [(3, 1, 500, None), (3, 2, 200, 7), (4, 1, None, None)]


def test_load_diff_and_swapped_loads(spark, scratch):
    columns = ("id long, firstname string, lastname string, practice_location string, specialty string, user_type_classification string, "
               "last_active_date date, active boolean, user_id long, user_active boolean, user_last_active_date date, create_date timestamp_ntz")
    week = dt.timedelta(days=7)
    row = lambda id, first, user, at: (id, first, "L", None, "s", None, None, True, user, None, None, at)
    rows = [row(1, "a", 5, DAY), row(1, "a", 5, DAY), row(2, "b", None, DAY), row(3, "c", 6, DAY),
            row(1, "a", 5, DAY + week), row(2, None, None, DAY + week), row(4, "d", 7, DAY + week)]
    spark.createDataFrame(rows, columns).write.parquet(os.path.join(scratch, "vendor_user_load.parquet"))
    found = lambda *loads: {tuple(r) for r in history.vendor_user_load_diff(spark, scratch, *loads).collect()}
    assert found() == {(2, None, "changed", "firstname"), (3, 6, "removed", None), (4, 7, "added", None)}
    assert found(DAY, DAY + week) == {(2, None, "changed", "firstname"), (3, 6, "added", None), (4, 7, "removed", None)}


def test_long_chain_and_star_settle(spark):
    edges = [(i, i + 1) for i in range(400)] + [(1000, 1000 + i) for i in range(300)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(401)} | {1000 + i: 1000 for i in range(300)}
