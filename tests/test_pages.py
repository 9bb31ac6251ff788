"""Vendor page ingestion and response audits on small hand-built response logs.

All pages, records and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tether.operators import responses
from tether.operators.pages import (
    field_audit,
    page_envelopes,
    quarantine_reasons,
    used_responses,
    vendor_records,
)

T0 = dt.datetime(2017, 2, 2, 1, 0, 0)
DDL = "page bigint, status int, fetched_at timestamp_ntz, body string"


def rec(i, first="Al", last="Bo", loc="1 Main St, Town", spec="derm", utc=None, date="2017-1-4", **extra):
    r = {"id": i, "firstname": first, "lastname": last, "practice_location": loc, "specialty": spec,
         "user_type_classification": utc, "last_active_date": date}
    r.update(extra)
    return r


def body(page, users, total=3):
    return json.dumps({"page": page, "per_page": 2, "total_pages": total, "users": users})


def log(spark, rows):
    return spark.createDataFrame(rows, DDL)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def basic_log(spark):
    return log(spark, [
        (0, 200, at(0), body(0, [rec(1), rec(2)], total="3")),
        (1, 500, at(1), "<html>oops</html>"),
        (1, None, at(2), None),
        (1, 200, at(3), body(1, [rec(1), rec(2)])),
        (1, 200, at(9), body(1, [rec(1, date="2017-02-01"), rec(2)])),
        (2, 200, at(4), body(2, [rec(3, spec=None), rec(4, first="Zoë")])),
        (2, 200, at(4), body(2, [rec(3, spec=None), rec(4, first="Zoë")])),
        (3, 200, at(5), body(3, [])),
        (5, 429, at(6), '{"error": "rate limit exceeded"}'),
    ])


def test_used_response_is_earliest_200_per_page(spark):
    used = {r["page"]: r["fetched_at"] for r in used_responses(basic_log(spark)).collect()}
    assert used == {0: at(0), 1: at(3), 2: at(4), 3: at(5)}


def test_records_keep_repeats_and_exact_text(spark):
    rows = vendor_records(basic_log(spark)).orderBy("page", "pos").collect()
    assert [(r["page"], r["id"]) for r in rows] == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 3), (2, 4)]
    assert rows[2]["last_active_date"] == dt.date(2017, 1, 4)
    assert rows[4]["specialty"] is None and rows[5]["firstname"] == "Zoë"
    assert all(r["active"] for r in rows)


def test_missing_keys_and_unknown_keys(spark):
    r = rec(7, tags=["x"], npi_verified=True)
    del r["specialty"]
    vp = log(spark, [(0, 200, at(0), body(0, [r]))])
    row = vendor_records(vp).first()
    assert row["id"] == 7 and row["specialty"] is None


def test_non_integer_id_is_null_and_page_still_parses(spark):
    vp = log(spark, [(0, 200, at(0), body(0, [rec("7"), rec(8), rec(2**63 + 5)]))])
    assert [r["id"] for r in vendor_records(vp).orderBy("pos").collect()] == [None, 8, None]


@pytest.mark.parametrize("bad", ["not json", '{"users": null}', '{"page": 1}', "[1, 2]"])
def test_body_that_is_not_a_page_stops_the_job(spark, bad):
    vp = log(spark, [(0, 200, at(0), bad)])
    with pytest.raises(Exception, match="users array"):
        vendor_records(vp).count()


@pytest.mark.parametrize("date", [None, "2017-02-30", "2017-01-04T00:00:00", "04/01/2017"])
def test_unreadable_or_missing_date_stops_the_job(spark, date):
    vp = log(spark, [(0, 200, at(0), body(0, [rec(1), rec(2, date=date)]))])
    with pytest.raises(Exception, match="last_active_date"):
        vendor_records(vp).count()


def test_non_object_record_stops_the_job(spark):
    vp = log(spark, [(0, 200, at(0), body(0, [rec(1), 5]))])
    with pytest.raises(Exception, match="last_active_date"):
        vendor_records(vp).count()


def test_quarantine_reasons(spark):
    no_date = rec(4)
    del no_date["last_active_date"]
    vp = log(spark, [(0, 200, at(0), body(0, [rec(1), 5, rec(None), no_date, rec(5, date="2017-13-01"), rec("x")]))])
    vp = vp.unionByName(log(spark, [(1, 200, at(1), None), (2, 200, at(2), "oops")]))
    got = sorted(
        (r["page"], -1 if r["pos"] is None else r["pos"], r["reason"])
        for r in quarantine_reasons(used_responses(vp)).collect()
    )
    assert got == [
        (0, 1, "not_object"), (0, 2, "id_missing"), (0, 3, "date_missing"), (0, 4, "date_unreadable"),
        (0, 5, "id_missing"), (1, -1, "not_page"), (2, -1, "not_page"),
    ]


def test_field_audit_counts(spark):
    r = rec(1, tags=["x"])
    r["specialty"] = None
    s = rec(2)
    del s["user_type_classification"]
    vp = log(spark, [(0, 200, at(0), body(0, [r, s]))])
    got = {x["field"]: (x["known"], x["present"], x["nulls"], x["absent"]) for x in field_audit(page_envelopes(used_responses(vp))).collect()}
    assert got["tags"] == (False, 1, 0, 1)
    assert got["specialty"] == (True, 2, 1, 0)
    assert got["user_type_classification"] == (True, 1, 1, 1)
    assert all(p + a == 2 for _, p, _, a in got.values())


def test_retry_stats_and_pages_to_fetch(spark):
    vp = basic_log(spark)
    stats = {r["page"]: (r["failed_attempts"], r["wait_seconds"], r["wait_label"]) for r in responses.retry_stats(vp).collect()}
    assert stats[1] == (2, 120, "2 minutes") and stats[0] == (0, 0, "")
    last = responses.advertised_last_page(vp).first()["total_pages"]
    assert last == 3
    todo = {r["page"]: (r["attempts"], r["last_status"]) for r in responses.missing_pages(spark, vp, last).collect()}
    assert todo == {}
    vp4 = vp.unionByName(log(spark, [(3, 200, at(8), body(3, [], total=6))]))
    todo = {r["page"]: (r["attempts"], r["last_status"]) for r in responses.missing_pages(spark, vp4, 6).collect()}
    assert todo == {4: (0, None), 5: (1, 429), 6: (0, None)}


def test_page_zero_overlap(spark):
    vp = basic_log(spark)
    env = page_envelopes(used_responses(vp))
    row = responses.page_zero_overlap(env, vendor_records(vp)).first().asDict()
    assert row == {"page0_records": 2, "page1_records": 2, "shared_ids": 2, "identical": True}


def test_latest_state_prefers_later_fetch_then_higher_page(spark):
    vp = log(spark, [
        (1, 200, at(1), body(1, [rec(1, last="Old")])),
        (2, 200, at(2), body(2, [rec(1, last="New"), rec(2, last="A")])),
        (3, 200, at(2), body(3, [rec(2, last="B")])),
    ])
    got = {r["id"]: r["lastname"] for r in responses.latest_state(vendor_records(vp)).collect()}
    assert got == {1: "New", 2: "B"}


def test_record_changes(spark):
    vp = log(spark, [
        (1, 200, at(1), body(1, [rec(1, date="2017-1-4")])),
        (2, 200, at(2), body(2, [rec(1, date="2017-01-05"), rec(2)])),
        (3, 200, at(3), body(3, [rec(2)])),
    ])
    got = [(r["id"], r["versions"], r["changed_fields"]) for r in responses.record_changes(vendor_records(vp)).collect()]
    assert got == [(1, 2, "last_active_date")]
