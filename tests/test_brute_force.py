"""Jobs without a SQL statement, checked against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tether.plans import review

KEYS = ("firstname", "lastname", "practice_location", "specialty")
YMD = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")


def python_records(folder):
    """The vendor records, ingested with json.loads: earliest status-200 response per page."""
    log = pd.read_parquet(f"{folder}/vendor_page.parquet")
    ok = log[log["status"] == 200].sort_values("fetched_at", kind="stable")
    used = ok.groupby("page", sort=False).head(1)
    out = []
    for page, body in zip(used["page"], used["body"]):
        for rec in json.loads(body)["users"]:
            date_text = rec.get("last_active_date")
            assert date_text is not None and YMD.match(date_text)
            y, m, d = map(int, date_text.split("-"))
            out.append({"page": int(page), "id": rec.get("id"), **{k: rec.get(k) for k in KEYS},
                        "last_active_date": dt.date(y, m, d)})
    return out


def python_users(folder):
    users = pd.read_parquet(f"{folder}/app_user.parquet")
    practices = pd.read_parquet(f"{folder}/user_practice.parquet")
    loc = dict(zip(practices["id"], practices["location"]))
    out = []
    for row in users.itertuples(index=False):
        if pd.notna(row.practice_id) and int(row.practice_id) in loc:
            out.append({"user_id": int(row.id), "firstname": row.firstname, "lastname": row.lastname,
                        "practice_location": loc[int(row.practice_id)], "specialty": row.specialty})
    return out


def clean(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def fold(s):
    if s is None:
        return None
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", s.strip()).casefold())


@pytest.fixture(scope="module")
def tables(data_root):
    folder = data_root / "sf0.01"
    return folder, python_records(folder), python_users(folder)


def test_near_miss_links_equal_python(spark, tables):
    folder, records, users = tables
    exact = {tuple(clean(u[k]) for k in KEYS) for u in users}
    by_folded = defaultdict(list)
    for u in users:
        by_folded[tuple(fold(clean(u[k])) for k in KEYS)].append(u["user_id"])
    want = Counter()
    for r in records:
        if tuple(r[k] for k in KEYS) in exact:
            continue
        for uid in by_folded.get(tuple(fold(r[k]) for k in KEYS), []):
            want[(r["page"], r["id"], uid)] += 1
    got = Counter((r["page"], r["id"], r["user_id"]) for r in review.near_miss_links(spark, str(folder)).collect())
    assert got == want and sum(want.values()) > 0


def test_unmatched_vendor_records_equal_python(spark, tables):
    folder, records, users = tables
    exact = {tuple(clean(u[k]) for k in KEYS) for u in users}
    want = Counter((r["page"], r["id"]) for r in records if tuple(r[k] for k in KEYS) not in exact)
    got = Counter((r["page"], r["id"]) for r in review.unmatched_vendor_records(spark, str(folder)).collect())
    assert got == want
