"""Estimates stay inside their stated bounds; reports obey the laws between them."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tether.plans import estimates, graph, linking, review
from tether.plans.run import LinkRun


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def test_distinct_estimates_within_5_percent(spark, folder):
    run = LinkRun.from_folder(spark, folder)
    est = {r["side"]: r for r in estimates.approx_distinct_vendor_keys(spark, folder).collect()}
    exact_v = run.vendor.select("firstname", "lastname", "practice_location", "specialty").distinct().count()
    exact_u = run.joined.select("firstname", "lastname", "location", "specialty").distinct().count()
    ids_v = run.vendor.where("id is not null").select("id").distinct().count()
    assert abs(est["vendor"]["distinct_keys"] - exact_v) <= 0.05 * exact_v
    assert abs(est["user"]["distinct_keys"] - exact_u) <= 0.05 * exact_u
    assert abs(est["vendor"]["distinct_ids"] - ids_v) <= 0.05 * ids_v


def test_quantiles_rank_within_one_percent(spark, folder):
    run = LinkRun.from_folder(spark, folder)
    vendor_days = sorted(
        (dt.date(2017, 2, 2) - r["last_active_date"]).days for r in run.vendor.select("last_active_date").collect()
    )
    n = len(vendor_days)
    for r in estimates.approx_inactivity_quantiles(spark, folder).where("side = 'vendor'").collect():
        ranks = [i + 1 for i, d in enumerate(vendor_days) if d == r["days"]]
        assert ranks and any(abs(k - r["q"] * n) <= 0.01 * n for k in ranks)


def test_heavy_locations_bounds(spark, folder):
    run = LinkRun.from_folder(spark, folder)
    exact = Counter(r["practice_location"] for r in run.vendor.select("practice_location").collect() if r["practice_location"] is not None)
    n = run.vendor.count()
    got = {r["practice_location"]: r["est_rows"] for r in estimates.approx_heavy_locations(spark, folder).collect()}
    for loc, c in exact.items():
        if c > 0.01 * n:
            assert loc in got
        if c < 0.005 * n:
            assert loc not in got
    for loc, e in got.items():
        assert abs(e - exact[loc]) <= 0.002 * n


def test_heavy_hitter_bound_with_skew(spark):
    from tether.operators.sketches import heavy_hitters

    rows = [("hot",)] * 3000 + [(f"v{i % 900}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "loc string").repartition(6)
    hh = heavy_hitters(df, "loc", k=50)
    total = hh.agg(F.sum("total")).first()[0]
    est = {r["value"]: r["e"] for r in hh.where("value is not null").groupBy("value").agg(F.sum("est").alias("e")).collect()}
    assert total == 9000
    assert 3000 - 9000 / 51 <= est["hot"] <= 3000


def test_sampled_match_rate_within_004(spark, folder):
    s = linking.match_summary(spark, folder).first()
    unmatched = review.unmatched_vendor_records(spark, folder).count()
    exact = 1 - unmatched / s["total_vendor_users"]
    got = estimates.sampled_match_rate(spark, folder).first()
    assert abs(got["match_rate"] - exact) <= 0.04 and got["sampled_rows"] > 0


def test_identity_clusters_equal_union_find(spark, folder):
    pairs = [
        (r["id"], r["user_id"])
        for r in linking.reconcile_vendor_users(spark, folder).where("id is not null and user_id is not null").collect()
    ]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v, u in pairs:
        parent[find(("v", v))] = find(("u", u))
    members = {}
    for v, u in pairs:
        members.setdefault(find(("v", v)), set()).update({("v", v), ("u", u)})
    expected = {}
    for comp in members.values():
        vs = [i for k, i in comp if k == "v"]
        us = [i for k, i in comp if k == "u"]
        for v in vs:
            expected[v] = (min(vs), len(vs), len(us))
    got = {r["id"]: (r["cluster_id"], r["cluster_vendors"], r["cluster_users"]) for r in graph.identity_clusters(spark, folder).collect()}
    assert got == expected


def test_laws_between_reports(spark, folder):
    s = linking.match_summary(spark, folder).first()
    assert s["matches_vendor_active"] + s["matches_vendor_inactive"] == s["total_matches"]
    assert s["matches_db_active"] + s["matches_db_inactive"] == s["total_matches"]
    assert s["total_enriched"] >= s["total_vendor_users"]
    stages = {r["stage"]: r["row_count"] for r in linking.stage_counts(spark, folder).collect()}
    assert stages["enriched"] == s["total_enriched"] and stages["vendor_users"] == s["total_vendor_users"]
    assert stages["joined_users"] <= stages["users"] == s["total_users"]
    fan = {r["matches"]: r["vendor_rows"] for r in review.link_fanout_histogram(spark, folder).collect()}
    assert sum(fan.values()) == s["total_vendor_users"]
    assert sum(max(k, 1) * n for k, n in fan.items()) == s["total_enriched"]
    cells = sum(r["pairs"] for r in review.activity_agreement(spark, folder).collect())
    assert cells == s["total_matches"]
    for job in (review.match_rate_by_specialty, review.match_rate_by_location, review.match_rate_by_classification):
        assert job(spark, folder).agg(F.sum("vendor_rows")).first()[0] == s["total_vendor_users"]
    enriched = linking.reconcile_vendor_users(spark, folder)
    assert review.unmatched_vendor_records(spark, folder).count() == enriched.where("user_id is null").count()
    sweep = {r["as_of"]: r for r in review.activity_as_of_sweep(spark, folder).collect()}
    assert len(sweep) == 14 and sweep[dt.date(2017, 2, 2)]["both_active"] == next(
        r["pairs"] for r in review.activity_agreement(spark, folder).collect() if r["vendor_active"] and r["db_active"]
    )


def test_near_misses_never_have_exact_match(spark, folder):
    near = review.near_miss_links(spark, folder)
    unmatched_ids = {r["id"] for r in review.unmatched_vendor_records(spark, folder).collect()}
    assert near.count() > 0 and all(r["id"] in unmatched_ids for r in near.collect())
