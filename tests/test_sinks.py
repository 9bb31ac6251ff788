"""Sinks: vendor_user loads, JSON export, the vendor_record upsert and incremental runs."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tether.plans import linking


def test_load_appends_and_returns_this_load(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    table = os.path.join(scratch, "vendor_user")
    t1, t2 = dt.datetime(2017, 2, 3, 1, 0), dt.datetime(2017, 2, 4, 1, 0)
    first = linking.load_vendor_user_table(spark, folder, table, t1)
    second = linking.load_vendor_user_table(spark, folder, table, t2)
    n = linking.reconcile_vendor_users(spark, folder).count()
    assert first.count() == n and second.count() == n
    assert spark.read.parquet(table).count() == 2 * n
    assert first.select(F.countDistinct("create_date")).first()[0] == 1


def test_export_lines_parse_with_sorted_keys(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    out = os.path.join(scratch, "json")
    lines = [r["json"] for r in linking.export_enriched_json(spark, folder, out).collect()]
    assert len(lines) == linking.reconcile_vendor_users(spark, folder).count()
    for text in lines[:50]:
        keys = list(json.loads(text))
        assert keys == sorted(keys) and len(keys) == 11
    again = linking.export_enriched_json(spark, folder, out)
    assert again.count() == len(lines)
    assert spark.read.text(out).count() == len(lines)  # a plain read finds the second export only


def test_incremental_runs_cover_the_full_run(spark, data_root, scratch):
    folder = str(data_root / "sf0.01")
    out = os.path.join(scratch, "inc")
    early = linking.run_incremental(spark, folder, out, since=dt.datetime(2017, 2, 1))
    later = linking.run_incremental(spark, folder, out)
    full = linking.reconcile_vendor_users(spark, folder)
    assert later.count() == 0
    assert early.count() == full.count()
    part1 = linking.incremental_reconcile(spark, folder, since=dt.datetime(2017, 2, 1))
    part2 = linking.incremental_reconcile(spark, folder, since=dt.datetime(2017, 2, 2, 3))
    part1_only = part1.count() - part2.count()
    assert part1_only >= 0 and part1.count() == full.count()


def test_run_job_reports_agree_with_jobs(spark, data_root, scratch):
    folder = str(data_root / "sf0.01")
    report = linking.run_job(spark, folder, scratch, load_time=dt.datetime(2017, 2, 3))
    summary = linking.match_summary(spark, folder).first().asDict()
    assert report["summary"] == summary
    assert report["stages"]["enriched"] == summary["total_enriched"] == report["loaded_rows"]
    assert len(report["sample"]) == 10 and set(report["violations"]) >= {"null_id", "repeated_id"}
    from tether.sinks.tables import read_json_export

    assert read_json_export(spark, os.path.join(scratch, "vendor_user_json")).count() == summary["total_enriched"]


def test_first_incremental_run_links_every_page(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    assert linking.run_incremental(spark, folder, scratch).count() == linking.reconcile_vendor_users(spark, folder).count()


def test_a_run_exports_its_rows_compressed(spark, data_root, scratch):
    from tether.sinks.tables import read_json_export

    rows = linking.run_job(spark, str(data_root / "sf0.001"), scratch)["rows"]
    out = os.path.join(scratch, "vendor_user_json")
    assert all(f.endswith(".gz") for f in os.listdir(out) if f.startswith("part-"))
    assert read_json_export(spark, out).count() == rows.count()
