"""Jobs that keep the vendor_user table: repeatable loads, one row per record, and refreshed links."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tether.functions.dates import wall_time
from tether.operators.link import link_records
from tether.operators.metrics import broken_rules
from tether.operators.pages import holds_page, lenient_vendor_records, page_envelopes, quarantine_reasons, used_responses
from tether.operators.publishing import link_changes, one_row_per_record
from tether.operators.users import check_linkable_dates, join_practices, undated_linkable_users, user_reference
from tether.plans import linking
from tether.plans.run import LinkRun
from tether.settings import ENRICHED_COLUMNS, VENDOR_TEXT_FIELDS, scratch_path, written
from tether.sinks.loads import add_load, add_loads, finished_loads
from tether.sinks.tables import append_vendor_user
from tether.sinks.versions import new_version_path
from tether.sources.tables import read_landed

LOAD_TIME = datetime.datetime(2017, 2, 2, 10)


def repeatable_vendor_user_load(
    spark: SparkSession, folder: str, table_path: str | None = None, load_time: datetime.datetime = LOAD_TIME
) -> DataFrame:
    """Add the run's rows to the table of earlier loads, once however often it runs; list the loads.

    A new table starts with the loads of ``vendor_user_load``.
    """
    table = table_path or scratch_path(spark, "vendor_user")
    rows = LinkRun.from_folder(spark, folder).enriched
    earlier = read_landed(spark, folder, "vendor_user_load").join(finished_loads(spark, table).select("create_date"), "create_date", "left_anti")
    if not earlier.isEmpty():
        add_loads(earlier, table)
    add_load(rows, table, load_time)
    return finished_loads(spark, table).where("row_count > 0")


def publish_vendor_user(
    spark: SparkSession, folder: str, table_path: str | None = None, load_time: datetime.datetime | None = None
) -> DataFrame:
    """Replace the published vendor_user table: one row per vendor record with its best user, no declared rule broken.

    Each run writes a new version under ``table_path``; readers take the newest
    complete one (``sinks.versions.latest_version``).  Rows that break a rule go
    to a version under ``<table_path>_left_out``, once for each rule.
    """
    table = table_path or scratch_path(spark, "vendor_user_published")
    run = LinkRun.from_folder(spark, folder)
    rows = written(one_row_per_record(run.vendor, run.user_ref).withColumn("broken", broken_rules()), "one-row-per-record")
    rows = rows.withColumn("create_date", wall_time(load_time or datetime.datetime.now().replace(microsecond=0)))
    left_out = rows.select(*ENRICHED_COLUMNS, "create_date", F.explode("broken").alias("rule"))
    left_out.write.parquet(new_version_path(f"{table.rstrip('/')}_left_out"))
    version = new_version_path(table)
    rows.where(F.size("broken") == 0).drop("broken").write.parquet(version)
    return spark.read.parquet(version).select(*ENRICHED_COLUMNS)


def refresh_vendor_user_links(
    spark: SparkSession, folder: str, table_path: str | None = None, load_time: datetime.datetime | None = None
) -> DataFrame:
    """Link the records of the last load to today's users, load the result, and list the links that differ.

    The vendor's pages are not needed.  A record that lost its last user stays, unmatched.
    """
    joined = join_practices(read_landed(spark, folder, "app_user"), read_landed(spark, folder, "user_practice"))
    check_linkable_dates(joined)
    loads = read_landed(spark, folder, "vendor_user_load")
    last = loads.where(F.col("create_date") == wall_time(loads.agg(F.max("create_date").alias("t")).first()["t"]))
    records = last.select("id", *VENDOR_TEXT_FIELDS, "last_active_date", "active", F.lit(0).alias("page")).distinct()
    today = link_records(records, user_reference(joined))
    table = table_path or scratch_path(spark, "vendor_user")
    refreshed = append_vendor_user(today, table, load_time or datetime.datetime.now().replace(microsecond=0))
    return link_changes(last, refreshed)


def run_with_quarantine(spark: SparkSession, folder: str, out_dir: str, load_time: datetime.datetime | None = None) -> dict:
    """The whole job, with faulty input set aside instead of stopping it.

    A status-200 response that is no page counts as a failed attempt, faulty
    vendor records are left out, and so are linkable users without a date.  Each
    is listed with its key and reason in a new version under
    ``out_dir/set_aside``.  Otherwise like ``linking.report_run``.
    """
    run = LinkRun.from_folder(spark, folder)
    log = run.inputs.vendor_page.where("status = 200")
    used, faulty = written(used_responses(log.where(holds_page())), "used-pages"), log.where(~holds_page())
    none = lambda kind: F.lit(None).cast(kind)
    responses = faulty.select(F.lit("response").alias("kind"), "page", "fetched_at", none("int").alias("position"), none("long").alias("user_id"), F.lit("not_page").alias("reason"), F.col("body").alias("raw"))
    records = quarantine_reasons(used).select(F.lit("record"), "page", none("timestamp_ntz"), "pos", none("long"), "reason", "raw")
    users = undated_linkable_users(run.joined).select(F.lit("user"), none("long"), none("timestamp_ntz"), none("int"), "id", F.lit("no_last_active_date"), none("string"))
    aside = new_version_path(f"{out_dir.rstrip('/')}/set_aside")
    responses.union(records).union(users).write.parquet(aside)
    sound_run = LinkRun(run.inputs, run.as_of, run.days)
    sound_run.vendor = lenient_vendor_records(page_envelopes(used, strict=False), run.as_of, run.days)
    sound_run.joined = run.joined.where("last_active_date is not null")
    return linking.report_run(sound_run, out_dir, load_time) | {"set_aside": spark.read.parquet(aside)}


def reconcile_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The linked rows of a run that sets faulty responses, records and users aside."""
    return run_with_quarantine(spark, folder, scratch_path(spark, "run"))["rows"].select(*ENRICHED_COLUMNS)
