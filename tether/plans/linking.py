"""Jobs of a linking run: ingest, link, report, export and load."""

from __future__ import annotations

import datetime
import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tether.functions.dates import wall_time
from tether.operators import metrics
from tether.operators.link import link_records
from tether.operators.pages import VENDOR_COLUMNS, records_of_used, vendor_records
from tether.operators.users import (
    USER_COLUMNS,
    check_linkable_dates,
    join_practices as join_user_practices,
    orphan_users as find_orphan_users,
    undated_linkable_users,
    user_activity,
)
from tether.plans.run import LinkRun
from tether.settings import AS_OF, ENRICHED_COLUMNS, WINDOW_DAYS, scratch_path, work_dir, written
from tether.sinks.loads import finish_load, read_vendor_user, stage_load
from tether.sinks.tables import append_vendor_user, export_json_lines, read_json_export, with_load_time
from tether.sources.database import balanced_ranges
from tether.sources.fetching import LOG_DDL, fetch_pages
from tether.sources.tables import Inputs, read_landed

log = logging.getLogger(__name__)

DEFAULT_SINCE = datetime.datetime(2017, 2, 2, 3, 0, 0)


def ingest_vendor_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per vendor record of the used pages, with its activity flag."""
    return vendor_records(read_landed(spark, folder, "vendor_page")).select(*VENDOR_COLUMNS)


def reconcile_vendor_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every vendor record linked to the users sharing its four-part key."""
    return LinkRun.from_folder(spark, folder).enriched.select(*ENRICHED_COLUMNS)


def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The eight counts of a run in one row."""
    run = LinkRun.from_folder(spark, folder)
    return metrics.match_summary(run.inputs.users, run.vendor, run.user_ref)


def sample_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The run's sample: the first ten matched rows as JSON."""
    run = LinkRun.from_folder(spark, folder)
    return metrics.first_matches(run.vendor, run.user_ref)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage of a run."""
    run = LinkRun.from_folder(spark, folder)
    return metrics.stage_counts(run.inputs.practices, run.inputs.users, run.joined, run.vendor, run.user_ref)


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the vendor_user table's rules, per rule."""
    run = LinkRun.from_folder(spark, folder)
    return metrics.constraint_check_by_counts(run.vendor, run.user_ref, run.inputs.users)


def export_enriched_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every enriched row as a JSON line to ``out`` and return the lines read back."""
    out = out or scratch_path(spark, "vendor_user_json")
    export_json_lines(LinkRun.from_folder(spark, folder).enriched, out)
    return read_json_export(spark, out)


def load_vendor_user_table(
    spark: SparkSession,
    folder: str,
    table_path: str | None = None,
    load_time: datetime.datetime | None = None,
) -> DataFrame:
    """Check the table rules, then append the run's rows to vendor_user with a load time.

    Returns the rows the table holds for this load.  The rule counts are
    computed first and logged; ``load_with_report`` returns them as well.
    """
    rows, _ = load_with_report(spark, folder, table_path, load_time)
    return rows


def load_with_report(
    spark: SparkSession,
    folder: str,
    table_path: str | None = None,
    load_time: datetime.datetime | None = None,
) -> tuple[DataFrame, list]:
    """Run constraint_check, then load; return (loaded rows, rule counts)."""
    load_time = load_time or datetime.datetime.now().replace(microsecond=0)
    table_path = table_path or scratch_path(spark, "vendor_user")
    run = LinkRun.from_folder(spark, folder)
    # Checked and loaded from one written copy, so both see the same rows.
    enriched = written(run.enriched.select(*ENRICHED_COLUMNS), "linked")
    violations = metrics.constraint_check(enriched, run.inputs.users).collect()
    log.info("vendor_user rule violations before load: %s", {r["rule"]: r["violations"] for r in violations})
    return append_vendor_user(enriched, table_path, load_time), violations


def incremental_reconcile(
    spark: SparkSession, folder: str, since: datetime.datetime = DEFAULT_SINCE
) -> DataFrame:
    """Link only vendor records whose page's used response arrived after ``since``.

    The page choice (earliest status-200 response per page) is made over the
    whole log first, so a page's records are the same as in a full run; the
    time filter then keeps the pages whose used response is newer.
    """
    run = LinkRun.from_folder(spark, folder)
    recent = run.vendor.where(F.col("fetched_at") > wall_time(since))
    return link_records(recent, run.user_ref).select(*ENRICHED_COLUMNS)


def join_practices(spark: SparkSession, folder: str) -> DataFrame:
    """Users with the location of their existing practice."""
    users = read_landed(spark, folder, "app_user")
    return join_user_practices(users, read_landed(spark, folder, "user_practice")).select(
        *USER_COLUMNS, "location"
    )


def orphan_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users that can never be linked: no practice id, or one naming no practice."""
    return find_orphan_users(read_landed(spark, folder, "app_user"), read_landed(spark, folder, "user_practice"))


def user_activity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's calendar last-active day and 30-day activity flag."""
    return user_activity(read_landed(spark, folder, "app_user"))


def user_date_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Linkable users without a last-active date: they would stop a run."""
    users = read_landed(spark, folder, "app_user")
    return undated_linkable_users(join_user_practices(users, read_landed(spark, folder, "user_practice")))


def report_run(run: LinkRun, out_dir: str, load_time: datetime.datetime | None = None) -> dict:
    """Link, check, load and export a run's rows, and report on them.

    The vendor records and the linked rows are each written once; the counts
    are observed while they are written, and every later step reads those
    copies.  The linked rows replace the gzipped JSON Lines under
    ``out_dir/vendor_user_json``; then their copy itself enters
    ``out_dir/vendor_user`` with the load time, once however often the same load
    time is given.  Returns the summary, stage counts, rule counts, sample and
    the loaded ``rows``.
    """
    spark, load_time = run.spark, load_time or datetime.datetime.now().replace(microsecond=0)
    users = run.user_ref  # stops here when a linkable user has no date
    records, links = Observation(), Observation()
    run.materialize_vendor(records)
    table = os.path.join(out_dir, "vendor_user")
    staged, linked = stage_load(link_records(run.vendor, users).observe(links, *metrics.link_counts()), table, load_time)
    violations = {r["rule"]: r["violations"] for r in metrics.constraint_check(linked, run.inputs.users).collect()}
    log.info("vendor_user rule violations before load: %s", violations)
    export_json_lines(linked, os.path.join(out_dir, "vendor_user_json"), compression="gzip")
    sample = [r["json"] for r in metrics.sample_matches(linked).collect()]
    finish_load(spark, staged, table, load_time)
    counts = {"total_users": run.inputs.users.count(), **records.get, **links.get}
    return {
        "summary": {c: counts[c] for c in metrics.SUMMARY_COLUMNS},
        "stages": dict(zip(metrics.STAGES, (
            run.inputs.practices.count(), counts["total_users"], run.joined.count(), counts["total_vendor_users"], counts["total_enriched"],
        ))),
        "violations": violations,
        "sample": sample,
        "rows": with_load_time(read_vendor_user(spark, table, load_time), load_time),
    }


def run_job(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    as_of: datetime.date = AS_OF,
    days: int = WINDOW_DAYS,
    load_time: datetime.datetime | None = None,
) -> dict:
    """The whole linking job over one folder of landed inputs; see report_run for what it writes and returns."""
    report = report_run(LinkRun.from_folder(spark, folder, as_of=as_of, days=days), out_dir, load_time)
    return report | {"loaded_rows": report["rows"].count()}


def run_from_sources(
    users: DataFrame,
    practices: DataFrame,
    api,
    out_dir: str,
    as_of: datetime.date = AS_OF,
    days: int = WINDOW_DAYS,
    load_time: datetime.datetime | None = None,
    attempts: int | None = None,
    wait: float = 0,
) -> dict:
    """The whole linking job from its sources: user tables and the vendor's API.

    ``users`` and ``practices`` may be database reads (``sources.database``) or
    any other tables.  A linkable user without a date stops the run before
    the API is asked for anything.  Then pages 0 to the advertised count are
    fetched from ``api`` (see ``sources.fetching``; ``attempts`` and ``wait`` are
    its limits) into ``out_dir/responses/<load time>``, so that a run repeated
    with the same load time fetches only what that log lacks.  Pages that never
    answered 200 give no records; the report lists them as ``unanswered``.
    """
    spark, load_time = users.sparkSession, load_time or datetime.datetime.now().replace(microsecond=0)
    work_dir(spark)
    check_linkable_dates(join_user_practices(users, practices))
    landed = os.path.join(out_dir, "responses", load_time.strftime("%Y-%m-%dT%H-%M-%S"))
    unanswered = fetch_pages(spark, api, landed, api.last_page(), attempts, wait)
    responses = spark.read.schema(LOG_DDL).parquet(landed)
    run = LinkRun(Inputs(practices, users, responses), as_of, days)
    used = responses.where(F.col("status") == 200)
    # A page is asked until it answers, so there is nothing to choose and bodies stay in place, unless an API answers twice at once.
    if used.groupBy("page").count().where(F.col("count") > 1).isEmpty():
        run.vendor = records_of_used(used, as_of, days)
    return report_run(run, out_dir, load_time) | {"unanswered": unanswered}


def practice_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The practices table whole, unchanged: the link's small side."""
    return read_landed(spark, folder, "user_practice").select("id", "location")


def user_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The users table whole, unchanged.

    A landed Parquet copy is split by file blocks; a database table is read in
    id ranges by tether.sources.database.read_in_id_ranges.
    """
    return read_landed(spark, folder, "app_user").select(*USER_COLUMNS)


def balanced_user_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """At most 100 id ranges with nearly equally many users, for parallel readers."""
    return balanced_ranges(read_landed(spark, folder, "app_user")).withColumnRenamed("rows", "users")


def run_incremental(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    since: datetime.datetime | None = None,
    load_time: datetime.datetime | None = None,
) -> DataFrame:
    """Link the vendor pages landed after the previous run and append them to vendor_user.

    ``since`` defaults to the ``until`` recorded by the previous run in
    ``out_dir/progress``; a first run links every page.  Records since,
    the latest fetched_at used and the row count, so the next run starts
    where this one stopped.  Returns this load's rows.
    """
    from tether.sinks.records import last_until, record_progress

    progress = os.path.join(out_dir, "progress")
    since = since or last_until(spark, progress)
    load_time = load_time or datetime.datetime.now().replace(microsecond=0)
    run = LinkRun.from_folder(spark, folder)
    recent = run.vendor if since is None else run.vendor.where(F.col("fetched_at") > wall_time(since))
    recent = recent.checkpoint()
    until = recent.agg(F.max("fetched_at").alias("u")).first()["u"] or since
    rows = link_records(recent, run.user_ref).select(*ENRICHED_COLUMNS)
    table = os.path.join(out_dir, "vendor_user")
    loaded = append_vendor_user(rows, table, load_time)
    record_progress(spark, progress, since, until, loaded.count(), load_time)
    return loaded
