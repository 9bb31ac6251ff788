"""Jobs reviewing a link: unmatched and multiply matched records, near misses,
vocabularies, match rates, hot spots and activity comparisons."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tether.functions.durations import duration_label
from tether.operators import review
from tether.operators.pages import VENDOR_COLUMNS
from tether.plans.run import LinkRun
from tether.settings import AS_OF, WINDOW_DAYS
from tether.sources.tables import read_landed


def unmatched_vendor_records(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor rows that match none of our users."""
    run = LinkRun.from_folder(spark, folder)
    return review.unmatched_vendor(run.vendor, run.linkable).select(*VENDOR_COLUMNS)


def unmatched_users(spark: SparkSession, folder: str) -> DataFrame:
    """Linkable users that no vendor row matches."""
    run = LinkRun.from_folder(spark, folder)
    return review.unmatched_users(run.linkable, run.vendor)


def multi_match_vendor_records(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor ids matching two or more distinct users."""
    run = LinkRun.from_folder(spark, folder)
    return review.multi_match(run.vendor, run.linkable)


def ambiguous_user_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys shared by several linkable users."""
    return review.ambiguous_keys(LinkRun.from_folder(spark, folder).joined)


def null_key_links(spark: SparkSession, folder: str) -> DataFrame:
    """Matches made through null key parts."""
    return review.null_key_links(LinkRun.from_folder(spark, folder).enriched)


def link_fanout_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor rows per number of users matched."""
    run = LinkRun.from_folder(spark, folder)
    return review.fanout_histogram(run.vendor, run.linkable)


def activity_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs by vendor-side and database-side activity."""
    run = LinkRun.from_folder(spark, folder)
    return review.activity_agreement(run.vendor, run.linkable)


def activity_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs active on one side only."""
    return review.activity_disagreements(LinkRun.from_folder(spark, folder).enriched)


def last_active_gap_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Gap between the two sides' last activity per matched pair, in words."""
    from tether.operators.link import link_records

    run = LinkRun.from_folder(spark, folder)
    enriched = link_records(run.vendor, run.user_ref, keep=("page",), user_keep=("user_last_active_at",))
    gaps = review.gap_seconds(enriched)
    return gaps.withColumn("gap_label", duration_label("gap_seconds"))


def near_miss_links(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched vendor rows equal to users up to case, surrounding spaces and Unicode form."""
    run = LinkRun.from_folder(spark, folder)
    return review.near_misses(run.vendor, run.linkable)


def edit_distance_links(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched vendor rows one last-name edit away from a user."""
    run = LinkRun.from_folder(spark, folder)
    return review.one_edit_links(run.vendor, run.linkable)


def specialty_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Specialty spellings on both sides, with their counts."""
    run = LinkRun.from_folder(spark, folder)
    return review.vocabulary(
        [(run.inputs.users, "specialty", "users"), (run.vendor, "specialty", "vendor_rows")], "specialty"
    )


def location_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Practice location texts on both sides, with their counts."""
    run = LinkRun.from_folder(spark, folder)
    return review.vocabulary(
        [
            (run.inputs.practices, "location", "practices"),
            (run.joined, "location", "users"),
            (run.vendor, "practice_location", "vendor_rows"),
        ],
        "location",
    )


def match_rate_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Share of vendor rows linked, per specialty."""
    run = LinkRun.from_folder(spark, folder)
    return review.match_rate_by(run.vendor, run.linkable, "specialty")


def match_rate_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Share of vendor rows linked, per practice location."""
    run = LinkRun.from_folder(spark, folder)
    return review.match_rate_by(run.vendor, run.linkable, "practice_location")


def match_rate_by_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Share of vendor rows linked, per user type classification."""
    run = LinkRun.from_folder(spark, folder)
    return review.match_rate_by(run.vendor, run.linkable, "user_type_classification")


def users_per_practice_topk(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k practices with the most linkable users."""
    per_practice = LinkRun.from_folder(spark, folder).joined.groupBy("practice_id").agg(
        F.first("location").alias("location"), F.count("*").alias("users")
    )
    return review.top_k(per_practice, [F.desc("users"), F.asc("practice_id")], k).select(
        "rank", "practice_id", "location", "users"
    )


def top_vendor_keys(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent vendor match keys."""
    vendor = LinkRun.from_folder(spark, folder).vendor
    keys = vendor.groupBy("firstname", "lastname", "practice_location", "specialty").agg(
        F.count("*").alias("vendor_rows"), F.min("id").alias("min_id")
    )
    # Equal counts and equal smallest ids (one id under two keys) fall back
    # to the key text, so the ranking is always the same.
    order = [F.desc("vendor_rows"), F.asc_nulls_last("min_id")] + [
        F.asc_nulls_first(c) for c in ("firstname", "lastname", "practice_location", "specialty")
    ]
    return review.top_k(keys, order, k).select(
        "rank", "firstname", "lastname", "practice_location", "specialty", "vendor_rows", "min_id"
    )


def practice_match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per practice, the share of its linkable users some vendor record reaches."""
    run = LinkRun.from_folder(spark, folder)
    return review.practice_coverage(run.linkable, run.vendor)


def duplicate_target_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor ids that would take more than one vendor_user row."""
    run = LinkRun.from_folder(spark, folder)
    return review.duplicate_targets(run.vendor, run.linkable)


def stratified_match_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Three matched pairs from every vendor specialty."""
    run = LinkRun.from_folder(spark, folder)
    return review.stratified_sample(run.vendor, run.linkable)


SWEEP_START = datetime.date(2016, 11, 3)


def activity_as_of_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Activity counts for as-of dates every 7 days from 2016-11-03 to 2017-02-02."""
    run = LinkRun.from_folder(spark, folder)
    dates = review.sweep_dates(SWEEP_START, AS_OF, 7)
    return review.as_of_sweep(run.vendor, run.linkable, dates, WINDOW_DAYS)


def vendor_activity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor rows active and inactive under the 30-day rule."""
    run = LinkRun.from_folder(spark, folder)
    return review.activity_flag_counts(run.vendor, AS_OF, WINDOW_DAYS)


def inactivity_duration_labels(spark: SparkSession, folder: str) -> DataFrame:
    """How long ago each user was last active, in seconds and in words."""
    users = read_landed(spark, folder, "app_user")
    as_of = F.lit(datetime.datetime.combine(AS_OF, datetime.time())).cast("timestamp_ntz")
    idle = F.timestamp_diff("SECOND", F.col("last_active_date"), as_of).cast("bigint")
    return users.select("id", idle.alias("idle_seconds"), duration_label(idle).alias("idle_label"))


def monthly_activity_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Users and vendor rows per calendar month of last activity."""
    run = LinkRun.from_folder(spark, folder)
    users = run.inputs.users.where(F.col("last_active_date").isNotNull()).select(
        F.lit("user").alias("side"), F.trunc(F.to_date("last_active_date"), "month").alias("month")
    )
    vendor = run.vendor.select(F.lit("vendor").alias("side"), F.trunc("last_active_date", "month").alias("month"))
    return users.unionByName(vendor).groupBy("side", "month").agg(F.count("*").alias("records"))
