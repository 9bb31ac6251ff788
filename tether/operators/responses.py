"""Audits of the vendor API's response log and of the records it served."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tether.functions.durations import duration_label
from tether.settings import VENDOR_TEXT_FIELDS

TOTAL_PAGES_SCHEMA = T.StructType([T.StructField("total_pages", T.StringType())])

VERSION_FIELDS = VENDOR_TEXT_FIELDS + ("last_active_date",)


def fetch_health(vendor_page: DataFrame) -> DataFrame:
    """Responses and distinct pages per HTTP status (null status: a timeout)."""
    return vendor_page.groupBy("status").agg(
        F.count("*").alias("responses"), F.countDistinct("page").alias("pages")
    )


def retry_stats(vendor_page: DataFrame) -> DataFrame:
    """Per page with a status-200 response: failed attempts and waiting before the first one."""
    per_page = vendor_page.groupBy("page").agg(
        F.min(F.when(F.col("status") == 200, F.col("fetched_at"))).alias("first_ok"),
        F.min("fetched_at").alias("first_try"),
    ).where(F.col("first_ok").isNotNull())
    attempts = vendor_page.select("page", "fetched_at").join(per_page.select("page", "first_ok"), "page")
    failed = attempts.groupBy("page").agg(
        F.count_if(F.col("fetched_at") < F.col("first_ok")).alias("failed_attempts")
    )
    wait = F.timestamp_diff("SECOND", F.col("first_try"), F.col("first_ok")).cast("bigint")
    return per_page.join(failed, "page").select(
        "page", "failed_attempts", wait.alias("wait_seconds"), duration_label(wait).alias("wait_label")
    )


def advertised_last_page(vendor_page: DataFrame) -> DataFrame:
    """One row: the largest total_pages over all status-200 bodies (number or numeric text)."""
    # Only total_pages is read; the records in each body are skipped.
    env = F.from_json("body", TOTAL_PAGES_SCHEMA)
    return vendor_page.where(F.col("status") == 200).agg(
        F.max(env["total_pages"].try_cast("bigint")).alias("total_pages")
    )


def missing_pages(spark: SparkSession, vendor_page: DataFrame, last_page: int | None) -> DataFrame:
    """Pages 0..last_page without a status-200 response, with attempts and last status.

    The page range is generated by Spark across partitions, not on the driver.
    """
    if last_page is None:
        return spark.createDataFrame([], "page bigint, attempts bigint, last_status int")
    wanted = spark.range(0, last_page + 1).withColumnRenamed("id", "page")
    stats = vendor_page.groupBy("page").agg(
        F.count("*").alias("attempts"),
        F.max_by("status", "fetched_at").alias("last_status"),
        F.count_if(F.col("status") == 200).alias("_ok"),
    )
    done = stats.where(F.col("_ok") > 0).select("page")
    todo = wanted.join(done, "page", "left_anti")
    return todo.join(stats.drop("_ok"), "page", "left").select(
        "page",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last_status").cast("int").alias("last_status"),
    )


def page_counts(envelopes: DataFrame) -> DataFrame:
    """Used pages per users-array length."""
    return envelopes.groupBy(F.size("users").cast("int").alias("user_count")).agg(F.count("*").alias("pages"))


def envelope_summary(envelopes: DataFrame) -> DataFrame:
    """Each used page's advertised page count and record count."""
    return envelopes.select("page", "total_pages", F.size("users").cast("int").alias("user_count"))


def total_pages_values(envelopes: DataFrame) -> DataFrame:
    """Used pages per advertised total_pages value, with their page range."""
    return envelopes.groupBy("total_pages").agg(
        F.count("*").alias("pages"), F.min("page").alias("min_page"), F.max("page").alias("max_page")
    )


def _version(df: DataFrame):
    return F.struct(*[F.col(c) for c in VERSION_FIELDS])


def duplicate_records(vendor: DataFrame) -> DataFrame:
    """Ids served on more than one row, with distinct pages and versions."""
    return (
        vendor.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count("*").alias("occurrences"),
            F.countDistinct("page").alias("pages"),
            F.countDistinct(_version(vendor)).alias("versions"),
        )
        .where(F.col("occurrences") > 1)
    )


def record_changes(vendor: DataFrame) -> DataFrame:
    """Ids with several versions, and which fields took more than one value."""
    per_id = vendor.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.countDistinct(_version(vendor)).alias("versions"),
        *[F.countDistinct(F.struct(F.col(c))).alias(f"_n_{c}") for c in VERSION_FIELDS],
    )
    changed = F.concat_ws(",", *[F.when(F.col(f"_n_{c}") > 1, F.lit(c)) for c in VERSION_FIELDS])
    return per_id.where(F.col("versions") >= 2).select("id", "versions", changed.alias("changed_fields"))


def latest_state(vendor: DataFrame) -> DataFrame:
    """One row per non-null id: the version served last (latest fetched_at, then higher page).

    An aggregation, so each id collapses map-side before the shuffle even
    when one id is served very often.
    """
    cols = ("page", "id") + VERSION_FIELDS + ("active", "fetched_at")
    latest = (
        vendor.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("fetched_at", "page")).alias("r"))
    )
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def page_zero_overlap(envelopes: DataFrame, vendor: DataFrame) -> DataFrame:
    """How much page 0 repeats page 1: record counts, shared ids, identical multisets."""
    present = envelopes.where(F.col("page").isin(0, 1)).agg(
        F.count_if(F.col("page") == 0).alias("has0"), F.count_if(F.col("page") == 1).alias("has1")
    )
    recs = vendor.where(F.col("page").isin(0, 1))
    fields = ("id",) + VERSION_FIELDS
    groups = recs.groupBy(*fields).agg(
        F.count_if(F.col("page") == 0).alias("c0"), F.count_if(F.col("page") == 1).alias("c1")
    )
    counts = groups.agg(
        F.coalesce(F.sum("c0"), F.lit(0)).cast("bigint").alias("page0_records"),
        F.coalesce(F.sum("c1"), F.lit(0)).cast("bigint").alias("page1_records"),
        F.coalesce(F.max(F.when(F.col("c0") != F.col("c1"), 1)), F.lit(0)).alias("_differs"),
    )
    ids = recs.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count_if(F.col("page") == 0).alias("a"), F.count_if(F.col("page") == 1).alias("b")
    ).agg(F.count_if((F.col("a") > 0) & (F.col("b") > 0)).alias("shared_ids"))
    one = (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(ids.withColumn("_one", F.lit(1))), "_one")
        .join(F.broadcast(present.withColumn("_one", F.lit(1))), "_one")
    )
    return one.select(
        "page0_records",
        "page1_records",
        F.col("shared_ids").cast("bigint").alias("shared_ids"),
        ((F.col("has0") > 0) & (F.col("has1") > 0) & (F.col("_differs") == 0)).alias("identical"),
    )
