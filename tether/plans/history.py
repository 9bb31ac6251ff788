"""Jobs over time: fetch attempts and latency, users' latest activity, and changes between loads."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tether.functions.dates import activity_flag, calendar_date, wall_time
from tether.operators.link import salted_join
from tether.plans.run import LinkRun
from tether.settings import AS_OF, KEY_PAIRS, VENDOR_KEY, WINDOW_DAYS
from tether.sources.tables import read_landed

LOADED_VALUES = (
    "firstname", "lastname", "practice_location", "specialty", "user_type_classification",
    "last_active_date", "active", "user_active", "user_last_active_date",
)


def page_fetch_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's responses in fetch order, with the whole seconds since the previous attempt."""
    tries = read_landed(spark, folder, "vendor_page").groupBy("page", "fetched_at").agg(F.max("status").alias("status"))
    in_page = Window.partitionBy("page").orderBy("fetched_at")
    gap = F.timestamp_diff("SECOND", F.lag("fetched_at").over(in_page), F.col("fetched_at"))
    return tries.select("page", F.row_number().over(in_page).cast("long").alias("attempt"), "status", "fetched_at", gap.alias("gap_seconds"))


def vendor_api_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long answers took, per status: a response answers the request directly before it."""
    answers = read_landed(spark, folder, "vendor_page").groupBy("page", F.col("fetched_at").alias("at")).agg(F.max("status").alias("status"))
    asked = read_landed(spark, folder, "vendor_request").select("page", F.col("requested_at").alias("at"), F.lit(None).cast("int").alias("status"), F.lit(0).alias("answer"))
    in_page = Window.partitionBy("page").orderBy("at", "answer")
    both = answers.withColumn("answer", F.lit(1)).unionByName(asked)
    both = both.withColumn("asked", F.when(F.lag("answer").over(in_page) == 0, F.lag("at").over(in_page)))
    took = both.where("answer = 1").select("status", F.timestamp_diff("MILLISECOND", F.col("asked"), F.col("at")).alias("ms"))
    rank = lambda p: F.expr(f"percentile_disc({p}) within group (order by ms)").cast("long")
    return took.groupBy("status").agg(
        F.count("*").alias("responses"), F.count("ms").alias("timed"),
        rank(0.5).alias("p50_ms"), rank(0.95).alias("p95_ms"), rank(0.99).alias("p99_ms"), F.max("ms").alias("max_ms"),
    )


def latest_user_activity(spark: SparkSession, folder: str, as_of: datetime.date = AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """Per user, the last active day on our side, on the vendor's and on either, and whether that is recent."""
    run = LinkRun.from_folder(spark, folder, as_of=as_of, days=days)
    # One row per match key before the join: records and users of a common name are never paired.
    per_key = run.vendor.groupBy(*VENDOR_KEY).agg(F.max("last_active_date").alias("vendor_day"))
    matched = salted_join(run.user_ref, per_key, [(u, v) for v, u in KEY_PAIRS], "inner", split_right=False)
    vendor = matched.select(F.col("user_id").alias("id"), "vendor_day")
    users = run.inputs.users.select("id", calendar_date(F.col("last_active_date")).alias("user_day"))
    days_of = users.join(vendor, "id", "left").withColumn("last_active_day", F.greatest("user_day", "vendor_day"))
    return days_of.select("id", "user_day", "vendor_day", "last_active_day", activity_flag(F.col("last_active_day"), as_of, days).alias("active"))


def vendor_user_load_diff(
    spark: SparkSession, folder: str, newer: datetime.datetime | None = None, older: datetime.datetime | None = None
) -> DataFrame:
    """Keys (vendor id, user id) added, removed or changed between two loads.

    ``newer`` is the latest load by default, ``older`` the latest one before it.
    """
    loads = read_landed(spark, folder, "vendor_user_load")
    latest = lambda rows: rows.agg(F.max("create_date").alias("t")).first()["t"]
    newer = newer or latest(loads if older is None else loads.where(F.col("create_date") > wall_time(older)))
    older = older or latest(loads.where(F.col("create_date") < wall_time(newer)))
    if newer is None or older is None:  # nothing to compare with
        newer = older = None
    when = lambda t: F.col("create_date") == wall_time(t)
    rows = loads.where(when(newer) | when(older))
    # A struct keeps a null value in the set.
    held = lambda t, c: F.array_sort(F.collect_set(F.when(when(t), F.struct(c))))
    keys = rows.groupBy("id", "user_id").agg(
        F.max(when(newer)).alias("new"), F.max(when(older)).alias("old"),
        *[(held(newer, c) != held(older, c)).alias(c) for c in LOADED_VALUES],
    )
    fields = F.concat_ws(",", *[F.when(F.col(c), F.lit(c)) for c in LOADED_VALUES])
    change = F.when(~F.col("old"), "added").when(~F.col("new"), "removed").when(fields != "", "changed")
    keys = keys.select("id", "user_id", change.alias("change"), fields.alias("fields")).where("change is not null")
    return keys.select("id", "user_id", "change", F.when(F.col("change") == "changed", F.col("fields")).alias("changed_fields"))


def vendor_link_history(spark: SparkSession, folder: str) -> DataFrame:
    """From which load to which each vendor record was linked to each user (null: to nobody)."""
    links = read_landed(spark, folder, "vendor_user_load").select("id", "user_id", "create_date").distinct()
    in_time = Window.orderBy("create_date")  # one row for each load
    loads = links.select("create_date").distinct().select(
        "create_date", F.row_number().over(in_time).alias("load"), F.lead("create_date").over(in_time).alias("next_date")
    )
    in_link = Window.partitionBy("id", "user_id").orderBy("load")
    runs = links.join(loads, "create_date").withColumn("run", F.col("load") - F.row_number().over(in_link))
    return runs.groupBy("id", "user_id", "run").agg(
        F.min("create_date").alias("valid_from"), F.max_by("next_date", "load").alias("valid_to"), F.count("*").alias("loads")
    ).drop("run")
