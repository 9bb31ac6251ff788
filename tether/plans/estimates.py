"""Cheap estimates at full scale: distinct keys, idle-time quantiles, heavy
locations and a sampled match rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tether.operators.link import salted_join
from tether.operators.review import distinct_user_keys
from tether.operators.sketches import heavy_hitters, keyed_text
from tether.plans.run import LinkRun
from tether.settings import AS_OF, KEY_PAIRS

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_vendor_keys(spark: SparkSession, folder: str, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog estimates of distinct people keys and ids on each side.

    rsd 0.015 gives HyperLogLog++ 8,192 registers, a relative standard error
    of about 1.2%, so a 5% error bound lies more than four standard errors
    away; finer settings multiply the aggregation buffer for little gain.
    """
    run = LinkRun.from_folder(spark, folder)
    vendor = run.vendor.agg(
        F.lit("vendor").alias("side"),
        F.approx_count_distinct(keyed_text("firstname", "lastname", "practice_location", "specialty"), rsd)
        .cast("double").alias("distinct_keys"),
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids"),
    )
    users = run.joined.agg(
        F.lit("user").alias("side"),
        F.approx_count_distinct(keyed_text("firstname", "lastname", "location", "specialty"), rsd)
        .cast("double").alias("distinct_keys"),
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids"),
    )
    return vendor.unionByName(users)


def approx_inactivity_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of days since last activity on each side.

    percentile_approx with accuracy 10,000 keeps the rank error under n/10,000.
    """
    run = LinkRun.from_folder(spark, folder)
    as_of = F.lit(AS_OF)

    def side(df, name, date_col):
        idle = F.datediff(as_of, F.to_date(date_col))
        return df.where(F.col(date_col).isNotNull()).agg(
            F.percentile_approx(idle, list(QUANTILES), accuracy).alias("d")
        ).select(
            F.lit(name).alias("side"),
            F.posexplode("d").alias("i", "days"),
        )

    both = side(run.vendor, "vendor", "last_active_date").unionByName(
        side(run.joined, "user", "last_active_date")
    )
    q = F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1)
    return both.select("side", q.alias("q"), F.col("days").cast("int").alias("days"))


def approx_heavy_locations(
    spark: SparkSession, folder: str, share: float = 0.0075, counters: int = 1000
) -> DataFrame:
    """Practice locations holding a large share of vendor rows, from mergeable
    Misra-Gries summaries.

    With 1,000 counters each estimate is at most n/1,001 below the truth, so
    every location above 1% of rows is reported (estimate above 0.9%) and none
    below 0.5% can pass the 0.75% threshold.
    """
    vendor = LinkRun.from_folder(spark, folder).vendor
    hh = heavy_hitters(vendor, "practice_location", counters)
    total = hh.agg(F.sum("total").alias("n"))
    est = hh.where(F.col("value").isNotNull()).groupBy("value").agg(F.sum("est").alias("est_rows"))
    return (
        est.withColumn("_one", F.lit(1))
        .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
        .where(F.col("est_rows") > F.col("n") * F.lit(share))
        .select(F.col("value").alias("practice_location"), F.col("est_rows").cast("bigint").alias("est_rows"))
    )


def sampled_match_rate(spark: SparkSession, folder: str, seed: int = 17) -> DataFrame:
    """Match rate over a Bernoulli sample of vendor rows.

    Each row enters with probability f = min(1, max(0.01, 2000 / n)),
    drawn from a hash of the row's identity; a sampled row is matched when
    its key is among the distinct user keys.
    """
    run = LinkRun.from_folder(spark, folder)
    n = run.vendor.count()
    f = min(1.0, max(0.01, 2000 / n)) if n else 1.0
    # A row's draw is a hash of its identity (page and position) and the
    # seed, so a recomputed task draws exactly the same rows.
    draw = F.pmod(F.xxhash64("page", "pos", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = run.vendor.where(draw < F.lit(f))
    keys = distinct_user_keys(run.linkable).withColumn("_hit", F.lit(True))
    flagged = salted_join(sample, keys, KEY_PAIRS, "left", split_right=False)
    return flagged.agg(
        F.count("*").alias("sampled_rows"),
        F.try_divide(F.count_if(F.col("_hit").isNotNull()), F.count("*")).cast("double").alias("match_rate"),
    )
