"""A key holding a third of both sides is split over many tasks, and the result stays exact."""

from __future__ import annotations

from pyspark.sql import functions as F

from tether.operators.link import salted_join


def test_hot_key_is_spread_and_exact(spark):
    n = 3000
    # Synthetic rows: every third row on each side carries the same key.
    left = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("k"),
        F.col("id").alias("page"),
        F.lit(0).alias("pos"),
    )
    right = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("j"),
        F.col("id").alias("user_id"),
    )
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_join(left, right, [("k", "j")], "left", hot_rows=100)
        per_task = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
        total = joined.count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    hot = n // 3
    # hot x hot pairs plus one row per cold left row (cold keys match themselves)
    assert total == hot * hot + (n - hot)
    busiest = max(r["count"] for r in per_task)
    assert busiest < 0.5 * total, (busiest, total)
