"""Database tables over JDBC: the small practices table whole, the large users
table in parallel id ranges, of equal width or of equal size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def range_options(
    column: str = "id",
    lower: int = 0,
    upper: int = 1_000_000,
    num_partitions: int = 100,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """JDBC options for a read split into ``num_partitions`` ranges of ``column``.

    The bounds only set the stride: Spark's first range also takes values
    below ``lower`` and nulls, its last range values above ``upper``, so no
    row is lost or read twice.  Each range is fetched in batches of
    ``fetch_size`` rows.
    """
    return {
        "partitionColumn": column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(num_partitions),
        "fetchsize": str(fetch_size),
    }


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """A whole table as one unpartitioned scan (for small tables)."""
    return spark.read.format("jdbc").options(url=url, dbtable=table, **properties).load()


def read_in_id_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str = "id",
    lower: int = 0,
    upper: int = 1_000_000,
    num_partitions: int = 100,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A large table read by ``num_partitions`` parallel tasks, one id range each."""
    opts = range_options(column, lower, upper, num_partitions, fetch_size)
    return spark.read.format("jdbc").options(url=url, dbtable=table, **properties, **opts).load()


def balanced_ranges(rows: DataFrame, column: str = "id", ranges: int = 100) -> DataFrame:
    """Split ``column`` into at most ``ranges`` ranges holding nearly the same number of rows.

    Bounds are approximate quantiles, gathered as small summaries; each is off
    by a ten-thousandth of the rows at most, so a range holds at most 1.02 times
    its share and one row.  Counts are exact.  Returns [range_no (from 1),
    first_id, last_id, rows]; no range is empty and rows without a value are in none.
    """
    cuts = [k / ranges for k in range(1, ranges)]
    bounds = rows.agg(F.percentile_approx(column, cuts, 10_000).alias("b")).first()["b"] or []
    place = reduce(lambda n, b: n + (F.col(column) > b).cast("int"), sorted(set(bounds)), F.lit(0))
    found = rows.where(F.col(column).isNotNull()).groupBy(place.alias("place")).agg(
        F.min(column).alias("first_id"), F.max(column).alias("last_id"), F.count("*").alias("rows")
    )
    in_order = Window.orderBy("place")  # one row for each range
    return found.select(F.row_number().over(in_order).cast("long").alias("range_no"), "first_id", "last_id", "rows")


def range_predicates(ranges: DataFrame, column: str = "id") -> list[str]:
    """A WHERE clause for each range; together they hold every row once.

    Rows added since the ranges were drawn fall into them too: each range
    reaches up to the next, the first takes smaller values and nulls, the last
    larger ones.
    """
    firsts = [r["first_id"] for r in ranges.orderBy("range_no").select("first_id").collect()][1:]
    if not firsts:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(firsts, firsts[1:])]
    return [f"{column} < {firsts[0]} OR {column} IS NULL", *between, f"{column} >= {firsts[-1]}"]


def read_in_balanced_ranges(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], column: str = "id", ranges: int = 100, fetch_size: int = 10_000
) -> DataFrame:
    """A large table read by parallel tasks that get equally many rows, however its ids are spread.

    The ranges are drawn from a first read of the id column alone.
    """
    ids = read_in_id_ranges(spark, url, table, properties, column, num_partitions=ranges).select(column)
    where = range_predicates(balanced_ranges(ids, column, ranges), column)
    return spark.read.jdbc(url, table, predicates=where, properties={**properties, "fetchsize": str(fetch_size)})
