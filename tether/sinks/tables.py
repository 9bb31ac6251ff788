"""Sinks for enriched rows and vendor records."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tether.functions.jsonrows import rows_to_json
from tether.settings import ENRICHED_COLUMNS
from tether.sinks.loads import add_load, read_vendor_user
from tether.sinks.versions import replace_text


def with_load_time(enriched: DataFrame, load_time: datetime.datetime) -> DataFrame:
    """The eleven enriched columns plus create_date, the same load time on every row."""
    return enriched.select(*ENRICHED_COLUMNS, F.lit(load_time).cast("timestamp").alias("create_date"))


def append_vendor_user(enriched: DataFrame, path: str, load_time: datetime.datetime) -> DataFrame:
    """Add enriched rows to the vendor_user table at ``path`` as one load; return the rows it holds for that load.

    Rows are loaded as they are: nothing is de-duplicated, no keys are
    created.  Run the constraint check first to see rows breaking the table's
    declared rules.  A load time that the table already holds adds nothing.
    """
    add_load(enriched, path, load_time)
    return with_load_time(read_vendor_user(enriched.sparkSession, path, load_time), load_time)


def append_vendor_user_jdbc(
    enriched: DataFrame, url: str, load_time: datetime.datetime, properties: dict[str, str], table: str = "vendor_user"
) -> None:
    """Append enriched rows to an existing database table over JDBC."""
    with_load_time(enriched, load_time).write.jdbc(url, table, mode="append", properties=properties)


def export_json_lines(enriched: DataFrame, path: str, compression: str = "none") -> str:
    """Write every enriched row as one JSON line under ``path``, replacing an earlier export."""
    replace_text(enriched.select(rows_to_json(ENRICHED_COLUMNS).alias("value")), path, compression)
    return path


def read_json_export(spark: SparkSession, path: str) -> DataFrame:
    """The export's lines, one ``json`` column."""
    return spark.read.text(path).withColumnRenamed("value", "json")
