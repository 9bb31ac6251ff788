"""The vendor_user table as a series of loads, each in it once.

The table is a folder with one part per load, ``load=<load time>``.  A load's
rows are written to a hidden folder first and enter the table by one rename, so
readers see a load whole or not at all, and whatever an interrupted run leaves
behind stays invisible.  A side table beside it, ``<path>_loads``, has one row
for each finished load.  Repeating a load time adds nothing.

One run at a time may write to a table, and its file system must rename
folders atomically (HDFS, ABFS and local disks do).
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tether.functions.dates import wall_time
from tether.settings import ENRICHED_COLUMNS
from tether.sinks.versions import exists, folders, make_folder, move

TABLE_DDL = (
    "id bigint, firstname string, lastname string, practice_location string, specialty string, user_type_classification string, "
    "last_active_date date, active boolean, user_id bigint, user_active boolean, user_last_active_date date, create_date timestamp_ntz"
)
LEDGER_DDL = "create_date timestamp_ntz, row_count bigint, matches bigint"


def read_vendor_user(spark: SparkSession, path: str, load_time: datetime.datetime | None = None) -> DataFrame:
    """The table's rows with their part's name ``load``; with ``load_time`` only that load's, from its own files."""
    table = spark.read.schema(f"{TABLE_DDL}, load string").parquet(path)
    return table if load_time is None else table.where(F.col("load") == load_time.strftime("%Y-%m-%dT%H-%M-%S.%f"))


def _ledger(path: str) -> str:
    return f"{path.rstrip('/')}_loads"


def finished_loads(spark: SparkSession, path: str) -> DataFrame:
    """One row per finished load: create_date, row_count and matches (rows with a user)."""
    if not exists(spark, _ledger(path)):
        return spark.createDataFrame([], LEDGER_DDL)
    return spark.read.schema(LEDGER_DDL).parquet(_ledger(path)).distinct()


def _staging(spark: SparkSession, path: str) -> str:
    """A new hidden folder in the table."""
    make_folder(spark, path)
    return f"{path.rstrip('/')}/_adding-{uuid.uuid4().hex}"


def _part() -> Column:
    """The name of a row's load: its time, without colons."""
    return F.date_format("create_date", "yyyy-MM-dd'T'HH-mm-ss.SSSSSS").alias("load")


def add_loads(rows: DataFrame, path: str) -> None:
    """Add rows to the table as one load for each ``create_date``; loads it already holds stay as they are."""
    staged = _staging(rows.sparkSession, path)
    rows.select(*ENRICHED_COLUMNS, "create_date", _part()).write.partitionBy("load").parquet(staged)
    _admit(rows.sparkSession, staged, path)


def _admit(spark: SparkSession, staged: str, path: str) -> None:
    """Move staged loads into the table, unless it holds them, and list them."""
    present = folders(spark, path)
    for name in folders(spark, staged):
        if name.startswith("load=") and name not in present:
            move(spark, f"{staged}/{name}", f"{path.rstrip('/')}/{name}")
    # Also lists a load that an interrupted run added without listing it.
    listed = [r["load"] for r in finished_loads(spark, path).select(_part()).collect()]
    new = read_vendor_user(spark, path).where(~F.col("load").isin(listed)).groupBy("create_date")
    new.agg(F.count("*").alias("row_count"), F.count("user_id").alias("matches")).coalesce(1).write.mode("append").parquet(_ledger(path))


def stage_load(enriched: DataFrame, path: str, load_time: datetime.datetime) -> tuple[str, DataFrame]:
    """Write enriched rows where ``finish_load`` takes them from; return that folder and the rows read back.

    They are no part of the table yet, so they can be checked without another copy.
    """
    spark = enriched.sparkSession
    staged = _staging(spark, path)
    part = f"{staged}/load={load_time.strftime('%Y-%m-%dT%H-%M-%S.%f')}"
    enriched.select(*ENRICHED_COLUMNS, wall_time(load_time).alias("create_date")).write.parquet(part)
    return staged, spark.read.schema(TABLE_DDL).parquet(part).select(*ENRICHED_COLUMNS)


def finish_load(spark: SparkSession, staged: str, path: str, load_time: datetime.datetime) -> None:
    """Let the staged rows into the table as the load of ``load_time``, unless that load has finished before."""
    at = F.col("create_date") == wall_time(load_time)
    if finished_loads(spark, path).where(at).isEmpty():
        _admit(spark, staged, path)
        if finished_loads(spark, path).where(at).isEmpty():  # a load without rows
            spark.createDataFrame([(load_time, 0, 0)], LEDGER_DDL).write.mode("append").parquet(_ledger(path))


def add_load(enriched: DataFrame, path: str, load_time: datetime.datetime) -> None:
    """Add enriched rows, repeats kept, as the load of ``load_time``, unless that load has finished before."""
    spark = enriched.sparkSession
    if finished_loads(spark, path).where(F.col("create_date") == wall_time(load_time)).isEmpty():
        finish_load(spark, stage_load(enriched, path, load_time)[0], path, load_time)
