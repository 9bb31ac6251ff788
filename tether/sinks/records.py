"""The vendor_record upsert target and the incremental run's progress log."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tether.operators.responses import latest_state
from tether.sinks.versions import exists


def _snapshots(spark: SparkSession, path: str) -> list[int]:
    """Snapshot numbers present under ``path`` (folders v00001, v00002, ...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("v") and name[1:].isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[1:]))
    return sorted(out)


def read_vendor_record(spark: SparkSession, path: str) -> DataFrame | None:
    """The current vendor_record table: its newest complete snapshot."""
    snaps = _snapshots(spark, path)
    return spark.read.parquet(os.path.join(path, f"v{snaps[-1]:05d}")) if snaps else None


def merge_vendor_record(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Upsert vendor record versions keyed by id into the table at ``path``.

    New ids are inserted; an existing id's row is replaced only by a version
    served later (fetched_at, then page).  The merged table is written as a
    new snapshot folder, so readers never see a half-written table and
    merging the same input twice leaves the content unchanged.
    """
    current = read_vendor_record(spark, path)
    combined = updates if current is None else current.unionByName(updates.select(*current.columns))
    merged = latest_state(combined)
    snaps = _snapshots(spark, path)
    target = os.path.join(path, f"v{(snaps[-1] + 1 if snaps else 1):05d}")
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


PROGRESS_DDL = "since timestamp_ntz, until timestamp_ntz, rows bigint, load_time timestamp"


def last_until(spark: SparkSession, path: str) -> datetime.datetime | None:
    """Where the next incremental run starts: the latest ``until`` recorded."""
    if not exists(spark, path):
        return None
    return spark.read.schema(PROGRESS_DDL).parquet(path).agg(F.max("until").alias("u")).first()["u"]


def record_progress(
    spark: SparkSession, path: str, since, until, rows: int, load_time: datetime.datetime
) -> None:
    """Append one row describing an incremental run."""
    spark.createDataFrame([(since, until, rows, load_time)], PROGRESS_DDL).write.mode("append").parquet(path)
