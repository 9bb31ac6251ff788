"""Defaults shared by the operators, and session helpers."""

from __future__ import annotations

import datetime
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The as-of date of the activity rule and its window: a date is active when it
# falls after AS_OF minus WINDOW_DAYS (2017-01-03 itself is inactive).
AS_OF = datetime.date(2017, 2, 2)
WINDOW_DAYS = 30

# Match key: (vendor column, user column) pairs compared exactly, null equal to null.
KEY_PAIRS = (
    ("firstname", "firstname"),
    ("lastname", "lastname"),
    ("practice_location", "location"),
    ("specialty", "specialty"),
)
VENDOR_KEY = tuple(v for v, _ in KEY_PAIRS)
USER_KEY = tuple(u for _, u in KEY_PAIRS)

# Text fields of a vendor record, in the API's order.
VENDOR_TEXT_FIELDS = (
    "firstname",
    "lastname",
    "practice_location",
    "specialty",
    "user_type_classification",
)

# Columns of an enriched (linked) row, the vendor_user table without its load time.
ENRICHED_COLUMNS = (
    "id",
    "firstname",
    "lastname",
    "practice_location",
    "specialty",
    "user_type_classification",
    "last_active_date",
    "active",
    "user_id",
    "user_active",
    "user_last_active_date",
)

# A match key is "hot" when more rows than this share it on one side; hot keys
# are split over several join tasks (see tether.operators.link).
HOT_KEY_ROWS = 100_000


def work_dir(spark: SparkSession) -> str:
    """Folder for tables a job writes to cut lineage or to hold streaming state.

    It is the session's ``spark.checkpoint.dir``, a folder every executor can
    reach.  Only a local-mode session without that setting gets a fresh local
    folder, which is then also made the SparkContext's checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="tether-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under work_dir for one table or stream of one run."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under work_dir and read back.

    Cuts the lineage: later jobs read the files instead of recomputing, also
    after an executor is lost, and the planner knows the table's size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
