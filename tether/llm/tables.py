"""Reading corpus tables, and column names that clash with none of a table's own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Each name, with underscores in front while ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def widened(df: DataFrame, *fields: tuple[str, T.DataType]) -> T.StructType:
    """The schema of ``df`` with further columns."""
    return T.StructType([*df.schema, *(T.StructField(name, kind) for name, kind in fields)])
