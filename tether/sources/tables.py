"""Landed copies of the inputs, one Parquet table per name in a folder."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (a ``name.parquet`` file or folder)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


@dataclass(frozen=True)
class Inputs:
    """The three inputs of a linking run."""

    practices: DataFrame
    users: DataFrame
    vendor_page: DataFrame


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """user_practice, app_user and vendor_page from one folder of landed tables."""
    return Inputs(
        practices=read_landed(spark, folder, "user_practice"),
        users=read_landed(spark, folder, "app_user"),
        vendor_page=read_landed(spark, folder, "vendor_page"),
    )
