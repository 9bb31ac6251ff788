"""Approximate summaries that scale: heavy hitters, distinct counts, quantiles."""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Functions of this module run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: keep at most k counters, subtracting the (k+1)-th count."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def heavy_hitters(df: DataFrame, column: str, k: int = 1000) -> DataFrame:
    """Candidate frequent values with under-estimated counts, and the row total.

    Each task folds its Arrow batches into a Misra-Gries summary of at most k
    counters (exact counts per batch, then merged and reduced); the summaries
    are summed by value in Spark.  A value's estimate undercounts by at most
    n/(k+1) over the whole input, whatever the number of tasks.  Returns
    (value, est, total) rows; ``total`` is the task's row count on one row
    per task with null value, so callers can sum it.  Null values are not
    counted.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for b in batches:
            vals = b[column].dropna()
            total += len(vals)
            summary = _reduce(summary.add(vals.value_counts(), fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"value": summary.index.astype(object), "est": summary.values.astype("int64")})
        out["total"] = 0
        yield pd.concat(
            [out, pd.DataFrame({"value": [None], "est": [0], "total": [total]})], ignore_index=True
        )

    return df.select(column).mapInPandas(summarise, "value string, est bigint, total bigint")


def keyed_text(*cols: str) -> Column:
    """One text per combination of values, null kept distinct from any text."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
