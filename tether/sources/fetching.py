"""Fetch pages of the vendor's API into a landed log, each response once.

An API is an object with ``last_page()``, the number of its last page or None,
and ``request(pages)``, which takes a table of page numbers with the attempts
made so far and returns the responses as (page, status, fetched_at, body).
``vendor_api.HttpApi`` is the one that asks over the network.
"""

from __future__ import annotations

import sys
import time

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tether.operators.responses import missing_pages
from tether.sinks.versions import make_folder

# The stream's readers run in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOG_DDL = "page bigint, status int, fetched_at timestamp_ntz, body string"


def fetch_pages(
    spark: SparkSession, api, path: str, last_page: int | None, attempts: int | None = None, wait: float = 0, first_page: int = 0
) -> DataFrame:
    """Request pages ``first_page`` to ``last_page`` until each answers 200; return those that never did.

    Works in rounds: each asks, in parallel, for all pages still open and
    appends the responses to the log at ``path``.  Every later step reads that
    log, and a run that was stopped goes on with the pages that it still lacks.
    A page is given up after ``attempts`` responses; fetching also ends when a
    round brings no response.  The second round starts after ``wait`` seconds,
    each later one after twice the time.

    Returns [page, attempts, last_status] of the pages without a 200.
    """
    make_folder(spark, path)
    log = lambda: spark.read.schema(LOG_DDL).parquet(path)
    landed, before = log().count(), -1
    while True:
        left = missing_pages(spark, log(), last_page).where(F.col("page") >= first_page)
        wanted = left if attempts is None else left.where(F.col("attempts") < attempts)
        if landed == before or wanted.isEmpty():
            return left
        if before >= 0 and wait:
            time.sleep(wait)
            wait *= 2
        api.request(wanted.select("page", "attempts")).write.mode("append").parquet(path)
        landed, before = log().count(), landed


class PageSpan(InputPartition):
    def __init__(self, first: int, end: int):
        super().__init__((first, end))
        self.first, self.end = first, end


class PageNumberReader(DataSourceStreamReader):
    """Page numbers up to the last advertised page; the offset is the next page."""

    def __init__(self, options: dict[str, str]):
        self.end = int(options["last_page"]) + 1

    def initialOffset(self) -> dict:
        return {"page": 0}

    def latestOffset(self) -> dict:
        return {"page": self.end}

    def partitions(self, start: dict, end: dict) -> list[PageSpan]:
        return [PageSpan(a, min(a + 10_000, end["page"])) for a in range(start["page"], end["page"], 10_000)]

    def read(self, partition: PageSpan):
        yield from ((page,) for page in range(partition.first, partition.end))


class PageNumbers(DataSource):
    """Streaming source of the vendor API's page numbers."""

    @classmethod
    def name(cls) -> str:
        return "vendor_page_numbers"

    def schema(self) -> str:
        return "page bigint"

    def streamReader(self, schema) -> PageNumberReader:
        return PageNumberReader(self.options)


def stream_pages(spark: SparkSession, api, out: str, attempts: int | None = None, wait: float = 0) -> DataFrame:
    """Fetch what the API advertises beyond the last run with the same ``out``; return all responses landed.

    A stream of page numbers whose checkpoint under ``out`` holds the next page.
    A batch cut short runs again after a restart, and asks only for the pages that
    the log ``out/vendor_page.parquet`` still lacks.
    """
    path, last = f"{out.rstrip('/')}/vendor_page.parquet", api.last_page()
    make_folder(spark, path)
    if last is not None:
        spark.dataSource.register(PageNumbers)

        def fetch(pages: DataFrame, batch: int) -> None:
            span = pages.agg(F.min("page").alias("first"), F.max("page").alias("last")).first()
            if span["last"] is not None:
                fetch_pages(spark, api, path, span["last"], attempts, wait, span["first"])

        pages = spark.readStream.format("vendor_page_numbers").option("last_page", last).load()
        stream = pages.writeStream.foreachBatch(fetch).option("checkpointLocation", f"{out.rstrip('/')}/_checkpoint")
        stream.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(LOG_DDL).parquet(path)
