"""The vendor's paginated user API as a Spark data source.

``spark.read.format("vendor_api")`` fetches pages on executors and returns
every HTTP response it receives, in the shape of the landed response log:
(page, status, fetched_at, body).  Failed attempts are kept as rows too, so
a landed log is a complete record of the ingest; tether.operators.pages
turns it into records.

Options:
  url            page URL template holding ``{page}``, such as
                 ``https://host/api/v1/users?page={page}``
  first_page     first page to fetch (default 0; 1 skips a page 0 that
                 repeats page 1)
  last_page      last page to fetch; when absent it is read once, on the
                 driver, from total_pages of ``first_page``'s response
  pages          comma-separated page numbers, instead of a range (to fetch
                 only the pages a stopped ingest still lacks)
  pages_per_task pages fetched by one task (default 20); also bounds the
                 number of concurrent requests
  timeout        seconds per request (default 30)
  retries        attempts per page until a status-200 response (default 3)
  backoff        seconds to wait before the second attempt, doubled after
                 each failure (default 1)
"""

from __future__ import annotations

import datetime
import http.client
import json
import sys
import time
import urllib.error
import urllib.request

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Readers run in Python workers; ship this module by value so the workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "page bigint, status int, fetched_at timestamp_ntz, body string"
ARROW_SCHEMA = pa.schema([("page", pa.int64()), ("status", pa.int32()), ("fetched_at", pa.timestamp("us")), ("body", pa.string())])


def fetch(url: str, timeout: float) -> tuple[int | None, str | None]:
    """One GET: (status, body); (None, None) when the request timed out or failed to connect."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException, UnicodeDecodeError):  # also cut-off and unreadable answers
        return None, None


def fetch_with_retries(url: str, page: int, timeout: float, retries: int, backoff: float):
    """Yield one row per attempt until a status-200 response or retries run out."""
    wait = backoff
    for attempt in range(max(1, retries)):
        status, body = fetch(url.format(page=page), timeout)
        yield (page, status, datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None), body)
        if status == 200:
            return
        if attempt + 1 < retries:
            time.sleep(wait)
            wait *= 2


class PageRange(InputPartition):
    def __init__(self, pages: list[int]):
        super().__init__(pages)
        self.pages = pages


class VendorApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.timeout = float(options.get("timeout", 30))
        self.retries = int(options.get("retries", 3))
        self.backoff = float(options.get("backoff", 1))
        self.per_task = int(options.get("pages_per_task", 20))
        if "pages" in options:
            self.page_list = [int(p) for p in options["pages"].split(",") if p.strip()]
        else:
            first = int(options.get("first_page", 0))
            last = options.get("last_page")
            last = int(last) if last is not None else self._advertised_last(first)
            self.page_list = list(range(first, last + 1))

    def _advertised_last(self, first: int) -> int:
        rows = list(fetch_with_retries(self.url, max(first, 1), self.timeout, self.retries, self.backoff))
        status, body = rows[-1][1], rows[-1][3]
        if status != 200:
            raise RuntimeError(f"cannot read total_pages: page {max(first, 1)} answered {status}")
        return int(json.loads(body)["total_pages"])

    def partitions(self):
        return [
            PageRange(self.page_list[i : i + self.per_task])
            for i in range(0, len(self.page_list), self.per_task)
        ]

    def read(self, partition):
        for page in partition.pages:
            yield from fetch_with_retries(self.url, page, self.timeout, self.retries, self.backoff)


class VendorApiSource(DataSource):
    """Spark data source for the vendor's paginated user API."""

    @classmethod
    def name(cls) -> str:
        return "vendor_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return VendorApiReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("vendor_api")`` available in this session."""
    spark.dataSource.register(VendorApiSource)


class HttpApi:
    """The vendor's API over HTTP, asked page by page inside Spark tasks.

    ``url`` holds ``{page}``.  ``tasks`` bounds the requests under way at once.
    Every request gives one response; its status is null when it timed out.
    """

    def __init__(self, url: str, timeout: float = 30, tasks: int = 50):
        self.url, self.timeout, self.tasks = url, timeout, tasks

    def last_page(self, attempts: int = 3) -> int:
        """The page count that the API advertises."""
        for _ in range(attempts):
            status, body = fetch(self.url.format(page=1), self.timeout)
            if status == 200:
                return int(json.loads(body)["total_pages"])
        raise RuntimeError(f"cannot read total_pages: page 1 answered {status}")

    def request(self, pages: DataFrame) -> DataFrame:
        url, timeout = self.url, self.timeout

        def ask(batches):
            for batch in batches:
                for page in batch["page"].to_pylist():
                    status, body = fetch(url.format(page=page), timeout)
                    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
                    yield pa.RecordBatch.from_pylist([{"page": page, "status": status, "fetched_at": now, "body": body}], ARROW_SCHEMA)

        return pages.select("page").repartition(self.tasks).mapInArrow(ask, SCHEMA)


def land_pages(spark, options: dict[str, str], path: str) -> None:
    """Fetch pages and append every response to the landed log at ``path``.

    Writing the log first gives every later action the same responses: the
    API is read once per run, never again on a retry or a second action.
    """
    register(spark)
    spark.read.format("vendor_api").options(**options).load().write.mode("append").parquet(path)
