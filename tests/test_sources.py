"""The paged API source on local files, and JDBC range options.

The pages are made up for the tests and served from local files.
"""

from __future__ import annotations

import json
import math
import os

from pyspark.sql import functions as F

from tests.compare import normalized
from tether.operators.pages import VENDOR_COLUMNS, vendor_records
from tether.sources.database import balanced_ranges, range_options, range_predicates
from tether.sources.fetching import stream_pages
from tether.sources.vendor_api import HttpApi, land_pages


def write_pages(folder, pages):
    os.makedirs(folder, exist_ok=True)
    for n, users in pages.items():
        with open(os.path.join(folder, f"page_{n}.json"), "w") as f:
            json.dump({"page": n, "per_page": 2, "total_pages": str(max(pages)), "users": users}, f)


def test_land_pages_then_ingest(spark, scratch):
    site = os.path.join(scratch, "site")
    users = {
        0: [],
        1: [{"id": 1, "firstname": "Al", "lastname": "Bo", "practice_location": "x", "specialty": "derm",
             "user_type_classification": None, "last_active_date": "2017-1-4"}],
        2: [{"id": 2, "firstname": "Cy", "lastname": "Do", "practice_location": None,
             "last_active_date": "2016-12-30"}],
        4: [],
    }
    write_pages(site, users)
    landed = os.path.join(scratch, "landed")
    opts = {"url": "file://" + site + "/page_{page}.json", "retries": "2", "backoff": "0", "pages_per_task": "2"}
    land_pages(spark, opts, landed)
    log = spark.read.parquet(landed)
    by_page = {}
    for r in log.collect():
        by_page.setdefault(r["page"], []).append(r["status"])
    assert by_page[3] == [None, None] and by_page[1] == [200] and sorted(by_page) == [0, 1, 2, 3, 4]
    recs = vendor_records(log).select(*VENDOR_COLUMNS)
    assert normalized((r["page"], r["id"]) for r in recs.collect()) == normalized([(1, 1), (2, 2)])


def test_land_only_listed_pages(spark, scratch):
    site = os.path.join(scratch, "site")
    write_pages(site, {1: [], 2: [], 3: []})
    landed = os.path.join(scratch, "landed")
    land_pages(spark, {"url": "file://" + site + "/page_{page}.json", "pages": "2,3", "retries": "1"}, landed)
    assert sorted(r["page"] for r in spark.read.parquet(landed).collect()) == [2, 3]


def test_range_options():
    opts = range_options()
    assert opts == {
        "partitionColumn": "id", "lowerBound": "0", "upperBound": "1000000",
        "numPartitions": "100", "fetchsize": "10000",
    }


def test_balanced_ranges_hold_every_id_once(spark):
    ids = [*range(-50, 0), 0, *range(5_000_000, 5_001_000), *(k * k + (1 << 33) for k in range(700))]
    rows = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(5)
    found = balanced_ranges(rows).orderBy("range_no").collect()
    assert [r["range_no"] for r in found] == list(range(1, 101)) and sum(r["rows"] for r in found) == len(ids)
    assert max(r["rows"] for r in found) <= math.ceil(1.1 * len(ids) / 100)
    assert all(a["last_id"] < b["first_id"] for a, b in zip(found, found[1:]))
    where = range_predicates(balanced_ranges(rows))
    later = rows.union(spark.createDataFrame([(None,), (-(1 << 40),), (3,), (1 << 50,)], "id bigint"))  # added since
    hits = later.select(sum((F.coalesce(F.expr(w), F.lit(False)).cast("int") for w in where), F.lit(0)).alias("hits"))
    assert len(where) == 100 and hits.where("hits != 1").isEmpty()
    sizes = [later.where(w).count() for w in where[:3]]
    assert max(sizes) <= math.ceil(1.1 * len(ids) / 100) + 2


def test_balanced_ranges_of_small_and_empty_tables(spark):
    few = spark.createDataFrame([(7,), (7,), (9,), (None,)], "id bigint")
    assert [tuple(r) for r in balanced_ranges(few).orderBy("range_no").collect()] == [(1, 7, 7, 2), (2, 9, 9, 1)]
    assert balanced_ranges(few.where("id < 0")).isEmpty() and range_predicates(balanced_ranges(few.where("id < 0"))) == ["1 = 1"]


def test_page_stream_goes_on_after_a_restart(spark, scratch):
    site, out = os.path.join(scratch, "site"), os.path.join(scratch, "out")
    write_pages(site, {n: [] for n in (0, 1, 2, 4)})
    api = HttpApi("file://" + site + "/page_{page}.json", tasks=2)
    pages = lambda log: sorted((r["page"], r["status"]) for r in log.collect())
    first = [(0, 200), (1, 200), (2, 200), (3, None), (3, None), (4, 200)]
    assert pages(stream_pages(spark, api, out, attempts=2)) == first
    assert pages(stream_pages(spark, api, out, attempts=2)) == first
    write_pages(site, {n: [] for n in (1, 5, 6)})  # the API has grown
    assert pages(stream_pages(spark, api, out, attempts=2)) == first + [(5, 200), (6, 200)]
    # A run that stopped within a batch: the log has some of its responses, the checkpoint does not know.
    stopped = os.path.join(scratch, "stopped")
    spark.read.parquet(os.path.join(out, "vendor_page.parquet")).where("page in (0, 3, 5)").write.parquet(os.path.join(stopped, "vendor_page.parquet"))
    assert pages(stream_pages(spark, api, stopped, attempts=2)) == first + [(5, 200), (6, 200)]
