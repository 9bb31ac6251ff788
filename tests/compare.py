"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from pathlib import Path

TABLES = ("app_user", "user_practice", "vendor_page", "vendor_request", "vendor_user_load")


def duck_rows(folder: Path, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder / (t + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if hasattr(v, "__int__") and type(v).__name__ in ("Decimal", "int"):
        return int(v)
    return v


def _json(v):
    import json

    return None if v is None else tuple(json.loads(v).items())


def normalized(rows, json_cols=()):
    return Counter(
        tuple(_json(v) if i in json_cols else _norm(v) for i, v in enumerate(r)) for r in rows
    )


def assert_same(spark_df, folder: Path, sql: str):
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    json_cols = {i for i, c in enumerate(cols) if c == "json"}
    got = normalized((tuple(r) for r in spark_df.collect()), json_cols)
    want = normalized(expected, json_cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
