"""Rows to JSON text with sorted camelCase keys, explicit nulls and date-only values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


# JSON keys of the enriched record's columns, as reports and exports write them.
JSON_KEYS = {
    "id": "id",
    "firstname": "firstName",
    "lastname": "lastName",
    "practice_location": "practiceLocation",
    "specialty": "specialty",
    "user_type_classification": "userTypeClassification",
    "last_active_date": "lastActiveDate",
    "active": "active",
    "user_id": "userId",
    "user_active": "userActive",
    "user_last_active_date": "userLastActiveDate",
}


def camel_case(name: str) -> str:
    """The JSON key of a column: practice_location -> practiceLocation."""
    if name in JSON_KEYS:
        return JSON_KEYS[name]
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def rows_to_json(columns: Iterable[str]) -> Column:
    """One JSON object per row, keys camelCase and sorted by code point.

    Nulls are written as null, dates as yyyy-MM-dd, flags as true/false and
    ids as numbers; text stays unescaped UTF-8 and never spans lines.
    """
    named = sorted((camel_case(c), c) for c in columns)
    return F.to_json(
        F.struct(*[F.col(c).alias(k) for k, c in named]),
        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"},
    )
