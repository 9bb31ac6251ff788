"""Vendor API responses to typed records.

Every HTTP response of the vendor's paginated user API is landed as one row
(page, status, fetched_at, body).  A page is *used* once: its status-200
response with the earliest fetched_at.  Each element of the used body's
``users`` array becomes one vendor record.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tether.functions.dates import activity_flag, parse_ymd, require
from tether.settings import AS_OF, VENDOR_TEXT_FIELDS, WINDOW_DAYS

# The page envelope; records stay raw JSON text so that one faulty record
# cannot hide the rest of its page.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("total_pages", T.StringType()),
        T.StructField("users", T.ArrayType(T.StringType())),
    ]
)

# The seven fields of a vendor record that the link uses; others are ignored.
KNOWN_FIELDS = ("id",) + VENDOR_TEXT_FIELDS + ("last_active_date",)

RECORD_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in VENDOR_TEXT_FIELDS]
    + [T.StructField("last_active_date", T.StringType())]
)

VENDOR_COLUMNS = (
    "page",
    "id",
) + VENDOR_TEXT_FIELDS + ("last_active_date", "active")


def used_responses(vendor_page: DataFrame) -> DataFrame:
    """One row per page number with a status-200 response: the earliest one.

    Copies of a response share fetched_at, so ties pick identical bodies.
    One aggregation per page with map-side partial aggregation: each input
    split sends at most one candidate body per page through the shuffle,
    and the bodies are read once.
    """
    return (
        vendor_page.where(F.col("status") == 200)
        .groupBy("page")
        .agg(
            F.min("fetched_at").alias("fetched_at"),
            F.min_by("body", "fetched_at").alias("body"),
        )
    )


def holds_page() -> Column:
    """Whether a response's body is a JSON object with a users array."""
    return F.from_json("body", ENVELOPE_SCHEMA)["users"].isNotNull()


def page_envelopes(used: DataFrame, carry: tuple[str, ...] = (), strict: bool = True) -> DataFrame:
    """Decode each used body: page, fetched_at, total_pages and the raw records.

    A body that is not a JSON object holding a ``users`` array stops the job.
    ``total_pages`` may be a number or numeric text.
    """
    env = F.from_json("body", ENVELOPE_SCHEMA)
    decoded = used.select("page", "fetched_at", *carry, env.alias("env"))
    if not strict:
        return decoded.select(
            "page",
            "fetched_at",
            *carry,
            F.col("env.total_pages").try_cast("bigint").alias("total_pages"),
            F.col("env.users").alias("users"),
        )
    checked = decoded.where(
        require(
            F.col("env.users").isNotNull(),
            F.concat(
                F.lit("vendor page "),
                F.col("page").cast("string"),
                F.lit(": status-200 body is not a JSON object with a users array"),
            ),
        )
    )
    return checked.select(
        "page",
        "fetched_at",
        *carry,
        F.col("env.total_pages").try_cast("bigint").alias("total_pages"),
        F.col("env.users").alias("users"),
    )


# The same envelope with typed records: one parse of the body.  If any element
# is not an object or has a non-integer id, Spark nulls the whole array, and
# the page falls back to parsing its records one by one.
TYPED_ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("total_pages", T.StringType()),
        T.StructField("users", T.ArrayType(RECORD_SCHEMA)),
    ]
)


def typed_records(used: DataFrame, carry: tuple[str, ...] = (), keep_empty: bool = False) -> DataFrame:
    """One row per record of each used page: page, fetched_at, pos, r (typed struct).

    Most pages parse in one pass; a page whose records cannot all be typed in
    one pass is parsed record by record, so a faulty record only affects
    itself.  A body that is not a JSON object with a users array stops the
    job.  The check sits inside the exploded expression itself (coalesce
    evaluates each argument at most once, in order), so every body is parsed
    once and the check runs whenever the rows are counted.  The outer explode
    keeps Catalyst from adding a filter that would parse the body again; its
    placeholder rows for empty pages are dropped unless ``keep_empty``.
    """
    fast = F.from_json("body", TYPED_ENVELOPE_SCHEMA)["users"]
    slow = F.from_json("body", ENVELOPE_SCHEMA)["users"]
    records = F.coalesce(
        fast,
        F.transform(slow, lambda raw: F.from_json(raw, RECORD_SCHEMA)),
        F.raise_error(
            F.concat(
                F.lit("vendor page "),
                F.col("page").cast("string"),
                F.lit(": status-200 body is not a JSON object with a users array"),
            )
        ),
    )
    exploded = used.select("page", "fetched_at", *carry, F.posexplode_outer(records).alias("pos", "r"))
    return exploded if keep_empty else exploded.where(F.col("pos").isNotNull())


def raw_records(envelopes: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each used users array: page, fetched_at, pos, raw."""
    return envelopes.select(
        "page", "fetched_at", *carry, F.posexplode("users").alias("pos", "raw")
    )


def vendor_records(
    vendor_page: DataFrame,
    as_of: datetime.date = AS_OF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Typed vendor records with their activity flag.

    Columns: page, pos (0-based index in the page's array), fetched_at, id,
    the five text fields exactly as sent, last_active_date and active.  A
    missing, null or unreadable date stops the job, naming the record.
    Repeats are kept: a record served on two pages gives two rows.
    """
    return records_of_used(used_responses(vendor_page), as_of, days)


def records_of_used(
    used: DataFrame,
    as_of: datetime.date = AS_OF,
    days: int = WINDOW_DAYS,
    carry: tuple[str, ...] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """vendor_records for responses already chosen, one per page (page, fetched_at, body).

    Stateless, so a stream can apply it to the responses it accepts;
    ``carry`` names extra columns of ``used`` kept on every record.  With
    ``keep_empty`` a page without records gives one row whose pos is null.
    """
    recs = typed_records(used, carry, keep_empty)
    typed = recs.select(
        "page",
        "pos",
        "fetched_at",
        *carry,
        F.col("r.id").alias("id"),
        *[F.col(f"r.{f}").alias(f) for f in VENDOR_TEXT_FIELDS],
        F.col("r.last_active_date").alias("date_text"),
    )
    parsed = parse_ymd("date_text")
    checked = typed.where(
        require(
            parsed.isNotNull() | F.col("pos").isNull(),
            F.concat(
                F.lit("vendor record on page "),
                F.col("page").cast("string"),
                F.lit(" at position "),
                F.col("pos").cast("string"),
                F.lit(" has a missing or unreadable last_active_date: "),
                F.coalesce(F.col("date_text"), F.lit("null")),
            ),
        )
    )
    return checked.select(
        "page",
        "pos",
        "fetched_at",
        *carry,
        "id",
        *VENDOR_TEXT_FIELDS,
        parsed.alias("last_active_date"),
        activity_flag(parsed, as_of, days).alias("active"),
    )


def quarantine_reasons(used: DataFrame) -> DataFrame:
    """Faulty records of used pages, with the first reason each would stop ingestion.

    Columns: page, pos, reason, raw.  Reasons in order: not_object, id_missing
    (absent, null or not an integer), date_missing, date_unreadable.  A used
    body that is not a page at all is set aside whole, as reason not_page
    with a null pos and the body as raw.
    """
    envelopes = page_envelopes(used, ("body",), strict=False)
    not_pages = envelopes.where(F.col("users").isNull()).select(
        "page", F.lit(None).cast("int").alias("pos"), F.lit("not_page").alias("reason"), F.col("body").alias("raw")
    )
    recs = raw_records(envelopes.where(F.col("users").isNotNull()))
    r = F.from_json("raw", RECORD_SCHEMA)
    is_object = F.json_object_keys("raw").isNotNull()
    reason = (
        F.when(~is_object, F.lit("not_object"))
        .when(r["id"].isNull(), F.lit("id_missing"))
        .when(r["last_active_date"].isNull(), F.lit("date_missing"))
        .when(parse_ymd(r["last_active_date"]).isNull(), F.lit("date_unreadable"))
    )
    faulty = recs.select("page", "pos", reason.alias("reason"), "raw").where(F.col("reason").isNotNull())
    return faulty.unionByName(not_pages)


def lenient_vendor_records(
    envelopes: DataFrame, as_of: datetime.date = AS_OF, days: int = WINDOW_DAYS
) -> DataFrame:
    """Typed records of used pages minus the faulty ones, for a run that
    quarantines bad records instead of stopping."""
    recs = raw_records(envelopes)
    r = F.from_json("raw", RECORD_SCHEMA)
    parsed = parse_ymd(r["last_active_date"])
    ok = F.json_object_keys("raw").isNotNull() & r["id"].isNotNull() & parsed.isNotNull()
    return recs.where(ok).select(
        "page",
        "pos",
        "fetched_at",
        r["id"].alias("id"),
        *[r[f].alias(f) for f in VENDOR_TEXT_FIELDS],
        parsed.alias("last_active_date"),
        activity_flag(parsed, as_of, days).alias("active"),
    )


def field_audit(envelopes: DataFrame) -> DataFrame:
    """Per key name: whether it is known, and how many records carry it, hold
    null in it, or lack it.  Counts run over every record occurrence."""
    recs = raw_records(envelopes)
    as_map = F.from_json("raw", T.MapType(T.StringType(), T.StringType()))
    entries = recs.select(F.explode(as_map).alias("field", "value"))
    per_key = entries.groupBy("field").agg(
        F.count("*").alias("present"), F.count_if(F.col("value").isNull()).alias("nulls")
    )
    known = recs.sparkSession.createDataFrame(
        [(f,) for f in KNOWN_FIELDS], "field string"
    )
    records = recs.agg(F.count("*").alias("records"))
    keys = per_key.join(known, "field", "full")
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    return (
        keys.withColumn("_one", F.lit(1))
        .join(F.broadcast(records.withColumn("_one", F.lit(1))), "_one")
        .select(
            "field",
            F.col("field").isin(*KNOWN_FIELDS).alias("known"),
            F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
            F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
            (F.col("records") - F.coalesce("present", F.lit(0))).cast("bigint").alias("absent"),
        )
    )
