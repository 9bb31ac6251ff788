"""Reports over a linking run: the eight counts, stage counts, sample and load rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tether.functions.jsonrows import rows_to_json
from tether.operators.link import key_level_link, no_undated_matches
from tether.settings import ENRICHED_COLUMNS

SUMMARY_COLUMNS = (
    "total_users",
    "total_vendor_users",
    "total_enriched",
    "total_matches",
    "matches_vendor_active",
    "matches_vendor_inactive",
    "matches_db_active",
    "matches_db_inactive",
)


def _zeros(names, keep):
    return [F.col(n) if n == keep else F.lit(0).cast("bigint").alias(n) for n in names]


def match_summary(users: DataFrame, vendor: DataFrame, user_ref: DataFrame) -> DataFrame:
    """The eight counts of a run, in one row, without materialising pairs.

    Both sides are reduced to one row per match key, so a key shared by m
    vendor rows and n users contributes m*n matches and m*max(n, 1) enriched
    rows by arithmetic.  total_users counts every users row, linkable or not.
    The two inputs meet in one aggregation over a union, with no join of
    one-row tables.
    """
    kl = key_level_link(vendor, user_ref).where(no_undated_matches())
    nv, na, nu, nua = (F.col(c) for c in ("vendor_rows", "active_vendor_rows", "users", "active_users"))
    per_key = kl.select(
        F.lit(0).cast("bigint").alias("total_users"),
        nv.alias("total_vendor_users"),
        (nv * F.greatest(nu, F.lit(1))).alias("total_enriched"),
        (nv * nu).alias("total_matches"),
        (na * nu).alias("matches_vendor_active"),
        ((nv - na) * nu).alias("matches_vendor_inactive"),
        (nv * nua).alias("matches_db_active"),
        (nv * (nu - nua)).alias("matches_db_inactive"),
    )
    per_user = users.select(F.lit(1).cast("bigint").alias("total_users"), *_zeros(SUMMARY_COLUMNS[1:], None))
    both = per_user.unionByName(per_key)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMARY_COLUMNS])


STAGES = ("practices", "users", "joined_users", "vendor_users", "enriched")


def link_counts() -> list[Column]:
    """The summary's counts over linked rows, for an aggregation or to observe while the rows are written."""
    matched = F.col("user_id").isNotNull()
    vendor_active, user_active = (F.coalesce(c, F.lit(False)) for c in ("active", "user_active"))
    return [
        F.count("*").alias("total_enriched"),
        F.count_if(matched).alias("total_matches"),
        F.count_if(matched & vendor_active).alias("matches_vendor_active"),
        F.count_if(matched & ~vendor_active).alias("matches_vendor_inactive"),
        F.count_if(matched & user_active).alias("matches_db_active"),
        F.count_if(matched & ~user_active).alias("matches_db_inactive"),
    ]


def stage_counts(
    practices: DataFrame, users: DataFrame, joined: DataFrame, vendor: DataFrame, user_ref: DataFrame
) -> DataFrame:
    """Row counts at the five stages of a run, one row per stage.

    Enriched rows are counted from per-key counts (m vendor rows and n users
    give m*max(n, 1)), so the link is never materialised.
    """
    kl = key_level_link(vendor, user_ref).where(no_undated_matches())
    per_key = kl.select(
        F.explode(
            F.array(
                F.struct(F.lit("vendor_users").alias("stage"), F.col("vendor_rows").alias("n")),
                F.struct(
                    F.lit("enriched").alias("stage"),
                    (F.col("vendor_rows") * F.greatest(F.col("users"), F.lit(1))).alias("n"),
                ),
            )
        ).alias("s")
    ).select("s.stage", F.col("s.n").cast("bigint").alias("n"))
    tall = (
        practices.select(F.lit("practices").alias("stage"), F.lit(1).cast("bigint").alias("n"))
        .unionByName(users.select(F.lit("users").alias("stage"), F.lit(1).cast("bigint").alias("n")))
        .unionByName(joined.select(F.lit("joined_users").alias("stage"), F.lit(1).cast("bigint").alias("n")))
        .unionByName(per_key)
    )
    counted = tall.groupBy("stage").agg(F.sum("n").cast("bigint").alias("row_count"))
    # Stages with no rows at all still get a row with 0.
    names = users.sparkSession.createDataFrame([(s, i) for i, s in enumerate(STAGES)], "stage string, ord int")
    return (
        F.broadcast(names)
        .join(counted, "stage", "left")
        .select("stage", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


def matched_rows(enriched: DataFrame) -> DataFrame:
    """Linked rows only; user id 0 counts as a match."""
    return enriched.where(F.col("user_id").isNotNull())


def activity_filter(df: DataFrame, column: str = "active", active: bool = True) -> DataFrame:
    """Rows whose flag is true (active) or not true (inactive: false or null)."""
    flag = F.col(column).eqNullSafe(True)
    return df.where(flag if active else ~flag)


def sample_matches(enriched: DataFrame, n: int = 10) -> DataFrame:
    """The first n matched rows by id, user_id and JSON text (null ids last), each as a JSON object.

    A top-n report: Spark keeps n rows per task and merges them, never
    sorting the whole table.
    """
    m = matched_rows(enriched).select("id", "user_id", rows_to_json(ENRICHED_COLUMNS).alias("json"))
    return m.orderBy(F.asc_nulls_last("id"), F.asc_nulls_last("user_id"), "json").limit(n)


def first_matches(vendor: DataFrame, user_ref: DataFrame, n: int = 10) -> DataFrame:
    """sample_matches without pairing every matched row.

    Sorted by id (nulls last), then user_id, the first n pairs can only come
    from the matched vendor rows with the n smallest ids (all rows tied at
    the last of those ids included), each paired with the n smallest user
    ids of its key.  Only those candidates are paired and rendered; rank
    limits run inside each map task before their shuffles.
    """
    from pyspark.sql import Window

    from tether.operators.link import no_undated_matches, salted_join, vendor_match_counts
    from tether.settings import KEY_PAIRS

    counted = vendor_match_counts(vendor, user_ref).where(F.col("matches") > 0).where(
        no_undated_matches("undated_matches")
    )
    firsts = counted.select("id").orderBy(F.asc_nulls_last("id")).limit(n)
    cut = firsts.agg(F.max("id").alias("_cut"), (F.count_if(F.col("id").isNull()) > 0).alias("_nulls"))
    # A global aggregate is one row, so broadcasting it is bounded.
    rows = counted.withColumn("_one", F.lit(1)).join(F.broadcast(cut.withColumn("_one", F.lit(1))), "_one").where(
        (F.col("id") <= F.col("_cut")) | (F.col("_nulls") & F.col("id").isNull())
    ).drop("_one", "_cut", "_nulls", "matches", "active_matches", "undated_matches")
    w = Window.partitionBy("firstname", "lastname", "location", "specialty").orderBy("user_id")
    users = user_ref.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
    pairs = salted_join(rows, users, KEY_PAIRS, "inner", hot_rows=None)
    return sample_matches(pairs.select(*ENRICHED_COLUMNS), n)


# Declared limits of the vendor_user table: text columns and their maximum length.
TEXT_LIMITS = (
    ("firstname", 255),
    ("lastname", 255),
    ("practice_location", 255),
    ("specialty", 50),
    ("user_type_classification", 50),
)
INT_MIN, INT_MAX = -2147483648, 2147483647
RULES = (
    "null_id",
    "repeated_id",
    "unknown_user_id",
    "id_out_of_range",
    "user_id_out_of_range",
) + tuple(f"{c}_too_long" for c, _ in TEXT_LIMITS)


def _out_of_range(c: str) -> Column:
    return F.col(c).isNotNull() & ((F.col(c) < INT_MIN) | (F.col(c) > INT_MAX))


def broken_rules() -> Column:
    """Names of the declared rules that a row breaks on its own: null id, id ranges and text lengths."""
    rules = {"null_id": F.col("id").isNull(), "id_out_of_range": _out_of_range("id"), "user_id_out_of_range": _out_of_range("user_id")}
    rules |= {f"{c}_too_long": F.char_length(c) > n for c, n in TEXT_LIMITS}
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def constraint_check(enriched: DataFrame, users: DataFrame) -> DataFrame:
    """Rows that would break the vendor_user table's rules, counted per rule.

    Ten rows, one per rule.  A row breaking several rules counts under each.
    One aggregation per id (partial, map-side) yields the row rules and the
    rows whose id repeats; rows with an unknown user id come from row counts
    per linked user id, anti-joined with the users table.
    """
    flags = [c for c in RULES if c not in ("repeated_id", "unknown_user_id")]
    row_rules = enriched.select(
        "id",
        F.col("id").isNull().alias("null_id"),
        _out_of_range("id").alias("id_out_of_range"),
        _out_of_range("user_id").alias("user_id_out_of_range"),
        *[(F.char_length(c) > n).alias(f"{c}_too_long") for c, n in TEXT_LIMITS],
    )
    per_id = row_rules.groupBy("id").agg(
        F.count("*").alias("_n"), *[F.count_if(F.col(c)).alias(c) for c in flags]
    )
    totals = per_id.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in flags],
        F.coalesce(F.sum(F.when(F.col("id").isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias(
            "repeated_id"
        ),
    )
    known = users.select(F.col("id").alias("_uid"))
    # Rows per linked user id (pre-aggregated), then those naming no user.
    linked = enriched.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").alias("_rows"))
    unknown = linked.join(known, linked["user_id"] == known["_uid"], "left_anti").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("unknown_user_id")
    )
    # Both sides are single-row aggregates.
    one_row = totals.withColumn("_one", F.lit(1)).join(F.broadcast(unknown.withColumn("_one", F.lit(1))), "_one")
    stacked = ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in RULES)
    return one_row.selectExpr(f"stack({len(RULES)}, {stacked}) AS (rule, violations)")


def constraint_check_by_counts(vendor: DataFrame, user_ref: DataFrame, users: DataFrame) -> DataFrame:
    """constraint_check of the link of ``vendor`` and ``user_ref``, without pairing rows.

    A vendor row matching k users yields max(k, 1) linked rows, so rules on
    vendor columns count rows weighted by that; a user appears on as many
    linked rows as there are vendor rows with its key, so rules on user ids
    count users weighted by that.  Only per-row and per-key counts move.
    """
    from tether.operators.link import salted_join, vendor_match_counts
    from tether.settings import KEY_PAIRS

    counted = vendor_match_counts(vendor, user_ref).withColumn("_w", F.greatest(F.col("matches"), F.lit(1)))

    def weighted(cond):
        return F.sum(F.when(cond, F.col("_w")).otherwise(F.lit(0)))

    per_id = counted.groupBy("id").agg(
        F.sum("_w").alias("_n"),
        weighted(F.col("id").isNull()).alias("null_id"),
        weighted(_out_of_range("id")).alias("id_out_of_range"),
        *[weighted(F.char_length(c) > n).alias(f"{c}_too_long") for c, n in TEXT_LIMITS],
    )
    vendor_side = per_id.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("null_id", "id_out_of_range")],
        *[F.coalesce(F.sum(f"{c}_too_long"), F.lit(0)).alias(f"{c}_too_long") for c, _ in TEXT_LIMITS],
        F.coalesce(F.sum(F.when(F.col("id").isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias(
            "repeated_id"
        ),
    )
    vendor_keys = vendor.groupBy(*[a for a, _ in KEY_PAIRS]).agg(F.count("*").alias("_rows"))
    known = users.select(F.col("id").alias("_uid"))
    flagged = user_ref.select(
        "firstname", "lastname", "location", "specialty", "user_id",
        _out_of_range("user_id").alias("_far"),
    ).join(known, F.col("user_id") == known["_uid"], "left").withColumn("_unknown", F.col("_uid").isNull())
    per_user = salted_join(
        flagged.drop("_uid"), vendor_keys, [(u, v) for v, u in KEY_PAIRS], "inner", split_right=False
    )
    user_side = per_user.agg(
        F.coalesce(F.sum(F.when(F.col("_unknown"), F.col("_rows"))), F.lit(0)).alias("unknown_user_id"),
        F.coalesce(F.sum(F.when(F.col("_far"), F.col("_rows"))), F.lit(0)).alias("user_id_out_of_range"),
    )
    # Both sides are single-row aggregates.
    one_row = vendor_side.withColumn("_one", F.lit(1)).join(F.broadcast(user_side.withColumn("_one", F.lit(1))), "_one")
    stacked = ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in RULES)
    return one_row.selectExpr(f"stack({len(RULES)}, {stacked}) AS (rule, violations)")
