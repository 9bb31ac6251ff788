"""Reviews of a link: what failed to match, what matched too often, and why."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tether.functions.dates import activity_flag, cutoff_date
from tether.functions.text import deletion_variants, fold_text
from tether.operators.link import key_level_link, no_undated_matches, salted_join, vendor_match_counts
from tether.settings import KEY_PAIRS, VENDOR_KEY

USER_KEY_COLS = ("firstname", "lastname", "location", "specialty")


def distinct_user_keys(user_ref: DataFrame) -> DataFrame:
    return user_ref.select(*USER_KEY_COLS).distinct()


def distinct_vendor_keys(vendor: DataFrame) -> DataFrame:
    return vendor.select(*VENDOR_KEY).distinct()


def unmatched_vendor(vendor: DataFrame, user_ref: DataFrame) -> DataFrame:
    """Vendor rows matching no user (an anti join against the distinct user keys)."""
    return salted_join(vendor, distinct_user_keys(user_ref), KEY_PAIRS, "left_anti")


def unmatched_users(user_ref: DataFrame, vendor: DataFrame) -> DataFrame:
    """Linkable users no vendor row matches: id, practice_id, location."""
    pairs = [(u, v) for v, u in KEY_PAIRS]
    anti = salted_join(user_ref, distinct_vendor_keys(vendor), pairs, "left_anti")
    return anti.select(F.col("user_id").alias("id"), "practice_id", "location")


def multi_match(vendor: DataFrame, user_ref: DataFrame, at_least: int = 2) -> DataFrame:
    """Vendor ids whose rows match at least ``at_least`` distinct users.

    A user has one key, so the distinct users of an id are the sum of the
    user counts of its distinct keys: no pair is materialised.
    """
    ids = vendor.where(F.col("id").isNotNull()).select("id", *VENDOR_KEY).distinct()
    counts = user_ref.groupBy(*USER_KEY_COLS).agg(
        F.count("*").alias("users"), F.min("user_id").alias("lo"), F.max("user_id").alias("hi")
    )
    per_key = salted_join(ids, counts, KEY_PAIRS, "inner", split_right=False)
    return (
        per_key.groupBy("id")
        .agg(
            F.sum("users").cast("bigint").alias("matched_users"),
            F.min("lo").alias("min_user_id"),
            F.max("hi").alias("max_user_id"),
        )
        .where(F.col("matched_users") >= at_least)
    )


def ambiguous_keys(joined: DataFrame) -> DataFrame:
    """Match keys shared by at least two linkable users."""
    return (
        joined.groupBy(*USER_KEY_COLS)
        .agg(F.count("*").alias("users"), F.min("id").alias("min_user_id"))
        .where(F.col("users") >= 2)
    )


def null_key_links(enriched: DataFrame) -> DataFrame:
    """Matched rows made through a null key part, with how many parts are null."""
    n = sum(F.col(c).isNull().cast("int") for c in VENDOR_KEY)
    return (
        enriched.where(F.col("user_id").isNotNull())
        .select("id", "user_id", n.cast("int").alias("null_parts"))
        .where(F.col("null_parts") > 0)
    )


def fanout_histogram(vendor: DataFrame, user_ref: DataFrame) -> DataFrame:
    """Vendor rows per number of users matched (0 included), from per-key counts."""
    kl = key_level_link(vendor, user_ref)
    return (
        kl.groupBy(F.col("users").cast("bigint").alias("matches"))
        .agg(F.sum("vendor_rows").cast("bigint").alias("vendor_rows"))
    )


def activity_agreement(vendor: DataFrame, user_ref: DataFrame) -> DataFrame:
    """Matched pairs per (vendor active, database active) cell; four rows, zeros kept."""
    kl = key_level_link(vendor, user_ref).where(no_undated_matches())
    va, vn = F.col("active_vendor_rows"), F.col("vendor_rows") - F.col("active_vendor_rows")
    ua, un = F.col("active_users"), F.col("users") - F.col("active_users")
    cells = kl.agg(
        F.sum(va * ua).alias("tt"), F.sum(va * un).alias("tf"),
        F.sum(vn * ua).alias("ft"), F.sum(vn * un).alias("ff"),
    )
    return cells.selectExpr(
        "stack(4, true, true, tt, true, false, tf, false, true, ft, false, false, ff) AS (vendor_active, db_active, pairs)"
    ).select("vendor_active", "db_active", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"))


def activity_disagreements(enriched: DataFrame) -> DataFrame:
    """Matched pairs active on exactly one side, with both dates and their gap in days."""
    return enriched.where(
        F.col("user_id").isNotNull() & (F.col("active") != F.col("user_active"))
    ).select(
        "id", "user_id", "last_active_date", "user_last_active_date", "active", "user_active",
        F.datediff("last_active_date", "user_last_active_date").cast("int").alias("gap_days"),
    )


def gap_seconds(enriched_with_ts: DataFrame) -> DataFrame:
    """Matched pairs with the absolute gap in whole seconds between the vendor
    date at midnight and the user's full last-active timestamp."""
    vendor_midnight = F.col("last_active_date").cast("timestamp_ntz")
    diff = F.timestamp_diff("SECOND", vendor_midnight, F.col("user_last_active_at"))
    return enriched_with_ts.where(F.col("user_id").isNotNull()).select(
        "id", "user_id", F.abs(diff).cast("bigint").alias("gap_seconds")
    )


def folded(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select("*", *[fold_text(F.col(c)).alias(f"_f_{c}") for c in cols])


def near_misses(vendor: DataFrame, user_ref: DataFrame) -> DataFrame:
    """Unmatched vendor rows equal to users after trimming, NFC and case folding."""
    unmatched = folded(unmatched_vendor(vendor, user_ref), VENDOR_KEY)
    # Folding runs in Python; the folded users are checkpointed so the hot-key
    # count and the join read them instead of folding twice.
    users = folded(user_ref.select("user_id", *USER_KEY_COLS), USER_KEY_COLS).select(
        "user_id", *[F.col(f"_f_{c}").alias(f"_g_{c}") for c in USER_KEY_COLS]
    ).checkpoint()
    pairs = [(f"_f_{v}", f"_g_{u}") for v, u in KEY_PAIRS]
    return salted_join(unmatched, users, pairs, "inner").select("page", "id", "user_id")


def one_edit_links(vendor: DataFrame, user_ref: DataFrame) -> DataFrame:
    """Unmatched vendor rows whose last name is one edit from a user's, other parts equal.

    Candidates come from an equi-join on the three other parts plus a shared
    one-deletion variant of the last name, then are verified with the exact
    edit distance; no pair outside a shared variant is ever compared.
    """
    three = [("firstname", "firstname"), ("practice_location", "location"), ("specialty", "specialty")]
    # Used three times below; checkpointed so the pages are parsed once.
    unmatched = unmatched_vendor(vendor, user_ref).where(F.col("lastname").isNotNull()).checkpoint()
    named_users = user_ref.where(F.col("lastname").isNotNull())
    # Only rows whose other three parts occur on the other side can pair up;
    # both sides are cut down by semi joins on distinct keys before the
    # variants multiply them.
    user_three = named_users.select("firstname", "location", "specialty").distinct()
    vendor_three = unmatched.select("firstname", "practice_location", "specialty").distinct()
    unmatched = salted_join(unmatched, user_three, three, "left_semi")
    named_users = salted_join(named_users, vendor_three, [(b, a) for a, b in three], "left_semi")
    v = unmatched.select(
        "page", "pos", "id", "firstname", "practice_location", "specialty",
        F.col("lastname").alias("vendor_lastname"),
        F.explode(deletion_variants("lastname")).alias("_v"),
    ).select("*", F.col("_v.variant").alias("_variant"), F.col("_v.pos").alias("_vpos")).drop("_v")
    u = named_users.select(
        "user_id", "firstname", "location", "specialty",
        F.col("lastname").alias("user_lastname"),
        F.explode(deletion_variants("lastname")).alias("_w"),
    ).select("*", F.col("_w.variant").alias("_uvariant"), F.col("_w.pos").alias("_upos")).drop("_w")
    pairs = [("firstname", "firstname"), ("practice_location", "location"), ("specialty", "specialty"), ("_variant", "_uvariant")]
    # Explodes hide the sides' real size from the planner: shuffle, never broadcast.
    cand = salted_join(v, u, pairs, "inner", right_id=("user_id", "_upos"), strategy="merge")
    verified = cand.where(F.levenshtein("vendor_lastname", "user_lastname") == 1)
    return verified.select("page", "pos", "id", "user_id", "vendor_lastname", "user_lastname").dropDuplicates(
        ["page", "pos", "user_id"]
    ).drop("pos")


def vocabulary(parts: Sequence[tuple[DataFrame, str, str]], value_name: str) -> DataFrame:
    """Distinct values over several sources, one count column per source.

    ``parts`` holds (DataFrame, value column, count name).  Built as one
    aggregation over a union, so null forms a group of its own and each
    source is pre-aggregated map-side.
    """
    names = [n for _, _, n in parts]
    tall = None
    for df, col, name in parts:
        piece = df.select(
            F.col(col).alias(value_name),
            *[F.lit(1 if n == name else 0).cast("bigint").alias(n) for n in names],
        )
        tall = piece if tall is None else tall.unionByName(piece)
    return tall.groupBy(value_name).agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


def match_rate_by(vendor: DataFrame, user_ref: DataFrame, column: str) -> DataFrame:
    """Share of vendor rows with at least one match, per value of ``column``."""
    extra = [] if column in VENDOR_KEY else [column]
    kl = key_level_link(vendor, user_ref, extra=extra)
    return (
        kl.groupBy(column)
        .agg(
            F.sum("vendor_rows").cast("bigint").alias("vendor_rows"),
            F.sum(F.when(F.col("users") > 0, F.col("vendor_rows")).otherwise(0)).cast("bigint").alias("matched_rows"),
        )
        .withColumn("match_rate", F.col("matched_rows") / F.col("vendor_rows"))
    )


def top_k(df: DataFrame, order: Sequence, k: int) -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank (a top-k report)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def practice_coverage(user_ref: DataFrame, vendor: DataFrame) -> DataFrame:
    """Per practice: linkable users, those some vendor row reaches, and the share."""
    pairs = [(u, v) for v, u in KEY_PAIRS]
    keys = distinct_vendor_keys(vendor).withColumn("_reached", F.lit(True))
    flagged = salted_join(user_ref, keys, pairs, "left", split_right=False)
    return (
        flagged.groupBy("practice_id")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("_reached").isNotNull()).alias("linked_users"),
        )
        .withColumn("coverage", F.col("linked_users") / F.col("users"))
    )


def duplicate_targets(vendor: DataFrame, user_ref: DataFrame) -> DataFrame:
    """Vendor ids taking more than one vendor_user row, without materialising pairs.

    An id's rows are the sum over its vendor rows of max(k, 1), k being the
    users of the row's key; its distinct users are the sum of the user
    counts of its distinct keys (a user has one key).
    """
    counted = vendor_match_counts(vendor.where(F.col("id").isNotNull()), user_ref)
    rows = counted.groupBy("id").agg(
        F.sum(F.greatest(F.col("matches"), F.lit(1))).cast("bigint").alias("rows"),
        F.count("*").alias("_occ"),
    )
    users = multi_match(vendor, user_ref, at_least=1).select("id", F.col("matched_users").alias("distinct_users"))
    return (
        rows.where(F.col("rows") > 1)
        .join(users, "id", "left")
        .select(
            "id",
            "rows",
            F.coalesce("distinct_users", F.lit(0)).cast("bigint").alias("distinct_users"),
            (F.col("_occ") > 1).alias("from_repeats"),
        )
    )


def _first_users(user_ref: DataFrame, n: int) -> DataFrame:
    """The n smallest user ids of every user key (rank limited map-side)."""
    w = Window.partitionBy(*USER_KEY_COLS).orderBy("user_id")
    return (
        user_ref.select(*USER_KEY_COLS, "user_id")
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
        .drop("_r")
    )


def stratified_sample(vendor: DataFrame, user_ref: DataFrame, per_group: int = 3) -> DataFrame:
    """The ``per_group`` smallest (id, user_id) matched pairs of every vendor specialty.

    The smallest pairs of a specialty can only involve its ``per_group``
    smallest matched vendor ids, each with the ``per_group`` smallest users
    of its keys, so only those candidates are paired; every rank limit is
    applied inside each map task before its shuffle.
    """
    matched = vendor_match_counts(vendor, user_ref).where(F.col("matches") > 0)
    ids = matched.select("specialty", "id").distinct()
    w_ids = Window.partitionBy("specialty").orderBy(F.asc_nulls_last("id"))
    first_ids = ids.withColumn("_r", F.row_number().over(w_ids)).where(F.col("_r") <= per_group).drop("_r")
    rows = matched.join(
        first_ids,
        [matched["id"].eqNullSafe(first_ids["id"]), matched["specialty"].eqNullSafe(first_ids["specialty"])],
        "left_semi",
    )
    keyed = rows.select("id", *VENDOR_KEY).distinct()
    pairs = salted_join(keyed, _first_users(user_ref, per_group), KEY_PAIRS, "inner", hot_rows=None)
    triples = pairs.select("specialty", "id", "user_id").distinct()
    w = Window.partitionBy("specialty").orderBy(F.asc_nulls_last("id"), "user_id")
    return (
        triples.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= per_group)
        .select("specialty", "rank", "id", "user_id")
    )


def as_of_sweep(
    vendor: DataFrame, user_ref: DataFrame, dates: Sequence[datetime.date], days: int
) -> DataFrame:
    """Activity counts for each as-of date: vendor rows, linkable users, and
    matched pairs active on both sides, from per-key counts."""
    def flags(date_col):
        return [
            F.count_if(F.col(date_col) > F.lit(cutoff_date(d, days))).alias(f"_a{i}")
            for i, d in enumerate(dates)
        ]

    vk = vendor.groupBy(*VENDOR_KEY).agg(*flags("last_active_date"))
    uk = user_ref.groupBy(*USER_KEY_COLS).agg(*flags("user_last_active_date"))
    uk = uk.select(*USER_KEY_COLS, *[F.col(f"_a{i}").alias(f"_b{i}") for i in range(len(dates))])
    # Every vendor key once (left join), so vendor totals and pair products
    # come from one pass over the vendor side; user totals need every user key.
    both = salted_join(vk, uk, KEY_PAIRS, "left", hot_rows=None)
    n = len(dates)
    tvb = both.agg(
        *[F.sum(f"_a{i}").alias(f"v{i}") for i in range(n)],
        *[F.sum(F.col(f"_a{i}") * F.col(f"_b{i}")).alias(f"b{i}") for i in range(n)],
    )
    tu = uk.agg(*[F.sum(f"_b{i}").alias(f"u{i}") for i in range(n)])
    one = tvb.withColumn("_one", F.lit(1)).join(F.broadcast(tu.withColumn("_one", F.lit(1))), "_one")
    stacked = ", ".join(
        f"DATE'{d.isoformat()}', v{i}, u{i}, b{i}" for i, d in enumerate(dates)
    )
    return one.selectExpr(f"stack({n}, {stacked}) AS (as_of, vendor_active, db_active, both_active)").select(
        "as_of",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("vendor_active", "db_active", "both_active")],
    )


def sweep_dates(start: datetime.date, end: datetime.date, step_days: int) -> list[datetime.date]:
    out, d = [], start
    while d <= end:
        out.append(d)
        d += datetime.timedelta(days=step_days)
    return out


def activity_flag_counts(vendor: DataFrame, as_of: datetime.date, days: int) -> DataFrame:
    """Vendor rows and distinct ids per activity flag; both flags always present."""
    spark = vendor.sparkSession
    flagged = vendor.select(activity_flag("last_active_date", as_of, days).alias("active"), "id", F.lit(1).alias("w"))
    base = spark.createDataFrame([(True, None, 0), (False, None, 0)], "active boolean, id bigint, w int")
    return (
        flagged.unionByName(base)
        .groupBy("active")
        .agg(F.sum("w").cast("bigint").alias("records"), F.countDistinct("id").alias("distinct_ids"))
    )
