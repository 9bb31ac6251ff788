"""The record link: a null-safe four-part equi-join that survives hot keys.

A vendor record matches every linkable user with the same first name, last
name, practice location and specialty.  Text compares exactly and null equals
null in each part.  Every vendor row survives: unmatched rows get null user
columns, and a row matching k users gives k rows.

Common names repeat heavily, and one key may hold a large share of either
side.  A plain shuffle join would send all rows of such a key to one task.
Adaptive execution splits skewed partitions of the vendor (left, preserved)
side at run time; for the user side, which a left join cannot split,
``salted_join`` first counts users per key, writes the hot keys as a small
table and spreads each over salt buckets: the users of a
hot key by a deterministic hash of their id, the vendor rows of that key
replicated once per bucket.  Each (vendor row, user) pair still meets in
exactly one bucket, so the result is exact.  Cold keys join as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tether.functions.dates import require
from tether.settings import ENRICHED_COLUMNS, HOT_KEY_ROWS, KEY_PAIRS, USER_KEY, written


def hot_keys(df: DataFrame, cols: Sequence[str], hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every key (exact values, null a value of its own) holding more than
    ``hot_rows`` rows, with its row count, written once and read back.

    Rows are first counted per 64-bit hash of the key, with map-side partial
    aggregation, so the shuffle carries no texts.  Only rows whose hash is that
    frequent, in most tables none, are then counted by their exact key.
    """
    key = F.xxhash64(*cols)
    crowded = written(df.groupBy(key.alias("_key")).count().where(F.col("count") > hot_rows).select("_key"), "crowded-keys")
    if crowded.isEmpty():
        return df.groupBy(*cols).count().limit(0)
    counts = df.join(crowded, key == crowded["_key"], "left_semi").groupBy(*cols).count()
    return written(counts.where(F.col("count") > hot_rows), "hot-keys")


def _buckets(n: Column, hot_rows: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(F.coalesce(n, F.lit(0)) / F.lit(hot_rows))).cast("int")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    how: str = "left",
    right_id: Sequence[str] = ("user_id",),
    hot_rows: int | None = HOT_KEY_ROWS,
    split_right: bool = True,
    strategy: str | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Null-safe equi-join of ``left`` and ``right`` on column pairs, hot right keys split.

    ``how`` is "left", "inner", "left_semi" or "left_anti".  The output has
    the left columns and, for left and inner joins, the right columns except
    its key columns.

    Skew on the left (preserved) side is split at run time by adaptive
    execution, which may cut a skewed left partition into pieces for all
    four join types.  It cannot split the right side of a left join, so for
    left and inner joins with ``split_right`` the right side's hot keys are
    found first, in a job of their own (all keys of more than ``hot_rows``
    rows), or taken from ``hot``, a ``hot_keys`` table of ``right`` that a
    caller joining many times finds once.  Right rows of a hot key are spread over buckets by a hash of ``right_id`` (deterministic, so a
    recomputed task places every row as before) and left rows of that key
    are replicated once per bucket.  Each pair meets in exactly one bucket.
    Pass ``split_right=False`` when the right side holds one row per key,
    and ``hot_rows=None`` to leave all skew to adaptive execution.
    ``strategy`` is a join hint for the right side ("merge", "shuffle_hash");
    use it where Spark's size estimate cannot see a side's real size, as
    after an explode.
    """
    lk = [a for a, _ in pairs]
    rk = [b for _, b in pairs]
    rk_alias = {b: f"_rk{i}" for i, b in enumerate(rk)}
    r = right.select(
        *[F.col(b).alias(rk_alias[b]) for b in rk],
        *[c for c in right.columns if c not in rk_alias],
    )
    if strategy:
        r = r.hint(strategy)
    if hot_rows is None or not split_right or how not in ("left", "inner"):
        cond = [left[a].eqNullSafe(r[rk_alias[b]]) for a, b in pairs]
        joined = left.join(r, cond, how)
        return joined.drop(*rk_alias.values()) if how in ("left", "inner") else joined

    keys = list(rk_alias.values())
    # With no hot key (the usual case) the join is planned plainly.  Otherwise
    # Spark picks how to join the table of hot keys by its written size.  Keys
    # are kept exact, not hashed, so a row is only replicated when its own key
    # has right rows.
    hot = hot_keys(right, rk, hot_rows) if hot is None else hot
    if hot.isEmpty():
        cond = [left[a].eqNullSafe(r[rk_alias[b]]) for a, b in pairs]
        return left.join(r, cond, how).drop(*rk_alias.values())
    named = [F.col(b).alias(f"_hk{i}") for i, b in enumerate(rk)]
    hot_l = hot.select(*named, _buckets(F.col("count"), hot_rows).alias("_s"))
    lh = left.join(hot_l, [left[a].eqNullSafe(hot_l[f"_hk{i}"]) for i, a in enumerate(lk)], "left")
    lh = (
        lh.drop(*[f"_hk{i}" for i in range(len(keys))])
        .withColumn("_s", F.coalesce("_s", F.lit(1)))
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_s") - 1)))
    )
    hot_r = hot.select(*named, _buckets(F.col("count"), hot_rows).alias("_rs"))
    rh = r.join(hot_r, [r[k].eqNullSafe(hot_r[f"_hk{i}"]) for i, k in enumerate(keys)], "left")
    rh = rh.select(
        *r.columns,
        F.pmod(F.xxhash64(*[F.col(c) for c in right_id]), F.coalesce("_rs", F.lit(1))).cast("int").alias("_rsalt"),
    )
    marker = "_right_row"
    rh = rh.withColumn(marker, F.lit(True))
    cond = [lh["_salt"] == rh["_rsalt"]] + [lh[a].eqNullSafe(rh[rk_alias[b]]) for a, b in pairs]
    joined = lh.join(rh, cond, how)
    if how == "left":
        # A left row replicated over a hot key has matches in some bucket
        # (its own key has more than hot_rows right rows); the null-extended
        # copies from empty buckets are dropped.
        joined = joined.where(F.col(marker).isNotNull() | (F.col("_s") == 1))
    return joined.drop("_s", "_salt", "_rsalt", marker, *rk_alias.values())


def link_records(
    vendor: DataFrame,
    user_ref: DataFrame,
    keep: Sequence[str] = (),
    hot_rows: int | None = HOT_KEY_ROWS,
    user_keep: Sequence[str] = (),
    hot: DataFrame | None = None,
) -> DataFrame:
    """Enriched rows: every vendor row with each matching user's id, date and flag.

    ``vendor`` holds vendor_records output, ``user_ref`` the output of
    tether.operators.users.user_reference.  A matched user without a
    last-active date stops the job, naming the user.  ``keep`` names extra
    vendor columns (such as page and pos) to carry along, ``user_keep``
    extra user columns (null on unmatched rows), ``hot`` the users' hot keys
    if already found (``hot_user_keys``).
    """
    u = user_ref.withColumn("_dated", F.col("user_last_active_date").isNotNull())
    joined = salted_join(vendor, u, KEY_PAIRS, "left", hot_rows=hot_rows, hot=hot)
    # The check names a vendor column (page, never null) as well as user
    # columns.  Otherwise, once a later filter on user_id turns the link into
    # an inner join, Catalyst would push it into the user side and below the
    # practice join, where it would fire on users that can never match.
    checked = joined.where(
        require(
            F.col("user_id").isNull() | F.col("_dated") | F.col("page").isNull(),
            F.concat(
                F.lit("user "),
                F.col("user_id").cast("string"),
                F.lit(" matches a vendor record but has no last_active_date"),
            ),
        )
    )
    return checked.select(*keep, *ENRICHED_COLUMNS, *user_keep)


def hot_user_keys(user_ref: DataFrame) -> DataFrame:
    """The users' hot match keys, for links that meet the same users many times."""
    return hot_keys(user_ref, USER_KEY)


def user_key_counts(user_ref: DataFrame) -> DataFrame:
    """One row per user match key: users, active users and users without a date."""
    return user_ref.groupBy("firstname", "lastname", "location", "specialty").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("user_active")).alias("active_users"),
        F.count_if(F.col("user_last_active_date").isNull()).alias("undated_users"),
    )


def vendor_match_counts(
    vendor: DataFrame, user_ref: DataFrame, hot_rows: int | None = HOT_KEY_ROWS
) -> DataFrame:
    """Every vendor row with k, the number of users it matches (0 included).

    Users are first counted per key, so the join meets one row per key and a
    popular user key cannot multiply rows.  Adds columns matches,
    active_matches and undated_matches.
    """
    counts = user_key_counts(user_ref)
    joined = salted_join(vendor, counts, KEY_PAIRS, "left", hot_rows=hot_rows, split_right=False)
    return joined.select(
        *vendor.columns,
        F.coalesce("users", F.lit(0)).alias("matches"),
        F.coalesce("active_users", F.lit(0)).alias("active_matches"),
        F.coalesce("undated_users", F.lit(0)).alias("undated_matches"),
    )


def key_level_link(vendor: DataFrame, user_ref: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Both sides aggregated to one row per match key (plus ``extra`` vendor
    columns), then joined: per group, vendor_rows, active_vendor_rows and the
    user counts.  No row multiplication and no hot key: each key is one row.
    """
    vk = vendor.groupBy(*[a for a, _ in KEY_PAIRS], *extra).agg(
        F.count("*").alias("vendor_rows"),
        F.count_if(F.col("active")).alias("active_vendor_rows"),
    )
    uk = user_key_counts(user_ref)
    joined = salted_join(vk, uk, KEY_PAIRS, "left", hot_rows=None)
    return joined.select(
        *vk.columns,
        F.coalesce("users", F.lit(0)).alias("users"),
        F.coalesce("active_users", F.lit(0)).alias("active_users"),
        F.coalesce("undated_users", F.lit(0)).alias("undated_users"),
    )


def no_undated_matches(undated: str = "undated_users") -> Column:
    """Filter condition: stop when vendor rows meet users without a date."""
    return require(
        F.col(undated) == 0,
        F.concat(
            F.lit("a vendor record matches users without last_active_date (key "),
            F.concat_ws(" | ", *[F.coalesce(F.col(a), F.lit("null")) for a, _ in KEY_PAIRS]),
            F.lit(")"),
        ),
    )
