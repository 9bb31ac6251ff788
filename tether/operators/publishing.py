"""From linked rows to a table with one row per vendor record, and changes between two sets of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tether.operators.link import salted_join
from tether.operators.responses import latest_state
from tether.settings import ENRICHED_COLUMNS, KEY_PAIRS, USER_KEY


def one_row_per_record(vendor: DataFrame, user_ref: DataFrame) -> DataFrame:
    """Each non-null vendor id once: its version served last, with the matching user active last.

    On equal dates the smallest user id counts.  Both sides are reduced before
    they meet, users to one per match key, so a common name is never paired.
    """
    user = F.struct("user_id", "user_active", "user_last_active_date")
    order = F.struct("user_last_active_date", F.bitwise_not("user_id"))  # the complement falls as ids rise
    best = user_ref.groupBy(*USER_KEY).agg(F.max_by(user, order).alias("best")).select(*USER_KEY, "best.*")
    return salted_join(latest_state(vendor), best, KEY_PAIRS, "left", split_right=False).select(*ENRICHED_COLUMNS)


def link_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Links (id, user_id) that were removed, added or updated between two sets of enriched rows.

    A link is updated when any of its rows before had another user_active or
    user_last_active_date.  Both sides meet in one aggregation, where repeated
    rows collapse before the shuffle.
    """
    values = F.struct("user_active", "user_last_active_date")
    side = lambda rows, old: rows.where("id is not null and user_id is not null").select(
        "id", "user_id", F.when(F.lit(old), values).alias("was"), F.when(F.lit(not old), values).alias("now")
    )
    links = side(before, True).union(side(after, False)).groupBy("id", "user_id").agg(
        F.min("was").alias("least"), F.max("was").alias("most"), F.max("now").alias("now")
    )
    change = (
        F.when(F.col("now").isNull(), "removed").when(F.col("least").isNull(), "added")
        .when((F.col("least") != F.col("now")) | (F.col("most") != F.col("now")), "updated")
    )
    return links.withColumn("change", change).where("change is not null").select(
        "id", "user_id", "change", "now.user_active", "now.user_last_active_date"
    )
