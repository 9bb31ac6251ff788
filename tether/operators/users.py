"""Database users: the practice join, activity flags and the date guard."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tether.functions.dates import activity_flag, calendar_date
from tether.settings import AS_OF, WINDOW_DAYS

USER_COLUMNS = ("id", "practice_id", "firstname", "lastname", "specialty", "last_active_date")


def join_practices(users: DataFrame, practices: DataFrame) -> DataFrame:
    """Give each user its practice's location; users without an existing practice drop out.

    An inner equi-join on practice_id = id.  The practices table is small and
    Spark broadcasts it when its measured size is under
    spark.sql.autoBroadcastJoinThreshold; otherwise the join shuffles and
    adaptive execution splits the partition of a hot practice (one practice
    may hold a large share of all users).  Practice ids are unique, so no user
    is repeated.
    """
    p = practices.select(F.col("id").alias("_practice_key"), "location")
    return users.join(p, users["practice_id"] == p["_practice_key"], "inner").drop(
        "_practice_key"
    )


def orphan_users(users: DataFrame, practices: DataFrame) -> DataFrame:
    """Users left out of join_practices, with why: no_practice_id or unknown_practice."""
    p = practices.select(F.col("id").alias("_practice_key"))
    orphans = users.join(p, users["practice_id"] == p["_practice_key"], "left_anti")
    return orphans.select(
        "id",
        "practice_id",
        F.when(F.col("practice_id").isNull(), F.lit("no_practice_id"))
        .otherwise(F.lit("unknown_practice"))
        .alias("reason"),
        F.col("last_active_date").isNotNull().alias("has_date"),
    )


def user_activity(
    users: DataFrame, as_of: datetime.date = AS_OF, days: int = WINDOW_DAYS
) -> DataFrame:
    """Every user with its calendar last-active day and the activity flag."""
    day = calendar_date("last_active_date")
    return users.select(
        "id",
        day.alias("last_active_day"),
        activity_flag(day, as_of, days).alias("user_active"),
    )


def user_reference(
    joined: DataFrame, as_of: datetime.date = AS_OF, days: int = WINDOW_DAYS
) -> DataFrame:
    """Linkable users narrowed to the match key and what a link copies.

    Columns: firstname, lastname, location, specialty, user_id,
    user_last_active_date (calendar date), user_active, and for reports the
    user's practice_id and full last-active timestamp user_last_active_at.
    """
    day = calendar_date("last_active_date")
    return joined.select(
        "firstname",
        "lastname",
        "location",
        "specialty",
        F.col("id").alias("user_id"),
        day.alias("user_last_active_date"),
        activity_flag(day, as_of, days).alias("user_active"),
        "practice_id",
        F.col("last_active_date").alias("user_last_active_at"),
    )


def undated_linkable_users(joined: DataFrame) -> DataFrame:
    """Users that survive the practice join but have no last_active_date."""
    return joined.where(F.col("last_active_date").isNull()).select("id", "practice_id")


def check_linkable_dates(joined: DataFrame) -> None:
    """Stop when a user of the practice join has no last_active_date, matched or not.

    A job of its own, so that no later filter can hide such a user: it reads
    only users without a date, which Parquet statistics mostly rule out, and
    the message names the first of them.
    """
    first = undated_linkable_users(joined).orderBy("id").limit(20).collect()
    if first:
        ids = ", ".join(str(r["id"]) for r in first)
        raise ValueError(f"linkable users without last_active_date (the first {len(first)}): {ids}")
