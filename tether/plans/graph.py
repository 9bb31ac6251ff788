"""Identity clusters: vendor records and users connected through matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tether.operators.graph import connected_components
from tether.operators.link import salted_join, user_key_counts
from tether.operators.sketches import keyed_text
from tether.plans.run import LinkRun
from tether.settings import KEY_PAIRS, work_dir, written


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor id with a match: its cluster (smallest vendor id of the
    connected component) and the component's vendor and user counts.

    A vendor id matches every user of its key, and each user has one key, so
    the components of the id-user graph are those of the smaller graph
    linking vendor ids to match keys that have users; a key's users are then
    counted, not paired.  No (vendor, user) pair is materialised.
    """
    work_dir(spark)
    run = LinkRun.from_folder(spark, folder)
    keys = user_key_counts(run.linkable).select(
        keyed_text("firstname", "lastname", "location", "specialty").alias("u"), "users",
        "firstname", "lastname", "location", "specialty",
    )
    vendor = run.vendor.where(F.col("id").isNotNull())
    linked = salted_join(vendor, keys, KEY_PAIRS, "inner", split_right=False)
    pairs = written(linked.select(F.col("id").alias("v"), "u").distinct(), "id-keys")
    # Ids of one key form a star around its smallest id, so keys need no nodes.
    firsts = pairs.groupBy("u").agg(F.min("v").alias("a"))
    found = connected_components(pairs.join(firsts, "u").select("a", F.col("v").alias("b")))
    vendors = written(
        pairs.select("v").distinct().join(found.withColumnRenamed("node", "v"), "v", "left")
        .select("v", F.coalesce("component", "v").alias("label")),
        "clusters",
    )
    key_labels = firsts.join(vendors.withColumnRenamed("v", "a"), "a").select("u", "label")
    sizes_v = vendors.groupBy("label").agg(F.count("*").alias("cluster_vendors"))
    users = key_labels.join(keys.select("u", "users"), "u").groupBy("label").agg(
        F.sum("users").cast("bigint").alias("cluster_users")
    )
    return vendors.join(sizes_v, "label").join(users, "label").select(
        F.col("v").alias("id"), F.col("label").alias("cluster_id"), "cluster_vendors", "cluster_users"
    )
