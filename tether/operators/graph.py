"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tether.settings import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    ``edges`` has columns a and b of one orderable type; direction, repeats,
    loops and nulls do not matter.  Returns [node, component]; a node whose
    only edges are loops or hold a null is not listed.

    Each round every node picks the first of itself and its neighbours in some
    order, and the graph is contracted onto the picked nodes.  Odd rounds order
    nodes by value, which settles stars at once; even rounds order them by a
    fresh hash, which shrinks any graph, long chains included, by a constant
    factor on average.  So the rounds grow with the logarithm of the component
    size and need no limit.  All tables are written to the shared work folder.
    """
    spark = edges.sparkSession
    left = written(
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct(),
        "edges",
    )
    picks: list[DataFrame] = []
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        if len(picks) % 2 == 0:
            first = F.least("a", F.min("b"))
        else:
            seed = F.lit(len(picks))
            order = lambda c: F.struct(F.xxhash64(c, seed).alias("h"), F.col(c).alias("x"))
            first = F.least(order("a"), F.min(order("b")))["x"]
        pick = written(both.groupBy("a").agg(first.alias("pick")).select(F.col("a").alias("node"), "pick"), "picks")
        picks.append(pick)
        to_a = pick.select(F.col("node").alias("a"), F.col("pick").alias("pa"))
        to_b = pick.select(F.col("node").alias("b"), F.col("pick").alias("pb"))
        left = written(
            left.join(to_a, "a").join(to_b, "b").where("pa != pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct(),
            "edges",
        )
    if not picks:
        kind = edges.schema["a"].dataType
        return spark.range(0).select(F.lit(None).cast(kind).alias("node"), F.lit(None).cast(kind).alias("component"))
    root = picks[0]
    for later in picks[1:]:
        step = later.select(F.col("node").alias("pick"), F.col("pick").alias("next"))
        root = root.join(step, "pick", "left").select("node", F.coalesce("next", "pick").alias("pick"))
    if len(picks) == 1:  # every node picked the smallest of its star
        return root.select("node", F.col("pick").alias("component"))
    root = written(root, "roots")
    smallest = root.groupBy("pick").agg(F.min("node").alias("component"))
    return root.join(smallest, "pick").select("node", "component")
