"""Spread documents over equal shards with a consistent-hash ring of bounded loads."""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tether.llm.tables import table
from tether.settings import written

SHARDS = 24
VIRTUAL_NODES = 64  # ring positions of each shard
TICKS = 4096  # distinct positions on the ring
CELL_ROWS = 50_000  # rows that one task numbers, about


def ring_plan(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[dict]:
    """Which rows of each tick go to which shard, and at which slot they begin.

    Rows go to the first ring position clockwise whose shard has room.  Shards
    hold the same number of rows, the first ones one more where rows are left over.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    size = list(room)
    ring = sorted((zlib.crc32(f"{s}/{v}".encode()) % TICKS, s) for s in range(shards) for v in range(virtual_nodes))
    plan = []
    for tick in sorted(counts):
        first = 0
        while first < counts[tick]:
            ring = [x for x in ring if room[x[1]]] if not all(room[s] for _, s in ring) else ring
            shard = next((s for at, s in ring if at >= tick), ring[0][1])
            taken = min(room[shard], counts[tick] - first)
            plan.append({"tick": tick, "first": first, "after": first + taken, "shard": shard, "slot": size[shard] - room[shard]})
            room[shard] -= taken
            first += taken
    return plan


def assign_shards(docs: DataFrame, shards: int = SHARDS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every document a shard and a slot in it; shard sizes differ by one row at most.

    Documents lie on the ring by a hash of their text, so equal texts stay
    together unless their shard is full; then the rest continues clockwise.
    Only row counts by ring position (at most ``TICKS`` numbers) leave the
    cluster to plan this.  A tick that holds many rows is numbered in cells by
    a hash of the id, so a text that a third of all rows share is spread too.

    Returns [id, size, text_crc32, shard, slot]: ``size`` is the text's UTF-8
    bytes plus 8 for the id, null texts count as empty.  Null and repeated ids
    are rows like any other.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    cells = max(1, docs.count() // CELL_ROWS)
    rows = written(
        docs.select(
            F.col(id).alias("id"),
            (F.octet_length(body) + 8).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.pmod(F.xxhash64(body), F.lit(TICKS)).alias("tick"),
            F.pmod(F.xxhash64(F.col(id).cast("string"), F.lit(1)), F.lit(cells)).alias("cell"),
        ),
        "ring",
    )
    counts = rows.groupBy("tick", "cell").agg(F.count("*").alias("rows"))
    plan = ring_plan({r["tick"]: r["n"] for r in counts.groupBy("tick").agg(F.sum("rows").alias("n")).collect()}, shards)
    pieces = docs.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(plan)), "array<struct<tick long, first long, after long, shard int, slot long>>"))
    )
    before = Window.partitionBy("tick").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("tick", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    in_cell = F.row_number().over(Window.partitionBy("tick", "cell").orderBy("id", "text_crc32")) - 1
    ranked = rows.withColumn("rank", in_cell).join(counts, ["tick", "cell"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed = ranked.join(F.broadcast(pieces), "tick").where("rank >= first and rank < after")
    return placed.select(F.col("id").alias(id), "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards whose row counts are equal, or one apart."""
    placed = assign_shards(table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
