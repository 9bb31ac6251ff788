"""Mine hard negatives: vectors of another label that score close below an anchor's positives."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tether.llm.tables import table
from tether.settings import written

CENTRES = 16  # of each half; a cell is a pair of them
SAMPLE = 20_000  # vectors that the centres are fitted on; every vector is indexed
CHUNK = 60_000  # vectors in one comparison task, about
ANCHORS = 20_000  # anchors in one comparison task, about


def _centres(half: np.ndarray) -> np.ndarray:
    """A few rounds of k-means on one half of the sample."""
    draw = np.random.RandomState(0)
    centres = half[draw.choice(len(half), min(CENTRES, len(half)), replace=False)]
    for _ in range(8):
        near = _nearest(half, centres)
        centres = np.stack([half[near == k].mean(0) if (near == k).any() else centres[k] for k in range(len(centres))])
    return centres


def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(1) - 2 * half @ centres.T).argmin(1)


class _Cells:
    """An inverted multi-index of some vectors.

    Each half of a vector belongs to its nearest centre.  A half's product with
    an anchor is at most the centre's product plus the anchor's norm times the
    radius, so the sum of two halves' bounds holds for every vector of a cell.
    """

    def __init__(self, x: np.ndarray, ids: np.ndarray, labels: np.ndarray, centres: tuple[np.ndarray, np.ndarray]):
        middle = centres[0].shape[1]
        self.cut = middle
        halves = (x[:, :middle], x[:, middle:])
        keys = [_nearest(h, c) for h, c in zip(halves, centres)]
        gaps = [np.sqrt(((h - c[k]) ** 2).sum(1)) for h, c, k in zip(halves, centres, keys)]
        self.centres = centres
        self.radius = [np.full(len(c), -1.0) for c in centres]  # -1: no vector has this half
        for radius, key, gap in zip(self.radius, keys, gaps):
            np.maximum.at(radius, key, gap * (1 + 1e-9) + 1e-6)
        cell = keys[0] * len(centres[1]) + keys[1]
        order = np.lexsort((ids, cell))
        self.x, self.ids, self.labels = x[order], ids[order], labels[order]
        cells, starts = np.unique(cell[order], return_index=True)
        self.spans = dict(zip(cells.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(x)])))

    def visit(self, anchor: np.ndarray):
        """Cells as (bound, first, last), the greatest bound first: no later vector scores above it."""
        bounds, ranks = [], []
        for half, centres, radius in zip((anchor[: self.cut], anchor[self.cut :]), self.centres, self.radius):
            bound = np.where(radius < 0, -np.inf, centres @ half + np.sqrt(half @ half) * np.maximum(radius, 0))
            rank = np.argsort(-bound)[: int((radius >= 0).sum())]
            bounds.append(bound[rank].tolist())
            ranks.append(rank.tolist())
        (a, b), wide = bounds, len(self.centres[1])
        heap = [(-(a[0] + b[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            span = self.spans.get(ranks[0][i] * wide + ranks[1][j])
            if span:
                yield -bound, *span
            if j + 1 < len(b):
                heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))


class _Top:
    """The first ``size`` of the offered scores between ``low`` and ``high``, ties by smaller id."""

    def __init__(self, size: int, low: float = -np.inf, high: float = np.inf):
        self.size, self.low, self.high = size, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    @property
    def least(self) -> float:
        """What a score must reach to matter still."""
        return self.scores[-1] if len(self.scores) == self.size else self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = np.flatnonzero((scores >= self.least) & (scores <= self.high))
        if len(fits):
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            first = np.lexsort((ids, -scores))[: self.size]
            self.scores, self.ids = scores[first], ids[first]


def _search(cells: _Cells, anchor: np.ndarray, label: int, same: bool, tops: list[_Top], own: int | None = None) -> None:
    """Fill all ``tops`` with vectors of the same or of other labels; stops once no later cell can change any."""
    for bound, a, b in cells.visit(anchor):
        needed = min(t.least for t in tops)
        if bound < needed:
            return
        wanted = (cells.labels[a:b] == label) == same
        if own is not None:
            wanted &= cells.ids[a:b] != own
        scores = cells.x[a:b] @ anchor
        wanted &= scores >= needed
        if wanted.any():
            for top in tops:
                top.offer(scores[wanted], cells.ids[a:b][wanted])


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return np.array(column.combine_chunks().flatten(), np.float64).reshape(rows, -1)


def _task(centres, rows: pa.Table, anchors: pa.Table, each):
    if not rows.num_rows or not anchors.num_rows:
        return
    cells = _Cells(_matrix(rows["x"], rows.num_rows), rows["id"].to_numpy(), rows["label"].to_numpy(), centres)
    x = _matrix(anchors["x"], anchors.num_rows)
    for k, anchor in enumerate(x):
        yield from each(cells, anchor, k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: float = 0.3, high: float = 0.9
) -> DataFrame:
    """For each anchor and each of its first positives, the first negatives scoring ``low`` to ``high`` times the positive.

    Both tables hold [id, label, x]: unique ids, labels and vectors of integers
    (as arrays of one length, below 2**20).  Scores are inner products, so they are
    exact; equal scores count by smaller id.  Positives are other vectors of the
    anchor's label, negatives those of other labels.

    Vectors are dealt over tasks cell by cell, a large cell over several, and each
    task finds its own first vectors for a block of anchors; only those are
    merged.  A task stops when no unvisited cell can hold a better one, so nothing
    is missed.  Work still grows with anchors times vectors where vectors have
    no clusters.

    Returns [anchor_id, positive_id, rank, negative_id, positive_score, negative_score].
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = written(vectors.select("id", "label", "x"), "vectors")
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("x").toPandas()["x"]
    if not len(sample):
        return empty
    fitted = np.stack(sample).astype(np.float64)
    middle = max(1, fitted.shape[1] // 2)
    centres = (_centres(fitted[:, :middle]), _centres(fitted[:, middle:]))

    def place(batches):
        for batch in batches:
            x = _matrix(pa.chunked_array([batch["x"]]), batch.num_rows)
            cell = _nearest(x[:, :middle], centres[0]) * CENTRES + _nearest(x[:, middle:], centres[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], [*batch.schema.names, "cell"])

    kind = rows.schema["label"].dataType.simpleString()
    rows = written(rows.mapInArrow(place, f"id long, label {kind}, x array<long>, cell int"), "cells")
    sizes = rows.groupBy("cell").count().orderBy("cell").collect()  # CENTRES squared at most
    total, starts = 0, {}
    for cell, count in sizes:
        starts[cell] = (total, count)
        total += count
    chunks = -(-total // CHUNK)
    of_cell = spark.createDataFrame([(c, a, n) for c, (a, n) in starts.items()], "cell int, first long, size long")
    at = F.col("first") + F.pmod(F.xxhash64("id"), F.col("size"))  # spreads a large cell over its chunks
    rows = rows.join(F.broadcast(of_cell), "cell").select("id", "label", "x", F.floor(at / CHUNK).cast("int").alias("chunk"))

    asked = written(anchors.select("id", "label", "x"), "anchors")
    blocks = max(1, -(-asked.count() // ANCHORS))
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    each_chunk = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))
    dealt = rows.withColumn("block", each_block).groupBy("chunk", "block")
    ask = lambda df: df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("chunk", each_chunk).groupBy("chunk", "block")

    def first_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, labels = right["id"].to_pylist(), right["label"].to_pylist()

        def each(cells, anchor, k):
            top = _Top(positives)
            _search(cells, anchor, labels[k], True, [top], ids[k])
            yield from ((ids[k], int(i), int(s)) for s, i in zip(top.scores, top.ids))

        found = list(_task(centres, left, right, each))
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 3)], ["anchor_id", "positive_id", "positive_score"])

    near = dealt.cogroup(ask(asked)).applyInArrow(first_positives, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    asked = written(asked.join(near, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    share = (round(100 * low), round(100 * high))

    def first_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, labels, near_ids, near_scores = (right[c].to_pylist() for c in ("id", "label", "positive_ids", "positive_scores"))

        def each(cells, anchor, k):
            # Whole scores from low to high percent of the positive's: the bounds are rounded inwards.
            tops = [_Top(negatives, -(-share[0] * p // 100), share[1] * p // 100) for p in near_scores[k]]
            _search(cells, anchor, labels[k], False, tops)
            for id, score, top in zip(near_ids[k], near_scores[k], tops):
                yield from ((ids[k], id, int(i), score, int(s)) for s, i in zip(top.scores, top.ids))

        found = list(_task(centres, left, right, each))
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 5)], names)

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = dealt.cogroup(ask(asked)).applyInArrow(first_negatives, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.select(*empty.columns)


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every embedding whose id is divisible by 100, in steps of 1/256.

    Where an id is divisible by 7, the label is first moved on by one of ten: known wrong labels to mine around.
    """
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    step = lambda v: F.floor(v.cast("double") * 256).cast("long")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, folder, "embeddings").where(finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    vectors = vectors.select(F.col("vec_id").alias("id"), label.alias("label"), F.transform("embedding", step).alias("x"))
    return mine_hard_negatives(vectors, vectors.where("id % 100 = 0"))
