"""Link near-equal embedding vectors exactly, by a join over blocks of rotated dimensions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tether.llm.tables import table
from tether.llm.words import mix
from tether.operators.graph import connected_components
from tether.settings import written

BLOCKS = 4
CHUNK = 60_000  # vectors on either side of one comparison task, about
_TASKS = "width int, block int, cell long, i int, j int, home boolean, other boolean, id long, copies long, vector binary"
_FOUND = "id long, links long, root long"


def _rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.RandomState(width).randn(width, width))[0]


def _spans(width: int) -> list[tuple[int, int]]:
    cuts = np.linspace(0, width, min(BLOCKS, width) + 1).astype(int)
    return list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))


def _unit(rows: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _place(limit: float, chunks: int):
    """Send each vector, block by block, to its cell and to those within the block's radius.

    Vectors at squared distance ``limit`` or less are, in some block, within
    that block's share of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            chunk = (mix(batch["id"].to_numpy()) % np.uint64(chunks)).tolist()  # ids may have regular gaps
            for own, id, copies, vector in zip(chunk, *(batch[c].to_pylist() for c in ("id", "copies", "vector"))):
                vector = np.array(vector, np.float64)
                width, raw = len(vector), vector.tobytes()
                turned = _unit([raw])[0] @ _rotation_of(width)
                for block, (a, b) in enumerate(_spans(width)):
                    radius = np.sqrt(limit * (b - a) / width) + 1e-6
                    at, step = turned[a], 2 * radius
                    home = int(at // step)
                    for cell in {home, int((at - radius) // step), int((at + radius) // step)}:
                        for k in range(chunks):
                            if cell == home:
                                rows.append((width, block, cell, own, k, True, k == own, id, copies, raw))
                            if cell != home or k != own:
                                rows.append((width, block, cell, k, own, False, True, id, copies, raw))
                if len(rows) > 20_000:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    rotations: dict[int, np.ndarray] = {}

    def _rotation_of(width: int) -> np.ndarray:
        if width not in rotations:
            rotations[width] = _rotation(width)
        return rotations[width]

    names = ["width", "block", "cell", "i", "j", "home", "other", "id", "copies", "vector"]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64(), pa.binary()]
    _batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    return run


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees that hold a[k] and b[k], for all k; every root is its tree's smallest index."""
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def _compare(least: float):
    """Count each home vector's links that this block is the nearest for, and connect the linked."""

    def run(key: tuple, group: pa.Table) -> pa.Table:
        width, block = key[0].as_py(), key[1].as_py()
        spans = _spans(width)
        a, b = spans[block]
        radius = 2 * (1 - least) * (b - a) / width + 1e-5
        x = _unit(group["vector"].to_pylist())
        turned = x @ _rotation(width)
        part = turned[:, a:b].astype(np.float32)
        square = (part * part).sum(1)
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        home, other = (np.flatnonzero(group[c].to_numpy()) for c in ("home", "other"))
        wide, wide_square = part[other].T.copy(), square[other]
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for at in range(0, len(home), 256):
            rows = home[at : at + 256]
            distance = (-2 * part[rows]) @ wide
            distance += wide_square
            near_row, near_other = np.nonzero(distance <= (radius - square[rows])[:, None])
            for k in range(0, len(near_row), 100_000):
                p, q = rows[near_row[k : k + 100_000]], other[near_other[k : k + 100_000]]
                keep = ids[p] != ids[q]
                p, q = p[keep], q[keep]
                keep = np.einsum("ij,ij->i", x[p], x[q]) >= least
                p, q = p[keep], q[keep]
                if len(p):
                    gap = (turned[p] - turned[q]) ** 2
                    shares = np.stack([gap[:, c:d].sum(1) / (d - c) for c, d in spans])
                    keep = shares.argmin(0) == block  # several blocks may find a pair; one counts it
                    p, q = p[keep], q[keep]
                    links += np.bincount(p, copies[q], len(ids)).astype(np.int64)
                    _join_roots(root, p, q)
        told = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
        return pa.table({"id": ids[told], "links": links[told], "root": ids[root[told]]})

    return run


def link_vectors(vectors: DataFrame, least: float = 0.95, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per vector, how many others have a cosine of ``least`` or more to it, and its component.

    Equal vectors are compared as one.  The rest are rotated and cut into
    blocks; a pair that is near enough is near in some block, where one task
    compares all vectors of a range, and every pair found is confirmed by its
    cosine in double precision.  No pair leaves its task: only counts and
    spanning edges do.

    Null vectors, zero vectors and those with null, infinite or undefined
    components link with nothing, nor do vectors of different lengths.  Returns
    [id, n_links, component_id, kept]; rows without an id are left out, and
    ids should be unique.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where("id is not null")
    finite = F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    named = rows.select("id", F.when(usable, F.xxhash64("vector")).alias("h"), F.when(usable, F.xxhash64(F.lit(1), "vector")).alias("g"))
    sets = written(
        rows.where(usable).groupBy(F.xxhash64("vector").alias("h"), F.xxhash64(F.lit(1), "vector").alias("g"))
        .agg(F.min(F.struct("id", "vector")).alias("first"), F.count("*").alias("copies")).select("h", "g", "copies", "first.*"),
        "vectors",
    )
    chunks = max(1, -(-sets.count() // CHUNK))
    placed = sets.select("id", "copies", "vector").repartition(F.col("id")).mapInArrow(_place(2 * (1 - least), chunks), _TASKS)
    found = written(placed.groupBy("width", "block", "cell", "i", "j").applyInArrow(_compare(least), _FOUND), "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    sets = sets.drop("vector").join(counts, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left")
    sets = sets.select("h", "g", "copies", "links", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return named.join(sets, ["h", "g"], "left").select(
        F.col("id").alias(id),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings with their number of near-equal vectors (cosine 0.95) and component."""
    return link_vectors(table(spark, folder, "embeddings"))
