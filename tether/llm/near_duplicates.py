"""Near-duplicate documents by shingle sets, found with chosen-path trees over minwise values."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tether.llm.tables import free_names, table
from tether.llm.words import U64, Words, blocks, distinct, mix, window_hashes, words_of
from tether.operators.graph import connected_components
from tether.settings import written

VALUES = 64  # minwise values of a document
TREES = 3
BACKGROUND = 0.02  # similarity of unrelated documents, which sets how deep trees branch
NODE_DOCUMENTS = 1000  # a node up to this size is compared exhaustively
DEEPER = 3  # further levels for larger nodes with more than so many documents far from their leader
PART_DOCUMENTS = 1000  # a group beyond this is confirmed in parts
GUIDES = 8  # documents of a large group that visit each of its parts
SLOTS = 1 << 18  # counters that tell rare shingles from common ones
SLACK = 0.2  # how far an estimated similarity may lie below the threshold

_SIGNED = "id long, n long, key binary, values binary"
_EDGES = "a long, b long"
_RARE = "id long, linked long, other boolean, n long, shingle long, place long, brief boolean"


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a shorter text is one shingle, an empty one none."""
    hashes = window_hashes(words.hashes, width)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            out.append(distinct(hashes[a : b - width + 1]))
        elif b > a:
            out.append(mix(window_hashes(words.hashes[a:b], b - a) + U64(b - a)))
        else:
            out.append(np.zeros(0, U64))
    return out


def _sign(width: int):
    """Size, 128-bit identity and minwise values (16 bits each) of every shingle set."""
    rank = np.arange(1, 2 * VALUES + 1, dtype=U64)
    seeds = (mix(rank[:VALUES]) >> U64(32)).astype(np.uint32)
    odd = (mix(rank[VALUES:]) >> U64(32)).astype(np.uint32) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = shingle_sets(words_of(block["text"], fold_case=True), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            keys, values = [None] * len(sets), [None] * len(sets)
            if len(full):
                flat = np.concatenate([sets[k] for k in full])
                start = np.append(0, np.cumsum(sizes[full])[:-1])
                same = np.stack([np.add.reduceat(mix(flat), start), np.add.reduceat(mix(flat ^ U64(0x5555)), start)], 1)
                short = (flat >> U64(32)).astype(np.uint32)
                least = np.stack([np.minimum.reduceat((short ^ s) * m, start) for s, m in zip(seeds, odd)], 1)
                least = (mix(least) & U64(0xFFFF)).astype(np.uint16)
                for row, k in enumerate(full):
                    keys[k], values[k] = same[row].tobytes(), least[row].tobytes()
            yield pa.RecordBatch.from_arrays(
                [block["id"], pa.array(sizes), pa.array(keys, pa.binary()), pa.array(values, pa.binary())],
                ["id", "n", "key", "values"],
            )

    return run


def _values(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, VALUES)


def _branch(levels: int, trees: int | None):
    """Follow ``levels`` levels down from each document's node, or from the roots of ``trees`` trees.

    A node chooses two of the minwise positions by its own hash; a document goes
    on to the child of each, named by its value there.  Documents that agree in
    a share s of their values meet again below a node with probability
    1 - (1 - s)**2 per level, which converges instead of vanishing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _values(batch["values"]).astype(U64)
            if trees:
                nodes = np.tile(mix(np.arange(1, trees + 1, dtype=U64)), (len(values), 1))
            else:
                nodes = batch["node"].to_numpy().view(U64)[:, None]
            for _ in range(levels):
                drawn = mix(nodes)
                first = drawn % U64(VALUES)
                second = (first + U64(1) + (drawn >> U64(32)) % U64(VALUES - 1)) % U64(VALUES)
                at = np.concatenate([first, second], 1)
                nodes = mix(np.tile(nodes, 2) ^ mix((at << U64(16)) + np.take_along_axis(values, at.astype(np.int64), 1)))
            ids = np.repeat(batch["id"].to_numpy(), nodes.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(nodes.ravel().view(np.int64)), pa.array(ids)], ["node", "id"])

    return run


def _spanning(count: int, linked) -> list[tuple[int, int]]:
    """Edges that connect what ``linked(i)`` (a mask over all items) links, searching breadth first.

    An item is compared with the others only while some are still unreached, so
    a dense group costs a few comparisons with all, not one for each member.
    """
    open_, edges = np.ones(count, bool), []
    for seed in range(count):
        if not open_[seed]:
            continue
        open_[seed] = False
        queue = [seed]
        while queue and open_.any():
            item = queue.pop()
            found = np.flatnonzero(linked(item) & open_)
            open_[found] = False
            queue += found.tolist()
            edges += [(item, k) for k in found.tolist()]
    return edges


def _bounds(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end."""
    change = np.zeros(len(keys[0]), bool)
    change[:1] = True
    for k in keys:
        change[1:] |= k[1:] != k[:-1]
    return np.append(np.flatnonzero(change), len(change))


def _edge_table(a, b) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _compare_nodes(least: float):
    """Edges between documents of a node whose minwise values agree in ``least`` or more."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("node", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, nodes = group["id"].to_numpy(), group["node"].to_numpy()
        values = _values(group["values"])
        cuts = _bounds(nodes)
        first = np.repeat(cuts[:-1], np.diff(cuts))
        near = (values == values[first]).mean(1) >= least
        a, b = [ids[first[near]]], [ids[near]]
        for x in np.flatnonzero(~np.logical_and.reduceat(near, cuts[:-1])):
            part = slice(cuts[x], cuts[x + 1])
            v = values[part]
            edges = np.array(_spanning(len(v), lambda i: (v == v[i]).mean(1) >= least), int).reshape(-1, 2)
            a.append(ids[part][edges[:, 0]])
            b.append(ids[part][edges[:, 1]])
        return _edge_table(np.concatenate(a), np.concatenate(b))

    return run


def _confirm(width: int, percent: int):
    """Edges between documents of a part whose full shingle sets are similar enough."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("component", "ascending"), ("part", "ascending")]).combine_chunks()
        sets: list[np.ndarray] = []
        for block in blocks(iter(group.to_batches()), "text"):
            sets += shingle_sets(words_of(block["text"], fold_case=True), width)
        ids = group["id"].to_numpy()
        cuts = _bounds(group["component"].to_numpy(), group["part"].to_numpy())
        a, b = [], []
        for lo, hi in zip(cuts, cuts[1:]):
            sizes = np.array([len(s) for s in sets[lo:hi]])
            start = np.append(0, np.cumsum(sizes)[:-1])
            shingles, codes = np.unique(np.concatenate(sets[lo:hi]), return_inverse=True)
            mark = np.zeros(len(shingles), bool)

            def linked(i):
                own = codes[start[i] : start[i] + sizes[i]]
                mark[own] = True
                common = np.add.reduceat(mark[codes], start, dtype=np.int64)
                mark[own] = False
                return 100 * common >= percent * (sizes + sizes[i] - common)

            for x, y in _spanning(hi - lo, linked):
                a.append(ids[lo + x])
                b.append(ids[lo + y])
        return _edge_table(a, b)

    return run


def _count_shingles(width: int):
    """How many documents hold the shingles of each slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for block in blocks(batches, "text"):
            flat = np.concatenate(shingle_sets(words_of(block["text"], fold_case=True), width))
            counts += np.bincount((flat % U64(SLOTS)).astype(np.int64), minlength=SLOTS)
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), pa.array(counts[full])], ["slot", "held"])

    return run


def _rarest(width: int, percent: int, held: np.ndarray):
    """Each document's rarest shingles, enough that similar documents share one.

    All documents order their shingles alike, by ``held`` and hash.  Of n
    shingles a similar document holds percent * n / 100 or more, and if it is
    no smaller, 2 * percent * n / (100 + percent) or more; so one of the first
    few is common to both, of even fewer (``brief``) for the smaller document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = shingle_sets(words_of(block["text"], fold_case=True), width)
            n = np.array([len(s) for s in sets], np.int64)
            first = np.where(n > 0, n + percent * n // -100 + 1, 0)
            few = n + 2 * percent * n // -(100 + percent) + 1
            rare = [s[np.lexsort((s, held[(s % U64(SLOTS)).astype(np.int64)]))[:k]] for s, k in zip(sets, first)]
            row = np.repeat(np.arange(len(sets)), first)
            place = np.arange(len(row)) - np.repeat(np.cumsum(first) - first, first)
            own = [block[c].take(pa.array(row)) for c in ("id", "linked", "other")]
            columns = [*own, pa.array(n[row]), pa.array(np.concatenate(rare).view(np.int64)), pa.array(place), pa.array(place < few[row])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "linked", "other", "n", "shingle", "place", "brief"])

    return run


def _confirm_pairs(width: int, percent: int):
    """Those pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            one, two = (shingle_sets(words_of(block[c], fold_case=True), width) for c in ("text", "text_b"))
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, two)])
            union = np.array([len(x) + len(y) for x, y in zip(one, two)]) - common
            near = pa.array(100 * common >= percent * union)
            yield pa.RecordBatch.from_arrays([block["a"].filter(near), block["b"].filter(near)], ["a", "b"])

    return run


def _links_of_others(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between differently ``linked`` documents of which one or both are ``other``.

    An exact join on rare shingles finds the pairs that can be similar.
    ``members`` has [id, linked, other, text].
    """
    held = np.zeros(SLOTS, np.int64)
    counted = members.select("text").mapInArrow(_count_shingles(width), "slot long, held long").groupBy("slot").agg(F.sum("held").alias("held")).toArrow()
    held[counted["slot"].to_numpy()] = counted["held"].to_numpy()
    rare = written(members.mapInArrow(_rarest(width, percent, held), _RARE), "rare")
    shared = rare.groupBy("shingle").agg(F.count("*").alias("size"), F.max("other").alias("wanted")).where("size > 1 and wanted")
    # A shingle that many documents hold is dealt over several tasks.
    rare = written(rare.join(shared.select("shingle", F.ceil(F.col("size") / PART_DOCUMENTS).cast("int").alias("parts")), "shingle"), "rare")
    large = rare.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    small = rare.where("brief").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))

    def meeting(large: DataFrame, small: DataFrame) -> DataFrame:
        large = large.select("shingle", "part", F.col("id").alias("a"), F.col("linked").alias("la"), F.col("n").alias("na"), F.col("place").alias("pa"))
        small = small.select("shingle", "part", F.col("id").alias("b"), F.col("linked").alias("lb"), F.col("n").alias("nb"), F.col("place").alias("pb"))
        fits = (F.col("la") != F.col("lb")) & (F.struct("nb", "b") < F.struct("na", "a")) & (100 * F.col("nb") >= percent * F.col("na"))
        return large.join(small, ["shingle", "part"]).where(fits)

    pairs = meeting(large.where("other"), small).union(meeting(large.where("not other"), small.where("other")))
    pairs = pairs.groupBy("a", "b", "na", "nb").agg(F.count("*").alias("common"), F.max("pa").alias("pa"), F.max("pb").alias("pb"))
    # Beyond the last shared rare shingle, at most the rest of the smaller remainder is common.
    most = F.col("common") + F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb")) - 1
    pairs = written(pairs.where(100 * most >= percent * (F.col("na") + F.col("nb") - most)).select("a", "b"), "pairs")
    texts = members.select("id", "text")
    pairs = pairs.join(texts.withColumnRenamed("id", "a"), "a").join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
    return written(pairs.mapInArrow(_confirm_pairs(width, percent), _EDGES), "links")


def _near_leader(least: float):
    """Whether each document of a node is too far from the node's leader to be linked with it (``other``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                other = (_values(batch["values"]) == _values(batch["led"])).mean(1) < least
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("node", "size", "leader", "id")), pa.array(other)], ["node", "size", "leader", "id", "other"])

    return run


def _candidate_edges(reps: DataFrame, threshold: float) -> DataFrame:
    """Spanning edges between documents that some tree node holds together and whose estimates are near.

    In a large node, documents near its leader are linked with that; only the
    others still meet all of the node, part by part.  Where these are many as
    well, the node branches further.
    """
    count = reps.count()
    depth = max(2, math.ceil(math.log(max(count, 2) * 10) / -math.log(BACKGROUND)))
    values, least = reps.select("id", "values"), threshold - SLACK

    def compare(rows: DataFrame) -> DataFrame:
        tasks = max(8, -(-rows.count() // 20_000))
        return rows.join(values, "id").withColumn("task", F.pmod("node", F.lit(tasks))).groupBy("task").applyInArrow(_compare_nodes(least), _EDGES)

    rows = values.mapInArrow(_branch(depth, TREES), "node long, id long")
    edges = []
    for levels in (DEEPER, 0):
        # Any member may lead; the node's own hash picks it, so that no document leads them all.
        leader = F.min(F.col("id").bitwiseXOR(F.col("node"))).alias("leader")
        nodes = rows.groupBy("node").agg(F.count("*").alias("size"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who"), leader)
        # Nodes holding the same documents are compared once.
        nodes = nodes.where("size > 1").groupBy("size", "who").agg(F.min(F.struct("node", "leader")).alias("n"))
        nodes = nodes.select("n.node", "size", F.col("n.leader").bitwiseXOR(F.col("n.node")).alias("leader"))
        held = written(rows.join(nodes, "node"), "nodes")
        edges.append(compare(held.where(F.col("size") <= NODE_DOCUMENTS).select("node", "id")))
        large = held.where(F.col("size") > NODE_DOCUMENTS)
        if large.isEmpty():
            break
        led = large.join(values, "id").join(values.select(F.col("id").alias("leader"), F.col("values").alias("led")), "leader")
        led = written(led.mapInArrow(_near_leader(least), "node long, size long, leader long, id long, other boolean"), "led")
        edges.append(led.where("not other").select(F.col("leader").alias("a"), F.col("id").alias("b")))
        others = written(led.where("other").groupBy("node").agg(F.count("*").alias("others")), "others")
        few, many = others.where(F.col("others") <= NODE_DOCUMENTS), others.where(F.col("others") > NODE_DOCUMENTS)
        parts = F.ceil(F.col("size") / NODE_DOCUMENTS).cast("int")
        own = F.pmod(F.xxhash64("id"), parts).cast("int")
        visits = F.when(F.col("other"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own))
        met = led.join(few, "node", "left_semi").select("id", "node", F.explode(visits).alias("part"))
        edges.append(compare(met.select("id", F.xxhash64("node", "part").alias("node"))))
        if many.isEmpty():
            break
        crowded = led.join(many, "node", "left_semi").select("node", "id")
        if levels:
            rows = crowded.join(values, "id").select("node", "id", "values").mapInArrow(_branch(levels, None), "node long, id long")
        else:
            # Still crowded after so many common values: link all, confirm below.
            edges.append(led.join(many, "node", "left_semi").select(F.col("leader").alias("a"), F.col("id").alias("b")))
    return functools.reduce(DataFrame.union, edges)


def _confirmed_edges(texts: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links confirmed on full sets within each candidate group, as spanning edges.

    A group too large for one task is confirmed in parts.  A few members
    visit every part and so connect the parts' components; for documents then
    outside the group's largest component, a join on rare shingles finds the
    links between two components that are still missed.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    sizes = sizes.withColumn("parts", F.ceil(F.col("size") / PART_DOCUMENTS).cast("int"))
    own = F.when(F.col("parts") == 1, 0).otherwise(F.pmod(F.xxhash64("node"), "parts")).cast("int")
    placed = written(groups.join(sizes, "component").withColumn("part", own), "groups")
    tasks = max(8, -(-placed.count() // PART_DOCUMENTS))

    def confirm(rows: DataFrame) -> DataFrame:
        rows = rows.select("component", "part", F.col("node").alias("id")).distinct()
        return written(
            rows.join(texts, "id")
            .withColumn("task", F.pmod(F.xxhash64("component", "part"), F.lit(tasks)))
            .groupBy("task")
            .applyInArrow(_confirm(width, percent), _EDGES),
            "links",
        )

    def visiting(rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    large = placed.where("parts > 1")
    if large.isEmpty():
        return confirm(placed)
    chosen = F.pmod(F.xxhash64("node", F.lit(1)), "size") < GUIDES
    guides = large.where(chosen | (F.col("node") == F.col("component")))
    links = confirm(placed.select("component", "part", "node").union(visiting(guides).select("component", "part", "node")))
    found = connected_components(links).withColumnRenamed("component", "linked")
    state = written(large.join(found, "node", "left").withColumn("linked", F.coalesce("linked", "node")), "state")
    main = state.groupBy("component", "linked").count().groupBy("component").agg(F.max_by("linked", "count").alias("main"))
    state = state.join(main, "component").withColumn("other", F.col("linked") != F.col("main"))
    others = state.where("other")
    if others.isEmpty():
        return links
    members = state.join(others.select("component").distinct(), "component", "left_semi").select(F.col("node").alias("id"), "linked", "other")
    return links.union(_links_of_others(written(members.join(texts, "id"), "members"), width, percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents linked by shingle sets that overlap in ``percent`` of their union or more.

    A text's set holds its distinct runs of ``width`` words (white-space
    separated, A-Z as a-z); a shorter text is one shingle as a whole, and a
    text without words (or null) has an empty set and links with nothing.

    Documents with equal sets are folded into one.  The rest branch down
    chosen-path trees by their minwise values; small nodes are compared
    exhaustively by estimate, and every link is confirmed on full sets.
    ``TREES`` independent trees miss a pair at the threshold about once in a
    thousand.

    Returns [id, n_shingles, component_id, kept], one row per id: the smallest
    id reachable over links, and whether that is the document itself.  Rows
    without an id are left out; of rows sharing an id, the largest text counts.
    """
    source = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    signed = written(source.mapInArrow(_sign(width), _SIGNED), "signatures")
    if not signed.groupBy("id").count().where("count > 1").isEmpty():
        source = written(source.groupBy("id").agg(F.max("text").alias("text")), "documents")
        signed = written(source.mapInArrow(_sign(width), _SIGNED), "signatures")
    reps = written(
        signed.where("key is not null").groupBy("key").agg(F.min(F.struct("id", "values")).alias("rep")).select("key", "rep.*"), "sets"
    )
    groups = connected_components(_candidate_edges(reps, percent / 100))
    linked = connected_components(_confirmed_edges(source, groups, width, percent))
    owners = reps.select("key", F.col("id").alias("rep")).join(linked.withColumnRenamed("node", "rep"), "rep", "left")
    component = F.coalesce("component", "rep", "id")
    return signed.join(owners, "key", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component over 3-word shingle sets that are 85 % similar."""
    return near_duplicates(table(spark, folder, "documents"), width=3, percent=85)


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near duplicates of a document with a smaller id; rows without an id stay."""
    (copy_of,) = free_names(docs, "copy_of")
    copies = written(near_duplicates(docs, width, percent, id, text).where("not kept").select(F.col(id).alias(copy_of)), "copies")
    return docs.join(copies, docs[id].cast("long") == copies[copy_of], "left_anti")
