"""Find benchmark items inside documents, also with words changed, added or dropped."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tether.llm.tables import free_names, table
from tether.llm.words import U64, Words, blocks, mix, words_of
from tether.settings import written

EDITS = 0.2  # edited words, as a share of the item's words
SHORTEST = 8  # items with fewer words are looked up with at most one word edited
LONGEST = 64  # longer items are searched by several windows of this size
REPEATS = 24  # random walks per window size
SAMPLED = 3  # steps of a walk whose words make its key
BLOCK_BYTES = 4 << 20  # document text searched at a time; smaller blocks repeat the fixed work of each walk more often
ITEM_BYTES = 16 << 20  # benchmark text searched in one pass over the documents

_PAD = U64(0x7A3D)
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"  # scripts without spaces between words


def _words(texts: pa.Array) -> Words:
    """Words with A-Z as a-z; in scripts written without spaces each character is one."""
    data = texts.buffers()[2] if len(texts) else None
    if data is not None and (np.frombuffer(data, np.uint8) >= 0xE0).any():  # their characters take three bytes or more
        texts = pc.replace_substring_regex(texts.cast(pa.large_string()), _UNSPACED, r" \1 ")
    return words_of(texts, fold_case=True)


class _Items:
    """The items of one pass, and the keys of their windows by window size."""

    def __init__(self, rows: list):
        words = _words(pa.array([r["text"] for r in rows], pa.string()))
        keep = np.flatnonzero(words.counts >= SHORTEST)
        self.ids = [rows[k]["id"] for k in keep]
        self.words = [words.hashes[words.first[k] : words.first[k + 1]] for k in keep]
        self.short = {}  # by number of words and the word left out, if any: sorted keys, and the ids of their items
        for n in range(1, SHORTEST):
            few = np.flatnonzero(words.counts == n)
            for without in (None, *range(n)) if len(few) else ():
                keys = sequence_keys(words.hashes, words.first[few], n, without)
                order = np.argsort(keys)
                self.short[n, without] = keys[order], np.array([rows[k]["id"] for k in few[order]], np.int64)
        self.known = np.zeros(1 << 22, bool)  # by 22 bits of a word's hash
        self.known[(words.hashes >> U64(42)).astype(np.int64)] = True
        sizes = [SHORTEST]
        while sizes[-1] * 5 // 4 <= LONGEST:
            sizes.append(sizes[-1] * 5 // 4)
        starts: dict[int, list[tuple[int, int]]] = {}
        for k, w in enumerate(self.words):
            size = max(s for s in sizes if s <= len(w))
            for at in {*range(0, len(w) - size + 1, size), len(w) - size}:
                starts.setdefault(size, []).append((k, at))
        flat = np.concatenate(self.words) if self.words else np.zeros(0, U64)
        base = np.append(0, np.cumsum([len(w) for w in self.words]))
        self.windows = {}
        for size, places in starts.items():
            item, at = np.array(places).T
            keys = [walk_keys(flat, base[item] + at, size, r) for r in range(REPEATS)]
            order = [np.argsort(k) for k in keys]
            self.windows[size] = [(k[o], item[o], at[o]) for k, o in zip(keys, order)]


def sequence_keys(words: np.ndarray, starts: np.ndarray, size: int, without: int | None = None) -> np.ndarray:
    """A hash of each run of ``size`` words, as if its word number ``without`` were not there."""
    keys = np.zeros(len(starts), U64)
    for k in range(size):
        if k != without:
            keys = keys * U64(0x9E3779B97F4A7C15) + words[starts + k]
    return mix(keys)


def walk_keys(words: np.ndarray, starts: np.ndarray, size: int, repeat: int) -> np.ndarray:
    """Keys of windows of ``size`` words: the words a random walk reads at a few sampled steps.

    At each step the walk reads a word and moves on or stays, as a hash of the
    step and the word decides.  Two windows that differ by some edits fall back
    into step soon after each, so their embeddings differ in few places
    (Hamming distance) and a few sampled steps often agree.
    """
    draw = np.random.RandomState(1000 * size + repeat)
    steps = np.sort(draw.choice(size * 3 // 2, SAMPLED, replace=False))
    at, ends, keys = starts.copy(), starts + size, np.full(len(starts), repeat + 1, U64)
    for step in range(steps[-1] + 1):
        read = np.where(at < ends, words[np.minimum(at, len(words) - 1)], _PAD)
        if step in steps:
            keys = (keys ^ read) * U64(0x9E3779B97F4A7C15)
            keys ^= keys >> U64(29)
        odd = U64(2 * draw.randint(1 << 30) * (1 << 31) + 2 * draw.randint(1 << 30) + 1)
        at = at + ((read * odd) >> U64(63)).astype(np.int64)
    return keys


def edit_distances(items: np.ndarray, lengths: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Fewest word edits that turn each item (row, padded) into any stretch of its region."""
    width = regions.shape[1]
    ramp = np.arange(width + 1)
    row = np.zeros((len(items), width + 1), np.int64)
    best = np.zeros(len(items), np.int64)
    for k in range(items.shape[1]):
        new = np.empty_like(row)
        new[:, 0] = k + 1
        new[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (regions != items[:, k : k + 1]))
        row = np.minimum.accumulate(new - ramp, axis=1) + ramp
        done = lengths == k + 1
        best[done] = row[done].min(1)
    return best


def _search(items: _Items, edits: float):
    def candidates(words, text) -> set[tuple[int, int, int]]:
        """(text, item, word where the item would start) of windows sharing a key."""
        found = set()
        count = np.append(0, np.cumsum(items.known[(words.hashes >> U64(42)).astype(np.int64)]))
        for size, repeats in items.windows.items():
            n = len(text) - size + 1
            if n <= 0:
                continue
            # All but the edited words of a leaked window are words of the items.
            enough = size - int(edits * size * 5 / 4)
            at = np.flatnonzero((count[size:] - count[:-size] >= enough) & (text[:n] == text[size - 1 :]))
            for r, (keys, item, offset) in enumerate(repeats):
                if not len(at):
                    break
                own = walk_keys(words.hashes, at, size, r)
                low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
                hit = np.flatnonzero(high > low)
                each = (high - low)[hit]
                place = np.repeat(low[hit], each) + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                p = np.repeat(at[hit], each)
                found.update(zip(text[p].tolist(), item[place].tolist(), (p - offset[place]).tolist()))
        return found

    def verify(words, found) -> dict[tuple[int, int], int]:
        best: dict[tuple[int, int], int] = {}
        places = {}
        for t, k, p in found:  # one region serves starts that lie close together
            slack = int(edits * len(items.words[k])) + 1
            places[t, k, p // slack] = p
        rows = sorted(places.items(), key=lambda x: len(items.words[x[0][1]]))
        for lo in range(0, len(rows), 512):
            part = rows[lo : lo + 512]
            lengths = np.array([len(items.words[k]) for (_, k, _), _ in part])
            longest = int(lengths.max())
            margin = 2 * (int(edits * longest) + 1)
            wanted = np.zeros((len(part), longest), U64)
            regions = np.full((len(part), longest + 2 * margin), _PAD)
            for i, ((t, k, _), p) in enumerate(part):
                wanted[i, : lengths[i]] = items.words[k]
                a = max(p - margin, words.first[t])
                region = words.hashes[a : min(p + lengths[i] + margin, words.first[t + 1])]
                regions[i, : len(region)] = region
            for ((t, k, _), _), n, d in zip(part, lengths, edit_distances(wanted, lengths, regions)):
                if d <= int(edits * n):
                    best[t, k] = min(best.get((t, k), n), int(d))
        return best

    def short(words, text) -> list[tuple[int, int, int, int]]:
        """(text, item id, item's words, edits) of short items that a text holds with at most one edit."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        count = np.append(0, np.cumsum(items.known[(words.hashes >> U64(42)).astype(np.int64)]))

        def look_up(n: int, left_out: int | None, size: int, without: int | None) -> None:
            """Runs of ``size`` words less one that equal items of ``n`` words less one."""
            starts = len(text) - size + 1
            if starts <= 0 or size == 0:
                return
            enough = size - (without is not None)
            at = np.flatnonzero((count[size:] - count[:-size] >= enough) & (text[:starts] == text[size - 1 :]))
            keys, ids = items.short[n, left_out]
            own = sequence_keys(words.hashes, at, size, without)
            low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
            hit = np.flatnonzero(high > low)
            edited = int(left_out is not None or without is not None)
            for t, a, b in np.unique(np.stack([text[at[hit]], low[hit], high[hit]], 1), axis=0).tolist():
                for i in ids[a:b].tolist():
                    best[t, i] = min(best.get((t, i), (edited, n)), (edited, n))

        for n in [n for n, left_out in items.short if left_out is None]:
            look_up(n, None, n, None)
            if int(edits * n) < 1:
                continue
            for k in range(n):
                look_up(n, k, n - 1, None)  # a word dropped
            for k in range(1, n - 1):
                look_up(n, k, n, k)  # changed; at either end that is a word dropped
            for k in range(1, n):
                look_up(n, None, n + 1, k)  # added
        return [(t, i, n, edited) for (t, i), (edited, n) in sorted(best.items())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            words = _words(block["text"])
            text = words.text_of_word()
            best = verify(words, candidates(words, text))
            rows = [(t, items.ids[k], len(items.words[k]), d) for (t, k), d in sorted(best.items())] + short(words, text)
            if rows:
                t, ids, n, d = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [block["doc"].take(pa.array(t)), pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(d, pa.int64())],
                    ["doc", "item", "item_words", "edits"],
                )

    return run


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, edits: float = EDITS, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with at most ``edits`` of the words edited.

    Words are white-space separated, A-Z as a-z; in scripts written without
    spaces (Chinese, Japanese, Thai and others) each character is one.  Windows of about an item's
    size share a key with it when random walks over both read the same words at
    sampled steps; ``REPEATS`` walks find nearly every leak, and each candidate
    is confirmed by its exact edit distance.  Items below ``SHORTEST`` words
    are looked up instead, whole and with each word left out: all are found, with one edit at most
    where ``edits`` allows any.  Null or empty texts and rows without an id never match.  A benchmark of more than
    ``ITEM_BYTES`` is searched in several passes over the documents.

    Returns [id, item id, item_words, edits], each pair once per document row.
    """
    source = docs.select(F.col(id).alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null")
    wanted = items.select(F.col(item).cast("long").alias("id"), F.col(item_text).alias("text")).where("id is not null and text is not null")
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // ITEM_BYTES))
    schema = T.StructType([T.StructField("doc", docs.schema[id].dataType)])
    for name in ("item", "item_words", "edits"):
        schema.add(name, "long")
    out = None
    for k in range(passes):
        rows = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        found = source.mapInArrow(_search(_Items(rows), edits), schema)
        out = found if out is None else out.union(found)
    return out.withColumnsRenamed({"doc": id, "item": item})


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row per pair."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_leaking(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    (leaking,) = free_names(docs, "leaking")
    found = written(benchmark_leaks(docs, items, id=id, text=text).select(F.col(id).alias(leaking)).distinct(), "leaking")
    return docs.join(found, docs[id] == found[leaking], "left_anti")
