"""Remove passages that an earlier document already holds, word for word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tether.llm.tables import free_names, table, widened
from tether.llm.words import blocks, mix, window_hashes, window_texts, words_of

BLOCK_BYTES = 4 << 20  # repeats within a block of text are settled there and not shuffled
WINDOW = 13
GRAM = 4
BUCKETS = 32  # at least
BUCKET_TEXT_BYTES = 24 << 20  # text whose windows one grouping task compares
BUCKET_WINDOWS = BUCKET_TEXT_BYTES // 4  # a bucket with more is divided
SORTED_WINDOWS = 1 << 19  # about so many are compared at a time, in a fraction of a bucket's memory

_BUCKETED = "bucket long, known boolean, ids binary, counts binary, hashes binary"
_COUNTED = "bucket long, windows long"
_REPEATED = "id long, hashes binary"


def _buckets(words: np.ndarray, width: int, buckets: int) -> np.ndarray:
    """A bucket for each window, by the least hash among its runs of ``GRAM`` words.

    Equal windows share that run, and neighbouring windows mostly do: a
    document's windows reach few buckets, however many there are.
    """
    gram = min(GRAM, width)
    least = window_hashes(words, gram)
    left, step = width - gram, 1
    while left:
        step = min(step, left)
        least = np.minimum(least[:-step], least[step:])
        left, step = left - step, 2 * step
    return (mix(least) % np.uint64(buckets)).astype(np.int64)


def _windows(block: pa.RecordBatch, width: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash and bucket of each window in a block, whose words are held a part at a time."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for part in blocks(iter([block]), "text"):
        words = words_of(part["text"])
        at, text = window_texts(words, width)
        if len(at):
            ids = part["id"].to_numpy(zero_copy_only=False)[text]
            found.append((ids, window_hashes(words.hashes, width)[at], _buckets(words.hashes, width, buckets)[at]))
    ids, hashes, buckets_of = map(np.concatenate, zip(*found))
    return ids, hashes, buckets_of


def _runs(ids: np.ndarray, hashes: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Hashes with their documents, a run of equal ids stored once."""
    cut = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1)) if len(ids) else np.zeros(0, int)
    counts = np.diff(np.append(cut, len(ids))).astype(np.uint32)
    return ids[cut].tobytes(), counts.tobytes(), hashes.tobytes()


def _count_windows(width: int, buckets: int):
    """How many windows each bucket would get, those repeated inside a block counted once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for block in blocks(batches, "text", BLOCK_BYTES):
            _, hashes, buckets_of = _windows(block, width, buckets)
            once = np.unique(hashes, return_index=True)[1]
            counts += np.bincount(buckets_of[once], minlength=buckets)
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), pa.array(counts[full])], ["bucket", "windows"])

    return run


def _divisions(source: DataFrame, width: int, buckets: int) -> np.ndarray:
    """Into how many each bucket is divided: a frequent phrase can draw many different windows into one."""
    counted = source.mapInArrow(_count_windows(width, buckets), _COUNTED).groupBy("bucket").agg(F.sum("windows").alias("windows"))
    divisions = np.ones(buckets, np.int64)
    for bucket, windows in counted.where(F.col("windows") > BUCKET_WINDOWS).collect():
        divisions[bucket] = -(-windows // BUCKET_WINDOWS)
    return divisions


def _hash_windows(width: int, divisions: np.ndarray):
    """Per block of documents and bucket: each distinct window with its first document.

    Repeats inside the block are settled here, so a passage that a third of all
    documents share reaches its bucket once per block only.  Windows found
    repeated travel along as ``known``; they need no comparison, so a hash of
    their first document spreads them over the buckets.
    """
    buckets = len(divisions)

    def emit(bucket, known, ids, hashes):
        return (bucket, known, *_runs(ids, hashes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            ids, hashes, buckets_of = _windows(block.sort_by("id"), width, buckets)
            if not len(ids):
                continue
            buckets_of += buckets * (hashes % divisions[buckets_of].astype(np.uint64)).astype(np.int64)
            order = np.argsort(hashes, kind="stable")  # ids ascend, so the first of equals is the smallest
            h, i = hashes[order], ids[order]
            new = np.append(True, h[1:] != h[:-1])
            later = i > i[np.flatnonzero(new)][np.cumsum(new) - 1]
            rows = []
            if later.any():
                back = np.sort(order[later])
                spread = int(mix(ids[back[:1]])[0] % np.uint64(buckets))
                rows.append(emit(spread, True, ids[back], hashes[back]))
            keep = np.sort(order[new])
            h, i, bucket = hashes[keep], ids[keep], buckets_of[keep]
            order = np.argsort(bucket, kind="stable")
            h, i, bucket = h[order], i[order], bucket[order]
            cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
            rows += [emit(int(bucket[a]), False, i[a:b], h[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.bool_(), *[pa.binary()] * 3))],
                ["bucket", "known", "ids", "counts", "hashes"],
            )

    return run


def _repeated(group: pa.Table) -> pa.Table:
    """Of one bucket's windows, those that a document with a smaller id holds too."""
    rows = []
    for known, *data in zip(*(group[c] for c in ("known", "ids", "counts", "hashes"))):
        ids, counts, hashes = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(data, (np.int64, np.uint32, np.uint64)))
        rows.append((known.as_py(), ids, counts, hashes))
    found = [(np.repeat(ids, counts), hashes) for known, ids, counts, hashes in rows if known]
    rows = [row for row in rows if not row[0]]
    parts = 1 << (sum(len(hashes) for *_, hashes in rows) // SORTED_WINDOWS).bit_length()
    for part in range(parts):  # equal windows end in the same bits
        i, h = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for _, ids, counts, hashes in rows:
            at = np.flatnonzero(hashes & np.uint64(parts - 1) == part)
            i.append(np.repeat(ids, counts)[at])
            h.append(hashes[at])
        i, h = np.concatenate(i), np.concatenate(h)
        if not len(h):
            continue
        order = np.argsort(h)
        h, i = h[order], i[order]
        start = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
        least = np.repeat(np.minimum.reduceat(i, start), np.diff(np.append(start, len(h))))
        found.append((i[i > least], h[i > least]))
    if not found:
        return pa.table({"id": pa.array([], pa.int64()), "hashes": pa.array([], pa.binary())})
    i = np.concatenate([f[0] for f in found])
    h = np.concatenate([f[1] for f in found])
    order = np.argsort(i, kind="stable")
    i, h = i[order], h[order]
    cuts = np.flatnonzero(np.diff(i, prepend=i[0] - 1)) if len(i) else np.zeros(0, int)
    ends = np.append(cuts[1:], len(i)) if len(i) else cuts
    return pa.table({"id": pa.array(i[cuts], pa.int64()), "hashes": pa.array([h[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())})


def _cut(width: int, text: str, gone: str, n_words: str, n_removed: str):
    """Drop each text's words that a repeated window covers, with the white space after them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            words = words_of(block[text])
            drop = np.zeros(len(words.starts) + 1, np.int64)
            lists = block[gone].to_pylist()
            hit = [k for k, x in enumerate(lists) if x]
            if hit:
                windows = window_hashes(words.hashes, width)
                for k in hit:
                    a, b = words.first[k], words.first[k + 1] - width + 1
                    at = a + np.flatnonzero(np.isin(windows[a:b], np.frombuffer(b"".join(lists[k]), np.uint64)))
                    drop[at] += 1
                    drop[at + width] -= 1
            dropped = np.cumsum(drop[:-1]) > 0  # overlapping windows merge into one interval
            removed = np.diff(np.append(0, np.cumsum(dropped))[words.first])
            texts = block[text]
            if removed.any():
                values = texts.to_pylist()
                for k in np.flatnonzero(removed):
                    a, b = words.first[k], words.first[k + 1]
                    left = np.flatnonzero(~dropped[a:b]) + a
                    if not len(left):
                        values[k] = ""
                        continue
                    new = np.append(True, np.diff(left) > 1)  # runs of kept words stay as they are
                    first, last = left[new], left[np.append(new[1:], True)]
                    pieces = [words.data[words.starts[x] : words.ends[y]].tobytes() for x, y in zip(first, last)]
                    values[k] = b" ".join(pieces).decode()
                texts = pa.array(values, pa.string())
            out = {c: block[c] for c in block.schema.names if c != gone} | {text: texts}
            out |= {n_words: pa.array(words.counts, pa.int64()), n_removed: pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_pydict(out)

    return run


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the words of any window that a smaller-id document holds too.

    A window is ``window`` consecutive words (runs of bytes other than ASCII
    white space) of one document.  Windows are hashed by a polynomial over word
    hashes, grouped by hash, and judged on the input: overlapping repeated
    windows merge into one removed interval.  Kept runs keep their own white
    space and are joined by one space; untouched texts stay as they are.

    Every input row gives one row, with all its columns and ``n_words`` and
    ``n_removed`` (with underscores in front when taken).  Null texts have no
    words and stay null.  Rows without an id are never cut and count as no
    one's earlier copy; rows sharing an id count as one document.

    Hashes have 64 bits, and only windows of one bucket or block are compared.
    So of n windows about n * BUCKET_WINDOWS / 2**65 are taken for another by
    chance: three in 100 TB of text.
    """
    gone, of, n_words, n_removed = free_names(docs, "repeated_hashes", "of", "n_words", "n_removed")
    source = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(BUCKETS, -(-size // BUCKET_TEXT_BYTES))
    repeated = (
        source.mapInArrow(_hash_windows(window, _divisions(source, window, buckets)), _BUCKETED)
        .groupBy("bucket")
        .applyInArrow(_repeated, _REPEATED)
        .groupBy("id")
        .agg(F.collect_list("hashes").alias(gone))
    )
    joined = docs.join(repeated.select(F.col("id").alias(of), gone), docs[id].cast("long") == F.col(of), "left").drop(of)
    schema = widened(docs, (n_words, T.LongType()), (n_removed, T.LongType()))
    return joined.mapInArrow(_cut(window, text, gone, n_words, n_removed), schema)


def repeated_spans_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, removed words and the SHA-256 of the kept words joined by one space."""
    cut = remove_repeated_spans(table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
