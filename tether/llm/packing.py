"""Pack tokenised documents into training sequences with almost no padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tether.llm.tables import table
from tether.llm.tokens import encoder, word_bpe_file
from tether.llm.words import blocks

SEQUENCE = 4096
OPEN_WINDOWS = 2000  # partially filled windows a task holds at most


class _Packer:
    """Sum-of-squares packing: ``level[h]`` counts the open windows filled to h.

    Each piece goes where the sum of squared counts ends smallest.  That keeps
    fill levels varied, so that later pieces find a window they fill exactly.
    """

    def __init__(self, size: int, first_sequence: int):
        self.size, self.next = size, first_sequence
        self.level = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list]] = {}  # by level; a window is a list of pieces
        self.windows = 0
        self.rows: list[tuple] = []

    def add(self, doc, ids: np.ndarray) -> None:
        full = len(ids) // self.size * self.size
        for start in range(0, full, self.size):
            self._close([(doc, start, ids[start : start + self.size], len(ids))])
        if full < len(ids):
            self._place((doc, full, ids[full:].copy(), len(ids)))  # a view would keep the whole block's ids while it waits
            if self.windows > OPEN_WINDOWS:
                self._merge()

    def _place(self, piece: tuple) -> None:
        n = len(piece[2])
        counts = self.level[: self.size - n + 1]  # windows with room
        after = self.level[n:].copy()
        after[-1] = -1  # a filled window leaves the count: no square to add
        change = np.where(counts > 0, after - counts, self.size * OPEN_WINDOWS)
        at = int(change.argmin())
        if self.level[n] < change[at] + 0.5:  # a new window adds 2 * level[n] + 1
            at = 0
        window = self._take(at) if at else []
        window.append(piece)
        self._put(window, at + n)

    def _take(self, at: int) -> list:
        self.level[at] -= 1
        self.windows -= 1
        return self.open[at].pop()

    def _put(self, window: list, filled: int) -> None:
        if filled == self.size:
            self._close(window)
        else:
            self.open.setdefault(filled, []).append(window)
            self.level[filled] += 1
            self.windows += 1

    def _close(self, window: list) -> None:
        offset = 0
        for doc, start, ids, doc_tokens in window:
            self.rows.append((doc, start, len(ids), ids.tobytes(), doc_tokens, self.next, offset))
            offset += len(ids)
        self.next += 1

    def _merge(self) -> None:
        """Refill all open windows one after another, cutting pieces where one is full."""
        pieces = [p for at in sorted(self.open, reverse=True) for w in self.open[at] for p in w]
        self.level[:] = 0
        self.open, self.windows = {}, 0
        window, filled = [], 0
        for doc, start, ids, doc_tokens in pieces:
            while len(ids):
                part = ids[: self.size - filled]
                window.append((doc, start, part, doc_tokens))
                filled, start, ids = filled + len(part), start + len(part), ids[len(part) :]
                if filled == self.size:
                    self._close(window)
                    window, filled = [], 0
        if filled:
            self._put(window, filled)

    def finish(self) -> None:
        """Close the last window as sequences whose lengths are powers of two, which need no padding."""
        self._merge()
        rest = [p for windows in self.open.values() for w in windows for p in w]
        left = sum(len(p[2]) for p in rest)
        self.open = {}
        while left:
            room, window = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc, start, ids, doc_tokens = rest.pop(0)
                window.append((doc, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    rest.insert(0, (doc, start + room, ids[room:], doc_tokens))
                room -= min(len(ids), room)
            self._close(window)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut and pack every document into sequences of at most ``size`` token ids.

    A document is its text's ids by the tokenizer file and a closing id 2; a
    null text counts as empty.  Whole sequences are cut off long documents, and
    the rest is packed by sum of squares within each input partition, so no
    text is shuffled.  When a task ends (or holds ``OPEN_WINDOWS``) its open
    windows are merged by cutting, so only sequences whose length is a power of
    two stay below ``size``.

    Returns a row per piece: the id, ``start`` (ids of the document before it),
    ``length``, ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (in the sequence).  Ids may be null or
    repeated; every row is a document of its own.
    """
    names = ["start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([docs.schema[id]])
    for name in names:
        schema.add(name, T.BinaryType() if name == "tokens" else T.LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(size, TaskContext.get().partitionId() << 36)
        kind = None

        def out() -> Iterator[pa.RecordBatch]:
            if packer.rows:
                columns = list(zip(*packer.rows))
                packer.rows = []
                kinds = [kind, *(pa.binary() if n == "tokens" else pa.int64() for n in names)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [id, *names])

        for block in blocks(batches, text):
            kind = block[id].type
            ids, bounds = encoder(tokenizer).encode(block[text])
            for doc, a, b in zip(block[id].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                packer.add(doc, ids[a:b])
            yield from out()
        packer.finish()
        yield from out()

    return docs.select(id, text).mapInArrow(run, schema)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = pack_documents(table(spark, folder, "documents"), word_bpe_file())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
