"""Words of many texts at once, as hashes in numpy arrays.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Inside a task, texts arrive as Arrow batches; hashing whole byte buffers costs a
few nanoseconds a byte, where splitting into Python strings costs ten times that.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BLOCK_BYTES = 1 << 20  # text bytes whose words are held at a time
SPAN = 1 << 16  # bytes hashed at a time: their arrays take 30 times that and fit a processor's cache

_TRIM = getattr(ctypes.pythonapi, "malloc_trim", None)  # only the GNU C library has it

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_STEP = U64(0x9E3779B97F4A7C15)  # odd, so its powers can be inverted modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=U64) * _STEP)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]  # A-Z as a-z


class _Powers:
    """Powers of the step and of its inverse, grown on demand."""

    up = down = np.ones(1, U64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = n * 5 // 4
            inverse = pow(int(_STEP), -1, 1 << 64)
            for name, base in (("up", int(_STEP)), ("down", inverse)):
                p = np.full(size, base, U64)
                p[0] = 1
                setattr(cls, name, np.multiply.accumulate(p))
        return cls.up, cls.down


@dataclass
class Words:
    """Words of several texts in order: ``hashes``, byte ``starts`` and ``ends`` in
    ``data``; text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash each word by its bytes alone, some words at a time."""
    hashes = np.empty(len(starts), U64)
    k = 0
    while k < len(starts):
        a = int(starts[k])
        stop = max(k + 1, int(np.searchsorted(ends, a + SPAN, "right")))
        size = int(ends[stop - 1]) - a
        up, down = _Powers.to(size)
        sums = np.zeros(size + 1, U64)
        np.cumsum(codes[data[a : a + size]] * up[:size], out=sums[1:])
        first = starts[k:stop] - a
        hashes[k:stop] = (sums[ends[k:stop] - a] - sums[first]) * down[first]
        k = stop
    return mix(hashes)


def words_of(texts: pa.Array, fold_case: bool = False) -> Words:
    """Hash the words of a string array (null: no words); A-Z count as a-z with fold_case."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    bounds = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8) if n else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if n else None
    size = int(bounds[-1] - bounds[0])
    data = np.frombuffer(raw, np.uint8, size, int(bounds[0])) if size else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    start = inside[1:-1] & ~inside[:-2]
    end = inside[1:-1] & ~inside[2:]
    edge = np.unique(bounds[(bounds > 0) & (bounds < size)])  # words never span two texts
    start[edge] = inside[edge + 1]
    end[edge - 1] = inside[edge]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    hashes = _word_hashes(data, starts, ends, _BYTE_FOLDED if fold_case else _BYTE)
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), hashes)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different hashes, sorted (several times faster than ``np.unique``, which fills a hash table)."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Polynomial (Rabin-Karp) hash of every ``width`` consecutive word hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, U64)
    total = hashes[:n].copy()
    for k in range(1, width):
        total *= _STEP
        total += hashes[k : n + k]
    return mix(total)


def window_texts(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows lying in one text, and the number of that text."""
    text = words.text_of_word()
    n = max(len(text) - width + 1, 0)
    at = np.flatnonzero(text[:n] == text[len(text) - n :])
    return at, text[at]


def release_memory() -> None:
    """Give memory that this process has freed back to the system.

    Spark reuses its Python processes, and both Arrow and the C library, from
    which numpy has its arrays, keep freed memory: it would add up over a job's steps.
    """
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def blocks(batches: Iterator[pa.RecordBatch], text: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or a single longer text."""
    for batch in batches:
        release_memory()  # of the batch before, or of an earlier step
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    release_memory()
