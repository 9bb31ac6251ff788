"""Pack whole documents into as few sequences as possible.

Which lengths share a sequence is decided on the histogram of lengths alone: a
linear program over fillings ("configurations") is solved by multiplicative
weights, its solution is rounded to whole sequences, and what remains goes where
it fits best.  The documents then take their places by rank within their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tether.llm.tables import table
from tether.llm.tokens import encoder, word_bpe_file
from tether.llm.words import blocks
from tether.settings import written

SEQUENCE = 4096
END = 1
PASSES = 4  # of solving and rounding
ROUNDS = 10  # of multiplicative weights in each pass
NEAR_BEST = 0.98  # fillings worth this share of the best one are taken up too
RATE = 0.5  # how fast a covered length loses value


def _best_fillings(value: np.ndarray, count: np.ndarray, draw: np.random.RandomState) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack: for every room, the greatest total value of lengths that fit, and one length to take first (0: leave a place free).

    Among equally good lengths one is drawn by how many documents have it, so that fillings differ.
    """
    size = len(value) - 1
    best, first = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    falling = value[::-1]
    with np.errstate(divide="ignore"):
        common = np.log(count * np.arange(size + 1.0) ** 2)[::-1]  # long ones first, while short ones can still fill up
    luck = draw.gumbel(size=2 * size)
    for room, at in zip(range(1, size + 1), draw.randint(0, size, size)):
        total = falling[size - room : size] + best[:room]
        top = total.max()
        if top > best[room - 1]:
            equal = np.flatnonzero(total > top - 1e-6)
            k = equal[(common[size - room + equal] + luck[at + equal]).argmax()] if len(equal) > 1 else equal[0]
            best[room], first[room] = top, room - k
        else:
            best[room] = best[room - 1]
    return best, first


def _fractional(count: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Fillings and how often to use each, so that every length is covered about as often as it occurs.

    Each round prices the lengths, finds the best filling that holds each of
    them, raises the good ones, and lowers the value of the lengths that they
    cover.  Returns (fillings as rows of lengths, amounts) per round.
    """
    size = len(count) - 1
    lengths = np.flatnonzero(count)
    covered, found, draw = np.zeros(size + 1), [], np.random.RandomState(size)
    for _ in range(ROUNDS):
        value = np.full(size + 1, -np.inf)
        value[lengths] = lengths * np.exp(-RATE * np.round(covered[lengths], 1))  # rounded, so that equally covered lengths tie
        best, first = _best_fillings(value, count, draw)
        seeds = lengths[value[lengths] + best[size - lengths] >= NEAR_BEST * best[size]]
        rows, room = [seeds], size - seeds
        while room.any():
            step = first[room]
            rows.append(step)
            room = np.where(step > 0, room - step, np.maximum(room - 1, 0))
        fillings = np.sort(np.stack(rows, 1), 1)[:, ::-1]
        fillings = fillings[:, fillings.any(0)]
        amount = count[seeds].astype(float)
        cover = lambda: np.bincount(fillings.ravel(), np.repeat(amount, fillings.shape[1]), size + 1) / np.maximum(count, 1)
        amount /= cover()[fillings].max(1, initial=1, where=fillings > 0)  # none of its lengths is covered more than once a round
        covered += cover()
        found.append((fillings, amount))
    used = sum((amount * fillings.sum(1)).sum() for fillings, amount in found)
    return [(fillings, amount * (count @ np.arange(size + 1)) / used) for fillings, amount in found]


def plan(count: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Fillings with the number of sequences of each, for ``count[n]`` documents of length n.

    Every document has exactly one place.  The work depends on the sequence
    size, not on the number of documents.
    """
    left, used = count.copy(), Counter()
    for _ in range(PASSES):  # each rounds down, and the next solves for what is left
        if not left.any():
            break
        owed = 0.0
        for fillings, amounts in _fractional(left):
            for filling, amount in zip(fillings, amounts):
                owed += amount  # what rounding down left over goes to the next filling
                if owed < 1:
                    continue
                lengths, times = np.unique(filling[filling > 0], return_counts=True)
                whole = min(int(owed), int((left[lengths] // times).min()))
                owed -= int(owed)
                if whole:
                    left[lengths] -= whole * times
                    used[tuple(filling[filling > 0].tolist())] += whole
    return [*used.items(), *_fit_rest(left)]


def _fit_rest(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first; sequences with the same filling are handled as one."""
    size, used = len(left) - 1, Counter()
    open_: list[Counter] = [Counter() for _ in range(size + 1)]  # by room: filling -> number
    rooms = np.zeros(size + 1, bool)
    for n in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[n])
        while todo:
            room = n + int(rooms[n:].argmax())
            if not rooms[room]:
                per = size // n
                new = [((n,) * per, todo // per), ((n,) * (todo % per), 1 if todo % per else 0)]
                todo = 0
            else:
                filling, number = open_[room].popitem()
                rooms[room] = bool(open_[room])
                per = room // n
                fill = min(number, todo // per)
                new = [(filling + (n,) * per, fill), (filling, number - fill)]
                todo -= fill * per
                if fill < number and todo:
                    new = [new[0], (filling + (n,) * todo, 1), (filling, number - fill - 1)]
                    todo = 0
            for filling, number in new:
                if number:
                    rest = size - sum(filling)
                    if rest:
                        open_[rest][filling] += number
                        rooms[rest] = True
                    else:
                        used[filling] += number
    for group in open_:
        used.update(group)
    return list(used.items())


def _places(fillings: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Per length, runs of ranks with their first sequence and their offset: rows of [length, rank, sequence, offset]."""
    rows, taken, sequence = [], Counter(), 0
    for filling, number in fillings:
        offset = 0
        for n in filling:
            rows.append((n, taken[n], sequence, offset))
            taken[n] += number
            offset += n
        sequence += number
    places = np.array(rows, np.int64).reshape(-1, 4)
    return places[np.lexsort((places[:, 1], places[:, 0]))]


def _tokenise(tokenizer: str, size: int, id: str, text: str):
    names = [id, "piece", "start", "length", "tokens", "part", "nth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for block in blocks(batches, text):
            ids, bounds = encoder(tokenizer).encode(block[text], END)
            rows = []
            for doc, a, b in zip(block[id].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                for k, at in enumerate(range(a, b, size)):
                    n = min(size, b - at)
                    rows.append((doc, k, at - a, n, ids[at : at + n].tobytes(), part, seen[n]))
                    seen[n] += 1
            kinds = [block[id].type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run


def pack_whole_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every document a place in a sequence of at most ``size`` token ids, with little left free.

    A document is its text's ids by the tokenizer file and a closing id 1; a
    null text counts as empty.  Only documents longer than a sequence are cut,
    into whole sequences and a rest.  Ids may be null or repeated; every row is a
    document of its own.

    Returns a row per piece: the id, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``tokens`` (little-endian unsigned 32-bit
    ids), ``sequence_id`` and ``offset`` (in the sequence).
    """
    kinds = {"piece": T.IntegerType(), "tokens": T.BinaryType(), "part": T.IntegerType()}
    schema = T.StructType([docs.schema[id]])
    for name in ("piece", "start", "length", "tokens", "part", "nth"):
        schema.add(name, kinds.get(name, T.LongType()))
    pieces = written(docs.select(id, text).mapInArrow(_tokenise(tokenizer, size, id, text), schema), "pieces")
    per_part = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    starts = written(per_part.select("length", "part", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")), "starts")
    count = np.zeros(size + 1, np.int64)
    for n, total in starts.groupBy("length").agg(F.sum("count")).collect():  # at most ``size`` lengths
        count[n] = total
    places = _places(plan(count))
    keys = places[:, 0] << 44 | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["before"].to_numpy() + batch["nth"].to_numpy()
            at = np.searchsorted(keys, batch["length"].to_numpy() << 44 | rank, "right") - 1
            sequence = places[at, 2] + rank - places[at, 1]
            columns = [batch[c] for c in (id, "piece", "start", "length", "tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(places[at, 3])], [*out.names])

    out = T.StructType(schema.fields[:5]).add("sequence_id", T.LongType()).add("offset", T.LongType())
    return pieces.join(starts.drop("count"), ["length", "part"]).select(*schema.names[:5], "nth", "before").mapInArrow(place, out)


def best_fit_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = pack_whole_documents(table(spark, folder, "documents"), word_bpe_file())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
