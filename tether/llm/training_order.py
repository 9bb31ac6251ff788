"""Write token sequences in a random but reproducible order, in shards of fixed-size records."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tether.llm.tables import table
from tether.llm.tokens import END, encoder, forget_encoders, word_bpe_file
from tether.llm.words import U64, blocks, mix
from tether.settings import scratch_path, written

SEQUENCE = 2048
SHARD_SEQUENCES = 1024  # 4 MB
ROUNDS = 4


def permute(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to count - 1: a Feistel network over the next power of four.

    Values that leave the range are permuted again until they are back in it.
    """
    half = max(1, ((max(count, 2) - 1).bit_length() + 1) // 2)
    low = U64((1 << half) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=U64) + U64(key * ROUNDS % (1 << 63)))
    out = index.astype(U64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> U64(half), out[walking] & low
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & low)
        out[walking] = (left << U64(half)) | right
        walking = out >= U64(count)
    return out.astype(np.int64)


def _cut(tokenizer: str, size: int, kind: type, id_text: str):
    """One stream of ids per task, cut into sequences and compressed; the last is filled up with the closing id."""
    codec = lambda: pa.Codec("zstd", 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done, left = TaskContext.get().partitionId(), 0, np.zeros(0, kind)

        def rows(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal done
            packed = [codec().compress(s.tobytes(), asbytes=True) for s in ids.reshape(-1, size)]
            at = np.arange(done, done + len(packed))
            done += len(packed)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(packed), part, np.int64)), pa.array(at), pa.array(packed, pa.binary())], ["part", "nth", "ids"])

        for block in blocks(batches, id_text):
            left = np.append(left, encoder(tokenizer).encode(block[id_text])[0].astype(kind))
            whole = len(left) // size * size
            if whole:
                yield rows(left[:whole])
                left = left[whole:]
        if len(left):
            yield rows(np.append(left, np.full(size - len(left), END, kind)))

    return run


def _unpack(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()  # Spark reuses the processes that cut the texts
        for batch in batches:
            ids = [pa.Codec("zstd").decompress(x, length, asbytes=True) for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["shard"], batch["slot"], pa.array(ids, pa.binary())], ["shard", "slot", "ids"])

    return run


def write_training_order(docs: DataFrame, path: str, tokenizer: str, key: int = 1, size: int = SEQUENCE, text: str = "text") -> int:
    """Write the documents' token ids as sequences of ``size`` in a keyed random order; returns their number.

    Ids of whole texts (null: none), each closed by id 2, run on through the
    sequences of a task; only a task's last one is filled up with id 2.  A record
    takes exactly ``size`` little-endian ids of 2 bytes (4 for vocabularies above
    65,536) and one more id 2, the writer's record separator.  Slot k lies in folder
    shard=k // 1024 at record k % 1024: a reader can start or resume at any slot
    and read on sequentially.
    """
    spark = docs.sparkSession
    kind = np.uint16 if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
    cut = written(docs.select(text).mapInArrow(_cut(tokenizer, size, kind, text), "part long, nth long, ids binary"), "sequences")
    parts = cut.groupBy("part").agg(F.count("*").alias("count"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    parts = written(parts.select("part", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")), "parts")
    count = parts.agg(F.sum("count")).first()[0] or 0

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), count, key))

    placed = cut.join(parts, "part").select("ids", slot(F.col("before") + F.col("nth")).alias("slot"))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / SHARD_SEQUENCES)).repartitionByRange("shard")
    ends = "".join(chr(b) for b in np.array([END], kind).tobytes())
    (
        placed.mapInArrow(_unpack(size * np.dtype(kind).itemsize), "shard long, slot long, ids binary")
        .sortWithinPartitions("shard", "slot")
        .select("shard", F.col("ids").cast("string").alias("value"))
        .write.partitionBy("shard").option("lineSep", ends).text(path)
    )
    return count


def read_training_order(spark: SparkSession, path: str, first: int = 0, size: int = SEQUENCE, id_bytes: int = 2) -> DataFrame:
    """Sequences from slot ``first`` on: [slot, shard, offset (bytes in the shard), ids_crc32]."""
    length, stride = size * id_bytes, (size + 1) * id_bytes  # a separator follows each record
    at = F.sequence(F.lit(0), (F.col("length") / stride).cast("int") - 1)
    # A lambda that named the column would copy the whole file for each record.
    sums = F.transform(F.array("content"), lambda data: F.transform(at, lambda n: F.crc32(F.substring(data, n * stride + 1, F.lit(length)))))[0]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0")
    files = files.withColumn("shard", F.regexp_extract("path", r"shard=(\d+)/", 1).cast("long"))
    records = files.where(F.col("shard") >= first // SHARD_SEQUENCES).select("shard", F.posexplode(sums).alias("n", "ids_crc32"))
    slot = F.col("shard") * SHARD_SEQUENCES + F.col("n")
    return records.select(slot.alias("slot"), "shard", (F.col("n").cast("long") * stride).alias("offset"), "ids_crc32").where(F.col("slot") >= first)


def shuffled_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shuffled training sequences to the work folder and list the records read back."""
    path = scratch_path(spark, "shards")
    if not write_training_order(table(spark, folder, "documents"), path, word_bpe_file()):
        return spark.createDataFrame([], "slot long, shard long, offset long, ids_crc32 long")
    return read_training_order(spark, path)
