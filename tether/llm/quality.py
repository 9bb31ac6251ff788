"""Score text quality with a classifier learned from trusted good texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tether.llm.tables import free_names, table, widened
from tether.llm.words import blocks, distinct, words_of

SAMPLE = 10_000  # documents to learn from, about, of each kind
HIDDEN = 12
STEPS = 1000

_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".,;:", "!?", "'\"()-", "#$%&*+/<=>@[\\]^_`{|}~"]


def text_features(texts: pa.Array) -> np.ndarray:
    """Per text: shares of byte kinds, word lengths and repetition, over the whole text."""
    words = words_of(texts)
    n = len(words.first) - 1
    sizes = np.diff(words.bounds)
    full = np.flatnonzero(sizes)
    columns = [np.log1p(sizes), np.log1p(words.counts)]
    for kind in _KINDS:
        is_kind = np.zeros(256, bool)
        is_kind[[ord(c) for c in kind]] = True
        count = np.zeros(n)
        if len(full):
            count[full] = np.add.reduceat(is_kind[words.data], words.bounds[:-1][full], dtype=np.int64)
        columns.append(count / np.maximum(sizes, 1))
    count = np.maximum(words.counts, 1)
    text = words.text_of_word()
    length = words.ends - words.starts
    per_text = lambda values: np.bincount(text, values, n) / count
    last = words.data[words.ends - 1] if len(text) else np.zeros(0, np.uint8)
    marked = (last < 128) & ~np.isin(last, np.frombuffer(b".,;:0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
    again = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])) if len(text) else np.zeros(0)
    different = np.array([len(distinct(words.hashes[a:b])) for a, b in zip(words.first, words.first[1:])], float)
    columns += [per_text(length), np.sqrt(per_text(length.astype(float) ** 2)), per_text(marked), per_text(again)]
    columns += [different / count, np.log1p(different)]
    return np.stack(columns, 1)


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones.

    A linear model tells the two samples apart.  Above any of its scores lies a
    share of the unlabelled texts at least as large as the prior times that of the
    good ones; where hardly a bad text scores so high, the two are equal.  So the
    least ratio is the prior, with an allowance for the size of the samples.
    """
    x = np.concatenate([good, unlabelled])
    x = np.clip((x - unlabelled.mean(0)) / (unlabelled.std(0) + 1e-6), -8, 8)
    x = np.concatenate([x, x * x, np.ones((len(x), 1))], 1)
    side = np.repeat([1 / len(good), -1 / len(unlabelled)], [len(good), len(unlabelled)])
    weight = np.abs(side)[:, None]
    score = x @ np.linalg.solve((x * weight).T @ x + 1e-3 * np.eye(x.shape[1]), x.T @ side)
    cuts = np.quantile(score[: len(good)], np.linspace(0, 0.95, 96))
    above = lambda s: 1 - np.searchsorted(np.sort(s), cuts) / len(s)
    of_good, of_all = above(score[: len(good)]), above(score[len(good) :])
    allowed = np.sqrt(1 / len(good)) + np.sqrt(1 / len(unlabelled))
    best = ((of_all + allowed) / of_good).argmin()
    return float(np.clip(of_all[best] / of_good[best], 0.01, 0.99))


class QualityModel:
    """A small network trained by non-negative positive-unlabelled risk.

    With class prior p, the risk of calling texts bad is that over unlabelled
    texts less p times that over the good ones; where this estimate falls below
    zero the network is overfitting, and the step goes the other way.  The loss is
    the sigmoid, which is bounded: a prior slightly off moves no decision.
    """

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 1):
        draw = np.random.RandomState(seed)
        self.centre, self.scale = unlabelled.mean(0), unlabelled.std(0) + 1e-6
        wide = unlabelled.shape[1]
        self.weights = [draw.randn(wide, HIDDEN) / np.sqrt(wide), np.zeros(HIDDEN), draw.randn(HIDDEN, 1) / np.sqrt(HIDDEN), np.zeros(1)]
        p, u = self._scaled(good), self._scaled(unlabelled)
        x = np.concatenate([p, u])
        from_good = np.arange(len(x)) < len(p)
        mean = [np.zeros_like(w) for w in self.weights]
        square = [np.zeros_like(w) for w in self.weights]
        for step in range(1, STEPS + 1):
            hidden = np.tanh(x @ self.weights[0] + self.weights[1])
            z = (hidden @ self.weights[2] + self.weights[3])[:, 0]
            loss = 1 / (1 + np.exp(-z))  # of calling it bad; 1 - loss of calling it good
            slope = loss * (1 - loss)
            rest = loss[~from_good].mean() - prior * loss[from_good].mean()
            as_bad = np.where(from_good, -prior * slope / len(p), slope / len(u))
            as_good = np.where(from_good, -prior * slope / len(p), 0)
            dz = (as_good + as_bad if rest >= 0 else -as_bad)[:, None]
            dh = dz @ self.weights[2].T * (1 - hidden**2)
            grads = [x.T @ dh, dh.sum(0), hidden.T @ dz, dz.sum(0)]
            for k, g in enumerate(grads):
                g = g + 1e-4 * self.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                self.weights[k] = self.weights[k] - 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -8, 8)

    def scores(self, features: np.ndarray) -> np.ndarray:
        hidden = np.tanh(self._scaled(features) @ self.weights[0] + self.weights[1])
        return 1 / (1 + np.exp(-np.clip((hidden @ self.weights[2] + self.weights[3])[:, 0], -30, 30)))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        rows = text_features(block["text"])
        yield pa.RecordBatch.from_arrays([block["good"], pa.array(list(rows), pa.list_(pa.float64()))], ["good", "features"])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id: str = "doc_id", text: str = "text", quality: str = "quality") -> QualityModel | None:
    """Learn from documents labelled good (1) and from unlabelled text of ``docs``.

    Uses about ``sample`` documents of each kind, drawn by a hash of the id.
    Texts labelled bad are not needed and count as unlabelled.  None if no
    document is labelled good.
    """
    judged = labels.select(F.col(id).alias("of"), F.col(quality).alias("good")).groupBy("of").agg(F.max("good").alias("good"))
    told = judged.agg(F.count("good"), F.avg("good")).first()
    if not told[0] or not told[1]:
        return None
    source = docs.select(F.col(id).alias("of"), F.col(text).alias("text"))

    def drawn(ids: DataFrame, count: int, seed: int) -> DataFrame:
        share = min(1.0, sample / max(count, 1))
        return ids.where(F.pmod(F.xxhash64("of", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))

    good = drawn(judged.where("good = 1"), int(told[0] * told[1]), 1)
    rows = drawn(source, source.count(), 2).withColumn("good", F.lit(0))
    rows = rows.select("text", "good").union(source.join(good, "of").select("text", "good"))
    found = rows.mapInArrow(_featured, "good int, features array<double>").toPandas()
    known = (found["good"] == 1).to_numpy()
    if not known.any() or known.all():
        return None
    features = np.array(found["features"].tolist())
    return QualityModel(features[known], features[~known], class_prior(features[known], features[~known]))


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better; whole texts, a null one as empty).

    Without a model every document scores 0.5.  The column gets underscores in
    front where its name is taken.
    """
    (score,) = free_names(docs, "score")
    if model is None:
        return docs.withColumn(score, F.lit(0.5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            yield block.append_column(score, pa.array(model.scores(text_features(block[text])), pa.float64()))

    return docs.mapInArrow(run, widened(docs, (score, T.DoubleType())))


def drop_poor(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that score below 0.5 after learning from all labels."""
    scored = score_quality(docs, learn_quality(docs, labels, id=id, text=text), text)
    return scored.where(F.col(scored.columns[-1]) >= 0.5).select(*docs.columns)


def _held_out(id: str = "doc_id"):
    return F.crc32(F.col(id).cast("string")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a third of the ids, told by their checksum, is never learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels")
    model = learn_quality(docs.where(~_held_out()), labels.where(~_held_out()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
