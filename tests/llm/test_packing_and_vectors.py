"""Best-fit packing, whitening and hard negatives against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tether.llm import best_fit, hard_negatives, whitening
from tether.llm.tokens import word_bpe_file


@pytest.mark.parametrize("mean", [30, 400])
def test_plan_gives_each_document_one_place(mean):
    draw = np.random.RandomState(mean)
    count = np.bincount(np.clip(draw.lognormal(np.log(mean), 1, 20_000).astype(int), 1, 1000), minlength=1001)
    count[77] += 10_000  # a third of all documents
    fillings = best_fit.plan(count)
    placed = np.zeros_like(count)
    for filling, number in fillings:
        assert sum(filling) <= 1000
        np.add.at(placed, list(filling), number)
    assert (placed == count).all()
    assert sum(number for _, number in fillings) <= 1.005 * max(count @ np.arange(1001) / 1000, count[501:].sum()) + 1
    assert best_fit.plan(np.zeros(50, np.int64)) == []


def test_pieces_restore_every_document(spark):
    draw = random.Random(5)
    texts = [None, "", " ", "same words here", "same words here", "x" * 9000] + [" ".join(draw.choice(["apple", "of", "Tree!", "é"]) for _ in range(draw.randint(1, 300))) for _ in range(400)]
    rows = [(None if k == 9 else k // 2 if k < 6 else k, t, "own") for k, t in enumerate(texts)]  # ids repeat, one is null
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(5)
    size = 128
    pieces = best_fit.pack_whole_documents(docs, word_bpe_file(), size).collect()
    tokenizer = Tokenizer.from_file(word_bpe_file())
    want = sorted((str(i), tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t, _ in rows)
    cut, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["tokens"], "<u4").tolist()
        assert len(ids) == p["length"] and p["start"] == p["piece"] * size
        cut[p["doc_id"]].append((p["piece"], ids))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert sorted(x for parts in cut.values() for _, ids in parts for x in ids) == sorted(x for _, ids in want for x in ids)
    whole = {i: [x for _, ids in sorted(parts) for x in ids] for i, parts in cut.items() if i is not None and i > 2}
    assert {str(i): ids for i, ids in whole.items()} == {i: ids for i, ids in want if i != "None" and int(i) > 2}
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist() and sum(n for _, n in places) <= size
    assert len(sequences) <= sum(len(ids) for _, ids in want) / size * 1.02 + 1
    assert best_fit.pack_whole_documents(docs.limit(0), word_bpe_file()).count() == 0


def test_whitening_equals_numpy(spark):
    draw = np.random.RandomState(4)
    x = draw.randn(300, 6) @ draw.randn(6, 6)
    x[100:200] = x[100]  # copies weigh nothing
    odd = [(900, None), (901, []), (902, [None] * 6), (903, [float("inf")] * 6), (904, [1.0, 2.0])]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + odd, "at long, vector array<double>").repartition(7)
    found = whitening.whiten(rows, 3)
    distinct = np.unique(x, axis=0)
    variance, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - distinct.mean(0)) @ axes[:, :2:-1] / np.sqrt(variance[:2:-1])
    got = {r["row"]["at"]: r["whitened"] for r in found.rows.collect()}
    got = np.array([got.pop(k) for k in range(300)]) if len(got) == 300 else None
    assert np.allclose(got * np.sign((got * want).sum(0)), want) and found.count == 201 and found.identity_error < 1e-9
    assert np.allclose(found.explained, variance[:2:-1] / variance.sum())


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, vector array<double>")
    assert whitening.whiten(same) is None and whitening.whiten(same.limit(0)) is None
    line = spark.createDataFrame([(k, [float(k), 2.0 * k, 0.0]) for k in range(5)], "id long, vector array<double>")
    assert len(whitening.whiten(line).explained) == 1  # one direction only


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CHUNK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    draw = np.random.RandomState(8)
    x = draw.randint(-40, 40, (600, 8))
    x[200:400] = x[200]  # a third of all vectors are equal
    x[400:500] = x[7] + draw.randint(-6, 6, (100, 8))
    label = draw.randint(0, 3, 600)
    label[599] = 9  # an anchor without positives
    ids = draw.permutation(600) * 3
    rows = spark.createDataFrame([(int(i), int(g), v.tolist()) for i, g, v in zip(ids, label, x)], "id long, label int, x array<long>").repartition(4)
    anchors = np.append(np.arange(0, 600, 11), 599)
    asked = rows.where(F.col("id").isin([int(i) for i in ids[anchors]]))
    want = set()
    for k in set(anchors.tolist()):
        score = x @ x[k]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if label[j] == label[k] and j != k][:5]:
            fit = [j for j in order if label[j] != label[k] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]][:10]
            want |= {(ids[k], ids[p], n + 1, ids[j], score[p], score[j]) for n, j in enumerate(fit)}
    assert want and {tuple(r) for r in hard_negatives.mine_hard_negatives(rows, asked).collect()} == want
    assert hard_negatives.mine_hard_negatives(rows.limit(0), asked).count() == 0
    assert hard_negatives.mine_hard_negatives(rows, asked.limit(0)).count() == 0


def test_bounds_let_a_search_skip_cells():
    draw = np.random.RandomState(1)
    middle = draw.randn(4, 12) * 500
    x = np.round(np.repeat(middle, 500, 0) + draw.randn(2000, 12))
    cells = hard_negatives._Cells(x, np.arange(2000), np.zeros(2000), (hard_negatives._centres(x[:, :6]), hard_negatives._centres(x[:, 6:])))
    bounds = list(cells.visit(x[3]))
    assert [b for b, *_ in bounds] == sorted((b for b, *_ in bounds), reverse=True) and sum(b - a for _, a, b in bounds) == 2000
    assert all((x_ @ x[3]).max() <= bound for bound, a, b in bounds for x_ in [cells.x[a:b]])
    top = hard_negatives._Top(5)
    seen = []
    visit = cells.visit
    cells.visit = lambda anchor: (seen.append(c) or c for c in visit(anchor))
    hard_negatives._search(cells, x[3], 0, True, [top])
    assert len(seen) < len(bounds) and top.scores.tolist() == np.sort(x @ x[3])[::-1][:5].tolist()
