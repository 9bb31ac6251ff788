"""Corpus operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import tracemalloc
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tether.llm import benchmark_leaks, near_duplicates, packing, quality, repeated_spans, training_order, words
from tether.llm.tokens import TokenEncoder, word_bpe_file

DOCS = "doc_id long, text string, score int, value string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdé") for _ in range(draw.randint(1, 6))) for _ in range(300)]
    make = lambda n: [draw.choice(words) for _ in range(n)]
    base = make(200)
    rows: list[str | None] = [None, "", " \n\t", "one", "one", "Two words", "two WORDS", " ".join(make(30_000)), "x" * 50_000]
    for k in range(60):
        copy = list(base)
        for _ in range(k % 12):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        rows.append(draw.choice([" ", "\n"]).join(copy))
    rows += [" ".join(make(draw.randint(1, 80)) + base[20:60] + make(15)) for _ in range(40)] + [rows[20]] * 5
    order = list(range(len(rows)))
    draw.shuffle(order)
    return [(3 * i + 1, rows[k]) for i, k in enumerate(order)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 7, "kept") for i, t in texts], DOCS).repartition(5)


def _split(text):
    return (text or "").encode().split()


def test_columns_may_have_any_name(docs):
    clashing = docs.selectExpr("doc_id", "text", "score as _of", "score as of", "value as repeated_hashes", "value as n_removed")
    cut = repeated_spans.remove_repeated_spans(clashing)
    assert cut.columns == [*clashing.columns, "n_words", "_n_removed"] and cut.where("_of != 7 or of != 7 or n_removed != 'kept'").isEmpty()


def test_repeated_spans(docs, texts):
    width, first = 13, {}
    for i, t in texts:
        w = _split(t)
        for k in range(len(w) - width + 1):
            first.setdefault(tuple(w[k : k + width]), i)
    got = {r["doc_id"]: r for r in repeated_spans.remove_repeated_spans(docs).collect()}
    for i, t in texts:
        w = _split(t)
        gone = [False] * len(w)
        for k in range(len(w) - width + 1):
            if first[tuple(w[k : k + width])] < i:
                gone[k : k + width] = [True] * width
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["value"]) == (len(w), sum(gone), "kept")
        assert _split(got[i]["text"]) == [x for x, g in zip(w, gone) if not g]
        if not any(gone):
            assert got[i]["text"] == t


def test_no_bucket_takes_most_of_the_repeated_windows(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "BUCKET_WINDOWS", 500)
    draw = random.Random(5)
    make = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    phrase = min((make(4) for _ in range(3000)), key=lambda w: repeated_spans.window_hashes(repeated_spans.words_of(pa.array([" ".join(w)])).hashes, 4)[0])
    shared = " ".join(make(40))
    rows = [(k, " ".join(make(9) + phrase + make(9))) for k in range(1000)] + [(k, shared) for k in range(1000, 1200)]
    divisions = repeated_spans._divisions(spark.createDataFrame(rows, "id long, text string"), 13, 32)
    blocks = [pa.RecordBatch.from_pylist([{"id": i, "text": t} for i, t in rows[k : k + 10]]) for k in range(0, len(rows), 10)]
    out = [r for b in repeated_spans._hash_windows(13, divisions)(iter(blocks)) for r in b.to_pylist()]
    assert len({r["bucket"] for r in out if r["known"]}) > 8
    windows = {}
    for r in out:
        if not r["known"]:
            windows[r["bucket"]] = windows.get(r["bucket"], 0) + len(r["hashes"]) // 8
    assert sum(windows.values()) > 10_000 and max(windows.values()) < 1000


def test_a_bucket_is_compared_in_bounded_memory():
    """Made-up hashes: 40 documents with 50,000 windows each, of which the last has those of the first."""
    hashes = words.mix(np.arange(1_950_000, dtype=np.uint64)).reshape(39, -1)
    rows = [{"bucket": 0, "known": False, **dict(zip(("ids", "counts", "hashes"), repeated_spans._runs(np.full(50_000, k), hashes[k % 39])))} for k in range(40)]
    group = pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int64()), ("known", pa.bool_()), *[(c, pa.binary()) for c in ("ids", "counts", "hashes")]]))
    tracemalloc.start()
    found = repeated_spans._repeated(group)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(r["id"], set(np.frombuffer(r["hashes"], np.uint64))) for r in found.to_pylist()] == [(39, set(hashes[0]))]
    assert most < 3 * group.nbytes, (most, group.nbytes)


def test_repeated_spans_digest(spark, data_root):
    folder = str(data_root / "sf0.001")
    row = repeated_spans.repeated_spans_digest(spark, folder).where("n_removed = 0").first()
    text = spark.read.parquet(f"{folder}/documents.parquet").where(F.col("doc_id") == row["doc_id"]).first()["text"]
    assert row["kept_sha256"] == hashlib.sha256(b" ".join(_split(text))).hexdigest()


@pytest.mark.parametrize("part", [1000, 10])
def test_near_duplicates(docs, texts, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "PART_DOCUMENTS", part)  # 10 splits the large group into parts
    monkeypatch.setattr(near_duplicates, "NODE_DOCUMENTS", part)
    sets = {}
    for i, t in texts:
        w = [x.lower() for x in _split(t)]
        sets[i] = {tuple(w[k : k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_estimates_rarely_drop_a_pair_at_the_threshold(percent):
    n, p = near_duplicates.VALUES, percent / 100
    low = [k for k in range(n + 1) if k / n < p - near_duplicates.SLACK]
    assert sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in low) < 0.0005


def test_near_copies_are_linked_with_a_leader_instead_of_branching_further(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_DOCUMENTS", 50)
    branch, further = near_duplicates._branch, []
    monkeypatch.setattr(near_duplicates, "_branch", lambda levels, trees: further.append(trees is None) or branch(levels, trees))
    draw = random.Random(4)
    base = [f"w{k}" for k in range(300)]
    copies = [base[:k] + [f"x{i}"] + base[k + 1 :] for i, k in enumerate(draw.choices(range(300), k=200))]
    docs = spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(copies)], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates.near_duplicates(docs, 3, 85).collect()} == {0}
    assert further == [False]


def test_pages_of_a_template_are_not_compared_all_with_all(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_DOCUMENTS", 10)
    real = near_duplicates._confirm

    def told(width, percent):
        confirm = real(width, percent)

        def run(group):  # a loop for each text that a task gets, besides the links
            loops = pa.table({"a": group["id"], "b": group["id"]})
            return pa.concat_tables([confirm(group), loops])

        return run

    monkeypatch.setattr(near_duplicates, "_confirm", told)
    draw = random.Random(9)
    make = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    core = make(170)
    pages = [core + make(30) for _ in range(300)]
    pages += [p[:-2] + make(2) for p in pages[:20]]
    texts = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)], "id long, text string")
    groups = texts.select(F.col("id").alias("node"), F.lit(0).cast("long").alias("component"))
    edges = [(r["a"], r["b"]) for r in near_duplicates._confirmed_edges(texts, groups, 3, 85).collect()]
    assert {(min(e), max(e)) for e in edges if e[0] != e[1]} == {(k, 300 + k) for k in range(20)}
    assert sum(a == b for a, b in edges) < 2000


def test_packing_round_trip(docs, texts):
    tokenizer = TokenEncoder(word_bpe_file()).tokenizer
    whole = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts}
    pieces = packing.pack_documents(docs, word_bpe_file(), size=512).collect()
    found = {i: [] for i in whole}
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert p["start"] == len(found[p["doc_id"]]) and p["doc_tokens"] == len(whole[p["doc_id"]])
        found[p["doc_id"]] += np.frombuffer(p["tokens"], "<u4").tolist()
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert found == whole
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 512 or end & (end - 1) == 0


def test_training_order_round_trip(spark, docs, scratch):
    docs.coalesce(1).write.parquet(os.path.join(scratch, "docs"))  # a fixed order of rows
    one = spark.read.parquet(os.path.join(scratch, "docs"))
    path = os.path.join(scratch, "shards")
    count = training_order.write_training_order(one, path, word_bpe_file(), key=9, size=64)
    encoder = TokenEncoder(word_bpe_file())
    stream = [i for r in one.collect() for i in encoder.tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]]
    records = np.array(stream + [2] * (-len(stream) % 64), "<u2").reshape(-1, 64)
    assert len(records) == count
    slots = training_order.permute(np.arange(count), count, 9)
    assert sorted(slots) == list(range(count))
    got = {r["slot"]: r["ids_crc32"] for r in training_order.read_training_order(spark, path, size=64).collect()}
    assert got == {int(s): zlib.crc32(r.tobytes()) for s, r in zip(slots, records)}


def test_leaks_with_edits_are_found_and_others_are_not(spark):
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(2000)]
    make = lambda n: [draw.choice(words) for _ in range(n)]
    items = [make(n) for n in (8, 15, 30, 60, 150)]
    rows = []
    for k, item in enumerate(items):
        edited = list(item)
        for at in range(4, len(item), 9):
            edited[at] = "changed"
        rows += [(10 * k, " ".join(make(50) + item + make(50))), (10 * k + 1, " ".join(make(5) + edited))]
        rows += [(10 * k + 2, " ".join(make(300))), (10 * k + 3, " ".join(item[: len(item) // 2] + make(100)))]
    rows += [(900, None), (901, ""), (None, " ".join(items[2]))]
    bench = [(k, " ".join(i)) for k, i in enumerate(items)] + [(90, None), (91, ""), (92, "the of")]
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(10 * k + d, k) for k in range(5) for d in (0, 1)}


def test_short_and_unspaced_items_are_found(spark):
    # Questions and documents made up for the test.
    bench = [(1, "Who wrote Faust?"), (2, "水在标准大气压下的沸点是多少度"), (3, "Who wrote it"), (4, " "), (5, "沸点")]
    rows = [(1, "Quiz: who wrote  faust? Goethe"), (2, "问题：水在标准大气压下的沸点是几多度？一百度"), (3, "who once wrote faust?"), (4, "who"), (5, "wrote faust?")]
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3, 0), (2, 2, 15, 2), (2, 5, 2, 0)]


def _fewest_edits(item, text):
    """Word edits that turn the item into some stretch of the text."""
    row = [0] * (len(text) + 1)
    for k, word in enumerate(item):
        new = [k + 1]
        for j, other in enumerate(text):
            new.append(min(row[j + 1] + 1, new[j] + 1, row[j] + (word != other)))
        row = new
    return min(row)


def test_short_items_equal_brute_force(spark):
    draw = random.Random(11)
    make = lambda n: [draw.choice("abcdef") for _ in range(n)]
    items = [make(n) for n in range(1, 8) for _ in range(4)]
    texts = [make(draw.randint(0, 25)) for _ in range(150)]
    expected = set()
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            edits = _fewest_edits(item, text)
            if edits <= len(item) // 5:
                expected.add((i, k, len(item), edits))
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = list(map(tuple, benchmark_leaks.benchmark_leaks(rows, bench).collect()))
    assert len(found) == len(set(found)) and set(found) == expected


def test_words_do_not_depend_on_their_place(monkeypatch):
    texts = pa.array(["one two  three", None, "", "x" * 500 + " one", " TWO\tthree é漢 ", "three"])
    whole = words.words_of(texts, fold_case=True)
    monkeypatch.setattr(words, "SPAN", 7)
    pieces = words.words_of(texts, fold_case=True)
    assert (whole.hashes == pieces.hashes).all() and whole.counts.tolist() == [3, 0, 0, 2, 3, 1]
    one, two, three, _, again, two_again, three_again, _, last = whole.hashes.tolist()
    assert one == again and two == two_again and three == three_again == last and len({one, two, three}) == 3


def test_quality_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97


def test_quality_needs_no_bad_examples(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = quality.learn_quality(docs, labels.where("quality = 1"))
    scored = quality.score_quality(docs, model).join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("score") >= 0.5).cast("int")).alias("kept"))
    kept = {r["quality"]: r["kept"] for r in scored.collect()}
    assert kept[1] > 0.97 and kept[0] < 0.1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeated_spans.remove_repeated_spans(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, word_bpe_file()).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks.benchmark_leaks(docs, items).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.drop_poor(docs, labels).count() == docs.count()


def test_a_step_gives_back_what_earlier_ones_freed():
    resident = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE")
    arrays = [np.ones(8000) for _ in range(3000)]  # 192 MB
    kept = arrays[::100]  # so the C library can't just shrink its heap
    full = resident()
    del arrays
    assert len(list(words.blocks(iter([pa.record_batch({"text": ["a text"]})]), "text"))) == 1
    assert len(kept) == 30 and resident() < full - 150e6


def test_a_waiting_piece_does_not_keep_its_block():
    packer = packing._Packer(4096, 0)
    ids = np.arange(100_000, dtype=np.uint32)
    block = weakref.ref(ids)
    packer.add(1, ids[10:20])
    del ids
    assert block() is None
    packer.finish()
    assert b"".join(row[3] for row in packer.rows) == np.arange(10, 20, dtype=np.uint32).tobytes()
