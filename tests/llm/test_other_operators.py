"""Archives, shards, licences and vectors on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa

from tether.llm import license_scan, shards, vector_links, web_archives


def test_archives_survive_pages_that_hold_records(spark, scratch):
    magic = web_archives.MAGIC
    inner = magic + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc"
    pages = ["plain", magic, inner, inner + "\r\n\r\n", (inner + "\r\n\r\n") * 2, None, "", "x" + magic * 2 + "y\r\n\r\n", "plain", "é" * 9000 + inner, "\r\n\r\n", inner]
    rows = [(k, f"http://a b/{k}\n", html) for k, html in enumerate(pages)]
    path = os.path.join(scratch, "archives")
    web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), path)
    last = {html or "": k for k, _, html in rows}
    want = set()
    for k, _, html in rows:
        payload, kept = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.add((k, len(payload), digest, *(("response", None) if kept == k else ("revisit", kept))))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert {tuple(r) for r in web_archives.read_archives(spark, path).collect()} == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_shards_are_equal_and_slots_gapless(spark):
    rows = [(i, "same text" if i % 3 else f"text {i}") for i in range(500)] + [(None, None), (7, "again")]
    placed = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(placed) == 502 and {len(s) for s in slots.values()} == {71, 72}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a.c", "int x;"), ("lib/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("lib/deep/er/b.c", "of the work"), ("lib/deep/own.c", "code\nLicensed under CC BY-NC 4.0."), ("lib/none.c", None), (None, "x"), ("a.c", "int x;"),
    ]
    found = license_scan.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: (r["licence"], r["found_in"]) for r in found} == {
        "LICENSE": ("MIT", "LICENSE"), "a.c": ("MIT", "LICENSE"), "lib/COPYING": ("Apache-2.0", "lib/COPYING"),
        "lib/deep/er/b.c": ("Apache-2.0", "lib/COPYING"), "lib/deep/own.c": ("CC-BY-NC-4.0", "lib/deep/own.c"), "lib/none.c": ("Apache-2.0", "lib/COPYING"),
    }
    assert len(found) == 6


def test_licence_files_and_headers_are_compared_as_a_whole(spark):
    texts = dict(license_scan.licence_texts())
    files = [(f"{name}/LICENSE", f"Copyright (c) 2020, Some Holder\n\n{text}") for name, text in texts.items()]
    files += [(f"{name}/src/a.c", "int x;") for name in texts]
    files.append(("own/b.c", "/* made up */\n" + "".join(f"// {line}\n" for line in texts["ISC"].splitlines()) + "int x;"))
    found = {r["path"]: r["licence"] for r in license_scan.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {f"{n}/{f}": n for n in texts for f in ("LICENSE", "src/a.c")} | {"own/b.c": "ISC"}


def test_a_line_with_few_but_rare_terms_of_a_notice_counts(spark):
    held = (("license", 99), ("released", 100), ("under", 500), ("the", 950))
    files = [(f"{k}.txt", " ".join(["mit"] * (k < 4) + [w for w, n in held if k < n])) for k in range(999)]
    files = [(path, text.replace(" ", "\n")) for path, text in files] + [("x/notes.txt", "MIT License")]
    found = license_scan.scan_licences(spark.createDataFrame(files, "path string, text string")).where("path = 'x/notes.txt'").first()
    assert found["licence"] == "MIT" and 0.8 <= found["similarity"] < 0.95


def test_vectors_with_regular_ids_are_spread_over_chunks():
    batch = pa.RecordBatch.from_pylist([{"id": 10 * k, "copies": 1, "vector": [1.0, k]} for k in range(1000)])
    rows = [r for b in vector_links._place(0.1, 10)(iter([batch])) for r in b.to_pylist()]
    sizes = np.bincount([r["i"] for r in rows if r["block"] == 0 and r["home"] and r["j"] == 0], minlength=10)
    assert sizes.sum() == 1000 and sizes.max() < 150


def test_vector_links(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CHUNK", 100)  # several tasks for each cell
    draw = np.random.RandomState(2)
    x = draw.randn(250, 24)
    x[50:120] = x[50] + 0.15 * draw.randn(70, 24)
    x[200:210] = x[3]
    rows = [(5 * k, v.tolist()) for k, v in enumerate(x)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, [1.0, 2.0]), (9006, [])]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_links.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    label = np.arange(250)
    for _ in range(250):
        label = np.array([label[near[k]].min() for k in range(250)])
    assert got == {5 * k: (int(near[k].sum()) - 1, 5 * int(label[k])) for k in range(250)} | {i: (0, i) for i, _ in odd}
