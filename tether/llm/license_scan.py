"""Tell each file's licence from notices in it, or from the nearest folder that has one."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tether.settings import written

SIMILAR = 0.8
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)\b"

# Short public notices by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

# Comments before any code; each match begins where the last one ended.
HEADER = r"""\G\s*(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\"{3}[\s\S]*?\"{3}|'{3}[\s\S]*?'{3}|(?://|#|--|;|%)[^\n]*)"""
HOLDER = r"(?im)^\W*copyright\b[^\n]*\d{4}[^\n]*$"  # differs between copies of one licence


def licence_texts() -> list[tuple[str, str]]:
    """The standard licence texts by SPDX identifier."""
    return [(f.stem, f.read_text("utf-8")) for f in sorted((Path(__file__).parent / "licences").glob("*.txt"))]


def _can_reach(terms, parts: list, similar: float):
    """Whether a line's terms can bring it to ``similar`` with some notice.

    The cosine is at most the length of the notice's vector over the shared
    terms, as a share of its whole length.
    """
    notices: dict[int, dict[str, float]] = {}
    for r in parts:
        notices.setdefault(r["notice"], {})[r["term"]] = r["part"] ** 2
    needed, enough = set(), F.lit(False)
    for squares in notices.values():
        least = similar**2 * sum(squares.values()) - 1e-6
        left = sum(squares.values())
        for term in sorted(squares, key=squares.get, reverse=True):  # without all of these, too little is left
            if left < least:
                break
            needed.add(term)
            left -= squares[term]
        shared = [F.when(F.array_contains(terms, t), F.lit(x)).otherwise(F.lit(0.0)) for t, x in squares.items()]
        enough = enough | (sum(shared[1:], shared[0]) >= least)
    return F.arrays_overlap(terms, F.array(*[F.lit(t) for t in sorted(needed)])) & enough


def _terms(text):
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def scan_licences(files: DataFrame, notices=NOTICES, texts=None, similar: float = SIMILAR, path: str = "path", text: str = "text") -> DataFrame:
    """The licence of every file: [path, licence, similarity, found_in].

    Each line of a text is compared with the notices, and each licence file and
    each header (the comments before any code) as a whole with the standard
    licence ``texts``, by the cosine of their TF-IDF vectors, where a term's
    weight falls with the share of all files that hold it.  A file takes the
    licence of its most similar line or whole at ``similar`` or more.  Otherwise it
    inherits: of the folders above it, the nearest with a licence file that
    itself has a licence counts.  ``found_in`` is the path that told; all three
    are null when nothing does.  Ties go to the smaller licence and path.

    Null texts have no lines, and rows with a null path are left out; of
    repeated paths the best line counts.
    """
    spark = files.sparkSession
    source = files.select(F.col(path).alias("path"), F.col(text).alias("text")).where("path is not null")
    texts = licence_texts() if texts is None else texts
    templates = [(False, *n) for n in notices] + [(True, licence, words) for licence, words in texts]
    known = spark.createDataFrame([(n, *t) for n, t in enumerate(templates)], "notice int, whole boolean, licence string, words string")
    known = known.select("notice", "whole", "licence", F.explode(_terms(F.regexp_replace("words", HOLDER, ""))).alias("term"))
    known = known.groupBy("notice", "whole", "licence", "term").count()
    total = source.count()
    held = source.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("files"))
    weight = F.log((F.lit(total) + 1) / (F.coalesce("files", F.lit(0)) + 1)) + 1
    held = written(held, "terms")
    weights = held.select("term", weight.alias("weight"))
    parts = written(known.join(held, "term", "left").select("notice", "whole", "licence", "term", (F.col("count") * weight).alias("part")), "notices")

    lines = source.select("path", F.explode(F.split("text", r"[\r\n]+")).alias("line")).where(F.col("line") != "")
    lines = lines.withColumn("terms", _terms(F.col("line"))).where(_can_reach(F.col("terms"), parts.where("not whole").collect(), similar))
    header = F.array_join(F.regexp_extract_all("text", F.lit(HEADER), F.lit(0)), "\n")
    whole = F.when(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILE), F.col("text")).otherwise(header)
    wholes = source.select("path", F.regexp_replace(whole, HOLDER, "").alias("line")).where(F.col("line") != "").withColumn("terms", _terms(F.col("line")))
    lines = lines.withColumn("whole", F.lit(False)).union(wholes.withColumn("whole", F.lit(True)))
    lines = written(lines.select(F.xxhash64("path", "line", "whole").alias("of"), "path", "whole", "terms").dropDuplicates(["of"]), "lines")
    vectors = lines.select("of", "path", "whole", F.explode("terms").alias("term")).groupBy("of", "path", "whole", "term").count()
    vectors = vectors.join(weights, "term").withColumn("value", F.col("count") * F.col("weight"))
    lengths = vectors.groupBy("of").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    sizes = parts.groupBy("notice").agg(F.sqrt(F.sum(F.col("part") ** 2)).alias("size"))
    products = vectors.select("of", "path", "whole", "term", "value").join(F.broadcast(parts), ["whole", "term"])
    products = products.groupBy("of", "path", "notice", "licence").agg(F.sum(F.col("value") * F.col("part")).alias("dot"))
    products = products.join(lengths, "of").join(sizes, "notice")
    cosine = F.least(F.round(F.col("dot") / F.col("length") / F.col("size"), 9), F.lit(1.0))
    own = products.withColumn("similarity", cosine).where(F.col("similarity") >= similar)
    own = written(own.groupBy("path").agg(F.min(F.struct(-F.col("similarity"), "licence")).alias("best")).select("path", "best.licence", (-F.col("best.col1")).alias("similarity")), "licences")

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    best = F.min(F.struct(-F.col("similarity"), "licence", "path")).alias("best")
    folders = own.where(name.rlike(LICENCE_FILE)).groupBy(folder.alias("folder")).agg(best)
    folders = folders.select("folder", "best.licence", (-F.col("best.col1")).alias("similarity"), F.col("best.path").alias("found_in"))
    bare = source.select("path").distinct().join(own, "path", "left_anti")
    steps = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    above = bare.select("path", F.explode(F.array_distinct(above)).alias("folder")).join(folders, "folder")
    nearest = F.max_by(F.struct("licence", "similarity", "found_in"), F.length("folder")).alias("near")
    inherited = above.groupBy("path").agg(nearest).select("path", "near.*")
    told = own.select("path", "licence", "similarity", F.col("path").alias("found_in")).union(inherited)
    return source.select("path").distinct().join(told, "path", "left")
