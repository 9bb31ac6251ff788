"""Write web pages to WARC archives and read archives back, whatever the pages contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tether.llm.tables import table
from tether.settings import scratch_path, written

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
_PREFIX = "urn:page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_SAME = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32, as WARC digests are written."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a WARC record for each page into archives under ``path`` (one for each task).

    Of pages with equal html the one with the largest id is a response record;
    the others are revisit records that refer to it and hold no payload.  A
    null html is empty; control characters and spaces in addresses are escaped.
    Rows without an id are left out; repeated rows give repeated records.
    """
    rows = pages.select(F.col(id).cast("long").alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html")).where("id is not null")
    rows = rows.withColumn("digest", base32_sha1(F.col("html")))
    kept = rows.groupBy("digest").agg(F.max("id").alias("kept"))
    # Only copies need a partner.  Written first, their list has a known size, and while it is
    # small enough to broadcast the pages themselves are not shuffled.
    same = F.xxhash64("digest").alias("same")
    copies = rows.select("id", "digest").join(kept, "digest").where("id != kept").groupBy("id", same).agg(F.max("kept").alias("kept"))
    rows = rows.withColumn("same", same).join(written(copies, "copies"), ["id", "same"], "left")
    is_copy = F.col("kept").isNotNull()
    block = F.when(is_copy, F.lit(_HTTP + BREAK)).otherwise(F.concat(F.lit(_HTTP + BREAK), "html"))
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "),
        F.when(is_copy, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{_PREFIX}"),
        F.col("id").cast("string"),
        F.lit(">\r\nWARC-Target-URI: "),
        address,
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(is_copy, F.concat(F.lit(f"\r\nWARC-Profile: {_SAME}\r\nWARC-Refers-To: <{_PREFIX}"), F.col("kept").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(BREAK),
        block,
    )
    rows.select(record.alias("value")).write.option("lineSep", BREAK).text(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """What follows each magic line of the archives, read in splits, in file order by (block, nth)."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("nth"),
        "value",
    )


def _placed(segments: DataFrame) -> DataFrame:
    """Segments with the byte offset of the magic line before each; what precedes the first is dropped."""
    before = Window.partitionBy("file").orderBy("block", "nth").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.sum(F.col("bytes") + len(MAGIC)).over(before) - len(MAGIC)
    return segments.withColumn("at", offset).where("at is not null")


def _fields(value: Column) -> dict[str, Column]:
    """Header fields and payload of a record's text."""
    head = F.substring_index(value, BREAK, 1)
    field = lambda name: F.regexp_extract(head, rf"(?mi)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    block = F.substring(value, F.length(head) + 1 + len(BREAK), F.length(value))
    block = F.substring(block, F.lit(1), F.length(block) - len(BREAK))
    payload = F.substring(block, F.length(F.substring_index(block, BREAK, 1)) + 1 + len(BREAK), F.length(block))
    number = lambda name: F.regexp_extract(field(name), r"urn:page:(-?\d+)", 1).try_cast("long")
    return {
        "page_id": number("WARC-Record-ID"),
        "record_type": field("WARC-Type"),
        "refers_to": number("WARC-Refers-To"),
        "told": F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", ""),
        "payload_bytes": F.octet_length(payload).cast("long"),
        "payload_digest": base32_sha1(payload),
        "after_head": (F.octet_length(head) + len(BREAK) + field("Content-Length").try_cast("long") + len(BREAK)).alias("after_head"),
    }


def _reachable(candidates: DataFrame) -> DataFrame:
    """Candidates on the chain of records that starts at each file's beginning.

    A candidate names its successor by its length.  Candidates that directly
    follow one another form runs; payloads that contain the magic line break
    them.  Pointer jumping over the runs finds those that the first one leads
    to, and where the chain enters them, in a logarithmic number of steps.
    """
    in_file = Window.partitionBy("file").orderBy("at")
    breaks = F.coalesce((F.lag("next").over(in_file) != F.col("at")).cast("int"), F.lit(0))
    breaks = F.when(F.lag("at").over(in_file).isNotNull() & F.lag("next").over(in_file).isNull(), 1).otherwise(breaks)
    runs = written(candidates.withColumn("cut", breaks).withColumn("run", F.sum("cut").over(in_file)), "records")
    ends = runs.groupBy("file", "run").agg(F.max_by("next", "at").alias("at"))
    jumps = written(
        ends.join(runs.select("file", "at", F.col("run").alias("to")), ["file", "at"]).select("file", "run", "to", F.col("at").alias("entry")), "jumps"
    )
    reached = runs.where("at = 0").select("file", "run", F.lit(0).cast("long").alias("entry"))
    while not jumps.isEmpty():
        onward = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("later"), F.col("entry").alias("further"))
        ahead = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = written(reached.union(ahead).distinct(), "reached")
        jumps = written(
            jumps.join(onward, ["file", "to"]).select("file", "run", F.col("later").alias("to"), F.col("further").alias("entry")), "jumps"
        )
    return runs.join(reached, ["file", "run"]).where(F.col("at") >= F.col("entry")).drop("cut", "run", "entry")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, which are read in splits.

    Splits are cut at the magic line, which a payload may hold too; only
    records reached from a file's start by their lengths count, and a payload
    cut by its own content is put together again.  Returns [page_id,
    payload_bytes, payload_digest, record_type, refers_to]; size and digest are
    computed from the payload read, for revisits from that of the record they
    refer to.
    """
    segments = _segments(spark, path)
    fields = _fields(F.col("value"))
    names = [n for n in fields if n != "after_head"]
    slim = segments.withColumns({"bytes": F.octet_length("value").cast("long"), **fields}).drop("value")
    found = _placed(slim).withColumn("next", F.col("at") + len(MAGIC) + F.col("after_head"))
    records = written(_reachable(found), "chain").withColumn("whole", F.col("after_head") == F.col("bytes"))
    complete = records.where("whole").select(*names)
    broken = records.where("not whole").select("file", F.col("at").alias("from"), "next")
    if not broken.isEmpty():
        texts = segments.withColumn("bytes", F.octet_length("value").cast("long")).join(broken.select("file").distinct(), "file", "left_semi")
        parts = _placed(texts).join(broken, "file").where("at >= from and at < next")
        joined = parts.groupBy("file", "from").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
        whole = joined.select(F.array_join(F.col("parts.value"), MAGIC).alias("value"))
        complete = complete.union(whole.select(*[c.alias(n) for n, c in _fields(F.col("value")).items() if n != "after_head"]))
    complete = written(complete, "pages")
    responses = complete.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("told")).agg(
        F.max("payload_bytes").alias("referred")
    )
    is_copy = F.col("record_type") == "revisit"
    return complete.join(responses, ["refers_to", "told"], "left").select(
        "page_id",
        F.when(is_copy, F.col("referred")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(is_copy, F.col("told")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared work folder and return the records read back."""
    path = scratch_path(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path)
