"""Write pages as WARC archives and read archives back in parallel.

An archive can be split anywhere: tasks look for the words that open a record
and note where each such record would end. Payloads may contain the same words,
so only records on the chain from the start of the file count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.session import job_folder

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
LEAST_REVISITED = 1000


def write_warc(pages: DataFrame, folder: str, date: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Write one record per page to uncompressed archives in ``folder``, which must not exist.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id is written as a response and the others as revisits that refer
    to it, without their payload. All other pages are responses. A null payload
    is empty, and a null URL gives a record without target. ``date`` is the
    time of capture, like ``2024-01-01T00:00:00Z``. Ids must be distinct.
    """
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(payload_column, F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    large = pages.where(F.col("size") >= LEAST_REVISITED).select("id", "digest", "size")
    groups = large.groupBy("digest", "size").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(groups, ["digest", "size"]).where("id <> first").select("id", "first")
    # As a table its size is known, and Spark need not shuffle all payloads for a few revisits.
    work = job_folder(pages.sparkSession, "revisits")
    revisits.write.parquet(work)
    revisits = pages.sparkSession.read.parquet(work)

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    written = pages.join(revisits, "id", "left")
    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(BREAK))
    written = written.withColumn("block", F.concat(http, F.when(revisit, "").otherwise(F.col("payload"))))
    record = F.concat(
        F.lit(MAGIC),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "id", F.lit(">"))),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "first", F.lit(">"))),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        "block",
    )
    # Every record ends with two line ends, which the writer puts after each row.
    written.select(record.alias("value")).write.text(folder, lineSep=BREAK)


def _placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the bytes of each split; its rows come in the order of the file."""
    part, place = None, 0
    for batch in batches:
        places = []
        for file, split, size in zip(batch["file"], batch["split"], batch["size"]):
            if (file, split) != part:
                part, place = (file, split), 0
            places.append(place)
            place += size
        batch["place"] = places
        yield batch


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    """What lies between the opening words, with its split and its place among the bytes of that split."""
    lines = spark.read.text(folder, lineSep=MAGIC).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
        F.col("value").cast("binary").alias("value"),
    )
    return lines.mapInPandas(_placed, "file string, split long, size long, value binary, place long")


def _jumps(records: pd.DataFrame) -> pd.DataFrame:
    """For each candidate, where its chain of records leaves this split; null where the chain breaks."""
    records = records.sort_values("at", ascending=False)
    end, leaves = records["split_end"].iloc[0], {}
    for at, following in zip(records["at"], records["following"]):
        leaves[at] = following if following >= end else leaves.get(following)
    return pd.DataFrame({"file": records["file"], "at": records["at"], "following": pd.array([leaves[x] for x in records["at"]], "Int64")})


def _chain(records: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
    """The records of a split on the chain that starts at its entry."""
    successor, found = dict(zip(records["at"], records["following"])), []
    for at in entries["at_"]:
        while at in successor:
            found.append(at)
            at = successor.pop(at)
    return pd.DataFrame({"file": pd.Series([records["file"].iloc[0]] * len(found) if found else [], dtype="object"), "at": pd.Series(found, dtype="int64")})


def _reachable(candidates: DataFrame) -> DataFrame:
    """The ``(file, at)`` of candidates that follow from the start of their file, by pointer jumping over splits."""
    in_split = candidates.groupBy("file", "split")
    jumps = in_split.applyInPandas(_jumps, "file string, at long, following long").where("following is not null").checkpoint()
    entries = candidates.where(F.col("at") == len(MAGIC)).select("file", "at").checkpoint()
    while True:
        further = entries.join(jumps, ["file", "at"]).select("file", F.col("following").alias("at"))
        further = further.join(candidates, ["file", "at"], "left_semi").join(entries, ["file", "at"], "left_anti").distinct().checkpoint()
        if further.isEmpty():
            break
        entries = entries.union(further).checkpoint()
        ahead = jumps.select("file", F.col("at").alias("following"), F.col("following").alias("next"))
        jumps = jumps.join(ahead, ["file", "following"]).select("file", "at", F.col("next").alias("following")).checkpoint()
    # Columns of their own, which Spark can tell from those of the candidates.
    entries = entries.join(candidates, ["file", "at"]).select(*(F.col(x).alias(f"{x}_") for x in ("file", "split", "at")))
    return in_split.cogroup(entries.groupBy("file_", "split_")).applyInPandas(_chain, "file string, at long")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in a folder: ``record_id, type, url, digest, refers_to, payload``.

    Archives are uncompressed. Whatever a payload contains, it comes back whole;
    bytes that are not on the chain from the start of a file are no record.
    ``payload`` is what follows the HTTP header, empty for a revisit.
    """
    work = job_folder(spark, "warc-index")
    header = F.substring_index(F.col("value").cast("string"), BREAK, 1)
    length = F.regexp_extract(header, r"(?im)^content-length:\s*(\d+)", 1).try_cast("long")
    # Archives are read once: another read may split them elsewhere, and number their segments differently.
    segments = _segments(spark, folder).withColumn("length", F.octet_length(header) + 2 * len(BREAK) + len(MAGIC) + length)
    segments.write.option("compression", "zstd").parquet(f"{work}/segments")
    segments = spark.read.parquet(f"{work}/segments")
    index = segments.drop("value")

    splits = index.groupBy("file", "split").agg(F.sum("size").alias("bytes"))
    ahead = F.sum("bytes").over(Window.partitionBy("file").orderBy("split"))
    splits = splits.select("file", "split", (ahead - F.col("bytes")).alias("split_start"), ahead.alias("split_end"))
    index = index.join(splits, ["file", "split"]).withColumn("at", F.col("split_start") + F.col("place"))
    candidates = index.where("length is not null").select("file", "split", "at", "split_end", (F.col("at") + F.col("length")).alias("following"))
    reached = _reachable(candidates).withColumn("start", F.col("at"))

    # A payload with opening words of its own lies in several segments; the few of that kind are put together again.
    order = Window.partitionBy("file").orderBy("at")
    owned = index.join(reached, ["file", "at"], "left").withColumn("start", F.last("start", ignorenulls=True).over(order))
    torn = owned.withColumn("parts", F.count("*").over(Window.partitionBy("file", "start"))).where("parts > 1 or start is null")
    torn.select("file", "split", "place", "at", "start").write.parquet(f"{work}/torn")
    pieces = segments.join(spark.read.parquet(f"{work}/torn"), ["file", "split", "place"], "left")
    whole = pieces.where("at is null").select("value")
    parts = F.sort_array(F.collect_list(F.struct("at", "value")))
    mended = pieces.where("start is not null").groupBy("file", "start").agg(parts.alias("parts"))
    mended = mended.select(F.expr(f"aggregate(slice(parts, 2, size(parts)), parts[0].value, (a, b) -> concat(a, cast('{MAGIC}' as binary), b.value))").alias("value"))

    records = whole.union(mended).withColumn("header", header)
    block = F.substring("value", F.octet_length("header") + len(BREAK) + 1, length)
    records = records.withColumn("block", block).withColumn("http", F.substring_index(F.col("block").cast("string"), BREAK, 1))

    def field(name: str, pattern: str = r"(.*?)") -> Column:
        return F.nullif(F.regexp_extract("header", rf"(?im)^{name}:[ \t]*{pattern}\r?$", 1), F.lit(""))

    return records.select(
        field("warc-record-id", "<(.*?)>").alias("record_id"),
        field("warc-type").alias("type"),
        field("warc-target-uri").alias("url"),
        field("warc-payload-digest").alias("digest"),
        field("warc-refers-to", "<(.*?)>").alias("refers_to"),
        F.substring("block", F.octet_length("http") + len(BREAK) + 1, F.octet_length("block")).alias("payload"),
    )
