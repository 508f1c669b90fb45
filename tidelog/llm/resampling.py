"""Draw the documents that are most like a target text collection, by importance resampling.

Runs of words are hashed to buckets. How much more often a bucket occurs in the
target than in the documents gives its gain; the mean gain of a document's runs
plus Gumbel noise is its score, and the highest scores are drawn. That is a
draw without replacement, in proportion to the importance weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm import words
from tidelog.session import job_folder

# Share of the rows between the two quantiles that first enclose the cutoff.
BRACKET = 0.01


def features(texts: pa.Array, width: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and row of every run of 1 to ``width`` words, and how many words each text has."""
    data, limits = words.text_bytes(texts)
    found, rows, _ = words.find_words(data, limits, words.letter_or_digit_words(data))
    codes, distinct = words.encoded(found)
    sizes, single = words.lengths(distinct), words.crc32(distinct)
    space = np.full(len(distinct), zlib.crc32(b" "), np.uint32)
    spaced = words.joined_crc32(space, np.arange(len(distinct)), single, sizes)
    hashes = single[codes]
    all_hashes, all_rows = [hashes], [rows]
    for more in range(1, width):
        last, starts = codes[more:], rows[: len(rows) - more]
        same = starts == rows[more:]
        hashes = words.joined_crc32(hashes[: len(last)], last, spaced, sizes + 1)
        all_hashes.append(hashes[same])
        all_rows.append(starts[same])
    return np.concatenate(all_hashes) % np.uint32(buckets), np.concatenate(all_rows), np.bincount(rows, minlength=len(texts))


def _counted(width: int, buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in words.pieces(batches, "text"):
            total += np.bincount(features(batch.column("text"), width, buckets)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """``bucket, n`` over a ``text`` column; each task sends one row per bucket at most."""
    return texts.mapInArrow(_counted(width, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, width: int, buckets: int) -> np.ndarray:
    """Thousand times the log ratio of each bucket's smoothed share in the target to that in the documents."""
    counts = []
    for texts in (docs, target):
        n = np.zeros(buckets)
        for bucket, count in bucket_counts(texts, width, buckets).collect():
            n[bucket] = count
        counts.append(n)
    s, t = counts
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def _weighed(gains: np.ndarray, width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, "text"):
            found, rows, n_words = features(batch.column("text"), width, len(gains))
            n = np.bincount(rows, minlength=batch.num_rows)
            total = np.zeros(batch.num_rows, np.int64)
            filled = np.flatnonzero(n)
            # Whole numbers, so that the floor is exact however long the text is.
            order = np.argsort(rows, kind="stable")
            total[filled] = np.add.reduceat(gains[found[order]], (np.cumsum(n) - n)[filled]) if len(filled) else 0
            columns = [batch.column("id"), n_words, n, total // np.maximum(n, 1)]
            yield pa.RecordBatch.from_arrays([columns[0], *map(pa.array, columns[1:])], ["id", "n_words", "n_features", "weight"])

    return run


def cutoff(scores: DataFrame, count: int, total: int) -> int:
    """The highest whole ``score`` that at least ``count`` of the ``total`` rows reach.

    Two approximate quantiles bracket it. Exact counts above and inside the
    bracket show whether they do; if not, the bracket is widened. Only the
    scores inside are sorted.
    """
    share, width = 1 - count / total, BRACKET / 2
    while True:
        if width < 1:
            bounds = F.percentile_approx("score", [max(share - width, 0.0), min(share + width, 1.0)], 10000)
            low, high = scores.agg(bounds).first()[0]
        else:
            low, high = scores.agg(F.min("score"), F.max("score")).first()
        above, reached = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < count <= reached:
            break
        width *= 8
    inside = scores.where(F.col("score").between(low, high)).groupBy("score").agg(F.count("*").alias("n"))
    reach = F.sum("n").over(Window.orderBy(F.desc("score"))) + above
    return inside.select("score", reach.alias("reach")).where(F.col("reach") >= count).agg(F.max("score")).first()[0]


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, width: int = 2, buckets: int = 10_000, seed: int = 7, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id, n_features, weight, score, rank``.

    Of the documents with at least ``min_words`` words, the given percentage
    with the highest scores is drawn and ranked 1, 2, 3 ...; equal scores go by
    the smaller id. Others have no rank. ``target`` has a text column of the
    same name. Null and empty texts have no features and weight 0. Rows may
    repeat: each counts. A null id counts as the text "null" and comes first
    among equals. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "resampling")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(texts.select("text"), target.select(F.col(text_column).alias("text")), width, buckets)

    schema = f"id {docs.schema[id_column].dataType.simpleString()}, n_words long, n_features long, weight long"
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("null"))), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    texts.mapInArrow(_weighed(gains, width), schema).withColumn("score", F.col("weight") + gumbel).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")

    long_enough = F.col("n_words") >= min_words
    total = scores.where(long_enough).count()
    count = percent * total // 100
    columns = ["id", "n_features", "weight", "score"]
    if not count:
        return scores.select(*columns, F.lit(None).cast("long").alias("rank"))
    candidate = long_enough & (F.col("score") >= cutoff(scores.where(long_enough), count, total))
    # Scores are whole numbers in a narrow range, so this table stays small at any number of documents.
    per_score = scores.where(candidate).groupBy("score").agg(F.count("*").alias("n"))
    higher = per_score.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("higher"))
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    ranked = scores.where(candidate).join(higher, "score").select(*columns, place.alias("rank"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    return ranked.unionByName(scores.where(~candidate).select(*columns, F.lit(None).cast("long").alias("rank")))
