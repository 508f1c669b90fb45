"""Text quality by perplexity under an interpolated modified Kneser-Ney n-gram model.

The model reads characters as they are. Its n-grams are a table that grows with
the corpus: texts are stored in pieces of some megabytes, each piece lists its
distinct n-grams once, and counts and probabilities are joined to those lists.
No task and no broadcast holds the model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.hashing import BASE, mix, shingle_hashes, word_runs
from tidelog.llm.words import pieces
from tidelog.session import job_database, job_folder

ORDER = 4
# Bits of a code point, so that the characters before the last fit a long.
BITS = 21
# Characters that any text may use; each has the same chance where nothing is known.
CHARACTERS = 0x110000
# Texts are stored in pieces of about so many bytes, and so many characters are hashed at once.
PIECE_BYTES = 1 << 23
AT_ONCE = 1 << 18
# Logarithms travel as whole numbers of this part, below the number of their n-gram.
PRECISION = 1 << 24
# One in so many trusted texts sets the limits and is not learnt from.
HELD_OUT = 4
# Runs of so many words that a text repeats tell nothing new.
REPEATED_WORDS = 3


def _stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece: its documents, with all texts compressed together."""
    for batch in pieces(batches, "text", PIECE_BYTES):
        texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
        columns = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(name)) for name in ("id", "language", "held_out")]
        joined = b"".join(texts)
        columns += [pa.array([[len(text) for text in texts]], pa.list_(pa.int32())), pa.array([len(joined)], pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([pa.Codec("zstd", compression_level=3).compress(joined, asbytes=True)], pa.binary())], ["ids", "languages", "held_out", "sizes", "bytes", "texts"])


def _texts(batch: pa.RecordBatch, row: int) -> list[str]:
    """The texts of a stored piece."""
    joined = pa.decompress(batch.column("texts")[row].as_py(), batch.column("bytes")[row].as_py(), "zstd", asbytes=True)
    ends = np.cumsum(batch.column("sizes")[row].values.to_numpy()).tolist()
    return [joined[start:end].decode("utf-8", "replace") for start, end in zip([0, *ends], ends)]


def _context(characters: list[np.ndarray]) -> np.ndarray:
    """The characters before the last of each n-gram, as one number."""
    context = np.zeros(len(characters[0]), np.uint64)
    for one in characters:
        context = (context << np.uint64(BITS)) | one
    return context


def _parts(size: int) -> Iterator[slice]:
    """Places to handle at once, of ``size`` in all."""
    return (slice(start, min(start + AT_ONCE, size)) for start in range(0, size, AT_ONCE))


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of each character's n-gram, the length of each text, and context and last character of each n-gram.

    N-grams are numbered by context and last character, so the same texts always give the same numbers.
    Only the numbers are held for all characters; everything else is done part by part.
    """
    before = ORDER - 1
    sizes = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(sizes)
    padded = "".join("\0" * before + text for text in texts)
    real = np.ones(len(padded), bool)
    for k in range(before):
        real[ends - sizes + before * np.arange(len(sizes)) + k] = False
    numbers, done, contexts, lasts, found = np.empty(int(ends[-1]), np.int32), 0, [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)], 0
    for at in _parts(len(padded) - before):
        symbols = np.frombuffer(padded[at.start : at.stop + before].encode("utf-32-le", "surrogatepass"), np.uint32)
        own = real[at.start + before : at.stop + before]
        context, last = _context([symbols[k : len(symbols) - before + k] for k in range(before)])[own], symbols[before:][own]
        some = pa.array(mix(context * np.uint64(BASE) + last)).dictionary_encode().indices.to_numpy()
        # Numbers rise by one where an n-gram is new.
        first = np.flatnonzero(np.diff(np.maximum.accumulate(some), prepend=np.int32(-1)))
        numbers[done : done + len(some)] = some + np.int32(found)
        contexts.append(context[first])
        lasts.append(last[first])
        done, found = done + len(some), found + len(first)
    context, last = np.concatenate(contexts), np.concatenate(lasts)
    order = np.lexsort((last, context))
    context, last = context[order], last[order]
    # Parts may have n-grams in common.
    new = np.ones(len(order), bool)
    new[1:] = (context[1:] != context[:-1]) | (last[1:] != last[:-1])
    rank = np.empty(len(order), np.int32)
    rank[order] = np.cumsum(new) - 1
    for at in _parts(len(numbers)):
        numbers[at] = rank[numbers[at]]
    return numbers, sizes, context[new].astype(np.int64), last[new].astype(np.int32)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams of each piece, with their counts in the texts to learn from."""
    for batch in batches:
        for row in range(batch.num_rows):
            numbers, sizes, context, last = _grams(_texts(batch, row))
            learnt = np.zeros(len(sizes), bool)
            learnt[np.array(batch.column("learnt")[row].as_py() or [], np.int64)] = True
            learnt, n = np.repeat(learnt, sizes), np.zeros(len(last), np.int64)
            for at in _parts(len(numbers)):
                n += np.bincount(numbers[at][learnt[at]], minlength=len(last))
            piece = np.full(len(last), batch.column("piece")[row].as_py())
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (piece, np.arange(len(last), dtype=np.int32), context, last, n)], ["piece", "number", "context", "last", "n"])


def _discount(counts: DataFrame) -> Column:
    """What modified Kneser-Ney smoothing takes off a count: one amount each for one, two, and three or more."""
    seen = counts.agg(*(F.count_if(F.col("n") == k) for k in range(1, 5))).first()
    amounts = [0.5, 1.0, 1.5]
    if all(seen):
        share = seen[0] / (seen[0] + 2 * seen[1])
        amounts = [min(max(k - (k + 1) * share * seen[k] / seen[k - 1], 0.1), k) for k in (1, 2, 3)]
    return F.element_at(F.array(*map(F.lit, [0.0, *amounts])), (F.least("n", F.lit(3)) + 1).cast("int"))


def probabilities(grams: DataFrame, folder: str) -> DataFrame:
    """The probability ``p`` of each n-gram's last character after its ``context``, from counts ``n``, which may be 0.

    Each order takes a discount off its counts and shares that out by the next
    shorter order, whose counts are the different characters seen before an n-gram.
    """
    spark = grams.sparkSession
    for order in range(ORDER, 0, -1):
        grams.write.parquet(f"{folder}/counts-{order}")
        shorter = F.col("context").bitwiseAND((1 << BITS * max(order - 2, 0)) - 1)
        grams = spark.read.parquet(f"{folder}/counts-{order}").groupBy(shorter.alias("context"), "last").agg(F.count_if(F.col("n") > 0).alias("n"))
    found = None
    for order in range(1, ORDER + 1):
        counts = spark.read.parquet(f"{folder}/counts-{order}")
        # A context has one row per character that follows it, however frequent it is.
        same = Window.partitionBy("context")
        off = counts.withColumn("off", _discount(counts)).withColumn("total", F.sum("n").over(same)).withColumn("rest", F.sum("off").over(same))
        seen = F.col("total") > 0
        share, rest = F.when(seen, (F.col("n") - F.col("off")) / F.col("total")).otherwise(0.0), F.when(seen, F.col("rest") / F.col("total")).otherwise(1.0)
        shares = off.select("context", "last", share.alias("share"), rest.alias("rest"))
        if found is None:
            found = shares.select("context", "last", (F.col("share") + F.col("rest") / CHARACTERS).alias("p"))
        else:
            shares = shares.withColumn("shorter", F.col("context").bitwiseAND((1 << BITS * (order - 2)) - 1))
            found = shares.join(found.withColumnRenamed("context", "shorter"), ["shorter", "last"]).select("context", "last", (F.col("share") + F.col("rest") * F.col("p")).alias("p"))
    return found


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text the mean information of a character, and the same without what the text repeats."""
    for batch in batches:
        for row in range(batch.num_rows):
            texts = _texts(batch, row)
            numbers, sizes, _, _ = _grams(texts)
            logs = batch.column("logs")[row]
            known = np.sort(logs.values.to_numpy()) & 0xFFFFFFFF if logs.is_valid else np.zeros(0, np.int64)
            ends = np.cumsum(sizes)
            sums = np.array([sum(known[one[at]].sum() for at in _parts(len(one))) for one in np.split(numbers, ends[:-1])])
            information = sums / PRECISION / np.maximum(sizes, 1)
            runs = np.array([max(len(word_runs(text)[1]) - REPEATED_WORDS + 1, 1) for text in texts])
            new = np.array([len(shingle_hashes(text, REPEATED_WORDS)) for text in texts]) / runs
            trusted = np.zeros(len(sizes), bool)
            trusted[np.array(batch.column("limiting")[row].as_py() or [], np.int64)] = True
            columns = [batch.column("ids")[row].values, batch.column("languages")[row].values, pa.array(trusted)]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(x, mask=sizes == 0) for x in (information, information * new))], ["id", "language", "limiting", "information", "new"])


def _with_limits(scores: DataFrame, reach: float, folder: str) -> DataFrame:
    """Adds ``most``, the highest information to accept, and ``least``, the lowest, by the quartiles of each language's held-out trusted texts."""
    spark = scores.sparkSession

    def quartiles(rows: DataFrame) -> DataFrame:
        found = rows.agg(F.percentile_approx("information", [0.25, 0.5, 0.75], 10000).alias("q"), F.percentile_approx("new", 0.5, 10000).alias("usual"), F.count("*").alias("n"))
        return found.withColumn("spread", F.col("q")[2] - F.col("q")[0])

    held_out = scores.where("limiting and information is not null")
    quartiles(held_out.groupBy("language")).write.parquet(f"{folder}/quartiles")
    languages = spark.read.parquet(f"{folder}/quartiles")
    # Few texts may lie close together by chance, so no language has less than the mean spread.
    mean = languages.agg(F.sum(F.col("n") * F.col("spread")) / F.sum("n")).first()[0]
    overall = quartiles(held_out.groupBy()).first()

    def limits(middle: Column, spread: Column, usual: Column) -> list[Column]:
        return [(middle + reach * F.greatest(spread, F.lit(mean))).alias("most"), (usual / 2).alias("least")]

    known = languages.select(F.col("language").alias("of"), *limits(F.col("q")[2], F.col("spread"), F.col("usual")))
    joined = scores.join(known, F.col("language").eqNullSafe(F.col("of")), "left")
    if overall.n:
        most, least = limits(F.lit(overall.q[2]), F.lit(overall.spread), F.lit(overall.usual))
        joined = joined.withColumns({"most": F.coalesce("most", most), "least": F.coalesce("least", least)})
    return joined


def text_quality(docs: DataFrame, trusted: DataFrame, reach: float = 6.0, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """One row per document: ``id, language, perplexity, threshold, new_perplexity, least, accepted``.

    ``trusted`` has the ids of trusted documents in its first column. The model
    learns from three quarters of them; the others set the limits of their
    language, from their quartiles of log perplexity. A document is rejected if
    its own lies more than ``reach`` times the distance between the quartiles
    above the upper one (``threshold``), or if it repeats itself so much that
    its new parts tell less than half of what is usual (``least``).
    Languages without such documents take the limits over all. Null and empty
    texts have no perplexity and are accepted, as is everything where no
    trusted text sets limits. Ids may repeat or be null; a null id is never
    trusted. A null language is a language of its own; other columns are ignored.
    """
    spark = docs.sparkSession
    folder, kind = job_folder(spark, "quality"), docs.schema[id_column].dataType.simpleString()
    # Copies of a text fall on the same side.
    held_out = F.coalesce(F.pmod(F.xxhash64(text_column), F.lit(HELD_OUT)) == 0, F.lit(False))
    texts = docs.select(F.col(id_column).alias("id"), F.col(language_column).cast("string").alias("language"), F.col(text_column).alias("text"), held_out.alias("held_out"))
    with job_database(spark, "quality-model") as (database, model):
        stored = texts.mapInArrow(_stored, f"ids array<{kind}>, languages array<string>, held_out array<boolean>, sizes array<int>, bytes long, texts binary")
        # Texts lie in buckets of pieces, so that what is joined to them comes to the texts and no text is shuffled.
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        stored.withColumn("piece", F.monotonically_increasing_id()).write.bucketBy(buckets, "piece").saveAsTable(f"{database}.texts", format="parquet")
        stored = spark.table(f"{database}.texts")

        places = stored.select("piece", F.posexplode(F.arrays_zip("ids", "held_out")).alias("place", "row")).select("piece", "place", F.col("row.ids").alias("id"), F.col("row.held_out").alias("held_out"))
        known = places.join(trusted.select(F.col(trusted.columns[0]).alias("id")).distinct(), "id", "left_semi").groupBy("piece")
        known.agg(F.collect_list(F.when(~F.col("held_out"), F.col("place"))).alias("learnt"), F.collect_list(F.when(F.col("held_out"), F.col("place"))).alias("limiting")).write.parquet(f"{model}/trusted")
        known = spark.read.parquet(f"{model}/trusted")

        listed = stored.select("piece", "sizes", "bytes", "texts").join(known.select("piece", "learnt"), "piece", "left")
        listed.mapInArrow(_listed, "piece long, number int, context long, last int, n long").write.option("compression", "zstd").parquet(f"{model}/grams")
        grams = spark.read.parquet(f"{model}/grams")
        chances = probabilities(grams.groupBy("context", "last").agg(F.sum("n").alias("n")), model)
        # A piece has one row per distinct n-gram, so a frequent one is no large group.
        logs = grams.join(chances, ["context", "last"]).select("piece", (F.shiftleft(F.col("number").cast("long"), 32) + (F.log("p") * -PRECISION).cast("long")).alias("log"))
        logs = logs.groupBy("piece").agg(F.collect_list("log").alias("logs"))
        scored = stored.join(known.select("piece", "limiting"), "piece", "left").join(logs, "piece", "left").select("ids", "languages", "sizes", "bytes", "texts", "limiting", "logs")
        scored.mapInArrow(_scored, f"id {kind}, language string, limiting boolean, information double, new double").write.parquet(f"{folder}/scores")

    result = _with_limits(spark.read.parquet(f"{folder}/scores"), reach, folder)
    accepted = F.coalesce((F.col("information") <= F.col("most")) & (F.col("new") >= F.col("least")), F.lit(True))
    return result.select("id", "language", F.exp("information").alias("perplexity"), F.exp("most").alias("threshold"), F.exp("new").alias("new_perplexity"), F.exp("least").alias("least"), accepted.alias("accepted"))
