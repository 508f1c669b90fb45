"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Two such words share their first or their last half. Words are therefore dealt
into blocks of equal halves and adjacent lengths, and each block is compared at
once: the products of its letter counts give squared distances, which are at
most two for variants. Only pairs within that distance are compared letter by
letter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm import words
from tidelog.session import job_folder

# Words are counted in pieces of so much text.
PIECE_BYTES = 1 << 21
# Blocks of more words are dealt over several tasks, every pair of parts to one.
BLOCK_WORDS = 20_000
# Rows of one product of letter counts.
TILE = 1024
# Letters are counted by their last five bits. Letters that fall together only bring words nearer.
COUNTED = 32


def _counted(min_length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, "text", PIECE_BYTES):
            data, limits = words.text_bytes(batch.column("text"))
            found, *_ = words.find_words(data, limits, words.latin_letter_runs(data))
            # No word has more letters than bytes.
            codes, distinct = words.encoded(found.filter(pa.array(words.lengths(found) >= min_length)))
            yield pa.RecordBatch.from_arrays([distinct.cast(pa.string()), pa.array(np.bincount(codes, minlength=len(distinct)))], ["word", "n"])

    return run


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2, text_column: str = "text") -> DataFrame:
    """``word, n``: runs of A-Z, a-z and U+00C0 to U+00FF in whole texts, with A-Z in lower case.

    Only words of so many letters that occur so often are returned. Null texts have none.
    """
    found = docs.select(F.col(text_column).alias("text")).mapInArrow(_counted(min_length), "word string, n long")
    return found.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _close(counts: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in one block whose letter counts lie at most two apart, squared. Blocks are runs of rows."""
    squares = (counts**2).sum(axis=1)
    ends = np.searchsorted(block, block, side="right")
    left, right, start = [], [], 0
    while start < len(block):
        stop = min(start + TILE, len(block))
        for column in range(start, ends[stop - 1], TILE):
            across = slice(column, min(column + TILE, ends[stop - 1]))
            apart = squares[start:stop, None] + squares[None, across] - 2 * (counts[start:stop] @ counts[across].T)
            i, j = np.nonzero(apart <= 2)
            i, j = i + start, j + column
            keep = (i < j) & (block[i] == block[j])
            left.append(i[keep])
            right.append(j[keep])
        start = stop
    return np.concatenate(left), np.concatenate(right)


def _one_edit(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether one edit turns word ``a`` into ``b``, which is as long or one longer, and where they first differ."""
    size = sizes[a]
    heads = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(heads, size)
    letters, other = data[np.repeat(starts[a], size) + place], np.repeat(starts[b], size) + place
    longer = np.repeat(sizes[b] - size, size)
    differ = letters != data[other]
    first = np.minimum.reduceat(np.where(differ, place, np.repeat(size, size)), heads)
    # Behind the edit, letters agree: in place after a replacement, one further on after an insertion.
    last = np.maximum.reduceat(np.where(letters != data[other + longer], place, -1), heads)
    return np.where(sizes[b] == size, (first == last) & (first < size), first > last), first


def _variants(rows: pa.Table) -> pa.RecordBatch:
    """For each word of whole blocks: how many variants it has there, and the most frequent of them."""
    data, limits = words.text_bytes(rows.column("word").combine_chunks())
    starts, sizes = limits[:-1], np.diff(limits)
    block, n, part, parted, ending, shorter = (rows.column(c).to_numpy() for c in ("block", "n", "part", "parted", "ending", "shorter"))
    flat = np.repeat(np.arange(len(sizes)) * COUNTED, sizes) + (data & (COUNTED - 1))
    counts = np.bincount(flat, minlength=len(sizes) * COUNTED).reshape(-1, COUNTED).astype(np.float32)
    a, b = _close(counts, block)
    a, b = np.where(sizes[a] <= sizes[b], a, b), np.where(sizes[a] <= sizes[b], b, a)
    # The block of the shorter word's length decides; parts of a large block meet only each other.
    meet = (sizes[a] == shorter[a]) & (~parted[a] | (part[a] != part[b]))
    a, b = a[meet], b[meet]
    if len(a):
        near, first = _one_edit(data, starts, sizes, a, b)
        # Words that share both halves are paired where their first halves agree.
        near &= ~ending[a] | (first < shorter[a] // 2)
        a, b = a[near], b[near]
    owner, other = np.concatenate((a, b)), np.concatenate((b, a))
    names = rows.column("word").combine_chunks()
    rank = np.empty(len(names), np.int64)
    rank[pc.sort_indices(names).to_numpy()] = np.arange(len(names))
    order = np.lexsort((rank[other], -n[other], owner))
    owner, other = owner[order], other[order]
    found, head, times = np.unique(owner, return_index=True, return_counts=True)
    best = other[head]
    columns = [names.take(pa.array(found)), pa.array(times), names.take(pa.array(best)), pa.array(n[best])]
    return pa.RecordBatch.from_arrays(columns, ["letters", "n_near", "near", "near_n"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted blocks; the last block of a batch may go on in the next."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch.column("block").to_numpy()
        last = int(np.searchsorted(block, block[-1])) if len(block) else 0
        goes_on = waiting and len(block) and waiting[-1].column("block")[-1].as_py() == block[-1]
        if len(block) and not goes_on:
            whole = [*waiting, batch.slice(0, last)]
            if sum(b.num_rows for b in whole):
                yield _variants(pa.Table.from_batches(whole))
            waiting = []
            batch = batch.slice(last)
        waiting.append(batch)
    if sum(b.num_rows for b in waiting):
        yield _variants(pa.Table.from_batches(waiting))


def _blocks(counts: DataFrame) -> DataFrame:
    """Every word once for each half and each length that its variants may have as the shorter word."""
    size = F.length("word")
    role = F.explode(F.array(*(F.struct((size - less).alias("shorter"), F.lit(ending).alias("ending")) for less in (0, 1) for ending in (False, True))))
    half = F.floor(F.col("role.shorter") / 2).cast("int")
    text = F.when(F.col("role.ending"), F.right("word", half)).otherwise(F.left("word", half))
    # Letters up to U+00FF are one byte each in this encoding.
    return counts.select("word", "n", role.alias("role")).select(
        F.encode("word", "ISO-8859-1").alias("word"), "n", "role.shorter", "role.ending", F.xxhash64("role.shorter", "role.ending", text).alias("block"))


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n``: how many variants each word has, and the most frequent (ties: the smallest).

    Words without variants are left out. ``counts`` has ``word, n`` with
    distinct words of letters up to U+00FF, and is read twice.
    """
    rows = _blocks(counts)
    large = rows.groupBy("block").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK_WORDS)
    large = large.select("block", F.ceil(F.col("size") / BLOCK_WORDS).cast("int").alias("parts"))
    rows = rows.join(large, "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = F.xxhash64("block", F.least("part", "with"), F.greatest("part", "with"))
    rows = rows.select("word", "n", "shorter", "ending", F.when(F.col("parts") == 1, F.col("block")).otherwise(pair).alias("block"), "part", (F.col("part") != F.col("with")).alias("parted"))
    dealt = rows.repartition("block").sortWithinPartitions("block")
    found = dealt.mapInArrow(_compared, "letters binary, n_near long, near binary, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.decode("near", "ISO-8859-1").alias("near")))
    found = found.groupBy("letters").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select(F.decode("letters", "ISO-8859-1").alias("word"), "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n"))


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    ``counts`` has ``word, n`` (see ``word_counts``). A word's form is its most
    frequent variant, if that occurs at least ``times`` times as often; its root
    is the last word that forms lead to, or the word itself.
    """
    spark = counts.sparkSession
    folder = job_folder(spark, "spelling")
    counts.write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    near_words(counts).write.parquet(f"{folder}/near")
    rows = counts.join(spark.read.parquet(f"{folder}/near"), "word", "left")
    is_form = F.col("near_n") >= times * F.col("n")
    rows.select("word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")

    # Each step doubles how far a link leads, and counts grow with every form on the way.
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    longest = len(str(counts.agg(F.max("n")).first()[0] or 1)) if times >= 10 else 64
    for step in range(longest.bit_length()):
        on = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root")).write.parquet(f"{folder}/links-{step}")
        links = spark.read.parquet(f"{folder}/links-{step}")
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
