"""Mix sources to target weights with Sainte-Laguë apportionment, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.session import job_folder

WORDS = r"[^\x20\x09-\x0D]+"
# Words per block: the unit in which sources and shards get their quotas.
BLOCK = 8
# About so many documents of the whole corpus share a shard; a window never sorts more than one source's part of it.
SHARD_DOCUMENTS = 1000


def apportion(parties: DataFrame, within: list[str], votes: str, seats: str, order: list[str]) -> DataFrame:
    """Give the ``seats`` of each group ``within`` to its parties by highest quotients; adds ``quota``.

    A party's quotients are its votes over 1, 3, 5, ... . Rounding votes to
    seats gives all but a few of them, so only the quotients next to that
    rounding are ranked: as many rows as parties, not as seats. Equal quotients
    go by ``order``.
    """
    group = Window.partitionBy(*within)
    fair = F.when(F.sum(votes).over(group) > 0, F.col(votes) * F.col(seats) / F.sum(votes).over(group)).otherwise(0.0)
    parties = parties.withColumn("fair", fair).withColumn("near", F.floor(F.col("fair") + 0.5))
    gap = F.abs(F.col(seats) - F.sum("near").over(group))
    parties = parties.withColumn("reach", 1 + F.ceil(F.col("fair") * gap / F.greatest(F.col(seats), F.lit(1))))
    parties = parties.withColumn("sure", F.greatest(F.lit(0), F.col("near") - F.col("reach")))
    parties = parties.withColumn("open", F.col(seats) - F.sum("sure").over(group))
    seat = F.explode(F.sequence("sure", F.col("near") + F.col("reach"))).alias("seat")
    ranked = parties.select("*", seat).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*within).orderBy((F.col(votes) / (2 * F.col("seat") + 1)).desc(), *order))
    )
    # The sum leaves out votes of zero, which never earn a seat.
    won = F.sum((F.col("rank") <= F.col("open")).cast("long") * (F.col(votes) > 0).cast("long"))
    kept = [c for c in parties.columns if c not in ("fair", "near", "reach", "open")]
    return ranked.groupBy(*kept).agg(won.alias("won")).withColumn("quota", F.col("sure") + F.col("won")).drop("sure", "won")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Adds ``target``: ``share`` times all words, split by weight, none above ``repeats`` times its source.

    Sources take ``weights`` in turn in code point order, null last. What a
    source cannot take is shared among the others by weight again.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.row_number().over(every) - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(repeats))
    sources = sources.withColumn("full_at", F.col("cap") / F.col("weight"))
    # In the order in which rising shares fill the sources: the level if this source and all later ones stay open.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still_open = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) * float(share) - filled) / still_open)
    sources = sources.withColumn("place", F.row_number().over(filling))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(everything)["level"]
    return sources.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), "cap"))).drop("weight", "cap", "full_at", "level", "place")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """One row per document: ``id, size, source, source_size, target, taken``.

    ``size`` counts the words of the text (null: 0) and ``taken`` the words that
    the mix takes of it, repeats counted, never more than ``repeats`` times its
    size. Blocks of equal word count go to sources by highest quotients, and
    each source's blocks to its shards in the same way; within a shard the
    blocks are taken from the documents in a seeded order, all of them before
    any for a second time. Equal input and seed give equal results. A null
    source is a source of its own. Ids must be distinct; other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "mixing")
    counted = F.coalesce(F.regexp_count(text_column, F.lit(WORDS)), F.lit(0)).cast("long")
    docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), counted.alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    shards = max(1, sizes.count() // SHARD_DOCUMENTS)
    sizes = sizes.withColumn("shard", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(shards)))

    parts = sizes.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    sources = source_targets(parts.groupBy("source").agg(F.sum("shard_size").alias("source_size")), weights, share, repeats)
    sources = sources.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy()) / BLOCK).cast("long"))
    sources = apportion(sources, [], "target", "blocks", ["source"]).withColumnRenamed("quota", "source_blocks")
    same: Column = F.col("parts.source").eqNullSafe(F.col("sources.source"))
    parts = parts.alias("parts").join(sources.alias("sources"), same).select("parts.*", "source_size", "target", "source_blocks")
    parts = apportion(parts, ["source"], "shard_size", "source_blocks", ["shard"])
    words = F.least(F.col("quota") * BLOCK, F.col("shard_size") * repeats)
    parts = parts.select("source", "shard", "source_size", "target", "shard_size", words.alias("words"))

    same = F.col("sizes.source").eqNullSafe(F.col("parts.source")) & (F.col("sizes.shard") == F.col("parts.shard"))
    mixed = sizes.alias("sizes").join(parts.alias("parts"), same).select("sizes.*", "source_size", "target", "shard_size", "words")
    ahead = Window.partitionBy("source", "shard").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id").rowsBetween(Window.unboundedPreceding, -1)
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    left = F.col("words") - rounds * F.col("shard_size") - F.coalesce(F.sum("size").over(ahead), F.lit(0))
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", left))
    return mixed.select("id", "size", "source", "source_size", "target", taken.cast("long").alias("taken"))
