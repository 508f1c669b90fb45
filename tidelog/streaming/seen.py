"""Dropping landed copies of a record from a stream, however late they arrive.

What a stream has read is a table of bitmaps beside its output, one bit per
record. A micro-batch adds the bits of its own records and reads only the blocks
of offsets that it brings, so neither memory nor work grows with one key per
record ever read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.offset_bitmaps import block_of, holds, offset_bitmaps, place_of
from tidelog.sinks import tables


def unseen_records(spark: SparkSession, batch: DataFrame, path: str, batch_id: int, also: tuple[str, ...] = ()) -> DataFrame:
    """Each record of ``batch`` once, without those that batches before ``batch_id`` had.

    A record is known by ``partition_id`` and ``record_offset``, and by the
    columns ``also`` where a stream holds several topics.
    """
    keys = [*also, "partition_id"]
    new = batch.dropDuplicates([*keys, "record_offset"])
    if tables.committed_batches(spark, path).where(F.col(tables.BATCH_COLUMN) < batch_id).isEmpty():
        return new
    first, last = batch.agg(F.min(block_of("record_offset")), F.max(block_of("record_offset"))).first()
    # Files are sorted by block, so Spark skips those of other offsets.
    known = tables.read_batches(spark, path).where(F.col("block").between(first, last) & (F.col(tables.BATCH_COLUMN) < batch_id))
    known = known.groupBy(*keys, "block").agg(F.bitmap_or_agg("bits").alias("_tl_bits")).withColumnRenamed("block", "_tl_block")
    marked = new.withColumn("_tl_block", block_of("record_offset")).join(known, [*keys, "_tl_block"], "left")
    return marked.where(~holds(F.col("_tl_bits"), place_of("record_offset"))).select(*batch.columns)


def once_per_record(spark: SparkSession, each: Callable[[DataFrame, int], None], path: str, also: tuple[str, ...] = ()) -> Callable[[DataFrame, int], None]:
    """``each`` for micro-batches, given only records that no earlier one had; ``path`` remembers them.

    A repeated micro-batch gets the same records again. They are kept in
    memory or on disk while ``each`` runs.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        new = unseen_records(spark, batch, path, batch_id, also).persist()
        try:
            bitmaps = offset_bitmaps(new, *also).drop("last")
            tables.write_batch(spark, bitmaps.sortWithinPartitions("block"), path, batch_id)
            each(new, batch_id)
        finally:
            new.unpersist()

    return run
