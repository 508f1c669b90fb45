"""Sets of record offsets as bitmaps: one bit per record, in blocks of consecutive offsets.

Spark's bitmap functions build them, combined map-side, so a block of 32,768
offsets takes 4 KB however often its records were landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_of(offset: str | Column) -> Column:
    """The block of an offset (0 or more)."""
    return F.bitmap_bucket_number((F.col(offset) if isinstance(offset, str) else offset) + 1)


def place_of(offset: str | Column) -> Column:
    """The bit of an offset within its block."""
    return F.bitmap_bit_position((F.col(offset) if isinstance(offset, str) else offset) + 1)


def offset_bitmaps(records: DataFrame, *also: str) -> DataFrame:
    """``*also, partition_id, block, bits, last``: the offsets of each block, and the largest of them."""
    return records.groupBy(*also, "partition_id", block_of("record_offset").alias("block")).agg(
        F.bitmap_construct_agg(place_of("record_offset")).alias("bits"), F.max("record_offset").alias("last"))


def _byte(bits: Column, place: Column) -> Column:
    """The byte that holds the bit at ``place``, as a number."""
    return F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, 1)), 16, 10).cast("int")


def holds(bits: Column, place: Column) -> Column:
    """Whether the bit at ``place`` is set; false without a bitmap."""
    return F.coalesce(F.getbit(_byte(bits, place), (place % 8).cast("int")) == 1, F.lit(False))


def count_from(bits: Column, place: Column) -> Column:
    """How many bits are set at ``place`` and after it; 0 without a bitmap."""
    later = F.substring(bits, F.floor(place / 8).cast("int") + 2, 4096)
    own = F.bit_count(F.call_function("shiftright", _byte(bits, place), (place % 8).cast("int")))
    return F.coalesce(F.bitmap_count(later) + own, F.lit(0)).cast("bigint")
