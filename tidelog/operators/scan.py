"""Running values per key in arrival order, without one task per key.

Both stateful log jobs need, for every record, a value accumulated over all
earlier records of the same key: the running maximum of activity times, or
the latest profile version.  A window partitioned by the key alone would put
every record of a hot key (a load-test account can write a third of all
records) into one task.  Instead each key's records are cut into slices of
consecutive arrival order (by time, or by any ordered number), and:

1. a window partitioned by ``(key, slice)`` computes the running value inside
   each slice;
2. a partial aggregate reduces every slice to one summary row;
3. a window over the small summary table carries the value of all earlier
   slices into each slice;
4. a join on ``(key, slice)`` combines the two.

The only large shuffle hashes the records on ``(key, slice)`` for step 1;
the join reuses that partitioning on the records' side.  Step 2 reads the
input again (Spark does not share the input between the two branches) but
combines map-side, so its shuffle carries one row per slice and input split.  Copies of one record are adjacent in the
window order and are dropped there, so no separate de-duplication shuffle
is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def running_by_key(
    df: DataFrame,
    key: str,
    slice_col: str,
    order: list[str],
    value: str,
    out: str,
    how: str = "max",
    identity: list[str] | None = None,
) -> DataFrame:
    """Add ``out``: the running ``max`` or ``last`` non-null ``value`` per ``key``.

    ``order`` must be a total order within a key, and ``slice_col`` must not
    decrease along it.  The running value includes the current row.  When
    ``identity`` names the columns that identify a record, repeated copies of
    a record are dropped (they are adjacent in ``order``).
    """
    if how not in ("max", "last"):
        raise ValueError(f"unknown running aggregate {how!r}")
    within = (
        Window.partitionBy(key, slice_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ordered = Window.partitionBy(key, slice_col).orderBy(*order)
    v = F.col(value)
    local = F.max(v).over(within) if how == "max" else F.last(v, ignorenulls=True).over(within)
    rows = df.withColumn("_tl_local", local)
    if identity:
        same = [F.lag(c).over(ordered) == F.col(c) for c in identity]
        repeat = same[0]
        for s in same[1:]:
            repeat = repeat & s
        rows = rows.withColumn("_tl_repeat", F.coalesce(repeat, F.lit(False)))
        rows = rows.where(~F.col("_tl_repeat")).drop("_tl_repeat")

    if how == "max":
        summary = df.groupBy(key, slice_col).agg(F.max(v).alias("_tl_slice"))
        carry = F.max("_tl_slice")
    else:
        ranked = F.when(v.isNotNull(), _order_struct(order))
        summary = df.groupBy(key, slice_col).agg(F.max_by(v, ranked).alias("_tl_slice"))
        carry = F.last("_tl_slice", ignorenulls=True)
    earlier = (
        Window.partitionBy(key)
        .orderBy(slice_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = summary.select(key, slice_col, carry.over(earlier).alias("_tl_carry"))

    joined = rows.join(carried, on=[key, slice_col], how="left")
    if how == "max":
        result = F.greatest(F.col("_tl_carry"), F.col("_tl_local"))
    else:
        result = F.coalesce(F.col("_tl_local"), F.col("_tl_carry"))
    return joined.withColumn(out, result).drop("_tl_local", "_tl_carry")


def next_by_key(df: DataFrame, key: str, slice_col: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the ``value`` of the next row per ``key`` in ``order``, NULL for the last.

    ``value`` must be the first column of ``order``, and ``slice_col`` must not
    decrease along it. Windows cover one slice each; the smallest value of every
    slice, combined map-side, closes the slice before.
    """
    if value != order[0]:
        raise ValueError("value must come first in order")
    firsts = df.groupBy(key, slice_col).agg(F.min(value).alias("_tl_first"))
    following = firsts.select(key, slice_col, F.lead("_tl_first").over(Window.partitionBy(key).orderBy(slice_col)).alias("_tl_following"))
    rows = df.withColumn("_tl_next", F.lead(value).over(Window.partitionBy(key, slice_col).orderBy(*order)))
    joined = rows.join(following, on=[key, slice_col], how="left")
    return joined.withColumn(out, F.coalesce("_tl_next", "_tl_following")).drop("_tl_next", "_tl_following")


def time_slice(ts: Column, seconds: int) -> Column:
    """Slice number of a timestamp: consecutive ``seconds``-long spans."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")
