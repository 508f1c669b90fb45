"""Consumer-group positions: where each job stands on each topic partition.

Commits are ``group_id, topic_name, partition_id, committed_offset,
commit_ts``; the latest commit is the current position (ties on the commit
time take the largest offset) and repeated commit rows count once.  The log
end of a partition is one past its largest offset in the landed topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.offset_bitmaps import block_of, count_from, offset_bitmaps, place_of

COMMIT_COLUMNS = ["group_id", "topic_name", "partition_id", "committed_offset", "commit_ts",
                  "leader_epoch", "commit_metadata"]


def current_positions(commits: DataFrame) -> DataFrame:
    """``group_id, topic_name, partition_id, position, last_commit_ts, commits``."""
    distinct = commits.select(*COMMIT_COLUMNS).distinct()
    latest = F.max_by("committed_offset", F.struct("commit_ts", "committed_offset"))
    return distinct.groupBy("group_id", "topic_name", "partition_id").agg(
        latest.alias("position"),
        F.max("commit_ts").alias("last_commit_ts"),
        F.count(F.lit(1)).alias("commits"),
    )


def log_ends(records: DataFrame, topic: str) -> DataFrame:
    """``topic_name, partition_id, log_end`` for one landed topic.

    Reads only the two offset columns; a partial aggregate leaves one row
    per partition and input split before the shuffle.
    """
    return records.groupBy("partition_id").agg(
        (F.max("record_offset") + 1).alias("log_end")
    ).select(F.lit(topic).alias("topic_name"), "partition_id", "log_end")


def group_positions(commits: DataFrame, ends: DataFrame) -> DataFrame:
    """Position, log end and lag of every group on every committed partition.

    ``ends`` is the union of ``log_ends`` of the topics; a partition without
    records has log end 0.  Lag is negative when a commit points beyond the end.
    """
    positions = current_positions(commits)
    joined = positions.join(ends, on=["topic_name", "partition_id"], how="left")
    log_end = F.coalesce(F.col("log_end"), F.lit(0).cast("bigint"))
    return joined.select(
        "group_id", "topic_name", "partition_id", "position",
        log_end.alias("log_end"), (log_end - F.col("position")).alias("lag"),
        "last_commit_ts", "commits",
    )


def resume_from_commits(commits: DataFrame, records: DataFrame, topic: str) -> DataFrame:
    """Where each group resumes on each partition of ``topic``, and how much is left.

    ``resume_offset`` is the committed position, or the log end when the
    position is beyond it (``reset_to_end``).  ``pending`` counts distinct
    records at or after ``resume_offset``: those of all later blocks of offsets
    from running totals, and those of the position's own block from its bitmap.
    So no record is compared with a group, however many groups there are.
    """
    at = F.greatest("position", F.lit(0).cast("bigint"))
    positions = current_positions(commits.where(F.col("topic_name") == topic)).select("group_id", "partition_id", "position", block_of(at).alias("block"))
    blocks = offset_bitmaps(records.select("partition_id", "record_offset"))
    sizes = blocks.select("partition_id", "block", F.bitmap_count("bits").alias("n"), "last")
    # A position may lie in a block without records.
    sought = positions.select("partition_id", "block", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("bigint").alias("last"))
    totals = sizes.unionByName(sought).groupBy("partition_id", "block").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    partition = Window.partitionBy("partition_id")
    later = F.sum("n").over(partition.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select("partition_id", "block", later.alias("later"), (F.max("last").over(partition) + 1).alias("end"))
    joined = positions.join(totals, ["partition_id", "block"]).join(blocks.drop("last"), ["partition_id", "block"], "left")
    log_end = F.coalesce("end", F.lit(0).cast("bigint"))
    reset = F.col("position") > log_end
    return joined.select(
        "group_id", "partition_id",
        F.least("position", log_end).alias("resume_offset"),
        log_end.alias("log_end"),
        reset.alias("reset_to_end"),
        (F.coalesce("later", F.lit(0).cast("bigint")) + count_from(F.col("bits"), place_of(at))).alias("pending"),
    )
