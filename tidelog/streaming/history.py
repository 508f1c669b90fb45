"""Profile history: every profile version with the time span in which it held.

The history is a table of recorded batches. A micro-batch adds its versions and
writes again those earlier ones whose span it changes: the version that held
until now, or one that a late arrival splits. Rows lie in folders by user, so a
micro-batch reads only the folders of the users it brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.keys import with_key
from tidelog.operators.scan import next_by_key, time_slice
from tidelog.session import job_folder
from tidelog.sinks import tables
from tidelog.sources.topics import table_path, topic_stream
from tidelog.streaming.jobs import start_batches, wait
from tidelog.streaming.seen import once_per_record

# Users are dealt over so many folders.
FOLDERS = 128
SLICE_SECONDS = 86400
COLUMNS = ["partition_id", "record_offset", "user_key", "valid_from", "valid_to", "msg_value"]
SCHEMA = ("partition_id int, record_offset long, user_key string, valid_from timestamp, valid_to timestamp, msg_value string, "
          f"{tables.BATCH_COLUMN} long, {tables.ATTEMPT_COLUMN} string, folder int")


def read_history(spark: SparkSession, path: str, before: int | None = None, folders: list[int] | None = None) -> DataFrame:
    """The history as it is now, or before a batch: each version with its latest span."""
    rows = tables.read_batches(spark, path, SCHEMA)
    if folders is not None:
        rows = rows.where(F.col("folder").isin(folders))
    if before is not None:
        rows = rows.where(F.col(tables.BATCH_COLUMN) < before)
    latest = F.max_by(F.struct(*COLUMNS[2:]), tables.BATCH_COLUMN).alias("_tl_version")
    return rows.groupBy("partition_id", "record_offset").agg(latest).select("partition_id", "record_offset", "_tl_version.*")


def add_versions(spark: SparkSession, records: DataFrame, path: str, batch_id: int) -> None:
    """Add one batch of profile records to the history and correct the spans they change."""
    if tables.batch_committed(spark, path, batch_id):
        return
    keyed = with_key(records.where(F.col("msg_value").isNotNull()))
    new = keyed.select("partition_id", "record_offset", "user_key", F.col("broker_ts").alias("valid_from"),
                       F.lit(None).cast("timestamp").alias("valid_to"), "msg_value", F.lit(True).alias("new")).persist()
    try:
        folder = F.pmod(F.xxhash64("user_key"), F.lit(FOLDERS)).cast("int")
        rows = new
        if not tables.committed_batches(spark, path).isEmpty():
            # There are FOLDERS numbers at most.
            touched = [r[0] for r in new.select(folder).distinct().collect()]
            known = read_history(spark, path, batch_id, touched)
            rows = new.unionByName(known.join(new.select("user_key").distinct(), "user_key", "left_semi").withColumn("new", F.lit(False)))
        order = ["valid_from", "partition_id", "record_offset"]
        spans = next_by_key(rows.withColumn("slice", time_slice(F.col("valid_from"), SLICE_SECONDS)), "user_key", "slice", order, "valid_from", "until")
        changed = spans.where(F.col("new") | ~F.col("until").eqNullSafe(F.col("valid_to"))).withColumn("valid_to", F.col("until"))
        out = changed.select(*COLUMNS, folder.alias("folder")).hint("rebalance", "folder")
        tables.write_batch(spark, out, path, batch_id, divide_by=("folder",))
    finally:
        new.unpersist()


def profile_history_stream(spark: SparkSession, profiles: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Keep the history at ``path`` up to date with a stream of profile records."""
    def each(batch: DataFrame, batch_id: int) -> None:
        add_versions(spark, batch, path, batch_id)

    return start_batches(profiles, once_per_record(spark, each, f"{path}-seen"), checkpoint, available_now)


def profile_history_catch_up(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the profile history up to date and return all of it."""
    folder = folder or job_folder(spark, "profile_history")
    stream = topic_stream(spark, table_path(tables_dir, "user_profiles"))
    wait(profile_history_stream(spark, stream, f"{folder}/history", f"{folder}/_checkpoints/history"))
    return read_history(spark, f"{folder}/history")
