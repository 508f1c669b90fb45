"""Continuing a stopped enrichment from the positions that its consumer group committed.

Each run plans how far it reads before it writes anything, and a plan counts
once its rows are written. A run that broke off is therefore repeated over
exactly the same records, and none is lost or enriched twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.offsets import current_positions, log_ends
from tidelog.operators.profiles import enrich_asof
from tidelog.plans import logs as log_plans
from tidelog.session import job_folder
from tidelog.sinks import tables
from tidelog.sources.topics import LOG_TOPIC, table_path


def start_positions(commits: DataFrame, ends: DataFrame, group: str, topic: str = LOG_TOPIC) -> DataFrame:
    """``partition_id, start, log_end``: the committed position, or 0 where there is none or it lies beyond the end."""
    own = current_positions(commits.where((F.col("group_id") == group) & (F.col("topic_name") == topic))).select("partition_id", "position")
    start = F.when(F.col("position") <= F.col("log_end"), F.col("position")).otherwise(F.lit(0))
    return ends.join(own, "partition_id", "left").select("partition_id", start.cast("bigint").alias("start"), "log_end")


def _planned(spark: SparkSession, positions: str, batch_id: int) -> DataFrame:
    return tables.read_batches(spark, positions).where(F.col(tables.BATCH_COLUMN) == batch_id).drop(tables.BATCH_COLUMN)


def resume_enrichment(spark: SparkSession, logs: DataFrame, profiles: DataFrame, commits: DataFrame, group: str, field: str, path: str) -> None:
    """Append to the stream at ``path`` the enriched logs from where the last run, or else the group, stopped.

    The positions of each run lie in a table beside the stream. Profiles count
    from the first one on, since a log may need any earlier version.
    """
    positions = f"{path.rstrip('/')}-positions"
    last = tables.committed_batches(spark, path).agg(F.max(tables.BATCH_COLUMN)).first()[0]
    batch_id = 0 if last is None else last + 1
    if not tables.batch_committed(spark, positions, batch_id):
        ends = log_ends(logs, LOG_TOPIC).drop("topic_name")
        if last is None:
            plan = start_positions(commits, ends, group)
        else:
            reached = _planned(spark, positions, last).select("partition_id", F.col("log_end").alias("start"))
            plan = ends.join(reached, "partition_id", "left").select("partition_id", F.coalesce("start", F.lit(0)).alias("start"), "log_end")
        tables.write_batch(spark, plan.coalesce(1), positions, batch_id)
    plan = _planned(spark, positions, batch_id)
    # One row per partition of the topic.
    new = logs.join(plan, "partition_id").where(F.col("record_offset").between(F.col("start"), F.col("log_end") - 1)).drop("start", "log_end")
    tables.write_batch(spark, enrich_asof(new, profiles, field), path, batch_id)


def resumed_enrichment(spark: SparkSession, tables_dir: str, group: str = "column_add_stream_grade", field: str = "grade", folder: str | None = None) -> DataFrame:
    """The stream ``add_stream_<field>`` after one more run: enriched logs from the group's committed positions on."""
    path = f"{folder or job_folder(spark, 'resume_enrich')}/add_stream_{field}"
    commits = spark.read.parquet(table_path(tables_dir, "committed_offsets"))
    resume_enrichment(spark, log_plans.logs(spark, tables_dir), log_plans.profile_records(spark, tables_dir), commits, group, field, path)
    return tables.read_batches(spark, path).select("partition_id", "record_offset", "user_key", "msg_value")
