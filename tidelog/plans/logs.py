"""Batch jobs over the landed topics.

Each function takes a Spark session and the folder that holds the landed
tables (one ``<table>.parquet`` per table: ``main_logs``, ``user_profiles``,
``wrapped_records``, ``committed_offsets``, ``sink_columns``,
``job_requests``) and returns the job's result as a DataFrame.  Records are
counted once per ``(partition_id, record_offset)``: per-record jobs remove
landed copies after filtering (so fewer rows are shuffled), aggregations do
not need to, and the running jobs drop copies inside their window.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.json_fields import read_named_fields
from tidelog.operators import activity, envelopes, fields, filters, keys, offsets, profiles
from tidelog.operators.quality import classify_records, quarantine_bad_records
from tidelog.operators.requests import route_job_requests
from tidelog.session import job_folder
from tidelog.sources.live import start_positions
from tidelog.sinks import tables
from tidelog.sources.topics import (
    LOG_SCHEMA,
    LOG_TOPIC,
    PROFILE_TOPIC,
    RECORD_COLUMNS,
    distinct_records,
    land_topic_records,
    read_topic,
    table_path,
)
from tidelog.functions.rows import keep_rows

DEFAULT_IDLE_SECONDS = 21600
DEFAULT_CLOCK = 1775001600


def logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, "main_logs"))


def profile_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, "user_profiles"))


def wrapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, "wrapped_records"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


# --- landing and parsing -----------------------------------------------------

def landed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log topic once per offset, unchanged, with the kind of each body."""
    return land_topic_records(read_topic(spark, table_path(tables_dir, "main_logs"), LOG_SCHEMA))


def parsed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.parse_records(distinct_records(logs(spark, tables_dir)))


def keyed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = keys.rekey_by_field(logs(spark, tables_dir))
    return rows.select("partition_id", "record_offset", "user_key", "msg_value").distinct()


# --- per-record field operators ------------------------------------------------
# Jobs whose output is plain columns transform first and remove landed copies
# from the output: bodies are parsed in the scan stage, spread over the input
# splits, and the de-duplicating aggregate runs on what the job returns.

def logs_without_field(spark: SparkSession, tables_dir: str, field: str = "price") -> DataFrame:
    out = fields.drop_field(logs(spark, tables_dir), field)
    return out.select("partition_id", "record_offset", "msg_value").distinct()


def logs_with_field(spark: SparkSession, tables_dir: str, field: str = "source",
                    json_value: str | None = '{"sys":"web","v":2}') -> DataFrame:
    out = fields.set_field(logs(spark, tables_dir), field, json_value)
    return out.select("partition_id", "record_offset", "msg_value").distinct()


def _kept(rows: DataFrame) -> DataFrame:
    return rows.select("partition_id", "record_offset", "msg_value").distinct()


def logs_having_field(spark: SparkSession, tables_dir: str, field: str = "price") -> DataFrame:
    return _kept(filters.filter_has_field(logs(spark, tables_dir), field))


def logs_with_text(spark: SparkSession, tables_dir: str, field: str = "event",
                   literal: str = "purchase") -> DataFrame:
    return _kept(filters.filter_text_eq(logs(spark, tables_dir), field, literal))


def logs_with_number(spark: SparkSession, tables_dir: str, field: str = "price",
                     op: str = ">", literal: str = "100") -> DataFrame:
    return _kept(filters.filter_numeric(logs(spark, tables_dir), field, op, literal))


def export_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.stringify_fields(distinct_records(logs(spark, tables_dir)))


def export_payloads_lossless(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.stringify_fields_lossless(distinct_records(logs(spark, tables_dir)))


def wrapped_logs(spark: SparkSession, tables_dir: str, write_to: str | None = None) -> DataFrame:
    """Envelopes of the log topic; with ``write_to``, also written as the processed topic."""
    out = envelopes.schema_envelope(logs(spark, tables_dir)).distinct()
    if write_to:
        out.select(*RECORD_COLUMNS, "wrapped").write.mode("append").parquet(write_to)
        out = spark.read.parquet(write_to)
    return out.select("partition_id", "record_offset", "wrapped", "msg_value")


def processed_log_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrap the log topic and write it as ``main_logs_processed`` under the shared folder."""
    folder = job_folder(spark, "schema_envelope")
    return wrapped_logs(spark, tables_dir, write_to=f"{folder}/{LOG_TOPIC}_processed")


def quarantined_logs(spark: SparkSession, tables_dir: str, write_to: str | None = None) -> DataFrame:
    """Unusable log records with the reason; with ``write_to``, both tables are written."""
    records = logs(spark, tables_dir)
    if not write_to:
        return quarantine_bad_records(records).distinct()
    classified = classify_records(records).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_split(classified, write_to)
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{write_to}/quarantine").select(
        "partition_id", "record_offset", "reason", "msg_value")


def _write_split(classified: DataFrame, write_to: str) -> None:
    keep_rows(classified, F.col("reason").isNull()).drop("reason").write.mode("append").parquet(
        f"{write_to}/usable")
    keep_rows(classified, F.col("reason").isNotNull()).write.mode("append").parquet(
        f"{write_to}/quarantine")


def bad_records_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable log records per producer and reason, with their share of that producer's records.

    The producer is the ``producer`` header of a record (NULL when the record
    has none).  Each record counts once; the counts are partial aggregates,
    so a dominant producer adds no skew.
    """
    records = distinct_records(read_topic(spark, table_path(tables_dir, "main_logs"), LOG_SCHEMA))
    producer = F.get(F.filter("headers", lambda h: h["name"] == "producer"), 0)["value"]
    classified = classify_records(records.withColumn("producer", producer))
    per_reason = classified.groupBy("producer", F.coalesce("reason", F.lit("usable")).alias("reason")) \
        .agg(F.count(F.lit(1)).alias("records"))
    # One row per producer and reason remains, so the share is a window over a tiny table.
    total = F.sum("records").over(Window.partitionBy("producer"))
    shares = per_reason.withColumn("share", F.col("records") / total)
    return shares.where(F.col("reason") != "usable").select("producer", "reason", "records",
                                                            "share")


def quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantined_logs(spark, tables_dir, write_to=job_folder(spark, "quarantine"))


# --- profiles and enrichment ------------------------------------------------------

def current_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.latest_by_key(profile_records(spark, tables_dir))


def logs_with_current_profile(spark: SparkSession, tables_dir: str, field: str = "plan") -> DataFrame:
    out = profiles.enrich_snapshot(logs(spark, tables_dir), profile_records(spark, tables_dir), field)
    # Dealt by record, not by user: a busy user may have more logs than one task should hold.
    return out.repartition("partition_id", "record_offset").distinct()


def snapshot_matches(spark: SparkSession, tables_dir: str, field: str = "plan") -> DataFrame:
    """Per user, how many logs found a current profile and how many got a JSON null."""
    return profiles.snapshot_matches(logs(spark, tables_dir), profile_records(spark, tables_dir), field)


def logs_with_profile_as_of(spark: SparkSession, tables_dir: str, field: str = "grade") -> DataFrame:
    out = profiles.enrich_asof(logs(spark, tables_dir), profile_records(spark, tables_dir), field)
    return out.select("partition_id", "record_offset", "user_key", "profile_ts", "msg_value")


def enriched_logs_with_text(spark: SparkSession, tables_dir: str, field: str = "grade",
                            literal: str = "gold") -> DataFrame:
    """Logs enriched with the as-of ``field``, kept when that field's text equals ``literal``."""
    enriched = profiles.enrich_asof(logs(spark, tables_dir), profile_records(spark, tables_dir), field)
    kept = filters.filter_text_eq(enriched.select("partition_id", "record_offset", "msg_value"),
                                  field, literal)
    return kept


# --- activity ------------------------------------------------------------------------

def user_last_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.last_activity(logs(spark, tables_dir))


def activity_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.activity_changelog(logs(spark, tables_dir))


def idle_alerts(spark: SparkSession, tables_dir: str, seconds: int = DEFAULT_IDLE_SECONDS,
                as_of: int = DEFAULT_CLOCK) -> DataFrame:
    return activity.inactivity_alerts(activity_updates(spark, tables_dir), seconds, as_of)


def idle_users(spark: SparkSession, tables_dir: str, seconds: int = DEFAULT_IDLE_SECONDS,
               as_of: int = DEFAULT_CLOCK) -> DataFrame:
    return activity.inactive_users(user_last_activity(spark, tables_dir), seconds, as_of)


def idle_users_with_grade(spark: SparkSession, tables_dir: str,
                          seconds: int = DEFAULT_IDLE_SECONDS,
                          as_of: int = DEFAULT_CLOCK, field: str = "grade") -> DataFrame:
    """Inactive users with the text of ``field`` in their current profile, for win-back lists.

    The grade is NULL when the profile lacks it, is not an object, or the
    user has no profile.  Grades are not normalised.
    """
    idle = idle_users(spark, tables_dir, seconds, as_of)
    current = read_named_fields(current_profiles(spark, tables_dir), {field: "_tl_grade"})
    grade = F.when(F.col("body_kind") == "object", F.col("_tl_grade.text"))
    graded = current.select("user_key", grade.alias(field))
    return idle.join(graded, on="user_key", how="left").select("user_key", "last_activity", field)


def user_idle_spells(spark: SparkSession, tables_dir: str, seconds: int = 604800,
                     as_of: int = DEFAULT_CLOCK) -> DataFrame:
    """Every spell in which a user was idle for longer than a week, and when the user returned."""
    return activity.idle_spells(logs(spark, tables_dir), seconds, as_of)


# --- consumer positions ------------------------------------------------------------------

def positions_and_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    ends = offsets.log_ends(logs(spark, tables_dir), LOG_TOPIC).unionByName(
        offsets.log_ends(profile_records(spark, tables_dir), PROFILE_TOPIC))
    return offsets.group_positions(_table(spark, tables_dir, "committed_offsets"), ends)


def resume_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.resume_from_commits(_table(spark, tables_dir, "committed_offsets"),
                                       logs(spark, tables_dir), LOG_TOPIC)


def live_start_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``startingOffsets`` option each consumer group resumes a live topic with."""
    return start_positions(_table(spark, tables_dir, "committed_offsets"),
                           {LOG_TOPIC: logs(spark, tables_dir),
                            PROFILE_TOPIC: profile_records(spark, tables_dir)})


def routed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_job_requests(_table(spark, tables_dir, "job_requests"))


# --- envelopes and table sinks ---------------------------------------------------------------

def unwrapped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies of a record unwrap to the same row; one is kept per offset.
    return envelopes.envelope_to_rows(wrapped(spark, tables_dir)).dropDuplicates(
        ["partition_id", "record_offset"])


def unwrap_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes.envelope_rejects(wrapped(spark, tables_dir)).distinct()


def appended_table(spark: SparkSession, tables_dir: str, path: str | None = None,
                   batch_id: int = 0) -> DataFrame:
    """Unwrapped envelope rows appended to a new text table, read back from the table."""
    path = path or job_folder(spark, "wrapped_records_table")
    rows = unwrapped_rows(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables.append_text_rows(spark, rows, path, batch_id)
    finally:
        rows.unpersist()
    return tables.read_text_table(spark, path)


def existing_columns(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    cols = _table(spark, tables_dir, "sink_columns")
    return cols.where(F.col("table_name") == table).select("column_name").distinct()


def columns_to_add(spark: SparkSession, tables_dir: str,
                   table: str = "wrapped_records_sink", path: str | None = None) -> DataFrame:
    """Columns the target table must gain for the unwrapped envelopes, and which to reject.

    The table at ``path`` (new with its existing columns, if not there yet) gains them.
    """
    # Copies of a record change neither the set of names nor their first time.
    rows = envelopes.unwrap_envelopes(wrapped(spark, tables_dir))
    rows = keep_rows(rows, F.col("reason").isNull())
    incoming = tables.incoming_names(rows, "fields", seen="broker_ts")
    existing = existing_columns(spark, tables_dir, table)
    path = path or f"{job_folder(spark, table)}/table"
    tables.plan_new_columns(incoming, existing).write.parquet(f"{path}-plan")
    plan = spark.read.parquet(f"{path}-plan")
    tables.add_columns(spark, path, tables.column_names(existing))
    tables.add_columns(spark, path, tables.column_names(plan.where("action = 'add'")))
    return plan


# SQL (DuckDB) stating the result of each consumer-position job, over views named
# after the tables.  Used by the tests as an independent statement of each result.

_POSITIONS_SQL = """
WITH commits AS (SELECT DISTINCT * FROM committed_offsets),
pos AS (
  SELECT group_id, topic_name, partition_id,
         arg_max(committed_offset, (commit_ts, committed_offset)) AS position,
         max(commit_ts) AS last_commit_ts, count(*) AS commits
  FROM commits GROUP BY ALL),
ends AS (
  SELECT 'main_logs' AS topic_name, partition_id, max(record_offset) + 1 AS log_end
  FROM main_logs GROUP BY partition_id
  UNION ALL
  SELECT 'userInfo', partition_id, max(record_offset) + 1 FROM user_profiles GROUP BY partition_id)
"""

GROUP_POSITIONS_SQL = _POSITIONS_SQL + """
SELECT p.group_id, p.topic_name, p.partition_id, p.position,
       coalesce(e.log_end, 0) AS log_end, coalesce(e.log_end, 0) - p.position AS lag,
       p.last_commit_ts, p.commits
FROM pos p LEFT JOIN ends e USING (topic_name, partition_id)
"""

RESUME_POINTS_SQL = _POSITIONS_SQL + """,
resume AS (
  SELECT p.group_id, p.partition_id, least(p.position, coalesce(e.log_end, 0)) AS resume_offset,
         coalesce(e.log_end, 0) AS log_end, p.position > coalesce(e.log_end, 0) AS reset_to_end
  FROM pos p LEFT JOIN ends e USING (topic_name, partition_id)
  WHERE p.topic_name = 'main_logs'),
offsets AS (SELECT DISTINCT partition_id, record_offset FROM main_logs)
SELECT r.group_id, r.partition_id, r.resume_offset, r.log_end, r.reset_to_end,
       CASE WHEN r.reset_to_end THEN 0 ELSE
         (SELECT count(*) FROM offsets o WHERE o.partition_id = r.partition_id
                                           AND o.record_offset >= r.resume_offset) END AS pending
FROM resume r
"""
