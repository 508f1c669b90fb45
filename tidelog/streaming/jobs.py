"""Streaming forms of the log jobs (Structured Streaming).

Each job reads a topic as a stream from its earliest record, transforms it
with the same operators as the batch jobs and writes a derived stream.  The
query's checkpoint records what was read and written, so a restarted job
resumes after the last committed micro-batch without loss or repeats:

* jobs with state run the batch operator on each micro-batch, so a busy user is
  split over tasks as in the batch job; last activity carries one row per user
  to the next micro-batch, as-of enrichment every profile version;
* all streams, updated tables and table exports are written by
  ``foreachBatch`` as recorded batches, which a retry never duplicates.

Landed copies of a record are dropped by ``(partition_id, record_offset)``, no
matter how far apart they arrive (``tidelog.streaming.seen``).

The ``*_catch_up`` functions run a job over everything available now
(``trigger(availableNow=True)``) and return what it wrote, as a batch
DataFrame.  Each takes everything there is as one micro-batch, so its result
does not depend on how the topic is cut into files.  Given the ``folder`` of
an earlier run, it resumes there and reads only what is new.
"""

from __future__ import annotations

import time
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators import envelopes, fields, filters
from tidelog.operators.activity import activity_changelog, activity_values, inactivity_alerts
from tidelog.operators.keys import with_key
from tidelog.operators.profiles import enrich_asof, enrich_snapshot
from tidelog.plans.exports import export_records, sink_envelopes
from tidelog.session import job_folder
from tidelog.sinks import tables
from tidelog.sources.topics import LOG_TOPIC, PROFILE_TOPIC, RECORD_COLUMNS, table_path, topic_stream
from tidelog.streaming.seen import once_per_record



# --- stream names ---------------------------------------------------------------

def add_stream_name(field: str) -> str:
    return f"add_stream_{quote(field, safe='')}"


def delete_stream_name(field: str) -> str:
    return f"delete_stream_{quote(field, safe='')}"


def filter_stream_name(field: str, op: str, literal: str) -> str:
    """Named after field, operator and literal, so different filters never share a stream."""
    op_name = filters.OPERATOR_NAMES.get(op, quote(op, safe=""))
    return f"filter_stream_{quote(field, safe='')}_{op_name}_{quote(literal, safe='')}"


def breakaway_stream_name(seconds: int) -> str:
    return f"breakaway_stream_{seconds}sec"


# --- stream transformations ---------------------------------------------------------

def drop_field_stream(records: DataFrame, field: str) -> DataFrame:
    out = fields.drop_field(records, field, compact_others=False)
    return out.select("partition_id", "record_offset", "broker_ts", "msg_key", "msg_value")


def filter_field_stream(records: DataFrame, field: str, op: str, literal: str) -> DataFrame:
    out = filters.filter_field(records, field, op, literal)
    return out.select("partition_id", "record_offset", "broker_ts", "msg_key", "msg_value")


def envelope_stream(records: DataFrame) -> DataFrame:
    """Each body in its schema envelope; bodies that are no objects stay as they are."""
    return envelopes.schema_envelope(records).select("partition_id", "record_offset", "broker_ts", "msg_key", "msg_value")


def start_batches(stream: DataFrame, each, checkpoint: str, available_now: bool, mode: str = "append"):
    """Run ``each(batch, batch_id)`` on every micro-batch."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(each)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _carried(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the latest batch before ``batch_id`` left for the next one."""
    before = tables.committed_batches(spark, path).where(F.col(tables.BATCH_COLUMN) < batch_id)
    latest = before.agg(F.max(tables.BATCH_COLUMN)).first()[0]
    if latest is None:
        return None
    return tables.read_batches(spark, path).where(F.col(tables.BATCH_COLUMN) == latest).drop(tables.BATCH_COLUMN)


def breakaway_stream(spark: SparkSession, records: DataFrame, seconds: int, path: str, checkpoint: str,
                     as_of: int | None = None, available_now: bool = True):
    """Alert on updates whose last activity is more than ``seconds`` before the clock.

    ``as_of`` fixes the clock in epoch seconds; without it the clock is the
    time of each micro-batch, as a live service sees it.  Alerts go to
    ``path`` as recorded batches, each user's last activity to a table beside it.
    """
    users = f"{path.rstrip('/')}-users"

    def each(batch: DataFrame, batch_id: int) -> None:
        changelog, last = activity_changelog(batch), last_activity_updates(batch)
        earlier = _carried(spark, users, batch_id)
        if earlier is not None:
            before = earlier.withColumnRenamed("last_activity", "before")
            changelog = changelog.join(before, "user_key", "left").withColumn(
                "last_activity", F.greatest("last_activity", "before")).drop("before")
            last = last.unionByName(earlier).groupBy("user_key").agg(
                F.max("last_activity").alias("last_activity"))
        clock = as_of if as_of is not None else int(time.time())
        alerts = inactivity_alerts(changelog, seconds, clock)
        tables.write_batch(spark, last, users, batch_id)
        tables.write_batch(spark, alerts, path, batch_id)

    return start_batches(records, once_per_record(spark, each, f"{path}-seen"), checkpoint, available_now)


def enrich_stream(spark: SparkSession, logs: DataFrame, profiles: DataFrame, field: str, path: str,
                  checkpoint: str, available_now: bool = True):
    """Write logs with ``field`` set from the user's profile as it stood when the log arrived.

    Logs go to ``path`` as recorded batches, all profile records to a table
    beside it, since a late log may need a version that is no longer the latest.
    A log must not be read before the profiles that precede it; a catch-up run
    reads both topics at once.
    """
    versions = f"{path.rstrip('/')}-profiles"
    both = logs.select(*RECORD_COLUMNS, F.lit("log").alias("topic")).unionByName(
        profiles.select(*RECORD_COLUMNS, F.lit("profile").alias("topic")))

    def each(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("topic = 'profile' and msg_value is not null").select(*RECORD_COLUMNS)
        tables.write_batch(spark, new, versions, batch_id)
        known = tables.read_batches(spark, versions).where(F.col(tables.BATCH_COLUMN) <= batch_id)
        out = enrich_asof(batch.where("topic = 'log'").select(*RECORD_COLUMNS), known.select(*RECORD_COLUMNS), field)
        tables.write_batch(spark, out, path, batch_id)

    return start_batches(both, once_per_record(spark, each, f"{path}-seen", ("topic",)), checkpoint, available_now)


def snapshot_enrich_stream(logs: DataFrame, current_profiles: DataFrame, field: str) -> DataFrame:
    """Logs with ``field`` from a static table of profiles (every profile precedes the logs).

    A stream-static left join: the profile side is reduced to one row per
    user once per micro-batch, and no per-user state is kept.
    """
    return enrich_snapshot(logs, current_profiles, field)


# --- sinks -------------------------------------------------------------------------

def write_topic(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append a derived stream to ``path`` as recorded batches, each record once."""
    spark = stream.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(spark, batch, path, batch_id)

    return start_batches(stream, once_per_record(spark, each, f"{path}-seen"), checkpoint, available_now)


def write_kafka(stream: DataFrame, servers: str, topic: str, checkpoint: str, key: str,
                value: str = "msg_value"):
    """Append a derived stream to a Kafka topic (needs the Kafka connector on the classpath)."""
    out = stream.select(F.col(key).alias("key"), F.col(value).alias("value"))
    return out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic).option("checkpointLocation", checkpoint).start()


def write_updates(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Write the changed rows of an update-mode aggregate, one recorded batch per micro-batch."""
    spark = stream.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(spark, batch, path, batch_id)

    return start_batches(stream, each, checkpoint, available_now, mode="update")


def read_latest_rows(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The current table behind an update changelog: each key's row from its latest batch."""
    rows = tables.read_batches(spark, path)
    data = [c for c in rows.columns if c not in (key, tables.BATCH_COLUMN)]
    latest = F.max_by(F.struct(*data), F.col(tables.BATCH_COLUMN))
    return rows.groupBy(key).agg(latest.alias("_tl_row")).select(key, "_tl_row.*")


# --- jobs over landed topic folders ------------------------------------------------------

def _topic(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return topic_stream(spark, table_path(tables_dir, table))


def wait(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _derived(spark: SparkSession, stream: DataFrame, folder: str, name: str) -> DataFrame:
    """Bring the derived stream ``name`` up to date and return all of it."""
    wait(write_topic(stream, f"{folder}/{name}", f"{folder}/_checkpoints/{name}"))
    return tables.read_batches(spark, f"{folder}/{name}").select(
        "partition_id", "record_offset", "msg_key", "msg_value")


def drop_field_catch_up(spark: SparkSession, tables_dir: str, field: str = "price",
                        folder: str | None = None) -> DataFrame:
    stream = drop_field_stream(_topic(spark, tables_dir, "main_logs"), field)
    return _derived(spark, stream, folder or job_folder(spark, "drop_field_job"), delete_stream_name(field))


def filter_field_catch_up(spark: SparkSession, tables_dir: str, field: str = "price",
                          op: str = ">=", literal: str = "10", folder: str | None = None) -> DataFrame:
    stream = filter_field_stream(_topic(spark, tables_dir, "main_logs"), field, op, literal)
    return _derived(spark, stream, folder or job_folder(spark, "filter_field_job"),
                    filter_stream_name(field, op, literal))


def enrich_field_catch_up(spark: SparkSession, tables_dir: str, field: str = "grade",
                          folder: str | None = None) -> DataFrame:
    folder, name = folder or job_folder(spark, "enrich_field_job"), add_stream_name(field)
    logs, profiles = _topic(spark, tables_dir, "main_logs"), _topic(spark, tables_dir, "user_profiles")
    wait(enrich_stream(spark, logs, profiles, field, f"{folder}/{name}", f"{folder}/_checkpoints/{name}"))
    return tables.read_batches(spark, f"{folder}/{name}").select(
        "partition_id", "record_offset", "user_key", "msg_value")


def breakaway_catch_up(spark: SparkSession, tables_dir: str, seconds: int = 21600,
                       as_of: int | None = 1775001600, folder: str | None = None) -> DataFrame:
    folder, name = folder or job_folder(spark, "breakaway_alert_job"), breakaway_stream_name(seconds)
    wait(breakaway_stream(spark, _topic(spark, tables_dir, "main_logs"), seconds, f"{folder}/{name}",
                          f"{folder}/_checkpoints/{name}", as_of))
    return tables.read_batches(spark, f"{folder}/{name}").select(
        "partition_id", "record_offset", "user_key", "last_activity", "alert_value")


def live_alerts_catch_up(spark: SparkSession, tables_dir: str, seconds: int = 21600,
                         folder: str | None = None) -> DataFrame:
    """Alerts against the wall clock of each micro-batch, as the live service raises them."""
    return breakaway_catch_up(spark, tables_dir, seconds, as_of=None, folder=folder)


def last_activity_updates(records: DataFrame) -> DataFrame:
    """Update-mode aggregate: each micro-batch emits the users whose last activity changed.

    No watermark and no state expiry: late records are accepted and never
    lower a value, and copies of a record change nothing.
    """
    values = activity_values(records)
    return values.groupBy("user_key").agg(
        F.greatest(F.max("activity"), F.lit(0).cast("bigint")).alias("last_activity"))


def latest_profile_updates(records: DataFrame) -> DataFrame:
    """Update-mode aggregate: each micro-batch emits the users whose latest profile changed."""
    keyed = with_key(records.where(F.col("msg_value").isNotNull()))
    order = F.struct("broker_ts", "partition_id", "record_offset")
    latest = F.max_by(F.struct("msg_value", "broker_ts"), order)
    return keyed.groupBy("user_key").agg(latest.alias("_tl_last")).select(
        "user_key", F.col("_tl_last.msg_value").alias("msg_value"),
        F.col("_tl_last.broker_ts").alias("broker_ts"))


def last_activity_catch_up(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or job_folder(spark, "last_activity_stream")
    wait(write_updates(last_activity_updates(_topic(spark, tables_dir, "main_logs")), f"{folder}/updates",
                       f"{folder}/_checkpoints/updates"))
    return read_latest_rows(spark, f"{folder}/updates", "user_key")


def latest_profiles_catch_up(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or job_folder(spark, "latest_profiles_stream")
    wait(write_updates(latest_profile_updates(_topic(spark, tables_dir, "user_profiles")), f"{folder}/updates",
                       f"{folder}/_checkpoints/updates"))
    return read_latest_rows(spark, f"{folder}/updates", "user_key")


def export_stream(spark: SparkSession, records: DataFrame, table: str, rejects: str,
                  checkpoint: str, available_now: bool = True):
    """Export every micro-batch into a growing text table; rejects go to their own table."""
    def each(batch: DataFrame, batch_id: int) -> None:
        export_records(spark, batch, table, rejects, batch_id)

    return start_batches(records, once_per_record(spark, each, f"{table}-seen"), checkpoint, available_now)


def export_topic_catch_up(spark: SparkSession, tables_dir: str, topic: str = LOG_TOPIC,
                          folder: str | None = None) -> DataFrame:
    folder = folder or job_folder(spark, f"{topic}_export")
    stream = _topic(spark, tables_dir, topic)
    wait(export_stream(spark, stream, f"{folder}/table", f"{folder}/rejects",
                       f"{folder}/_checkpoints/export"))
    return tables.read_text_table(spark, f"{folder}/table")


def sink_envelopes_stream(spark: SparkSession, records: DataFrame, existing: DataFrame,
                          table: str, rejects: str, checkpoint: str, available_now: bool = True):
    """Unwrap envelopes of a processed topic into an existing table, batch by batch."""
    def each(batch: DataFrame, batch_id: int) -> None:
        sink_envelopes(spark, batch, existing, table, rejects, batch_id)

    return start_batches(records, once_per_record(spark, each, f"{table}-seen"), checkpoint, available_now)


def sink_envelopes_catch_up(spark: SparkSession, tables_dir: str,
                            target: str = "wrapped_records_sink", folder: str | None = None) -> DataFrame:
    """Unwrap the processed topic into ``target``, whose columns the catalog table lists."""
    folder = folder or job_folder(spark, target)
    existing = spark.read.parquet(f"{tables_dir.rstrip('/')}/sink_columns.parquet").where(
        F.col("table_name") == target).select("column_name").distinct()
    stream = _topic(spark, tables_dir, "wrapped_records")
    wait(sink_envelopes_stream(spark, stream, existing, f"{folder}/table", f"{folder}/rejects",
                               f"{folder}/_checkpoints/sink"))
    return tables.read_text_table(spark, f"{folder}/table")


# Tables in which topics are landed under another name.
LANDED_AS = {PROFILE_TOPIC: "user_profiles"}


def envelope_topic_catch_up(spark: SparkSession, tables_dir: str, topic: str = PROFILE_TOPIC,
                            folder: str | None = None) -> DataFrame:
    """Bring ``<topic>_processed``, the topic in schema envelopes, up to date and return all of it."""
    stream = envelope_stream(_topic(spark, tables_dir, LANDED_AS.get(topic, topic)))
    return _derived(spark, stream, folder or job_folder(spark, "envelope_topic"), f"{topic}_processed")
