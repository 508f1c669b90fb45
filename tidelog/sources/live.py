"""Reading topics from a live Kafka broker, resuming from consumer-group commits.

``kafka_topic_stream`` returns the same columns as a landed topic, so every
job runs unchanged on a live topic.  ``start_positions`` turns a table of
consumer-group commits into the ``startingOffsets`` option of Spark's Kafka
source: each group resumes at its committed position on every partition
(clamped to the log end when a commit points beyond it), and partitions the
group never committed start from the earliest record (``-2``).

The Kafka source needs the ``spark-sql-kafka`` connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.offsets import current_positions, log_ends

EARLIEST = -2


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """A Kafka topic as a stream of ``partition_id, record_offset, broker_ts, msg_key,
    msg_value, headers``."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .option("includeHeaders", "true")
           .options(**options)
           .load())
    headers = F.transform(F.col("headers"), lambda h: F.struct(
        h["key"].alias("name"), h["value"].cast("string").alias("value")))
    return raw.select(
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        headers.alias("headers"),
    )


def start_positions(commits: DataFrame, topics: dict[str, DataFrame]) -> DataFrame:
    """``group_id, topic_name, starting_offsets``: where each group resumes on each topic.

    ``topics`` maps a topic name to its landed records, which give the
    topic's partitions and log ends.  Commit tables are sized by groups and
    partitions, so the per-group option text stays small.
    """
    ends = None
    for name, records in topics.items():
        e = log_ends(records.select("partition_id", "record_offset"), name)
        ends = e if ends is None else ends.unionByName(e)
    positions = current_positions(commits).select("group_id", "topic_name", "partition_id",
                                                  "position")
    groups = commits.select("group_id", "topic_name").distinct()
    slots = groups.join(ends, on="topic_name")
    resumed = slots.join(positions, on=["group_id", "topic_name", "partition_id"], how="left")
    offset = F.when(F.col("position").isNull(), F.lit(EARLIEST).cast("bigint")).otherwise(
        F.least(F.col("position"), F.col("log_end")))
    per_topic = resumed.groupBy("group_id", "topic_name").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(
            F.col("partition_id").cast("string"), offset)))).alias("_tl_offsets"))
    return per_topic.select(
        "group_id", "topic_name",
        F.to_json(F.create_map(F.col("topic_name"), F.col("_tl_offsets"))).alias("starting_offsets"),
    )
