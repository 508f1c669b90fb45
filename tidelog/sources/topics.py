"""Landed message topics: reading them with a declared schema, once per offset.

A landed topic is a Parquet table with one row per message:
``partition_id, record_offset, broker_ts, msg_key, msg_value`` (the log topic
also has ``headers``).  Landing is at-least-once, so a record can appear more
than once as identical rows; ``(partition_id, record_offset)`` identifies it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.json_fields import STRICT_JSON_OPTIONS, complete_json, valid_json

RECORD_COLUMNS = ["partition_id", "record_offset", "broker_ts", "msg_key", "msg_value"]

RECORD_SCHEMA = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
])

HEADERS_TYPE = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
]))

LOG_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("headers", HEADERS_TYPE)])

# Names under which the jobs know the landed topics.
LOG_TOPIC = "main_logs"
PROFILE_TOPIC = "userInfo"


def table_path(tables_dir: str, table: str) -> str:
    """Path of ``table`` in a folder that holds one ``<table>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_topic(spark: SparkSession, path: str, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Read a landed topic with a declared schema (no inference), spread over the cores."""
    return spread(spark.read.schema(schema).parquet(path))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch read over all cores when it has fewer input splits than cores.

    Parsing JSON bodies is CPU-heavy.  A large topic has many more splits
    than cores and is left as it is; a small one (a single Parquet row group
    is a single task) is redistributed round-robin, which is cheap exactly
    because the input is small.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) keep the input as it is.
        return df
    return df.repartition(cores) if splits < cores else df


def topic_stream(spark: SparkSession, path: str, schema: T.StructType = RECORD_SCHEMA,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed topic as a stream, from the earliest file onwards.

    ``path`` is a file, a folder of files, or a pattern of either.  Files
    already processed are recorded in the query's checkpoint, so a restarted
    query resumes after the last committed micro-batch.  Without
    ``max_files_per_trigger`` a catch-up run takes all there is at once.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may also name a single file.
    return reader.parquet(path if "*" in path or "[" in path else f"{path[:-1]}[{path[-1]}]")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(partition_id, record_offset)``.

    Copies of a record are equal in every column, so a hash aggregate over
    the projected columns removes them; the map side drops copies that share
    an input split before anything is shuffled.
    """
    return df.distinct()


def body_kind(value: Column) -> Column:
    """Classify JSON text as ``null``, ``malformed``, ``object`` or ``other``."""
    as_map = F.from_json(value, "map<string,string>", STRICT_JSON_OPTIONS)
    return (
        F.when(value.isNull(), "null")
        .when(~complete_json(value), "malformed")
        .when(as_map.isNotNull(), "object")
        .when(valid_json(value), "other")
        .otherwise("malformed")
    )


def land_topic_records(records: DataFrame) -> DataFrame:
    """Each record once, unchanged, with the kind of its body."""
    return records.select(*RECORD_COLUMNS).withColumn(
        "body_kind", body_kind(F.col("msg_value"))
    ).distinct()
