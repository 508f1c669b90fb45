"""Serving every filter request over the log topic in one pass.

Each request keeps the logs whose field passes one comparison. Instead of one
scan per request, the comparisons form an index: equality by field and text,
ordering by field. Each field of a log is looked up there, and the logs found
go to the streams of all comparisons that they pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.json_fields import parse_body, text_as_double
from tidelog.operators.filters import NUMERIC_OPERATORS
from tidelog.operators.requests import route_job_requests
from tidelog.plans import logs as log_plans
from tidelog.session import job_folder
from tidelog.sinks import tables
from tidelog.sources.topics import RECORD_COLUMNS, RECORD_SCHEMA, table_path

STREAM_SCHEMA = T.StructType([*RECORD_SCHEMA.fields, T.StructField(tables.BATCH_COLUMN, T.LongType()),
                              T.StructField(tables.ATTEMPT_COLUMN, T.StringType()), T.StructField("stream", T.StringType())])


def with_streams(requests: DataFrame) -> DataFrame:
    """``request_id, field, operator, literal, stream`` of each accepted filter request.

    ``stream`` is one short name per distinct comparison, however long its literal is.
    """
    accepted = route_job_requests(requests).where(F.col("accepted") & (F.col("job") == "filter_field"))
    name = F.sha2(F.to_json(F.array("field", "operator", "literal")), 256)
    return accepted.select("request_id", "field", "operator", "literal", F.left(name, F.lit(32)).alias("stream"))


def comparison_index(streams: DataFrame) -> DataFrame:
    """``name, text, tests``: equality under the field's name and text, ordering under its name and NULL.

    ``tests`` holds the comparisons to make there, as ``struct<operator, bound, stream>``.
    Unknown operators and ordering with anything but a finite number match nothing and are left out.
    """
    equal, bound = F.col("operator") == "=", text_as_double(F.col("literal"))
    useful = streams.where(equal | (F.col("operator").isin(*NUMERIC_OPERATORS) & bound.isNotNull()))
    test = F.struct("operator", F.when(~equal, bound).alias("bound"), "stream")
    return useful.groupBy(F.col("field").alias("name"), F.when(equal, F.col("literal")).alias("text")).agg(F.collect_set(test).alias("tests"))


def matching_logs(records: DataFrame, index: DataFrame) -> DataFrame:
    """The records unchanged, once for each comparison that they pass, with its ``stream``."""
    # Every field is looked up twice: by its name and text, and by its name alone.
    probes = F.flatten(F.transform("fields", lambda f: F.array(
        F.struct(f["name"].alias("name"), f["text"].alias("text"), f["text"].alias("value")),
        F.struct(f["name"].alias("name"), F.lit(None).cast("string").alias("text"), f["text"].alias("value")))))
    looked_up = parse_body(records.select(*RECORD_COLUMNS)).select(*RECORD_COLUMNS, F.inline(probes))
    index = index.select(F.col("name").alias("_tl_name"), F.col("text").alias("_tl_text"), "tests")
    found = looked_up.join(index, (F.col("name") == F.col("_tl_name")) & F.col("text").eqNullSafe(F.col("_tl_text")))
    number = text_as_double(F.col("value"))
    passed = F.filter("tests", lambda t: F.when(t["operator"] == "=", F.lit(True)).when(t["operator"] == ">", number > t["bound"])
                      .when(t["operator"] == "<", number < t["bound"]).when(t["operator"] == ">=", number >= t["bound"]).otherwise(number <= t["bound"]))
    return found.select(*RECORD_COLUMNS, F.explode(passed["stream"]).alias("stream"))


def run_filter_requests(spark: SparkSession, tables_dir: str, folder: str | None = None, batch_id: int = 0) -> DataFrame:
    """Write the logs that each filter request keeps, and return how many those are.

    All streams lie in one table, one folder per distinct comparison; a batch
    that was written already is not repeated.
    """
    folder = folder or job_folder(spark, "filter_requests")
    requests = with_streams(spark.read.parquet(table_path(tables_dir, "job_requests")))
    tables.write_batch(spark, requests, f"{folder}/requests", batch_id)
    streams = tables.read_batches(spark, f"{folder}/requests").where(F.col(tables.BATCH_COLUMN) == batch_id)
    # As a table, so that Spark knows the size of the index before it chooses how to join.
    tables.write_batch(spark, comparison_index(streams.select("field", "operator", "literal", "stream").distinct()), f"{folder}/index", batch_id)
    index = tables.read_batches(spark, f"{folder}/index").where(F.col(tables.BATCH_COLUMN) == batch_id)
    kept = matching_logs(log_plans.logs(spark, tables_dir), index).dropDuplicates(["stream", "partition_id", "record_offset"])
    tables.write_batch(spark, kept, f"{folder}/streams", batch_id, divide_by=("stream",))
    counts = tables.read_batches(spark, f"{folder}/streams", STREAM_SCHEMA).groupBy("stream").agg(F.count("*").alias("kept"))
    return streams.join(counts, "stream", "left").select("request_id", "field", "operator", "literal", F.coalesce("kept", F.lit(0)).alias("kept"))
