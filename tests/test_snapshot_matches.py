"""How far current profiles cover the logs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidelog.operators.profiles import enrich_snapshot, snapshot_matches
from tidelog.plans import logs as plans

SCHEMA = "partition_id int, record_offset long, msg_key string, msg_value string"


def _records(spark, bodies):
    rows = [(0, k, None, body) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA).withColumn("broker_ts", F.timestamp_seconds(F.col("record_offset")))


def test_profiles_with_without_and_with_null_field(spark):
    """Made-up users: 1 has the field, 2 has it as JSON null, 3 lacks it, 4 has no profile, 5 has one without logs."""
    profiles = _records(spark, ['{"user":1,"plan":"a"}', '{"user":2,"plan":null}', '{"user":3}', '{"user":5}'])
    logs = _records(spark, ['{"user":1}', '{"user":1}', '{"user":2}', '{"user":3}', '{"user":4}', None])
    found = {tuple(r) for r in snapshot_matches(logs, profiles, "plan").collect()}
    assert found == {("1", 2, 2, 0), ("2", 1, 1, 0), ("3", 1, 1, 1), ("4", 1, 0, 1)}


def test_counts_equal_the_enriched_logs(spark, odd):
    logs, profiles = plans.logs(spark, odd), plans.profile_records(spark, odd)
    enriched = enrich_snapshot(logs, profiles, "plan").distinct().groupBy("user_key").agg(F.count("*"), F.count_if("matched"))
    found = snapshot_matches(logs, profiles, "plan").drop("null_filled")
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in enriched.collect()}
