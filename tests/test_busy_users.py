"""A user with most of the logs does not fill one task; all records are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidelog.plans.logs import logs_with_current_profile


def test_snapshot_deals_logs_of_one_user_to_many_tasks(spark, tmp_path):
    columns = "cast(0 as int) partition_id, id record_offset, timestamp'2024-01-01' broker_ts, cast(null as string) msg_key"
    logs = spark.range(4000).selectExpr(*columns.split(", "), """concat('{"user":"busy","n":', id, '}') msg_value""")
    # Every record landed twice.
    logs.union(logs).write.parquet(f"{tmp_path}/main_logs.parquet")
    spark.range(1).selectExpr(*columns.split(", "), """'{"user":"busy","plan":"pro"}' msg_value""").write.parquet(f"{tmp_path}/user_profiles.parquet")
    # As with many profiles and logs: no broadcast, and every partition is a task.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = logs_with_current_profile(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sorted((r.record_offset, r.msg_value) for r in found) == [(k, f'{{"user":"busy","n":{k},"plan":"pro"}}') for k in range(4000)]
    tasks = [r.task for r in found]
    assert max(map(tasks.count, set(tasks))) < 1000
