"""Streaming jobs equal their batch form, across micro-batches and a restart.

The landed topics are cut into time-ordered files; each micro-batch reads
one file per topic, and the query is stopped after the first half and
restarted from its checkpoint.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidelog.operators import activity, envelopes, fields, profiles
from tidelog.plans.exports import split_for_export
from tidelog.sinks import tables
from tidelog.sources.topics import distinct_records, read_topic, topic_stream
from tidelog.streaming import jobs

SLICES = 4


def _cut(source: str, folder: str, name: str, cutoffs) -> list[str]:
    """Write the rows of each time slice of ``source`` to its own file; return the paths."""
    table = pq.read_table(source)
    ts = table.column("broker_ts")
    paths = []
    for i in range(len(cutoffs) + 1):
        mask = None
        if i > 0:
            mask = pc.greater_equal(ts, cutoffs[i - 1])
        if i < len(cutoffs):
            upper = pc.less(ts, cutoffs[i])
            mask = upper if mask is None else pc.and_(mask, upper)
        path = f"{folder}/{name}-{i:03d}.parquet"
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def staged(request, data_dir):
    """Per topic, the folder and slice files; slices are published in two halves."""
    src = f"{data_dir}/{request.param}"
    ts = pq.read_table(f"{src}/main_logs.parquet").column("broker_ts")
    lo, hi = pc.min(ts).as_py(), pc.max(ts).as_py()
    cutoffs = [lo + (hi - lo) * (i + 1) / SLICES for i in range(SLICES - 1)]
    out = {}
    for topic in ("main_logs", "user_profiles", "wrapped_records"):
        everything = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        paths = _cut(f"{src}/{topic}.parquet", everything, topic, cutoffs)
        out[topic] = paths
    out["source"] = src
    return out


def _publish(paths, folder, upto):
    """Make the first ``upto`` slice files visible in the stream folder, in order.

    The file source takes new files in order of modification time, so each
    slice gets a later time than the one before, as files landing one after
    another would.
    """
    for i, p in enumerate(paths[:upto]):
        target = f"{folder}/{p.rsplit('/', 1)[1]}"
        if not os.path.exists(target):
            shutil.copyfile(p, target)
            os.utime(target, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


def _two_runs(spark, staged, topics, start):
    """Run a query on half the slices, then restart it from its checkpoint on all of them."""
    folders = {t: tempfile.mkdtemp(prefix="run-", dir="/tmp") for t in topics}
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for upto in (SLICES // 2, SLICES):
        for t in topics:
            _publish(staged[t], folders[t], upto)
        streams = {t: topic_stream(spark, f"{folders[t]}/{t}-*.parquet", max_files_per_trigger=1)
                   for t in topics}
        query = start(streams, work)
        query.awaitTermination()
        assert query.exception() is None
    return work


def _pairs_unsorted(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def _pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_drop_field_stream(spark, staged):
    def start(s, work):
        return jobs.write_topic(jobs.drop_field_stream(s["main_logs"], "price"), f"{work}/out",
                                f"{work}/ck")
    work = _two_runs(spark, staged, ["main_logs"], start)
    got = spark.read.parquet(f"{work}/out")
    batch = fields.drop_field(distinct_records(
        read_topic(spark, f"{staged['source']}/main_logs.parquet")), "price")
    cols = ("partition_id", "record_offset", "msg_value")
    assert _pairs(got, *cols) == _pairs(batch, *cols)


def test_envelope_stream(spark, staged):
    def start(s, work):
        return jobs.write_topic(jobs.envelope_stream(s["user_profiles"]), f"{work}/out", f"{work}/ck")
    work = _two_runs(spark, staged, ["user_profiles"], start)
    batch = envelopes.schema_envelope(distinct_records(read_topic(spark, f"{staged['source']}/user_profiles.parquet")))
    cols = ("partition_id", "record_offset", "msg_key", "msg_value")
    text = lambda rows: [tuple(map(str, r)) for r in rows]
    assert sorted(text(_pairs_unsorted(tables.read_batches(spark, f"{work}/out"), *cols))) == sorted(text(_pairs_unsorted(batch, *cols)))


def test_breakaway_stream(spark, staged):
    def start(s, work):
        return jobs.breakaway_stream(spark, s["main_logs"], 21600, f"{work}/out", f"{work}/ck", 1775001600)
    work = _two_runs(spark, staged, ["main_logs"], start)
    got = tables.read_batches(spark, f"{work}/out")
    logs = read_topic(spark, f"{staged['source']}/main_logs.parquet")
    batch = activity.inactivity_alerts(activity.activity_changelog(logs), 21600, 1775001600)
    cols = ("partition_id", "record_offset", "user_key", "last_activity", "alert_value")
    assert _pairs(got, *cols) == _pairs(batch, *cols)


def test_enrich_stream(spark, staged):
    def start(s, work):
        return jobs.enrich_stream(spark, s["main_logs"], s["user_profiles"], "grade", f"{work}/out",
                                  f"{work}/ck")
    work = _two_runs(spark, staged, ["main_logs", "user_profiles"], start)
    got = tables.read_batches(spark, f"{work}/out")
    src = staged["source"]
    batch = profiles.enrich_asof(read_topic(spark, f"{src}/main_logs.parquet"),
                                 read_topic(spark, f"{src}/user_profiles.parquet"), "grade")
    cols = ("partition_id", "record_offset", "user_key", "profile_ts", "msg_value")
    assert _pairs(got, *cols) == _pairs(batch, *cols)


def test_update_tables(spark, staged):
    def start_activity(s, work):
        return jobs.write_updates(jobs.last_activity_updates(s["main_logs"]), f"{work}/out",
                                  f"{work}/ck")
    work = _two_runs(spark, staged, ["main_logs"], start_activity)
    got = jobs.read_latest_rows(spark, f"{work}/out", "user_key")
    batch = activity.last_activity(read_topic(spark, f"{staged['source']}/main_logs.parquet"))
    assert _pairs(got, "user_key", "last_activity") == _pairs(batch, "user_key", "last_activity")

    def start_profiles(s, work):
        return jobs.write_updates(jobs.latest_profile_updates(s["user_profiles"]), f"{work}/out",
                                  f"{work}/ck")
    work = _two_runs(spark, staged, ["user_profiles"], start_profiles)
    got = jobs.read_latest_rows(spark, f"{work}/out", "user_key")
    batch = profiles.latest_by_key(read_topic(spark, f"{staged['source']}/user_profiles.parquet"))
    cols = ("user_key", "msg_value", "broker_ts")
    assert _pairs(got, *cols) == _pairs(batch, *cols)


def test_export_stream(spark, staged):
    def start(s, work):
        return jobs.export_stream(spark, s["main_logs"], f"{work}/table", f"{work}/rejects",
                                  f"{work}/ck")
    work = _two_runs(spark, staged, ["main_logs"], start)
    table = tables.read_text_table(spark, f"{work}/table")
    rejects = tables.read_rejects(spark, f"{work}/rejects")
    records = distinct_records(read_topic(spark, f"{staged['source']}/main_logs.parquet"))
    rows, bad = split_for_export(records)
    assert _pairs(table, "partition_id", "record_offset", "fields") == \
        _pairs(rows, "partition_id", "record_offset", "fields")
    keys = ("partition_id", "record_offset", "reason", "msg_value")
    assert _pairs(rejects, *keys) == _pairs(bad, *keys)
    assert table.count() + rejects.count() == records.count()


def test_retried_batch_adds_nothing(spark, data_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame(
        [(0, 1, {"user": "u1", "n": "3"}), (0, 2, {"user": "u1", "n": "3"})],
        "partition_id int, record_offset long, fields map<string,string>")
    assert tables.append_text_rows(spark, rows, f"{work}/t", 0)
    assert not tables.append_text_rows(spark, rows, f"{work}/t", 0)
    more = spark.createDataFrame([(1, 5, {"user": "u2", "tags": "", "ok": "true"})],
                                 "partition_id int, record_offset long, fields map<string,string>")
    assert tables.append_text_rows(spark, more, f"{work}/t", 1)
    table = tables.read_text_table(spark, f"{work}/t")
    assert table.count() == 3
    assert table.where(F.col("fields")["user"] == "u1").count() == 2


def test_snapshot_enrichment_as_stream_static_join(spark, staged):
    """With every profile known up front, a log stream joins the current profiles directly."""
    src = staged["source"]
    current_profiles = read_topic(spark, f"{src}/user_profiles.parquet")

    def start(s, work):
        out = jobs.snapshot_enrich_stream(s["main_logs"], current_profiles, "plan")
        return jobs.write_topic(out, f"{work}/out", f"{work}/ck")
    work = _two_runs(spark, staged, ["main_logs"], start)
    got = spark.read.parquet(f"{work}/out")
    batch = profiles.enrich_snapshot(read_topic(spark, f"{src}/main_logs.parquet"),
                                     current_profiles, "plan").distinct()
    cols = ("partition_id", "record_offset", "user_key", "matched", "msg_value")
    assert _pairs(got, *cols) == _pairs(batch, *cols)


def test_unfinished_batch_is_written_again(spark):
    """A part file left by a broken attempt neither counts as the batch nor adds rows to it."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(8).selectExpr("0 AS partition_id", "id AS record_offset", "map('n', string(id)) AS fields")
    rows.limit(3).selectExpr("partition_id AS source_partition", "record_offset AS source_offset", "fields AS row") \
        .write.parquet(f"{work}/t/batch_id=0/attempt=a0")
    assert tables.append_text_rows(spark, rows, f"{work}/t", 0)
    assert _pairs(tables.read_text_table(spark, f"{work}/t"), "record_offset") == [(k,) for k in range(8)]


def test_catch_up_does_not_depend_on_files_and_resumes(spark, data_dir):
    """One file per topic partition, so that broker times overlap between files, added in two steps."""
    source = f"{data_dir}/sf0.001"
    folder, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for table in ("main_logs", "user_profiles"):
        records = spark.read.parquet(f"{source}/{table}.parquet")
        records.where("partition_id < 2").repartition(3, "partition_id").write.parquet(f"{folder}/{table}.parquet")
    cols = ("partition_id", "record_offset", "msg_value")
    jobs.drop_field_catch_up(spark, folder, folder=work)
    for table in ("main_logs", "user_profiles"):
        records = spark.read.parquet(f"{source}/{table}.parquet")
        records.where("partition_id >= 2").write.mode("append").parquet(f"{folder}/{table}.parquet")
    logs = read_topic(spark, f"{source}/main_logs.parquet")
    assert _pairs(jobs.drop_field_catch_up(spark, folder, folder=work), *cols) == \
        _pairs(fields.drop_field(distinct_records(logs), "price"), *cols)
    people = read_topic(spark, f"{source}/user_profiles.parquet")
    assert _pairs(jobs.enrich_field_catch_up(spark, folder), *cols) == \
        _pairs(profiles.enrich_asof(logs, people, "grade"), *cols)


def test_late_log_takes_the_profile_of_its_time_after_a_restart(spark, tmp_path):
    """Two profile versions are read in one run, a made-up log from between them in the next."""
    def publish(topic, offset, clock, body):
        row = spark.createDataFrame([(0, offset, f"2026-03-01 {clock}", None, body)],
                                    "partition_id int, record_offset long, broker_ts string, msg_key string, msg_value string")
        row = row.withColumn("broker_ts", F.to_timestamp("broker_ts"))
        columns = pq.read_schema(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{topic}.parquet").names
        if "headers" in columns:
            row = row.withColumn("headers", F.lit(None).cast("array<struct<name:string,value:string>>"))
        row.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{topic}.parquet")

    publish("user_profiles", 0, "10:00:00", '{"user":"5","grade":"silver"}')
    publish("user_profiles", 1, "11:30:00", '{"user":"5","grade":"gold"}')
    publish("main_logs", 0, "11:40:00", '{"user":"5"}')
    jobs.enrich_field_catch_up(spark, str(tmp_path), folder=f"{tmp_path}/out").collect()
    publish("main_logs", 1, "11:10:00", '{"user":"5"}')
    found = jobs.enrich_field_catch_up(spark, str(tmp_path), folder=f"{tmp_path}/out").collect()
    assert {r.record_offset: r.msg_value for r in found} == {
        0: '{"user":"5","grade":"gold"}', 1: '{"user":"5","grade":"silver"}'}
