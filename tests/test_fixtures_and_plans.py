"""Hand-worked cases (enrichment timeline, export batches) and properties of the plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidelog.operators import activity, fields, filters, profiles
from tidelog.plans import events, logs
from tidelog.plans.exports import export_records
from tidelog.sinks import tables
from tidelog.sources.topics import RECORD_SCHEMA

# A made-up timeline of logs and profile versions for one user, in arrival order.
TIMELINE = [
    (1, "log", '{"user":"u1"}', '{"user":"u1","grade":null}'),
    (2, "profile", '{"user":"u1","grade":"silver"}', None),
    (3, "log", '{"user":"u1"}', '{"user":"u1","grade":"silver"}'),
    (4, "profile", '{"user":"u1","grade":{"lvl":2}}', None),
    (5, "log", '{"grade":"old","user":"u1"}', '{"grade":{"lvl":2},"user":"u1"}'),
    (6, "profile", '{"user":"u1"}', None),
    (7, "log", '{"user":"u1","grade":"old"}', '{"user":"u1","grade":null}'),
    (8, "profile", '{"grade":"ghost"}', None),
    (9, "log", '{"page":"x"}', '{"page":"x","grade":"ghost"}'),
    (10, "profile", None, None),
    (11, "log", '{"page":"y"}', '{"page":"y","grade":"ghost"}'),
    (12, "profile", "{bad", None),
    (13, "log", '{"page":"z"}', '{"page":"z"}'),
    (14, "log", "[1]", "[1]"),
    (15, "log", None, None),
]


def _topic(spark, rows):
    base = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(0, seq, base + dt.timedelta(minutes=seq), None, body) for seq, body in rows],
        RECORD_SCHEMA)


@pytest.mark.parametrize("slice_seconds", [1, 3600])
def test_enrichment_timeline(spark, slice_seconds):
    log_rows = [(seq, body) for seq, side, body, _ in TIMELINE if side == "log"]
    profile_rows = [(seq, body) for seq, side, body, _ in TIMELINE if side == "profile"]
    out = profiles.enrich_asof(_topic(spark, log_rows), _topic(spark, profile_rows), "grade",
                               slice_seconds=slice_seconds)
    got = {r.record_offset: r.msg_value for r in out.collect()}
    want = {seq: expected for seq, side, _, expected in TIMELINE
            if side == "log" and expected is not None}
    assert got == want


def test_export_batches(spark, tmp_path):
    batches = [
        ['{"user":"u1","n":3}', '{"user":"u1","n":3}'],
        ['{"user":"u2","n":null,"tags":["a"],"ok":true}', '{"user":"u3"}', "{bad", "[1]", None],
    ]
    offset = 0
    for batch_id, bodies in enumerate(batches):
        rows = [(0, offset + i, None, None, b) for i, b in enumerate(bodies)]
        offset += len(bodies)
        export_records(spark, spark.createDataFrame(rows, RECORD_SCHEMA), f"{tmp_path}/t",
                       f"{tmp_path}/r", batch_id)
    table = sorted((r.record_offset, r.fields) for r in
                   tables.read_text_table(spark, f"{tmp_path}/t").collect())
    assert table == [
        (0, {"user": "u1", "n": "3"}), (1, {"user": "u1", "n": "3"}),
        (2, {"user": "u2", "n": "null", "tags": "", "ok": "true"}), (3, {"user": "u3"}),
    ]
    rejects = sorted((r.record_offset, r.reason) for r in
                     tables.read_rejects(spark, f"{tmp_path}/r").collect())
    assert rejects == [(4, "malformed"), (5, "not_object"), (6, "null_body")]


def test_last_activity_ignores_order_and_copies(spark, data_dir):
    records = logs.logs(spark, f"{data_dir}/odd")
    shuffled = records.unionByName(records).orderBy(F.rand(7))
    a = {r.user_key: r.last_activity for r in activity.last_activity(records).collect()}
    b = {r.user_key: r.last_activity for r in activity.last_activity(shuffled).collect()}
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    logs.logs_without_field, logs.logs_with_number, logs.idle_alerts, logs.logs_with_profile_as_of,
    logs.logs_with_current_profile, logs.current_profiles, logs.unwrapped_rows,
    events.events_as_logs, events.signup_k_as_of,
])
def test_batch_plans_run_no_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_stateless_operators_do_not_shuffle(spark, sf001):
    records = spark.read.parquet(f"{sf001}/main_logs.parquet")
    for out in (fields.drop_field(records, "price"), fields.set_field(records, "a", "1"),
                filters.filter_numeric(records, "price", ">", "100"),
                fields.stringify_fields(records)):
        assert "Exchange" not in _plan(out)


def test_typed_filters_reach_the_scan(spark, sf001):
    plan = _plan(events.purchases(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan
    scan = _plan(events.amounts_above(spark, sf001))
    assert "GreaterThan(value,100.0)" in scan


def test_projection_reaches_the_scan(spark, sf001):
    plan = _plan(logs.user_last_activity(spark, sf001))
    assert "ReadSchema: struct<broker_ts:timestamp,msg_value:string>" in plan or \
        "ReadSchema: struct<msg_value:string>" in plan


def test_bad_records_by_producer(spark, data_dir):
    from collections import Counter

    from tidelog.operators.quality import classify_records
    from tidelog.sources.topics import LOG_SCHEMA, distinct_records, read_topic
    folder = f"{data_dir}/odd"
    records = distinct_records(read_topic(spark, f"{folder}/main_logs.parquet", LOG_SCHEMA))
    classified = classify_records(records).collect()
    producers, bad, totals = {}, Counter(), Counter()
    for r in records.collect():
        producers[(r.partition_id, r.record_offset)] = next(
            (h.value for h in (r.headers or []) if h.name == "producer"), None)
    for r in classified:
        p = producers[(r.partition_id, r.record_offset)]
        totals[p] += 1
        if r.reason:
            bad[(p, r.reason)] += 1
    got = {(r.producer, r.reason): (r.records, r.share)
           for r in logs.bad_records_by_producer(spark, folder).collect()}
    assert got == {k: (n, n / totals[k[0]]) for k, n in bad.items()}
