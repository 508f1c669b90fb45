"""Envelopes, table sinks, request routing and live start positions."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import model
from tidelog.operators import envelopes
from tidelog.operators.requests import route_job_requests
from tidelog.plans import exports
from tidelog.plans import logs as log_plans
from tidelog.sinks import tables
from tidelog.streaming import jobs
from tidelog.sources.live import start_positions
from tidelog.sources.topics import RECORD_SCHEMA, distinct_records, read_topic

# Made-up envelopes, one per rule: good ones, and each way of failing.
GOOD = ('{"schema":{"type":"struct","fields":[{"type":"string","field":"user"},'
        '{"type":"string","field":"n"}],"optional":false},"payload":{"user":"u1","n":"3"}}')
ENVELOPES = [
    GOOD,
    GOOD,
    '{"schema":{"type":"struct","fields":[{"type":"string","field":"Price"}],"optional":true},'
    '"payload":{"Price":"null"}}',
    None,
    "{bad",
    "[1]",
    '{"payload":{"a":"1"}}',
    '{"schema":null,"payload":{"a":"1"}}',
    '{"schema":{"type":"record","fields":[]},"payload":{}}',
    '{"schema":{"type":"struct","fields":{}},"payload":{}}',
    '{"schema":{"type":"struct","fields":[{"type":"int32","field":"a"}]},"payload":{"a":"1"}}',
    '{"schema":{"type":"struct","fields":[{"type":"string","field":"a"}]},"payload":{"a":1}}',
    '{"schema":{"type":"struct","fields":[{"type":"string","field":"a"}]},"payload":{"b":"1"}}',
    '{"schema":{"type":"struct","fields":[{"type":"string","field":"a"}]},'
    '"payload":{"a":"1","b":"2"}}',
    '{"schema":{"type":"struct","fields":[{"type":"string","field":"a"}]}}',
    '{"schema":{"type":"struct","fields":[{"type":"string","field":"메모 1"}]},'
    '"payload":{"메모 1":""}}',
]
REASONS = [None, None, None, "null_body", "malformed", "not_object", "no_schema", "no_schema",
           "bad_schema", "bad_schema", "bad_schema", "mismatch", "mismatch", "mismatch", "mismatch",
           None]


@pytest.fixture(scope="module")
def wrapped(spark):
    rows = [(0, i, None, None, v) for i, v in enumerate(ENVELOPES)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_unwrap_reasons(wrapped):
    got = {r.record_offset: r.reason for r in envelopes.unwrap_envelopes(wrapped).collect()}
    assert [got[i] for i in range(len(ENVELOPES))] == REASONS


def test_unwrapped_fields(wrapped):
    rows = {r.record_offset: r.fields for r in envelopes.envelope_to_rows(wrapped).collect()}
    assert rows == {0: {"user": "u1", "n": "3"}, 1: {"user": "u1", "n": "3"},
                    2: {"Price": "null"}, 15: {"메모 1": ""}}


def test_rows_plus_rejects_are_all_records(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        records = distinct_records(read_topic(spark, f"{data_dir}/{folder}/wrapped_records.parquet"))
        rows = envelopes.envelope_to_rows(records).count()
        rejects = envelopes.envelope_rejects(records).count()
        assert rows + rejects == records.count()


def test_rows_match_model(spark, data_dir):
    """Every unwrapped row holds exactly the payload of its body."""
    records = distinct_records(read_topic(spark, f"{data_dir}/odd/wrapped_records.parquet"))
    bodies = {(r.partition_id, r.record_offset): r.msg_value for r in records.collect()}
    for r in envelopes.envelope_to_rows(records).collect():
        _, value = model.load(bodies[(r.partition_id, r.record_offset)])
        top = dict(value)
        payload = dict(model.collapse(top["payload"]))
        declared = {dict(e)["field"] for e in dict(top["schema"])["fields"]}
        assert set(payload) == declared == set(r.fields)
        assert r.fields == payload


def test_new_columns_plan(spark):
    incoming = spark.createDataFrame(
        [("user", 1), ("price", 2), ("Price", 3), ("coupon", 4), ("note", 5), ("NOTE", 6),
         ("메모", 7)], "column_name string, first_seen int")
    existing = spark.createDataFrame([("user",), ("Price",), ("page",)], "column_name string")
    plan = {r.column_name: (r.first_seen, r.action)
            for r in tables.plan_new_columns(incoming, existing).collect()}
    assert plan == {"price": (2, "reject"), "coupon": (4, "add"), "note": (5, "reject"),
                    "NOTE": (6, "reject"), "메모": (7, "add")}


def test_sink_envelopes_rejects_case_clashes(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    existing = log_plans.existing_columns(spark, folder, "wrapped_records_sink")
    records = distinct_records(log_plans.wrapped(spark, folder))
    exports.sink_envelopes(spark, records, existing, f"{tmp_path}/t", f"{tmp_path}/r", 0)
    table = tables.read_text_table(spark, f"{tmp_path}/t")
    rejects = tables.read_rejects(spark, f"{tmp_path}/r")
    assert table.count() + rejects.count() == records.count()
    lowered = {n.lower(): n for n in [r.column_name for r in existing.collect()]}
    for r in table.collect():
        for name in r.fields:
            assert lowered.get(name.lower(), name) == name
    assert rejects.where(F.col("reason") == "case_conflict").count() > 0


def test_export_without_email(spark, data_dir):
    rows = exports.exported_profiles_without(spark, f"{data_dir}/odd")
    assert rows.where(F.array_contains(F.map_keys("fields"), "email")).count() == 0
    assert rows.count() > 0


def test_routing(spark):
    requests = spark.createDataFrame([
        (1, "POST", "/kafka/column/grade"),
        (2, "DELETE", "/kafka/column/device.os"),
        (3, "POST", "/kafka/filter/price/%3E%3D/10"),
        (4, "POST", "/kafka/filter/event/like/1e3"),
        (5, "POST", "/kafka/breakaway/21600"),
        (6, "POST", "/kafka/breakaway/2147483648"),
        (7, "POST", "/kafka/breakaway/abc"),
        (8, "POST", "/kafka/breakaway/21600/"),
        (9, "POST", "/Kafka/column/grade"),
        (10, "PUT", "/kafka/column/grade"),
        (11, "POST", "/kafka/connectors/sink1/main_logs"),
        (12, "DELETE", "/kafka/connectors/sink1"),
        (13, "GET", "/kafka/connectors"),
        (14, "POST", "/kafka/filter/%EA%B0%80/%3D/%20gold"),
        (15, "POST", "/kafka/breakaway/-60"),
        (16, "POST", "/kafka/filter/grade%20/%3C"),
    ], "request_id long, http_method string, request_path string").withColumn(
        "received_at", F.current_timestamp())
    got = {r.request_id: r for r in route_job_requests(requests).collect()}
    assert (got[1].job, got[1].field, got[1].output_topic) == ("enrich_field", "grade",
                                                               "add_stream_grade")
    assert (got[2].job, got[2].field) == ("drop_field", "device.os")
    assert (got[3].job, got[3].operator, got[3].literal) == ("filter_field", ">=", "10")
    assert got[3].output_topic == jobs.filter_stream_name("price", ">=", "10")
    assert got[14].output_topic == jobs.filter_stream_name("가", "=", " gold")
    assert got[4].accepted and got[4].warning == "operator_matches_nothing"
    assert (got[5].job, got[5].seconds, got[5].output_topic) == ("breakaway_alert", 21600,
                                                                 "breakaway_stream_21600sec")
    assert [got[i].reason for i in (6, 7, 8, 9, 10, 16)] == [
        "bad_seconds", "bad_seconds", "not_found", "not_found", "method_not_allowed", "not_found"]
    assert (got[11].job, got[11].connector, got[11].topic, got[11].output_topic) == (
        "export_topic", "sink1", "main_logs", "main_logs_processed")
    assert (got[12].job, got[13].job) == ("delete_connector", "list_connectors")
    assert (got[14].field, got[14].operator, got[14].literal) == ("가", "=", " gold")
    assert got[15].accepted and got[15].seconds == -60


def test_start_positions(spark):
    commits = spark.createDataFrame([
        ("g1", "main_logs", 0, 5, 1), ("g1", "main_logs", 0, 7, 2), ("g1", "main_logs", 1, 99, 1),
        ("g1", "main_logs", 1, 99, 1), ("g2", "main_logs", 2, 3, 1),
    ], "group_id string, topic_name string, partition_id int, committed_offset long, t int") \
        .withColumn("commit_ts", F.timestamp_seconds("t")).drop("t") \
        .withColumn("leader_epoch", F.lit(None).cast("int")) \
        .withColumn("commit_metadata", F.lit(None).cast("string"))
    records = spark.createDataFrame([(p, o) for p in range(3) for o in range(10)],
                                    "partition_id int, record_offset long")
    got = {r.group_id: json.loads(r.starting_offsets)
           for r in start_positions(commits, {"main_logs": records}).collect()}
    assert got == {"g1": {"main_logs": {"0": 7, "1": 10, "2": -2}},
                   "g2": {"main_logs": {"0": -2, "1": -2, "2": 3}}}
