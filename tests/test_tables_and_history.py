"""Tables with real columns, profile history, idle spells, filter requests and resumed enrichment.

Expected results come from plain computations over the records; bodies that a test adds are made up.
"""

from __future__ import annotations

import re
from collections import defaultdict
from urllib.parse import unquote_to_bytes

import model
import pytest
from pyspark.sql import functions as F

from tidelog.functions.json_fields import field_as_long, parse_body
from tidelog.operators import fields
from tidelog.operators.activity import idle_spells
from tidelog.plans import exports, filter_requests, resume
from tidelog.plans import logs as log_plans
from tidelog.sinks import tables
from tidelog.streaming import history, jobs

RECORDS = "partition_id int, record_offset long, broker_ts timestamp, msg_key string, msg_value string"


def _records(spark, bodies, start=0):
    rows = [(0, start + k, None, body) for k, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "partition_id int, record_offset long, msg_key string, msg_value string")
    return table.select("partition_id", "record_offset", F.timestamp_seconds(F.col("record_offset") + 1772000000).alias("broker_ts"), "msg_key", "msg_value")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


def _rows(df) -> list[dict]:
    return model.distinct([r.asDict() for r in df.collect()])


# --- reading and writing JSON ------------------------------------------------------


def test_other_json_is_rendered_again(spark):
    got = fields.drop_field(_records(spark, ['[1,  {"a": 2}]', ' "x" ', " null", "1.50", "{", None, '{"a" : 1}']), "a").orderBy("record_offset")
    assert [r.msg_value for r in got.collect()] == ['[1,{"a":2}]', '"x"', "null", "1.5", "{", None, "{}"]


def test_emoji_after_backslashes_stays_a_character(spark):
    bodies = ['{"a":{"b":"%s😀"}}' % ("\\\\" * n) for n in range(4)] + ['{"a":{"b":"\\\\ud83d\\\\ude00"}}']
    got = fields.drop_field(_records(spark, bodies), "x").orderBy("record_offset")
    assert [r.msg_value for r in got.collect()] == bodies


def test_infinity_is_no_time(spark):
    bodies = ['{"t":"Infinity"}', '{"t":"-Infinity"}', '{"t":"inf"}', '{"t":"12.9"}']
    parsed = parse_body(_records(spark, bodies)).orderBy("record_offset").select(field_as_long(F.get("fields", 0)).alias("t"))
    assert [r.t for r in parsed.collect()] == [0, 0, 0, 12]


# --- tables ------------------------------------------------------------------------


def test_names_get_free_columns():
    named = tables.name_columns(["Price", "a b", "price", "price_2", "", "attempt"], {"user": "user"})
    assert named == {"Price": "Price", "a b": "a b", "price_2": "price_2", "price": "price_3", "": "_2", "attempt": "attempt_2"}
    assert tables.name_columns(["PRICE", "user", "coupon"], {"user": "user"} | named) == {"coupon": "coupon", "PRICE": "PRICE_4"}


def test_columns_grow_and_are_read_by_name(spark, tmp_path):
    path = f"{tmp_path}/table"
    first = spark.createDataFrame([(0, 0, {"price": "1", "device.os": "ios"}), (0, 1, {"user": None})], "partition_id int, record_offset long, fields map<string,string>")
    second = spark.createDataFrame([(0, 2, {"Price": "2", "가": "x", "we`ird;{}\n": "y"})], first.schema)
    assert tables.append_text_rows(spark, first, path, 0)
    assert tables.append_text_rows(spark, second, path, 1)
    assert not tables.append_text_rows(spark, second.withColumn("fields", F.create_map(F.lit("new"), F.lit("1"))), path, 1)
    wide = tables.read_text_columns(spark, path).orderBy("source_offset")
    assert [r[0] for r in wide.select("price").collect()] == ["1", None, None]
    assert [r[0] for r in wide.select(tables.quoted("device.os")).collect()] == ["ios", None, None]
    assert tables.table_columns(spark, path)["Price"] == "Price_2" and "new" not in tables.table_columns(spark, path)
    got = {r.record_offset: r.fields for r in tables.read_text_table(spark, path).collect()}
    assert got == {0: {"price": "1", "device.os": "ios"}, 1: {}, 2: {"Price": "2", "가": "x", "we`ird;{}\n": "y"}}


def test_table_columns_job(spark, tables_dir, tmp_path):
    path = f"{tmp_path}/table"
    expected = defaultdict(list)
    bodies = [r for r in _rows(log_plans.logs(spark, tables_dir)) if model.fields_of(r["msg_value"])[0] == "object"]
    for r in bodies:
        for name, kind, *_ in model.fields_of(r["msg_value"])[1]:
            expected[name].append((r["broker_ts"], kind))
    for _ in range(2):
        rows = exports.table_with_columns(spark, tables_dir, path).collect()
        assert {r.field_name: (r.first_seen, r.records, r.kinds) for r in rows} == {
            n: (min(seen)[0], len(seen), sorted({k for _, k in seen})) for n, seen in expected.items()}
        assert len({r.column_name.lower() for r in rows}) == len(rows)
    got = {(r.partition_id, r.record_offset): r.fields for r in tables.read_text_table(spark, path).collect()}
    assert got == {(r["partition_id"], r["record_offset"]): {f[0]: f[2] for f in model.fields_of(r["msg_value"])[1]} for r in bodies}


# --- profile history -----------------------------------------------------------------


def _spans(rows) -> dict:
    users = defaultdict(list)
    for r in sorted((r for r in rows if r["msg_value"] is not None), key=model.arrival):
        users[model.user_key(r["msg_value"])].append(r)
    return {(r["partition_id"], r["record_offset"]): (user, r["broker_ts"], after["broker_ts"] if after else None, r["msg_value"])
            for user, versions in users.items() for r, after in zip(versions, [*versions[1:], None])}


def _history(df) -> dict:
    return {(r.partition_id, r.record_offset): (r.user_key, r.valid_from, r.valid_to, r.msg_value) for r in df.collect()}


def test_profile_history(spark, tables_dir):
    got = history.profile_history_catch_up(spark, tables_dir)
    assert _history(got) == _spans(_rows(log_plans.profile_records(spark, tables_dir)))


def test_late_versions_split_spans(spark, data_dir, tmp_path):
    """Batches that mix early and late versions give the same history in any order."""
    profiles = log_plans.profile_records(spark, f"{data_dir}/odd").distinct()
    expected = _spans(_rows(profiles))
    for name, order in (("forth", [0, 1, 2]), ("back", [2, 0, 1])):
        for batch_id, part in enumerate(order):
            history.add_versions(spark, profiles.where(F.pmod("record_offset", F.lit(3)) == part), f"{tmp_path}/{name}", batch_id)
        history.add_versions(spark, profiles, f"{tmp_path}/{name}", 2)
        assert _history(history.read_history(spark, f"{tmp_path}/{name}")) == expected


# --- idle spells -----------------------------------------------------------------------


@pytest.mark.parametrize("seconds", [0, 3600, 604800])
def test_idle_spells(spark, tables_dir, seconds):
    clock, times = 1775001600, defaultdict(set)
    records = log_plans.logs(spark, tables_dir)
    for r in _rows(records):
        found = model.fields_of(r["msg_value"])[1]
        user, time = model.lookup(found, "user"), model.as_long(model.lookup(found, "timestamp"))
        if user and user[1] in ("string", "integer", "decimal") and time is not None:
            time = time // 1000 if time >= 100_000_000_000 else time
            if 0 < time <= clock:
                times[user[2]].add(time)
    expected = set()
    for user, seen in times.items():
        ordered = sorted(seen)
        for time, after in zip(ordered, [*ordered[1:], None]):
            idle = (after or clock) - time
            if idle > seconds:
                expected.add((user, time, after, idle))
    assert {tuple(r) for r in idle_spells(records, seconds, clock).collect()} == expected


# --- filter requests ---------------------------------------------------------------------


def _decoded(path: str):
    found = re.fullmatch("/kafka/filter/([^/]+)/([^/]+)/([^/]+)", path)
    if not found or re.search("%(?![0-9a-fA-F]{2})", path):
        return None
    try:
        return tuple(unquote_to_bytes(part).decode() for part in found.groups())
    except UnicodeDecodeError:
        return None


def _passes(text: str, operator: str, literal: str) -> bool:
    if operator == "=":
        return text == literal
    value, bound = model.as_double(text), model.as_double(literal)
    tests = {">": lambda: value > bound, "<": lambda: value < bound, ">=": lambda: value >= bound, "<=": lambda: value <= bound}
    return operator in tests and value is not None and bound is not None and tests[operator]()


def test_filter_requests(spark, tables_dir, tmp_path):
    bodies = [model.fields_of(r["msg_value"])[1] for r in _rows(log_plans.logs(spark, tables_dir))]
    expected = {}
    for r in spark.read.parquet(f"{tables_dir}/job_requests.parquet").collect():
        asked = _decoded(r.request_path) if r.http_method == "POST" else None
        if asked:
            texts = (f[2] for f in (model.lookup(found, asked[0]) for found in bodies) if f)
            expected[r.request_id] = (*asked, sum(_passes(text, *asked[1:]) for text in texts))
    for _ in range(2):
        got = filter_requests.run_filter_requests(spark, tables_dir, f"{tmp_path}/requests")
        assert {r.request_id: tuple(r)[1:] for r in got.collect()} == expected


def test_undecodable_requests_do_not_count(spark):
    paths = ["/kafka/filter/a/%3D/%FF", "/kafka/filter/a/=/%EF%BF%BD", "/kafka/filter/a/=/%EF%BF%BD%C3", "/kafka/filter/a/=/1+2%2B", "/kafka/filter/a/=/%4"]
    requests = spark.createDataFrame([(k, "POST", p) for k, p in enumerate(paths)], "request_id long, http_method string, request_path string")
    found = filter_requests.with_streams(requests.withColumn("received_at", F.current_timestamp()))
    assert {r.request_id: r.literal for r in found.collect()} == {1: "�", 3: "1+2+"}


# --- resumed enrichment --------------------------------------------------------------------


def test_resumed_enrichment(spark, tables_dir, tmp_path):
    """The rows are those of the whole stream from the committed positions on, and a second run adds none."""
    whole = {(r.partition_id, r.record_offset): (r.user_key, r.msg_value) for r in jobs.enrich_field_catch_up(spark, tables_dir).collect()}
    ends, latest = defaultdict(int), {}
    for r in _rows(log_plans.logs(spark, tables_dir)):
        ends[r["partition_id"]] = max(ends[r["partition_id"]], r["record_offset"] + 1)
    for r in spark.read.parquet(f"{tables_dir}/committed_offsets.parquet").collect():
        if r.group_id == "column_add_stream_grade" and r.topic_name == "main_logs":
            latest[r.partition_id] = max(latest.get(r.partition_id, (r.commit_ts, -1)), (r.commit_ts, r.committed_offset))
    start = {p: latest[p][1] if p in latest and latest[p][1] <= end else 0 for p, end in ends.items()}
    expected = {k: v for k, v in whole.items() if k[1] >= start[k[0]]}
    for _ in range(2):
        got = resume.resumed_enrichment(spark, tables_dir, folder=f"{tmp_path}/stream")
        assert {(r.partition_id, r.record_offset): (r.user_key, r.msg_value) for r in got.collect()} == expected
        assert got.count() == len(expected)


def test_enrichment_reads_on_where_the_last_run_stopped(spark, tmp_path):
    """Also after a run that broke off between its plan and its rows."""
    profile = _records(spark, ['{"user":"a","grade":"x"}'])
    logs = _records(spark, ['{"user":"a"}'] * 6, start=10).withColumn("record_offset", F.col("record_offset") - 10)
    commits = spark.createDataFrame([("g", "main_logs", 0, 2)], "group_id string, topic_name string, partition_id int, committed_offset long").selectExpr(
        "*", "timestamp_seconds(1) commit_ts", "1 leader_epoch", "'' commit_metadata")
    path = f"{tmp_path}/s"

    def run(upto: int) -> list[int]:
        resume.resume_enrichment(spark, logs.where(F.col("record_offset") < upto), profile, commits, "g", "grade", path)
        rows = tables.read_batches(spark, path).collect()
        assert all(r.msg_value == '{"user":"a","grade":"x"}' for r in rows)
        return sorted(r.record_offset for r in rows)

    assert run(4) == [2, 3]
    plan = spark.createDataFrame([(0, 4, 5)], "partition_id int, start long, log_end long")
    tables.write_batch(spark, plan, f"{path}-positions", 1)
    assert run(6) == [2, 3, 4]
    assert run(6) == [2, 3, 4, 5]
