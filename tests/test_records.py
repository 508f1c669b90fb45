"""Per-record operators against the brute-force model, on real and made-up bodies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import model
from tidelog.operators import envelopes, fields, filters, keys
from tidelog.operators.quality import quarantine_bad_records
from tidelog.sources.topics import RECORD_SCHEMA, distinct_records, land_topic_records, read_topic

# Made-up bodies covering the bad-record rules: repeats, case variants,
# dotted names, nulls, nested values, numbers in every notation, escapes,
# and text that is not strict JSON.
EDGE_BODIES = [
    '{"user":"u1","timestamp":100,"page":"home","price":10}',
    '{"user":"u1","timestamp":90,"page":"cart","price":"25.5"}',
    '{"user":7,"timestamp":"200","price":10.0}',
    '{"user":null,"timestamp":300.9,"price":null}',
    '{"timestamp":400,"price":"NaN"}',
    '{"user":"u2","price":{"v":99}}',
    '{"user":"u3","timestamp":-5,"Price":50}',
    '{"user":"u4","timestamp":1700000000000,"price":1,"price":30}',
    "[1,2]",
    "{bad",
    None,
    '{"user":" 7\\t","price":" 12.5 ","device.os":"ios","device":{"os":"x","os":"y"}}',
    '{"user":[1],"timestamp":true,"price":1e3,"big":123456789012345678901234567890}',
    '{"user":1.5,"timestamp":"1e3","price":"1.0E12","n":-0,"q":"\\u00e9\\"\\\\\\/\\u0001"}',
    '{"a":1} trailing',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '"just text"',
    "null",
    "  {\"user\" : \"spaced\" , \"timestamp\" : \"  77  \" }  ",
    '{"user":"u5","timestamp":"2026-03-01T00:00:00Z","price":"free"}',
    '{"user":"u6","timestamp":1.9e19,"price":"-1e400"}',
    '{"user":"u6","timestamp":"+12","price":"0x10"}',
    '{"한":"값","user":"한글","timestamp":"-7.9"}',
    '{"x":{"b":1.50,"a":[1,{"c":null}]},"user":"u7"}',
    "{}",
    '{"timestamp":null}',
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i % 3, i, None, None, b) for i, b in enumerate(EDGE_BODIES)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _tables(spark, sf001, odd):
    out = []
    for folder in (sf001, odd):
        for table in ("main_logs", "user_profiles", "wrapped_records"):
            out.append(read_topic(spark, f"{folder}/{table}.parquet"))
    return out


@pytest.fixture(scope="module")
def records(spark, sf001, odd, edge):
    """Every distinct record of the small and odd tables, plus the made-up bodies."""
    df = edge
    for i, t in enumerate(_tables(spark, sf001, odd)):
        # Partitions are shifted per table so records from different tables never share a key.
        df = df.unionByName(t.withColumn("partition_id", F.col("partition_id") + 100 * (i + 1)))
    return distinct_records(df).cache()


@pytest.fixture(scope="module")
def bodies(records):
    return {(r.partition_id, r.record_offset): r.msg_value for r in records.collect()}


def _by_key(df, *cols):
    return {(r.partition_id, r.record_offset): tuple(r[c] for c in cols) for r in df.collect()}


def test_parse_matches_model(records, bodies):
    got = fields.parse_records(records).collect()
    assert len(got) == len(bodies)
    for r in got:
        kind, flds = model.fields_of(bodies[(r.partition_id, r.record_offset)])
        assert r.body_kind == kind, bodies[(r.partition_id, r.record_offset)]
        mine = None if r.fields is None else [(f.name, f.kind, f.text, f.json) for f in r.fields]
        assert mine == flds, bodies[(r.partition_id, r.record_offset)]


def test_landing_keeps_each_offset_once(spark, odd):
    raw = read_topic(spark, f"{odd}/main_logs.parquet")
    landed = land_topic_records(raw)
    assert landed.count() == raw.select("partition_id", "record_offset").distinct().count()
    assert landed.select("partition_id", "record_offset").distinct().count() == landed.count()
    for r in landed.collect():
        assert r.body_kind == model.load(r.msg_value)[0]


def test_rekey(records, bodies):
    got = _by_key(keys.rekey_by_field(records), "user_key")
    for k, (user,) in got.items():
        assert user == model.user_key(bodies[k])


@pytest.mark.parametrize("name", ["price", "device.os", "absent"])
def test_drop_field(records, bodies, name):
    once = fields.drop_field(records, name)
    got = _by_key(once, "msg_value")
    for k, (value,) in got.items():
        kind, flds = model.fields_of(bodies[k])
        want = model.render([f for f in flds if f[0] != name]) if kind == "object" else bodies[k]
        if kind == "other":
            want = model.dumps(model.load(bodies[k])[1])
        assert value == want
    twice = _by_key(fields.drop_field(once, name), "msg_value")
    assert twice == got


@pytest.mark.parametrize("name,value", [("source", '{"sys":"web","v":2}'), ("price", "1.50"),
                                        ("user", None), ("device.os", '"x\\ty"')])
def test_set_field(records, bodies, name, value):
    got = _by_key(fields.set_field(records, name, value), "msg_value")
    new = (name, *(("null", "null", "null") if value is None else (
        model.kind_of(model.load(value)[1]), model.text_of(model.load(value)[1]),
        model.dumps(model.load(value)[1]))))
    for k, (out,) in got.items():
        kind, flds = model.fields_of(bodies[k])
        if kind != "object":
            assert out == bodies[k]
            continue
        names = [f[0] for f in flds]
        flds = [new if f[0] == name else f for f in flds] if name in names else flds + [new]
        assert out == model.render(flds)


def _model_keep(bodies, test):
    kept = set()
    for k, b in bodies.items():
        kind, flds = model.fields_of(b)
        if kind == "object" and test(flds):
            kept.add(k)
    return kept


def test_filter_has_field(records, bodies):
    got = set(_by_key(filters.filter_has_field(records, "price"), "msg_value"))
    assert got == _model_keep(bodies, lambda f: model.lookup(f, "price") is not None)


@pytest.mark.parametrize("name,literal", [("event", "purchase"), ("price", "10.0"), ("price", "10"),
                                          ("price", "null"), ("user", " 7\t"), ("price", "")])
def test_filter_text_eq(records, bodies, name, literal):
    got = _by_key(filters.filter_text_eq(records, name, literal), "msg_value")
    want = _model_keep(bodies, lambda f: (model.lookup(f, name) or (0, 0, None))[2] == literal)
    assert set(got) == want
    assert all(v == (bodies[k],) for k, v in got.items())


@pytest.mark.parametrize("op,literal", [(">", "100"), ("<", "25.5"), (">=", "10"), ("<=", " 1e1 "),
                                        (">", "abc"), ("!=", "10"), ("<", "NaN"), (">", "-Infinity")])
def test_filter_numeric(records, bodies, op, literal):
    got = set(_by_key(filters.filter_numeric(records, "price", op, literal), "msg_value"))
    bound = model.as_double(literal)

    def test(flds):
        f = model.lookup(flds, "price")
        if f is None or bound is None or op not in (">", "<", ">=", "<="):
            return False
        v = model.as_double(f[2])
        if v is None:
            return False
        return {">": v > bound, "<": v < bound, ">=": v >= bound, "<=": v <= bound}[op]

    assert got == _model_keep(bodies, test)


@pytest.mark.parametrize("lossless", [False, True])
def test_stringify(records, bodies, lossless):
    op = fields.stringify_fields_lossless if lossless else fields.stringify_fields
    got = {(r.partition_id, r.record_offset): (r.names, r.payload) for r in op(records).collect()}
    want = {}
    for k, b in bodies.items():
        kind, value = model.load(b)
        if kind != "object":
            continue
        pairs = model.collapse(value)
        if lossless:
            payload = {n: (None if v is None else model.dumps(v) if model.kind_of(v) in
                           ("object", "array") else model.text_of(v)) for n, v in pairs}
        else:
            payload = {n: model.text_of(v) for n, v in pairs}
        want[k] = ([n for n, _ in pairs], payload)
    assert got == want


def test_schema_envelope(records, bodies):
    got = _by_key(envelopes.schema_envelope(records), "wrapped", "msg_value")
    for k, (wrapped, value) in got.items():
        kind, flds = model.fields_of(bodies[k])
        if kind != "object":
            assert (wrapped, value) == (False, bodies[k])
            continue
        decl = ",".join('{"type":"string","field":' + model.quote(n) + "}" for n, *_ in flds)
        pay = ",".join(model.quote(n) + ":" + model.quote(t) for n, _, t, _ in flds)
        assert wrapped is True
        assert value == ('{"schema":{"type":"struct","fields":[' + decl
                         + '],"optional":false},"payload":{' + pay + "}}")


def test_envelope_round_trip(records, bodies):
    """Unwrapping a freshly wrapped body gives back the stringified fields."""
    wrapped = envelopes.schema_envelope(records).where("wrapped")
    rows = _by_key(envelopes.envelope_to_rows(wrapped), "fields")
    payloads = {(r.partition_id, r.record_offset): r.payload
                for r in fields.stringify_fields(records).collect()}
    assert {k: v[0] for k, v in rows.items()} == payloads


def test_quarantine(records, bodies):
    got = _by_key(quarantine_bad_records(records), "reason", "msg_value")
    want = {}
    for k, b in bodies.items():
        kind, value = model.load(b)
        reason = None
        if kind == "null":
            reason = "null_body"
        elif kind == "malformed":
            reason = "malformed"
        elif kind == "other":
            reason = "not_object"
        else:
            flds = model.fields_of(b)[1]
            user = model.lookup(flds, "user")
            names = [n for n, _ in value]
            if user is None:
                reason = "no_user"
            elif user[1] in ("null", "object", "array"):
                reason = "user_not_text"
            elif model.lookup(flds, "timestamp") is None:
                reason = "no_timestamp"
            elif len(set(names)) < len(names):
                reason = "duplicate_name"
        if reason:
            want[k] = (reason, b)
    assert got == want


def test_named_fields_equal_full_parse(records):
    """Reading a few names directly gives what the full field list gives."""
    from tidelog.functions.json_fields import field_of, parse_body, read_named_fields
    names = ["user", "timestamp", "price", "Price", "device.os", "device", "absent", "한", "x"]
    columns = {n: f"f{i}" for i, n in enumerate(names)}
    lean = read_named_fields(records, columns)
    full = parse_body(records).select(
        "partition_id", "record_offset", "body_kind",
        *[field_of(F.col("fields"), n).alias(f"f{i}") for i, n in enumerate(names)])
    cols = ["partition_id", "record_offset", "body_kind"] + list(columns.values())
    got = {(r.partition_id, r.record_offset): tuple(r[c] for c in cols) for r in lean.collect()}
    want = {(r.partition_id, r.record_offset): tuple(r[c] for c in cols) for r in full.collect()}
    assert got == want
