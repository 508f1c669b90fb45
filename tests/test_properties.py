"""Properties of the parse and field operators on generated JSON bodies."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from tidelog.operators import fields, filters
from tidelog.sources.topics import RECORD_SCHEMA

NAMES = st.sampled_from(["user", "price", "Price", "device.os", "a", "한", "q\"x", "tab\there", ""])
TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=8)
# Decimal values with few digits keep clear of the rare doubles whose Java
# text differs between JDK releases.
NUMBERS = st.one_of(
    st.integers(min_value=-10**20, max_value=10**20),
    st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False).map(float),
    st.sampled_from([1e3, 1.0e12, 1.5e-7, 10.0, -0.5]),
)
SCALARS = st.one_of(st.none(), st.booleans(), NUMBERS, TEXT)


def _values(children):
    pairs = st.lists(st.tuples(NAMES, children), max_size=4).map(model.Pairs)
    return st.one_of(st.lists(children, max_size=3), pairs)


VALUES = st.recursive(SCALARS, _values, max_leaves=8)
OBJECTS = st.lists(st.tuples(NAMES, VALUES), max_size=6).map(model.Pairs)


def _write(value, spaced: bool, ascii_only: bool) -> str:
    """JSON text of a value built from Pairs, keeping repeated names."""
    sep = ", " if spaced else ","
    colon = ": " if spaced else ":"
    if isinstance(value, model.Pairs):
        return "{" + sep.join(json.dumps(n, ensure_ascii=ascii_only) + colon
                              + _write(v, spaced, ascii_only) for n, v in value) + "}"
    if isinstance(value, list):
        return "[" + sep.join(_write(v, spaced, ascii_only) for v in value) + "]"
    if isinstance(value, float) and value == int(value) and abs(value) < 1e15 and spaced:
        return repr(value)
    return json.dumps(value, ensure_ascii=ascii_only)


BODIES = st.lists(
    st.one_of(
        st.tuples(OBJECTS, st.booleans(), st.booleans()).map(lambda t: _write(*t)),
        st.tuples(VALUES, st.booleans(), st.booleans()).map(lambda t: _write(*t)),
        st.sampled_from([None, "{bad", '{"a":1} x', "[1,", "", "  "]),
    ),
    min_size=30, max_size=60,
)

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow, HealthCheck.data_too_large])


def _frame(spark, bodies):
    return spark.createDataFrame([(0, i, None, None, b) for i, b in enumerate(bodies)],
                                 RECORD_SCHEMA)


@SETTINGS
@given(bodies=BODIES)
def test_parse_matches_model(spark, bodies):
    got = {r.record_offset: (r.body_kind, None if r.fields is None else
                             [(f.name, f.kind, f.text, f.json) for f in r.fields])
           for r in fields.parse_records(_frame(spark, bodies)).collect()}
    assert got == {i: model.fields_of(b) for i, b in enumerate(bodies)}


@SETTINGS
@given(bodies=BODIES, name=NAMES)
def test_drop_is_idempotent_and_filters_partition(spark, bodies, name):
    records = _frame(spark, bodies)
    once = fields.drop_field(records, name)
    twice = fields.drop_field(once, name)
    assert sorted(once.select("record_offset", "msg_value").collect()) == \
        sorted(twice.select("record_offset", "msg_value").collect())
    having = {r.record_offset for r in filters.filter_has_field(records, name).collect()}
    for r in once.collect():
        kind, flds = model.fields_of(r.msg_value)
        assert kind != "object" or model.lookup(flds, name) is None
    assert having == {i for i, b in enumerate(bodies)
                      if model.fields_of(b)[0] == "object"
                      and model.lookup(model.fields_of(b)[1], name) is not None}
