"""Typed-mode operators agree with the document-mode ones on the same records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.operators import filters, typed
from tidelog.plans import events


@pytest.fixture(scope="module")
def docs(spark, sf001):
    """The events as JSON logs (document mode) and as typed columns, keyed by seq."""
    logs = events.events_as_logs(spark, sf001).select(
        F.lit(0).alias("partition_id"), F.col("seq").alias("record_offset"), "msg_value")
    schema = T.StructType([T.StructField("user", T.LongType()),
                           T.StructField("timestamp", T.LongType()),
                           T.StructField("event_type", T.StringType()),
                           T.StructField("amount", T.DoubleType())])
    return logs, typed.read_typed(logs, schema)


def _offsets(df):
    return sorted(r.record_offset for r in df.select("record_offset").collect())


@pytest.mark.parametrize("name,literal", [("event_type", "purchase"), ("user", "7"),
                                          ("amount", "128.48")])
def test_text_filter_agrees(docs, name, literal):
    logs, table = docs
    assert _offsets(typed.filter_text_eq(table, name, literal)) == \
        _offsets(filters.filter_text_eq(logs, name, literal))


@pytest.mark.parametrize("op,literal", [(">", "100"), ("<=", "25.5"), (">", "abc"), ("!=", "1")])
def test_numeric_filter_agrees(docs, op, literal):
    logs, table = docs
    assert _offsets(typed.filter_numeric(table, "amount", op, literal)) == \
        _offsets(filters.filter_numeric(logs, "amount", op, literal))


def test_numeric_filter_reaches_the_scan(spark, sf001):
    table = spark.read.parquet(f"{sf001}/events.parquet")
    plan = typed.filter_numeric(table, "value", ">", "100")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "GreaterThan(value,100.0)" in plan


def test_exact_names(spark):
    # Made-up rows with two columns whose names differ only by case.
    df = spark.createDataFrame([(1, 2, 3)], "price int, Price int, other int")
    with_case = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        assert typed.drop_column(df, "price").columns == ["Price", "other"]
        out = typed.set_column(df, "price", F.lit(9))
        assert out.first().asDict() == {"price": 9, "Price": 2, "other": 3}
        assert typed.set_column(df, "new", F.lit(1)).columns == ["price", "Price", "other", "new"]
    finally:
        spark.conf.set("spark.sql.caseSensitive", with_case)


def test_render_and_rekey(spark):
    df = spark.createDataFrame([(7, None, 1.5), (None, "a", 1e7)], "user long, page string, x double")
    out = typed.rekey(typed.render_json(df, ["user", "page", "x"]), "user").collect()
    assert [r.msg_value for r in out] == ['{"user":7,"page":null,"x":1.5}',
                                          '{"user":null,"page":"a","x":1.0E7}']
    assert [r.user_key for r in out] == ["7", "unknown"]
