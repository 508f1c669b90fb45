"""Per-record field operators: parse, drop, set and stringify top-level fields.

All of them are narrow transformations (no shuffle) and work unchanged on
batch and streaming DataFrames.  Bodies that are not JSON objects pass
through untouched; a null body stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.json_fields import (
    compact_json,
    literal_field,
    parse_body,
    render_object,
    with_field,
    without_field,
)
from tidelog.functions.rows import keep_rows


def parse_records(records: DataFrame) -> DataFrame:
    """``partition_id, record_offset, body_kind, fields`` for every record."""
    return parse_body(records).select("partition_id", "record_offset", "body_kind", "fields")


def _rewrite(records: DataFrame, new_fields) -> DataFrame:
    parsed = parse_body(records)
    rendered = F.when(F.col("body_kind") == "object", render_object(new_fields(F.col("fields"))))
    return parsed.withColumn("msg_value", F.coalesce(rendered, F.col("msg_value"))).drop(
        "body_kind", "fields"
    )


def drop_field(records: DataFrame, name: str, compact_others: bool = True) -> DataFrame:
    """Remove every top-level ``name`` (exact, case-sensitive) from object bodies.

    Object bodies are rendered again as compact JSON in field order even when
    the name is absent, so applying the operator twice equals applying it once.
    Other valid JSON is rendered as compact JSON too, unless ``compact_others``
    is False; malformed and null bodies pass unchanged.
    """
    parsed = parse_body(records)
    rendered = F.when(F.col("body_kind") == "object", render_object(without_field(F.col("fields"), name)))
    if compact_others:
        rendered = rendered.when(F.col("body_kind") == "other", compact_json(F.col("msg_value")))
    return parsed.withColumn("msg_value", F.coalesce(rendered, F.col("msg_value"))).drop("body_kind", "fields")


def set_field(records: DataFrame, name: str, json_value: str | None) -> DataFrame:
    """Give ``name`` the JSON value ``json_value`` in every object body.

    An existing field is replaced in place; otherwise the field goes last.
    The value keeps its JSON type; ``None`` writes JSON null.
    """
    new = literal_field(name, json_value)
    return _rewrite(records, lambda fields: with_field(fields, new))


def _lossless_text(f):
    return (F.when(f["kind"] == "null", F.lit(None).cast("string"))
            .when(f["kind"].isin("object", "array"), f["json"])
            .otherwise(f["text"]))


def _plain_text(f):
    return f["text"]


def _payload(records: DataFrame, lossless: bool) -> DataFrame:
    parsed = keep_rows(parse_body(records), F.col("body_kind") == "object")
    value = _lossless_text if lossless else _plain_text
    fields = F.col("fields")
    return parsed.select(
        "partition_id",
        "record_offset",
        F.transform(fields, lambda f: f["name"]).alias("names"),
        F.map_from_arrays(F.transform(fields, lambda f: f["name"]),
                          F.transform(fields, value)).alias("payload"),
    )


def stringify_fields(records: DataFrame) -> DataFrame:
    """Export payload of each object body: every top-level value as text.

    ``names`` keeps field order; ``payload`` maps each name to its text
    (JSON null reads ``'null'``, nested values read ``''``).  Other bodies
    give no row.
    """
    return _payload(records, lossless=False)


def stringify_fields_lossless(records: DataFrame) -> DataFrame:
    """As ``stringify_fields``, but JSON null is SQL NULL and nested values keep their JSON."""
    return _payload(records, lossless=True)
