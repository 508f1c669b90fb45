"""Schema envelopes: wrapping object bodies for a table sink, and unwrapping them.

An envelope is ``{"schema":{"type":"struct","fields":[{"type":"string",
"field":NAME},...],"optional":false},"payload":{NAME:TEXT,...}}``: an
all-text schema derived from the record's own field names, and the record's
values as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.json_fields import field_of, json_name, json_string, parse_body
from tidelog.functions.rows import keep_rows

ENVELOPE_REASONS = ("null_body", "malformed", "not_object", "no_schema", "bad_schema", "mismatch")


def envelope_text(fields: Column) -> Column:
    """Envelope JSON for an object body given as a field list."""
    declared = F.array_join(
        F.transform(fields, lambda f: F.concat(F.lit('{"type":"string","field":'),
                                               json_name(f["name"]), F.lit("}"))),
        ",",
    )
    payload = F.array_join(
        F.transform(fields, lambda f: F.concat(json_name(f["name"]), F.lit(":"),
                                               json_string(f["text"]))),
        ",",
    )
    return F.concat(F.lit('{"schema":{"type":"struct","fields":['), declared,
                    F.lit('],"optional":false},"payload":{'), payload, F.lit("}}"))


def schema_envelope(records: DataFrame) -> DataFrame:
    """Wrap every object body in an envelope; other bodies pass unchanged.

    ``wrapped`` tells whether the body was wrapped.  Payload values are the
    field texts (JSON null reads ``'null'``, nested values ``''``).
    """
    parsed = parse_body(records)
    wrapped = F.col("body_kind") == "object"
    return parsed.withColumn("wrapped", wrapped).withColumn(
        "msg_value", F.when(wrapped, envelope_text(F.col("fields"))).otherwise(F.col("msg_value"))
    ).drop("body_kind", "fields")


def _variant_kind(v: Column) -> Column:
    return F.substring(F.schema_of_variant(v), 1, 3)


def unwrap_envelopes(records: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when the body unwraps) and ``fields`` (declared name -> text).

    A body unwraps when it is a JSON object with an object ``schema`` of type
    ``'struct'``, a ``fields`` array of ``{"type":"string","field":NAME}``
    and an object ``payload`` whose values are all strings, holding exactly
    the declared names.  Otherwise ``reason`` is the first failing check:
    ``null_body``, ``malformed``, ``not_object``, ``no_schema``,
    ``bad_schema`` or ``mismatch``.
    """
    staged = parse_body(records)
    staged = staged.withColumn("_tl_schema_f", field_of(F.col("fields"), "schema")).withColumn(
        "_tl_payload_f", field_of(F.col("fields"), "payload"))
    has_schema = F.coalesce(F.col("_tl_schema_f.kind") == "object", F.lit(False))
    staged = staged.withColumn("_tl_has_schema", has_schema).withColumn(
        "_tl_schema", F.when(has_schema, F.try_parse_json(F.col("_tl_schema_f.json")))
    ).withColumn(
        "_tl_payload_json", F.when(F.col("_tl_payload_f.kind") == "object", F.col("_tl_payload_f.json"))
    )
    staged = parse_body(staged, value="_tl_payload_json", kind_col="_tl_payload_kind",
                        fields_col="_tl_payload")
    sv = F.col("_tl_schema")
    staged = staged.withColumn("_tl_declared", F.try_variant_get(sv, "$.fields", "array<variant>"))
    declared = F.col("_tl_declared")
    type_ok = (_variant_kind(F.try_variant_get(sv, "$.type", "variant")) == "STR") & (
        F.try_variant_get(sv, "$.type", "string") == "struct")
    element_ok = F.forall(declared, lambda e: (
        (_variant_kind(F.try_variant_get(e, "$.type", "variant")) == "STR")
        & (F.try_variant_get(e, "$.type", "string") == "string")
        & (_variant_kind(F.try_variant_get(e, "$.field", "variant")) == "STR")))
    schema_ok = F.coalesce(
        type_ok & (_variant_kind(F.try_variant_get(sv, "$.fields", "variant")) == "ARR") & element_ok,
        F.lit(False),
    )
    staged = staged.withColumn("_tl_schema_ok", schema_ok).withColumn(
        "_tl_names", F.transform(declared, lambda e: F.try_variant_get(e, "$.field", "string"))
    ).withColumn("_tl_pnames", F.transform("_tl_payload", lambda f: f["name"]))
    matches = F.coalesce(
        (F.array_sort(F.array_distinct("_tl_names")) == F.array_sort("_tl_pnames"))
        & F.forall("_tl_payload", lambda f: f["kind"] == "string"),
        F.lit(False),
    )
    kind = F.col("body_kind")
    reason = (
        F.when(kind == "null", "null_body")
        .when(kind == "malformed", "malformed")
        .when(kind == "other", "not_object")
        .when(~F.col("_tl_has_schema"), "no_schema")
        .when(~F.col("_tl_schema_ok"), "bad_schema")
        .when(~matches, "mismatch")
    )
    unwrapped = F.map_from_arrays(F.col("_tl_pnames"),
                                  F.transform("_tl_payload", lambda f: f["text"]))
    staged = staged.withColumn("reason", reason)
    return staged.withColumn("fields", F.when(F.col("reason").isNull(), unwrapped)).drop(
        "_tl_schema_f", "_tl_payload_f", "_tl_has_schema", "_tl_schema", "_tl_payload_json",
        "_tl_payload_kind", "_tl_payload", "_tl_declared", "_tl_schema_ok", "_tl_names",
        "_tl_pnames", "body_kind")


def envelope_to_rows(records: DataFrame) -> DataFrame:
    """``partition_id, record_offset, fields`` for every record that unwraps.

    ``fields`` maps each declared name (exact, case kept) to its payload
    text; ``'null'`` and ``''`` stay text.  The record key is not kept.
    """
    return keep_rows(unwrap_envelopes(records), F.col("reason").isNull()).select(
        "partition_id", "record_offset", "fields"
    )


def envelope_rejects(records: DataFrame) -> DataFrame:
    """``partition_id, record_offset, reason, msg_value`` for every record that does not unwrap."""
    return keep_rows(unwrap_envelopes(records), F.col("reason").isNotNull()).select(
        "partition_id", "record_offset", "reason", "msg_value"
    )
