"""Quarantine of log records that the jobs would drop or pass through unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.json_fields import field_of, has_field, parse_body
from tidelog.functions.rows import keep_rows

QUARANTINE_REASONS = ("null_body", "malformed", "not_object", "no_user", "user_not_text",
                      "no_timestamp", "duplicate_name")


def classify_records(records: DataFrame, user_field: str = "user",
                     time_field: str = "timestamp") -> DataFrame:
    """Add ``reason``: why a record is unusable, or NULL when it is usable.

    Reasons, first match wins: ``null_body``, ``malformed``, ``not_object``,
    ``no_user``, ``user_not_text`` (JSON null, object or array),
    ``no_timestamp``, ``duplicate_name`` (a top-level name appears twice).
    """
    parsed = parse_body(records, repeats_col="_tl_repeats")
    kind, fields = F.col("body_kind"), F.col("fields")
    user_kind = field_of(fields, user_field)["kind"]
    reason = (
        F.when(kind == "null", "null_body")
        .when(kind == "malformed", "malformed")
        .when(kind == "other", "not_object")
        .when(~has_field(fields, user_field), "no_user")
        .when(user_kind.isin("null", "object", "array"), "user_not_text")
        .when(~has_field(fields, time_field), "no_timestamp")
        .when(F.col("_tl_repeats"), "duplicate_name")
    )
    return parsed.withColumn("reason", reason).drop("body_kind", "fields", "_tl_repeats")


def quarantine_bad_records(records: DataFrame) -> DataFrame:
    """``partition_id, record_offset, reason, msg_value`` of every unusable record."""
    return keep_rows(classify_records(records), F.col("reason").isNotNull()).select(
        "partition_id", "record_offset", "reason", "msg_value"
    )
