"""Keying records by the text of a body field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.json_fields import field_of, read_named_fields

FALLBACK_KEY = "unknown"


def key_of(kind: Column, fields: Column, field: str = "user",
           fallback: str | None = FALLBACK_KEY) -> Column:
    """Text of ``field`` in an object body; ``fallback`` for any other body.

    The text of a string is the string itself (spaces and case kept), an
    integer its digits (so ``7`` and ``"7"`` share a key), JSON null the four
    letters ``null`` and a nested value the empty text.  Every record that
    cannot be keyed shares the fallback key; pass ``fallback=None`` to leave
    them unkeyed instead.
    """
    text = F.when(kind == "object", field_of(fields, field)["text"])
    return text if fallback is None else F.coalesce(text, F.lit(fallback))


def key_from(kind: Column, field: Column, fallback: str | None = FALLBACK_KEY) -> Column:
    """As ``key_of``, given the keying field's struct (NULL when absent)."""
    text = F.when(kind == "object", field["text"])
    return text if fallback is None else F.coalesce(text, F.lit(fallback))


def with_key(records: DataFrame, field: str = "user", fallback: str | None = FALLBACK_KEY,
             extra: dict[str, str] | None = None) -> DataFrame:
    """Add ``body_kind`` and ``user_key``, reading only the keying field (and ``extra`` ones).

    ``extra`` maps further top-level names to the columns that receive their
    field structs.
    """
    wanted = {field: "_tl_key_field", **(extra or {})}
    read = read_named_fields(records, wanted)
    return read.withColumn("user_key", key_from(F.col("body_kind"), F.col("_tl_key_field"),
                                                fallback)).drop("_tl_key_field")


def rekey_by_field(records: DataFrame, field: str = "user",
                   fallback: str | None = FALLBACK_KEY) -> DataFrame:
    """Add ``user_key`` to every record, null bodies included."""
    return with_key(records, field, fallback).drop("body_kind")
