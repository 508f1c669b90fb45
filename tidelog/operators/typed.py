"""The log operators for tables whose fields are ordinary columns (typed mode).

When a topic's schema is known, bodies are read once into typed columns and
every job becomes a plain column expression, so Parquet predicate pushdown,
column pruning and whole-stage code generation apply.  A NULL column counts
as a missing field.  On the same records the results equal those of the
document-mode operators, whose text readings these mirror: a string is
itself, an integer its digits, a floating-point number Java's double text,
a boolean ``true``/``false``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.json_fields import STRICT_JSON_OPTIONS, text_as_double
from tidelog.operators.filters import NUMERIC_OPERATORS
from tidelog.operators.keys import FALLBACK_KEY


def read_typed(records: DataFrame, schema: T.StructType, value: str = "msg_value",
               keep: tuple[str, ...] = ("partition_id", "record_offset")) -> DataFrame:
    """Bodies read into the columns of ``schema``; fields a body lacks are NULL."""
    body = F.from_json(F.col(value), schema, STRICT_JSON_OPTIONS)
    return records.select(*keep, *[body.getField(f.name).alias(f.name) for f in schema.fields])


def _column(df: DataFrame, name: str) -> Column:
    """The column called exactly ``name`` (Spark itself resolves names without case)."""
    matches = [c for c in df.columns if c == name]
    if not matches:
        raise KeyError(name)
    return F.col(f"`{name}`")


def text_of(df: DataFrame, name: str) -> Column:
    """The text reading of a typed column; NULL when the field is missing."""
    col = _column(df, name)
    dtype = df.schema[[f.name for f in df.schema.fields].index(name)].dataType
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.when(col.isNotNull(), F.lit(""))
    return col.cast("string")


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """All columns but the one called exactly ``name``; no-op when absent."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != name])


def set_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Replace the column called exactly ``name`` in place, or add it last."""
    if name in df.columns:
        return df.select(*[(value if c == name else F.col(f"`{c}`")).alias(c) for c in df.columns])
    return df.select(*[F.col(f"`{c}`") for c in df.columns], value.alias(name))


def filter_has_column(df: DataFrame, name: str) -> DataFrame:
    return df.where(_column(df, name).isNotNull())


def filter_text_eq(df: DataFrame, name: str, literal: str) -> DataFrame:
    """Rows whose column text equals ``literal``; on a string column this reaches the scan."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return df.where(_column(df, name) == F.lit(literal))
    return df.where(text_of(df, name) == F.lit(literal))


def filter_numeric(df: DataFrame, name: str, op: str, literal: str) -> DataFrame:
    """Rows whose column and ``literal`` are finite numbers comparing under ``op``.

    On a numeric column the comparison is on the column itself, so it reaches
    the scan; NaN and infinities never qualify.
    """
    if op not in NUMERIC_OPERATORS:
        return df.where(F.lit(False))
    # Read by the same rule as the field; folded to a constant, so it reaches the scan.
    lit = text_as_double(F.lit(literal))
    dtype = df.schema[name].dataType
    col = _column(df, name)
    if isinstance(dtype, T.NumericType):
        value = col.cast("double")
        finite = ~F.isnan(value) & (F.abs(value) < float("inf"))
    else:
        value = text_as_double(text_of(df, name))
        finite = value.isNotNull()
    test = {">": value > lit, "<": value < lit, ">=": value >= lit, "<=": value <= lit}[op]
    return df.where(test & finite)


def rekey(df: DataFrame, name: str = "user", fallback: str | None = FALLBACK_KEY) -> DataFrame:
    """Add ``user_key``: the text of the column, or the fallback key when it is missing."""
    text = text_of(df, name)
    return df.withColumn("user_key", text if fallback is None else F.coalesce(text, F.lit(fallback)))


def last_activity(df: DataFrame, key: str = "user_key", activity: str = "timestamp") -> DataFrame:
    """Largest activity value per key, and 0; a partial aggregate absorbs hot keys."""
    value = _column(df, activity).cast("bigint")
    return df.groupBy(key).agg(
        F.greatest(F.max(value), F.lit(0).cast("bigint")).alias("last_activity"))


def render_json(df: DataFrame, columns: list[str], out: str = "msg_value") -> DataFrame:
    """Add ``out``: the named columns as one compact JSON object, nulls kept, in that order."""
    body = F.to_json(F.struct(*[_column(df, c) for c in columns]),
                     {"ignoreNullFields": "false"})
    return df.withColumn(out, body)
