"""Filters on one top-level field of a JSON body.

A record qualifies only when its body is a JSON object holding the field
(exact, case-sensitive name; a dotted name is one name, not a path).  The
records that pass are returned unchanged, byte for byte.  All filters are
narrow transformations; the comparison operator and literal are fixed when
the plan is built, not interpreted per record.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.json_fields import read_named_fields, text_as_double
from tidelog.functions.rows import keep_rows

log = logging.getLogger(__name__)

NUMERIC_OPERATORS = (">", "<", ">=", "<=")
OPERATORS = ("=",) + NUMERIC_OPERATORS
# How the names of derived streams spell the operators.
OPERATOR_NAMES = {"=": "eq", ">": "gt", "<": "lt", ">=": "ge", "<=": "le"}


def _keep(records: DataFrame, name: str, condition) -> DataFrame:
    """Records whose object body passes ``condition`` on the field struct of ``name``."""
    columns = records.columns
    read = read_named_fields(records, {name: "_tl_field"})
    test = (F.col("body_kind") == "object") & condition(F.col("_tl_field"))
    return keep_rows(read, test).select(*columns)


def filter_has_field(records: DataFrame, name: str) -> DataFrame:
    """Records whose object body has ``name``; a JSON null value counts as present."""
    return _keep(records, name, lambda field: field.isNotNull())


def text_equals(field: Column, literal: str) -> Column:
    """The field struct's text equals ``literal`` exactly."""
    return field["text"] == F.lit(literal)


def filter_text_eq(records: DataFrame, name: str, literal: str) -> DataFrame:
    """Records whose field text equals ``literal`` exactly.

    The text of a decimal is Java's double text, so ``10.0`` matches
    ``'10.0'`` but not ``'10'``; JSON null reads ``'null'``; nested values
    read ``''``.
    """
    return _keep(records, name, lambda field: text_equals(field, literal))


def numeric_compare(field: Column, op: str, literal: str) -> Column:
    """Numeric comparison of a field with a literal; false unless both are finite numbers.

    The literal is read by the same rule as the field and folded into a
    constant when the plan is optimised.
    """
    if op not in NUMERIC_OPERATORS:
        return F.lit(False)
    value = text_as_double(field["text"])
    bound = text_as_double(F.lit(literal))
    return {">": value > bound, "<": value < bound, ">=": value >= bound, "<=": value <= bound}[op]


def filter_numeric(records: DataFrame, name: str, op: str, literal: str) -> DataFrame:
    """Records whose field and ``literal`` both read as finite doubles and compare under ``op``.

    Numeric strings qualify.  An operator other than ``>``, ``<``, ``>=``,
    ``<=`` or a literal that is not a finite number keeps no rows.
    """
    if op not in NUMERIC_OPERATORS:
        log.warning("filter on %r with operator %r matches nothing", name, op)
        return records.where(F.lit(False))
    return _keep(records, name, lambda field: numeric_compare(field, op, literal))


def filter_field(records: DataFrame, name: str, op: str, literal: str) -> DataFrame:
    """One comparison of a field with a literal: ``=`` on text, the others numeric."""
    if op == "=":
        return filter_text_eq(records, name, literal)
    return filter_numeric(records, name, op, literal)
