"""Filtering on computed columns without computing them twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, tested after the columns it reads exist.

    Spark moves a plain ``where`` below the projection that computes the
    columns it tests, substituting their expressions: a test on a parsed
    body would parse every body a second time, and tests on nested readings
    multiply the plan.  Expanding a one-element array that is non-NULL only
    for kept rows filters in a ``Generate`` step instead; predicates are not
    moved through it, so each column is computed once.
    """
    keep = F.explode(F.when(F.coalesce(condition, F.lit(False)), F.array(F.lit(True))))
    return df.select("*", keep.alias("_tl_keep")).drop("_tl_keep")
