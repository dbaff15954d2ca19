"""Rows folded by their keys once, for many reports that count and sum them.

A folded table has a row for each combination of key values, with the number of rows it
stands for, and for each amount the sum and the number of non-NULL values.  The operators of
this package take folded tables as they take plain ones: they count rows and values through
the functions here, and a sum of sums is the sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.metrics import count_if

ROWS = "_folded_rows"


def _values(column: str) -> str:
    return f"_folded_values_{column}"


def folded(df: DataFrame, by: Sequence[str], amounts: Mapping[str, str | None]) -> DataFrame:
    """``df`` folded by the columns ``by``; ``amounts`` maps each summed column to a cast, or None."""
    aggs = [F.count(F.lit(1)).alias(ROWS)]
    for name, cast in amounts.items():
        value = F.col(name).cast(cast) if cast else F.col(name)
        aggs += [F.sum(value).alias(name), F.count(value).alias(_values(name))]
    return df.groupBy(*by).agg(*aggs)


def row_count(df: DataFrame) -> Column:
    """Number of rows, folded or not."""
    return F.coalesce(F.sum(ROWS), F.lit(0)) if ROWS in df.columns else F.count(F.lit(1))


def row_count_if(df: DataFrame, pred: Column) -> Column:
    """Number of rows where ``pred``, a condition on keys, holds; NULL over no rows, like SQL SUM."""
    return F.sum(F.when(pred, F.col(ROWS)).otherwise(0)) if ROWS in df.columns else count_if(pred)


def value_count(df: DataFrame, column: str) -> Column:
    """Number of non-NULL values of an amount."""
    return F.coalesce(F.sum(_values(column)), F.lit(0)) if ROWS in df.columns else F.count(column)
