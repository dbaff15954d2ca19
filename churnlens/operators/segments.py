"""Segment sizes, shares and measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.metrics import REPORT, exact_mean
from churnlens.operators.folding import row_count, value_count
from churnlens.operators.shares import with_shares


def mean_parts(df: DataFrame, column: str, cast=None) -> list:
    """Aggregates for an exact mean of ``column``: its sum and its non-NULL count."""
    value = F.col(column) if cast is None else F.col(column).cast(cast)
    return [F.sum(value).alias(f"_sum_{column}"), value_count(df, column).alias(f"_cnt_{column}")]


def mean_from_parts(column: str, scale: int):
    """Exact mean, rounded half up to 2 places, from the parts of :func:`mean_parts`."""
    return exact_mean(F.col(f"_sum_{column}"), F.col(f"_cnt_{column}"), scale)


def segment_summary(df: DataFrame, by: Sequence[str], *,
                    means: Mapping[str, tuple[str, int, object]] | None = None,
                    totals: Mapping[str, str] | None = None,
                    size: str = "customers", share: str = "pct_of_customers",
                    over: str = "window") -> DataFrame:
    """Per ``by`` group: size, its share of all rows, exact means and totals.

    ``means`` maps an output name to ``(column, scale, cast)``: the mean of the
    column's non-NULL values after ``cast``, whose decimal scale is ``scale``.
    ``totals`` maps an output name to a decimal column summed as ``decimal(18,2)``.
    """
    means = dict(means or {})
    totals = dict(totals or {})
    aggs = [row_count(df).alias(size)]
    for column, scale, cast in means.values():
        aggs += mean_parts(df, column, cast)
    for name, column in totals.items():
        aggs.append(F.sum(column).cast(REPORT).alias(name))
    agg = df.groupBy(*by).agg(*aggs)
    agg = with_shares(agg, {share: size}, over=over)
    out = agg.withColumns({name: mean_from_parts(column, scale)
                           for name, (column, scale, _) in means.items()})
    return out.select(*by, size, share, *means.keys(), *totals.keys())
