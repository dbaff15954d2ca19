"""Each group's share of a grand total.

Shares are taken on aggregated rows, never on input rows.  Two ways to reach the
grand total are offered:

* ``over="window"``: an empty ``OVER ()`` window on the aggregated rows.  The
  group rows (not the input rows) meet in one partition, which suits the
  categorical groupings of the churn reports, whose group count is bounded by a
  handful of category values and does not grow with the data.  A filter placed
  after the share stays above the window, so a segment filter never changes the
  denominator and the input is scanned once.
* ``over="subquery"``: a scalar subquery over the same aggregate.  No single
  partition ever holds the group rows, but the aggregate is computed twice.  Use it
  for groupings whose cardinality grows with the data, where no plain sum over the
  input gives the total.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.metrics import exact_pct

def _all_rows():
    return Window.partitionBy()


def grand_totals(agg: DataFrame, columns: list[str], over: str = "window") -> dict[str, Column]:
    """Column expressions for the sum of each of ``columns`` over every row of ``agg``."""
    if over == "window":
        return {c: F.sum(c).over(_all_rows()) for c in columns}
    if over == "subquery":
        totals = agg.agg(F.struct(*[F.sum(c).alias(c) for c in columns]).alias("t")).scalar()
        return {c: totals.getField(c) for c in columns}
    raise ValueError(f"unknown way to total: {over}")


def with_shares(agg: DataFrame, shares: Mapping[str, str], scale: int = 0,
                over: str = "window") -> DataFrame:
    """Add, for each ``name: column`` pair, ``name`` = 100 × column ÷ its grand total.

    ``scale`` is the decimal scale of the columns (0 for counts, 2 for money).
    The share is NULL when the grand total is 0 or NULL.
    """
    columns = sorted(set(shares.values()))
    totals = grand_totals(agg, columns, over=over)
    with_totals = agg.withColumns({f"_total_{c}": totals[c] for c in columns})
    out = with_totals.withColumns({name: exact_pct(F.col(col), F.col(f"_total_{col}"), scale)
                                   for name, col in shares.items()})
    return out.drop(*[f"_total_{c}" for c in columns])


def with_minimum(agg: DataFrame, column: str, name: str, over: str = "window") -> DataFrame:
    """Add ``name``, the smallest ``column`` over every row of ``agg``."""
    if over == "window":
        return agg.withColumn(name, F.min(column).over(_all_rows()))
    return agg.withColumn(name, agg.agg(F.min(column)).scalar())
