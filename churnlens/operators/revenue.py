"""Recurring revenue: split by outcome, premium over the cheapest group, lost revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.metrics import REPORT, exact_mean, exact_ratio
from churnlens.operators.folding import row_count, value_count
from churnlens.operators.shares import with_minimum, with_shares


def revenue_split(df: DataFrame, by: Sequence[str], amount: str, periods: int = 12, *,
                  over: str = "window") -> DataFrame:
    """Per group: rows, mean and total of ``amount``, total × ``periods``, share of total.

    Means and totals skip NULL amounts while the row count keeps those rows; the
    total is NULL when a group has no amount at all.
    """
    agg = df.groupBy(*by).agg(
        row_count(df).alias("customers"),
        F.sum(amount).alias("_total"),
        value_count(df, amount).alias("_cnt"),
    )
    agg = with_shares(agg, {"pct_of_revenue": "_total"}, scale=2, over=over)
    return agg.select(
        *by,
        "customers",
        exact_mean(F.col("_total"), F.col("_cnt")).alias("avg_monthly_charges"),
        F.col("_total").cast(REPORT).alias("total_monthly_charges"),
        (F.col("_total") * F.lit(periods)).cast(REPORT).alias("annualized_charges"),
        "pct_of_revenue",
    )


def premium_over_lowest(df: DataFrame, by: Sequence[str], amount: str, *,
                        over: str = "window") -> DataFrame:
    """Per group: rows, share of rows, rounded mean ``amount``, and % above the lowest mean.

    The comparison uses the means as reported (already rounded to cents), so the
    cheapest group shows 0.00 exactly.  NULL when the lowest mean is 0 or NULL.
    """
    agg = df.groupBy(*by).agg(
        row_count(df).alias("customers"),
        F.sum(amount).alias("_total"),
        value_count(df, amount).alias("_cnt"),
    )
    agg = with_shares(agg, {"pct_of_customers": "customers"}, over=over)
    agg = agg.withColumn("avg_monthly_charges", exact_mean(F.col("_total"), F.col("_cnt")))
    agg = with_minimum(agg, "avg_monthly_charges", "_lowest", over=over)
    premium = exact_ratio(F.col("avg_monthly_charges") - F.col("_lowest"), F.col("_lowest"),
                          num_scale=2, den_scale=2)
    return agg.select(*by, "customers", "pct_of_customers", "avg_monthly_charges",
                      premium.alias("pct_above_lowest"))


def loss_attribution(df: DataFrame, outcome: Column, by: Sequence[str], amount: str, *,
                     focus: Column | None = None, over: str = "window",
                     size: str = "churned") -> DataFrame:
    """Revenue lost with the outcome, per group, as a share of all revenue lost.

    Only rows where ``outcome`` holds count.  ``focus`` keeps some groups, and is
    applied after the shares are taken: the kept rows keep their share of the
    whole loss and need not add up to 100.
    """
    agg = df.where(outcome).groupBy(*by).agg(
        row_count(df).alias(size),
        F.sum(amount).alias("_lost"),
        value_count(df, amount).alias("_cnt"),
    )
    agg = with_shares(agg, {"pct_of_revenue_lost": "_lost"}, scale=2, over=over)
    out = agg.select(
        *by,
        size,
        F.col("_lost").cast(REPORT).alias("monthly_revenue_lost"),
        "pct_of_revenue_lost",
        exact_mean(F.col("_lost"), F.col("_cnt")).alias("avg_monthly_charges"),
    )
    if focus is not None:
        out = out.where(focus)
    return out
