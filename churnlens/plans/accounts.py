"""Churn and lost revenue per billing account.

The account count grows with the data and one business account can hold a
large part of all rows, so these reports never gather accounts into one
partition: per-account sums combine map-side (a hot account costs one row per
input partition), the grand total is a plain sum over the churned rows, and the top-k
report keeps only the best rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.metrics import REPORT, exact_pct
from churnlens.plans.reports import churned


def revenue_at_risk_by_account(clean: DataFrame) -> DataFrame:
    """Per billing account (NULL its own): subscribers, churned, rate, lost revenue and share."""
    agg = clean.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.sum(F.when(churned(), 1).otherwise(0)).cast("bigint").alias("churned"),
        F.coalesce(F.sum(F.when(churned(), F.col("monthly_charges"))),
                   F.lit(0).cast("decimal(12,2)")).alias("_lost"),
    )
    total = clean.where(churned()).agg(F.sum("monthly_charges")).scalar()
    agg = agg.withColumn("pct_of_revenue_lost", exact_pct(F.col("_lost"), total, 2))
    return agg.select(
        "account_id", "subscribers", "churned",
        exact_pct(F.col("churned"), F.col("subscribers")).alias("churn_rate"),
        F.col("_lost").cast(REPORT).alias("monthly_revenue_lost"),
        "pct_of_revenue_lost",
    )


def top_accounts_by_lost_revenue(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts losing the most monthly revenue to churn, ranked from 1."""
    accounts = revenue_at_risk_by_account(clean).where(F.col("account_id").isNotNull())
    top = (accounts.orderBy(F.desc("monthly_revenue_lost"), F.asc("account_id")).limit(k)
           .select("account_id", "subscribers", "churned", "monthly_revenue_lost"))
    ranked = Window.orderBy(F.desc("monthly_revenue_lost"), F.asc("account_id"))
    return (top.select(F.row_number().over(ranked).cast("int").alias("rank"),
                       "account_id", "subscribers", "churned", "monthly_revenue_lost")
            .orderBy("rank"))


# Account size bands by the number of distinct subscriber lines, in report order.
SIZE_BANDS = (("1", 1, 1), ("2", 2, 2), ("3", 3, 3), ("4-9", 4, 9), ("10-999", 10, 999),
              ("1000+", 1000, None))
NO_ACCOUNT_BAND = "none"


def size_band(size: Column, account: Column) -> Column:
    """Band label of an account's line count; 'none' for rows without an account."""
    expr = F.when(account.isNull(), F.lit(NO_ACCOUNT_BAND))
    for label, low, high in SIZE_BANDS:
        cond = size >= low if high is None else size.between(low, high)
        expr = expr.when(cond, F.lit(label))
    return expr


def _band_position(band: Column) -> Column:
    expr = F.when(band == NO_ACCOUNT_BAND, F.lit(len(SIZE_BANDS)))
    for i, (label, _, _) in enumerate(SIZE_BANDS):
        expr = expr.when(band == label, F.lit(i))
    return expr


def churn_by_account_size(clean: DataFrame) -> DataFrame:
    """Churn rate by how many subscriber lines share a billing account.

    Rows fold to (account, subscriber) pairs, then to accounts, then to bands;
    no step joins rows back to their account, so the business account that
    holds a large share of all rows never sits whole in one task.
    """
    lines = clean.groupBy("account_id", "subscriber_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(churned(), 1).otherwise(0)).alias("_churned"))
    accounts = lines.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_size"),
        F.sum("_rows").alias("_rows"),
        F.sum("_churned").alias("_churned"))
    banded = accounts.withColumn("size_band", size_band(F.col("_size"), F.col("account_id")))
    bands = banded.groupBy("size_band").agg(
        F.count("account_id").cast("bigint").alias("accounts"),
        F.sum("_rows").cast("bigint").alias("subscribers"),
        F.sum("_churned").cast("bigint").alias("churned"))
    return (bands.select("size_band", "accounts", "subscribers", "churned",
                         exact_pct(F.col("churned"), F.col("subscribers")).alias("churn_rate"))
            .orderBy(_band_position(F.col("size_band"))))
