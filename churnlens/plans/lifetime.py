"""What each retained subscriber is still expected to bring.

Chances of leaving come from one life table per contract type. What a subscriber will still
bring depends on its contract, its tenure and its charge alone, so the projection runs over
contracts and months of tenure, and subscribers only look up its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.metrics import churned_flag
from churnlens.plans.breakdowns import TIE_COLUMNS, latest_rows, tenure_month

HORIZON = 36  # months looked ahead
DISCOUNT = 1.01  # what money loses in a month


def projections(clean: DataFrame, horizon: int = HORIZON, discount: float = DISCOUNT) -> DataFrame:
    """``contract``, ``m``, ``months``, ``value`` for every contract and month of tenure with rows.

    ``months`` is the expected number of further months within ``horizon``; ``value`` is the
    same sum with each month discounted, the worth of a charge of 1. Past a contract's longest
    tenure its mean monthly rate applies.
    """
    rows = clean.where("tenure >= 0").select("contract", tenure_month().alias("m"), churned_flag().alias("c"))
    seen = rows.groupBy("contract", "m").agg(F.count(F.lit(1)).alias("n"), F.count_if("c").alias("left"))
    # A few dozen rows per contract from here on.
    own = Window.partitionBy("contract")
    seen = seen.select(
        "contract", "m", (F.col("left") / F.sum("n").over(own.orderBy(F.desc("m")))).alias("rate"),
        F.max("m").over(own).alias("longest"),
        (F.sum("left").over(own) / F.sum(F.col("n") * (F.col("m").cast("double") + 1)).over(own)).alias("later"))
    ahead = seen.select("contract", "m", "longest", "later", F.posexplode(F.sequence(F.col("m"), F.col("m") + (horizon - 1))).alias("j", "s"))
    a, r = ahead.alias("a"), seen.select("contract", "m", "rate").alias("r")
    rate = F.when(F.col("s") > F.col("longest"), F.col("later")).otherwise(F.coalesce("rate", F.lit(0.0)))
    rates = (a.join(r, F.col("a.contract").eqNullSafe(F.col("r.contract")) & (F.col("a.s") == F.col("r.m")), "left")
             .groupBy("a.contract", "a.m").agg(F.sort_array(F.collect_list(F.struct("j", rate.alias("rate")))).alias("rates")))
    start = F.struct(F.lit(1.0).alias("stays"), F.lit(0.0).alias("months"), F.lit(0.0).alias("value"))

    def month(total, at):
        stays = total["stays"] * (1 - at["rate"])
        return F.struct(stays.alias("stays"), (total["months"] + stays).alias("months"),
                        (total["value"] + stays / F.pow(F.lit(discount), at["j"] + 1)).alias("value"))

    return rates.withColumn("sum", F.aggregate("rates", start, month)).select("contract", "m", "sum.months", "sum.value")


def subscriber_lifetime_value(clean: DataFrame, horizon: int = HORIZON, discount: float = DISCOUNT) -> DataFrame:
    """Expected further months and discounted revenue of each subscriber who has not left.

    Subscribers without a tenure of at least 0 in their latest row are left out; one without a
    monthly charge has no expected revenue.
    """
    latest = latest_rows(clean.select("subscriber_id", "extracted_at", *TIE_COLUMNS, "tenure"))
    kept = latest.where((F.col("tenure") >= 0) & ~churned_flag()).select("subscriber_id", "contract", tenure_month().alias("m"), "monthly_charges")
    k, p = kept.alias("k"), projections(clean, horizon, discount).alias("p")
    joined = k.join(p, F.col("k.contract").eqNullSafe(F.col("p.contract")) & (F.col("k.m") == F.col("p.m")))
    return joined.select("subscriber_id", F.col("months").alias("expected_months"),
                         (F.col("monthly_charges").cast("double") * F.col("value")).alias("expected_revenue"))
