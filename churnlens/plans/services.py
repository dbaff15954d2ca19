"""What services go with loyalty: matched comparisons and unusual combinations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.metrics import churned_flag, exact_pct
from churnlens.plans.breakdowns import ADDONS

# Rows alike in these columns are compared with each other.
MATCHED_ON = ("contract", "tenure_segment", "internet_service", "payment_method", "senior_citizen")

# Service names in report order, and the column and value that show each.
SERVICES = (
    ("phone_service", "phone_service", "Yes"),
    ("multiple_lines", "multiple_lines", "Yes"),
    ("dsl", "internet_service", "DSL"),
    ("fiber", "internet_service", "Fiber optic"),
    *((addon, addon, "Yes") for addon in ADDONS),
)


def matched_addon_effect(clean: DataFrame, addons: tuple[str, ...] = ADDONS, matched_on: tuple[str, ...] = MATCHED_ON) -> DataFrame:
    """Churn of each add-on's holders against alike customers without it, with a standard error.

    Groups of alike rows count by their number of holders, and only where both kinds of
    customer exist. An add-on without such a group has 0 matched holders and no rates.
    """
    counts = []
    for a in addons:
        for side, value in (("1", "Yes"), ("0", "No")):
            has = F.col(a) == value
            counts += [F.count_if(has).cast("double").alias(f"n{side}_{a}"), F.count_if(has & churned_flag()).cast("double").alias(f"c{side}_{a}")]
    groups = clean.groupBy(*matched_on).agg(*counts)

    def total(a: str, value: Column, name: str) -> Column:
        both = (F.col(f"n1_{a}") > 0) & (F.col(f"n0_{a}") > 0)
        return F.coalesce(F.sum(F.when(both, value)), F.lit(0.0)).alias(name)

    sums = []
    for a in addons:
        n1, c1, n0, c0 = (F.col(f"{c}_{a}") for c in ("n1", "c1", "n0", "c0"))
        p1, p0 = c1 / n1, c0 / n0
        sums += [total(a, n1, f"n_{a}"), total(a, c1, f"held_{a}"), total(a, n1 * p0, f"other_{a}"),
                 total(a, n1 * n1 * (p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0), f"variance_{a}")]
    rows = [F.struct(F.lit(a).alias("addon"), *[F.col(f"{c}_{a}").alias(c) for c in ("n", "held", "other", "variance")]) for a in addons]
    per_addon = groups.agg(*sums).select(F.inline(F.array(*rows)))
    rate = lambda x: F.try_divide(100 * x, F.col("n"))
    return per_addon.select(
        "addon", F.col("n").cast("long").alias("matched_holders"), rate(F.col("held")).alias("holder_churn_rate"),
        rate(F.col("other")).alias("comparison_churn_rate"), rate(F.col("held") - F.col("other")).alias("effect"),
        rate(F.sqrt("variance")).alias("standard_error"))


def service_combinations(clean: DataFrame, least_percent: int = 1, services: tuple[tuple[str, str, str], ...] = SERVICES) -> DataFrame:
    """Sets of services whose holders churn unusually often or rarely.

    A set counts if at least ``least_percent`` of all rows hold it, if no larger set has the
    same holders, and if its churn lies more than three standard errors from everybody's. Rows
    are folded to one for each combination of services before any set is looked at, so there
    are never more than two to the number of services.
    """
    bits = [F.when(F.col(column) == value, 1 << i).otherwise(0) for i, (_, column, value) in enumerate(services)]
    held = clean.select(sum(bits[1:], bits[0]).cast("int").alias("held"), churned_flag().alias("c"))
    held = held.groupBy("held").agg(F.count(F.lit(1)).alias("n"), F.count_if("c").alias("c"))
    everybody = Window.partitionBy()
    held = held.withColumns({"all_n": F.sum("n").over(everybody), "all_c": F.sum("c").over(everybody)})
    part = F.filter(F.sequence(F.lit(1), F.lit((1 << len(services)) - 1)), lambda s: s.bitwiseAND(F.col("held")) == s)
    sets = held.select("*", F.explode(part).alias("s")).groupBy("s", "all_n", "all_c").agg(
        F.sum("n").alias("customers"), F.sum("c").alias("churned"), F.bit_and("held").alias("shared"))
    n, p = F.col("customers"), F.col("all_c") / F.col("all_n")
    unusual = F.abs(F.col("churned") / n - p) > 3 * F.sqrt(p * (1 - p) / n)
    names = F.concat_ws("+", *[F.when(F.col("s").bitwiseAND(1 << i) != 0, name) for i, (name, _, _) in enumerate(services)])
    return (sets.where((n * 100 >= F.col("all_n") * least_percent) & (F.col("shared") == F.col("s")) & unusual)
            .select(names.alias("services"), "customers", "churned", exact_pct("churned", "customers").alias("churn_rate")))
