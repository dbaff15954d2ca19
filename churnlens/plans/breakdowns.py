"""Finer churn breakdowns over cleaned subscriber rows.

Like the fifteen core reports these take the cleaned, banded rows (copies count)
and aggregate with map-side combining, so the shuffles carry one row per group
and input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.metrics import MONEY, REPORT, churned_flag, exact_pct, exact_ratio
from churnlens.functions.text import clean_text, fold_yes_no
from churnlens.operators.folding import folded
from churnlens.operators.rates import outcome_rate
from churnlens.operators.revenue import loss_attribution
from churnlens.operators.shares import with_shares
from churnlens.plans.reports import band_order, churned

# Categorical subscriber attributes of the long churn table, in report order.
ATTRIBUTES = (
    "gender", "senior_citizen", "partner", "dependents", "phone_service", "multiple_lines",
    "internet_service", "online_security", "online_backup", "device_protection",
    "tech_support", "streaming_tv", "streaming_movies", "contract", "paperless_billing",
    "payment_method", "tenure_segment",
)

# Add-on services counted per customer.
ADDONS = ("online_security", "online_backup", "device_protection", "tech_support",
          "streaming_tv", "streaming_movies")


def churn_by_attribute(clean: DataFrame, attributes=ATTRIBUTES) -> DataFrame:
    """Churn rate for every value of every categorical attribute, in one long table.

    Each row is unpivoted into one (attribute, value) pair per attribute inside
    the scan's stage and combined map-side, so the shuffle carries one row per
    attribute value and partition.  Values and churn are cleaned after that, so the text
    columns may be as delivered.
    """
    pairs = [F.struct(F.lit(i).alias("pos"), F.lit(a).alias("attribute"),
                      F.col(a).cast("string").alias("value"))
             for i, a in enumerate(attributes)]
    long = clean.select(F.explode(F.array(*pairs)).alias("p"), "churn").select("p.*", "churn")
    counts = folded(long, ["pos", "attribute", "value", "churn"], {})
    counts = counts.withColumns({"value": clean_text("value"), "churn": fold_yes_no(clean_text("churn"))})
    rates = outcome_rate(counts, churned(), ["pos", "attribute", "value"])
    return (rates.orderBy("pos", F.asc_nulls_first("value"))
            .select("attribute", "value", "customers", "churned", "churn_rate"))


def churn_by_contract_tenure(clean: DataFrame) -> DataFrame:
    """Churn rate per contract and tenure band, with each pair's share of all churned."""
    rates = outcome_rate(clean, churned(), ["contract", "tenure_segment"])
    rates = with_shares(rates, {"pct_of_churned": "churned"})
    return (rates.select("contract", "tenure_segment", "customers", "churned",
                         "churn_rate", "pct_of_churned")
            .orderBy(F.desc("churn_rate"), F.asc_nulls_first("contract"),
                     F.asc_nulls_first("tenure_segment")))


_CUBE_KEYS = ("contract", "tenure_segment", "internet_service")


def churn_rate_cube(clean: DataFrame) -> DataFrame:
    """Churn rates with every subtotal over contract, tenure band and internet service.

    ``by_<key>`` tells whether a row is grouped on that key; an unchosen key is
    NULL, while a chosen key may itself be NULL.
    """
    groups = clean.groupBy(*_CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(churned(), 1).otherwise(0)).alias("_churned"))
    cube = groups.cube(*_CUBE_KEYS).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("customers"),
        F.sum("_churned").cast("bigint").alias("churned"),
        *[F.grouping(k).alias(f"_g_{k}") for k in _CUBE_KEYS],
    )
    flags = [(F.col(f"_g_{k}") == 0).alias(f"by_{k}") for k in _CUBE_KEYS]
    return cube.select(*flags, *_CUBE_KEYS, "customers", "churned",
                       exact_pct(F.col("churned"), F.col("customers")).alias("churn_rate"))


def addon_count(addons=ADDONS) -> Column:
    """How many of the add-on services a row holds (exactly 'Yes')."""
    total = F.lit(0)
    for a in addons:
        total = total + F.when(F.col(a) == "Yes", 1).otherwise(0)
    return total.cast("int")


def addon_count_churn(clean: DataFrame) -> DataFrame:
    """Churn rate by number of add-on services held, fewest first."""
    rates = outcome_rate(clean.withColumn("addons", addon_count()), churned(), ["addons"])
    return rates.select("addons", "customers", "churned", "churn_rate").orderBy("addons")


def tenure_month(tenure: Column | None = None) -> Column:
    """Whole months of tenure (floor), NULL for NULL or negative tenure."""
    tenure = F.col("tenure") if tenure is None else tenure
    return F.when(tenure >= 0, F.floor(tenure).cast("int"))


def churn_by_tenure_month(clean: DataFrame) -> DataFrame:
    """Customers and churn rate per whole month of tenure."""
    rates = outcome_rate(clean.withColumn("tenure_month", tenure_month()), churned(),
                         ["tenure_month"])
    return rates.orderBy(F.asc_nulls_first("tenure_month"))


def charge_band(width: int = 20) -> Column:
    """monthly_charges rounded down to a multiple of ``width``, as money."""
    step = F.lit(width).cast(MONEY)
    return (F.floor(F.col("monthly_charges") / step) * step).cast(MONEY)


def churn_by_charge_band(clean: DataFrame, width: int = 20) -> DataFrame:
    """Churn rate and lost monthly revenue per monthly-charge band."""
    banded = clean.withColumn("band_from", charge_band(width))
    agg = banded.groupBy("band_from").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.when(churned(), 1).otherwise(0)).cast("bigint").alias("churned"),
        F.sum(F.when(churned(), F.col("monthly_charges"))).alias("_lost"),
    )
    return (agg.select(
        "band_from", "customers", "churned",
        exact_pct(F.col("churned"), F.col("customers")).alias("churn_rate"),
        F.coalesce(F.col("_lost"), F.lit(0)).cast(REPORT).alias("monthly_revenue_lost"))
        .orderBy(F.asc_nulls_first("band_from")))


def retention_curve(clean: DataFrame) -> DataFrame:
    """Share of customers still retained after each whole month of tenure.

    A product-limit (Kaplan-Meier style) estimate from tenure and the churn
    label: per month t, at_risk counts rows with at least t whole months and
    churned those that churned in month t.  The input is aggregated to one row
    per month before the months are laid out, so only a few dozen rows meet in
    the final window however large the table is.
    """
    return retention_curves(clean, ())


def retention_curve_by_contract(clean: DataFrame) -> DataFrame:
    """The tenure retention curve of each contract type separately.

    Month-to-month customers can leave any month while annual contracts bind
    them for a year or two, so one curve over everybody mixes very different
    shapes; per contract each curve runs from month 0 to the contract's longest
    tenure.
    """
    return retention_curves(clean, ("contract",))


def retention_curves(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Product-limit retention curves, one per group of ``keys`` (one curve with no keys).

    Rows are counted per (group, month) first, so the windows that lay out the
    curves see one row per group and month, not one per customer.  A NULL key
    is a group of its own.
    """
    keys = list(keys)
    months = clean.where(F.col("tenure") >= 0).select(
        *keys, F.floor("tenure").cast("int").alias("m"), churned().alias("_c"))
    per_month = months.groupBy(*keys, "m").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("_c"), 1).otherwise(0)).cast("bigint").alias("_churned"))
    span = per_month.groupBy(*keys).agg(F.max("m").alias("_max"))
    grid = span.where(F.col("_max").isNotNull()).select(
        *keys, F.explode(F.sequence(F.lit(0), F.col("_max"))).alias("tenure_month"))
    g, p = grid.alias("g"), per_month.alias("p")
    on = F.col("g.tenure_month") == F.col("p.m")
    for k in keys:
        on = on & F.col(f"g.{k}").eqNullSafe(F.col(f"p.{k}"))
    joined = g.join(p, on, "left").select(*[F.col(f"g.{k}").alias(k) for k in keys],
                                          "g.tenure_month", "p._n", "p._churned")
    later = (Window.partitionBy(*keys).orderBy(F.desc("tenure_month"))
             .rowsBetween(Window.unboundedPreceding, 0))
    upto = (Window.partitionBy(*keys).orderBy("tenure_month")
            .rowsBetween(Window.unboundedPreceding, 0))
    curve = joined.select(
        *keys, "tenure_month",
        F.coalesce(F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(later), F.lit(0))
        .cast("bigint").alias("at_risk"),
        F.coalesce(F.col("_churned"), F.lit(0)).cast("bigint").alias("churned"),
    )
    factor = F.lit(1.0) - F.col("churned") / F.col("at_risk")
    curve = curve.withColumn("_f", factor)
    zero_seen = F.max(F.when(F.col("_f") <= 0, 1).otherwise(0)).over(upto)
    log_sum = F.sum(F.when(F.col("_f") > 0, F.log(F.col("_f"))).otherwise(0.0)).over(upto)
    share = F.when(zero_seen == 1, F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.exp(log_sum)))
    return (curve.select(*keys, "tenure_month", "at_risk", "churned",
                         share.alias("retained_share"))
            .orderBy(*[F.asc_nulls_first(k) for k in keys], "tenure_month"))


def churn_by_payment_within_contract(clean: DataFrame) -> DataFrame:
    """Churn rate per payment method inside each contract type, against the contract's rate.

    Electronic-check payers churn most and are mostly on month-to-month
    contracts, so the one-way splits cannot tell the two effects apart.  Holding
    the contract fixed does: ``rate_vs_contract`` is the pair's churn rate minus
    that of its whole contract, in points.  The contract totals are summed over
    the few (contract, payment method) rows of one aggregation.
    """
    pairs = outcome_rate(clean, churned(), ["contract", "payment_method"])
    per_contract = Window.partitionBy("contract")
    contract_rate = exact_pct(F.sum("churned").over(per_contract),
                              F.sum("customers").over(per_contract))
    return (pairs.withColumn("contract_churn_rate", contract_rate)
            .select("contract", "payment_method", "customers", "churned", "churn_rate",
                    "contract_churn_rate",
                    (F.col("churn_rate") - F.col("contract_churn_rate")).cast(REPORT)
                    .alias("rate_vs_contract"))
            .orderBy(F.asc_nulls_first("contract"), F.desc("churn_rate"),
                     F.asc_nulls_first("payment_method")))


def revenue_at_risk_by_contract_internet(clean: DataFrame) -> DataFrame:
    """Revenue lost to churn by contract and internet type, largest share first.

    Gives exactly, in one row, figures such as the month-to-month fiber share of
    all lost revenue, which otherwise has to be added up from rounded per-band rows.
    """
    keys = ["contract", "internet_service"]
    return (loss_attribution(clean, churned(), keys, "monthly_charges")
            .orderBy(F.desc_nulls_last("pct_of_revenue_lost"),
                     *[F.asc_nulls_first(k) for k in keys]))


def contract_conversion_savings(clean: DataFrame) -> DataFrame:
    """Lost revenue that one-year contracts could recover, by tenure band and internet type.

    If month-to-month customers left at the one-year rate of their segment, this part of the
    revenue they took with them would have stayed. Exact for segments of up to five billion rows.
    """
    keys = ["tenure_segment", "internet_service"]
    monthly, yearly = F.col("contract") == "Month-to-month", F.col("contract") == "One year"
    whole = "decimal(19,0)"
    agg = clean.groupBy(*keys).agg(
        F.count_if(monthly).cast(whole).alias("m"), F.count_if(monthly & churned()).cast(whole).alias("m_left"),
        F.count_if(yearly).cast(whole).alias("y"), F.count_if(yearly & churned()).cast(whole).alias("y_left"),
        F.coalesce(F.sum(F.when(monthly & churned(), F.col("monthly_charges"))), F.lit(0).cast(MONEY)).alias("lost"),
        F.sum(F.when(churned(), F.col("monthly_charges"))).alias("all_lost"))
    # The total is taken over all segments, before those without a loss go.
    agg = agg.withColumn("total", F.sum("all_lost").over(Window.partitionBy())).where("m_left > 0")
    cents, total = ((F.col(c) * 100).cast("decimal(22,0)") for c in ("lost", "total"))
    of = F.col("y") * F.col("m_left")
    saved = cents * F.greatest(of - F.col("y_left") * F.col("m"), F.lit(0))
    return (agg.select(*keys, F.col("lost").cast(REPORT).alias("monthly_revenue_lost"),
                       exact_pct("m_left", "m").alias("monthly_churn_rate"),
                       exact_pct("y_left", "y").alias("one_year_churn_rate"),
                       exact_ratio(saved, of * 100, factor=1).alias("recoverable_revenue"),
                       exact_pct(saved, of * total).alias("pct_of_revenue_lost"))
            .orderBy(F.desc_nulls_last("recoverable_revenue"), *[F.asc_nulls_first(k) for k in keys]))


def churned_share_by_internet_type(clean: DataFrame) -> DataFrame:
    """Per internet type: churn rate, and its share of all churned customers and lost revenue."""
    agg = clean.groupBy("internet_service").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.when(churned(), 1).otherwise(0)).cast("bigint").alias("churned"),
        F.coalesce(F.sum(F.when(churned(), F.col("monthly_charges"))),
                   F.lit(0).cast(MONEY)).alias("_lost"))
    agg = with_shares(agg, {"pct_of_churned": "churned"})
    agg = with_shares(agg, {"pct_of_revenue_lost": "_lost"}, scale=2)
    return (agg.select("internet_service", "customers", "churned",
                       exact_pct(F.col("churned"), F.col("customers")).alias("churn_rate"),
                       "pct_of_churned",
                       F.col("_lost").cast(REPORT).alias("monthly_revenue_lost"),
                       "pct_of_revenue_lost")
            .orderBy(F.desc_nulls_last("pct_of_churned"), F.asc_nulls_first("internet_service")))


# Ties between a subscriber's latest rows are settled by these columns first. Reports that
# need no others may read these alone and still see the row that every other job picks.
TIE_COLUMNS = ("churn", "contract", "monthly_charges", "internet_service", "payment_method",
               "online_security", "streaming_tv", "streaming_movies", "tenure_segment")


def latest_rows(clean: DataFrame, key: str = "subscriber_id",
                order: str = "extracted_at") -> DataFrame:
    """Per ``key``, the row with the latest ``order`` value.

    Ties go to the greatest row, comparing TIE_COLUMNS and then the others in order, so
    the pick is the same on every run.  The maximum of (order, row) combines map-side, so
    a key delivered many times costs one row per partition in the shuffle.
    """
    cols = [c for c in TIE_COLUMNS if c in clean.columns]
    cols += [c for c in clean.columns if c not in TIE_COLUMNS]
    picked = clean.groupBy(key).agg(
        F.max(F.struct(F.col(order).alias("_order"), F.struct(*cols).alias("_row"))).alias("_pick"))
    # The key itself, not its copy in the row: Spark then knows the rows are dealt out by it.
    return picked.select(*[F.col(key) if c == key else F.col(f"_pick._row.{c}").alias(c)
                           for c in clean.columns])


def retention_target_list(clean: DataFrame) -> DataFrame:
    """Retained first-year month-to-month internet subscribers, highest charge first."""
    latest = latest_rows(clean)
    keep = (~churned_flag(F.col("churn"))
            & (F.col("contract") == "Month-to-month")
            & F.col("internet_service").isin("DSL", "Fiber optic")
            & (F.col("tenure_segment") == "New (Less than 1 year)"))
    return (latest.where(keep)
            .select("subscriber_id", "customer_code", "account_id", "internet_service",
                    "tenure", "monthly_charges")
            .orderBy(F.desc_nulls_last("monthly_charges"), F.asc("subscriber_id")))


__all__ = [
    "ATTRIBUTES",
    "addon_count_churn",
    "band_order",
    "churn_by_attribute",
    "churn_by_charge_band",
    "churn_by_contract_tenure",
    "churn_by_tenure_month",
    "churn_rate_cube",
    "churned_share_by_internet_type",
    "contract_conversion_savings",
    "latest_rows",
    "churn_by_payment_within_contract",
    "retention_curve",
    "retention_curve_by_contract",
    "retention_curves",
    "retention_target_list",
    "revenue_at_risk_by_contract_internet",
]
