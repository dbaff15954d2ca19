"""The fifteen churn and revenue analyses over cleaned subscriber rows.

Each function takes the cleaned, banded subscriber DataFrame (one row per
delivered row; copies count) and returns a small report DataFrame.  Only this
module knows the telecom column names and category values; the shapes come from
the generic operators.

Conventions shared by every report:

* churned means churn exactly 'Yes'; NULL and any other value are not churned;
* groups are taken on the raw values, NULL a value of its own, and labelled
  afterwards, so two raw values with one label stay two rows;
* percentages and means are exact and rounded half up once to 2 places;
* ordered reports sort on the reported value first, then on the group keys
  ascending with NULL first, so ties always come out in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.metrics import TENURE_DECIMAL, TENURE_SCALE, is_churned
from churnlens.operators.cohorts import cohort_split
from churnlens.operators.folding import folded
from churnlens.operators.rates import outcome_rate, outcome_ratio
from churnlens.operators.revenue import loss_attribution, premium_over_lowest, revenue_split
from churnlens.operators.segments import segment_summary
from churnlens.plans.cleaning import BAND_LABELS

def churned() -> Column:
    """True for rows whose churn is exactly 'Yes'."""
    return is_churned(F.col("churn"))


def churn_status(churn: Column | None = None) -> Column:
    """'Churned' for churn 'Yes', 'Retained' for anything else, NULL included."""
    churn = F.col("churn") if churn is None else churn
    return F.when(is_churned(churn), F.lit("Churned")).otherwise(F.lit("Retained"))


def senior_status_distribution() -> Column:
    """Senior label of the distribution reports: 'Senior' only for 1."""
    return F.when(F.col("senior_citizen") == 1, F.lit("Senior")).otherwise(F.lit("Non-Senior"))


def senior_status_rate() -> Column:
    """Senior label of the churn-by-senior report: 'Non-Senior' only for 0."""
    return F.when(F.col("senior_citizen") == 0, F.lit("Non-Senior")).otherwise(F.lit("Senior"))


def band_order(segment: Column | None = None) -> Column:
    """Report order of tenure bands: no band first, then the bands in tenure order."""
    segment = F.col("tenure_segment") if segment is None else segment
    expr = F.when(segment.isNull(), F.lit(0))
    for i, label in enumerate(BAND_LABELS, start=1):
        expr = expr.when(segment == label, F.lit(i))
    return expr.otherwise(F.lit(len(BAND_LABELS) + 1))


def _by_rate(df: DataFrame, key: str) -> DataFrame:
    return outcome_rate(df, churned(), [key]).orderBy(F.desc("churn_rate"), F.asc_nulls_first(key))


def churn_rate_overall(clean: DataFrame) -> DataFrame:
    """Customers, churned customers and churn rate over all rows; one row."""
    return outcome_rate(clean, churned())


def churn_ratio(clean: DataFrame) -> DataFrame:
    """Churned customers per hundred customers who did not churn; one row."""
    return outcome_ratio(clean, churned())


_DEMOGRAPHIC = ["contract", "gender", "senior_citizen"]


def customer_distribution(clean: DataFrame) -> DataFrame:
    """Size and share of each contract, gender and senior group, largest first."""
    seg = segment_summary(clean, _DEMOGRAPHIC)
    return (seg.select("contract", "gender", "senior_citizen",
                       senior_status_distribution().alias("senior_status"),
                       "customers", "pct_of_customers")
            .orderBy(F.desc("pct_of_customers"),
                     *[F.asc_nulls_first(k) for k in _DEMOGRAPHIC]))


def segment_profile(clean: DataFrame) -> DataFrame:
    """Demographic groups with mean tenure, mean and total charge; shortest tenure first."""
    seg = segment_summary(
        clean, _DEMOGRAPHIC,
        means={"avg_tenure": ("tenure", TENURE_SCALE, TENURE_DECIMAL),
               "avg_monthly_charges": ("monthly_charges", 2, None)},
        totals={"total_monthly_charges": "monthly_charges"},
    )
    return (seg.select("contract", "gender", "senior_citizen",
                       senior_status_distribution().alias("senior_status"),
                       "customers", "pct_of_customers", "avg_tenure",
                       "avg_monthly_charges", "total_monthly_charges")
            .orderBy(F.asc_nulls_first("avg_tenure"),
                     *[F.asc_nulls_first(k) for k in _DEMOGRAPHIC]))


def churn_by_contract(clean: DataFrame) -> DataFrame:
    """Churn rate within each contract type, highest first."""
    return _by_rate(clean, "contract")


def churn_by_senior(clean: DataFrame) -> DataFrame:
    """Churn rate by senior-citizen flag, highest first."""
    rates = outcome_rate(clean, churned(), ["senior_citizen"])
    return (rates.select("senior_citizen", senior_status_rate().alias("senior_status"),
                         "customers", "churned", "churn_rate")
            .orderBy(F.desc("churn_rate"), F.asc_nulls_first("senior_citizen")))


def churn_by_tenure(clean: DataFrame) -> DataFrame:
    """Churn rate within each tenure band, in band order, rows with no band first."""
    return (outcome_rate(clean, churned(), ["tenure_segment"])
            .orderBy(band_order(), F.asc_nulls_first("tenure_segment")))


def churn_by_payment(clean: DataFrame) -> DataFrame:
    """Churn rate by payment method, highest first."""
    return _by_rate(clean, "payment_method")


def revenue_impact(clean: DataFrame) -> DataFrame:
    """Churned against retained: mean, monthly and annualized charges, revenue share."""
    split = revenue_split(clean, ["churn"], "monthly_charges")
    return split.select("churn", churn_status().alias("churn_status"), "customers",
                        "avg_monthly_charges", "total_monthly_charges",
                        "annualized_charges", "pct_of_revenue")


def charge_premium(clean: DataFrame) -> DataFrame:
    """Each outcome's share of customers and how far its mean charge is above the lowest."""
    prem = premium_over_lowest(clean, ["churn"], "monthly_charges")
    return (prem.select("churn", churn_status().alias("churn_status"), "customers",
                        "pct_of_customers", "avg_monthly_charges", "pct_above_lowest")
            .orderBy(F.desc("churn_status"), F.asc_nulls_first("churn")))


def _loss_order(keys: list[str]) -> list[Column]:
    return [F.desc_nulls_last("pct_of_revenue_lost"), *[F.asc_nulls_first(k) for k in keys]]


def revenue_at_risk(clean: DataFrame) -> DataFrame:
    """Revenue lost to churn by contract and tenure band, largest share first."""
    keys = ["contract", "tenure_segment"]
    return loss_attribution(clean, churned(), keys, "monthly_charges").orderBy(*_loss_order(keys))


# Month-to-month customers with internet: the segment the revenue drill-down keeps.
def high_risk_focus() -> Column:
    """Contract 'Month-to-month' and internet service neither 'No' nor NULL."""
    return (F.col("contract") == "Month-to-month") & (F.col("internet_service") != "No")


def high_risk_segments(clean: DataFrame) -> DataFrame:
    """Lost revenue of month-to-month internet customers by band and internet type.

    Shares are of all revenue lost to churn, taken before the segment filter, so
    the rows shown need not add up to 100.
    """
    keys = ["contract", "tenure_segment", "internet_service"]
    return (loss_attribution(clean, churned(), keys, "monthly_charges", focus=high_risk_focus())
            .orderBy(*_loss_order(keys)))


def _cohort_report(clean: DataFrame, cohorts: dict[str, Column]) -> DataFrame:
    split = cohort_split(clean, ["churn"], cohorts)
    rest = [c for c in split.columns if c != "churn"]
    return split.select("churn", churn_status().alias("churn_status"), *rest)


def _yes(column: str) -> Column:
    return F.col(column) == "Yes"


def addon_churn(clean: DataFrame) -> DataFrame:
    """How holders of streaming TV, streaming movies and online security split by outcome."""
    return _cohort_report(clean, {
        "streaming_tv": _yes("streaming_tv"),
        "streaming_movies": _yes("streaming_movies"),
        "online_security": _yes("online_security"),
    })


def service_bundle_churn(clean: DataFrame) -> DataFrame:
    """How phone-only, internet-only and phone-plus-internet customers split by outcome."""
    phone = F.col("phone_service")
    internet = F.col("internet_service")
    return _cohort_report(clean, {
        "phone_only": (phone == "Yes") & (internet == "No"),
        "internet_only": (phone == "No") & (internet != "No"),
        "both": (phone == "Yes") & (internet != "No"),
    })


def internet_type_churn(clean: DataFrame) -> DataFrame:
    """How DSL, fiber and no-internet customers split by outcome."""
    internet = F.col("internet_service")
    return _cohort_report(clean, {
        "dsl": internet == "DSL",
        "fiber": internet == "Fiber optic",
        "no_internet": internet == "No",
    })


# Columns that the reports group, filter or label by, all with a handful of values.
REPORT_KEYS = ("contract", "gender", "senior_citizen", "tenure_segment", "payment_method", "churn", "phone_service",
               "internet_service", "streaming_tv", "streaming_movies", "online_security")


def report_facts(clean: DataFrame) -> DataFrame:
    """The cleaned rows folded by all report keys: every report gives the same on it as on the rows."""
    return folded(clean, REPORT_KEYS, {"tenure": TENURE_DECIMAL.simpleString(), "monthly_charges": None})


# The fifteen published analyses, by report name, in publishing order.
REPORTS = {
    "churn_rate_overall": churn_rate_overall,
    "churn_ratio": churn_ratio,
    "customer_distribution": customer_distribution,
    "segment_profile": segment_profile,
    "churn_by_contract": churn_by_contract,
    "churn_by_senior": churn_by_senior,
    "churn_by_tenure": churn_by_tenure,
    "churn_by_payment": churn_by_payment,
    "revenue_impact": revenue_impact,
    "charge_premium": charge_premium,
    "revenue_at_risk": revenue_at_risk,
    "addon_churn": addon_churn,
    "service_bundle_churn": service_bundle_churn,
    "internet_type_churn": internet_type_churn,
    "high_risk_segments": high_risk_segments,
}
