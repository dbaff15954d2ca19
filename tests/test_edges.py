"""NULLs, out-of-band tenure, odd flags and degenerate inputs."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.functions.metrics import MONEY
from churnlens.plans import reports
from churnlens.plans.cleaning import clean_subscribers
from churnlens.sources.schemas import EXTRACT_SCHEMA, clean_schema
from fixtures import EDGE_CSV, GOLDEN_CSV, as_text, expected, extract_frame


@pytest.fixture(scope="module")
def edge(spark):
    return clean_subscribers(extract_frame(spark, EDGE_CSV))


def _check(df, block, ordered=True):
    columns = block.strip().splitlines()[0].split(",")
    got = as_text(df.collect(), columns)
    want = expected(block)
    if not ordered:
        got, want = sorted(got), sorted(want)
    assert got == want


def test_null_churn_counts_as_retained(edge):
    _check(reports.churn_ratio(edge), """
churn_ratio
100.00""")


def test_distribution_labels_only_one_as_senior_but_keeps_groups_apart(edge):
    _check(reports.customer_distribution(edge), """
contract,gender,senior_citizen,senior_status,customers,pct_of_customers
One year,Male,1,Senior,2,33.33
Month-to-month,Female,NULL,Non-Senior,1,16.67
Month-to-month,Female,0,Non-Senior,1,16.67
Month-to-month,Female,2,Non-Senior,1,16.67
Month-to-month,Male,0,Non-Senior,1,16.67""")


def test_senior_report_labels_only_zero_as_non_senior(edge):
    _check(reports.churn_by_senior(edge), """
senior_citizen,senior_status,customers,churned,churn_rate
NULL,Senior,1,1,100.00
0,Non-Senior,2,2,100.00
1,Senior,2,0,0.00
2,Senior,1,0,0.00""")


def test_tenure_outside_every_band_forms_the_first_group(edge):
    _check(reports.churn_by_tenure(edge), """
tenure_segment,customers,churned,churn_rate
NULL,4,2,50.00
New (Less than 1 year),2,1,50.00""")


def test_null_churn_is_a_second_retained_row_and_means_skip_null_charges(edge):
    _check(reports.revenue_impact(edge), """
churn,churn_status,customers,avg_monthly_charges,total_monthly_charges,annualized_charges,pct_of_revenue
NULL,Retained,1,10.00,10.00,120.00,7.14
No,Retained,2,30.00,30.00,360.00,21.43
Yes,Churned,3,50.00,100.00,1200.00,71.43""", ordered=False)


def test_empty_cohort_gives_null_share(edge):
    _check(reports.service_bundle_churn(edge), """
churn,churn_status,customers,pct_of_customers,phone_only_count,phone_only_pct,internet_only_count,internet_only_pct,both_count,both_pct
NULL,Retained,1,16.67,0,0.00,0,NULL,0,0.00
No,Retained,2,33.33,1,100.00,0,NULL,1,33.33
Yes,Churned,3,50.00,0,0.00,0,NULL,2,66.67""", ordered=False)


def test_flagship_filters_after_the_share(edge):
    _check(reports.high_risk_segments(edge), """
contract,tenure_segment,internet_service,churned,monthly_revenue_lost,pct_of_revenue_lost,avg_monthly_charges
Month-to-month,NULL,DSL,1,40.00,40.00,40.00
Month-to-month,New (Less than 1 year),Fiber optic,1,NULL,NULL,NULL""")


def test_empty_input(spark):
    empty = spark.createDataFrame([], clean_schema())
    assert [tuple(r) for r in reports.churn_rate_overall(empty).collect()] == [(0, None, None)]
    assert [tuple(r) for r in reports.churn_ratio(empty).collect()] == [(None,)]
    for name, report in reports.REPORTS.items():
        if name not in ("churn_rate_overall", "churn_ratio"):
            assert report(empty).count() == 0, name


def test_all_churned(spark):
    clean = clean_subscribers(extract_frame(spark, GOLDEN_CSV, churn_override="Yes"))
    assert str(reports.churn_rate_overall(clean).first()["churn_rate"]) == "100.00"
    assert reports.churn_ratio(clean).first()["churn_ratio"] is None
    assert str(reports.charge_premium(clean).first()["pct_above_lowest"]) == "0.00"


def _synthetic(spark, n, charge, churn="Yes"):
    base = spark.range(n).select(
        F.col("id").alias("subscriber_id"),
        F.lit(float(5)).alias("tenure"),
        F.lit(Decimal(charge)).cast(MONEY).alias("monthly_charges"),
        F.lit(churn).alias("churn"))
    cols = []
    for f in clean_schema().fields:
        cols.append(F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name))
    return base.select(*cols)


def test_money_beyond_ten_digits_does_not_overflow(spark):
    clean = _synthetic(spark, 2_000_000, "100.00")
    row = reports.revenue_impact(clean).first()
    assert str(row["total_monthly_charges"]) == "200000000.00"
    assert str(row["annualized_charges"]) == "2400000000.00"


def test_means_are_rounded_once(spark):
    clean = _synthetic(spark, 10_000, "0.01").unionByName(_synthetic(spark, 10_001, "0.00"))
    row = reports.revenue_impact(clean).first()
    assert str(row["avg_monthly_charges"]) == "0.00"


def test_percent_ties_round_half_up(spark):
    clean = (_synthetic(spark, 23, "1.00", "Yes")
             .unionByName(_synthetic(spark, 4000 - 23, "1.00", "No")))
    assert str(reports.churn_rate_overall(clean).first()["churn_rate"]) == "0.58"


def test_extract_schema_is_declared_text_for_numbers():
    types = {f.name: f.dataType.simpleString() for f in EXTRACT_SCHEMA.fields}
    assert types["tenure"] == types["monthly_charges"] == types["total_charges"] == "string"
