"""The fifteen reports on a hand-made 14-row extract with known answers."""

from __future__ import annotations

import pytest

from churnlens.plans import reports
from churnlens.plans.cleaning import clean_subscribers
from fixtures import GOLDEN_CSV, as_text, expected, extract_frame

GOLDEN = {
    "churn_rate_overall": ("""
customers,churned,churn_rate
14,6,42.86""", True),
    "churn_ratio": ("""
churn_ratio
75.00""", True),
    "customer_distribution": ("""
contract,gender,senior_status,customers,pct_of_customers
Month-to-month,Female,Non-Senior,3,21.43
Month-to-month,Male,Senior,2,14.29
One year,Male,Non-Senior,2,14.29
Two year,Male,Non-Senior,2,14.29
Month-to-month,Female,Senior,1,7.14
Month-to-month,Male,Non-Senior,1,7.14
One year,Female,Non-Senior,1,7.14
One year,Female,Senior,1,7.14
Two year,Female,Non-Senior,1,7.14""", True),
    "segment_profile": ("""
contract,gender,senior_status,customers,pct_of_customers,avg_tenure,avg_monthly_charges,total_monthly_charges
Two year,Female,Non-Senior,1,7.14,0.00,52.50,52.50
Month-to-month,Male,Senior,2,14.29,6.50,80.01,160.01
Month-to-month,Female,Non-Senior,3,21.43,7.33,40.18,120.55
One year,Male,Non-Senior,2,14.29,21.50,55.00,109.99
One year,Female,Non-Senior,1,7.14,24.00,20.00,20.00
Month-to-month,Male,Non-Senior,1,7.14,30.00,80.20,80.20
One year,Female,Senior,1,7.14,48.00,35.10,35.10
Month-to-month,Female,Senior,1,7.14,60.00,95.00,95.00
Two year,Male,Non-Senior,2,14.29,60.50,64.85,129.70""", True),
    "churn_by_contract": ("""
contract,customers,churned,churn_rate
Month-to-month,7,5,71.43
One year,4,1,25.00
Two year,3,0,0.00""", True),
    "churn_by_senior": ("""
senior_status,customers,churned,churn_rate
Senior,4,3,75.00
Non-Senior,10,3,30.00""", True),
    "churn_by_tenure": ("""
tenure_segment,customers,churned,churn_rate
New (Less than 1 year),5,3,60.00
Established (1 - 2 years),3,1,33.33
Loyal (2 - 4 years),3,1,33.33
Champion (Greater than 4 years),3,1,33.33""", True),
    "churn_by_payment": ("""
payment_method,customers,churned,churn_rate
Electronic Check,4,3,75.00
Cash,3,1,33.33
Transfer,3,1,33.33
Card,4,1,25.00""", True),
    "revenue_impact": ("""
churn_status,customers,avg_monthly_charges,total_monthly_charges,annualized_charges,pct_of_revenue
Retained,8,47.88,383.05,4596.60,47.70
Churned,6,70.00,420.00,5040.00,52.30""", False),
    "charge_premium": ("""
churn_status,customers,pct_of_customers,avg_monthly_charges,pct_above_lowest
Retained,8,57.14,47.88,0.00
Churned,6,42.86,70.00,46.20""", True),
    "revenue_at_risk": ("""
contract,tenure_segment,churned,monthly_revenue_lost,pct_of_revenue_lost,avg_monthly_charges
Month-to-month,New (Less than 1 year),3,179.76,42.80,59.92
One year,Loyal (2 - 4 years),1,99.99,23.81,99.99
Month-to-month,Champion (Greater than 4 years),1,95.00,22.62,95.00
Month-to-month,Established (1 - 2 years),1,45.25,10.77,45.25""", True),
    "addon_churn": ("""
churn_status,customers,pct_of_customers,streaming_tv_count,streaming_tv_pct,streaming_movies_count,streaming_movies_pct,online_security_count,online_security_pct
Retained,8,57.14,2,33.33,2,40.00,3,75.00
Churned,6,42.86,4,66.67,3,60.00,1,25.00""", False),
    "service_bundle_churn": ("""
churn_status,customers,pct_of_customers,phone_only_count,phone_only_pct,internet_only_count,internet_only_pct,both_count,both_pct
Retained,8,57.14,2,66.67,1,50.00,4,50.00
Churned,6,42.86,1,33.33,1,50.00,4,50.00""", False),
    "internet_type_churn": ("""
churn_status,customers,pct_of_customers,dsl_count,dsl_pct,fiber_count,fiber_pct,no_internet_count,no_internet_pct
Retained,8,57.14,3,75.00,2,33.33,3,75.00
Churned,6,42.86,1,25.00,4,66.67,1,25.00""", False),
    "high_risk_segments": ("""
contract,tenure_segment,internet_service,churned,monthly_revenue_lost,pct_of_revenue_lost,avg_monthly_charges
Month-to-month,New (Less than 1 year),Fiber optic,2,160.01,38.10,80.01
Month-to-month,Champion (Greater than 4 years),Fiber optic,1,95.00,22.62,95.00
Month-to-month,Established (1 - 2 years),DSL,1,45.25,10.77,45.25""", True),
}


@pytest.fixture(scope="module")
def golden(spark):
    return clean_subscribers(extract_frame(spark, GOLDEN_CSV))


@pytest.mark.parametrize("name", sorted(GOLDEN))
def test_golden_report(golden, name):
    block, ordered = GOLDEN[name]
    want = expected(block)
    columns = block.strip().splitlines()[0].split(",")
    got = as_text(reports.REPORTS[name](golden).collect(), columns)
    if not ordered:
        got, want = sorted(got), sorted(want)
    assert got == want


def test_golden_cleaning_keeps_every_row_and_fills_the_missing_total(golden):
    rows = {r["subscriber_id"]: r for r in golden.collect()}
    assert len(rows) == 14
    assert str(rows[1]["total_charges"]) == "0.00"
    assert rows[1]["tenure_segment"] == "New (Less than 1 year)"
    assert rows[13]["tenure_segment"] == "Champion (Greater than 4 years)"
    assert rows[4]["tenure_segment"] == "Established (1 - 2 years)"
