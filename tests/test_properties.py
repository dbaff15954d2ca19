"""Invariants that hold between reports on any input."""

from __future__ import annotations

from decimal import Decimal

import pytest

from churnlens import jobs
from churnlens.plans import accounts, breakdowns, reports


@pytest.fixture(scope="module")
def clean(spark, odd):
    frame = jobs.cleaned(spark, odd).cache()
    yield frame
    frame.unpersist()


def _total(df, col):
    return sum((r[col] or 0) for r in df.collect())


def test_group_counts_add_up_to_all_rows(clean):
    n = clean.count()
    for report in (reports.customer_distribution, reports.segment_profile,
                   reports.churn_by_contract, reports.churn_by_senior, reports.churn_by_tenure,
                   reports.churn_by_payment, reports.revenue_impact, reports.addon_churn,
                   breakdowns.churn_by_tenure_month, breakdowns.addon_count_churn,
                   breakdowns.churn_by_charge_band):
        assert _total(report(clean), "customers") == n, report.__name__


def test_churned_counts_add_up_to_the_overall_count(clean):
    churned = reports.churn_rate_overall(clean).first()["churned"]
    for report in (reports.churn_by_contract, reports.churn_by_senior, reports.churn_by_tenure,
                   reports.churn_by_payment, reports.revenue_at_risk,
                   breakdowns.churn_by_contract_tenure):
        assert _total(report(clean), "churned") == churned, report.__name__
    assert _total(accounts.churn_by_account_size(clean), "churned") == churned
    assert _total(accounts.revenue_at_risk_by_account(clean), "churned") == churned


def test_lost_revenue_adds_up_to_the_churned_total(clean):
    churned_total = [r for r in reports.revenue_impact(clean).collect() if r["churn"] == "Yes"][0]
    lost = _total(reports.revenue_at_risk(clean), "monthly_revenue_lost")
    assert lost == churned_total["total_monthly_charges"]


def test_unfiltered_shares_add_up_to_a_hundred(clean):
    for report, col in ((reports.customer_distribution, "pct_of_customers"),
                        (reports.revenue_impact, "pct_of_revenue"),
                        (reports.revenue_at_risk, "pct_of_revenue_lost"),
                        (reports.addon_churn, "streaming_tv_pct")):
        rows = report(clean).collect()
        total = sum(r[col] for r in rows)
        assert abs(total - Decimal(100)) <= Decimal("0.005") * len(rows), report.__name__


def test_every_attribute_covers_every_row(clean):
    n = clean.count()
    per_attribute = {}
    for r in breakdowns.churn_by_attribute(clean).collect():
        per_attribute[r["attribute"]] = per_attribute.get(r["attribute"], 0) + r["customers"]
    assert set(per_attribute) == set(breakdowns.ATTRIBUTES)
    assert set(per_attribute.values()) == {n}


def test_cube_grand_total_and_subtotals(clean):
    rows = breakdowns.churn_rate_cube(clean).collect()
    n = clean.count()
    grand = [r for r in rows if not (r["by_contract"] or r["by_tenure_segment"] or r["by_internet_service"])]
    assert len(grand) == 1 and grand[0]["customers"] == n
    by_contract = [r for r in rows if r["by_contract"] and not r["by_tenure_segment"]
                   and not r["by_internet_service"]]
    assert sum(r["customers"] for r in by_contract) == n


def test_repartitioning_changes_nothing(clean):
    shuffled = clean.repartition(13, "customer_code")
    for report in (reports.high_risk_segments, reports.segment_profile, reports.charge_premium,
                   breakdowns.retention_curve):
        assert report(clean).collect() == report(shuffled).collect(), report.__name__


def test_retention_curve_never_rises(clean):
    shares = [r["retained_share"] for r in breakdowns.retention_curve(clean).collect()]
    assert shares and all(0.0 <= s <= 1.0 for s in shares)
    assert all(a >= b for a, b in zip(shares, shares[1:]))


def test_top_accounts_are_the_largest_losses(clean):
    top = accounts.top_accounts_by_lost_revenue(clean).collect()
    every = sorted((r for r in accounts.revenue_at_risk_by_account(clean).collect()
                    if r["account_id"] is not None),
                   key=lambda r: (-r["monthly_revenue_lost"], r["account_id"]))
    assert [r["account_id"] for r in top] == [r["account_id"] for r in every[:20]]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
