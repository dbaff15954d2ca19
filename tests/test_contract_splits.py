"""Per-contract splits: payment methods within a contract, retention curves per contract."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from churnlens.plans.breakdowns import churn_by_payment_within_contract, retention_curve_by_contract

SCHEMA = StructType([
    StructField("contract", StringType()),
    StructField("payment_method", StringType()),
    StructField("tenure", DoubleType()),
    StructField("churn", StringType()),
])


def test_payment_rates_are_set_against_their_own_contract(spark):
    rows = [("M", "E", 1.0, "Yes"), ("M", "E", 2.0, "No"), ("M", "B", 3.0, "No"),
            ("M", None, 4.0, "Yes"), ("T", "E", 5.0, "No"), ("T", "E", 6.0, None)]
    got = [tuple(r) for r in churn_by_payment_within_contract(
        spark.createDataFrame(rows, SCHEMA)).collect()]
    d = Decimal
    assert got == [
        ("M", None, 1, 1, d("100.00"), d("50.00"), d("50.00")),
        ("M", "E", 2, 1, d("50.00"), d("50.00"), d("0.00")),
        ("M", "B", 1, 0, d("0.00"), d("50.00"), d("-50.00")),
        ("T", "E", 2, 0, d("0.00"), d("0.00"), d("0.00")),
    ]


def test_each_contract_has_its_own_curve_and_a_missing_contract_is_a_group(spark):
    # Negative and missing tenure leave the curve; 2.5 months counts as month 2.
    rows = [("A", None, 0.0, "Yes"), ("A", None, 1.0, "No"), ("A", None, 2.0, "Yes"),
            ("A", None, 2.5, "No"), ("A", None, -1.0, "Yes"), ("A", None, None, "Yes"),
            (None, None, 1.0, "Yes")]
    got = [(r.contract, r.tenure_month, r.at_risk, r.churned, r.retained_share)
           for r in retention_curve_by_contract(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert [g[:4] for g in got] == [
        (None, 0, 1, 0), (None, 1, 1, 1),
        ("A", 0, 4, 1), ("A", 1, 3, 0), ("A", 2, 2, 1),
    ]
    assert [g[4] for g in got] == pytest.approx([1.0, 0.0, 0.75, 0.75, 0.375])


def test_curves_match_a_direct_count_per_contract(spark, sf0001):
    from churnlens import jobs

    clean = jobs.cleaned(spark, sf0001).select("contract", "tenure", "churn")
    rows = clean.collect()
    got = retention_curve_by_contract(clean).collect()
    for r in got:
        group = [x for x in rows if x.contract == r.contract
                 and x.tenure is not None and x.tenure >= 0]
        at_risk = sum(1 for x in group if int(x.tenure // 1) >= r.tenure_month)
        churned = sum(1 for x in group
                      if int(x.tenure // 1) == r.tenure_month and x.churn == "Yes")
        assert (r.at_risk, r.churned) == (at_risk, churned)
