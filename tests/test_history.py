"""Histories, revenue bridges and the score backtest on small hand-made feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.plans import cleaning, history
from churnlens.sources.schemas import CHANGES_SCHEMA
from fixtures import GOLDEN_CSV, extract_frame


def day(month: int, n: int) -> dt.datetime:
    return dt.datetime(2026, month, n)


# Made up for the tests: subscriber 1 leaves, comes back dearer and leaves again; 5 gets a
# price cut and repeats its contract; 99 is unknown.
CHANGES = [
    (1, 1, "churn", "yes", day(7, 3)),
    (2, 1, "churn", "Yes", day(7, 9)),
    (3, 1, "churn", "No", day(8, 2)),
    (4, 1, "monthly_charges", "60.00", day(8, 2)),
    (4, 1, "monthly_charges", "60.00", day(8, 2)),
    (5, 1, "churn", "Yes", day(8, 20)),
    (6, 5, "monthly_charges", "15.00", day(8, 5)),
    (7, 5, "contract", "One year", day(9, 5)),
    (8, 5, "monthly_charges", "unknown", day(10, 5)),
    (9, 99, "churn", "Yes", day(7, 5)),
    (10, 8, "churn", "Yes", day(6, 1)),
]


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_subscribers(extract_frame(spark, GOLDEN_CSV)).cache()


@pytest.fixture(scope="module")
def changes(spark):
    rows = [(i, s, f, v, at, at, None) for i, s, f, v, at in CHANGES]
    return spark.createDataFrame(rows, CHANGES_SCHEMA)


def test_history_starts_a_version_only_where_something_changed(clean, changes):
    rows = history.subscriber_history(clean, changes).where("subscriber_id IN (1, 5)").orderBy("subscriber_id", "valid_from").collect()
    first, other = ([r for r in rows if r.subscriber_id == s] for s in (1, 5))
    assert [(r.valid_from, r.churn, r.monthly_charges) for r in first[1:]] == [
        (day(7, 3), "Yes", Decimal("52.50")), (day(8, 2), "No", Decimal("60.00")), (day(8, 20), "Yes", Decimal("60.00"))]
    assert [r.valid_to for r in first] == [r.valid_from for r in first[1:]] + [None]
    assert [r.monthly_charges for r in other] == [Decimal("20.00"), Decimal("15.00")]
    assert [r.is_current for r in other] == [False, True]


def test_revenue_is_lost_once_for_each_departure(clean, changes):
    rows = [tuple(r) for r in history.monthly_revenue_lost(clean, changes).collect()]
    assert rows == [(dt.date(2026, 7, 1), 1, Decimal("52.50")), (dt.date(2026, 8, 1), 1, Decimal("60.00"))]


def test_bridge_months_join_up(clean, changes):
    rows = history.monthly_revenue_bridge(clean, changes).collect()
    assert [r.month.month for r in rows] == [7, 8, 9]  # a charge that is no number applies to no month
    assert [(r.lost, r.regained, r.increases, r.decreases) for r in rows] == [
        (Decimal("52.50"), 0, 0, 0), (0, 0, 0, Decimal("5.00")), (0, 0, 0, 0)]
    paid = clean.where("churn = 'No'").agg(F.sum("monthly_charges")).first()[0]
    assert rows[0].opening_revenue == paid
    assert [r.closing_revenue for r in rows[:-1]] == [r.opening_revenue for r in rows[1:]]


def test_no_changes_give_one_version_each_and_no_months(clean, changes):
    none = changes.limit(0)
    assert history.subscriber_history(clean, none).where("is_current").count() == clean.count()
    assert history.monthly_revenue_bridge(clean, none).collect() == []
    assert history.subscriber_history(clean.limit(0), changes).collect() == []


def test_backtest_cuts_the_ranking_into_even_groups(clean, changes, scratch_dir):
    scores = clean.select("subscriber_id", (1 / F.col("subscriber_id")).alias("churn_probability"))
    rows = history.churn_score_backtest(clean, changes, scores, scratch_dir).collect()
    stayed = sorted(r.subscriber_id for r in clean.where("churn = 'No'").collect())
    assert [r.decile for r in rows] == list(range(1, len(stayed) + 1))[:10]
    assert sum(r.subscribers for r in rows) == len(stayed)
    assert [r.churned_later for r in rows] == [1] + [0] * (len(rows) - 1)  # only subscriber 1 left
    many = clean.where("subscriber_id = 5").crossJoin(clean.sparkSession.range(23).select(F.col("id").alias("n")))
    many = many.withColumn("subscriber_id", F.col("n")).drop("n")
    rows = history.churn_score_backtest(many, changes, many.selectExpr("subscriber_id", "0.5D AS churn_probability"), scratch_dir).collect()
    assert [r.subscribers for r in rows] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
