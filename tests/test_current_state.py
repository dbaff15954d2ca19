"""Merging the change feed into current subscriber state, on hand-made changes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.plans import current_state
from churnlens.plans.cleaning import clean_subscribers
from churnlens.sources.schemas import CHANGES_SCHEMA
from fixtures import GOLDEN_CSV, SNAPSHOT, extract_frame

T = SNAPSHOT


def _at(days: float) -> dt.datetime:
    return T + dt.timedelta(days=days)


# Made-up changes: (change_id, subscriber_id, field, new_value, changed_at, arrived_at)
CHANGES = [
    (1, 5, "contract", "Two year", _at(3), _at(3)),
    (2, 5, "contract", "Month-to-month", _at(2), _at(9)),        # arrives late, older: loses
    (3, 5, "contract", "One year", _at(3), _at(4)),              # same time, larger id: wins
    (3, 5, "contract", "One year", _at(3), _at(4)),              # re-sent copy
    (4, 7, "churn", " yes ", _at(1), _at(1)),                    # folded to 'Yes'
    (5, 7, "monthly_charges", "$12", _at(2), _at(2)),            # not a numeral: ignored
    (6, 7, "monthly_charges", "", _at(1), _at(1)),               # empty: sets NULL
    (7, 8, "payment_method", "Card", _at(-5), _at(1)),           # before the snapshot: stale
    (8, 99, "contract", "One year", _at(1), _at(1)),             # unknown subscriber
    (9, 10, "loyalty_tier", "gold", _at(1), _at(1)),             # unknown field
    (10, 11, "internet_service", None, _at(2), _at(2)),          # NULL value applies
    (11, 12, "monthly_charges", " 81.005 ", _at(2), _at(2)),     # rounded half up
]


def _changes(spark, rows):
    return spark.createDataFrame([r + ("app",) for r in rows], CHANGES_SCHEMA)


@pytest.fixture(scope="module")
def merged(spark):
    clean = clean_subscribers(extract_frame(spark, GOLDEN_CSV))
    changes = _changes(spark, CHANGES)
    return {r["subscriber_id"]: r for r in
            current_state.merge_subscriber_changes(clean, changes).collect()}


def test_one_row_per_base_subscriber(merged):
    assert sorted(merged) == list(range(1, 15))


def test_latest_effective_change_wins_and_ties_go_to_the_larger_id(merged):
    assert merged[5]["contract"] == "One year"
    assert merged[5]["last_changed_at"] == _at(3)


def test_values_are_cleaned_and_bad_charges_ignored(merged):
    assert merged[7]["churn"] == "Yes"
    assert merged[7]["monthly_charges"] is None
    assert merged[12]["monthly_charges"] == Decimal("81.01")


def test_stale_orphan_and_unknown_changes_do_nothing(merged):
    assert merged[8]["payment_method"] == "Card"
    assert merged[8]["last_changed_at"] is None
    assert merged[10]["last_changed_at"] is None


def test_null_value_is_applied(merged):
    assert merged[11]["internet_service"] is None
    assert merged[11]["last_changed_at"] == _at(2)


def test_untouched_columns_keep_base_values(merged):
    assert merged[5]["tenure"] == 24.0
    assert str(merged[5]["total_charges"]) == "480.00"
    assert merged[5]["tenure_segment"] == "Established (1 - 2 years)"


def test_applying_the_same_changes_twice_changes_nothing(spark):
    clean = clean_subscribers(extract_frame(spark, GOLDEN_CSV))
    changes = _changes(spark, CHANGES)
    once = current_state.merge_subscriber_changes(clean, changes)
    twice = current_state.merge_subscriber_changes(clean, changes.unionByName(changes))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_migration_counts_only_real_moves(spark):
    clean = clean_subscribers(extract_frame(spark, GOLDEN_CSV))
    changes = _changes(spark, CHANGES + [
        (12, 6, "contract", "Two year", _at(1), _at(1)),
        (13, 6, "contract", "One year", _at(2), _at(2)),            # back where it began
        (14, 9, "contract", "One year", _at(1), _at(1)),            # a real move
    ])
    rows = [tuple(r) for r in current_state.contract_migration_counts(clean, changes).collect()]
    assert rows == [("Month-to-month", "One year", 1)]


def test_a_merge_sorts_a_bounded_number_of_rows_in_a_task(spark):
    rows = spark.range(400).select((F.col("id") % 200).alias("subscriber_id"))
    dealt = current_state.for_sorting(rows, task_rows=2)
    assert dealt.rdd.getNumPartitions() == 200
    assert dealt.select("subscriber_id", F.spark_partition_id()).distinct().count() == 200
    assert current_state.for_sorting(rows, task_rows=400) is rows
