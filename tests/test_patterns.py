"""Level shifts against every possible cut, and planted effects in made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from churnlens.plans.notes import churn_note_terms
from churnlens.plans.services import matched_addon_effect
from churnlens.plans.shifts import churn_level_shifts, periods


def every_cut(events):
    """The best cut of all, judged in one go."""
    n, best = len(events), None
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [events[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
            worth = sum(sum(p) * math.log(sum(p) / len(p)) if sum(p) else 0.0 for p in parts) - 2 * len(parts) * math.log(n)
            key = (-round(worth, 7), k, cuts)
            best = min(best or key, key)
    return [0, *best[2]]


def test_periods_match_every_cut():
    rng = random.Random(2)
    for _ in range(60):
        events = [rng.choice([0, 1, 2, 30, 31]) for _ in range(rng.randrange(1, 11))]
        assert periods(events) == every_cut(events)
    assert periods([5, 0, 0, 5]) == every_cut([5, 0, 0, 5])


def test_shifts_are_found_and_steady_days_are_left_alone(spark):
    def feed(rates, copies=1):
        rows, at = [], dt.datetime(2026, 7, 1, 23, 59)
        for day, rate in enumerate(rates):
            for n in range(rate):
                rows += [(day * 1000 + n, 1, "churn", " YES" if n % 2 else "yes", at + dt.timedelta(days=day))] * copies
        return spark.createDataFrame(rows, "change_id long, subscriber_id long, field string, new_value string, changed_at timestamp")

    rng = random.Random(3)
    steady = [20 + rng.randrange(-4, 5) for _ in range(60)]
    assert churn_level_shifts(feed(steady)).count() == 0
    raised = steady[:30] + [0] + [x + 25 for x in steady[31:]]
    got = [tuple(r) for r in churn_level_shifts(feed(raised, copies=2)).collect()]
    assert [r[0] for r in got][-1] in (dt.date(2026, 7, 31), dt.date(2026, 8, 1))
    assert got[-1][2] == pytest.approx(sum(raised[31:]) / 29, rel=0.05)
    assert churn_level_shifts(feed(steady).limit(0)).count() == 0


def test_matching_recovers_a_planted_effect(spark):
    """Holders are mostly on two-year contracts; within each contract the add-on takes 10 points off."""
    rows = []
    for contract, base, holders, others in (("Two year", 20, 900, 100), ("Month-to-month", 60, 100, 900), ("One year", 50, 50, 0)):
        for has, n, rate in (("Yes", holders, base - 10), ("No", others, base)):
            rows += [(contract, None, "DSL", None, 0, has, "Yes" if i * 100 < rate * n else "No") for i in range(n)]
    clean = spark.createDataFrame(rows, "contract string, tenure_segment string, internet_service string, payment_method string, senior_citizen int, online_security string, churn string")
    row = matched_addon_effect(clean, ("online_security",)).first()
    assert (row.matched_holders, round(row.effect, 9)) == (1000, -10.0)
    nobody = matched_addon_effect(clean.limit(0), ("online_security",)).first()
    assert tuple(nobody) == ("online_security", 0, None, None, None, None)


def test_planted_words_come_first(spark, scratch_dir):
    rng = random.Random(5)
    rows = [("Yes" if leaves else "No", f"Call {rng.choice(['about', 'on'])} bill, {'ÄRGER' if leaves and i % 2 else 'Fine'}! fine fine") for i in range(400) for leaves in (False, True)]
    rows += [("Yes", "once"), ("Yes", "???"), (None, ""), ("Yes", None)]
    clean = spark.createDataFrame(rows, "churn string, agent_notes string")
    got = churn_note_terms(clean, scratch_dir).collect()
    assert (got[0].word, got[0].churned_notes, got[0].other_notes) == ("ärger", 200, 0)
    assert {r.word: r.churned_notes for r in got}["fine"] == 400
    assert churn_note_terms(clean.limit(0), scratch_dir).count() == 0
