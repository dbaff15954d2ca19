"""Hazard effects and change paths against direct calculations on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from churnlens.plans import departures, hazards
from churnlens.plans.lifetime import subscriber_lifetime_value

SCHEMA = ("tenure double, churn string, contract string, internet_service string, payment_method string, "
          "online_security string, streaming_tv string, streaming_movies string, senior_citizen int")


def made_customers(n=600, seed=4):
    """Made-up customers, of whom those on one-year contracts leave a third as often each month."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        row = [rng.choice(["Month-to-month", "One year", None]), rng.choice(["DSL", "Fiber optic", "No"]),
               rng.choice(["Electronic check", "Mailed check"]), *(rng.choice(["Yes", "No", None]) for _ in range(3)), rng.choice([0, 1, None])]
        rate, until = 0.09 / (3 if row[0] == "One year" else 1), rng.randrange(5, 40)
        month = next((m for m in range(until) if rng.random() < rate), None)
        rows.append((float(until) if month is None else month + 0.5, "No" if month is None else "Yes", *row))
    return rows + [(-1.0, "Yes", *rows[0][2:]), (None, "Yes", *rows[0][2:])]


def direct_fit(rows):
    """Newton's method over one line per customer, for the indicators that vary."""
    at = {a: i for i, a in enumerate(column.split()[0] for column in SCHEMA.split(", "))}
    rows = [r for r in rows if r[0] is not None and r[0] >= 0]
    x = np.array([[str(r[at[a]]) == v for a, v in hazards.INDICATORS] for r in rows], float)
    used = [i for i in range(x.shape[1]) if np.ptp(x[:, i])]
    x, m, left = x[:, used], np.array([math.floor(r[0]) for r in rows]), np.array([r[1] == "Yes" for r in rows])
    b = np.zeros(len(used))
    for _ in range(30):
        slope, curve, w = np.zeros(len(b)), np.zeros((len(b), len(b))), np.exp(x @ b)
        for i in np.flatnonzero(left):
            there = m >= m[i]
            p = w[there] / w[there].sum()
            mean = p @ x[there]
            slope += x[i] - mean
            curve += (x[there] * p[:, None]).T @ x[there] - np.outer(mean, mean)
        b = b + np.linalg.solve(curve, slope)
    error = np.sqrt(np.diag(np.linalg.inv(curve)))
    found = {hazards.INDICATORS[k]: (b[i], error[i]) for i, k in enumerate(used)}
    return [(*k, *(None,) * 3) if k not in found else (*k, *(math.exp(found[k][0] + z * found[k][1]) for z in (0, -1.96, 1.96))) for k in hazards.INDICATORS]


def test_effects_match_a_direct_fit(spark, scratch_dir):
    rows = made_customers()
    got = hazards.churn_hazard_effects(spark.createDataFrame(rows, SCHEMA), scratch_dir).collect()
    for mine, direct in zip(got, direct_fit(rows), strict=True):
        assert tuple(mine)[:2] == direct[:2]
        assert tuple(mine)[2:] == (pytest.approx(direct[2:], rel=1e-6) if direct[2] else direct[2:])
    one_year = next(r for r in got if r.value == "One year")
    assert one_year.ratio_low < 1 / 3 < one_year.ratio_high  # the planted effect
    assert next(r for r in got if r.value == "Two year").hazard_ratio is None


def test_no_single_effect_gives_null(spark, scratch_dir):
    twins = [(float(i), "Yes" if i % 2 else "No", "One year" if i % 3 else "x", "No" if i % 3 else "DSL", "x", *["x"] * 3, 0) for i in range(40)]
    safe = [(float(i), "No" if i % 3 else "Yes", "One year" if i % 3 else "x", "DSL", "x", *["x"] * 3, 0) for i in range(40)]
    for rows in (twins, safe, twins[:0]):
        got = hazards.churn_hazard_effects(spark.createDataFrame(rows, SCHEMA), scratch_dir).collect()
        assert len(got) == 9 and all(r.hazard_ratio is None for r in got)


def test_value_month_by_month(spark):
    now = dt.datetime(2026, 6, 30)
    rows = [(i, now, churn, "a", charge, None, None, None, None, None, None, tenure)
            for i, (tenure, churn, charge) in enumerate([(0.0, "No", 10), (0.5, "Yes", 10), (1.0, "No", None), (2.0, "Yes", 10), (2.0, None, 20), (-1.0, "No", 10), (None, "No", 10)])]
    schema = ("subscriber_id long, extracted_at timestamp, churn string, contract string, monthly_charges int, internet_service string, payment_method string, "
              "online_security string, streaming_tv string, streaming_movies string, tenure_segment string, tenure double")
    got = {r.subscriber_id: tuple(r)[1:] for r in subscriber_lifetime_value(spark.createDataFrame(rows, schema)).collect()}
    rates = {0: 1 / 5, 1: 0.0, 2: 1 / 2}
    later = 2 / (1 + 1 + 2 + 3 + 3)
    for subscriber, month, charge in ((0, 0, 10), (2, 1, None), (4, 2, 20)):
        stays, months, value = 1.0, 0.0, 0.0
        for j in range(1, 37):
            stays *= 1 - rates.get(month + j - 1, later)
            months, value = months + stays, value + stays / 1.01**j
        months_got, value_got = got.pop(subscriber)
        assert months_got == pytest.approx(months)
        assert value_got == (charge and pytest.approx(charge * value))
    assert not got


BASE = "subscriber_id long, extracted_at timestamp, churn string, contract string, monthly_charges decimal(12,2), internet_service string, payment_method string, online_security string, streaming_tv string, streaming_movies string, tenure_segment string, account_id long"
CHANGES = "change_id long, subscriber_id long, field string, new_value string, changed_at timestamp, arrived_at timestamp, channel string"
START = dt.datetime(2026, 7, 1)


def made_feed(spark, people=60, seed=1):
    """Made-up subscribers of a few accounts and their changes, many at the same moment, some sent twice."""
    rng = random.Random(seed)
    base = [(i, START, rng.choice(["No", "No", None, "Yes"]), "a", Decimal(10), *[None] * 6, rng.choice([1, 1, 1, 1, 2, 3, None])) for i in range(people)]
    changes = []
    for n in range(people * 5):
        field, value = rng.choice([("churn", "Yes"), ("churn", "no "), ("contract", "b"), ("contract", "c"), ("streaming_tv", None), ("monthly_charges", str(rng.randrange(8, 13))), ("monthly_charges", "?")])
        when = START + dt.timedelta(days=rng.randrange(-3, 120))
        changes += [(n, rng.randrange(people + 3), field, value, when, when, None)] * rng.choice([1, 1, 2])
    return spark.createDataFrame(base, BASE), spark.createDataFrame(changes, CHANGES), base, changes


def direct_people(base, changes):
    """Per watched subscriber: when it left or was last seen, whether it left, and its steps before."""
    start = {b[0]: b for b in base}
    used = sorted({c[4:5] + c[:4] for c in changes if c[1] in start and c[4] > START and not (c[2] == "monthly_charges" and c[3] == "?")}, key=lambda c: c[:2])
    end = max(c[0] for c in used)
    out = {}
    for i, b in start.items():
        if b[2] == "Yes":
            continue
        own = [c for c in used if c[2] == i]
        final = {c[0]: c[4].strip() for c in own if c[3] == "churn"}  # the largest id of each moment
        left = min((at for at, v in final.items() if v == "Yes"), default=None)
        steps, charge = [], 10
        for at, _, _, field, value in own:
            if field == "churn" or left and at >= left:
                continue
            if field == "monthly_charges":
                step = "up" if int(value) > charge else "down" if int(value) < charge else None
                charge = int(value)
            else:
                step = value
            if step:
                steps.append((at, f"{field}={step}"))
        out[i] = (left or end, left is not None, steps, b[-1])
    return out


def test_paths_match_a_search_over_all_sequences(spark, scratch_dir):
    clean, changes, base, feed = made_feed(spark)
    people, found = direct_people(base, feed), {}
    for until, left, steps, _ in people.values():
        done = {}
        for n in range(len(steps) + 1):
            for chosen in itertools.combinations(steps, n):
                path, at = " > ".join(s for _, s in chosen), chosen[-1][0] if chosen else START
                done[path] = min(at, done.get(path, at))
        for path, at in done.items():
            n = found.setdefault(path, [0, 0, 0.0])
            n[0] += left
            n[1] += 1
            n[2] += max(0.0, (until - at) / dt.timedelta(days=1))
    want = {path: (a, b, 1000 * a / d if d else None) for path, (a, b, d) in found.items() if a >= 2}
    got = {r.path: tuple(r)[1:] for r in departures.change_paths_before_churn(clean, changes, scratch_dir).collect()}
    assert got.keys() == want.keys() and any(" > " in path for path in got)
    for path, (leavers, subscribers, rate) in want.items():
        assert got[path] == (leavers, subscribers, rate and pytest.approx(rate))


@pytest.mark.parametrize("slice_days", [1 / 1440, 20, 1000])
def test_spread_matches_a_count_per_line(spark, scratch_dir, slice_days):
    clean, changes, base, feed = made_feed(spark, people=80, seed=7)
    people = direct_people(base, feed)
    hours, want = 24, {}
    for i, (until, left, _, account) in people.items():
        others = [p for p in people.values() if p[3] == account and p[1]]
        lines = sum(p[3] == account for p in people.values())
        if account is None or lines < 2:
            continue
        band = "10-999" if lines >= 10 else "4-9" if lines >= 4 else str(lines)
        at = START
        while at <= until:  # moments fall on whole days, so a day is exposed as a whole or not at all
            exposed = any(p[0] < at + dt.timedelta(hours=12) <= p[0] + dt.timedelta(days=30) for p in others)
            if at == until:
                if left:
                    exposed = any(p[0] < at <= p[0] + dt.timedelta(days=30) for p in others)
                    want.setdefault((band, exposed), [0, 0])[1] += 1
            else:
                want.setdefault((band, exposed), [0, 0])[0] += 1
            at += dt.timedelta(hours=hours)
    rule = departures.Contagion(slice=int(slice_days * 24 * 3600 * 10**6))
    got = departures.account_churn_spread(clean, changes, scratch_dir, rule).collect()
    assert {(r.size_band, r.exposed): [r.subscriber_days, r.departures] for r in got} == want


def test_feeds_without_changes_or_subscribers(spark, scratch_dir):
    clean, changes, *_ = made_feed(spark)
    quiet = departures.change_paths_before_churn(clean, changes.limit(0), scratch_dir)
    assert quiet.count() == 0
    assert departures.account_churn_spread(clean, changes.limit(0), scratch_dir).count() == 0
    assert departures.change_paths_before_churn(clean.limit(0), changes, scratch_dir).count() == 0
    assert departures.account_churn_spread(clean.limit(0), changes, scratch_dir).count() == 0
