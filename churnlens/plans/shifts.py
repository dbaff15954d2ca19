"""Days on which the daily number of churn events changed for good."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.time import utc_date
from churnlens.plans.current_state import churn_events

_EQUAL = 1e-9  # sums that differ by less are equally good


def periods(events: np.ndarray) -> list[int]:
    """First days of the periods that explain daily counts best, for a price of 2 ln(days) each.

    A period of D days with E events is worth E ln(E / D). Among equally good cuts the one
    with fewest periods is taken, then the earliest cuts.
    """
    n = len(events)
    upto = np.concatenate(([0], np.cumsum(events))).astype(float)
    value, count, cut = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in range(n - 1, -1, -1):
        found, days = upto[start + 1:] - upto[start], np.arange(1, n - start + 1)
        worth = np.where(found > 0, found * np.log(np.maximum(found, 1) / days), 0.0) - 2 * np.log(n) + value[start + 1:]
        best = np.flatnonzero(worth >= worth.max() - _EQUAL * max(1.0, abs(worth.max())))
        pick = best[np.argmin(count[start + 1:][best])]  # the first of the least
        value[start], count[start], cut[start] = worth[pick], count[start + 1 + pick] + 1, start + 1 + pick
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(cut[at])
    return starts


def churn_level_shifts(changes: DataFrame) -> DataFrame:
    """Per shift: its day, and the events a day of the period before it and of its own.

    Events are counted per UTC day first, each change once, so the search sees one row for
    each day with events, however many there are. No events give no rows.
    """
    per_day = (churn_events(changes).select("change_id", utc_date("changed_at").alias("day"))
               .groupBy("day").agg(F.count_distinct("change_id").alias("events")))

    def search(days: pd.DataFrame) -> pd.DataFrame:
        first = min(days["day"])
        at = [(day - first).days for day in days["day"]]
        events = np.zeros(max(at) + 1, np.int64)
        events[at] = days["events"]
        starts = periods(events)
        rates = [events[a:b].mean() for a, b in zip(starts, [*starts[1:], len(events)])]
        rows = [(first + dt.timedelta(days=s), float(before), float(after)) for s, before, after in zip(starts[1:], rates, rates[1:])]
        return pd.DataFrame(rows, columns=["shift_day", "events_per_day_before", "events_per_day_after"])

    return (per_day.withColumn("feed", F.lit(1)).groupBy("feed").applyInPandas(search, "shift_day date, events_per_day_before double, events_per_day_after double")
            .orderBy("shift_day"))
