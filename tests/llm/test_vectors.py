"""Top-k search and hard negatives against a comparison of every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import negatives, scoring, topk

SCHEMA = "vec_id long, embedding array<float>, label int, score string, row int"


def made_rows(n=260, dims=6, seed=5):
    """Made-up vectors: many copies of one, ties, broken ones, and rows without an id or label."""
    rng = random.Random(seed)
    rows = [(i, [rng.randrange(-16, 17) / 16 for _ in range(dims)], rng.randrange(3), "x", 1) for i in range(n)]
    rows += [(n + i, [0.5] * dims, i % 2, "x", 1) for i in range(150)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [nan] * dims, [inf] + [0.0] * (dims - 1), [None] * dims, [], [0.25], [0.0] * dims, [-0.125] * dims]
    rows += [(1000 + 20 * i, v, 1, None, None) for i, v in enumerate(odd)]
    return rows + [(None, [0.5] * dims, 1, "x", 1), (1200, [0.5] * dims, None, "x", 1)]


def usable(rows, scale):
    good = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    return [(i, [math.floor(scale * x) for x in v], label) for i, v, label, *_ in rows if i is not None and good(v)]


def score(a, b):
    return sum(x * y for x, y in zip(a, b))


def brute_nearest(rows, every, k, scale):
    rows, out = usable(rows, scale), []
    for at, (i, v, _) in enumerate(rows):
        if i % every == 0:
            found = sorted((-score(v, w), j) for other, (j, w, _) in enumerate(rows) if other != at)[:k]
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(found, 1)]
    return sorted(out)


def brute_negatives(rows, every, positives, k, window, scale):
    rows, out = [r for r in usable(rows, scale) if r[2] is not None], []
    for at, (i, v, label) in enumerate(rows):
        if i % every:
            continue
        found = sorted((-score(v, w), j, other_label) for other, (j, w, other_label) in enumerate(rows) if other != at)
        for s, j, _ in [x for x in found if x[2] == label][:positives]:
            fits = [x for x in found if x[2] != label and window[0] * -s <= 100 * -x[0] <= window[1] * -s][:k]
            out += [(i, j, rank, other, -s, -t) for rank, (t, other, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_nearest_matches_every_pair(spark, monkeypatch, k):
    monkeypatch.setattr(scoring, "_GROUP_BYTES", 1024)  # several groups and shards
    monkeypatch.setattr(scoring, "_SHARD", 100)
    rows = made_rows()
    got = topk.nearest(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 20 == 0, k, 64)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_nearest(rows, 20, k, 64)


@pytest.mark.parametrize("window", [(30, 90), (0, 100), (95, 120)])
def test_negatives_match_every_pair(spark, monkeypatch, window):
    monkeypatch.setattr(scoring, "_GROUP_BYTES", 512)
    monkeypatch.setattr(scoring, "_PENDING", 50)
    rows = made_rows()
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, 5, 10, window, 256)
    assert sorted(map(tuple, got.collect())) == brute_negatives(rows, 10, 5, 10, window, 256)


def test_repeated_ids_and_empty_tables(spark):
    rows = [(20, [1.0, 0.0], 1, None, None)] * 2 + [(3, [0.5, 0.5], 2, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = topk.nearest(table, F.col("vec_id") == 20, 1, 10)
    assert list(map(tuple, got.collect())) == [(20, 1, 20, 100)] * 2
    hard = negatives.hard_negatives(table, F.col("vec_id") == 20, 5, 10, (30, 90), 10)
    assert list(map(tuple, hard.collect())) == [(20, 20, 1, 3, 100, 50)] * 2
    assert topk.nearest(table.limit(0), F.col("vec_id") == 20, 5, 10).count() == 0
    assert negatives.hard_negatives(table.limit(0), F.lit(True), 5, 10, (30, 90), 10).count() == 0


def test_scores_past_a_double_stay_exact():
    a = np.array([[2.0**31, 1.0], [1e200, 0.0]])
    assert scoring.products(a, a[:, ::-1]).tolist() == [[2**32, -scoring.LEAST], [-scoring.LEAST, 0]]
    small = np.array([[2.0**30, 1.0]])
    assert scoring.products(small, small).tolist() == [[2**60 + 1]]
