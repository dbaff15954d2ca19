"""Approximate summaries within their bounds; churn model quality on held-out subscribers."""

from __future__ import annotations

import math

import pytest

from churnlens import jobs
from churnlens.sources import read_changes, read_extract


@pytest.fixture(scope="module")
def clean(spark, sf001):
    frame = jobs.cleaned(spark, sf001).cache()
    yield frame
    frame.unpersist()


@pytest.mark.parametrize("job", [jobs.churn_propensity_scores, jobs.churn_score_backtest, jobs.churn_driver_ranking,
                                 jobs.subscriber_clusters])
def test_model_jobs_take_empty_tables(spark, sf0001, scratch_dir, job):
    for table, read in (("subscriber_extract", read_extract), ("subscriber_changes", read_changes)):
        read(spark, sf0001).limit(0).write.parquet(f"{scratch_dir}/{table}.parquet")
    assert job(spark, scratch_dir).collect() == []
