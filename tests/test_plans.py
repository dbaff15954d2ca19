"""Physical plans: one pruned scan, filters pushed down, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from churnlens import jobs
from churnlens.plans import accounts, publish, reports


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _plan(df) -> str:
    """The final adaptive plan, after running the query."""
    df.collect()
    return _formatted(df)


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_each_report_scans_once_without_python(spark, sf001, name):
    df = reports.REPORTS[name](jobs.cleaned(spark, sf001))
    text = _formatted(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    plan = _plan(df)
    scans = [ln for ln in plan.splitlines() if ln.startswith("(") and "Scan parquet" in ln]
    assert len(scans) == 1, plan


def _read_schema(text: str) -> str:
    return text.split("ReadSchema: ")[1].split("\n")[0]


def test_flagship_on_the_extract_reads_only_the_columns_it_needs(spark, sf001):
    schema = _read_schema(_formatted(reports.high_risk_segments(jobs.cleaned(spark, sf001))))
    for column in ("agent_notes", "customer_code", "gender", "partner", "streaming_tv"):
        assert column not in schema
    for column in ("churn", "contract", "internet_service", "tenure", "monthly_charges"):
        assert column in schema


def test_flagship_on_the_cleaned_table_pushes_the_churn_filter_into_the_scan(spark, sf0001,
                                                                              scratch_dir):
    from churnlens.plans.cleaning import write_clean_subscribers
    from churnlens.sources.tables import read_extract

    clean, _ = write_clean_subscribers(spark, read_extract(spark, sf0001), scratch_dir, view=None)
    text = _formatted(reports.high_risk_segments(clean))
    pushed = text.split("PushedFilters: ")[1].split("\n")[0]
    assert "EqualTo(churn,Yes)" in pushed
    names = set(re.findall(r"(\w+):", _read_schema(text)))
    assert names == {"contract", "tenure_segment", "internet_service", "monthly_charges", "churn"}


def test_account_shares_never_gather_accounts_in_one_partition(spark, sf001):
    df = accounts.revenue_at_risk_by_account(jobs.cleaned(spark, sf001))
    groups, total = _plan(df).split("Subqueries", 1)
    assert "SinglePartition" not in groups
    # The total reads two columns and shuffles one sum per task, not the accounts again.
    assert "hashpartitioning" not in total and "account_id" not in _read_schema(total)


def test_published_reports_share_one_scan_of_the_cleaned_rows(spark, sf0001, scratch_dir):
    clean = jobs.cleaned(spark, sf0001)
    read = []

    def noting(report):
        return lambda facts: (read.extend(facts.inputFiles()), report(facts))[1]

    publish.publish_reports(spark, clean, scratch_dir, {name: noting(r) for name, r in reports.REPORTS.items()}, table_prefix=None)
    assert read and all("/facts/" in file for file in read)


def test_attributes_are_trimmed_after_they_are_counted(spark, sf001):
    """One task trims a few hundred values instead of every row's."""
    plan = _plan(jobs.churn_by_attribute(spark, sf001))
    rows, _, counts = plan[plan.index("\n(1) "):].partition(") Exchange")
    trimmed = re.compile(r"trim\((\w+)#")
    assert set(trimmed.findall(rows)) <= {"tenure", "monthly_charges", "total_charges"}
    assert set(trimmed.findall(counts)) >= {"value", "churn"}
