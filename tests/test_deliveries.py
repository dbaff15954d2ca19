"""Deliveries with odd white space, missing columns, other names, or split into part files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens import jobs
from churnlens.plans import audits, cleaning
from churnlens.sources.tables import read_extract, read_named_extract


def _written(df, folder, files=1):
    df.repartition(files).write.parquet(f"{folder}/subscriber_extract.parquet")
    return folder


def test_any_white_space_around_values_is_dropped(spark, sf0001):
    row = read_extract(spark, sf0001).limit(1)
    for space in ("\t", "\n", "\r\n", "\xa0", " 　 "):
        odd = row.withColumns({"tenure": F.lit(f"{space}7{space}"), "monthly_charges": F.lit(f"20.50{space}"), "total_charges": F.lit(space),
                               "contract": F.lit(f"{space}One year{space}"), "churn": F.lit(f"yes{space}")})
        got = cleaning.clean_subscribers(odd).first()
        assert (got.tenure, str(got.monthly_charges), str(got.total_charges), got.contract, got.churn) == (7, "20.50", "0.00", "One year", "Yes")


def test_a_missing_column_is_named(spark, sf0001, scratch_dir):
    _written(read_extract(spark, sf0001).drop("churn"), scratch_dir)
    with pytest.raises(ValueError, match="churn"):
        jobs.churn_rate_overall(spark, scratch_dir)


def test_a_catalog_table_with_other_names(spark, sf0001):
    extract = read_extract(spark, sf0001)
    extract.withColumnRenamed("churn", "left_us").createOrReplaceTempView("their_customers")
    assert read_named_extract(spark, "their_customers", {"left_us": "churn"}).schema.names == extract.schema.names
    with pytest.raises(ValueError, match="churn"):
        read_named_extract(spark, "their_customers")


@pytest.mark.parametrize("tenure", ["100000", "-" + "9" * 20, "1" * 400])
def test_an_impossible_tenure_is_quarantined_and_stops_nothing(spark, sf0001, scratch_dir, tenure):
    rows = read_extract(spark, sf0001).limit(300)
    first = rows.first().subscriber_id
    _written(rows.withColumn("tenure", F.when(F.col("subscriber_id") == first, tenure).otherwise(F.col("tenure"))), scratch_dir)
    rejected = jobs.quarantine_invalid_subscribers(spark, scratch_dir).where(F.col("subscriber_id") == first)
    assert {r.reject_reason for r in rejected.collect()} == {"tenure"}
    for job in (jobs.segment_profile, jobs.churn_by_tenure_month, jobs.retention_curve, jobs.subscriber_clusters, jobs.subscriber_lifetime_value):
        assert job(spark, scratch_dir).count() > 0


def test_the_longest_possible_tenure_counts(spark, sf0001, scratch_dir):
    _written(read_extract(spark, sf0001).limit(50).withColumn("tenure", F.lit(" 099999.5 ")), scratch_dir)
    assert jobs.segment_profile(spark, scratch_dir).first().avg_tenure == 99999.5
    assert jobs.churn_by_tenure_month(spark, scratch_dir).first().tenure_month == 99999
    assert jobs.retention_curve(spark, scratch_dir).count() == 100_000


def test_an_empty_delivery_is_profiled_by_column(spark, sf0001):
    extract = read_extract(spark, sf0001)
    got = audits.subscriber_quality_profile(extract.limit(0)).collect()
    assert [r.column_name for r in got] == extract.columns and not any(sum(tuple(r)[1:]) for r in got)
