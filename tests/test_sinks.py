"""Writing, publishing and reading back tables."""

from __future__ import annotations

import os

from churnlens.plans import cleaning, publish, reports
from churnlens.sources.tables import read_extract, table_path


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cleaning_job_writes_new_tables_and_registers_the_view(spark, sf0001, scratch_dir):
    extract = read_extract(spark, sf0001)
    table, paths = cleaning.write_clean_subscribers(spark, extract, scratch_dir)
    assert paths.clean_path.startswith(scratch_dir)
    assert not paths.clean_path.startswith(table_path(sf0001, "subscriber_extract"))
    assert table.count() == cleaning.clean_subscribers(extract).count()
    assert spark.table(cleaning.CLEAN_VIEW).count() == table.count()
    quarantined = spark.read.parquet(paths.quarantine_path)
    assert quarantined.count() + table.count() == extract.count()
    assert os.path.exists(table_path(sf0001, "subscriber_extract"))


def test_published_reports_read_back_and_republishing_replaces(spark, sf0001, scratch_dir):
    clean, _ = cleaning.write_clean_subscribers(spark, read_extract(spark, sf0001),
                                                scratch_dir, view=None)
    first = {r.report: r.row_count for r in
             publish.publish_reports(spark, clean, f"{scratch_dir}/reports").collect()}
    assert list(first) == list(reports.REPORTS)
    for name, report in reports.REPORTS.items():
        back = publish.read_published(spark, name)
        assert back.count() == first[name]
        assert _rows(back) == _rows(report(clean))
    again = {r.report: r.row_count for r in
             publish.publish_reports(spark, clean, f"{scratch_dir}/reports").collect()}
    assert again == first
    back = publish.read_published(spark, "high_risk_segments")
    assert _rows(back) == _rows(reports.high_risk_segments(clean))
