"""Publish the fifteen churn reports as tables a BI tool can read.

The cleaned rows are read once and folded by everything that reports group by; the reports
then read that small table.  Each report goes to a new version
folder, and its catalog table is switched to the new version only after the
write has committed, so a reader of a report table sees either the previous
publication or this one, never part of each.  Publishing the same input again
replaces every table with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from churnlens.plans.reports import REPORTS, report_facts
from churnlens.sources.sinks import write_table

PUBLISHED_SCHEMA = StructType([StructField("report", StringType(), False),
                               StructField("row_count", LongType(), False)])

TABLE_PREFIX = "churn_report_"

# Reports are small, independent jobs; this many are submitted to Spark at once.
CONCURRENT_REPORTS = 4


def publish_reports(spark: SparkSession, clean: DataFrame, out_dir: str,
                    reports: Mapping[str, Callable[[DataFrame], DataFrame]] = REPORTS,
                    table_prefix: str | None = TABLE_PREFIX,
                    concurrency: int = CONCURRENT_REPORTS) -> DataFrame:
    """Write each report over ``clean`` to ``out_dir/<report>``; one row per report.

    ``row_count`` is counted on the table as written.  With ``table_prefix``,
    catalog table ``<prefix><report>`` is pointed at each new version.  Reports
    are written ``concurrency`` at a time, as separate Spark jobs that share the
    cluster, and are listed in the order given.  They see the folded rows of
    :func:`~churnlens.plans.reports.report_facts`, written to ``out_dir/facts``.
    """
    folded = report_facts(clean)
    facts = spark.read.schema(folded.schema).parquet(write_table(folded, f"{out_dir.rstrip('/')}/facts"))

    def publish_one(item):
        name, report = item
        table = f"{table_prefix}{name}" if table_prefix else None
        path = write_table(report(facts), f"{out_dir.rstrip('/')}/{name}", name=table)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        published = list(pool.map(publish_one, reports.items()))
    return spark.createDataFrame(published, PUBLISHED_SCHEMA)


def read_published(spark: SparkSession, report: str,
                   table_prefix: str = TABLE_PREFIX) -> DataFrame:
    """The current publication of ``report``."""
    return spark.table(f"{table_prefix}{report}")
