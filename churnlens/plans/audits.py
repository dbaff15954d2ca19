"""Checks on the raw extract before and after loading.

These read the extract as delivered (copies, re-deliveries, late and malformed
rows included) and report on it; none of them changes a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from churnlens.functions.text import PLAIN_NUMERAL, clean_text, is_blank, trimmed
from churnlens.functions.time import utc_date
from churnlens.sources.schemas import EXTRACT_SCHEMA, NUMERIC_TEXT_COLUMNS


def row_count(extract: DataFrame) -> DataFrame:
    """Rows delivered, counting every copy and rejected row; 0 for an empty table."""
    return extract.agg(F.count(F.lit(1)).alias("row_count"))


def preview_rows(extract: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` delivered rows by subscriber_id, then extracted_at, as delivered.

    Spark keeps only the best ``n`` rows of each partition before merging, so
    no full sort of the extract takes place.
    """
    return extract.orderBy(F.asc_nulls_first("subscriber_id"),
                           F.asc_nulls_first("extracted_at")).limit(n)


def null_total_charges_audit(extract: DataFrame) -> DataFrame:
    """Rows with no billed total (NULL, empty or blank), which cleaning sets to 0.00."""
    total = F.col("total_charges")
    return extract.where(total.isNull() | is_blank(total))


def column_types(spark: SparkSession, raw: DataFrame, clean: DataFrame,
                 columns=NUMERIC_TEXT_COLUMNS) -> DataFrame:
    """Types of the numeric columns as delivered (``raw``) and after cleaning (``clean``)."""
    rows = []
    for stage, df in (("raw", raw), ("clean", clean)):
        fields = {f.name: f.dataType for f in df.schema.fields}
        rows += [(stage, c, fields[c].simpleString()) for c in columns]
    schema = StructType([StructField("stage", StringType()),
                         StructField("column_name", StringType()),
                         StructField("data_type", StringType())])
    return spark.createDataFrame(rows, schema)


def extract_arrival_profile(extract: DataFrame) -> DataFrame:
    """Rows and distinct subscribers per UTC export day; later days are late deliveries."""
    daily = (extract.groupBy(utc_date("extracted_at").alias("extract_date"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.countDistinct("subscriber_id").alias("subscribers")))
    first_day = F.min("extract_date").over(_all())
    return (daily.withColumn("late", F.col("extract_date") > first_day)
            .orderBy("extract_date"))


def _all():
    from pyspark.sql import Window

    return Window.partitionBy()


def subscriber_quality_profile(extract: DataFrame) -> DataFrame:
    """Per extract column: rows, NULLs, blanks, untrimmed, distinct and unparseable values.

    The columns are unpivoted into (column, value) pairs and counted per distinct
    pair first, so each value's checks run once per partition and the shuffle
    carries one row per distinct value, not one per input row.  A pair holds only the
    column's position beside the value, as each task keeps its distinct pairs in memory.
    An empty extract gives a row of zeros for each column.
    """
    fields = list(extract.schema.fields)
    long = extract.select(F.posexplode(F.array(*[F.col(f.name).cast("string") for f in fields])).alias("pos", "value"))
    per_value = long.groupBy("pos", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    n = F.col("n")
    is_text = F.col("pos").isin([i for i, f in enumerate(fields) if isinstance(f.dataType, StringType)])
    is_numeric_text = F.col("pos").isin([i for i, f in enumerate(fields) if f.name in NUMERIC_TEXT_COLUMNS])
    blank = is_text & v.isNotNull() & is_blank(v)
    untrimmed = is_text & v.isNotNull() & ~is_blank(v) & (v != trimmed(v))
    unparseable = (is_numeric_text & v.isNotNull() & ~is_blank(v)
                   & ~clean_text(v).rlike(PLAIN_NUMERAL))

    def total_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    columns = extract.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)], "pos int, column_name string")
    found = (per_value.groupBy("pos").agg(
        F.sum(n).cast("bigint").alias("rows"),
        total_where(v.isNull()).alias("nulls"),
        total_where(blank).alias("blanks"),
        total_where(untrimmed).alias("untrimmed"),
        F.count(v).cast("bigint").alias("distinct_values"),
        total_where(unparseable).alias("unparseable")))
    return columns.join(found, "pos", "left").fillna(0).orderBy("pos").drop("pos")


def duplicate_subscriber_audit(extract: DataFrame) -> DataFrame:
    """Subscribers delivered more than once: copies, distinct versions, first and last export.

    Rows are first grouped on a hash of every column (NULL equal to NULL), which folds exact
    copies map-side; the per-subscriber counts then come from those versions.  A
    subscriber delivered very many times therefore never lands whole in one task.
    """
    keys = ("subscriber_id", "extracted_at")
    others = F.to_json(F.struct(*[f.name for f in EXTRACT_SCHEMA.fields if f.name not in keys]), {"ignoreNullFields": "false"})
    versions = extract.groupBy(*keys, F.sha2(others, 256).alias("_rest")).agg(F.count(F.lit(1)).alias("_n"))
    per_subscriber = (versions.groupBy("subscriber_id")
                      .agg(F.sum("_n").cast("bigint").alias("copies"),
                           F.count(F.lit(1)).cast("bigint").alias("versions"),
                           F.min("extracted_at").alias("first_extracted_at"),
                           F.max("extracted_at").alias("last_extracted_at")))
    return (per_subscriber.where(F.col("copies") > 1)
            .withColumn("conflicting", F.col("versions") > 1))
