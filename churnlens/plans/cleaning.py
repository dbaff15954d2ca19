"""Validate, type and band the raw subscriber extract.

Cleaning keeps every delivered row (copies and re-deliveries too) except those
whose numeric text is malformed; those go to quarantine with the first column
that failed.  The transforms are lazy column expressions, so an analysis that
reads the cleaned rows straight from the extract scans only the columns it
needs and cleans them inside the scan's stage, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from churnlens.functions.metrics import MONEY
from churnlens.functions.text import (
    DELIVERED_MONEY,
    DELIVERED_TENURE,
    clean_text,
    fold_yes_no,
    is_blank,
)
from churnlens.sources.schemas import EXTRACT_SCHEMA, NUMERIC_TEXT_COLUMNS, clean_schema
from churnlens.sources.sinks import write_table


@dataclass(frozen=True)
class TenureBand:
    """A tenure band: months from ``low`` to ``high`` inclusive (``high`` None: no top)."""

    label: str
    low: float
    high: float | None


# The four tenure bands of the churn reports, in report order, bounds inclusive.
STANDARD_BANDS: tuple[TenureBand, ...] = (
    TenureBand("New (Less than 1 year)", 0, 12),
    TenureBand("Established (1 - 2 years)", 13, 24),
    TenureBand("Loyal (2 - 4 years)", 25, 48),
    TenureBand("Champion (Greater than 4 years)", 49, None),
)

BAND_LABELS: tuple[str, ...] = tuple(b.label for b in STANDARD_BANDS)


def tenure_segment(tenure: Column, bands: Sequence[TenureBand] = STANDARD_BANDS) -> Column:
    """The label of the band holding ``tenure``; NULL when no band holds it.

    Bounds are inclusive and there is no catch-all, so 12.5, 48.5, negative and
    NULL tenure get no band.
    """
    expr = None
    for band in bands:
        cond = tenure >= F.lit(float(band.low))
        if band.high is not None:
            cond = cond & (tenure <= F.lit(float(band.high)))
        expr = F.when(cond, F.lit(band.label)) if expr is None else expr.when(cond, F.lit(band.label))
    return expr if expr is not None else F.lit(None).cast(StringType())


def _parsed(column: str) -> Column:
    text = clean_text(column)
    target = DoubleType() if column == "tenure" else MONEY
    return text.try_cast(target)


# Shortest delivered money text that can round past the largest decimal(12,2):
# ten nines and a fraction of at least .995, as in "9999999999.995".
_MONEY_ROUNDING_RISK = 14


def _valid(column: str) -> Column:
    """NULL, empty or blank, or a plain numeral (spaces around it allowed) that is possible.

    Money must fit its type; a tenure must be under 100,000 months.

    One regular expression on the delivered text decides almost every row; only
    money text long enough to overflow ``decimal(12,2)`` by rounding is also cast.
    """
    raw = F.col(column)
    if column == "tenure":
        return raw.isNull() | raw.rlike(DELIVERED_TENURE)
    fits = (F.length(raw) < _MONEY_ROUNDING_RISK) | _parsed(column).isNotNull()
    return raw.isNull() | (raw.rlike(DELIVERED_MONEY) & (fits | is_blank(raw)))


def reject_reason() -> Column:
    """The first of tenure, monthly_charges, total_charges that fails validation, else NULL."""
    expr = None
    for column in NUMERIC_TEXT_COLUMNS:
        bad = ~_valid(column)
        expr = F.when(bad, F.lit(column)) if expr is None else expr.when(bad, F.lit(column))
    return expr


def typed_columns(bands: Sequence[TenureBand] = STANDARD_BANDS) -> dict[str, Column]:
    """Cleaned value of every extract column, plus ``tenure_segment``."""
    out: dict[str, Column] = {}
    for field in EXTRACT_SCHEMA.fields:
        name = field.name
        if name == "tenure":
            out[name] = _parsed(name)
        elif name == "monthly_charges":
            out[name] = _parsed(name)
        elif name == "total_charges":
            out[name] = F.coalesce(_parsed(name), F.lit(0).cast(MONEY))
        elif name == "churn":
            out[name] = fold_yes_no(clean_text(name))
        elif isinstance(field.dataType, StringType):
            out[name] = clean_text(name)
        else:
            out[name] = F.col(name)
    out["tenure_segment"] = tenure_segment(out["tenure"], bands)
    return out


def clean_subscribers(extract: DataFrame,
                      bands: Sequence[TenureBand] = STANDARD_BANDS) -> DataFrame:
    """The cleaned, banded rows of a raw extract; rejected rows are left out.

    Text is trimmed and empty text becomes NULL; churn is folded to 'Yes'/'No'
    where it spells yes or no; tenure becomes a double and both charges
    ``decimal(12,2)`` rounded half up to cents; a missing total becomes 0.00.  A tenure of
    100,000 months or more is a typing error, and its row is rejected like other malformed ones,
    so reports by month and means of tenure need no rule of their own.
    """
    cols = typed_columns(bands)
    schema = clean_schema()
    return (extract.where(reject_reason().isNull())
            .select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]))


def valid_subscribers(extract: DataFrame) -> DataFrame:
    """The rows that cleaning keeps, banded but with their text as delivered.

    For reports that count distinct values first and clean those few afterwards.
    """
    return extract.where(reject_reason().isNull()).withColumn("tenure_segment", tenure_segment(_parsed("tenure")))


def quarantine_invalid_subscribers(extract: DataFrame) -> DataFrame:
    """Raw extract rows that cleaning rejects, unchanged, with ``reject_reason``."""
    reason = reject_reason()
    return (extract.withColumn("reject_reason", reason)
            .where(F.col("reject_reason").isNotNull()))


@dataclass(frozen=True)
class CleanedTables:
    """Where a cleaning run wrote its outputs."""

    clean_path: str
    quarantine_path: str


CLEAN_VIEW = "clean_subscribers"


def write_clean_subscribers(spark: SparkSession, extract: DataFrame, out_root: str,
                            bands: Sequence[TenureBand] = STANDARD_BANDS,
                            view: str | None = CLEAN_VIEW) -> tuple[DataFrame, CleanedTables]:
    """Clean an extract, write the cleaned and quarantined rows, register the view.

    Both tables go to new version folders under ``out_root``, never over the
    source.  The returned DataFrame reads the written cleaned table back, so what
    later steps compute on no longer depends on the extract's lineage.
    """
    clean_path = write_table(clean_subscribers(extract, bands), f"{out_root}/clean_subscribers")
    quarantine_path = write_table(quarantine_invalid_subscribers(extract),
                                  f"{out_root}/quarantine_subscribers")
    cleaned = spark.read.schema(clean_schema()).parquet(clean_path)
    if view:
        cleaned.createOrReplaceTempView(view)
    return cleaned, CleanedTables(clean_path, quarantine_path)
