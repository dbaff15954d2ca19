"""Declared schemas of the delivered tables.

Files are always read with these schemas, never inferred, and the readers refuse a
delivery that lacks one of the columns.
Numbers in the extract arrive as text and are typed by cleaning.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from churnlens.functions.metrics import MONEY


def _s(name: str) -> StructField:
    return StructField(name, StringType(), True)


# Raw subscriber extract, one delivered row per subscriber line, in delivery order.
EXTRACT_SCHEMA = StructType([
    StructField("subscriber_id", LongType(), True),
    _s("customer_code"),
    StructField("account_id", LongType(), True),
    _s("gender"),
    StructField("senior_citizen", IntegerType(), True),
    _s("partner"),
    _s("dependents"),
    _s("tenure"),
    _s("phone_service"),
    _s("multiple_lines"),
    _s("internet_service"),
    _s("online_security"),
    _s("online_backup"),
    _s("device_protection"),
    _s("tech_support"),
    _s("streaming_tv"),
    _s("streaming_movies"),
    _s("contract"),
    _s("paperless_billing"),
    _s("payment_method"),
    _s("monthly_charges"),
    _s("total_charges"),
    _s("churn"),
    StructField("extracted_at", TimestampType(), True),
    _s("agent_notes"),
])

# The three numeric columns that arrive as text, in validation order.
NUMERIC_TEXT_COLUMNS = ("tenure", "monthly_charges", "total_charges")

# Change feed: one row per attribute change, re-sent copies share change_id.
CHANGES_SCHEMA = StructType([
    StructField("change_id", LongType(), True),
    StructField("subscriber_id", LongType(), True),
    _s("field"),
    _s("new_value"),
    StructField("changed_at", TimestampType(), True),
    StructField("arrived_at", TimestampType(), True),
    _s("channel"),
])

# Tenure band dimension.
BANDS_SCHEMA = StructType([
    StructField("band_id", IntegerType(), True),
    _s("label"),
    StructField("min_months", DoubleType(), True),
    StructField("max_months", DoubleType(), True),
    StructField("sort_position", IntegerType(), True),
])


def clean_schema() -> StructType:
    """Schema of the cleaned, banded subscriber table."""
    fields = []
    for f in EXTRACT_SCHEMA.fields:
        if f.name == "tenure":
            fields.append(StructField("tenure", DoubleType(), True))
        elif f.name in ("monthly_charges", "total_charges"):
            fields.append(StructField(f.name, MONEY, True))
        else:
            fields.append(f)
    fields.append(_s("tenure_segment"))
    return StructType(fields)


def quarantine_schema() -> StructType:
    """Schema of rejected extract rows: the raw row plus the failing column."""
    return StructType(list(EXTRACT_SCHEMA.fields) + [_s("reject_reason")])


__all__ = [
    "BANDS_SCHEMA",
    "CHANGES_SCHEMA",
    "EXTRACT_SCHEMA",
    "NUMERIC_TEXT_COLUMNS",
    "clean_schema",
    "quarantine_schema",
]
