"""Delivered tables in, cleaned and published tables out."""

from churnlens.sources.schemas import (
    BANDS_SCHEMA,
    CHANGES_SCHEMA,
    EXTRACT_SCHEMA,
    NUMERIC_TEXT_COLUMNS,
    clean_schema,
    quarantine_schema,
)
from churnlens.sources.tables import (
    BANDS,
    CHANGES,
    EXTRACT,
    read_named_extract,
    read_changes,
    read_extract,
    table_path,
)

__all__ = [
    "BANDS",
    "BANDS_SCHEMA",
    "CHANGES",
    "CHANGES_SCHEMA",
    "EXTRACT",
    "EXTRACT_SCHEMA",
    "NUMERIC_TEXT_COLUMNS",
    "clean_schema",
    "quarantine_schema",
    "read_named_extract",
    "read_changes",
    "read_extract",
    "table_path",
]
