"""Readers of the delivered tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Each reader takes that folder (or a full path) and applies the declared schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlens.sources.schemas import CHANGES_SCHEMA, EXTRACT_SCHEMA

EXTRACT = "subscriber_extract"
CHANGES = "subscriber_changes"
BANDS = "tenure_bands"


def table_path(data_dir: str, table: str) -> str:
    """Path of ``table`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with its declared schema; an error names any column it lacks."""
    _need(spark.read.parquet(path), schema, path)
    return spark.read.schema(schema).parquet(path)


def _need(table: DataFrame, schema: StructType, name: str) -> None:
    have = {c.lower() for c in table.columns}
    missing = [c for c in schema.names if c.lower() not in have]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw subscriber extract, as delivered."""
    return _declared(spark, table_path(data_dir, EXTRACT), EXTRACT_SCHEMA)


def read_named_extract(spark: SparkSession, table: str, rename: Mapping[str, str] | None = None) -> DataFrame:
    """A subscriber extract kept as a catalog table, its columns renamed from ``{theirs: ours}``."""
    found = spark.table(table).withColumnsRenamed(dict(rename or {}))
    _need(found, EXTRACT_SCHEMA, table)
    return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA.fields])


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscriber change feed, as delivered."""
    return _declared(spark, table_path(data_dir, CHANGES), CHANGES_SCHEMA)
