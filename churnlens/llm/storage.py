"""Intermediate tables in the shared folder, so that a lost executor costs no earlier work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnlens.session import checkpoint_dir, fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back from there.

    This cuts the lineage: later stages read files that every executor shares.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name, f"{checkpoint_dir(spark)}/churnlens-llm")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
