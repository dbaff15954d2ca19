"""Session settings and the shared working folder.

Jobs that write tables (the cleaned table, quarantine, published reports,
current state, streaming checkpoints) put them under a working folder.  On a
cluster that folder is the shared one named by ``spark.checkpoint.dir``; a job
never falls back to a machine-local folder there.  Only a local session with no
such setting gets a fresh folder of its own under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
OUTPUT_KEY = "churnlens.output.dir"


def build_session(app_name: str = "churnlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings these jobs are written for.

    AQE stays on so that shuffle partitions are coalesced or split at run time
    and skewed join partitions are divided; the session time zone is UTC so that
    calendar days and months of timestamps are UTC ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.parquet.filterPushdown", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  A local session without the setting
    gets a new folder under the temp directory; a cluster session without it is
    an error, since a local folder there would not survive the loss of a node.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a shared folder before running churnlens jobs")
        value = tempfile.mkdtemp(prefix="churnlens-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, value)
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root folder for the tables jobs write when no folder is passed in.

    ``churnlens.output.dir`` if set, otherwise a folder under the shared
    checkpoint folder.
    """
    value = spark.conf.get(OUTPUT_KEY, None)
    if value:
        return value.rstrip("/")
    return f"{checkpoint_dir(spark)}/churnlens"


def fresh_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, unused folder for one run of a job, under ``root`` or the output folder."""
    base = (root or output_dir(spark)).rstrip("/")
    return f"{base}/{name}/run-{uuid.uuid4().hex[:12]}"
