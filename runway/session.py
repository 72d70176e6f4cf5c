"""Session helpers: time zone, scratch locations and table reads."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def pin_zone(spark: SparkSession, zone: str = UTC) -> None:
    """Render and read zone-less timestamps in ``zone`` (UTC unless a job's rules say otherwise).

    Every minute text of the enriched and curated layers is in this zone, so
    each job pins the session zone before it builds a plan (Spark resolves the
    zone of timestamp expressions when a DataFrame is analysed).
    """
    if spark.conf.get("spark.sql.session.timeZone") != zone:
        spark.conf.set("spark.sql.session.timeZone", zone)


def shared_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and job-owned tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a session that runs on
    this machine alone may do without it; it uses its warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping a configured folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = f"{shared_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def run_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the landed Parquet tables of a folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
