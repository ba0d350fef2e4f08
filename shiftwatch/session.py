"""Session settings the jobs rely on, and where they write."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Spark conf key for the folder that holds the report tables; defaults to the warehouse.
ROOT_CONF = "shiftwatch.root"


def ensure_utc(spark: SparkSession) -> None:
    """Dates and truncations follow the session time zone; the reports are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def tables_root(spark: SparkSession, job: str, source_dir: str) -> str:
    """Folder for a job's report tables.

    `shiftwatch.root` if set, else the session's warehouse folder; below it, one folder
    per job and source, so jobs over different inputs never overwrite each other.
    """
    base = spark.conf.get(ROOT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{base.rstrip('/')}/shiftwatch/{job}/{tag}"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, `spark.checkpoint.dir`.

    Streaming checkpoints and landed batches go there so that any executor, and a
    restarted driver, can reach them.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")
