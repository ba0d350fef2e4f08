"""What several corpus operators share: words, tables by name, and cutting lineage."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# A word is a run of characters other than ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` below `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that the driver and all executors share.

    It is `spark.checkpoint.dir`, which must be set.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def freeze(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared folder, so that a lost executor loses none of it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def remove_table(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller has written itself in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """`batches` in parts of at most `rows` rows, since Spark bounds a batch by its rows and not by the bytes of its texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
