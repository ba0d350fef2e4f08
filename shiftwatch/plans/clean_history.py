"""One clean copy of each ping out of two tiers that overlap and repeat rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def ping_versions(stable: DataFrame, live: DataFrame) -> DataFrame:
    """The distinct rows of both tiers, with `copies`, `in_stable` and `in_live`.

    Equal rows are counted before the shuffle, so a ping that was resent many times costs one row per task.
    """
    both = stable.withColumn("in_stable", F.lit(True)).unionByName(live.withColumn("in_stable", F.lit(False)))
    return both.groupBy(*stable.columns).agg(
        F.count(F.lit(1)).alias("copies"), F.bool_or("in_stable").alias("in_stable"), F.bool_or(~F.col("in_stable")).alias("in_live")
    )


def ping_copies(versions: DataFrame) -> DataFrame:
    """Per document_id: its copies, the tiers that have one, and whether the copies disagree in any column."""
    return versions.groupBy("document_id").agg(
        F.sum("copies").alias("copies"),
        F.bool_or("in_stable").alias("in_stable"),
        F.bool_or("in_live").alias("in_live"),
        (F.count(F.lit(1)) > 1).alias("quarantined"),
    )


def write_clean_history(stable: DataFrame, live: DataFrame, path: str) -> DataFrame:
    """Write `<path>_clean` and `<path>_quarantine` from both tiers of a ping type, and `<path>_copies`, which is returned.

    A ping whose copies are equal in every column, nested ones included, is kept once. Otherwise every
    copy goes to quarantine, with the column `tier`, and none to the clean table. A null id counts as an id.
    """
    spark = stable.sparkSession
    versions = ping_versions(stable, live).persist(StorageLevel.DISK_ONLY)
    ping_copies(versions).write.mode("overwrite").parquet(f"{path}_copies")
    copies = spark.read.parquet(f"{path}_copies")
    # Held, so that Spark knows how few there are and sends them to the pings instead of shuffling all pings.
    contradictory = copies.where("quarantined").select(F.col("document_id").alias("contradictory")).persist()
    contradictory.count()
    same = F.col("document_id").eqNullSafe(F.col("contradictory"))
    versions.select(*stable.columns).join(contradictory, same, "left_anti").write.mode("overwrite").parquet(f"{path}_clean")
    rows = stable.withColumn("tier", F.lit("stable")).unionByName(live.withColumn("tier", F.lit("live")))
    rows.join(contradictory, same, "left_semi").write.mode("overwrite").parquet(f"{path}_quarantine")
    contradictory.unpersist()
    versions.unpersist()
    return copies
