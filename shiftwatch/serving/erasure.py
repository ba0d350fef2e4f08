"""Deletion requests: all ping tables and the log of their landings without the pings of some clients."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.functions import utc_date
from shiftwatch.operators import mark_possible
from shiftwatch.sources import TABLE_NAMES

LANDINGS = "ping_landings"


def write_without_clients(spark: SparkSession, source_dir: str, requests: DataFrame, target: str) -> DataFrame:
    """Write the tables of `source_dir` to the new folder `target` without pings of the clients in `requests` (client_id).

    Ids are compared exactly, and pings without one stay. A landing goes if its source table has an erased
    ping with its document id. All other rows keep every column, also those that no report reads. Returns
    table_name, date, rows_before and rows_erased, one row per date that had rows.
    """
    asked = requests.select(F.col("client_id").alias("_client")).where("_client IS NOT NULL").distinct()

    def split(rows: DataFrame, columns: list[str], gone: DataFrame, name: str, time: str) -> DataFrame:
        """Write what stays; count all rows and those that go by date. `gone` has the values of `columns` that go, each once."""
        # Most rows can't go, and are written where they were read.
        marked = mark_possible(rows, columns, gone)
        near = marked.where("_possible").drop("_possible")
        same = [near[own] == gone[other] for own, other in zip(columns, gone.columns)]
        stays = marked.where("NOT _possible").drop("_possible").unionByName(near.join(gone, same, "left_anti"))
        stays.write.parquet(f"{target.rstrip('/')}/{name}.parquet")
        dates = rows.select(utc_date(time).alias("date"), F.lit(False).alias("erased"))
        dates = dates.unionByName(near.join(gone, same, "left_semi").select(utc_date(time).alias("date"), F.lit(True).alias("erased")))
        found = dates.groupBy("date").agg(F.count_if(~F.col("erased")).alias("rows_before"), F.count_if("erased").alias("rows_erased"))
        return found.select(F.lit(name).alias("table_name"), "*")

    counts, erased = [], []
    for name in TABLE_NAMES:
        pings = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
        client = "client_id" if name.startswith("core") else "client_info.client_id"
        counts.append(split(pings, [client], asked, name, "submission_timestamp"))
        erased.append(pings.join(asked, pings[client] == asked["_client"], "left_semi").select(F.lit(name).alias("_source"), F.col("document_id").alias("_document")))
    landings = spark.read.parquet(f"{source_dir.rstrip('/')}/{LANDINGS}.parquet")
    gone = reduce(DataFrame.unionByName, erased).distinct()
    counts.append(split(landings, ["source", "document_id"], gone, LANDINGS, "landed_at"))
    # One row per table and date; kept here, since the old tables are to be deleted.
    summary = reduce(DataFrame.unionByName, counts)
    return spark.createDataFrame(summary.collect(), summary.schema)
