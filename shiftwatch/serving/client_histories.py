"""Clients' recent activity, stored day by day, so that a new day needs no earlier pings.

Below `<root>`, `histories/<date>/` holds one row per app and client active lately, and `counts/<date>/`
the counts of the days since the histories before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shiftwatch.plans import adoption

Pings = Callable[[dt.date, dt.date], tuple[DataFrame, DataFrame]]


def _stored_days(spark: SparkSession, root: str) -> list[dt.date]:
    """Dates whose histories and counts have been written in full."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/counts/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(dt.date.fromisoformat(status.getPath().getParent().getName()) for status in found)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def update(spark: SparkSession, root: str, pings: Pings, first: dt.date, last: dt.date) -> tuple[DataFrame, DataFrame]:
    """Bring the stored histories up to `last`; returns them and `active_clients` of all dates from `first` on.

    `pings(start, end)` gives the new-app and old-app pings of these dates; only dates after the newest
    stored ones are asked for. A first run goes through the past in steps of as many days as a history
    has room for beside the longest span.
    """
    stored = [day for day in _stored_days(spark, root) if first <= day <= last]
    day = stored[-1] if stored else first - dt.timedelta(days=1)
    histories = spark.createDataFrame([], adoption.HISTORY_SCHEMA)
    if stored:
        histories = spark.read.schema(adoption.HISTORY_SCHEMA).parquet(f"{root}/histories/{day}")
    while day < last:
        step = min((last - day).days, adoption.HISTORY_DAYS - max(adoption.SPANS) + 1)
        start, day = day + dt.timedelta(days=1), day + dt.timedelta(days=step)
        newer = adoption.client_histories(*pings(start, day), day)
        histories = _write(adoption.add_days(histories, newer, step), f"{root}/histories/{day}")
        _write(adoption.active_clients(histories, day, step), f"{root}/counts/{day}")
        stored.append(day)
    return histories, spark.read.parquet(*[f"{root}/counts/{day}" for day in stored])
