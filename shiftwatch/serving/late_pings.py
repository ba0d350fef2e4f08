"""Bringing late pings into the stable report tables by what they change.

Each run is a batch with a folder of its own below `<root>/late_pings/`. All changed days are first
computed there, and only then put into the tables. So a run that breaks off either changed nothing or
is finished by the next one, and pings of earlier batches are never applied again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch import serving
from shiftwatch.functions import DateLike, relative_dates
from shiftwatch.plans import late_changes
from shiftwatch.plans.registry import REPORTS
from shiftwatch.sources import PingTables, date_window
from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec

SUMMARY = "report string, date date, late_pings bigint, added_rows bigint, removed_rows bigint, changed_rows bigint, row_count bigint"


def _folder(root: str) -> str:
    return f"{root.rstrip('/')}/late_pings"


def _complete(spark: SparkSession, root: str, part: str) -> set[str]:
    """Batches whose table `part` has been written in full."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{_folder(root)}/*/{part}/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return {status.getPath().getParent().getParent().getName() for status in found}


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_used(spark: SparkSession, root: str) -> bool:
    """Whether late pings have been applied to the tables below `root` before."""
    return bool(_complete(spark, root, "planned"))


def mark_applied(late: DataFrame, root: str) -> None:
    """Note that the tables hold the `late` pings (document_id, date) already, as they do after a restatement of their days."""
    path = f"{_folder(root)}/{uuid.uuid4().hex}"
    _write(late.select("document_id", "date"), f"{path}/pings")
    for part in ("planned", "done"):
        _write(late.sparkSession.createDataFrame([], SUMMARY), f"{path}/{part}")


def _not_applied(late: DataFrame, root: str) -> DataFrame:
    batches = sorted(_complete(late.sparkSession, root, "planned"))
    if not batches:
        return late
    applied = late.sparkSession.read.schema("document_id string, date date").parquet(*[f"{_folder(root)}/{b}/pings" for b in batches])
    return late.join(applied, ["document_id", "date"], "left_anti")


def _replace_days(spark: SparkSession, root: str, batch: str, report: str, spec: RolloutSpec) -> None:
    """Put the partitions that a batch changes into a report's stable table. Doing it again changes nothing."""
    rdef = REPORTS[report]
    rows = spark.read.parquet(f"{_folder(root)}/{batch}/{report}")
    cols, path = rdef.partition_columns, serving.table_path(root, report, serving.STABLE)
    # One row per changed day and component.
    changed = rows.groupBy(*cols).agg(F.bool_or("differs").alias("differs"), F.count_if("after").alias("n")).where("differs").collect()
    if not changed:
        return
    parts = spark.createDataFrame([tuple(r[c] for c in cols) for r in changed], rows.select(*cols).schema)
    kept = rows.where("after").join(parts, cols, "left_semi").select(*rdef.schema(spec).fieldNames())
    serving._write_table(kept, path, cols, dynamic=True)
    for r in changed:
        if not r["n"]:
            serving._clear_partition(spark, rdef, spec, path, {c: r[c] for c in cols}, [])
    serving.refresh_view(spark, root, report)


def _finish(spark: SparkSession, root: str, spec: RolloutSpec, parallelism: int) -> None:
    """Put all batches that have been planned in full into the tables."""
    for batch in sorted(_complete(spark, root, "planned") - _complete(spark, root, "done")):
        serving._per_report(list(late_changes.REPORT_NAMES), lambda report: _replace_days(spark, root, batch, report, spec), parallelism)
        _write(spark.createDataFrame([], SUMMARY), f"{_folder(root)}/{batch}/done")


def apply_late_pings(
    tables: PingTables, late: DataFrame, root: str, as_of: DateLike, spec: RolloutSpec = DEFAULT_SPEC, parallelism: int = 4
) -> DataFrame:
    """Bring `late` pings (document_id, date) of days before `as_of` into the eight stable tables on migration pings.

    The tables must hold each day without them, as daily appends leave it. Afterwards each day equals
    its full restatement, but only the pings of clients with a late one are read in full, and only
    partitions with changed rows are written. Pings that an earlier run applied are left out.

    Returns one row per report and day with newly applied pings: their number (repeats counted), the
    rows they added, removed and changed, and the day's rows now.
    """
    spark = late.sparkSession
    _finish(spark, root, spec, parallelism)
    batch = uuid.uuid4().hex
    path = f"{_folder(root)}/{batch}"
    yesterday = relative_dates(as_of)["yesterday"]
    new = _write(_not_applied(late.select("document_id", "date").where(F.col("date") <= F.lit(yesterday)).distinct(), root), f"{path}/pings")
    days: list[dt.date] = sorted(r["date"] for r in new.select("date").distinct().collect())
    if not days:
        return spark.createDataFrame([], SUMMARY)
    touched = _write(late_changes.touched_pings(date_window(tables.migration_stable, days[0], days[-1]), new), f"{path}/touched")

    def stable(report: str) -> DataFrame:
        return serving.read_table(spark, root, report, serving.STABLE, spec).where(F.col("date").isin(days))

    def plan(report: str) -> DataFrame:
        present = late_changes.with_support(report, stable(report), stable("client_outcomes"), spec)
        changes = late_changes.late_changes(report, tables, touched, yesterday, spec)
        rows = _write(late_changes.add_changes(report, present, changes, spec), f"{path}/{report}")
        return rows.groupBy(F.lit(report).alias("report"), "date").agg(
            F.count_if(F.expr("after AND NOT before")).alias("added_rows"),
            F.count_if(F.expr("before AND NOT after")).alias("removed_rows"),
            F.count_if(F.expr("before AND after AND differs")).alias("changed_rows"),
            F.count_if("after").alias("row_count"),
        )

    found = reduce(DataFrame.unionByName, serving._per_report(list(late_changes.REPORT_NAMES), plan, parallelism))
    pings = touched.where("is_late").groupBy(F.to_date("submission_timestamp").alias("date")).agg(F.count("*").alias("late_pings"))
    reports = F.explode(F.array(*map(F.lit, late_changes.REPORT_NAMES))).alias("report")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("added_rows", "removed_rows", "changed_rows", "row_count")]
    summary = pings.select(reports, "date", "late_pings").join(found, ["report", "date"], "left").select("report", "date", "late_pings", *numbers)
    summary = _write(summary, f"{path}/planned")
    _finish(spark, root, spec, parallelism)
    return summary
