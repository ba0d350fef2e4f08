"""What late pings change in the reports of closed days, from the pings of the clients that sent them.

With each day as its own window, every count of a report is a sum over clients. So late pings change a
row by what their clients contribute to it with them, less what they contribute without them, and no
other client's pings are needed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions import as_date, utc_date
from shiftwatch.operators import mark_possible
from shiftwatch.plans.registry import REPORTS
from shiftwatch.sources import PingTables
from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec

# The reports on migration pings, and those of them that count pings and not clients.
REPORT_NAMES = tuple(name for name in REPORTS if name != "hourly_active_clients")
PER_PING = ("failure_reasons", "success_reasons", "component_durations")
# Holds what a row stands for; a row without support doesn't exist.
SUPPORT = "support"


def key_of(report: str) -> list[str]:
    """The columns that name a row of a report whose days are windows of their own."""
    return list(dict.fromkeys(["date", *REPORTS[report].key]))


def counts_of(report: str, spec: RolloutSpec = DEFAULT_SPEC) -> list[str]:
    return [c for c in REPORTS[report].schema(spec).fieldNames() if c not in key_of(report)]


def touched_pings(pings: DataFrame, late: DataFrame) -> DataFrame:
    """All of `pings` from clients on days for which they have a late one, with `is_late`.

    `late` holds document_id and date. Pings without a client id count as those of one client.
    """
    dated = pings.withColumn("date", utc_date("submission_timestamp"))
    senders = dated.join(late, ["document_id", "date"]).select(F.col("client_info.client_id").alias("sender"), F.col("date").alias("day")).distinct()
    # Few clients have late pings, so most pings need not be shuffled to find theirs.
    near = mark_possible(dated, ["client_info.client_id", "date"], senders).where("_possible").drop("_possible")
    same = near["client_info.client_id"].eqNullSafe(senders["sender"]) & (near["date"] == senders["day"])
    marked = near.join(senders, same, "left_semi").join(late.withColumn("is_late", F.lit(True)), ["document_id", "date"], "left")
    return marked.select(*pings.columns, F.coalesce("is_late", F.lit(False)).alias("is_late"))


def with_support(report: str, rows: DataFrame, outcomes: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """`rows` of a report with their support: the first count, or the clients first seen in a row's minute.

    The error counts may all be zero, so theirs comes from `outcomes`, the rows of client_outcomes.
    """
    if report != "component_error_counts":
        return rows.withColumn(SUPPORT, F.col(counts_of(report, spec)[0]))
    return rows.join(outcomes.select("date", "minute", F.col("attempts").alias(SUPPORT)), ["date", "minute"])


def build_days(report: str, tables: PingTables, pings: DataFrame, end: dt.date, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """A report over `pings` up to `end`, each day as its own window, with support."""
    after, source = as_date(end) + dt.timedelta(days=1), replace(tables, migration_stable=pings)

    def build(name: str) -> DataFrame:
        return REPORTS[name].build(source, after, None, end, spec=spec, scope="day")

    return with_support(report, build(report), build("client_outcomes"), spec)


def late_changes(report: str, tables: PingTables, touched: DataFrame, end: dt.date, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows of a report with what the late ones of the `touched` pings add to each count; it may be negative."""
    columns = [*counts_of(report, spec), SUPPORT]
    late, in_time = F.col("is_late"), ~F.col("is_late")
    now = build_days(report, tables, touched.where(late if report in PER_PING else F.lit(True)).drop("is_late"), end, spec)
    if report in PER_PING:
        return now
    before = build_days(report, tables, touched.where(in_time).drop("is_late"), end, spec)
    before = before.select(*key_of(report), *[(-F.col(c)).alias(c) for c in columns])
    return now.unionByName(before).groupBy(*key_of(report)).agg(*[F.sum(c).alias(c) for c in columns])


def add_changes(report: str, rows: DataFrame, changes: DataFrame, spec: RolloutSpec = DEFAULT_SPEC, sign: int = 1) -> DataFrame:
    """`rows` with `changes` added (or taken away, with `sign` -1), and per row whether it existed before, exists now, and differs.

    Rows that exist on neither side are left out.
    """
    counts = counts_of(report, spec)
    old, new = F.lit(0).cast("long"), F.lit(None).cast("boolean")
    moved = reduce(or_, [F.col(c) != 0 for c in counts])
    left = rows.select(*key_of(report), *counts, SUPPORT, F.col(SUPPORT).alias("base"), new.alias("moved"))
    right = changes.select(*key_of(report), *[(sign * F.col(c)).alias(c) for c in (*counts, SUPPORT)], old.alias("base"), moved.alias("moved"))
    merged = left.unionByName(right).groupBy(*key_of(report)).agg(
        *[F.sum(c).alias(c) for c in (*counts, SUPPORT, "base")], F.coalesce(F.bool_or("moved"), F.lit(False)).alias("moved")
    )
    merged = merged.withColumn("before", F.col("base") > 0).withColumn("after", F.col(SUPPORT) > 0).where("before OR after")
    return merged.select(*REPORTS[report].schema(spec).fieldNames(), "before", "after", (F.col("moved") | (F.col("before") != F.col("after"))).alias("differs"))


def late_ping_impact(tables: PingTables, pings: DataFrame, touched: DataFrame, start: dt.date, end: dt.date, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Per report and day from `start` to `end`: its rows with and without the late ones of `touched`, and how many differ.

    `pings` are all migration pings of these days. A row differs if only one side has its key or any count
    is another. Every day appears for each report.
    """

    def impact(report: str) -> DataFrame:
        now = build_days(report, tables, pings, end, spec)
        # Taking the changes away leads back to the time of closing, so "after" is what was there first.
        rows = add_changes(report, now, late_changes(report, tables, touched, end, spec), spec, sign=-1)
        return rows.groupBy(F.lit(report).alias("report"), "date").agg(
            F.count_if("after").alias("rows_at_close"), F.count_if("before").alias("rows_now"), F.count_if("differs").alias("changed_rows")
        )

    found = reduce(DataFrame.unionByName, map(impact, REPORT_NAMES))
    days = F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("date")
    every = pings.sparkSession.createDataFrame([(name,) for name in REPORT_NAMES], "report string").select("report", days)
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_at_close", "rows_now", "changed_rows")]
    return every.join(found, ["report", "date"], "left").select("report", "date", *numbers)
