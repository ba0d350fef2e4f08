"""Keeping each report as a live table for today, a stable table for history and a view.

Layout under a root folder, for a report `r`:

- `<root>/r_stable/`: history, partitioned by `date` (and `migration_type` for the four
  per-component reports). Partitions of a day are replaced once its rows are computed, so
  a rerun never duplicates rows and a day that became empty is cleared.
- `<root>/r_live/<slot>/`: today only, unpartitioned. Refreshes write to a few slots in
  turn, and the newest complete one is the table. So readers see all rows of one refresh,
  a failed refresh changes nothing, and a reading stays valid while the next ones run.
- a stored view `r`: stable rows before the run date plus live rows on it. It reads
  only the two report tables, never a ping. Views of single components build on it.

Views are kept in the session's current database, which serves one root. History is
overwritten in place. Run one writer per report.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwatch.functions import DateLike, as_date, relative_dates
from shiftwatch.plans.registry import REPORTS, ReportDef
from shiftwatch.sources import PingTables
from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec

STABLE = "stable"
LIVE = "live"

# Folders that a live table's refreshes write to in turn. With a refresh every 15 minutes,
# a reading has three quarters of an hour before its files are overwritten.
LIVE_SLOTS = 4

ROOT_PROPERTY, DAY_PROPERTY = "shiftwatch.root", "shiftwatch.as_of"

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def table_path(root: str, report: str, tier: str) -> str:
    return f"{root.rstrip('/')}/{report}_{tier}"


def _partition_path(path: str, values: dict[str, object]) -> str:
    parts = [path]
    for col, value in values.items():
        text = value.isoformat() if isinstance(value, dt.date) else str(value)
        parts.append(f"{col}={text}")
    return "/".join(parts)


def _report(name: str) -> ReportDef:
    if name not in REPORTS:
        raise KeyError(f"unknown report {name!r}; known: {sorted(REPORTS)}")
    return REPORTS[name]


def _selected(rdef: ReportDef, spec: RolloutSpec, components: Iterable[str] | None) -> tuple[str, ...] | None:
    """None means "all components"; a subset only applies to per-component reports."""
    if components is None or not rdef.per_component:
        return None
    chosen = spec.check_components(tuple(components))
    return None if set(chosen) == set(spec.components) else chosen


def _live_slot(spark: SparkSession, root: str, report: str) -> int | None:
    """The slot that holds a live table: the one that was completed last, if any."""
    completed = {}
    for slot in range(LIVE_SLOTS):
        # Spark leaves this mark once all files of a write are in place.
        mark = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path(root, report, LIVE)}/{slot}/_SUCCESS")
        files = mark.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(mark):
            completed[slot] = files.getFileStatus(mark).getModificationTime()
    return max(completed, key=completed.get) if completed else None


def _current_path(spark: SparkSession, root: str, report: str, tier: str) -> str:
    """The folder with a table's present rows."""
    path = table_path(root, report, tier)
    return path if tier == STABLE else f"{path}/{_live_slot(spark, root, report) or 0}"


def read_table(spark: SparkSession, root: str, report: str, tier: str, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """A report table in its declared column order; a table never written reads as empty."""
    rdef = _report(report)
    schema = rdef.schema(spec)
    path = _current_path(spark, root, report, tier)
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return False


def _clustered(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """One writer task per partition value, so each partition gets few files, not one per task."""
    return df.repartition(*partition_cols) if partition_cols else df


def _counted(df: DataFrame, counts: dict[str, Column] | None = None) -> tuple[DataFrame, Observation]:
    """Attach row counters that the write itself fills in, so no second job counts rows.

    Callers attach them after the write's repartition, in the final stage, whose task
    updates Spark applies once even when tasks or earlier stages are rerun.
    """
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    metrics = counts or {"rows": F.count(F.lit(1))}
    return df.observe(observation, *[c.alias(name) for name, c in metrics.items()]), observation


def _write_table(df: DataFrame, path: str, cols: list[str], dynamic: bool = False) -> int:
    data, observation = _counted(_clustered(df, cols))
    writer = data.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return observation.get["rows"]


def _clear_partition(spark: SparkSession, rdef: ReportDef, spec: RolloutSpec, path: str, fixed: dict, rest: list[str]) -> None:
    """Empty one partition folder by overwriting it with no rows."""
    empty = spark.createDataFrame([], rdef.schema(spec)).drop(*fixed.keys())
    writer = empty.write.mode("overwrite")
    if rest:
        writer = writer.partitionBy(*rest)
    writer.parquet(_partition_path(path, fixed))


def write_live(df: DataFrame, root: str, report: str, as_of: DateLike) -> int:
    """Make `df` the live table, in one step for its readers, and move the view on to `as_of`; returns its rows."""
    spark = df.sparkSession
    current = _live_slot(spark, root, report)
    slot = 0 if current is None else (current + 1) % LIVE_SLOTS
    data, observation = _counted(df)
    writer = data.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(f"{table_path(root, report, LIVE)}/{slot}")
    refresh_view(spark, root, report, as_of)
    return observation.get["rows"]


def refresh_live(
    report: str,
    tables: PingTables,
    root: str,
    as_of: DateLike,
    spec: RolloutSpec = DEFAULT_SPEC,
    components: Iterable[str] | None = None,
) -> int:
    """Replace the live table with the report for today alone; returns the table's rows.

    Only today's live pings are read (and, for the hourly report, the stable new-app
    tiers at today's date). With a subset of components, only their rows are replaced.
    """
    rdef = _report(report)
    today = as_date(as_of)
    chosen = _selected(rdef, spec, components)
    df = rdef.build(tables, today, today, today, LIVE, spec, chosen, "window")
    if chosen is not None:
        present = read_table(df.sparkSession, root, report, LIVE, spec)
        df = present.where(~F.col("migration_type").isin(list(chosen))).unionByName(df)
    return write_live(df, root, report, today)


def backfill_stable(
    report: str,
    tables: PingTables,
    root: str,
    as_of: DateLike,
    start: DateLike | None = None,
    end: DateLike | None = None,
    scope: str = "window",
    spec: RolloutSpec = DEFAULT_SPEC,
    components: Iterable[str] | None = None,
) -> int:
    """Rebuild the stable table from history in one run, replacing its contents.

    The window ends two days before `as_of` unless given; `scope` says whether the
    per-client steps see the window as one unit or each day on its own. With a subset of
    components, only their partitions are replaced. Returns the rows written.
    """
    rdef = _report(report)
    today = as_date(as_of)
    hi = as_date(end) if end is not None else relative_dates(today)["history_end"]
    chosen = _selected(rdef, spec, components)
    df = rdef.build(tables, today, start, hi, STABLE, spec, chosen, scope)
    return _replace_history(rdef, df, root, spec, chosen)


def _replace_history(rdef: ReportDef, df: DataFrame, root: str, spec: RolloutSpec, chosen) -> int:
    """Make `df` the stable table's contents (for a component subset: those components' rows)."""
    path = table_path(root, rdef.name, STABLE)
    cols = rdef.partition_columns
    spark = df.sparkSession
    if chosen is None:
        written = _write_table(df, path, cols)
    else:
        # Replace the selected components' partitions present in the new result, then
        # clear the ones that only the old table has. Partition lists hold one row per
        # (date, component), so they are small enough to compare on the driver.
        old = set()
        if _exists(spark, path, rdef.schema(spec)):
            old = _partitions(
                spark.read.schema(rdef.schema(spec)).parquet(path).where(F.col("migration_type").isin(list(chosen)))
            )
        new = _partitions(df)
        written = _write_table(df, path, cols, dynamic=True)
        for day, component in sorted(old - new):
            _clear_partition(spark, rdef, spec, path, {"date": day, "migration_type": component}, [])
    refresh_view(spark, root, rdef.name)
    return written


def _partitions(df: DataFrame) -> set[tuple]:
    return {(r["date"], r["migration_type"]) for r in df.select("date", "migration_type").distinct().collect()}


def restate_days(
    report: str,
    tables: PingTables,
    root: str,
    as_of: DateLike,
    days: Iterable[DateLike],
    spec: RolloutSpec = DEFAULT_SPEC,
    components: Iterable[str] | None = None,
) -> dict[dt.date, int]:
    """Replace the stable partitions of the given days, each computed as its own window.

    All days are computed in one pass with per-day client units, and one write replaces
    the partitions that have rows. Only then are the listed partitions without rows
    cleared, so a computation that fails leaves the old days as they were. Other days are
    never touched. Returns the rows written per day.
    """
    rdef = _report(report)
    day_list = sorted({as_date(d) for d in days})
    if not day_list:
        return {}
    path = table_path(root, report, STABLE)
    cols = rdef.partition_columns
    chosen = _selected(rdef, spec, components)
    spark = tables.migration_stable.sparkSession
    df = rdef.build(tables, as_date(as_of), day_list[0], day_list[-1], STABLE, spec, chosen, "day")
    df = df.where(F.col("date").isin(day_list))
    parts = [{"date": day} for day in day_list]
    if len(cols) > 1:
        parts = [part | {"migration_type": c} for part in parts for c in chosen or spec.components]
    same = [reduce(and_, [F.col(name) == F.lit(value) for name, value in part.items()]) for part in parts]
    data, observation = _counted(_clustered(df, cols), {f"p{i}": F.count_if(cond) for i, cond in enumerate(same)})
    writer = data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*cols).parquet(path)
    written = [observation.get[f"p{i}"] for i in range(len(parts))]
    for part, rows in zip(parts, written):
        if not rows:
            _clear_partition(spark, rdef, spec, path, part, [])
    refresh_view(spark, root, report)
    return {day: sum(n for part, n in zip(parts, written) if part["date"] == day) for day in day_list}


def append_day(
    report: str,
    tables: PingTables,
    root: str,
    day: DateLike,
    as_of: DateLike,
    spec: RolloutSpec = DEFAULT_SPEC,
    components: Iterable[str] | None = None,
) -> int:
    """Add one day's report to the stable table, replacing that day, so reruns are safe."""
    return restate_days(report, tables, root, as_of, [day], spec, components)[as_date(day)]


def _served_rows(spark: SparkSession, root: str, report: str, today: dt.date, spec: RolloutSpec) -> str:
    """SQL for the stable rows before `today` and the live rows on it, from the tables' present folders."""
    columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in _report(report).schema(spec))
    parts = []
    for tier, compare in ((STABLE, "<"), (LIVE, "=")):
        path = _current_path(spark, root, report, tier)
        try:
            spark.read.parquet(path)
        except AnalysisException as err:  # never written, or written without any row
            if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            continue
        quoted = path.replace("`", "``")
        parts.append(f"SELECT {columns} FROM parquet.`{quoted}` WHERE date {compare} DATE '{today}'")
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in _report(report).schema(spec))
    return " UNION ALL ".join(parts) or f"SELECT {nothing} WHERE false"


def _view_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Properties of a stored view; none if it doesn't exist."""
    if not spark.catalog.tableExists(name):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def _store_view(spark: SparkSession, name: str, query: str, properties: dict[str, str]) -> None:
    """Create a stored view, or change it in one step, so that readers always find it."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        spark.sql(f"CREATE VIEW {name} AS {query}")
    if properties:
        pairs = ", ".join("'{}' = '{}'".format(k, v.replace("'", "\\'")) for k, v in properties.items())
        spark.sql(f"ALTER VIEW {name} SET TBLPROPERTIES ({pairs})")


def refresh_view(spark: SparkSession, root: str, report: str, as_of: DateLike | None = None, spec: RolloutSpec = DEFAULT_SPEC) -> None:
    """Point a report's view, if it has one over `root`, to the tables as they are now.

    With `as_of`, a view of an earlier day moves on to it. Views of components follow.
    """
    known = _view_properties(spark, report)
    if known.get(ROOT_PROPERTY) == root:
        day = as_date(known[DAY_PROPERTY])
        serving_view(spark, root, report, day if as_of is None else max(day, as_date(as_of)), spec=spec)


def serving_view(
    spark: SparkSession,
    root: str,
    report: str,
    as_of: DateLike,
    view_name: str | None = None,
    spec: RolloutSpec = DEFAULT_SPEC,
    component: str | None = None,
) -> DataFrame:
    """Stable rows before `as_of` plus live rows on it, as a stored view that any session can read.

    The view is named like the report. With a component, a view `<report>_<component>` on top of
    it serves that component's slice of a per-component report; with `view_name`, that name is used.
    """
    today = as_date(as_of)
    if component is not None:
        if not _report(report).per_component:
            raise ValueError(f"{report} is not a per-component report")
        spec.check_components((component,))
    wanted = {ROOT_PROPERTY: root, DAY_PROPERTY: today.isoformat()}
    _store_view(spark, report, _served_rows(spark, root, report, today, spec), wanted)
    name = view_name or (report if component is None else f"{report}_{component}")
    if name != report:
        _store_view(spark, name, _slice(report, component), {})
    return spark.table(name)


def _slice(report: str, component: str | None) -> str:
    return f"SELECT * FROM {report}" + ("" if component is None else f" WHERE migration_type = '{component}'")


def component_views(spark: SparkSession, root: str, report: str, as_of: DateLike, spec: RolloutSpec = DEFAULT_SPEC) -> list[tuple[str, str | None]]:
    """Store a report's view and, on top of it, those of all its components; returns (view, component) of each dashboard output."""
    serving_view(spark, root, report, as_of, spec=spec)
    if not _report(report).per_component:
        return [(report, None)]
    for component in spec.components:
        _store_view(spark, f"{report}_{component}", _slice(report, component), {})
    return [(f"{report}_{component}", component) for component in spec.components]


def publish_views(spark: SparkSession, root: str, as_of: DateLike, spec: RolloutSpec = DEFAULT_SPEC, parallelism: int = 4) -> DataFrame:
    """Store every dashboard output as a view: one per report, or one per component where a report has them.

    Returns one row per view with the number and the first and last date of its rows, as another session reads them.
    """
    reader = spark.newSession()
    reader.catalog.setCurrentDatabase(spark.catalog.currentDatabase())

    def publish(report: str) -> list[tuple]:
        names = component_views(spark, root, report, as_of, spec)
        read = [reader.table(name).agg(F.count(F.lit(1)), F.min("date"), F.max("date")) for name, _ in names]
        seen = reduce(DataFrame.unionAll, [df.select(F.lit(c).cast("string"), "*") for df, (_, c) in zip(read, names)])
        return [(report, *row) for row in seen.collect()]

    rows = [row for found in _per_report(list(REPORTS), publish, parallelism) for row in found]
    return spark.createDataFrame(rows, "report string, migration_type string, row_count bigint, first_date date, last_date date")


def _summary(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def _per_report(names: list[str], work, parallelism: int) -> list:
    """Run `work(name)` for each report; independent reports are submitted as concurrent
    Spark jobs from a few threads, and results come back in report order."""
    if parallelism <= 1 or len(names) <= 1:
        return [work(name) for name in names]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(work, names))


def materialize(
    tables: PingTables,
    root: str,
    as_of: DateLike,
    only: str | None = None,
    component: str | None = None,
    spec: RolloutSpec = DEFAULT_SPEC,
    parallelism: int = 4,
) -> DataFrame:
    """Build stable and live tables and the serving view of every report, or of a selection.

    The stable table gets the history window (up to `as_of` - 2) and then yesterday,
    so no day is missing between the two tiers. A component alone selects the reports that
    have components. An unknown report name selects nothing and writes nothing. Returns one
    summary row per report and tier.
    """
    spark = tables.migration_stable.sparkSession
    today = as_date(as_of)
    yesterday = relative_dates(today)["yesterday"]
    names = [n for n, r in REPORTS.items() if n == only or only is None and (component is None or r.per_component)]
    comps = None if component is None else [component]

    def deploy(name: str) -> list[tuple]:
        rdef = _report(name)
        chosen = _selected(rdef, spec, comps)
        history = rdef.build(tables, today, None, relative_dates(today)["history_end"], STABLE, spec, chosen)
        closed_day = rdef.build(tables, today, yesterday, yesterday, STABLE, spec, chosen)
        stable = _replace_history(rdef, history.unionByName(closed_day), root, spec, chosen)
        live = refresh_live(name, tables, root, today, spec, comps)
        serving_view(spark, root, name, today, spec=spec)
        return [(name, STABLE, None, stable), (name, LIVE, today, live)]

    return _summary(spark, [row for rows in _per_report(names, deploy, parallelism) for row in rows])


def day_rollover(
    tables: PingTables,
    root: str,
    as_of: DateLike,
    reports: Iterable[str] | None = None,
    spec: RolloutSpec = DEFAULT_SPEC,
    parallelism: int = 4,
) -> DataFrame:
    """Close yesterday into the stable tables, then restart the live tables for `as_of`.

    Yesterday is written first, so it is never missing from both tiers; rerunning
    after late stable pings arrive recomputes it. Returns one row per report and tier.
    """
    spark = tables.migration_stable.sparkSession
    today = as_date(as_of)
    yesterday = relative_dates(today)["yesterday"]

    def roll(name: str) -> list[tuple]:
        stable = append_day(name, tables, root, yesterday, today, spec)
        live = refresh_live(name, tables, root, today, spec)
        serving_view(spark, root, name, today, spec=spec)
        return [(name, STABLE, yesterday, stable), (name, LIVE, today, live)]

    names = list(reports or REPORTS)
    return _summary(spark, [row for rows in _per_report(names, roll, parallelism) for row in rows])


def refresh_live_tables(
    tables: PingTables, root: str, as_of: DateLike, spec: RolloutSpec = DEFAULT_SPEC, parallelism: int = 4
) -> DataFrame:
    """Replace the live tables of all reports, each in one step for its readers; one row per report."""
    today = as_date(as_of)
    counts = _per_report(list(REPORTS), lambda name: refresh_live(name, tables, root, today, spec), parallelism)
    return _summary(tables.migration_stable.sparkSession, [(name, LIVE, today, n) for name, n in zip(REPORTS, counts)])


def append_stable_days(
    tables: PingTables,
    root: str,
    as_of: DateLike,
    days: Iterable[DateLike],
    reports: Iterable[str] | None = None,
    spec: RolloutSpec = DEFAULT_SPEC,
    parallelism: int = 4,
) -> DataFrame:
    """Replace the listed days of every stable report table; one row per report and day."""
    spark = tables.migration_stable.sparkSession
    day_list = list(days)

    def restate(name: str) -> list[tuple]:
        counts = restate_days(name, tables, root, as_of, day_list, spec)
        return [(name, STABLE, day, n) for day, n in sorted(counts.items())]

    names = list(reports or REPORTS)
    return _summary(spark, [row for rows in _per_report(names, restate, parallelism) for row in rows])
