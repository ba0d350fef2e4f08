"""Runnable jobs: each opens the six ping tables in a folder, runs one report, maintenance
step or analysis, and returns its result as a DataFrame.

Every job has the signature `job(spark, source_dir, *, as_of=None, ...)`:

- `source_dir` holds `<table>.parquet` for the six ping tables;
- `as_of` is the run date ("today"); by default the session's `shiftwatch.as_of`,
  else the day the live migration tier is on;
- jobs that keep tables write them below `root`, by default a folder per job under
  `shiftwatch.root` or the warehouse (see `shiftwatch.session.tables_root`).

Windows follow the maintenance schedule: a history run ("backfill") covers everything
up to `as_of` - 2, a live run covers `as_of` alone, and the analyses cover everything
up to `as_of`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch import serving
from shiftwatch.functions import DateLike, as_date, relative_dates
from shiftwatch.plans import adoption, analyses, approx, clean_history, failure_causes, late_changes, rollout_health
from shiftwatch.plans.registry import REPORTS, new_app_pings
from shiftwatch.serving import client_histories, erasure, late_pings
from shiftwatch.session import ensure_utc, tables_root
from shiftwatch.sources import PingTables, current_pings, date_window, load_tables, resolve_as_of, scan_pings, union_pings
from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec

LANDINGS_SCHEMA = "document_id string, source string, landed_at timestamp"


def open_tables(
    spark: SparkSession, source_dir: str, as_of: DateLike | None = None, spec: RolloutSpec = DEFAULT_SPEC
) -> tuple[PingTables, dt.date]:
    """The six tables of a folder and the run date."""
    ensure_utc(spark)
    tables = load_tables(spark, source_dir, spec)
    return tables, resolve_as_of(spark, tables, as_of)


def migration_pings(tables: PingTables, today: dt.date, start=None, end=None) -> DataFrame:
    """Migration pings under the source-view rule (stable before today, live on today),
    dated from `start` to `end` (by default everything up to today)."""
    return current_pings(tables.migration_live, tables.migration_stable, today, start, end if end is not None else today)


def current_new_app(tables: PingTables, today: dt.date, start=None, end=None) -> DataFrame:
    """New-app pings under the source-view rule: stable before today, live on today."""
    hi = end if end is not None else today
    parts = [
        current_pings(live, stable, today, start, hi).select(
            "submission_timestamp", F.col("client_info.client_id").alias("client_id")
        )
        for live, stable in (
            (tables.migration_live, tables.migration_stable),
            (tables.baseline_live, tables.baseline_stable),
        )
    ]
    return union_pings(*parts)


def current_old_app(tables: PingTables, today: dt.date, start=None, end=None) -> DataFrame:
    """Old-app pings under the source-view rule: stable before today, live on today."""
    return current_pings(tables.core_live, tables.core_stable, today, start, end if end is not None else today)


# --- The nine reports: history, live and per-day forms -------------------------------


def _named(fn, name: str, doc: str):
    fn.__name__ = name
    fn.__qualname__ = name
    fn.__doc__ = doc
    return fn


def _backfill_job(report: str):
    def job(spark: SparkSession, source_dir: str, as_of: DateLike | None = None, root: str | None = None) -> DataFrame:
        tables, today = open_tables(spark, source_dir, as_of)
        where = root or tables_root(spark, f"{report}_backfill", source_dir)
        serving.backfill_stable(report, tables, where, today)
        return serving.read_table(spark, where, report, serving.STABLE)

    return _named(
        job,
        f"{report}_backfill",
        f"Rebuild the stable `{report}` table from all history up to as_of - 2, "
        "as one window, partitioned by date; returns the table.",
    )


def _live_job(report: str):
    def job(
        spark: SparkSession,
        source_dir: str,
        as_of: DateLike | None = None,
        root: str | None = None,
        components: Iterable[str] | None = None,
    ) -> DataFrame:
        tables, today = open_tables(spark, source_dir, as_of)
        where = root or tables_root(spark, f"{report}_live", source_dir)
        serving.refresh_live(report, tables, where, today, components=components)
        return serving.read_table(spark, where, report, serving.LIVE)

    return _named(
        job,
        f"{report}_live",
        f"Replace the live `{report}` table with today's rows, read from today's live pings; "
        "returns the table. Run it on the refresh interval.",
    )


def _day_scope_job(report: str):
    def job(spark: SparkSession, source_dir: str, as_of: DateLike | None = None, start: DateLike | None = None) -> DataFrame:
        tables, today = open_tables(spark, source_dir, as_of)
        return REPORTS[report].build(tables, today, start, today, serving.STABLE, scope="day")

    return _named(
        job,
        f"{report}_day_scope",
        f"`{report}` up to as_of with each UTC date as its own window, in one pass: "
        "what a history built from daily appends holds.",
    )


client_outcomes_backfill = _backfill_job("client_outcomes")
client_outcomes_by_build_backfill = _backfill_job("client_outcomes_by_build")
component_error_counts_backfill = _backfill_job("component_error_counts")
component_attempts_backfill = _backfill_job("component_attempts")
failure_reasons_backfill = _backfill_job("failure_reasons")
success_reasons_backfill = _backfill_job("success_reasons")
component_durations_backfill = _backfill_job("component_durations")
total_durations_backfill = _backfill_job("total_durations")
hourly_active_clients_backfill = _backfill_job("hourly_active_clients")

client_outcomes_live = _live_job("client_outcomes")
client_outcomes_by_build_live = _live_job("client_outcomes_by_build")
component_error_counts_live = _live_job("component_error_counts")
component_attempts_live = _live_job("component_attempts")
failure_reasons_live = _live_job("failure_reasons")
success_reasons_live = _live_job("success_reasons")
component_durations_live = _live_job("component_durations")
total_durations_live = _live_job("total_durations")
hourly_active_clients_live = _live_job("hourly_active_clients")

client_outcomes_day_scope = _day_scope_job("client_outcomes")
client_outcomes_by_build_day_scope = _day_scope_job("client_outcomes_by_build")
component_error_counts_day_scope = _day_scope_job("component_error_counts")
component_attempts_day_scope = _day_scope_job("component_attempts")
total_durations_day_scope = _day_scope_job("total_durations")


# --- Table maintenance -----------------------------------------------------------------


def deploy_all_reports(
    spark: SparkSession,
    source_dir: str,
    as_of: DateLike | None = None,
    root: str | None = None,
    report: str | None = None,
    component: str | None = None,
) -> DataFrame:
    """Build stable and live tables and serving views for all reports, or a selection.

    One row per (report, tier) with its row count; an unknown report writes nothing.
    """
    tables, today = open_tables(spark, source_dir, as_of)
    where = root or tables_root(spark, "deploy_all_reports", source_dir)
    return serving.materialize(tables, where, today, only=report, component=component)


def serving_view_client_outcomes(
    spark: SparkSession, source_dir: str, as_of: DateLike | None = None, root: str | None = None
) -> DataFrame:
    """Deploy the client outcomes report, then serve it: stable history before today plus
    today's live rows, under the view name `client_outcomes`."""
    tables, today = open_tables(spark, source_dir, as_of)
    where = root or tables_root(spark, "serving_view_client_outcomes", source_dir)
    serving.materialize(tables, where, today, only="client_outcomes")
    serving.serving_view(spark, where, "client_outcomes", today)
    return spark.table("client_outcomes")


def component_report_view(
    spark: SparkSession,
    source_dir: str,
    as_of: DateLike | None = None,
    root: str | None = None,
    report: str = "component_attempts",
    component: str = "settings",
) -> DataFrame:
    """The per-component outputs: deploy a per-component report, serve each component's
    slice of it as the view `<report>_<component>`, and return the chosen one."""
    tables, today = open_tables(spark, source_dir, as_of)
    where = root or tables_root(spark, "component_report_view", source_dir)
    serving.materialize(tables, where, today, only=report)
    serving.component_views(spark, where, report, today)
    return spark.table(f"{report}_{component}")


def publish_dashboard_outputs(
    spark: SparkSession, source_dir: str, as_of: DateLike | None = None, root: str | None = None
) -> DataFrame:
    """Deploy all reports and store each dashboard output as a view that any session can read.

    One row per view with its number of rows and their first and last date.
    """
    tables, today = open_tables(spark, source_dir, as_of)
    where = root or tables_root(spark, "publish_dashboard_outputs", source_dir)
    serving.materialize(tables, where, today)
    return serving.publish_views(spark, where, today)


def refresh_live_reports(
    spark: SparkSession, source_dir: str, as_of: DateLike | None = None, root: str | None = None
) -> DataFrame:
    """The run every 15 minutes: replace today's live tables of all reports while dashboards keep reading them."""
    tables, today = open_tables(spark, source_dir, as_of)
    where = root or tables_root(spark, "refresh_live_reports", source_dir)
    return serving.refresh_live_tables(tables, where, today)


def append_stable_day(
    spark: SparkSession, source_dir: str, as_of: DateLike | None = None, root: str | None = None
) -> DataFrame:
    """Daily job: replace yesterday's partition of all nine stable tables; safe to rerun."""
    tables, today = open_tables(spark, source_dir, as_of)
    where = root or tables_root(spark, "append_stable_day", source_dir)
    return serving.append_stable_days(tables, where, today, [relative_dates(today)["yesterday"]])


def day_rollover(spark: SparkSession, source_dir: str, as_of: DateLike | None = None, root: str | None = None) -> DataFrame:
    """At midnight: write yesterday's stable partitions, then restart the live tables."""
    tables, today = open_tables(spark, source_dir, as_of)
    where = root or tables_root(spark, "day_rollover", source_dir)
    return serving.day_rollover(tables, where, today)


def restate_stable_days(
    spark: SparkSession,
    source_dir: str,
    as_of: DateLike | None = None,
    root: str | None = None,
    days: Iterable[DateLike] | None = None,
) -> DataFrame:
    """Recompute chosen past days of every stable table, so late pings get counted.

    By default the four days before as_of, the span in which late pings still arrive.
    """
    tables, today = open_tables(spark, source_dir, as_of)
    where = root or tables_root(spark, "restate_stable_days", source_dir)
    chosen = [as_date(d) for d in days] if days is not None else [today - dt.timedelta(days=n) for n in (4, 3, 2, 1)]
    summary = serving.append_stable_days(tables, where, today, chosen)
    if late_pings.is_used(spark, where):
        late_pings.mark_applied(late_migration_pings(spark, source_dir, tables).where(F.col("date").isin(chosen)), where)
    return summary


def apply_late_pings(spark: SparkSession, source_dir: str, as_of: DateLike | None = None, root: str | None = None) -> DataFrame:
    """Bring pings that missed the daily append of their date into the stable tables, changing only what they affect.

    For tables kept by daily appends; run it nightly. It may run again at any time, and after
    `restate_stable_days`. One row per report and day that got pings, with the rows they changed.
    """
    tables, today = open_tables(spark, source_dir, as_of)
    where = root or tables_root(spark, "apply_late_pings", source_dir)
    return late_pings.apply_late_pings(tables, late_migration_pings(spark, source_dir, tables), where, today)


def erase_clients(
    spark: SparkSession, source_dir: str, requests: DataFrame, target: str, as_of: DateLike | None = None, root: str | None = None
) -> DataFrame:
    """Carry out deletion requests (client_id): write all tables to `target` without these clients, then correct the reports.

    Closed days that lost a ping are restated and the live tables refreshed from the new tables. The old
    ones are left for the caller to delete. One row per table and date: rows_before and rows_erased.
    """
    _, today = open_tables(spark, source_dir, as_of)
    where = root or tables_root(spark, "erase_clients", source_dir)
    summary = erasure.write_without_clients(spark, source_dir, requests, target)
    lost = summary.where((F.col("rows_erased") > 0) & (F.col("table_name") != erasure.LANDINGS) & (F.col("date") < today))
    restate_stable_days(spark, target, today, where, [r["date"] for r in lost.select("date").distinct().collect()])
    refresh_live_reports(spark, target, today, where)
    return summary


# --- Analyses over everything up to as_of -------------------------------------------------


def component_metrics_long(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Migration pings unpivoted to one row per ping and component, raw values."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.component_metrics_long(migration_pings(tables, today))


def client_migration_status(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per client: first-seen minute, failed components and outcome."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.client_migration_status(migration_pings(tables, today))


def client_build_status(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per client and build: first-seen minute, failed components and outcome."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.client_build_status(migration_pings(tables, today))


def component_attempt_numbers(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Every component attempt, numbered per client in time order, retries marked."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.component_attempt_numbers(migration_pings(tables, today))


def client_total_durations(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per client: first date, summed durations over all pings and components, pings."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.client_total_durations(migration_pings(tables, today))


def core_segment_hourly_clients(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Distinct old-app clients per hour for every app, OS and channel combination."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.core_segment_hourly_clients(current_old_app(tables, today))


def daily_active_clients(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Distinct clients per day on the new app and on the old-app segment."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.daily_active_clients(
        current_new_app(tables, today), current_old_app(tables, today), DEFAULT_SPEC.segment
    )


def migration_progress_by_day(
    spark: SparkSession, source_dir: str, as_of: DateLike | None = None, start: DateLike | None = None
) -> DataFrame:
    """Per day: new-app clients so far, old-app segment clients, and those already migrated.

    Days run from `start` (default: the first day of the rollout) to as_of.
    """
    tables, today = open_tables(spark, source_dir, as_of)
    start = as_date(start or DEFAULT_SPEC.first_day)
    new_app = current_new_app(tables, today, start)
    old_app = current_old_app(tables, today, start)
    return analyses.migration_progress_by_day(new_app, old_app, DEFAULT_SPEC.segment, start, today)


def time_to_full_migration(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """How long old-app clients take until everything has migrated, counting those still waiting."""
    tables, today = open_tables(spark, source_dir, as_of)
    start = DEFAULT_SPEC.first_day
    return adoption.time_to_full_migration(migration_pings(tables, today, start), current_old_app(tables, today, start), start, today)


def rolling_active_clients(
    spark: SparkSession, source_dir: str, as_of: DateLike | None = None, root: str | None = None
) -> DataFrame:
    """Distinct clients of each app within the last day, 7 days and 28 days, for every date of the rollout.

    Each client's last weeks are stored as of yesterday, so a daily run reads two days of pings:
    yesterday's from the stable tier and today's from the live one.
    """
    tables, today = open_tables(spark, source_dir, as_of)
    where = root or tables_root(spark, "rolling_active_clients", source_dir)

    def pings(start: dt.date, end: dt.date) -> tuple[DataFrame, DataFrame]:
        return current_new_app(tables, today, start, end), current_old_app(tables, today, start, end)

    histories, closed = client_histories.update(spark, where, pings, DEFAULT_SPEC.first_day, relative_dates(today)["yesterday"])
    now = adoption.add_days(histories, adoption.client_histories(*pings(today, today), today), 1)
    return closed.unionByName(adoption.active_clients(now, today, 1))


def clients_on_both_apps(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per hour: clients on the new app, on the old-app segment, and on both."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.clients_on_both_apps(
        current_new_app(tables, today), current_old_app(tables, today), DEFAULT_SPEC.segment
    )


def stuck_clients(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Clients that failed a component at least three times and never passed it."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.stuck_clients(migration_pings(tables, today))


def recovered_clients(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per component: clients that failed and how many passed later."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.recovered_clients(migration_pings(tables, today))


def attempts_until_success(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per component: how many attempts clients needed up to their first non-failing one."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.attempts_until_success(migration_pings(tables, today))


def top_failure_reasons(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """The five most frequent decoded failure reasons per component."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.top_failure_reasons(migration_pings(tables, today))


def failure_share_by_build(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per day, build and component: attempts, failures and the failed share."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.failure_share_by_build(migration_pings(tables, today))


def build_adoption(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per day and build: distinct clients and their share of the day's clients."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.build_adoption(migration_pings(tables, today))


def chatty_clients(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per day: the ten clients sending the most migration pings."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.chatty_clients(migration_pings(tables, today))


def version_failure_trend(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per day, component and version: attempts, failures and the failed share."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.version_failure_trend(migration_pings(tables, today))


def recovery_latency(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per component: whole hours from a client's first failure to its first later pass."""
    tables, today = open_tables(spark, source_dir, as_of)
    return analyses.recovery_latency(migration_pings(tables, today))


def ping_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tier and date: pings, repeated ids, missing parts and out-of-catalog values,
    over all rows of both migration tiers (no run date involved)."""
    ensure_utc(spark)
    tables = load_tables(spark, source_dir)
    return analyses.ping_quality_audit({"stable": tables.migration_stable, "live": tables.migration_live})


# --- Effects of the rollout -----------------------------------------------------------------


def activity_pings(tables: PingTables, today: dt.date, start=None) -> DataFrame:
    """New-app activity pings under the source-view rule."""
    return current_pings(tables.baseline_live, tables.baseline_stable, today, start, today)


def rollout_funnel(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """By last day on the old app: clients that reached the new app and that migrated fully."""
    tables, today = open_tables(spark, source_dir, as_of)
    start = DEFAULT_SPEC.first_day
    return rollout_health.rollout_funnel(
        migration_pings(tables, today, start), activity_pings(tables, today, start), current_old_app(tables, today, start)
    )


def retention_after_migration(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per first migration day and outcome: the share of clients active on each later day."""
    tables, today = open_tables(spark, source_dir, as_of)
    start = DEFAULT_SPEC.first_day
    return rollout_health.retention_after_migration(
        migration_pings(tables, today, start), activity_pings(tables, today, start), today
    )


def failure_reason_surges(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per day, component and failure reason: clients affected, against the week before."""
    tables, today = open_tables(spark, source_dir, as_of)
    return rollout_health.failure_reason_surges(migration_pings(tables, today, DEFAULT_SPEC.first_day))


def first_bad_build(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per component, the app build from which first attempts fail more often than before, and whether that calls for an alarm."""
    tables, today = open_tables(spark, source_dir, as_of)
    return rollout_health.first_bad_build(migration_pings(tables, today, DEFAULT_SPEC.first_day))


def failing_component_pairs(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """For each pair of components: clients that failed both, and how far that exceeds chance."""
    tables, today = open_tables(spark, source_dir, as_of)
    return rollout_health.failing_component_pairs(migration_pings(tables, today, DEFAULT_SPEC.first_day))


def outcomes_by_last_old_app(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Migration outcomes by the app, system and update channel that clients used last before they migrated."""
    tables, today = open_tables(spark, source_dir, as_of)
    start = DEFAULT_SPEC.first_day
    return failure_causes.outcomes_by_last_old_app(migration_pings(tables, today, start), current_old_app(tables, today, start))


def returns_to_old_app(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per component, whether clients for whom it failed go back to the old app more often than others."""
    tables, today = open_tables(spark, source_dir, as_of)
    start = DEFAULT_SPEC.first_day
    return failure_causes.returns_to_old_app(migration_pings(tables, today, start), current_old_app(tables, today, start), today)


def slower_component_versions(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per component version, how often its migrations take longer than those of the other versions."""
    tables, today = open_tables(spark, source_dir, as_of)
    return failure_causes.slower_component_versions(migration_pings(tables, today, DEFAULT_SPEC.first_day))


def failure_reason_sets(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Sets of failure reasons, across components, that occur together in one migration attempt."""
    tables, today = open_tables(spark, source_dir, as_of)
    return failure_causes.failure_reason_sets(migration_pings(tables, today, DEFAULT_SPEC.first_day))


def late_ping_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ping table and day: how long pings took to land and how many missed the daily append.

    Reads the log of landings, `ping_landings`, beside the ping tables.
    """
    ensure_utc(spark)
    tables = load_tables(spark, source_dir)
    landings = scan_pings(spark, f"{source_dir.rstrip('/')}/ping_landings.parquet", LANDINGS_SCHEMA)
    logged = {name: getattr(tables, name) for name in ("migration_live", "baseline_live", "core_live", "migration_stable")}
    return rollout_health.late_ping_lag(logged, landings)


def late_migration_pings(spark: SparkSession, source_dir: str, tables: PingTables) -> DataFrame:
    """document_id and date of the migration pings that missed the daily append of their date, by the landing log."""
    landings = scan_pings(spark, f"{source_dir.rstrip('/')}/ping_landings.parquet", LANDINGS_SCHEMA)
    return rollout_health.late_pings(tables.migration_stable, landings.where("source = 'migration_stable'"))


def late_ping_impact(
    spark: SparkSession, source_dir: str, as_of: DateLike | None = None, root: str | None = None
) -> DataFrame:
    """Per report and closed day: how many report rows late pings have changed since the daily append.

    Days with changed rows are those that `restate_stable_days` would change.
    """
    tables, today = open_tables(spark, source_dir, as_of)
    path = f"{root or tables_root(spark, 'late_ping_impact', source_dir)}/touched_pings"
    yesterday = relative_dates(today)["yesterday"]
    pings = date_window(tables.migration_stable, DEFAULT_SPEC.first_day, yesterday)
    late_changes.touched_pings(pings, late_migration_pings(spark, source_dir, tables)).write.mode("overwrite").parquet(path)
    return late_changes.late_ping_impact(tables, pings, spark.read.parquet(path), DEFAULT_SPEC.first_day, yesterday)


def deduplicate_pings(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge both tiers of each ping type into a table `<type>_clean` that holds each ping once.

    Pings whose copies contradict each other go to `<type>_quarantine` instead, with all their copies.
    One row per ping: its copies, where they are, and whether it is quarantined.
    """
    ensure_utc(spark)
    tables = load_tables(spark, source_dir)
    where = root or tables_root(spark, "deduplicate_pings", source_dir)
    found = [
        clean_history.write_clean_history(getattr(tables, f"{kind}_stable"), getattr(tables, f"{kind}_live"), f"{where}/{kind}").select(
            F.lit(kind).alias("ping_type"), "*"
        )
        for kind in ("migration", "baseline", "core")
    ]
    return union_pings(*found)


# --- Estimates ------------------------------------------------------------------------------


def approx_hourly_active_clients(
    spark: SparkSession, source_dir: str, as_of: DateLike | None = None, root: str | None = None
) -> DataFrame:
    """Estimated hourly new-app and old-app clients of the history window, stored as a
    date-partitioned table; returns the table."""
    tables, today = open_tables(spark, source_dir, as_of)
    end = relative_dates(today)["history_end"]
    result = approx.approx_hourly_active_clients(
        new_app_pings(tables, today, None, end), tables.core_stable, DEFAULT_SPEC.segment, None, end
    )
    where = root or tables_root(spark, "approx_hourly_active_clients", source_dir)
    path = f"{where}/approx_hourly_active_clients"
    result.repartition("date").write.mode("overwrite").partitionBy("date").parquet(path)
    return spark.read.schema(result.schema).parquet(path).select(*result.columns)


def approx_component_duration_quantiles(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per day and component: estimated p50, p90 and p99 of per-ping durations."""
    tables, today = open_tables(spark, source_dir, as_of)
    return approx.approx_component_duration_quantiles(migration_pings(tables, today))


def approx_daily_clients_by_build(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per day and build: estimated distinct clients."""
    tables, today = open_tables(spark, source_dir, as_of)
    return approx.approx_daily_clients_by_build(migration_pings(tables, today))


def approx_top_failure_reasons(spark: SparkSession, source_dir: str, as_of: DateLike | None = None) -> DataFrame:
    """Per component: failure reasons making up at least 5% of its failure-reason pings."""
    tables, today = open_tables(spark, source_dir, as_of)
    return approx.approx_top_failure_reasons(migration_pings(tables, today))


def _stored_sketches(spark: SparkSession, source_dir: str, as_of, root, job: str) -> DataFrame:
    tables, today = open_tables(spark, source_dir, as_of)
    sketches = approx.hourly_client_sketches(
        current_new_app(tables, today), current_old_app(tables, today), DEFAULT_SPEC.segment
    )
    where = root or tables_root(spark, job, source_dir)
    path = f"{where}/hourly_client_sketches"
    sketches.repartition("date").write.mode("overwrite").partitionBy("date").parquet(path)
    return spark.read.schema(sketches.schema).parquet(path)


def daily_clients_from_sketches(
    spark: SparkSession, source_dir: str, as_of: DateLike | None = None, root: str | None = None
) -> DataFrame:
    """Store hourly distinct-client sketches of both apps as a date-partitioned table, then
    estimate daily distinct clients by merging them, without reading pings again."""
    stored = _stored_sketches(spark, source_dir, as_of, root, "daily_clients_from_sketches")
    return approx.clients_from_sketches(stored, "day")


def weekly_clients_from_sketches(
    spark: SparkSession, source_dir: str, as_of: DateLike | None = None, root: str | None = None
) -> DataFrame:
    """Weekly (Monday-start) distinct clients of both apps, merged from the stored hourly
    sketches: the rollout's weekly summary without a weekly scan of pings."""
    stored = _stored_sketches(spark, source_dir, as_of, root, "weekly_clients_from_sketches")
    return approx.clients_from_sketches(stored, "week")
