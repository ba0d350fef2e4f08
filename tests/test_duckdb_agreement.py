"""Every query agrees with its plain-SQL statement in DuckDB, on clean and on dirty data."""

from __future__ import annotations

import pytest

from helpers import data_dir, duckdb_rows, same_rows
from shiftwatch import jobs
from shiftwatch.plans import duckdb_sql as q

CASES = {
    "client_outcomes_backfill": (jobs.client_outcomes_backfill, q.CLIENT_OUTCOMES_BACKFILL),
    "client_outcomes_live": (jobs.client_outcomes_live, q.CLIENT_OUTCOMES_LIVE),
    "client_outcomes_day_scope": (jobs.client_outcomes_day_scope, q.CLIENT_OUTCOMES_DAY_SCOPE),
    "client_outcomes_by_build_backfill": (jobs.client_outcomes_by_build_backfill, q.CLIENT_OUTCOMES_BY_BUILD_BACKFILL),
    "client_outcomes_by_build_live": (jobs.client_outcomes_by_build_live, q.CLIENT_OUTCOMES_BY_BUILD_LIVE),
    "client_outcomes_by_build_day_scope": (jobs.client_outcomes_by_build_day_scope, q.CLIENT_OUTCOMES_BY_BUILD_DAY_SCOPE),
    "component_error_counts_backfill": (jobs.component_error_counts_backfill, q.COMPONENT_ERROR_COUNTS_BACKFILL),
    "component_error_counts_live": (jobs.component_error_counts_live, q.COMPONENT_ERROR_COUNTS_LIVE),
    "component_error_counts_day_scope": (jobs.component_error_counts_day_scope, q.COMPONENT_ERROR_COUNTS_DAY_SCOPE),
    "component_attempts_backfill": (jobs.component_attempts_backfill, q.COMPONENT_ATTEMPTS_BACKFILL),
    "component_attempts_live": (jobs.component_attempts_live, q.COMPONENT_ATTEMPTS_LIVE),
    "component_attempts_day_scope": (jobs.component_attempts_day_scope, q.COMPONENT_ATTEMPTS_DAY_SCOPE),
    "failure_reasons_backfill": (jobs.failure_reasons_backfill, q.FAILURE_REASONS_BACKFILL),
    "failure_reasons_live": (jobs.failure_reasons_live, q.FAILURE_REASONS_LIVE),
    "success_reasons_backfill": (jobs.success_reasons_backfill, q.SUCCESS_REASONS_BACKFILL),
    "success_reasons_live": (jobs.success_reasons_live, q.SUCCESS_REASONS_LIVE),
    "component_durations_backfill": (jobs.component_durations_backfill, q.COMPONENT_DURATIONS_BACKFILL),
    "component_durations_live": (jobs.component_durations_live, q.COMPONENT_DURATIONS_LIVE),
    "total_durations_backfill": (jobs.total_durations_backfill, q.TOTAL_DURATIONS_BACKFILL),
    "total_durations_live": (jobs.total_durations_live, q.TOTAL_DURATIONS_LIVE),
    "total_durations_day_scope": (jobs.total_durations_day_scope, q.TOTAL_DURATIONS_DAY_SCOPE),
    "hourly_active_clients_backfill": (jobs.hourly_active_clients_backfill, q.HOURLY_ACTIVE_CLIENTS_BACKFILL),
    "hourly_active_clients_live": (jobs.hourly_active_clients_live, q.HOURLY_ACTIVE_CLIENTS_LIVE),
    "serving_view_client_outcomes": (jobs.serving_view_client_outcomes, q.SERVING_VIEW_CLIENT_OUTCOMES),
    "component_report_view": (jobs.component_report_view, q.COMPONENT_ATTEMPTS_SETTINGS_VIEW),
    "component_metrics_long": (jobs.component_metrics_long, q.COMPONENT_METRICS_LONG),
    "client_migration_status": (jobs.client_migration_status, q.CLIENT_MIGRATION_STATUS),
    "client_build_status": (jobs.client_build_status, q.CLIENT_BUILD_STATUS),
    "client_total_durations": (jobs.client_total_durations, q.CLIENT_TOTAL_DURATIONS),
    "core_segment_hourly_clients": (jobs.core_segment_hourly_clients, q.CORE_SEGMENT_HOURLY_CLIENTS),
    "daily_active_clients": (jobs.daily_active_clients, q.DAILY_ACTIVE_CLIENTS),
    "clients_on_both_apps": (jobs.clients_on_both_apps, q.CLIENTS_ON_BOTH_APPS),
    "migration_progress_by_day": (jobs.migration_progress_by_day, q.MIGRATION_PROGRESS_BY_DAY),
    "stuck_clients": (jobs.stuck_clients, q.STUCK_CLIENTS),
    "recovered_clients": (jobs.recovered_clients, q.RECOVERED_CLIENTS),
    "attempts_until_success": (jobs.attempts_until_success, q.ATTEMPTS_UNTIL_SUCCESS),
    "top_failure_reasons": (jobs.top_failure_reasons, q.TOP_FAILURE_REASONS),
    "failure_share_by_build": (jobs.failure_share_by_build, q.FAILURE_SHARE_BY_BUILD),
    "build_adoption": (jobs.build_adoption, q.BUILD_ADOPTION),
    "chatty_clients": (jobs.chatty_clients, q.CHATTY_CLIENTS),
    "ping_quality_audit": (jobs.ping_quality_audit, q.PING_QUALITY_AUDIT),
    "component_attempt_numbers": (jobs.component_attempt_numbers, q.COMPONENT_ATTEMPT_NUMBERS),
    "version_failure_trend": (jobs.version_failure_trend, q.VERSION_FAILURE_TREND),
    "recovery_latency": (jobs.recovery_latency, q.RECOVERY_LATENCY),
    "rollout_funnel": (jobs.rollout_funnel, q.ROLLOUT_FUNNEL),
    "retention_after_migration": (jobs.retention_after_migration, q.RETENTION_AFTER_MIGRATION),
    "failure_reason_surges": (jobs.failure_reason_surges, q.FAILURE_REASON_SURGES),
    "failing_component_pairs": (jobs.failing_component_pairs, q.FAILING_COMPONENT_PAIRS),
    "late_ping_lag": (jobs.late_ping_lag, q.LATE_PING_LAG),
    "time_to_full_migration": (jobs.time_to_full_migration, q.TIME_TO_FULL_MIGRATION),
    "first_bad_build": (jobs.first_bad_build, q.FIRST_BAD_BUILD),
    "outcomes_by_last_old_app": (jobs.outcomes_by_last_old_app, q.OUTCOMES_BY_LAST_OLD_APP),
    "returns_to_old_app": (jobs.returns_to_old_app, q.RETURNS_TO_OLD_APP),
    "slower_component_versions": (jobs.slower_component_versions, q.SLOWER_COMPONENT_VERSIONS),
    "failure_reason_sets": (jobs.failure_reason_sets, q.FAILURE_REASON_SETS),
    "rolling_active_clients": (jobs.rolling_active_clients, q.ROLLING_ACTIVE_CLIENTS),
    "deduplicate_pings": (jobs.deduplicate_pings, q.DEDUPLICATE_PINGS),
}

# Attempt numbers among rows tied on (timestamp, version) may come in any order.
UNORDERED_TIES = {"component_attempt_numbers"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_agrees_with_duckdb(spark, name, folder):
    job, sql = CASES[name]
    source = data_dir(folder)
    actual = [tuple(r) for r in job(spark, source).collect()]
    same_rows(actual, duckdb_rows(source, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attempt_numbers_agree_up_to_ties(spark, folder):
    source = data_dir(folder)
    actual = [tuple(r) for r in jobs.component_attempt_numbers(spark, source).collect()]
    expected = duckdb_rows(source, q.COMPONENT_ATTEMPT_NUMBERS)
    # Rows tied on (client, component, timestamp, version) may swap numbers; compare
    # the multiset of numbers per tie group.
    def grouped(rows):
        out = {}
        for r in rows:
            key = (r[2], r[3], r[1], r[4])
            out.setdefault(key, []).append((r[0], r[5], r[6], r[7]))
        return {k: sorted(v, key=repr) for k, v in out.items()}

    a, e = grouped(actual), grouped(expected)
    assert a.keys() == e.keys()
    for key in e:
        assert sorted(x[2] for x in a[key]) == sorted(x[2] for x in e[key]), key
    assert len(actual) == len(expected)
