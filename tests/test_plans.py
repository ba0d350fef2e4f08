"""Physical plans: date filters reach the Parquet scan, nested columns are pruned, live
runs read only today's tier, serving reads no pings, and no Python runs in the reports."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import data_dir
from shiftwatch import jobs, serving
from shiftwatch.operators import mark_possible
from shiftwatch.plans import failure_causes
from shiftwatch.plans.registry import REPORTS


@pytest.fixture(scope="module")
def opened(spark):
    return jobs.open_tables(spark, data_dir("sf0.001"))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df) -> list[str]:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    text = df._jdf.queryExecution().sparkPlan().toString()
    return [line for line in text.splitlines() if "FileScan parquet" in line]


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_history_runs_push_date_filters_and_skip_the_live_migration_tier(opened, name):
    tables, today = opened
    df = REPORTS[name].build(tables, today, None, today - dt.timedelta(days=2), "stable")
    lines = scans(df)
    assert lines
    for line in lines:
        assert "LessThan(submission_timestamp," in line, line
    if name != "hourly_active_clients":
        assert not any("migration_live" in line for line in lines)
    assert "Python" not in plan(df) and "ArrowEval" not in plan(df)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_live_runs_read_only_today(opened, name):
    tables, today = opened
    df = REPORTS[name].build(tables, today, today, today, "live")
    for line in scans(df):
        assert "GreaterThanOrEqual(submission_timestamp," in line and "LessThan(submission_timestamp," in line, line
        if name != "hourly_active_clients":
            assert "migration_stable" not in line


def test_unpivot_reads_only_the_needed_nested_fields(opened):
    tables, today = opened
    df = REPORTS["failure_reasons"].build(tables, today, today, today, "live")
    (line,) = scans(df)
    assert "migration_history_failure_reason" in line
    assert "success_reason" not in line and "any_failures" not in line and "total_duration" not in line


def test_serving_reads_no_pings(spark, opened, scratch):
    tables, today = opened
    root = f"{scratch}/plan-serving"
    serving.refresh_live("client_outcomes", tables, root, today)
    serving.append_day("client_outcomes", tables, root, today - dt.timedelta(days=1), today)
    view = serving.serving_view(spark, root, "client_outcomes", today)
    for line in scans(view):
        assert "client_outcomes_" in line and "migration" not in line.split("Location")[1].split("]")[0]


def test_heavy_aggregations_combine_before_the_shuffle(opened):
    tables, today = opened
    df = REPORTS["component_attempts"].build(tables, today, None, today - dt.timedelta(days=2), "stable")
    text = plan(df)
    assert "partial_min" in text and "partial_count" in text
    assert "Window" not in text


@pytest.mark.parametrize("job", [jobs.chatty_clients, jobs.top_failure_reasons])
def test_top_k_keeps_only_the_top_rows_before_the_shuffle(spark, job):
    df = job(spark, data_dir("sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in plan(df)


@pytest.mark.parametrize("job", [jobs.attempts_until_success, jobs.recovery_latency])
def test_pings_are_read_and_shuffled_once(spark, job):
    # One scan for each tier.
    assert len(scans(job(spark, data_dir("sf0.001")))) == 2


def test_attempts_are_numbered_without_a_join(spark):
    assert "Join" not in plan(jobs.component_attempt_numbers(spark, data_dir("sf0.001")))


def test_attempts_of_one_ping_are_shuffled_together(opened):
    tables, _ = opened
    exchanges = [line for line in plan(failure_causes.timed_attempts(tables.migration_live)).splitlines() if "hashpartitioning" in line]
    assert exchanges and not any("migration_type" in line for line in exchanges)


def test_rows_that_may_match_are_found_without_shuffling_the_others(spark):
    rows = spark.range(1000).selectExpr("id", "if(id % 100 = 0, null, string(id)) AS client")
    keys = rows.where("id < 20").select("client")
    marked = mark_possible(rows, ["client"], keys)
    possible = {r["id"] for r in marked.where("_possible").collect()}
    assert {*range(20), *range(0, 1000, 100)} <= possible and len(possible) < 40
    assert marked.count() == 1000 and "SortMergeJoin" not in plan(marked)
