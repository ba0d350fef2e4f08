"""Table maintenance: reruns change nothing, empty days are cleared, views follow rewrites."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, same_rows
from shiftwatch import jobs, serving
from shiftwatch.plans.registry import REPORTS
from shiftwatch.sources import resolve_as_of


@pytest.fixture(scope="module")
def opened(spark):
    return jobs.open_tables(spark, data_dir("sf0.001"))


@pytest.fixture
def root(scratch):
    return os.path.join(scratch, "tables", uuid.uuid4().hex)


def rows(df):
    return [tuple(r) for r in df.collect()]


def stable_rows(spark, root, report, day=None):
    table = serving.read_table(spark, root, report, serving.STABLE)
    if day is not None:
        table = table.where(F.col("date") == F.lit(day))
    return rows(table)


@pytest.mark.parametrize("report", ["client_outcomes", "component_attempts", "hourly_active_clients"])
def test_append_same_day_twice(spark, opened, root, report):
    tables, today = opened
    day = today - dt.timedelta(days=1)
    first = serving.append_day(report, tables, root, day, today)
    again = serving.append_day(report, tables, root, day, today)
    assert first == again
    direct = rows(REPORTS[report].build(tables, today, day, day, "stable"))
    same_rows(stable_rows(spark, root, report, day), direct)
    assert len(direct) == first


def test_rerun_of_a_day_that_became_empty_clears_it(spark, opened, root):
    tables, today = opened
    day = today - dt.timedelta(days=3)
    assert serving.append_day("failure_reasons", tables, root, day, today) > 0
    other = serving.append_day("failure_reasons", tables, root, day - dt.timedelta(days=1), today)
    emptied = dataclasses.replace(tables, migration_stable=tables.migration_stable.where(F.lit(False)))
    assert serving.append_day("failure_reasons", emptied, root, day, today) == 0
    assert stable_rows(spark, root, "failure_reasons", day) == []
    assert len(stable_rows(spark, root, "failure_reasons", day - dt.timedelta(days=1))) == other


def test_restated_days_equal_single_day_runs(spark, opened, root):
    tables, today = opened
    days = [today - dt.timedelta(days=n) for n in (5, 3, 2)]
    counts = serving.restate_days("component_attempts", tables, root, today, days)
    for day in days:
        direct = rows(REPORTS["component_attempts"].build(tables, today, day, day, "stable"))
        assert counts[day] == len(direct)
        same_rows(stable_rows(spark, root, "component_attempts", day), direct)
    untouched = today - dt.timedelta(days=4)
    assert stable_rows(spark, root, "component_attempts", untouched) == []


def test_serving_view_equals_direct_computation_and_follows_rewrites(spark, opened, root):
    tables, today = opened
    summary = rows(serving.materialize(tables, root, today, only="client_outcomes"))
    assert {r[1] for r in summary} == {"stable", "live"}
    history = rows(REPORTS["client_outcomes"].build(tables, today, None, today - dt.timedelta(days=2), "stable"))
    yesterday = rows(REPORTS["client_outcomes"].build(tables, today, today - dt.timedelta(days=1), today - dt.timedelta(days=1), "stable"))
    live = rows(REPORTS["client_outcomes"].build(tables, today, today, today, "live"))
    same_rows(rows(spark.table("client_outcomes")), history + yesterday + live)
    minutes = [r[1] for r in rows(spark.table("client_outcomes"))]
    assert len(minutes) == len(set(minutes))
    serving.refresh_live("client_outcomes", tables, root, today)
    same_rows(rows(spark.table("client_outcomes")), history + yesterday + live)


def test_partial_run_replaces_only_its_component(spark, opened, root):
    tables, today = opened
    serving.refresh_live("failure_reasons", tables, root, today)
    before = rows(serving.read_table(spark, root, "failure_reasons", serving.LIVE))
    only_fxa = dataclasses.replace(tables, migration_live=tables.migration_live.where(F.lit(False)))
    serving.refresh_live("failure_reasons", only_fxa, root, today, components=["fxa"])
    after = rows(serving.read_table(spark, root, "failure_reasons", serving.LIVE))
    same_rows(after, [r for r in before if r[2] != "fxa"])


def test_partial_backfill_replaces_only_its_component(spark, opened, root):
    tables, today = opened
    serving.backfill_stable("component_durations", tables, root, today)
    before = stable_rows(spark, root, "component_durations")
    emptied = dataclasses.replace(tables, migration_stable=tables.migration_stable.where(F.lit(False)))
    serving.backfill_stable("component_durations", emptied, root, today, components=["gecko"])
    same_rows(stable_rows(spark, root, "component_durations"), [r for r in before if r[2] != "gecko"])


def test_day_rollover_writes_yesterday_and_today(spark, opened, root):
    tables, today = opened
    first = rows(serving.day_rollover(tables, root, today, reports=["total_durations", "hourly_active_clients"]))
    again = rows(serving.day_rollover(tables, root, today, reports=["total_durations", "hourly_active_clients"]))
    assert first == again
    for report, tier, day, count in first:
        if tier == "stable":
            assert day == today - dt.timedelta(days=1)
            assert len(stable_rows(spark, root, report, day)) == count
        else:
            assert day == today
            assert serving.read_table(spark, root, report, serving.LIVE).count() == count


def test_unknown_report_writes_nothing(spark, opened, root):
    tables, today = opened
    assert serving.materialize(tables, root, today, only="no_such_report").count() == 0
    assert not os.path.exists(root)


def test_component_views_add_up_to_the_report(spark):
    source = data_dir("sf0.001")
    chosen = rows(jobs.component_report_view(spark, source, report="failure_reasons", component="fxa"))
    assert chosen and {r[2] for r in chosen} == {"fxa"}
    union = [r for c in jobs.DEFAULT_SPEC.components for r in rows(spark.table(f"failure_reasons_{c}"))]
    same_rows(union, rows(spark.table("failure_reasons")))


def test_every_view_moves_on_at_a_rollover(spark, opened, root):
    tables, today = opened
    before = today - dt.timedelta(days=1)
    serving.materialize(tables, root, before, "component_attempts", parallelism=1)
    serving.serving_view(spark, root, "component_attempts", before, "settings_attempts", component="settings")
    serving.day_rollover(tables, root, today, ["component_attempts"], parallelism=1)
    whole = spark.table("component_attempts").where("migration_type = 'settings'")
    served = spark.table("settings_attempts")
    assert served.agg(F.max("date")).first()[0] == today
    same_rows(rows(served), rows(whole))


@pytest.mark.parametrize("days", [1, 2])
def test_a_failed_restatement_leaves_the_old_days(spark, opened, root, days, monkeypatch):
    tables, today = opened
    chosen = [today - dt.timedelta(days=i + 1) for i in range(days)]
    serving.restate_days("client_outcomes", tables, root, today, chosen)
    before = stable_rows(spark, root, "client_outcomes")
    broken = tables.migration_stable.withColumn("document_id", F.raise_error(F.lit("lost"))).where("document_id is not null")
    with pytest.raises(Exception, match="lost"):
        serving.restate_days("client_outcomes", dataclasses.replace(tables, migration_stable=broken), root, today, chosen)
    assert before and stable_rows(spark, root, "client_outcomes") == before


def test_the_run_date_half_an_hour_after_midnight(spark, opened):
    tables, today = opened
    half_past = F.lit(today).cast("timestamp") + F.expr("INTERVAL 30 MINUTES")
    newest = tables.migration_live.limit(1).withColumn("submission_timestamp", half_past)
    assert resolve_as_of(spark, dataclasses.replace(tables, migration_live=newest)) == today


def test_a_reading_begun_before_a_refresh_keeps_its_rows(spark, opened, root):
    tables, today = opened
    serving.refresh_live("client_outcomes", tables, root, today)
    reading = serving.read_table(spark, root, "client_outcomes", serving.LIVE)
    before = reading.count()
    emptied = dataclasses.replace(tables, migration_live=tables.migration_live.where(F.lit(False)))
    serving.refresh_live("client_outcomes", emptied, root, today)
    assert before > 0 and reading.count() == before
    assert serving.read_table(spark, root, "client_outcomes", serving.LIVE).count() == 0


def test_a_failed_refresh_keeps_the_live_rows(spark, opened, root):
    tables, today = opened
    serving.refresh_live("client_outcomes", tables, root, today)
    before = rows(serving.read_table(spark, root, "client_outcomes", serving.LIVE))
    broken = tables.migration_live.withColumn("document_id", F.raise_error(F.lit("lost"))).where("document_id is not null")
    for _ in range(serving.LIVE_SLOTS):
        with pytest.raises(Exception, match="lost"):
            serving.refresh_live("client_outcomes", dataclasses.replace(tables, migration_live=broken), root, today)
    assert before
    same_rows(rows(serving.read_table(spark, root, "client_outcomes", serving.LIVE)), before)


def test_published_views_hold_each_report_once_and_follow_refreshes(spark, opened, root):
    tables, today = opened
    serving.materialize(tables, root, today)
    first = rows(serving.publish_views(spark, root, today))
    assert len(first) == 49 and rows(serving.publish_views(spark, root, today)) == first
    for report in REPORTS:
        assert sum(r[2] for r in first if r[0] == report) == spark.table(report).count()
    emptied = dataclasses.replace(tables, migration_live=tables.migration_live.where(F.lit(False)))
    serving.refresh_live("failure_reasons", emptied, root, today)
    other = spark.newSession()
    assert other.table("failure_reasons_fxa").agg(F.max("date")).first()[0] < today


def test_a_component_alone_leaves_other_reports_untouched(spark, opened, root):
    tables, today = opened
    summary = rows(serving.materialize(tables, root, today, component="fxa"))
    assert {r[0] for r in summary} == {name for name, r in REPORTS.items() if r.per_component}
