"""Estimated reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from shiftwatch import jobs
from shiftwatch.plans import analyses, approx


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return data_dir(request.param)


def test_hourly_estimates_within_two_percent(spark, source):
    estimated = {r["hour"]: r for r in jobs.approx_hourly_active_clients(spark, source).collect()}
    exact = {r["hour"]: r for r in jobs.hourly_active_clients_backfill(spark, source).collect()}
    assert estimated.keys() == exact.keys()
    for hour, e in exact.items():
        a = estimated[hour]
        for col in ("migrated_client_count", "unmigrated_client_count"):
            bound = 2 if e[col] < 100 else 0.02 * e[col]
            assert abs(a[col] - e[col]) <= bound, (hour, col)
            if e[col] == 0:
                assert a[col] == 0
        assert a["client_count"] == a["migrated_client_count"] + a["unmigrated_client_count"]


def test_daily_build_estimates_within_three_percent(spark, source):
    estimated = {(r[0], r[1]): r[2] for r in jobs.approx_daily_clients_by_build(spark, source).collect()}
    exact = {(r[0], r[1]): r[2] for r in jobs.build_adoption(spark, source).collect()}
    assert estimated.keys() == exact.keys()
    for key, n in exact.items():
        bound = 2 if n < 100 else 0.03 * n
        assert abs(estimated[key] - n) <= bound, key


def test_quantiles_are_values_near_their_rank(spark, source):
    tables, today = jobs.open_tables(spark, source)
    pings = jobs.migration_pings(tables, today)
    values = (
        analyses.component_metrics_long(pings)
        .where(F.col("duration").isNotNull())
        .groupBy("date", "migration_type")
        .agg(F.sort_array(F.collect_list("duration")).alias("v"))
    )
    sorted_values = {(r[0], r[1]): r[2] for r in values.collect()}
    for r in approx.approx_component_duration_quantiles(pings).collect():
        v = sorted_values[(r["date"], r["migration_type"])]
        n = len(v)
        assert r["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks), (r, col)


def test_frequent_failure_reasons_found_in_one_pass(spark, source):
    tables, today = jobs.open_tables(spark, source)
    pings = jobs.migration_pings(tables, today)
    exact = {(r[0], r[1]): r[2] for r in analyses.failure_reason_totals(pings).collect()}
    totals = {}
    for (component, _), n in exact.items():
        totals[component] = totals.get(component, 0) + n
    found = {(r[0], r[1]): r[2] for r in approx.approx_top_failure_reasons(pings).collect()}
    for key, n in exact.items():
        share = n / totals[key[0]]
        if share >= 0.05:
            assert key in found, key
        if share < 0.04:
            assert key not in found, key
    for key, estimate in found.items():
        assert abs(estimate - exact[key]) <= 0.01 * totals[key[0]], key


def test_frequent_reasons_need_one_scan_and_no_python(spark, source):
    tables, today = jobs.open_tables(spark, source)
    pings = tables.migration_stable
    plan = approx.approx_top_failure_reasons(pings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Python" not in plan and "Pandas" not in plan


def test_heavy_hitters_with_tiny_summaries_still_bound_the_error(spark, source):
    """With 32 counters per component estimates are within 5% of N."""
    tables, today = jobs.open_tables(spark, source)
    pings = jobs.migration_pings(tables, today)
    exact = {(r[0], r[1]): r[2] for r in analyses.failure_reason_totals(pings).collect()}
    totals = {}
    for (component, _), n in exact.items():
        totals[component] = totals.get(component, 0) + n
    found = {(r[0], r[1]): r[2] for r in approx.approx_top_failure_reasons(pings, share=0.2, tracked=32).collect()}
    for key, n in exact.items():
        if n / totals[key[0]] >= 0.2:
            assert key in found and abs(found[key] - n) <= 0.05 * totals[key[0]]


def test_daily_counts_from_merged_hourly_sketches(spark, source):
    estimated = {r["date"]: r for r in jobs.daily_clients_from_sketches(spark, source).collect()}
    exact = {r["date"]: r for r in jobs.daily_active_clients(spark, source).collect()}
    assert estimated.keys() == exact.keys()
    for day, e in exact.items():
        for col in ("migrated_client_count", "unmigrated_client_count"):
            bound = 2 if e[col] < 100 else 0.03 * e[col]
            assert abs(estimated[day][col] - e[col]) <= bound, (day, col)


def test_recovery_latencies_cover_the_recovered_clients(spark, source):
    latency = {}
    for r in jobs.recovery_latency(spark, source).collect():
        assert r["latency_hours"] >= 0
        latency[r["migration_type"]] = latency.get(r["migration_type"], 0) + r["clients"]
    for r in jobs.recovered_clients(spark, source).collect():
        assert latency.get(r["migration_type"], 0) == r["recovered_clients"]


def test_weekly_counts_from_merged_hourly_sketches(spark, source):
    tables, today = jobs.open_tables(spark, source)
    from shiftwatch.jobs import current_new_app, current_old_app
    from shiftwatch.operators import segment_filter

    def exact(df):
        week = F.to_date(F.date_trunc("week", "submission_timestamp"))
        return {
            r[0]: r[1]
            for r in df.where(F.col("client_id").isNotNull()).groupBy(week).agg(F.count_distinct("client_id")).collect()
        }

    new = exact(current_new_app(tables, today))
    old = exact(segment_filter(current_old_app(tables, today), jobs.DEFAULT_SPEC.segment))
    for r in jobs.weekly_clients_from_sketches(spark, source).collect():
        for col, truth in (("migrated_client_count", new.get(r["week"], 0)), ("unmigrated_client_count", old.get(r["week"], 0))):
            bound = 2 if truth < 100 else 0.03 * truth
            assert abs(r[col] - truth) <= bound, (r["week"], col)
        assert r["client_count"] == r["migrated_client_count"] + r["unmigrated_client_count"]
