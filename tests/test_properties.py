"""Laws the reports obey whatever the data: totals add up, windows split by day, and
input order or partitioning changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import data_dir, same_rows
from shiftwatch import jobs
from shiftwatch.operators import attempt_numbers, decode_reasons
from shiftwatch.plans.registry import REPORTS


@pytest.fixture(scope="module")
def opened(spark):
    return jobs.open_tables(spark, data_dir("odd"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def build(opened, name, start=None, end=None, scope="window", tables=None):
    base, today = opened
    return REPORTS[name].build(tables or base, today, start, end, "stable", scope=scope)


@pytest.mark.parametrize("name", ["client_outcomes", "client_outcomes_by_build"])
def test_outcomes_add_up(opened, name):
    df = build(opened, name)
    assert df.where(F.col("attempts") != F.col("successes") + F.col("partial_successes") + F.col("failures")).count() == 0


def test_error_counts_between_failures_and_partials(opened):
    outcomes = {r["minute"]: r for r in build(opened, "client_outcomes").collect()}
    for r in build(opened, "component_error_counts").collect():
        o = outcomes[r["minute"]]
        for value in list(r.asDict().values())[2:]:
            assert o["failures"] <= value <= o["failures"] + o["partial_successes"]


def test_first_attempts_count_client_groups(opened, spark):
    df = build(opened, "component_attempts")
    firsts = {r[0]: r[1] for r in df.groupBy("migration_type").agg(F.sum(F.col("attempts") - F.col("retries"))).collect()}
    base, today = opened
    pings = jobs.migration_pings(base, today)
    from shiftwatch.plans.analyses import component_attempts_rows

    groups = {
        r[0]: r[1]
        for r in component_attempts_rows(pings, keep=("client_id",))
        .groupBy("migration_type")
        .agg(F.count_distinct(F.coalesce("client_id", F.lit("<null>"))))
        .collect()
    }
    assert firsts == groups


@pytest.mark.parametrize("name", ["failure_reasons", "success_reasons", "component_durations", "hourly_active_clients"])
def test_window_equals_union_of_its_days(opened, name):
    _, today = opened
    end = today - dt.timedelta(days=2)
    days = [end - dt.timedelta(days=n) for n in range(4)]
    window = rows(build(opened, name, days[-1], end))
    split = [r for day in days for r in rows(build(opened, name, day, day))]
    same_rows(window, split)


@pytest.mark.parametrize("name", ["client_outcomes", "component_attempts", "total_durations"])
def test_day_scope_equals_union_of_single_day_runs(opened, name):
    _, today = opened
    end = today - dt.timedelta(days=2)
    days = [end - dt.timedelta(days=n) for n in range(3)]
    scoped = rows(build(opened, name, days[-1], end, scope="day"))
    split = [r for day in days for r in rows(build(opened, name, day, day))]
    same_rows(scoped, split)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_input_order_and_partitioning_do_not_matter(opened, name):
    base, _ = opened
    shuffled = base.__class__(
        *[
            getattr(base, f).repartition(5).orderBy(F.rand(seed=7))
            for f in base.__dataclass_fields__
        ]
    )
    same_rows(rows(build(opened, name, tables=shuffled)), rows(build(opened, name)))


def test_a_burst_within_an_hour_is_numbered_as_by_one_window(spark):
    start = dt.datetime(2026, 2, 3, 7)
    rows = [(client, "history", start + dt.timedelta(seconds=7 * i % 3_600, microseconds=i), "1") for i in range(2_000) for client in ("hot", None)]
    attempts = spark.createDataFrame(rows, "client_id string, migration_type string, submission_timestamp timestamp, migration_version string")
    plain = F.row_number().over(Window.partitionBy("client_id", "migration_type").orderBy("submission_timestamp", "migration_version"))
    numbered = attempt_numbers(attempts).withColumn("plain", plain)
    assert numbered.where("attempt_number != plain").count() == 0 and numbered.count() == len(rows)


def test_decoding_keeps_the_place_of_the_column(spark):
    counts = spark.createDataFrame([(1, 2, 5), (1, None, 6), (1, 99, 7)], "a int, code long, n long")
    catalog = spark.createDataFrame([(2, "disk full")], "code long, reason string")
    decoded = decode_reasons(counts, catalog, "code", "reason")
    assert decoded.columns == ["a", "reason", "n"]
    assert {tuple(r) for r in decoded.collect()} == {(1, "disk full", 5), (1, None, 6), (1, "99", 7)}
