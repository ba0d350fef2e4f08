"""Streaming refreshes equal the batch live reports, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import data_dir, duckdb_rows, same_rows
from shiftwatch import jobs, serving, streaming
from shiftwatch.plans.duckdb_sql import FAILURE_ALERTS
from shiftwatch.plans.registry import REPORTS
from shiftwatch.spec import DEFAULT_SPEC

PARTS = 3


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.01")


def feed_writer(spark, source, table, feed):
    """Split a table into PARTS groups by a hash of the document id; each call writes one."""
    rows = spark.read.parquet(f"{source}/{table}.parquet").withColumn(
        "_part", F.pmod(F.xxhash64("document_id", "submission_timestamp"), F.lit(PARTS))
    )
    return [
        (lambda i=i: rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{feed}/p{i}"))
        for i in range(PARTS)
    ]


def run_with_restart(start, writers):
    """Feed the first part, process it, stop; feed the rest and resume from the checkpoint."""
    for group in ([0], list(range(1, PARTS))):
        for i in group:
            for write in writers:
                write[i]()
        query = start()
        query.awaitTermination()


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("report", ["failure_reasons", "success_reasons", "component_durations"])
def test_tumbling_counts_equal_the_live_report(spark, scratch, source, report):
    tables, today = jobs.open_tables(spark, source)
    work = os.path.join(scratch, "stream", uuid.uuid4().hex)
    writers = [feed_writer(spark, source, "migration_live", f"{work}/feed")]
    run_with_restart(
        lambda: streaming.stream_tumbling_counts(
            streaming.read_stream(spark, f"{work}/feed/*", "migration", max_files=1),
            report,
            f"{work}/tables",
            f"{work}/checkpoint",
            today,
            trigger={"availableNow": True},
        ),
        writers,
    )
    batch = REPORTS[report].build(tables, today, today, today, "live")
    same_rows(rows(serving.read_table(spark, f"{work}/tables", report, serving.LIVE)), rows(batch))


def test_a_days_counts_are_kept_in_files_and_a_broken_off_batch_counts_once(spark, scratch, source, monkeypatch):
    tables, today = jobs.open_tables(spark, source)
    work = os.path.join(scratch, "stream", uuid.uuid4().hex)
    write = feed_writer(spark, source, "migration_live", f"{work}/feed")

    def run():
        query = streaming.stream_tumbling_counts(
            streaming.read_stream(spark, f"{work}/feed/*", "migration"),
            "component_durations",
            f"{work}/tables",
            f"{work}/checkpoint",
            today,
            trigger={"availableNow": True},
        )
        query.awaitTermination()
        return query

    def fail(*_):
        raise OSError("made up for the test: the live table can't be written")

    write[0]()
    # State operators hold their rows in executor memory, which a day's counts outgrow.
    assert [p["stateOperators"] for p in run().recentProgress if p["numInputRows"]] == [[]]
    for part in write[1:]:
        part()
    with monkeypatch.context() as patch:
        patch.setattr(streaming, "write_live", fail)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    batch = REPORTS["component_durations"].build(tables, today, today, today, "live")
    same_rows(rows(serving.read_table(spark, f"{work}/tables", "component_durations", serving.LIVE)), rows(batch))


def test_live_refresh_recomputes_the_day(spark, scratch, source):
    tables, today = jobs.open_tables(spark, source)
    work = os.path.join(scratch, "stream", uuid.uuid4().hex)
    writers = [feed_writer(spark, source, "migration_live", f"{work}/feed")]
    run_with_restart(
        lambda: streaming.stream_live_refresh(
            streaming.read_stream(spark, f"{work}/feed/*", "migration", max_files=1),
            "component_attempts",
            tables,
            f"{work}/tables",
            f"{work}/landing",
            f"{work}/checkpoint",
            today,
            trigger={"availableNow": True},
        ),
        writers,
    )
    batch = REPORTS["component_attempts"].build(tables, today, today, today, "live")
    same_rows(rows(serving.read_table(spark, f"{work}/tables", "component_attempts", serving.LIVE)), rows(batch))
    landed = spark.read.parquet(f"{work}/landing").count()
    assert landed == spark.read.parquet(f"{source}/migration_live.parquet").count()


def test_hourly_clients_from_three_streams(spark, scratch, source):
    tables, today = jobs.open_tables(spark, source)
    work = os.path.join(scratch, "stream", uuid.uuid4().hex)
    kinds = {"migration_live": "migration", "baseline_live": "baseline", "core_live": "core"}
    writers = [feed_writer(spark, source, t, f"{work}/{t}") for t in kinds]
    run_with_restart(
        lambda: streaming.stream_hourly_active_clients(
            *[streaming.read_stream(spark, f"{work}/{t}/*", k, max_files=1) for t, k in kinds.items()],
            tables,
            f"{work}/tables",
            f"{work}/landing",
            f"{work}/checkpoint",
            today,
            DEFAULT_SPEC,
            trigger={"availableNow": True},
        ),
        writers,
    )
    batch = REPORTS["hourly_active_clients"].build(tables, today, today, today, "live")
    same_rows(rows(serving.read_table(spark, f"{work}/tables", "hourly_active_clients", serving.LIVE)), rows(batch))


def test_a_stream_resumed_the_next_day_serves_that_day_alone(spark, scratch, source):
    tables, today = jobs.open_tables(spark, source)
    yesterday = today - dt.timedelta(days=1)
    work = os.path.join(scratch, "stream", uuid.uuid4().hex)
    write = feed_writer(spark, source, "migration_live", f"{work}/feed")
    days = iter([yesterday, today])
    serving.refresh_live("failure_reasons", tables, f"{work}/tables", yesterday)
    serving.backfill_stable("failure_reasons", tables, f"{work}/tables", yesterday)
    serving.serving_view(spark, f"{work}/tables", "failure_reasons", yesterday, "streamed_reasons")
    run_with_restart(
        lambda: streaming.stream_tumbling_counts(
            streaming.read_stream(spark, f"{work}/feed/*", "migration", max_files=1),
            "failure_reasons",
            f"{work}/tables",
            f"{work}/checkpoint",
            next(days),
            trigger={"availableNow": True},
        ),
        [write],
    )
    live = rows(serving.read_table(spark, f"{work}/tables", "failure_reasons", serving.LIVE))
    assert {r[0] for r in live} == {today}
    same_rows(rows(spark.table("streamed_reasons").where(F.col("date") == F.lit(today))), live)


def test_outcomes_kept_as_state_equal_the_live_report(spark, scratch, source):
    tables, today = jobs.open_tables(spark, source)
    work = os.path.join(scratch, "stream", uuid.uuid4().hex)
    writers = [feed_writer(spark, source, "migration_live", f"{work}/feed")]
    run_with_restart(
        lambda: streaming.stream_client_outcomes(
            streaming.read_stream(spark, f"{work}/feed/*", "migration", max_files=1),
            f"{work}/tables",
            f"{work}/counts",
            f"{work}/checkpoint",
            today,
            trigger={"availableNow": True},
        ),
        writers,
    )
    streamed = rows(serving.read_table(spark, f"{work}/tables", "client_outcomes", serving.LIVE))
    same_rows(streamed, rows(REPORTS["client_outcomes"].build(tables, today, today, today, serving.LIVE)))
    assert len(streamed) > 10


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_alerts_equal_those_of_all_pings_at_once(spark, scratch, folder):
    _, today = jobs.open_tables(spark, data_dir(folder))
    work = os.path.join(scratch, "stream", uuid.uuid4().hex)
    run_with_restart(
        lambda: streaming.stream_failure_alerts(
            streaming.read_stream(spark, f"{work}/feed/*", "migration", max_files=1), f"{work}/tables", f"{work}/checkpoint", today, trigger={"availableNow": True}
        ),
        [feed_writer(spark, data_dir(folder), "migration_live", f"{work}/feed")],
    )
    same_rows(rows(spark.table("failure_alerts")), duckdb_rows(data_dir(folder), FAILURE_ALERTS))
