"""Late pings and repeated pings, on a few pings made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, same_rows
from shiftwatch import jobs
from shiftwatch.plans import clean_history
from shiftwatch.plans.registry import REPORTS
from shiftwatch.spec import DEFAULT_SPEC

PING = "document_id string, submission_timestamp timestamp, client_info struct<client_id: string>"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_impact_equals_restating_each_day_alone(spark, scratch):
    source = data_dir("sf0.01")
    impact = {(r["report"], r["date"]): tuple(r)[2:] for r in jobs.late_ping_impact(spark, source, root=os.path.join(scratch, uuid.uuid4().hex)).collect()}
    tables, today = jobs.open_tables(spark, source)
    assert len(impact) == 8 * (today - DEFAULT_SPEC.first_day).days
    landings = spark.read.parquet(f"{source}/ping_landings.parquet").where("source = 'migration_stable'")
    first = dict(rows(landings.groupBy("document_id").agg(F.unix_micros(F.min("landed_at")))))
    for day in (dt.date(2026, 2, 6), dt.date(2026, 2, 21)):
        closing = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(5, 20), dt.timezone.utc).timestamp() * 1e6
        late = [i for i, landed in first.items() if landed >= closing]
        in_time = tables.migration_stable.join(spark.createDataFrame([(i,) for i in late], "document_id string"), "document_id", "left_anti")
        for name in ("client_outcomes", "component_attempts", "total_durations"):
            build = REPORTS[name].build
            now = set(rows(build(tables, today, day, day)))
            before = set(rows(build(type(tables)(**{**vars(tables), "migration_stable": in_time}), today, day, day)))
            width = len(dict.fromkeys(["date", *REPORTS[name].key]))
            changed = {r[:width] for r in now ^ before}
            assert impact[name, day] == (len(before), len(now), len(changed)), (name, day)


@pytest.fixture
def clean(spark, scratch):
    at = dt.datetime(2026, 2, 3, 12)
    same, other, nobody = ("same", at, ("a",)), ("other", at, ("a",)), ("nobody", at, None)
    stable = spark.createDataFrame([same, same, other, nobody], PING)
    live = spark.createDataFrame([same, ("other", at, ("b",)), nobody, ("new", at, (None,))], PING)
    path = os.path.join(scratch, uuid.uuid4().hex)
    return path, clean_history.write_clean_history(stable, live, path)


def test_contradictory_copies_are_set_apart(spark, clean):
    path, copies = clean
    expected = [("same", 3, True, True, False), ("other", 2, True, True, True), ("nobody", 2, True, True, False), ("new", 1, False, True, False)]
    same_rows(rows(copies), expected)
    assert sorted(r[0] for r in rows(spark.read.parquet(f"{path}_clean"))) == ["new", "nobody", "same"]
    kept = rows(spark.read.parquet(f"{path}_quarantine").select("document_id", "client_info.client_id", "tier"))
    same_rows(kept, [("other", "a", "stable"), ("other", "b", "live")])


def test_pings_are_compared_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(document):
        seen.add(1)
        return document

    at = dt.datetime(2026, 2, 3, 12)
    stable = spark.createDataFrame([("a", at, ("a",)), ("b", at, ("b",))], PING)
    stable = stable.withColumn("document_id", noted.asNondeterministic()("document_id"))
    clean_history.write_clean_history(stable, stable.limit(0), os.path.join(scratch, uuid.uuid4().hex))
    assert seen.value == 2


def test_a_clean_table_stays_as_it_is(spark, clean):
    path, _ = clean
    first = spark.read.parquet(f"{path}_clean")
    clean_history.write_clean_history(first, first.limit(0), f"{path}_again")
    same_rows(rows(spark.read.parquet(f"{path}_again_clean")), rows(first))
