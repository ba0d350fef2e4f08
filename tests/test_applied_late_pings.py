"""Late pings applied to closed days give what restating the days in full gives. Pings are made up for the tests, but for the given tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, same_rows
from shiftwatch import jobs, serving
from shiftwatch.plans.late_changes import REPORT_NAMES
from shiftwatch.serving import late_pings
from shiftwatch.spec import DEFAULT_SPEC

AS_OF = dt.date(2026, 2, 28)


def close_days(tables, root):
    for name in REPORT_NAMES:
        serving.backfill_stable(name, tables, root, AS_OF, DEFAULT_SPEC.first_day, AS_OF - dt.timedelta(days=1), scope="day")


def stored(spark, root):
    return {name: [tuple(r) for r in serving.read_table(spark, root, name, serving.STABLE).collect()] for name in REPORT_NAMES}


@pytest.fixture(scope="module")
def applied(spark, scratch):
    """Tables, the late pings, and roots with all pings and with those in time, to which the late ones were applied."""
    tables, _ = jobs.open_tables(spark, data_dir("sf0.001"), AS_OF)
    pings = tables.migration_stable.where("submission_timestamp BETWEEN '2026-02-24' AND '2026-02-27 23:59:59.999999'")
    # A few whole minutes are late, so that rows appear and change; some clients have nothing else.
    is_late = F.col("document_id").rlike("[02]$") | (F.minute("submission_timestamp") == 7)
    late = pings.where(is_late).select("document_id", F.to_date("submission_timestamp").alias("date"))
    full, root = (os.path.join(scratch, uuid.uuid4().hex) for _ in range(2))
    tables = replace(tables, migration_stable=pings)
    marked = pings.withColumn("date", F.to_date("submission_timestamp")).join(late, ["document_id", "date"], "left_anti").select(*pings.columns)
    close_days(tables, full)
    close_days(replace(tables, migration_stable=marked), root)
    before = stored(spark, root)
    summary = late_pings.apply_late_pings(tables, late, root, AS_OF)
    return tables, late, full, root, before, summary


def test_days_equal_their_full_restatement(spark, applied):
    *_, full, root, before, summary = applied
    expected, found = stored(spark, full), stored(spark, root)
    for name in REPORT_NAMES:
        same_rows(found[name], expected[name])
    assert any(set(before[name]) != set(found[name]) for name in REPORT_NAMES)
    counts = summary.groupBy("report").agg(*[F.sum(c).alias(c) for c in ("added_rows", "removed_rows", "row_count")]).collect()
    for r in counts:
        assert len(before[r["report"]]) + r["added_rows"] - r["removed_rows"] == len(found[r["report"]])
    assert sum(r["added_rows"] for r in counts) and sum(r["removed_rows"] for r in counts)


def test_applying_the_same_pings_again_changes_nothing(spark, applied):
    tables, late, _, root, _, _ = applied
    before = stored(spark, root)
    assert late_pings.apply_late_pings(tables, late, root, AS_OF).count() == 0
    assert stored(spark, root) == before


def test_a_run_that_broke_off_is_finished_by_the_next(spark, applied, scratch, monkeypatch):
    tables, late, full, *_ = applied
    root = os.path.join(scratch, uuid.uuid4().hex)
    in_time = tables.migration_stable.withColumn("date", F.to_date("submission_timestamp")).join(late, ["document_id", "date"], "left_anti")
    close_days(replace(tables, migration_stable=in_time.select(*tables.migration_stable.columns)), root)
    replace_days = late_pings._replace_days

    def lost(spark, root, batch, report, spec):
        if report == "component_attempts":
            raise RuntimeError("the application was lost")
        replace_days(spark, root, batch, report, spec)

    monkeypatch.setattr(late_pings, "_replace_days", lost)
    with pytest.raises(RuntimeError):
        late_pings.apply_late_pings(tables, late, root, AS_OF)
    monkeypatch.setattr(late_pings, "_replace_days", replace_days)
    assert late_pings.apply_late_pings(tables, late, root, AS_OF).count() == 0
    expected, found = stored(spark, full), stored(spark, root)
    for name in REPORT_NAMES:
        same_rows(found[name], expected[name])
