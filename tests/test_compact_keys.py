"""Ids and versions that are packed for a shuffle come back unchanged. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shiftwatch.functions import join_texts, joined_text, pack_id, unpack_id
from shiftwatch.operators import client_flags
from shiftwatch.plans import reports
from shiftwatch.sources import with_date
from shiftwatch.sources.schemas import migration_schema

UUID = "4557a011-3039-46b8-848e-d2fb65b5d1c3"
IDS = [UUID, UUID.upper(), UUID.replace("-", ""), UUID + "\n", " " + UUID, "", "=" * 17, "a", "sixteen letters.", "é" * 8, None]


def test_packed_ids_are_short_distinct_and_reversible(spark):
    rows = spark.createDataFrame([(i,) for i in IDS], "id string").select("id", pack_id("id").alias("packed"))
    found = rows.select("id", "packed", unpack_id("packed").alias("back")).collect()
    assert [r["back"] for r in found] == IDS
    assert len({None if r["packed"] is None else bytes(r["packed"]) for r in found}) == len(IDS)
    assert len(found[0]["packed"]) == 16


def test_joined_texts_keep_every_character(spark):
    texts = [("1", None, ""), ("\0", "\1", "\1\2"), ("\1\1", "\0\1\0", "a\0=b"), (None, None, None), ("=", "\2", "\1\0\1")]
    rows = spark.createDataFrame(texts, "a string, b string, c string")
    parts = rows.select(F.split(join_texts([F.col(c) for c in "abc"]), "\0").alias("p"))
    assert [tuple(r) for r in parts.select(*[joined_text(F.col("p"), i) for i in range(3)]).collect()] == texts


def _pings(spark):
    at = dt.datetime(2026, 2, 10, 8, 0)
    versions = [{"key": "history", "value": "2"}, {"key": "fxa", "value": "1"}]
    rows = [
        {"document_id": f"d{i}", "submission_timestamp": at + dt.timedelta(minutes=i), "client_info": {"client_id": UUID},
         "metrics": {"labeled_string": {"migration_migration_versions": versions}}}
        for i in range(2)
    ]
    return with_date(spark.createDataFrame(rows, migration_schema()))


def _exchanged(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning(" in line]


def test_clients_are_shuffled_by_packed_ids(spark):
    pings = _pings(spark)
    for report in (reports.client_outcomes, reports.client_outcomes_by_build, reports.component_error_counts, reports.total_durations):
        plan = _exchanged(report(pings, scope="day"))
        assert any("packed_client" in line for line in plan)
        assert not any("client_id" in line for line in plan)
    assert client_flags(pings, ["client_id"]).first()["client_id"] == UUID


def test_first_attempts_are_found_from_one_row_per_ping(spark):
    report = reports.component_attempts(_pings(spark), scope="day")
    plan = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
    sent = next(i for i, line in enumerate(plan) if "RepartitionByExpression" in line)
    assert not any("Expand" in line or "Generate" in line for line in plan[sent:sent + 3])
    found = {(r["minute"].minute, r["migration_type"], r["migration_version"]): (r["attempts"], r["retries"]) for r in report.collect()}
    assert found == {(m, c, v): (1, m) for m in (0, 1) for c, v in (("history", "2"), ("fxa", "1"))}
