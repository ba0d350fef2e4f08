"""Randomized pings: Spark and the plain DuckDB statements agree on every generated set.

The generator draws from tiny pools on purpose, so that ties on timestamps, repeated
clients and versions, NULL structs and out-of-range codes are common. All ids and
values are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema

from helpers import duckdb_rows, same_rows
from shiftwatch import jobs
from shiftwatch.plans import duckdb_sql as q
from shiftwatch.sources.schemas import baseline_schema, core_schema, migration_schema
from shiftwatch.spec import COMPONENTS

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 2, 28, tzinfo=UTC)
TIMES = [AS_OF - dt.timedelta(days=d, hours=h, minutes=m) for d in (0, 1, 3) for h in (1, 5) for m in (0, 30)]
CLIENTS = st.sampled_from(["c1", "c2", "c3", "hot", None])
CODES = st.sampled_from([None, None, 0, -1, 1, 14, 20, 35, 36, 2**31 + 5])
FLAGS = st.sampled_from([None, True, False])
DURATIONS = st.sampled_from([None, 0, -3, 7, 44, 2**40])
VERSIONS = st.lists(
    st.tuples(st.sampled_from(["history", "settings", "addons", "__other__", "gecko"]), st.sampled_from(["1", "2", "3"])),
    max_size=3,
)
BUILDS = st.sampled_from(["100", "200", None])


@st.composite
def migration_ping(draw):
    comps = draw(st.lists(st.sampled_from(COMPONENTS), max_size=4, unique=True))
    metrics = None
    if draw(st.integers(0, 9)) > 0:
        metrics = {
            "boolean": {f"migration_{c}_any_failures": (draw(FLAGS) if c in comps else None) for c in COMPONENTS},
            "counter": {
                **{f"migration_{c}_failure_reason": (draw(CODES) if c in comps else None) for c in COMPONENTS},
                **{f"migration_{c}_success_reason": (draw(CODES) if c in comps else None) for c in COMPONENTS},
            },
            "timespan": {
                f"migration_{c}_total_duration": (
                    {"value": draw(DURATIONS)} if c in comps and draw(st.booleans()) else None
                )
                for c in COMPONENTS
            },
            "labeled_string": {
                "migration_migration_versions": [{"key": k, "value": v} for k, v in draw(VERSIONS)]
            },
        }
    return {
        "document_id": f"d{draw(st.integers(0, 30))}",
        "submission_timestamp": draw(st.sampled_from(TIMES)),
        "client_info": {"client_id": draw(CLIENTS), "app_build": draw(BUILDS)},
        "metrics": metrics,
    }


@st.composite
def activity_ping(draw, core: bool):
    ts = draw(st.sampled_from(TIMES))
    if not core:
        return {"document_id": "b", "submission_timestamp": ts, "client_info": {"client_id": draw(CLIENTS)}}
    return {
        "document_id": "k",
        "submission_timestamp": ts,
        "client_id": draw(CLIENTS),
        "normalized_app_name": draw(st.sampled_from(["Classic", "Other"])),
        "normalized_os": "Android",
        "metadata": {"uri": {"app_update_channel": draw(st.sampled_from(["beta", "release", " beta"]))}},
    }


TABLES = st.fixed_dictionaries(
    {
        "migration_stable": st.lists(migration_ping(), min_size=1, max_size=25),
        "migration_live": st.lists(migration_ping(), max_size=10),
        "baseline_stable": st.lists(activity_ping(False), max_size=6),
        "baseline_live": st.lists(activity_ping(False), max_size=4),
        "core_stable": st.lists(activity_ping(True), max_size=6),
        "core_live": st.lists(activity_ping(True), max_size=4),
    }
)

CASES = {
    "client_outcomes_day_scope": (jobs.client_outcomes_day_scope, q.CLIENT_OUTCOMES_DAY_SCOPE),
    "component_attempts_day_scope": (jobs.component_attempts_day_scope, q.COMPONENT_ATTEMPTS_DAY_SCOPE),
    "total_durations_day_scope": (jobs.total_durations_day_scope, q.TOTAL_DURATIONS_DAY_SCOPE),
    "failure_reasons_live": (jobs.failure_reasons_live, q.FAILURE_REASONS_LIVE),
    "component_durations_live": (jobs.component_durations_live, q.COMPONENT_DURATIONS_LIVE),
    "hourly_active_clients_live": (jobs.hourly_active_clients_live, q.HOURLY_ACTIVE_CLIENTS_LIVE),
    "attempts_until_success": (jobs.attempts_until_success, q.ATTEMPTS_UNTIL_SUCCESS),
    "recovery_latency": (jobs.recovery_latency, q.RECOVERY_LATENCY),
    "chatty_clients": (jobs.chatty_clients, q.CHATTY_CLIENTS),
    "top_failure_reasons": (jobs.top_failure_reasons, q.TOP_FAILURE_REASONS),
    "component_attempt_numbers": (jobs.component_attempt_numbers, q.COMPONENT_ATTEMPT_NUMBERS),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_random_pings_agree_with_duckdb(spark, scratch, name):
    job, sql = CASES[name]
    schemas = {"migration": migration_schema(), "baseline": baseline_schema(), "core": core_schema()}

    @settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck), derandomize=True)
    @given(TABLES)
    def check(tables):
        if not tables["migration_live"]:
            # The run date is read from the live tier, which always holds today's pings.
            tables["migration_live"] = [dict(tables["migration_stable"][0], submission_timestamp=AS_OF + dt.timedelta(hours=2))]
        folder = os.path.join(scratch, "random", uuid.uuid4().hex)
        os.makedirs(folder)
        for table, rows in tables.items():
            arrow_schema = to_arrow_schema(schemas[table.split("_")[0]])
            pq.write_table(pa.Table.from_pylist(rows, schema=arrow_schema), f"{folder}/{table}.parquet")
        actual = [tuple(r) for r in job(spark, folder).collect()]
        same_rows(actual, duckdb_rows(folder, sql))

    check()
