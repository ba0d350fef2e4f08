"""Nine hand-written pings with every report's expected rows worked out by hand.

They cover what generated data rarely has: timestamp ties, negative durations, a
client whose eleven failures come from two pings, codes outside the catalogs, and a
component attempted only through its success reason or the catalog-wide version key.
All client ids, builds and values are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import same_rows
from shiftwatch.plans.registry import REPORTS
from shiftwatch.sources import PingTables
from shiftwatch.sources.schemas import baseline_schema, core_schema, migration_schema
from shiftwatch.spec import COMPONENTS, RolloutSpec, Segment

SPEC = RolloutSpec(segment=Segment("Legacy", "Android", "beta"))
AS_OF = dt.date(2020, 1, 12)
START, END = dt.date(2020, 1, 10), dt.date(2020, 1, 11)
UTC = dt.timezone.utc


def t(day: int, hh: int, mm: int, ss: int = 0) -> dt.datetime:
    return dt.datetime(2020, 1, day, hh, mm, ss, tzinfo=UTC)


def m(day: int, hh: int, mm: int) -> dt.datetime:
    return dt.datetime(2020, 1, day, hh, mm)


def ping(n, client, ts, build, flags=None, failure=None, success=None, duration=None, versions=None, metrics=True):
    flags, failure, success, duration = flags or {}, failure or {}, success or {}, duration or {}
    counter = {}
    for c in COMPONENTS:
        counter[f"migration_{c}_failure_reason"] = failure.get(c)
        counter[f"migration_{c}_success_reason"] = success.get(c)
    return {
        "document_id": f"doc-{n}",
        "submission_timestamp": ts,
        "client_info": {"client_id": client, "app_build": build},
        "metrics": None
        if not metrics
        else {
            "boolean": {f"migration_{c}_any_failures": flags.get(c) for c in COMPONENTS},
            "counter": counter,
            "timespan": {
                f"migration_{c}_total_duration": ({"value": duration[c]} if c in duration else None)
                for c in COMPONENTS
            },
            "labeled_string": {
                "migration_migration_versions": [{"key": k, "value": v} for k, v in (versions or [])]
            },
        },
    }


ALL_BUT_PINNED = {c: True for c in COMPONENTS if c != "pinned_sites"}

STABLE_PINGS = [
    ping(1, "a", t(10, 10, 0, 5), "1", {"history": True}, {"history": 14}, None, {"history": 7}, [("history", "2")]),
    ping(2, "a", t(10, 10, 0, 40), "1", {"history": False}, None, {"history": 11}, {"history": 44}, [("history", "2")]),
    ping(3, "a", t(11, 9, 0, 0), "2", {"history": False}, None, {"history": 11}, {"history": 4}),
    ping(4, "b", t(10, 10, 0, 59), "1", ALL_BUT_PINNED, {"history": 99}),
    ping(5, "b", t(10, 11, 30, 0), "1", {"pinned_sites": True}, {"pinned_sites": 35}),
    ping(6, "c", t(10, 10, 0, 0), "1", None, None, {"settings": 7}, {"history": 0}, [("__other__", "9")]),
    ping(7, None, t(11, 23, 59, 59), "2", None, {"history": 0}, None, {"history": -1}, [("history", "3")]),
    ping(8, None, t(11, 23, 59, 59), "2", {"history": False}, None, None, None, [("history", "1")]),
]
LIVE_PINGS = [ping(9, "d", t(12, 0, 0, 0), "2", {"history": True})]


@pytest.fixture(scope="module")
def tables(spark):
    ms = migration_schema()
    baseline = [
        {"document_id": "b1", "submission_timestamp": t(10, 10, 15), "client_info": {"client_id": "a"}},
        {"document_id": "b2", "submission_timestamp": t(10, 10, 20), "client_info": {"client_id": "e"}},
    ]

    def core(n, client, ts, app="Legacy", os="Android", channel="beta"):
        return {
            "document_id": f"c{n}",
            "submission_timestamp": ts,
            "client_id": client,
            "normalized_app_name": app,
            "normalized_os": os,
            "metadata": {"uri": {"app_update_channel": channel}},
        }

    cores = [
        core(1, "a", t(10, 10, 5)),
        core(2, "f", t(10, 12, 0)),
        core(3, "f", t(10, 12, 0)),
        core(4, "g", t(10, 12, 10), channel="release"),
        core(5, "h", t(10, 12, 10), app="Other"),
        core(6, "i", t(10, 12, 10), os="iOS"),
    ]
    return PingTables(
        migration_stable=spark.createDataFrame(STABLE_PINGS, ms),
        migration_live=spark.createDataFrame(LIVE_PINGS, ms),
        baseline_stable=spark.createDataFrame(baseline, baseline_schema()),
        baseline_live=spark.createDataFrame([], baseline_schema()),
        core_stable=spark.createDataFrame(cores, core_schema()),
        core_live=spark.createDataFrame([], core_schema()),
    )


def run(tables, name, scope="window", component=None):
    df = REPORTS[name].build(tables, AS_OF, START, END, "stable", SPEC, None, scope)
    rows = [tuple(r) for r in df.collect()]
    if component is not None:
        rows = [r[1:2] + r[3:] for r in rows if r[2] == component]
    else:
        rows = [r[1:] for r in rows] if name != "total_durations" else rows
    return rows


def test_client_outcomes(tables):
    same_rows(run(tables, "client_outcomes"), [(m(10, 10, 0), 3, 1, 1, 1), (m(11, 23, 59), 1, 1, 0, 0)])


def test_client_outcomes_day_scope(tables):
    same_rows(
        run(tables, "client_outcomes", "day"),
        [(m(10, 10, 0), 3, 1, 1, 1), (m(11, 23, 59), 1, 1, 0, 0), (m(11, 9, 0), 1, 1, 0, 0)],
    )


def test_client_outcomes_by_build(tables):
    same_rows(
        run(tables, "client_outcomes_by_build"),
        [(m(10, 10, 0), "1", 3, 1, 1, 1), (m(11, 9, 0), "2", 1, 1, 0, 0), (m(11, 23, 59), "2", 1, 1, 0, 0)],
    )


def test_component_error_counts(tables):
    first = (m(10, 10, 0), 2) + (1,) * 10
    same_rows(run(tables, "component_error_counts"), [first, (m(11, 23, 59),) + (0,) * 11])


def test_component_attempts_history_with_tie(tables):
    same_rows(
        run(tables, "component_attempts", component="history"),
        [
            (m(10, 10, 0), "1", 1, 0, 1, 0),
            (m(10, 10, 0), "2", 2, 1, 1, 1),
            (m(11, 9, 0), "1", 1, 1, 0, 1),
            (m(11, 23, 59), "1", 1, 0, 0, 1),
            (m(11, 23, 59), "3", 1, 1, 0, 1),
        ],
    )


@pytest.mark.parametrize("component", ["settings", "addons"])
def test_component_attempts_special_rules(tables, component):
    same_rows(run(tables, "component_attempts", component=component), [(m(10, 10, 0), "1", 2, 0, 1, 1)])


def test_component_attempts_other_components(tables):
    same_rows(run(tables, "component_attempts", component="pinned_sites"), [(m(10, 11, 30), "1", 1, 0, 1, 0)])
    for component in ("bookmarks", "open_tabs", "fxa", "gecko", "logins", "telemetry_identifiers", "search"):
        same_rows(run(tables, "component_attempts", component=component), [(m(10, 10, 0), "1", 1, 0, 1, 0)])


def test_failure_reasons(tables):
    same_rows(
        run(tables, "failure_reasons", component="history"),
        [
            (m(10, 10, 0), "2", "HISTORY_RUST_EXCEPTION", 1),
            (m(10, 10, 0), None, "99", 1),
            (m(11, 23, 59), "3", "0", 1),
        ],
    )
    same_rows(
        run(tables, "failure_reasons", component="pinned_sites"),
        [(m(10, 11, 30), None, "PINNED_SITES_MISSING_READ_FAILURE", 1)],
    )


def test_success_reasons(tables):
    same_rows(
        run(tables, "success_reasons", component="history"),
        [(m(10, 10, 0), "2", "HISTORY_MIGRATED", 1), (m(11, 9, 0), None, "HISTORY_MIGRATED", 1)],
    )
    same_rows(run(tables, "success_reasons", component="settings"), [(m(10, 10, 0), None, "SETTINGS_MIGRATED", 1)])


def test_component_durations(tables):
    same_rows(
        run(tables, "component_durations", component="history"),
        [
            (m(10, 10, 0), "2", 5, 1),
            (m(10, 10, 0), "2", 40, 1),
            (m(10, 10, 0), None, 0, 1),
            (m(11, 9, 0), None, 0, 1),
            (m(11, 23, 59), "3", -5, 1),
        ],
    )


def test_total_durations(tables):
    same_rows(run(tables, "total_durations"), [(dt.date(2020, 1, 10), 50, 1)])
    same_rows(
        run(tables, "total_durations", "day"),
        [(dt.date(2020, 1, 10), 50, 1), (dt.date(2020, 1, 11), 0, 1)],
    )


def test_hourly_active_clients(tables):
    same_rows(
        run(tables, "hourly_active_clients"),
        [
            (m(10, 10, 0), 4, 1, 5),
            (m(10, 11, 0), 1, 0, 1),
            (m(10, 12, 0), 0, 1, 1),
            (m(11, 9, 0), 1, 0, 1),
            (m(11, 23, 0), 0, 0, 0),
        ],
    )


def test_empty_input_gives_empty_reports(spark):
    empty = PingTables(
        *[
            spark.createDataFrame([], s)
            for s in (
                migration_schema(),
                migration_schema(),
                baseline_schema(),
                baseline_schema(),
                core_schema(),
                core_schema(),
            )
        ]
    )
    for name, rdef in REPORTS.items():
        df = rdef.build(empty, AS_OF, START, END, "stable", SPEC)
        assert df.columns == rdef.schema(SPEC).fieldNames(), name
        assert df.count() == 0, name


def test_dirty_pings(spark, tables):
    """NULL metrics, NULL build, a repeated version key and out-of-range codes."""
    dirty = [
        ping(20, "x", t(10, 8, 0), None, metrics=False),
        ping(21, "y", t(10, 8, 0, 30), None, {"history": True}, {"history": -3}, {"history": 2**31 + 5}, None,
             [("history", "7"), ("history", "8")]),
    ]
    extra = tables.migration_stable.unionByName(spark.createDataFrame(dirty, migration_schema()))
    dirty_tables = PingTables(extra, *[getattr(tables, f) for f in list(PingTables.__dataclass_fields__)[1:]])
    outcomes = dict(((r[0], r[1]), r[2:]) for r in run(dirty_tables, "client_outcomes_by_build"))
    assert outcomes[(m(10, 8, 0), None)] == (2, 1, 1, 0)
    reasons = run(dirty_tables, "failure_reasons", component="history")
    assert (m(10, 8, 0), "7", "-3", 1) in reasons
    successes = run(dirty_tables, "success_reasons", component="history")
    assert (m(10, 8, 0), "7", str(2**31 + 5), 1) in successes
    attempts = run(dirty_tables, "component_attempts", component="history")
    assert (m(10, 8, 0), "7", 1, 0, 1, 0) in attempts
