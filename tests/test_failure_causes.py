"""Origins, reason sets and ranks of durations on small pings, against plain walks over them. Pings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from shiftwatch.plans import failure_causes
from shiftwatch.sources.schemas import core_schema, migration_schema
from shiftwatch.spec import DEFAULT_SPEC

START = dt.datetime(2026, 2, 3, 10, 30)


def migration(client, time=START, reasons=(), durations=(), version=None):
    metrics = {
        "counter": {DEFAULT_SPEC.failure_field(c): code for c, code in reasons},
        "timespan": {DEFAULT_SPEC.duration_field(c): {"value": value} for c, value in durations},
        "labeled_string": {DEFAULT_SPEC.versions_field: [{"key": "history", "value": version}] if version else None},
    }
    return {"client_info": {"client_id": client}, "submission_timestamp": time, "metrics": metrics}


def core(client, time, app="Classic", system="Android", channel="beta"):
    return {"client_id": client, "submission_timestamp": time, "normalized_app_name": app, "normalized_os": system, "metadata": {"uri": {"app_update_channel": channel}}}


def test_origin_is_the_latest_ping_up_to_the_first_migration(spark):
    minute = dt.timedelta(minutes=1)
    new = [migration("a"), migration("a", START + 60 * minute), migration("b"), migration("c"), migration("d"), migration(None)]
    old = [
        core("a", START - 600 * minute, "Other"),
        core("a", START - minute, channel=None),
        core("a", START - minute),  # NULL comes last among pings of one time
        core("a", START + minute, "Later"),
        core("b", START, "Zeta"),
        core("b", START, "Other", None),  # lowest name first, whatever follows
        core("c", START - 90 * minute),  # of an earlier hour
        core("c", START - 95 * minute, "Other"),
        core("d", START + minute),
        core(None, START - minute),
    ]
    rows = failure_causes.outcomes_by_last_old_app(spark.createDataFrame(new, migration_schema()), spark.createDataFrame(old, core_schema())).collect()
    assert {tuple(r)[:5] + (r["median_gap_us"],) for r in rows} == {
        (True, "Classic", "Android", "beta", 2, 60_000_000),
        (True, "Other", None, "beta", 1, 0),
        (False, None, None, None, 1, None),
    }
    assert sum(r["successes"] for r in rows) == 4


def test_reason_sets_equal_a_count_of_all_subsets(spark):
    rng, components = random.Random(4), DEFAULT_SPEC.components[:5]
    pings = [(f"c{rng.randrange(60)}", tuple((c, rng.choice((1, 1, 2, 99))) for c in components if rng.random() < 0.6)) for _ in range(150)]
    pings += pings[:20] + [(None, ((components[0], 1), (components[1], 1)))]
    holders = {}
    for client, reasons in pings:
        items = [f"{c}:{code if code == 99 else DEFAULT_SPEC.failure_reasons[code - 1]}" for c, code in reasons]
        for size in range(1, len(items) + 1) if client else ():
            for part in itertools.combinations(sorted(items), size):
                holders.setdefault(part, set()).add(client)
    everyone = len({c for part, clients in holders.items() for c in clients})
    expected = {" + ".join(s): (len(s), len(c)) for s, c in holders.items() if len(s) > 1 and len(c) * 100 >= 10 * everyone}
    found = failure_causes.failure_reason_sets(spark.createDataFrame([migration(c, reasons=r) for c, r in pings], migration_schema()), percent=10).collect()
    assert {r["reasons"]: (r["size"], r["clients"]) for r in found} == expected and max(size for size, _ in expected.values()) > 2
    for r in found:
        chance = math.prod(len(holders[(item,)]) / everyone for item in r["reasons"].split(" + "))
        assert r["lift"] == pytest.approx(r["clients"] / everyone / chance)


def test_no_failures_make_no_sets(spark):
    assert failure_causes.failure_reason_sets(spark.createDataFrame([migration("a")], migration_schema())).collect() == []


def test_slower_share_compares_all_pairs(spark):
    rng = random.Random(5)
    rows = [(rng.choice(("1", "2", None)), rng.choice((-3, 0, 999, 1000, 1001, 2**62, rng.randrange(5000)))) for _ in range(200)]
    pings = [migration("a", durations=[("history", value)], version=version) for version, value in rows]
    found = failure_causes.slower_component_versions(spark.createDataFrame(pings, migration_schema())).collect()
    assert len(found) == 3
    for r in found:
        own = sorted(d for v, d in rows if v == r["migration_version"])
        others = [d for v, d in rows if v != r["migration_version"]]
        wins = sum((a > b) + (a == b) / 2 for a in own for b in others)
        assert tuple(r)[2:5] == (len(own), len(others), own[(len(own) - 1) // 2])
        assert r["slower_share"] == pytest.approx(wins / len(own) / len(others))


def test_streaks_equal_a_walk_over_each_client(spark):
    rng, attempts = random.Random(6), []
    for client, n in (("a", 400), ("b", 60), ("c", 3), ("d", 2)):
        for second in rng.sample(range(0, 3 * n, 1), n):
            attempts.append((client, "history", START + dt.timedelta(seconds=5 * second), client > "b" or rng.random() < 0.8))
    expected = set()
    for client in "abcd":
        streak = []
        for _, _, at, failed in [*sorted(a for a in attempts if a[0] == client), (None, None, None, False)]:
            if failed:
                streak.append(at)
                continue
            if len(streak) > 2:
                expected.add((client, "history", streak[0], streak[2], streak[-1], len(streak), at))
            streak = []
    repeated = attempts + attempts[::7]
    found = failure_causes.failure_streaks(spark.createDataFrame(repeated, "client_id string, migration_type string, at timestamp, failed boolean")).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 20
