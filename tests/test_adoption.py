"""Time to full migration on a hand-worked table, rolling counts of clients day by day, and a bad build. Pings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest

from shiftwatch.plans import adoption, rollout_health
from shiftwatch.serving import client_histories
from shiftwatch.sources.schemas import core_schema, migration_schema
from shiftwatch.spec import DEFAULT_SPEC

FIRST = dt.date(2026, 2, 1)
PING = "client_id string, submission_timestamp timestamp"


def at(day, hour=12):
    return dt.datetime(2026, 2, 1, hour) + dt.timedelta(days=day)


def core(client, day):
    return {"client_id": client, "submission_timestamp": at(day), "normalized_app_name": "Classic", "normalized_os": "Android", "metadata": {"uri": {"app_update_channel": "beta"}}}


def migration(client, time, **flags):
    boolean = {DEFAULT_SPEC.flag_field(c): failed for c, failed in flags.items()}
    return {"client_info": {"client_id": client}, "submission_timestamp": time, "metrics": {"boolean": boolean}}


def test_waiting_share_of_a_hand_worked_table(spark):
    old = [core("a", 0), core("a", 3), core("b", 0), core("c", 1), core("d", 2), core("e", 4), core(None, 0)]
    new = [
        migration("a", at(1), history=True, logins=False),
        migration("a", at(2), history=False),  # done on day 2
        migration("b", at(2), history=False),
        migration("b", at(2), history=True),  # fails at the same time: still waiting
        migration("c", at(2)),  # no result at all: done on day 1 after its entry
        migration("e", at(3)),  # done before its entry: left out
        migration(None, at(0), history=False),
    ]
    pings = spark.createDataFrame(new, migration_schema()), spark.createDataFrame(old, core_schema())
    rows = adoption.time_to_full_migration(*pings, FIRST, FIRST + dt.timedelta(days=5)).orderBy("day_number").collect()
    assert [tuple(r)[:4] for r in rows] == [(0, 4, 0, 0), (1, 4, 1, 0), (2, 3, 1, 0), (3, 2, 0, 1), (4, 1, 0, 0), (5, 1, 0, 1)]
    assert [r["waiting_share"] for r in rows] == pytest.approx([1, 3 / 4, 1 / 2, 1 / 2, 1 / 2, 1 / 2])


def test_rolling_counts_need_only_new_days(spark, scratch):
    rng, days = random.Random(2), 90
    seen = {(c, d) for c in "abcdefgh" for d in range(days) if rng.random() < 0.04}
    pings = spark.createDataFrame([(c, at(d)) for c, d in sorted(seen)] + [(None, at(1))], PING)
    nobody = spark.createDataFrame([], core_schema())
    asked = []

    def between(start, end):
        asked.append((start, end))
        return pings.where(f"DATE(submission_timestamp) BETWEEN '{start}' AND '{end}'"), nobody

    root = os.path.join(scratch, uuid.uuid4().hex)
    for last in (days - 3, days - 2, days - 1, days - 1):
        _, counts = client_histories.update(spark, root, between, FIRST, FIRST + dt.timedelta(days=last))
    found = {(r["app"], (r["date"] - FIRST).days): tuple(r)[2:] for r in counts.collect()}
    expected = {("new", d): tuple(len({c for c, e in seen if d - span < e <= d}) for span in (1, 7, 28)) for d in range(days)}
    assert found == expected | {("old", d): (0, 0, 0) for d in range(days)}
    assert asked[-2:] == [(FIRST + dt.timedelta(days=d),) * 2 for d in (days - 2, days - 1)]


def test_a_planted_bad_build_raises_the_only_alarm(spark):
    pings = []
    for i in range(240):
        build = ("98", "99", "100", "101")[i % 4]
        ping = migration(f"c{i}", at(i % 9), history=len(build) == 3 and i % 3 > 0, logins=i // 4 % 5 == 0)
        again = migration(f"c{i}", at(20), history=True)  # not a first attempt
        pings += [ping | {"client_info": {"client_id": f"c{i}", "app_build": build}}, again | {"client_info": {"client_id": f"c{i}", "app_build": "98"}}]
    found = {r["migration_type"]: r for r in rollout_health.first_bad_build(spark.createDataFrame(pings, migration_schema())).collect()}
    assert len(found) == len(DEFAULT_SPEC.components)
    assert [c for c, r in found.items() if r["alarm"]] == ["history"]
    assert tuple(found["history"])[1:6] == ("100", 120, 0, 120, 80)
    assert found["logins"]["z"] is not None and tuple(found["gecko"])[1:] == (None,) * 6 + (False,)
