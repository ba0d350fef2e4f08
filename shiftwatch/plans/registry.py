"""The nine reports as named, servable units.

A `ReportDef` binds a report function to its sources and declares its output schema,
which the table layer needs to read back empty or partially written tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwatch.functions import as_date
from shiftwatch.plans import reports
from shiftwatch.sources import PingTables, current_pings, date_window, tiered_source, union_pings
from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec

_TYPES = {
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def schema_of(columns: Iterable[tuple[str, str]]) -> T.StructType:
    """StructType from (name, type name) pairs."""
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in columns])


def new_app_pings(tables: PingTables, as_of: dt.date, start=None, end=None) -> DataFrame:
    """New-app activity: migration and baseline pings, as (submission_timestamp, client_id).

    Stable tiers are read at every date in the window, live tiers for `as_of` only; the
    distinct counts downstream absorb the overlap between the tiers.
    """
    parts = []
    for stable, live in ((tables.migration_stable, tables.migration_live), (tables.baseline_stable, tables.baseline_live)):
        parts.append(date_window(stable, start, end))
        lo_ok = start is None or as_of >= as_date(start)
        hi_ok = end is None or as_of <= as_date(end)
        if lo_ok and hi_ok:
            parts.append(date_window(live, as_of, as_of))
    flat = [p.select("submission_timestamp", F.col("client_info.client_id").alias("client_id")) for p in parts]
    return union_pings(*flat)


@dataclass(frozen=True)
class ReportDef:
    """A report with its name, key, layout and a builder over the six ping tables."""

    name: str
    per_component: bool
    key: tuple[str, ...]
    columns: Callable[[RolloutSpec], list[tuple[str, str]]]
    builder: Callable[..., DataFrame]

    def build(
        self,
        tables: PingTables,
        as_of: dt.date,
        start=None,
        end=None,
        tier: str = "stable",
        spec: RolloutSpec = DEFAULT_SPEC,
        components: Iterable[str] | None = None,
        scope: str = "window",
    ) -> DataFrame:
        """The report over the window [start, end] as seen on `as_of`."""
        return self.builder(tables, as_of, start, end, tier, spec, components, scope)

    def schema(self, spec: RolloutSpec = DEFAULT_SPEC) -> T.StructType:
        return schema_of(self.columns(spec))

    @property
    def partition_columns(self) -> list[str]:
        """How the stable table is partitioned."""
        return ["date", "migration_type"] if self.per_component else ["date"]


def _migration(fn, takes_scope: bool, takes_components: bool):
    def builder(tables, as_of, start, end, tier, spec, components, scope):
        pings = current_pings(tables.migration_live, tables.migration_stable, as_of, start, end)
        kwargs = {}
        if takes_scope:
            kwargs["scope"] = scope
        if takes_components:
            kwargs["components"] = components
        return fn(pings, spec, **kwargs)

    return builder


def _hourly(tables, as_of, start, end, tier, spec, components, scope):
    core = tiered_source(date_window(tables.core_live, as_of, as_of), tables.core_stable, tier)
    return reports.hourly_active_clients(new_app_pings(tables, as_of, start, end), core, spec.segment, start, end)


_OUTCOMES = [
    ("attempts", "bigint"),
    ("successes", "bigint"),
    ("partial_successes", "bigint"),
    ("failures", "bigint"),
]
_PER_COMPONENT_KEY = [("date", "date"), ("minute", "timestamp"), ("migration_type", "string"), ("migration_version", "string")]

REPORTS: dict[str, ReportDef] = {
    r.name: r
    for r in (
        ReportDef(
            "client_outcomes",
            False,
            ("minute",),
            lambda spec: [("date", "date"), ("minute", "timestamp"), *_OUTCOMES],
            _migration(reports.client_outcomes, True, False),
        ),
        ReportDef(
            "client_outcomes_by_build",
            False,
            ("minute", "app_build"),
            lambda spec: [("date", "date"), ("minute", "timestamp"), ("app_build", "string"), *_OUTCOMES],
            _migration(reports.client_outcomes_by_build, True, False),
        ),
        ReportDef(
            "component_error_counts",
            False,
            ("minute",),
            lambda spec: [("date", "date"), ("minute", "timestamp")]
            + [(spec.error_count_column(c), "bigint") for c in spec.components],
            _migration(reports.component_error_counts, True, False),
        ),
        ReportDef(
            "component_attempts",
            True,
            ("minute", "migration_type", "migration_version"),
            lambda spec: _PER_COMPONENT_KEY
            + [("attempts", "bigint"), ("retries", "bigint"), ("failures", "bigint"), ("successes", "bigint")],
            _migration(reports.component_attempts, True, True),
        ),
        ReportDef(
            "failure_reasons",
            True,
            ("minute", "migration_type", "migration_version", "failure_reason"),
            lambda spec: _PER_COMPONENT_KEY + [("failure_reason", "string"), ("count", "bigint")],
            _migration(reports.failure_reasons, False, True),
        ),
        ReportDef(
            "success_reasons",
            True,
            ("minute", "migration_type", "migration_version", "success_reason"),
            lambda spec: _PER_COMPONENT_KEY + [("success_reason", "string"), ("count", "bigint")],
            _migration(reports.success_reasons, False, True),
        ),
        ReportDef(
            "component_durations",
            True,
            ("minute", "migration_type", "migration_version", "bucket"),
            lambda spec: _PER_COMPONENT_KEY + [("bucket", "bigint"), ("count", "bigint")],
            _migration(reports.component_durations, False, True),
        ),
        ReportDef(
            "total_durations",
            False,
            ("date", "bucket"),
            lambda spec: [("date", "date"), ("bucket", "bigint"), ("count", "bigint")],
            _migration(reports.total_durations, True, False),
        ),
        ReportDef(
            "hourly_active_clients",
            False,
            ("hour",),
            lambda spec: [
                ("date", "date"),
                ("hour", "timestamp"),
                ("migrated_client_count", "bigint"),
                ("unmigrated_client_count", "bigint"),
                ("client_count", "bigint"),
            ],
            _hourly,
        ),
    )
}

REPORT_NAMES = tuple(REPORTS)
