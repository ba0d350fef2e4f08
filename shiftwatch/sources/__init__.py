"""Reading ping tables and combining their live and stable tiers."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwatch.functions import DateLike, as_date, day_start, utc_date
from shiftwatch.sources.schemas import baseline_schema, core_schema, migration_schema
from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec

TABLE_NAMES = (
    "migration_stable",
    "migration_live",
    "baseline_stable",
    "baseline_live",
    "core_stable",
    "core_live",
)

# Spark conf key that pins the run date for every job in a session.
AS_OF_CONF = "shiftwatch.as_of"


def scan_pings(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a ping table with a declared schema; fields missing from the files read as NULL.

    Catalyst prunes the nested schema to the fields a report uses and pushes timestamp
    filters into the Parquet scan.
    """
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class PingTables:
    """The six ping tables: three ping types, each with a live and a stable tier."""

    migration_stable: DataFrame
    migration_live: DataFrame
    baseline_stable: DataFrame
    baseline_live: DataFrame
    core_stable: DataFrame
    core_live: DataFrame


def load_tables(spark: SparkSession, source_dir: str, spec: RolloutSpec = DEFAULT_SPEC) -> PingTables:
    """Open the six tables stored as `<source_dir>/<name>.parquet`."""
    root = source_dir.rstrip("/")
    schemas = {
        "migration": migration_schema(spec),
        "baseline": baseline_schema(),
        "core": core_schema(),
    }
    frames = {
        name: scan_pings(spark, f"{root}/{name}.parquet", schemas[name.split("_")[0]])
        for name in TABLE_NAMES
    }
    return PingTables(**frames)


def date_window(df: DataFrame, start: DateLike | None, end: DateLike | None, ts: str = "submission_timestamp") -> DataFrame:
    """Keep rows whose UTC date lies in [start, end]; a missing bound is open.

    The bounds are applied to the raw timestamp so Parquet can skip row groups.
    """
    cond = None
    if start is not None:
        cond = F.col(ts) >= day_start(start)
    if end is not None:
        upper = F.col(ts) < day_start(as_date(end) + dt.timedelta(days=1))
        cond = upper if cond is None else cond & upper
    return df if cond is None else df.where(cond)


def with_date(df: DataFrame, ts: str = "submission_timestamp") -> DataFrame:
    """Put the partition date first and keep every other column."""
    return df.select(utc_date(ts).alias("date"), *[F.col(c) for c in df.columns])


def union_pings(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name, keeping duplicates; nested fields missing on one side become NULL."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame, allowMissingColumns=True)
    return result


def current_pings(
    live: DataFrame,
    stable: DataFrame,
    as_of: DateLike,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Source view of one ping type: live rows dated `as_of` plus stable rows dated earlier.

    Stable rows dated `as_of` or later and live rows of other dates are dropped, so the
    overlap between tiers is counted once. A date window is intersected with the
    tiers before anything is read: a history run never opens the live tier and a run
    for today never opens the stable tier.
    """
    today = as_date(as_of)
    lo = as_date(start) if start is not None else None
    hi = min(as_date(end), today) if end is not None else today
    parts = []
    if lo is None or lo < today:
        stable_hi = min(hi, today - dt.timedelta(days=1))
        if lo is None or lo <= stable_hi:
            parts.append(date_window(stable, lo, stable_hi))
    if hi >= today and (lo is None or lo <= today):
        parts.append(date_window(live, today, today))
    if not parts:
        parts.append(stable.where(F.lit(False)))
    return with_date(union_pings(*parts))


def tiered_source(live: DataFrame, stable: DataFrame, tier: str) -> DataFrame:
    """Pick the live tier for live runs and the stable tier for history runs."""
    if tier not in ("live", "stable"):
        raise ValueError(f"tier must be 'live' or 'stable', not {tier!r}")
    return live if tier == "live" else stable


def resolve_as_of(spark: SparkSession, tables: PingTables, as_of: DateLike | None = None) -> dt.date:
    """The run date: explicit, else the session's `shiftwatch.as_of`, else read from the live tier.

    The live migration tier holds yesterday and today, plus pings stamped up to ten
    minutes after midnight by fast clocks. Its newest ping, less a quarter of an hour,
    falls on today from a quarter past midnight on; runs before that must pass `as_of`.
    """
    if as_of is not None:
        return as_date(as_of)
    configured = spark.conf.get(AS_OF_CONF, None)
    if configured:
        return as_date(configured)
    newest = tables.migration_live.agg(
        F.to_date(F.max("submission_timestamp") - F.expr("INTERVAL 15 MINUTES")).alias("d")
    ).first()
    if newest is None or newest["d"] is None:
        raise ValueError("cannot infer the run date from an empty live tier; pass as_of")
    return newest["d"]
