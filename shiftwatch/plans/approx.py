"""Estimated counts, quantiles and heavy hitters with bounded memory per task.

Distinct counts use the DataSketches HyperLogLog aggregate (`hll_sketch_agg`), which
stays a short list for small groups and grows to a fixed register array for large
ones, and quantiles the Greenwald-Khanna sketch of `percentile_approx`. Both merge
partial sketches map-side, so no (key, client) pair is shuffled. Frequent failure reasons come from the
frequent-items sketch of `approx_top_k`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions import reason_catalog, time_bucket, utc_date
from shiftwatch.operators import decode_reasons, segment_filter, unpivot_components
from shiftwatch.sources import date_window
from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec, Segment


def approx_hourly_active_clients(
    new_app: DataFrame,
    old_app: DataFrame,
    segment: Segment,
    start=None,
    end=None,
    lg_k: int = 16,
) -> DataFrame:
    """Hourly new-app and old-app segment clients, estimated in one aggregation.

    Both sides share one shuffle keyed by hour that carries sketches rather than
    client ids. With 2^16 registers the relative standard error is about 0.4%, and
    small counts are exact. An hour with no client on a side estimates exactly 0; an
    hour whose pings all lack an id is kept with zeros, as in the exact report.
    """
    new_side = date_window(new_app, start, end).select(
        time_bucket("submission_timestamp", "hour").alias("hour"),
        F.col("client_id").alias("new_id"),
        F.lit(None).cast("string").alias("old_id"),
    )
    old_side = date_window(segment_filter(old_app, segment), start, end).select(
        time_bucket("submission_timestamp", "hour").alias("hour"),
        F.lit(None).cast("string").alias("new_id"),
        F.col("client_id").alias("old_id"),
    )
    rows = new_side.unionByName(old_side)
    counts = rows.groupBy("hour").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("new_id", lg_k)).alias("migrated_client_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("old_id", lg_k)).alias("unmigrated_client_count"),
    )
    return counts.select(
        utc_date("hour").alias("date"),
        "hour",
        "migrated_client_count",
        "unmigrated_client_count",
        (F.col("migrated_client_count") + F.col("unmigrated_client_count")).alias("client_count"),
    )


def approx_component_duration_quantiles(
    pings: DataFrame,
    spec: RolloutSpec = DEFAULT_SPEC,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per day and component: number of durations and estimated p50, p90 and p99.

    With `accuracy` a, the rank error is at most n / a.
    """
    rows = unpivot_components(pings, ["duration"], keep=("date",), spec=spec).where(F.col("duration").isNotNull())
    stats = rows.groupBy("date", "migration_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return stats.select(
        "date",
        "migration_type",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_daily_clients_by_build(pings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day and app build, estimated distinct clients sending migration pings.

    2^14 registers give about 0.8% relative standard error; small counts are exact.
    """
    ids = pings.select(
        "date",
        F.col("client_info.app_build").alias("app_build"),
        F.col("client_info.client_id").alias("client_id"),
    ).where(F.col("client_id").isNotNull())
    return ids.groupBy("date", "app_build").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", lg_k)).alias("clients")
    )


def approx_top_failure_reasons(
    pings: DataFrame,
    spec: RolloutSpec = DEFAULT_SPEC,
    share: float = 0.05,
    tracked: int = 10_000,
) -> DataFrame:
    """Failure reasons holding about `share` of their component's failure-reason pings.

    One aggregation keeps, per component, the exact number of pings and a sketch of the
    most frequent codes in at most `tracked` counters. A reason is kept when its estimate
    is within a tenth of reaching `share`, so that none at or above it is missed.
    """
    least = share * 0.9
    rows = unpivot_components(pings, ["failure_reason"], spec=spec).where(F.col("failure_reason").isNotNull())
    top = F.expr(f"approx_top_k(failure_reason, {math.ceil(1 / least)}, {tracked})")
    found = rows.groupBy("migration_type").agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    kept = found.select("migration_type", "n", F.inline("top").alias("code", "count")).where(F.col("count") >= F.lit(least) * F.col("n"))
    catalog = reason_catalog(pings.sparkSession, spec.failure_reasons, "failure_reason")
    decoded = decode_reasons(kept.select("migration_type", "code", "count"), catalog, "code", "failure_reason")
    return decoded.select("migration_type", "failure_reason", F.col("count").cast("bigint").alias("approx_count"))


def hourly_client_sketches(
    new_app: DataFrame,
    old_app: DataFrame,
    segment: Segment,
    lg_k: int = 14,
) -> DataFrame:
    """Per hour and side ('new' or 'old'), an HLL sketch of the distinct clients.

    The sketches are small binary values that merge exactly: stored once, they give
    daily, weekly or any coarser distinct counts without reading pings again.
    """
    new_side = new_app.select(
        time_bucket("submission_timestamp", "hour").alias("hour"), F.lit("new").alias("side"), "client_id"
    )
    old_side = segment_filter(old_app, segment).select(
        time_bucket("submission_timestamp", "hour").alias("hour"), F.lit("old").alias("side"), "client_id"
    )
    sketches = new_side.unionByName(old_side).groupBy("hour", "side").agg(
        F.hll_sketch_agg("client_id", lg_k).alias("sketch")
    )
    return sketches.select(utc_date("hour").alias("date"), "hour", "side", "sketch")


def clients_from_sketches(sketches: DataFrame, unit: str = "day") -> DataFrame:
    """Distinct clients per side and day (or week, starting Monday) by merging hourly
    sketches; a period's count is the size of the union of its hours, not their sum."""
    if unit not in ("day", "week"):
        raise ValueError(f"unit must be 'day' or 'week', not {unit!r}")
    period = F.col("date") if unit == "day" else F.to_date(F.date_trunc("week", F.col("hour")))
    label = "date" if unit == "day" else "week"
    merged = sketches.groupBy(period.alias(label)).agg(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("side") == "new", F.col("sketch")))).alias(
            "migrated_client_count"
        ),
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("side") == "old", F.col("sketch")))).alias(
            "unmigrated_client_count"
        ),
    )
    migrated = F.coalesce(F.col("migrated_client_count"), F.lit(0)).cast("bigint")
    unmigrated = F.coalesce(F.col("unmigrated_client_count"), F.lit(0)).cast("bigint")
    return merged.select(
        label,
        migrated.alias("migrated_client_count"),
        unmigrated.alias("unmigrated_client_count"),
        (migrated + unmigrated).alias("client_count"),
    )


def daily_clients_from_sketches(sketches: DataFrame) -> DataFrame:
    """Daily distinct clients per side from hourly sketches."""
    return clients_from_sketches(sketches, "day")
