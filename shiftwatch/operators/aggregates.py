"""Aggregations: per-client rollups, conditional counts, distinct counts and histograms.

Every aggregation here is made of Spark's declarative aggregates, so each runs as a
partial aggregate before its shuffle. That is what keeps a client that sends a tenth of
all pings from landing whole in one task: its rows are combined on the map side first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions import count_true, outcome_label, pack_id, row_sum, time_bucket, value_bucket
from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec


def grouped_counts(df: DataFrame, keys: Iterable[str], name: str = "count") -> DataFrame:
    """COUNT(*) per key combination; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def conditional_counts(df: DataFrame, keys: Iterable[str], conditions: dict[str, Column]) -> DataFrame:
    """One `count_if` per named predicate; a NULL predicate counts as false."""
    return df.groupBy(*keys).agg(*[F.count_if(cond).alias(name) for name, cond in conditions.items()])


def client_flags(
    pings: DataFrame,
    keys: Iterable[str],
    spec: RolloutSpec = DEFAULT_SPEC,
    first_unit: str = "minute",
) -> DataFrame:
    """Per client key: first-seen time bucket and, per component, whether any ping failed it.

    NULL flags and NULL structs count as "not failed". Repeated pings change nothing,
    because min and OR are idempotent. The flags travel as the bits of one number.
    """
    key_list = list(keys)
    flags = [F.col("metrics.boolean").getField(spec.flag_field(c)) for c in spec.components]
    bits = [F.when(flag, F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, flag in enumerate(flags)]
    flat = pings.select(
        *[_key_column(k, pings) for k in key_list],
        F.col("submission_timestamp"),
        row_sum(bits, null_as_zero=False).alias("_failed"),
    )
    rolled = flat.groupBy(*key_list).agg(F.min("submission_timestamp").alias("first_ts"), F.bit_or("_failed").alias("_failed"))
    return rolled.select(
        *key_list,
        time_bucket("first_ts", first_unit).alias(f"first_{first_unit}"),
        *[(F.col("_failed").bitwiseAND(F.lit(1 << i)) != 0).alias(c) for i, c in enumerate(spec.components)],
    )


def client_status(
    pings: DataFrame,
    keys: Iterable[str],
    spec: RolloutSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Per client key: first minute, failed flags, number of failed components and outcome."""
    rolled = client_flags(pings, keys, spec)
    failed = count_true([F.col(c) for c in spec.components])
    return rolled.select(
        "*",
        failed.cast("int").alias("failed_components"),
        outcome_label(failed, len(spec.components)).alias("outcome"),
    )


def first_seen(pings: DataFrame, keys: Iterable[str], unit: str = "minute") -> DataFrame:
    """Earliest time bucket (minute, hour or day) per key."""
    key_list = list(keys)
    return pings.select(*[_key_column(k, pings) for k in key_list], "submission_timestamp").groupBy(*key_list).agg(
        time_bucket(F.min("submission_timestamp"), unit).alias(f"first_{unit}")
    )


def client_duration_sums(
    pings: DataFrame,
    keys: Iterable[str],
    spec: RolloutSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Per client key: first ping time, number of pings and the sum of all component durations.

    Durations add within a ping first (NULL as 0), so the shuffle carries one number
    per ping instead of eleven.
    """
    key_list = list(keys)
    durations = [
        F.col("metrics.timespan").getField(spec.duration_field(c)).getField("value")
        for c in spec.components
    ]
    per_ping = pings.select(
        *[_key_column(k, pings) for k in key_list],
        F.col("submission_timestamp"),
        row_sum(durations).cast("bigint").alias("ping_total"),
    )
    return per_ping.groupBy(*key_list).agg(
        F.min("submission_timestamp").alias("first_ts"),
        F.sum("ping_total").alias("total_duration"),
        F.count(F.lit(1)).alias("pings"),
    )


def distinct_clients(pairs: DataFrame, keys: Iterable[str], client: str = "client_id", name: str = "clients") -> DataFrame:
    """Exact distinct non-NULL clients per key.

    Deduplicates (key, client) first, with a map-side partial aggregate, then counts
    per key: the same plan Spark uses for a single `count(DISTINCT)`, written out so it
    can be shared by several sides.
    """
    key_list = list(keys)
    deduped = pairs.where(F.col(client).isNotNull()).select(*key_list, client).distinct()
    return deduped.groupBy(*key_list).agg(F.count(F.lit(1)).alias(name))


def histogram(df: DataFrame, value: str, width: int, keys: Iterable[str], bucket: str = "bucket") -> DataFrame:
    """Sparse fixed-width histogram: rows only for buckets that hold a value."""
    key_list = list(keys)
    return (
        df.select(*key_list, value_bucket(F.col(value), width).alias(bucket))
        .groupBy(*key_list, bucket)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _key_column(name: str, df: DataFrame) -> Column:
    """Client keys are nested ping fields on raw pings and flat columns elsewhere.

    `packed_client` stands for the client id where it only tells clients apart.
    """
    if name == "packed_client":
        return pack_id("client_info.client_id").alias(name)
    nested = {"client_id": "client_info.client_id", "app_build": "client_info.app_build"}
    if name in nested and name not in df.columns and "client_info" in df.columns:
        return F.col(nested[name]).alias(name)
    return F.col(name)
