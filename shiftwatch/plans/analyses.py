"""Investigations built on the same pings: per-client tables, retries, activity, quality.

Like the reports, these are pure functions of already-windowed DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.functions import reason_catalog, time_bucket, utc_date
from shiftwatch.operators import (
    align_series,
    attempt_filter,
    attempt_numbers,
    client_duration_sums,
    client_status,
    component_fields,
    conditional_counts,
    decode_reasons,
    distinct_clients,
    first_seen,
    flatten_pings,
    grouped_counts,
    segment_filter,
    unpivot_components,
)
from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec, Segment


def component_metrics_long(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per ping and component with that component's raw metrics; nothing filtered."""
    rows = unpivot_components(
        pings,
        ["any_failures", "failure_reason", "success_reason", "duration", "migration_version"],
        keep=("date", "document_id", "submission_timestamp", "client_id", "app_build"),
        spec=spec,
    )
    return rows.select(
        "date",
        "document_id",
        "submission_timestamp",
        "client_id",
        "app_build",
        "migration_type",
        "any_failures",
        "failure_reason",
        "success_reason",
        "duration",
        "migration_version",
    )


def client_migration_status(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Per client: first-seen minute, number of failed components and outcome."""
    return client_status(pings, ["client_id"], spec).select(
        "client_id", "first_minute", "failed_components", "outcome"
    )


def client_build_status(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (client, app build): first-seen minute, number of failed components and outcome."""
    return client_status(pings, ["client_id", "app_build"], spec).select(
        "client_id", "app_build", "first_minute", "failed_components", "outcome"
    )


def component_attempts_rows(
    pings: DataFrame,
    spec: RolloutSpec = DEFAULT_SPEC,
    components: Iterable[str] | None = None,
    keep: Iterable[str] = ("date", "client_id", "submission_timestamp"),
) -> DataFrame:
    """Every attempt of every component, with its version defaulted as the attempts report does."""
    rows = attempt_filter(
        unpivot_components(
            pings, ["attempted", "any_failures", "migration_version"], components, keep=keep, spec=spec
        )
    )
    return rows.select(
        *keep,
        "migration_type",
        F.coalesce(F.col("migration_version"), F.lit(spec.default_version)).alias("migration_version"),
        "any_failures",
    )


def component_attempt_numbers(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Each client's attempts of each component numbered in time order, with retries marked."""
    rows = component_attempts_rows(pings, spec)
    # Ties on (timestamp, version) may take their numbers in any order; ordering them by
    # the flag as well (NULL first) makes reruns give the same numbers.
    numbered = attempt_numbers(
        rows, ("client_id", "migration_type"), ("submission_timestamp", "migration_version", "any_failures")
    )
    return numbered.select(
        "date",
        "submission_timestamp",
        "client_id",
        "migration_type",
        "migration_version",
        "any_failures",
        "attempt_number",
        (F.col("attempt_number") > 1).alias("is_retry"),
    )


def client_total_durations(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Per client: first date, total duration over all pings and components, and ping count."""
    sums = client_duration_sums(pings, ["client_id"], spec)
    return sums.select(
        "client_id",
        utc_date("first_ts").alias("first_date"),
        F.coalesce(F.col("total_duration"), F.lit(0)).cast("bigint").alias("total_duration"),
        "pings",
    )


def core_segment_hourly_clients(core: DataFrame) -> DataFrame:
    """Distinct old-app clients per hour for every app, OS and raw channel combination."""
    rows = core.select(
        time_bucket("submission_timestamp", "hour").alias("hour"),
        "normalized_app_name",
        "normalized_os",
        F.col("metadata.uri.app_update_channel").alias("app_update_channel"),
        "client_id",
    )
    counts = rows.groupBy("hour", "normalized_app_name", "normalized_os", "app_update_channel").agg(
        F.count_distinct("client_id").alias("clients")
    )
    return counts.select(
        utc_date("hour").alias("date"),
        "hour",
        "normalized_app_name",
        "normalized_os",
        "app_update_channel",
        "clients",
    )


def _sides(new_app: DataFrame, old_app: DataFrame, segment: Segment, unit: str) -> DataFrame:
    """(bucket, client, on new side, on old side) with one row per bucket and client."""
    new_side = new_app.select(
        time_bucket("submission_timestamp", unit).alias("bucket"),
        "client_id",
        F.lit(True).alias("new"),
        F.lit(False).alias("old"),
    )
    old_side = segment_filter(old_app, segment).select(
        time_bucket("submission_timestamp", unit).alias("bucket"),
        "client_id",
        F.lit(False).alias("new"),
        F.lit(True).alias("old"),
    )
    # A bucket whose pings all lack an id keeps one row with a NULL id, so it still
    # appears; callers count only non-NULL ids.
    return (
        new_side.unionByName(old_side)
        .groupBy("bucket", "client_id")
        .agg(F.bool_or("new").alias("new"), F.bool_or("old").alias("old"))
    )


def clients_on_both_apps(new_app: DataFrame, old_app: DataFrame, segment: Segment) -> DataFrame:
    """Per hour: clients on the new app, on the old-app segment, on both, and distinct overall."""
    known = F.col("client_id").isNotNull()
    counts = _sides(new_app, old_app, segment, "hour").groupBy(F.col("bucket").alias("hour")).agg(
        F.count_if(F.col("new") & known).alias("new_clients"),
        F.count_if(F.col("old") & known).alias("old_clients"),
        F.count_if(F.col("new") & F.col("old") & known).alias("both_clients"),
    )
    return counts.select(
        utc_date("hour").alias("date"),
        "hour",
        "new_clients",
        "old_clients",
        "both_clients",
        (F.col("new_clients") + F.col("old_clients") - F.col("both_clients")).alias("distinct_clients"),
    )


def daily_active_clients(new_app: DataFrame, old_app: DataFrame, segment: Segment) -> DataFrame:
    """Distinct clients per day on the new app and on the old-app segment, and their sum."""
    known = F.col("client_id").isNotNull()
    counts = _sides(new_app, old_app, segment, "day").groupBy(utc_date("bucket").alias("date")).agg(
        F.count_if(F.col("new") & known).alias("migrated_client_count"),
        F.count_if(F.col("old") & known).alias("unmigrated_client_count"),
    )
    return counts.select(
        "date",
        "migrated_client_count",
        "unmigrated_client_count",
        (F.col("migrated_client_count") + F.col("unmigrated_client_count")).alias("client_count"),
    )


def migration_progress_by_day(
    new_app: DataFrame,
    old_app: DataFrame,
    segment: Segment,
    first_day,
    last_day,
) -> DataFrame:
    """Per day in [first_day, last_day]: clients ever seen on the new app so far, old-app
    segment clients that day, and how many of those were already on the new app.

    Each new-app client is reduced to its first date, so "seen so far" is a running sum
    over a table with one row per day, not a scan of history per day.
    """
    spark = new_app.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("date")
    )
    first_new = first_seen(new_app.where(F.col("client_id").isNotNull()), ["client_id"], "day").select(
        "client_id", utc_date("first_day").alias("first_new_date")
    )
    newly = grouped_counts(first_new.withColumnRenamed("first_new_date", "date"), ["date"], "new_today")
    old_daily = (
        segment_filter(old_app, segment)
        .where(F.col("client_id").isNotNull())
        .select(utc_date("submission_timestamp").alias("date"), "client_id")
        .distinct()
    )
    old_counts = (
        old_daily.join(first_new, "client_id", "left")
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("old_app_clients"),
            F.count_if(F.col("first_new_date") <= F.col("date")).alias("old_app_clients_already_migrated"),
        )
    )
    # One row per day: a running sum over a table of that size needs no partitioning.
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = days.join(align_series(newly, old_counts, ["date"]), "date", "left")
    return joined.select(
        "date",
        F.sum(F.coalesce(F.col("new_today"), F.lit(0))).over(running).cast("bigint").alias("cumulative_migrated_clients"),
        F.coalesce(F.col("old_app_clients"), F.lit(0)).cast("bigint").alias("old_app_clients"),
        F.coalesce(F.col("old_app_clients_already_migrated"), F.lit(0))
        .cast("bigint")
        .alias("old_app_clients_already_migrated"),
    )


def _flag_rows(pings: DataFrame, spec: RolloutSpec) -> DataFrame:
    """Per ping and component, the flag, for identified clients only."""
    return unpivot_components(
        pings, ["any_failures"], keep=("client_id", "submission_timestamp"), spec=spec
    ).where(F.col("client_id").isNotNull())


def stuck_clients(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC, min_failures: int = 3) -> DataFrame:
    """Clients that failed a component at least `min_failures` times and never passed it."""
    flag = F.col("any_failures")
    per_client = _flag_rows(pings, spec).groupBy("client_id", "migration_type").agg(
        F.count_if(flag).alias("failed_pings"),
        F.count_if(~flag).alias("passed_pings"),
        F.min(F.when(flag, F.col("submission_timestamp"))).alias("first_failure"),
        F.max(F.when(flag, F.col("submission_timestamp"))).alias("last_failure"),
    )
    return per_client.where((F.col("failed_pings") >= min_failures) & (F.col("passed_pings") == 0)).select(
        "client_id", "migration_type", "failed_pings", "first_failure", "last_failure"
    )


def _component_frame(spark, spec: RolloutSpec) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in spec.components])).alias("migration_type")
    )


def recovered_clients(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Per component: clients that failed, and how many passed after their first failure."""
    flag = F.col("any_failures")
    per_client = _flag_rows(pings, spec).groupBy("client_id", "migration_type").agg(
        F.min(F.when(flag, F.col("submission_timestamp"))).alias("first_failure"),
        F.max(F.when(~flag, F.col("submission_timestamp"))).alias("last_pass"),
    )
    failed = F.col("first_failure").isNotNull()
    recovered = failed & (F.col("last_pass") > F.col("first_failure"))
    counts = per_client.groupBy("migration_type").agg(
        F.count_if(failed).alias("failed_clients"),
        F.count_if(recovered).alias("recovered_clients"),
    )
    spark = pings.sparkSession
    # Eleven rows on each side: every component appears, even with no failures.
    full = _component_frame(spark, spec).join(F.broadcast(counts), "migration_type", "left")
    failed_n = F.coalesce(F.col("failed_clients"), F.lit(0)).cast("bigint")
    recovered_n = F.coalesce(F.col("recovered_clients"), F.lit(0)).cast("bigint")
    return full.select(
        "migration_type",
        failed_n.alias("failed_clients"),
        recovered_n.alias("recovered_clients"),
        F.when(failed_n > 0, recovered_n.cast("double") / failed_n.cast("double")).alias("recovered_share"),
    )


def _bits(conditions: Iterable[Column]) -> Column:
    """One bit for each of the conditions, the first the lowest; NULL counts as false."""
    return reduce(add, [F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(conditions)])


def attempts_until_success(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Per component: how many attempts clients needed up to their first attempt that did not fail.

    A ping is shuffled once, with two bits for each component, by (client, hour) and never by client alone, so
    a client retrying all day spreads over many tasks:

    1. per hour: the first good time of each component, and its attempts up to then, or all if none was good;
    2. per client, from one row per hour: the sum of these up to the hour of its first good time.
    """
    fields = [component_fields(c, spec) for c in spec.components]
    numbers = range(len(fields))
    rows = flatten_pings(
        pings,
        ["client_id", "submission_timestamp", "hour"],
        {
            "tried": _bits(f["attempted"] for f in fields),
            "good": _bits(f["attempted"] & ~F.coalesce(f["any_failures"], F.lit(False)) for f in fields),
        },
    ).where("client_id IS NOT NULL AND tried != 0")
    time, hour, client = F.col("submission_timestamp"), Window.partitionBy("client_id", "hour"), Window.partitionBy("client_id")
    rows = rows.select("*", *[F.min(F.when(F.col("good").bitwiseAND(1 << i) != 0, time)).over(hour).alias(f"good_{i}") for i in numbers])
    hourly = rows.groupBy("client_id", "hour").agg(
        *[F.min(f"good_{i}").alias(f"good_{i}") for i in numbers],
        *[F.count_if((F.col("tried").bitwiseAND(1 << i) != 0) & (time <= F.coalesce(f"good_{i}", time))).alias(f"n_{i}") for i in numbers],
    )
    hourly = hourly.select("*", *[F.min(f"good_{i}").over(client).alias(f"first_{i}") for i in numbers])
    needed = hourly.groupBy("client_id").agg(
        *[F.sum(F.when(F.col("hour") <= F.col(f"first_{i}"), F.col(f"n_{i}"))).alias(c) for i, c in enumerate(spec.components)]
    )
    needed = needed.unpivot(["client_id"], list(spec.components), "migration_type", "attempts_needed").where("attempts_needed IS NOT NULL")
    return grouped_counts(needed, ["migration_type", "attempts_needed"], "clients")


def failure_reason_totals(
    pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC, components: Iterable[str] | None = None
) -> DataFrame:
    """Decoded failure reasons counted per component over the whole input."""
    rows = unpivot_components(pings, ["failure_reason"], components, spec=spec).where(
        F.col("failure_reason").isNotNull()
    )
    counts = rows.groupBy("migration_type", F.col("failure_reason").alias("code")).agg(
        F.count(F.lit(1)).alias("count")
    )
    catalog = reason_catalog(pings.sparkSession, spec.failure_reasons, "failure_reason")
    return decode_reasons(counts, catalog, "code", "failure_reason")


def top_failure_reasons(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC, k: int = 5) -> DataFrame:
    """The `k` most frequent decoded failure reasons per component; ties by label.

    The rank filter lets Spark keep only the top rows of each map task before the shuffle.
    """
    totals = failure_reason_totals(pings, spec)
    ranked = totals.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("migration_type").orderBy(F.desc("count"), F.asc("failure_reason"))),
    ).where(F.col("rank") <= k)
    return ranked.select("migration_type", F.col("rank").cast("int").alias("rank"), "failure_reason", "count")


def failure_share_by_build(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Per day, build and component: attempts, failures and the failed share."""
    rows = component_attempts_rows(pings, spec, keep=("date", "app_build"))
    counts = rows.groupBy("date", "app_build", "migration_type").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("any_failures")).alias("failures"),
    )
    return counts.select(
        "date",
        "app_build",
        "migration_type",
        "attempts",
        "failures",
        (F.col("failures").cast("double") / F.col("attempts").cast("double")).alias("failure_share"),
    )


def build_adoption(pings: DataFrame) -> DataFrame:
    """Per day and build: distinct clients, and their share of that day's distinct clients."""
    ids = flatten_pings(pings, ["date", "app_build", "client_id"])
    per_build = distinct_clients(ids, ["date", "app_build"])
    per_day = distinct_clients(ids, ["date"], name="day_clients")
    # One row per day on the right: small, and Spark broadcasts it at run time.
    joined = per_build.join(per_day, "date")
    return joined.select(
        "date",
        "app_build",
        "clients",
        (F.col("clients").cast("double") / F.col("day_clients").cast("double")).alias("share"),
    )


def chatty_clients(pings: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the `k` clients sending the most pings, and their share of the day's pings."""
    ids = pings.select("date", F.col("client_info.client_id").alias("client_id"))
    per_client = ids.where(F.col("client_id").isNotNull()).groupBy("date", "client_id").agg(
        F.count(F.lit(1)).alias("pings")
    )
    per_day = ids.groupBy("date").agg(F.count(F.lit(1)).alias("day_pings"))
    ranked = per_client.withColumn(
        "rank", F.row_number().over(Window.partitionBy("date").orderBy(F.desc("pings"), F.asc("client_id")))
    ).where(F.col("rank") <= k)
    joined = ranked.join(per_day, "date")
    return joined.select(
        "date",
        F.col("rank").cast("int").alias("rank"),
        "client_id",
        "pings",
        (F.col("pings").cast("double") / F.col("day_pings").cast("double")).alias("share"),
    )


def ping_quality_audit(tiers: dict[str, DataFrame], spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Per tier and UTC date: pings, repeated ids, missing parts, out-of-catalog codes and
    negative durations.

    Rows are first combined per document id, so the distinct-id count is a second,
    much smaller aggregation rather than a separate distinct pass.
    """
    n_fail, n_succ = len(spec.failure_reasons), len(spec.success_reasons)
    counter = F.col("metrics.counter")
    timespan = F.col("metrics.timespan")

    def unknown(code, n):
        return F.when(code.isNotNull() & ~code.between(1, n), F.lit(1)).otherwise(F.lit(0))

    def total(terms):
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out

    frames = []
    for tier, df in tiers.items():
        frames.append(
            df.select(
                F.lit(tier).alias("tier"),
                utc_date("submission_timestamp").alias("date"),
                "document_id",
                F.col("client_info.client_id").isNull().cast("int").alias("null_client"),
                F.col("metrics").isNull().cast("int").alias("null_metrics"),
                total([unknown(counter.getField(spec.failure_field(c)), n_fail) for c in spec.components]).alias(
                    "unknown_failure_codes"
                ),
                total([unknown(counter.getField(spec.success_field(c)), n_succ) for c in spec.components]).alias(
                    "unknown_success_codes"
                ),
                total(
                    [
                        F.when(timespan.getField(spec.duration_field(c)).getField("value") < 0, F.lit(1)).otherwise(
                            F.lit(0)
                        )
                        for c in spec.components
                    ]
                ).alias("negative_durations"),
            )
        )
    rows = frames[0]
    for frame in frames[1:]:
        rows = rows.unionByName(frame)
    measures = ["null_client", "null_metrics", "unknown_failure_codes", "unknown_success_codes", "negative_durations"]
    per_doc = rows.groupBy("tier", "date", "document_id").agg(
        F.count(F.lit(1)).alias("pings"), *[F.sum(m).alias(m) for m in measures]
    )
    audit = per_doc.groupBy("tier", "date").agg(
        F.sum("pings").alias("pings"),
        F.count(F.lit(1)).alias("distinct_ids"),
        *[F.sum(m).cast("bigint").alias(m) for m in measures],
    )
    return audit.select(
        "tier",
        "date",
        F.col("pings").cast("bigint").alias("pings"),
        (F.col("pings") - F.col("distinct_ids")).cast("bigint").alias("repeated_ids"),
        *measures,
    )


def version_failure_trend(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Per day, component and component version: attempts, failures and the failed share,
    to spot a bad component version while it rolls out."""
    rows = component_attempts_rows(pings, spec, keep=("date",))
    counts = conditional_counts(
        rows,
        ["date", "migration_type", "migration_version"],
        {"attempts": F.lit(True), "failures": F.col("any_failures")},
    )
    return counts.select(
        "date",
        "migration_type",
        "migration_version",
        "attempts",
        "failures",
        (F.col("failures").cast("double") / F.col("attempts").cast("double")).alias("failure_share"),
    )


def recovery_latency(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Per component, how many whole hours passed between a client's first failed ping and
    its first passing ping after it; one row per (component, hours) with its clients.

    As in `attempts_until_success`, a ping is shuffled once, by (client, hour): the first pass after
    the first failure is either in a later hour or in the failure's own hour, whose first pass after
    its first failure is found there.
    """
    flags = [component_fields(c, spec)["any_failures"] for c in spec.components]
    numbers = range(len(flags))
    rows = flatten_pings(
        pings, ["client_id", "submission_timestamp", "hour"], {"failed": _bits(flags), "passed": _bits(~flag for flag in flags)}
    ).where("client_id IS NOT NULL AND (failed != 0 OR passed != 0)")
    time, hour, client = F.col("submission_timestamp"), Window.partitionBy("client_id", "hour"), Window.partitionBy("client_id")
    rows = rows.select("*", *[F.min(F.when(F.col("failed").bitwiseAND(1 << i) != 0, time)).over(hour).alias(f"fail_{i}") for i in numbers])
    passed = [F.when(F.col("passed").bitwiseAND(1 << i) != 0, time) for i in numbers]
    hourly = rows.groupBy("client_id", "hour").agg(
        *[F.min(f"fail_{i}").alias(f"fail_{i}") for i in numbers],
        *[F.min(passed[i]).alias(f"pass_{i}") for i in numbers],
        *[F.min(F.when(time > F.col(f"fail_{i}"), passed[i])).alias(f"after_{i}") for i in numbers],
    )
    hourly = hourly.select("*", *[F.min(f"fail_{i}").over(client).alias(f"first_{i}") for i in numbers])

    def latency(i: int) -> Column:
        first = F.col(f"first_{i}")
        after = F.when(F.col("hour") > first, F.col(f"pass_{i}")).when(F.col(f"fail_{i}") == first, F.col(f"after_{i}"))
        seconds = F.unix_micros(F.min(after)) - F.unix_micros(F.min(first))
        return F.floor(seconds / F.lit(3_600_000_000)).cast("bigint")

    recovered = hourly.groupBy("client_id").agg(*[latency(i).alias(c) for i, c in enumerate(spec.components)])
    recovered = recovered.unpivot(["client_id"], list(spec.components), "migration_type", "latency_hours").where("latency_hours IS NOT NULL")
    return grouped_counts(recovered, ["migration_type", "latency_hours"], "clients")
