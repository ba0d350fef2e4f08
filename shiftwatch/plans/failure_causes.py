"""Where failures come from and what they lead to: earlier installations, slow versions, reasons that go together, streaks, returns to the old app.

Like the reports, these are pure functions of already-windowed DataFrames.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.functions import count_true, outcome_label, reason_catalog, time_bucket, utc_date
from shiftwatch.operators import client_flags, component_fields, decode_reasons, metric_present, segment_filter, unpivot_components
from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec

CLIENT = "client_info.client_id"


def lower_medians(counts: DataFrame, value: str, width: int) -> DataFrame:
    """Per `group`, the smallest value that at least half of its `n` do not exceed.

    Exact: values are first counted in buckets of `width`, and only the bucket that holds the median is
    ranked, so that no task sorts all values of a large group. `group` is a struct, whose NULL fields are
    equal to each other.
    """
    counts = counts.select("group", F.floor(F.col(value) / width).alias("bucket"), F.col(value).alias("median"), "n")
    buckets = counts.groupBy("group", "bucket").agg(F.sum("n").alias("size"))
    group = Window.partitionBy("group")
    upto = F.sum("size").over(group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
    buckets = buckets.select("*", (upto - F.col("size")).alias("before"), F.expr("sum(size) OVER (PARTITION BY group) + 1").alias("all"))
    middle = buckets.where("before < all DIV 2 AND all DIV 2 <= before + size").select("group", "bucket", F.expr("all DIV 2 - before").alias("rank"))
    place = F.sum("n").over(group.orderBy("median").rangeBetween(Window.unboundedPreceding, 0))
    return counts.join(middle, ["group", "bucket"]).withColumn("place", place).where("place >= rank").groupBy("group").agg(F.min("median").alias("median"))


def outcomes_by_last_old_app(migration: DataFrame, old_app: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Migration outcomes by the app, system and channel that a client used last before its first migration ping.

    An as-of join without a sort of a client's pings: whole hours before the migration are combined to their
    latest ping each, and only the hour of the migration itself is looked at ping by ping. So a client with
    very many pings is spread over its hours. Clients without an earlier ping have `seen_before` false.
    """
    flags = client_flags(migration.where(f"{CLIENT} IS NOT NULL"), ["client_id"], spec, "microsecond")
    outcome = outcome_label(count_true([F.col(c) for c in spec.components]), len(spec.components)).alias("outcome")
    clients = flags.select("client_id", F.col("first_microsecond").alias("start"), time_bucket("first_microsecond", "hour").alias("hour"), outcome)

    fields = {"app_name": "normalized_app_name", "os": "normalized_os", "channel": "metadata.uri.app_update_channel"}
    # Its minimum is the latest ping; among several, the lowest names, NULL last.
    order = [(-F.unix_micros("submission_timestamp")).alias("ago")]
    for name, field in fields.items():
        order += [F.col(field).isNull().alias(f"no_{name}"), F.col(field).alias(name)]
    pings = old_app.where("client_id IS NOT NULL").select("client_id", time_bucket("submission_timestamp", "hour").alias("hour"), F.struct(*order).alias("origin"))
    hours = pings.groupBy("client_id", "hour").agg(F.min("origin").alias("origin"))
    earlier = clients.join(hours.withColumnRenamed("hour", "then"), "client_id").where("then < hour")
    same_hour = clients.join(pings, ["client_id", "hour"]).where(-F.col("origin.ago") <= F.unix_micros("start"))

    key = ["client_id", "start", "outcome"]
    none = clients.select(*key, F.lit(None).cast(pings.schema["origin"].dataType).alias("origin"))
    found = reduce(DataFrame.unionByName, [none, earlier.select(*key, "origin"), same_hour.select(*key, "origin")])
    found = found.groupBy(*key).agg(F.min("origin").alias("origin"))
    group = F.struct(F.col("origin").isNotNull().alias("seen_before"), *[F.col("origin").getField(f).alias(f) for f in fields]).alias("group")
    gaps = found.select(group, "outcome", (F.unix_micros("start") + F.col("origin.ago")).alias("gap"))
    totals = gaps.groupBy("group").agg(
        F.count(F.lit(1)).alias("clients"),
        *[F.count_if(F.col("outcome") == label).alias(name) for name, label in (("successes", "success"), ("partial_successes", "partial"), ("failures", "failure"))],
    )
    medians = lower_medians(gaps.where("gap IS NOT NULL").groupBy("group", "gap").agg(F.count(F.lit(1)).alias("n")), "gap", 60_000_000)
    return totals.join(medians, "group", "left").select(
        "group.*", "clients", "successes", "partial_successes", "failures", F.col("median").alias("median_gap_us")
    )


def returns_to_old_app(migration: DataFrame, old_app: DataFrame, today: dt.date, spec: RolloutSpec = DEFAULT_SPEC, days: int = 7) -> DataFrame:
    """Per component, how many clients were back on the old app within `days` days, by whether it failed on their first day.

    Only clients that could be watched for all these days count. Clients with the same flags are counted
    together before they are listed by component.
    """
    flags = {c: component_fields(c, spec)["any_failures"] for c in spec.components}
    by_day = migration.where(f"{CLIENT} IS NOT NULL").groupBy(F.col(CLIENT).alias("client_id"), utc_date("submission_timestamp").alias("date"))
    by_day = by_day.agg(*[F.bool_or(flag).alias(c) for c, flag in flags.items()])
    first = by_day.groupBy("client_id").agg(F.min(F.struct("date", *spec.components)).alias("first")).select("client_id", "first.*")
    # At most one date for each day of the rollout.
    seen = segment_filter(old_app, spec.segment).where("client_id IS NOT NULL").groupBy("client_id").agg(F.collect_set(utc_date("submission_timestamp")).alias("dates"))
    back = F.exists("dates", lambda d: (d > F.col("date")) & (d <= F.date_add("date", days)))
    watched = first.where(F.col("date") <= today - dt.timedelta(days=days)).join(seen, "client_id", "left")
    patterns = watched.groupBy(*spec.components, F.coalesce(back, F.lit(False)).alias("back")).agg(F.count(F.lit(1)).alias("n"))
    rows = patterns.unpivot(["back", "n"], list(spec.components), "migration_type", "failed")

    def clients(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0))

    counts = rows.groupBy("migration_type").agg(
        clients("failed").alias("failed_clients"),
        clients("failed AND back").alias("failed_returned"),
        clients("NOT failed").alias("passed_clients"),
        clients("NOT failed AND back").alias("passed_returned"),
    )
    every = migration.sparkSession.createDataFrame([(c,) for c in spec.components], "migration_type string").join(counts, "migration_type", "left")
    numbers = ["failed_clients", "failed_returned", "passed_clients", "passed_returned"]
    ratio = F.try_divide(F.try_divide("failed_returned", "failed_clients"), F.try_divide("passed_returned", "passed_clients"))
    return every.select("migration_type", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers]).withColumn("risk_ratio", ratio)


def slower_component_versions(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Per component version: the share of comparisons with other versions' durations in which its own is longer, ties counting half.

    All pairs are compared through ranks, as in the Mann-Whitney test: a version's summed ranks among all
    durations of its component, less those among its own, are the comparisons it wins. Ranks are
    numbered within ranges of durations, which are then moved by what lies below them. Decimals hold sums that
    exceed 64 bits.
    """
    rows = metric_present(unpivot_components(pings, ["duration", "migration_version"], spec=spec), "duration")
    counts = rows.groupBy("migration_type", "migration_version", "duration").agg(F.count(F.lit(1)).alias("n"))
    part = F.floor(F.col("duration") / 1000).alias("part")
    values = counts.groupBy("migration_type", part, "duration").agg(F.sum("n").alias("same"))
    below = [Window.unboundedPreceding, -1]
    within = Window.partitionBy("migration_type", "part").orderBy("duration").rowsBetween(*below)
    parts = values.groupBy("migration_type", "part").agg(F.sum("same").alias("size"))
    lower = F.sum("size").over(Window.partitionBy("migration_type").orderBy("part").rowsBetween(*below))
    parts = parts.select("migration_type", "part", F.coalesce(lower, F.lit(0)).alias("lower"), F.sum("size").over(Window.partitionBy("migration_type")).alias("all"))
    values = values.withColumn("less", F.coalesce(F.sum("same").over(within), F.lit(0))).join(parts, ["migration_type", "part"])
    # Twice the number of durations that one of this length exceeds.
    values = values.select("migration_type", "duration", "all", F.expr("2 * (lower + less) + same").alias("twice"))

    ranked = counts.join(values, ["migration_type", "duration"]).withColumn("group", F.struct("migration_type", "migration_version"))
    wins = F.sum(F.expr("CAST(n AS DECIMAL(19, 0)) * CAST(twice AS DECIMAL(19, 0))"))
    versions = ranked.groupBy("group").agg(F.sum("n").alias("pings"), F.max("all").alias("all"), wins.alias("wins"))
    medians = lower_medians(counts.select(F.struct("migration_type", "migration_version").alias("group"), "duration", "n"), "duration", 1000)
    own = F.expr("CAST(pings AS DECIMAL(19, 0)) * CAST(pings AS DECIMAL(19, 0))")
    pairs = F.col("pings").cast("double") * F.col("other_pings")
    versions = versions.withColumn("other_pings", F.col("all") - F.col("pings")).join(medians, "group")
    share = F.try_divide((F.col("wins") - own).cast("double") / 2, pairs)
    return versions.select("group.*", "pings", "other_pings", F.col("median").alias("median_duration"), share.alias("slower_share"))


def failure_reason_sets(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC, percent: int = 1) -> DataFrame:
    """Sets of two or more failure reasons that one ping of at least `percent` % of the failing clients holds together.

    Grows sets by one reason at a time and goes on only from those that are frequent, since a set can't be
    more frequent than its parts. A client counts once a set, so repeated pings change nothing. There are
    as many steps as the largest frequent set has reasons, at most one for each component.
    """
    codes = [F.concat(F.lit(f"{c}:"), component_fields(c, spec)["failure_reason"].cast("string")) for c in spec.components]
    rows = pings.where(f"{CLIENT} IS NOT NULL").select(F.col(CLIENT).alias("client_id"), F.array().cast("array<string>").alias("codes"), F.array_compact(F.array(*codes)).alias("later"))
    levels, clients, held = [], 0, None
    while True:
        grown = rows.select("client_id", "codes", "later", F.posexplode("later").alias("place", "code"))
        grown = grown.select("client_id", F.array_append("codes", F.col("code")).alias("codes"), F.expr("slice(later, place + 2, size(later))").alias("later"))
        grown = grown.distinct().persist()
        if not levels:
            clients = grown.select("client_id").distinct().count()
        counts = grown.groupBy("codes").agg(F.count_distinct("client_id").alias("clients"))
        frequent = counts.where(F.col("clients") * 100 >= clients * percent).checkpoint()
        if held:
            held.unpersist()
        held = grown
        levels.append(frequent)
        if frequent.isEmpty():
            break
        rows = grown.join(frequent.select("codes"), "codes", "left_semi").where("size(later) > 0")
    held.unpersist()

    code = F.split(F.col("codes")[0], ":")
    items = levels[0].select(F.col("codes")[0].alias("code"), code[0].alias("component"), code[1].cast("long").alias("reason"), F.col("clients").alias("single"))
    items = decode_reasons(items, reason_catalog(pings.sparkSession, spec.failure_reasons, "name"), "reason", "name")
    sets = reduce(DataFrame.unionByName, levels).where("size(codes) > 1")
    named = sets.select("codes", "clients", F.explode("codes").alias("code")).join(items, "code").groupBy("codes", "clients").agg(
        F.array_join(F.array_sort(F.collect_list(F.concat_ws(":", "component", "name"))), " + ").alias("reasons"),
        F.product(F.col("single") / F.lit(clients)).alias("chance"),
    )
    share = F.col("clients") / F.lit(clients)
    return named.select("reasons", F.size("codes").alias("size"), "clients", share.alias("share"), (share / F.col("chance")).alias("lift"))


def timed_attempts(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per client, component and time with a result: client_id, migration_type, at, and failed if any ping of that time failed."""
    rows = unpivot_components(pings, ["any_failures"], keep=("client_id", "submission_timestamp"), spec=spec)
    # A ping's attempts stay together, so that a shuffle can compress what they share.
    rows = rows.where("client_id IS NOT NULL AND any_failures IS NOT NULL").repartition("client_id", "submission_timestamp")
    return rows.groupBy("client_id", "migration_type", F.col("submission_timestamp").alias("at")).agg(F.bool_or("any_failures").alias("failed"))


def failure_streaks(attempts: DataFrame, least: int = 3) -> DataFrame:
    """Unbroken runs of at least `least` failed attempts of a client's component, as long as possible, and when it passed after them.

    `attempts` are rows of `timed_attempts`; those of one time count as one. Failures belong to a streak if they share the
    passed attempts around them. These are looked up within a minute first, then between minutes, and
    a minute's failures are combined before they meet those of others, so that a client that tries all
    the time is no single task's work.
    """
    key = ["client_id", "migration_type"]
    # All components of a client's minute go to one task, so that a shuffle can compress what they share.
    attempts = attempts.withColumn("minute", time_bucket("at", "minute")).repartition("client_id", "minute")
    attempts = attempts.groupBy(*key, "minute", "at").agg(F.bool_or("failed").alias("failed"))
    attempts = attempts.select(*key, "minute", "at", "failed", F.when(~F.col("failed"), F.col("at")).alias("passed"))
    minutes = attempts.groupBy(*key, "minute").agg(F.min("passed").alias("first"), F.max("passed").alias("last")).repartition("client_id")
    across, within = Window.partitionBy(*key).orderBy("minute"), Window.partitionBy(*key, "minute").orderBy("at")
    past, coming = [Window.unboundedPreceding, -1], [1, Window.unboundedFollowing]
    minutes = minutes.select(*key, "minute", F.max("last").over(across.rowsBetween(*past)).alias("before"), F.min("first").over(across.rowsBetween(*coming)).alias("after"))
    near = attempts.select("*", F.max("passed").over(within.rowsBetween(*past)).alias("previous"), F.min("passed").over(within.rowsBetween(*coming)).alias("next"), F.row_number().over(within).alias("place"))
    failures = near.where("failed").join(minutes, [*key, "minute"])
    streak = [*key, F.coalesce("previous", "before").alias("since"), F.coalesce("next", "after").alias("recovered_at")]
    # Places of a minute's failures in one streak follow each other, so the first few are known by their place.
    failures = failures.select(*streak, "minute", "at", "place")
    names = [*key, "since", "recovered_at"]
    start = F.min("place").over(Window.partitionBy(*names, "minute"))
    parts = failures.withColumn("nth", F.col("place") - start).groupBy(*names, "minute").agg(
        F.count(F.lit(1)).alias("n"), F.max("at").alias("last"), F.collect_list(F.when(F.col("nth") < least, F.col("at"))).alias("firsts")
    )
    found = parts.groupBy(*names).agg(F.sum("n").alias("failed_attempts"), F.max("last").alias("last_failure_at"), F.array_sort(F.flatten(F.collect_list("firsts"))).alias("firsts"))
    return found.where(F.col("failed_attempts") >= least).select(
        *key, F.col("firsts")[0].alias("started_at"), F.col("firsts")[least - 1].alias("alert_at"), "last_failure_at", "failed_attempts", "recovered_at"
    )
