"""What the rollout does to its users: who was lost, who stays, which failures are new or go together, and how late pings land.

Like the reports, these are pure functions of already-windowed DataFrames.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.functions import count_true, outcome_label, pack_id, reason_catalog, unpack_id, utc_date
from shiftwatch.operators import decode_reasons, distinct_clients, metric_present, segment_filter, unpivot_components
from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec

CLIENT = "client_info.client_id"
# The daily append closes a day at this time of the next one.
CLOSING_TIME = dt.timedelta(hours=5, minutes=20)


def _flags(spec: RolloutSpec) -> dict[str, Column]:
    return {c: F.col("metrics.boolean").getField(spec.flag_field(c)) for c in spec.components}


def rollout_funnel(migration: DataFrame, new_app: DataFrame, old_app: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """By the last day a client was seen on the old app: how many reached the new one, and how many migrated fully.

    All pings meet in one aggregate per client that is combined before the shuffle, so no join is needed
    and a client with many pings costs no more than any other.
    """
    no, day = F.lit(False), F.lit(None).cast("date")
    failed = reduce(or_, [F.coalesce(flag, no) for flag in _flags(spec).values()])
    old = segment_filter(old_app, spec.segment).select("client_id", F.col("date").alias("old_date"), no.alias("reached"), no.alias("sent"), no.alias("failed"))
    new = new_app.select(CLIENT, day.alias("old_date"), F.lit(True).alias("reached"), no.alias("sent"), no.alias("failed"))
    sent = migration.select(CLIENT, day.alias("old_date"), F.lit(True).alias("reached"), F.lit(True).alias("sent"), failed.alias("failed"))
    clients = old.unionByName(new).unionByName(sent).where("client_id IS NOT NULL").groupBy("client_id").agg(
        F.max("old_date").alias("last_old_date"), *[F.bool_or(c).alias(c) for c in ("reached", "sent", "failed")]
    )
    return clients.where("last_old_date IS NOT NULL").groupBy("last_old_date").agg(
        F.count(F.lit(1)).alias("old_clients"),
        F.count_if("reached").alias("reached_new_app"),
        F.count_if("sent").alias("sent_migration"),
        F.count_if(F.col("sent") & ~F.col("failed")).alias("fully_migrated"),
        F.count_if(~F.col("reached")).alias("not_reached"),
    )


def retention_after_migration(migration: DataFrame, new_app: DataFrame, today: dt.date, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Per day and outcome of clients' first migration, the share active on the new app on each day since.

    The outcome counts failures of that first day alone. Days on which nobody was active have zero.
    """
    days = migration.select(CLIENT, "date", *[flag.alias(c) for c, flag in _flags(spec).items()]).where("client_id IS NOT NULL")
    days = days.groupBy("client_id", "date").agg(*[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in spec.components])
    days = days.select("client_id", F.struct("date", count_true([F.col(c) for c in spec.components]).alias("failed")).alias("day"))
    first = days.groupBy("client_id").agg(F.min("day").alias("first"))
    cohorts = first.select("client_id", F.col("first.date").alias("cohort_date"), outcome_label(F.col("first.failed"), len(spec.components)).alias("outcome"))
    active = new_app.select(CLIENT, "date").where("client_id IS NOT NULL").distinct()
    group = ["cohort_date", "outcome"]
    since = F.datediff("date", "cohort_date").alias("day_number")
    seen = cohorts.join(active, "client_id").where("date >= cohort_date").groupBy(*group, since).agg(F.count(F.lit(1)).alias("active_clients"))
    sizes = cohorts.groupBy(*group).agg(F.count(F.lit(1)).alias("clients"))
    numbers = F.explode(F.sequence(F.lit(0), F.datediff(F.lit(today), "cohort_date"))).alias("day_number")
    active_clients = F.coalesce("active_clients", F.lit(0))
    return sizes.select(*group, numbers, "clients").join(seen, [*group, "day_number"], "left").select(
        *group, "day_number", "clients", active_clients.alias("active_clients"), (active_clients / F.col("clients")).alias("retention")
    )


def failure_reason_surges(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC, days: int = 7) -> DataFrame:
    """Per day, component and failure reason: the share of the day's clients that sent it, against the `days` days before.

    Clients count once a day, so a looping device makes no surge. The windows run over daily counts, never over pings.
    """
    rows = metric_present(unpivot_components(pings, ["failure_reason"], keep=("date", "client_id"), spec=spec), "failure_reason")
    counts = distinct_clients(rows, ["date", "migration_type", "failure_reason"])
    counts = decode_reasons(counts, reason_catalog(pings.sparkSession, spec.failure_reasons, "failure_reason"), "failure_reason", "failure_reason")
    day = F.unix_date("date")
    totals = distinct_clients(pings.select("date", CLIENT), ["date"], name="day_clients")
    totals = totals.select("date", "day_clients", F.sum("day_clients").over(Window.orderBy(day).rangeBetween(-days, -1)).alias("day_clients_before"))
    reason = Window.partitionBy("migration_type", "failure_reason").orderBy(day)
    before = F.coalesce(F.sum("clients").over(reason.rangeBetween(-days, -1)), F.lit(0))
    history = counts.select("*", before.alias("before"), F.lag("date").over(reason).isNull().alias("is_new"))
    shares = history.join(totals, "date").select(
        "*", (F.col("clients") / F.col("day_clients")).alias("share"), F.try_divide("before", "day_clients_before").alias("previous_share")
    )
    surge = F.try_divide("share", "previous_share").alias("surge")
    return shares.select("date", "migration_type", "failure_reason", "clients", "share", "previous_share", surge, "is_new")


def failing_component_pairs(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """For each pair of components, how many clients failed both, and how far that exceeds chance (`lift`).

    Only clients that reported both count. Clients with the same flags are counted together before
    their pairs are listed, so that the pairs cost nothing per client.
    """
    flags = pings.select(CLIENT, *[flag.alias(c) for c, flag in _flags(spec).items()]).where("client_id IS NOT NULL")
    clients = flags.groupBy("client_id").agg(*[F.bool_or(c).alias(c) for c in spec.components])
    patterns = clients.groupBy(*spec.components).agg(F.count(F.lit(1)).alias("n"))
    names = list(combinations(sorted(spec.components), 2))
    pairs = F.array(*[F.struct(F.lit(a).alias("component_a"), F.lit(b).alias("component_b"), F.col(a).alias("a"), F.col(b).alias("b")) for a, b in names])
    both = patterns.select("n", F.inline(pairs)).where("a IS NOT NULL AND b IS NOT NULL").groupBy("component_a", "component_b").agg(
        F.sum("n").alias("clients"), *[F.sum(F.when(F.expr(c), F.col("n"))).alias(f"failed_{name}") for name, c in (("a", "a"), ("b", "b"), ("both", "a AND b"))]
    )
    every = pings.sparkSession.createDataFrame(names, "component_a string, component_b string")
    numbers = ["clients", "failed_a", "failed_b", "failed_both"]
    found = every.join(both, ["component_a", "component_b"], "left").select("component_a", "component_b", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers])
    lift = F.try_divide(F.col("failed_both").cast("double") * F.col("clients"), F.col("failed_a").cast("double") * F.col("failed_b"))
    return found.select("*", lift.alias("lift"))


def first_bad_build(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC, false_alarms: float = 0.01) -> DataFrame:
    """Per component, the build from which clients' first attempts fail most clearly more often than before.

    Each build but the lowest splits the clients into those on lower builds and the others, whose failed
    shares are compared by a z statistic; the split with the highest one is returned. `alarm` holds
    the chance of any false alarm, over all splits of all components, at `false_alarms` or less. Builds are
    ordered by length, then bytes. Pings are combined to one row a client before builds are compared.
    """
    rows = unpivot_components(pings, ["any_failures"], keep=("client_id", "app_build", "submission_timestamp"), spec=spec)
    rows = rows.where("client_id IS NOT NULL AND app_build IS NOT NULL AND any_failures IS NOT NULL")
    size = F.length("app_build").alias("size")
    first = rows.groupBy("client_id", "migration_type").agg(
        F.min(F.struct("submission_timestamp", size, "app_build", (~F.col("any_failures")).alias("passed"))).alias("first")
    )
    builds = first.groupBy("migration_type", "first.size", "first.app_build").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("first.passed")).alias("bad"))
    component = Window.partitionBy("migration_type")
    lower = component.orderBy("size", "app_build").rowsBetween(Window.unboundedPreceding, -1)
    splits = builds.select(
        "migration_type",
        "size",
        "app_build",
        F.sum("n").over(lower).alias("clients_before"),
        F.sum("bad").over(lower).alias("failed_before"),
        F.sum("n").over(component).alias("n"),
        F.sum("bad").over(component).alias("bad"),
    ).where("clients_before IS NOT NULL AND bad > 0 AND bad < n")
    splits = splits.withColumn("clients_after", F.expr("n - clients_before")).withColumn("failed_after", F.expr("bad - failed_before"))
    z = F.expr("(failed_after / clients_after - failed_before / clients_before) / sqrt(bad / n * (1 - bad / n) * (1 / clients_before + 1 / clients_after))")
    splits = splits.withColumn("z", z)
    best = component.orderBy(F.desc("z"), "size", "app_build")
    found = splits.select("*", F.count(F.lit(1)).over(component).alias("splits"), F.row_number().over(best).alias("place")).where("place = 1")
    # One row a component from here on.
    tried = F.sum("splits").over(Window.partitionBy(F.lit(0)))
    alarm = (F.col("z") > 0) & (tried * F.exp(-F.col("z") * F.col("z") / 2) / 2 <= false_alarms)
    columns = ["app_build", "clients_before", "failed_before", "clients_after", "failed_after", "z"]
    every = pings.sparkSession.createDataFrame([(c,) for c in spec.components], "migration_type string")
    found = every.join(found.select("migration_type", *columns, alarm.alias("alarm")), "migration_type", "left")
    return found.select("migration_type", *columns, F.coalesce("alarm", F.lit(False)).alias("alarm"))


def late_ping_lag(sources: dict[str, DataFrame], landings: DataFrame) -> DataFrame:
    """Per ping table and day: how long pings took to land, and how many missed the day's closing.

    A ping counts once, with its earliest submission and landing. Quantiles are exact: pings are counted per
    second of lag, and only the seconds that hold a quantile are ranked, so that no task sorts a whole day.
    """
    pings = reduce(DataFrame.unionByName, [df.select(F.lit(s).alias("source"), "document_id", "submission_timestamp") for s, df in sources.items()])
    pings = pings.groupBy("source", "document_id").agg(F.min("submission_timestamp").alias("submitted"))
    landed = landings.where(F.col("source").isin(list(sources))).groupBy("source", "document_id").agg(F.min("landed_at").alias("landed"))
    lag = F.unix_micros("landed") - F.unix_micros("submitted")
    lags = pings.join(landed, ["source", "document_id"], "left").select("source", utc_date("submitted").alias("date"), "landed", lag.alias("lag"))
    key = ["source", "date"]
    closed = F.date_add("date", 1).cast("timestamp") + F.lit(CLOSING_TIME)
    totals = lags.groupBy(*key).agg(
        F.count(F.lit(1)).alias("pings"),
        F.count("lag").alias("logged"),
        F.max("lag").alias("max_lag_us"),
        F.count_if(F.col("landed") >= closed).alias("missed_close"),
        F.max(F.datediff(utc_date("landed"), "date")).alias("horizon_days"),
    )
    lags = lags.where("lag IS NOT NULL").select(*key, "lag", F.floor(F.col("lag") / 1_000_000).alias("second"))
    seconds = lags.groupBy(*key, "second").agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy(*key)
    upto = F.sum("n").over(day.orderBy("second").rowsBetween(Window.unboundedPreceding, 0))
    seconds = seconds.select("*", upto.alias("upto"), F.sum("n").over(day).alias("all"))
    # Listed only now: windows above would count each row once per percentage.
    wanted = seconds.select("*", F.explode(F.array(*map(F.lit, (50, 90, 99)))).alias("percent")).withColumn("rank", F.expr("(all * percent + 99) DIV 100"))
    wanted = wanted.where("rank <= upto AND rank > upto - n").select(*key, "second", "percent", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))
    place = F.row_number().over(Window.partitionBy(*key, "second", "percent").orderBy("lag"))
    hits = lags.join(wanted, [*key, "second"]).withColumn("place", place).where("place = rank")
    quantiles = hits.groupBy(*key).agg(*[F.max(F.when(F.col("percent") == p, F.col("lag"))).alias(f"p{p}_lag_us") for p in (50, 90, 99)])
    return totals.join(quantiles, key, "left").select(
        *key, "pings", "logged", "p50_lag_us", "p90_lag_us", "p99_lag_us", "max_lag_us", "missed_close", "horizon_days"
    )


def late_pings(pings: DataFrame, landings: DataFrame) -> DataFrame:
    """document_id and date of the pings that first landed after the daily append had closed their date.

    Pings without a logged landing count as in time.
    """
    landed = landings.groupBy(pack_id("document_id").alias("id")).agg(F.min("landed_at").alias("landed"))
    dated = pings.select(pack_id("document_id").alias("id"), utc_date("submission_timestamp").alias("date"))
    closed = F.date_add("date", 1).cast("timestamp") + F.lit(CLOSING_TIME)
    return dated.join(landed, "id").where(F.col("landed") >= closed).select(unpack_id("id").alias("document_id"), "date").distinct()
