"""How fast users adopt the new app: time until everything has migrated, and clients active over rolling spans of days."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.functions import utc_date
from shiftwatch.operators import segment_filter
from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec

SPANS = (1, 7, 28)
# Days whose activity fits into a client's history; its sign bit stays free.
HISTORY_DAYS = 63
HISTORY_SCHEMA = "app string, client_id string, days bigint"


def days_fully_migrated(migration: DataFrame, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """client_id and done: the first date by whose end a client has sent a migration ping and none of its components' latest results is a failure.

    A result is kept as its time with the flag as last bit, so that the highest one is the latest, failures
    first at equal times. Clients are looked at day by day only after their pings have been combined to one
    row a day.
    """
    time = F.unix_micros("submission_timestamp") * 2
    latest = {c: F.max(time + F.col("metrics.boolean").getField(spec.flag_field(c)).cast("long")).alias(c) for c in spec.components}
    sent = migration.where("client_info.client_id IS NOT NULL")
    days = sent.groupBy(F.col("client_info.client_id").alias("client_id"), utc_date("submission_timestamp").alias("date")).agg(*latest.values())
    so_far = Window.partitionBy("client_id").orderBy("date")
    passed = reduce(and_, [F.coalesce(F.max(c).over(so_far) % 2 == 0, F.lit(True)) for c in spec.components])
    return days.select("client_id", "date", passed.alias("passed")).where("passed").groupBy("client_id").agg(F.min("date").alias("done"))


def time_to_full_migration(migration: DataFrame, old_app: DataFrame, start: dt.date, today: dt.date, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """Per number of days since a client's first ping from the old app's segment: the estimated share still waiting for a full migration.

    A Kaplan-Meier estimate: clients that are still waiting today count as long as they have been watched.
    Clients that had migrated before their first old-app ping are left out. Has a row for each day from
    `start` to `today`, also without clients.
    """
    entries = segment_filter(old_app, spec.segment).where("client_id IS NOT NULL").groupBy("client_id")
    clients = entries.agg(F.min(utc_date("submission_timestamp")).alias("entry")).join(days_fully_migrated(migration, spec), "client_id", "left")
    number = F.datediff(F.coalesce("done", F.lit(today)), "entry").alias("day_number")
    counts = clients.where("done IS NULL OR done >= entry").groupBy(number).agg(F.count("done").alias("migrated"), F.count_if(F.col("done").isNull()).alias("censored"))
    every = migration.sparkSession.range((today - start).days + 1).select(F.col("id").cast("int").alias("day_number"))
    days = every.join(counts, "day_number", "left").select("day_number", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("migrated", "censored")])
    # One row a day, so one task is enough from here on.
    in_order = Window.partitionBy(F.lit(0)).orderBy("day_number")
    at_risk = F.sum(F.col("migrated") + F.col("censored")).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    days = days.withColumn("at_risk", at_risk)
    left = F.coalesce(1 - F.try_divide("migrated", "at_risk"), F.lit(1.0))
    return days.select("day_number", "at_risk", "migrated", "censored", F.product(left).over(in_order).alias("waiting_share"))


def client_histories(new_app: DataFrame, old_app: DataFrame, last: dt.date, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """app, client_id and days: a number whose bit i is set if the client was active i days before `last`.

    Pings must be dated up to `last` and less than HISTORY_DAYS before it.
    """
    old = segment_filter(old_app, spec.segment).select(F.lit("old").alias("app"), "client_id", "submission_timestamp")
    pings = new_app.select(F.lit("new").alias("app"), "client_id", "submission_timestamp").unionByName(old).where("client_id IS NOT NULL")
    day = F.call_function("shiftleft", F.lit(1).cast("long"), F.datediff(F.lit(last), utc_date("submission_timestamp")))
    return pings.groupBy("app", "client_id").agg(F.bit_or(day).alias("days"))


def add_days(histories: DataFrame, newer: DataFrame, passed: int) -> DataFrame:
    """`histories` moved on by `passed` days and joined with the `newer` ones of these days; clients without activity drop out."""
    kept = F.shiftleft("days", passed).bitwiseAND(F.lit((1 << HISTORY_DAYS) - 1)) if passed < HISTORY_DAYS else F.lit(0).cast("long")
    moved = histories.select("app", "client_id", kept.alias("days"))
    return moved.unionByName(newer).groupBy("app", "client_id").agg(F.bit_or("days").alias("days")).where("days != 0")


def active_clients(histories: DataFrame, last: dt.date, days: int) -> DataFrame:
    """Per app and each of the `days` dates up to `last`: distinct clients active within each of SPANS days up to that date.

    Exact while `days` and the longest span together fit into a history. Clients with equal histories are counted together.
    """
    patterns = histories.groupBy("app", "days").agg(F.count(F.lit(1)).alias("n"))
    ago = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ago")
    seen = patterns.select("app", "n", "days", ago).withColumn("days", F.call_function("shiftright", F.col("days"), F.col("ago")))
    found = seen.groupBy("app", "ago").agg(
        *[F.sum(F.when(F.col("days").bitwiseAND(F.lit((1 << span) - 1)) != 0, F.col("n")).otherwise(0)).alias(f"clients_{span}d") for span in SPANS]
    )
    apps = histories.sparkSession.createDataFrame([("new",), ("old",)], "app string").select("app", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ago"))
    numbers = [F.coalesce(f"clients_{span}d", F.lit(0)).alias(f"clients_{span}d") for span in SPANS]
    return apps.join(found, ["app", "ago"], "left").select("app", F.date_sub(F.lit(last), F.col("ago")).alias("date"), *numbers)
