"""The nine rollout reports, as pure functions from pings to a report DataFrame.

Each report takes pings already restricted to its window (see
`shiftwatch.sources.current_pings`) and returns its columns in a fixed order, always
starting with the `date` partition column. No report reads a clock or writes anything.

`scope` decides what a "client" is for the reports that roll pings up per client:
with "window" a client is one unit over the whole window; with "day" it is one unit
per UTC date, so one pass over many days gives what a daily append would.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions import join_texts, joined_text, null_default, pack_id, reason_catalog, time_bucket, utc_date
from shiftwatch.operators import (
    attempt_filter,
    client_duration_sums,
    client_status,
    component_fields,
    conditional_counts,
    decode_reasons,
    grouped_counts,
    histogram,
    metric_present,
    positive_totals,
    segment_filter,
    unpivot_components,
)
from shiftwatch.sources import date_window
from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec, Segment

SCOPES = ("window", "day")

OUTCOME_COLUMNS = ("attempts", "successes", "partial_successes", "failures")


def _client_keys(base: list[str], scope: str) -> list[str]:
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, not {scope!r}")
    return base + (["date"] if scope == "day" else [])


def _outcome_counts(status: DataFrame, keys: list[str]) -> DataFrame:
    outcome = F.col("outcome")
    return conditional_counts(
        status,
        keys,
        {
            "attempts": F.lit(True),
            "successes": outcome == "success",
            "partial_successes": outcome == "partial",
            "failures": outcome == "failure",
        },
    )


def client_outcomes(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC, scope: str = "window") -> DataFrame:
    """Clients that fully succeeded, partly succeeded or fully failed, by first-seen minute.

    Each client counts once, at its earliest minute, with its flags OR-ed over all its
    pings, so a later success never clears an earlier failure.
    """
    status = client_status(pings, _client_keys(["packed_client"], scope), spec)
    counts = _outcome_counts(status.withColumnRenamed("first_minute", "minute"), ["minute"])
    return counts.select(utc_date("minute").alias("date"), "minute", *OUTCOME_COLUMNS)


def client_outcomes_by_build(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC, scope: str = "window") -> DataFrame:
    """Client outcomes per app build; a client on two builds counts once for each."""
    status = client_status(pings, _client_keys(["packed_client", "app_build"], scope), spec)
    counts = _outcome_counts(status.withColumnRenamed("first_minute", "minute"), ["minute", "app_build"])
    return counts.select(utc_date("minute").alias("date"), "minute", "app_build", *OUTCOME_COLUMNS)


def component_error_counts(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC, scope: str = "window") -> DataFrame:
    """Per first-seen minute, clients with a failure in each component.

    Minutes in which clients were first seen but none failed still appear, with zeros.
    """
    status = client_status(pings, _client_keys(["packed_client"], scope), spec)
    names = [spec.error_count_column(c) for c in spec.components]
    counts = status.groupBy(F.col("first_minute").alias("minute")).agg(
        *[F.count_if(F.col(c)).alias(n) for c, n in zip(spec.components, names)]
    )
    return counts.select(utc_date("minute").alias("date"), "minute", *names)


def _first_attempts(pings: DataFrame, spec: RolloutSpec, components: Iterable[str] | None) -> DataFrame:
    """Per client, component and day with an attempt: `f`, the (submission_timestamp, migration_version) of the first one."""
    chosen = spec.check_components(None if components is None else tuple(components))
    fields = [component_fields(c, spec) for c in chosen]
    versions = [F.when(f["attempted"], null_default(f["migration_version"], spec.default_version)) for f in fields]
    sent = pings.select(
        pack_id("client_info.client_id").alias("client"),
        utc_date("submission_timestamp").alias("day"),
        "submission_timestamp",
        join_texts(versions).alias("versions"),
    ).repartition("client", "day")
    parts = sent.withColumn("versions", F.split("versions", "\0"))
    attempts = parts.select("client", "day", "submission_timestamp", *[joined_text(F.col("versions"), i).alias(c) for i, c in enumerate(chosen)])
    firsts = [F.min(F.when(F.col(c).isNotNull(), F.struct("submission_timestamp", F.col(c).alias("migration_version")))).alias(c) for c in chosen]
    daily = attempts.groupBy("client", "day").agg(*firsts)
    return daily.unpivot(["client"], list(chosen), "migration_type", "f").where("f IS NOT NULL")


def component_attempts(
    pings: DataFrame,
    spec: RolloutSpec = DEFAULT_SPEC,
    components: Iterable[str] | None = None,
    scope: str = "window",
) -> DataFrame:
    """Attempts, retries, failures and successes per minute, component and version.

    Every attempt after a client's first of that component is a retry. Rather than
    numbering each client's attempts with a window (one task per client, and one client
    sends a tenth of all pings), this counts first attempts: retries = attempts - first
    attempts. A client's first attempt is the minimum of (timestamp, version), found
    from its first attempt of each version and day. Ties on both fall in the same output
    row, so which of them is "first" does not matter.

    The plan reads the pings twice, once per branch, and both branches end in one
    aggregation per output row. To find first attempts, each ping is shuffled as one row
    with its client, time and the versions it attempted. No shuffle keyed by client alone
    carries more than one row per client, component and day.
    """
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, not {scope!r}")
    rows = attempt_filter(
        unpivot_components(pings, ["attempted", "any_failures", "migration_version"], components, spec=spec)
    ).select(
        time_bucket("submission_timestamp", "minute").alias("minute"),
        "migration_type",
        null_default(F.col("migration_version"), spec.default_version).alias("migration_version"),
        "any_failures",
    )
    cell = ["minute", "migration_type", "migration_version"]
    counted = rows.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("any_failures")).alias("fails"),
        F.lit(0).cast("bigint").alias("firsts"),
    )
    first = _first_attempts(pings, spec, components)
    if scope == "window":
        first = first.repartition("client").groupBy("client", "migration_type").agg(F.min("f").alias("f"))
    first_rows = first.select(
        time_bucket("f.submission_timestamp", "minute").alias("minute"),
        "migration_type",
        F.col("f.migration_version").alias("migration_version"),
        F.lit(0).cast("bigint").alias("n"),
        F.lit(0).cast("bigint").alias("fails"),
        F.lit(1).cast("bigint").alias("firsts"),
    )
    totals = counted.unionByName(first_rows).groupBy(*cell).agg(
        F.sum("n").alias("attempts"),
        F.sum("fails").alias("failures"),
        F.sum("firsts").alias("firsts"),
    )
    return totals.select(
        utc_date("minute").alias("date"),
        "minute",
        "migration_type",
        "migration_version",
        "attempts",
        (F.col("attempts") - F.col("firsts")).alias("retries"),
        "failures",
        (F.col("attempts") - F.col("failures")).alias("successes"),
    )


def _reason_counts(
    pings: DataFrame,
    spec: RolloutSpec,
    components: Iterable[str] | None,
    code_field: str,
    label: str,
    labels: tuple[str, ...],
) -> DataFrame:
    rows = metric_present(
        unpivot_components(pings, [code_field, "migration_version"], components, spec=spec),
        code_field,
    )
    cells = rows.select(
        time_bucket("submission_timestamp", "minute").alias("minute"),
        "migration_type",
        "migration_version",
        F.col(code_field).alias("code"),
    )
    counts = grouped_counts(cells, ["minute", "migration_type", "migration_version", "code"])
    catalog = reason_catalog(pings.sparkSession, labels, label)
    decoded = decode_reasons(counts, catalog, "code", label)
    return decoded.select(
        utc_date("minute").alias("date"), "minute", "migration_type", "migration_version", label, "count"
    )


def failure_reasons(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC, components: Iterable[str] | None = None) -> DataFrame:
    """Pings per decoded failure reason, minute, component and version.

    A ping counts whenever it sends a failure code, whatever its flag says. Codes
    outside the catalog keep their decimal text. A missing version stays NULL.
    """
    return _reason_counts(pings, spec, components, "failure_reason", "failure_reason", spec.failure_reasons)


def success_reasons(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC, components: Iterable[str] | None = None) -> DataFrame:
    """Pings per decoded success reason, minute, component and version."""
    return _reason_counts(pings, spec, components, "success_reason", "success_reason", spec.success_reasons)


def component_durations(
    pings: DataFrame,
    spec: RolloutSpec = DEFAULT_SPEC,
    components: Iterable[str] | None = None,
    width: int = 5,
) -> DataFrame:
    """Histogram of each component's duration per ping, by minute and version.

    NULL durations are dropped; zero and negative ones are kept in their buckets.
    """
    rows = metric_present(
        unpivot_components(pings, ["duration", "migration_version"], components, spec=spec),
        "duration",
    ).select(
        time_bucket("submission_timestamp", "minute").alias("minute"),
        "migration_type",
        "migration_version",
        "duration",
    )
    counts = histogram(rows, "duration", width, ["minute", "migration_type", "migration_version"])
    return counts.select(
        utc_date("minute").alias("date"), "minute", "migration_type", "migration_version", "bucket", "count"
    )


def total_durations(pings: DataFrame, spec: RolloutSpec = DEFAULT_SPEC, width: int = 50, scope: str = "window") -> DataFrame:
    """Histogram of each client's total duration, dated by the client's first day.

    A client's total adds all component durations over all its pings (NULL as 0);
    clients with a total of zero or less are left out.
    """
    sums = client_duration_sums(pings, _client_keys(["packed_client"], scope), spec)
    kept = positive_totals(sums, "total_duration").select(
        utc_date("first_ts").alias("date"), "total_duration"
    )
    return histogram(kept, "total_duration", width, ["date"]).select("date", "bucket", "count")


def hourly_active_clients(
    new_app: DataFrame,
    old_app: DataFrame,
    segment: Segment,
    start=None,
    end=None,
) -> DataFrame:
    """Distinct clients per hour on the new app and on one segment of the old app.

    `new_app` holds (submission_timestamp, client_id) rows of any new-app ping type;
    `old_app` is core pings. Instead of two distinct counts and a full outer join, both sides become
    (hour, side, client) triples: one distinct shuffle, then one count per hour. An
    hour present on only one side keeps a 0 on the other, and `client_count` is the
    sum, so a client on both apps in one hour counts twice.
    """
    new_side = date_window(new_app, start, end).select(
        time_bucket("submission_timestamp", "hour").alias("hour"),
        F.lit(0).alias("side"),
        F.col("client_id"),
    )
    old_side = date_window(segment_filter(old_app, segment), start, end).select(
        time_bucket("submission_timestamp", "hour").alias("hour"),
        F.lit(1).alias("side"),
        F.col("client_id"),
    )
    # NULL ids are kept through the distinct step so that an hour whose pings all lack
    # an id still appears, with zero clients; they are never counted.
    triples = new_side.unionByName(old_side).distinct()
    known = F.col("client_id").isNotNull()
    counts = triples.groupBy("hour").agg(
        F.count_if((F.col("side") == 0) & known).alias("migrated_client_count"),
        F.count_if((F.col("side") == 1) & known).alias("unmigrated_client_count"),
    )
    return counts.select(
        utc_date("hour").alias("date"),
        "hour",
        "migrated_client_count",
        "unmigrated_client_count",
        (F.col("migrated_client_count") + F.col("unmigrated_client_count")).alias("client_count"),
    )
