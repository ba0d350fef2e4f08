"""Keeping today's live tables current as pings stream in.

Patterns, all restartable from their checkpoint with no row counted twice:

- `stream_live_refresh`: for reports that need a per-client step (Spark cannot run a
  two-level aggregation or a distinct count on a stream), each micro-batch's raw
  rows are landed under the batch id, then today's report is recomputed from all
  landed rows and replaces the live table. A replayed batch overwrites its own
  landing folder, so replays are idempotent.
- `stream_tumbling_counts`: for the per-minute count reports (failure reasons, success
  reasons, duration histograms), each micro-batch's counts are added to the day's
  counts so far and the live table is overwritten. Every row counts however late it
  comes, so a day's counts stay open until its end. They grow with the day's pings and
  lie in files, since a streaming aggregation would hold them all in executor memory.
- `stream_hourly_active_clients`: the three live tiers are read as streams, reduced
  to distinct (hour, side, client) triples with streaming deduplication, and the newly
  seen triples landed per batch; today's hourly counts are recomputed from the landed
  triples and the stable new-app tiers.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shiftwatch.functions import DateLike, as_date, outcome_label, reason_catalog, time_bucket, utc_date
from shiftwatch.operators import decode_reasons, histogram, metric_present, segment_filter, unpivot_components
from shiftwatch.plans.failure_causes import failure_streaks, timed_attempts
from shiftwatch.serving import refresh_live, write_live
from shiftwatch.sources import PingTables, date_window, union_pings
from shiftwatch.sources.schemas import baseline_schema, core_schema, migration_schema
from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec


def read_stream(spark: SparkSession, path: str, kind: str, spec: RolloutSpec = DEFAULT_SPEC, max_files: int | None = None) -> DataFrame:
    """A ping table folder as a stream of new Parquet files, with the declared schema."""
    schema = {"migration": migration_schema(spec), "baseline": baseline_schema(), "core": core_schema()}[kind]
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None, mode: str) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "15 minutes"}))
    return writer.start()


def stream_live_refresh(
    stream: DataFrame,
    report: str,
    tables: PingTables,
    root: str,
    landing: str,
    checkpoint: str,
    as_of: DateLike,
    spec: RolloutSpec = DEFAULT_SPEC,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Recompute today's report after every micro-batch of live migration pings.

    `stream` is the live migration tier as a stream. Each batch lands under
    `<landing>/batch=<id>`; the report then reads all landed rows as its live tier
    and replaces `<root>/<report>_live`. Works for any of the nine reports.
    """
    today = as_date(as_of)
    schema = migration_schema(spec)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landing.rstrip('/')}/batch={batch_id}")
        landed = batch.sparkSession.read.schema(schema).parquet(landing).select(*schema.fieldNames())
        refresh_live(report, dataclasses.replace(tables, migration_live=landed), root, today, spec)

    return _start(stream, handle, checkpoint, trigger, "append")


def _today(stream: DataFrame, as_of) -> DataFrame:
    return date_window(stream, as_of, as_of)


def _metric_rows(pings: DataFrame, field: str, spec: RolloutSpec, components: Iterable[str] | None) -> DataFrame:
    """One row per ping and component that reports `field`, with its minute and version."""
    rows = metric_present(unpivot_components(pings, [field, "migration_version"], components, spec=spec), field)
    return rows.select(time_bucket("submission_timestamp", "minute").alias("minute"), "migration_type", "migration_version", field)


def reason_code_counts(rows: DataFrame, code_field: str) -> DataFrame:
    """Per (minute, component, version, raw code): pings sending that code."""
    keys = ["minute", "migration_type", "migration_version", F.col(code_field).alias("code")]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def finish_reason_counts(counts: DataFrame, label: str, labels: tuple[str, ...]) -> DataFrame:
    """Decode raw-code counts and order the report's columns."""
    catalog = reason_catalog(counts.sparkSession, labels, label)
    decoded = decode_reasons(counts, catalog, "code", label)
    return decoded.select(utc_date("minute").alias("date"), "minute", "migration_type", "migration_version", label, "count")


def _duration_counts(rows: DataFrame, width: int = 5) -> DataFrame:
    return histogram(rows, "duration", width, ["minute", "migration_type", "migration_version"])


def _finish_durations(counts: DataFrame) -> DataFrame:
    return counts.select(utc_date("minute").alias("date"), "minute", "migration_type", "migration_version", "bucket", "count")


def _tumbling_parts(report: str, spec: RolloutSpec) -> tuple[str, Callable, Callable]:
    """The metric a report counts, how its rows are counted, and how counts become the report."""
    if report == "failure_reasons":
        return (
            "failure_reason",
            lambda rows: reason_code_counts(rows, "failure_reason"),
            lambda c: finish_reason_counts(c, "failure_reason", spec.failure_reasons),
        )
    if report == "success_reasons":
        return (
            "success_reason",
            lambda rows: reason_code_counts(rows, "success_reason"),
            lambda c: finish_reason_counts(c, "success_reason", spec.success_reasons),
        )
    if report == "component_durations":
        return "duration", _duration_counts, _finish_durations
    raise ValueError(f"{report} is not a per-minute count report")


def stream_tumbling_counts(
    stream: DataFrame,
    report: str,
    root: str,
    checkpoint: str,
    as_of: DateLike,
    spec: RolloutSpec = DEFAULT_SPEC,
    components: Iterable[str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Incremental per-minute counts of today's pings for one per-component count report.

    The day's raw-code counts are kept in two folders below the checkpoint, which batches write in
    turn. A replayed batch starts from the other one again, so nothing is counted twice. Decoding and
    column order are applied to the counts after each batch, so the live table equals the batch report.
    """
    today = as_date(as_of)
    field, count, finish = _tumbling_parts(report, spec)
    totals = f"{checkpoint.rstrip('/')}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, counts = batch.sparkSession, count(batch)
        schema, keys = counts.schema, [c for c in counts.columns if c != "count"]
        if batch_id:
            # A stream resumed from yesterday's checkpoint still holds yesterday's counts.
            before = spark.read.schema(schema).parquet(f"{totals}/{(batch_id - 1) % 2}").where(utc_date("minute") == F.lit(today))
            counts = counts.unionByName(before).groupBy(*keys).agg(F.sum("count").alias("count"))
        counts.write.mode("overwrite").parquet(f"{totals}/{batch_id % 2}")
        write_live(finish(spark.read.schema(schema).parquet(f"{totals}/{batch_id % 2}")), root, report, today)

    return _start(_metric_rows(_today(stream, today), field, spec, components), handle, checkpoint, trigger, "append")


def stream_hourly_active_clients(
    migration: DataFrame,
    baseline: DataFrame,
    core: DataFrame,
    tables: PingTables,
    root: str,
    landing: str,
    checkpoint: str,
    as_of: DateLike,
    spec: RolloutSpec = DEFAULT_SPEC,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Today's hourly new-app and old-app clients from the three live tiers as streams.

    The union of the streams is deduplicated to (hour, side, client) with state bounded
    by today's distinct triples. Each batch's new triples are landed; the hourly counts
    are then recomputed from all landed triples plus the stable new-app tiers at today's
    date, and replace `<root>/hourly_active_clients_live`.
    """
    today = as_date(as_of)

    def triples(df: DataFrame, side: int, client: str) -> DataFrame:
        return _today(df, today).select(
            time_bucket("submission_timestamp", "hour").alias("hour"),
            F.lit(side).alias("side"),
            F.col(client).alias("client_id"),
        )

    stream = (
        triples(migration, 0, "client_info.client_id")
        .unionByName(triples(baseline, 0, "client_info.client_id"))
        .unionByName(triples(segment_filter(core, spec.segment), 1, "client_id"))
        .dropDuplicates(["hour", "side", "client_id"])
    )
    base = landing.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{base}/batch={batch_id}")
        landed = spark.read.schema("hour timestamp, side int, client_id string").parquet(base).select(
            "hour", "side", "client_id"
        ).where(utc_date("hour") == F.lit(today))
        stable_new = union_pings(
            *[
                date_window(stable, today, today).select(
                    time_bucket("submission_timestamp", "hour").alias("hour"),
                    F.lit(0).alias("side"),
                    F.col("client_info.client_id").alias("client_id"),
                )
                for stable in (tables.migration_stable, tables.baseline_stable)
            ]
        )
        # NULL ids stay as one triple per (hour, side), so an hour whose pings all lack an
        # id still appears, as in the batch report; only non-NULL ids are counted.
        all_triples = landed.unionByName(stable_new).distinct()
        known = F.col("client_id").isNotNull()
        counts = all_triples.groupBy("hour").agg(
            F.count_if((F.col("side") == 0) & known).alias("migrated_client_count"),
            F.count_if((F.col("side") == 1) & known).alias("unmigrated_client_count"),
        )
        out = counts.select(
            utc_date("hour").alias("date"),
            "hour",
            "migrated_client_count",
            "unmigrated_client_count",
            (F.col("migrated_client_count") + F.col("unmigrated_client_count")).alias("client_count"),
        )
        write_live(out, root, "hourly_active_clients", today)

    return _start(stream, handle, checkpoint, trigger, "append")


CHANGES = "minute_us bigint, failed int, clients bigint"


def outcome_changes(pings: DataFrame, as_of: DateLike, spec: RolloutSpec = DEFAULT_SPEC) -> DataFrame:
    """A stream of changes to the number of clients by first minute (in microseconds) and failed components.

    A client whose first minute or failures change is taken away where it counted before and added
    where it counts now. Repeated and late pings need no special care, since only the earliest time and
    the set of failed components are kept. Pings of a client that meet in one batch are combined
    before they are sent to its state. Pings without a client id count as those of one client.
    """
    today = as_date(as_of)
    start = int(dt.datetime.combine(today, dt.time(), dt.timezone.utc).timestamp() * 1_000_000)
    failed = [F.when(F.col("metrics.boolean").getField(spec.flag_field(c)), 1 << i).otherwise(0) for i, c in enumerate(spec.components)]
    rows = _today(pings, today).select(
        F.coalesce(F.concat(F.lit("="), F.col("client_info.client_id")), F.lit("none")).alias("client"),
        F.unix_micros(time_bucket("submission_timestamp", "minute")).alias("minute_us"),
        sum(failed[1:], failed[0]).cast("bigint").alias("failures"),
    )

    def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.groupby(["client", "failures"], as_index=False)["minute_us"].min()[["client", "minute_us", "failures"]]

    def update(client: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        minute, failures = state.get if state.exists else (0, 0)
        known = minute >= start  # else there is no state, or one of an earlier day
        before = (minute, failures.bit_count())
        if not known:
            minute, failures = 1 << 62, 0
        for frame in frames:
            minute = min(minute, int(frame["minute_us"].min()))
            for found in frame["failures"].unique():
                failures |= int(found)
        state.update((minute, failures))
        after = (minute, failures.bit_count())
        if not known or before != after:
            yield pd.DataFrame([(*after, 1), *([(*before, -1)] if known else [])], columns=["minute_us", "failed", "clients"])

    combined = rows.mapInPandas(combine, "client string, minute_us bigint, failures bigint").groupBy("client")
    return combined.applyInPandasWithState(update, CHANGES, "minute_us bigint, failures bigint", "update", GroupStateTimeout.NoTimeout)


def stream_client_outcomes(
    stream: DataFrame,
    root: str,
    counts: str,
    checkpoint: str,
    as_of: DateLike,
    spec: RolloutSpec = DEFAULT_SPEC,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep `<root>/client_outcomes_live` current at the cost of each batch's own pings.

    Clients by first minute and failed components are kept below `counts`, in two folders that
    batches write in turn. A replayed batch starts from the other one again, so nothing is added twice.
    """
    today = as_date(as_of)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, counts.rstrip("/")
        if batch_id:
            batch = batch.unionByName(spark.read.schema(CHANGES).parquet(f"{path}/{(batch_id - 1) % 2}"))
        totals = batch.groupBy("minute_us", "failed").agg(F.sum("clients").alias("clients")).where("clients != 0")
        totals.write.mode("overwrite").parquet(f"{path}/{batch_id % 2}")
        minute = F.timestamp_micros("minute_us")
        rows = spark.read.schema(CHANGES).parquet(f"{path}/{batch_id % 2}").where(utc_date(minute) == F.lit(today))
        outcome = outcome_label(F.col("failed"), len(spec.components))
        report = rows.groupBy(minute.alias("minute")).agg(
            F.sum("clients").alias("attempts"),
            *[
                F.sum(F.when(outcome == label, F.col("clients")).otherwise(0)).alias(name)
                for label, name in (("success", "successes"), ("partial", "partial_successes"), ("failure", "failures"))
            ],
        )
        write_live(report.select(utc_date("minute").alias("date"), "*"), root, "client_outcomes", today)

    return _start(outcome_changes(stream, today, spec), handle, checkpoint, trigger, "update")


def stream_failure_alerts(
    stream: DataFrame,
    folder: str,
    checkpoint: str,
    as_of: DateLike,
    view: str = "failure_alerts",
    spec: RolloutSpec = DEFAULT_SPEC,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep `view` listing the clients for whom a component fails three times running today.

    Each batch lands its attempts under its batch id, and streaks are found anew among all that have landed:
    a late ping may lengthen, join or split them, or refute an alert. Lists are written in two folders in
    turn, so that readers of the last one aren't disturbed.
    """
    today, base = as_date(as_of), folder.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed_attempts(batch, spec).write.mode("overwrite").parquet(f"{base}/attempts/batch={batch_id}")
        landed = spark.read.schema("client_id string, migration_type string, at timestamp, failed boolean").parquet(f"{base}/attempts")
        alerts = f"{base}/alerts/{batch_id % 2}"
        failure_streaks(landed.where(utc_date("at") == F.lit(today))).write.mode("overwrite").parquet(alerts)
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{alerts}`")

    return _start(_today(stream, today), handle, checkpoint, trigger, "append")
