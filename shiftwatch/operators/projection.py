"""Projections and filters over nested pings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions import get_key, time_bucket
from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec, Segment

# Top-level columns every flattened ping offers.
PING_COLUMNS = {
    "document_id": lambda: F.col("document_id"),
    "submission_timestamp": lambda: F.col("submission_timestamp"),
    "client_id": lambda: F.col("client_info.client_id"),
    "app_build": lambda: F.col("client_info.app_build"),
    "minute": lambda: time_bucket("submission_timestamp", "minute"),
    "hour": lambda: time_bucket("submission_timestamp", "hour"),
}


def flatten_pings(pings: DataFrame, columns: Iterable[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """Project named top-level and nested fields to flat, aliased columns.

    `date` is passed through when the input carries it; `extra` adds computed or
    constant columns.
    """
    cols = []
    for name in columns:
        if name == "date":
            cols.append(F.col("date"))
        else:
            cols.append(PING_COLUMNS[name]().alias(name))
    for name, col in (extra or {}).items():
        cols.append(col.alias(name))
    return pings.select(*cols)


def component_fields(component: str, spec: RolloutSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """Per-component metric expressions over the nested `metrics` struct.

    A NULL parent struct yields NULL for every field below it.
    """
    metrics = F.col("metrics")
    versions = metrics["labeled_string"][spec.versions_field]
    flag = metrics["boolean"][spec.flag_field(component)]
    success = metrics["counter"][spec.success_field(component)]
    version = get_key(versions, component)
    return {
        "any_failures": flag,
        "failure_reason": metrics["counter"][spec.failure_field(component)],
        "success_reason": success,
        "duration": metrics["timespan"][spec.duration_field(component)]["value"],
        "migration_version": version,
        "attempted": attempt_rule(component, flag, success, version, versions, spec),
    }


def attempt_rule(component: str, flag: Column, success: Column, version: Column, versions: Column, spec: RolloutSpec) -> Column:
    """Whether a ping is an attempt of a component.

    A reported flag or a reported version marks an attempt. Some components report no
    flag on success, so a success reason alone (settings) or a version under the
    catch-all key (addons) also counts. The component tests are resolved here in
    Python, so no constant comparison reaches the plan.
    """
    rule = flag.isNotNull() | version.isNotNull()
    if component in spec.success_reason_attempts:
        rule = rule | success.isNotNull()
    if component in spec.other_version_attempts:
        rule = rule | get_key(versions, spec.other_key).isNotNull()
    return rule


def unpivot_components(
    pings: DataFrame,
    fields: Iterable[str],
    components: Iterable[str] | None = None,
    keep: Iterable[str] = ("submission_timestamp",),
    spec: RolloutSpec = DEFAULT_SPEC,
) -> DataFrame:
    """One row per ping and component, with a `migration_type` column.

    Each component's fields are packed into one struct column, and `DataFrame.unpivot`
    turns the structs into rows with an Expand node: measured 1.5x faster than
    exploding an array of structs. Only the requested fields of the requested
    components are referenced, so Parquet reads only those nested columns.
    """
    field_list = list(fields)
    keep_list = list(keep)
    chosen = spec.check_components(None if components is None else tuple(components))
    clash = set(chosen) & set(keep_list)
    if clash:
        raise ValueError(f"component names clash with kept columns: {sorted(clash)}")
    kept = [F.col("date") if name == "date" else PING_COLUMNS[name]().alias(name) for name in keep_list]
    packed = []
    for component in chosen:
        built = component_fields(component, spec)
        packed.append(F.struct(*[built[name].alias(name) for name in field_list]).alias(component))
    wide = pings.select(*kept, *packed)
    long = wide.unpivot(keep_list, list(chosen), "migration_type", "_metrics")
    return long.select(*keep_list, "migration_type", *[F.col("_metrics").getField(f).alias(f) for f in field_list])


def attempt_filter(rows: DataFrame) -> DataFrame:
    """Keep the unpivoted rows that are attempts of their component."""
    return rows.where(F.col("attempted"))


def metric_present(rows: DataFrame, field: str) -> DataFrame:
    """Keep rows that report a metric."""
    return rows.where(F.col(field).isNotNull())


def segment_filter(core: DataFrame, segment: Segment) -> DataFrame:
    """Old-app pings of one app, OS and raw update channel, compared exactly."""
    return core.where(
        (F.col("normalized_app_name") == F.lit(segment.app_name))
        & (F.col("normalized_os") == F.lit(segment.os))
        & (F.col("metadata.uri.app_update_channel") == F.lit(segment.channel))
    )


def positive_totals(clients: DataFrame, column: str) -> DataFrame:
    """Filter on an aggregated column, as HAVING does."""
    return clients.where(F.col(column) > 0)


def replace_reason(df: DataFrame, column: str, replacement: Column) -> DataFrame:
    """Swap a column's values in place, keeping its position (SELECT * REPLACE)."""
    return df.select(*[replacement.alias(c) if c == column else F.col(c) for c in df.columns])
