"""DataFrame operators that the reports are built from."""

from shiftwatch.operators.aggregates import (
    client_duration_sums,
    client_flags,
    client_status,
    conditional_counts,
    distinct_clients,
    first_seen,
    grouped_counts,
    histogram,
)
from shiftwatch.operators.joins import align_series, decode_reasons, mark_possible
from shiftwatch.operators.projection import (
    attempt_filter,
    component_fields,
    flatten_pings,
    metric_present,
    positive_totals,
    replace_reason,
    segment_filter,
    unpivot_components,
)
from shiftwatch.operators.windows import attempt_numbers

__all__ = [
    "align_series",
    "attempt_filter",
    "attempt_numbers",
    "client_duration_sums",
    "client_flags",
    "client_status",
    "component_fields",
    "conditional_counts",
    "decode_reasons",
    "distinct_clients",
    "first_seen",
    "flatten_pings",
    "grouped_counts",
    "histogram",
    "mark_possible",
    "metric_present",
    "positive_totals",
    "replace_reason",
    "segment_filter",
    "unpivot_components",
]
