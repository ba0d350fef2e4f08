"""Declared input schemas of the three ping types.

Pings are read with these schemas rather than the file's own, so a field that a writer
left out reads as NULL instead of failing the query, and every report sees the same
types on every tier.
"""

from __future__ import annotations

from pyspark.sql import types as T

from shiftwatch.spec import DEFAULT_SPEC, RolloutSpec


def migration_schema(spec: RolloutSpec = DEFAULT_SPEC) -> T.StructType:
    """Nested migration ping: who, when, and per component a flag, codes, duration, version."""
    boolean = T.StructType(
        [T.StructField(spec.flag_field(c), T.BooleanType()) for c in spec.components]
    )
    counter_fields = []
    for c in spec.components:
        counter_fields.append(T.StructField(spec.failure_field(c), T.LongType()))
        counter_fields.append(T.StructField(spec.success_field(c), T.LongType()))
    counter = T.StructType(counter_fields)
    timespan = T.StructType(
        [
            T.StructField(
                spec.duration_field(c), T.StructType([T.StructField("value", T.LongType())])
            )
            for c in spec.components
        ]
    )
    pair = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
    labeled = T.StructType([T.StructField(spec.versions_field, T.ArrayType(pair))])
    metrics = T.StructType(
        [
            T.StructField("boolean", boolean),
            T.StructField("counter", counter),
            T.StructField("timespan", timespan),
            T.StructField("labeled_string", labeled),
        ]
    )
    return T.StructType(
        [
            T.StructField("document_id", T.StringType()),
            T.StructField("submission_timestamp", T.TimestampType()),
            T.StructField(
                "client_info",
                T.StructType(
                    [
                        T.StructField("client_id", T.StringType()),
                        T.StructField("app_build", T.StringType()),
                    ]
                ),
            ),
            T.StructField("metrics", metrics),
        ]
    )


def baseline_schema() -> T.StructType:
    """New-app activity ping; only the time and the client are read."""
    return T.StructType(
        [
            T.StructField("document_id", T.StringType()),
            T.StructField("submission_timestamp", T.TimestampType()),
            T.StructField("client_info", T.StructType([T.StructField("client_id", T.StringType())])),
        ]
    )


def core_schema() -> T.StructType:
    """Old-app activity ping with its app, OS and raw update channel."""
    return T.StructType(
        [
            T.StructField("document_id", T.StringType()),
            T.StructField("submission_timestamp", T.TimestampType()),
            T.StructField("client_id", T.StringType()),
            T.StructField("normalized_app_name", T.StringType()),
            T.StructField("normalized_os", T.StringType()),
            T.StructField(
                "metadata",
                T.StructType(
                    [
                        T.StructField(
                            "uri",
                            T.StructType([T.StructField("app_update_channel", T.StringType())]),
                        )
                    ]
                ),
            ),
        ]
    )
