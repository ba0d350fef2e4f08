"""Numbering each client's attempts in time order without one task per client.

A plain `row_number()` over `PARTITION BY client` sends all of a client's rows to one
task. One stuck client sends about a tenth of all migration pings, so that task would
hold a tenth of the data. Here the rows are numbered in two levels instead:

1. within (client, component, minute), with an ordinary window, so that a burst of
   retries inside an hour is spread over its minutes;
2. the sizes of those minutes are summed per (client, component) in time order, over a
   table with one small row per minute with attempts, which gives each minute's starting
   offset.

The row's number is its bucket's offset plus its position inside the bucket. Ties on
(timestamp, version) get consecutive numbers in an arbitrary order, as with a single
window.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.functions import time_bucket


def attempt_numbers(
    rows: DataFrame,
    group_keys: Iterable[str] = ("client_id", "migration_type"),
    order_cols: Iterable[str] = ("submission_timestamp", "migration_version"),
    bucket_unit: str = "minute",
    name: str = "attempt_number",
) -> DataFrame:
    """Add a 1-based attempt number per group, ordered by `order_cols`.

    Group keys may be NULL (all NULL client ids are one pseudo-client). The first one is the client.
    """
    keys, order = list(group_keys), list(order_cols)
    # Rows of one client and bucket stay together whatever their other keys are: neighbours that repeat the
    # client's id compress well in a shuffle.
    place = [keys[0], "_bucket"]
    buckets = rows.withColumn("_bucket", time_bucket(order[0], bucket_unit))
    sizes = buckets.select(*keys, "_bucket").repartition(*place).groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.repartition(keys[0]).select(*keys, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    # A bucket's offset comes first in it, so the rows after it need no join to find it.
    both = buckets.unionByName(offsets, allowMissingColumns=True).repartition(*place)
    bucket = Window.partitionBy(*keys, "_bucket")
    in_order = bucket.orderBy(F.col("_offset").isNull(), *order)
    numbered = both.withColumn("_local", F.row_number().over(in_order) - 1).withColumn("_start", F.first("_offset").over(in_order))
    return numbered.where("_offset IS NULL").select(*rows.columns, (F.col("_start") + F.col("_local")).cast("bigint").alias(name))
