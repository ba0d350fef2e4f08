"""Decoding codes against a catalog, aligning two time series, and finding the rows that a join may match."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions import code_to_string
from shiftwatch.operators.projection import replace_reason


def decode_reasons(
    counts: DataFrame,
    catalog: DataFrame,
    column: str,
    label: str,
) -> DataFrame:
    """Replace an integer code by its catalog label, keeping unknown codes as decimal text.

    Runs after aggregation, on counts rather than pings. Spark knows the literal
    catalog's size and chooses the join by it.
    """
    names = catalog.select(F.col("code").alias("_code"), F.col(label).alias("_name"))
    joined = counts.join(names, F.col(column) == F.col("_code"), "left")
    decoded = replace_reason(joined, column, F.coalesce("_name", code_to_string(F.col(column))))
    return decoded.drop("_code", "_name").withColumnRenamed(column, label)


def align_series(a: DataFrame, b: DataFrame, on: Iterable[str], fill: int = 0) -> DataFrame:
    """Full outer join of two keyed series: merged key, and a missing side's values as `fill`.

    Keys stay first, then a's value columns, then b's.
    """
    keys = list(on)
    joined = a.join(b, keys, "full")
    values = [c for c in a.columns if c not in keys] + [c for c in b.columns if c not in keys]
    return joined.select(*keys, *[F.coalesce(F.col(c), F.lit(fill)).alias(c) for c in values])


CELL_BITS = 20


def mark_possible(rows: DataFrame, columns: Iterable[Column | str], keys: DataFrame, name: str = "_possible") -> DataFrame:
    """`rows` with a flag that is false only where `columns` equal no row of `keys`; NULL equals NULL.

    The keys are hashed to bits in a table of at most 2 ** CELL_BITS rows, small enough for every task whatever
    the number of keys. A join with them then needs to shuffle only rows that may match. Types must be the same.
    """

    def cell(hashed: Column) -> Column:
        return hashed.bitwiseAND(F.lit((1 << CELL_BITS) - 1))

    def bit(hashed: Column) -> Column:
        place = F.shiftright(hashed, CELL_BITS).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    own, hashed = F.xxhash64(*columns), F.xxhash64(*keys.columns)
    cells = keys.groupBy(cell(hashed).alias("_cell")).agg(F.bit_or(bit(hashed)).alias("_bits"))
    marked = rows.withColumn("_cell", cell(own)).join(F.broadcast(cells), "_cell", "left")
    return marked.withColumn(name, F.coalesce(F.col("_bits").bitwiseAND(bit(own)) != 0, F.lit(False))).drop("_cell", "_bits")
