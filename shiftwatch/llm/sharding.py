"""Contiguous shards of nearly equal bytes, from prefix sums over partition totals."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import freeze, table

# Bytes that a stored row takes beside its text.
ROW_BYTES = 16


def shard_by_bytes(docs: DataFrame, shards: int, row_bytes: int = ROW_BYTES) -> DataFrame:
    """Assign every document to one of `shards` contiguous ranges of doc_id order with nearly equal bytes.

    Only (doc_id, size, crc32) rows are sorted, never texts. Each sorted partition reports its
    total; the running sum of these totals (one row per partition) tells each partition where its
    first byte lies in the whole corpus, and the corpus is cut at equal byte targets. A document
    belongs to the shard that holds its middle byte, so a shard misses its target by at most one
    document's size.

    Returns doc_id, size, text_crc32 (unsigned, of the UTF-8 text), shard and slot, the gapless
    position in the shard from 0. A null text counts as empty; null doc_ids come first; repeated
    rows each get a slot; an empty table gives no rows. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    slim = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        # Lets the sort split a doc_id that repeats without end.
        F.monotonically_increasing_id().alias("row"),
    )
    order = ["doc_id", "text_crc32", "row"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = freeze(
        slim.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select("doc_id", "size", "text_crc32", F.spark_partition_id().alias("part"))
    )
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("part").collect()
    if not totals:
        return placed.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    firsts = {
        t["part"]: (byte, row)
        for t, byte, row in zip(
            totals,
            accumulate((t["bytes"] for t in totals), initial=0),
            accumulate((t["rows"] for t in totals), initial=0),
        )
    }
    corpus = sum(t["bytes"] for t in totals)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte = row = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if byte is None:
                byte, row = firsts[batch["part"][0].as_py()]
            sizes = batch["size"].to_numpy()
            ends = byte + np.cumsum(sizes)
            # Python's integers: twice the corpus times the shards may pass 64 bits.
            cuts = [-(-2 * corpus * s // shards) for s in range(1, shards)]
            shard = np.searchsorted(np.array(cuts, dtype="float64" if 2 * corpus >= 2**63 else "int64"), 2 * ends - sizes, "right")
            rows = row + np.arange(len(sizes), dtype="int64")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["size"], batch["text_crc32"], pa.array(shard, pa.int32()), pa.array(rows)],
                ["doc_id", "size", "text_crc32", "shard", "row"],
            )
            byte, row = int(ends[-1]), int(rows[-1]) + 1

    sharded = placed.mapInArrow(place, "doc_id long, size long, text_crc32 long, shard int, row long")
    first_rows = {r["shard"]: r["row"] for r in sharded.groupBy("shard").agg(F.min("row").alias("row")).collect()}
    starts = F.create_map(*[F.lit(x) for pair in first_rows.items() for x in pair])
    return sharded.select("doc_id", "size", "text_crc32", "shard", (F.col("row") - starts[F.col("shard")]).cast("long").alias("slot"))


def balanced_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard assignment of all documents, ready for writing training shards of equal bytes."""
    placed = shard_by_bytes(table(spark, folder, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
