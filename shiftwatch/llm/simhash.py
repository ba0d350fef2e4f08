"""Near-duplicate documents by SimHash, over an inverted index of fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .common import freeze, table
from .components import connect

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Members of an index entry that one task compares; larger entries are split into blocks.
BLOCK = 4096


def fingerprint_of(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text: a bit is set if it is set in over half of the shingles' hashes.

    Shingles are runs of `words` words, lower-cased in ASCII, repeats included; a shorter text is
    one shingle, and one without words has fingerprint zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    last = (ends - 1).tolist()
    spans = zip([0, *ends.tolist()], last[words - 1 :] or last[-1:])
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """`fingerprint_of` as a long column, the 64 bits taken as signed."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t.as_py(), words) for t in texts], dtype="uint64").view("int64"))

    return fingerprints(text)


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all values reachable from each other in steps of at most `max_bits` bits: one for each value at most."""
    links, rest = [], values.view("uint64")  # bits of negative numbers would be counted wrongly
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            value = reached.pop()
            near = np.bitwise_count(rest ^ value) <= max_bits
            links += [(int(value.view("int64")), int(x)) for x in rest[near].view("int64")]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def link_entries(entries: DataFrame, keys: list[str], max_bits: int, block: int | None) -> DataFrame:
    """Links within each index entry of `entries` (`keys` and value).

    Returns (a, b) for links. Members of entries with over `block` members come back unlinked, as
    (`keys`, a) with b null.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowded = None, None  # the entry that goes on in the next batch; the last one that was too large
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch[k].to_numpy().astype("int64") for k in [*keys, "value"]], axis=1)
            rows = rows if held is None else np.concatenate([held, rows])
            changes = np.flatnonzero((rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)) + 1
            starts, ends = np.concatenate([[0], changes]), np.concatenate([changes, [len(rows)]])
            # The last entry waits for its rest, unless it is known to be too large.
            last = len(starts) - 1
            wait = not block or ends[last] - starts[last] <= block and tuple(rows[-1, :-1]) != crowded
            held = rows[starts[last] :].copy() if wait else None
            several = np.flatnonzero((ends - starts > 1) | (ends == len(rows)) | (starts == 0))
            links, spilled = [], []
            for i in several.tolist():
                if i == last and wait:
                    continue
                members, key = rows[starts[i] : ends[i]], tuple(rows[starts[i], :-1])
                if block and (len(members) > block or key == crowded):
                    crowded = key
                    spilled.append(members)
                else:
                    links += spanning_links(members[:, -1].copy(), max_bits)
            yield output(links, spilled)
        if held is not None:
            yield output(spanning_links(held[:, -1].copy(), max_bits), [])

    def output(links: list[tuple[int, int]], spilled: list[np.ndarray]) -> pa.RecordBatch:
        left = np.concatenate([np.empty((0, len(keys) + 1), dtype="int64"), *spilled])
        none = [None] * len(links)
        columns = [pa.array([*none, *left[:, i].tolist()], pa.int64()) for i in range(len(keys))]
        ends = [pa.array([*(x[0] for x in links), *left[:, -1].tolist()], pa.int64()), pa.array([*(x[1] for x in links), *[None] * len(left)], pa.int64())]
        return pa.RecordBatch.from_arrays([*columns, *ends], [*keys, "a", "b"])

    together = entries.repartition(*keys).sortWithinPartitions(*keys)
    return together.mapInArrow(compare, ", ".join(f"{k} long" for k in [*keys, "a", "b"]))


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all of `fingerprints` (value: long, distinct) that differ in at most `max_bits` bits.

    Two such values agree in at least 8 - max_bits of their 8 bytes. The index therefore lists values
    by that many positional bytes at a time: whatever shares an entry has reached the guaranteed
    number of matches, and its differing bits are then counted. Lists of single bytes would hold a
    256th of all values each. An entry gives one link for each member at most, never all pairs; one
    with more than `block` members is split, and each pair of its parts is compared by a task of its own.
    """
    masks = [sum(255 << 8 * i for i in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    listed = F.posexplode(F.array(*[F.col("value").bitwiseAND(F.lit(m)) for m in signed])).alias("place", "bytes")
    found = freeze(link_entries(fingerprints.select("value", listed), ["place", "bytes"], max_bits, block))
    crowded = found.filter("b is null").select("place", "bytes", F.col("a").alias("value"))
    parts = crowded.groupBy("place", "bytes").agg(F.ceil(F.count("*") / block).alias("parts"))
    own = F.pmod(F.xxhash64("value"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    pairs = crowded.join(parts, ["place", "bytes"]).select("place", "bytes", "value", own.alias("own"), other)
    pairs = pairs.select("place", "bytes", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "value")
    split = link_entries(pairs, ["place", "bytes", "low", "high"], max_bits, None)
    return found.filter("b is not null").select("a", "b").unionByName(split.select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, text_hash, fingerprint (long) and component_id of every document.

    Documents whose fingerprints differ in at most `max_bits` bits are linked, and component_id is the
    smallest doc_id that links lead to, its own included. Null doc_ids never become a component_id
    unless the component has no other. Null and empty texts have fingerprint zero.
    """
    marked = freeze(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), fingerprint("text", words).alias("value")))
    values = freeze(marked.groupBy("value").agg(F.min("doc_id").alias("first")))
    roots = connect(link_fingerprints(values.select("value"), max_bits))
    rooted = values.join(roots, values["value"] == roots["node"], "left").select("value", "first", F.coalesce("root", "value").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = freeze(rooted.join(smallest, "root").select("value", "component_id"))
    return marked.join(members, "value").select("doc_id", "text_hash", F.col("value").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with one document of each group of near duplicates, that with the smallest doc_id; columns unchanged.

    Rows without a doc_id stay, as do rows that repeat the doc_id that is kept. Rows that share a doc_id
    but not the text are judged each for itself.
    """
    groups = near_duplicates(docs, words, max_bits)
    dropped = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("id"), "text_hash")
    same = (docs["doc_id"] == dropped["id"]) & (F.xxhash64(docs["text"]) == dropped["text_hash"])
    return docs.join(dropped, same, "left_anti")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
