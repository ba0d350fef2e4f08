"""Lines that repeat an earlier line of the corpus, exactly or but for one word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from .common import freeze, pieces, table
from .key_filter import KeyFilter

# Shorter lines go only if they are equal: one word of five is the largest difference that leaves
# lines 0.8 alike.
MIN_WORDS = 5
BATCH_BYTES = 1 << 23
# An odd number, so that no weight of a place is zero.
PLACE_WEIGHT = np.uint64(0x9E3779B97F4A7C15)


def halves(words: list[bytes]) -> list[bytes]:
    """Keys of which two lines share at least one if a single word is changed, added or left out.

    Cut after half of the longer line's words, the two lines agree before or after the cut. Each line
    is taken once as the longer one and once as shorter by a word.
    """
    keys = []
    for longer in (len(words), len(words) + 1):
        cut = longer // 2
        keys += [b"%d<" % longer + b" ".join(words[:cut]), b"%d>" % longer + b" ".join(words[cut - longer :])]
    return keys


def variants(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line and the line without each of its words: how many these are, their hashes, and the left-out words (-1 for none).

    A hash is the sum of the words' hashes, each multiplied by a weight for its place. Without a word,
    those before it keep their places and those after it move up by one, so that sums up to each word
    give all hashes of a line at once.
    """
    words = [line.encode().split(b" ") for line in lines]
    sizes = np.array([len(w) for w in words], dtype="int64")
    ends = np.cumsum(sizes)
    starts = ends - sizes
    known = {w: xxh64_intdigest(w) for w in set(chain.from_iterable(words))}
    hashes = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), "uint64", sizes.sum())
    place = np.arange(len(hashes)) - np.repeat(starts, sizes)
    weights = np.cumprod(np.full(sizes.max(initial=0) + 1, PLACE_WEIGHT))
    stay = np.concatenate([[np.uint64(0)], np.cumsum(hashes * weights[place + 1])])
    move = np.concatenate([[np.uint64(0)], np.cumsum(hashes * weights[place])])
    without = stay[:-1] - np.repeat(stay[starts], sizes) + np.repeat(move[ends], sizes) - move[1:]
    return sizes + 1, np.insert(without, starts, stay[ends] - stay[starts]), np.insert(place, starts, -1)


def within_one_word(one: list[str], other: list[str]) -> bool:
    """True if changing, adding or leaving out one word at most turns one line into the other."""
    if abs(len(one) - len(other)) > 1:
        return False
    same = next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))
    return one[same + (len(one) >= len(other)) :] == other[same + (len(other) >= len(one)) :]


def signed(hashes: list[int]) -> np.ndarray:
    return np.array(hashes, dtype="uint64").view("int64")


def words_of_lines(text: str | None) -> list[tuple[int, list[bytes]]]:
    """Number and words of each line of `text` that has any."""
    lines = enumerate((text or "").encode().split(b"\n"))
    return [(i, words) for i, line in lines if (words := line.split())]


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("hash", T.LongType()), T.StructField("gap", T.IntegerType())])))
def line_variants(lines: pa.Array) -> pa.Array:
    """`variants` as a column."""
    sizes, hashes, gaps = variants(lines.to_pylist())
    rows = pa.StructArray.from_arrays([pa.array(hashes.view("int64")), pa.array(gaps, pa.int32())], ["hash", "gap"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), rows)


@F.arrow_udf(T.BooleanType())
def one_word_apart(lines: pa.Array, others: pa.Array) -> pa.Array:
    """`within_one_word` as a column."""
    return pa.array([within_one_word(a.as_py().split(" "), b.as_py().split(" ")) for a, b in zip(lines, others)], pa.bool_())


@F.arrow_udf(T.StringType())
def without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Texts without the lines whose numbers `removed` lists."""

    def rest(text: str | None, numbers: list[int] | None) -> str | None:
        if text is None or not numbers:
            return text
        gone = set(numbers)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pa.array([rest(t.as_py(), r.as_py()) for t, r in zip(texts, removed)], pa.string())


def shared_keys(docs: DataFrame, min_words: int) -> DataFrame:
    """Hashes (key) of whole lines that occur twice, and of halves that two different lines of `min_words` words or more have."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            lines, keys, sizes = [], [], []
            for text in batch["text"]:
                for _, words in words_of_lines(text.as_py()):
                    lines.append(xxh64_intdigest(b" ".join(words)))
                    own = [lines[-1], *map(xxh64_intdigest, halves(words) if len(words) >= min_words else [])]
                    keys += own
                    sizes.append(len(own))
            yield pa.RecordBatch.from_arrays([pa.array(signed(keys)), pa.array(np.repeat(signed(lines), np.array(sizes, "int64")))], ["key", "line"])

    seen = docs.select("text").mapInArrow(split, "key long, line long").groupBy("key")
    seen = seen.agg(F.min("line").alias("low"), F.max("line").alias("high"), F.count("*").alias("times"))
    return seen.filter("low != high or (key = low and times > 1)").select("key")


def lines_with(docs: DataFrame, min_words: int, shared: KeyFilter) -> DataFrame:
    """Lines of `docs` (doc_id, text_hash, text) that may repeat: number, line (hash), and words if a half of it is shared."""

    def output(rows: list[tuple]) -> pa.RecordBatch:
        doc, text_hash, number, line, words = zip(*rows) if rows else [()] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(text_hash, pa.int64()), pa.array(number, pa.int32()), pa.array(signed(line)), pa.array(words, pa.string())],
            ["doc_id", "text_hash", "number", "line", "words"],
        )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows, held = [], 0
            for doc, text_hash, text in zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist(), batch["text"]):
                lines = words_of_lines(text.as_py())
                if not lines:
                    continue
                hashes = [xxh64_intdigest(b" ".join(words)) for _, words in lines]
                same = shared.may_hold(np.array(hashes, dtype="uint64"))
                near = np.array([len(words) >= min_words for _, words in lines])
                parts = np.array([xxh64_intdigest(k) for _, words in lines if len(words) >= min_words for k in halves(words)], dtype="uint64")
                near[near] = shared.may_hold(parts).reshape(-1, 4).any(axis=1)
                for at in np.flatnonzero(same | near).tolist():
                    words = b" ".join(lines[at][1]).decode() if near[at] else None
                    rows.append((doc, text_hash, lines[at][0], hashes[at], words))
                    held += len(words or "")
                if held > BATCH_BYTES:
                    yield output(rows)
                    rows, held = [], 0
            yield output(rows)

    return docs.select("doc_id", "text_hash", "text").mapInArrow(split, "doc_id long, text_hash long, number int, line long, words string")


def earlier_neighbours(lines: DataFrame) -> DataFrame:
    """For each of `lines` (line, first, words) with one, (line, neighbour): the first place of an earlier line within one word of it.

    Lines that are equal without the same word, or of which one is the other without a word, share a
    variant. Each variant passes on only its earliest place, so no pairs within a group arise.
    """
    listed = lines.select("line", "first", F.inline(line_variants("words")))
    earliest = listed.groupBy("hash", "gap").agg(F.min("first").alias("earliest"), F.count("*").alias("lines"))
    whole = F.min(F.when(F.col("gap") == -1, F.col("earliest"))).alias("whole")
    part = F.min(F.when(F.col("gap") >= 0, F.col("earliest"))).alias("part")
    across = earliest.groupBy("hash").agg(whole, part)
    other = F.when(F.col("gap") == -1, F.col("part")).otherwise(F.col("whole"))
    # Most variants belong to one line alone and have nothing to offer.
    offered = earliest.join(across, "hash").filter((F.col("lines") > 1) | other.isNotNull())
    offered = offered.select("hash", "gap", F.least("earliest", other).alias("neighbour"))
    found = listed.select("line", "hash", "gap").join(offered, ["hash", "gap"]).groupBy("line").agg(F.min("neighbour").alias("neighbour"))
    others = lines.select(F.col("first").alias("neighbour"), F.col("words").alias("other"))
    pairs = found.join(lines, "line").filter("neighbour < first").join(others, "neighbour")
    return pairs.filter(one_word_apart("words", "other")).select("line", "neighbour").distinct()


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Numbers of the lines to remove, as doc_id, text_hash and an array `removed`, for documents that have any.

    A line goes if an earlier one (smaller doc_id, then line number) has the same words, or, where both
    have at least `min_words`, the same but for one changed, added or left out. Only lines that share a
    half with another line can have such a neighbour; a filter of fixed size picks them, and only their
    deletion variants are made. Lines without words stay.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    # Documents without an id come last, all at one place.
    document = F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("decimal(20,0)")
    place = (document * F.lit(1 << 31).cast("decimal(11,0)") + F.col("number")).cast("decimal(38,0)").alias("place")
    lines = freeze(lines_with(own, min_words, KeyFilter(shared_keys(own, min_words))).select("*", place))
    firsts = freeze(lines.groupBy("line").agg(F.min("place").alias("first")))
    near = lines.filter("words is not null").join(firsts, "line").filter("place = first").select("line", "first", "words")
    neighbours = earlier_neighbours(freeze(near.dropDuplicates(["line"])))
    keep_until = firsts.join(neighbours, "line", "left").select("line", F.least("first", "neighbour").alias("kept"))
    removed = lines.join(freeze(keep_until), "line").filter("place > kept")
    return removed.groupBy("doc_id", "text_hash").agg(F.collect_set("number").alias("removed"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with each text freed of lines that repeat an earlier line of the corpus (see `repeated_lines`).

    Columns stay as they are, but n_chars, if there is one, follows the text. No document is dropped:
    one that only repeats others keeps its blank lines or an empty text. Null texts stay null. Rows
    that repeat a doc_id count as one place, so that neither loses lines to the other.
    """
    gone = repeated_lines(docs, min_words).select(F.struct("doc_id", "text_hash").alias("key"), "removed")
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key")).join(gone, "key", "left")
    rows = rows.select("doc", without_lines("doc.text", "removed").alias("rest"))
    changed = {"text": F.col("rest"), "n_chars": F.char_length("rest").cast("long")}
    return rows.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the text that is left of them."""
    return drop_repeated_lines(table(spark, folder, "documents"))
