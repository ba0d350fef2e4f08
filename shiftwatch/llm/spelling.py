"""Spelling variants: words of the corpus one letter apart, each led to the most frequent way to write it.

Near words share their first or their last half, so the vocabulary is compared in blocks of words that
do. A block holds, for every position and letter, the set of its words with that letter there, as a row
of bits. All words of the block are then read letter by letter, and one operation on such rows moves 64
comparisons on.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import freeze

# A word is a run of Latin letters. Only A-Z are lower-cased.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS, MIN_TIMES = 5, 3
# How much more frequent the right form is than a variant of it.
FORM_RATIO = 2
# Words that are compared together, and distinct words that a task counts before it passes them on.
BLOCK = 2048
COUNTED = 200_000


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_times: int = MIN_TIMES) -> DataFrame:
    """word and n, its occurrences in all texts, for words of `min_letters` or more that occur `min_times` or more."""

    def output(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(LETTERS.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED:
                    yield output(counts)
                    counts.clear()
        yield output(counts)

    counted = docs.select("text").mapInArrow(count, "word string, n long").filter(F.char_length("word") >= min_letters)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_times)


def halves() -> Column:
    """The blocks of a word: (length, half), once as the longer and once as the shorter one of a pair of near words.

    Cut after half of the longer one's letters, near words agree before or after the cut.
    """
    size, keys = F.char_length("word"), []
    for longer in (size, size + 1):
        cut = F.floor(longer / 2).cast("int")
        sides = (F.substr("word", F.lit(1), cut), F.substr("word", size - longer + cut + 1))
        keys += [F.struct(longer.alias("length"), F.xxhash64(F.lit(i), half).alias("half")) for i, half in enumerate(sides)]
    return F.array(*keys)


def near_in_block(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (one, other), as places in `words`, that one letter more, less or changed turns into each other.

    `words` are distinct and their lengths differ by one at most. For each word, the sets of words that
    agree with it so far are kept in bits: without an error (`same`), with one changed letter
    (`changed`), and with one letter of its own left out (`shifted`), from which on its letters are
    looked up one position further left.
    """
    sizes = np.fromiter(map(len, words), "int64", len(words))
    longest = sizes.max()
    letters = np.frombuffer("".join(w.ljust(longest, "\0") for w in words).encode("utf-32-le"), "<u4").reshape(len(words), longest)
    wide = -len(words) % 64

    def bits(rows: np.ndarray) -> np.ndarray:
        return np.packbits(np.pad(rows, [(0, 0), (0, wide)]), axis=1, bitorder="little").view("<u8")

    def with_letter(position: int) -> tuple[np.ndarray, np.ndarray]:
        known, own = np.unique(letters[:, position], return_inverse=True)
        return known, bits(known[:, None] == letters[None, :, position]), own

    same = np.repeat(bits(np.ones((1, len(words)), dtype=bool)), len(words), axis=0)
    changed, shifted = np.zeros_like(same), np.zeros_like(same)
    before = None
    for position in range(longest):
        known, index, own = with_letter(position)
        if before:
            # Letters that the position before doesn't have anywhere find no words there.
            at = np.minimum(np.searchsorted(before[0], letters[:, position]), len(before[0]) - 1)
            found = np.where((before[0][at] == letters[:, position])[:, None], before[1][at], np.uint64(0))
            shifted &= found
        shifted |= same
        here = index[own]
        changed = changed & here | same & ~here
        same &= here
        before = known, index
    return pairs(changed, shifted, sizes, longest)


def pairs(changed: np.ndarray, shifted: np.ndarray, sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of set bits: of `changed` for words of equal length, of `shifted` from words of length `longest` to shorter ones."""

    def places(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row, cell = np.nonzero(rows)
        hit, bit = np.nonzero(np.unpackbits(rows[row, cell].view("uint8").reshape(-1, 8), axis=1, bitorder="little"))
        return row[hit], cell[hit] * 64 + bit

    one, other = places(changed)
    equal = sizes[one] == sizes[other]
    long = np.flatnonzero(sizes == longest)
    more, less = places(shifted[long])
    more, shorter = long[more], sizes[less] < longest
    more, less = more[shorter], less[shorter]
    return np.concatenate([one[equal], more, less]), np.concatenate([other[equal], less, more])


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each of `words` (word, n; distinct) with any, `near`: the set of words one letter apart, as (less, word) with less = -n.

    A half that more than `block` words share is split into parts, and each pair of parts is compared by
    a task of its own. How many near words a word can have is limited by its length and the alphabet.
    """
    listed = freeze(words.select("word", "n", F.inline(halves())))
    # One row per word length, so small enough for every task.
    lengths = F.broadcast(listed.groupBy("length").agg(F.ceil(F.count("*") / block).alias("blocks")))
    crowded = listed.groupBy("length", "half").agg(F.ceil(F.count("*") / block).alias("parts")).filter("parts > 1")
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    with_others = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.struct(F.col("half").alias("half"), F.least(own, other).alias("low"), F.greatest(own, other).alias("high")),
    )
    none = F.lit(-1).cast("long")
    alone = F.array(F.struct(F.pmod("half", "blocks").alias("half"), none.alias("low"), none.alias("high")))
    blocks = listed.join(lengths, "length").join(crowded, ["length", "half"], "left").select(
        "word", "n", "length", F.inline(F.when(F.col("parts").isNull(), alone).otherwise(with_others))
    )

    def compare(group: pa.Table) -> pa.Table:
        members = group.select(["word", "n"]).group_by("word").aggregate([("n", "min")])
        names, times = members["word"].combine_chunks(), members["n_min"].combine_chunks()
        one, other = near_in_block(names.to_pylist())
        return pa.table({"word": names.take(pa.array(one)), "near": names.take(pa.array(other)), "n": times.take(pa.array(other))})

    found = blocks.groupBy("length", "half", "low", "high").applyInArrow(compare, "word string, near string, n long")
    return found.groupBy("word").agg(F.collect_set(F.struct((-F.col("n")).alias("less"), F.col("near").alias("word"))).alias("near"))


def follow(forms: DataFrame, steps: int) -> DataFrame:
    """word and root, the last word that `forms` (word, form) lead to from it in at most `steps` steps."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = freeze(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_times: int = MIN_TIMES, ratio: int = FORM_RATIO) -> DataFrame:
    """One row per frequent word of the texts: word, form, root, n, n_near and form_n.

    form is the most frequent near word (ties: the first in code-point order) if it occurs at least
    `ratio` times as often as the word, else null; form_n are its occurrences. root is where forms lead
    to in the end, the word itself if it has none. n_near counts all near words. Null and empty texts
    have no words; repeated rows count as often as they occur.
    """
    words = freeze(count_words(docs, min_letters, min_times))
    found = words.join(near_words(words), "word", "left").withColumn("best", F.array_min("near"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    judged = freeze(
        found.select(
            "word",
            F.when(is_form, F.col("best.word")).alias("form"),
            "n",
            F.coalesce(F.size("near"), F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        )
    )
    # Occurrences grow by `ratio` with each step at least.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = follow(judged.filter("form is not null"), math.ceil(math.log(most, ratio)) + 1)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
