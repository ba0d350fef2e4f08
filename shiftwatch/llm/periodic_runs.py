"""Stretches of a text that repeat the same few words over and over, and texts without the repeats.

A run is a stretch of words with a period (words that far apart are equal) that is at least twice its
period long and that no neighbouring word extends. If two places of a text share their next words for
at least as long as they lie apart, a run begins at the first of them or before it.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
# Texts that are split into words together.
TOGETHER = 256
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """For the `size` words from each word on, a number that equal ones share, or a negative one if they occur once."""
    found, width = words, 1
    while width < size:
        step = min(width, size - width)
        pairs = found[: len(found) - step] * (found.max(initial=0) + 1) + found[step:]
        found, width = np.unique(pairs, return_inverse=True)[1], width + step
    return np.where(np.bincount(found)[found] > 1, found, -1 - np.arange(len(found)))


def by_continuation(windows: np.ndarray) -> np.ndarray:
    """Places whose window occurs again, ordered so that those with the longest common continuation are neighbours.

    Each round orders them by twice as many windows as the one before.
    """
    places, rank, width = np.flatnonzero(windows >= 0), windows.copy(), 1
    base = 2 * len(windows) + 2
    padded = np.concatenate([rank, [-len(windows) - 1]])  # what comes after the end
    while True:
        key = padded[places] * base + padded[np.minimum(places + width, len(windows))] + len(windows) + 1
        order = np.argsort(key)
        changes = np.diff(key[order]) != 0
        if changes.all():
            return places[order]
        padded[places[order]] = np.concatenate([[0], np.cumsum(changes)])
        width *= 2


def shared_words(words: np.ndarray, windows: np.ndarray) -> list[tuple[int, int, int]]:
    """(shared words, place, other place) for neighbours in the order of `by_continuation` that share a window, most words first."""
    order = by_continuation(windows)
    near = windows[order[1:]] == windows[order[:-1]]
    before = dict(zip(order[1:][near].tolist(), order[:-1][near].tolist()))
    found, shared, expected, text = [], 0, -1, words.tolist()
    for place in sorted(before):
        # The next place shares at least all but the first of these words with its own neighbour.
        shared = shared - 1 if place == expected and shared else 0
        other, end = before[place], len(text) - max(place, before[place])
        while shared < end and text[place + shared] == text[other + shared]:
            shared += 1
        found.append((shared, place, other))
        expected = place + 1
    return sorted(found, reverse=True)


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of each run of at least `min_words` of `words` (a number for each word), by start, then period.

    Places are united into sets in order of the number of words that they share, the most first. Two
    places that become neighbours in a set share exactly the words of that step, and no place between
    them does, so that their distance is the smallest period of what they share. Smaller sets are put
    into larger ones, so each place moves a logarithmic number of times at most.
    """
    least = (min_words + 1) // 2
    if len(words) < min_words:
        return []
    repeated = windows(words, least)
    if (repeated < 0).all():
        return []
    sets: dict[int, list[int]] = {}
    parent: dict[int, int] = {}
    runs = []

    def find(place: int) -> int:
        while (up := parent.get(place, place)) != place:
            parent[place] = place = parent.get(up, up)
        return place

    def seed(first: int, second: int, shared: int) -> None:
        period = second - first
        if period <= shared and period + shared >= min_words and (not first or words[first - 1] != words[second - 1]):
            runs.append((first, period + shared, period))

    for shared, place, other in shared_words(words, repeated):
        one, two = find(place), find(other)
        small, large = sets.pop(one, [one]), sets.pop(two, [two])
        if len(small) > len(large):
            small, large, one, two = large, small, two, one
        for i, x in enumerate(small):
            at = bisect_left(large, x)
            if at and (not i or small[i - 1] < large[at - 1]):
                seed(large[at - 1], x, shared)
            if at < len(large) and (i + 1 == len(small) or small[i + 1] > large[at]):
                seed(x, large[at], shared)
        if 16 * len(small) < len(large):
            for x in small:
                insort(large, x)
        else:
            large += small
            large.sort()
        parent[one], sets[two] = two, large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def kept_words(count: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of a text's words are left if of each run only the first period stays."""
    changes = np.zeros(count + 1, dtype="int64")
    for start, length, period in runs:
        changes[start + period] += 1
        changes[start + length] -= 1
    return np.cumsum(changes)[:count] == 0


def runs_and_rest(text: Column | str, min_words: int = MIN_WORDS) -> Column:
    """A struct of a text's number of words, its runs, and what is left of it without their repeats, joined by spaces.

    Words are split at ASCII white space. A null or empty text has no words and no runs.
    """

    @F.arrow_udf("struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def found(texts: pa.Array) -> pa.Array:
        parts = [describe(texts[i : i + TOGETHER]) for i in range(0, len(texts), TOGETHER)]
        return pa.concat_arrays(parts) if parts else describe(texts)

    def describe(texts: pa.Array) -> pa.Array:
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten()
        full = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(full)])[split.offsets.to_numpy()]
        words = words.filter(pa.array(full))
        numbers = words.dictionary_encode().indices.to_numpy().astype("int64")
        runs = [find_runs(numbers[a:b], min_words) for a, b in zip(ends[:-1], ends[1:])]
        kept = np.concatenate([np.empty(0, dtype=bool), *(kept_words(b - a, own) for a, b, own in zip(ends[:-1], ends[1:], runs))])
        left = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)])[ends]), words.filter(pa.array(kept)))
        spans = pa.array([[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs], RUNS)
        collapsed = pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())
        return pa.StructArray.from_arrays([pa.array(np.diff(ends)), spans, collapsed], ["n_words", "runs", "collapsed"])

    return found(text)


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, n_words, runs (start, length, period; in words) and collapsed text of every row of `docs`.

    Repeated rows are described each for itself.
    """
    return docs.select("doc_id", runs_and_rest("text", min_words).alias("found")).select("doc_id", "found.*")


def run_digests(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per row of `docs`, its number of runs, its longest run (ties: the first, then that of the smallest period), and digests of all runs and of the collapsed text."""
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    found = periodic_runs(docs, min_words).select("*", longest.alias("longest"))
    length = -F.col("longest.less")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
