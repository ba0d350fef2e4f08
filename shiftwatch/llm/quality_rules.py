"""Document quality rules whose cutoffs are proven, on labelled documents, to spare good ones."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import WORD, freeze, table

SYMBOLS = "#*$%&|<>"
WINDOW = 8
LANGUAGES = ("en", "de", "fr", "es")

# Rule: numerator and denominator of its measure, and how many steps of the cutoff make up 1.
# Higher is worse. Measures are cut into steps 0 to STEPS; the last one holds all above.
# All rules share one cutoff, so a step must be about as suspect in each: step 100 is one symbol in
# ten words, ten letters a word, three words in ten in capitals, three lines in ten repeated, or two
# words in ten.
RULES = {
    "symbols": ("n_symbols", "n_words", 1000),
    "capitals": ("n_capital_words", "n_words", 333),
    "word_length": ("word_chars", "n_words", 10),
    "repeated_lines": ("n_dup_lines", "n_lines", 333),
    "repeated_words": ("n_repeat_words", "n_words", 500),
}
STEPS = 1000

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capital_words", "n_lines")


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Words that lie in a window of `window` words found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = reach = 0
    for start, found in enumerate(windows):
        if counts[found] > 1:
            covered += start + window - max(reach, start)
            reach = start + window
    return covered


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of STATISTICS for one whole text; all zero for a null or empty one."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(len(w) > 1 and w.isupper() for w in words),
        len(lines),
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def statistics(texts: pa.Array) -> pa.Array:
    """`text_statistics` as a column."""
    rows = [text_statistics(t.as_py()) for t in texts]
    columns = zip(*rows) if rows else ([] for _ in STATISTICS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(STATISTICS))


def base_failed() -> Column:
    """Too short to judge, or mostly repetition."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def step_of(rule: str) -> Column:
    """The step, 0 to STEPS, on which a document's measure for `rule` lies."""
    top, bottom, scale = RULES[rule]
    return F.least(F.lit(STEPS), F.floor(scale * F.col(top) / F.greatest(F.col(bottom), F.lit(1)))).cast("int")


def worst_step() -> Column:
    """The highest step that any rule gives a document."""
    return F.greatest(*map(step_of, RULES))


def stratum(languages: Iterable[str]) -> Column:
    """The document's language if it is one of `languages`, else 'other'."""
    return F.when(F.col("lang").isin(*languages), F.col("lang")).otherwise("other")


def at_most(rejected: int, good: int, limit: float) -> float:
    """Exact binomial chance of at most `rejected` of `good` documents if each is rejected at rate `limit`."""
    if rejected >= good:
        return 1.0
    k = np.arange(rejected + 1)
    logs = np.array([math.lgamma(good + 1) - math.lgamma(i + 1) - math.lgamma(good - i + 1) for i in k])
    return float(min(1.0, np.exp(logs + k * math.log(limit) + (good - k) * math.log1p(-limit)).sum()))


def choose_cutoff(good: dict[int, int], bad: dict[int, int], limit: float, error: float) -> int | None:
    """The highest step that a document may have and still be kept, or None for no rule.

    `good` and `bad` count labelled documents by step. Cutoffs are tested from the most lenient one
    on, and testing stops at the first that can't be shown (at error `error`) to reject less than
    `limit` of good documents; so testing many of them needs no further correction. Of those that
    pass, the one that best separates bad from good documents is taken, the most lenient of equals.
    """
    n_good, n_bad = sum(good.values()), sum(bad.values())
    provable = bisect_right(range(int(limit * n_good) + 1), error, key=lambda k: at_most(k, n_good, limit))
    rejected = caught = 0
    best, cutoff = 0.0, None
    for step in range(STEPS, 0, -1):
        rejected += good.get(step, 0)
        caught += bad.get(step, 0)
        if rejected >= provable:
            break
        gain = caught / max(n_bad, 1) - rejected / max(n_good, 1)
        if gain > best:
            best, cutoff = gain, step - 1
    return cutoff


def learn_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    *,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    languages: tuple[str, ...] = LANGUAGES,
) -> dict[str, int]:
    """Cutoffs by stratum that, with `confidence`, reject at most `max_false_rejection` of its good documents.

    All labelled documents take part (`labels`: doc_id, quality 1 for good and 0 for bad; nulls are
    ignored). They reach the driver as counts by stratum and step, whose number is fixed. A cutoff
    holds for all rules at once, so the limit bounds what they reject together. The error is shared
    out among the strata (Bonferroni), so that the guarantee holds for every one of them at once. A
    stratum with too few good documents to prove anything, fewer than 90 by default, gets no cutoff.
    """
    counts = (
        measured.filter(~base_failed())
        .select("doc_id", stratum(languages).alias("stratum"), worst_step().alias("step"))
        .join(labels.filter("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
        .groupBy("stratum", "step", "quality")
        .count()
        .collect()
    )
    histograms: dict = defaultdict(lambda: ({}, {}))
    for r in counts:
        histograms[r["stratum"]][r["quality"]][r["step"]] = r["count"]
    error = (1 - confidence) / (len(languages) + 1)
    cutoffs = {group: choose_cutoff(good, bad, max_false_rejection, error) for group, (bad, good) in histograms.items()}
    return {group: cutoff for group, cutoff in cutoffs.items() if cutoff is not None}


def verdict(cutoffs: dict[str, int], languages: tuple[str, ...] = LANGUAGES) -> Column:
    """True for a document that passes the base rules and the cutoff of its stratum."""
    kept = ~base_failed()
    for group, cutoff in sorted(cutoffs.items()):
        kept = kept & ((stratum(languages) != group) | (worst_step() <= cutoff))
    return kept


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang and the STATISTICS of every whole text."""
    return docs.select("doc_id", "lang", statistics("text").alias("s")).select("doc_id", "lang", "s.*")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without the documents that the rules reject, columns unchanged.

    Null and empty texts fail the base rules. Repeated rows are judged alike.
    """
    measured = freeze(docs.select(F.struct("*").alias("doc"), "doc_id", "lang", statistics("text").alias("s")).select("doc", "doc_id", "lang", "s.*"))
    cutoffs = learn_cutoffs(measured, labels)
    return measured.filter(verdict(cutoffs)).select("doc.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of all documents and whether the rules keep them."""
    measured = freeze(measure(table(spark, folder, "documents")))
    cutoffs = learn_cutoffs(measured, table(spark, folder, "labels"))
    return measured.select(
        "doc_id", *STATISTICS[:5], base_failed().alias("base_failed"), verdict(cutoffs).alias("kept"), *STATISTICS[5:]
    )
