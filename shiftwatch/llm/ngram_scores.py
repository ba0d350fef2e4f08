"""How usual the wording of each document is, by a stupid-backoff bigram model of all the others.

Documents are scored in blocks. A block asks for the counts of its distinct n-grams, split by ranges
of their hashes; each range adds up what all blocks ask for and answers in the order of the question.
So an n-gram travels once per block however many documents have it, and answers are bare counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .common import table

BACKOFF = 0.4
# Bytes of text that are scored together.
BLOCK_BYTES = 16 << 20
# Stand for the n-gram without words, which occurs once per word, and for the start of a text.
ANY, START = np.uint64(0), np.uint64(1)
# Bytes of a word that are hashed for all words at once; longer ones are hashed one by one.
SHORT = 64


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each pair of 64-bit values; their order counts."""
    both = (first * np.uint64(0x9E3779B97F4A7C15) ^ second) * np.uint64(0xC2B2AE3D27D4EB4F)
    return both ^ both >> np.uint64(32)


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, one after another, and how many words each text has."""
    texts = [text or b"" for text in texts]
    # Spaces keep words of neighbouring texts apart, and let eight bytes be read from any place in a word.
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, "uint8")
    edges = np.flatnonzero(np.diff((data == 0x20) | (data - np.uint8(9) < 5))) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = lengths.astype("uint64")
    left = np.flatnonzero(lengths <= SHORT)
    for done in range(0, SHORT, 8):
        left = left[lengths[left] > done]
        unused = 8 * np.maximum(done + 8 - lengths[left], 0).astype("uint64")
        hashes[left] = mixed(hashes[left], eights[starts[left] + done] << unused)
    for i in np.flatnonzero(lengths > SHORT):
        hashes[i] = xxh64_intdigest(joined[starts[i] : starts[i] + lengths[i]])
    ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def ngrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams of some whole texts (each word, each word with the one before, the start
    of each text with words), which text each word is in, and how many words each text has."""
    word, sizes = word_hashes(texts.cast(pa.large_binary()).to_pylist())
    text = np.repeat(np.arange(len(sizes)), sizes)
    first = np.diff(text, prepend=-1) > 0
    pair = mixed(np.where(first, START, np.roll(word, 1)), word)
    return np.concatenate([word, pair, np.full(first.sum(), START)]), text, sizes


def counted(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of some whole texts as ascending hashes, and how often each occurs."""
    found, text, _ = ngrams(texts)
    keys, times = np.unique(found, return_counts=True, sorted=True)
    return np.concatenate([[ANY], keys]), np.concatenate([[len(text)], times])


class Block:
    """The n-grams of some whole texts: `keys`, as `counted` gives them, and where each word's own are."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        found, self.text, self.sizes = ngrams(texts)
        words = len(self.text)
        # Only the distinct ones are sorted, which takes half as long as `np.unique` with places.
        places, keys = pd.factorize(found)
        order = np.argsort(keys)
        rank = np.empty(len(order), dtype="int64")
        rank[order] = np.arange(len(order))
        places = rank[places]
        self.keys = np.concatenate([[ANY], keys[order]])
        self.word, self.pair = places[:words] + 1, places[words : 2 * words] + 1
        self.first = first = np.diff(self.text, prepend=-1) > 0
        self.before = np.where(first, places[-1] + 1 if len(places) else 0, np.roll(self.word, 1))

    def own(self, places: np.ndarray) -> np.ndarray:
        """For the n-gram of each word, how often the word's own text has it."""
        _, at, times = np.unique(self.text * len(self.keys) + places, return_inverse=True, return_counts=True)
        return times[at]

    def scores(self, totals: np.ndarray, backoff: float) -> np.ndarray:
        """Mean log score of each text, given the corpus count of each of `keys`; NaN for texts without words."""
        own_word = self.own(self.word)
        others = totals[self.pair] - self.own(self.pair)
        context = totals[self.before] - np.where(self.first, 1, np.roll(own_word, 1))
        unseen = backoff * np.maximum(totals[self.word] - own_word, 0.5) / totals[0]
        logs = np.log(np.where(others > 0, others / np.maximum(context, 1), unseen))
        sums = np.bincount(self.text, logs, len(self.sizes))
        return np.where(self.sizes > 0, sums / np.maximum(self.sizes, 1), np.nan)


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """`values` cut into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values.view("int64")))


def add_up(asked: pa.Table) -> pa.Table:
    """Answers to all blocks' questions about one range of hashes: the n-grams' total counts, in the order asked."""
    keys = np.concatenate([k.values.to_numpy() for k in asked["keys"]])
    times = np.concatenate([t.values.to_numpy() for t in asked["times"]])
    _, places = np.unique(keys, return_inverse=True)
    totals = np.bincount(places, times).astype("int64")[places]
    answers = lists(totals, np.array([len(k) for k in asked["keys"]]))
    return pa.table({"block": asked["block"], "range": asked["range"], "totals": answers})


def score_documents(docs: DataFrame, backoff: float = BACKOFF, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, n_words and log_score, the mean natural logarithm of the words' backoff scores, for each row.

    Counts of n-grams come from all documents but the scored one. A word scores the share of the previous
    word's occurrences that it follows, or, where no other document has the pair, `backoff` times its own
    share of all words; a word that no other document has counts as half an occurrence. Null and empty
    texts have no words and a null score. Rows that repeat a doc_id are scored each for itself.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    width = (1 << 64) // blocks + 1

    def ask(texts: pa.Table) -> pa.Table:
        keys, times = counted(texts["text"])
        ranges, sizes = np.unique(keys // np.uint64(width) if blocks > 1 else np.zeros(len(keys), "int64"), return_counts=True)
        number = pa.array(np.full(len(ranges), texts["block"][0].as_py()))
        return pa.table({"block": number, "range": ranges.astype("int64"), "keys": lists(keys, sizes), "times": lists(times, sizes)})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(texts["text"])
        totals = np.concatenate([t.values.to_numpy() for t in answers.sort_by("range")["totals"]])
        scores = pa.array(block.scores(totals, backoff), from_pandas=True)
        return pa.table({"doc_id": texts["doc_id"], "n_words": block.sizes, "log_score": scores})

    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"), doc_id, "text").groupBy("block")
    asked = texts.applyInArrow(ask, "block long, range long, keys array<long>, times array<long>")
    answers = asked.groupBy("range").applyInArrow(add_up, "block long, range long, totals array<long>")
    return texts.cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id long, n_words long, log_score double")


def wording_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Backoff score of every document."""
    return score_documents(table(spark, folder, "documents"))
