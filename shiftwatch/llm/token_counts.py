"""Token counts of whole texts, merged for many words at once in flat arrays."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import byte_alphabet, read_vocabulary
from .common import table

# How byte-level vocabularies split text into words before any merge.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A word's length depends on two characters after its start at most, or on the one after its end.
UNSURE = 3
# Characters split at once, bytes merged at once, and words whose counts a worker remembers.
PIECE = 1 << 20
MERGED_BYTES = 1 << 20
REMEMBERED = 300_000

MAX_TOKENS = 512
NO_MERGE = np.iinfo("int64").max


def split_words(text: str, piece: int = PIECE) -> Iterator[list[str]]:
    """The words of `text` in order, in lists of about `piece` characters, cut as if it was split at once."""
    start, size = 0, piece
    while len(text) - start > size:
        words = WORDS.findall(text, start, start + size)[:-UNSURE]
        if words:
            yield words
            start, size = start + sum(map(len, words)), piece
        else:
            size *= 2
    yield WORDS.findall(text, start)


class TokenCounter:
    """Counts tokens as one byte-level BPE vocabulary in the tokenizers library's JSON format makes them."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        alphabet = byte_alphabet()
        self.symbols = np.zeros(256, dtype="int64")
        self.symbols[list(alphabet.values())] = [ids[c] for c in alphabet]
        self.base = max(ids.values()) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        pairs = np.array([ids[a] * self.base + ids[b] for a, b in merges])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.results = np.array([ids[a + b] for a, b in merges])
        # Bytes that stand side by side in no token; merges stay on one side of them.
        self.apart = np.ones((256, 256), dtype=bool)
        for token in ids:
            data = np.array([alphabet[c] for c in token if c in alphabet], dtype="uint8")
            self.apart[data[:-1], data[1:]] = False
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.known: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of symbols, NO_MERGE where there is none."""
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Number of symbols that are left of each word once no merge applies.

        Words lie one after another in one array, cut into sequences that no merge crosses. Each round
        applies in every sequence the merge of lowest rank, wherever it occurs, and then sets finished
        sequences aside. The number of rounds is that of the sequence with the most different merges.
        """
        data = np.frombuffer(b"".join(words), "uint8")
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), "int64", len(words)))
        left = np.zeros(len(words), dtype="int64")
        symbol = self.symbols[data]
        ends = np.ones(len(data), dtype=bool)  # the last symbol of a sequence
        ends[:-1] = (word[1:] != word[:-1]) | self.apart[data[:-1], data[1:]]
        rank = np.where(ends, NO_MERGE, self.rank(symbol, np.roll(symbol, -1)))
        while len(symbol):
            sizes = np.diff(np.flatnonzero(ends), prepend=-1)
            lowest = np.repeat(np.minimum.reduceat(rank, np.cumsum(sizes) - sizes), sizes)
            active = lowest < NO_MERGE
            left += np.bincount(word[~active], minlength=len(left))
            symbol, word, ends, rank, lowest = (x[active] for x in (symbol, word, ends, rank, lowest))
            # Of overlapping pairs, such as those of a a a, every second one is merged, from the left.
            hit = rank == lowest
            place = np.arange(len(hit))
            first = hit & ~np.concatenate([[False], hit[:-1]])
            hit &= (place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0
            at = np.flatnonzero(hit)
            symbol[at], ends[at] = self.results[rank[at]], ends[at + 1]
            stays = np.ones(len(hit), dtype=bool)
            stays[at + 1] = False
            symbol, word, ends, rank = (x[stays] for x in (symbol, word, ends, rank))
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = np.where(ends[changed], NO_MERGE, self.rank(symbol[changed], symbol[(changed + 1) % max(len(symbol), 1)]))
        return left

    def learn(self, words: set[str]) -> None:
        """Remember the counts of `words`."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        held, start = 0, 0
        for end, word in enumerate(new, 1):
            held += len(word)
            if held > MERGED_BYTES or end == len(new):
                self.known.update(zip(new[start:end], self.merge([w.encode() for w in new[start:end]]).tolist()))
                held, start = 0, end

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; special tokens inside a text count as one each."""
        totals, waiting, held = [0] * len(texts), [], 0

        def settle() -> None:
            self.learn({w for _, words in waiting for w in words})
            for i, words in waiting:
                totals[i] += sum(map(self.known.__getitem__, words))
            waiting.clear()

        for i, text in enumerate(texts):
            parts = self.special.split(text or "")
            totals[i] = len(parts) - 1
            for words in (words for part in parts for words in split_words(part)):
                waiting.append((i, words))
                held += len(words)
                if held > PIECE // 4:
                    settle()
                    held = 0
        settle()
        return totals


@lru_cache(maxsize=2)
def counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def n_tokens(text: Column | str, vocabulary: str) -> Column:
    """Number of tokens of a text column, without any added at its begin or end; zero for null and empty texts.

    `vocabulary` is the content of a byte-level BPE file in the tokenizers library's JSON format.
    """

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        own, found = counter(vocabulary), []
        for start in range(0, len(texts), 256):
            found += own.count(texts[start : start + 256].to_pylist())
        return pa.array(found, pa.int64())

    return counts(text)


def token_counts(docs: DataFrame, vocabulary: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `max_tokens`) of every row of `docs`.

    Null texts count as empty. Rows that repeat a doc_id are counted each for itself.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens("text", vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    return token_counts(table(spark, folder, "documents"), read_vocabulary())
