"""A quality classifier: gradient-boosted trees on histograms of document statistics."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import WORD, freeze, table

FEATURES = (
    "log_words",
    "word_length",
    "capital_words",
    "symbol_share",
    "mark_share",
    "digit_share",
    "pipe_words",
    "distinct_words",
    "top_word",
    "words_per_line",
    "repeated_lines",
    "sentence_ends",
)


def describe(text: str | None) -> list[float]:
    """The values of FEATURES for one whole text; all zero where it has no word."""
    words = WORD.findall(text or "")
    if not words:
        return [0.0] * len(FEATURES)
    n, chars = len(words), sum(map(len, words))
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    share = lambda characters: sum(map(text.count, characters)) / chars
    return [
        float(np.log1p(n)),
        chars / n,
        sum(len(w) > 1 and w.isupper() for w in words) / n,
        share("#*$%&<>@^~="),
        share("!?"),
        share("0123456789"),
        counts["|"] / n,
        len(counts) / n,
        max(counts.values()) / n,
        n / max(len(lines), 1),
        1 - len(set(lines)) / max(len(lines), 1),
        share(".") * chars / n,
    ]


@F.arrow_udf(T.ArrayType(T.FloatType()))
def features(texts: pa.Array) -> pa.Array:
    """`describe` as a column."""
    return pa.array([describe(t.as_py()) for t in texts], pa.list_(pa.float32()))


@dataclass
class Forest:
    """Complete binary trees in flat arrays: node i of a tree has children 2i + 1 and 2i + 2.

    A row goes right where its feature is above the node's threshold; leaves hold log-odds.
    """

    feature: np.ndarray  # tree, inner node
    threshold: np.ndarray  # tree, inner node
    leaf: np.ndarray  # tree, leaf
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of `x`, stepping all rows down all trees at once."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(int(np.log2(self.leaf.shape[1]))):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        total = self.bias + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, *, trees: int = 40, depth: int = 3, bins: int = 64, rate: float = 0.2, ridge: float = 1.0) -> Forest:
    """Boost `trees` trees of `depth` levels on rows `x` with labels `y`, log loss.

    Features are cut into `bins` quantiles once. At each level, gradient sums by node, feature and
    bin give every node's best split. Without rows the score is 0.5 for all.
    """
    bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(y) else np.zeros(1) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], axis=1)
    inner = 2**depth - 1
    feature, threshold = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf, dtype=np.float32)
    leaf = np.zeros((trees, inner + 1))
    margin = np.full(len(y), bias)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        gradient, weight = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f in range(x.shape[1]):
                cell = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(cell, v, width * bins).reshape(width, bins).cumsum(axis=1) for v in (gradient, weight))
                left = g[:, :-1] ** 2 / (h[:, :-1] + ridge)
                right = (g[:, -1:] - g[:, :-1]) ** 2 / (h[:, -1:] - h[:, :-1] + ridge)
                gain = (left + right - g[:, -1:] ** 2 / (h[:, -1:] + ridge))[:, : len(edges[f])]
                split = gain.argmax(axis=1)
                for i in np.flatnonzero(gain[np.arange(width), split] > best):
                    best[i] = gain[i, split[i]]
                    feature[t, first + i], threshold[t, first + i] = f, edges[f][split[i]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (gradient, weight))
        leaf[t] = rate * g / (h + ridge)
        margin += leaf[t, node - inner]
    return Forest(feature, threshold, leaf, bias)


def held_out() -> Column:
    """True for the fifth of documents that training never sees, chosen by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit(described: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Forest:
    """A forest trained on at most `max_rows` labelled documents that are not held out.

    If there are more, those first in a hash order of doc_id are taken. Null labels are ignored.
    """
    rows = (
        described.filter(~held_out())
        .join(labels.filter("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select("features", "quality")
        .toArrow()
    )
    x = np.array(rows["features"].to_pylist(), dtype=np.float32).reshape(-1, len(FEATURES))
    return train(x, rows["quality"].to_numpy().astype(float))


def score(column: Column | str, forest: Forest) -> Column:
    """Score from 0 to 1 of a column made by `features`; higher is better."""

    @F.arrow_udf("double")
    def scored(rows: pa.Array) -> pa.Array:
        return pa.array(forest.score(rows.flatten().to_numpy().reshape(-1, len(FEATURES))), pa.float64())

    return scored(column)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones.

    Null and empty texts get the score of a text without words.
    """
    described = freeze(table(spark, folder, "documents").select("doc_id", features("text").alias("features")))
    forest = fit(described, table(spark, folder, "labels"))
    return described.select("doc_id", held_out().alias("held_out"), score("features", forest).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )
