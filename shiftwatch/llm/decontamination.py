"""Documents that contain benchmark questions, also with other numbers, names or units."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .common import WORD, freeze, table
from .key_filter import KeyFilter

WINDOW = 5
MIN_SHARE = 0.8

NUMBER = re.compile(r"[$€£#]?[+-]?\d[\d.,:/]*%?")
# Units of measure that count as such after a number.
UNITS = set(
    "mm cm m km mg g kg t ml l s sec secs min mins h hr hrs ms in ft yd mi oz lb lbs gal mph kph "
    "inch inches foot feet yard yards mile miles ounce ounces pound pounds gallon gallons "
    "meter meters metre metres kilometer kilometers gram grams kilogram kilograms liter liters litre litres "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros percent degrees".split()
)
EDGES = ".,;:!?\"'()[]{}«»“”‘’…"
CAPITAL, NUMERIC, UNIT, SENTENCE_END = 1, 2, 4, 8
PLACEHOLDERS = {"number": 1, "unit": 2, "name": 3}


class Templates:
    """Texts as templates: numbers, units after numbers, and names give way to typed placeholders.

    A name is a capitalised word within a sentence. Other words are compared in lower case and
    without the punctuation around them.
    """

    def __init__(self, window: int = WINDOW) -> None:
        self.window = window
        self.known: dict[str, tuple[int, int]] = {}

    def classify(self, word: str) -> tuple[int, int]:
        """Hash of a word as it stands in a template, and what it may be."""
        core = word.strip(EDGES)
        kind = SENTENCE_END if word.rstrip("\"')»”’")[-1:] in (".", "!", "?", ":") else 0
        if NUMBER.fullmatch(core):
            kind |= NUMERIC
        elif core.lower() in UNITS:
            kind |= UNIT
        if core[:1].isupper():
            kind |= CAPITAL
        return xxh64_intdigest(core.lower(), 1), kind

    def windows(self, text: str | None) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The text's words, a placeholder number (or 0) for each, and the hash of each template window."""
        words = WORD.findall(text or "")
        if len(self.known) > 500_000:
            self.known.clear()
        for w in set(words).difference(self.known):
            self.known[w] = self.classify(w)
        if len(words) < self.window:
            return words, np.zeros(len(words), dtype="uint8"), np.empty(0, dtype="uint64")
        pairs = [self.known[w] for w in words]
        hashes, kinds = np.array([p[0] for p in pairs], dtype="uint64"), np.array([p[1] for p in pairs], dtype="uint8")
        before = np.concatenate([[SENTENCE_END], kinds[:-1]])
        slots = np.where(kinds & CAPITAL & (before & SENTENCE_END == 0), PLACEHOLDERS["name"], 0)
        slots = np.where((kinds & UNIT > 0) & (before & NUMERIC > 0), PLACEHOLDERS["unit"], slots)
        slots = np.where(kinds & NUMERIC, PLACEHOLDERS["number"], slots)
        hashes = np.where(slots > 0, slots.astype("uint64"), hashes)
        count = len(words) - self.window + 1
        mixed = np.zeros(count, dtype="uint64")
        for i in range(self.window):
            mixed = (mixed ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return words, slots, mixed


def template_windows(texts: DataFrame, window: int = WINDOW, only: KeyFilter | None = None) -> DataFrame:
    """One row for each template window of `texts` (id, text): id, place, hash and the words in its slots.

    With `only`, windows that this filter rules out are left out.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(window)
        for batch in batches:
            rows: dict[str, list] = {"id": [], "place": [], "hash": [], "slots": []}
            for i, text in zip(batch["id"].to_pylist(), batch["text"]):
                words, slots, hashes = templates.windows(text.as_py())
                kept = np.flatnonzero(only.may_hold(hashes)) if only else np.arange(len(hashes))
                for at in kept.tolist():
                    rows["id"].append(i)
                    rows["place"].append(at)
                    rows["slots"].append([words[k].strip(EDGES) for k in range(at, at + window) if slots[k]])
                rows["hash"] += hashes[kept].view("int64").tolist()
            yield pa.RecordBatch.from_pydict(rows, pa.schema([("id", pa.int64()), ("place", pa.int32()), ("hash", pa.int64()), ("slots", pa.list_(pa.string()))]))

    return texts.mapInArrow(split, "id long, place int, hash long, slots array<string>")


def consistent_windows(matches: list[dict]) -> tuple[int, bool]:
    """How many windows of a question a document matches with one value for each slot value, and whether any value differs.

    `matches` pairs windows: the question's `place` and slots `asked`, the document's slots `found`.
    A word of the question stands for the word that most often takes its place in the document; a
    pair of windows that says otherwise doesn't count.
    """
    votes: dict[str, Counter] = defaultdict(Counter)
    for m in matches:
        for asked, found in zip(m["asked"], m["found"]):
            votes[asked][found] += 1
    # Of equally frequent words, the question's own comes first, then the alphabet.
    stands_for = {a: min(v, key=lambda x: (-v[x], x != a, x)) for a, v in votes.items()}
    places = {m["place"] for m in matches if all(stands_for[a] == f for a, f in zip(m["asked"], m["found"]))}
    return len(places), any(a != f for a, f in stands_for.items())


def best_occurrence(matches: list[dict], words: int) -> tuple[int, bool]:
    """`consistent_windows` of the place in a document that holds most of a question of `words` words.

    `matches` also have `at`, the place of the document's window. Windows of one occurrence lie about
    as far from their places in the question, give or take half its length for words put in or left
    out; so each occurrence may have values of its own. A question in pieces far apart counts as one
    occurrence too. Of equally good ones, one with the question's own values comes first.
    """
    found = [consistent_windows(list({(m["place"], *m["found"]): m for m in matches}.values()))]
    matches = sorted(matches, key=lambda m: m["at"] - m["place"])
    offsets = [m["at"] - m["place"] for m in matches]
    most = found[0][0]
    for first, offset in enumerate(offsets):
        if first and offsets[first - 1] == offset:
            continue
        for reach in (0, words // 2):
            near = matches[first : bisect_right(offsets, offset + reach)]
            if len({m["place"] for m in near}) >= most:
                found.append(consistent_windows(near))
                most = max(most, found[-1][0])
    return max(found, key=lambda x: (x[0], not x[1]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark question that it contains.

    Both are cut into windows of `window` template words and joined on the windows' hash; a filter of
    fixed size spares the shuffle all windows of documents that no question has. A question counts as
    contained if at least `min_share` of its windows are found with consistent slots in one occurrence.
    Returns doc_id, item_id, and of the best occurrence share, and changed, true if its slots hold other
    values than the question's.

    Questions with fewer words than a window, null texts and rows without doc_id match nothing.
    Repeated questions and documents count once.
    """
    items = benchmark.select("item_id", "text").distinct().select(F.xxhash64("item_id", "text").alias("id"), "item_id", "text")
    asked = freeze(template_windows(items.select("id", "text"), window))
    sizes = asked.groupBy("id").agg(F.count("*").alias("windows"))
    found = template_windows(
        docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text"), window, KeyFilter(asked.select(F.col("hash").alias("key")))
    )
    pairs = found.select(F.col("id").alias("doc_id"), F.col("place").alias("at"), "hash", F.col("slots").alias("found")).join(
        asked.join(sizes, "id").select("id", "windows", "place", "hash", F.col("slots").alias("asked")), "hash"
    )

    @F.arrow_udf("struct<matched:int,changed:boolean>")
    def judge(lists: pa.Array, windows: pa.Array) -> pa.Array:
        results = [best_occurrence(x, n + window - 1) for x, n in zip(lists.to_pylist(), windows.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in results], pa.int32()), pa.array([r[1] for r in results], pa.bool_())], ["matched", "changed"])

    # A document's own matches with one question, if they are enough whatever their slots hold.
    matches = pairs.groupBy("doc_id", "id", "windows").agg(F.collect_set(F.struct("place", "at", "asked", "found")).alias("m"))
    matches = matches.filter(F.size(F.array_distinct("m.place")) / F.col("windows") >= min_share)
    judged = matches.select("doc_id", "id", "windows", judge("m", "windows").alias("j"))
    share = (F.col("j.matched") / F.col("windows")).alias("share")
    leaks = judged.select("doc_id", "id", share, "j.changed").filter(F.col("share") >= min_share)
    return leaks.join(items.select("id", "item_id"), "id").select("doc_id", "item_id", "share", "changed")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that contain a benchmark question; columns unchanged.

    Rows without a doc_id stay. Rows that share a doc_id but not the text are judged each for itself.
    """
    own = F.when(docs["doc_id"].isNotNull(), F.xxhash64(docs["doc_id"], docs["text"]))
    leaked = find_leaks(docs.select(own.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leaked"))
    return docs.join(leaked, own == leaked["leaked"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs of a document and a benchmark question that it gives away."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
