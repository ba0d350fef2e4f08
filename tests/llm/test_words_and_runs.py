"""Spelling variants, token counts and periodic runs against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftwatch.llm import periodic_runs, spelling, token_counts
from shiftwatch.llm.bpe import read_vocabulary

DOCS = "doc_id long, text string, word string, n long, near string, runs string"


def documents(spark, texts):
    """Documents with the given texts, numbered from 0, one without an id, and columns whose names operators use inside."""
    rows = [(i or None, t, "x", 1, "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def misspelt():
    rng = random.Random(1)
    stems = ["".join(rng.choice("abeé") for _ in range(rng.randrange(4, 9))) for _ in range(150)]
    texts = [None, "", " 12 \n", "Été ÉTÉ " * 4, "z" * 30_000, "z" * 30_000 + "-" + "z" * 29_999]
    for _ in range(60):
        words = [stems[int(150 * rng.random() ** 3)] for _ in range(120)]
        texts.append(rng.choice(" -3").join(w[: rng.randrange(len(w))].upper() + w[1:] if rng.random() < 0.2 else w for w in words))
    return texts + texts[-1:]


def expected_variants(texts, least):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= least}
    rows, forms = {}, {}
    for w, n in counts.items():
        others = [v for v in counts if abs(len(v) - len(w)) < 2 and near(v, w)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
        rows[w] = (n, len(others), counts[best] if forms[w] else None)

    def root(w):
        while forms[w]:
            w = forms[w]
        return w

    return {w: (forms[w], root(w), *row) for w, row in rows.items()}


@pytest.mark.parametrize("least", [1, 3])
def test_spelling_variants_match_all_pairs(spark, misspelt, least):
    found = spelling.spelling_variants(documents(spark, misspelt), min_times=least).collect()
    expected = expected_variants(misspelt, least)
    assert len(expected) > 100 and len(found) == len(expected)
    assert any(form and root != form for form, root, *_ in expected.values())
    assert {r["word"]: tuple(r)[1:] for r in found} == expected


def test_crowded_halves_are_split_without_losing_near_words(spark):
    names = [f"{a}{b}{c}{d}same" for a in "abc" for b in "abc" for c in "abc" for d in "abcde"]
    words = spark.createDataFrame([(w, 1) for w in names], "word string, n long")
    found = {r["word"]: {x["word"] for x in r["near"]} for r in spelling.near_words(words, block=16).collect()}
    assert found == {w: {v for v in names if near(v, w)} for w in names}


def test_no_documents_have_no_words(spark):
    assert spelling.spelling_variants(documents(spark, ["a word or two", None])).count() == 0
    assert spelling.spelling_variants(documents(spark, ["x", "y"]).limit(0)).count() == 0


def test_token_counts_equal_the_tokenizers_library(spark):
    rng = random.Random(4)
    texts = [None, "", " ", " \n\n\t x  ", "<|endoftext|>", "a<|endoftext|> <|endoftext|>b", "I'll say 'twas we're'", "a" * 5_001, "\x1c\x85  x", "漢字 और 🙂🙂"]
    texts += ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(4_000)), "the same words " * 20_000]
    texts += ["".join(rng.choice("aeiou   stn'1.\n") for _ in range(rng.randrange(200))) for _ in range(200)]
    texts += ["".join(chr(rng.randrange(1, 0xD7FF)) for _ in range(20)) for _ in range(20)]
    vocabulary = read_vocabulary()
    docs = documents(spark, texts)
    rows = token_counts.token_counts(docs.unionByName(docs.limit(5)), vocabulary).collect()
    library = Tokenizer.from_str(vocabulary)
    expected = {i or None: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert len(rows) == len(texts) + 5
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows} == expected
    assert all(r["over_limit"] == (r["n_tokens"] > 512) for r in rows)
    assert token_counts.token_counts(docs.limit(0), vocabulary).count() == 0


def test_texts_split_in_pieces_give_the_same_words():
    rng = random.Random(6)
    for _ in range(300):
        text = "".join(rng.choice("ab 's\n1'll") for _ in range(rng.randrange(300)))
        assert [w for part in token_counts.split_words(text, 7) for w in part] == token_counts.WORDS.findall(text)


def all_runs(words, least):
    """Every stretch that keeps a period, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1) if end == start else end
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_match_all_periods():
    rng = random.Random(8)
    for _ in range(1_500):
        words, size, letters = [], rng.randrange(90), rng.choice([1, 2, 3, 6])
        while len(words) < size:
            words += [rng.randrange(letters) for _ in range(rng.randrange(1, 9))] * rng.choice([1, 1, 2, 3, 5])
        for least in (2, 7, 12):
            assert periodic_runs.find_runs(np.array(words, dtype="int64"), least) == all_runs(words, least)


def test_repeats_are_described_and_left_out(spark):
    looped = " 　x one  two\tthree\n" + "one two three " * 5 + "end"
    texts = [None, "", " \n", "a b c", looped, "same " * 30_000, " ".join(map(str, range(500)))]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs.unionByName(docs.limit(2))).collect()}
    assert [tuple(x) for x in rows[4]["runs"]] == [(1, 18, 3)]
    assert rows[4]["collapsed"] == "　x one two three end"
    assert [tuple(x) for x in rows[5]["runs"]] == [(0, 30_000, 1)] and rows[5]["collapsed"] == "same"
    assert all(not rows[i]["runs"] and rows[i]["collapsed"] == " ".join((texts[i or 0] or "").split()) for i in (None, 1, 2, 3, 6))
    assert {i: r["n_words"] for i, r in rows.items()} == {i or None: len((t or "").encode().split()) for i, t in enumerate(texts)}
    digests = {r["doc_id"]: r for r in periodic_runs.run_digests(docs).collect()}
    assert tuple(digests[4])[1:6] == (1, 1, 18, 3, 6000) and digests[3]["start"] is None
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
    assert docs.select(F.count("*")).first()[0] == len(texts)
