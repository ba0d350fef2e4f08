"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftwatch.llm import bpe, decontamination, line_dedup, ngram_scores, quality_rules, sharding, simhash
from shiftwatch.llm.common import WORD

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, key string"


def documents(spark, texts):
    """Documents with the given texts, numbered from 0, and columns whose names operators use inside."""
    rows = [(i, t, "en", "s", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentence(rng, words):
    return " ".join(rng.choice("alpha beta gamma delta omega sigma kappa theta zeta iota".split()) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    base = sentence(rng, 60)
    return [base, base, base.replace("alpha", "ALPHA"), None, "", " \n\t", "one", "é ü ß 漢字   x", "a " * 30_000, *(sentence(rng, 40) for _ in range(20))]


def test_shards_are_contiguous_balanced_and_gapless(spark, odd_texts):
    docs = documents(spark, odd_texts)
    docs = docs.unionByName(docs.limit(3)).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    rows = sharding.shard_by_bytes(docs, 4).collect()
    assert len(rows) == len(odd_texts) + 4
    ordered = sorted(rows, key=lambda r: (r["shard"], r["slot"]))
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in ordered]
    assert ids == sorted(ids)
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for shard in {r["shard"] for r in rows}:
        own = [r for r in ordered if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 4) <= largest
    sizes = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows if r["doc_id"] is not None}
    assert sizes == {i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in enumerate(odd_texts)}
    assert sharding.shard_by_bytes(docs.limit(0), 4).count() == 0


def test_simhash_groups_match_all_pairs(spark, odd_texts):
    rng, texts = random.Random(2), list(odd_texts)
    for _ in range(4):
        words = sentence(rng, 300).split()
        for _ in range(12):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    prints = [simhash.fingerprint_of(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert found == dict(enumerate(group))
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert kept.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert {r["doc_id"] for r in kept.collect()} == set(group)


def test_crowded_index_entries_are_split_without_losing_links(spark):
    values = spark.range(64).select(F.col("id").alias("value"))
    links = simhash.link_fingerprints(values, max_bits=4, block=8).collect()
    reached = {0}
    for _ in range(64):
        reached |= {x for a, b in links if {a, b} & reached for x in (a, b)}
    assert reached == set(range(64))
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert simhash.spanning_links(np.array([-1, 2**63 - 1], dtype="int64"), 1) == [(-1, 2**63 - 1)]


def one_word(a, b):
    if a == b or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1:
        return True
    longer, shorter = (a, b) if len(a) > len(b) else (b, a)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(9)
    pool = [sentence(rng, n).split() for n in (5, 6, 7, 8, 12, 4, 3)]
    texts = [None, "", "\n\n"]
    for _ in range(30):
        lines = []
        for _ in range(rng.randrange(1, 5)):
            words, at = list(rng.choice(pool)), rng.randrange(3)
            change = rng.randrange(6)
            if change == 1:
                words[at] = f"new{rng.randrange(3)}"
            elif change == 2:
                del words[at]
            elif change == 3:
                words.insert(at, "more")
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    seen, expected = [], {}
    for i, text in enumerate(texts):
        left = []
        for line in (text or "").split("\n"):
            words = line.split()
            if not words or not any(words == other or min(len(words), len(other)) >= 5 and one_word(words, other) for other in seen):
                left.append(line)
            if words:
                seen.append(words)
        expected[i] = None if text is None else "\n".join(left)
    found = line_dedup.drop_repeated_lines(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == expected
    assert all(r["n_chars"] == len(r["text"]) for r in found if r["text"] is not None)


def test_short_lines_go_only_if_equal(spark):
    texts = ["Read more\n\nRead less", "Read  more\n\nRead it\nEnd", "End"]
    found = line_dedup.drop_repeated_lines(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {0: texts[0], 1: "\nRead it\nEnd", 2: ""}


def test_within_one_word():
    rng = random.Random(1)
    for _ in range(3000):
        a, b = ([rng.choice("ab") for _ in range(rng.randrange(1, 6))] for _ in range(2))
        assert line_dedup.within_one_word(a, b) == one_word(a, b), (a, b)


def test_variants_of_lines_are_equal_if_the_rest_of_their_words_is():
    rng = random.Random(9)
    lines = [" ".join(rng.choice("ab") for _ in range(rng.randrange(5, 9))) for _ in range(60)]
    sizes, hashes, gaps = line_dedup.variants(lines)
    places = [(line.split(), gap) for line, size in zip(lines, sizes) for gap in range(-1, size - 1)]
    assert gaps.tolist() == [gap for _, gap in places]
    rest = [" ".join(w for i, w in enumerate(words) if i != gap) for words, gap in places]
    assert len(set(rest)) == len(set(hashes.tolist())) == len(set(zip(rest, hashes.tolist())))


def test_very_long_lines_that_differ_in_one_word(spark):
    words = [str(i) for i in range(100_000)]
    texts = [" ".join(words), " ".join([*words[:70_000], "other", *words[70_001:]]), " ".join(words[1:] + ["x", "y"])]
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "", 2: texts[2]}


def test_leaks_are_found_also_with_other_values(spark):
    rng = random.Random(3)
    question = "A train leaves Boston with 12 wagons and 40 km later Alice adds 12 more wagons so how many wagons arrive there in the end of the day"
    changed = question.replace("12", "17").replace("Alice", "Robert").replace("40", "55")
    filler = sentence(rng, 50)
    texts = [f"{filler} {question} {filler}", f"{filler}. {changed} {filler}", filler, None, "", " ".join(question.split()[:9])]
    benchmark = spark.createDataFrame([(7, question), (7, question), (8, None), (9, "too short"), (None, sentence(rng, 30))], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["changed"]) for r in found} == {(0, 7, False), (1, 7, True)}
    asked, other = ({"place": p, "asked": ["12"], "found": [f]} for p, f in ((0, "17"), (1, "12")))
    assert decontamination.consistent_windows([asked, other]) == (1, False)
    assert {r["doc_id"] for r in decontamination.drop_leaks(documents(spark, texts), benchmark).collect()} == {2, 3, 4, 5}


def test_each_occurrence_of_a_question_may_have_its_own_values(spark):
    question = "how far is the old mill from here if you walk 3 km along the river and then turn back once"
    one, other = question.replace("3 km", "9 miles"), question.replace("3 km", "10 yards")
    apart = " ".join(["filler"] * 40)
    texts = [one, other, f"{one} {other}", f"{one} {apart} {other}", f"{one} {other} {question}", question.replace(" if", f" {apart} if")]
    benchmark = spark.createDataFrame([(7, question)], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark, min_share=0.7).collect()
    shares = {r["doc_id"]: (r["share"], r["changed"]) for r in found}
    assert shares == {0: (1, True), 1: (1, True), 2: (1, True), 3: (1, True), 4: (1, False), 5: (13 / 17, False)}


def test_rows_that_share_only_their_id_are_dropped_each_for_itself(spark):
    rng = random.Random(8)
    copied, clean, asked = (sentence(rng, 60) for _ in range(3))
    docs = documents(spark, [copied, copied, clean, asked]).withColumn("doc_id", F.expr("if(doc_id = 0, 0, 1)"))
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r["text"] for r in kept.collect()) == sorted([copied, clean, asked])
    benchmark = spark.createDataFrame([(7, asked)], "item_id long, text string")
    assert sorted(r["text"] for r in decontamination.drop_leaks(docs, benchmark).collect()) == sorted([copied, copied, clean])


def test_token_ids_equal_the_librarys(spark, odd_texts):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    pieces = ["'s", "'", " ", "  ", "\n", "\t", " ", " ", "é", "ß", "漢", "🙂", "a", "Re", "ll", "1", ".", "—", "<|endoftext|>", "<|", "\x1c", "́"]
    texts = [*odd_texts, *("".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(3000))]
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = {r["doc_id"]: r for r in bpe.token_digests(documents(spark, texts), bpe.read_vocabulary()).collect()}
    for i, text in enumerate(texts):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), text
        assert rows[i]["decoded_sha256"] == hashlib.sha256(own.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_text_statistics():
    words = [f"w{i}" for i in range(10)]
    text = " ".join(words + ["x"] + words) + "\n\n#% a\n#% a\n"
    assert quality_rules.text_statistics(text)[:5] == (25, 4 * 1 + 20 * 2 + 1 + 2, 4, 1, 20)
    assert quality_rules.text_statistics(None) == (0,) * 7


def test_cutoffs_hold_the_limit_and_need_proof():
    good, bad = {1: 3000, 9: 3}, {50: 400}
    cutoff = quality_rules.choose_cutoff(good, bad, 0.01, 0.002)
    assert cutoff == 49
    assert quality_rules.choose_cutoff({1: 100}, bad, 0.01, 0.002) is None
    assert quality_rules.choose_cutoff({50: 3000}, bad, 0.01, 0.002) is None
    assert quality_rules.at_most(0, 100, 0.01) == pytest.approx(0.99**100)


def test_quality_rules_keep_good_documents(spark):
    rng = random.Random(6)
    texts = [sentence(rng, 30) for _ in range(1200)] + [sentence(rng, 30).replace(" ", " ### ") for _ in range(200)] + [None, "short"]
    labels = spark.createDataFrame([(i, int(i < 1200), 0) for i in range(1400)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    docs = documents(spark, texts)
    kept = quality_rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == set(range(1200))


def test_ninety_good_documents_of_a_language_suffice_for_a_cutoff(spark):
    rng = random.Random(7)
    junk = [sentence(rng, 30).replace(" ", " ### ") for _ in range(10)]
    docs = documents(spark, [sentence(rng, 30) for _ in range(179)] + junk + junk)
    docs = docs.withColumn("lang", F.when(F.expr("doc_id < 90 or doc_id between 179 and 188"), "de").otherwise("fr"))
    labels = docs.select("doc_id", F.expr("int(doc_id < 179)").alias("quality"))
    kept = {r["doc_id"] for r in quality_rules.keep_good_documents(docs, labels).select("doc_id").collect()}
    assert kept == {*range(179), *range(189, 199)}


def test_backoff_scores(spark):
    rows = ngram_scores.score_documents(documents(spark, ["a b a b", "a b", "a c", None, "zz"])).collect()
    found = {r["doc_id"]: (r["n_words"], r["log_score"]) for r in rows}
    assert found[3] == (0, None)
    assert found[1][0] == 2
    assert found[1][1] == pytest.approx((math.log(2 / 3) + math.log(2 / 3)) / 2)
    assert found[2][1] == pytest.approx((math.log(2 / 3) + math.log(0.4 * 0.5 / 9)) / 2)


def test_wording_scores_equal_a_direct_count(spark, odd_texts):
    texts = [*odd_texts, "alpha1 beta2", "alpha1 beta2 alpha1"]
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    words = sum((Counter(w) for w in split), Counter())
    pairs = sum((Counter(zip([None, *w], w)) for w in split), Counter())
    words[None] = sum(1 for w in split if w)
    total = sum(map(len, split))
    rows = ngram_scores.score_documents(documents(spark, texts), block_bytes=20_000).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = split[row["doc_id"]]
        own_words, own_pairs, logs = Counter(own), Counter(zip([None, *own], own)), 0.0
        own_words[None] = 1
        for pair in zip([None, *own], own):
            others = pairs[pair] - own_pairs[pair]
            rare = 0.4 * max(words[pair[1]] - own_words[pair[1]], 0.5) / total
            logs += math.log(others / (words[pair[0]] - own_words[pair[0]]) if others else rare)
        assert row["n_words"] == len(own)
        assert row["log_score"] == (pytest.approx(logs / len(own)) if own else None)
    assert ngram_scores.score_documents(documents(spark, texts).limit(0)).count() == 0



def test_words_of_many_texts_are_hashed_together():
    # Made up for the test: words of all lengths around eight bytes, a very long one, and odd characters.
    texts = ["", None, "a\x00 a", " ab\tba\n\nab ", "é\x0bé\u00a0é", "x" * 70 + " " + "x" * 71, " ".join("abcdefghij"[:n] for n in range(11)), "  "]
    hashes, sizes = ngram_scores.word_hashes([None if t is None else t.encode() for t in texts])
    words = [WORD.findall(t or "") for t in texts]
    assert sizes.tolist() == [len(found) for found in words]
    pairs = set(zip((w for found in words for w in found), hashes.tolist()))
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_texts_are_encoded_once_for_their_ids_and_their_decoded_text(spark):
    plan = bpe.token_digests(documents(spark, ["a b"]), bpe.read_vocabulary())._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"ArrowEvalPython \[ids\(", plan)) == 1 and "text(ids(" not in plan


def test_one_worker_encodes_and_decodes(spark):
    vocabulary, docs = bpe.read_vocabulary(), documents(spark, ["a b", None, "", "é'\U0001f642  x"])
    plan = bpe.token_digests(docs, vocabulary)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    both = docs.select("doc_id", bpe.encode_and_decode("text", vocabulary).alias("t")).select("doc_id", "t.*")
    apart = docs.select("doc_id", bpe.encode("text", vocabulary).alias("ids")).select("doc_id", "ids", bpe.decode("ids", vocabulary).alias("text"))
    assert sorted(both.collect()) == sorted(apart.collect())
