"""The whole pipeline over a small made-up corpus with odd rows."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from shiftwatch.llm.bpe import decode, read_vocabulary

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, lines):
    words = "river window garden letter morning quiet paper silver market teacher bridge winter".split()
    return "\n".join(" ".join(rng.choice(words) + rng.choice(["", "s", "ed"]) for _ in range(9)) for _ in range(lines))


def written(spark, scratch, name, rows):
    folder = os.path.join(scratch, name)
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    question = "If a train covers 120 km in 3 hours and then waits for 20 minutes how far does it get in 5 hours"
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, question


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch):
    rng = random.Random(3)
    texts = {i: prose(rng, 12) for i in range(1, 8)}
    folder, question = written(spark, scratch, "pipeline-empty", [])
    assert corpus_pipeline.run(spark, folder).count() == 0
    texts |= {20: texts[3], 21: None, 22: "", 23: "same " * 100, 24: f"{prose(rng, 6)}\n{question}\n{prose(rng, 6)}"}
    rows = [(i, t, None if i == 2 else "en", None, None) for i, t in texts.items()]
    folder, _ = written(spark, scratch, "pipeline-odd", rows)
    result = corpus_pipeline.run(spark, folder)
    found = {r["doc_id"]: r for r in result.select("doc_id", "exact", decode("ids", read_vocabulary()).alias("text")).collect()}
    # The copy keeps its place as an empty document, since line removal drops text and not rows.
    assert {i for i, r in found.items() if r["text"]} == set(range(1, 8))
    assert set(found) <= {*range(1, 8), 20}
    assert all(found[i]["text"] == texts[i] for i in range(1, 8)) and all(r["exact"] for r in found.values())
