"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage takes what its predecessor wrote. The first four return the columns of `documents`, the
last one the token ids of every document that is left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shiftwatch.llm.bpe import encode_and_check, read_vocabulary
from shiftwatch.llm.common import remove_table, shared_folder, table
from shiftwatch.llm.decontamination import drop_leaks
from shiftwatch.llm.line_dedup import drop_repeated_lines
from shiftwatch.llm.quality_rules import keep_good_documents
from shiftwatch.llm.simhash import drop_near_duplicates


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts don't; repeated rows are judged alike."""
    return keep_good_documents(docs, table(spark, folder, "labels"))


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that an earlier one has. Rows that repeat a doc_id take nothing from each other."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, and all rows without a doc_id."""
    return drop_near_duplicates(docs)


def leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark questions in them. Null and empty texts have none."""
    return drop_leaks(docs, table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its token ids and whether they decode to its text (`exact`). A null text has no tokens."""
    return docs.select("doc_id", "lang", "source", encode_and_check("text", read_vocabulary()).alias("t")).select("doc_id", "lang", "source", "t.*")


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents`, writing each one's result to the shared folder.

    Only the last result stays there. Empty tables pass through all stages.
    """
    target = f"{shared_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
        if number:
            remove_table(spark, f"{target}/{number - 1}")
    return docs
