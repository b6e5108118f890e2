"""Corpus cleaning from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its result is written as
Parquet and read again as the next stage's documents.  All stages but the last return the columns
that they were given.

Run it on a folder of tables with::

    python corpus_pipeline.py /path/to/tables
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtiming.llm.corpus_jobs import tokenizer_path
from logtiming.llm.decontamination import contamination
from logtiming.llm.language import UNKNOWN, fit_languages
from logtiming.llm.near_duplicates import near_duplicates
from logtiming.llm.packing import pack_documents
from logtiming.llm.personal_data import redact
from logtiming.session import read_table, run_folder

#: Words of a document that may repeat benchmark passages, as a share of all.
TOLERATED_SHARE = 0.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents in which the model finds no language, which are those without a letter.

    Null and empty texts go too.  Short texts stay, however unsure the model is of them, and so do repeated
    rows.  A missing lang is filled in.  If no document has a lang to learn from, none is rejected.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    judged = docs.withColumn("_found", model.column(F.col("text"), once=True)).where(F.col("_found.language") != UNKNOWN)
    return judged.withColumn("lang", F.coalesce("lang", "_found.language")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Rows that share an id are kept or dropped together, and repeated rows are kept once.
    """
    groups = near_duplicates(spark, docs, percent=80, bands=40)
    kept = groups.where("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that repeat passages of the benchmark; rows of one doc_id go together.

    Null and empty texts repeat nothing and stay, and so do repeated rows of clean documents.
    """
    found = contamination(spark, docs, read_table(spark, tables_dir, "benchmark"))
    leaked = found.where(F.col("n_hit") > TOLERATED_SHARE * F.col("n_words")).select("doc_id").distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["doc_id"]), "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; no row is dropped, and null and empty texts stay as they are."""
    return redact(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document with their places in sequences of 2048 tokens.

    Null and empty texts are packed as their end mark alone; repeated rows are packed each.
    """
    return pack_documents(spark, docs, tokenizer_path())


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before it wrote."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1])
