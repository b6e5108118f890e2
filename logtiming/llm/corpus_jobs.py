"""Jobs over a folder of corpus tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logtiming.llm.decontamination import contamination
from logtiming.llm.html_text import extract_text
from logtiming.llm.jaccard_join import similar_documents
from logtiming.llm.language import fit_languages, predict_languages
from logtiming.llm.near_duplicates import near_duplicates
from logtiming.llm.packing import pack_documents
from logtiming.llm.personal_data import find_personal_data
from logtiming.llm.samples import in_fold
from logtiming.llm.toxicity import fit_toxicity, score_toxicity
from logtiming.llm.warc import archive_pages
from logtiming.session import read_table


def tokenizer_path() -> str:
    """The ranks of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    return near_duplicates(spark, read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat a benchmark item's passages, and whose."""
    return contamination(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, repeated payloads once, and list what the archives hold."""
    return archive_pages(spark, read_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language; a quarter of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", in_fold("doc_id", 4, 2))
    model = fit_languages(docs.where("not held_out"))
    return predict_languages(docs, model).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return pack_documents(spark, read_table(spark, tables_dir, "documents"), tokenizer_path(), keep_ids=False)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity; labels of a third of the documents are never learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~in_fold("doc_id", 3, 1)).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model).select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(read_table(spark, tables_dir, "pages"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of texts that share nine tenths of their three-word shingles; no link is missed."""
    return similar_documents(spark, read_table(spark, tables_dir, "documents"))
