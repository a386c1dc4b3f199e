"""Turns raw documents into packed training sequences, stage by stage.

Each stage's result is written as Parquet and read again as the next one's documents, so a
stage can be repeated or inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtally.llm.encoding import tokenizer_path
from flowtally.llm.language import keep_known_languages
from flowtally.llm.line_runs import keep_first_passages
from flowtally.llm.near_copies import drop_near_copies
from flowtally.llm.packing import pack_documents
from flowtally.llm.quality import keep_good_documents
from flowtally.llm.storage import keeping_columns, stored
from flowtally.session import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return keeping_columns(keep_good_documents, docs, "text")


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return keeping_columns(lambda rows: keep_known_languages(spark, rows), docs, "doc_id", "text", "lang")


def passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of passages from the texts."""
    return keeping_columns(keep_first_passages, docs, "doc_id", "text", "n_chars")


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keeping_columns(drop_near_copies, docs, "doc_id", "text")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [("quality", quality), ("language", language), ("passages", passages), ("near copies", near_copies),
          ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
