"""Prepare a corpus for training: five stages from raw documents to token ids.

Each stage takes (spark, docs, source_dir) and returns a DataFrame that is written and read
again before the next stage. All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketnest.llm import byte_pairs, language_id, line_dedup, mixing, near_duplicates
from marketnest.llm.texts import documents, stored


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; the others go."""
    return language_id.keep_known_languages(docs, language_id.train_tagger(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without lines seen earlier in the corpus; documents of which nothing is left go."""
    cut = line_dedup.remove_repeated_lines(docs).where(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sources at their target weights; documents repeat where a source is short."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of each text."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_pairs.encode(docs, ranks)


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of an export."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
