"""From raw documents to tokens: each stage works on all that the one before it kept.

Filtering stages return the columns of ``documents``; rows keep the values they
came with, but for the text that line deduplication shortens. Tables without
rows pass through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoslab.llm import byte_bpe, decontamination, language_id, line_dedup, near_duplicates
from cosmoslab.llm.common import read_table, stored

# A cosine that a text reaches with any language by chance: three standard deviations.
CHANCE = 3 / language_id.DIMENSIONS ** 0.5


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages that their labels teach; null texts and texts without letters go."""
    languages = language_id.prototypes(docs)
    found = language_id.identify(docs.select(F.struct("*").alias("document"), "text"), languages)
    return found.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") > CHANCE)).select("document.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document holds; no document goes."""
    return line_dedup.without_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    kept = near_duplicates.near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select(F.col("doc_id").alias("_found")), F.col("doc_id") == F.col("_found"), "left_anti")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the offsets that decoding uses."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language_id", with_language),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("byte_bpe", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored below the shared checkpoint folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
