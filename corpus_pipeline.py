"""Prepares the ``documents`` table for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  ``run`` writes every
stage's result as Parquet to the checkpoint folder and hands it to the next.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synthgrid.config import reliable_checkpoint
from synthgrid.llm import language, line_dedup, mixing, packing, simhash
from synthgrid.llm.names import spare_name


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in which no language can be told, as they hold no letters, and fills in missing languages."""
    found = spare_name(docs, "language")
    named = language.with_language(docs, docs, found).where(F.col(f"{found}.lang_pred") != language.UNKNOWN)
    return named.withColumn("lang", F.coalesce("lang", f"{found}.lang_pred")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops long lines that five or more documents share, and keeps ``n_chars`` true."""
    kept = line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return kept.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draws documents so that sources, languages and topics get their target weights."""
    drawn = spare_name(docs, "mix")
    return mixing.mix(docs, into=drawn).where(f"{drawn}.sampled").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("source_mixing", mixed),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(posixpath.join(tables_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, tables_dir))
    return docs
