"""The text operators over a folder of ``<table>.parquet`` tables, with production parameters."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synthgrid.config import reliable_checkpoint
from synthgrid.llm import (
    alignment,
    edit_fingerprint,
    language,
    line_dedup,
    lm_scoring,
    mixing,
    packing,
    private_data,
    private_examples,
    quality,
    repeats,
    simhash,
    vector_search,
    whitening,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that five or more documents share, removed from all but the last holder."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints chain within two bits."""
    docs = _table(spark, tables_dir, "documents")
    return simhash.near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def long_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 400-byte passages that occur more than once in the corpus."""
    docs = _table(spark, tables_dir, "documents")
    return repeats.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from the documents that are not held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language.held_out(F.col("doc_id")))
    return language.with_language(docs, docs.where("not held_out")).select(
        "doc_id", "held_out", "language.lang_pred", "language.score"
    )


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, learned from labelled documents that are not held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    docs = docs.withColumn("held_out", language.held_out(F.col("doc_id")))
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    machine = quality.learn(docs.where("not held_out"), labels)
    return quality.with_quality(docs, machine).select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )


def lm_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's pseudo-log-likelihood under a network trained on all documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return lm_scoring.with_likelihood(docs, lm_scoring.learn(docs), ["doc_id"]).select("doc_id", "likelihood.*")


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's raked weight, its probability to be drawn, and whether it is."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    return mixing.mix(docs).select("doc_id", "source", "lang", "mix.*")


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def vector_top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors by inner product of every hundredth vector."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def edit_fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, its likeness to the edited text and the next document, and its group of similar texts."""
    marks = reliable_checkpoint(edit_fingerprint.with_edits(_table(spark, tables_dir, "documents")))
    return edit_fingerprint.similar_groups(marks)


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whitening.whitened_embeddings(_table(spark, tables_dir, "embeddings"))


def token_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut each document, and how usual its token pairs are in the corpus.

    The vocabularies lie in the folder that the environment variable TOKENIZER_DIR names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    groups = alignment.token_groups(
        _table(spark, tables_dir, "documents"),
        posixpath.join(folder, "byte_bpe_50k.json"), posixpath.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.with_link_counts(groups.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def private_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts and places of the usual forms, and all spans that were found."""
    field = private_data.learn(private_examples.labelled_examples(spark))
    found = private_data.with_private_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"), field)
    usual = F.col("private.usual")
    counts = [private_data.count_of(usual, kind).alias(f"n_{kind}") for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(private_data.written(usual), 256).alias("base_sha256"),
                        private_data.written(F.concat(usual, "private.added")).alias("spans"))
