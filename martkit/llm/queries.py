"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import bpe, mixing
from martkit.llm import quality_rules as rules
from martkit.llm.filter_audit import audit_text_filters
from martkit.llm.neighbours import nearest_neighbours
from martkit.llm.phrase_dedup import remove_repeated_passages
from martkit.llm.quality_ranking import quality_scores
from martkit.llm.sharding import shard_plan
from martkit.llm.shingle_join import similar_texts
from martkit.llm.toxicity import toxicity_scores


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2 and 3 takes from each document."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it passes its language's and source's limits."""
    return rules.quality_rules(_table(spark, folder, "documents")).drop("n_lines")


def word_vocabulary() -> str:
    """Path of the word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the decoded text."""
    encoded = bpe.encode(_table(spark, folder, "documents"), word_vocabulary())
    return bpe.decode(encoded, word_vocabulary()).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring accuracy: a quarter, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def learnable_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Labels that are not held out, as ``doc_id`` and ``label``."""
    labels = _table(spark, folder, "labels")
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels that are not held out."""
    scores = toxicity_scores(_table(spark, folder, "documents"), learnable_labels(spark, folder, "toxic"))
    return _predictions(scores, 0.3)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from the labels that are not held out."""
    scores = quality_scores(_table(spark, folder, "documents"), learnable_labels(spark, folder, "quality"), 0.7)
    return _predictions(scores, 0.7)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document before and after removing passages that occur earlier."""
    return remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 75% of their five-word shingles."""
    return similar_texts(_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of each document among 24 equal shards, and its shard if there were one more."""
    plan = shard_plan(_table(spark, folder, "documents"), weights=[1.0] * 24)
    return plan.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def compare_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, step by step, in every order."""
    return audit_text_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
