"""Runnable jobs of the training-data operators: each takes a session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwledger.llm import (
    centroids,
    chat_repair,
    kd_shards,
    licenses,
    ngram_trie,
    parity_join,
    pieces,
    quality,
    simhash,
    top_products,
    whitening,
    winnowing,
)

PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _id_remainder(divisor: int):
    """Splits documents by a checksum of their id, so that a document keeps its side in every run."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % divisor


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.simhash_groups(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark passages."""
    return winnowing.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece encoding and of its decoded text."""
    return pieces.piece_digests(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality.BoostedTrees:
    """The quality model, fitted without the documents held out for testing."""
    return quality.train_quality(docs, labels.where(_id_remainder(5) != 0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, and whether it was held out of the training."""
    docs = _table(spark, folder, "documents")
    model = fit_quality(docs, _table(spark, folder, "labels"))
    return docs.select(
        "doc_id", (_id_remainder(5) == 0).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= quality.KEEP_SCORE).cast("int"))


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest integer inner product for every fiftieth vector."""
    return top_products.top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return kd_shards.shard_documents(_table(spark, folder, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.license_scan(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model trained without the held-out seventh."""
    docs = _table(spark, folder, "documents")
    held_out = _id_remainder(7) == 2
    scores = ngram_trie.score_documents(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repaired_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with their roles in a legal order, rendered turn by turn."""
    return chat_repair.repair_roles(_table(spark, folder, "conversations"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each embedding after three rounds from sixteen starting centroids."""
    return centroids.cluster_vectors(_table(spark, folder, "embeddings"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the sixteen principal components, scaled to variance one."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word sequences."""
    groups = parity_join.similar_groups(_table(spark, folder, "documents"), n=3, percent=90)
    return groups.withColumnRenamed("n_ngrams", "n_shingles")
