"""Cleans a document corpus for language-model training, in stages.

Documents of low quality go, then near-duplicates, then documents that repeat
benchmark passages; the rest is encoded with a SentencePiece model. Each stage
is written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwledger.llm import jobs, pieces, quality, simhash, winnowing
from kwledger.session import new_run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = jobs.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.KEEP_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs, shingle_words=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return winnowing.drop_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's piece ids, the byte span of every piece in its text, and the digest of the decoded ids."""
    return pieces.encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
