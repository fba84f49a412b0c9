"""The whole corpus pipeline on a small document table with an extra column."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from kwledger.llm import simhash, winnowing


def test_each_stage_takes_effect(spark, sf_small, tmp_path):
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf_small}/{name}.parquet")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("found", F.concat(F.lit("id "), F.col("doc_id").cast("string")))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    folder = str(tmp_path)
    kept, counts = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / f"after-{len(counts)}")
        stage(spark, kept, folder).write.parquet(path)
        after = spark.read.parquet(path)
        assert after.columns == docs.columns
        assert after.exceptAll(kept).isEmpty()
        kept = after
        counts.append(kept.count())
    assert docs.count() > counts[0] > counts[1] >= counts[2] > 0
    groups = simhash.simhash_groups(kept)
    assert groups.count() == groups.select("component_id").distinct().count()
    assert winnowing.contamination_report(kept, spark.read.parquet(f"{folder}/benchmark.parquet")).where("contaminated").isEmpty()
    encoded = corpus_pipeline.run(spark, folder)
    assert os.environ["TOKENIZER_DIR"] and {r[0] for r in encoded.select("doc_id").collect()} == {r[0] for r in kept.select("doc_id").collect()}
