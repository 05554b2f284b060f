"""The corpus pipeline over the smallest tables: each stage's decisions show in what it returns."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logmill.llm.decontaminate import find_benchmark_passages
from logmill.sinks.staging import stage


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages(spark, test_data_dir, scale):
    data_dir = os.path.join(test_data_dir, scale)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, apply in corpus_pipeline.STAGES:
        docs = stage(apply(spark, docs, data_dir), "pipeline-test")
        assert docs.columns[:len(columns)] == columns
        sizes.append(docs.count())
        if name != "source mix":
            assert docs.columns == columns and 0 < sizes[-1] <= sizes[-2]
        if name == "benchmark passages":
            found = find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
            assert found.where(F.size("hit_words") > 0).count() == 0
        if name == "personal data":
            assert docs.where(F.col("text").rlike(r"[a-z]@[a-z]")).count() == 0
            assert docs.where(F.col("n_chars") != F.length("text")).count() == 0
    assert docs.select("doc_id", "copy").distinct().count() <= docs.count() and docs.agg(F.max("copy")).first()[0] <= 2
