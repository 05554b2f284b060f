"""From raw documents to a training mix: filter, de-duplicate, decontaminate, redact, mix.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as Parquet and read
again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.decontaminate import cut_benchmark_passages
from logmill.llm.mixing import mix_sources
from logmill.llm.near_dedup import drop_near_duplicates
from logmill.llm.personal_data import redact_personal_data
from logmill.llm.quality import keep_good_documents
from logmill.sinks.staging import stage


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike their language."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return _counted(cut_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _counted(redact_personal_data(docs))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix itself: a document taken twice is there twice, as ``copy`` 1 and 2."""
    mixed = mix_sources(docs).where("times > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("personal data", personal_data),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix made from ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
