"""Prepare a training mix from raw documents: stages that each work on all that the one before has kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.llm.decontamination import without_leaks
from emporium.llm.language import known_language
from emporium.llm.mixing import mix_sources
from emporium.llm.near_duplicates import without_near_duplicates
from emporium.llm.repeats import without_repeats
from emporium.llm.tables import stored

#: Longer shingles link fewer texts, so documents with many scattered changes stay.
NEAR_DUPLICATE_SHINGLE_WORDS = 5


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return known_language(spark, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(spark, docs, NEAR_DUPLICATE_SHINGLE_WORDS)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages that occur elsewhere."""
    return without_repeats(spark, docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the mix of sources takes, with the number of words taken."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of ``documents``. Every stage's result is written, so a failure repeats one stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
