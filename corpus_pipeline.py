"""Clean a corpus of documents for training, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
stored before the next one starts, so a lost executor costs one stage at most.
All stages but the last return the columns of ``documents``.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import decontamination, mixing, pii, quality_classifier, simhash
from spendlens.llm.queries import learnable
from spendlens.session import build_session, scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier scores at or above its cut."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(learnable())
    model = quality_classifier.fit_quality_model(docs, labels)
    return docs.where(quality_classifier.quality_score(F.col("text"), model) >= quality_classifier.CUT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mix of sources uses, with how often it does."""
    return mixing.mixed_corpus(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the result is stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
