"""Prepares a corpus for training: from raw documents to token files.

The stages run one after the other, each on what the one before kept. A stage takes the session, the
documents and the data folder, and returns documents with the same columns; the last one returns the
places of the documents in the token files that it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import queries
from stratus.llm.common import save
from stratus.llm.compression_quality import quality_score
from stratus.llm.decontamination import drop_contaminated
from stratus.llm.mixing import take_mix
from stratus.llm.near_duplicates import drop_near_duplicates

#: Texts that share so many percent of their shingles count as copies of each other in training.
COPY_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    score = quality_score(queries.quality_model(spark, folder), F.col("text"))
    return docs.where(score >= queries.QUALITY_THRESHOLD)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(spark, docs, COPY_PERCENT)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return drop_contaminated(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each document as often as the target shares of the sources ask for."""
    return take_mix(spark, docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the documents as token files."""
    return queries.token_digests(spark, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of a folder; the result of each is saved before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = save(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
