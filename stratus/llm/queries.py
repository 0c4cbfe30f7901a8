"""The text operators applied to the tables of a data folder, with production parameters.

Every function takes a session and a folder with ``documents``, ``labels``, ``pages``, ``benchmark`` and
``embeddings`` as Parquet. Tokenizer files are found by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import (
    clustering,
    compression_quality,
    decontamination,
    language,
    mixing,
    near_duplicates,
    quality_rules,
    simhash,
    surrogates,
    token_files,
    toxicity,
    warc,
    whitening,
)
from stratus.llm.linear_models import remainder

#: Documents scored at or above this are taken for good.
QUALITY_THRESHOLD = 0.3
#: Documents that share so many percent of their shingles are grouped.
GROUP_PERCENT = 85
#: The id that ends each document in token files.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _table(spark, folder, "labels").select("doc_id", F.col(name).alias("label"))


def judge_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of every document with the verdicts of the base and the strict policy."""
    return quality_rules.quality_verdicts(_table(spark, folder, "documents"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as binary token files and returns where each one lies, with a checksum."""
    return token_digests(spark, _table(spark, folder, "documents"))


def token_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Token files of the given documents, read back: doc_id, start, n_tokens and ids_crc32."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_tokens(token_files.write_tokens(spark, docs, tokenizer, END_ID), digest=True)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as web archives and returns what the archives hold of each."""
    return warc.page_archive(spark, _table(spark, folder, "pages"))


def grade_toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    model = toxicity.fit_toxicity(spark, _table(spark, folder, "documents"), _labels(spark, folder, "toxic"))
    return toxicity.grade_toxicity(model, _table(spark, folder, "documents"))


def quality_model(spark: SparkSession, folder: str) -> compression_quality.QualityModel:
    """Learned from the labelled documents that are not held out."""
    labels = _labels(spark, folder, "quality").where(remainder("doc_id", 5) != 0)
    return compression_quality.fit_quality(_table(spark, folder, "documents"), labels)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is good, judged by compression; a fifth of the labels is held out."""
    score = compression_quality.quality_score(quality_model(spark, folder), F.col("text"))
    scored = _table(spark, folder, "documents").select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the known languages is held out from learning."""
    docs = _table(spark, folder, "documents")
    model = language.fit_language(docs.where(remainder("doc_id", 4) != 2))
    found = language.predict_language(model, docs)
    return found.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in place of personal data and secrets.

    The key comes from the environment variable SURROGATE_KEY, which has to be set.
    """
    if not (key := os.environ.get("SURROGATE_KEY")):
        raise ValueError("set SURROGATE_KEY to the secret key of the surrogates")
    return surrogates.replace_entities(spark, _table(spark, folder, "documents"), key)


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item that they hold."""
    return decontamination.contaminated(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates.near_duplicates(spark, _table(spark, folder, "documents"), GROUP_PERCENT)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document so that sources reach their target shares."""
    return mixing.mix(spark, _table(spark, folder, "documents"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with how tight the clusters are and a checksum of each one's centroid."""
    clusters = clustering.cluster_vectors(spark, _table(spark, folder, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in clusters.centroids.tolist()]
    return clustering.cluster_inertia(clusters).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.get(F.array(*map(F.lit, digests)).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"),
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened components of every embedding."""
    whitened = whitening.whiten_vectors(spark, _table(spark, folder, "embeddings"))
    # Null where the exact figure exceeds a long.
    return whitened.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("long"))


def group_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with near fingerprints that every document belongs to."""
    groups = simhash.simhash_groups(spark, _table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
