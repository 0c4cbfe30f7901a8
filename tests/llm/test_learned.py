"""Classifiers measured on labelled documents that they have not learned from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratus.llm import queries, toxicity
from stratus.llm.linear_models import remainder


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.1"


def labels(spark, folder):
    return spark.read.parquet(f"{folder}/labels.parquet").withColumn("part", remainder("doc_id", 5))


def test_toxic_texts_are_found(spark, folder):
    docs, known = spark.read.parquet(f"{folder}/documents.parquet"), labels(spark, folder)
    model = toxicity.fit_toxicity(spark, docs, known.where("part != 0").select("doc_id", F.col("toxic").alias("label")))
    graded = toxicity.grade_toxicity(model, docs).withColumnRenamed("toxic", "found").join(known.where("part = 0"), "doc_id")
    toxic, clean = graded.where("toxic = 1"), graded.where("toxic = 0")
    # Some 400 toxic texts to learn from leave a part of the words unknown.
    assert toxic.where("found").count() >= 0.8 * toxic.count()
    assert clean.where("found").count() <= 0.02 * clean.count()


def test_quality_and_language(spark, folder):
    scored = queries.score_quality(spark, folder)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    assert scored.where("held_out != (crc32(cast(cast(doc_id as string) as binary)) % 5 = 0) OR predicted != int(score >= 0.3)").count() == 0
    held_out = scored.where("held_out").join(labels(spark, folder), "doc_id")
    assert held_out.where("predicted = quality").count() >= 0.9 * held_out.count()
    told = queries.identify_languages(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL"), "doc_id")
    assert told.where("lang_pred = lang").count() >= 0.95 * told.count()
