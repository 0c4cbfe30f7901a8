"""Landed API responses: the poller lands one record per request; jobs read them back here."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.schemas import RESPONSE_SCHEMA


def read_responses(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed responses with the declared schema; nothing is parsed, trimmed or dropped.

    ``fmt`` is the landing format (``parquet`` or ``json`` lines). As a stream, new files in
    ``path`` are picked up in arrival order, at most ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(RESPONSE_SCHEMA).format(fmt).option("recursiveFileLookup", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(*RESPONSE_SCHEMA.fieldNames())
