"""The producer and the failed-poll report as Structured Streaming jobs over landed responses.

The failure report uses Spark's file sink, whose own log makes every response appear once,
across restarts too. The producer writes each micro-batch as one load of the topic and one
load of the failure table, named after the batch id, so a replayed batch replaces its own
earlier output. (On Kafka the sink delivers at least once; a replay may resend a batch.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratus.operators import responses as R
from stratus.plans.jobs import publish_readings
from stratus.sources.topic import Topic
from stratus.sources.warehouse import StoredTable
from stratus.streaming.ingest import DRAIN_TRIGGER, batch_load_id, stream_tag


def start_failure_stream(
    spark: SparkSession, responses: DataFrame, location: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Appends the failed polls of a response stream to a Parquet table at ``location``."""
    return (
        R.fetch_failures(responses)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", location)
        .outputMode("append")
        .trigger(**(trigger or DRAIN_TRIGGER))
        .start()
    )


def read_failure_stream_output(spark: SparkSession, location: str) -> DataFrame:
    """The failure table written by ``start_failure_stream`` (committed batches only)."""
    return spark.read.parquet(location)


def start_producer_stream(
    spark: SparkSession,
    responses: DataFrame,
    topic: Topic,
    failures: StoredTable,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publishes the readings of a response stream to ``topic`` and records its failed polls."""
    tag = stream_tag(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_readings(batch, topic, failures, batch_load_id(tag, batch_id))

    return (
        responses.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN_TRIGGER))
        .start()
    )
