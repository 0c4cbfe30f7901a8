"""The loader as a Structured Streaming job.

Each micro-batch goes through the same validation as the batch loader and is written as one
load named after the stream and the batch id. Progress is checkpointed; a batch that is
replayed after a failure or restart rewrites the same loads, so no accepted record is lost or
doubled. Within a run, a failed batch write is retried a few times before the query fails.
The warehouse load is written last, so an attempt that fails part way leaves no rows in it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratus.plans.jobs import LoaderOutputs, load_messages

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
DRAIN_TRIGGER = {"availableNow": True}


def stream_tag(checkpoint: str) -> str:
    """A stable name for the loads of the stream that owns ``checkpoint``."""
    return "s" + hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def batch_load_id(tag: str, batch_id: int, query_id: str | None = None) -> str:
    """The load of one micro-batch.

    The query id is stored in the checkpoint: it outlives restarts, but a new checkpoint in an old place
    gets a new one, so its first batches do not replace the loads of the earlier stream.
    """
    return "-".join([tag, *([query_id[:13]] if query_id else []), f"{int(batch_id):012d}"])


class IngestBatchWriter:
    """The ``foreachBatch`` body of the loader: validate, then write the three outputs."""

    def __init__(self, outputs: LoaderOutputs, tag: str, attempts: int = 3):
        self.outputs = outputs
        self.tag = tag
        self.attempts = max(1, attempts)

    def write_outputs(self, batch: DataFrame, load_id: str) -> None:
        load_messages(batch, self.outputs, load_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        load_id = batch_load_id(self.tag, batch_id, query_id)
        for attempt in range(1, self.attempts + 1):
            try:
                self.write_outputs(batch, load_id)
                return
            except Exception:
                if attempt == self.attempts:
                    raise


def start_ingest(
    spark: SparkSession,
    messages: DataFrame,
    outputs: LoaderOutputs,
    checkpoint: str,
    trigger: dict | None = None,
    writer: IngestBatchWriter | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Starts the loader on a stream of topic records (see ``subscribe_messages``).

    ``trigger`` bounds the batches in time (``processingTime``) or drains what is present and
    stops (``availableNow``); the record bound per batch is set on the source.
    """
    writer = writer or IngestBatchWriter(outputs, stream_tag(checkpoint))
    stream = messages.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if query_name:
        stream = stream.queryName(query_name)
    return stream.trigger(**(trigger or DEFAULT_TRIGGER)).start()
