"""Alerts for readings that were polled but did not reach the message topic in time.

Responses and messages arrive as one stream of both. What is kept between micro-batches are the readings that
may still be published in time, the messages that a later response may still match, and the newest time of
either. All of it covers about the time limit and how far apart the two sides are, however long the job runs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus.operators import messages as M
from stratus.operators.partitioning import spread_small_input
from stratus.operators.responses import flatten_responses, require_temperature
from stratus.schemas import READING_FIELDS, READING_SCHEMA, RESPONSE_SCHEMA, TOPIC_SCHEMA
from stratus.sources.keyed_store import KeyedStore
from stratus.streaming.live import DRAIN_TRIGGER, refuse_foreign_store

#: A reading is lost if no equal message was appended within so many minutes.
LIMIT_MINUTES = 30
#: How far out of order, in minutes, the rows of one side may arrive.
DISORDER_MINUTES = 60

_POLLED = T.StructType([T.StructField("fetch_id", T.LongType()), *READING_SCHEMA])
_PUBLISHED = T.StructType([*READING_SCHEMA, T.StructField("msg_time", T.TimestampType())])
_CLOCK = T.StructType([T.StructField(c, T.TimestampType()) for c in ("fetched_at", "msg_time")])


def _later(time: Column, minutes: int) -> Column:
    return time + F.make_interval(mins=F.lit(minutes))


def _due() -> Column:
    return _later(F.col("ingestion_timestamp"), LIMIT_MINUTES)


def unpublished(polled: DataFrame, published: DataFrame) -> DataFrame:
    """Polled readings without an equal message appended from their ingestion time to the limit after it.

    Readings are equal if all their fields are, NULLs included.
    """
    polled, published = polled.alias("p"), published.alias("m")
    same = F.col("m.msg_time").between(F.col("p.ingestion_timestamp"), _later(F.col("p.ingestion_timestamp"), LIMIT_MINUTES))
    for field in READING_FIELDS:
        same &= F.col(f"p.{field}").eqNullSafe(F.col(f"m.{field}"))
    return polled.join(published, same, "left_anti")


class LossWatch:
    """Where the alerts and what they are found from are kept, and how a micro-batch changes them.

    What later batches need is stored under the batch number modulo two: a batch reads what the one before
    left and replaces what the one before that did, so a batch that failed can be repeated.
    """

    def __init__(self, location: str) -> None:
        self.alerts = KeyedStore(f"{location}/alerts", ["fetch_id"], _POLLED)
        self.waiting = KeyedStore(f"{location}/waiting", ["fetch_id"], _POLLED)
        self.messages = KeyedStore(f"{location}/messages", READING_FIELDS, _PUBLISHED)
        self.clock = KeyedStore(f"{location}/clock", [], _CLOCK)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Takes in rows of ``polls_and_messages``. The clock is written last and makes the batch count."""
        spark = batch.sparkSession
        refuse_foreign_store(spark, self.clock, batch_id)
        batch = spread_small_input(batch).persist(StorageLevel.MEMORY_AND_DISK)
        polled = require_temperature(flatten_responses(batch.where("fetched_at IS NOT NULL").select(*RESPONSE_SCHEMA.fieldNames())))
        records = M.classify_messages(batch.where("msg_time IS NOT NULL").select(*TOPIC_SCHEMA.fieldNames()))
        accepted = records.where(F.col("_outcome") == M.ACCEPTED)
        published = accepted.select(*[M.typed_field(f).alias(f) for f in READING_FIELDS], "msg_time")
        times = batch.select(*_CLOCK.fieldNames())
        before = self.clock.last_seq(spark, before=batch_id)
        if before is not None:
            polled = polled.unionByName(self.waiting.load(spark, before % 2))
            published = published.unionByName(self.messages.load(spark, before % 2))
            times = times.unionByName(self.clock.load(spark, before))
        published = published.persist(StorageLevel.MEMORY_AND_DISK)
        missing = unpublished(polled, published).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            now = times.agg(*[F.max(c).alias(c) for c in _CLOCK.fieldNames()]).persist()
            newest = now.select(*[F.col(c).alias(f"_{c}") for c in _CLOCK.fieldNames()])
            # Nothing that can still arrive on the other side matches these any more.
            settled = F.coalesce(F.col("_msg_time") > _later(_due(), DISORDER_MINUTES), F.lit(False))
            passed = F.coalesce(F.col("_fetched_at") > _later(F.col("msg_time"), DISORDER_MINUTES), F.lit(False))
            timed = missing.join(F.broadcast(newest))
            self.alerts.write(timed.where(settled), batch_id)
            self.waiting.write(timed.where(~settled), batch_id % 2)
            self.messages.write(published.join(F.broadcast(newest)).where(~passed).select(*_PUBLISHED.fieldNames()).distinct(), batch_id % 2)
            self.clock.write(now, batch_id, 1)
            now.unpersist()
        finally:
            for table in (missing, published, batch):
                table.unpersist()


def polls_and_messages(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Landed responses and topic records as one stream; the columns of the other side are NULL."""
    return responses.unionByName(messages, allowMissingColumns=True)


def start_loss_alerts(responses: DataFrame, messages: DataFrame, watch: LossWatch, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts the alerts on streams of responses and topic records; a restart goes on from the checkpoint.

    Either stream may run ahead of the other. Each should be in order of its own time, to DISORDER_MINUTES.
    """
    stream = polls_and_messages(responses, messages).writeStream.foreachBatch(watch.take)
    return stream.option("checkpointLocation", checkpoint).trigger(**(trigger or DRAIN_TRIGGER)).start()


def read_loss_alerts(spark: SparkSession, watch: LossWatch) -> DataFrame:
    """Lost readings as of the last finished batch: fetch_id and the reading.

    A reading counts as lost once its time is up on either side. If the messages are behind and it turns out
    later that it was published in time, its alert ends.
    """
    last = watch.clock.last_seq(spark)
    if last is None:
        return spark.createDataFrame([], _POLLED)
    newest = watch.clock.load(spark, last).select(F.greatest("fetched_at", "msg_time").alias("_newest"))
    overdue = watch.waiting.load(spark, last % 2).join(F.broadcast(newest)).where(F.col("_newest") > _due()).drop("_newest")
    return watch.alerts.latest(spark, before=last + 1).unionByName(overdue)
