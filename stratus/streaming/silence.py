"""Alerts for cities that stop reporting, kept current as messages arrive.

Each micro-batch compares the reports of every city with the last one before. What is kept between batches is one
row per city and the newest time of any message. An alert is stored while the silence lasts and gets its end when
the city reports again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus.operators import messages as M
from stratus.operators.partitioning import spread_small_input
from stratus.sources.keyed_store import KeyedStore
from stratus.streaming.live import DRAIN_TRIGGER, refuse_foreign_store

#: A city is silent once it has sent nothing for longer than this.
SILENT_HOURS = 2

_TIMES = {name: T.StructField(name, T.TimestampType()) for name in ("last_seen_at", "alerted_at", "resumed_at", "newest")}
_CITY = T.StructField("city", T.StringType())


def find_silences(reports: DataFrame, newest: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Gaps of more than ``hours`` between the reports (city, msg_time) of a city, or after its last one.

    newest has one row, the newest time of all messages, which may come from any city. Exactly ``hours`` is no gap.
    """
    following = F.lead("msg_time").over(Window.partitionBy("city").orderBy("msg_time"))
    due = F.col("msg_time") + F.make_interval(hours=F.lit(hours))
    gaps = reports.distinct().withColumn("resumed_at", following).join(F.broadcast(newest))
    silent = gaps.filter(F.coalesce("resumed_at", "newest") > due)
    return silent.select("city", F.col("msg_time").alias("last_seen_at"), due.alias("alerted_at"), "resumed_at")


class SilenceWatch:
    """Where the alerts and what they are found from are kept, and how a batch of messages changes them."""

    def __init__(self, location: str) -> None:
        self.alerts = KeyedStore(f"{location}/alerts", ["city", "last_seen_at"], T.StructType([_CITY, _TIMES["last_seen_at"], _TIMES["alerted_at"], _TIMES["resumed_at"]]))
        self.cities = KeyedStore(f"{location}/cities", ["city"], T.StructType([_CITY, _TIMES["last_seen_at"]]))
        self.clock = KeyedStore(f"{location}/clock", [], T.StructType([_TIMES["newest"]]))

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Takes in topic records. A batch that is repeated replaces what it wrote; the alerts are written last."""
        spark = batch.sparkSession
        refuse_foreign_store(spark, self.clock, batch_id)
        records = M.classify_messages(spread_small_input(batch))
        reports = records.filter(F.col("_outcome") == M.ACCEPTED).select(M.typed_field("city").alias("city"), "msg_time").distinct()
        reports = reports.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            newest, before = batch.select(F.col("msg_time").alias("newest")), self.clock.last_seq(spark, before=batch_id)
            if before is not None:
                newest = newest.unionByName(self.clock.load(spark, before))
            self.clock.write(newest.agg(F.max("newest").alias("newest")), batch_id, 1)
            known = self.cities.latest(spark, before=batch_id).withColumnRenamed("last_seen_at", "msg_time")
            self.cities.write(reports.groupBy("city").agg(F.max("msg_time").alias("last_seen_at")), batch_id)
            self.alerts.write(find_silences(known.unionByName(reports), self.clock.load(spark, batch_id)), batch_id)
        finally:
            reports.unpersist()


def start_silence_alerts(messages: DataFrame, watch: SilenceWatch, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts the alerts on a stream of topic records in order of ``msg_time``; a restart goes on from the checkpoint."""
    stream = messages.writeStream.foreachBatch(watch.take).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or DRAIN_TRIGGER)).start()


def read_silence_alerts(spark: SparkSession, watch: SilenceWatch) -> DataFrame:
    """All alerts as of the last finished batch; those without ``resumed_at`` go on."""
    return watch.alerts.latest(spark)
