"""The message topic: Kafka in production, or a folder of Parquet files with the same columns.

Both forms expose the same columns (``partition``, ``offset``, ``msg_time``, ``value``), so the
loader does not care which one it reads. The folder form is what tests and single-machine
runs use; every write into it is one ``load_id=...`` sub-folder, replaced as a whole when the
same load is written again, which makes re-running a write safe.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.schemas import LOAD_COLUMN, TOPIC_SCHEMA, with_load_column

# Producer settings of the publisher: acknowledgement from all replicas, 10 retries, at most 5
# requests in flight, 45 s request timeout, metadata refreshed every 300 s.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "10",
    "kafka.max.in.flight.requests.per.connection": "5",
    "kafka.request.timeout.ms": "45000",
    "kafka.metadata.max.age.ms": "300000",
}

# Partitions of the topic.
TOPIC_PARTITIONS = 3


@dataclass
class Topic:
    """Where messages live: ``path`` for a folder topic, else ``servers`` and ``name`` for Kafka."""

    path: str | None = None
    servers: str | None = None
    name: str | None = None
    options: dict = field(default_factory=dict)
    partitions: int = TOPIC_PARTITIONS

    @property
    def is_kafka(self) -> bool:
        return self.path is None


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("value"),
    )


def subscribe_messages(
    spark: SparkSession,
    topic: Topic,
    streaming: bool = True,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    min_offsets_per_trigger: int | None = None,
    max_trigger_delay: str | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Every record of the topic from the earliest offset, bytes untouched.

    As a stream with a checkpoint, a later start continues after the last processed record;
    the per-trigger bounds cap (or, on Kafka, group) how many records one micro-batch takes.
    A topic has few partitions; on Kafka ``min_partitions`` (default: the cluster's parallelism)
    splits each batch's offset ranges so that every core parses records.
    """
    if topic.is_kafka:
        reader = spark.readStream if streaming else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
        )
        if streaming and max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        if streaming and min_offsets_per_trigger:
            reader = reader.option("minOffsetsPerTrigger", str(min_offsets_per_trigger))
        if streaming and max_trigger_delay:
            reader = reader.option("maxTriggerDelay", max_trigger_delay)
        parallelism = min_partitions or spark.sparkContext.defaultParallelism
        reader = reader.option("minPartitions", str(parallelism))
        for key, value in topic.options.items():
            reader = reader.option(key, value)
        return _kafka_columns(reader.load())
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic.path)


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A topic exported as a Parquet table of the four topic columns."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def _next_offset(spark: SparkSession, topic: Topic, exclude_load: str) -> int:
    try:
        existing = spark.read.schema(with_load_column(TOPIC_SCHEMA)).parquet(topic.path)
    except AnalysisException as e:
        # Only a topic that was never written starts at 0; after any other failure offsets could repeat.
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    row = existing.filter(F.col(LOAD_COLUMN) != exclude_load).agg(F.max("offset")).first()
    return 0 if row is None or row[0] is None else int(row[0]) + 1


def publish_messages(messages: DataFrame, topic: Topic, load_id: str) -> None:
    """Writes unkeyed messages (a ``value`` column) to the topic and waits until all are stored.

    On Kafka each task's producer flushes and waits for acknowledgement from all replicas
    before the write finishes. On a folder topic the write is one load, replaced whole when the
    same ``load_id`` is written again; partitions follow Spark partitions, and offsets continue
    after the topic's current last offset.
    """
    if topic.is_kafka:
        writer = messages.select(F.lit(None).cast("binary").alias("key"), "value").write.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", topic.servers).option("topic", topic.name)
        for key, value in {**PRODUCER_OPTIONS, **topic.options}.items():
            writer = writer.option(key, value)
        writer.save()
        return
    spark = messages.sparkSession
    base = _next_offset(spark, topic, load_id)
    rows = messages.select(
        F.pmod(F.spark_partition_id(), F.lit(topic.partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + F.lit(base)).alias("offset"),
        F.current_timestamp().alias("msg_time"),
        F.col("value"),
    )
    rows.write.mode("overwrite").parquet(f"{topic.path}/{LOAD_COLUMN}={load_id}")
