"""Analytics views kept current as readings land.

Every micro-batch aggregates its own readings to mergeable state (sums, counts, extremes) per
city, hour and condition pair, and adds that to a store under the batch id; all five views regroup
from it. A reader groups the stored states to the view's keys and applies the view's finishing step
(rounding, categories, shares of a city, the global rank). A batch needs no earlier state, so its
cost follows its own rows and not what has been stored. There is no watermark: a late row for an
old hour changes that hour's group, as in the batch view, and nothing is dropped for lateness.

The ten latest readings are kept the same way: each batch merges its own top ten with the
previous batch's stored top ten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.operators import views as V
from stratus.schemas import RAW_COLUMNS, RAW_SCHEMA
from stratus.sources.keyed_store import KeyedStore, MergedStore

DRAIN_TRIGGER = {"availableNow": True}

# Batches between snapshots of the live view store.
COMPACT_EVERY = 100


def fine_store(spark: SparkSession, location: str) -> MergedStore:
    """The store of the fine-grained view state at ``location``."""
    schema = V.aggregate_fine(spark.createDataFrame([], RAW_SCHEMA)).schema
    return MergedStore(location, list(V.FINE_KEYS), schema, V.merge_fine)


def refuse_foreign_store(spark: SparkSession, store: KeyedStore, batch_id: int) -> None:
    """Stops a stream with a new checkpoint from writing to a store that another one has filled.

    Its batches count from 0 again, and readers would prefer the old, higher ones. A first batch that is
    merely repeated finds nothing newer than itself.
    """
    if batch_id == 0 and (store.last_seq(spark) or 0) > 0:
        raise ValueError(f"{store.location} belongs to another checkpoint; a new one needs a new store")


def start_live_views(
    spark: SparkSession,
    raw_stream: DataFrame,
    store: MergedStore,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Starts the one stream that keeps all five views current."""
    readings = raw_stream.drop("ingestion_timestamp", "processing_timestamp")
    return keep_state(spark, readings, V.aggregate_fine, store, checkpoint, trigger, compact_every)


def keep_state(
    spark: SparkSession,
    rows: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    store: MergedStore,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keeps an aggregation of a stream in ``store``: each batch adds what its rows contribute.

    A repeated batch replaces its contribution. Every ``compact_every`` batches the store also writes a
    merged snapshot, so readers merge at most that many deltas.

    At most as many tasks write the aggregated rows as read the batch. So a small batch leaves few files, and
    its rows need not be kept in memory and counted first.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        refuse_foreign_store(spark, store, batch_id)
        if batch_id > 0 and store.is_new(spark):
            raise ValueError(f"{store.location} lacks the earlier batches of {checkpoint}; start with a new checkpoint")
        store.write(aggregate(batch).coalesce(max(1, batch.rdd.getNumPartitions())), batch_id)
        if batch_id > 0 and batch_id % compact_every == 0:
            store.compact(spark, batch_id)

    return (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN_TRIGGER))
        .start()
    )


def read_live_view(spark: SparkSession, view: str, store: MergedStore) -> DataFrame:
    """The view as currently stored: the states of all batches, regrouped and finished."""
    return V.finish_view(view, V.regroup(view, store.parts(spark)))


def live_view_counts(spark: SparkSession, store: MergedStore) -> DataFrame:
    """One row per maintained view with the number of rows it currently holds."""
    parts = [
        read_live_view(spark, view, store).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(view).alias("view_name"), "rows"
        )
        for view in V.VIEW_NAMES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def latest_store(location: str) -> KeyedStore:
    return KeyedStore(location, [], RAW_SCHEMA)


def start_live_latest(
    spark: SparkSession,
    raw_stream: DataFrame,
    store: KeyedStore,
    checkpoint: str,
    n: int = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keeps the ``n`` most recently ingested rows; a row with an old ingestion time displaces nothing newer."""

    def write(batch: DataFrame, batch_id: int) -> None:
        refuse_foreign_store(spark, store, batch_id)
        rows = batch.select(*RAW_COLUMNS)
        previous = store.last_seq(spark, before=batch_id)
        if previous is not None:
            rows = rows.unionByName(store.load(spark, previous))
        store.write(V.latest_readings(rows, n), batch_id, n)

    return (
        raw_stream.select(*RAW_COLUMNS)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN_TRIGGER))
        .start()
    )


def read_live_latest(spark: SparkSession, store: KeyedStore, n: int = 10) -> DataFrame:
    """The stored latest rows, newest first."""
    last = store.last_seq(spark)
    if last is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    return V.latest_readings(store.load(spark, last), n)
