"""Batch jobs: the producer, the loader, the end-to-end path, the nightly export and the refresh.

Each job reads its input once, derives every output from one classification of the records,
and writes each output as one load, so a re-run of the same load replaces rather than repeats.
Intermediate results that feed several writes are persisted (memory, spilling to disk) for
the duration of the job only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators import messages as M
from stratus.operators import responses as R
from stratus.operators import views as V
from stratus.operators.cities import city_spellings, respell_cities
from stratus.operators.monitoring import lost_readings
from stratus.operators.partitioning import spread_small_input
from stratus.plans.catalog import open_table, show_table
from stratus.schemas import (
    AUDIT_COLUMNS,
    FAILURE_COLUMNS,
    LOAD_COLUMN,
    RAW_COLUMNS,
    RAW_SCHEMA,
    READING_FIELDS,
    READING_SCHEMA,
    REJECT_COLUMNS,
    RESPONSE_SCHEMA,
    TOPIC_SCHEMA,
)
from stratus.sources.export import VIEW_TIMESTAMP_FORMAT, export_raw_csv, write_csv
from stratus.sources.keyed_store import KeyedStore
from stratus.sources.topic import Topic, publish_messages, subscribe_messages
from stratus.sources.warehouse import StoredTable, in_whole_files, new_load_id, raw_table


def failure_table(location: str) -> StoredTable:
    """Failed polls: the response's envelope with a reason and the API's message."""
    response_fields = RESPONSE_SCHEMA.fieldNames()
    schema = T.StructType(
        [RESPONSE_SCHEMA[c] if c in response_fields else T.StructField(c, T.StringType()) for c in FAILURE_COLUMNS]
    )
    return StoredTable(location, schema)


def reject_table(location: str) -> StoredTable:
    """Quarantined records: the record's position and bytes, its city and the reason."""
    schema = T.StructType(
        [TOPIC_SCHEMA["partition"], TOPIC_SCHEMA["offset"], TOPIC_SCHEMA["value"],
         T.StructField("city", T.StringType()), T.StructField("reason", T.StringType())]
    )
    return StoredTable(location, schema)


def audit_table(location: str) -> StoredTable:
    """Missing-field audit: accepted records and the reading keys they lacked."""
    schema = T.StructType(
        [TOPIC_SCHEMA["partition"], TOPIC_SCHEMA["offset"], T.StructField("city", T.StringType()),
         T.StructField("missing_fields", T.ArrayType(T.StringType()))]
    )
    return StoredTable(location, schema)


@dataclass
class LoaderOutputs:
    """Where the loader writes: the warehouse table, the quarantine and the missing-field audit."""

    warehouse: StoredTable
    quarantine: StoredTable
    audit: StoredTable

    @classmethod
    def under(cls, root: str, warehouse: StoredTable | None = None) -> "LoaderOutputs":
        return cls(
            warehouse or StoredTable(f"{root}/raw_weather", RAW_SCHEMA),
            reject_table(f"{root}/quarantine"),
            audit_table(f"{root}/missing_field_audit"),
        )


def load_messages(messages: DataFrame, outputs: LoaderOutputs, load_id: str) -> None:
    """Validates topic records and writes accepted rows, rejects and audit rows as load ``load_id``.

    The records are classified once and persisted while the three outputs are written (the raw
    bytes are kept for rejected records only); one pass over the persisted rows counts each
    output, so every write is sized to whole files. The processing time is one instant per write
    of accepted rows. The warehouse load is written last, so a failure part way leaves no warehouse
    rows for this load.
    """
    classified = M.classify_messages(spread_small_input(messages))
    kept = classified.select(
        "partition",
        "offset",
        F.when(F.col("_outcome") != M.ACCEPTED, F.col("value")).alias("value"),
        "_outcome",
        "_missing_fields",
        *[M.typed_field(f).alias(f) for f in READING_FIELDS],
        M.reject_city().alias("_reject_city"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        is_accepted = F.col("_outcome") == M.ACCEPTED
        is_audited = is_accepted & (F.size("_missing_fields") > 0)
        sizes = kept.agg(
            F.count(F.when(is_accepted, F.lit(1))).alias("accepted"),
            F.count(F.when(~is_accepted, F.lit(1))).alias("rejected"),
            F.count(F.when(is_audited, F.lit(1))).alias("audited"),
        ).first()
        rejects = kept.filter(~is_accepted).select(
            "partition", "offset", "value", F.col("_reject_city").alias("city"), F.col("_outcome").alias("reason")
        )
        outputs.quarantine.write_load(rejects.select(*REJECT_COLUMNS), load_id, sizes["rejected"])
        audit = kept.filter(is_audited).select(
            "partition", "offset", "city", F.col("_missing_fields").alias("missing_fields")
        )
        outputs.audit.write_load(audit.select(*AUDIT_COLUMNS), load_id, sizes["audited"])
        accepted = M.stamp_processing(kept.filter(is_accepted).select(*READING_FIELDS))
        outputs.warehouse.write_load(accepted.select(*RAW_COLUMNS), load_id, sizes["accepted"])
    finally:
        kept.unpersist()


def topic_to_raw_weather(messages: DataFrame, outputs: LoaderOutputs, load_id: str | None = None) -> str:
    """Loader job in batch: all topic records, validated, appended as one load; returns the load id."""
    load_id = load_id or new_load_id("topic")
    load_messages(messages, outputs, load_id)
    return load_id


def reprocess_quarantine(spark: SparkSession, outputs: LoaderOutputs, verdicts: StoredTable) -> None:
    """Recovery job: mends quarantined records, loads those accepted now and notes a verdict for each.

    The quarantine is read whole and never changed, and every run replaces what the last one wrote, so
    repeating it loads nothing twice. Records that stay in quarantine are the verdicts not ``recovered``.
    """
    load_id = "reprocessed"
    verdicts.write_load(M.reprocess_rejects(outputs.quarantine.scan(spark)), load_id)
    readings = verdicts.scan(spark).filter("recovered").select(*READING_FIELDS)
    outputs.warehouse.write_load(M.stamp_processing(readings), load_id)


def verdict_table(location: str) -> StoredTable:
    """Verdicts of the recovery job: the record, whether it was recovered, its reason or its reading."""
    fields = [T.StructField("recovered", T.BooleanType()), T.StructField("reason", T.StringType())]
    record = [TOPIC_SCHEMA[c] for c in ("partition", "offset", "value")]
    return StoredTable(location, T.StructType(record + fields + list(READING_SCHEMA.fields)))


def _replace_table(spark: SparkSession, name: str, rows: DataFrame, location: str, **notes: str) -> None:
    """Makes ``rows`` the declared table: they are written whole to the new folder ``location`` before the name
    moves there, so a failed run leaves the old table in use. Its files stay. No load may run meanwhile."""
    raw_table(location).write_load(rows, "repaired")
    show_table(spark, name, location, **notes)


def repair_table(spark: SparkSession, name: str, location: str) -> int:
    """Rewrites the declared table without exact copies of readings and returns how many were left out.

    The number is also kept with the table, as its property ``copies_removed``.
    """
    before = open_table(spark, name).scan(spark)
    counted = before.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        removed = counted.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))).first()[0]
        _replace_table(spark, name, counted.select(*RAW_COLUMNS), location, copies_removed=str(removed))
    finally:
        counted.unpersist()
    return removed


def unify_city_names(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Rewrites the declared table with one spelling for each city; returns the spellings replaced and their rows.

    The report is also stored, beside the new table, under ``location``-spellings.
    """
    rows = open_table(spark, name).scan(spark)
    changed = f"{location}-spellings"
    city_spellings(rows).write.parquet(changed)
    spellings = spark.read.parquet(changed)
    _replace_table(spark, name, respell_cities(rows, spellings), location)
    return spellings


def backfill_lost_readings(responses: DataFrame, messages: DataFrame, warehouse: StoredTable, report: str) -> DataFrame:
    """Loads every reading that was polled or published but never stored, and returns those readings.

    They are listed in the new folder ``report`` first and loaded from there in one load, which shows whole or not
    at all. A second run finds them in the warehouse and appends nothing.
    """
    spark = responses.sparkSession
    published = M.accepted_readings(M.classify_messages(messages), keys=False)
    lost_readings(R.flatten_responses(responses), published, warehouse.scan(spark)).write.parquet(report)
    lost = spark.read.parquet(report)
    if not lost.isEmpty():
        warehouse.append(M.stamp_processing(lost.select(*READING_FIELDS)), "backfill")
    return lost


def publish_readings(responses: DataFrame, topic: Topic, failures: StoredTable, load_id: str) -> None:
    """Producer step: readings of good responses go to the topic, failed polls to ``failures``.

    The responses are parsed once and the result persisted while both writes run. Readings
    without a temperature are published too; the loader sets them aside.
    """
    classified = R.classify_responses(spread_small_input(responses))
    kept = classified.select(
        F.col("_reason").alias("reason"),
        F.col("fetch_id"),
        F.col("status_code"),
        F.col("fetched_at"),
        R.failure_message().alias("message"),
        *R.reading_columns(F.col("_v")),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = kept.agg(
            F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("readings"),
            F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("failures"),
        ).first()
        good = kept.filter(F.col("reason").isNull()).select(*READING_FIELDS)
        messages = M.encode_messages(good)
        if not topic.is_kafka:  # a broker has no files to keep few, and every task may send to it
            messages = in_whole_files(messages, sizes["readings"])
        publish_messages(messages, topic, load_id)
        failed = kept.filter(F.col("reason").isNotNull())
        failures.write_load(failed.select(*FAILURE_COLUMNS), load_id, sizes["failures"])
    finally:
        kept.unpersist()


def responses_to_topic(responses: DataFrame, topic: Topic, failures: StoredTable, load_id: str | None = None) -> str:
    """Producer job in batch: publish every reading and record every failed poll; returns the load id."""
    load_id = load_id or new_load_id("poll")
    publish_readings(responses, topic, failures, load_id)
    return load_id


def responses_to_raw_weather(
    spark: SparkSession,
    responses: DataFrame,
    topic: Topic,
    failures: StoredTable,
    outputs: LoaderOutputs,
    load_id: str | None = None,
) -> str:
    """End-to-end in batch: responses to messages on the topic, then the loader on that load.

    To repeat a failed run without doubling its rows, give it the same ``load_id`` again.
    """
    load_id = responses_to_topic(responses, topic, failures, load_id)
    if topic.is_kafka:
        messages = subscribe_messages(spark, topic, streaming=False)
    else:
        messages = spark.read.schema(TOPIC_SCHEMA).parquet(f"{topic.path}/{LOAD_COLUMN}={load_id}")
    load_messages(messages, outputs, load_id)
    return load_id


def export_views_csv(raw: DataFrame, root: str) -> dict:
    """Each of the five views as headed CSV files in ``root/<view name>``; returns the folders.

    The table is scanned and aggregated once, to state per city, hour and condition pair (far
    fewer rows than the table), which is persisted while the five views are regrouped from it.
    """
    fine = V.aggregate_fine(raw).persist(StorageLevel.MEMORY_AND_DISK)
    folders = {}
    try:
        for name in V.VIEW_NAMES:
            folder = f"{root}/{name}"
            write_csv(V.finish_view(name, V.regroup(name, fine)), folder, VIEW_TIMESTAMP_FORMAT)
            folders[name] = folder
    finally:
        fine.unpersist()
    return folders


def export_warehouse_csv(raw: DataFrame, root: str) -> dict:
    """Nightly export: the table and the five views as CSV folders under ``root``."""
    folder = f"{root}/raw_weather"
    export_raw_csv(raw, folder)
    return {"raw_weather": folder, **export_views_csv(raw, root)}


# ------------------------------------------------------------------ incremental hourly refresh

HOURLY_STATE_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("t_sum", T.DecimalType(38, 6)),
        T.StructField("t_n", T.LongType()),
        T.StructField("t_min", T.DoubleType()),
        T.StructField("t_max", T.DoubleType()),
    ]
)


def hourly_store(location: str) -> KeyedStore:
    return KeyedStore(location, ["city", "hour"], HOURLY_STATE_SCHEMA)


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def refresh_hourly(spark: SparkSession, store: KeyedStore, new_rows: DataFrame, seq: int) -> None:
    """Merges newly processed rows into the stored hourly state, touching only their groups.

    The new rows are aggregated to per-group state (persisted: it is used twice); the stored
    rows are narrowed to those groups before the newest row per group is taken, a left join
    picks that state up, the two are merged (sums and counts add, extremes combine), and the
    result is written as sequence ``seq``. Groups the new rows do not reach are not rewritten. Only
    sequences below ``seq`` are read, so running the same refresh again replaces its own output.
    """
    delta = V.aggregate_view("hourly_temp_trend", new_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if store.last_seq(spark, before=seq) is None:
            store.write(delta, seq)
            return
        d = delta.alias("d")
        prior = store.latest(spark, before=seq, only=delta.select("city", "hour")).alias("p")
        joined = d.join(prior, _null_safe_keys(d, prior, ["city", "hour"]), "left")
        d_sum, p_sum = F.col("d.t_sum"), F.col("p.t_sum")
        total = F.when(
            d_sum.isNotNull() | p_sum.isNotNull(), F.coalesce(d_sum, F.lit(0)) + F.coalesce(p_sum, F.lit(0))
        )
        merged = joined.select(
            F.col("d.city").alias("city"),
            F.col("d.hour").alias("hour"),
            total.cast("decimal(38,6)").alias("t_sum"),
            (F.col("d.t_n") + F.coalesce(F.col("p.t_n"), F.lit(0))).alias("t_n"),
            F.least(F.col("d.t_min"), F.col("p.t_min")).alias("t_min"),
            F.greatest(F.col("d.t_max"), F.col("p.t_max")).alias("t_max"),
        )
        store.write(merged, seq)
    finally:
        delta.unpersist()


def read_hourly_store(spark: SparkSession, store: KeyedStore) -> DataFrame:
    """The stored hourly trend, as published."""
    return V.finish_view("hourly_temp_trend", store.latest(spark))


def incremental_hourly_refresh(spark: SparkSession, raw: DataFrame, store: KeyedStore, cut) -> DataFrame:
    """Stores the hourly trend of rows processed before ``cut``, then merges the rest in."""
    before = raw.filter(F.col("processing_timestamp") < cut)
    after = raw.filter(~(F.col("processing_timestamp") < cut) | F.col("processing_timestamp").isNull())
    refresh_hourly(spark, store, before, 0)
    refresh_hourly(spark, store, after, 1)
    return read_hourly_store(spark, store)
