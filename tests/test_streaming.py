"""Streaming jobs on small landed inputs: drain, restart, failed writes, late rows, live views."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from stratus.operators import views as V
from stratus.plans import jobs
from stratus.schemas import RAW_SCHEMA, RESPONSE_SCHEMA, TOPIC_SCHEMA
from stratus.sources.keyed_store import MergedStore
from stratus.sources.responses import read_responses
from stratus.sources.topic import Topic, subscribe_messages
from stratus.sources.warehouse import read_raw_stream, scan_raw
from stratus.streaming import alerts, ingest, live, producer

UTC = dt.timezone.utc
DRAIN = {"availableNow": True}


def _message(i, temperature=1.5):
    return json.dumps(
        {
            "city": f"C{i % 3}",
            "temperature": temperature,
            "humidity": 50 + i,
            "weather_main": "Clear",
            "weather_description": "clear sky",
            "wind_speed": 2.0,
            "api_timestamp": f"2026-09-01T{i % 24:02d}:00:00",
            "ingestion_timestamp": f"2026-09-01T{i % 24:02d}:00:30.000001",
        }
    ).encode()


def _land(spark, folder, batches):
    offset = 0
    for k, values in enumerate(batches):
        rows = []
        for v in values:
            rows.append((0, offset, dt.datetime(2026, 9, 1, tzinfo=UTC), v))
            offset += 1
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/slice={k:04d}")


def _drain(spark, topic, outputs, checkpoint, writer=None):
    stream = subscribe_messages(spark, topic, streaming=True, max_files_per_trigger=1)
    query = ingest.start_ingest(spark, stream, outputs, checkpoint, DRAIN, writer)
    query.awaitTermination()
    return query


def test_drain_then_restart_adds_nothing(spark, scratch):
    values = [_message(i) for i in range(25)]
    _land(spark, f"{scratch}/topic", [values[:10], values[10:20], values[20:]])
    outputs = jobs.LoaderOutputs.under(scratch)
    topic = Topic(path=f"{scratch}/topic")
    query = _drain(spark, topic, outputs, f"{scratch}/cp")
    assert query.lastProgress is not None
    assert scan_raw(outputs.warehouse, spark).count() == 25
    _drain(spark, topic, outputs, f"{scratch}/cp")
    assert scan_raw(outputs.warehouse, spark).count() == 25
    stamps = scan_raw(outputs.warehouse, spark).select("processing_timestamp").distinct().count()
    assert 1 <= stamps <= 3


def test_bad_record_is_quarantined_and_stream_continues(spark, scratch):
    # Made-up broken record between good ones.
    values = [_message(0), b'{"city": "X", "temperature":', _message(1), _message(2, None)]
    _land(spark, f"{scratch}/topic", [values[:2], values[2:]])
    outputs = jobs.LoaderOutputs.under(scratch)
    _drain(spark, Topic(path=f"{scratch}/topic"), outputs, f"{scratch}/cp")
    assert scan_raw(outputs.warehouse, spark).count() == 2
    reasons = sorted(r["reason"] for r in outputs.quarantine.scan(spark).collect())
    assert reasons == ["malformed", "missing_temperature"]


class _FailOnce(ingest.IngestBatchWriter):
    def __init__(self, outputs, tag, attempts):
        super().__init__(outputs, tag, attempts)
        self.broken = False

    def write_outputs(self, batch, load_id):
        if load_id.endswith("-000000000001") and not self.broken:
            self.broken = True
            self.outputs.quarantine.write_load(batch.limit(0).select("partition", "offset", "value",
                                               F.lit("x").alias("city"), F.lit("x").alias("reason")), load_id)
            raise RuntimeError("write failed part way (injected)")
        super().write_outputs(batch, load_id)


def test_failed_write_is_retried_without_loss_or_duplicates(spark, scratch):
    values = [_message(i) for i in range(12)]
    _land(spark, f"{scratch}/topic", [values[:4], values[4:8], values[8:]])
    topic = Topic(path=f"{scratch}/topic")
    outputs = jobs.LoaderOutputs.under(scratch)
    checkpoint = f"{scratch}/cp"
    in_run = _FailOnce(outputs, ingest.stream_tag(checkpoint), attempts=3)
    _drain(spark, topic, outputs, checkpoint, in_run)
    assert scan_raw(outputs.warehouse, spark).count() == 12

    outputs2 = jobs.LoaderOutputs.under(f"{scratch}/second")
    checkpoint2 = f"{scratch}/cp2"
    crash = _FailOnce(outputs2, ingest.stream_tag(checkpoint2), attempts=1)
    try:
        _drain(spark, topic, outputs2, checkpoint2, crash)
    except Exception:
        pass
    _drain(spark, topic, outputs2, checkpoint2, crash)
    assert scan_raw(outputs2.warehouse, spark).count() == 12


def test_new_checkpoint_in_an_old_place_keeps_earlier_loads(spark, scratch):
    outputs = jobs.LoaderOutputs.under(scratch)
    for part in ("one", "two"):
        _land(spark, f"{scratch}/{part}", [[_message(0), _message(1)]])
        # Both streams claim the same tag, as they would after their checkpoint folder was emptied.
        writer = ingest.IngestBatchWriter(outputs, "same")
        _drain(spark, Topic(path=f"{scratch}/{part}"), outputs, f"{scratch}/cp-{part}", writer)
    assert scan_raw(outputs.warehouse, spark).count() == 4


def _raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _raw_row(city, temp, hour, processed_hour):
    t = dt.datetime(2026, 9, 1, hour, 10)
    p = dt.datetime(2026, 9, 2, processed_hour)
    return (city, temp, 60, "Clear", "clear sky", 3.0, t, t, p)


def test_live_views_equal_batch_views_and_late_rows_update(spark, scratch):
    first = [_raw_row("A", 1.0, 1, 0), _raw_row("A", 3.0, 2, 0), _raw_row("B", 5.0, 1, 0)]
    late = [_raw_row("A", 11.0, 1, 5), _raw_row(None, 2.0, 3, 5)]
    _raw_rows(spark, first).write.parquet(f"{scratch}/landed/slice=0000")
    store = live.fine_store(spark, f"{scratch}/store")

    def run():
        stream = read_raw_stream(spark, f"{scratch}/landed", max_files_per_trigger=1)
        live.start_live_views(spark, stream, store, f"{scratch}/cp").awaitTermination()

    run()
    before = {r["hour"].hour: r["avg_temp"] for r in live.read_live_view(spark, "hourly_temp_trend", store).collect() if r["city"] == "A"}
    assert before == {1: 1.0, 2: 3.0}
    _raw_rows(spark, late).write.parquet(f"{scratch}/landed/slice=0001")
    run()
    everything = _raw_rows(spark, first + late)
    for view in V.VIEW_NAMES:
        got = sorted(map(tuple, live.read_live_view(spark, view, store).collect()), key=str)
        want = sorted(map(tuple, V.view(view, everything).collect()), key=str)
        assert got == want, view
    counts = {r["view_name"]: r["rows"] for r in live.live_view_counts(spark, store).collect()}
    assert counts == {view: V.view(view, everything).count() for view in V.VIEW_NAMES}


def test_a_batch_stores_only_what_its_own_readings_add(spark, scratch):
    for k, temp in enumerate([1.0, 4.0]):
        _raw_rows(spark, [_raw_row("A", temp, 1, k)]).coalesce(1).write.parquet(f"{scratch}/landed/slice={k:04d}")
    store = live.fine_store(spark, f"{scratch}/store")
    stream = read_raw_stream(spark, f"{scratch}/landed", max_files_per_trigger=1)
    live.start_live_views(spark, stream, store, f"{scratch}/cp").awaitTermination()
    assert [(r["n"], float(r["t_sum"]), r["t_min"]) for r in store.load(spark, 1).collect()] == [(1, 4.0, 4.0)]
    assert [(r["n"], float(r["t_sum"]), r["t_min"]) for r in store.latest(spark).collect()] == [(2, 5.0, 1.0)]


def test_a_batch_is_stored_without_keeping_it_in_memory(spark, scratch, monkeypatch):
    city = F.format_string("City %d", F.col("id"))
    other = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA if f.name != "city"]
    rows = spark.range(0, 300, 1, 3).select(city.alias("city"), *other).select(*RAW_SCHEMA.fieldNames())
    rows.write.parquet(f"{scratch}/landed")

    def kept():
        return set(spark.sparkContext._jsc.getPersistentRDDs().keySet())

    before, during, write = kept(), [], MergedStore.write

    def watched(*args):
        write(*args)
        during.append(kept() - before)

    monkeypatch.setattr(MergedStore, "write", watched)
    store = live.fine_store(spark, f"{scratch}/store")
    live.start_live_views(spark, read_raw_stream(spark, f"{scratch}/landed"), store, f"{scratch}/cp").awaitTermination()
    assert during == [set()]
    assert store.parts(spark).count() == 300


def test_wind_observations_of_several_batches_merge(spark, scratch):
    rows = [_raw_row("A", 1.0, 1, k)[:5] + (wind,) + _raw_row("A", 1.0, 1, k)[6:] for k, wind in enumerate([20.0, 15.0])]
    for k, row in enumerate(rows):
        _raw_rows(spark, [row]).coalesce(1).write.parquet(f"{scratch}/landed/slice={k:04d}")
    store = alerts.wind_store(f"{scratch}/store")
    stream = read_raw_stream(spark, f"{scratch}/landed", max_files_per_trigger=1)
    alerts.start_wind_alerts(spark, stream, store, f"{scratch}/cp").awaitTermination()
    assert [r["wind_speed"] for r in store.load(spark, 1).collect()] == [15.0]
    assert [(r["observations"], r["peak_wind"]) for r in alerts.read_wind_alerts(spark, store).collect()] == [(1, 20.0)]


def test_live_latest_readings(spark, scratch):
    rows = [_raw_row("A", float(i), i % 24, 0) for i in range(15)]
    _raw_rows(spark, rows[:8]).write.parquet(f"{scratch}/landed/slice=0000")
    _raw_rows(spark, rows[8:]).write.parquet(f"{scratch}/landed/slice=0001")
    store = live.latest_store(f"{scratch}/store")
    stream = read_raw_stream(spark, f"{scratch}/landed", max_files_per_trigger=1)
    live.start_live_latest(spark, stream, store, f"{scratch}/cp").awaitTermination()
    got = [r["ingestion_timestamp"] for r in live.read_live_latest(spark, store).collect()]
    want = [r["ingestion_timestamp"] for r in V.latest_readings(_raw_rows(spark, rows), 10).collect()]
    assert got == want


def test_failure_stream_reports_each_poll_once(spark, scratch):
    at = dt.datetime(2026, 9, 1, tzinfo=UTC)
    rows = [(1, "A", None, None, "timeout", at), (2, "A", 200, '{"main":{"temp":1}}', None, at), (3, "B", 500, "{}", None, at)]
    spark.createDataFrame(rows, RESPONSE_SCHEMA).write.parquet(f"{scratch}/landed/slice=0000")
    for _ in range(2):
        stream = read_responses(spark, f"{scratch}/landed", streaming=True, max_files_per_trigger=1)
        producer.start_failure_stream(spark, stream, f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    got = sorted((r["fetch_id"], r["reason"]) for r in producer.read_failure_stream_output(spark, f"{scratch}/out").collect())
    assert got == [(1, "timeout"), (3, "http_error")]


def test_incremental_refresh_touches_only_new_groups(spark, scratch):
    rows = [_raw_row("A", 1.0, 1, 0), _raw_row("B", 2.0, 1, 0), _raw_row("A", 5.0, 1, 9), _raw_row("C", 7.0, 2, 9)]
    raw = _raw_rows(spark, rows)
    store = jobs.hourly_store(f"{scratch}/store")
    cut = F.lit(dt.datetime(2026, 9, 2, 5, tzinfo=UTC))
    result = jobs.incremental_hourly_refresh(spark, raw, store, cut)
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, V.hourly_temp_trend(raw).collect()), key=str)
    second = {(r["city"],) for r in store.load(spark, 1).collect()}
    assert second == {("A",), ("C",)}
    jobs.refresh_hourly(spark, store, raw.filter(F.col("processing_timestamp") >= cut), 1)
    again = jobs.read_hourly_store(spark, store)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, V.hourly_temp_trend(raw).collect()), key=str)


def test_store_snapshots_keep_the_newest_rows(spark, scratch):
    from stratus.sources.keyed_store import KeyedStore

    schema = "k string, v bigint"
    store = KeyedStore(f"{scratch}/store", ["k"], spark.createDataFrame([], schema).schema)
    history = [[("a", 1), (None, 1)], [("b", 2)], [("a", 3)], [("c", 4), (None, 4)], [("b", 5)]]
    for seq, rows in enumerate(history):
        store.write(spark.createDataFrame(rows, schema), seq)
        if seq == 2:
            store.compact(spark, seq)
    assert sorted(map(tuple, store.latest(spark).collect()), key=str) == sorted(
        [("a", 3), ("b", 5), ("c", 4), (None, 4)], key=str
    )
    assert sorted(map(tuple, store.latest(spark, before=2).collect()), key=str) == sorted(
        [("a", 1), ("b", 2), (None, 1)], key=str
    )
    assert sorted(map(tuple, store.latest(spark, before=4).collect()), key=str) == sorted(
        [("a", 3), ("b", 2), ("c", 4), (None, 4)], key=str
    )
    store.compact(spark, 2)
    assert store.latest(spark).count() == 4


def test_live_views_with_snapshots_equal_batch_views(spark, scratch):
    rows = [_raw_row("A", float(i), i % 5, 0) for i in range(9)] + [_raw_row(None, 1.0, 1, 0)]
    for k in range(5):
        _raw_rows(spark, rows[2 * k:2 * k + 2]).write.parquet(f"{scratch}/landed/slice={k:04d}")
    store = live.fine_store(spark, f"{scratch}/store")
    stream = read_raw_stream(spark, f"{scratch}/landed", max_files_per_trigger=1)
    live.start_live_views(spark, stream, store, f"{scratch}/cp", compact_every=2).awaitTermination()
    everything = _raw_rows(spark, rows)
    for view in V.VIEW_NAMES:
        got = sorted(map(tuple, live.read_live_view(spark, view, store).collect()), key=str)
        assert got == sorted(map(tuple, V.view(view, everything).collect()), key=str), view
