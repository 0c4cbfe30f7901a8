"""Jobs agree with the single steps they are made of, as multisets; latest rows by brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.plans import queries as Q
from stratus.schemas import RAW_COLUMNS, READING_FIELDS

UTC = dt.timezone.utc


def _same(left, right, cols):
    """Equal as multisets of rows (numbers compare by value, so -0.0 equals 0.0)."""
    a, b = left.select(*cols), right.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_publish_round_trip(spark, root):
    topic = Q.publish_messages(spark, root)
    decoded = Q.M.decode_messages(topic.withColumn("msg_time", F.current_timestamp()))
    _same(decoded, Q.scan_raw_weather(spark, root), READING_FIELDS)
    keys = topic.select("partition", "offset")
    assert keys.distinct().count() == keys.count()


def test_producer_publishes_every_reading(spark, root):
    _same(Q.responses_to_topic(spark, root), Q.flatten_responses(spark, root), READING_FIELDS)


def test_end_to_end_loads_readings_with_temperature(spark, root):
    started = dt.datetime.now(UTC)
    loaded = Q.responses_to_raw_weather(spark, root)
    _same(loaded, Q.require_temperature(spark, root), READING_FIELDS)
    stamps = [r[0] for r in loaded.select("processing_timestamp").distinct().collect()]
    assert len(stamps) == 1 and stamps[0].replace(tzinfo=UTC) >= started - dt.timedelta(seconds=1)


def test_loader_appends_accepted_records(spark, root):
    loaded = Q.topic_to_raw_weather(spark, root)
    _same(loaded, Q.fill_missing_fields(spark, root), READING_FIELDS)
    outcomes = {r["outcome"]: r["records"] for r in Q.ingest_reconciliation(spark, root).collect()}
    assert loaded.count() == outcomes["accepted"]


def test_append_keeps_existing_rows(spark, root):
    table = Q.append_raw_readings(spark, root)
    existing = Q.scan_raw_weather(spark, root)
    assert table.count() == existing.count() + Q.fill_missing_fields(spark, root).count()
    assert existing.select(*RAW_COLUMNS).exceptAll(table.select(*RAW_COLUMNS)).count() == 0


def test_latest_readings_by_brute_force(spark, root):
    rows = Q.scan_raw_weather(spark, root).collect()
    times = sorted((r["ingestion_timestamp"] for r in rows if r["ingestion_timestamp"] is not None), reverse=True)
    got = [r["ingestion_timestamp"] for r in Q.latest_readings(spark, root).collect()]
    assert got == times[:10]
    newest = {}
    for r in rows:
        t = r["ingestion_timestamp"]
        if t is not None and (r["city"] not in newest or t > newest[r["city"]]):
            newest[r["city"]] = t
    per_city = {r["city"]: r["ingestion_timestamp"] for r in Q.latest_reading_per_city(spark, root).collect()}
    assert per_city == newest


def test_stamps_and_event_times(spark, root):
    responses = {r["fetch_id"]: r["fetched_at"] for r in Q.read_landed_responses(spark, root).collect()}
    for r in Q.stamp_ingestion(spark, root).collect():
        assert r["ingestion_timestamp"] == responses[r["fetch_id"]]
    for r in Q.epoch_to_event_time(spark, root).collect():
        if r["dt"] in (None, 0):
            assert r["api_timestamp"] is None
        else:
            assert r["api_timestamp"].replace(tzinfo=UTC) == dt.datetime.fromtimestamp(r["dt"], UTC)
