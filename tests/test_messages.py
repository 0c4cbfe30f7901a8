"""Message decoding and validation: hand-made records, then whole tables against the plain-Python rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import bruteforce as B
from stratus.operators import messages as M
from stratus.schemas import TOPIC_SCHEMA
from stratus.sources.topic import read_topic_table

UTC = dt.timezone.utc

GOOD = (
    '{"city": "A", "temperature": 9.05, "humidity": 67, "weather_main": "Clouds", '
    '"weather_description": "few clouds", "wind_speed": 3.0, "api_timestamp": "2026-03-02T14:05:00", '
    '"ingestion_timestamp": "2026-03-02T14:05:30.123456"}'
)

# Made-up records for the test: one per rule, including broken bytes and JSON.
CASES = [
    (b"x", GOOD.encode(), "accepted"),
    (b"zero", GOOD.replace("9.05", "0").encode(), "accepted"),
    (b"null temp", GOOD.replace("9.05", "null").encode(), "missing_temperature"),
    (b"no temp", GOOD.replace('"temperature": 9.05, ', "").encode(), "missing_temperature"),
    (b"no temp no city", GOOD.replace('"temperature": 9.05, ', "").replace('"city": "A", ', "").encode(), "missing_temperature"),
    (b"no hum wind", GOOD.replace('"humidity": 67, ', "").replace('"wind_speed": 3.0, ', "").encode(), "accepted"),
    (b"null hum", GOOD.replace("67", "null").encode(), "accepted"),
    (b"hum 250", GOOD.replace("67", "250").encode(), "accepted"),
    (b"extra", GOOD.replace("}", ', "processing_timestamp": "2026-03-02T14:05:31+00:00", "source": "p1"}').encode(), "accepted"),
    (b"warm", GOOD.replace("9.05", '"warm"').encode(), "bad_type"),
    (b"text temp", GOOD.replace("9.05", '"9.05"').encode(), "bad_type"),
    (b"hum frac", GOOD.replace("67", "55.5").encode(), "bad_type"),
    (b"hum .0", GOOD.replace("67", "55.0").encode(), "bad_type"),
    (b"bad ts", GOOD.replace("2026-03-02T14:05:00", "yesterday").encode(), "bad_type"),
    (b"city num", GOOD.replace('"A"', "7").encode(), "bad_type"),
    (b"array", b"[1]", "not_object"),
    (b"seven", b"7", "not_object"),
    (b"json null", b"null", "not_object"),
    (b"string", b'"reading"', "not_object"),
    (b"cut", GOOD[:40].encode(), "malformed"),
    (b"quotes", GOOD.replace('"', "'").encode(), "malformed"),
    (b"nan", GOOD.replace("9.05", "NaN").encode(), "malformed"),
    (b"trailing", (GOOD + " x").encode(), "malformed"),
    (b"two values", (GOOD + ", 1").encode(), "malformed"),
    (b"bad utf8", GOOD.replace("few", "f\udcffw").encode("utf-8", "surrogateescape"), "malformed"),
    (b"empty", b"", "malformed"),
    (b"null value", None, "malformed"),
    (b"offset", GOOD.replace("14:05:30.123456", "16:05:30.123456+02:00").encode(), "accepted"),
    (b"spaces", ("  " + GOOD + "\n").encode(), "accepted"),
]


@pytest.fixture(scope="module")
def topic(spark):
    rows = [(i % 3, i, dt.datetime(2026, 3, 2, 14, 6, tzinfo=UTC), v) for i, (_, v, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_outcome_per_case(spark, topic):
    classified = M.classify_messages(topic)
    got = {r["offset"]: r["_outcome"] for r in classified.select("offset", "_outcome").collect()}
    for i, (name, _, expected) in enumerate(CASES):
        assert got[i] == expected, name


def test_reject_city_and_reasons(topic):
    rejects = {r["offset"]: r for r in M.reject_messages(M.classify_messages(topic)).collect()}
    names = [c[0] for c in CASES]
    assert rejects[names.index(b"no temp no city")]["city"] == "UNKNOWN"
    assert rejects[names.index(b"no temp")]["city"] == "A"
    assert rejects[names.index(b"null value")]["value"] is None
    assert all(r["reason"] != "accepted" for r in rejects.values())


def test_audit_lists_absent_keys_in_order(topic):
    audit = {r["offset"]: r["missing_fields"] for r in M.audit_missing_fields(M.classify_messages(topic)).collect()}
    names = [c[0] for c in CASES]
    assert audit[names.index(b"no hum wind")] == ["humidity", "wind_speed"]
    assert names.index(b"null hum") not in audit


def test_fill_and_timestamps(topic):
    rows = {r["offset"]: r for r in M.accepted_readings(M.classify_messages(topic)).collect()}
    names = [c[0] for c in CASES]
    good = rows[names.index(b"x")]
    assert good["temperature"] == 9.05 and good["humidity"] == 67 and good["wind_speed"] == 3.0
    assert good["api_timestamp"] == dt.datetime(2026, 3, 2, 14, 5)
    assert good["ingestion_timestamp"] == dt.datetime(2026, 3, 2, 14, 5, 30, 123456)
    shifted = rows[names.index(b"offset")]
    assert shifted["ingestion_timestamp"] == good["ingestion_timestamp"]
    assert rows[names.index(b"zero")]["temperature"] == 0.0
    assert rows[names.index(b"no hum wind")]["humidity"] is None


def test_check_row_types_names_fields(topic):
    bad = {r["offset"]: r["bad_fields"] for r in M.check_row_types(topic).collect()}
    names = [c[0] for c in CASES]
    assert bad[names.index(b"warm")] == ["temperature"]
    assert bad[names.index(b"hum .0")] == ["humidity"]
    assert bad[names.index(b"bad ts")] == ["api_timestamp"]
    assert names.index(b"array") not in bad


def test_encode_then_decode_is_identity(spark):
    readings = spark.createDataFrame(
        [
            ("Ż ó", 1.5, 3, "Rain", "light, \"quoted\" rain ", 2.0, dt.datetime(2026, 9, 1, 1, 2, 3, 4), None),
            (None, 0.0, None, None, None, None, None, dt.datetime(2026, 9, 1, 0, 0)),
        ],
        "city string, temperature double, humidity bigint, weather_main string, weather_description string, "
        "wind_speed double, api_timestamp timestamp, ingestion_timestamp timestamp",
    )
    encoded = M.encode_messages(readings)
    for row in encoded.collect():
        obj = B.strict_json(bytes(row["value"]).decode("utf-8"))
        assert sorted(obj) == sorted(B.FIELDS)
    topic = encoded.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                           F.current_timestamp().alias("msg_time"), "value")
    decoded = M.decode_messages(topic).drop("partition", "offset", "is_object")
    assert sorted(map(tuple, decoded.collect()), key=str) == sorted(map(tuple, readings.collect()), key=str)


def _brute(rows):
    out = {}
    for r in rows:
        outcome, obj = B.classify_message(r["value"])
        out[(r["partition"], r["offset"])] = (outcome, obj)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_topic_matches_plain_rules(spark, data_dir, folder):
    topic = read_topic_table(spark, f"{data_dir}/{folder}/topic_messages.parquet")
    expected = _brute(topic.collect())
    classified = M.classify_messages(topic)
    got = {(r["partition"], r["offset"]): r["_outcome"] for r in classified.select("partition", "offset", "_outcome").collect()}
    assert got == {k: v[0] for k, v in expected.items()}

    rejects = {(r["partition"], r["offset"]): (r["city"], r["reason"]) for r in M.reject_messages(classified).collect()}
    assert rejects == {k: (B.reject_city(o), v) for k, (v, o) in expected.items() if v != "accepted"}

    audit = {(r["partition"], r["offset"]): (r["city"], r["missing_fields"]) for r in M.audit_missing_fields(classified).collect()}
    want = {}
    for k, (v, o) in expected.items():
        if v == "accepted" and B.missing_fields(o):
            want[k] = (o.get("city"), B.missing_fields(o))
    assert audit == want

    filled = {(r["partition"], r["offset"]): r.asDict() for r in M.accepted_readings(classified).collect()}
    assert set(filled) == {k for k, (v, _) in expected.items() if v == "accepted"}
    for k, row in filled.items():
        ref = B.reading(expected[k][1])
        for f in B.FIELDS:
            if f in B.TIMES and ref[f] is not None:
                assert row[f].replace(tzinfo=UTC) == ref[f], (k, f)
            else:
                assert row[f] == ref[f], (k, f)

    types = {(r["partition"], r["offset"]): r["bad_fields"] for r in M.check_row_types(topic).collect()}
    assert types == {k: B.bad_fields(o) for k, (v, o) in expected.items() if v == "bad_type"}


def test_reconciliation_sums_to_records(spark, data_dir):
    topic = read_topic_table(spark, f"{data_dir}/odd/topic_messages.parquet")
    counts = {r["outcome"]: r["records"] for r in M.ingest_reconciliation(M.classify_messages(topic)).collect()}
    assert set(counts) == set(M.OUTCOMES)
    assert sum(counts.values()) == topic.count()


def test_unknown_key_does_not_change_a_reading(spark):
    """A record of exactly the eight keys is read in one pass, one with more keys key by key."""
    # Made up for the test.
    text = (
        '{"city":%s,"temperature":%s,"humidity":%s,"weather_main":"Rain","weather_description":"rain",'
        '"wind_speed":%s,"api_timestamp":%s,"ingestion_timestamp":"2026-09-01T00:00:00Z"%s}'
    )
    cases = [
        ('"a"', "1", "5", "2.50", '"2026-09-01T00:00:00"'),
        ('"\\u00e9\\n"', "1e400", "9223372036854775807", "1E-3", '"2026-13-01T00:00:00Z"'),
        ('""', "123456789012345678901234567890.5", "-0", "-7", '""'),
        ('"a"', "0.1234567890123456789012345678901234567890123", "9223372036854775808", "3", '"2026-09-01T00:00:00Z"'),
        ('"a"', '"5"', "5.0", "[1]", "7"),
        ("5", "null", "5", '{"city":"b"}', "null"),
    ]
    rows = [(i, n, (text % (*case, extra)).encode()) for i, case in enumerate(cases) for n, extra in enumerate(["", ',"x":1'])]
    messages = spark.createDataFrame(rows, "partition int, offset long, value binary")
    read = M.classify_messages(messages).select(
        "partition", "offset", "_outcome", "_bad_fields", "_missing_fields", *[M.typed_field(f).alias(f) for f in M.READING_FIELDS]
    )
    found = {(r["partition"], r["offset"]): tuple(r)[2:] for r in read.collect()}
    assert len(found) == 2 * len(cases)
    for i in range(len(cases)):
        assert found[i, 0] == found[i, 1]


def test_validation_is_compiled(spark):
    """The JVM only interprets a method of more than 8,000 bytes, which makes every record slow."""
    messages = spark.createDataFrame([(0, 0, b"{}")], "partition int, offset long, value binary")
    classified = M.classify_messages(messages).select("_outcome", "_missing_fields", *[M.typed_field(f).alias(f) for f in M.READING_FIELDS])
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(classified._jdf.queryExecution().executedPlan())
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) <= 8000
