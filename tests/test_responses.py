"""Flattening responses and listing failed polls: hand-made responses, then whole tables."""

from __future__ import annotations

import datetime as dt

import pytest

import bruteforce as B
from stratus.operators import responses as R
from stratus.schemas import RESPONSE_SCHEMA
from stratus.sources.responses import read_responses

UTC = dt.timezone.utc
AT = dt.datetime(2026, 3, 2, 14, 6, tzinfo=UTC)

# Made-up API responses for the test, one per rule.
CASES = [
    (200, '{"main":{"temp":9.05,"humidity":67},"weather":[{"main":"Clouds","description":"few clouds"},{"main":"Mist"}],'
          '"wind":{"speed":3},"dt":1772460300,"name":"X"}', None, None),
    (200, '{"main":{},"weather":[]}', None, None),
    (200, '{"main":{"temp":0},"dt":0}', None, None),
    (200, '{"wind":{"speed":1}}', None, "bad_shape"),
    (200, '{"main":{"temp":1},"wind":null}', None, "bad_shape"),
    (200, '{"main":{"temp":1},"weather":[null]}', None, "bad_shape"),
    (200, '{"main":null}', None, "bad_shape"),
    (200, '{"main":{"temp":"warm"}}', None, "bad_shape"),
    (200, '{"main":{"temp":1,"humidity":55.5}}', None, "bad_shape"),
    (200, "[1]", None, "bad_shape"),
    (404, '{"cod":"404","message":"city not found"}', None, "http_error"),
    (500, "{}", None, "http_error"),
    (204, "", None, "bad_body"),
    (502, "<html>", None, "bad_body"),
    (200, '{"main":{"temp":1}', None, "bad_body"),
    (None, None, "timeout", "timeout"),
    (None, None, "ConnectionError: reset", "request_error"),
]


@pytest.fixture(scope="module")
def responses(spark):
    rows = [(i, "City", s, b, e, AT) for i, (s, b, e, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_reasons(responses):
    got = {r["fetch_id"]: r["reason"] for r in R.fetch_failures(responses).collect()}
    for i, (_, _, _, expected) in enumerate(CASES):
        assert got.get(i) == expected, CASES[i]


def test_messages(responses):
    got = {r["fetch_id"]: r["message"] for r in R.fetch_failures(responses).collect()}
    assert got[10] == "city not found"
    assert got[11] == "Unknown error"
    assert got[15] == "timeout"
    assert got[16] == "ConnectionError: reset"
    assert got[12] is None


def test_flattened_values(responses):
    rows = {r["fetch_id"]: r for r in R.flatten_responses(responses).collect()}
    assert set(rows) == {0, 1, 2}
    first = rows[0]
    assert (first["city"], first["temperature"], first["humidity"]) == ("City", 9.05, 67)
    assert (first["weather_main"], first["weather_description"], first["wind_speed"]) == ("Clouds", "few clouds", 3.0)
    assert first["api_timestamp"] == dt.datetime(2026, 3, 2, 14, 5)
    assert first["ingestion_timestamp"] == AT.replace(tzinfo=None)
    assert rows[1]["temperature"] is None and rows[1]["weather_main"] is None
    assert rows[2]["temperature"] == 0.0 and rows[2]["api_timestamp"] is None
    kept = {r["fetch_id"] for r in R.require_temperature(R.flatten_responses(responses)).collect()}
    assert kept == {0, 2}


def test_ok_responses_is_status_200_only(responses):
    assert {r["fetch_id"] for r in R.ok_responses(responses).collect()} == {
        i for i, c in enumerate(CASES) if c[0] == 200
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_matches_plain_rules(spark, data_dir, folder):
    responses = read_responses(spark, f"{data_dir}/{folder}/api_responses.parquet")
    rows = responses.collect()
    expected_fail, expected_read = {}, {}
    for r in rows:
        reason, obj = B.classify_response(r["status_code"], r["body"], r["error"])
        if reason is None:
            fetched = r["fetched_at"].replace(tzinfo=UTC)
            expected_read[r["fetch_id"]] = B.response_reading(r["city"], obj, fetched)
        else:
            expected_fail[r["fetch_id"]] = (reason, B.response_message(reason, obj, r["error"]))
    failures = {r["fetch_id"]: (r["reason"], r["message"]) for r in R.fetch_failures(responses).collect()}
    assert failures == expected_fail
    flat = {r["fetch_id"]: r.asDict() for r in R.flatten_responses(responses).collect()}
    assert set(flat) == set(expected_read)
    assert not set(flat) & set(failures)
    assert len(flat) + len(failures) == len(rows)
    for k, row in flat.items():
        ref = expected_read[k]
        for f in B.FIELDS:
            got = row[f]
            if isinstance(got, dt.datetime):
                got = got.replace(tzinfo=UTC)
            assert got == ref[f], (k, f)
