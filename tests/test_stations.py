"""Estimated temperatures against a search of all stations in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pytest

from stratus.operators.stations import estimate_missing_temperature, station_readings
from stratus.plans import queries
from stratus.schemas import RESPONSE_SCHEMA

NOON = dt.datetime(2026, 10, 1, 12, tzinfo=dt.timezone.utc)


def distance(a, b):
    """Great-circle distance in km by the haversine formula."""
    (p, l), (q, m) = (map(math.radians, place) for place in (a, b))
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((l - m) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def expected(readings):
    """Per fetch_id: mean temperature, place and distance of the nearest station."""
    donors = defaultdict(lambda: defaultdict(list))
    for r in readings:
        if r.temperature is not None and r.lat is not None:
            donors[r.hour][r.lat, r.lon].append(r.temperature)
    out = {}
    for r in readings:
        if r.temperature is None:
            others = [p for p in donors[r.hour] if p != (r.lat, r.lon)] if r.lat is not None else []
            near = min(others, key=lambda p: (round(distance((r.lat, r.lon), p), 4), p), default=None)
            temperatures = donors[r.hour][near] if near else []
            out[r.fetch_id] = (sum(temperatures) / len(temperatures), *near, distance((r.lat, r.lon), near)) if near else (None,) * 4
    return out


def check(estimates, readings):
    got = {r.fetch_id: tuple(r)[3:] for r in estimates.collect()}
    wanted = expected(readings.collect())
    assert got.keys() == wanted.keys()
    for key, row in wanted.items():
        assert got[key] == (row if row[0] is None else pytest.approx(row, abs=1e-3)), key
    return got


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_matches_a_search_of_all_stations(spark, data_dir, folder):
    responses = queries._responses(spark, f"{data_dir}/{folder}")
    assert check(queries.estimate_missing_temperature(spark, f"{data_dir}/{folder}"), station_readings(responses))


def response(key, lat, lon, temperature, hour=0):
    """A made-up answer of the weather API."""
    body = {"coord": {"lat": lat, "lon": lon}, "main": {"temp": temperature}}
    return key, f"c{key}", 200, json.dumps(body), None, NOON + dt.timedelta(hours=hour)


def test_places_near_borders_and_ties(spark):
    rng = random.Random(4)
    rows = [
        # Equally near to the north and the south; then across the date line, at a pole and opposite.
        response(1, 0, 0, None), response(2, 1, 0, 5.0), response(3, -1, 0, 7.0), response(4, -1, 0, 8.0),
        response(5, 10, 179.9, None), response(6, 10, -179.9, 1), response(7, 10, 178, 2),
        response(8, 90, 0, None), response(9, 89, 170, 3),
        response(10, 50, 20, None, 5), response(11, -50, -160, 4, 5), response(12, 50, 20, 9, 5),
        # No station, half of one, one out of range, one as text, and an hour without donors.
        response(13, None, 5, None), response(14, 91, 5, None), response(15, "3", 5, None), response(16, 3, 5, None, 9), response(17, 95, 0, 6),
    ]
    for key in range(100, 900):
        # Half of the stations lie close together.
        lat, lon = (rng.uniform(40, 42), rng.uniform(-1, 1)) if key % 2 else (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
        rows.append(response(key, round(lat, 3), round(lon, 3), rng.choice([None, rng.randrange(30)]), 20 + key % 3))
    readings = station_readings(spark.createDataFrame(rows, RESPONSE_SCHEMA)).persist()
    got = check(estimate_missing_temperature(readings), readings)
    assert got[1][:3] == (7.5, -1, 0) and got[5][:3] == (1, 10, -180 + 0.1) and got[10][:3] == (4, -50, -160)
    assert all(got[key] == (None,) * 4 for key in (13, 14, 15, 16))
    empty = readings.limit(0)
    assert estimate_missing_temperature(empty).count() == 0
    readings.unpersist()
