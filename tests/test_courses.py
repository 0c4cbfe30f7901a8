"""Climate reports and repairs against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import pytest
from stratus.plans import jobs, queries
from stratus.schemas import READING_FIELDS
from stratus.sources.responses import read_responses
from stratus.sources.topic import read_topic_table
from stratus.sources.warehouse import raw_table, read_raw

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def readings(spark, root):
    return read_raw(spark, f"{root}/raw_weather.parquet").collect()


def by_city(readings):
    out = defaultdict(list)
    for r in readings:
        out[r.city].append(r)
    return out


def test_one_spelling_for_each_city(spark, root, readings):
    counts = defaultdict(Counter)
    for r in readings:
        if r.city is not None:
            counts[r.city.strip(" ").lower()][r.city.strip(" ")] += 1
    best = {key: min(names, key=lambda n: (-names[n], n)) for key, names in counts.items()}
    expected = Counter((None if r.city is None else best[r.city.strip(" ").lower()], *tuple(r)[1:]) for r in readings)
    assert Counter(map(tuple, queries.unify_city_names(spark, root).collect())) == expected


def test_lost_readings_are_loaded_once(spark, root, scratch):
    warehouse = raw_table(f"{scratch}/raw", (f"{root}/linked_weather.parquet",))
    warehouse.ensure(spark)
    responses, messages = read_responses(spark, f"{root}/linked_responses.parquet"), read_topic_table(spark, f"{root}/linked_messages.parquet")
    before = Counter(tuple(r) for r in warehouse.scan(spark).collect())
    lost = jobs.backfill_lost_readings(responses, messages, warehouse, f"{scratch}/lost").collect()
    after = warehouse.scan(spark).select(*READING_FIELDS).collect()
    assert lost and {r.found_in for r in lost} == {"responses", "topic"}
    assert Counter(map(tuple, after)) == Counter(k[:8] for k in before.elements()) + Counter(tuple(r)[:8] for r in lost)
    assert not {tuple(r)[:8] for r in lost} & {k[:8] for k in before} and len({tuple(r)[:8] for r in lost}) == len(lost)
    assert jobs.backfill_lost_readings(responses, messages, warehouse, f"{scratch}/again").count() == 0
