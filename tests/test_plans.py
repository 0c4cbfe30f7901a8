"""Physical plans: no Python in the hot path, pruned scans, pushed filters, one parse per record."""

from __future__ import annotations

import re

import pytest

from stratus.operators import messages as M
from stratus.plans import queries as Q
from stratus.sources.topic import read_topic_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


BATCH = [
    "hourly_temp_trend",
    "weather_condition_summary",
    "city_temperature_ranking",
    "wind_analysis",
    "humidity_temp_correlation",
    "latest_readings",
    "latest_reading_per_city",
    "documented_range_violations",
    "approx_distinct_observations_by_city",
    "humidity_temp_pearson_by_city",
    "ingest_latency_by_city",
    "latency_quantiles_by_city",
    "repeated_poll_counts",
    "distinct_observations",
    "late_rows_by_hour",
    "flatten_responses",
    "fetch_failures",
    "decode_messages",
    "reject_messages",
    "fill_missing_fields",
    "ingest_reconciliation",
]


@pytest.mark.parametrize("name", BATCH)
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(Q, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize(
    "name, columns",
    [
        ("wind_analysis", {"city", "wind_speed"}),
        ("city_temperature_ranking", {"city", "temperature"}),
        ("hourly_temp_trend", {"city", "temperature", "api_timestamp"}),
        ("weather_condition_summary", {"city", "weather_main", "weather_description"}),
        ("humidity_temp_correlation", {"city", "temperature", "humidity", "api_timestamp"}),
    ],
)
def test_views_read_only_their_columns(spark, data_dir, name, columns):
    schemas = _read_schemas(_plan(getattr(Q, name)(spark, f"{data_dir}/sf0.001")))
    assert schemas
    for s in schemas:
        read = set(re.findall(r"(\w+):", s))
        assert read == columns, (name, s)


def test_range_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(Q.documented_range_violations(spark, f"{data_dir}/sf0.001"))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("humidity" in p for p in pushed)


def test_latest_is_a_take_ordered(spark, data_dir):
    plan = _plan(Q.latest_readings(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_each_record_is_parsed_once(spark, data_dir):
    topic = read_topic_table(spark, f"{data_dir}/sf0.001/topic_messages.parquet")
    for df in (M.accepted_readings(M.classify_messages(topic)), M.reject_messages(M.classify_messages(topic))):
        plan = _plan(df)
        assert plan.count("parseJson") == 1, plan
        assert "DataFilters: []" in plan


def test_aggregates_shuffle_once_after_partial_aggregation(spark, data_dir):
    plan = _plan(Q.wind_analysis(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_" in plan
