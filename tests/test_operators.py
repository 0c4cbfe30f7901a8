"""Distributed rank, unordered cap and the approximate monitoring reports against exact answers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from compare import duck
from stratus.operators.limits import cap_rows
from stratus.operators.ranking import rank_descending
from stratus.plans import duckdb_sql as SQL
from stratus.plans import queries as Q


def _brute_rank(values):
    present = [v for v in values if v is not None]
    return [
        1 + sum(1 for w in present if w > v) if v is not None else 1 + len(present)
        for v in values
    ]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_rank_matches_definition(spark, parts):
    rng = random.Random(parts)
    values = [rng.choice([None, 1.5, 2.0, 2.0, 3.25, -1.0, 0.0]) for _ in range(200)] + [5.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    ranked = {r["id"]: r["rank"] for r in rank_descending(df, "v", "rank", num_partitions=parts).collect()}
    assert [ranked[i] for i in range(len(values))] == _brute_rank(values)


def test_rank_plan_has_no_single_partition_window(spark):
    df = spark.range(1000).withColumn("v", (F.col("id") % 97).cast("double"))
    ranked = rank_descending(df, "v", "rank", num_partitions=4)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    ranking_side = plan.split("BroadcastExchange")[0]
    assert "SinglePartition" not in ranking_side
    assert "hashpartitioning(_rank_bucket" in ranking_side


@pytest.mark.parametrize("cap", [0, 1, 37, 1000, 5000])
def test_cap_rows(spark, cap):
    df = spark.range(0, 1000, 1, 6)
    kept = [r["id"] for r in cap_rows(df, cap).collect()]
    assert len(kept) == min(cap, 1000)
    assert len(set(kept)) == len(kept)


def test_approx_distinct_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    target = {r[0]: (r[1], r[2]) for r in duck(root, SQL.APPROX_DISTINCT_OBSERVATIONS_TARGET_SQL)}
    got = {r["city"]: (r["rows"], r["approx_observations"]) for r in Q.approx_distinct_observations_by_city(spark, root).collect()}
    assert set(got) == set(target)
    for city, (rows, est) in got.items():
        exact_rows, n = target[city]
        assert rows == exact_rows
        if n < 20:
            assert abs(est - n) <= 1
        else:
            assert abs(est - n) <= 0.05 * n


def test_latency_quantiles_are_values_of_the_right_rank(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = Q.scan_raw_weather(spark, root)
    lags = {}
    for r in raw.filter(F.col("api_timestamp").isNotNull() & F.col("ingestion_timestamp").isNotNull()).collect():
        lags.setdefault(r["city"], []).append((r["ingestion_timestamp"] - r["api_timestamp"]).total_seconds())
    got = {r["city"]: r for r in Q.latency_quantiles_by_city(spark, root).collect()}
    assert set(got) == set(lags)
    for city, values in lags.items():
        values.sort()
        n = len(values)
        row = got[city]
        assert row["pairs"] == n
        for q, col in ((0.5, "p50_lag_s"), (0.95, "p95_lag_s")):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - row[col]) < 1e-6]
            assert ranks, (city, col)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (city, col)


def test_reject_and_failure_summaries_add_up(spark, data_dir):
    root = f"{data_dir}/odd"
    rejects = Q.reject_messages(spark, root)
    summary = Q.reject_summary_by_reason(spark, root)
    assert summary.agg(F.sum("rejected")).first()[0] == rejects.count()
    failures = Q.fetch_failures(spark, root)
    fsum = Q.fetch_failure_summary(spark, root)
    assert fsum.agg(F.sum("failures")).first()[0] == failures.count()
    audit = Q.audit_missing_fields(spark, root)
    msum = Q.missing_field_summary(spark, root)
    assert msum.agg(F.sum("messages")).first()[0] == audit.select(F.explode("missing_fields")).count()


def test_distinct_observations_account_for_every_row(spark, data_dir):
    root = f"{data_dir}/odd"
    total = Q.distinct_observations(spark, root).agg(F.sum("polls")).first()[0]
    assert total == Q.scan_raw_weather(spark, root).count()
