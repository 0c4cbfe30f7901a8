"""Repairs, alerts and comparisons of cities: cases worked out by hand, and whole tables against DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from stratus.operators import climate
from stratus.operators import messages as M
from stratus.operators.alerts import wind_episodes, wind_observations
from stratus.operators.monitoring import delivery_audit
from stratus.plans import duckdb_sql as SQL
from stratus.plans import jobs, queries
from stratus.schemas import RAW_SCHEMA, READING_SCHEMA, TOPIC_SCHEMA
from stratus.plans.catalog import create_raw_table
from stratus.streaming.live import refuse_foreign_store
from tests.compare import assert_same_rows, duck

UTC = dt.timezone.utc


def at(day, hour, minute=0):
    return dt.datetime(2026, 9, day, hour, minute, tzinfo=UTC)


def raw(spark, rows):
    """Readings of (city, temperature, wind speed, event time)."""
    full = [(city, t, None, None, None, wind, time, time, time or at(1, 0)) for city, t, wind, time in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def _records(spark, texts):
    # Messages made up for this test, with the slips that it is about.
    rows = [(0, k, at(1, 0), bytearray(text.encode())) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_mended_numbers(spark):
    cases = {
        '{"temperature": " 9.05 "}': (9.05, None, None),
        '{"temperature": "1e1", "wind_speed": "-0.5"}': (10.0, None, None),
        '{"temperature": 1, "humidity": 54.5}': (1.0, 55, None),
        '{"temperature": 1, "humidity": "-2.5"}': (1.0, -3, None),
        '{"temperature": 1, "humidity": 0.49999999999999999999999}': (1.0, 0, None),
        '{"temperature": 1, "humidity": 1e30}': (None, None, "bad_type"),
        '{"temperature": "09"}': (None, None, "bad_type"),
        '{"temperature": "NaN"}': (None, None, "bad_type"),
        '{"temperature": "1", "city": 5}': (None, None, "bad_type"),
        '{"humidity": "7"}': (None, None, "missing_temperature"),
        "{": (None, None, "malformed"),
    }
    found = M.reprocess_rejects(_records(spark, cases)).orderBy("offset").collect()
    assert [(r.temperature, r.humidity, r.reason) for r in found] == list(cases.values())
    assert [r.recovered for r in found] == [reason is None for *_, reason in cases.values()]


def test_reprocessing_twice_loads_once(spark, scratch):
    outputs, verdicts = jobs.LoaderOutputs.under(scratch), jobs.verdict_table(f"{scratch}/verdicts")
    jobs.load_messages(_records(spark, ['{"temperature": "3"}', '{"temperature": 4}', "["]), outputs, "first")
    for _ in range(2):
        jobs.reprocess_quarantine(spark, outputs, verdicts)
        assert sorted(r.temperature for r in outputs.warehouse.scan(spark).collect()) == [3.0, 4.0]
        assert [r.reason for r in verdicts.scan(spark).filter("NOT recovered").collect()] == ["malformed"]


def test_repair_drops_exact_copies_only(spark, scratch):
    table = create_raw_table(spark, "repaired_readings", f"{scratch}/old")
    row, other = ("A", 1.0, None, at(1, 1)), ("a", 1.0, None, at(1, 1))
    table.append(raw(spark, [row, row, other]))
    table.append(raw(spark, [row, (None, None, None, None), (None, None, None, None)]))
    assert jobs.repair_table(spark, "repaired_readings", f"{scratch}/new") == 3
    assert sorted(str(r.city) for r in spark.table("repaired_readings").collect()) == ["A", "None", "a"]
    assert table.scan(spark).count() == 6
    assert jobs.repair_table(spark, "repaired_readings", f"{scratch}/newer") == 0


def test_wind_episodes(spark):
    rows = [
        ("A", 0.0, 14.0, at(1, 22)), ("A", 0.0, 3.0, at(1, 22)), ("A", 0.0, 20.0, at(2, 1)), ("A", 0.0, 13.9, at(3, 5)),
        ("A", 0.0, 15.0, at(3, 6)), ("A", 0.0, None, at(3, 7)), (None, 0.0, 16.0, at(1, 1)), ("B", 0.0, 1.0, at(1, 1)),
    ]
    found = {(r.city, r.started_at.day): r for r in wind_episodes(wind_observations(raw(spark, rows))).collect()}
    assert set(found) == {("A", 1), ("A", 3), (None, 1)}
    first, last = found["A", 1], found["A", 3]
    assert (first.observations, first.peak_wind, first.ended_at.day, first.last_seen_at.day) == (2, 20.0, 3, 2)
    assert (last.observations, last.ended_at) == (1, None)


def test_a_value_at_the_limit_is_no_outlier(spark):
    # Quartiles 10.1 and 10.4, so the limits are 9.2 and 11.3.
    temperatures = [9.2, 10.1, 10.1, 10.2, 10.3, 10.3, 10.4, 10.4, 11.3]
    rows = [("A", t, None, at(1, 1)) for t in temperatures]
    assert climate.temperature_outliers(raw(spark, rows)).count() == 0
    beyond = [("A", 11.31, None, at(1, 1)) if t == 11.3 else ("A", t, None, at(1, 1)) for t in temperatures]
    assert [r.temperature for r in climate.temperature_outliers(raw(spark, beyond)).collect()] == [11.31]


def test_forecast_learns_from_the_past_only(spark):
    start = at(20, 0)
    past = [("A", 10.0 + day + (5 if hour == 12 else -5), 0.0, at(day, hour)) for day in range(1, 20) for hour in (0, 12)]
    later = [("A", 99.0, 0.0, at(20, 3)), ("B", 1.0, 0.0, at(20, 3))]
    known = climate.temperature_forecast(raw(spark, past), start, 48).orderBy("hour").collect()
    found = climate.temperature_forecast(raw(spark, past + later), start, 48).orderBy("hour").collect()
    assert [r.forecast_temp for r in found] == pytest.approx([r.forecast_temp for r in known])
    assert len(found) == 48 and found[3].actual_temp == 99.0
    assert found[12].forecast_temp == pytest.approx(35.0, abs=1.5)
    assert found[24].forecast_temp == pytest.approx(26.0, abs=1.5)


def test_delivery_audit_counts_equal_readings_once(spark):
    def stage(*rows):
        return spark.createDataFrame([(c, t, None, None, None, None, None, time) for c, t, time in rows], READING_SCHEMA)

    a, b, c, cold = ("A", 1.0, at(1, 1)), ("A", 2.0, at(1, 2)), ("A", 3.0, None), ("A", None, at(1, 1))
    rows = delivery_audit(stage(a, a, b, cold), stage(a, a, c), stage(c, c)).collect()
    found = {str(r.day): tuple(r)[2:] for r in rows}
    assert found == {"2026-09-01": (2, 1, 0, 1, 1), "None": (0, 1, 1, 0, 0)}


def test_a_filled_store_refuses_a_new_checkpoint(spark, scratch):
    store = jobs.hourly_store(scratch)
    refuse_foreign_store(spark, store, 0)
    for seq in (0, 1):
        store.write(spark.createDataFrame([], store.schema), seq)
        if seq == 0:
            refuse_foreign_store(spark, store, 0)
    store.write(spark.createDataFrame([("A", at(1, 1), None, 0, None, None)], store.schema), 2)
    with pytest.raises(ValueError, match="another checkpoint"):
        refuse_foreign_store(spark, store, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repair_warehouse_table, SQL.REPAIRED_WAREHOUSE_SQL),
        (queries.temperature_outliers, SQL.TEMPERATURE_OUTLIERS_SQL),
        (queries.local_hour_temperature_profile, SQL.LOCAL_HOUR_TEMPERATURE_SQL),
        (lambda spark, root: wind_episodes(wind_observations(queries.scan_raw_weather(spark, root))), SQL.WIND_EPISODES_SQL),
    ],
    ids=["repair", "outliers", "local hour", "wind"],
)
def test_whole_tables_match_duckdb(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    assert_same_rows(query(spark, root), duck(root, sql))
