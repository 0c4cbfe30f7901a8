"""The five views: a hand-checked seven-row table, and whole tables against DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from stratus.operators import monitoring
from stratus.operators import views as V
from stratus.plans import duckdb_sql as SQL
from stratus.plans import queries as Q
from stratus.plans import jobs
from stratus.plans.catalog import create_raw_table, open_table, register_views, table_property, view_row_counts
from stratus.schemas import RAW_SCHEMA
from stratus.sources.warehouse import append_raw


def _t(h, m=0, s=0):
    return dt.datetime(2026, 3, 2, h, m, s)


# A repeated poll, an hour edge, a rank tie, every category boundary and NULL keys.
SEVEN = [
    ("A", 10.0, 80, "Clear", "clear sky", 3.0, _t(13, 10)),
    ("A", 10.0, 80, "Clear", "clear sky", 3.0, _t(13, 10)),
    ("A", 13.0, 50, "Clouds", "few clouds", 3.0, _t(14)),
    ("B", 11.0, 49, "Clear", "clear sky", 2.996, _t(13, 59, 59)),
    ("C", 11.004, None, None, None, None, None),
    ("D", 0.0, 79, "Rain", "light rain", 8.0, _t(13)),
    (None, -1.0, 100, "Snow", "snow", 14.0, _t(13)),
]


@pytest.fixture(scope="module")
def seven(spark):
    rows = [r + (_t(15), _t(15, 1)) for r in SEVEN]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_ranking(seven):
    got = _by(V.city_temperature_ranking(seven), "city")
    expect = {
        "A": (11.0, 10.0, 13.0, 3.0, 2),
        "B": (11.0, 11.0, 11.0, 0.0, 2),
        "C": (11.0, 11.0, 11.0, 0.0, 1),
        "D": (0.0, 0.0, 0.0, 0.0, 4),
        None: (-1.0, -1.0, -1.0, 0.0, 5),
    }
    for city, values in expect.items():
        r = got[(city,)]
        assert (r["avg_temp"], r["min_temp"], r["max_temp"], r["temp_range"], r["rank_hottest"]) == values


def test_wind(seven):
    got = _by(V.wind_analysis(seven), "city")
    expect = {
        "A": (3.0, 3.0, "Light Breeze"),
        "B": (3.0, 3.0, "Calm"),
        "C": (None, None, "Strong Wind"),
        "D": (8.0, 8.0, "Moderate Wind"),
        None: (14.0, 14.0, "Strong Wind"),
    }
    for city, values in expect.items():
        r = got[(city,)]
        assert (r["avg_wind_speed"], r["max_wind_speed"], r["wind_category"]) == values


def test_conditions(seven):
    got = _by(V.weather_condition_summary(seven), "city", "weather_main")
    assert (got[("A", "Clear")]["occurrence_count"], got[("A", "Clear")]["percentage"]) == (2, 66.67)
    assert (got[("A", "Clouds")]["occurrence_count"], got[("A", "Clouds")]["percentage"]) == (1, 33.33)
    assert got[("C", None)]["percentage"] == 100.0
    assert got[(None, "Snow")]["occurrence_count"] == 1


def test_hourly_and_humidity(seven):
    trend = V.hourly_temp_trend(seven).collect()
    keys = [(r["city"], r["hour"]) for r in trend]
    assert keys == [(None, _t(13)), ("A", _t(13)), ("A", _t(14)), ("B", _t(13)), ("C", None), ("D", _t(13))]
    by = {(r["city"], r["hour"]): r for r in trend}
    assert by[("C", None)]["avg_temp"] == 11.004
    hum = _by(V.humidity_temp_correlation(seven), "city", "hour")
    assert (hum[("A", _t(13))]["avg_humidity"], hum[("A", _t(13))]["humidity_category"]) == (80.0, "High Humidity")
    assert hum[("A", _t(14))]["humidity_category"] == "Moderate Humidity"
    assert hum[("B", _t(13))]["humidity_category"] == "Low Humidity"
    assert (hum[("C", None)]["avg_temp"], hum[("C", None)]["avg_humidity"]) == (11.0, None)
    assert hum[("C", None)]["humidity_category"] == "Low Humidity"
    assert hum[("D", _t(13))]["humidity_category"] == "Moderate Humidity"


def test_latest(seven, spark):
    rows = V.latest_readings(seven, 3).collect()
    assert len(rows) == 3
    per_city = _by(V.latest_reading_per_city(seven), "city")
    assert set(per_city) == {("A",), ("B",), ("C",), ("D",), (None,)}


def _ordered(df):
    return sorted(df.collect(), key=str)


def test_one_name_for_declaring_loading_reading_and_repairing(spark, scratch):
    name, rows = "raw_weather_test", spark.createDataFrame([r + (_t(15), _t(15, 1)) for r in SEVEN], RAW_SCHEMA)
    table = create_raw_table(spark, name, f"{scratch}/raw")
    views = register_views(spark, name)
    assert spark.table(name).columns == RAW_SCHEMA.fieldNames()

    def counts():
        return {r["view_name"]: r["row_count"] for r in view_row_counts(spark, views).collect()}

    assert set(counts().values()) == {0}
    append_raw(table, rows)
    full = {"hourly_temp_trend": 6, "weather_condition_summary": 6, "city_temperature_ranking": 5, "wind_analysis": 5, "humidity_temp_correlation": 6}
    assert counts() == full
    for view in views:
        assert _ordered(spark.table(view)) == _ordered(V.view(view, rows)) and spark.table(view).dtypes == V.view(view, rows).dtypes
    assert create_raw_table(spark, name, f"{scratch}/other").location == table.location and spark.table(name).count() == 7
    assert jobs.repair_table(spark, name, f"{scratch}/repaired") == 1 and table_property(spark, name, "copies_removed") == "1"
    assert spark.table(name).count() == 6 and table.scan(spark).count() == 7 and counts() == full
    append_raw(open_table(spark, name), rows.limit(1).withColumn("city", F.lit("New")))
    assert spark.table(name).count() == 7 and counts()["wind_analysis"] == 6
    comments = {r["col_name"]: r["comment"] for r in spark.sql(f"DESCRIBE TABLE {name}").collect()}
    assert comments["temperature"] == "Temperature of the air, °C; never missing"
    spark.sql(f"DROP VIEW {name}")


CHECKED = {
    "hourly_temp_trend": SQL.HOURLY_TEMP_TREND_SQL,
    "weather_condition_summary": SQL.WEATHER_CONDITION_SUMMARY_SQL,
    "city_temperature_ranking": SQL.CITY_TEMPERATURE_RANKING_SQL,
    "wind_analysis": SQL.WIND_ANALYSIS_SQL,
    "humidity_temp_correlation": SQL.HUMIDITY_TEMP_CORRELATION_SQL,
    "incremental_hourly_refresh": SQL.HOURLY_TEMP_TREND_SQL,
    "scan_raw_weather": SQL.SCAN_RAW_WEATHER_SQL,
    "documented_range_violations": SQL.DOCUMENTED_RANGE_VIOLATIONS_SQL,
    "repeated_poll_counts": SQL.REPEATED_POLL_COUNTS_SQL,
    "distinct_observations": SQL.DISTINCT_OBSERVATIONS_SQL,
    "late_rows_by_hour": SQL.LATE_ROWS_BY_HOUR_SQL,
    "city_name_variants": SQL.CITY_NAME_VARIANTS_SQL,
    "daily_city_summary": SQL.DAILY_CITY_SUMMARY_SQL,
    "hourly_coverage_gaps": SQL.HOURLY_COVERAGE_GAPS_SQL,
    "condition_duration_by_city": SQL.CONDITION_DURATION_BY_CITY_SQL,
    "stale_station_report": SQL.STALE_STATION_REPORT_SQL,
    "ingest_latency_by_city": SQL.INGEST_LATENCY_BY_CITY_SQL,
    "humidity_temp_pearson_by_city": SQL.HUMIDITY_TEMP_PEARSON_BY_CITY_SQL,
    "read_landed_responses": SQL.READ_LANDED_RESPONSES_SQL,
    "ok_responses": SQL.OK_RESPONSES_SQL,
    "export_raw_csv": SQL.SCAN_RAW_WEATHER_SQL,
    "capped_export": SQL.SCAN_RAW_WEATHER_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    assert_same_rows(getattr(Q, name)(spark, root), duck(root, CHECKED[name]), rel=1e-9)


def _readings(spark, rows):
    """Readings with the given city, temperature and wind speed; all else is the same in each."""
    schema = "city string, temperature double, wind_speed double"
    base = spark.createDataFrame(rows, schema)
    at = F.timestamp_seconds(F.lit(1_790_000_000))
    more = {"humidity": F.lit(50).cast("long"), "weather_main": F.lit("Clear"), "weather_description": F.lit("clear sky")}
    return base.withColumns(more | {c: at for c in ("api_timestamp", "ingestion_timestamp", "processing_timestamp")})


def test_means_are_not_rounded_before_they_are_used(spark):
    rows = [("third", 0.0, 2.999999), ("third", 0.0, 3.0), ("third", 1.0, 3.0), ("a", 20.0, 3.0), ("b", 20.0, 3.0)]
    rows += [("b", 20.000001, 3.0), ("b", 20.0, 3.0)]
    raw = _readings(spark, rows)
    means = {r["city"]: r["avg_temp"] for r in V.hourly_temp_trend(raw).collect()}
    assert means["third"] == 1 / 3
    assert {r["city"]: r["wind_category"] for r in V.wind_analysis(raw).collect()}["third"] == "Calm"
    ranks = {r["city"]: r["rank_hottest"] for r in V.city_temperature_ranking(raw).collect()}
    assert ranks == {"b": 1, "a": 2, "third": 3}


def test_very_large_values_count(spark):
    raw = _readings(spark, [("x", 1e19, 1.0), ("x", 1.0, 1e33)])
    row = V.city_temperature_ranking(raw).first()
    assert (row["avg_temp"], row["max_temp"]) == (5e18, 1e19)
    assert V.wind_analysis(raw).first()["max_wind_speed"] == 1e33


def _seen(spark, rows):
    """Readings of one temperature with the given city, event time in seconds and condition."""
    seen = spark.createDataFrame(rows, "city string, at long, weather_main string")
    return seen.select("city", "weather_main", F.timestamp_seconds("at").alias("api_timestamp"))


def test_condition_durations_worked_out_by_hand(spark):
    day = 86_400
    rows = [("A", 0, "Rain"), ("A", 0, "Clear"), ("A", 600, "Rain"), ("A", 600, None), ("A", 3 * day, "Clear")]
    rows += [("B", 5, None), (None, 10, "Snow"), (None, 10, "Snow"), (None, 40, "Snow"), ("A", None, "Fog")]
    found = {(r["city"], r["weather_main"]): tuple(r)[2:] for r in monitoring.condition_duration_by_city(_seen(spark, rows)).collect()}
    rain = 3 * day - 600
    assert found == {
        ("A", "Clear"): (600.0, 600.0, pytest.approx(100 * 600 / (3 * day))),
        ("A", "Rain"): (float(rain), float(rain), pytest.approx(100 * rain / (3 * day))),
        ("B", None): (0.0, 0.0, None),
        (None, "Snow"): (30.0, 30.0, 100.0),
    }


def test_long_gaps_are_listed_hour_by_hour(spark):
    hours = [0, 1, 3, 3 + 2001]
    gaps = monitoring.hourly_coverage_gaps(_seen(spark, [("A", h * 3600, None) for h in hours] + [("B", 0, None)]))
    found = sorted(r[0] for r in gaps.select(F.unix_seconds("hour") / 3600).collect())
    assert found == [2, *range(4, 2004)]


def test_declared_table_describes_its_columns(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = Q.create_raw_table(spark, root).orderBy("position").collect()
    raw = spark.read.parquet(f"{root}/raw_weather.parquet")
    filled = raw.agg(*[F.count(c).alias(c) for c in raw.columns]).first().asDict()
    assert [(r["position"], r["column_name"], r["data_type"], r["filled_rows"]) for r in rows] == [
        (k, name, kind, filled[name]) for k, (name, kind) in enumerate(raw.dtypes, 1)
    ]
    assert all(r["description"] for r in rows)
