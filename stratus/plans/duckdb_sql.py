"""Reference SQL for DuckDB, over views named after the tables, for checking the Spark queries.

Means and rounding are stated exactly: values are summed as integer micro-units (6 decimal
places), and a mean is rounded to 2 places, half away from zero, in one step from sum and count.
Integer arithmetic avoids DuckDB's
division of decimals, which yields a double.
"""

from __future__ import annotations


def _micro(x: str) -> str:
    """A double as an integer count of millionths."""
    return f"CAST(CAST({x} AS DECIMAL(24,6)) * 1000000 AS HUGEINT)"


def _half_away(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero (``den`` positive)."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def _round2(micros: str) -> str:
    """Millionths rounded to hundredths, as a double."""
    return f"(CAST({_half_away(micros, '10000')} AS DOUBLE) / 100)"


def _mean2(total: str, n: str) -> str:
    """A mean of millionths, rounded to hundredths, as a double."""
    return f"(CAST({_half_away(total, f'({n} * 10000)')} AS DOUBLE) / 100)"


_HOUR = "(date_trunc('hour', api_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"

HOURLY_TEMP_TREND_SQL = f"""
WITH g AS (
  SELECT city, {_HOUR} AS hour,
         sum({_micro('temperature')}) AS s, count(temperature) AS n,
         min(temperature) AS min_temp, max(temperature) AS max_temp
  FROM raw_weather
  GROUP BY ALL
)
SELECT city, hour, CAST(s AS DOUBLE) / 1000000 / n AS avg_temp, min_temp, max_temp
FROM g
ORDER BY city ASC NULLS FIRST, hour ASC NULLS FIRST
"""

WEATHER_CONDITION_SUMMARY_SQL = """
WITH g AS (
  SELECT city, weather_main, weather_description, count(*) AS n
  FROM raw_weather
  GROUP BY ALL
)
SELECT city, weather_main, weather_description, n AS occurrence_count,
       CAST((2 * 10000 * n + sum(n) OVER (PARTITION BY city)) // (2 * sum(n) OVER (PARTITION BY city)) AS DOUBLE)
         / 100 AS percentage
FROM g
"""

CITY_TEMPERATURE_RANKING_SQL = f"""
WITH g AS (
  SELECT city, sum({_micro('temperature')}) AS s, count(temperature) AS n,
         {_micro('min(temperature)')} AS lo, {_micro('max(temperature)')} AS hi
  FROM raw_weather
  GROUP BY city
)
SELECT city, {_mean2('s', 'n')} AS avg_temp, {_round2('lo')} AS min_temp, {_round2('hi')} AS max_temp,
       {_round2('hi - lo')} AS temp_range,
       rank() OVER (ORDER BY CAST(s AS DOUBLE) / n DESC NULLS LAST) AS rank_hottest
FROM g
"""

WIND_ANALYSIS_SQL = f"""
WITH g AS (
  SELECT city, sum({_micro('wind_speed')}) AS s, count(wind_speed) AS n, {_micro('max(wind_speed)')} AS hi
  FROM raw_weather
  GROUP BY city
)
SELECT city, {_mean2('s', 'n')} AS avg_wind_speed, {_round2('hi')} AS max_wind_speed,
       CASE WHEN s < 3000000 * n THEN 'Calm'
            WHEN s < 8000000 * n THEN 'Light Breeze'
            WHEN s < 14000000 * n THEN 'Moderate Wind'
            ELSE 'Strong Wind' END AS wind_category
FROM g
"""

HUMIDITY_TEMP_CORRELATION_SQL = f"""
WITH g AS (
  SELECT city, {_HOUR} AS hour,
         sum({_micro('temperature')}) AS ts, count(temperature) AS tn,
         sum({_micro('humidity')}) AS hs, count(humidity) AS hn
  FROM raw_weather
  GROUP BY ALL
)
SELECT city, hour, {_mean2('ts', 'tn')} AS avg_temp, {_mean2('hs', 'hn')} AS avg_humidity,
       CASE WHEN hs >= 80000000 * hn THEN 'High Humidity'
            WHEN hs >= 50000000 * hn THEN 'Moderate Humidity'
            ELSE 'Low Humidity' END AS humidity_category
FROM g
"""

SCAN_RAW_WEATHER_SQL = """
SELECT city, temperature, humidity, weather_main, weather_description, wind_speed,
       api_timestamp, ingestion_timestamp, processing_timestamp
FROM raw_weather
"""

DOCUMENTED_RANGE_VIOLATIONS_SQL = """
SELECT city, temperature, humidity, weather_main, weather_description, wind_speed,
       api_timestamp, ingestion_timestamp, processing_timestamp
FROM raw_weather
WHERE humidity < 0 OR humidity > 100
"""

REPEATED_POLL_COUNTS_SQL = """
SELECT city, api_timestamp, count(*) AS polls,
       min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM raw_weather
WHERE api_timestamp IS NOT NULL
GROUP BY city, api_timestamp
"""

DISTINCT_OBSERVATIONS_SQL = """
SELECT city, temperature, humidity, weather_main, weather_description, wind_speed, api_timestamp,
       count(*) AS polls, min(ingestion_timestamp) AS first_ingested
FROM raw_weather
GROUP BY city, temperature, humidity, weather_main, weather_description, wind_speed, api_timestamp
"""

LATE_ROWS_BY_HOUR_SQL = f"""
SELECT city, {_HOUR} AS hour, count(*) AS rows,
       count(*) FILTER (WHERE ingestion_timestamp >= {_HOUR} + INTERVAL 2 HOUR) AS late_rows,
       max(epoch_us(ingestion_timestamp) - epoch_us(api_timestamp)) / 1000000.0 AS max_delay_s
FROM raw_weather
WHERE api_timestamp IS NOT NULL
GROUP BY ALL
"""

INGEST_LATENCY_BY_CITY_SQL = """
WITH d AS (
  SELECT city,
         CAST(epoch_us(ingestion_timestamp) - epoch_us(api_timestamp) AS HUGEINT) AS fetch_us,
         CAST(epoch_us(processing_timestamp) - epoch_us(ingestion_timestamp) AS HUGEINT) AS load_us
  FROM raw_weather
)
SELECT city, count(*) AS readings,
       CAST(sum(fetch_us) AS DOUBLE) / count(fetch_us) / 1000000 AS avg_fetch_lag_s,
       max(fetch_us) / 1000000.0 AS max_fetch_lag_s,
       CAST(sum(load_us) AS DOUBLE) / count(load_us) / 1000000 AS avg_load_lag_s,
       max(load_us) / 1000000.0 AS max_load_lag_s
FROM d
GROUP BY city
"""

HUMIDITY_TEMP_PEARSON_BY_CITY_SQL = """
WITH p AS (
  SELECT city,
         CASE WHEN temperature IS NOT NULL AND humidity IS NOT NULL THEN temperature END AS t,
         CASE WHEN temperature IS NOT NULL AND humidity IS NOT NULL THEN CAST(humidity AS DOUBLE) END AS h
  FROM raw_weather
), g AS (
  SELECT city, count(t) AS pairs, covar_samp(t, h) AS cov, stddev_samp(t) AS st, stddev_samp(h) AS sh
  FROM p
  GROUP BY city
)
SELECT city, pairs, CASE WHEN pairs >= 2 AND st > 0 AND sh > 0 THEN cov / (st * sh) END AS pearson_r
FROM g
"""

READ_LANDED_RESPONSES_SQL = """
SELECT fetch_id, city, status_code, body, error, fetched_at FROM api_responses
"""

OK_RESPONSES_SQL = """
SELECT fetch_id, city, status_code, body, error, fetched_at FROM api_responses WHERE status_code = 200
"""

APPROX_DISTINCT_OBSERVATIONS_TARGET_SQL = """
SELECT city, count(*) AS rows, count(DISTINCT api_timestamp) AS target FROM raw_weather GROUP BY city
"""

LATENCY_PAIRS_SQL = """
SELECT city, count(*) AS pairs
FROM raw_weather
WHERE api_timestamp IS NOT NULL AND ingestion_timestamp IS NOT NULL
GROUP BY city
"""

CITY_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT city, count(*) AS n FROM raw_weather WHERE city IS NOT NULL GROUP BY city
)
SELECT lower(trim(city)) AS folded_city, list_sort(list(city)) AS spellings, sum(n) AS rows
FROM s
GROUP BY lower(trim(city))
HAVING count(*) > 1
"""

DAILY_CITY_SUMMARY_SQL = f"""
WITH g AS (
  SELECT city, CAST(api_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
         sum({_micro('temperature')}) AS s, count(temperature) AS n,
         min(temperature) AS min_temp, max(temperature) AS max_temp
  FROM raw_weather
  GROUP BY ALL
)
SELECT city, day, readings, {_mean2('s', 'n')} AS avg_temp, min_temp, max_temp
FROM g
"""

HOURLY_COVERAGE_GAPS_SQL = f"""
WITH h AS (
  SELECT DISTINCT city, {_HOUR} AS hour FROM raw_weather WHERE api_timestamp IS NOT NULL
), span AS (
  SELECT city, min(hour) AS first_hour, max(hour) AS last_hour FROM h GROUP BY city
), expected AS (
  SELECT city, unnest(range(first_hour, last_hour + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour FROM span
)
SELECT e.city, e.hour
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.city IS NOT DISTINCT FROM e.city AND h.hour = e.hour)
"""

CONDITION_DURATION_BY_CITY_SQL = """
WITH seen AS (
  SELECT city, api_timestamp AS t, min(weather_main) AS weather_main
  FROM raw_weather WHERE api_timestamp IS NOT NULL GROUP BY ALL
), lasting AS (
  SELECT city, weather_main, coalesce(epoch_us(lead(t) OVER (PARTITION BY city ORDER BY t)) - epoch_us(t), 0) AS us
  FROM seen
), totals AS (
  SELECT city, weather_main, sum(us) AS total, max(us) AS longest FROM lasting GROUP BY ALL
)
SELECT city, weather_main, total / 1e6 AS duration_s, longest / 1e6 AS longest_s,
       100.0 * total / nullif(sum(total) OVER (PARTITION BY city), 0) AS percentage
FROM totals
"""

STALE_STATION_REPORT_SQL = """
WITH t AS (
  SELECT city, (epoch_us(ingestion_timestamp) - epoch_us(api_timestamp)) / 1000000.0 AS lag
  FROM raw_weather
  WHERE api_timestamp IS NOT NULL AND ingestion_timestamp IS NOT NULL
)
SELECT city, count(*) AS timed_readings, count(*) FILTER (WHERE lag > 3600) AS stale_readings,
       count(*) FILTER (WHERE lag > 3600) / count(*) AS stale_share, max(lag) AS max_lag_s
FROM t
GROUP BY city
"""

REPAIRED_WAREHOUSE_SQL = "SELECT DISTINCT * FROM raw_weather"

TEMPERATURE_OUTLIERS_SQL = """
WITH q AS (
  SELECT city AS c, quantile_cont(temperature, 0.25) AS q1, quantile_cont(temperature, 0.75) AS q3
  FROM raw_weather GROUP BY city
)
SELECT city, temperature, q1, q3, api_timestamp, ingestion_timestamp, processing_timestamp
FROM raw_weather JOIN q ON city IS NOT DISTINCT FROM c
WHERE round(temperature - (q1 - 3 * (q3 - q1)), 6) < 0 OR round(temperature - (q3 + 3 * (q3 - q1)), 6) > 0
"""

WIND_EPISODES_SQL = """
WITH seen AS (
  SELECT city, api_timestamp AS t, max(wind_speed) AS w FROM raw_weather
  WHERE api_timestamp IS NOT NULL AND wind_speed IS NOT NULL GROUP BY ALL
), ordered AS (
  SELECT *, lead(t) OVER (PARTITION BY city ORDER BY t) AS following,
         count(*) FILTER (WHERE w < 14) OVER (PARTITION BY city ORDER BY t) AS calm_before
  FROM seen
)
SELECT city, min(t) AS started_at, max(t) AS last_seen_at,
       CASE WHEN count(following) = count(*) THEN max(following) END AS ended_at,
       count(*) AS observations, max(w) AS peak_wind
FROM ordered WHERE w >= 14 GROUP BY city, calm_before
"""
LOCAL_HOUR_TEMPERATURE_SQL = """
WITH bodies AS (
  SELECT city, fetched_at, fetch_id, CASE WHEN json_valid(body) THEN body END AS body
  FROM api_responses WHERE status_code = 200
), usable AS (
  SELECT city, fetched_at, fetch_id, CAST(body ->> '$.timezone' AS BIGINT) AS shift
  FROM bodies WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.timezone') IN ('BIGINT', 'UBIGINT')
), spans AS (
  SELECT city AS c, shift, lead(fetched_at) OVER w AS until,
         CASE WHEN row_number() OVER w > 1 THEN fetched_at END AS since
  FROM usable WINDOW w AS (PARTITION BY city ORDER BY fetched_at, fetch_id)
)
SELECT city, CAST(floor(((epoch_us(api_timestamp) // 1000000 + shift) % 86400) / 3600) AS INTEGER) AS local_hour,
       count(*) AS readings, avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM raw_weather LEFT JOIN spans ON city IS NOT DISTINCT FROM c
  AND (since IS NULL OR api_timestamp >= since) AND (until IS NULL OR api_timestamp < until)
WHERE api_timestamp IS NOT NULL GROUP BY ALL
"""
