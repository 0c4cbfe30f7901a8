"""The five analytics views as Spark SQL over a named table.

A view of SQL text is resolved anew by every query, so it reads the table as it is at that moment. Sums, means and
rounding are those of ``stratus.functions.stats``.
"""

from __future__ import annotations

_HOUR = "timestamp_micros(unix_micros(api_timestamp) - pmod(unix_micros(api_timestamp), 3600000000))"
_TOTAL = "sum(try_cast({0} AS decimal(38,6)))"
_COUNT = "nullif(count(try_cast({0} AS decimal(38,6))), 0)"


def _mean(column: str) -> str:
    """The exact mean of a column to 14 places."""
    total, n = _TOTAL.format(column), _COUNT.format(column)
    close = f"cast(try_cast({total} AS decimal(28,6)) / cast({n} AS decimal(12,0)) AS decimal(38,14))"
    return f"coalesce({close}, try_cast({total} / {n} AS decimal(38,14)))"


def _round(value: str) -> str:
    return f"coalesce(cast(round(try_cast({value} AS decimal(38,6)), 2) AS double), {value})"


HOURLY_TEMP_TREND = f"""
SELECT city, {_HOUR} AS hour, cast({_TOTAL.format('temperature')} AS double) / {_COUNT.format('temperature')} AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM {{table}} GROUP BY city, {_HOUR} ORDER BY city ASC NULLS FIRST, hour ASC NULLS FIRST
"""

WEATHER_CONDITION_SUMMARY = """
SELECT city, weather_main, weather_description, n AS occurrence_count,
       cast(round(cast(n AS decimal(20,0)) * 100 / cast(sum(n) OVER (PARTITION BY city) AS decimal(20,0)), 2) AS double) AS percentage
FROM (SELECT city, weather_main, weather_description, count(*) AS n FROM {table} GROUP BY city, weather_main, weather_description)
"""

#: One row per city is ranked, so a single task can hold them.
CITY_TEMPERATURE_RANKING = f"""
SELECT city, cast(round(mean, 2) AS double) AS avg_temp, {_round('low')} AS min_temp, {_round('high')} AS max_temp,
       coalesce(cast(round(try_cast(high AS decimal(38,6)) - try_cast(low AS decimal(38,6)), 2) AS double), high - low) AS temp_range,
       cast(rank() OVER (ORDER BY mean DESC NULLS LAST) AS bigint) AS rank_hottest
FROM (SELECT city, {_mean('temperature')} AS mean, min(temperature) AS low, max(temperature) AS high FROM {{table}} GROUP BY city)
"""

WIND_ANALYSIS = f"""
SELECT city, cast(round(mean, 2) AS double) AS avg_wind_speed, {_round('high')} AS max_wind_speed,
       CASE WHEN mean < 3 THEN 'Calm' WHEN mean < 8 THEN 'Light Breeze' WHEN mean < 14 THEN 'Moderate Wind' ELSE 'Strong Wind' END AS wind_category
FROM (SELECT city, {_mean('wind_speed')} AS mean, max(wind_speed) AS high FROM {{table}} GROUP BY city)
"""

HUMIDITY_TEMP_CORRELATION = f"""
SELECT city, hour, cast(round(mean, 2) AS double) AS avg_temp, cast(round(damp, 2) AS double) AS avg_humidity,
       CASE WHEN damp >= 80 THEN 'High Humidity' WHEN damp >= 50 THEN 'Moderate Humidity' ELSE 'Low Humidity' END AS humidity_category
FROM (SELECT city, {_HOUR} AS hour, {_mean('temperature')} AS mean, {_mean('humidity')} AS damp FROM {{table}} GROUP BY city, {_HOUR})
"""

#: View names with their SQL, in which {table} stands for the table.
VIEWS = {
    "hourly_temp_trend": HOURLY_TEMP_TREND,
    "weather_condition_summary": WEATHER_CONDITION_SUMMARY,
    "city_temperature_ranking": CITY_TEMPERATURE_RANKING,
    "wind_analysis": WIND_ANALYSIS,
    "humidity_temp_correlation": HUMIDITY_TEMP_CORRELATION,
}
