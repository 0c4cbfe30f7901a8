"""The five analytics views over the warehouse table, plus the latest-rows looks.

Each view is split into an aggregation and a finishing step. The aggregation keeps only
mergeable state (exact decimal sums, counts, minimum and maximum); the finishing step turns
that state into the published columns (means, rounding, categories, shares and ranks). A batch
view aggregates the table directly to its keys; the streaming job and the nightly export keep
one finer state (per city, hour and condition pair) and regroup every view from it. Every row
counts, repeated polls and exact duplicates included, and NULL keys form groups of their own.

Shuffles: each aggregation is one hash shuffle on its keys after a map-side partial
aggregate, which also absorbs a city that holds a large share of the rows. The share of a
city's rows needs a second, small shuffle of the aggregated rows, and the ranking buckets
cities by quantiles of their mean (see ``ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import stats as S
from stratus.functions.timestamps import hour_bucket
from stratus.operators.ranking import rank_descending
from stratus.schemas import RAW_COLUMNS

VIEW_NAMES = [
    "hourly_temp_trend",
    "weather_condition_summary",
    "city_temperature_ranking",
    "wind_analysis",
    "humidity_temp_correlation",
]

# Columns of each view, in order.
VIEW_COLUMNS = {
    "hourly_temp_trend": ["city", "hour", "avg_temp", "min_temp", "max_temp"],
    "weather_condition_summary": [
        "city",
        "weather_main",
        "weather_description",
        "occurrence_count",
        "percentage",
    ],
    "city_temperature_ranking": ["city", "avg_temp", "min_temp", "max_temp", "temp_range", "rank_hottest"],
    "wind_analysis": ["city", "avg_wind_speed", "max_wind_speed", "wind_category"],
    "humidity_temp_correlation": ["city", "hour", "avg_temp", "avg_humidity", "humidity_category"],
}

# Grouping keys of each view's state.
VIEW_KEYS = {
    "hourly_temp_trend": ["city", "hour"],
    "weather_condition_summary": ["city", "weather_main", "weather_description"],
    "city_temperature_ranking": ["city"],
    "wind_analysis": ["city"],
    "humidity_temp_correlation": ["city", "hour"],
}


def with_hour(raw: DataFrame) -> DataFrame:
    """Adds ``hour``: the event time truncated to its UTC hour (NULL event time, NULL hour)."""
    return raw.withColumn("hour", hour_bucket(F.col("api_timestamp")))


# ---------------------------------------------------------------- aggregation (mergeable state)


def _temperature_state():
    t = F.col("temperature")
    return [
        S.decimal_sum(t).alias("t_sum"),
        S.decimal_count(t).alias("t_n"),
        F.min(t).alias("t_min"),
        F.max(t).alias("t_max"),
    ]


def aggregate_view(view: str, raw: DataFrame) -> DataFrame:
    """The mergeable per-group state of ``view`` over ``raw`` (batch or streaming)."""
    if view == "hourly_temp_trend":
        return with_hour(raw).groupBy("city", "hour").agg(*_temperature_state())
    if view == "weather_condition_summary":
        return raw.groupBy("city", "weather_main", "weather_description").agg(
            F.count(F.lit(1)).alias("n")
        )
    if view == "city_temperature_ranking":
        return raw.groupBy("city").agg(*_temperature_state())
    if view == "wind_analysis":
        w = F.col("wind_speed")
        return raw.groupBy("city").agg(
            S.decimal_sum(w).alias("w_sum"), S.decimal_count(w).alias("w_n"), F.max(w).alias("w_max")
        )
    if view == "humidity_temp_correlation":
        t, h = F.col("temperature"), F.col("humidity")
        return with_hour(raw).groupBy("city", "hour").agg(
            S.decimal_sum(t).alias("t_sum"),
            S.decimal_count(t).alias("t_n"),
            S.decimal_sum(h).alias("h_sum"),
            S.decimal_count(h).alias("h_n"),
        )
    raise ValueError(f"unknown view {view!r}")


# Finest grain that every view can be regrouped from: its state sums, counts and extremes merge.
FINE_KEYS = ["city", "hour", "weather_main", "weather_description"]


def aggregate_fine(raw: DataFrame) -> DataFrame:
    """Mergeable state per city, hour and condition pair, from which all five views regroup."""
    t, h, w = F.col("temperature"), F.col("humidity"), F.col("wind_speed")
    return with_hour(raw).groupBy(*FINE_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        S.decimal_sum(t).alias("t_sum"),
        S.decimal_count(t).alias("t_n"),
        F.min(t).alias("t_min"),
        F.max(t).alias("t_max"),
        S.decimal_sum(h).alias("h_sum"),
        S.decimal_count(h).alias("h_n"),
        S.decimal_sum(w).alias("w_sum"),
        S.decimal_count(w).alias("w_n"),
        F.max(w).alias("w_max"),
    )


def merge_fine(parts: DataFrame) -> DataFrame:
    """One row per key of the fine-grained state from the states of several sets of readings."""
    extremes = {"t_min": F.min, "t_max": F.max, "w_max": F.max}
    values = [c for c in parts.columns if c not in FINE_KEYS]
    return parts.groupBy(*FINE_KEYS).agg(*[extremes.get(c, F.sum)(c).alias(c) for c in values])


def regroup(view: str, fine: DataFrame) -> DataFrame:
    """``view``'s state from the fine-grained state (the same values ``aggregate_view`` gives).

    A key may have several rows, each the state of other readings.
    """
    keys = VIEW_KEYS[view]
    temperature = [
        F.sum("t_sum").alias("t_sum"),
        F.sum("t_n").alias("t_n"),
        F.min("t_min").alias("t_min"),
        F.max("t_max").alias("t_max"),
    ]
    if view in ("hourly_temp_trend", "city_temperature_ranking"):
        return fine.groupBy(*keys).agg(*temperature)
    if view == "weather_condition_summary":
        return fine.groupBy(*keys).agg(F.sum("n").alias("n"))
    if view == "wind_analysis":
        return fine.groupBy(*keys).agg(
            F.sum("w_sum").alias("w_sum"), F.sum("w_n").alias("w_n"), F.max("w_max").alias("w_max")
        )
    if view == "humidity_temp_correlation":
        return fine.groupBy(*keys).agg(
            F.sum("t_sum").alias("t_sum"),
            F.sum("t_n").alias("t_n"),
            F.sum("h_sum").alias("h_sum"),
            F.sum("h_n").alias("h_n"),
        )
    raise ValueError(f"unknown view {view!r}")


# ---------------------------------------------------------------- finishing


def finish_view(view: str, state: DataFrame) -> DataFrame:
    """Published columns of ``view`` from its aggregated state."""
    if view == "hourly_temp_trend":
        out = state.select(
            "city",
            "hour",
            S.plain_mean(F.col("t_sum"), F.col("t_n")).alias("avg_temp"),
            F.col("t_min").alias("min_temp"),
            F.col("t_max").alias("max_temp"),
        )
        return sort_city_hour(out)
    if view == "weather_condition_summary":
        city_total = F.sum("n").over(Window.partitionBy("city"))
        return state.select(
            "city",
            "weather_main",
            "weather_description",
            F.col("n").cast("long").alias("occurrence_count"),
            S.percentage(F.col("n"), city_total).alias("percentage"),
        )
    if view == "city_temperature_ranking":
        stats = state.select(
            "city",
            S.mean_of(F.col("t_sum"), F.col("t_n")).alias("_mean"),
            S.round2_double(F.col("t_min")).alias("min_temp"),
            S.round2_double(F.col("t_max")).alias("max_temp"),
            F.coalesce(
                S.round2(S.as_decimal(F.col("t_max")) - S.as_decimal(F.col("t_min"))), F.col("t_max") - F.col("t_min")
            ).alias("temp_range"),
        )
        ranked = rank_descending(stats, "_mean", "rank_hottest")
        return ranked.select(
            "city",
            S.round2(F.col("_mean")).alias("avg_temp"),
            "min_temp",
            "max_temp",
            "temp_range",
            "rank_hottest",
        )
    if view == "wind_analysis":
        mean = S.mean_of(F.col("w_sum"), F.col("w_n"))
        return state.select(
            "city",
            S.round2(mean).alias("avg_wind_speed"),
            S.round2_double(F.col("w_max")).alias("max_wind_speed"),
            S.wind_category(mean).alias("wind_category"),
        )
    if view == "humidity_temp_correlation":
        mean_h = S.mean_of(F.col("h_sum"), F.col("h_n"))
        return state.select(
            "city",
            "hour",
            S.round2(S.mean_of(F.col("t_sum"), F.col("t_n"))).alias("avg_temp"),
            S.round2(mean_h).alias("avg_humidity"),
            S.humidity_category(mean_h).alias("humidity_category"),
        )
    raise ValueError(f"unknown view {view!r}")


def view(view_name: str, raw: DataFrame) -> DataFrame:
    """The batch form of a view: aggregate the whole table, then finish."""
    return finish_view(view_name, aggregate_view(view_name, raw))


def sort_city_hour(df: DataFrame) -> DataFrame:
    """Ascending by city, then hour, NULL first (a global sort over range partitions)."""
    return df.orderBy(F.col("city").asc_nulls_first(), F.col("hour").asc_nulls_first())


def hourly_temp_trend(raw: DataFrame) -> DataFrame:
    """Mean, minimum and maximum temperature per city and event hour, unrounded, sorted."""
    return view("hourly_temp_trend", raw)


def weather_condition_summary(raw: DataFrame) -> DataFrame:
    """Readings per city and condition pair, with the pair's share of the city's readings."""
    return view("weather_condition_summary", raw)


def city_temperature_ranking(raw: DataFrame) -> DataFrame:
    """All-time temperature statistics per city, rounded, ranked hottest first by exact mean."""
    return view("city_temperature_ranking", raw)


def wind_analysis(raw: DataFrame) -> DataFrame:
    """Mean and peak wind per city, rounded, with a category from the unrounded mean."""
    return view("wind_analysis", raw)


def humidity_temp_correlation(raw: DataFrame) -> DataFrame:
    """Mean temperature and humidity per city and hour, rounded, with a humidity category."""
    return view("humidity_temp_correlation", raw)


# ---------------------------------------------------------------- latest rows


def latest_readings(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently ingested rows, newest first, NULL ingestion time last.

    Planned as a take-ordered: every task keeps its own top ``n``, and only those meet.
    """
    return raw.select(*RAW_COLUMNS).orderBy(F.col("ingestion_timestamp").desc_nulls_last()).limit(n)


def latest_reading_per_city(raw: DataFrame) -> DataFrame:
    """The most recently ingested row of each city (cities with an ingestion time only).

    The newest time of each city comes from a hash aggregate that is reduced map-side. Only the rows
    of that time, a few per city, are then compared by their other columns, which settles ties.
    """
    known = raw.filter(F.col("ingestion_timestamp").isNotNull())
    times = known.groupBy(F.col("city").alias("_city")).agg(F.max("ingestion_timestamp").alias("_time"))
    match = F.col("city").eqNullSafe(F.col("_city")) & (F.col("ingestion_timestamp") == F.col("_time"))
    rest = [c for c in RAW_COLUMNS if c != "ingestion_timestamp"]
    newest = F.max(F.struct(F.col("ingestion_timestamp"), *[F.col(c) for c in rest])).alias("_row")
    picked = known.join(times, match).groupBy("city").agg(newest)
    return picked.select(*[F.col("_row." + c).alias(c) for c in RAW_COLUMNS])
