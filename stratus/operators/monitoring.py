"""Data-quality and latency reports over the warehouse table.

Most are single grouped aggregates with mergeable (partial) state, so each costs one scan and one
shuffle of pre-aggregated rows, whatever share of the rows one city holds. Those that compare an
observation with the next one do so on distinct times only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import stats as S
from stratus.functions.timestamps import day_bucket, hour_bucket, seconds_between
from stratus.schemas import RAW_COLUMNS, READING_FIELDS

# Documented humidity range in percent, inclusive; the loader does not enforce it.
HUMIDITY_MIN = 0
HUMIDITY_MAX = 100

# Relative standard deviation of the distinct-count sketch: 1% keeps estimates well inside 5%.
APPROX_DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: rank error at most 1/10000 of the row count.
QUANTILE_ACCURACY = 10000

# Hours of a gap without readings that are generated at a time.
GAP_HOURS = 1000

OBSERVATION_COLUMNS = [
    "city",
    "temperature",
    "humidity",
    "weather_main",
    "weather_description",
    "wind_speed",
    "api_timestamp",
]


def documented_range_violations(raw: DataFrame) -> DataFrame:
    """Rows whose humidity lies outside 0..100 percent; NULL humidity is not a violation."""
    h = F.col("humidity")
    return raw.filter((h < HUMIDITY_MIN) | (h > HUMIDITY_MAX)).select(*RAW_COLUMNS)


def approx_distinct_observations_by_city(raw: DataFrame) -> DataFrame:
    """Rows per city, and a HyperLogLog++ estimate of its distinct observation times."""
    return raw.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("api_timestamp", APPROX_DISTINCT_RSD).cast("long").alias("approx_observations"),
    )


def humidity_temp_pearson_by_city(raw: DataFrame) -> DataFrame:
    """Sample Pearson correlation of temperature and humidity per city, over complete pairs.

    Covariance and standard deviations are mergeable (partial) aggregates; their ratio is NULL
    when fewer than two pairs exist or either variable is constant.
    """
    both = F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
    t = F.when(both, F.col("temperature"))
    h = F.when(both, F.col("humidity").cast("double"))
    agg = raw.groupBy("city").agg(
        F.count(F.when(both, F.lit(1))).alias("pairs"),
        F.covar_samp(t, h).alias("_cov"),
        F.stddev_samp(t).alias("_st"),
        F.stddev_samp(h).alias("_sh"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("_st") > 0) & (F.col("_sh") > 0)
    r = F.try_divide(F.col("_cov"), F.col("_st") * F.col("_sh"))
    return agg.select("city", "pairs", F.when(defined, r).alias("pearson_r"))


def _lag_micros(later: str, earlier: str):
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def _exact_mean_seconds(micros):
    """Mean of microsecond lags in seconds; the sum is exact, one rounding at the division."""
    total = F.sum(micros.cast("decimal(38,0)")).cast("double")
    return total / F.nullif(F.count(micros), F.lit(0)) / F.lit(1_000_000.0)


def ingest_latency_by_city(raw: DataFrame) -> DataFrame:
    """Event-to-ingestion and ingestion-to-processing lag per city, in seconds; negative lags kept."""
    fetch = _lag_micros("ingestion_timestamp", "api_timestamp")
    load = _lag_micros("processing_timestamp", "ingestion_timestamp")
    return raw.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"),
        _exact_mean_seconds(fetch).alias("avg_fetch_lag_s"),
        (F.max(fetch) / F.lit(1_000_000.0)).alias("max_fetch_lag_s"),
        _exact_mean_seconds(load).alias("avg_load_lag_s"),
        (F.max(load) / F.lit(1_000_000.0)).alias("max_load_lag_s"),
    )


def latency_quantiles_by_city(raw: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of the event-to-ingestion lag per city.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so no city's lags are
    ever gathered in one place; each result is an actual lag of that city.
    """
    lag = seconds_between(F.col("ingestion_timestamp"), F.col("api_timestamp"))
    qs = F.percentile_approx(lag, [0.5, 0.95], QUANTILE_ACCURACY)
    agg = (
        raw.filter(F.col("api_timestamp").isNotNull() & F.col("ingestion_timestamp").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("pairs"), qs.alias("_q"))
    )
    return agg.select("city", "pairs", F.col("_q")[0].alias("p50_lag_s"), F.col("_q")[1].alias("p95_lag_s"))


def repeated_poll_counts(raw: DataFrame) -> DataFrame:
    """How often each observation (city and event time) was polled and loaded."""
    return (
        raw.filter(F.col("api_timestamp").isNotNull())
        .groupBy("city", "api_timestamp")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.min("ingestion_timestamp").alias("first_ingested"),
            F.max("ingestion_timestamp").alias("last_ingested"),
        )
    )


def distinct_observations(raw: DataFrame) -> DataFrame:
    """One row per distinct observation, with how many polls carried it and the first ingestion."""
    return raw.groupBy(*OBSERVATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("ingestion_timestamp").alias("first_ingested"),
    )


def late_rows_by_hour(raw: DataFrame, grace_seconds: int = 3600) -> DataFrame:
    """Per city and event hour: rows, rows ingested after the hour closed plus ``grace``, and the worst delay."""
    hour = hour_bucket(F.col("api_timestamp"))
    deadline = F.timestamp_micros(F.unix_micros(F.col("hour")) + F.lit((3600 + grace_seconds) * 1_000_000))
    with_hour = raw.filter(F.col("api_timestamp").isNotNull()).withColumn("hour", hour)
    return with_hour.groupBy("city", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("ingestion_timestamp") >= deadline, F.lit(1))).alias("late_rows"),
        F.max(seconds_between(F.col("ingestion_timestamp"), F.col("api_timestamp"))).alias("max_delay_s"),
    )



def city_name_variants(raw: DataFrame) -> DataFrame:
    """Spellings of one city that differ only by letter case or surrounding spaces.

    One row per folded name (trimmed, lower case) with more than one exact spelling: the
    spellings in sorted order, and how many rows use any of them. Every other report compares
    city names exactly, so these spellings split one city's figures.
    """
    per_spelling = (
        raw.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("folded_city", F.lower(F.trim(F.col("city"))))
    )
    grouped = per_spelling.groupBy("folded_city").agg(
        F.array_sort(F.collect_list("city")).alias("spellings"),
        F.sum("_n").alias("rows"),
    )
    return grouped.filter(F.size("spellings") > 1).select("folded_city", "spellings", "rows")


def daily_city_summary(raw: DataFrame) -> DataFrame:
    """Per city and UTC day of the event time: readings, exact mean, minimum and maximum temperature."""
    t = F.col("temperature")
    daily = raw.withColumn("day", day_bucket(F.col("api_timestamp"))).groupBy("city", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        S.exact_mean(t).alias("_mean"),
        F.min(t).alias("min_temp"),
        F.max(t).alias("max_temp"),
    )
    return daily.select(
        "city", "day", "readings", S.round2(F.col("_mean")).alias("avg_temp"), "min_temp", "max_temp"
    )


def hourly_coverage_gaps(raw: DataFrame) -> DataFrame:
    """Per city, every UTC hour between its first and last observed hour that holds no reading.

    Each observed hour is compared with the city's next one, and the hours between are generated in
    stretches of GAP_HOURS, so that a far-off event time makes no array of millions of hours. Rows
    without an event time are not observations.
    """
    hours = raw.filter(F.col("api_timestamp").isNotNull()).select(
        "city", hour_bucket(F.col("api_timestamp")).alias("hour")
    )
    following = F.lead("hour").over(Window.partitionBy("city").orderBy("hour"))
    one, stretch = F.expr("INTERVAL 1 HOUR"), F.expr(f"INTERVAL {GAP_HOURS} HOUR")
    gaps = hours.distinct().withColumn("_last", following - one).filter(F.col("_last") > F.col("hour"))
    begins = gaps.select("city", "_last", F.explode(F.sequence(F.col("hour") + one, "_last", stretch)).alias("_begin"))
    end = F.least(F.col("_begin") + stretch - one, F.col("_last"))
    return begins.select("city", F.explode(F.sequence("_begin", end, one)).alias("hour"))


def condition_duration_by_city(raw: DataFrame) -> DataFrame:
    """How long each city spent in each weather condition, and its longest single observation of it.

    An observation lasts until the city's next one; the last lasts no time. Its condition is the first
    in code-point order of those reported for that time, NULL only if none was. ``percentage`` is the
    share of the city's whole time, NULL if that is zero. Observations are put in order day by day, and
    only the last one of each day looks for the next day, so a busy city is spread over many tasks.
    """
    t = F.col("api_timestamp")
    seen = raw.filter(t.isNotNull()).groupBy("city", "api_timestamp").agg(F.min("weather_main").alias("weather_main"))
    day = Window.partitionBy("city", "_day")
    timed = seen.withColumn("_day", day_bucket(t)).select(
        "city", "weather_main", "api_timestamp",
        F.lead(t).over(day.orderBy(t)).alias("_next"),
        F.min(t).over(day).alias("_first"),
    )
    next_day = F.lead("_first").over(Window.partitionBy("city").orderBy(t))
    ends = timed.filter(F.col("_next").isNull()).withColumn("_next", F.coalesce(next_day, t))
    lasting = timed.filter(F.col("_next").isNotNull()).unionByName(ends).select(
        "city", "weather_main", (F.unix_micros("_next") - F.unix_micros(t)).alias("_us")
    )
    totals = lasting.groupBy("city", "weather_main").agg(F.sum("_us").alias("_sum"), F.max("_us").alias("_max"))
    whole = F.sum("_sum").over(Window.partitionBy("city"))
    return totals.select(
        "city",
        "weather_main",
        (F.col("_sum") / 1e6).alias("duration_s"),
        (F.col("_max") / 1e6).alias("longest_s"),
        F.when(whole > 0, 100.0 * F.col("_sum") / whole).alias("percentage"),
    )


def stale_station_report(raw: DataFrame, stale_after_seconds: int = 3600) -> DataFrame:
    """Per city: readings whose observation was older than ``stale_after_seconds`` when ingested.

    Only rows with both times count. ``stale_share`` is the stale fraction of those rows, and
    ``max_lag_s`` the worst event-to-ingestion lag among them.
    """
    lag = seconds_between(F.col("ingestion_timestamp"), F.col("api_timestamp"))
    timed = raw.filter(F.col("api_timestamp").isNotNull() & F.col("ingestion_timestamp").isNotNull())
    agg = timed.groupBy("city").agg(
        F.count(F.lit(1)).alias("timed_readings"),
        F.count(F.when(lag > F.lit(float(stale_after_seconds)), F.lit(1))).alias("stale_readings"),
        F.max(lag).alias("max_lag_s"),
    )
    return agg.select(
        "city",
        "timed_readings",
        "stale_readings",
        (F.col("stale_readings") / F.col("timed_readings")).alias("stale_share"),
        "max_lag_s",
    )


def delivery_audit(polled: DataFrame, published: DataFrame, stored: DataFrame) -> DataFrame:
    """Per city and UTC day of ingestion, readings in each of three stages and those lost between them.

    Each stage has the reading columns. Equal readings of a stage count once, and readings without a
    temperature do not count. All stages are grouped by reading together, which needs no join.
    """
    stages = {"polled": polled, "published": published, "stored": stored}
    every = None
    for name, rows in stages.items():
        rows = rows.filter(F.col("temperature").isNotNull())
        marked = rows.select(*READING_FIELDS, *[F.lit(int(name == s)).alias(s) for s in stages])
        every = marked if every is None else every.unionByName(marked)
    readings = every.groupBy(*READING_FIELDS).agg(*[F.max(s).alias(s) for s in stages])
    lost = {"unpublished": ("polled", "published"), "unstored": ("published", "stored")}
    return readings.groupBy("city", day_bucket(F.col("ingestion_timestamp")).alias("day")).agg(
        *[F.sum(s).cast("long").alias(s) for s in stages],
        *[F.count(F.when((F.col(a) == 1) & (F.col(b) == 0), F.lit(1))).alias(n) for n, (a, b) in lost.items()],
    )


def lost_readings(polled: DataFrame, published: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct readings that were polled or published but not stored; ``found_in`` says which stage still has them.

    Readings without a temperature don't count. All stages are grouped by reading together, which needs no join
    and takes NULLs as equal. A published reading is found in the topic, any other in the responses.
    """
    stages = {"responses": polled, "topic": published, "warehouse": stored}
    marked = [rows.filter(F.col("temperature").isNotNull()).select(*READING_FIELDS, F.lit(k).alias("_stage")) for k, rows in enumerate(stages.values())]
    furthest = marked[0].unionByName(marked[1]).unionByName(marked[2]).groupBy(*READING_FIELDS).agg(F.max("_stage").alias("_stage"))
    names = F.array(*map(F.lit, stages))
    return furthest.filter(F.col("_stage") < 2).select(*READING_FIELDS, names[F.col("_stage")].alias("found_in"))
