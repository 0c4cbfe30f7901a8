"""Reports that compare cities: temperature by local hour, implausible temperatures, a forecast."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import jsontext as J
from stratus.functions import stats as S
from stratus.functions.timestamps import day_bucket, hour_bucket
from stratus.operators.courses import exact_quantiles
from stratus.operators.responses import ok_responses, parse_bodies

_HOUR_SECONDS = 3600
_DAY_SECONDS = 86_400


def utc_shifts(responses: DataFrame) -> DataFrame:
    """When each city's shift from UTC changed: city, shift, since, until.

    The shift is the integer ``timezone`` of good bodies. ``since`` is NULL for a city's first shift,
    which also holds for earlier times, and ``until`` for its last. Responses are first put in order
    day by day, so that the window over a whole city sees only a few rows for each of its days.
    """
    parsed = parse_bodies(ok_responses(responses))
    zone = J.kind(F.col("_v"), "$.timezone")
    usable = parsed.filter(F.col("_is_object") & J.is_integral_kind(zone)).select(
        "city", "fetched_at", "fetch_id", J.get_typed(F.col("_v"), "$.timezone", "bigint").alias("shift")
    )
    order = [F.col("fetched_at"), F.col("fetch_id")]
    daily = Window.partitionBy("city", "_day").orderBy(*order)
    whole = Window.partitionBy("city").orderBy(*order)
    for window in (daily, whole):
        usable = usable.withColumn("_day", day_bucket(F.col("fetched_at"))).withColumn("_before", F.lag("shift").over(window))
        usable = usable.filter(F.col("_before").isNull() | (F.col("_before") != F.col("shift")))
    return usable.select(
        "city",
        "shift",
        F.when(F.col("_before").isNotNull(), F.col("fetched_at")).alias("since"),
        F.lead("fetched_at").over(whole).alias("until"),
    )


def local_hour_temperature_profile(raw: DataFrame, responses: DataFrame) -> DataFrame:
    """Temperature by local hour of day per city; the hour is NULL where no response tells the shift."""
    shifts = utc_shifts(responses).withColumnRenamed("city", "_city")
    t = F.col("api_timestamp")
    holds = (
        F.col("city").eqNullSafe(F.col("_city"))
        & (F.col("since").isNull() | (t >= F.col("since")))
        & (F.col("until").isNull() | (t < F.col("until")))
    )
    # Both parts are reduced to a day first, so that no shift, however wrong, overflows.
    second = F.pmod(F.unix_seconds(t), F.lit(_DAY_SECONDS)) + F.pmod(F.col("shift"), F.lit(_DAY_SECONDS))
    local_hour = F.floor(F.pmod(second, F.lit(_DAY_SECONDS)) / _HOUR_SECONDS).cast("int")
    temperature = F.col("temperature")
    return (
        raw.filter(t.isNotNull())
        .join(shifts, holds, "left")
        .groupBy("city", local_hour.alias("local_hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            S.plain_mean(S.decimal_sum(temperature), S.decimal_count(temperature)).alias("avg_temp"),
            F.min(temperature).alias("min_temp"),
            F.max(temperature).alias("max_temp"),
        )
    )


def _quartiles(raw: DataFrame) -> DataFrame:
    """Exact lower and upper quartile of each city's temperatures."""
    return exact_quantiles(raw, "temperature", {"q1": 0.25, "q3": 0.75}).select(F.col("city").alias("_city"), "q1", "q3")


def _with_outlier_mark(raw: DataFrame, reach: int) -> DataFrame:
    """Adds q1, q3 and whether the temperature is more than ``reach`` quartile distances outside them."""

    def outside(number) -> Column:
        value, low, high = (number(F.col(c)) for c in ("temperature", "q1", "q3"))
        return (value < low - reach * (high - low)) | (value > high + reach * (high - low))

    # Decimals keep a value exactly at a limit inside; numbers too large for them are compared as they are.
    mark = F.coalesce(outside(lambda c: c.try_cast("decimal(28,6)")), outside(lambda c: c), F.lit(False))
    return raw.join(_quartiles(raw), F.col("city").eqNullSafe(F.col("_city"))).withColumn("_outlier", mark)


def temperature_outliers(raw: DataFrame, reach: int = 3) -> DataFrame:
    """Readings whose temperature lies more than ``reach`` quartile distances outside its city's quartiles."""
    marked = _with_outlier_mark(raw, reach).filter("_outlier")
    return marked.select("city", "temperature", "q1", "q3", "api_timestamp", "ingestion_timestamp", "processing_timestamp")


def _patterns(past: DataFrame, start: Column) -> DataFrame:
    """Temperature of each city as level + slope * days since ``start`` + a daily wave, by least squares.

    Readings are summed up by hour of day first. The slope comes from readings of equal hours, so that the
    time of day does not pass for a trend; the wave is fitted to what the slope leaves. A small constant in
    each divisor keeps cities with few readings near their mean.
    """
    y, x = F.col("temperature"), _days_since(F.col("api_timestamp"), start)
    hours = past.groupBy("city", _hour_of_day(F.col("api_timestamp")).alias("_hour")).agg(
        F.count(y).alias("n"), F.avg(y).alias("y"), F.avg(x).alias("x"), F.covar_pop(x, y).alias("xy"), F.var_pop(x).alias("xx")
    )
    city, n = Window.partitionBy("city"), F.col("n")
    hours = hours.withColumn("slope", F.sum(n * F.col("xy")).over(city) / (F.sum(n * F.col("xx")).over(city) + 100))
    hours = hours.withColumn("y", F.col("y") - F.col("slope") * F.col("x"))
    hours = hours.withColumn("s", F.sin(_angle(F.col("_hour")))).withColumn("c", F.cos(_angle(F.col("_hour"))))
    sums = {"_" + a + b: F.sum(n * F.col(a) * F.col(b)) for a, b in ("ss", "cc", "sc", "sy", "cy")}
    means = {"_" + a: F.sum(n * F.col(a)) / F.sum(n) for a in "scy"}
    fitted = hours.filter(n > 0).groupBy("city").agg(
        F.sum(n).alias("n"), F.max("slope").alias("slope"), *[e.alias(k) for k, e in (sums | means).items()]
    )
    ss, cc, sc, sy, cy = (F.col("_" + a + b) - n * F.col("_" + a) * F.col("_" + b) for a, b in ("ss", "cc", "sc", "sy", "cy"))
    ss, cc = ss + 1, cc + 1
    fitted = fitted.withColumn("sine", (sy * cc - cy * sc) / (ss * cc - sc * sc))
    fitted = fitted.withColumn("cosine", (cy * ss - sy * sc) / (ss * cc - sc * sc))
    level = F.col("_y") - F.col("sine") * F.col("_s") - F.col("cosine") * F.col("_c")
    return fitted.select("city", level.alias("level"), "slope", "sine", "cosine")


def _hour_of_day(time: Column) -> Column:
    return F.pmod(F.floor(F.unix_seconds(time) / _HOUR_SECONDS), F.lit(24))


def _days_since(time: Column, start: Column) -> Column:
    return (F.unix_seconds(time) - F.unix_seconds(start)) / _DAY_SECONDS


def _angle(hour: Column) -> Column:
    return hour * (math.pi / 12)


def temperature_forecast(raw: DataFrame, start: dt.datetime, hours: int) -> DataFrame:
    """Hourly temperature of each city for ``hours`` hours from ``start``, with what was measured.

    Each city's pattern, a trend and a daily wave, is learned from its readings before ``start`` without
    implausible ones. A city without any temperature there gets the mean of the other cities' levels, or 0.
    """
    begin = F.lit(start)
    known = raw.filter(F.col("city").isNotNull() & F.col("api_timestamp").isNotNull())
    past = known.filter(F.col("api_timestamp") < begin)
    patterns = _patterns(_with_outlier_mark(past, 3).filter("NOT _outlier"), begin)
    cities = past.select("city").distinct().join(patterns, "city", "left")
    cities = cities.join(patterns.agg(F.avg("level").alias("_others")), how="left")
    micros = F.unix_micros(hour_bucket(begin)) + F.col("_ahead") * F.lit(_HOUR_SECONDS * 1_000_000)
    rows = cities.withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))).withColumn("hour", F.timestamp_micros(micros))
    angle = _angle(_hour_of_day(F.col("hour")))
    wave = F.col("sine") * F.sin(angle) + F.col("cosine") * F.cos(angle)
    forecast = F.col("level") + F.col("slope") * (_days_since(F.col("hour"), begin) + 0.5 / 24) + wave
    measured = known.filter(F.col("api_timestamp") >= begin).groupBy("city", hour_bucket(F.col("api_timestamp")).alias("hour"))
    return rows.join(measured.agg(F.avg("temperature").alias("actual_temp")), ["city", "hour"], "left").select(
        "city", "hour", F.coalesce(forecast, "_others", F.lit(0.0)).alias("forecast_temp"), "actual_temp"
    )
