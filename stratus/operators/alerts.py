"""Strong-wind episodes of a city, from its observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.timestamps import day_bucket

#: Wind speed in m/s from which an observation belongs to an episode.
STRONG_WIND = 14.0


def wind_observations(raw: DataFrame) -> DataFrame:
    """The greatest wind speed of each city and observation time; works on streams too."""
    known = raw.filter(F.col("api_timestamp").isNotNull() & F.col("wind_speed").isNotNull())
    return known.groupBy("city", "api_timestamp").agg(F.max("wind_speed").alias("wind_speed"))


def wind_episodes(observations: DataFrame, limit: float = STRONG_WIND) -> DataFrame:
    """Unbroken runs of observations of at least ``limit``: one row per run.

    The runs of a city are told apart by how many calmer observations came before, and the calm one with
    the same number of predecessors ends the run (NULL: it goes on). The numbers are counted within a
    day and then moved by the totals of the days before, so a busy city is spread over many tasks.
    """
    strong = F.col("wind_speed") >= limit
    calm = (~strong).cast("int")
    dated = observations.withColumn("_day", day_bucket(F.col("api_timestamp")))
    earlier = [Window.unboundedPreceding, -1]
    days = dated.groupBy(F.col("city").alias("_city"), F.col("_day").alias("_date")).agg(F.sum(calm).alias("_calm"))
    passed = F.sum("_calm").over(Window.partitionBy("_city").orderBy("_date").rowsBetween(*earlier))
    days = days.select("_city", "_date", F.coalesce(passed, F.lit(0)).alias("_passed"))
    today = F.sum(calm).over(Window.partitionBy("city", "_day").orderBy("api_timestamp").rowsBetween(*earlier))
    numbered = dated.withColumn("_today", F.coalesce(today, F.lit(0))).join(
        days, F.col("city").eqNullSafe(F.col("_city")) & (F.col("_day") == F.col("_date"))
    )
    time = F.col("api_timestamp")
    runs = numbered.groupBy("city", (F.col("_passed") + F.col("_today")).alias("_run")).agg(
        F.min(F.when(strong, time)).alias("started_at"),
        F.max(F.when(strong, time)).alias("last_seen_at"),
        F.min(F.when(~strong, time)).alias("ended_at"),
        F.count(F.when(strong, F.lit(1))).alias("observations"),
        F.max(F.when(strong, F.col("wind_speed"))).alias("peak_wind"),
    )
    return runs.filter(F.col("observations") > 0).drop("_run")
