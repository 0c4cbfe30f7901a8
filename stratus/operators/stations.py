"""Temperatures for readings that came without one, from the nearest other station.

Stations are points on the unit sphere, so neither the date line nor the poles need special care. For every
hour they are put into nested cubes. The search for a nearest station begins with the largest cubes and goes
on to the smaller ones inside them, leaving out each cube that is further away than the furthest corner of
another. A search thus follows a few cubes at each step, however many stations there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import jsontext as J
from stratus.functions.stats import decimal_count, decimal_sum, plain_mean
from stratus.functions.timestamps import hour_bucket
from stratus.operators.responses import readable_responses, reading_columns

EARTH_RADIUS_KM = 6371
#: Cubes along an edge of the unit cube, from large to small; each number divides the next. The smallest cubes
#: have edges of about 130 km.
CUBES = (2, 10, 50)
#: Distances on the unit sphere that differ by less are taken for equal while cubes are left out.
SLACK = 1e-9
#: Decimal places of a distance in km within which stations are equally near.
TIE_PLACES = 6

_AXES = ("x", "y", "z")
_STATION = ["hour", "lat", "lon"]


def _coordinate(name: str, limit: int) -> Column:
    value = J.get_typed(F.col("_v"), f"$.coord.{name}", "double")
    return F.when(J.is_number_kind(J.kind(F.col("_v"), f"$.coord.{name}")) & value.between(-limit, limit), value + F.lit(0.0))


def station_readings(responses: DataFrame) -> DataFrame:
    """Readings with the hour of their poll and the place of their station.

    Columns fetch_id, city, temperature, ingestion_timestamp, hour, lat and lon. lat and lon are both NULL
    unless the response gives both as numbers in their range.
    """
    good = readable_responses(responses)
    rows = good.select("fetch_id", *reading_columns(F.col("_v")), _coordinate("lat", 90).alias("_lat"), _coordinate("lon", 180).alias("_lon"))
    known = F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    places = [F.when(known, F.col(f"_{c}")).alias(c) for c in ("lat", "lon")]
    return rows.select("fetch_id", "city", "temperature", "ingestion_timestamp", hour_bucket(F.col("ingestion_timestamp")).alias("hour"), *places)


def _on_sphere(places: DataFrame) -> DataFrame:
    """Adds the point x, y, z of lat and lon, and the cube that holds it at every size."""
    lat, lon = F.radians("lat"), F.radians("lon")
    out = places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    for finer, size in zip((None, *CUBES[::-1]), CUBES[::-1]):
        # Larger cubes are made of whole smaller ones.
        along = [F.floor(F.col(a) * size) if finer is None else F.floor(F.col(f"cube{finer}.{a}") / (finer // size)) for a in _AXES]
        out = out.withColumn(f"cube{size}", F.struct(*[c.alias(a) for c, a in zip(along, _AXES)]))
    return out


def _total(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, parts)


def _nearest_cubes(searches: DataFrame, donors: DataFrame, larger: int | None, size: int) -> DataFrame:
    """Of the cubes of one size inside those that each search has reached, the ones that may hold its nearest station."""
    inside = [f"cube{larger}"] if larger else []
    edges = [f(a).alias(f"{n}_{a}") for a in _AXES for n, f in (("low", F.min), ("high", F.max))]
    cubes = donors.groupBy("hour", *inside, f"cube{size}").agg(F.count("*").alias("stations"), *edges)
    at = {a: (F.col(a), F.col(f"low_{a}"), F.col(f"high_{a}")) for a in _AXES}
    nearest = F.sqrt(_total([F.pow(F.greatest(low - q, q - high, F.lit(0.0)), 2) for q, low, high in at.values()]))
    furthest = F.sqrt(_total([F.pow(F.greatest(q - low, high - q), 2) for q, low, high in at.values()]))
    # A single station at no distance may be the search's own, which does not count.
    certain = F.when((F.col("stations") > 1) | (nearest > SLACK), furthest)
    reached = searches.join(cubes, ["hour", *inside]).withColumns({"_nearest": nearest, "_furthest": certain})
    bounds = reached.groupBy(*_STATION).agg(F.min("_furthest").alias("_bound"))
    kept = reached.join(bounds, _STATION).where(F.col("_bound").isNull() | (F.col("_nearest") <= F.col("_bound") + SLACK))
    return kept.select(*_STATION, *_AXES, f"cube{size}")


def nearest_stations(searches: DataFrame, donors: DataFrame) -> DataFrame:
    """For each place (hour, lat, lon) the nearest donor station of the same hour at another place.

    donors has one row for each hour, lat and lon, and a temperature. Returns hour, lat, lon,
    estimated_temperature, station_lat, station_lon and distance_km. Of equally near stations the one with the
    smaller lat counts, then the smaller lon. A place without donors in its hour has no row.
    """
    donors = _on_sphere(donors)
    found = _on_sphere(searches).select(*_STATION, *_AXES)
    for larger, size in zip((None, *CUBES), CUBES):
        found = _nearest_cubes(found, donors, larger, size)
    stations = donors.select(
        "hour", f"cube{CUBES[-1]}", "temperature", F.col("lat").alias("station_lat"), F.col("lon").alias("station_lon"), *[F.col(a).alias(f"to_{a}") for a in _AXES]
    )
    met = found.join(stations, ["hour", f"cube{CUBES[-1]}"]).where("lat != station_lat OR lon != station_lon")
    # Exact for near and for opposite points alike.
    apart, along = (F.sqrt(_total([F.pow(F.col(a) + sign * F.col(f"to_{a}"), 2) for a in _AXES])) for sign in (-1, 1))
    met = met.withColumn("distance_km", 2 * EARTH_RADIUS_KM * F.atan2(apart, along))
    order = F.struct(F.round("distance_km", TIE_PLACES), "station_lat", "station_lon")
    best = F.min_by(F.struct("temperature", "station_lat", "station_lon", "distance_km"), order)
    return met.groupBy(*_STATION).agg(best.alias("_best")).select(
        *_STATION, F.col("_best.temperature").alias("estimated_temperature"), "_best.station_lat", "_best.station_lon", "_best.distance_km"
    )


def estimate_missing_temperature(readings: DataFrame) -> DataFrame:
    """Readings without a temperature, with the mean temperature at the nearest other station in the same hour.

    readings are those of ``station_readings``; they are read several times, so they should be a stored table.
    Repeated polls all count in the mean. A reading without a station, or without a donor in its hour, has NULLs.
    """
    placed = readings.where("lat IS NOT NULL")
    mean = plain_mean(decimal_sum(F.col("temperature")), decimal_count(F.col("temperature")))
    donors = placed.where("temperature IS NOT NULL").groupBy(*_STATION).agg(mean.alias("temperature"))
    missing = readings.where("temperature IS NULL").drop("temperature")
    found = nearest_stations(missing.where("lat IS NOT NULL").select(*_STATION).distinct(), donors)
    return missing.join(found, _STATION, "left").select(
        "fetch_id", "city", "ingestion_timestamp", "estimated_temperature", "station_lat", "station_lon", "distance_km"
    )
