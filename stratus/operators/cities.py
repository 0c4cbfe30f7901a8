"""One spelling for each city.

Names belong to one city if they are equal without surrounding spaces and in lower case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def city_spellings(raw: DataFrame) -> DataFrame:
    """Spellings to be replaced: columns city, spelling and readings (how many rows have the old one).

    The new spelling is the one that most rows of the city have once surrounding spaces are gone; among equally
    frequent ones the first in code-point order. Rows are counted by spelling first, so a busy city costs no more
    than any other.
    """
    names = raw.filter(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("readings"))
    names = names.withColumn("_trimmed", F.trim("city")).withColumn("_key", F.lower("_trimmed"))
    counts = names.groupBy("_key", "_trimmed").agg(F.sum("readings").alias("_n"))
    best = counts.groupBy("_key").agg(F.min(F.struct((-F.col("_n")).alias("_order"), "_trimmed"))["_trimmed"].alias("spelling"))
    return names.join(best, "_key").filter(F.col("city") != F.col("spelling")).select("city", "spelling", "readings")


def respell_cities(raw: DataFrame, spellings: DataFrame) -> DataFrame:
    """The readings with replaced spellings; every other column, and a NULL city, stays as it is."""
    new = spellings.select(F.col("city").alias("_old"), "spelling")
    joined = raw.join(new, F.col("city") == F.col("_old"), "left")
    return joined.withColumn("city", F.coalesce("spelling", "city")).select(*raw.columns)
