"""An unordered row cap that keeps the write parallel.

``limit(n)`` without an order plans a global limit that funnels up to ``n`` rows through a single
task. Instead, rows are numbered inside each input partition, the per-partition counts (one
row per partition, small enough to broadcast) give each partition its starting number, and a
row is kept while its global number is below the cap. The kept rows stay in their partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PART = "_cap_part"
_ROW = "_cap_row"
_START = "_cap_start"

# monotonically_increasing_id puts the partition index above bit 33 and the row index below.
_ROW_BITS = 33


def cap_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows of ``df``, which ones unspecified (all of them when fewer)."""
    if max_rows < 0:
        raise ValueError("max_rows must not be negative")
    numbered = df.withColumn(_PART, F.spark_partition_id()).withColumn(
        _ROW, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)
    )
    sizes = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(_PART, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(_START))
    kept = numbered.join(F.broadcast(starts), _PART).filter(F.col(_START) + F.col(_ROW) < F.lit(max_rows))
    return kept.drop(_PART, _ROW, _START)
