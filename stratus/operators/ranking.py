"""Global ranking without funnelling every row through one task.

``rank() OVER (ORDER BY x DESC)`` with no ``PARTITION BY`` makes Spark move the whole input into
a single partition. Here rows are put into buckets of consecutive key ranges instead, cut at
approximate quantiles of the key, so buckets are of similar size. Equal keys always share a
bucket, so a row's global rank is the number of rows in buckets of greater keys plus its rank
inside its own bucket. The bucket of a row is a fixed function of its key, so every
recomputation (after a lost executor, say) puts rows in the same buckets and the per-bucket
counts always match. The counts are one row per bucket; only that tiny table is broadcast.

The input (typically one row per group of an aggregate) is computed twice, once for the quantiles
and once for the ranks; nothing is cached or stored, so a ranking registered as a view stays current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_rank_bucket"
_LOCAL = "_rank_local"
_OFFSET = "_rank_offset"

# Relative rank error of the cut points; it only affects how even the buckets are.
_QUANTILE_ERROR = 0.01
_BUCKETS = 100


def _bucket_of(key: Column, key_type, cuts: list) -> Column:
    """0 for the greatest keys, rising as keys fall; NULL keys after every other bucket."""
    limits = F.array(*(F.lit(cut).cast(key_type) for cut in cuts))
    bucket = F.size(F.filter(limits, lambda cut: key < cut)) if cuts else F.lit(0)
    return F.when(key.isNull(), F.lit(len(cuts) + 1)).otherwise(bucket)


def rank_descending(df: DataFrame, key: str, rank_col: str, num_partitions: int = _BUCKETS) -> DataFrame:
    """Adds ``rank_col``: 1 + the number of rows with a strictly greater ``key``; NULL keys rank last, tied.

    Ties share a rank and leave a gap, as SQL ``rank()`` does.
    """
    probs = [i / num_partitions for i in range(1, num_partitions)]
    cuts = []
    if probs:
        keys = df.select(F.col(key).cast("double").alias("_k"))
        cuts = sorted(set(keys.approxQuantile("_k", probs, _QUANTILE_ERROR)))
    key_type = df.schema[key].dataType
    order: Column = F.col(key).desc_nulls_last()
    bucketed = df.withColumn(_BUCKET, _bucket_of(F.col(key), key_type, cuts))
    local = bucketed.withColumn(_LOCAL, F.rank().over(Window.partitionBy(_BUCKET).orderBy(order)))
    sizes = bucketed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_BUCKET, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(_OFFSET))
    ranked = local.join(F.broadcast(offsets), _BUCKET, "inner")
    return ranked.withColumn(rank_col, (F.col(_OFFSET) + F.col(_LOCAL)).cast("long")).drop(
        _BUCKET, _LOCAL, _OFFSET
    )
