"""Partitioning helpers for CPU-heavy row-wise work."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: An input that keeps all cores busy so many times over is even enough as it is.
EVEN_WAVES = 3


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spreads ``df`` evenly over all cores when its scan yields few partitions for them.

    Parsing JSON costs far more per row than reading it, and a small file with a single
    row group is read by one task. Round-robin repartitioning such an input lets every core
    parse, also where one partition too many would keep a single core busy as long again. Large
    inputs have several partitions per core and pass unchanged, so no shuffle is added where it
    would cost real I/O.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = df.rdd.getNumPartitions()
    waves = max(1, -(-partitions // cores))
    if waves > EVEN_WAVES or partitions == waves * cores:
        return df
    return df.repartition(waves * cores)
