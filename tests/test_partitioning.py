"""How work is dealt over tasks: parsing of small inputs, and writes of few rows out of many."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import functions as F

from stratus.operators.partitioning import spread_small_input
from stratus.schemas import TOPIC_SCHEMA
from stratus.sources.warehouse import StoredTable


def test_small_inputs_fill_whole_waves_of_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    for partitions, expected in ((1, cores), (cores, cores), (cores + 1, 2 * cores), (3 * cores + 1, 3 * cores + 1)):
        assert spread_small_input(spark.range(0, 100, 1, partitions)).rdd.getNumPartitions() == expected


def test_few_rows_are_not_filtered_by_the_task_that_writes_them(spark, scratch):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long").asNondeterministic()
    numbers = spark.range(0, 4_000, 1, 8).withColumn("offset", task("id"))
    few = numbers.filter(F.col("id") % 500 == 0).select(
        F.lit(0).alias("partition"), "offset", F.lit(None).cast("timestamp").alias("msg_time"), F.lit(b"").alias("value")
    )
    table = StoredTable(scratch, TOPIC_SCHEMA)
    table.write_load(few, "few", 8)
    assert len(table.scan(spark).inputFiles()) == 1
    assert table.scan(spark).select("offset").distinct().count() == 8
