"""Mixing sources to target shares by dependent rounding of copy numbers.

Every source gets a target number of words; its documents then need a fractional number of copies,
target / size. Whole copies are taken as they are. The fractions are settled in pairs: word mass moves
at random from one document to the other, or to all smaller ones, until one side is an integer, which keeps
each document's expected copies and, but for the last document, the words of the source exactly. Blocks of
documents are settled side by side, and the one open document of each block goes on to the next level
of a reduction tree.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.common import ROW, WORD_BREAK, number_rows, save

#: No source, and no document, is taken more often than this.
MOST_COPIES = 3
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: Documents in a block, and open documents that one node of the tree combines.
BLOCK_ROWS = 4_000

_SETTLED = f"{ROW} long, digest long, doc_id long, source string, size long, source_size long, target double, block long, copies double"


def count_words(text: Column) -> Column:
    """Words of a text; none if it is null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK, -1), "")).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: columns source, source_size, n_docs, target.

    The sources share all words by weight. None gets more than MOST_COPIES times its own; what it
    leaves is shared by the others. Filling up in order of the size a source has for its weight,
    the common level is the highest one met. There is one row per source, few enough to sort.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = F.array(*(F.lit(float(w)) for w in WEIGHTS))
    weighed = totals.withColumn("weight", F.get(weights, (place - 1) % len(WEIGHTS)))
    weighed = weighed.withColumn("most", F.col("source_size") * float(MOST_COPIES))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    used, used_weight = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("most", "weight"))
    levels = weighed.withColumn(
        "level", (F.sum("source_size").over(everything) - used) / (F.sum("weight").over(everything) - used_weight)
    )
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", "n_docs", target.alias("target"))


def settle(copies: np.ndarray, sizes: np.ndarray, rng: random.Random) -> np.ndarray:
    """Rounds copy numbers to integers, one after the other; at most one stays open.

    sizes are in descending order. The largest open document trades word mass with all smaller ones as if they
    were one, until it is whole, so that the last one open is among the smallest. The smaller ones keep between
    the integers next to them where that is enough, and between 0 and MOST_COPIES where it isn't. If they are too
    small even then, the document trades with the next largest until one of the two is whole. Either way
    copies * sizes stays the same in sum, and the chances of the two directions are such that no document's
    expected copies change.
    """
    copies, sizes = copies.astype(np.float64), sizes.astype(np.float64)
    places = np.flatnonzero(copies != np.floor(copies))
    while len(places) > 1:
        first, others = places[0], places[1:]
        least, rest = np.floor(copies[first]), copies[others]
        part = copies[first] - least
        for low, high in ((np.floor(rest), np.ceil(rest)), (0, MOST_COPIES)):
            # How much of itself each of the others can trade, whichever direction is drawn.
            room = np.minimum((rest - low) / (1 - part), (high - rest) / part)
            enough = room @ sizes[others] / sizes[first]
            if enough >= 1:
                break
        if enough >= 1:
            more = rng.random() < part
            copies[first] = least + more
            copies[others] = rest - ((1 - part) if more else -part) * room / enough
        else:
            second, ratio = others[0], sizes[others[0]] / sizes[first]
            other = copies[second] - np.floor(copies[second])
            up, down = min(1 - part, other * ratio), min(part, (1 - other) * ratio)
            change = up if rng.random() * (up + down) < down else -down
            copies[first] += change
            copies[second] -= change / ratio
        whole = np.round(copies[places])
        done = np.abs(copies[places] - whole) < 1e-9
        copies[places[done]] = whole[done]
        places = places[~done]
    return copies


def _settle_block(level: int, seed: int):
    def run(table: pa.Table) -> pa.Table:
        # Rows with one id and the same text may change places; all others have a fixed one, so that reruns agree.
        table = table.sort_by([("size", "descending"), ("doc_id", "ascending"), ("digest", "ascending")])
        sizes = table["size"].to_numpy()
        key = (seed, level, table["source"][0].as_py(), table["block"][0].as_py())
        copies = settle(table["copies"].to_numpy(), sizes, random.Random(repr(key)))
        return table.set_column(table.schema.get_field_index("copies"), "copies", pa.array(copies, pa.float64()))

    return run


def mix(spark: SparkSession, docs: DataFrame, seed: int = 1) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns doc_id, source, size (words), source_size, target (words, of the source), copies and taken
    (copies * size). A null source is a source of its own, the last in order. A document without words
    takes its whole copies only. Rows that share a doc_id, or have none, are documents of their own. Reruns
    with the same seed give the same copies.
    """
    return _copies(spark, docs.withColumn(ROW, F.monotonically_increasing_id()), seed).drop(ROW)


def _copies(spark: SparkSession, docs: DataFrame, seed: int) -> DataFrame:
    """The result of mix with the key of each row."""
    sizes = save(spark, docs.select(ROW, F.xxhash64("text").alias("digest"), "doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    targets = save(spark, source_targets(sizes), "targets")
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    share = F.coalesce(F.least(F.col("target") / F.col("source_size"), F.lit(float(MOST_COPIES))), F.lit(0.0))
    # Targets are one row per source; the join by name is left to Spark, which sees their real size.
    rows = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    blocks = F.ceil(F.col("n_docs") / BLOCK_ROWS)
    rows = rows.select(
        ROW, "digest", "doc_id", "source", "size", "source_size", "target",
        F.pmod(F.xxhash64("doc_id", "digest"), blocks).alias("block"),
        F.when(F.col("size") > 0, share).otherwise(F.floor(share)).cast("double").alias("copies"),
    )
    width, level, settled = -(-most // BLOCK_ROWS), 0, []
    while True:
        run = _settle_block(level, seed)
        rows = save(spark, rows.groupBy("source", "block").applyInArrow(run, _SETTLED), "mix")
        if width <= 1:
            break
        is_open = F.col("copies") != F.floor("copies")
        settled.append(rows.where(~is_open))
        rows = rows.where(is_open).withColumn("block", F.floor(F.col("block") / BLOCK_ROWS))
        width, level = -(-width // BLOCK_ROWS), level + 1
    for more in settled:
        rows = rows.union(more)
    copies = F.round("copies").cast("long")
    return rows.select(ROW, "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def take_mix(spark: SparkSession, docs: DataFrame, seed: int = 1) -> DataFrame:
    """The documents of the mix, with all their columns, each row as often as mix takes it."""
    rows = number_rows(spark, docs)
    copies = _copies(spark, rows, seed).where("copies > 0")
    chosen = copies.select(ROW, F.expr("explode(sequence(1, copies))").alias("_copy"))
    return rows.join(chosen, ROW).select(*docs.columns)
