"""Groups of near-duplicate documents, found by min-max hashing and confirmed on whole texts.

1. Every text becomes the set of its distinct word shingles. Texts with equal sets are one from here on.
2. A set's signature has its smallest and its largest hash under each of PERMUTATIONS permutations, so
   that one evaluation gives two values. Bands of these values are bucket keys.
3. Sets that share buckets, directly or through others, form a cluster. Bands are so short that two sets
   at the threshold share no bucket with a chance of at most MISSED.
4. Clusters are compared in blocks of bounded size: small clusters many to a block, large ones in pairs of
   blocks. Within a block, shared shingles are counted through an inverted index, and only links that
   connect something new are returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import ROW, number_rows, save, slices, utf8
from stratus.llm.components import connected_components
from stratus.llm.hashing import mix, odd_numbers, shingle_sets

PERMUTATIONS = 120
#: The chance that two sets exactly at the threshold are never compared.
MISSED = 1e-4
#: Linked sets have 100 * intersection >= PERCENT * union, unless the caller says otherwise.
PERCENT = 85
#: Shingles in a block of documents that are compared with each other.
BLOCK_SHINGLES = 300_000

_FACTORS = odd_numbers(PERMUTATIONS, 23)


def band_permutations(percent: int) -> int:
    """Permutations in a band: as many as keep the chance to miss a pair at the threshold within MISSED."""
    fits = [n for n in range(1, PERMUTATIONS + 1) if PERMUTATIONS % n == 0 and (1 - (percent / 100) ** (2 * n)) ** (PERMUTATIONS // n) <= MISSED]
    if not fits:
        raise ValueError(f"{PERMUTATIONS} permutations are too few for a similarity of {percent} %")
    return max(fits)


def band_keys(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """The bucket keys of non-empty shingle sets, a row for each."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    width = band_permutations(percent)
    keys = np.empty((len(sets), PERMUTATIONS // width), np.uint64)
    for band in range(keys.shape[1]):
        key = np.full(len(sets), band, np.uint64)
        for factor in _FACTORS[band * width : (band + 1) * width]:
            shuffled = values * factor
            for extreme in (np.minimum, np.maximum):
                key = mix(key ^ extreme.reduceat(shuffled, starts))
        keys[:, band] = key
    return keys


def _sketch(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            sets = shingle_sets(data, offsets)
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(full, percent).view(np.int64) if full else ())
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_id", "bands"],
            )

    return run


def _root(parents: list[int], i: int) -> int:
    while parents[i] != i:
        parents[i] = i = parents[parents[i]]
    return i


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """For each set the first set of its component, where sets are linked by their similarity.

    Compares every set with all that share a shingle with it.
    """
    sizes = np.array([len(s) for s in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    ordered, posting = values[order], owners[order]
    firsts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    lasts = np.r_[firsts[1:], len(ordered)]
    run = np.empty(len(values), np.int64)
    run[order] = np.repeat(np.arange(len(firsts)), lasts - firsts)
    bounds, parents = np.r_[0, np.cumsum(sizes)], list(range(len(sets)))
    for i in range(len(sets)):
        runs = run[bounds[i] : bounds[i + 1]]
        runs = runs[lasts[runs] - firsts[runs] > 1]
        # Linked sets share most of their shingles, so too few shared ones end the search early.
        if 100 * len(runs) < percent * sizes[i]:
            continue
        shared = np.bincount(np.concatenate([posting[a:b] for a, b in zip(firsts[runs], lasts[runs])]), minlength=len(sets))
        for j in np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared)):
            a, b = _root(parents, i), _root(parents, int(j))
            parents[max(a, b)] = min(a, b)
    return [_root(parents, i) for i in range(len(sets))]


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        found = linked(shingle_sets(*utf8(table["text"])), percent)
        linked_rows = [i for i, first in enumerate(found) if first != i]
        ids = table["doc_id"]
        return pa.table({"a": ids.take(pa.array(linked_rows, pa.int64())), "b": ids.take(pa.array([found[i] for i in linked_rows], pa.int64()))})

    return run


def _clusters(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """Cluster of every set that shares a bucket with another: node, component."""
    buckets = sets.select("doc_id", F.explode("bands").alias("key"))
    leads = buckets.groupBy("key").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).where("lead != last")
    leads = save(spark, leads.select("key", "lead"), "buckets")
    return connected_components(spark, buckets.join(leads, "key").select(F.col("doc_id").alias("a"), F.col("lead").alias("b")))


def _blocks(spark: SparkSession, members: DataFrame) -> DataFrame:
    """Where each clustered set is compared: doc_id, place, low, high.

    Small clusters share a place (low = high = -1). A large one is dealt out over blocks; each pair of
    blocks is a place of its own, so that any two members meet.
    """
    totals = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    totals = save(spark, totals.withColumn("n", F.ceil(F.col("total") / BLOCK_SHINGLES)), "clusters")
    places = (totals.where("n = 1").agg(F.sum("total")).first()[0] or 0) // BLOCK_SHINGLES + 1
    dealt = members.join(totals, "component").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("n")))
    small = dealt.where("n = 1").select(
        "doc_id", F.pmod(F.xxhash64("component"), F.lit(places)).alias("place"), F.lit(-1).cast("long").alias("low"), F.lit(-1).cast("long").alias("high")
    )
    met = dealt.where("n > 1").withColumn("other", F.explode(F.expr("sequence(0, n - 1)"))).where("own != other")
    large = met.select("doc_id", F.col("component").alias("place"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return small.union(large)


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The component of every document under links between near-duplicates.

    Two texts are linked if their shingle sets share at least ``percent`` % of their union.

    docs has doc_id (long) and text. Returns doc_id, n_shingles, component_id (the smallest doc_id that
    can be reached, its own included) and kept (whether that is its own). A text with fewer words than a
    shingle has one shingle, its whole word sequence. A text without words, or a null one, is linked
    with nothing, and a row without doc_id is kept as it is.
    """
    docs = docs.select("doc_id", "text")
    sketches = save(spark, docs.mapInArrow(_sketch(percent), "doc_id long, n_shingles long, set_id binary, bands array<long>"), "sketches")
    known = sketches.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
    firsts = save(spark, known.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "sets")
    sets = known.join(firsts.select("doc_id", "set_id"), ["doc_id", "set_id"]).select("doc_id", "n_shingles", "bands")
    clusters = save(spark, _clusters(spark, sets), "near")
    members = clusters.join(sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node").distinct()
    blocks = save(spark, _blocks(spark, members.withColumnRenamed("node", "doc_id")), "blocks")
    texts = blocks.join(docs, "doc_id").groupBy("place", "low", "high")
    components = connected_components(spark, texts.applyInArrow(_compare(percent), "a long, b long"))
    # Sets of one document that are linked with nothing need no entry.
    found = firsts.join(components, F.col("doc_id") == F.col("node"), "left").where("copies > 1 OR component IS NOT NULL")
    found = save(spark, found.select("set_id", F.coalesce("component", "doc_id").alias("component_id")), "components")
    component = F.coalesce("component_id", "doc_id")
    joined = sketches.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
    return joined.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row of each group of near-duplicates, and all rows without words; columns as before.

    The row with the smallest doc_id stays, one without doc_id only if the whole group has none. Rows that
    share a doc_id count as documents of their own.
    """
    rows = number_rows(spark, docs)
    groups = near_duplicates(spark, rows.select(F.col(ROW).alias("doc_id"), "text"), percent)
    members = groups.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(F.col(f"first.{ROW}").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)
