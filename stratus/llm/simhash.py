"""Groups of similar documents by SimHash: texts whose 64-bit fingerprints differ in few bits.

1. Each bit of a fingerprint is the majority of that bit over the hashes of the text's word shingles. From here
   on only different fingerprints count, however many documents have them.
2. Two fingerprints that differ in at most BITS_APART bits agree in one of BITS_APART + 1 parts of their bits.
   Each goes to one bucket for each part. A bucket that is too large for a task is divided in the same way by the
   bits that it doesn't have in common yet, so that no link is lost. A few steps leave so few of these bits that
   no bucket can be too large.
3. Within the buckets a self-join of binary tries finds the links (``bit_tries``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.bit_tries import first_linked
from stratus.llm.common import FREQUENT_KEYS, look_up, save
from stratus.llm.components import connected_components

#: Words in a shingle.
SHINGLE_WORDS = 4
#: Fingerprints are linked if they differ in at most so many bits.
BITS_APART = 4
SEED = 42
#: Fingerprints in a bucket that is not divided further, and in the buckets that one task joins at a time.
BUCKET_ROWS = 500_000
PLACE_ROWS = 40_000
#: A bucket whose fingerprints can differ in so many bits only is never divided; it has at most two million.
LEAST_FREE = 21
#: Shingles whose bits are counted at a time.
_SLICE = 1 << 16


def fingerprint(text: bytes | None) -> int:
    """The fingerprint of a UTF-8 text, 0 if it has no words.

    Letters A to Z count as a to z. Every occurrence of a shingle votes; a text with fewer words than a shingle
    has its whole word sequence as one.
    """
    words = (text or b"").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(SHINGLE_WORDS, len(words))
    begins, ends = (ends - lengths)[: len(words) - width + 1], ends[width - 1 :]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(begins), _SLICE):
        pieces = map(joined.__getitem__, map(slice, begins[at : at + _SLICE].tolist(), ends[at : at + _SLICE].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.dtype("<u8"))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << k for k in np.flatnonzero(2 * votes > len(begins)).tolist())


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            prints = [fingerprint(t) for t in rows.column("text").cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _free(mask: int) -> int:
    return 64 - mask.bit_count()


def divided(mask: int) -> list[int]:
    """The bits of a mask with each of BITS_APART + 1 equal parts of the other bits."""
    free = [1 << b for b in range(64) if not mask >> b & 1]
    return [mask | sum(free[k :: BITS_APART + 1]) for k in range(BITS_APART + 1)]


def _buckets(spark: SparkSession, prints: DataFrame) -> tuple[DataFrame, int]:
    """The buckets of every fingerprint (columns print, mask and common, the bits all its members have), and their rows."""
    rows, masks, done, settled = prints.select("print", F.lit(0).cast("long").alias("mask")), [0], [], 0
    while True:
        parts = {mask: divided(mask) for mask in masks}
        choices = F.create_map(*(c for mask, more in parts.items() for c in (_long(mask), F.array(*map(_long, more)))))
        rows = rows.select("print", F.explode(choices[F.col("mask")]).alias("mask"))
        rows = save(spark, rows.withColumn("common", F.col("print").bitwiseAND(F.col("mask"))), "buckets")
        total = rows.count()
        sizes = rows.groupBy("mask", "common").agg(F.count("*").alias("n"))
        # Fewer than FREQUENT_KEYS buckets can be as large as this, so their list fits every executor.
        large = save(spark, sizes.where(F.col("n") > max(BUCKET_ROWS, total // FREQUENT_KEYS)).drop("n"), "large-buckets")
        if large.isEmpty() or min(map(_free, (m for more in parts.values() for m in more))) <= LEAST_FREE:
            break
        done.append(rows.join(F.broadcast(large), ["mask", "common"], "left_anti").select("print", "mask", "common"))
        rows, masks = rows.join(F.broadcast(large), ["mask", "common"], "left_semi"), [m for more in parts.values() for m in more]
        settled += total
    out = rows.select("print", "mask", "common")
    for more in done:
        out = out.union(more)
    return out, settled + total


def _long(bits: int) -> Column:
    return F.lit(_signed(bits)).cast("long")


def _join(table: pa.Table) -> pa.Table:
    """The links that join the fingerprints of some buckets, each to the first one that it reaches."""
    columns = [table[c].to_numpy() for c in ("mask", "common")]
    order = np.lexsort(columns)
    mask, common = (c[order] for c in columns)
    buckets = np.cumsum(np.r_[False, (mask[1:] != mask[:-1]) | (common[1:] != common[:-1])])
    known, roots = first_linked(buckets, table["print"].to_numpy()[order].view(np.uint64), BITS_APART)
    own = roots != np.arange(len(known))
    return pa.table({"a": known[own].view(np.int64), "b": known[roots[own]].view(np.int64)})


def fingerprint_components(spark: SparkSession, prints: DataFrame) -> DataFrame:
    """The smallest fingerprint that each linked one reaches: columns print and component.

    prints has each fingerprint once, as a long in column print. One that is linked with no other has no row.
    """
    buckets, total = _buckets(spark, prints)
    place = F.pmod(F.xxhash64("mask", "common"), F.lit(total // PLACE_ROWS + 1))
    links = buckets.withColumn("place", place).groupBy("place").applyInArrow(_join, "a long, b long")
    return connected_components(spark, links).withColumnRenamed("node", "print")


def simhash_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The group of every document under links between near fingerprints.

    docs has doc_id (long) and text. Returns doc_id, print (the fingerprint as a long) and component_id, the
    smallest doc_id that can be reached, its own included. Texts without words, null ones included, have
    fingerprint 0 and are linked like any other. Repeated rows each get their row, and rows that share a doc_id
    but not the text stay apart. A row without doc_id belongs to its group too, and has a null component_id only
    if nobody in the group has an id.
    """
    rows = save(spark, docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_fingerprints, "doc_id long, print long"), "fingerprints")
    prints = save(spark, rows.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "distinct-fingerprints")
    groups = save(spark, fingerprint_components(spark, prints), "groups")
    # A fingerprint of one document, linked with no other, needs no entry.
    members = prints.join(groups, "print", "left").where("n > 1 OR component IS NOT NULL")
    members = save(spark, members.withColumn("component", F.coalesce("component", "print")), "members")
    firsts = members.groupBy("component").agg(F.min("first_id").alias("component_id"), F.sum(F.lit(1)).alias("n"))
    named = save(spark, look_up(members.select("print", "component", F.col("n").alias("copies")), save(spark, firsts, "firsts"), "component"), "named")
    found = look_up(rows, named.select("print", "component_id", F.col("copies").alias("n")), "print")
    return found.select("doc_id", "print", F.coalesce("component_id", "doc_id").alias("component_id"))
