"""Benchmark items that occur inside documents, found by size-partitioned MinHash containment search.

A short item inside a long document is a tiny part of it, so whole documents cannot be compared with
items by MinHash. Items are therefore partitioned by size, and for the sizes up to S shingles every
document is cut into windows of 2 * S shingles that begin every S shingles: any occurrence of an item
lies wholly in one window, of which it is a large part. Windows and items that agree in one of
PERMUTATIONS smallest hashes are candidates, and for these the share of the item's distinct shingles
that the whole document has is counted exactly.

An item with fewer words than a shingle is one whole word sequence, which is looked up among the document's
runs of as many words.

Items go to the executors in blocks of bounded size; more items mean more passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import slices, utf8
from stratus.llm.hashing import SHINGLE_WORDS, hash_words, odd_numbers, shingles

#: Share of an item's distinct shingles that a document must hold.
CONTAINMENT = 0.8
#: Smallest hashes compared. An item of CONTAINMENT in a window four times its size agrees with it in
#: at least one of them with a chance of 0.9999.
PERMUTATIONS = 44
#: Shingles of all items in a block.
BLOCK_SHINGLES = 1_000_000
_FACTORS = odd_numbers(PERMUTATIONS, 31)
_FILTER_BITS = 18


class Items:
    """A block of benchmark items with their signatures, by size class: class k has up to 2**k shingles.

    short has the items of fewer words than a shingle, by their number of words: (hash, item id).
    """

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.sets: list[np.ndarray] = []
        self.short: dict[int, list[tuple[int, int]]] = {}
        self.size = 0
        self.tables: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}

    def prepare(self) -> Items:
        """Builds the signature tables; done once by each Python worker, as they are larger than the items."""
        if self.tables or not self.sets:
            return self
        classes = np.array([(len(s) - 1).bit_length() for s in self.sets])
        for k in np.unique(classes).tolist():
            members = np.flatnonzero(classes == k)
            values = np.concatenate([self.sets[i] for i in members])
            starts = np.cumsum([0, *(len(self.sets[i]) for i in members[:-1])])
            tables = []
            for factor in _FACTORS:
                least = np.minimum.reduceat(values * factor, starts)
                order = np.argsort(least)
                seen = np.zeros(1 << _FILTER_BITS, bool)
                seen[self._slot(least)] = True
                tables.append((least[order], members[order], seen))
            self.tables[k] = tables
        return self

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        # Smallest hashes have few high bits set; the middle ones tell them apart.
        return (hashes >> np.uint64(24)).astype(np.int64) & ((1 << _FILTER_BITS) - 1)

    def candidates(self, values: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Pairs (text, item) that agree in a smallest hash; values are the shingles of all texts in order."""
        counts = np.bincount(owners)
        texts = np.flatnonzero(counts)
        smallest = min(self.tables)
        blocks = -(-counts[texts] // (1 << smallest))
        starts = np.r_[0, np.cumsum(counts[texts])[:-1]]
        owner, firsts = np.repeat(texts, blocks), np.r_[0, np.cumsum(blocks)[:-1]]
        place = np.arange(len(owner)) - np.repeat(firsts, blocks)
        cuts = np.repeat(starts, blocks) + (place << smallest)
        # The steps of each class begin at some of the steps of the smallest.
        steps = {k: np.flatnonzero(place % (1 << (k - smallest)) == 0) for k in self.tables}
        found = []
        for p, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(values * factor, cuts)
            for k, tables in self.tables.items():
                step, who = np.minimum.reduceat(least, steps[k]), owner[steps[k]]
                hashes = step.copy()
                same = who[1:] == who[:-1]
                hashes[:-1][same] = np.minimum(step[:-1], step[1:])[same]
                known, members, seen = tables[p]
                hit = np.flatnonzero(seen[self._slot(hashes)])
                low, high = (np.searchsorted(known, hashes[hit], side) for side in ("left", "right"))
                n = high - low
                at = np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
                found.append(np.stack([np.repeat(who[hit], n), members[at]], 1))
        return np.unique(np.concatenate(found), axis=0)


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """Reads the items row by row and packs them into blocks; items without words are left out."""
    block = Items()
    for item_id, text in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        words, _ = hash_words(*utf8(pa.array([text])))
        if not len(words):
            continue
        found = np.unique(shingles(words))
        if len(words) < SHINGLE_WORDS:
            block.short.setdefault(len(words), []).append((int(found[0]), item_id))
        else:
            block.ids.append(item_id)
            block.sets.append(found)
        block.size += len(found)
        if block.size >= BLOCK_SHINGLES:
            yield block
            block = Items()
    if block.size:
        yield block


def _runs(words: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of width words that lie within one text, and the text of each."""
    if len(words) < width:
        return words[:0], owners[:0]
    runs = shingles(words, width)
    whole = owners[: len(runs)] == owners[width - 1 :]
    return runs[whole], owners[: len(runs)][whole]


def _short_hits(items: Items, words: np.ndarray, owners: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Texts that hold an item of fewer words than a shingle: text, item id and 1.0."""
    for width, known in items.short.items():
        hashes, ids = np.array([h for h, _ in known], np.uint64), [i for _, i in known]
        order = np.argsort(hashes)
        runs, texts = _runs(words, owners, width)
        held = np.isin(runs, hashes)
        pairs = np.unique(np.rec.fromarrays([texts[held], runs[held]]))
        low, high = (np.searchsorted(hashes[order], pairs["f1"], side) for side in ("left", "right"))
        for text, first, last in zip(pairs["f0"].tolist(), low, high):
            yield from ((text, ids[k], 1.0) for k in order[first:last])


def _search(block, containment: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = block.value.prepare()
        for rows, data, offsets in slices(batches):
            words, owners = hash_words(data, offsets)
            hits = list(_short_hits(items, words, owners))
            runs, owners = _runs(words, owners, SHINGLE_WORDS)
            bounds = np.searchsorted(owners, np.arange(rows.num_rows + 1))
            own, last = None, -1
            for text, item in items.candidates(runs, owners).tolist() if len(runs) and items.sets else ():
                if text != last:
                    own, last = runs[bounds[text] : bounds[text + 1]], text
                share = np.isin(items.sets[item], own).mean()
                if share >= containment - 1e-9:
                    hits.append((text, items.ids[item], float(share)))
            if hits:
                texts, found, shares = zip(*hits)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(texts)), pa.array(found, pa.int64()), pa.array(shares)],
                    ["doc_id", "item_id", "containment"],
                )

    return run


def contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Documents that hold a benchmark item: one row per pair, with doc_id, item_id and containment.

    containment is the share of the item's distinct shingles of five words that the document has; letter
    case (A-Z) and white space do not matter. An item under five words must occur as a whole. Items without
    words, and null texts, match nothing. Equal
    items, and repeated documents, each give their rows. Without items or documents there are no rows.
    """
    schema = "doc_id long, item_id long, containment double"
    out = spark.createDataFrame([], schema)
    texts = docs.select("doc_id", "text")
    for block in item_blocks(benchmark):
        out = out.union(texts.mapInArrow(_search(spark.sparkContext.broadcast(block), containment), schema))
    return out


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; columns as before."""
    found = contaminated(spark, docs, benchmark).select(F.col("doc_id").alias("_held")).distinct()
    return docs.join(found, F.col("doc_id") == F.col("_held"), "left_anti")
