"""Severity of toxic language by cumulative-link ordinal regression on sparse text features.

A text's features are which of the learned words, and beginnings of words, it contains; beginnings
catch inflected and compound forms. One weight per feature is shared by all grades, and ordered
thresholds cut the weighted sum into grades: P(grade >= k) = logistic(sum - threshold k).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import save, slices
from stratus.llm.hashing import NOT_LETTERS, hash_words
from stratus.llm.linear_models import logistic, sample_labelled

#: Labelled documents that the model learns from: half toxic, half not, where there are enough.
LABELLED_ROWS = 12_000
#: Beginnings of words that are features, in bytes.
PREFIXES = (4, 6)
#: A feature occurs in so many toxic texts of the sample, and so many times more often than in others.
LEAST_TEXTS = 4
LEAST_LIFT = 8.0
#: Grades beyond 0, which means not toxic.
GRADES = 3
_FILTER_BITS = 20


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of every word (a column for the word and each beginning), and its text."""
    hashes, owners = hash_words(data, offsets, NOT_LETTERS, PREFIXES)
    return hashes ^ np.arange(hashes.shape[1], dtype=np.uint64), owners


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, and ascending thresholds."""

    hashes: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    _seen: np.ndarray = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._seen = np.zeros(1 << _FILTER_BITS, bool)
        self._seen[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def found(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pairs (text, feature), each once, of all learned features in the texts."""
        hashes, owners = _tokens(data, offsets)
        rows, columns = np.nonzero(self._seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        near = hashes[rows, columns]
        place = np.minimum(np.searchsorted(self.hashes, near), max(0, len(self.hashes) - 1))
        known = self.hashes[place] == near if len(self.hashes) else np.zeros(0, bool)
        return np.unique(np.stack([owners[rows][known], place[known]], 1), axis=0)

    def chances(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k from 1, a row for each text."""
        pairs = self.found(data, offsets)
        total = np.bincount(pairs[:, 0], self.weights[pairs[:, 1]], len(offsets) - 1)
        return logistic(total[:, None] - self.thresholds)


def fit_thresholds(pairs: np.ndarray, grades: np.ndarray, n_features: int, penalty: float = 1e-3, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model, by gradient steps (Adam) on its likelihood.

    pairs are (row, feature), grades run from 0. Thresholds are the first one plus positive gaps, so
    they stay in order.
    """
    n, levels = len(grades), int(grades.max())
    share = np.bincount(grades, minlength=levels + 1) / n
    start = np.log(np.cumsum(share)[:-1] / (1 - np.cumsum(share)[:-1]))
    values = np.r_[np.zeros(n_features), start[0], np.log(np.maximum(np.diff(start), 1e-2))]
    moment, spread = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        weights, gaps = values[:n_features], np.exp(values[n_features + 1 :])
        thresholds = values[n_features] + np.r_[0, np.cumsum(gaps)]
        total = np.bincount(pairs[:, 0], weights[pairs[:, 1]], n)
        below = np.column_stack([np.zeros(n), logistic(thresholds - total[:, None]), np.ones(n)])
        slopes = below * (1 - below)
        chance = np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-12)
        high, low = slopes[rows, grades + 1] / chance / n, slopes[rows, grades] / chance / n
        by_threshold = np.bincount(grades, low, levels + 1)[1:] - np.bincount(grades, high, levels + 1)[:-1]
        by_weight = np.bincount(pairs[:, 1], (high - low)[pairs[:, 0]], n_features) + penalty * weights
        tails = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.r_[by_weight, tails[0], tails[1:] * gaps]
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values - 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    gaps = np.exp(values[n_features + 1 :])
    return values[:n_features], values[n_features] + np.r_[0, np.cumsum(gaps)]


def _text_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different features of every text."""
    for rows, data, offsets in slices(batches):
        hashes, owners = _tokens(data, offsets)
        pairs = np.unique(np.stack([np.repeat(owners, hashes.shape[1]).astype(np.uint64), hashes.ravel()], 1), axis=0)
        bounds = np.searchsorted(pairs[:, 0], np.arange(rows.num_rows + 1, dtype=np.uint64)).astype(np.int32)
        features = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.ascontiguousarray(pairs[:, 1]).view(np.int64)))
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("label"), features], ["doc_id", "label", "features"])


def _marked(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the features that are far more frequent in toxic texts than in others."""
    counts = texts.agg(F.count_if(F.col("label") > 0), F.count_if(F.col("label") == 0)).first()
    if not all(counts):
        return np.zeros(0, np.uint64)
    found = texts.select((F.col("label") > 0).alias("bad"), F.explode("features").alias("feature"))
    found = found.groupBy("feature").agg(F.count_if(F.col("bad")).alias("toxic"), F.count_if(~F.col("bad")).alias("clean"))
    lifted = F.col("toxic") / counts[0] >= LEAST_LIFT * (F.col("clean") + 0.5) / counts[1]
    chosen = found.where(lifted & (F.col("toxic") >= LEAST_TEXTS)).select("feature").toArrow()["feature"]
    return np.sort(chosen.to_numpy().view(np.uint64))


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, graded: bool = False, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learns from at most ``rows`` documents (doc_id, text) with labels (doc_id, label), over their whole texts.

    With graded, labels are grades from 0 to GRADES. Otherwise they are 0 or 1, and toxic texts are graded
    by how many marked words they hold: those are words far more frequent in toxic texts, and their
    terciles are the grades 1 to 3. Features are found and counted on the executors; the driver gets the marked
    ones that each text has. Without texts of both kinds the model takes every text for harmless.
    """
    sample = sample_labelled(docs, labels, rows // (GRADES + 1 if graded else 2)).withColumn("label", F.col("label").cast("int"))
    texts = save(spark, sample.mapInArrow(_text_features, "doc_id long, label int, features array<long>"), "toxic-features")
    marked = _marked(texts)
    if not len(marked):
        return ToxicityModel(marked, np.zeros(0), np.full(1, np.inf))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.flatnonzero(np.isin(marked, np.asarray(f.values).view(np.uint64))) for f in batch.column("features")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(own, pa.list_(pa.int64()))], ["doc_id", "label", "found"])

    table = texts.mapInArrow(places, "doc_id long, label int, found array<long>").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    grades, marks = table["label"].to_numpy().astype(int), pc.list_value_length(table["found"]).to_numpy()
    pairs = np.stack([np.repeat(np.arange(len(marks)), marks), pc.list_flatten(table["found"]).to_numpy()], 1)
    if not graded:
        cuts = np.quantile(marks[grades > 0], np.arange(1, GRADES) / GRADES)
        grades = np.where(grades > 0, 1 + np.searchsorted(cuts, marks, "left"), 0)
    grades = np.unique(grades, return_inverse=True)[1]  # no empty grade, from equal terciles or missing labels
    weights, thresholds = fit_thresholds(pairs, grades, len(marked))
    return ToxicityModel(marked, weights, thresholds)


def grade_toxicity(model: ToxicityModel, docs: DataFrame) -> DataFrame:
    """doc_id, severity (the expected grade), grade (its median) and toxic (grade over 0).

    An empty or null text has none of the learned words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            chances = model.chances(data, offsets)
            grade = (chances >= 0.5).sum(1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(chances.sum(1)), pa.array(grade, pa.int32()), pa.array(grade > 0)],
                ["doc_id", "severity", "grade", "toxic"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, severity double, grade int, toxic boolean")
