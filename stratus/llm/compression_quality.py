"""Text quality from compression: does a text shrink more with a dictionary of good or of bad texts?

Two zstandard dictionaries are built from labelled texts. Every piece of a text is compressed with both;
the difference of the compressed sizes, relative to their sum, says which kind it resembles. A logistic
regression on labelled texts that neither dictionary has seen turns it into a probability. It also gets
the compression ratio itself, since endless repetition shrinks to nothing with any dictionary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.linear_models import fit_logistic, logistic, sample_labelled

#: Labelled documents used for fitting: half for the dictionaries, half for the calibration.
LABELLED_ROWS = 6000
PIECE_BYTES = 2048
#: Pieces of each text that the dictionaries learn from.
DICTIONARY_PIECES = 8
DICTIONARY_BYTES = 112_640
#: Labelled texts of either kind that each step of the fitting needs.
LEAST_TEXTS = 5
LEVEL = 3


def _pieces(text: bytes) -> Iterable[bytes]:
    return (text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES))


def spread(pieces: Iterable[bytes], most: int) -> list[bytes]:
    """At most so many of the pieces, at even distances from the first to the last."""
    pieces = list(pieces)
    return [pieces[k] for k in np.unique(np.linspace(0, len(pieces) - 1, min(most, len(pieces))).round().astype(int))]


@dataclass
class QualityModel:
    """Dictionaries of good and bad texts, and the weights that make a score of their results."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_packers"}

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        if not hasattr(self, "_packers"):
            self._packers = []
            for data in (self.good, self.bad):
                dictionary = zstandard.ZstdCompressionDict(data)
                dictionary.precompute_compress(level=LEVEL)
                self._packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))
        return self._packers

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text the normalised size difference, the ratio and how low it is, and the length."""
        good, bad = self._compressors()
        out = []
        for text in texts:
            raw = (text or "").encode()
            a = b = 0
            for piece in _pieces(raw):
                a += len(good.compress(piece))
                b += len(bad.compress(piece))
            difference, ratio = (b - a) / max(1, a + b), (a + b) / 2 / max(1, len(raw))
            out.append((10 * difference, ratio, max(0.0, 0.25 - ratio) * 10, 10 * difference * min(1.0, len(raw) / 500), 1 / (1 + len(raw) / 100)))
        return np.array(out).reshape(-1, 5)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        if not self.weights.any():
            return np.full(len(texts), 0.5)
        x = self.features(texts)
        return logistic(x @ self.weights[:-1] + self.weights[-1])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, pieces_per_text: int = DICTIONARY_PIECES) -> QualityModel:
    """Learns from at most ``rows`` documents (doc_id, text) with labels (doc_id, label: 1 good, 0 bad).

    Each label has half of these rows where there are enough. One half of them builds the dictionaries, from
    ``pieces_per_text`` pieces of PIECE_BYTES of each text, spread over the whole of it; the other half, compressed
    whole on the executors, calibrates the score. With fewer than LEAST_TEXTS texts of either label in a half, the
    model gives every text the score 0.5.
    """
    sample = sample_labelled(docs, labels.where("label IN (0, 1)"), rows // 2).withColumn("label", F.col("label").cast("int"))
    first_half = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(2)) == 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = [spread(_pieces(text), pieces_per_text) for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
            yield batch.drop_columns(["text"]).append_column("pieces", pa.array(pieces, pa.list_(pa.binary())))

    learned = sample.where(first_half).mapInArrow(cut, "doc_id long, label int, pieces array<binary>").toArrow().sort_by("doc_id")
    found = [learned.filter(pc.field("label") == k)["pieces"].to_pylist() for k in (1, 0)]
    if min(map(len, found)) < LEAST_TEXTS:
        return QualityModel(b"", b"", np.zeros(6))
    books = []
    for texts in found:
        pieces = [p for text in texts for p in text]
        try:
            books.append(zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes())
        except zstandard.ZstdError:  # too little text to choose from: all of it is the dictionary
            books.append(b"".join(pieces)[-DICTIONARY_BYTES:])
    model = QualityModel(books[0], books[1], np.zeros(6))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = model.features(batch.column("text").to_pylist()).tolist()
            yield batch.drop_columns(["text"]).append_column("features", pa.array(features, pa.list_(pa.float64())))

    measured = sample.where(~first_half).mapInArrow(measure, "doc_id long, label int, features array<double>").toArrow().sort_by("doc_id")
    labels_found = measured["label"].to_numpy()
    if min((labels_found == k).sum() for k in (0, 1)) < LEAST_TEXTS:
        return model
    model.weights = fit_logistic(np.array(measured["features"].to_pylist()), labels_found.astype(float))
    return model


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability that a text is good; also of empty and null texts."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return score(text)
