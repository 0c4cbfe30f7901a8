"""Embedding vectors as arrays of integers, so that sums and distances over them are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest integer component that the operators accept; squared distances of a thousand of them fit a long.
LARGEST = 1 << 26


def integer_vectors(vectors: DataFrame, scale: int, dims: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Columns id and x: every component c as floor(scale * c).

    Left out are null vectors, vectors of another length than dims, and those that hold a null, infinite or
    NaN component.
    """
    vector = F.col(vector_column)
    scaled = F.transform(vector, lambda c: c.cast("double") * scale)
    usable = (F.size(vector) == dims) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(scaled, lambda c: F.floor(F.greatest(F.least(c, F.lit(2.0**62)), F.lit(-(2.0**62)))))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(id_column).cast("long").alias("id"), whole.alias("x"))


def common_length(vectors: DataFrame, vector_column: str = "embedding") -> int:
    """The length that most vectors have, the smaller one if two are equally frequent; 0 without vectors."""
    lengths = vectors.where(F.col(vector_column).isNotNull()).groupBy(F.size(vector_column).alias("length")).count()
    first = lengths.orderBy(F.desc("count"), "length").first()
    return first["length"] if first else 0


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of integers."""
    values = np.asarray(column.flatten()).astype(np.int64).reshape(-1, dims)
    if len(values) and max(values.max(), -values.min()) > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST} steps of the integer grid")
    return values


def matrices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Every batch that has rows, with its column x as a matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch, matrix(batch.column("x"), dims)
