"""Helpers shared by the text operators: saved intermediate tables and Arrow text buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import run_folder

#: Separators of words: space and the control characters tab to carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Text bytes that one step of a vectorised function handles, to keep its arrays small.
SLICE_BYTES = 2 << 20
ROW = "_row"
#: A key is frequent if it has more rows than FREQUENT_ROWS and than the FREQUENT_KEYS-th part of all rows, so
#: that fewer than FREQUENT_KEYS keys are.
FREQUENT_ROWS = 200
FREQUENT_KEYS = 50_000


def save(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes a table to a new folder in the shared checkpoint folder and reads it back.

    The result is computed once, has no lineage and outlives lost executors.
    """
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The table, saved, with a key of every row in the column ROW.

    Saved keys stay the same however often the table is read, and tell rows apart that share an id or have none.
    """
    return save(spark, df.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """The rows with the columns of a table that has one row per key; null where the table lacks the key.

    The table's column n says how many of the rows have the key. Frequent keys are looked up by broadcast and
    only the others meet in a shuffle, so no task gets all rows of a frequent one. Both tables should be saved
    ones, as they are read twice.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") > max(FREQUENT_ROWS, total // FREQUENT_KEYS)
    often, seldom = F.broadcast(table.where(frequent).drop("n")), table.where(~frequent).drop("n")
    rest = rows.join(often.select(key), key, "left_anti").join(seldom, key, "left")
    return rows.join(often, key).unionByName(rest)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one more entry than texts).

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts batches into runs of whole rows of about SLICE_BYTES text, with their bytes and offsets."""
    for batch in batches:
        data, offsets = utf8(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield (
                batch.slice(begin, end - begin),
                data[offsets[begin] : offsets[end]],
                offsets[begin : end + 1] - offsets[begin],
            )
            begin = end
