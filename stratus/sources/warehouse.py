"""The warehouse table of readings and the side tables the loader writes beside it.

A stored table is a folder of Parquet files partitioned by ``load_id``: every write (a batch job
or one streaming micro-batch) is one partition. Writing a load replaces exactly that
partition, and files only become visible when the write commits, so a failed attempt leaves
nothing behind and a repeated attempt does not double rows. Readers see the table's own
columns; ``load_id`` is hidden. A table may also name base files: earlier, read-only loads
that are scanned with it but never rewritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.schemas import (
    LOAD_COLUMN,
    RAW_COLUMNS,
    RAW_SCHEMA,
    with_load_column,
)


# Target size of a stored file, in rows.
ROWS_PER_FILE = 500_000


def in_whole_files(rows: DataFrame, row_count: int) -> DataFrame:
    """``rows`` dealt over files of about ``ROWS_PER_FILE`` rows, so that few rows do not scatter into many tiny files.

    They are shuffled: if a few tasks just took over all partitions, each would also read the rows that a
    filter drops. Rows for at least as many files as there are cores stay where they are.
    """
    files = max(1, -(-row_count // ROWS_PER_FILE))
    return rows.repartition(files) if files < rows.sparkSession.sparkContext.defaultParallelism else rows


def new_load_id(prefix: str = "load") -> str:
    """A unique name for one batch write."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


@dataclass
class StoredTable:
    """A load-partitioned Parquet table at ``location`` with the given schema."""

    location: str
    schema: T.StructType
    base_paths: tuple = field(default_factory=tuple)

    def write_load(self, rows: DataFrame, load_id: str, row_count: int | None = None) -> None:
        """Writes ``rows`` as the load ``load_id``, replacing an earlier write of the same load.

        When the number of rows is known, they are written ``in_whole_files``.
        """
        out = rows.select(*self.schema.fieldNames())
        if row_count is not None:
            out = in_whole_files(out, row_count)
        out.write.mode("overwrite").parquet(f"{self.location}/{LOAD_COLUMN}={load_id}")

    def append(self, rows: DataFrame, prefix: str = "load") -> str:
        """Writes ``rows`` as a new load and returns its id."""
        load_id = new_load_id(prefix)
        self.write_load(rows, load_id)
        return load_id

    def ensure(self, spark: SparkSession) -> None:
        """Creates the folder with an empty load, so that an empty table can be read."""
        self.write_load(spark.createDataFrame([], self.schema), "empty")

    def scan(self, spark: SparkSession, with_load: bool = False) -> DataFrame:
        """All rows of all committed loads (and base files), with the table's columns."""
        stored = (
            spark.read.schema(with_load_column(self.schema))
            .option("basePath", self.location)
            .parquet(self.location)
        )
        cols = self.schema.fieldNames() + ([LOAD_COLUMN] if with_load else [])
        out = stored.select(*cols)
        for path in self.base_paths:
            base = spark.read.schema(self.schema).parquet(path)
            if with_load:
                base = base.withColumn(LOAD_COLUMN, F.lit("base"))
            out = base.select(*cols).unionByName(out)
        return out


def raw_table(location: str, base_paths: tuple = ()) -> StoredTable:
    """The warehouse table of readings at ``location``."""
    return StoredTable(location, RAW_SCHEMA, tuple(base_paths))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet export of the warehouse table, read with the declared schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def read_raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Warehouse rows as a stream: files landing under ``path`` are read in arrival order."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*RAW_COLUMNS)


def scan_raw(table: StoredTable, spark: SparkSession) -> DataFrame:
    """Full scan of the warehouse table: every row, its nine columns, duplicates and NULLs kept."""
    return table.scan(spark).select(*RAW_COLUMNS)


def append_raw(table: StoredTable, rows: DataFrame, prefix: str = "load") -> str:
    """Appends readings to the warehouse table as one all-or-nothing load; earlier rows are untouched."""
    return table.append(rows.select(*RAW_COLUMNS), prefix)
