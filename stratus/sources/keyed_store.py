"""A stored view kept current by writing only the groups that changed.

Each write is one delta load holding the new rows of the groups it touches, tagged with a
rising sequence number (a streaming batch id, or a refresh generation). Reading takes, per key,
the row of the highest sequence, found by a mergeable ``max``, so no key's history is ever gathered
in one task. Keys compare NULL-safe: a NULL city or hour is a
key of its own. Loads are replaced whole on rewrite, so replaying a sequence number is harmless.

So that readers do not scan every delta ever written, ``compact`` stores the full current state
as a snapshot at a sequence number; a reader starts from the newest snapshot below its bound
and merges only the deltas after it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.sources.warehouse import in_whole_files

SEQ_COLUMN = "seq"


@dataclass
class KeyedStore:
    location: str
    keys: list
    schema: T.StructType

    @property
    def _deltas(self) -> str:
        return f"{self.location}/deltas"

    @property
    def _snapshots(self) -> str:
        return f"{self.location}/snapshots"

    def _with_seq(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(SEQ_COLUMN, T.LongType())])

    def _write(self, rows: DataFrame, folder: str, seq: int, row_count: int | None) -> None:
        out = rows.select(*self.schema.fieldNames())
        if row_count is not None:
            out = in_whole_files(out, row_count)
        out.write.mode("overwrite").parquet(f"{folder}/{SEQ_COLUMN}={int(seq)}")

    def write(self, rows: DataFrame, seq: int, row_count: int | None = None) -> None:
        """Stores ``rows`` (new values of the groups they cover) as sequence ``seq``.

        With a known ``row_count`` they go to whole files, so frequent small updates do not leave many
        tiny ones.
        """
        self._write(rows, self._deltas, seq, row_count)

    def _read(self, spark: SparkSession, folder: str) -> DataFrame | None:
        try:
            return spark.read.schema(self._with_seq()).option("basePath", folder).parquet(folder)
        except AnalysisException as e:
            # Only a store that was never written is empty; any other failure must not hide its rows.
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    @staticmethod
    def _max_seq(loads: DataFrame | None, before: int | None) -> int | None:
        if loads is None:
            return None
        if before is not None:
            loads = loads.filter(F.col(SEQ_COLUMN) < before)
        row = loads.agg(F.max(SEQ_COLUMN)).first()
        return None if row is None or row[0] is None else int(row[0])

    def _current(self, spark: SparkSession, before: int | None) -> DataFrame:
        """Rows of the newest snapshot below ``before`` and of the deltas after it, with ``seq``."""
        snapshots = self._read(spark, self._snapshots)
        base = self._max_seq(snapshots, before)
        deltas = self._read(spark, self._deltas)
        if deltas is None:
            deltas = spark.createDataFrame([], self._with_seq())
        if before is not None:
            deltas = deltas.filter(F.col(SEQ_COLUMN) < before)
        if base is None:
            return deltas
        recent = deltas.filter(F.col(SEQ_COLUMN) > base)
        return snapshots.filter(F.col(SEQ_COLUMN) == base).unionByName(recent)

    def latest(self, spark: SparkSession, before: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The current row of every key (only sequences below ``before``, when given).

        With ``only`` (a DataFrame of key columns), stored rows are first narrowed to those keys,
        so the shuffle that picks the newest row carries only the keys asked for.
        """
        loads = self._current(spark, before)
        if only is not None:
            cond = None
            for k in self.keys:
                c = loads[k].eqNullSafe(only[k])
                cond = c if cond is None else cond & c
            loads = loads.join(only, cond, "left_semi")
        # A sequence holds a key once. The highest one of each key comes from a hash aggregate, which does
        # not sort the stored rows as a maximum over whole rows would.
        newest = loads.groupBy(*[F.col(k).alias(f"_{k}") for k in self.keys]).agg(F.max(SEQ_COLUMN).alias("_seq"))
        is_newest = F.col(SEQ_COLUMN) == F.col("_seq")
        for k in self.keys:
            is_newest &= F.col(k).eqNullSafe(F.col(f"_{k}"))
        return loads.join(newest, is_newest, "left_semi").select(*self.schema.fieldNames())

    def compact(self, spark: SparkSession, seq: int) -> None:
        """Stores the state as of sequence ``seq`` (inclusive) as a snapshot at ``seq``."""
        state = self.latest(spark, before=seq + 1).cache()
        try:
            self._write(state, self._snapshots, seq, state.count())
        finally:
            state.unpersist()

    def last_seq(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The highest stored delta sequence number (below ``before``), or None when nothing is stored."""
        return self._max_seq(self._read(spark, self._deltas), before)

    def load(self, spark: SparkSession, seq: int) -> DataFrame:
        """The rows of one stored delta."""
        deltas = self._read(spark, self._deltas)
        return deltas.filter(F.col(SEQ_COLUMN) == seq).select(*self.schema.fieldNames())


@dataclass
class MergedStore(KeyedStore):
    """A store whose deltas add up: each holds what its own rows contribute to a key.

    A writer needs no earlier state, and a reader merges the contributions. ``merge`` turns stored rows into
    one per key.
    """

    merge: Callable[[DataFrame], DataFrame]

    @property
    def _deltas(self) -> str:
        # Apart from whole states, which must not be added up.
        return f"{self.location}/parts"

    def is_new(self, spark: SparkSession) -> bool:
        """Nothing was ever written here, not even a delta without rows."""
        return self._read(spark, self._deltas) is None

    def parts(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The contributions as stored, several for a key, for readers that group them anyway."""
        return self._current(spark, before).select(*self.schema.fieldNames())

    def latest(self, spark: SparkSession, before: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The merged row of every key (only sequences below ``before``, when given)."""
        merged = self.merge(self.parts(spark, before)).select(*self.schema.fieldNames())
        if only is None:
            return merged
        same = [merged[k].eqNullSafe(only[k]) for k in self.keys]
        return merged.join(only, same, "left_semi")
