"""Headed CSV exports of the warehouse table and the views, replacing earlier output.

Text round-trips exactly: quotes are escaped by doubling them, NULL is an empty field and an
empty string is ``""``, surrounding spaces are kept, and files are read back with multi-line
records allowed. Timestamps are written in UTC whatever the session time zone: the table with
microseconds and an offset, views with whole-hour text such as ``2026-09-14 08:00:00 UTC``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stratus.operators.limits import cap_rows

# Timestamp text of the table export: ISO-8601 with microseconds and a Z offset.
TABLE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Timestamp text of the view exports.
VIEW_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str, timestamp_format: str = TABLE_TIMESTAMP_FORMAT) -> None:
    """Writes ``df`` as headed CSV part files into ``folder``, replacing what was there."""
    options = dict(_COMMON, emptyValue='""', timestampFormat=timestamp_format)
    df.write.mode("overwrite").options(**options).csv(folder)


def read_csv(
    spark: SparkSession, folder: str, schema: T.StructType, timestamp_format: str = TABLE_TIMESTAMP_FORMAT
) -> DataFrame:
    """Reads an export back with its schema."""
    # An unquoted empty field is NULL and a quoted one ("") the empty string. The parser compares
    # every value with nullValue, so reading uses one that never occurs (NUL) to keep "" apart.
    options = dict(
        _COMMON, nullValue="\u0000", emptyValue="", multiLine="true", timestampFormat=timestamp_format, mode="FAILFAST"
    )
    return spark.read.schema(schema).options(**options).csv(folder)


def read_csv_header(spark: SparkSession, folder: str) -> list:
    """Column names in the header line of an export."""
    return spark.read.option("header", "true").options(escape='"').csv(folder).columns


def export_raw_csv(raw: DataFrame, folder: str) -> None:
    """The whole warehouse table as headed CSV files in ``folder``."""
    write_csv(raw, folder, TABLE_TIMESTAMP_FORMAT)


def capped_export(raw: DataFrame, folder: str, max_rows: int | None = None) -> None:
    """Like ``export_raw_csv``, with an unordered cap on the rows written; no cap by default."""
    out = raw if max_rows is None else cap_rows(raw, max_rows)
    write_csv(out, folder, TABLE_TIMESTAMP_FORMAT)
