"""Named access: the warehouse table under one name, and the five views over it.

The name of the warehouse table is a catalog view with nine described columns over the folder of its loads. Every
query by name lists the folder anew, so appended loads show at once; a repair writes a new folder and moves the name
there in one step. Jobs that load into the table ask ``open_table`` where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.plans.view_sql import VIEWS
from stratus.schemas import RAW_COMMENTS, RAW_SCHEMA, RAW_TABLE_COMMENT
from stratus.sources.warehouse import StoredTable, raw_table

_LOCATION = "stratus.location"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def show_table(spark: SparkSession, name: str, location: str, **properties: str) -> None:
    """Makes ``name`` stand for the stored readings at ``location``, in one step for all readers."""
    columns = ", ".join(f"`{f.name}` COMMENT {_quoted(RAW_COMMENTS[f.name])}" for f in RAW_SCHEMA.fields)
    values = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in RAW_SCHEMA.fields)
    noted = ", ".join(f"{_quoted(k)} = {_quoted(str(v))}" for k, v in {_LOCATION: location, **properties}.items())
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({columns}) COMMENT {_quoted(RAW_TABLE_COMMENT)} TBLPROPERTIES ({noted}) "
        f"AS SELECT {values} FROM parquet.`{location}`"
    )


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A note kept with the declared table."""
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(key)


def create_raw_table(spark: SparkSession, name: str, location: str) -> StoredTable:
    """Declares the warehouse table with described columns and returns where to load; an existing one stays as it is."""
    if not spark.catalog.tableExists(name):
        raw_table(location).ensure(spark)
        show_table(spark, name, location)
    return open_table(spark, name)


def open_table(spark: SparkSession, name: str) -> StoredTable:
    """The stored table that ``name`` stands for at present."""
    return raw_table(table_property(spark, name, _LOCATION))


def register_views(spark: SparkSession, table_name: str) -> list:
    """Registers the five analytics views by name over the named table and returns their names.

    They are SQL text, so each query reads the rows that the table has then.
    """
    for name, text in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text.format(table=table_name)}")
    return list(VIEWS)


def data_dictionary(spark: SparkSession, table_name: str) -> DataFrame:
    """One row per column of a declared table: its place, type and description, and the rows that fill it."""
    table = spark.table(table_name)
    fields = table.schema.fields
    filled = table.agg(*[F.count(f.name).alias(f.name) for f in fields])
    entries = [
        F.struct(
            F.lit(place).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.metadata.get("comment")).alias("description"),
            F.col(f.name).alias("filled_rows"),
        )
        for place, f in enumerate(fields, 1)
    ]
    return filled.select(F.inline(F.array(*entries)))


def view_row_counts(spark: SparkSession, names: list) -> DataFrame:
    """One row per registered view with the number of rows that querying it by name returns."""
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"
        )
        for name in names
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
