"""CSV exports: exact round trips of awkward text, replacement of earlier output, folder summaries."""

from __future__ import annotations

import datetime as dt
import os

from stratus.plans import jobs
from stratus.plans import queries as Q
from stratus.schemas import RAW_SCHEMA
from stratus.sources import export as E


def _row(city, desc, ts):
    return (city, 1.25, 5, "Rain", desc, 0.5, ts, ts, ts)


def test_round_trip_keeps_text_and_instants(spark, scratch):
    ts = dt.datetime(2026, 9, 1, 1, 2, 3, 456789)
    rows = [
        _row(" Brasel ", 'rain, "heavy"', ts),
        _row("", "line\nbreak", ts),
        _row(None, None, None),
        _row("Żółw", "back\\slash", ts),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    folder = f"{scratch}/raw"
    E.export_raw_csv(df, folder)
    back = E.read_csv(spark, folder, RAW_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_second_export_replaces_first(spark, scratch):
    folder = f"{scratch}/raw"
    ts = dt.datetime(2026, 9, 1)
    E.export_raw_csv(spark.createDataFrame([_row("A", "x", ts)] * 3, RAW_SCHEMA), folder)
    E.export_raw_csv(spark.createDataFrame([_row("B", "y", ts)], RAW_SCHEMA), folder)
    back = E.read_csv(spark, folder, RAW_SCHEMA).collect()
    assert [r["city"] for r in back] == ["B"]


def test_header_line(spark, scratch):
    folder = f"{scratch}/raw"
    E.export_raw_csv(spark.createDataFrame([_row("A", "x", None)], RAW_SCHEMA), folder)
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(RAW_SCHEMA.fieldNames())


def test_view_exports(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw = Q.scan_raw_weather(spark, root)
    folders = jobs.export_views_csv(raw, scratch)
    with open(next(os.path.join(folders["hourly_temp_trend"], p) for p in sorted(os.listdir(folders["hourly_temp_trend"])) if p.startswith("part-")), encoding="utf-8") as fh:
        header = fh.readline().strip()
        first = fh.readline()
    assert header == "city,hour,avg_temp,min_temp,max_temp"
    assert " UTC," in first
    summary = {r["folder"]: (r["rows"], r["header"]) for r in Q.export_views_csv(spark, root).collect()}
    from stratus.operators import views as V

    for name in V.VIEW_NAMES:
        assert summary[name] == (V.view(name, raw).count(), ",".join(V.VIEW_COLUMNS[name]))


def test_capped_export(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    total = Q.scan_raw_weather(spark, root).count()
    assert Q.capped_export(spark, root).count() == total
    assert Q.capped_export(spark, root, max_rows=100).count() == 100


def test_nightly_export_folders(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    summary = {r["folder"]: r["rows"] for r in Q.export_warehouse_csv(spark, root).collect()}
    assert summary["raw_weather"] == Q.scan_raw_weather(spark, root).count()
    assert len(summary) == 6
