"""Runnable reports and jobs over a data folder.

Each function takes a session and a folder holding the service's tables as Parquet files
(``api_responses.parquet``, ``topic_messages.parquet``, ``raw_weather.parquet``) and returns a
DataFrame. Jobs that write (exports, loads, the producer) write under a fresh folder in the
shared scratch space (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import climate, stations
from stratus.operators import messages as M
from stratus.operators import monitoring as Q
from stratus.operators.partitioning import spread_small_input
from stratus.operators import responses as R
from stratus.operators import views as V
from stratus.plans import catalog, jobs
from stratus.schemas import RAW_SCHEMA, READING_FIELDS
from stratus.session import run_folder
from stratus.sources import export as E
from stratus.sources.responses import read_responses
from stratus.sources.topic import Topic, read_topic_table, subscribe_messages
from stratus.sources.topic import publish_messages as publish_to_topic
from stratus.sources.warehouse import StoredTable, append_raw, raw_table, read_raw, scan_raw

# Split point of the incremental hourly refresh: rows processed before it are stored first.
REFRESH_CUT = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)

# The week that the temperature forecast covers.
FORECAST_START = dt.datetime(2026, 10, 25, tzinfo=dt.timezone.utc)
FORECAST_HOURS = 168

# Late-row grace period after an hour closes.
LATE_GRACE_SECONDS = 3600

# Event-to-ingestion lag beyond which a reading counts as coming from a stale station.
STALE_AFTER_SECONDS = 3600


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` in the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return spread_small_input(read_responses(spark, table_path(root, "api_responses")))


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return spread_small_input(read_topic_table(spark, table_path(root, "topic_messages")))


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, table_path(root, "raw_weather"))


# ------------------------------------------------------------------ responses


def read_landed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses exactly as stored, read with the declared schema."""
    return read_responses(spark, table_path(root, "api_responses"))


def ok_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses with HTTP status 200."""
    return R.ok_responses(read_responses(spark, table_path(root, "api_responses")))


def flatten_responses(spark: SparkSession, root: str) -> DataFrame:
    """One flat reading per good status-200 response, keyed by fetch id."""
    return R.flatten_responses(_responses(spark, root))


def stamp_ingestion(spark: SparkSession, root: str) -> DataFrame:
    """Ingestion time of each reading: when its response was received."""
    return R.stamp_ingestion(_responses(spark, root))


def fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every poll that gave no reading, with reason and API message."""
    return R.fetch_failures(_responses(spark, root))


def response_first_condition(spark: SparkSession, root: str) -> DataFrame:
    """First weather condition of each good response."""
    return R.response_first_condition(_responses(spark, root))


def epoch_to_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Observation time of each good response, from epoch seconds."""
    return R.epoch_to_event_time(_responses(spark, root))


def require_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Flattened readings that carry a temperature."""
    return R.require_temperature(R.flatten_responses(_responses(spark, root)))


def fetch_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed polls per city and reason, with first and last time."""
    return R.fetch_failure_summary(R.fetch_failures(_responses(spark, root)))


# ------------------------------------------------------------------ messages


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse readings encoded as JSON message values."""
    return M.encode_messages(_raw(spark, root).select(*READING_FIELDS))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record decoded to typed reading fields, nothing dropped."""
    return M.decode_messages(_topic(spark, root))


def parse_iso_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """The two time fields of each accepted record as instants."""
    return M.parse_iso_timestamps(M.classify_messages(_topic(spark, root)))


def reject_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic records that cannot be loaded, with one reason each."""
    return M.reject_messages(M.classify_messages(_topic(spark, root)))


def check_row_types(spark: SparkSession, root: str) -> DataFrame:
    """Object records with fields of the wrong type, naming the fields."""
    return M.check_row_types(_topic(spark, root))


def audit_missing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records lacking expected keys, listing them in order."""
    return M.audit_missing_fields(M.classify_messages(_topic(spark, root)))


def fill_missing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records completed to the full reading shape."""
    return M.accepted_readings(M.classify_messages(_topic(spark, root)))


def stamp_processing(spark: SparkSession, root: str) -> DataFrame:
    """Processing time of each accepted record: one instant per write."""
    accepted = M.accepted_readings(M.classify_messages(_topic(spark, root)))
    return M.stamp_processing(accepted).select("partition", "offset", "processing_timestamp")


def reject_summary_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per city and reason, with first and last broker time."""
    return M.reject_summary_by_reason(M.reject_messages_with_time(M.classify_messages(_topic(spark, root))))


def missing_field_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records lacking each key, per city."""
    return M.missing_field_summary(M.audit_missing_fields(M.classify_messages(_topic(spark, root))))


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Topic records per outcome: accepted or each reject reason."""
    return M.ingest_reconciliation(M.classify_messages(_topic(spark, root)))


# ------------------------------------------------------------------ producer and loader jobs


def publish_messages(spark: SparkSession, root: str) -> DataFrame:
    """Publishes every warehouse reading to a new folder topic and returns the topic read back."""
    topic = Topic(path=f"{run_folder(spark, 'publish')}/topic")
    publish_to_topic(M.encode_messages(_raw(spark, root).select(*READING_FIELDS)), topic, "publish")
    return subscribe_messages(spark, topic, streaming=False).select("partition", "offset", "value")


def responses_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Runs the producer over the landed responses; returns the topic's messages, decoded."""
    base = run_folder(spark, "producer")
    topic = Topic(path=f"{base}/topic")
    jobs.responses_to_topic(_responses(spark, root), topic, jobs.failure_table(f"{base}/fetch_failures"))
    messages = subscribe_messages(spark, topic, streaming=False)
    return M.decode_messages(messages).select(*READING_FIELDS)


def topic_to_raw_weather(spark: SparkSession, root: str) -> DataFrame:
    """Runs the loader over the whole topic; returns the rows it appended to the warehouse."""
    base = run_folder(spark, "loader")
    outputs = jobs.LoaderOutputs.under(base)
    jobs.topic_to_raw_weather(_topic(spark, root), outputs)
    return scan_raw(outputs.warehouse, spark)


def responses_to_raw_weather(spark: SparkSession, root: str) -> DataFrame:
    """Producer then loader; returns the rows that reached the warehouse."""
    base = run_folder(spark, "end-to-end")
    outputs = jobs.LoaderOutputs.under(base)
    jobs.responses_to_raw_weather(
        spark,
        _responses(spark, root),
        Topic(path=f"{base}/topic"),
        jobs.failure_table(f"{base}/fetch_failures"),
        outputs,
    )
    return scan_raw(outputs.warehouse, spark)


def append_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Loads the topic into a warehouse table whose earlier rows are the given table, untouched."""
    base = run_folder(spark, "append")
    warehouse = raw_table(f"{base}/raw_weather", base_paths=(table_path(root, "raw_weather"),))
    warehouse.ensure(spark)
    jobs.topic_to_raw_weather(_topic(spark, root), jobs.LoaderOutputs.under(base, warehouse))
    return scan_raw(warehouse, spark)


def reprocess_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantines the bad topic records, mends what is clear and loads it; returns each record's verdict."""
    base = run_folder(spark, "reprocess")
    outputs, verdicts = jobs.LoaderOutputs.under(base), jobs.verdict_table(f"{base}/verdicts")
    outputs.quarantine.write_load(M.reject_messages(M.classify_messages(_topic(spark, root))), "rejected")
    jobs.reprocess_quarantine(spark, outputs, verdicts)
    return verdicts.scan(spark).drop("value")


def _declared(spark: SparkSession, root: str, purpose: str) -> tuple[str, StoredTable]:
    """Declares a new warehouse table and stores the readings in it: its name, and where it is."""
    folder = run_folder(spark, purpose)
    name = "raw_weather_" + folder.rsplit("-", 1)[1]
    table = catalog.create_raw_table(spark, name, folder)
    append_raw(table, _raw(spark, root))
    return name, table


def repair_warehouse_table(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the warehouse table by one without the exact copies of retried loads, and returns it."""
    name, table = _declared(spark, root, "repair")
    jobs.repair_table(spark, name, f"{table.location}-repaired")
    return spark.table(name)


def unify_city_names(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the warehouse table by one in which each city has one spelling, and returns it."""
    name, table = _declared(spark, root, "cities")
    jobs.unify_city_names(spark, name, f"{table.location}-unified")
    return spark.table(name)


def backfill_lost_readings(spark: SparkSession, root: str) -> DataFrame:
    """Loads readings that got lost between poll, topic and warehouse, and returns them with where they were found."""
    responses = spread_small_input(read_responses(spark, table_path(root, "linked_responses")))
    messages = spread_small_input(read_topic_table(spark, table_path(root, "linked_messages")))
    folder = run_folder(spark, "backfill")
    warehouse = raw_table(f"{folder}/raw_weather", (table_path(root, "linked_weather"),))
    warehouse.ensure(spark)
    return jobs.backfill_lost_readings(responses, messages, warehouse, f"{folder}/lost")


# ------------------------------------------------------------------ warehouse table and views


def scan_raw_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every warehouse row with its nine columns."""
    return _raw(spark, root)


def hourly_temp_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean, minimum and maximum temperature per city and UTC hour."""
    return V.hourly_temp_trend(_raw(spark, root))


def weather_condition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Readings per city and condition pair, with the share of the city."""
    return V.weather_condition_summary(_raw(spark, root))


def city_temperature_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rounded temperature statistics per city, ranked hottest first."""
    return V.city_temperature_ranking(_raw(spark, root))


def wind_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Mean and peak wind per city with a wind category."""
    return V.wind_analysis(_raw(spark, root))


def humidity_temp_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature and humidity per city and hour, with a category."""
    return V.humidity_temp_correlation(_raw(spark, root))


def latest_readings(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recently ingested rows, newest first."""
    return V.latest_readings(_raw(spark, root), 10)


def latest_reading_per_city(spark: SparkSession, root: str) -> DataFrame:
    """The most recently ingested row of each city."""
    return V.latest_reading_per_city(_raw(spark, root))


def register_analytics_views(spark: SparkSession, root: str) -> DataFrame:
    """Registers the five views by name over the warehouse table and counts what querying each by name returns."""
    catalog.show_table(spark, "raw_weather", table_path(root, "raw_weather"))
    return catalog.view_row_counts(spark, catalog.register_views(spark, "raw_weather"))


def create_raw_table(spark: SparkSession, root: str) -> DataFrame:
    """Declares the warehouse table, stores the readings in it and returns its data dictionary."""
    return catalog.data_dictionary(spark, _declared(spark, root, "warehouse")[0])


def incremental_hourly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stores the hourly trend of the rows processed before the cut, then merges in the rest."""
    store = jobs.hourly_store(f"{run_folder(spark, 'hourly-refresh')}/hourly_temp_trend")
    return jobs.incremental_hourly_refresh(spark, _raw(spark, root), store, F.lit(REFRESH_CUT))


# ------------------------------------------------------------------ monitoring


def condition_duration_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Time each city spent in each weather condition."""
    return Q.condition_duration_by_city(_raw(spark, root))


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per city and day, readings polled, published and stored, and those lost in between."""
    published = M.accepted_readings(M.classify_messages(_topic(spark, root)), keys=False)
    return Q.delivery_audit(R.flatten_responses(_responses(spark, root)), published, _raw(spark, root))


def local_hour_temperature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Temperature by local hour of day per city."""
    return climate.local_hour_temperature_profile(_raw(spark, root), _responses(spark, root))


def temperature_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readings with a temperature that is implausible for their city."""
    return climate.temperature_outliers(_raw(spark, root))


def estimate_missing_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Readings without a temperature, with that of the nearest other station in the same hour."""
    folder = run_folder(spark, "station-readings")
    # Parsed once; the search for stations reads the result several times.
    readings = stations.station_readings(_responses(spark, root))
    readings.write.parquet(folder)
    return stations.estimate_missing_temperature(spark.read.schema(readings.schema).parquet(folder))


def temperature_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Hourly temperature of each city for a week, with what was measured in it."""
    return climate.temperature_forecast(_raw(spark, root), FORECAST_START, FORECAST_HOURS)


def documented_range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose humidity lies outside 0 to 100 percent."""
    return Q.documented_range_violations(_raw(spark, root))


def approx_distinct_observations_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct observation times per city."""
    return Q.approx_distinct_observations_by_city(_raw(spark, root))


def humidity_temp_pearson_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of temperature and humidity per city."""
    return Q.humidity_temp_pearson_by_city(_raw(spark, root))


def ingest_latency_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Mean and worst fetch and load lag per city, in seconds."""
    return Q.ingest_latency_by_city(_raw(spark, root))


def latency_quantiles_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of fetch lag per city."""
    return Q.latency_quantiles_by_city(_raw(spark, root))


def repeated_poll_counts(spark: SparkSession, root: str) -> DataFrame:
    """Polls per observation (city and event time), with first and last ingestion."""
    return Q.repeated_poll_counts(_raw(spark, root))


def distinct_observations(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct observation, with how many polls carried it."""
    return Q.distinct_observations(_raw(spark, root))


def late_rows_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per city and hour, rows ingested after the hour closed plus a grace period."""
    return Q.late_rows_by_hour(_raw(spark, root), LATE_GRACE_SECONDS)


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of one city that differ only by case or surrounding spaces."""
    return Q.city_name_variants(_raw(spark, root))


def daily_city_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per city and UTC day, readings and temperature mean, minimum and maximum."""
    return Q.daily_city_summary(_raw(spark, root))


def hourly_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per city, hours without readings between its first and last observed hour."""
    return Q.hourly_coverage_gaps(_raw(spark, root))


def stale_station_report(spark: SparkSession, root: str) -> DataFrame:
    """Per city, readings more than an hour old when ingested, and the worst lag."""
    return Q.stale_station_report(_raw(spark, root), STALE_AFTER_SECONDS)


# ------------------------------------------------------------------ CSV exports


def export_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    """Exports the table as CSV (replacing any earlier export in the folder) and reads it back."""
    folder = f"{run_folder(spark, 'export-raw')}/raw_weather"
    E.export_raw_csv(_raw(spark, root), folder)
    return E.read_csv(spark, folder, RAW_SCHEMA)


def capped_export(spark: SparkSession, root: str, max_rows: int | None = None) -> DataFrame:
    """Exports the table with an optional row cap (none by default) and reads it back."""
    folder = f"{run_folder(spark, 'export-capped')}/raw_weather"
    E.capped_export(_raw(spark, root), folder, max_rows)
    return E.read_csv(spark, folder, RAW_SCHEMA)


def _folder_summary(spark: SparkSession, folders: dict, schemas: dict) -> DataFrame:
    parts = []
    for name, folder in sorted(folders.items()):
        header = ",".join(E.read_csv_header(spark, folder))
        fmt = E.TABLE_TIMESTAMP_FORMAT if name == "raw_weather" else E.VIEW_TIMESTAMP_FORMAT
        rows = E.read_csv(spark, folder, schemas[name], fmt).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(rows.select(F.lit(name).alias("folder"), "rows", F.lit(header).alias("header")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _view_schemas(spark: SparkSession) -> dict:
    empty = spark.createDataFrame([], RAW_SCHEMA)
    return {name: V.view(name, empty).schema for name in V.VIEW_NAMES}


def export_views_csv(spark: SparkSession, root: str) -> DataFrame:
    """Exports the five views into folders named after them; one row per folder read back."""
    raw = _raw(spark, root)
    folders = jobs.export_views_csv(raw, run_folder(spark, "export-views"))
    return _folder_summary(spark, folders, _view_schemas(spark))


def export_warehouse_csv(spark: SparkSession, root: str) -> DataFrame:
    """The nightly export of the table and the five views; one row per folder read back."""
    raw = _raw(spark, root)
    folders = jobs.export_warehouse_csv(raw, run_folder(spark, "export-nightly"))
    return _folder_summary(spark, folders, {"raw_weather": RAW_SCHEMA, **_view_schemas(spark)})
