"""Schemas of the landed responses, the message topic, the readings and the warehouse table.

Every read in the library passes one of these explicitly; nothing is inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed poll responses: one row per request to the weather API.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# The message topic as a table: Kafka's own columns, renamed where Kafka's names are awkward.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The eight fields of a reading, in the order the producer writes them.
READING_FIELDS = [
    "city",
    "temperature",
    "humidity",
    "weather_main",
    "weather_description",
    "wind_speed",
    "api_timestamp",
    "ingestion_timestamp",
]

READING_TYPES = {
    "city": T.StringType(),
    "temperature": T.DoubleType(),
    "humidity": T.LongType(),
    "weather_main": T.StringType(),
    "weather_description": T.StringType(),
    "wind_speed": T.DoubleType(),
    "api_timestamp": T.TimestampType(),
    "ingestion_timestamp": T.TimestampType(),
}

READING_SCHEMA = T.StructType([T.StructField(f, READING_TYPES[f]) for f in READING_FIELDS])

RAW_COLUMNS = READING_FIELDS + ["processing_timestamp"]

RAW_SCHEMA = T.StructType(
    list(READING_SCHEMA.fields) + [T.StructField("processing_timestamp", T.TimestampType())]
)

# Column descriptions of the warehouse table, used when it is declared in the catalog.
RAW_COMMENTS = {
    "city": "City as named in the request to the weather service",
    "temperature": "Temperature of the air, °C; never missing",
    "humidity": "Relative humidity in percent; values outside 0 to 100 are stored as received",
    "weather_main": "Group of the first reported condition, such as Snow",
    "weather_description": "First reported condition in words",
    "wind_speed": "Speed of the wind, m/s",
    "api_timestamp": "Event time: when the station observed these values",
    "ingestion_timestamp": "When the response was received and flattened",
    "processing_timestamp": "When the message passed validation",
}

RAW_TABLE_COMMENT = (
    "One row per accepted reading, repeated polls included; all views, reports and exports start here."
)

FAILURE_COLUMNS = ["fetch_id", "city", "status_code", "fetched_at", "reason", "message"]

REJECT_COLUMNS = ["partition", "offset", "value", "city", "reason"]

AUDIT_COLUMNS = ["partition", "offset", "city", "missing_fields"]

# Hidden partition column of stored tables: one value per load (a batch job or a micro-batch).
LOAD_COLUMN = "load_id"


def with_load_column(schema: T.StructType) -> T.StructType:
    """The schema of a stored table: its columns plus the load partition column."""
    return T.StructType(list(schema.fields) + [T.StructField(LOAD_COLUMN, T.StringType())])
