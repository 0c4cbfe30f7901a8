"""From landed API responses to flat readings and failed polls.

Each response body is parsed once into a VARIANT. A status-200 body gives a reading when it is
a JSON object whose ``main`` is an object, whose ``weather`` (if given) is a list starting with
an object (if not empty), whose ``wind`` (if present) is an object, and whose measures have the
right JSON types. Every other response becomes exactly one failure with a reason, so readings
and failures together account for every response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import jsontext as J
from stratus.functions.timestamps import epoch_seconds_to_timestamp
from stratus.schemas import FAILURE_COLUMNS, READING_FIELDS

# Failure reasons, first match wins.
TIMEOUT = "timeout"
REQUEST_ERROR = "request_error"
BAD_BODY = "bad_body"
HTTP_ERROR = "http_error"
BAD_SHAPE = "bad_shape"

# Message of an HTTP error whose body carries none.
DEFAULT_HTTP_MESSAGE = "Unknown error"


def ok_responses(responses: DataFrame) -> DataFrame:
    """Responses with HTTP status exactly 200; other 2xx codes and missing statuses are dropped."""
    return responses.filter(F.col("status_code") == 200)


def _optional(k: Column, test) -> Column:
    """Absent or null is fine; otherwise the kind must pass ``test``."""
    return ~J.is_present(k) | test(k)


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Adds the parsed body and the type names of the parts a reading is built from."""
    wrapped = J.computed_once(J.parse_wrapped(F.col("body")))
    return (
        responses.withColumn("_wrapped", wrapped)
        .withColumn("_v", J.unwrap(F.col("_wrapped"), F.col("body")))
        .drop("_wrapped")
        .withColumn("_is_object", J.is_object_text(F.col("body"), F.col("_v")))
        .withColumn("_k_main", J.kind(F.col("_v"), "$.main"))
        .withColumn("_k_weather", J.kind(F.col("_v"), "$.weather"))
        .withColumn("_k_weather0", J.kind(F.col("_v"), "$.weather[0]"))
        .withColumn("_k_wind", J.kind(F.col("_v"), "$.wind"))
        .withColumn("_k_temp", J.kind(F.col("_v"), "$.main.temp"))
        .withColumn("_k_humidity", J.kind(F.col("_v"), "$.main.humidity"))
        .withColumn("_k_speed", J.kind(F.col("_v"), "$.wind.speed"))
        .withColumn("_k_dt", J.kind(F.col("_v"), "$.dt"))
    )


def _reading_shape_ok() -> Column:
    weather_ok = ~J.is_present(F.col("_k_weather")) | (
        J.is_array_kind(F.col("_k_weather"))
        & (F.col("_k_weather0").isNull() | J.is_object_kind(F.col("_k_weather0")))
    )
    wind_ok = F.col("_k_wind").isNull() | J.is_object_kind(F.col("_k_wind"))
    return (
        F.col("_is_object")
        & F.coalesce(J.is_object_kind(F.col("_k_main")), F.lit(False))
        & F.coalesce(weather_ok, F.lit(False))
        & F.coalesce(wind_ok, F.lit(False))
        & F.coalesce(_optional(F.col("_k_temp"), J.is_number_kind), F.lit(True))
        & F.coalesce(_optional(F.col("_k_speed"), J.is_number_kind), F.lit(True))
        & F.coalesce(_optional(F.col("_k_humidity"), J.is_integral_kind), F.lit(True))
        & F.coalesce(_optional(F.col("_k_dt"), J.is_integral_kind), F.lit(True))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Adds ``_reason``: NULL for a response that yields a reading, else the failure reason."""
    parsed = parse_bodies(responses)
    status = F.col("status_code")
    reason = (
        F.when(status.isNull() & (F.col("error") == TIMEOUT), F.lit(TIMEOUT))
        .when(status.isNull(), F.lit(REQUEST_ERROR))
        .when(F.col("_v").isNull(), F.lit(BAD_BODY))
        .when(status != 200, F.lit(HTTP_ERROR))
        .when(~_reading_shape_ok(), F.lit(BAD_SHAPE))
    )
    return parsed.withColumn("_reason", J.computed_once(reason))


def first_condition(v: Column) -> tuple[Column, Column]:
    """Main group and description of the first weather entry; later entries are ignored."""
    return (
        J.get_typed(v, "$.weather[0].main", "string"),
        J.get_typed(v, "$.weather[0].description", "string"),
    )


def event_time(v: Column) -> Column:
    """The body's ``dt`` epoch seconds as an instant; 0 means unknown."""
    return epoch_seconds_to_timestamp(J.get_typed(v, "$.dt", "bigint"))


def reading_columns(v: Column) -> list[Column]:
    """The eight reading columns of a good response, from its parsed body ``v``."""
    weather_main, weather_description = first_condition(v)
    return [
        F.col("city"),
        J.get_typed(v, "$.main.temp", "double").alias("temperature"),
        J.get_typed(v, "$.main.humidity", "bigint").alias("humidity"),
        weather_main.alias("weather_main"),
        weather_description.alias("weather_description"),
        J.get_typed(v, "$.wind.speed", "double").alias("wind_speed"),
        event_time(v).alias("api_timestamp"),
        stamp_ingestion_column().alias("ingestion_timestamp"),
    ]


def stamp_ingestion_column() -> Column:
    """Ingestion time of a reading: when its response was received, never the clock or body."""
    return F.col("fetched_at")


def readable_responses(responses: DataFrame) -> DataFrame:
    """Classified responses that yield a reading, with the parsed body kept as ``_v``."""
    return classify_responses(responses).filter(F.col("_reason").isNull())


def flatten_responses(responses: DataFrame, keep_fetch_id: bool = True) -> DataFrame:
    """One flat eight-field reading per good status-200 response; city comes from the request."""
    good = readable_responses(responses)
    cols = reading_columns(F.col("_v"))
    if keep_fetch_id:
        cols = [F.col("fetch_id")] + cols
    return good.select(*cols)


def response_first_condition(responses: DataFrame) -> DataFrame:
    """First weather condition of each good response, keyed by fetch id."""
    good = readable_responses(responses)
    weather_main, weather_description = first_condition(F.col("_v"))
    return good.select("fetch_id", weather_main.alias("weather_main"), weather_description.alias("weather_description"))


def epoch_to_event_time(responses: DataFrame) -> DataFrame:
    """Observation time of each good response: its integer ``dt`` and the instant it denotes."""
    good = readable_responses(responses)
    dt = J.get_typed(F.col("_v"), "$.dt", "bigint")
    return good.select("fetch_id", dt.alias("dt"), epoch_seconds_to_timestamp(dt).alias("api_timestamp"))


def stamp_ingestion(responses: DataFrame) -> DataFrame:
    """Ingestion time of each reading, taken from when its response was received."""
    return readable_responses(responses).select("fetch_id", stamp_ingestion_column().alias("ingestion_timestamp"))


def require_temperature(readings: DataFrame) -> DataFrame:
    """Readings that carry a temperature; zero degrees is a temperature."""
    return readings.filter(F.col("temperature").isNotNull())


def fetch_failures(responses: DataFrame) -> DataFrame:
    """One row per poll that produced no reading, with the reason and the API's message."""
    classified = classify_responses(responses).filter(F.col("_reason").isNotNull())
    return classified.select(
        "fetch_id",
        "city",
        "status_code",
        "fetched_at",
        F.col("_reason").alias("reason"),
        failure_message().alias("message"),
    ).select(*FAILURE_COLUMNS)


def failure_message() -> Column:
    """The API's top-level message for an HTTP error (else a default), the client error otherwise.

    The message is read as JSON text from the body, which the strict parse has already
    validated: a string as it is, any other value as its JSON text.
    """
    api_message = F.get_json_object(F.col("body"), "$.message")
    return F.when(
        F.col("_reason") == HTTP_ERROR, F.coalesce(api_message, F.lit(DEFAULT_HTTP_MESSAGE))
    ).when(F.col("_reason").isin(TIMEOUT, REQUEST_ERROR), F.col("error"))


def fetch_failure_summary(failures: DataFrame) -> DataFrame:
    """Failed polls per requested city and reason, with the first and last time each occurred."""
    return failures.groupBy("city", "reason").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
