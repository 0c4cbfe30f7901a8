"""From topic records to validated readings, rejects and missing-field audit rows.

Each record is decoded once: bytes to UTF-8 text, text to a strict JSON VARIANT, and for each of
the eight reading keys its JSON type name. From these, one reason per bad record (first match
wins) and typed reading columns for the good ones are plain column expressions, so the whole
validation runs inside whole-stage code generation and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import jsontext as J
from stratus.functions.timestamps import format_iso_utc, parse_iso_timestamp
from stratus.schemas import AUDIT_COLUMNS, READING_FIELDS, READING_TYPES, REJECT_COLUMNS

# Reject reasons, first match wins.
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
BAD_TYPE = "bad_type"
MISSING_TEMPERATURE = "missing_temperature"
ACCEPTED = "accepted"

OUTCOMES = [ACCEPTED, MALFORMED, NOT_OBJECT, BAD_TYPE, MISSING_TEMPERATURE]

# City logged for a record that carries no string city.
UNKNOWN_CITY = "UNKNOWN"

STRING_FIELDS = ["city", "weather_main", "weather_description"]
NUMBER_FIELDS = ["temperature", "wind_speed"]
INTEGER_FIELDS = ["humidity"]
TIME_FIELDS = ["api_timestamp", "ingestion_timestamp"]

# What every key holds in a plain record, as the pattern of its JSON type name and as one such name.
_INTEGRAL = "(TINYINT|SMALLINT|INT|BIGINT)"
_NUMERIC = "(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\\([0-9]+,[0-9]+\\))"
_PLAIN_KINDS = {
    **{f: ("STRING", "STRING") for f in STRING_FIELDS + TIME_FIELDS},
    **{f: (_NUMERIC, "DOUBLE") for f in NUMBER_FIELDS},
    **{f: (_INTEGRAL, "BIGINT") for f in INTEGER_FIELDS},
}

# The type name of a plain record: exactly the eight keys, each with a value of its column's kind.
_PLAIN_SHAPE = "^OBJECT<" + ", ".join(f"{f}: {_PLAIN_KINDS[f][0]}" for f in sorted(READING_FIELDS)) + ">$"

# Fields of a plain record as they stand in its text; times are read from their text later.
_PLAIN_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType() if f in TIME_FIELDS else READING_TYPES[f]) for f in READING_FIELDS]
)

# A JSON number with white space around it.
_NUMBER_TEXT = r"^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"


def _k(field: str) -> Column:
    return F.col("_k_" + field)


def field_text(field: str) -> Column:
    return J.get_typed(F.col("_v"), "$." + field, "string")


def _fits(field: str) -> Column:
    return F.col("_fit_" + field)


def typed_field(field: str) -> Column:
    """The field's typed value when the key holds a value of its column's kind, else NULL."""
    return F.col("_val_" + field)


def _kind_fits(field: str, k: Column) -> Column:
    if field in STRING_FIELDS:
        return J.is_string_kind(k)
    if field in NUMBER_FIELDS:
        return J.is_number_kind(k)
    if field in INTEGER_FIELDS:
        return J.is_integral_kind(k)
    return J.is_string_kind(k)


def _search_keys(value: Column) -> Column:
    """The kind (``k_<key>``) and the value of each key of a parsed record; times stay text.

    A value of the wrong kind is NULL. The search is a function over a list of one record because Spark calls
    such a function where it would write other expressions out: written out, the parts for eight keys make
    the code for a record too long for the JVM to compile, and every record is slow.
    """

    def search(v: Column) -> Column:
        parts = []
        for f in READING_FIELDS:
            k = J.kind(v, "$." + f)
            type_name = "string" if f in TIME_FIELDS else READING_TYPES[f].simpleString()
            parts += [k.alias("k_" + f), F.when(_kind_fits(f, k), J.get_typed(v, "$." + f, type_name)).alias(f)]
        return F.struct(*parts)

    return F.transform(F.array(value), search)[0]


def _field_list(conditions: dict[str, Column]) -> Column:
    """The names whose condition holds, in reading order (``array_except`` drops the NULLs).

    Most records have none, and then no list is built.
    """
    items = [F.when(conditions[f], F.lit(f)) for f in READING_FIELDS]
    names = F.array_except(F.array(*items), F.array(F.lit(None).cast("string")))
    return F.when(_any(conditions), names).otherwise(F.array().cast("array<string>"))


def _any(conditions: dict[str, Column]) -> Column:
    out = None
    for f in READING_FIELDS:
        c = F.coalesce(conditions[f], F.lit(False))
        out = c if out is None else out | c
    return out


def parse_messages(messages: DataFrame) -> DataFrame:
    """Adds the parsed record and, per reading key, its JSON kind, typed value and type check.

    Columns: ``_text`` (UTF-8 text or NULL), ``_v`` (strict JSON VARIANT or NULL),
    ``_is_object``, and for each key ``_k_<key>`` (JSON type name, NULL when absent),
    ``_val_<key>`` (typed value or NULL) and ``_fit_<key>`` (the value has the column's kind).

    Most records are plain: they have exactly the eight keys, all of the right kind. One look at the type
    name of the whole record tells, and its fields are then read in one pass over the text. Only the other
    records are searched key by key. The kind of a plain record's number is given as ``DOUBLE`` or ``BIGINT``.
    """
    out = messages.withColumn("_text", J.utf8_text(F.col("value")))
    out = out.withColumn("_wrapped", J.computed_once(J.parse_wrapped(F.col("_text"))))
    out = out.withColumn("_v", J.unwrap(F.col("_wrapped"), F.col("_text"))).drop("_wrapped")
    out = out.withColumn("_is_object", J.is_object_text(F.col("_text"), F.col("_v")))
    is_plain = F.col("_is_object") & F.regexp_like(F.schema_of_variant(F.col("_v")), F.lit(_PLAIN_SHAPE))
    out = out.withColumn("_plain", J.computed_once(F.when(is_plain, F.from_json(F.col("_text"), _PLAIN_SCHEMA))))
    plain = F.col("_plain").isNotNull()
    out = out.withColumn("_searched", F.when(~plain & F.col("_is_object"), _search_keys(F.col("_v"))))
    kinds = [F.when(plain, F.lit(_PLAIN_KINDS[f][1])).otherwise(F.col("_searched")["k_" + f]) for f in READING_FIELDS]
    read = [F.when(plain, F.col("_plain")[f]).otherwise(F.col("_searched")[f]) for f in READING_FIELDS]
    columns = {f: ("_time_" if f in TIME_FIELDS else "_val_") + f for f in READING_FIELDS}
    out = out.select("*", *[k.alias("_k_" + f) for f, k in zip(READING_FIELDS, kinds)], *[v.alias(columns[f]) for f, v in zip(READING_FIELDS, read)])
    # Reading a time tests its text several times; as a column it is taken from the record once.
    out = out.withColumns({"_val_" + f: parse_iso_timestamp(F.col(columns[f])) for f in TIME_FIELDS})
    out = out.drop("_plain", "_searched", *[columns[f] for f in TIME_FIELDS])
    fits = []
    for f in READING_FIELDS:
        shape_ok = F.coalesce(_kind_fits(f, _k(f)), F.lit(False))
        if f in TIME_FIELDS:
            shape_ok = shape_ok & F.col("_val_" + f).isNotNull()
        fits.append(shape_ok.alias("_fit_" + f))
    return out.select("*", *fits)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Adds ``_bad_fields``, ``_missing_fields`` and ``_outcome`` (accepted or the reject reason)."""
    return judge_messages(parse_messages(messages))


def judge_messages(parsed: DataFrame) -> DataFrame:
    """The verdict on records that ``parse_messages`` has read."""
    bad = {f: J.is_present(_k(f)) & ~_fits(f) for f in READING_FIELDS}
    missing = {f: _k(f).isNull() for f in READING_FIELDS}
    parsed = parsed.withColumn("_bad_fields", F.when(F.col("_is_object"), _field_list(bad)))
    parsed = parsed.withColumn("_missing_fields", F.when(F.col("_is_object"), _field_list(missing)))
    outcome = (
        F.when(F.col("_v").isNull(), F.lit(MALFORMED))
        .when(~F.col("_is_object"), F.lit(NOT_OBJECT))
        .when(_any(bad), F.lit(BAD_TYPE))
        .when(~J.is_present(_k("temperature")), F.lit(MISSING_TEMPERATURE))
        .otherwise(F.lit(ACCEPTED))
    )
    return parsed.withColumn("_outcome", J.computed_once(outcome))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every record with its eight typed reading fields; nothing is validated or dropped.

    A key that is absent, null or of the wrong kind gives NULL; so does every field of a record
    that is not a strict JSON object.
    """
    parsed = parse_messages(messages)
    return parsed.select(
        "partition",
        "offset",
        F.col("_is_object").alias("is_object"),
        *[typed_field(f).alias(f) for f in READING_FIELDS],
    )


def accepted_readings(classified: DataFrame, keys: bool = True) -> DataFrame:
    """Accepted records completed to the reading shape: absent keys are NULL, unknown keys dropped."""
    good = classified.filter(F.col("_outcome") == ACCEPTED)
    cols = [typed_field(f).alias(f) for f in READING_FIELDS]
    if keys:
        cols = [F.col("partition"), F.col("offset")] + cols
    return good.select(*cols)


def reject_city() -> Column:
    """The record's city when it is a string, else ``UNKNOWN``."""
    return F.coalesce(typed_field("city"), F.lit(UNKNOWN_CITY))


def reject_messages(classified: DataFrame) -> DataFrame:
    """Rejected records with one reason each and the record's city, ``UNKNOWN`` when it has none."""
    bad = classified.filter(F.col("_outcome") != ACCEPTED)
    return bad.select(
        "partition", "offset", "value", reject_city().alias("city"), F.col("_outcome").alias("reason")
    ).select(*REJECT_COLUMNS)


def mend_numbers(parsed: DataFrame) -> DataFrame:
    """Parsed records with clear slips in their numbers put right.

    Text that is a JSON number but for white space around it counts as that number, and a humidity with
    decimals or an exponent is rounded, halves away from zero, if it fits a bigint.
    """
    mended = {}
    for f in NUMBER_FIELDS + INTEGER_FIELDS:
        text = field_text(f)
        is_text = J.is_string_kind(_k(f)) & F.regexp_like(text, F.lit(_NUMBER_TEXT))
        from_text = F.when(is_text, F.try_parse_json(F.regexp_replace(text, "\\s+", "")))
        given = F.when(J.is_number_kind(_k(f)), F.variant_get(F.col("_v"), "$." + f, "variant"))
        mended["_m_" + f] = F.coalesce(from_text, given)
    out = parsed.withColumns(mended)
    values = {}
    for f in NUMBER_FIELDS:
        values["_val_" + f] = J.get_typed(F.col("_m_" + f), "$", "double")
    for f in INTEGER_FIELDS:
        # A cast to a decimal without places rounds in one step, halves away from zero.
        values["_val_" + f] = J.get_typed(F.col("_m_" + f), "$", "decimal(38,0)").try_cast("bigint")
    out = out.withColumns(values)
    return out.withColumns({"_fit_" + f: typed_field(f).isNotNull() for f in NUMBER_FIELDS + INTEGER_FIELDS})


def reprocess_rejects(rejects: DataFrame) -> DataFrame:
    """Judges rejected records again after ``mend_numbers``.

    ``recovered`` tells whether a record is accepted now; it then has its reading, else the ``reason``
    that holds now.
    """
    again = judge_messages(mend_numbers(parse_messages(rejects.select("partition", "offset", "value"))))
    good = F.col("_outcome") == ACCEPTED
    return again.select(
        "partition",
        "offset",
        "value",
        good.alias("recovered"),
        F.when(~good, F.col("_outcome")).alias("reason"),
        *[F.when(good, typed_field(f)).alias(f) for f in READING_FIELDS],
    )


def reject_messages_with_time(classified: DataFrame) -> DataFrame:
    """Rejects with the broker's append time, for summaries over time."""
    bad = classified.filter(F.col("_outcome") != ACCEPTED)
    return bad.select(reject_city().alias("city"), F.col("_outcome").alias("reason"), "msg_time")


def check_row_types(messages: DataFrame) -> DataFrame:
    """Strict-JSON object records with at least one known key of the wrong kind, naming the keys."""
    classified = classify_messages(messages)
    return classified.filter(F.col("_outcome") == BAD_TYPE).select(
        "partition", "offset", F.col("_bad_fields").alias("bad_fields")
    )


def audit_missing_fields(classified: DataFrame) -> DataFrame:
    """For accepted records lacking any of the eight keys, the absent keys in reading order."""
    good = classified.filter((F.col("_outcome") == ACCEPTED) & (F.size("_missing_fields") > 0))
    return good.select(
        "partition",
        "offset",
        typed_field("city").alias("city"),
        F.col("_missing_fields").alias("missing_fields"),
    ).select(*AUDIT_COLUMNS)


def parse_iso_timestamps(classified: DataFrame) -> DataFrame:
    """The two time fields of each accepted record as instants."""
    good = classified.filter(F.col("_outcome") == ACCEPTED)
    return good.select("partition", "offset", *[typed_field(f).alias(f) for f in TIME_FIELDS])


def stamp_processing(readings: DataFrame, at: Column | None = None) -> DataFrame:
    """Sets ``processing_timestamp``, replacing any incoming value; one instant per write."""
    return readings.withColumn("processing_timestamp", at if at is not None else F.current_timestamp())


def encode_messages(readings: DataFrame) -> DataFrame:
    """Readings as UTF-8 JSON message values with all eight keys; NULL is written as null."""
    fields = []
    for f in READING_FIELDS:
        c = F.col(f)
        if f in TIME_FIELDS:
            c = format_iso_utc(c)
        fields.append(c.alias(f))
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return readings.select(F.encode(text, "UTF-8").alias("value"))


def missing_field_summary(audit: DataFrame) -> DataFrame:
    """Accepted records lacking each key, per city: the schema drift of each source."""
    return (
        audit.select("city", F.explode("missing_fields").alias("field"))
        .groupBy("city", "field")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def reject_summary_by_reason(rejects_with_time: DataFrame) -> DataFrame:
    """Rejected records per city and reason, with the first and last broker time."""
    return rejects_with_time.groupBy("city", "reason").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.min("msg_time").alias("first_msg_time"),
        F.max("msg_time").alias("last_msg_time"),
    )


def ingest_reconciliation(classified: DataFrame) -> DataFrame:
    """Records per outcome, all five outcomes present, summing to the record count.

    One global aggregate (partial counts per task, one tiny final merge), then ``stack`` turns
    the five counts into five rows, so outcomes with no record still show 0.
    """
    counts = classified.agg(
        *[F.count(F.when(F.col("_outcome") == o, F.lit(1))).alias(o) for o in OUTCOMES]
    )
    pairs = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return counts.selectExpr(f"stack({len(OUTCOMES)}, {pairs}) as (outcome, records)")
