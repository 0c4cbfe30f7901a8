"""Strict JSON parsing and JSON type tests, as Spark column expressions.

Spark's ``try_parse_json`` rejects single quotes, NaN, Infinity and cut-short text, but it stops
after the first complete value and ignores whatever follows. Parsing the text as ``[text,mark]``,
where mark is a hash of the text, closes that gap: unless the whole text is one value, the array
breaks or its second element is not the mark. The parsed value is a ``VARIANT``; its type names come from
``schema_of_variant``, which keeps integer literals (``BIGINT``) apart from decimals such as
``55.0`` (``DECIMAL``), as the warehouse's integer columns need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON allows these four whitespace characters around a value.
_WS = "[ \\t\\r\\n]*"

INTEGRAL_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
FLOAT_KINDS = ["FLOAT", "DOUBLE"]


def utf8_text(binary: Column) -> Column:
    """Bytes as a string, or NULL when the bytes are NULL or not valid UTF-8."""
    return F.try_validate_utf8(binary.cast("string"))


def parse_wrapped(text: Column) -> Column:
    """``[text,mark]`` parsed as strict JSON, for ``unwrap``."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def unwrap(wrapped: Column, text: Column) -> Column:
    """The value inside a ``parse_wrapped`` result; NULL unless the whole text is that one value."""
    whole = F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(whole, F.variant_get(wrapped, "$[0]", "variant"))


def computed_once(expr: Column) -> Column:
    """``expr``, evaluated once per row where it is defined rather than copied into later filters.

    The optimizer pushes a filter below the projection that defines the columns it tests, and
    substitutes their definitions; for a JSON parse referenced by many derived columns, that
    copies the parse into the filter many times over. Tying the value to the task id (a test
    that always holds) makes it nondeterministic, which Spark never duplicates or moves.
    """
    return F.when(F.spark_partition_id() >= 0, expr)


def is_object_text(text: Column, value: Column) -> Column:
    """True when ``value`` (parsed from ``text``) is a JSON object; false otherwise, never NULL."""
    braces = F.regexp_like(text, F.lit("^" + _WS + "\\{")) & F.regexp_like(
        text, F.lit("\\}" + _WS + "$")
    )
    return F.coalesce(value.isNotNull() & braces, F.lit(False))


def kind(value: Column, path: str) -> Column:
    """Type name of the JSON value at ``path``: NULL when absent, ``VOID`` for null, else e.g. ``STRING``."""
    return F.schema_of_variant(F.variant_get(value, path, "variant"))


def is_present(k: Column) -> Column:
    """The key exists and its value is not null."""
    return k.isNotNull() & (k != F.lit("VOID"))


def is_string_kind(k: Column) -> Column:
    return k == F.lit("STRING")


def is_integral_kind(k: Column) -> Column:
    return k.isin(*INTEGRAL_KINDS)


def is_number_kind(k: Column) -> Column:
    return k.isin(*INTEGRAL_KINDS, *FLOAT_KINDS) | k.startswith("DECIMAL(")


def is_object_kind(k: Column) -> Column:
    return k.startswith("OBJECT<")


def is_array_kind(k: Column) -> Column:
    return k.startswith("ARRAY<")


def get_typed(value: Column, path: str, type_name: str) -> Column:
    """The value at ``path`` cast to ``type_name``; NULL when absent, null or not castable."""
    return F.try_variant_get(value, path, type_name)
