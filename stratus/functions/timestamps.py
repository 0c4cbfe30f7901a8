"""Time expressions that give the same instants whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with a 'T', optional fraction and optional offset (Z or +hh:mm).
ISO_TIMESTAMP_PATTERN = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

# A Spark timestamp counts microseconds in 64 bits, so it holds so many seconds either way.
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def is_iso_timestamp_text(text: Column) -> Column:
    """True when ``text`` has the ISO-8601 timestamp shape (the value itself may still be invalid)."""
    return F.regexp_like(text, F.lit(ISO_TIMESTAMP_PATTERN))


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to an instant. Text without an offset is UTC; anything else gives NULL."""
    # In text of this shape only an offset ends in Z or has a sign six characters before its end.
    has_offset = F.endswith(text, F.lit("Z")) | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(is_iso_timestamp_text(text), zoned.try_cast("timestamp"))


def format_iso_utc(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text to the microsecond, e.g. ``2026-09-14T08:05:00.000000Z``."""
    # to_json formats in the zone it is told; shifting the wall clock instead goes wrong at clock changes.
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
    return F.get_json_object(F.to_json(F.struct(ts.alias("at")), options), "$.at")


def hour_bucket(ts: Column) -> Column:
    """The instant truncated to its UTC hour; NULL stays NULL."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def day_bucket(ts: Column) -> Column:
    """The UTC calendar day of an instant, as a date; NULL stays NULL."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to an instant; NULL when absent, 0, or outside the timestamp range."""
    in_range = (seconds != 0) & seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
