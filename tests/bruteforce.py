"""Plain-Python statements of the validation rules, one record at a time, to check the Spark jobs.

These follow the rules as written (strict JSON, first match wins) with the standard library's
JSON parser, independently of the Spark expressions.
"""

from __future__ import annotations

import datetime as dt
import json
import re

FIELDS = [
    "city",
    "temperature",
    "humidity",
    "weather_main",
    "weather_description",
    "wind_speed",
    "api_timestamp",
    "ingestion_timestamp",
]
STRINGS = {"city", "weather_main", "weather_description"}
NUMBERS = {"temperature", "wind_speed"}
TIMES = {"api_timestamp", "ingestion_timestamp"}

_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


class _Invalid(ValueError):
    pass


def _reject_constant(name):
    raise _Invalid(name)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Invalid("duplicate key")
    return dict(pairs)


def strict_json(text):
    """The parsed value, or raises when ``text`` is not one strict JSON value."""
    if text is None:
        raise _Invalid("null")
    return json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_no_duplicates)


def parse_iso(text):
    if not isinstance(text, str) or not _ISO.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def is_integer(v):
    return isinstance(v, int) and not isinstance(v, bool) and _LONG_MIN <= v <= _LONG_MAX


def fits(field, v):
    if field in STRINGS:
        return isinstance(v, str)
    if field in NUMBERS:
        return is_number(v)
    if field == "humidity":
        return is_integer(v)
    return parse_iso(v) is not None


def typed(field, v):
    if v is None or not fits(field, v):
        return None
    if field in NUMBERS:
        return float(v)
    if field in TIMES:
        return parse_iso(v)
    return v


def decode_text(value):
    if value is None:
        return None
    try:
        return bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None


def classify_message(value):
    """(outcome, object or None) for one topic record value."""
    text = decode_text(value)
    try:
        obj = strict_json(text)
    except (ValueError, TypeError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "not_object", None
    if any(f in obj and obj[f] is not None and not fits(f, obj[f]) for f in FIELDS):
        return "bad_type", obj
    if obj.get("temperature") is None:
        return "missing_temperature", obj
    return "accepted", obj


def bad_fields(obj):
    return [f for f in FIELDS if f in obj and obj[f] is not None and not fits(f, obj[f])]


def missing_fields(obj):
    return [f for f in FIELDS if f not in obj]


def reading(obj):
    return {f: typed(f, obj.get(f)) for f in FIELDS}


def reject_city(obj):
    if isinstance(obj, dict) and isinstance(obj.get("city"), str):
        return obj["city"]
    return "UNKNOWN"


def _kind_ok(v, test):
    return v is None or test(v)


def classify_response(status, body, error):
    """(reason or None, parsed body or None) for one landed response."""
    if status is None:
        return ("timeout" if error == "timeout" else "request_error"), None
    try:
        obj = strict_json(body)
    except (ValueError, TypeError):
        return "bad_body", None
    if status != 200:
        return "http_error", obj
    if not isinstance(obj, dict):
        return "bad_shape", obj
    main = obj.get("main", _MISSING) if isinstance(obj, dict) else _MISSING
    if not isinstance(main, dict):
        return "bad_shape", obj
    weather = obj.get("weather")
    if weather is not None:
        if not isinstance(weather, list) or (weather and not isinstance(weather[0], dict)):
            return "bad_shape", obj
    if "wind" in obj and not isinstance(obj["wind"], dict):
        return "bad_shape", obj
    wind = obj.get("wind") or {}
    checks = [
        _kind_ok(main.get("temp"), is_number),
        _kind_ok(wind.get("speed"), is_number),
        _kind_ok(main.get("humidity"), is_integer),
        _kind_ok(obj.get("dt"), is_integer),
    ]
    if not all(checks):
        return "bad_shape", obj
    return None, obj


_MISSING = object()


def response_message(reason, obj, error):
    if reason == "http_error":
        if isinstance(obj, dict) and obj.get("message") is not None:
            m = obj["message"]
            return m if isinstance(m, str) else json.dumps(m, separators=(",", ":"))
        return "Unknown error"
    if reason in ("timeout", "request_error"):
        return error
    return None


def response_reading(city, obj, fetched_at):
    main = obj["main"]
    weather = obj.get("weather") or []
    first = weather[0] if weather else {}
    wind = obj.get("wind") or {}
    dt_value = obj.get("dt")
    event = None
    if dt_value:
        event = dt.datetime.fromtimestamp(dt_value, tz=dt.timezone.utc)
    temp, hum, speed = main.get("temp"), main.get("humidity"), wind.get("speed")
    return {
        "city": city,
        "temperature": None if temp is None else float(temp),
        "humidity": hum,
        "weather_main": first.get("main"),
        "weather_description": first.get("description"),
        "wind_speed": None if speed is None else float(speed),
        "api_timestamp": event,
        "ingestion_timestamp": fetched_at,
    }
