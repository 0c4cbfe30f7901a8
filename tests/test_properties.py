"""Properties: random records against the plain-Python rules; results independent of partitioning."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

import bruteforce as B
from stratus.operators import messages as M
from stratus.operators import views as V
from stratus.schemas import RAW_SCHEMA, TOPIC_SCHEMA

UTC = dt.timezone.utc

_times = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 1, 1))
_iso = st.one_of(
    _times.map(lambda t: t.strftime("%Y-%m-%dT%H:%M:%S")),
    _times.map(lambda t: t.strftime("%Y-%m-%dT%H:%M:%S.%f")),
    _times.map(lambda t: t.strftime("%Y-%m-%dT%H:%M:%S") + "+02:00"),
    _times.map(lambda t: t.strftime("%Y-%m-%dT%H:%M:%SZ")),
    st.sampled_from(["2026-13-01T00:00:00", "2026-09-01", "2026-09-01 10:00:00", "soon", ""]),
)
_scalar = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=12),
    _iso,
)
_value = st.one_of(_scalar, st.lists(_scalar, max_size=2), st.dictionaries(st.text(max_size=3), _scalar, max_size=2))
_record = st.dictionaries(st.sampled_from(B.FIELDS + ["source", "processing_timestamp"]), _value, max_size=10)


def _encode(kind_and_value):
    kind, value = kind_and_value
    if kind == "object":
        return json.dumps(value).encode()
    if kind == "raw":
        return value
    return json.dumps(value).encode() + b" trailing"


_message = st.one_of(
    st.tuples(st.just("object"), _record),
    st.tuples(st.just("raw"), st.binary(max_size=20)),
    st.tuples(st.just("trailing"), _record),
).map(_encode)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(_message, min_size=1, max_size=40))
def test_random_records_follow_the_rules(spark, values):
    at = dt.datetime(2026, 9, 1, tzinfo=UTC)
    topic = spark.createDataFrame([(0, i, at, v) for i, v in enumerate(values)], TOPIC_SCHEMA)
    classified = M.classify_messages(topic)
    got = {r["offset"]: r["_outcome"] for r in classified.select("offset", "_outcome").collect()}
    expected = {i: B.classify_message(v) for i, v in enumerate(values)}
    assert got == {i: e[0] for i, e in expected.items()}
    accepted = {r["offset"]: r.asDict() for r in M.accepted_readings(classified).collect()}
    assert len(accepted) + M.reject_messages(classified).count() == len(values)
    for i, row in accepted.items():
        ref = B.reading(expected[i][1])
        for f in B.FIELDS:
            value = row[f].replace(tzinfo=UTC) if isinstance(row[f], dt.datetime) else row[f]
            assert value == ref[f], (values[i], f)


_raw_row = st.tuples(
    st.sampled_from(["A", "a", " A", None, "Ż"]),
    st.integers(min_value=-5000, max_value=5000).map(lambda c: c / 100),
    st.one_of(st.none(), st.integers(min_value=-5, max_value=120)),
    st.sampled_from(["Clear", "Clouds", None]),
    st.sampled_from(["clear sky", "few clouds", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3000).map(lambda c: c / 100)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=72).map(lambda h: dt.datetime(2026, 9, 1) + dt.timedelta(minutes=37 * h))),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_raw_row, min_size=1, max_size=60), parts=st.integers(min_value=1, max_value=7))
def test_views_do_not_depend_on_partitioning_or_order(spark, rows, parts):
    stamp = dt.datetime(2026, 9, 3)
    full = [r + (stamp, stamp) for r in rows]
    one = spark.createDataFrame(full, RAW_SCHEMA).coalesce(1)
    many = spark.createDataFrame(list(reversed(full)), RAW_SCHEMA).repartition(parts)
    for name in V.VIEW_NAMES:
        a = sorted(map(tuple, V.view(name, one).collect()), key=str)
        b = sorted(map(tuple, V.view(name, many).collect()), key=str)
        assert a == b, name


_leaf = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**66), max_value=2**66),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(max_size=6),
)
_condition = st.dictionaries(st.sampled_from(["main", "description"]), st.one_of(st.none(), st.text(max_size=6)), max_size=2)
_body = st.fixed_dictionaries(
    {},
    optional={
        "main": st.one_of(_leaf, st.dictionaries(st.sampled_from(["temp", "humidity", "pressure"]), _leaf, max_size=3)),
        "weather": st.one_of(_leaf, st.lists(st.one_of(st.none(), _condition), max_size=2)),
        "wind": st.one_of(_leaf, st.dictionaries(st.sampled_from(["speed", "deg"]), _leaf, max_size=2)),
        "dt": st.one_of(st.none(), st.booleans(), st.text(max_size=4), st.floats(width=32, allow_nan=False, allow_infinity=False),
                        st.integers(min_value=-(2**34), max_value=2**34)),
        "message": _leaf,
        "name": st.text(max_size=6),
    },
)


@settings(max_examples=12, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies=st.lists(st.tuples(st.sampled_from([200, 200, 200, 404, 500, None]), _body), min_size=1, max_size=30))
def test_random_responses_follow_the_rules(spark, bodies):
    from stratus.operators import responses as R
    from stratus.schemas import RESPONSE_SCHEMA

    at = dt.datetime(2026, 9, 1, tzinfo=UTC)
    rows = [(i, "C", status, json.dumps(body), None if status else "timeout", at) for i, (status, body) in enumerate(bodies)]
    df = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    failures = {r["fetch_id"]: (r["reason"], r["message"]) for r in R.fetch_failures(df).collect()}
    readings = {r["fetch_id"]: r.asDict() for r in R.flatten_responses(df).collect()}
    for i, (status, body) in enumerate(bodies):
        reason, obj = B.classify_response(status, json.dumps(body), None if status else "timeout")
        if reason is None:
            assert i in readings and i not in failures, body
            ref = B.response_reading("C", obj, at)
            for f in B.FIELDS:
                got = readings[i][f]
                got = got.replace(tzinfo=UTC) if isinstance(got, dt.datetime) else got
                assert got == ref[f], (body, f)
        else:
            want = (reason, B.response_message(reason, obj, None if status else "timeout"))
            got = failures.get(i)
            if isinstance(obj, dict) and reason == "http_error" and isinstance(obj.get("message"), float):
                # A numeric message may be spelled differently (1e+16 or 1.0E16): compare its value.
                assert got[0] == want[0] and float(got[1]) == float(want[1]), body
            else:
                assert got == want, body
