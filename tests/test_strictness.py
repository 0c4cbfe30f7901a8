"""Cases where lenient parsing or the session's time zone would change data unnoticed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.functions import jsontext as J
from stratus.functions import timestamps as T
from stratus.sources.keyed_store import KeyedStore


@pytest.mark.parametrize(
    ("text", "accepted"),
    [
        ('{"a":1}', True),
        (' [1] ', True),
        ('{"a":1}] junk {}', False),
        ("1] junk", False),
        ("1, 2", False),
        ("1,2] [3", False),
        ("", False),
        ("{'a':1}", False),
    ],
)
def test_only_one_whole_json_value_is_accepted(spark, text, accepted):
    df = spark.createDataFrame([(text,)], "t string")
    value = J.unwrap(J.parse_wrapped(F.col("t")), F.col("t"))
    assert df.select(value.isNotNull()).first()[0] is accepted


def test_times_are_written_in_utc_across_a_clock_change(spark):
    at = dt.datetime(2026, 3, 29, 2, 30, tzinfo=dt.timezone.utc)
    df = spark.range(1).select(F.timestamp_seconds(F.lit(int(at.timestamp()))).alias("at"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        assert df.select(T.format_iso_utc(F.col("at"))).first()[0] == "2026-03-29T02:30:00.000000Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_far_event_times_are_kept(spark):
    df = spark.createDataFrame([(1789372800000,)], "dt long")
    assert df.select(F.unix_micros(T.epoch_seconds_to_timestamp(F.col("dt")))).first()[0] == 1789372800000 * 1_000_000


def test_a_store_that_cannot_be_read_is_not_taken_for_empty(spark, scratch):
    schema = spark.createDataFrame([], "k long, v long").schema
    store = KeyedStore(f"{scratch}/store", ["k"], schema)
    assert store.last_seq(spark) is None
    with pytest.raises(Exception, match="nosuchscheme"):
        KeyedStore("nosuchscheme://host/store", ["k"], schema).last_seq(spark)
