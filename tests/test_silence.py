"""Alerts for silent cities against plain Python, batch by batch."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.operators import messages as M
from stratus.sources.topic import Topic, read_topic_table, subscribe_messages
from stratus.streaming.silence import SilenceWatch, read_silence_alerts, start_silence_alerts

LIMIT = dt.timedelta(hours=2)


def expected(rows, newest):
    """Silences of (city, time) reports."""
    seen, out = defaultdict(set), set()
    for city, time in rows:
        seen[city].add(time)
    for city, times in seen.items():
        ordered = [*sorted(times), None]
        for time, following in zip(ordered, ordered[1:]):
            if (following or newest) - time > LIMIT:
                out.add((city, time, time + LIMIT, following))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_alerts_open_and_close_across_batches_and_restarts(spark, data_dir, scratch, folder):
    table = read_topic_table(spark, f"{data_dir}/{folder}/linked_messages.parquet").persist()
    first, last = table.agg(F.min("msg_time"), F.max("msg_time")).first()
    watch, topic = SilenceWatch(f"{scratch}/watch"), Topic(path=f"{scratch}/topic")
    accepted = M.classify_messages(table).filter(F.col("_outcome") == M.ACCEPTED).select(M.typed_field("city"), "msg_time").collect()
    step = (last - first) / 3
    for k in range(3):
        end = first + (k + 1) * step if k < 2 else last + LIMIT
        table.filter((F.col("msg_time") >= first + k * step) & (F.col("msg_time") < end)).write.parquet(f"{topic.path}/part={k}")
        # Each start goes on where the one before stopped.
        start_silence_alerts(subscribe_messages(spark, topic), watch, f"{scratch}/checkpoint").awaitTermination()
        newest = table.filter(F.col("msg_time") < end).agg(F.max("msg_time")).first()[0]
        got = {tuple(r) for r in read_silence_alerts(spark, watch).collect()}
        assert got == expected([tuple(r) for r in accepted if r[1] < end], newest) and got
    table.unpersist()
