"""Alerts for lost readings against plain Python, batch by batch."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.operators import messages as M
from stratus.operators import responses as R
from stratus.schemas import READING_FIELDS
from stratus.sources.responses import read_responses
from stratus.sources.topic import Topic, read_topic_table, subscribe_messages
from stratus.streaming.losses import LossWatch, read_loss_alerts, start_loss_alerts

LIMIT = dt.timedelta(minutes=30)


def expected(polled, published, newest):
    """Keys of polled readings without an equal message in time."""
    times = defaultdict(list)
    for *reading, time in published:
        times[tuple(reading)].append(time)
    lost = set()
    for key, *reading in polled:
        start = reading[-1]
        if newest > start + LIMIT and not any(start <= t <= start + LIMIT for t in times[tuple(reading)]):
            lost.add(key)
    return lost


# How far each side has come after every batch, in fifths of the week.
@pytest.mark.parametrize(
    ("folder", "steps"),
    [("sf0.001", [(1, 1), (3, 3), (5, 5)]), ("odd", [(3, 0), (5, 1), (5, 5)]), ("sf0.001", [(0, 4), (2, 5), (5, 5)])],
)
def test_either_side_may_run_ahead(spark, data_dir, scratch, folder, steps):
    responses = read_responses(spark, f"{data_dir}/{folder}/linked_responses.parquet").persist()
    messages = read_topic_table(spark, f"{data_dir}/{folder}/linked_messages.parquet").persist()
    polled = [tuple(r) for r in R.require_temperature(R.flatten_responses(responses)).collect()]
    accepted = M.classify_messages(messages).where(F.col("_outcome") == M.ACCEPTED)
    published = [tuple(r) for r in accepted.select(*[M.typed_field(f) for f in READING_FIELDS], "msg_time").collect()]
    first, last = responses.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    end = [first + k * (last - first) / 5 for k in range(5)] + [last + dt.timedelta(days=30)]
    watch, topic, landed = LossWatch(f"{scratch}/watch"), Topic(path=f"{scratch}/topic"), f"{scratch}/landed"
    done = (0, 0)
    for batch, step in enumerate(steps):
        # A side that brings nothing new lands an empty file.
        for table, time, path, a, b in ((responses, "fetched_at", landed, done[0], step[0]), (messages, "msg_time", topic.path, done[1], step[1])):
            since = F.col(time) >= end[a] if a else F.lit(True)
            table.where(since & (F.col(time) < end[b]) & F.lit(a < b)).write.parquet(f"{path}/part={batch}")
        done = step
        # Each start goes on where the one before stopped.
        start_loss_alerts(read_responses(spark, landed, streaming=True), subscribe_messages(spark, topic), watch, f"{scratch}/checkpoint").awaitTermination()
        seen = [r for r in polled if step[0] and r[-1] < end[step[0]]], [r for r in published if step[1] and r[-1] < end[step[1]]]
        newest = max(
            t.where((F.col(c) < end[k]) & F.lit(k > 0)).agg(F.max(c)).first()[0] or first
            for t, c, k in ((responses, "fetched_at", step[0]), (messages, "msg_time", step[1]))
        )
        got = [r.fetch_id for r in read_loss_alerts(spark, watch).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(*seen, newest)
    assert got
    # Messages and readings of days ago are not kept.
    kept = watch.messages.load(spark, watch.clock.last_seq(spark) % 2)
    assert kept.count() < len(published) / 4
    responses.unpersist()
    messages.unpersist()
