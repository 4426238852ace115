"""Late click events: which they are, in any order of reading."""

import datetime as dt
import json
import time

import numpy as np

from marketlens.schemas import CLICK_MESSAGE_SCHEMA
from marketlens.sources.topic import TopicSource
from marketlens.streaming import late_events

START = dt.datetime(2023, 11, 24, 10)


def message(offset, received, happened, kind="view"):
    """A made-up message with its broker time and event time in seconds."""
    at = None if happened is None else (START + dt.timedelta(seconds=happened)).isoformat()
    return (0, offset, START + dt.timedelta(seconds=received), json.dumps({"event_type": kind, "timestamp": at}))


def run(spark, folder, batches):
    source = TopicSource(path=f"{folder}/topic", options={"recursiveFileLookup": "true"})
    for k, batch in enumerate(batches):
        spark.createDataFrame(batch, CLICK_MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/topic/{k}")
        time.sleep(1.1)
        counts = late_events.run_late_events(spark, source, f"{folder}/sink", f"{folder}/checkpoint")
    late = sorted(r.kafka_offset for r in late_events.read_late_events(spark, f"{folder}/sink").collect())
    return late, {(r.window_start, r.event_type): (r.events, r.late_events) for r in counts.collect()}


def plain_late(messages):
    late = []
    for _, offset, received, payload in messages:
        own = json.loads(payload)["timestamp"]
        before = [json.loads(p)["timestamp"] for _, _, t, p in messages if t < received]
        latest = max((dt.datetime.fromisoformat(x) for x in before if x), default=None)
        if own and latest:
            end = START + dt.timedelta(seconds=((dt.datetime.fromisoformat(own) - START).total_seconds() // 30 + 1) * 30)
            late += [offset] if end <= latest - dt.timedelta(minutes=1) else []
    return sorted(late)


def test_one_late_event(spark, scratch):
    late, counts = run(spark, scratch, [[message(0, 0, 0), message(1, 1, 300), message(2, 2, 10)]])
    assert late == [2]
    assert sorted(counts.values()) == [(1, 0), (2, 1)]


def test_order_of_reading_and_restarts_change_nothing(spark, scratch):
    rng = np.random.default_rng(0)
    messages = [message(k, int(t), None if k % 9 == 0 else int(t - rng.integers(0, 200)), ["view", "buy", None][k % 3])
                for k, t in enumerate(rng.integers(0, 600, 60))]
    expected = plain_late(messages)
    assert 3 < len(expected) < 57
    at_once, counts = run(spark, f"{scratch}/a", [messages])
    in_parts, same = run(spark, f"{scratch}/b", [messages[40:], messages[:20], messages[20:40]])
    assert at_once == in_parts == expected and counts == same
    assert sum(n for n, _ in counts.values()) == sum(k % 9 != 0 for k in range(60))
    assert sum(n for _, n in counts.values()) == len(expected)
