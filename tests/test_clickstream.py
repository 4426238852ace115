"""Clickstream decoding, window counts, publishing and the streaming job."""

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from marketlens.plans import clickstream
from marketlens.schemas import CLICK_EVENT_SCHEMA, CLICK_MESSAGE_SCHEMA
from marketlens.sources.topic import TopicSource
from marketlens.streaming import click_windows

T0 = dt.datetime(2023, 11, 24, 0, 0, tzinfo=dt.timezone.utc)


def _event(i, ts, etype="view", **extra):
    # Made-up click event.
    body = {"event_id": f"evt_{i}", "event_type": etype, "customer_id": f"c{i % 3}",
            "product_id": f"p{i % 2}", "timestamp": ts, "session_id": "session_00001",
            "device": "mobile", "page_url": "/product/p", "referrer": "search"}
    body.update(extra)
    return json.dumps(body)


def _messages(spark, payloads, start=0):
    rows = [(0, start + i, T0 + dt.timedelta(seconds=start + i), p)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, CLICK_MESSAGE_SCHEMA)


def test_malformed_messages_keep_null_fields(spark):
    # Made-up payloads for the test, deliberately broken: truncated JSON,
    # 'null', empty text, an HTML error page and a bad event time.
    payloads = [_event(1, "2023-11-24T00:00:05.123456"), "{bad", "null", "",
                "<html>gateway timeout</html>", _event(2, "bad time"),
                json.dumps({"event_type": "VIEW", "timestamp": "2023-11-24 00:00:07"})]
    rows = clickstream.parse_click_messages(_messages(spark, payloads)).orderBy(
        "kafka_offset").collect()
    assert len(rows) == 7
    assert rows[0].event_time == dt.datetime(2023, 11, 24, 0, 0, 5, 123456)
    assert all(r.event_type is None and r.event_time is None for r in rows[1:5])
    assert rows[5].event_type == "view" and rows[5].event_time is None
    assert rows[6].event_type == "VIEW" and rows[6].device is None
    assert rows[6].event_time == dt.datetime(2023, 11, 24, 0, 0, 7)
    total = clickstream.event_total(_messages(spark, payloads)).first().total_events
    metrics = clickstream.batch_metrics(clickstream.parse_click_messages(
        _messages(spark, payloads))).collect()
    for dim in clickstream.METRIC_DIMENSIONS:
        assert sum(r.events for r in metrics if r.dimension == dim) == total


def test_windows_are_epoch_aligned_and_exact(spark):
    payloads = [_event(i, f"2023-11-24T00:00:{s:02d}") for i, s in enumerate([5, 29, 30, 59])]
    payloads.append("{bad")
    events = clickstream.parse_click_messages(_messages(spark, payloads))
    rows = clickstream.event_windows(events).orderBy("window_start").collect()
    assert [(r.window_start.second, r.event_count) for r in rows] == [(0, 2), (30, 2)]
    day = clickstream.event_windows(events, "1 day").collect()
    assert [r.event_count for r in day] == [4]


def test_published_messages_parse_back(spark):
    # Made-up events plus two deliberately broken payloads.
    payloads = [_event(1, "2023-11-24T00:00:05", "purchase", price=12.5, quantity=2),
                _event(2, "2023-11-24T00:00:06"), "{bad", "null"]
    msgs = _messages(spark, payloads)
    out = clickstream.publish_messages(msgs)
    assert out.count() == 2
    back = out.select(F.from_json("value", CLICK_EVENT_SCHEMA).alias("e")).select("e.*")
    fields = [f.name for f in CLICK_EVENT_SCHEMA.fields]
    original = clickstream.parse_click_messages(msgs).where(F.col("event_id").isNotNull())
    assert sorted(back.collect()) == sorted(original.select(*fields).collect())


def _write_batch(spark, folder, name, payloads, start):
    _messages(spark, payloads, start).coalesce(1).write.parquet(f"{folder}/{name}")
    time.sleep(1.1)


def _stream_batches():
    ts = "2023-11-24T00:{}"
    return [[ts.format("00:05"), ts.format("00:29"), ts.format("00:30")],
            [ts.format("03:10")],
            [ts.format("00:10"), ts.format("02:05"), ts.format("03:15"), "bad time"]]


def _final_counts(state):
    return sorted((r.window_start.strftime("%M:%S"), r.event_count)
                  for r in state.collect())


# Per window: (fewest, most) messages. The 00:10 message of the third batch
# arrives after the watermark passed its window's end, so Spark may drop it;
# every other message must be counted exactly once.
BOUNDS = {"00:00": (2, 3), "00:30": (1, 1), "02:00": (1, 1), "03:00": (2, 2)}


def _within_bounds(counts):
    got = dict(counts)
    assert set(got) == set(BOUNDS)
    for window, (low, high) in BOUNDS.items():
        assert low <= got[window] <= high, (window, got[window])


def test_stream_drops_rows_behind_the_watermark(spark, scratch):
    topic = f"{scratch}/topic"
    start = 0
    for b, batch in enumerate(_stream_batches()):
        _write_batch(spark, topic, f"batch{b}", [_event(start + i, t) for i, t in
                                                   enumerate(batch)], start)
        start += len(batch)
    source = TopicSource(path=topic, options={"recursiveFileLookup": "true"})
    state = click_windows.run_window_stream(
        spark, source, f"{scratch}/sink", f"{scratch}/ckpt", timeout_seconds=300,
        max_files_per_trigger=1)
    _within_bounds(_final_counts(state))


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    topic = f"{scratch}/topic"
    batches = _stream_batches()
    source = TopicSource(path=topic, options={"recursiveFileLookup": "true"})
    start = 0
    for b, batch in enumerate(batches):
        _write_batch(spark, topic, f"batch{b}", [_event(start + i, t) for i, t in
                                                   enumerate(batch)], start)
        start += len(batch)
        state = click_windows.run_window_stream(
            spark, source, f"{scratch}/sink", f"{scratch}/ckpt", timeout_seconds=300,
            max_files_per_trigger=1)
    _within_bounds(_final_counts(state))
    assert os.path.isdir(f"{scratch}/ckpt/offsets")


def test_merged_windows_keep_reads_small(spark, scratch):
    start = dt.datetime(2023, 11, 24)
    write = click_windows._upsert_batch(scratch, merge_every=3)
    expected = {}
    # The last batch runs twice, as after a stop.
    for batch_id in (0, 1, 2, 3, 4, 5, 6, 7, 8, 8):
        rows = [(start + dt.timedelta(seconds=30 * w), start + dt.timedelta(seconds=30 * w + 30), kind, 10 * batch_id + w, 1, 1)
                for w in (batch_id // 2, batch_id) for kind in ("view", None)]
        expected |= {(r[0], r[2]): r[3] for r in rows}
        write(spark.createDataFrame(rows, click_windows.STATE_SCHEMA), batch_id)
        state = click_windows.read_window_state(spark, scratch)
        assert {(r.window_start, r.event_type): r.event_count for r in state.collect()} == expected
    assert all("/merged/upto=8/" in f for f in _files_read(state))


def _files_read(df):
    return [r[0] for r in df.select(F.input_file_name()).distinct().collect() if r[0]]
