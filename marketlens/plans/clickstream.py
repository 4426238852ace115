"""Clickstream: decode topic messages and aggregate events.

The same transformations serve the bounded metrics job and the streaming
window job; only the source and the sink differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.schemas import CLICK_EVENT_SCHEMA

EVENT_FIELDS = tuple(f.name for f in CLICK_EVENT_SCHEMA.fields)
# ISO-8601 local date and time, 'T' or blank between, optional fraction.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# Standard error of distinct counts in streams: 10% off is then five deviations away.
SKETCH_ERROR = 0.02
_EPOCH = "1970-01-01 00:00:00"


def event_time(text: Column) -> Column:
    """Parse ISO local date-time text as a UTC instant; anything else is NULL.

    The instant is built from epoch microseconds, so the result does not
    depend on the session time zone.
    """
    local = F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), local)
    return F.timestamp_micros(micros)


def parse_click_messages(messages: DataFrame) -> DataFrame:
    """Decode each message's JSON payload into the eleven event fields.

    A payload that is not a JSON object yields NULL fields; broker columns
    are kept, and ``event_time`` is the parsed ``timestamp`` field.
    """
    data = F.from_json(F.col("payload"), CLICK_EVENT_SCHEMA)
    parsed = messages.select("kafka_partition", "kafka_offset", "kafka_timestamp",
                             data.alias("data"))
    fields = [F.col(f"data.{f}").alias(f) for f in EVENT_FIELDS]
    return parsed.select("kafka_partition", "kafka_offset", "kafka_timestamp", *fields,
                         event_time(F.col("data.timestamp")).alias("event_time"))


def is_json_object(payload: Column) -> Column:
    """True when the payload is a well-formed JSON object."""
    return F.json_object_keys(payload).isNotNull()


def event_windows(events: DataFrame, size: str = "30 seconds",
                  exact: bool = True) -> DataFrame:
    """Events, buyers and products per event type and tumbling window.

    Windows are [start, start + size) aligned to the epoch in UTC. Messages
    without an event time join no window. ``exact=False`` counts distinct
    buyers and products with HyperLogLog sketches, whose state per window is
    fixed-size; the streaming job uses that.
    """
    timed = events.where(F.col("event_time").isNotNull())
    if exact:
        buyers = F.count_distinct("customer_id")
        products = F.count_distinct("product_id")
    else:
        buyers = F.approx_count_distinct("customer_id", SKETCH_ERROR)
        products = F.approx_count_distinct("product_id", SKETCH_ERROR)
    agg = timed.groupBy(F.window("event_time", size).alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("event_count"), buyers.alias("unique_customers"),
        products.alias("unique_products"))
    return agg.select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "event_type", "event_count",
                      F.col("unique_customers").cast("long").alias("unique_customers"),
                      F.col("unique_products").cast("long").alias("unique_products"))


def event_total(messages: DataFrame) -> DataFrame:
    """Every message, malformed and repeated ones included."""
    return messages.agg(F.count(F.lit(1)).alias("total_events"))


def _counts_by(events: DataFrame, column: str) -> DataFrame:
    return (events.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col(column).asc_nulls_last()))


def events_by_type(events: DataFrame) -> DataFrame:
    """Messages per event type (exact text; NULL is one group)."""
    return _counts_by(events, "event_type")


def events_by_device(events: DataFrame) -> DataFrame:
    """Messages per device (exact text; NULL is one group)."""
    return _counts_by(events, "device")


def events_by_referrer(events: DataFrame) -> DataFrame:
    """Messages per referrer (exact text; NULL is one group)."""
    return _counts_by(events, "referrer")


METRIC_DIMENSIONS = ("event_type", "device", "referrer")


def batch_metrics(events: DataFrame) -> DataFrame:
    """The total and counts by event type, device and referrer in one pass.

    Each message contributes one (dimension, value) pair per dimension plus a
    'total' pair; the grouped count combines map-side, so the shuffle carries
    one row per distinct value per task.
    """
    pairs = [F.struct(F.lit("total").alias("dimension"),
                      F.lit(None).cast("string").alias("value"))]
    pairs += [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
              for d in METRIC_DIMENSIONS]
    exploded = events.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    return (exploded.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("events"))
            .orderBy("dimension", F.col("events").desc(), "value"))


def sample_events(events: DataFrame, n: int = 10) -> DataFrame:
    """A preview of n parsed events: type, device, referrer and raw time."""
    return (events.orderBy("kafka_partition", "kafka_offset").limit(n)
            .select("event_type", "device", "referrer", "timestamp"))


def publish_messages(messages: DataFrame) -> DataFrame:
    """Unkeyed JSON messages for the events whose payload was a JSON object.

    NULL fields are left out of the JSON text; parsing a value with the event
    schema gives back the event's fields.
    """
    objects = messages.where(is_json_object(F.col("payload")))
    events = parse_click_messages(objects)
    return events.select(F.lit(None).cast("binary").alias("key"),
                         F.to_json(F.struct(*EVENT_FIELDS)).alias("value"))
