"""Which click events come too late for the live window counts.

A message is late if its window had ended more than the watermark's delay before the
latest event time among all messages that the broker received earlier. That depends on
broker times alone, not on how the stream is cut into batches.

Every micro-batch is stored with its windows, together with the latest event time of
each minute of broker time. A minute's row stands for all its messages, so a batch is
judged by these few rows and by the messages of the minutes it reaches into. Messages
that arrive in the wrong order can make stored ones late; these are found then and stored
with the batch that revealed them. All output of a batch lies under its ``batch_id``
and is replaced if the batch runs again after a stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans.clickstream import parse_click_messages
from marketlens.sources.topic import TopicSource, read_topic_stream
from marketlens.streaming.click_windows import WATERMARK, WINDOW, read_written

EVENT_SCHEMA = ("kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, event_type string, "
                "event_time timestamp, window_start timestamp, window_end timestamp, batch_id bigint")
PEAK_SCHEMA = "minute timestamp, latest timestamp, batch_id bigint"


def _minute() -> Column:
    return F.date_trunc("minute", "kafka_timestamp")


def mark_late(events: DataFrame, peaks: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Late rows of ``events``, which hold every message of the minutes they reach
    into; ``peaks`` has the latest event time of these and all earlier minutes."""
    minutes = peaks.groupBy("minute").agg(F.max("latest").alias("latest"))
    # One row per minute is left to go through in order.
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("minute", F.max("latest").over(earlier).alias("before"))
    micros = F.unix_micros("kafka_timestamp")
    inside = Window.partitionBy("minute").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    latest: Column = F.greatest("before", "latest_inside")
    return (events.withColumn("minute", _minute()).withColumn("latest_inside", F.max("event_time").over(inside))
            .join(minutes, "minute").where(F.col("window_end") <= latest - F.expr(f"INTERVAL {delay}"))
            .select(*events.columns))


def _store_batch(sink: str, size: str, delay: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def put(df: DataFrame, table: str) -> None:
            df.write.mode("overwrite").parquet(f"{sink}/{table}/batch_id={batch_id}")

        window = F.window("event_time", size)
        put(batch.select("kafka_partition", "kafka_offset", "kafka_timestamp", "event_type", "event_time",
                         window.start.alias("window_start"), window.end.alias("window_end")), "events")
        events = read_written(spark, f"{sink}/events", EVENT_SCHEMA)
        mine = events.where(F.col("batch_id") == batch_id)
        put(mine.groupBy(_minute().alias("minute")).agg(F.max("event_time").alias("latest")), "peaks")
        first = mine.agg(F.min(_minute())).scalar()
        # No earlier message can change by what this batch holds.
        touched = events.where((F.col("batch_id") <= batch_id) & (F.col("kafka_timestamp") >= first))
        late = mark_late(touched.drop("batch_id"), read_written(spark, f"{sink}/peaks", PEAK_SCHEMA), delay)
        known = read_written(spark, f"{sink}/late", EVENT_SCHEMA).where(F.col("batch_id") < batch_id)
        put(late.join(known, ["kafka_partition", "kafka_offset"], "left_anti"), "late")
    return write


def run_late_events(spark: SparkSession, source: TopicSource, sink: str, checkpoint: str, size: str = WINDOW,
                    delay: str = WATERMARK, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the topic from where the last run stopped until it is exhausted; returns
    the counts of everything read so far."""
    messages = parse_click_messages(read_topic_stream(spark, source, max_files_per_trigger))
    query = (messages.writeStream.queryName("late_events").option("checkpointLocation", checkpoint)
             .foreachBatch(_store_batch(sink, size, delay)).trigger(availableNow=True).start())
    query.awaitTermination()
    return late_event_counts(spark, sink)


def read_late_events(spark: SparkSession, sink: str) -> DataFrame:
    """Every late event once, with its partition and offset."""
    return read_written(spark, f"{sink}/late", EVENT_SCHEMA).drop("batch_id")


def late_event_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Events and late events per window and event type. Messages without an event
    time join no window."""
    window = ["window_start", "window_end", "event_type"]
    events = read_written(spark, f"{sink}/events", EVENT_SCHEMA).where("window_start IS NOT NULL")
    both = events.select(*window, F.lit(False).alias("late")).unionByName(
        read_late_events(spark, sink).select(*window, F.lit(True).alias("late")))
    return both.groupBy(*window).agg(F.count_if(~F.col("late")).alias("events"), F.count_if("late").alias("late_events"))
