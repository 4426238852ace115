"""The streaming click-window job.

Reads the click topic from the earliest offset, parses events, and keeps
per-type counts with approximate distinct buyers and products in tumbling
event-time windows under a watermark. Rows arriving after their window has
closed under the watermark are dropped by Spark's state store.

Output goes through ``foreachBatch``: every micro-batch's updated rows are
written under ``batches/batch_id=<id>``, overwriting that partition, so a batch
replayed after a restart replaces its own earlier output instead of adding to
it. The checkpoint records source offsets and aggregation state, so a restart
neither loses nor double counts messages. The current result is the latest
row per (window, event type). Every so many batches it is written as a table of its
own under ``merged``; a read takes the newest one and the few batches after it,
however long the job has been running.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.plans.clickstream import event_windows, parse_click_messages
from marketlens.sources.topic import TopicSource, read_topic_stream

WINDOW = "30 seconds"
WATERMARK = "1 minute"
# Batches between two merged tables.
MERGE_EVERY = 20


def window_stream(messages: DataFrame, size: str = WINDOW,
                  watermark: str = WATERMARK) -> DataFrame:
    """Streaming windowed counts of parsed messages with an event-time watermark."""
    events = parse_click_messages(messages).where(F.col("event_time").isNotNull())
    return event_windows(events.withWatermark("event_time", watermark), size, exact=False)


def _upsert_batch(sink: str, merge_every: int = MERGE_EVERY):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batches/batch_id={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            latest_rows(batch.sparkSession, sink, batch_id).write.mode("overwrite").parquet(
                f"{sink}/merged/upto={batch_id}")
    return write


def start_window_stream(spark: SparkSession, source: TopicSource, sink: str,
                        checkpoint: str, size: str = WINDOW, watermark: str = WATERMARK,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        query_name: str = "click_windows") -> StreamingQuery:
    """Start the job; with ``available_now`` it stops once the input is exhausted."""
    messages = read_topic_stream(spark, source, max_files_per_trigger)
    writer = (window_stream(messages, size, watermark).writeStream
              .queryName(query_name).outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_upsert_batch(sink)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_window_stream(spark: SparkSession, source: TopicSource, sink: str, checkpoint: str,
                      timeout_seconds: float | None = None, **kwargs) -> DataFrame:
    """Run until the input is exhausted (or the timeout passes), then stop."""
    query = start_window_stream(spark, source, sink, checkpoint, **kwargs)
    try:
        query.awaitTermination(timeout_seconds)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return read_window_state(spark, sink)


STATE_SCHEMA = ("window_start timestamp, window_end timestamp, event_type string, "
                "event_count bigint, unique_customers bigint, unique_products bigint")


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that micro-batches write; empty as long as none has."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def latest_rows(spark: SparkSession, sink: str, last_batch: int | None = None) -> DataFrame:
    """The latest row per (window_start, event_type) up to and with a batch."""
    merged = read_written(spark, f"{sink}/merged", STATE_SCHEMA + ", upto long")
    batches = read_written(spark, f"{sink}/batches", STATE_SCHEMA + ", batch_id long")
    if last_batch is not None:
        # A batch that runs again may have left a merged table of its own.
        merged, batches = merged.where(F.col("upto") < last_batch), batches.where(F.col("batch_id") <= last_batch)
    newest = merged.agg(F.max("upto")).first()[0]
    if newest is not None:
        batches = batches.where(F.col("batch_id") > newest).unionByName(
            merged.where(F.col("upto") == newest).withColumnRenamed("upto", "batch_id"))
    latest = Window.partitionBy("window_start", "event_type").orderBy(
        F.col("batch_id").desc())
    return (batches.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .select("window_start", "window_end", "event_type", "event_count",
                    "unique_customers", "unique_products"))


def read_window_state(spark: SparkSession, sink: str) -> DataFrame:
    """The current counts of all windows (empty when no batch has run yet)."""
    return latest_rows(spark, sink)
