"""The clickstream topic: bounded and streaming reads, and publishing.

In production the topic lives on a Kafka broker; offline (and in tests) a
Parquet table with the broker's columns (partition, offset, timestamp,
payload) stands in for it and is read with the same schema.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import CLICK_MESSAGE_SCHEMA
from marketlens.session import is_folder

TOPIC = "clickstream_events"


@dataclass(frozen=True)
class TopicSource:
    """Where the click topic is read from.

    ``kafka_servers`` selects a Kafka broker (topic ``topic``); otherwise
    ``path`` names a Parquet table of messages (a file or a folder of files)
    with the broker's columns.
    """

    path: str | None = None
    kafka_servers: str | None = None
    topic: str = TOPIC
    options: dict[str, str] = field(default_factory=dict)

    def _file_options(self, spark: SparkSession) -> tuple[str, dict[str, str]]:
        if self.path is None:
            raise ValueError("a topic source needs a path or Kafka servers")
        if self.path.endswith(".parquet") and not is_folder(spark, self.path):
            folder, name = posixpath.split(self.path)
            return folder, {**self.options, "pathGlobFilter": name}
        return self.path, dict(self.options)


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").cast("int").alias("kafka_partition"),
                     F.col("offset").cast("long").alias("kafka_offset"),
                     F.col("timestamp").alias("kafka_timestamp"),
                     F.col("value").cast("string").alias("payload"))


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Bounded read of the whole topic, earliest to latest offset."""
    if source.kafka_servers:
        df = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", source.kafka_servers)
              .option("subscribe", source.topic)
              .option("startingOffsets", "earliest").option("endingOffsets", "latest")
              .options(**source.options).load())
        return _kafka_columns(df)
    path, opts = source._file_options(spark)
    return spark.read.schema(CLICK_MESSAGE_SCHEMA).options(**opts).parquet(path)


def read_topic_stream(spark: SparkSession, source: TopicSource,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of the topic from the earliest offset."""
    if source.kafka_servers:
        df = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", source.kafka_servers)
              .option("subscribe", source.topic)
              .option("startingOffsets", "earliest").options(**source.options).load())
        return _kafka_columns(df)
    path, opts = source._file_options(spark)
    reader = spark.readStream.schema(CLICK_MESSAGE_SCHEMA).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_messages(messages: DataFrame, kafka_servers: str | None = None,
                   topic: str = TOPIC, path: str | None = None) -> None:
    """Publish (key, value) messages to a Kafka topic or a Parquet folder.

    A folder write is one Spark job committed as a whole, so each message
    lands exactly once; a retried task's partial output is discarded by the
    commit protocol.
    """
    if kafka_servers:
        (messages.selectExpr("key", "CAST(value AS BINARY) AS value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
    elif path:
        messages.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError("publish needs Kafka servers or a path")
