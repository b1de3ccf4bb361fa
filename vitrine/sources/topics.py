"""Feed publishing and topic reading.

A topic transport is a Spark data source name plus options.  ``kafka`` uses
Spark's Kafka connector (which must be on the classpath); ``parquet`` keeps
``(topic, value)`` rows in a folder partitioned by topic, which is what the
tests and single-machine runs use.  Either way messages are keyless UTF-8
JSON objects whose fields are all strings.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Topic of each feed.
FEED_TOPICS = {"articles": "articles_topic", "customers": "customers_topic",
               "images": "images_topic", "transactions": "transactions_topic"}


# A message is identified by its partition and its offset there; offsets repeat across partitions.
MESSAGE_KEY = ["topic_partition", "partition_offset"]
TOPIC_SCHEMA = "topic string, topic_partition int, partition_offset long, ingest_ts timestamp, value string"


@dataclass
class Transport:
    """Where topics live: ``kafka`` (options incl. bootstrap servers) or ``parquet`` (path)."""
    format: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def csv_scan(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A headed CSV as all-string columns, a missing value read as ``''``."""
    df = (spark.read.option("header", True).option("escape", '"')
          .option("multiLine", multi_line).option("inferSchema", False).csv(path))
    return df.na.fill("")


def json_messages(feed: DataFrame) -> DataFrame:
    """One JSON object per row, keyed by the feed's own column names.

    Every value is sent as a string and NULL becomes ``''``; no key or
    header is added.
    """
    fields = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in feed.columns]
    return feed.select(F.to_json(F.struct(*fields)).alias("value"))


def route_feeds(feeds: dict[str, DataFrame], topics: dict[str, str] | None = None) -> DataFrame:
    """``(topic, value)`` messages of several feeds, one topic per feed."""
    topics = topics or FEED_TOPICS
    parts = [json_messages(df).select(F.lit(topics[name]).alias("topic"), "value")
             for name, df in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def publish(messages: DataFrame, transport: Transport) -> None:
    """Append ``(topic, value)`` messages to the transport; repeats publish again."""
    if transport.format == "kafka":
        (messages.select("topic", F.col("value").cast("binary").alias("value"))
         .write.format("kafka").options(**transport.options).save())
    else:
        messages.write.mode("append").partitionBy("topic").format(transport.format).save(transport.path)


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("partition_offset"),
                     F.col("timestamp").alias("ingest_ts"),
                     F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, topic: str, transport: Transport) -> DataFrame:
    """All messages of ``topic`` from the earliest offset, as a batch."""
    if transport.format == "kafka":
        df = (spark.read.format("kafka").options(**transport.options)
              .option("subscribe", topic).option("startingOffsets", "earliest")
              .option("endingOffsets", "latest").load())
        return _kafka_columns(df)
    return (spark.read.format(transport.format).load(transport.path)
            .where(F.col("topic") == topic).drop("topic"))


def stream_topic(spark: SparkSession, topic: str, transport: Transport,
                 schema: str = TOPIC_SCHEMA,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """All messages of ``topic`` as a stream from the earliest offset."""
    if transport.format == "kafka":
        df = (spark.readStream.format("kafka").options(**transport.options)
              .option("subscribe", topic).option("startingOffsets", "earliest").load())
        return _kafka_columns(df)
    reader = spark.readStream.format(transport.format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(transport.path).where(F.col("topic") == topic).drop("topic")
