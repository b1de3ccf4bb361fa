"""Ingest jobs: raw feeds and the purchase topic to typed tables.

The catalogue, customer and image feeds are decoded from their rows read
as their topic messages carry them (every field a string, NULL sent as
``''``); the purchase topic is decoded from its JSON messages.  Every decoder writes its
table and its rejects in one pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas as S
from vitrine.session import new_run_dir, read_table
from vitrine.sources import decode as D
from vitrine.sources.topics import MESSAGE_KEY, Transport, json_messages, read_topic, route_feeds

DEFAULT_BASE_URL = "https://img.example/"


def article_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.feed_fields(read_table(spark, data_dir, "article_feed"), S.ARTICLE_COLUMNS)


def customer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.feed_fields(read_table(spark, data_dir, "customer_feed"), S.CUSTOMER_COLUMNS,
                         case_insensitive=True)


def image_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.feed_fields(read_table(spark, data_dir, "image_feed"), S.IMAGE_COLUMNS)


def decoded_purchases(messages: DataFrame, keys: list[str], keep: list[str] | None = None) -> DataFrame:
    """Decode purchase messages; copies, which are equal in ``keys``, count once.

    Only rejects keep their text, and copies are removed after decoding, so
    message texts are not shuffled.
    """
    keep = [*keys, *(keep or [])]
    decoded = D.decode_purchases(D.message_fields(messages, S.TRANSACTION_COLUMNS, keep=keep), keep)
    return decoded.withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw"))).dropDuplicates(keys)


def ingest_articles(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    return D.store_outcomes(D.decode_articles(article_fields(spark, data_dir)), out)


def ingest_customers(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    return D.store_outcomes(D.decode_customers(customer_fields(spark, data_dir)), out)


def ingest_images(spark: SparkSession, data_dir: str, out: str,
                  base_url: str = DEFAULT_BASE_URL) -> tuple[DataFrame, DataFrame]:
    return D.store_outcomes(D.decode_images(image_fields(spark, data_dir), base_url), out)


def ingest_purchases(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    messages = read_table(spark, data_dir, "purchase_messages")
    return D.store_outcomes(decoded_purchases(messages, ["msg_offset"]), out, keys=["msg_offset"])


def ingest_topic(spark: SparkSession, topic: str, transport: Transport, out: str) -> tuple[DataFrame, DataFrame]:
    """Purchases of every partition of a topic from its earliest offset, and the rejects."""
    decoded = decoded_purchases(read_topic(spark, topic, transport), MESSAGE_KEY)
    return D.store_outcomes(decoded, out, keys=MESSAGE_KEY)


def article_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed article table; unreadable numbers go to the rejects folder beside it."""
    table, _ = ingest_articles(spark, data_dir, os.path.join(new_run_dir(spark, "articles"), "articles"))
    return table


def customer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer table, blanks as 0.0 in active, fn and age."""
    table, _ = ingest_customers(spark, data_dir, os.path.join(new_run_dir(spark, "customers"), "customers"))
    return table


def image_ingest(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Typed image table with URLs built from the raw article id."""
    table, _ = ingest_images(spark, data_dir, os.path.join(new_run_dir(spark, "images"), "images"),
                             base_url)
    return table


def purchase_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions, one row per message offset; bad messages quarantined."""
    table, _ = ingest_purchases(spark, data_dir,
                                os.path.join(new_run_dir(spark, "transactions"), "transactions"))
    return table


def purchase_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined purchase messages: offset, message text and every reason it failed."""
    _, rejects = ingest_purchases(spark, data_dir,
                                  os.path.join(new_run_dir(spark, "transactions"), "transactions"))
    return rejects


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article, customer and image feeds as keyless JSON messages, one topic per feed."""
    feeds = {"articles": read_table(spark, data_dir, "article_feed"),
             "customers": read_table(spark, data_dir, "customer_feed"),
             "images": read_table(spark, data_dir, "image_feed")}
    return route_feeds(feeds)


def feed_messages(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return json_messages(read_table(spark, data_dir, feed))


def blank_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three numeric customer fields as doubles, blank or missing as 0.0."""
    from vitrine.functions.scalars import blank_to_zero as b2z
    feed = read_table(spark, data_dir, "customer_feed")
    return feed.select("customer_id", b2z(F.col("Active")).alias("active"),
                       b2z(F.col("FN")).alias("fn"), b2z(F.col("age")).alias("age"))


def image_url(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Each announced image's URL from the base, the raw id text and '.jpg'."""
    from vitrine.functions.scalars import image_url as url
    feed = read_table(spark, data_dir, "image_feed")
    return feed.select("article_id", url(F.col("article_id"), base_url).alias("image_url"))


def image_tag(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """HTML image tags of the ingested image URLs."""
    from vitrine.functions.scalars import image_tag as tag
    images = image_ingest(spark, data_dir, base_url)
    return images.select("article_id", tag(F.col("s3_url")).alias("image_tag"))
