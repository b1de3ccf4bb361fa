"""The most-bought articles of each week, kept up to date by a stream of purchases.

Each micro-batch adds its purchases to the counts of the weeks that it
touches and writes those weeks anew, counts and ranking.  Readers take a
week's latest version, so a late purchase changes an old week and leaves the
others alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.streaming.stages import _run
from vitrine.streaming.versions import read_versions, write_version

COUNTS = "week_start date, article_id int, purchases long"
RANKING = "week_start date, rank int, article_id int, purchases long"


def _latest_weeks(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("week_start").agg(F.max("batch_id").alias("batch_id"))
    return versions.join(latest, ["week_start", "batch_id"]).drop("batch_id")


def start_trending(spark: SparkSession, purchases: DataFrame, articles: DataFrame, store: str, checkpoint: str,
                   k: int = 10, trigger: str = "available") -> StreamingQuery:
    """Rank each week's articles of the catalogue by purchases; weeks start on Monday.

    ``purchases`` has each purchase once.  Those without a day or with an
    article that ``articles`` lacks don't count.
    """
    catalogue = articles.select("article_id").dropna().distinct()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        counts = os.path.join(store, "counts")
        new = (batch.where(F.col("t_dat").isNotNull()).join(catalogue, "article_id", "left_semi")
               .groupBy(F.date_trunc("week", "t_dat").cast("date").alias("week_start"), "article_id")
               .agg(F.count(F.lit(1)).alias("purchases")).persist())
        before = _latest_weeks(read_versions(session, counts, COUNTS, batch_id))
        touched = before.join(new.select("week_start").distinct(), "week_start", "left_semi")
        write_version(touched.unionByName(new).groupBy("week_start", "article_id")
                      .agg(F.sum("purchases").alias("purchases")), counts, batch_id)
        new.unpersist()
        rank = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("purchases"), "article_id"))
        changed = read_versions(session, counts, COUNTS).where(F.col("batch_id") == batch_id)
        top = changed.withColumn("rank", rank).where(F.col("rank") <= k)
        # One file, so that readers see all changed weeks at once.
        write_version(top.select("week_start", "rank", "article_id", "purchases").coalesce(1),
                      os.path.join(store, "ranking"), batch_id)

    writer = purchases.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, "trending")


def read_trending(spark: SparkSession, store: str) -> DataFrame:
    """(week_start, rank, article_id, purchases) as of the last finished micro-batch."""
    return _latest_weeks(read_versions(spark, os.path.join(store, "ranking"), RANKING)).select(
        "week_start", "rank", "article_id", "purchases")
