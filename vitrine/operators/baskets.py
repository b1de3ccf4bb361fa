"""Articles bought by the same customers: a sparse article-by-article product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ARTICLES = 256


def shared_customers(purchases: DataFrame, block: int = BLOCK_ARTICLES) -> DataFrame:
    """(article_id, also_article_id, shared_customers) of each pair, the smaller id first.

    ``purchases`` has article_id and customer_id; repeated pairs count once
    and rows with a NULL on either side never.  The articles of a customer
    with many of them are cut into blocks, and each pair of blocks is joined
    under a key of its own, so a customer who bought thousands of articles is
    the work of many tasks.  Counts are combined before they are shuffled.
    """
    pairs = purchases.select("customer_id", "article_id").dropna().distinct()
    heavy = (pairs.groupBy("customer_id").count().where(F.col("count") > block)
             .select("customer_id", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    cells = (pairs.join(heavy, "customer_id", "left")
             .withColumn("own", F.pmod(F.xxhash64("article_id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("customer_id", "article_id", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    a, b = cells.alias("a"), cells.alias("b")
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("customer_id", "low", "high")]
    met = a.join(b, [*same_cell, F.col("a.article_id") < F.col("b.article_id"),
                     (F.col("a.low") == F.col("a.high")) | (F.col("a.own") != F.col("b.own"))])
    return (met.groupBy(F.col("a.article_id").alias("article_id"), F.col("b.article_id").alias("also_article_id"))
            .agg(F.count(F.lit(1)).alias("shared_customers")))


def also_bought(purchases: DataFrame, k: int = 10, block: int = BLOCK_ARTICLES) -> DataFrame:
    """For each article its ``k`` others with the most shared customers; ties go to the smaller id."""
    pairs = shared_customers(purchases, block)
    both = pairs.unionByName(pairs.select(F.col("also_article_id").alias("article_id"),
                                          F.col("article_id").alias("also_article_id"), "shared_customers"))
    rank = F.row_number().over(Window.partitionBy("article_id").orderBy(F.desc("shared_customers"), "also_article_id"))
    return (both.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("article_id", "rank", "also_article_id", "shared_customers"))
