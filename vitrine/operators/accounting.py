"""What became of each purchase message, and how well a fixed list of articles serves the test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def message_outcomes(decoded: DataFrame, articles: DataFrame, customers: DataFrame, frequent: DataFrame) -> DataFrame:
    """``decoded`` purchase messages with ``outcome``, the first that applies.

    'rejected': unreadable.  'unknown_article', 'unknown_customer': NULL, or
    in no accepted row of ``articles`` or ``customers``.
    'infrequent_customer': not in ``frequent``.  'kept': all others.
    """
    known = lambda table, column, name: table.select(column).dropna().distinct().withColumn(name, F.lit(True))
    rows = (decoded.join(known(articles, "article_id", "article_known"), "article_id", "left")
            .join(known(customers, "customer_id", "customer_known"), "customer_id", "left")
            .join(known(frequent, "customer_id", "customer_frequent"), "customer_id", "left"))
    return rows.withColumn("outcome", F.when(F.col("reason").isNotNull(), "rejected")
                           .when(F.col("article_known").isNull(), "unknown_article")
                           .when(F.col("customer_known").isNull(), "unknown_customer")
                           .when(F.col("customer_frequent").isNull(), "infrequent_customer")
                           .otherwise("kept")).drop("article_known", "customer_known", "customer_frequent")


def most_bought(train: DataFrame, k: int = 10) -> DataFrame:
    """(article_id, rank) of the ``k`` articles with the most rows; ties go to the smaller id."""
    top = (train.where(F.col("article_id").isNotNull()).groupBy("article_id").count()
           .orderBy(F.desc("count"), "article_id").limit(k))
    return top.agg(F.array_sort(F.collect_list(F.struct(-F.col("count"), "article_id"))).alias("list")).select(
        F.posexplode("list").alias("place", "item")).select("item.article_id", (F.col("place") + 1).alias("rank"))


def metrics_by_slice(ranked: DataFrame, slices: dict[str, str]) -> DataFrame:
    """Test rows, recall and NDCG of each slice and value.

    ``ranked`` has one row for each test row with ``rank``, the position of
    its target in its list or NULL, and ``slices`` maps a slice's name to the
    column that holds its value.  Slice 'all' has every row.
    """
    parts = [F.struct(F.lit("all").alias("slice"), F.lit("all").alias("value")),
             *[F.struct(F.lit(name).alias("slice"), F.col(column).alias("value")) for name, column in slices.items()]]
    return (ranked.select("rank", F.explode(F.array(*parts)).alias("part"))
            .groupBy(F.col("part.slice").alias("slice"), F.col("part.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("test_rows"),
                 F.avg(F.col("rank").isNotNull().cast("double")).alias("recall"),
                 F.avg(F.coalesce(1 / F.log2(F.col("rank") + 1), F.lit(0.0))).alias("ndcg")))
