"""Reports on the interaction tables: lost messages, a popularity yardstick, articles bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import accounting, baskets
from vitrine.plans.ingest import decoded_purchases
from vitrine.plans.interactions import prepared
from vitrine.plans.training_data import labelled_rows
from vitrine.session import read_table


def purchase_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase messages by arrival day and what became of them, each message once."""
    tables = prepared(spark, data_dir)
    decoded = decoded_purchases(read_table(spark, data_dir, "purchase_messages"), ["msg_offset"], ["ingest_ts"])
    rows = accounting.message_outcomes(decoded, tables["articles"], tables["customers"],
                                       tables["frequent_profiles"])
    return (rows.groupBy(F.to_date("ingest_ts").alias("arrival_date"), "outcome")
            .agg(F.count(F.lit(1)).alias("messages")))


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and NDCG of the ten most-bought train articles as everyone's recommendation, by slice."""
    labelled = labelled_rows(spark, data_dir)
    train, test = (labelled.where(F.col("split") == s) for s in ("train", "test"))
    known = train.select("customer_id").distinct().withColumn("shopper", F.lit("known"))
    ranked = (test.join(F.broadcast(accounting.most_bought(train)), "article_id", "left")
              .join(known, "customer_id", "left").fillna("new", ["shopper"]))
    return accounting.metrics_by_slice(ranked, {"product_group": "product_group_name", "shopper": "shopper"})


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each article, the ten others that most of its customers also bought."""
    return baskets.also_bought(prepared(spark, data_dir)["interactions"])
