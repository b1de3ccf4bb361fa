import os

from pyspark.sql import functions as F

from vitrine.plans import interactions, training_data
from vitrine.session import read_table


def test_ages_need_only_customers_and_follow_changed_files(spark, small_dir, tmp_path):
    feed = read_table(spark, small_dir, "customer_feed")
    path = os.path.join(tmp_path, "customer_feed.parquet")
    feed.limit(1).write.parquet(path)
    before = training_data.age_buckets(spark, str(tmp_path)).count()
    feed.limit(1).withColumn("customer_id", F.lit("f" * 64)).write.mode("append").parquet(path)
    assert (before, training_data.age_buckets(spark, str(tmp_path)).count()) == (1, 2)


def test_article_metadata_reads_no_purchases(spark, small_dir, tmp_path):
    for name in ("article_feed", "image_feed"):
        read_table(spark, small_dir, name).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    got = interactions.article_image_join(spark, str(tmp_path))
    assert got.count() == interactions.article_image_join(spark, small_dir).count() > 0
