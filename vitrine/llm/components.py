"""Connected components of links between documents, as DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id of ``links`` (a, b); a component's name is its smallest id.

    Alternates two steps until nothing changes: every id links its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.
    Both take a minimum by id, which combines before the shuffle, and join it
    back, so a centre with endless links is no single task's work.  The number
    of rounds grows with the logarithm of the longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = links.checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a > b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = (small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def as_links(groups: DataFrame) -> DataFrame:
    """Links (a, b) from each id to its component, which stand for all links that led there."""
    return groups.select(F.col("id").alias("a"), F.col("component").alias("b"))


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored.

    Spark does so once the JVM collects the last reference to a shuffle, which
    may take until long after a job of many small steps is done.
    """
    spark.sparkContext._jvm.System.gc()
