"""Prepare a table of documents for training, stage by stage.

Every stage takes (spark, docs, data_dir) and returns what it keeps, with the
columns of ``docs``; the last one adds the shard that each row goes to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontamination, language, mixing, ngram_join, sharding
from vitrine.session import new_run_dir, read_table, save_table

LEAST_CERTAIN = 0.5


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose language stays a guess."""
    found, predicted, score = language.predict(docs, language.train(docs))
    return found.where((F.col(predicted) != language.UNKNOWN) & (F.col(score) >= LEAST_CERTAIN)).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return ngram_join.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    return decontamination.remove_documents(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share of all words."""
    return mixing.mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of bounded size that each document goes to."""
    return sharding.assign_shards(docs)


STAGES = [
    ("languages", known_languages),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("source_mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, data_dir), new_run_dir(spark, name))
    return docs
