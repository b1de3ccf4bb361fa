"""Corpus jobs of (spark, data_dir) over the tables ``documents`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (decontamination, divergence, filter_audit, language, mixing, ngram_join, perplexity,
                         quality, sharding, toxicity, vector_copies)
from vitrine.session import read_table


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id's digits."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat a benchmark window, and whose.

    ``items_sha256`` digests the ids of the items found, sorted as strings and
    joined by commas; a document is contaminated if any word is hit.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found, n_words, ranges, items = decontamination.find_overlaps(
        docs, read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate(ranges, F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["first"])
    names = F.array_join(F.array_sort(F.transform(items, lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", F.col(n_words).alias("n_words"), n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the shard that it goes to, its own bytes and the shard's."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "shard", "shard_bytes")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    taken = mixing.copies(read_table(spark, data_dir, "documents"))
    rows = taken.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows")))
    return rows.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its different 5-word shingles and the smallest id that near copies lead to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = ngram_join.linked_components(docs)
    first = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return rows.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its log10 probability under a bigram model of nine tenths of all documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", (fold(10) == 0).alias("held_out"))
    model = perplexity.train(docs.where("not held_out"))
    return perplexity.score(docs, model)[0].withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its predicted language, learnt from two thirds of the labelled documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", (fold(3) == 1).alias("held_out"))
    model = language.train(docs.where("not held_out"))
    rows, predicted, score = language.predict(docs.drop("lang"), model)
    return rows.select("doc_id", "held_out", F.col(predicted).alias("lang_pred"), F.col(score).alias("score"))


def _labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All documents with their fold, and the labelled ones of the four training folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (fold(5) == 0).alias("held_out"))
    return docs, docs.where("not held_out").join(read_table(spark, data_dir, "labels"), "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the chance of a good label, learnt from four fifths of the labelled documents."""
    docs, labelled = _labelled(spark, data_dir)
    rows, score = quality.score(docs, quality.train(labelled))
    return rows.select("doc_id", "held_out", F.col(score).alias("score"),
                       (F.col(score) >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the chance that it is toxic, learnt from four fifths of the labelled documents."""
    docs, labelled = _labelled(spark, data_dir)
    rows, score = toxicity.score(docs, toxicity.train(labelled))
    return rows.select("doc_id", "held_out", F.col(score).alias("score"),
                       (F.col(score) >= 0.5).cast("int").alias("predicted"))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: how many near copies its label has, the smallest id that they lead to, and whether it stays."""
    rows = vector_copies.near_copies(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))[0]
    return rows.select("vec_id", "n_links", "component_id", "kept")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and source: its divergence from each other source, and the terms it uses most beyond its language."""
    return divergence.audit(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, order of five text filters and step: what the step removes, good and toxic documents included."""
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs, failures = filter_audit.with_failures(
        read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")))
    steps = filter_audit.audit(docs.join(labels, "doc_id", "left"), F.col("lang"), failures,
                               {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
    return steps.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                        "good_lost", "toxic_lost", "shapley")
