"""Compare the word use of a corpus's sources with each other and with their language.

Sources, once more sources, and terms span a cube.  Each task owns one cell of
it, a block of sources by a block of sources by a block of terms, gets the two
slices of counts that it needs, and returns partial divergences for its pairs
of sources.  Sums along the term axis complete them.  All arithmetic is on
whole numbers, so the result doesn't depend on how the cube is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.words import mixed, split_words, text_slices
from vitrine.session import new_run_dir, save_table

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SOURCE_BLOCK = 32
TERM_BLOCK = 8192

LETTERS = np.zeros(256, bool)
LETTERS[0x61:0x7B] = LETTERS[0x80:] = True
"""ASCII letters in lower case, and every byte of a non-ASCII character."""


def _strings(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """The texts ``data[start:stop]``."""
    lengths = stop - start
    ends = np.concatenate(([0], np.cumsum(lengths)))
    at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], lengths)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[at]))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, documents) of ``docs`` (lang, source, text).

    Terms are runs of letters, A to Z in lower case.  Tasks count each slice of
    texts before its rows leave Python.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            groups = langs.indices.to_numpy() * len(sources.dictionary) + sources.indices.to_numpy().astype(np.int64)
            for first, texts in text_slices(batch.column("text")):
                words = split_words(texts, LETTERS)
                text = words.text_of_word()
                codes = mixed(words.codes() + mixed(groups[first + text].view(np.uint64)))
                order = np.argsort(codes, kind="stable")
                codes, text = codes[order], text[order]
                new = np.ones(len(codes), bool)
                new[1:] = codes[1:] != codes[:-1]
                begins = np.flatnonzero(new)
                new[1:] |= text[1:] != text[:-1]
                one, row = order[begins], first + text[begins]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(row)), batch.column("source").take(pa.array(row)),
                     _strings(words.data, words.start[one], words.stop[one]).cast(pa.string()),
                     pa.array(np.diff(begins, append=len(codes))),
                     pa.array(np.add.reduceat(new.astype(np.int64), begins) if len(begins) else np.zeros(0, np.int64))],
                    names=["lang", "source", "term", "count", "documents"])

    counted = docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, count long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: Column, size: Column) -> Column:
    """1 + floor(10 ** 9 * (count + 1) / size), exact while ``size`` is below 9 * 10 ** 15.

    Three digits at a time, so that no product leaves 64 bits.
    """
    digits, rest = F.lit(0).cast("long"), count + 1
    for _ in range(3):
        digits = 1000 * digits + F.call_function("div", 1000 * rest, size)
        rest = (1000 * rest) % size
    return 1 + digits


def divergence(share_of: Column, other: Column) -> Column:
    """floor((p - q) ** 2 / q)"""
    return F.call_function("div", (share_of - other) * (share_of - other), other)


def cell_divergences(cell: pa.Table) -> pa.Table:
    """Partial divergences of the pairs of sources that one cell of the cube owns.

    Its rows hold the share of a term in a source.  Each source also has a row
    without term, so none is missing, and ``rest``, its share of every term
    that it lacks.
    """
    sources, terms = (cell[c].combine_chunks().dictionary_encode() for c in ("source", "term"))
    at = sources.indices.to_numpy()
    first = np.unique(at, return_index=True)[1]
    rest, block = (cell[c].to_numpy()[first] for c in ("rest", "block"))
    shares = np.repeat(rest[:, None], len(terms.dictionary), axis=1)
    known = cell["term"].combine_chunks().is_valid().to_numpy(zero_copy_only=False)
    shares[at[known], terms.indices.drop_null().to_numpy()] = cell["share"].to_numpy()[known]
    within, rows = cell["low"][0] == cell["high"][0], []
    for k, own in enumerate(shares):
        others = np.flatnonzero(np.arange(len(first)) != k if within else block != block[k])
        values = ((own - shares[others]) ** 2 // shares[others]).sum(axis=1)
        rows.append((np.full(len(others), k), others, values, (rest[k] - rest[others]) ** 2 // rest[others]))
    one, other, values, absent = map(np.concatenate, zip(*rows))
    same = lambda value: np.full(len(one), value)
    return pa.table({"lang": pa.array([cell["lang"][0].as_py()] * len(one), pa.string()),
                     "source": sources.dictionary.take(pa.array(one)), "item": sources.dictionary.take(pa.array(other)),
                     "value": values, "seen": same(len(terms.dictionary)), "absent": absent,
                     "terms": same(cell["terms"][0].as_py())})


def source_pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the divergence of each source from each other one of its language.

    ``shares``: (lang, source, term, share) of the terms that a source has.
    ``groups``: (lang, source, rest, terms, sources).
    """
    term_blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / TERM_BLOCK)).cast("int")
    source_blocks = F.ceil(F.col("sources") / SOURCE_BLOCK).cast("int")
    groups = groups.select("lang", "source", "rest", "terms", term_blocks.alias("term_blocks"),
                           source_blocks.alias("source_blocks"))
    present = groups.select("*", F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("share"),
                            F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("term_block"))
    placed = shares.join(groups, ["lang", "source"]).withColumn(
        "term_block", F.pmod(F.xxhash64("term"), "term_blocks").cast("int"))
    cells = (placed.unionByName(present).drop("term_blocks")
             .withColumn("block", F.pmod(F.xxhash64("source"), "source_blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .drop("source_blocks", "other"))
    partial = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(
        cell_divergences, "lang string, source string, item string, value long, seen long, absent long, terms long")
    return (partial.groupBy("lang", "source", "item", "absent", "terms")
            .agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
            .select("lang", "source", "item", (F.col("value") + (F.col("terms") - F.col("seen")) * F.col("absent")).alias("value")))


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source's word use is from other sources and from its language, by rank.

    ``docs`` has ``text``, ``lang`` and ``source``; NULL is an empty string.
    A language keeps the terms that at least ``least_documents`` of its
    documents hold.  A term's share is ``share`` of its count among them, with
    one added for each term.  Rows of part ``pair`` compare a source with each
    other one of the language over all kept terms; part ``term`` has the
    ``top_terms`` that a source uses most beyond its language.  Columns: lang,
    source, part, item, value, rank (by value, then item).  A source without
    terms has pairs as well.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = save_table(term_counts(docs), new_run_dir(spark, "term-counts"))
    kept = (counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
            .where(F.col("documents") >= least_documents).drop("documents"))
    kept = save_table(counts.drop("documents").join(kept, ["lang", "term"]), new_run_dir(spark, "kept-terms"))
    langs = (kept.groupBy("lang", "term").agg(F.first("lang_count").alias("count"))
             .groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("count").alias("lang_total")))
    groups = docs.select("lang", "source").distinct()
    sizes = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    groups = (groups.join(sizes, "lang").join(langs, "lang", "left")
              .join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
              .fillna(0, ["terms", "lang_total", "total"]))
    groups = save_table(groups.withColumn("rest", F.when(
        F.col("terms") > 0, share(F.lit(0).cast("long"), F.greatest(F.lit(1), F.col("total") + F.col("terms")))).otherwise(1)),
        new_run_dir(spark, "source-sizes"))

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("count"), F.col("total") + F.col("terms")).alias("share"),
        share(F.col("lang_count"), F.col("lang_total") + F.col("terms")).alias("lang_share"))
    terms = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        divergence(F.col("share"), F.col("lang_share")).alias("value"))
    pairs = source_pairs(shares.drop("lang_share"), groups.drop("total", "lang_total")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms)))
