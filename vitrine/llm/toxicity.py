"""Score texts for toxicity by how well two zstandard dictionaries compress them.

Both dictionaries hold the words that recur in ordinary documents.  The toxic
one also holds every word that toxic documents have so much more often than
others that chance can't explain it, however rare the word is.  A window that the toxic dictionary shortens by a calibrated number of
bytes more than the ordinary one does is a hit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import free_name, split_words, text_slices

TRAINING_TEXTS = 20_000
TELLING_RATIO = 8.0
RECURRING = 3
LEVEL = 9
SEARCH_LOG = 12
"""The dictionaries hold many words with equal beginnings; a short search would miss the right one."""
GAINS = (30, 40, 50, 60, 70)
"""Candidates for the share of a word, in percent, that the toxic dictionary must save."""

LETTERS = np.zeros(256, bool)
LETTERS[0x61:0x7B] = LETTERS[0x80:] = True


class Model(NamedTuple):
    """Both dictionaries, the gain that makes a hit, and the weights of a text's counts."""

    toxic: bytes
    ordinary: bytes
    gain: int
    weights: tuple[float, ...]


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        compression_level=LEVEL, strategy=zstandard.STRATEGY_BTLAZY2, search_log=SEARCH_LOG, min_match=5,
        write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def compressed_sizes(content: bytes, windows: list[bytes]) -> np.ndarray:
    out = _compressor(content).multi_compress_to_buffer(windows, threads=1)
    return np.fromiter((len(out[i]) for i in range(len(out))), np.int64, len(out))


def window_gains(texts: pa.Array, toxic: bytes, ordinary: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(percent of the word that only the toxic dictionary saves, text) of each window.

    A window is one word, written three times because zstandard stores very
    short inputs as they are.  Equal windows are compressed once.
    """
    words = split_words(texts, LETTERS)
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, first, inverse = np.unique(words.codes(), return_index=True, return_inverse=True)
    windows = [b" %b %b %b " % ((words.data[a:b].tobytes(),) * 3)
               for a, b in zip(words.start[first], words.stop[first])]
    gains = compressed_sizes(ordinary, windows) - compressed_sizes(toxic, windows)
    gains = 100 * gains // (words.stop - words.start)[first]
    return gains[inverse], words.text_of_word()


def text_counts(texts: pa.Array, toxic: bytes, ordinary: bytes) -> np.ndarray:
    """For each text its windows, and those that reach each of ``GAINS``."""
    gains, text = window_gains(texts, toxic, ordinary)
    return np.stack([np.bincount(text[gains >= least], minlength=len(texts)) for least in (-1 << 40, *GAINS)], 1)


def features(windows: np.ndarray, hits: np.ndarray) -> np.ndarray:
    return np.stack((np.ones(len(hits)), hits > 0, np.log1p(hits), np.log1p(windows) * (hits > 0)), 1)


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Weights and mean loss of a logistic regression with a small penalty, by Newton's method."""
    weights, penalty = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - y) + penalty @ weights
        weights = weights - np.linalg.solve((x.T * (chance * (1 - chance))) @ x + penalty, slope)
    chance = np.clip(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))), 1e-9, 1 - 1e-9)
    return weights, -float(np.mean(np.log(np.where(y > 0, chance, 1 - chance)))) if len(y) else 0.0


def surprise(toxic: Column, plain: Column, toxic_share: float) -> Column:
    """How surely a word prefers toxic texts, from the numbers of toxic and plain texts that have it.

    A word without preference has such counts, or clearer ones, with a chance
    of at most exp(-surprise) (Chernoff's bound).
    """
    def part(count: Column, share: float) -> Column:
        return F.when(count > 0, count * F.log(count / ((toxic + plain) * share))).otherwise(0.0)

    return F.when(toxic > (toxic + plain) * toxic_share,
                  part(toxic, toxic_share) + part(plain, 1 - toxic_share)).otherwise(0.0)


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", most_texts: int = TRAINING_TEXTS) -> Model:
    """Build and calibrate both dictionaries from about ``most_texts`` labelled rows, picked by hash.

    ``label`` is 1 for toxic rows and 0 for others; rows where it is NULL
    teach nothing, and equal texts teach once.  A word is telling when fewer
    than one word of the whole vocabulary would look as toxic by chance.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("long").alias("label"),
                                                          F.col(text).alias("text"))
    share = min(1.0, most_texts / max(1, rows.count()))
    rows = rows.where(F.xxhash64("text") <= int(share * (1 << 64)) - (1 << 63) - 1)
    rows = rows.dropDuplicates(["label", "text"]).checkpoint()
    toxic_rows, all_rows = rows.agg(F.sum("label"), F.count("label")).first()
    toxic_rows, plain_rows = toxic_rows or 0, all_rows - (toxic_rows or 0)
    words = rows.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x00-\x60\x7B-\x7F]+")))
                        .alias("word")).where("word <> ''")
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("plain"))
    counts = counts.checkpoint()
    ratio = F.col("toxic") * max(1, plain_rows) / ((F.col("plain") + 1) * max(1, toxic_rows))
    sure = surprise(F.col("toxic"), F.col("plain"), (toxic_rows + 1) / (toxic_rows + plain_rows + 2))
    is_telling = (ratio >= TELLING_RATIO) & (F.col("toxic") >= RECURRING) & (sure >= math.log(max(1, counts.count())))
    telling = [r["word"] for r in counts.where(is_telling).orderBy("toxic", F.desc("word")).collect()]
    usual = [r["word"] for r in counts.where(~is_telling & (F.col("plain") >= RECURRING))
             .orderBy("plain", F.desc("word")).collect()]

    def content(words: list[str]) -> bytes:
        # zstandard finds no match as short as a word of two letters, so those stand as in a window.
        return " ".join(["", *(w if len(w.encode()) > 2 else f"{w} {w} {w}" for w in words), " " * 8]).encode()

    toxic, ordinary = content(usual + telling), content(usual)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = text_counts(pa.array(batch["text"], pa.string()), toxic, ordinary)
            yield pd.DataFrame({"label": batch["label"], "counts": list(found)})

    seen = rows.mapInPandas(count, "label long, counts array<long>").toPandas()
    table = np.array(seen["counts"].tolist(), float).reshape(len(seen), len(GAINS) + 1)
    fits = [(*fit(features(table[:, 0], table[:, k + 1]), seen["label"].to_numpy(float))[::-1], least)
            for k, least in enumerate(GAINS)]
    _, weights, gain = min(fits, key=lambda f: f[0])
    return Model(toxic, ordinary, gain, tuple(weights))


def score(docs: DataFrame, model: Model, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with the chance that each text is toxic, and that column's name.

    Texts without letters, NULL ones included, get the score of a text
    without hits.
    """
    name, column = free_name(docs.columns, "toxicity"), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(column)):
                counts = text_counts(part, model.toxic, model.ordinary)
                x = features(counts[:, 0], counts[:, 1 + GAINS.index(model.gain)])
                chance = 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, len(part)).columns, pa.array(chance)],
                                                 names=[*batch.schema.names, name])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias(name)).schema), name
