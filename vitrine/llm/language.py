"""Predict a text's language from its words, and from parts of words it does not know.

Known words score by their frequency in each language.  An unseen word backs
off to character n-grams: at each of its letters the longest known n-gram that
ends there scores, so shorter ones decide only where longer ones are unknown.
Counts are gathered by Spark; what is kept is bounded by parameters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.words import (free_name, return_memory, returning_memory, run_codes, text_slices,
                               window_codes)

UNKNOWN = "und"
LONGEST = 4
TRAINING_TEXTS = 20_000
KEPT_CODES = 300_000
SMOOTHING = 0.5
SHORTER_COSTS = 0.4
PIECE_BYTES = 1 << 19
"""Text taken apart at once.  Each of its letters needs over a hundred bytes meanwhile."""


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(code points in lower case, word starts, word ends, text of each word); words are runs of letters."""
    lower = [(t or "").lower() + "\n" for t in texts.to_pylist()]
    points = np.frombuffer("".join(lower).encode("utf-32-le"), np.uint32)
    inside = np.concatenate(([False], letters()[points], [False]))
    start, stop = (np.flatnonzero(x) for x in (inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]))
    return points, start, stop + 1, np.searchsorted(np.cumsum([len(t) for t in lower]), start, side="right")


def gram_codes(points: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The word of each letter (and of its end), and a code for the n-gram of each size that ends there.

    A word is padded in front, so its first letters have n-grams of all sizes.
    """
    lengths = stop - start + LONGEST
    word = np.repeat(np.arange(len(start)), lengths)
    within = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths) - (LONGEST - 1)
    real = (within >= 0) & (within < lengths[word] - LONGEST)
    symbols = np.ones(len(word), np.uint64)
    symbols[real] = points[(start[word] + within)[real]]
    ends = np.flatnonzero(within >= 0)
    return word[ends], [window_codes(symbols, size)[ends - size + 1] ^ np.uint64(size)
                        for size in range(1, LONGEST + 1)]


def code_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different codes and their counts: of words (kind 0), then of n-grams by size."""
    found = [[] for _ in range(LONGEST + 1)]
    for _, piece in text_slices(texts, PIECE_BYTES):
        points, start, stop, _ = letter_words(piece)
        for kind, codes in enumerate([run_codes(points, start, stop), *gram_codes(points, start, stop)[1]]):
            found[kind].append(np.unique(codes, return_counts=True))
    for parts in found:
        codes, place = np.unique(np.concatenate([codes for codes, _ in parts]), return_inverse=True)
        counts = np.zeros(len(codes), np.int64)
        np.add.at(counts, place, np.concatenate([n for _, n in parts]))
        yield codes, counts


class LanguageModel:
    """Log frequencies per language of word codes (kind 0) and of n-gram codes by size."""

    def __init__(self, languages: list[str], kinds: np.ndarray, codes: np.ndarray, counts: np.ndarray,
                 totals: np.ndarray) -> None:
        """``counts`` has a row for each code and a column for each language, ``totals`` a row for each kind."""
        self.languages = languages
        self.tables = {}
        for kind in range(LONGEST + 1):
            own = np.flatnonzero(kinds == kind)
            own = own[np.argsort(codes[own])]
            total = totals[kind] + SMOOTHING * (len(own) + 1)
            logs = np.log((counts[own] + SMOOTHING) / total).astype(np.float32)
            self.tables[kind] = codes[own], logs, np.log(SMOOTHING / total)

    def known(self, kind: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        table = self.tables[kind][0]
        if not len(table):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
        place = np.minimum(np.searchsorted(table, codes), len(table) - 1)
        return place, table[place] == codes

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """A language and its probability for each text; ``und`` and 0 for texts without letters."""
        sums = np.zeros((len(texts), len(self.languages)))
        points, start, stop, text = letter_words(texts)
        if not self.languages or not len(start):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        codes, first, inverse = np.unique(run_codes(points, start, stop), return_index=True, return_inverse=True)
        place, found = self.known(0, codes)
        scores = np.zeros((len(codes), len(self.languages)))
        scores[found] = self.tables[0][1][place[found]]
        scores[~found] = self.unseen(points, start[first[~found]], stop[first[~found]])
        for k in range(len(self.languages)):
            sums[:, k] = np.bincount(text, scores[inverse, k], minlength=len(texts))
        chance = np.exp(sums - sums.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        worded = np.bincount(text, minlength=len(texts)) > 0
        best = chance.argmax(1)
        return ([self.languages[b] if w else UNKNOWN for b, w in zip(best, worded)],
                np.where(worded, chance[np.arange(len(best)), best], 0.0))

    def unseen(self, points: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Scores of words by their n-grams, averaged over the letters."""
        word, grams = gram_codes(points, start, stop)
        scores = np.tile(self.tables[1][2] + LONGEST * np.log(SHORTER_COSTS), (len(word), 1))
        todo = np.arange(len(word))
        for size in range(LONGEST, 0, -1):
            place, found = self.known(size, grams[size - 1][todo])
            scores[todo[found]] = self.tables[size][1][place[found]] + (LONGEST - size) * np.log(SHORTER_COSTS)
            todo = todo[~found]
        letters_in = np.maximum(1, np.bincount(word, minlength=len(start)))
        return np.stack([np.bincount(word, s, minlength=len(start)) / letters_in for s in scores.T], 1)


def train(labelled: DataFrame, text: str = "text", language: str = "lang", most_texts: int = TRAINING_TEXTS,
          most_codes: int = KEPT_CODES) -> LanguageModel:
    """Learn from about ``most_texts`` of the labelled rows, whole texts, picked by hash.

    Rows with a NULL language teach nothing.  Each language has an equal share
    of the ``most_codes`` words and n-grams that are kept, those it has most
    often, so a rare language keeps as many as a common one.  A kept code has
    its counts in all languages.
    """
    rows = labelled.where(F.col(language).isNotNull()).select(F.col(language).alias("lang"), F.col(text).alias("text"))
    share = min(1.0, most_texts / max(1, rows.count()))
    rows = rows.where(F.xxhash64("text") <= int(share * (1 << 64)) - (1 << 63) - 1)

    @returning_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array([str(x) for x in batch.column(0).to_pylist()], object)
            for first, part in text_slices(batch.column(1)):
                own = names[first:first + len(part)]
                for name in sorted(set(own)):
                    for kind, (codes, counts) in enumerate(code_counts(part.filter(pa.array(own == name)))):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(codes), pa.string()), pa.array([kind] * len(codes), pa.int64()),
                             pa.array(codes.view(np.int64)), pa.array(counts)], names=["lang", "kind", "code", "n"])

    counts = (rows.mapInArrow(count, "lang string, kind long, code long, n long")
              .groupBy("lang", "kind", "code").agg(F.sum("n").alias("n")).checkpoint())
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    place = {name: k for k, name in enumerate(languages)}
    totals = np.zeros((LONGEST + 1, len(languages)))
    for r in counts.groupBy("lang", "kind").agg(F.sum("n").alias("n")).collect():
        totals[r["kind"], place[r["lang"]]] = r["n"]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "kind", "code"))
    often = (counts.withColumn("rank", rank).where(F.col("rank") <= most_codes // max(1, len(languages)))
             .select("kind", "code").distinct())
    kept = (counts.join(often, ["kind", "code"]).groupBy("kind", "code")
            .agg(*[F.coalesce(F.sum(F.when(F.col("lang") == name, F.col("n"))), F.lit(0)).cast("double").alias(f"n_{k}")
                   for k, name in enumerate(languages)])).toPandas() if languages else pd.DataFrame({"kind": [], "code": []})
    return LanguageModel(languages, kept["kind"].to_numpy(), kept["code"].to_numpy(np.int64).view(np.uint64),
                         kept.drop(columns=["kind", "code"]).to_numpy(float), totals)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> tuple[DataFrame, str, str]:
    """``docs`` with a predicted language and its probability, and the names of those two columns.

    Texts that are NULL or have no letters get ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return_memory()
    names = [free_name(docs.columns, "lang_pred"), free_name(docs.columns, "lang_score")]
    column = docs.columns.index(text)

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(column), PIECE_BYTES):
                languages, chance = shared.value.predict(part)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(part)).columns, pa.array(languages, pa.string()), pa.array(chance)],
                    names=[*batch.schema.names, *names])

    added = docs.select("*", F.lit("").alias(names[0]), F.lit(0.0).alias(names[1])).schema
    return docs.mapInArrow(run, added), *names
