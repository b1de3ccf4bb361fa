"""Find and remove benchmark passages in training texts.

The benchmark's word windows become a hash set that every task receives;
documents are scanned once, and each hash hit is verified word by word.  The
set is broadcast only up to ``max_windows`` windows: a larger benchmark is cut
by hash into blocks of at most about that size and the documents are scanned
once per block, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.words import (ALPHANUMERIC, Words, distinct, free_name, split_words, text_slices,
                               window_codes)
from vitrine.session import new_run_dir, save_table

WINDOW_WORDS = 10
MAX_WINDOWS = 2_000_000

RANGES = T.ArrayType(T.StructType([T.StructField("first", T.LongType()),
                                   T.StructField("stop", T.LongType())]))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS, item_id: str = "item_id",
                      text: str = "text") -> DataFrame:
    """Distinct (item_id, words, size): every window of each item, its words joined by spaces.

    An item of fewer words than a window is one shorter window; an item
    without words, or with a NULL text, has none.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                words = split_words(texts, ALPHANUMERIC)
                found = []
                for i, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    size = int(min(window, high - low))
                    item = batch.column(0)[first + i].as_py()
                    found += [(item, _words_at(words, k, size), size)
                              for k in range(low, high - size + 1) if size]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*found) if found else ((), (), ()),
                         (pa.int64(), pa.string(), pa.int64()))],
                    names=["item_id", "words", "size"])

    rows = benchmark.select(F.col(item_id).cast("long"), F.col(text).cast("string"))
    return rows.mapInArrow(windows, "item_id long, words string, size long").distinct()


def _words_at(words: Words, first: int, size: int) -> str:
    return b" ".join(words.data[a:b].tobytes() for a, b in
                     zip(words.start[first:first + size], words.stop[first:first + size])).decode()


class WindowSet:
    """Windows by hash, with the items that each belongs to."""

    def __init__(self, rows: list) -> None:
        self.items: dict[str, list] = {}
        for row in rows:
            self.items.setdefault(row["words"], []).append(row["item_id"])
        self.codes: dict[int, np.ndarray] = {}
        for size in sorted({r["size"] for r in rows}):
            texts = pa.array({r["words"] for r in rows if r["size"] == size}, pa.string())
            codes = split_words(texts, ALPHANUMERIC).codes()
            self.codes[size] = distinct(window_codes(codes, size)[::size])
        bits = min(26, max(10, (64 * sum(map(len, self.codes.values()))).bit_length()))
        self.shift = np.uint64(64 - bits)
        self.present = np.zeros(1 << bits, bool)
        for codes in self.codes.values():
            self.present[codes >> self.shift] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, list]]:
        """(first word, size, item ids) of every verified occurrence."""
        word_codes, text = words.codes(), words.text_of_word()
        for size, known in self.codes.items():
            codes = window_codes(word_codes, size)
            at = np.flatnonzero(self.present[codes >> self.shift])
            at = at[text[at] == text[at + size - 1]]
            place = np.minimum(np.searchsorted(known, codes[at]), len(known) - 1)
            for first in at[known[place] == codes[at]]:
                if found := self.items.get(_words_at(words, first, size)):
                    yield int(first), size, found


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                  max_windows: int = MAX_WINDOWS) -> tuple[DataFrame, str, str, str]:
    """Every row of ``docs`` with its word count, hit word ranges and benchmark items.

    Returns the frame and the names of the three added columns (``n_words``,
    ``ranges`` as disjoint ascending word positions, ``items`` ascending),
    lengthened where ``docs`` has such columns already.  NULL and empty texts
    have no words and no hits; repeated rows are each reported.
    """
    spark = docs.sparkSession
    names = []
    for name in ("n_words", "ranges", "items"):
        names.append(free_name([*docs.columns, *names], name))
    windows = benchmark_windows(benchmark, window, item_id, item_text)
    blocks = -(-windows.count() // max_windows)
    result = docs.select("*", F.lit(0).cast("long").alias(names[0]), F.array().cast(RANGES).alias(names[1]),
                         F.array().cast("array<long>").alias(names[2]))
    column = docs.columns.index(text)
    for block in range(max(1, blocks)):
        part = windows if blocks <= 1 else windows.where(
            F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(WindowSet(part.collect()))
        result = result.mapInArrow(_scan(shared, column), result.schema)
        if blocks > 1:
            result = save_table(result, new_run_dir(spark, "overlaps"))
    return result, *names


def _scan(shared, column: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, texts in text_slices(batch.column(column)):
                part = batch.slice(first, len(texts))
                words = split_words(texts, ALPHANUMERIC)
                count = np.diff(words.bounds)
                ranges, items = (part.column(part.num_columns - k).to_pylist() for k in (2, 1))
                hits = list(known.hits(words))
                text_of = np.searchsorted(words.bounds, [h[0] for h in hits], side="right") - 1
                for i, (at, size, found) in zip(text_of, hits):
                    at -= int(words.bounds[i])
                    ranges[i].append({"first": at, "stop": at + size})
                    items[i] += found
                for i in set(text_of):
                    ranges[i], items[i] = _merged(ranges[i]), sorted(set(items[i]) - {None})
                kinds = [f.type for f in part.schema][-3:]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-3], *(pa.array(v, k) for v, k in zip((count, ranges, items), kinds))],
                    schema=part.schema)
    return scan


def _merged(ranges: list[dict]) -> list[dict]:
    out: list[dict] = []
    for r in sorted(ranges, key=lambda r: r["first"]):
        if out and r["first"] <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], r["stop"])
        else:
            out.append(dict(r))
    return out


def remove_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that hold a benchmark window."""
    found, _, ranges, _ = find_overlaps(docs, benchmark, **options)
    return found.where(F.size(found[ranges]) == 0).select(*[found[c] for c in docs.columns])


def remove_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with every hit word range cut out of its text.

    A cut runs from the first hit word's start to the last one's end; what
    surrounds it stays as it was.
    """
    found, _, ranges, _ = find_overlaps(docs, benchmark, text=text, **options)
    names = docs.columns
    column, spans = names.index(text), found.columns.index(ranges)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(column).to_pylist()
            for i, hit in enumerate(batch.column(spans).to_pylist()):
                if hit:
                    words = split_words(pa.array([texts[i]]), ALPHANUMERIC)
                    raw = texts[i].encode()
                    for r in reversed(hit):
                        raw = raw[:words.start[r["first"]]] + raw[words.stop[r["stop"] - 1]:]
                    texts[i] = raw.decode()
            columns = batch.columns[:len(names)]
            columns[column] = pa.array(texts, batch.schema.field(column).type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return found.mapInArrow(cut, docs.schema)
