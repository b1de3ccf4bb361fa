"""Score texts with an interpolated modified Kneser-Ney bigram model.

Spark counts every pair of neighbouring tokens of the training texts.  Pairs
and words are stored as sorted arrays of hashes with their counts, in blocks
of bounded size, in the session's shared folder; scoring tasks map those files
into memory and look up whole batches of tokens.  Tokens are words in lower
case and one end for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared_files import map_array, write_array
from vitrine.llm.words import Words, free_name, mixed, split_words, text_slices, window_codes
from vitrine.session import new_run_dir

START, END = mixed(np.array([1, 2], np.uint64))
BLOCK_BYTES = 32 << 20
PAIRS_A_TASK = 4_000_000
WORD_COUNTS = ("count", "before", "followed", "once", "twice", "more")
"""Per word: its count, the different words before it, how often any word
follows it, and how many different words follow it once, twice and more often."""


class Model(NamedTuple):
    """Where a trained model lies, and its totals."""

    folder: str
    pair_blocks: int
    word_blocks: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    word_rest: float


def token_pairs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token before, token, first token of each text); START stands before a text."""
    tokens = np.insert(words.codes(), words.bounds[1:], END)
    starts = words.bounds[:-1] + np.arange(len(words.bounds) - 1)
    before = np.roll(tokens, 1)
    before[starts] = START
    return before, tokens, starts


def pair_codes(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return window_codes(np.stack((before, tokens), 1).ravel(), 2)[::2]


def block_of(codes: np.ndarray, blocks: int) -> np.ndarray:
    """Blocks are equal ranges of codes."""
    return ((codes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def summed(codes: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different codes, ascending, with the sums of their counts; then where each first stood."""
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))) if len(codes) else order
    sums = [np.add.reduceat(c[order], first) if len(first) else c for c in counts]
    return codes[first], *sums, order[first]


def discounts(counts: np.ndarray) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts of counts 1, 2 and more, from how many have 1 to 4.

    A corpus too small to have all four gets 0.5, 1 and 1.5.
    """
    if not all(counts):
        return 0.5, 1.0, 1.5
    share = counts[0] / (counts[0] + 2 * counts[1])
    return tuple(min(k, max(0.1, k - (k + 1) * share * counts[k] / counts[k - 1])) for k in (1, 2, 3))


def _arrays(table: pa.Table, *columns: tuple[str, type]) -> list[np.ndarray]:
    return [np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in table.column(name)])
            for name, kind in columns]


def train(texts: DataFrame, text: str = "text") -> Model:
    """Count all of ``texts`` and store the model.  NULL texts are empty, and hold one end."""
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    word_blocks = 1 + blocks // 8
    folder = new_run_dir(texts.sparkSession, "bigrams")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                held.append(token_pairs(split_words(part))[:2])
                if sum(len(h[0]) for h in held) >= PAIRS_A_TASK:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    def packed(held: list) -> pa.RecordBatch:
        before, tokens = (np.concatenate(x) for x in zip(*held))
        _, counts, first = summed(pair_codes(before, tokens), np.ones(len(tokens), np.uint32))
        before, tokens = before[first], tokens[first]
        order = np.argsort(before)
        before, tokens, counts = before[order], tokens[order], counts[order].astype(np.uint32)
        ends = np.searchsorted(block_of(before, blocks), np.arange(blocks + 1))
        rows = []
        for k, own in enumerate(map(slice, ends[:-1], ends[1:])):
            heads, lengths, _ = summed(before[own], np.ones(own.stop - own.start, np.uint32))
            rows.append((k, *(x.tobytes() for x in (heads, lengths.astype(np.uint32), tokens[own], counts[own]))))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                          names=["block", "heads", "lengths", "tokens", "counts"])

    def merge_pairs(table: pa.Table) -> pa.Table:
        heads, lengths, tokens, counts = _arrays(
            table, ("heads", np.uint64), ("lengths", np.uint32), ("tokens", np.uint64), ("counts", np.uint32))
        before = np.repeat(heads, lengths)
        codes, counts, first = summed(pair_codes(before, tokens), counts)
        before, tokens, block = before[first], tokens[first], table.column("block")[0].as_py()
        write_array(f"{folder}/pairs-{block}.codes", codes)
        write_array(f"{folder}/pairs-{block}.counts", counts.astype(np.uint32))
        own, *after, _ = summed(before, counts, *(x.astype(np.uint32) for x in
                                                  (counts == 1, counts == 2, counts > 2)))
        words, total, different, _ = summed(tokens, counts, np.ones(len(tokens), np.uint32))
        codes, none = np.concatenate((own, words)), np.zeros_like
        columns = [np.concatenate(x) for x in
                   [(none(own), total), (none(own), different), *((a, none(words)) for a in after)]]
        tally = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()
        part = block_of(codes, word_blocks)
        rows = [(k, codes[part == k].tobytes(), *(c[part == k].astype(np.uint32).tobytes() for c in columns),
                 [0] * 4 if k else tally) for k in range(word_blocks)]
        return pa.table([pa.array(c) for c in zip(*rows)], names=["block", "codes", *WORD_COUNTS, "tally"])

    def merge_words(table: pa.Table) -> pa.Table:
        codes, *counts = _arrays(table, ("codes", np.uint64), *((c, np.uint32) for c in WORD_COUNTS))
        codes, *counts, _ = summed(codes, *(c.astype(np.int64) for c in counts))
        block = table.column("block")[0].as_py()
        write_array(f"{folder}/words-{block}.codes", codes)
        write_array(f"{folder}/words-{block}.counts", np.stack(counts, 1).astype(np.uint32))
        tally = np.sum(table.column("tally").to_pylist(), 0)
        known = counts[0] > 0
        befores = np.bincount(np.minimum(counts[1][known], 5), minlength=6)[1:5]
        totals = [counts[0].sum(), known.sum(), counts[1].sum(), *tally, *befores]
        return pa.table([pa.array([[int(x) for x in totals]])], names=["totals"])

    pairs = texts.select(text).mapInArrow(
        count, "block long, heads binary, lengths binary, tokens binary, counts binary")
    columns = ", ".join(f"{c} binary" for c in ("codes", *WORD_COUNTS))
    words = pairs.groupBy("block").applyInArrow(merge_pairs, f"block long, {columns}, tally array<long>")
    totals = words.groupBy("block").applyInArrow(merge_words, "totals array<long>")
    sums = [r[0] or 0 for r in totals.select(F.posexplode("totals").alias("i", "n")).groupBy("i")
            .agg(F.sum("n").alias("n")).orderBy("i").select("n").collect()] or [0] * 11
    by = discounts(np.array(sums[7:]))
    taken = by[0] * sums[7] + by[1] * sums[8] + by[2] * (sums[1] - sums[7] - sums[8])
    return Model(folder, blocks, word_blocks, *sums[:3], discounts(np.array(sums[3:7])), by,
                 taken / max(1, sums[2]))


@lru_cache(maxsize=None)
def _table(folder: str, name: str, columns: int) -> tuple[np.ndarray, np.ndarray]:
    counts = map_array(f"{folder}/{name}.counts", np.uint32)
    return map_array(f"{folder}/{name}.codes", np.uint64), counts.reshape(-1, columns) if columns else counts


def look_up(model: Model, table: str, blocks: int, codes: np.ndarray, by: np.ndarray, columns: int) -> np.ndarray:
    """Counts of ``codes`` from the blocks that ``by`` lies in; 0 for unknown ones."""
    out = np.zeros((len(codes), columns) if columns else len(codes), np.int64)
    if not model.tokens:
        return out
    block = block_of(by, blocks)
    order = np.lexsort((codes, block)) if blocks > 1 else np.argsort(codes)
    ends = np.searchsorted(block[order], np.arange(blocks + 1))
    for k in np.flatnonzero(np.diff(ends)):
        own = order[ends[k]:ends[k + 1]]
        known, counts = _table(model.folder, f"{table}-{k}", columns)
        if len(known):
            place = np.minimum(np.searchsorted(known, codes[own]), len(known) - 1)
            found = known[place] == codes[own]
            out[own[found]] = counts[place[found]]
    return out


def score(docs: DataFrame, model: Model, text: str = "text") -> tuple[DataFrame, dict[str, str]]:
    """``docs`` without its text, with counts and log10 probabilities of each text.

    The second value names the added columns: ``n_tokens``, ``n_known`` (those
    seen in training), ``base_score`` (from single tokens, 0.1 added to each
    count) and ``score`` (of the bigram model).  A NULL text is one end.
    """
    others = [c for c in docs.columns if c != text]
    names: dict[str, str] = {}
    for name in ("n_tokens", "n_known", "base_score", "score"):
        names[name] = free_name([*others, *names.values()], name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(0)):
                before, tokens, starts = token_pairs(split_words(part))
                words = look_up(model, "words", model.word_blocks, tokens, tokens, len(WORD_COUNTS))
                heads = np.roll(words, 1, axis=0)
                heads[starts] = look_up(model, "words", model.word_blocks, *[np.array([START])] * 2,
                                        len(WORD_COUNTS))
                pairs = look_up(model, "pairs", model.pair_blocks, pair_codes(before, tokens), before, 0)
                base = np.log10((words[:, 0] + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
                logs = np.log10(probabilities(model, words[:, 1], heads[:, 2:], pairs))
                sums = [np.add.reduceat(x, starts) for x in
                        (np.ones(len(tokens), np.int64), (words[:, 0] > 0).astype(np.int64), base, logs)]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, len(part)) for c in batch.columns[1:]), *map(pa.array, sums)],
                    names=[*others, *names.values()])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    kinds += [f"`{n}` {kind}" for n, kind in zip(names.values(), ("long", "long", "double", "double"))]
    return docs.select(text, *others).mapInArrow(run, ", ".join(kinds)), names


def probabilities(model: Model, different_before: np.ndarray, after: np.ndarray,
                  pairs: np.ndarray) -> np.ndarray:
    """P(token | token before) from the counts of the token, of what follows the one before, and of the pair.

    What the discounts take from seen pairs goes to all tokens, by how many
    different ones each follows; what they take there goes evenly to all words
    and one unknown word.
    """
    def less(counts: np.ndarray, by: tuple[float, ...]) -> np.ndarray:
        return counts - np.array([0.0, *by])[np.minimum(counts, 3)]

    if not model.tokens:
        return np.ones(len(pairs))
    single = less(different_before, model.word_discounts) / model.pairs + model.word_rest / (model.words + 1)
    times = np.maximum(after[:, 0], 1)
    seen = (less(pairs, model.pair_discounts) + after[:, 1:] @ np.array(model.pair_discounts) * single) / times
    return np.where(after[:, 0] > 0, seen, single)
