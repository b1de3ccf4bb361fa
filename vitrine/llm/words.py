"""Words and rolling hashes of whole text columns, computed per Arrow batch.

A word is a longest run of word bytes.  Words, windows and shingles are
compared through 64-bit codes that do not depend on where a word stands, so
equal words have equal codes in every batch, task and run.  NULL texts have no
words, like empty ones.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
"""Texts are worked on in slices of about this size, which bounds memory."""

_HASH_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)

_LOWER = bytes(range(256)).lower()

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
"""Bytes of words that white space separates."""

ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True
"""ASCII digits and small letters, and every byte of a non-ASCII character."""


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over their range (a bijection)."""
    codes = codes ^ (codes >> np.uint64(30))
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def return_memory() -> None:
    """Give memory that this process has freed, but keeps for later, back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def returning_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, which in the end gives the memory that it has freed back to the system.

    Python workers live on between tasks, and what their allocators keep for
    later is missing in the executor's JVM.
    """
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        return_memory()

    return run


class Words(NamedTuple):
    """Words of a slice of texts: text i has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def codes(self) -> np.ndarray:
        return run_codes(self.data, self.start, self.stop, BYTE_CODES)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of rows of about ``limit`` bytes: (first row, texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield first, texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string column; text i is ``bytes[offsets[i]:offsets[i + 1]]``."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return at - at[0], raw


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """The words of each text, A-Z in lower case."""
    offsets, raw = text_bytes(texts)
    lower = raw.tobytes().translate(_LOWER)
    data = np.frombuffer(lower, np.uint8)
    inside = np.frombuffer(lower.translate(word_bytes.tobytes()), bool)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    last = np.ones(len(data), bool)
    last[:-1] = begins[1:] | ~inside[1:]
    start, stop = np.flatnonzero(begins), np.flatnonzero(inside & last) + 1
    return Words(data, start, stop, np.searchsorted(start, offsets))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def run_codes(data: np.ndarray, start: np.ndarray, stop: np.ndarray,
              symbol_codes: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit code of each run ``data[start:stop]`` from polynomial prefix sums."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(start, start[i] + _HASH_BYTES)))
        low, size = start[i], int(stop[j - 1] - start[i])
        up, down = _powers(1 << max(_HASH_BYTES.bit_length(), size.bit_length()))
        symbols = data[low:low + size]
        symbols = symbol_codes[symbols] if symbol_codes is not None else symbols.astype(np.uint64)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(symbols * up[:size], out=sums[1:])
        a, b = start[i:j] - low, stop[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mixed(out)


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for every run of ``size`` neighbouring codes, whatever text they stand in."""
    n = max(0, len(codes) - size + 1)
    out = codes[:n].copy()
    for k in range(1, size):
        out *= _STEP
        out += codes[k:n + k]
    return mixed(out)


def distinct(codes: np.ndarray) -> np.ndarray:
    """The different codes, ascending."""
    codes = np.sort(codes)
    keep = np.ones(len(codes), bool)
    keep[1:] = codes[1:] != codes[:-1]
    return codes[keep]


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle codes, ascending.

    A text of fewer than ``size`` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    codes = words.codes()
    windows = window_codes(codes, size)
    for low, high in zip(words.bounds[:-1], words.bounds[1:]):
        if high - low >= size:
            yield distinct(windows[low:high - size + 1])
        elif high > low:
            yield window_codes(codes[low:high], int(high - low)) ^ np.uint64(high - low)
        else:
            yield windows[:0]


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores added until no column has it (in any case)."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
