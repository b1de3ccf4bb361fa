"""Document fingerprints that keep every shingle hash below a fixed bound.

The bound is the same for all texts, so a fingerprint grows with its text, the
fingerprint of joined texts is the union of theirs, and the share of a short
text that a very long one contains can be estimated from the two alone.
Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_SHARE = 0.25


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """A hash of every run of ``size`` words, in lower case; white space separates words.

    A text of fewer words has one hash, of all of them; one without words, or
    a NULL text, has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashes(codes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(codes) - size)
        runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(size)]))
        return (F.when(F.size(codes) >= size, runs)
                .when(F.size(codes) > 0, F.array(F.xxhash64(codes)))
                .otherwise(F.array().cast("array<bigint>")))

    return _with(F.transform(words, lambda w: F.xxhash64(w)), hashes)


def _bound(kept: float) -> Column:
    return F.lit(int(-(1 << 63) + kept * (1 << 64)))


def sketch(text: Column, kept: float = KEPT_SHARE, size: int = SHINGLE_WORDS) -> Column:
    """The distinct shingle hashes in the lowest ``kept`` share of all values, ascending.

    Where no hash is that low the lowest one stays, so only texts without
    words have an empty sketch.
    """
    bound = _bound(kept)

    def low(hashes: Column) -> Column:
        below = F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < bound)))
        return _with(below, lambda b: F.when((F.size(b) > 0) | (F.size(hashes) == 0), b)
                     .otherwise(F.array(F.array_min(hashes))))

    return _with(shingle_hashes(text, size), low)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has, 0 to 1.

    Two texts without words are alike (1); one without words is unlike any other.
    A short text may have no hash below the bound, with a chance of 0.75^n for n
    shingles at the default share.  Its sketch is then one higher hash, which
    the sketch of a longer text normally lacks even if it holds the short text
    whole.  ``containment_unknown`` tells such a 0 from a true one.
    """
    smaller = F.least(F.size(a), F.size(b))
    return (F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller)
            .otherwise((F.size(a) == F.size(b)).cast("double")))


def containment_unknown(a: Column, b: Column, kept: float = KEPT_SHARE) -> Column:
    """Whether the containment of two sketches is 0 only because one has no hash below the bound."""
    def above(sketched: Column) -> Column:
        return F.coalesce(F.array_min(sketched) >= _bound(kept), F.lit(False))

    return (F.least(F.size(a), F.size(b)) > 0) & (above(a) | above(b)) & (F.size(F.array_intersect(a, b)) == 0)


def fingerprint(sketched: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.hex(h), 16, "0")), "")
