"""The bigram model against counts and formulas written out with dictionaries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from vitrine.llm import perplexity


def tokens_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def expected(train, text):
    """(tokens, known, base, score) of one text."""
    singles, pairs = Counter(), Counter()
    for t in train:
        singles.update(tokens_of(t))
        pairs.update(zip(["<s>", *tokens_of(t)], tokens_of(t)))
    before = Counter(w for _, w in pairs)
    followed, kinds = Counter(), {}
    for (v, _), c in pairs.items():
        followed[v] += pairs[(v, _)]
        kinds.setdefault(v, Counter())[min(c, 3)] += 1

    def rates(counts):
        n = [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
        return perplexity.discounts(np.array(n))

    by, word_by = rates(pairs), rates(before)
    less = lambda c, d: c - (d[min(c, 3) - 1] if c else 0)
    rest = sum(word_by[min(c, 3) - 1] for c in before.values()) / len(pairs)
    base = score = known = 0
    total, words = sum(singles.values()), len(singles)
    for v, w in zip(["<s>", *tokens_of(text)], tokens_of(text)):
        known += singles[w] > 0
        base += math.log10((singles[w] + 0.1) / (total + 0.1 * (words + 1)))
        single = less(before[w], word_by) / len(pairs) + rest / (words + 1)
        if followed[v]:
            spare = sum(by[k - 1] * n for k, n in kinds[v].items())
            single = (less(pairs[(v, w)], by) + spare * single) / followed[v]
        score += math.log10(single)
    return len(tokens_of(text)), known, base, score


@pytest.mark.parametrize("block_bytes", [1 << 25, 500])
def test_scores_equal_the_formulas(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7))}é" for _ in range(3000)]
    train = [" ".join(words[i:i + 30]) for i in range(0, 3000, 30)] + ["", None, "A a\ta"]
    texts = [*train[:5], "", None, "never SEEN a a", "w1é w1é unseen w2é"]
    model = perplexity.train(spark.createDataFrame([(t,) for t in train], "text string").repartition(3))
    rows, names = perplexity.score(spark.createDataFrame(list(enumerate(texts)), "score int, text string"), model)
    got = {r["score"]: [r[n] for n in names.values()] for r in rows.collect()}
    assert names["score"] != "score"
    for i, text in enumerate(texts):
        assert got[i] == pytest.approx(expected(train, text)), text


def test_probabilities_sum_to_one(spark):
    """Over every word, the end and one unknown word, after any word."""
    train = ["a b c a b", "a c", "b b b a"]
    model = perplexity.train(spark.createDataFrame([(t,) for t in train], "text string"))
    texts = ["a", *(f"a {w}" for w in ("a", "b", "c", "unknown"))]
    words = perplexity.split_words(perplexity.pa.array(texts))
    before, tokens, starts = perplexity.token_pairs(words)
    at = [1, *(starts[1:] + 1)]
    look = lambda codes: perplexity.look_up(model, "words", model.word_blocks, codes, codes, 6)
    pairs = perplexity.look_up(model, "pairs", model.pair_blocks, perplexity.pair_codes(before, tokens), before, 0)
    chances = perplexity.probabilities(model, look(tokens)[:, 1], look(before)[:, 2:], pairs)
    assert sum(chances[at]) == pytest.approx(1)


def test_no_training_texts(spark):
    none = spark.createDataFrame([], "text string")
    rows, _ = perplexity.score(spark.createDataFrame([(1, "a b")], "id int, text string"), perplexity.train(none))
    assert [tuple(r) for r in rows.collect()] == [(1, 3, 0, 0.0, 0.0)]
