"""Quality and toxicity scores on held-out invented texts, and on odd ones."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vitrine.llm import quality, toxicity

ODD = [None, "", " \n", "123 ?!", "Word", "long words " * 30000]


def made_up_text(rng, words, extra=(), of=12):
    """Invented words; ``extra`` stands for words that only one class uses."""
    out = ["".join(rng.choice(("ka", "lo", "mi", "té", "ur")) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return " ".join(rng.choice(extra) if extra and rng.randrange(of) == 0 else w for w in out)


def frame(spark, rows, columns):
    return spark.createDataFrame(rows, columns).repartition(3)


def test_toxicity_finds_telling_words(spark):
    rng = random.Random(2)
    bad = ["grobblin", "snark", "vexpod"]
    text = lambda toxic: made_up_text(rng, 60, bad if toxic else ())
    rows = [(int(i % 4 == 0), text(i % 4 == 0)) for i in range(400)] + [(None, "snark"), (1, None), (0, "")]
    model = toxicity.train(frame(spark, rows, "toxic int, text string"))
    tests = [(int(i % 2), text(i % 2)) for i in range(80)]
    found, name = toxicity.score(frame(spark, tests + [(0, t) for t in ODD], "toxicity int, text string"), model)
    rows = found.collect()
    assert name != "toxicity" and len(rows) == len(tests) + len(ODD)
    assert np.mean([(r[name] >= 0.5) == r["toxicity"] for r in rows]) > 0.95
    assert all(0 <= r[name] <= 1 for r in rows)


def test_toxicity_finds_many_rare_words(spark):
    """Each made-up toxic word is in about one of a hundred toxic texts."""
    rng = random.Random(6)
    bad = [a + b for a in ("grob", "snar", "vexp", "zild", "whub", "dwoz", "fneg", "jobb", "pych", "xandr")
           for b in ("blin", "khod", "fod", "gwen", "sping", "wox", "zzer", "hny", "dab", "njec")]
    text = lambda toxic: " ".join((made_up_text(rng, 40), rng.choice(bad) if toxic else "", made_up_text(rng, 20)))
    rows = [(int(i % 4 == 0), text(i % 4 == 0)) for i in range(4000)]
    model = toxicity.train(frame(spark, rows, "toxic int, text string"))
    tests = [(int(i % 2), text(i % 2)) for i in range(200)]
    found, name = toxicity.score(frame(spark, tests, "label int, text string"), model)
    assert np.mean([(r[name] >= 0.5) == r["label"] for r in found.collect()]) > 0.95


def test_quality_separates_junk(spark):
    rng = random.Random(4)
    text = lambda good: made_up_text(rng, 150) + (". " if good else " | # ".join(made_up_text(rng, 80).split()))
    rows = [(int(i % 3 > 0), text(i % 3 > 0)) for i in range(200)] + [(None, "x"), (1, None)]
    network = quality.train(frame(spark, rows, "quality int, text string"))
    tests = [(int(i % 2), text(i % 2)) for i in range(60)]
    found, name = quality.score(frame(spark, tests + [(None, t) for t in ODD], "quality_score int, text string"), network)
    rows = found.collect()
    assert name != "quality_score" and len(rows) == len(tests) + len(ODD)
    assert np.mean([(r[name] >= 0.3) == r["quality_score"] for r in rows if r["quality_score"] is not None]) > 0.95
    assert all(0 <= r[name] <= 1 for r in rows)


def test_slopes_equal_differences():
    rng = np.random.default_rng(0)
    x, bounds, y = rng.normal(size=(7, quality.N_FEATURES)), np.array([0, 1, 4, 7]), np.array([1.0, 0, 1])
    network = quality.Network()

    def loss():
        p = network.forward(x, bounds)["p"]
        return -np.mean(np.log(np.where(y > 0, p, 1 - p)))

    for name, slope in network.slopes(x, bounds, y).items():
        at = tuple(0 for _ in slope.shape)
        before = network.weights[name][at]
        network.weights[name][at] = before + 1e-6
        up = loss()
        network.weights[name][at] = before - 1e-6
        assert slope[at] == pytest.approx((up - loss()) / 2e-6, abs=1e-7)
        network.weights[name][at] = before


@pytest.mark.parametrize("module,label", [(toxicity, "toxic"), (quality, "quality")])
def test_nothing_to_learn_from(spark, module, label):
    model = module.train(spark.createDataFrame([], f"{label} int, text string"))
    found, name = module.score(spark.createDataFrame([(1, "abc")], "id int, text string"), model)
    assert 0 <= found.first()[name] <= 1
