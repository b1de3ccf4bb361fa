"""Language prediction on held-out invented texts, and on texts without letters."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from vitrine.llm import language

PARTS = {"aa": ["ka", "lo", "mi"], "bb": ["ße", "üt", "onn"], "cc": ["qu", "éa", "lo"]}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choice(PARTS[lang]) for _ in range(rng.randint(1, 5))).title() for _ in range(words))


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(lang, made_up_text(rng, lang, 20)) for lang in PARTS for _ in range(60)] + [(None, "ka lo"), ("aa", None)]
    model = language.train(spark.createDataFrame(rows, "lang string, text string").repartition(3))
    assert model.languages == ["aa", "bb", "cc"]
    tests = [(lang, made_up_text(rng, lang, 6)) for lang in PARTS for _ in range(30)]
    odd = [("und", None), ("und", ""), ("und", "12 !? €"), ("aa", "KAMILO " * 20000)]
    docs = spark.createDataFrame(tests + odd, "lang_pred string, text string").repartition(2)
    found, predicted, score = language.predict(docs, model)
    rows = found.collect()
    assert len(rows) == len(tests) + len(odd) and predicted != "lang_pred"
    assert sum(r["lang_pred"] == r[predicted] for r in rows) >= len(rows) - 4
    assert all((r[score] == 0) == (r[predicted] == "und") and 0 <= r[score] <= 1 for r in rows)
    assert all(r[predicted] == r["lang_pred"] for r in rows if r["lang_pred"] == "und")


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "lang string, text string")
    found, predicted, _ = language.predict(spark.createDataFrame([(1, "abc")], "id int, text string"),
                                           language.train(none))
    assert [r[predicted] for r in found.collect()] == ["und"]


def test_rare_language_keeps_its_counts(spark):
    """Made-up languages: three large ones fill any common ranking, the rare one has 12 short texts."""
    rng = np.random.default_rng(1)
    word = lambda letters: "".join(rng.choice(list(letters), 5))
    vocabularies = {name: [word(letters) for _ in range(200)]
                    for name, letters in (("a", "abcde"), ("b", "fghij"), ("c", "klmno"), ("rare", "pqrst"))}
    text = lambda name: " ".join(rng.choice(vocabularies[name], 30))
    rows = [(text(name), name) for name in "abc" for _ in range(300)] + [(text("rare"), "rare") for _ in range(12)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), most_codes=2000)
    found, chance = model.predict(pa.array([text("rare") for _ in range(20)] + [text("a")]))
    assert found == ["rare"] * 20 + ["a"] and min(chance) > 0.9


def test_counting_needs_little_memory_for_much_text():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(2000)]
    texts = pa.array([" ".join(rng.choices(words, k=2000)) for _ in range(200)])
    language.letters()
    tracemalloc.start()
    counts = list(language.code_counts(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * texts.nbytes
    points, start, stop, _ = language.letter_words(texts)
    whole = [language.run_codes(points, start, stop), *language.gram_codes(points, start, stop)[1]]
    for (codes, n), want in zip(counts, whole, strict=True):
        want_codes, want_n = np.unique(want, return_counts=True)
        assert np.array_equal(codes, want_codes) and np.array_equal(n, want_n)
