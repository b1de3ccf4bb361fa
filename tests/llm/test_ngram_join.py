"""Near-copy components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from vitrine.llm import ngram_join
from vitrine.llm.components import connected_components


def sets_of(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def components_of(docs):
    """Smallest id that links lead to, for each id, by comparing all pairs."""
    sets = {i: sets_of(t) for i, t in docs}
    names = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if names[b] < names[a] and x and y and 100 * len(x & y) >= 75 * len(x | y):
                    names[a], changed = names[b], True
    return names


def made_up_documents():
    """Drifting chains of near copies, a passage that most texts hold, short and empty texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    passage = " ".join(word() for _ in range(40))
    docs = ["", None, " \t\n", "one", "One", "a b c d", "a b c d", "a b  c\nD", "a b c d e"]
    for chain in range(12):
        words = [word() for _ in range(rng.choice((8, 30, 90)))]
        for _ in range(8):
            docs.append(f"{' '.join(words)} {passage if chain % 3 else ''}")
            words[rng.randrange(len(words))] = word()
    docs += [f"{passage} {word()} {word()} {' '.join(word() for _ in range(k))}" for k in range(20)]
    rng.shuffle(docs)
    return list(enumerate(docs))


def test_components_equal_all_pairs(spark):
    docs = made_up_documents()
    rows = ngram_join.linked_components(
        spark.createDataFrame(docs, "id long, text string").repartition(3)).collect()
    first = {}
    for r in sorted(rows, key=lambda r: r["id"]):
        first.setdefault(r["component"], r["id"])
    want = components_of(docs)
    assert {r["id"]: r["id"] if r["component"] is None else first[r["component"]] for r in rows} == want
    assert {r["id"]: r["n_shingles"] for r in rows} == {i: len(sets_of(t)) for i, t in docs}
    assert len(set(want.values())) < len(docs) - 60


def test_one_of_each_stays(spark):
    docs = spark.createDataFrame(
        [(3, "a b c", "x"), (1, "A b  c", "y"), (1, "A b  c", "y"), (2, "other words", None), (4, None, "x"),
         (5, "", "x"), (None, "a b c", "z"), (None, "lone", "z")], "doc_id long, text string, component string")
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (tuple(r) for r in kept.collect()))) == sorted(map(str, [
        (1, "A b  c", "y"), (2, "other words", None), (4, None, "x"), (5, "", "x"), (None, "lone", "z")]))
    assert ngram_join.keep_one_of_each(docs.limit(0)).count() == 0


def test_clashing_columns_stay(spark):
    names = ["Set_Code", "n_shingles", "component", "rarest", "digest", "kept_id", "_digest_of_text"]
    docs = spark.createDataFrame([(1, "a b c", *names), (2, "A b c", *names), (3, "d", *names)],
                                 ", ".join(["doc_id long", "text string", *[f"{n} string" for n in names]]))
    rows = ngram_join.linked_components(docs)
    assert rows.columns == ["doc_id", *names, "set_code_", "n_shingles_", "component_"]
    found = {r["doc_id"]: r for r in rows.collect()}
    assert all(r[n] == n for r in found.values() for n in names)
    assert found[1]["component_"] == found[2]["component_"] != found[3]["component_"]
    assert sorted(tuple(r) for r in ngram_join.keep_one_of_each(docs).collect()) == [
        (1, "a b c", *names), (3, "d", *names)]


def test_connected_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (7, 7)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 98: 98, 99: 98}
