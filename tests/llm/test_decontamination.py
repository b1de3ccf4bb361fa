"""Benchmark passages: reports against a brute-force search, and both removals."""

from __future__ import annotations

import re

import pytest

from vitrine.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "One two, three four-five six: seven eight nine TEN eleven twelve"

ITEMS = [(1, PASSAGE), (2, "tiny item"), (3, None), (4, " ... "), (5, PASSAGE.lower()), (None, "no id here")]
DOCS = [
    (1, f"Before it. {PASSAGE}! After it.", "x"),
    (2, "one two three four five six seven eight nine", "x"),
    (3, "A TINY   item and a tiny\nitem; tinyitem", None),
    (4, None, "x"), (5, "", "x"), (6, "?!", "x"), (7, "tiny", "x"), (8, "item", "x"),
    (9, "été ünd " * 500 + PASSAGE, "x"), (9, "été ünd " * 500 + PASSAGE, "x"), (None, "tiny item", "x"),
]


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, window=10):
    words, hit, items = words_of(text), set(), set()
    for item, item_text in ITEMS:
        own = words_of(item_text)
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if size else 0):
            for i in range(len(words) - size + 1):
                if words[i:i + size] == own[k:k + size]:
                    hit |= set(range(i, i + size))
                    items |= {item} - {None}
    return len(words), len(hit), sorted(items)


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(DOCS, "doc_id long, text string, items string").repartition(2),
            spark.createDataFrame(ITEMS, "item_id long, text string"))


@pytest.mark.parametrize("max_windows", [1000, 2])
def test_report_equals_brute_force(tables, max_windows):
    docs, items = tables
    found, n_words, ranges, ids = decontamination.find_overlaps(docs, items, max_windows=max_windows)
    got = sorted(((r["text"] or "", r[n_words], sum(x["stop"] - x["first"] for x in r[ranges]), r[ids])
                  for r in found.collect()))
    assert got == sorted((t or "", *expected(t)) for _, t, _ in DOCS)


def test_removals(spark, tables):
    docs, items = tables
    kept = decontamination.remove_documents(docs, items)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {2, 4, 5, 6, 7, 8}
    cut = {r["doc_id"]: r["text"] for r in decontamination.remove_spans(docs, items).collect()}
    assert cut[1] == "Before it. ! After it." and cut[4] is None and cut[2] == DOCS[1][1]
    assert cut[3] == "A  and a ; tinyitem"


def test_empty_tables(tables):
    docs, items = tables
    assert decontamination.remove_documents(docs.limit(0), items).count() == 0
    assert decontamination.remove_documents(docs, items.limit(0)).count() == len(DOCS)
