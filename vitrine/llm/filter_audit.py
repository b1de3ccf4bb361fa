"""Show what each document filter removes, keeps and repeats, in every order of the filters.

Documents count by the set of filters that they fail.  These counts make a
decision diagram for each part of a corpus: each level tests one filter, and
every node holds the counts of all documents that reach it.  Swapping two
neighbouring levels gives the diagram of another order, so a walk of such
swaps visits them all.  In each order, the path of the documents that pass
everything shows step by step what a filter removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import free_name

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
MARKUP = r"[#$%&*|]"
WORD = r"[^\x20\x09-\x0D]+"


class Node(NamedTuple):
    """Counts of the documents that get here, and where those that pass or fail its filter go on."""

    counts: tuple[int, ...]
    passed: int = -1
    failed: int = -1


class Diagram:
    """A decision diagram of failures, with ``order`` as the filters of its levels.

    ``counts`` has a tuple of counts for each set of failed filters, as bits:
    the k-th filter is bit k.  Equal nodes are stored once.
    """

    def __init__(self, filters: list[str], counts: dict[int, tuple[int, ...]]):
        self.order = list(filters)
        self._numbers: dict[Node, int] = {}
        self._nodes: list[Node] = []
        nothing = tuple(0 for _ in next(iter(counts.values())))
        self.root = self._built(counts, nothing, 0, 0)

    def _number(self, node: Node) -> int:
        if node not in self._numbers:
            self._numbers[node] = len(self._nodes)
            self._nodes.append(node)
        return self._numbers[node]

    def _joined(self, passed: int, failed: int) -> int:
        counts = tuple(a + b for a, b in zip(self._nodes[passed].counts, self._nodes[failed].counts))
        return self._number(Node(counts, passed, failed))

    def _built(self, counts: dict[int, tuple[int, ...]], nothing: tuple[int, ...], level: int, failures: int) -> int:
        if level == len(self.order):
            return self._number(Node(counts.get(failures, nothing)))
        return self._joined(self._built(counts, nothing, level + 1, failures),
                            self._built(counts, nothing, level + 1, failures | 1 << level))

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one."""
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]
        self.root = self._swapped(self.root, level, {})

    def _swapped(self, number: int, levels: int, done: dict[int, int]) -> int:
        if number not in done:
            passed, failed = self._nodes[number][1:]
            if levels:
                done[number] = self._joined(self._swapped(passed, levels - 1, done), self._swapped(failed, levels - 1, done))
            else:
                a, b = self._nodes[passed], self._nodes[failed]
                done[number] = self._joined(self._joined(a.passed, b.passed), self._joined(a.failed, b.failed))
        return done[number]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """(filter, counts kept, counts removed) along the path that passes every filter."""
        node = self._nodes[self.root]
        for name in self.order:
            failed, node = self._nodes[node.failed], self._nodes[node.passed]
            yield name, node.counts, failed.counts


def swaps_of_all_orders(n: int) -> Iterator[int]:
    """Positions whose swaps with the next one, in turn, lead through all orders of ``n`` things.

    The last thing moves through the others, one of their own swaps follows,
    then it moves back, and so on.
    """
    if n < 2:
        return
    forward = False
    for position in [*swaps_of_all_orders(n - 1), None]:
        yield from range(n - 1) if forward else reversed(range(n - 1))
        if position is not None:
            yield position if forward else position + 1
        forward = not forward


def order_steps(filters: list[str], counts: dict[int, tuple[int, ...]]) -> Iterator[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, shapley, other counts removed...) of all orders."""
    diagram, rows, removals = Diagram(filters, counts), [], dict.fromkeys(filters, 0)
    failing = {name: sum(c[0] for failures, c in counts.items() if failures >> k & 1) for k, name in enumerate(filters)}
    alone = {name: counts[1 << k][0] if 1 << k in counts else 0 for k, name in enumerate(filters)}
    for swap in [None, *swaps_of_all_orders(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
            removals[name] += removed[0]
            rows.append(("".join(diagram.order), step, name, kept[0], removed))
    for order, step, name, kept, removed in rows:
        yield (order, step, kept, removed[0], failing[name] - removed[0], alone[name], removals[name], *removed[1:])


def audit(docs: DataFrame, part: Column, failures: dict[str, Column], lost: dict[str, Column]) -> DataFrame:
    """One row for each part, order of the filters and step in it.

    ``failures`` has a condition for each filter, named by one letter, and
    ``lost`` names conditions whose documents are counted when a step removes
    them.  A NULL condition is false.  Columns: part, filter_order, step,
    kept (documents after the step), removed, redundant (failing the filter,
    but removed earlier), unique_fails (failing no other filter), shapley
    (removed by this filter, summed over all orders), and those of ``lost``.
    Every part gets rows for all orders, which grow with the factorial of the
    number of filters.  An empty table gives none.
    """
    filters, others = list(failures), list(lost)
    bits = sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(failures.values())), F.lit(0))
    counts = (docs.select(part.alias("part"), bits.alias("failures"),
                          *[F.when(c, 1).otherwise(0).alias(f"lost_{k}") for k, c in enumerate(lost.values())])
              .groupBy("part", "failures")
              .agg(F.count(F.lit(1)).alias("documents"), *[F.sum(f"lost_{k}").alias(f"lost_{k}") for k in range(len(others))]))
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "shapley", *others]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        known = {r[1]: tuple(map(int, r[2:])) for r in rows.itertuples(index=False)}
        steps = pd.DataFrame(order_steps(filters, known), columns=names)
        steps.insert(0, "part", rows["part"].iloc[0])
        return steps

    kinds = ", ".join(f"`{c}` {'string' if c == 'filter_order' else 'int' if c == 'step' else 'long'}" for c in names)
    return counts.groupBy("part").applyInPandas(run, f"part {docs.select(part).schema[0].dataType.simpleString()}, {kinds}")


def with_failures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` without its text, and the conditions of five filters on it.

    A: under 200 words.  B: under half of the words are different ones.  C:
    more than 3 % of all characters are capitals A to Z.  D: any of ``#$%&*|``.
    E: the same text as a document with a smaller id, removed or not.  Words
    are separated by white space, and case counts.  A NULL text is an empty
    one, which fails A, and E if another one has a smaller id.  A NULL id is
    larger than no other.
    """
    body = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(body, F.lit(WORD), F.lit(0))
    own = {c: free_name(docs.columns, c) for c in ("digest", "short", "repetitive", "capitals", "markup", "first_id")}
    rows = docs.select(
        *[c for c in docs.columns if c != text], F.sha2(body, 256).alias(own["digest"]),
        (F.size(words) < LEAST_WORDS).alias(own["short"]),
        (100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words)).alias(own["repetitive"]),
        (100 * F.length(F.regexp_replace(body, "[^A-Z]+", "")).cast("long")
         > MOST_CAPITALS_PERCENT * F.length(body).cast("long")).alias(own["capitals"]),
        body.rlike(MARKUP).alias(own["markup"]))
    repeated = (docs.select(F.sha2(body, 256).alias(own["digest"]), F.col(doc_id).alias(own["first_id"]))
                .groupBy(own["digest"]).agg(F.count(F.lit(1)).alias("n"), F.min(own["first_id"]).alias(own["first_id"]))
                .where("n > 1").drop("n"))
    rows = rows.join(repeated, own["digest"], "left")
    conditions = {letter: F.col(own[c]) for letter, c in zip("ABCD", ("short", "repetitive", "capitals", "markup"))}
    return rows, conditions | {"E": F.col(doc_id) > F.col(own["first_id"])}
