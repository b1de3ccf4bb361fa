"""Source divergence and filter interactions against SQL, and the parts they rest on."""

from __future__ import annotations

import itertools
import os

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from vitrine.llm import divergence, filter_audit, jobs, statements


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def tables(data_dir):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", [(jobs.source_divergence, statements.SOURCE_DIVERGENCE_SQL),
                                     (jobs.filter_interactions, statements.FILTER_INTERACTIONS_SQL)],
                         ids=["divergence", "filters"])
def test_job_equals_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), tables(data_dir), sql)


def test_divergence_does_not_depend_on_the_blocks(spark, monkeypatch):
    """Made-up rows: sources without terms, NULLs, a language without kept terms, capitals, non-ASCII letters."""
    texts = ["Été au lac, ÉTÉ au bois", "au bois au lac", "lac d'été; le bois", "12 34", None, "le Lac le bois le lac"]
    rows = [(texts[k % 6] if k % 7 else f"au {texts[k % 4]}", ["fr", "fr", None][k % 3], [None, "", "a", "b", "ç", "b"][k % 6], k)
            for k in range(40)] + [("seul", "xx", "a", 1), ("autre", "xx", "b", 2)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term long")
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", 2)
    monkeypatch.setattr(divergence, "TERM_BLOCK", 2)
    con = duckdb.connect()
    con.register("documents", pa.table(dict(zip(("text", "lang", "source"), list(zip(*rows))[:3]))))
    assert_same(divergence.audit(docs), con, statements.SOURCE_DIVERGENCE_SQL)
    assert divergence.audit(docs.limit(0)).count() == 0


def test_share_is_exact_beyond_64_bit_products(spark):
    cases = [(0, 1), (10 ** 14 - 1, 10 ** 14), (3 * 10 ** 13 + 7, 8 * 10 ** 15 + 3), (5, 7)]
    got = spark.createDataFrame(cases, "count long, size long").select(
        "count", "size", divergence.share(F.col("count"), F.col("size")).alias("share")).collect()
    assert all(r["share"] == 1 + 10 ** 9 * (r["count"] + 1) // r["size"] for r in got)


@pytest.mark.parametrize("n", range(1, 6))
def test_neighbour_swaps_visit_every_order_once(n):
    order = list(range(n))
    seen = {tuple(order)}
    for k in filter_audit.swaps_of_all_orders(n):
        order[k], order[k + 1] = order[k + 1], order[k]
        assert tuple(order) not in seen
        seen.add(tuple(order))
    assert len(seen) == len(list(itertools.permutations(order)))


def test_diagram_shares_equal_nodes():
    diagram = filter_audit.Diagram(list("ABCD"), {m: (1, 0) for m in range(16)})
    assert len(diagram._nodes) == 5
    diagram.swap(1)
    assert diagram.order == list("ACBD") and len(diagram._nodes) == 5


def test_audit_of_other_filters_and_clashing_names(spark):
    """Made-up rows: NULL parts and conditions, columns named like the result's."""
    rows = [(None, 1, "x"), ("p", None, None), ("p", 5, "x"), ("p", 5, "y")]
    docs = spark.createDataFrame(rows, "part string, kept long, digest string")
    got = filter_audit.audit(docs, F.col("part"), {"S": F.col("kept") < 3, "X": F.col("digest") == "x"},
                             {"fives": F.col("kept") == 5})
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in got.collect()}
    assert found == {
        (None, "SX", 1): (0, 1, 0, 0, 1, 0), (None, "SX", 2): (0, 0, 1, 0, 1, 0),
        (None, "XS", 1): (0, 1, 0, 0, 1, 0), (None, "XS", 2): (0, 0, 1, 0, 1, 0),
        ("p", "SX", 1): (3, 0, 0, 0, 0, 0), ("p", "SX", 2): (2, 1, 0, 1, 2, 1),
        ("p", "XS", 1): (2, 1, 0, 1, 2, 1), ("p", "XS", 2): (2, 0, 0, 0, 0, 0)}
    assert filter_audit.audit(docs.limit(0), F.col("part"), {"S": F.col("kept") < 3}, {}).count() == 0


def test_text_conditions(spark):
    """Made-up texts: empty, NULL, very long, repeated, and clashing column names."""
    rows = [(1, None, "a"), (2, "", "b"), (3, "w " * 300_000, "c"), (4, " ".join(map(str, range(200))), "d"),
            (5, "ÀB" + "c" * 30, "e"), (6, "AB" + "c" * 30, "f"), (None, "", "g"), (0, "100 %", "h"), (9, "100 %", "h")]
    docs, failures = filter_audit.with_failures(spark.createDataFrame(rows, "doc_id long, text string, digest string"))
    got = docs.select("doc_id", "digest", F.concat(*[
        F.when(c, letter).otherwise("") for letter, c in failures.items()]).alias("fails")).collect()
    assert {(r["doc_id"], r["digest"]): r["fails"] for r in got} == {
        (1, "a"): "A", (2, "b"): "AE", (3, "c"): "B", (4, "d"): "", (5, "e"): "AC", (6, "f"): "AC", (None, "g"): "A",
        (0, "h"): "AD", (9, "h"): "ADE"}
