"""Near copies among vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np

from vitrine.llm import vector_copies

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def all_pairs(rows, least=0.93):
    """(links, component) of each row, by comparing everything with everything."""
    def usable(v, label):
        return label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    units = [np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) if usable(v, label) else None
             for _, v, label, _ in rows]
    near = [[i != j and a is not None and b is not None and len(a) == len(b) and rows[i][2] == rows[j][2]
             and float(a @ b) >= least for j, b in enumerate(units)] for i, a in enumerate(units)]
    names = [r[0] for r in rows]
    for _ in rows:
        names = [min([names[i], *(names[j] for j, linked in enumerate(row) if linked)]) for i, row in enumerate(near)]
    return {r[0]: (sum(row), name) for r, row, name in zip(rows, near, names)}


def made_up_vectors():
    """Groups of near copies, chains, equal vectors, one group that a bucket can't hold whole, and odd rows."""
    rng = np.random.default_rng(3)
    vectors = []
    for group in range(25):
        v = rng.standard_normal(24)
        for _ in range(60 if group == 0 else 6):
            vectors.append((v.tolist(), group % 3))
            v = v + rng.standard_normal(24) * (0.05 if group % 2 else 0.25)
    vectors += [vectors[0]] * 20 + [(vectors[0][0], 2), (vectors[0][0], None), ([2 * x for x in vectors[0][0]], 0)]
    vectors += [(None, 1), ([], 1), ([0.0] * 24, 1), ([0.0] * 24, 1), ([None] + [1.0] * 23, 1), ([None] + [1.0] * 23, 1),
                ([float("nan")] * 24, 1), ([float("inf")] * 24, 1), ([1.0, 2.0], 1), ([1.0, 2.1], 1), ([1e38] * 24, 1)]
    order = rng.permutation(len(vectors))
    return [(int(i), *vectors[k], "mine") for i, k in enumerate(order)]


def compared(spark, rows):
    found, links, component, kept = vector_copies.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert (links, component, kept) == ("n_links_", "component_id", "kept")
    got = found.collect()
    assert all(r["n_links"] == "mine" and r[kept] == (r["vec_id"] == r[component]) for r in got)
    assert len(got) == len(rows)
    return {r["vec_id"]: (r[links], r[component]) for r in got}


def test_equals_all_pairs(spark):
    rows = made_up_vectors()
    assert compared(spark, rows) == all_pairs(rows)


def test_split_buckets_and_many_tables_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "BLOCK_ROWS", 16)
    monkeypatch.setattr(vector_copies, "UNRELATED_ROWS", 20)
    rows = made_up_vectors()
    assert compared(spark, rows) == all_pairs(rows)


def test_recall_of_pairs_at_the_bound():
    """Pairs at the bound itself share a bucket as often as promised, for few rows and for many."""
    rng = np.random.default_rng(8)
    for rows in (1000, 100_000):
        projections, tables = vector_copies.table_shape(rows, 0.93)
        a = rng.standard_normal((20_000, 64))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b = rng.standard_normal(a.shape)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b = 0.93 * a + math.sqrt(1 - 0.93 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
        met = np.zeros(len(a), bool)
        for _ in range(tables):
            normals, shifts = rng.standard_normal((64, projections)), rng.uniform(0, 2, projections)
            met |= (np.floor((a @ normals + shifts) / 2) == np.floor((b @ normals + shifts) / 2)).all(axis=1)
        assert met.mean() > 0.998


def test_empty_table(spark):
    assert vector_copies.near_copies(spark.createDataFrame([], SCHEMA))[0].count() == 0
