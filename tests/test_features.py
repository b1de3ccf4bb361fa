"""Feature encoding by distinct shoppers, articles and months."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine import schemas as S
from vitrine.operators import features

TYPES = {f: "string" if f in features.STRING_FEATURES else "int" for f in S.CATEGORICAL_FEATURES}


def made_up_rows(spark):
    """Repeated and changed profiles, NULLs in every feature, and a value that no vocabulary has."""
    rows = [tuple(None if (i + k) % 7 == 0 else str((i * (k + 3)) % 5) if TYPES[f] == "string" else (i * (k + 3)) % 5
                  for k, f in enumerate(S.CATEGORICAL_FEATURES)) + (i,) for i in range(60)]
    schema = ", ".join(f"{f} {kind}" for f, kind in TYPES.items()) + ", row_id int"
    return spark.createDataFrame(rows + rows[:5], schema)


def test_ids_equal_a_lookup_of_each_value(spark):
    rows = made_up_rows(spark).checkpoint()
    vocab = features.categorify_fit(rows.where("row_id < 20")).checkpoint()
    prices = spark.createDataFrame([(1, 0.5), (3, -1.0)], "article_id int, avg_price double")
    ids = {(r["feature"], r["value"]): r["id"] for r in vocab.collect()}
    price = {1: 0.5, 3: -1.0}
    want = sorted((r["row_id"], *[ids.get((f, str(r[f])), 0) for f in S.CATEGORICAL_FEATURES],
                   price.get(r["article_id"], 0.0)) for r in rows.collect())
    got = features.categorify_apply(rows, vocab, keep=["row_id"], prices=prices)
    assert sorted(tuple(r) for r in got.select("row_id", *S.CATEGORICAL_FEATURES, "avg_price").collect()) == want
    some = features.categorify_apply(rows, vocab, ["article_id", "age"])
    assert some.columns == ["article_id", "age"] and some.count() == rows.count()
    assert features.categorify_apply(rows.where(F.lit(False)), vocab).count() == 0


def test_combination_keys_tell_nulls_apart(spark):
    rows = [(None, "a", 1), ("a", None, 1), ("a", "a", None), (None, None, 1), (None, None, None), ("", "a", 1),
            ("aa", "", 1), ("a", "a", 1)]
    values = spark.createDataFrame(rows * 2, "x string, y string, z int")
    keys = values.select(*features.combination_key([F.col(c) for c in values.columns], "key")).collect()
    assert len(set(keys)) == len({k[0] for k in keys}) == len({k[1] for k in keys}) == len(rows)
