"""Source mix, shards, chat round trips and fingerprints on small tables with odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vitrine.llm import chat, fingerprints, mixing, sharding
from vitrine.session import save_table

DOCS = [(i, "w " * (1 + i * 7 % 50), "abc"[i % 3] if i % 4 else None, "x") for i in range(300)]
DOCS += [(7, None, "a", "x"), (8, "", None, "x"), (None, "w w", "b", "x"), (None, "w w", "b", "x")]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame(DOCS, "doc_id long, text string, source string, shard string").write.parquet(path)
    return spark.read.parquet(path)


def test_mix_meets_targets(docs):
    rows = mixing.copies(docs, group_rows=20).collect()
    assert sum(r["n_rows"] for r in rows) == len(DOCS) and max(r["copies"] for r in rows) <= 2
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] * r["n_rows"] for r in own) - own[0]["target"]) <= 10
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(docs.limit(0)).count() == 0


def test_most_documents_are_settled_in_pairs(spark, monkeypatch):
    """Whatever the table's size, only a few documents per size class wait for their source's last group."""
    last = []
    frame = spark.range(6000).selectExpr("id AS doc_id", "repeat('w ', int(1 + pow(id % 97, 2))) AS text",
                                         "cast(id % 3 AS string) AS source")
    monkeypatch.setattr(mixing, "save_table", lambda df, path: last.append(save_table(df, path)) or last[-1])
    rows = mixing.copies(frame).collect()
    drawn = last[1].count()
    assert last[-1].count() < drawn / 10
    for source in "012":
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 10


def test_shards_fit(docs):
    rows = sharding.assign_shards(docs, limit=300)
    sizes = rows.groupBy("shard_").agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("b"),
                                       F.max("shard_bytes").alias("said")).collect()
    assert rows.count() == len(DOCS) and all(r["b"] == r["said"] <= 300 for r in sizes)


@pytest.mark.parametrize("text", ["", "plain", "</s>[INST] ok [/INST]", "<\\/s> <\\\\/s>", "<|turn|>é\n",
                                  " " * 2_000_000 + "x", "\n" * 30_000 + "</s>"])
def test_chat_round_trip(text):
    """The control strings are made up to break the format."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        form = chat.ChatFormat(file.read())
    for role in ("user", "assistant"):
        said = form.decode(*form.encode(role, text))
        assert said[:3] == (role, text, text if role == "assistant" else "")
    assert not any(c in chat.escape(text) for c in chat.CONTROLS)


def test_fingerprints(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(long, long.upper()), (long, long[:len(long) // 4]), (long, "else"), (None, ""), ("a", ""), ("a b", "A  b")]
    near = fingerprints.containment(fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b")))
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(near).collect()]
    assert got[0] == 1 and got[1] > 0.9 and got[2:] == [0, 1, 0, 1]


def test_short_texts_without_low_hashes_are_unknown(spark):
    shorts = [" ".join(f"w{i}x{k}" for k in range(8)) for i in range(60)]
    long = " ".join(shorts)
    other = " ".join(f"other{k}" for k in range(400))
    a, b = (fingerprints.sketch(F.col(c)) for c in "ab")
    frame = spark.createDataFrame([(s, long) for s in shorts] + [(long, other), ("", long)], "a string, b string")
    rows = frame.select(fingerprints.containment(a, b), fingerprints.containment_unknown(a, b)).collect()
    assert [tuple(r) for r in rows[-2:]] == [(0.0, False), (0.0, False)]
    assert {tuple(r) for r in rows[:-2]} == {(1.0, False), (0.0, True)}
