"""Model, retrieval and publishing jobs checked against brute force and round trips."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from vitrine import schemas as S
from vitrine.plans import flow, ingest
from vitrine.sources import decode as D
from vitrine.sources.topics import json_messages


TINY = {f: 6 for f in S.CATEGORICAL_FEATURES}


def _tiny_batch(rng, n: int = 7):
    uids = rng.integers(0, 6, (n, len(S.USER_FEATURES)))
    iids = rng.integers(0, 6, (n, len(S.ITEM_FEATURES)))
    iids[1, 0] = iids[0, 0]  # a repeated positive item, masked as a negative
    price = rng.normal(size=n).astype(np.float32)
    return uids, iids, price


def _brute_topk(q: np.ndarray, c: np.ndarray, cid: np.ndarray, k: int):
    out = {}
    for i, row in enumerate(q):
        s = c @ row
        order = np.lexsort((cid, -s))[:k]
        out[i] = list(cid[order])
    return out


def test_model_store_round_trip(spark, small_dir):
    rows = flow.model_store(spark, small_dir).collect()
    assert rows and all(r["identical"] for r in rows)


def test_in_batch_metrics_are_probabilities(spark, small_dir):
    row = flow.in_batch_validate(spark, small_dir).first()
    if row["queries"] == 0:
        assert row["recall"] is None and row["ndcg"] is None
    else:
        assert 0.0 <= row["ndcg"] <= row["recall"] <= 1.0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_published_messages_decode_like_feed_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    feed = ingest.read_table(spark, data_dir, "customer_feed")
    via_messages = D.decode_customers(
        D.message_fields(json_messages(feed), S.CUSTOMER_COLUMNS, case_insensitive=True))
    via_rows = D.decode_customers(D.feed_fields(feed, S.CUSTOMER_COLUMNS, case_insensitive=True))
    cols = S.CUSTOMER_COLUMNS + ["reason"]
    assert sorted(map(tuple, via_messages.select(cols).collect()), key=str) == \
        sorted(map(tuple, via_rows.select(cols).collect()), key=str)


def test_feed_publish_keeps_every_row(spark, small_dir):
    published = ingest.feed_publish(spark, small_dir)
    counts = {r["topic"]: r["count"] for r in published.groupBy("topic").count().collect()}
    for topic, table in (("articles_topic", "article_feed"), ("customers_topic", "customer_feed"),
                         ("images_topic", "image_feed")):
        assert counts[topic] == ingest.read_table(spark, small_dir, table).count()


def _order_key(row) -> tuple:
    key = []
    for c in S.PURCHASE_ORDER:
        v = row[c]
        key.append((v is None, v if v is not None else 0))
    return tuple((a, str(b)) if isinstance(b, str) else (a, b) for a, b in key)


def test_in_batch_ranks_ignore_row_order():
    rows = pd.DataFrame({"pos": [1, 2, 3], "article_id": [7, 8, 7], "uvec": [[1.0, 0.0]] * 3,
                         "ivec": [[0.9, 0.0], [0.5, 0.0], [0.1, 0.0]]})
    for order in ([0, 1, 2], [2, 1, 0], [1, 2, 0]):
        ranks = flow._batch_rank_fn(10)(rows.iloc[order]).set_index("pos")["rank"]
        assert ranks.to_dict() == {1: 1, 2: 2, 3: 1}
