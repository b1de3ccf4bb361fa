"""Articles bought together against a count in Python, and the laws of the two reports."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from vitrine.operators import baskets
from vitrine.plans import interactions, reports
from vitrine.session import read_table


def test_also_bought_counts_every_customer(spark):
    """Made-up purchases: one customer bought every article, some rows repeat or hold a NULL."""
    rng = random.Random(4)
    rows = [("all", a) for a in range(300)] * 2 + [(None, 1), (None, 2), ("c1", None)]
    rows += [(f"c{rng.randrange(40)}", min(int(rng.expovariate(0.05)), 299)) for _ in range(900)]
    owned = {}
    for customer, article in rows:
        if customer is not None and article is not None:
            owned.setdefault(customer, set()).add(article)
    shared = Counter(pair for articles in owned.values() for pair in combinations(sorted(articles), 2))
    want = {}
    for (a, b), n in shared.items():
        want.setdefault(a, []).append((-n, b))
        want.setdefault(b, []).append((-n, a))
    want = {(a, k): (b, -n) for a, others in want.items() for k, (n, b) in enumerate(sorted(others)[:10], 1)}
    purchases = spark.createDataFrame(rows, "customer_id string, article_id int")
    for block in (7, 256, 1000):
        got = baskets.also_bought(purchases, block=block).collect()
        assert {(r["article_id"], r["rank"]): (r["also_article_id"], r["shared_customers"]) for r in got} == want


def test_outcomes_account_for_every_message(spark, odd_dir):
    got = reports.purchase_outcomes(spark, odd_dir)
    messages = read_table(spark, odd_dir, "purchase_messages").select("msg_offset").distinct().count()
    assert got.agg(F.sum("messages")).first()[0] == messages


def test_slices_hold_all_test_rows(spark, small_dir):
    rows = reports.popularity_baseline(spark, small_dir).collect()
    totals = Counter()
    for r in rows:
        totals[r["slice"]] += r["test_rows"]
        assert 0 <= r["ndcg"] <= r["recall"] <= 1
    assert len(set(totals.values())) == 1
