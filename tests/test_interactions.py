"""Purchase expansion against brute force, including the skew-split join path."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tests.compare import rows_of
from vitrine import schemas as S
from vitrine.operators.interactions import enrich_transactions, expand_transactions, frequent_customers
from vitrine.plans.interactions import InteractionTables

SCHEMA = "t_dat date, customer_id string, article_id int, price decimal(38,20), sales_channel_id int"


def _purchases() -> list[tuple]:
    """Made-up purchases: one hot pair over many days with repeats, plus odd rows."""
    day = dt.date(2019, 1, 1)
    rows = []
    for d in range(40):
        for rep in range(1 + d % 3):
            rows.append((day + dt.timedelta(days=d), "hot", 1, Decimal(f"0.{d:02d}{rep}"), 1 + rep % 2))
    rows += [(day, "cold", 2, Decimal("0.5"), 2), (day, "cold", 2, Decimal("0.5"), 2),
             (day + dt.timedelta(days=3), "cold", 2, None, None),
             (None, "cold", 2, Decimal("0.7"), 1),          # NULL day
             (day, None, 3, Decimal("0.1"), 1),             # NULL customer
             (day, "cold", None, Decimal("0.2"), 2)]        # NULL article
    return rows


def _brute_force(rows: list[tuple]) -> list[tuple]:
    keys = {(r[2], r[1], r[0]) for r in rows}
    out = []
    for a, c, t in keys:
        matched = [r for r in rows if a is not None and c is not None and t is not None
                   and r[2] == a and r[1] == c and r[0] is not None and r[0] >= t]
        if matched:
            out += [(a, c, r[3], r[4], t) for r in matched]
        else:
            out.append((a, c, None, None, t))
    return out


@pytest.mark.parametrize("forced_skew", [False, True], ids=["default", "skew-split"])
def test_expansion_matches_brute_force(spark, forced_skew):
    rows = _purchases()
    tx = spark.createDataFrame(rows, SCHEMA)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64"} if forced_skew else {}
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = expand_transactions(tx).collect()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    want = _brute_force(rows)
    assert rows_of([tuple(r) for r in got]) == rows_of(want)


def test_purchases_meet_customers_before_they_grow_wide(spark):
    """Customers are too many to broadcast long before articles are."""
    expanded = expand_transactions(spark.createDataFrame(_purchases(), SCHEMA))
    articles = spark.createDataFrame([], ", ".join(f"{c} {'int' if c == 'article_id' else 'string'}"
                                                   for c in S.ARTICLE_METADATA_COLUMNS))
    customers = spark.createDataFrame([], ", ".join(f"{c} string" for c in S.CUSTOMER_COLUMNS))
    plan = enrich_transactions(expanded, articles, customers)._jdf.queryExecution().analyzed().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert "article_id" in joins[0] and "customer_id" in joins[1] and "article_id" not in joins[1]


def test_frequent_rows_need_no_interaction_table(spark, odd_dir, tmp_path):
    """Repeated articles and customers count as often as they would in the interaction table."""
    tables = InteractionTables(spark, odd_dir, str(tmp_path))
    got = tables["filtered"]
    assert not os.path.exists(os.path.join(tmp_path, "interactions"))
    frequent = frequent_customers(tables["interactions"])
    want = tables["interactions"].join(frequent, "customer_id", "left_semi").select(*got.columns)
    assert want.count() > 0
    assert rows_of(got.collect()) == rows_of(want.collect())
    assert (rows_of(tables["frequent_profiles"].select("customer_id").distinct().collect())
            == rows_of(frequent.select("customer_id").collect()))
