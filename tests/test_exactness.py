"""Small cases with one right answer: strict messages, equal prices, long vectors."""

from __future__ import annotations

import pytest
from vitrine.operators.features import standardized_price
from vitrine.sources.decode import message_fields


@pytest.mark.parametrize("any_case", [False, True])
def test_only_one_json_object_is_a_message(spark, any_case):
    """The texts are made up; some are damaged on purpose."""
    good = ['{"a": "1", "b": ""}', ' {"a": "1"} ', '{"b": "2", "a": "1", "note": "x"}']
    bad = ['{"a": "1"} trailing', '{"a": "1"}{"a": "2"}', '{"a": "1"}, {"a": "2"}', "{'a': '1'}", '{"a": "1"',
           "", "null", "[]", '"a"', "1"]
    rows = message_fields(spark.createDataFrame([(v,) for v in good + bad], "value string"), ["a"], any_case).collect()
    assert {r["raw"]: r["_parse_error"] is None for r in rows} == {v: v in good for v in good + bad}
    assert all(r["a"] == "1" for r in rows if r["raw"] in good)


def test_equal_prices_have_no_deviation(spark):
    rows = [(a, 0.1) for a in range(1, 8) for _ in range(a * 37)]
    got = standardized_price(spark.createDataFrame(rows, "article_id int, price double"))
    assert {r["avg_price"] for r in got.collect()} == {0.0}
