"""CSV scan and topic transport round trips on small files the tests write."""

from __future__ import annotations

from vitrine.sources.decode import message_fields
from vitrine.sources.topics import Transport, csv_scan, publish, read_topic, route_feeds


def test_csv_scan_keeps_blanks_and_quotes(spark, tmp_path):
    path = tmp_path / "articles.csv"
    # made-up catalogue rows: an empty field, a doubled quote and a comma inside quotes
    path.write_text('article_id,prod_name,detail_desc\n'
                    '0100000001,"Tee ""basic""",\n'
                    '0100000002,,"soft, light"\n', encoding="utf-8")
    rows = sorted(map(tuple, csv_scan(spark, str(path)).collect()))
    assert rows == [("0100000001", 'Tee "basic"', ""), ("0100000002", "", "soft, light")]


def test_publish_and_read_topic_round_trip(spark, tmp_path):
    feed = spark.createDataFrame([("1", None), ("2", "x")], "a string, b string")
    transport = Transport(format="parquet", path=str(tmp_path / "topics"))
    messages = route_feeds({"articles": feed})
    publish(messages, transport)
    publish(messages, transport)
    got = sorted(r["value"] for r in read_topic(spark, "articles_topic", transport).collect())
    assert got == sorted(['{"a":"1","b":""}', '{"a":"2","b":"x"}'] * 2)


def test_each_message_is_parsed_once(spark):
    messages = spark.createDataFrame([('{"a": "1", "b": "2"}',), ("[]",)], "value string")
    for any_case in (False, True):
        fields = message_fields(messages, ["a", "b"], case_insensitive=any_case)
        assert fields._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
        assert [(r["a"], r["b"]) for r in fields.collect()] == [("1", "2"), (None, None)]
