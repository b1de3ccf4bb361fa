"""Exact lateness and weekly rankings on small made-up purchases."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import rows_of
from vitrine.operators.interactions import expand_transactions
from vitrine.sources.topics import MESSAGE_KEY, Transport, publish
from vitrine.streaming import lateness, stages, trending

DAY = dt.date(2020, 1, 6)
TYPED = "t_dat date, article_id int"


def test_latest_day_is_exact_for_any_chunks(spark):
    rng = random.Random(2)
    rows = [(offset, None if rng.random() < 0.1 else DAY + dt.timedelta(days=rng.randrange(60)))
            for offset in rng.sample(range(500), 200)]
    want = {offset: max((d for o, d in rows if o < offset and d), default=None) for offset, _ in rows}
    purchases = spark.createDataFrame(rows, "msg_offset long, t_dat date").repartition(3)
    for chunk in (1, 37, 1000):
        got = lateness.with_latest_day(purchases, chunk=chunk).collect()
        assert {r["msg_offset"]: r["latest_day"] for r in got} == want
    late = DAY + dt.timedelta(days=90)
    assert {r["latest_day"] for r in lateness.with_latest_day(purchases, late).collect()} == {late}


def _trend(spark, folder, rows, checkpoint="checkpoint"):
    spark.createDataFrame(rows, TYPED).coalesce(1).write.mode("append").parquet(os.path.join(folder, "in"))
    articles = spark.createDataFrame([(a,) for a in (1, 2, 3, 3, None)], "article_id int")
    purchases = spark.readStream.schema(TYPED).parquet(os.path.join(folder, "in"))
    query = trending.start_trending(spark, purchases, articles, os.path.join(folder, "store"),
                                    os.path.join(folder, checkpoint), k=2)
    query.awaitTermination()
    return {(r["week_start"], r["rank"]): (r["article_id"], r["purchases"])
            for r in trending.read_trending(spark, os.path.join(folder, "store")).collect()}


def test_late_purchase_changes_only_its_own_week(spark, tmp_path):
    week = dt.timedelta(days=7)
    first = _trend(spark, str(tmp_path), [(DAY, 1), (DAY + week, 2), (DAY + 2 * week - dt.timedelta(days=1), 2),
                                          (DAY, 9), (None, 1), (DAY, None)])
    assert first == {(DAY, 1): (1, 1), (DAY + week, 1): (2, 2)}
    later = _trend(spark, str(tmp_path), [(DAY, 3), (DAY, 3), (DAY, 2)])
    assert later == {(DAY, 1): (3, 2), (DAY, 2): (1, 1), (DAY + week, 1): (2, 2)}
    versions = spark.read.parquet(os.path.join(tmp_path, "store", "ranking"))
    assert versions.where(F.col("batch_id") == 1).select("week_start").distinct().count() == 1


def test_retried_batch_changes_nothing(spark, tmp_path):
    rows = [(DAY, 1), (DAY, 1), (DAY, 2)]
    want = _trend(spark, str(tmp_path), rows)
    again = _trend(spark, str(tmp_path), [], "forgotten")  # without its checkpoint the stream repeats batch 0
    assert again == want == {(DAY, 1): (1, 2), (DAY, 2): (2, 1)}


def _expand(spark, folder, rows, checkpoint="checkpoint"):
    landing, store = f"{folder}/landing", f"{folder}/store"
    schema = "article_id int, customer_id string, t_dat date, price decimal(38,20), sales_channel_id int"
    made_up = [(a, c, t and dt.date.fromisoformat(t), Decimal(p), 1) for a, c, t, p in rows]
    spark.createDataFrame(made_up, schema).coalesce(1).write.mode("append").parquet(landing)
    purchases = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    stages.start_expand(spark, purchases, store, f"{folder}/{checkpoint}").awaitTermination()
    expected = expand_transactions(spark.read.schema(schema).parquet(landing))
    return rows_of(stages.read_expanded(spark, store).collect()), rows_of(expected.collect())


def test_expansion_grows_by_what_late_purchases_bring(spark, tmp_path):
    """Late days, repeated keys and NULL parts, each also in a later batch than its pair."""
    for batch in ([(1, "a", "2020-01-05", "0.1"), (1, "a", "2020-01-05", "0.2"), (None, "a", "2020-01-01", "0.3")],
                  [(1, "a", "2020-01-02", "0.4"), (1, "a", "2020-01-09", "0.5"), (None, "a", "2020-01-01", "0.6")],
                  [(1, "a", "2020-01-05", "0.7"), (2, "b", "2020-01-01", "0.8"), (1, "a", None, "0.9")]):
        got, expected = _expand(spark, str(tmp_path), batch)
        assert got == expected
    assert not list(tmp_path.glob("checkpoint*/state/*"))  # no purchase is held in a state store besides


def test_finished_expansion_is_not_written_again(spark, tmp_path):
    got, _ = _expand(spark, str(tmp_path), [(1, "a", "2020-01-05", "0.1")])
    files = sorted(tmp_path.glob("store/expanded/*/*.parquet"))
    again, _ = _expand(spark, str(tmp_path), [], "forgotten")  # without its checkpoint the stream repeats batch 0
    assert again == got and set(files) <= set(tmp_path.glob("store/expanded/*/*.parquet"))


def test_topic_offsets_repeat_across_partitions(spark, tmp_path):
    message = '{"t_dat": "2020-01-06", "article_id": "%s", "customer_id": "c", "price": "1", "sales_channel_id": "1"}'
    rows = [("topic", part, offset, None, message % article)
            for part, offset, article in [(0, 0, 5), (1, 0, 5), (1, 1, "x"), (1, 0, 5)]]
    transport = Transport("parquet", os.path.join(tmp_path, "topic"))
    out = os.path.join(tmp_path, "out")
    for _ in range(2):  # the second run finds every message again
        publish(spark.createDataFrame(
            rows, "topic string, topic_partition int, partition_offset long, ingest_ts timestamp, value string"), transport)
        stages.start_topic_ingest(spark, "topic", transport, out, os.path.join(tmp_path, "checkpoint")).awaitTermination()
    table, rejects = stages.read_ingested(spark, out, MESSAGE_KEY)
    assert sorted(tuple(r) for r in table.select(*MESSAGE_KEY, "article_id").collect()) == [(0, 0, 5), (1, 0, 5)]
    assert [(r["topic_partition"], r["partition_offset"], r["raw"]) for r in rejects.collect()] == [(1, 1, message % "x")]


def test_one_large_file_is_decoded_by_several_tasks(spark, tmp_path, monkeypatch):
    message = '{"t_dat": "2020-01-06", "article_id": "%d", "customer_id": "c", "price": "1", "sales_channel_id": "1"}'
    source, store = os.path.join(tmp_path, "in"), os.path.join(tmp_path, "store")
    spark.createDataFrame([(i, 0, None, message % i) for i in range(50)], stages.MESSAGE_SCHEMA).coalesce(
        1).write.parquet(source)
    tasks, fields = [], lateness.D.message_fields

    def counted(messages, *args, **kwargs):
        tasks.append(messages.select(F.spark_partition_id()).distinct().count())
        return fields(messages, *args, **kwargs)

    monkeypatch.setattr(lateness.D, "message_fields", counted)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would join partitions as small as these
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        lateness.start_bounded_keys(spark, stages.read_messages(spark, source), store,
                                    os.path.join(tmp_path, "checkpoint")).awaitTermination()
    finally:
        spark.conf.set(merging, before)
    assert min(tasks) > 1 and lateness.read_admitted(spark, store).count() == 50
