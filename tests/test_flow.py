"""The whole training flow: what it leaves in its run folder."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F
from vitrine.plans import flow
from vitrine.plans.flow import grid_search, recsys_flow_run


def test_flow_logs_predictions_and_encodes_images(spark, small_dir, tmp_path):
    run_dir = os.path.join(str(tmp_path), "run")

    def encoder(urls):
        return urls.select("url", F.array(F.lit(3.0), F.lit(4.0)).alias("vector"))

    rows = recsys_flow_run(spark, small_dir, run_dir, encoder).collect()
    assert rows and all(list(r["image_vectors"]) == pytest.approx([0.6, 0.8]) for r in rows)
    served = {r["user_id"]: r for r in spark.read.parquet(os.path.join(run_dir, "predictions")).collect()}
    log = spark.read.json(os.path.join(run_dir, "prediction_log")).collect()
    assert {r["row_pos"] for r in log} == set(range(1, 11))
    for r in log:
        shopper = served[r["user_id"]]
        assert r["product_id"] == shopper["items"][r["pos"] - 1]
        assert r["score"] == pytest.approx(shopper["scores"][r["pos"] - 1])


def test_served_predictions_are_computed_once(spark, small_dir, monkeypatch):
    served = spark.sparkContext.accumulator(0)
    firsts = flow.first_test_rows(flow.encoded_rows(spark, small_dir))
    # Made-up predictions of one article each.
    preds = firsts.select("_order", F.col("_order")["customer_id"].alias("user_id"), F.array(F.lit("1")).alias("items"),
                          F.array(F.lit(0.5)).alias("scores"), F.lit("1").alias("target"))

    def counted(batches):
        for batch in batches:
            served.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(flow, "chosen_model", lambda *_: None)
    monkeypatch.setattr(flow, "recommendations", lambda *_: preds.mapInArrow(counted, preds.schema))
    assert flow.recommend_and_log(spark, small_dir).count() == 10
    assert served.value == preds.count() > 10
