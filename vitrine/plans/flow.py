"""Model jobs: train, tune, evaluate, recommend and the whole resumable flow."""

from __future__ import annotations

import json
import os
import threading
from collections.abc import Callable
from itertools import chain
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas as S
from vitrine.functions.params import canonical_params
from vitrine.operators import features as FE
from vitrine.operators import predictions as PR
from vitrine.operators import retrieval as R
from vitrine.operators import search as SE
from vitrine.operators import towers as TW
from vitrine.operators.ordering import with_position
from vitrine.operators.pipeline import TwoTower, TwoTowerModelStage
from vitrine.plans.interactions import source_key
from vitrine.plans.serving import default_image_encoder
from vitrine.plans.training_data import fitted_features, labelled_rows, training_extract, write_splits
from vitrine.session import is_complete, new_run_dir, save_table

# Hyperparameter grid: every batch size with every learning rate; grid_index
# follows the product order (batch size varies slowest).
BATCH_SIZES = [16384, 4096]
LEARNING_RATES = [0.04, 0.02]
TOP_K = 10
VALIDATION_BATCH = 1024

_MODELS: dict[tuple, TW.TwoTowerModel] = {}
_LOCK = threading.Lock()
_ENCODED: dict[tuple, DataFrame] = {}
_ENCODED_LOCK = threading.Lock()


def params_json(batch_size: int, lr: float) -> str:
    return json.dumps({"BATCH_SIZE": batch_size, "LEARNING_RATE": lr})


def model_key_of(text: str) -> str:
    import hashlib
    return hashlib.md5(canonical_params(text).encode("utf-8")).hexdigest()


def encoded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23 model columns of every labelled row plus its purchase-order key.

    Encoded once per session and folder and stored partitioned by split, so
    training, evaluation and serving scan the stored rows instead of
    repeating the 22 lookup joins.
    """
    key = source_key(spark, data_dir)
    with _ENCODED_LOCK:
        if key not in _ENCODED:
            model = fitted_features(spark, data_dir)
            labelled = labelled_rows(spark, data_dir).withColumn("_order", PR.order_key())
            enc = model.transform(labelled, keep=["_order"])
            path = os.path.join(new_run_dir(spark, "encoded"), "rows")
            _ENCODED[key] = save_table(enc, path, partition_by=["split"]).select(*enc.columns)
        return _ENCODED[key]


def trained_model(spark: SparkSession, data_dir: str, batch_size: int = 16384,
                  lr: float = 0.04) -> TW.TwoTowerModel:
    key = (*source_key(spark, data_dir), batch_size, lr)
    with _LOCK:
        if key not in _MODELS:
            enc = encoded_rows(spark, data_dir)
            estimator = TwoTower(batchSize=batch_size, learningRate=lr).setVocabulary(
                fitted_features(spark, data_dir).vocab)
            _MODELS[key] = estimator.fit(enc.where(F.col("split") == "train")).trained
        return _MODELS[key]


def chosen_model(spark: SparkSession, data_dir: str) -> TW.TwoTowerModel:
    """The best model of the grid, loaded from where training stored it."""
    key = (*source_key(spark, data_dir), "chosen")
    with _LOCK:
        if key not in _MODELS:
            path = train_and_select(spark, data_dir).first()["model_path"]
            _MODELS[key] = TwoTowerModelStage.load(path).trained
        return _MODELS[key]


def two_tower_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the towers on the encoded train split; returns the per-round loss."""
    model = trained_model(spark, data_dir)
    hist = model.settings["loss_history"]
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(hist)], "round int, loss double")


def tower_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate items of the train split encoded into 64-float vectors."""
    model = trained_model(spark, data_dir)
    cands = TW.candidate_items(encoded_rows(spark, data_dir).where(F.col("split") == "train"))
    return TW.tower_embed(model, cands, "item", keep=["article_id"])


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model under its parameter key, reload it and compare item scores."""
    model = trained_model(spark, data_dir)
    key = model_key_of(params_json(16384, 0.04))
    path = os.path.join(new_run_dir(spark, "models"), key)
    TwoTowerModelStage(model).write().overwrite().save(path)
    loaded = TwoTowerModelStage.load(path).trained
    cands = TW.candidate_items(encoded_rows(spark, data_dir).where(F.col("split") == "train"))
    a = TW.tower_embed(model, cands, "item", keep=["article_id"], out_col="before")
    b = TW.tower_embed(loaded, cands, "item", keep=["article_id"], out_col="after")
    same = a.join(b, "article_id").select(
        "article_id", F.lit(key).alias("model_key"), F.lit(path).alias("model_path"),
        (F.col("before") == F.col("after")).alias("identical"))
    return same


def _batch_rank_fn(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")  # an article sent twice counts as in its first row
        u = np.stack(pdf["uvec"].to_numpy()).astype(np.float64)
        items = pdf["article_id"].to_numpy(dtype=np.int64)
        uniq, first = np.unique(items, return_index=True)
        v = np.stack(pdf["ivec"].to_numpy()[first]).astype(np.float64)
        better = R.count_better(items, u, items, v[np.searchsorted(uniq, items)], uniq, v)
        return pd.DataFrame({"pos": pdf["pos"].to_numpy(), "rank": better + 1})
    return run


def in_batch_validate(spark: SparkSession, data_dir: str, model: TW.TwoTowerModel | None = None,
                      k: int = TOP_K, batch_size: int = VALIDATION_BATCH) -> DataFrame:
    """Recall and NDCG at k ranking each valid row's item within its batch of rows."""
    model = model or trained_model(spark, data_dir)
    valid = encoded_rows(spark, data_dir).where(F.col("split") == "valid")
    # An article sent twice gives rows that are equal but for their item features.
    numbered = with_position(valid, [F.col(c).asc() for c in ("_order", *S.ITEM_FEATURES, "avg_price")])
    numbered = numbered.withColumn("batch", F.floor((F.col("pos") - 1) / batch_size))
    users = TW.tower_embed(model, numbered, "user", keep=["pos"], out_col="uvec")
    items = TW.tower_embed(model, numbered, "item", keep=["pos", "batch", "article_id"], out_col="ivec")
    both = items.join(users, "pos")
    ranks = both.groupBy("batch").applyInPandas(_batch_rank_fn(k), "pos long, rank long")
    ranks = save_table(ranks, new_run_dir(spark, "valid-ranks"))  # both metrics read them
    rec, nd = R.recall_at_k(ranks, k), R.ndcg_at_k(ranks, k)
    return rec.join(nd.drop("queries"), "k")


def holdout_evaluate(spark: SparkSession, data_dir: str, model: TW.TwoTowerModel | None = None,
                     k: int = TOP_K) -> DataFrame:
    """Test recall and NDCG at k of the chosen model: each test row's item ranked among test items."""
    model = model or chosen_model(spark, data_dir)
    test = encoded_rows(spark, data_dir).where(F.col("split") == "test")
    # Rows equal in shopper features and target give the same rank: score each
    # such query once and count it as many times as it occurs.
    distinct = test.groupBy(*S.USER_FEATURES, "article_id").agg(F.count(F.lit(1)).alias("_rows"))
    numbered = with_position(distinct, [F.col(c).asc() for c in S.USER_FEATURES + ["article_id"]])
    users = TW.tower_embed(model, numbered, "user", keep=["pos", "article_id", "_rows"], out_col="qvec")
    cands = save_table(TW.tower_embed(model, TW.candidate_items(test), "item", keep=["article_id"], out_col="cvec"),
                       new_run_dir(spark, "test-items"))
    queries = users.join(cands.select(F.col("article_id"), F.col("cvec").alias("tvec")), "article_id", "left")
    queries = queries.select(F.col("pos").alias("qid"), "qvec", F.col("article_id").alias("tid"), "tvec", "_rows")
    ranks = R.target_ranks(queries, cands.select(F.col("article_id").alias("cid"), "cvec"), exclude_self=False,
                           depth=k, keep=["_rows"])
    ranks = save_table(ranks, new_run_dir(spark, "test-ranks"))  # both metrics read them
    rec, nd = R.recall_at_k(ranks, k, weight="_rows"), R.ndcg_at_k(ranks, k, weight="_rows")
    return rec.join(nd.drop("queries"), "k")


def first_test_rows(enc: DataFrame) -> DataFrame:
    """Each shopper's first test row in purchase order (a NULL shopper is one shopper).

    The pick is a ``min`` over a struct led by the order key, so the rows of
    a very active shopper are combined map-side before the shuffle.
    """
    test = enc.where(F.col("split") == "test")
    cols = [c for c in test.columns if c != "_order"]
    first = F.min(F.struct(F.col("_order").alias("_order"), *[F.col(c) for c in cols])).alias("_f")
    picked = test.groupBy(F.col("_order")["customer_id"].alias("_shopper")).agg(first)
    return picked.select("_f.*")


def recommendations(spark: SparkSession, data_dir: str, model: TW.TwoTowerModel,
                    k: int = TOP_K) -> DataFrame:
    """One prediction per shopper: top-k train items for the shopper's first test row.

    Only first rows are encoded and scored, since every later use of the
    predictions keeps one per shopper.  ``user_id`` and ``target`` are the
    row's own customer and article ids; item ids are decoded to text.
    """
    enc = encoded_rows(spark, data_dir)
    vocab = fitted_features(spark, data_dir).vocab
    firsts = with_position(first_test_rows(enc), [F.col("_order").asc()])
    users = TW.tower_embed(model, firsts, "user", keep=["pos"], out_col="vec")
    cands = TW.tower_embed(model, TW.candidate_items(enc.where(F.col("split") == "train")), "item",
                           keep=["article_id"], out_col="vec")
    top = R.topk_retrieve(users.withColumnRenamed("pos", "query_id"),
                          cands.withColumnRenamed("article_id", "item_id"), k)
    top = FE.decode_column(top, vocab, "article_id", "item_id", "item")
    lists = top.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "item", "score"))).alias("_r"))
    lists = lists.select("query_id", F.col("_r.item").alias("items"), F.col("_r.score").alias("scores"))
    rows = firsts.select("pos", "_order", F.col("_order")["customer_id"].alias("user_id"),
                         PR.id_text(F.col("_order")["article_id"]).alias("target"))
    preds = rows.join(lists, rows["pos"] == lists["query_id"], "left")
    return preds.select("_order", "user_id", F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                        "scores", "target")


def batch_recommend(spark: SparkSession, data_dir: str, model: TW.TwoTowerModel | None = None) -> DataFrame:
    """Top-10 train items of the chosen model per shopper, from the shopper's first test row."""
    model = model or chosen_model(spark, data_dir)
    return recommendations(spark, data_dir, model).select("user_id", "items", "target")


def grid_search(spark: SparkSession, data_dir: str, batch_sizes: list[int] | None = None,
                learning_rates: list[float] | None = None, run_dir: str | None = None) -> DataFrame:
    """Train every grid point, store each model and record its validation metrics.

    The points don't depend on each other and are trained side by side, since
    one model keeps few tasks busy.  A model is stored as soon as it is
    trained, so one that fails costs no other.  The metrics are stored beside
    the models.
    """
    run_dir = run_dir or new_run_dir(spark, "grid")
    enc = encoded_rows(spark, data_dir)
    estimator = TwoTower().setVocabulary(fitted_features(spark, data_dir).vocab)
    points = (ParamGridBuilder()
              .addGrid(estimator.batchSize, batch_sizes or BATCH_SIZES)
              .addGrid(estimator.learningRate, learning_rates or LEARNING_RATES)
              .build())
    models = estimator.fitMultiple(enc.where(F.col("split") == "train"), points)

    def next_point(_) -> list[tuple]:
        idx, stage = next(models)
        bs, lr = points[idx][estimator.batchSize], points[idx][estimator.learningRate]
        pj = params_json(bs, lr)
        path = os.path.join(run_dir, "models", model_key_of(pj))
        stage.write().overwrite().save(path)
        model = stage.trained
        m = in_batch_validate(spark, data_dir, model).first()
        rec = float(m["recall"]) if m and m["recall"] is not None else None
        ndcg = float(m["ndcg"]) if m and m["ndcg"] is not None else None
        return [(idx, pj, model_key_of(pj), "recall_at_10", rec, path),
                (idx, pj, model_key_of(pj), "ndcg_at_10", ndcg, path)]

    with ThreadPool(len(points)) as pool:
        rows = sorted(chain.from_iterable(pool.map(inheritable_thread_target(spark)(next_point), points, chunksize=1)),
                      key=lambda row: row[0])
    metrics = spark.createDataFrame(rows, "grid_index int, params_json string, model_key string, "
                                          "metric_name string, metric_value double, model_path string")
    return save_table(metrics, os.path.join(run_dir, "validation_metrics"))


def best_point(metrics: DataFrame) -> DataFrame:
    """The grid point of highest recall at 10; without validation rows, the first one."""
    return (metrics.where(F.col("metric_name") == "recall_at_10")
            .orderBy(F.col("metric_value").desc_nulls_last(), F.col("grid_index").asc()).limit(1))


def train_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the grid, keep its metrics and pick the best point by recall@10."""
    return best_point(grid_search(spark, data_dir))


def logged_predictions(spark: SparkSession, data_dir: str, preds: DataFrame) -> DataFrame:
    """Log rows of ``preds`` (see ``recommendations``) for the shoppers of the first 10 test rows."""
    test = encoded_rows(spark, data_dir).where(F.col("split") == "test").select(
        "_order", F.col("_order")["customer_id"].alias("user_id"))
    sampled = PR.sample_shoppers(test, preds.select("user_id", "items", "target"), 10)
    scores = preds.select(F.col("user_id").alias("_u"), "scores")
    scored = sampled.join(scores, sampled["user_id"].eqNullSafe(F.col("_u")), "left")
    scored = scored.select("row_pos", "user_id", "items", "target", "scores")
    lookup = PR.latest_item_metadata(training_extract(spark, data_dir))
    return PR.prediction_log(scored, lookup)


def recommend_and_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve top-10 items per test row, keep one per shopper, write the prediction log."""
    model = chosen_model(spark, data_dir)
    run = new_run_dir(spark, "recommend")
    served = save_table(recommendations(spark, data_dir, model), os.path.join(run, "predictions"))
    log = logged_predictions(spark, data_dir, served)
    path = os.path.join(run, "prediction_log")
    log.write.mode("overwrite").json(path)
    return spark.read.schema(log.schema).json(path)


def _step(path: str, build) -> DataFrame:
    """Run a flow step unless its stored output is complete; resumable after a failure."""
    spark = SparkSession.getActiveSession()
    if is_complete(spark, path):
        return spark.read.parquet(path)
    return save_table(build(), path)


def recsys_flow_run(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                    image_encoder: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Whole training flow; each step's output is stored so a rerun resumes after the last good step.

    Returns the inspection rows with a vector of each target image.
    ``image_encoder`` maps ``(url)`` to ``(url, vector)``; without one the
    vectors are the stand-ins of ``vitrine.plans.serving``.
    """
    run_dir = run_dir or new_run_dir(spark, "flow")

    def p(name: str) -> str:
        return os.path.join(run_dir, name)

    labelled = _step(p("splits"), lambda: labelled_rows(spark, data_dir))
    write_splits(labelled, p("splits_by_name"))
    metrics = _step(p("grid"), lambda: grid_search(spark, data_dir, run_dir=run_dir))
    model = TwoTowerModelStage.load(best_point(metrics).first()["model_path"]).trained
    _step(p("test_metrics"), lambda: holdout_evaluate(spark, data_dir, model))
    firsts = _step(p("predictions"), lambda: recommendations(spark, data_dir, model))
    if not is_complete(spark, p("prediction_log")):
        logged_predictions(spark, data_dir, firsts).write.mode("overwrite").json(p("prediction_log"))
    lookup = PR.latest_item_metadata(training_extract(spark, data_dir))
    head = _step(p("inspection"), lambda: PR.inspection_head(PR.inspection_pairs(firsts, lookup)))
    encoder = image_encoder or default_image_encoder(spark, data_dir)
    return _step(p("inspection_export"), lambda: SE.embed_images(head, "target_image_url", encoder, "image_vectors"))
