"""Prediction, logging, inspection and search jobs.

Without a trained model these jobs use a popularity stand-in (the ten
articles with most train rows for every test row) and the ``embeddings``
table as stand-in text and image vectors, so every downstream table can be
built and checked.  ``vitrine.plans.flow`` runs the same operators on a
trained model's predictions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.catalogue import current_tables, publish
from vitrine.functions.scalars import image_tag as tag, normalize_query
from vitrine.operators import predictions as PR
from vitrine.operators import runs as RU
from vitrine.operators import search as SE
from vitrine.plans.training_data import labelled_rows, training_extract
from vitrine.session import new_run_dir, read_table, save_table


INSPECTION_ROWS = ("run_id string, pos int, user_id string, target_item string, predicted_item string, "
                   "target_image_url string, predicted_image_url string, product_type string")


def _stand_in(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    labelled = labelled_rows(spark, data_dir)
    preds = PR.popularity_predictions(labelled)
    firsts = PR.first_prediction_per_user(preds)
    return labelled, preds, firsts


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.latest_item_metadata(training_extract(spark, data_dir))


def first_prediction_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prediction per shopper from the shopper's first test row."""
    _, _, firsts = _stand_in(spark, data_dir)
    return firsts.select("user_id", "items", "target")


def latest_item_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item lookup: the last interaction row per article (group and image URL)."""
    return _lookup(spark, data_dir)


def label_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each predicted item of each shopper with its product group."""
    _, _, firsts = _stand_in(spark, data_dir)
    return PR.label_predictions(firsts, _lookup(spark, data_dir))


def sample_shoppers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Predictions of the shoppers of the first n test rows."""
    _, preds, firsts = _stand_in(spark, data_dir)
    return PR.sample_shoppers(preds, firsts, n)


def prediction_log(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Prediction log rows (shopper, product, type, score), also written as JSON lines."""
    _, preds, firsts = _stand_in(spark, data_dir)
    log = PR.prediction_log(PR.sample_shoppers(preds, firsts, n), _lookup(spark, data_dir))
    path = os.path.join(new_run_dir(spark, "prediction-log"), "log")
    log.write.mode("overwrite").json(path)
    return spark.read.schema(log.schema).json(path)


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows, predicted rows and distinct shoppers of the prediction set."""
    labelled, preds, _ = _stand_in(spark, data_dir)
    return PR.prediction_coverage(labelled, preds)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, firsts = _stand_in(spark, data_dir)
    return PR.inspection_pairs(firsts, _lookup(spark, data_dir))


def inspection_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target and top prediction per shopper with image URLs and the target's group."""
    return _pairs(spark, data_dir).select(*PR.INSPECTION_COLUMNS)


def ranked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked item lists flattened to (shopper, position, item)."""
    _, _, firsts = _stand_in(spark, data_dir)
    return PR.ranked_items(firsts)


def require_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection pairs that have both image URLs."""
    return PR.require_images(_pairs(spark, data_dir)).select(*PR.INSPECTION_COLUMNS)


def inspection_head(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first 100 inspection pairs with images."""
    return PR.inspection_head(_pairs(spark, data_dir), n)


def product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product types offered by the inspector's filter."""
    return SE.product_types(inspection_head(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    req = read_table(spark, data_dir, "search_requests")
    return req.select("request_id", "product_type",
                      normalize_query(F.col("query_text")).alias("query_norm"))


def product_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection rows kept by each search request's product-type filter."""
    kept = SE.filter_product_type(_requests(spark, data_dir), inspection_head(spark, data_dir))
    return kept.select("request_id", "pos", "user_id")


def _stand_in_vectors(spark: SparkSession, data_dir: str):
    lookup = SE.stand_in_lookup(read_table(spark, data_dir, "embeddings"))
    n = read_table(spark, data_dir, "embeddings").count()
    return lookup, n


def _text_vectors(requests: DataFrame, lookup: DataFrame, n: int) -> DataFrame:
    slot = F.pmod(SE.code_point_sum(F.col("query_norm")), F.lit(n))
    keyed = requests.select("request_id", slot.alias("slot"))
    return keyed.join(lookup, "slot", "left").select("request_id", F.col("vector").alias("text_vector"))


def _image_vectors(items: DataFrame, lookup: DataFrame, n: int) -> DataFrame:
    keyed = items.select("target_item", F.pmod(F.col("target_item").try_cast("long"), F.lit(n)).alias("slot"))
    return keyed.join(lookup, "slot", "left").select("target_item", F.col("vector").alias("image_vector"))


def similarity_search(spark: SparkSession, data_dir: str, head: DataFrame | None = None) -> DataFrame:
    """Each request's kept inspection rows ranked by query-text to target-image similarity."""
    head = head if head is not None else inspection_head(spark, data_dir)
    requests = _requests(spark, data_dir)
    kept = SE.filter_product_type(requests, head)
    lookup, n = _stand_in_vectors(spark, data_dir)
    texts = _text_vectors(requests, lookup, n)
    images = _image_vectors(head.select("target_item").distinct(), lookup, n)
    ranked = SE.similarity_rank(kept, texts, images)
    return ranked.select("request_id", "rank", "pos", "user_id", "score")


def run_outputs(run_id: str) -> str:
    """Name of the collection that holds what run ``run_id`` stored."""
    return f"outputs of run {run_id}"


def store_inspection(spark: SparkSession, rows: DataFrame, run_id: str) -> DataFrame:
    """Store inspection rows as the output of ``run_id``, in place of any earlier ones."""
    path = os.path.join(new_run_dir(spark, "run-outputs"), "inspection")
    stored = save_table(rows, path)
    publish(spark, {run_outputs(run_id): {"inspection": path}})
    return stored


def latest_run_scan(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """The inspection rows that the latest successful run in ``runs`` stored, with its ``run_id``.

    Without a successful run there are none, and likewise if that run has
    stored nothing: an older run's rows never take their place.
    """
    latest = RU.latest_run_pick(runs).first()
    path = latest and current_tables(spark, run_outputs(latest["run_id"])).get("inspection")
    if not path:
        return spark.createDataFrame([], INSPECTION_ROWS)
    return spark.read.parquet(path).select(F.lit(latest["run_id"]).alias("run_id"), "pos", *PR.INSPECTION_COLUMNS)


def inspector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole inspector job: the latest run's inspection rows, filtered, ranked, tagged.

    The run's rows are exported first, as its flow does, and then loaded
    like in any later session.
    """
    runs = read_table(spark, data_dir, "model_runs")
    latest = RU.latest_run_pick(runs).first()
    if latest is not None:
        store_inspection(spark, inspection_head(spark, data_dir), latest["run_id"])
    head = latest_run_scan(spark, runs).drop("run_id")
    ranked = similarity_search(spark, data_dir, head)
    rows = head.select("pos", "target_item", "predicted_item", "product_type",
                       tag(F.col("target_image_url")).alias("target_image"),
                       tag(F.col("predicted_image_url")).alias("predicted_image"))
    out = ranked.join(rows, "pos")
    return out.select("request_id", "rank", "score", "target_item", "predicted_item",
                      "product_type", "target_image", "predicted_image")


def stand_in_text_encoder(lookup: DataFrame, n: int):
    """Text encoder stand-in: the embedding at (code-point sum mod N)."""
    def encode(normed: DataFrame) -> DataFrame:
        return _text_vectors(normed, lookup, n).withColumnRenamed("text_vector", "vector")
    return encode


def stand_in_image_encoder(lookup: DataFrame, n: int):
    """Image fetch-and-encode stand-in: the id in ``.../<id>.jpg`` picks an embedding.

    A URL without such an id is a failed fetch and gets a NULL vector.
    """
    def encode(urls: DataFrame) -> DataFrame:
        item = F.regexp_extract(F.col("url"), r"([0-9]+)\.jpg$", 1)
        slot = F.when(item != "", F.pmod(item.try_cast("long"), F.lit(n)))
        keyed = urls.select("url", slot.alias("slot"))
        return keyed.join(lookup, "slot", "left").select("url", "vector")
    return encode


def default_image_encoder(spark: SparkSession, data_dir: str):
    """The stand-in image encoder over the ``embeddings`` table of ``data_dir``."""
    return stand_in_image_encoder(*_stand_in_vectors(spark, data_dir))


def embed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised search queries encoded to unit vectors."""
    lookup, n = _stand_in_vectors(spark, data_dir)
    req = read_table(spark, data_dir, "search_requests")
    return SE.embed_texts(req, stand_in_text_encoder(lookup, n))


def embed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target images of the inspection rows encoded to unit vectors (NULL on failure)."""
    lookup, n = _stand_in_vectors(spark, data_dir)
    head = inspection_head(spark, data_dir)
    return SE.embed_images(head, "target_image_url", stand_in_image_encoder(lookup, n))


def inspection_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inspection table with target image vectors, saved under the latest run."""
    lookup, n = _stand_in_vectors(spark, data_dir)
    head = inspection_head(spark, data_dir)
    table = SE.embed_images(head, "target_image_url", stand_in_image_encoder(lookup, n),
                            out_col="image_vectors")
    latest = RU.latest_run_pick(read_table(spark, data_dir, "model_runs")).first()
    run_id = latest["run_id"] if latest is not None else "unnamed-run"
    stored = store_inspection(spark, table.select("pos", *PR.INSPECTION_COLUMNS, "image_vectors"), run_id)
    return stored.select(*PR.INSPECTION_COLUMNS, "image_vectors")
