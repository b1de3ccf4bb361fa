"""Training data and feature jobs over the filtered interaction table."""

from __future__ import annotations

import os
import threading

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas as S
from vitrine.functions.scalars import age_bucket, date_to_utc as to_utc
from vitrine.operators import features as FE
from vitrine.operators import splits as SP
from vitrine.operators.pipeline import FeatureWorkflow
from vitrine.plans.interactions import prepared, source_key
from vitrine.session import new_run_dir, save_table, write_folders

_FITTED: dict[tuple, FE.FeatureModel] = {}
_LOCK = threading.Lock()


def labelled_rows(spark: SparkSession, data_dir: str, zone: str = "UTC",
                  train_end: str = "2018-09-28", valid_end: str = "2018-09-29") -> DataFrame:
    """Training extract of the filtered table, labelled by split."""
    extract = SP.training_extract(prepared(spark, data_dir)["filtered"], zone)
    return SP.temporal_split(extract, train_end, valid_end)


def fitted_features(spark: SparkSession, data_dir: str, fit_on: str = "all") -> FE.FeatureModel:
    """Feature state fitted once per session, folder and ``fit_on``; stored and reloaded."""
    key = (*source_key(spark, data_dir), fit_on)
    with _LOCK:
        if key not in _FITTED:
            model = FE.FeatureModel.fit(labelled_rows(spark, data_dir), fit_on)
            path = os.path.join(new_run_dir(spark, "features"), "state")
            model.save(path)
            _FITTED[key] = FE.FeatureModel.load(spark, path)
        return _FITTED[key]


def training_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered interactions as 24 lower-case columns, the day as UTC midnight."""
    return SP.training_extract(prepared(spark, data_dir)["filtered"])


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows labelled train / valid / test by purchase time."""
    return labelled_rows(spark, data_dir)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split, all three splits shown."""
    return SP.split_counts(labelled_rows(spark, data_dir))


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three splits put back together by column name."""
    parts = SP.split_frames(labelled_rows(spark, data_dir))
    return SP.union_splits(*parts.values())


def write_splits(labelled: DataFrame, path: str) -> None:
    """Store labelled rows with one folder per split."""
    write_folders(labelled, path, "split")


def scan_split(spark: SparkSession, path: str, split: str, schema) -> DataFrame:
    """Read one split back; the partition filter prunes the other folders."""
    return spark.read.schema(schema).parquet(path).where(F.col("split") == split)


def split_write_scan(spark: SparkSession, data_dir: str, split: str = "valid") -> DataFrame:
    """Write the labelled splits partitioned by split and read back one of them."""
    labelled = labelled_rows(spark, data_dir)
    path = os.path.join(new_run_dir(spark, "splits"), "raw")
    write_splits(labelled, path)
    return scan_split(spark, path, split, labelled.schema).select(*labelled.columns)


def dataset_prepare(spark: SparkSession, data_dir: str, zone: str = "UTC",
                    train_end: str = "2018-09-28", valid_end: str = "2018-09-29") -> DataFrame:
    """Extract, validate boundaries, split by time and store the three splits."""
    SP.check_boundaries(train_end, valid_end)
    labelled = labelled_rows(spark, data_dir, zone, train_end, valid_end)
    path = os.path.join(new_run_dir(spark, "dataset"), "raw")
    write_splits(labelled, path)
    stored = spark.read.schema(labelled.schema).parquet(path).select(*labelled.columns)
    return stored


def date_to_utc(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Each distinct purchase day with the UTC time of its local midnight in ``zone``."""
    tx = prepared(spark, data_dir)["transactions"]
    days = tx.select("t_dat").where(F.col("t_dat").isNotNull()).distinct()
    return days.select("t_dat", to_utc(F.col("t_dat"), zone).alias("utc_midnight"))


def age_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ages bucketed on 0, 5, ..., 95 after filling a missing age with 0."""
    customers = prepared(spark, data_dir)["customers"]
    return customers.select("customer_id", "age", age_bucket(F.col("age")).alias("age_bucket"))


def purchase_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase month and year of each training row."""
    ex = training_extract(spark, data_dir)
    return ex.select("customer_id", "t_dat", F.month("t_dat").alias("purchase_month"),
                     F.year("t_dat").alias("purchase_year"))


def categorify_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the 22 categorical features, fitted on all splits."""
    return fitted_features(spark, data_dir).vocab


def categorify_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 categorical values of each row replaced by their ids."""
    model = fitted_features(spark, data_dir)
    rows = FE.with_context_features(labelled_rows(spark, data_dir))
    return FE.categorify_apply(rows, model.vocab, keep=["split"])


def item_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean purchase price per article over all splits."""
    return FE.item_mean_price(labelled_rows(spark, data_dir))


def standardized_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored article mean price (``avg_price``), moments over rows."""
    return fitted_features(spark, data_dir).prices


def feature_frame(spark: SparkSession, data_dir: str, fit_on: str = "all",
                  keep: list[str] | None = None) -> DataFrame:
    return fitted_features(spark, data_dir, fit_on).transform(labelled_rows(spark, data_dir), keep)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine encoded user-tower columns of each row, tagged 'user'."""
    return feature_frame(spark, data_dir).select(*S.USER_FEATURES, "split")


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 encoded article columns and ``avg_price`` of each row, tagged 'item'."""
    return feature_frame(spark, data_dir).select(*S.ITEM_FEATURES, "avg_price", "split")


def feature_workflow(spark: SparkSession, data_dir: str, fit_on: str = "all") -> DataFrame:
    """Whole feature job: fit, store state, encode every split and store both forms."""
    labelled = labelled_rows(spark, data_dir)
    run = new_run_dir(spark, "feature-workflow")
    fitted = Pipeline(stages=[FeatureWorkflow(fitOn=fit_on)]).fit(labelled)
    fitted.write().overwrite().save(os.path.join(run, "state"))
    model = PipelineModel.load(os.path.join(run, "state"))
    write_splits(labelled, os.path.join(run, "raw"))
    encoded = model.transform(labelled)
    stored = save_table(encoded, os.path.join(run, "encoded"), partition_by=["split"])
    return FE.tagged(stored.select(*S.MODEL_COLUMNS), FE.role_tags())


def feature_workflow_train_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature job fitted on the train split only, so valid and test values
    unseen in training encode as 0 and prices carry no later information."""
    return feature_workflow(spark, data_dir, fit_on="train")


def vocabulary_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vocabulary one folder per feature and read it back unchanged."""
    vocab = fitted_features(spark, data_dir).vocab
    path = os.path.join(new_run_dir(spark, "vocabulary"), "vocab")
    FE.write_vocabulary(vocab, path)
    return FE.read_vocabulary(spark, path)


def tower_columns(spark: SparkSession, data_dir: str, tag: str = S.USER_TAG) -> DataFrame:
    """The user-tower (or item-tower) columns of the encoded rows, chosen by tag."""
    return FE.select_by_tag(feature_frame(spark, data_dir), tag)


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded shopper and article ids mapped back to their string ids."""
    vocab = fitted_features(spark, data_dir).vocab
    enc = categorify_apply(spark, data_dir).select("customer_id", "article_id", "split")
    dec = FE.decode_column(enc, vocab, "customer_id", "customer_id", "user_id")
    dec = FE.decode_column(dec, vocab, "article_id", "article_id", "target")
    return dec.select("user_id", "target", "split")
