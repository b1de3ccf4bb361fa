"""Serving-side tables: one prediction per shopper, labels, logs, inspection rows.

A *prediction set* has one row per test row: the row's purchase-order key
(``_order``, a NULLs-last struct), ``user_id`` (the shopper), ``items`` (the
ranked article ids as text) and ``target`` (the row's own article id).  The
popularity ranking below is a stand-in producer of such a set; the model
produces the same shape.  All per-shopper picks are aggregates over structs,
so a very active shopper is combined map-side rather than gathered into one
window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine import schemas as S
from vitrine.operators.ordering import first_rows


def order_key(cols: list[str] | None = None, prefix: str = "") -> Column:
    """Struct that sorts ascending like the given columns with NULLs last."""
    cols = cols or S.PURCHASE_ORDER
    fields = []
    for c in cols:
        fields += [F.col(f"{prefix}{c}").isNull().alias(f"{c}_null"), F.col(f"{prefix}{c}").alias(c)]
    return F.struct(*fields)


def id_text(c: Column) -> Column:
    """Article id as plain decimal text."""
    return c.cast("string")


def popular_items(labelled: DataFrame, k: int = 10) -> list[str]:
    """The k articles with most train rows (ties: smaller id), as text.

    The list is a bounded top-k report, so it is brought to the driver.
    """
    counts = (labelled.where((F.col("split") == "train") & F.col("article_id").isNotNull())
              .groupBy("article_id").count())
    top = counts.orderBy(F.col("count").desc(), F.col("article_id").asc()).limit(k).collect()
    return [str(r["article_id"]) for r in top]


def popularity_predictions(labelled: DataFrame, k: int = 10) -> DataFrame:
    """Stand-in prediction set: every test row gets the k most popular articles."""
    items = popular_items(labelled, k)
    test = labelled.where(F.col("split") == "test")
    return test.select(order_key().alias("_order"), F.col("customer_id").alias("user_id"),
                       F.array(*[F.lit(i) for i in items]).cast("array<string>").alias("items"),
                       id_text(F.col("article_id")).alias("target"))


def first_prediction_per_user(preds: DataFrame) -> DataFrame:
    """Per shopper (NULL is one shopper), items and target of the first test row."""
    first = F.min(F.struct(F.col("_order").alias("o"), F.col("items").alias("items"),
                           F.col("target").alias("target"))).alias("_f")
    picked = preds.groupBy("user_id").agg(first)
    return picked.select("user_id", F.col("_f.items").alias("items"),
                         F.col("_f.target").alias("target"), F.col("_f.o").alias("_order"))


def latest_item_metadata(extract: DataFrame) -> DataFrame:
    """Last row per article in purchase order (ties: group, URL), NULL-dated rows last."""
    key = order_key(S.PURCHASE_ORDER + ["product_group_name", "s3_url"])
    last = F.max(key).alias("_k")
    picked = extract.where(F.col("article_id").isNotNull()).groupBy("article_id").agg(last)
    return picked.select(id_text(F.col("article_id")).alias("article_id"),
                         F.col("_k.product_group_name").alias("product_group_name"),
                         F.col("_k.s3_url").alias("s3_url"))


def ranked_items(firsts: DataFrame) -> DataFrame:
    """One row per shopper and list position (1 is the top item)."""
    return firsts.select("user_id", F.posexplode("items").alias("_p", "item")).select(
        "user_id", (F.col("_p") + 1).cast("int").alias("pos"), "item")


def label_items(ranked: DataFrame, lookup: DataFrame, item_col: str = "item") -> DataFrame:
    """Add ``product_type``: the item's group, ``NO_GROUP`` only for unknown items."""
    lk = lookup.select(F.col("article_id").alias("_aid"), F.col("product_group_name").alias("_pg"),
                       F.lit(True).alias("_known"))
    joined = ranked.join(lk, F.col(item_col) == F.col("_aid"), "left")
    ptype = F.when(F.col("_known"), F.col("_pg")).otherwise(F.lit("NO_GROUP"))
    return joined.withColumn("product_type", ptype).drop("_aid", "_pg", "_known")


def label_predictions(firsts: DataFrame, lookup: DataFrame) -> DataFrame:
    labelled = label_items(ranked_items(firsts), lookup)
    return labelled.select("user_id", "pos", F.col("item").alias("product_id"), "product_type")


def sample_shoppers(preds: DataFrame, firsts: DataFrame, n: int = 10) -> DataFrame:
    """Predictions for the shoppers of the first ``n`` test rows, one row per taken row."""
    head = first_rows(preds.select("_order", "user_id"), [F.col("_order").asc()], n, "row_pos")
    f = firsts.select(F.col("user_id").alias("_u"), "items", "target")
    joined = head.join(f, head["user_id"].eqNullSafe(f["_u"]), "inner")
    return joined.select("row_pos", "user_id", "items", "target")


def prediction_log(sampled: DataFrame, lookup: DataFrame) -> DataFrame:
    """One log row per sampled row and predicted item, with group and score."""
    extra = ["scores"] if "scores" in sampled.columns else []
    exploded = sampled.select("row_pos", "user_id", *extra,
                              F.posexplode("items").alias("_p", "product_id"))
    exploded = exploded.withColumn("pos", (F.col("_p") + 1).cast("int"))
    if "scores" in sampled.columns:
        exploded = exploded.withColumn("score", F.col("scores")[F.col("_p")].cast("double"))
    else:
        exploded = exploded.withColumn("score", F.lit(1.0))
    labelled = label_items(exploded, lookup, "product_id")
    return labelled.select("row_pos", "pos", "user_id", "product_id", "product_type", "score")


def prediction_coverage(labelled: DataFrame, preds: DataFrame) -> DataFrame:
    """Test rows, predicted rows and distinct shoppers (NULL counts as one)."""
    test = labelled.where(F.col("split") == "test")
    t = test.agg(F.count(F.lit(1)).alias("test_rows"),
                 (F.count_distinct("customer_id")
                  + F.max(F.col("customer_id").isNull().cast("int"))).alias("shoppers"))
    p = preds.agg(F.count(F.lit(1)).alias("predicted_rows"))
    row_t, row_p = t.first(), p.first()
    spark = labelled.sparkSession
    test_rows, preds_n = int(row_t["test_rows"]), int(row_p["predicted_rows"])
    shoppers = int(row_t["shoppers"] or 0)
    return spark.createDataFrame(
        [(test_rows, preds_n, shoppers, preds_n == test_rows)],
        "test_rows bigint, predicted_rows bigint, shoppers bigint, complete boolean")


def inspection_pairs(firsts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Target and top prediction per shopper with both image URLs and the target's group."""
    t = lookup.select(F.col("article_id").alias("_t"), F.col("s3_url").alias("target_image_url"),
                      F.col("product_group_name").alias("product_type"))
    p = lookup.select(F.col("article_id").alias("_p"), F.col("s3_url").alias("predicted_image_url"))
    base = firsts.select("user_id", F.col("target").alias("target_item"),
                         F.try_element_at("items", F.lit(1)).alias("predicted_item"), "_order")
    joined = (base.join(t, F.col("target_item") == F.col("_t"), "left")
              .join(p, F.col("predicted_item") == F.col("_p"), "left"))
    return joined.select("user_id", "target_item", "predicted_item", "target_image_url",
                         "predicted_image_url", "product_type", "_order")


def require_images(pairs: DataFrame) -> DataFrame:
    """Pairs whose target and predicted URLs are both present and non-empty."""
    def ok(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    return pairs.where(ok("target_image_url") & ok("predicted_image_url"))


INSPECTION_COLUMNS = ["user_id", "target_item", "predicted_item", "target_image_url",
                      "predicted_image_url", "product_type"]


def inspection_head(pairs: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` pairs with images by each shopper's first test row, then user_id."""
    rows = require_images(pairs)
    order = [F.col("_order").asc(), F.col("user_id").asc_nulls_last()]
    head = first_rows(rows, order, n)
    return head.select("pos", *INSPECTION_COLUMNS)
