"""Feature engineering: categorical vocabularies, age buckets, item price.

Vocabulary rule: per feature, every non-NULL value gets an id 1..n by row
count descending, then by value ascending in the column's own type (numbers
numerically, strings by code point).  Id 0 is NULL or unseen.  Ids are
assigned with a global range-partitioned numbering (``with_position``) and a
per-feature offset, so no feature's values are ranked inside a single task.

The fitted state (vocabularies and per-article prices) stays in DataFrames
and is stored as Parquet; nothing is collected except the two moments of the
price standardisation.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine import schemas as S
from vitrine.functions.scalars import age_bucket, purchase_month, purchase_year
from vitrine.operators.ordering import with_position

STRING_FEATURES = {"customer_id", "club_member_status", "fashion_news_frequency", "postal_code",
                   "product_group_name", "index_code"}


def with_context_features(rows: DataFrame) -> DataFrame:
    """Add the age bucket (as ``age``), ``purchase_month`` and ``purchase_year``."""
    return (rows.withColumn("age_raw", F.col("age"))
            .withColumn("age", age_bucket(F.col("age")))
            .withColumn("purchase_month", purchase_month(F.col("t_dat")))
            .withColumn("purchase_year", purchase_year(F.col("t_dat"))))


def value_text(c: Column) -> Column:
    """Text form of a categorical value: plain decimal integers, ``1.0`` doubles."""
    return c.cast("string")


def _numeric_key(name: str, c: Column) -> Column:
    if name in STRING_FEATURES:
        return F.lit(None).cast("double")
    return c.cast("double")


def _string_key(name: str, c: Column) -> Column:
    if name in STRING_FEATURES:
        return c.cast("string")
    return F.lit(None).cast("string")


def categorify_fit(rows: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Vocabulary ``(feature, value, id, count)`` of the categorical features.

    ``rows`` must already hold the context features (see
    ``with_context_features``).
    """
    features = features or S.CATEGORICAL_FEATURES
    cells = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), value_text(F.col(f)).alias("value"),
                 _numeric_key(f, F.col(f)).alias("num"), _string_key(f, F.col(f)).alias("str"))
        for f in features])).alias("cell")
    long = rows.select(cells).select("cell.*").where(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value", "num", "str").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("feature").asc(), F.col("count").desc(), F.col("num").asc_nulls_last(),
             F.col("str").asc_nulls_last()]
    numbered = with_position(counts, order)
    starts = numbered.groupBy("feature").agg(F.min("pos").alias("_start"))
    ids = numbered.join(F.broadcast(starts), "feature")
    return ids.select("feature", "value", (F.col("pos") - F.col("_start") + 1).alias("id"),
                      F.col("count").cast("bigint").alias("count"))


def combination_key(values: list[Column], name: str) -> list[Column]:
    """Two numbers, 128 bits in all, that stand for a combination of values, NULLs included.

    The hash passes over NULLs, so it is told where they are.
    """
    marked = [*[v.isNull() for v in values], *values]
    return [F.xxhash64(F.lit(seed), *marked).alias(f"{name}_{seed}") for seed in (0, 1)]


def encoded_combinations(rows: DataFrame, vocab: DataFrame, features: list[str]) -> DataFrame:
    """Each different combination of the features' values (``_raw_*``) with its ids (``_id_*``)."""
    out = rows.select(*[F.col(f).alias(f"_raw_{f}") for f in features]).distinct()
    for f in features:
        v = (vocab.where(F.col("feature") == f)
             .select(F.col("value").alias(f"_v_{f}"), F.col("id").alias(f"_id_{f}")))
        out = out.join(v, value_text(F.col(f"_raw_{f}")) == F.col(f"_v_{f}"), "left").drop(f"_v_{f}")
    return out


def categorify_apply(rows: DataFrame, vocab: DataFrame, features: list[str] | None = None,
                     keep: list[str] | None = None, prices: DataFrame | None = None) -> DataFrame:
    """Replace each feature value by its id (0 for NULL or unseen).

    Shoppers, articles and purchase months are encoded once for each different
    combination of their values, so the many purchases take part in one join
    for each of the three, not in one for each feature.  They go there with
    short keys in place of the values, which would be most of what is shuffled.
    With ``prices`` (article_id, avg_price) the articles bring ``avg_price``
    along, 0.0 where they have none.
    """
    features = features or S.CATEGORICAL_FEATURES
    groups = [own for group in S.FEATURE_GROUPS if (own := [f for f in group if f in features])]
    keys = [key for k, own in enumerate(groups) for key in combination_key([F.col(f) for f in own], f"_key_{k}")]
    out = rows.select(*keys, *[F.col(c) for c in keep or []])
    for k, own in enumerate(groups):
        combinations = encoded_combinations(rows, vocab, own)
        if prices is not None and "article_id" in own:
            combinations = combinations.join(
                prices.select(F.col("article_id").alias("_priced"), F.col("avg_price").alias("_avg_price")),
                F.col("_raw_article_id") == F.col("_priced"), "left")
        key = combination_key([F.col(f"_raw_{f}") for f in own], f"_key_{k}")
        ids = [c for c in combinations.columns if c.startswith("_id_") or c == "_avg_price"]
        out = out.join(combinations.select(*key, *ids), [f"_key_{k}_0", f"_key_{k}_1"], "left")
    cols = [F.coalesce(F.col(f"_id_{f}"), F.lit(0)).cast("bigint").alias(f) for f in features]
    if prices is not None:
        cols.append(F.coalesce("_avg_price", F.lit(0.0)).alias("avg_price"))
    return out.select(*cols, *[F.col(k) for k in keep or []])


def decode_column(encoded: DataFrame, vocab: DataFrame, feature: str, id_col: str,
                  name: str) -> DataFrame:
    """Replace ids in ``id_col`` by the value text of ``feature``; 0 gives NULL."""
    v = vocab.where(F.col("feature") == feature).select(
        F.col("id").alias(f"_id_{name}"), F.col("value").alias(f"_val_{name}"))
    joined = encoded.join(v, F.col(id_col) == F.col(f"_id_{name}"), "left")
    return joined.withColumn(name, F.col(f"_val_{name}")).drop(f"_id_{name}", f"_val_{name}")


ROUNDING = 1e-10


def item_mean_price(rows: DataFrame) -> DataFrame:
    """Mean price (double) per non-NULL article over the given rows."""
    return (rows.where(F.col("article_id").isNotNull()).groupBy("article_id")
            .agg(F.avg(F.col("price").cast("double")).alias("mean_price")))


def standardized_price(rows: DataFrame) -> DataFrame:
    """``avg_price``: the article mean price z-scored over interaction rows.

    Every row's m is its article's mean price (NULL and unknown as 0); mean
    and sample deviation are taken over rows, so popular items weigh more.
    A zero or undefined deviation gives 0.0, and so does one that is only
    the rounding of equal prices.
    """
    per_article = (rows.groupBy("article_id")
                   .agg(F.avg(F.col("price").cast("double")).alias("mean_price"),
                        F.count(F.lit(1)).alias("n")))
    m = F.when(F.col("article_id").isNull(), F.lit(0.0)).otherwise(
        F.coalesce(F.col("mean_price"), F.lit(0.0)))
    per_article = per_article.select("article_id", m.alias("m"), "n").persist()
    total = per_article.agg(F.sum("n").alias("N"), F.sum(F.col("m") * F.col("n")).alias("S"),
                            F.max(F.abs("m")).alias("top")).first()
    n_rows = total["N"] or 0
    mu = (total["S"] / n_rows) if n_rows else None
    sd = None
    if n_rows and n_rows > 1:
        ss = per_article.agg(F.sum(F.col("n") * (F.col("m") - F.lit(mu)) ** 2).alias("ss")).first()["ss"]
        sd = (ss / (n_rows - 1)) ** 0.5
    if not sd or sd <= ROUNDING * total["top"]:
        scaled = F.lit(0.0)
    else:
        scaled = (F.col("m") - F.lit(mu)) / F.lit(sd)
    out = per_article.where(F.col("article_id").isNotNull()).select(
        "article_id", scaled.cast("double").alias("avg_price"))
    return out


def tagged(df: DataFrame, tags: dict[str, list[str]]) -> DataFrame:
    """Set ``{"tags": [...]}`` metadata on the named columns."""
    cols = []
    for c in df.columns:
        if c in tags:
            cols.append(F.col(c).alias(c, metadata={"tags": tags[c]}))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def role_tags() -> dict[str, list[str]]:
    tags = {c: [S.USER_TAG] for c in S.USER_FEATURES}
    tags["customer_id"] = [S.USER_TAG, S.USER_ID_TAG]
    tags.update({c: [S.ITEM_TAG] for c in S.ITEM_FEATURES})
    tags["article_id"] = [S.ITEM_TAG, S.ITEM_ID_TAG]
    tags["avg_price"] = [S.ITEM_TAG]
    return tags


def select_by_tag(df: DataFrame, tag_name: str) -> DataFrame:
    """The columns whose metadata tags include ``tag_name``, in table order."""
    keep = [f.name for f in df.schema.fields if tag_name in (f.metadata or {}).get("tags", [])]
    return df.select(*keep)


class FeatureModel:
    """Fitted feature state: vocabularies and standardized item prices."""

    def __init__(self, vocab: DataFrame, prices: DataFrame, fit_on: str = "all"):
        self.vocab = vocab
        self.prices = prices
        self.fit_on = fit_on

    @staticmethod
    def fit(labelled: DataFrame, fit_on: str = "all") -> "FeatureModel":
        if fit_on not in ("all", "train"):
            raise ValueError("fit_on must be 'all' or 'train'")
        rows = labelled if fit_on == "all" else labelled.where(F.col("split") == "train")
        vocab = categorify_fit(with_context_features(rows))
        prices = standardized_price(rows)
        return FeatureModel(vocab, prices, fit_on)

    def transform(self, labelled: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """The 23 model columns after ``split``; ``keep`` adds extra raw columns."""
        keep = keep or []
        rows = with_context_features(labelled)
        enc = categorify_apply(rows, self.vocab, keep=["split"] + keep, prices=self.prices)
        out = enc.select("split", *S.USER_FEATURES, *S.ITEM_FEATURES, "avg_price", *keep)
        return tagged(out, role_tags())

    def save(self, path: str) -> None:
        spark = self.vocab.sparkSession
        self.vocab.write.mode("overwrite").partitionBy("feature").parquet(os.path.join(path, "vocab"))
        self.prices.write.mode("overwrite").parquet(os.path.join(path, "prices"))
        spark.createDataFrame([(json.dumps({"fit_on": self.fit_on}),)], "meta string") \
            .write.mode("overwrite").text(os.path.join(path, "meta"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureModel":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        vocab = read_vocabulary(spark, os.path.join(path, "vocab"))
        prices = spark.read.parquet(os.path.join(path, "prices"))
        return FeatureModel(vocab, prices, meta["fit_on"])


VOCAB_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("id", T.LongType()),
                             T.StructField("count", T.LongType()), T.StructField("feature", T.StringType())])


def write_vocabulary(vocab: DataFrame, path: str) -> None:
    """Store a vocabulary with one folder per feature; ids are stored, not implied."""
    vocab.write.mode("overwrite").partitionBy("feature").parquet(path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(VOCAB_SCHEMA).option("basePath", path).parquet(path)
    return df.select("feature", "value", "id", "count")
