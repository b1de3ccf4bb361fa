"""Interaction tables: from typed feeds to the filtered interaction table.

``InteractionTables`` is the whole ingest job.  It decodes the feeds and
derives the article metadata, the expanded purchases, the 24-column interaction
table and the filtered interaction table.  Each table is built when it is first
asked for, from the stored tables that it needs and no others.

Queries of one session share these tables through ``prepared`` for as long as
the feeds' files stay the same; the build job itself always recomputes.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.catalogue import current_tables, publish
from vitrine.operators import interactions as I
from vitrine.operators.ordering import asc_nulls_last, purchase_order, with_position
from vitrine.plans import ingest as G
from vitrine.session import new_run_dir, save_table
from vitrine.sources.decode import ACCEPTED, OUTCOME

BUILT = ["articles", "customers", "images", "transactions", "article_metadata", "expanded", "interactions", "filtered"]
FEEDS = "{article_feed,customer_feed,image_feed,purchase_messages}.parquet"

_PREPARED: dict[tuple, InteractionTables] = {}
_LOCK = threading.Lock()


class InteractionTables:
    """Tables of the ingest chain by name, stored below ``out_dir``.

    Names are ``articles``, ``customers``, ``images`` and ``transactions``, each
    also with ``_rejects``, then ``article_metadata``, ``expanded``,
    ``interactions``, ``frequent_profiles`` (the frequent customers' rows of
    ``customers``) and ``filtered``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str,
                 base_url: str = G.DEFAULT_BASE_URL, cutoff: str = "2020-09-08",
                 min_count: int = 5, expand_mode: str = "expand"):
        self._stored: dict[str, DataFrame] = {}
        self._lock = threading.RLock()
        self._out_dir = out_dir
        self._feeds = {
            "articles": lambda path: G.ingest_articles(spark, data_dir, path),
            "customers": lambda path: G.ingest_customers(spark, data_dir, path),
            "images": lambda path: G.ingest_images(spark, data_dir, path, base_url),
            "transactions": lambda path: G.ingest_purchases(spark, data_dir, path),
        }
        self._derived = {
            "article_metadata": lambda: I.articles_with_images(self["articles"], self["images"]),
            "expanded": lambda: I.expand_transactions(self["transactions"], expand_mode),
            "interactions": lambda: I.enrich_transactions(
                self["expanded"], self["article_metadata"], self["customers"]),
            "frequent_profiles": lambda: I.frequent_profiles(
                self["expanded"], self["article_metadata"], self["customers"], cutoff, min_count),
            "filtered": lambda: I.keep_frequent_customers(
                self["expanded"], self["article_metadata"], self["frequent_profiles"]),
        }

    def __getitem__(self, name: str) -> DataFrame:
        with self._lock:
            if name not in self._stored:
                feed = name.removesuffix("_rejects")
                path = os.path.join(self._out_dir, feed)
                if feed in self._feeds:
                    self._stored[feed], self._stored[f"{feed}_rejects"] = self._feeds[feed](path)
                else:
                    self._stored[name] = save_table(self._derived[name](), path)
            return self._stored[name]


def source_key(spark: SparkSession, data_dir: str) -> tuple:
    """A key for what is derived from the feeds in a folder; it changes when their files do."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(os.path.join(data_dir, FEEDS)))
    version = files.agg(F.count(F.lit(1)), F.sum(
        F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()
    return id(spark), data_dir, tuple(version)


def prepared(spark: SparkSession, data_dir: str) -> InteractionTables:
    """The tables that queries of a session share for one state of a folder."""
    key = source_key(spark, data_dir)
    with _LOCK:
        if key not in _PREPARED:
            _PREPARED[key] = InteractionTables(spark, data_dir, new_run_dir(spark, "interactions"))
        return _PREPARED[key]


def interaction_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingest job; returns the filtered interaction table.

    Once all tables are stored they replace those of an earlier build, for
    readers of ``built_tables``.
    """
    out = new_run_dir(spark, "interaction-build")
    tables = InteractionTables(spark, data_dir, out)
    for name in BUILT:
        tables[name]
    publish(spark, {build_of(data_dir): {name: os.path.join(out, name) for name in BUILT}})
    return tables["filtered"]


def build_of(data_dir: str) -> str:
    """Name of the collection of tables that are built from the feeds in ``data_dir``."""
    return f"interaction tables of {data_dir}"


def built_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The eight tables of the last complete build by name; none if there was no build."""
    tables = {}
    for name, path in current_tables(spark, build_of(data_dir)).items():
        table = spark.read.parquet(path)
        if OUTCOME in table.columns:
            table = table.where(F.col(OUTCOME) == ACCEPTED).drop("raw", "reason", OUTCOME)
        tables[name] = table
    return tables


def article_image_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article metadata: each article with its image URL (NULL without one)."""
    return prepared(spark, data_dir)["article_metadata"]


def distinct_purchase_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (article, customer, day) keys of the typed purchases."""
    return I.distinct_purchases(prepared(spark, data_dir)["transactions"])


def purchase_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase key joined to every same-pair purchase on or after its day."""
    return prepared(spark, data_dir)["expanded"]


def purchase_expand_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """True de-duplication: the first purchase of each (article, customer, day)."""
    return I.expand_transactions(prepared(spark, data_dir)["transactions"], "unique")


def purchase_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-column interaction table (star join of purchases, articles, customers)."""
    return prepared(spark, data_dir)["interactions"]


def frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least 5 interaction rows before 2020-09-08."""
    return I.frequent_customers(prepared(spark, data_dir)["interactions"])


def frequent_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filtered interaction table: all rows of frequent customers."""
    return prepared(spark, data_dir)["filtered"]


def before_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction rows strictly before 2020-09-08."""
    return I.before_cutoff(prepared(spark, data_dir)["interactions"])


def purchases_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchases numbered in (day, customer, article, price, channel) order."""
    tx = prepared(spark, data_dir)["transactions"].drop("msg_offset")
    return with_position(tx, purchase_order())


def purchase_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanded purchases numbered by article, customer, day, price, channel."""
    ex = prepared(spark, data_dir)["expanded"]
    order = asc_nulls_last(["article_id", "customer_id", "t_dat", "price", "sales_channel_id"])
    return with_position(ex, order).select(
        "pos", "article_id", "customer_id", "t_dat", "price", "sales_channel_id")
