"""Stored tables that a rerun replaces, found again by name in any session.

A build writes its tables into folders of its own and then appends one small
record naming them.  Readers take the newest record of a collection, so they
switch to all of its tables at once.  A build that fails leaves no record and
thus the earlier tables.  No file is removed: whoever still reads an earlier
version can finish.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vitrine.session import work_root

RECORD = "collection string, published_at long, version string, tables map<string,string>"


def _folder(spark: SparkSession) -> str:
    return os.path.join(work_root(spark), "catalogue")


def publish(spark: SparkSession, collections: dict[str, dict[str, str]]) -> None:
    """Make stored tables the current ones of their collections: ``{collection: {table: folder}}``."""
    now, version = time.time_ns(), uuid.uuid4().hex
    rows = [(name, now, version, tables) for name, tables in collections.items()]
    spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").json(_folder(spark))


def current_tables(spark: SparkSession, collection: str) -> dict[str, str]:
    """The folder of each current table of ``collection``; none if nothing was published."""
    try:
        records = spark.read.schema(RECORD).json(_folder(spark))
    except AnalysisException:
        return {}
    newest = (records.where(F.col("collection") == collection)
              .orderBy(F.desc("published_at"), F.desc("version")).select("tables").first())
    return dict(newest["tables"]) if newest else {}
