"""Folders that a stream writes once per micro-batch, keyed by batch id.

A retried batch rewrites its own folder, so replays change nothing, and a
batch reads only what earlier ones wrote.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import COMPRESSION


def write_version(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"), compression=COMPRESSION)


def read_versions(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows with their ``batch_id``, only of batches earlier than ``before`` if given."""
    schema = f"{schema}, batch_id long"
    try:
        rows = spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return rows if before is None else rows.where(F.col("batch_id") < before)
