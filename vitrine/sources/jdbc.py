"""Partitioned reads of a table from a SQL database over JDBC.

The interaction table can also be served from a database.  Reading it with
one connection would pull every row through a single task, so the read is
split into ``num_partitions`` ranges of a numeric column; the bounds come
from a ``min``/``max`` query that the database answers itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    """(min, max) of ``column`` computed by the database; None for an empty table."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def jdbc_extract(spark: SparkSession, url: str, table: str, partition_column: str,
                 num_partitions: int, properties: dict[str, str] | None = None,
                 fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries on ``partition_column``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    bounds = column_bounds(spark, url, table, partition_column, props)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, num_partitions), properties=props)
