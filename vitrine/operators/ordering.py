"""Total orders and gap-free positions computed without a single-task sort.

``with_position`` numbers rows 1..n in a sort order.  It range-partitions the
rows, sorts inside each partition, checkpoints them with a per-partition row
index, and adds each partition's offset from a table with one row per
partition (small by construction, so broadcasting it is safe).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine import schemas as S

_LOCAL_INDEX_MASK = (1 << 33) - 1


def asc_nulls_last(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def desc_nulls_first(cols: list[str]) -> list[Column]:
    return [F.col(c).desc_nulls_first() for c in cols]


def purchase_order(prefix: str = "") -> list[Column]:
    """(t_dat, customer_id, article_id, price, sales_channel_id) ascending, NULLs last."""
    return [F.col(f"{prefix}{c}").asc_nulls_last() for c in S.PURCHASE_ORDER]


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add ``name`` = 1..n following ``order``; equal rows take adjacent positions."""
    work_cols = df.columns
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = (ranged
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_INDEX_MASK)))
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    placed = tagged.join(F.broadcast(offsets), "_part")
    return placed.select((F.col("_offset") + F.col("_local") + 1).alias(name), *work_cols)


def first_rows(df: DataFrame, order: list[Column], n: int, name: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n (a top-n report)."""
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *df.columns)
