"""Training extract and time-based splits."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas as S
from vitrine.functions.scalars import date_to_utc


def training_extract(filtered: DataFrame, zone: str = "UTC") -> DataFrame:
    """24 lower-case columns in fixed order; the day becomes a UTC midnight timestamp."""
    cols = [date_to_utc(F.col("t_dat"), zone).alias("t_dat") if c == "t_dat" else F.col(c)
            for c in S.EXTRACT_COLUMNS]
    return filtered.select(*cols)


def check_boundaries(train_end: str, valid_end: str) -> tuple[dt.date, dt.date]:
    """Parse yyyy-MM-dd boundaries and require ``valid_end`` after ``train_end``."""
    parsed = []
    for name, text in (("train_end", train_end), ("valid_end", valid_end)):
        if not isinstance(text, str) or len(text) != 10:
            raise ValueError(f"{name} must be a yyyy-MM-dd date, got {text!r}")
        try:
            parsed.append(dt.datetime.strptime(text, "%Y-%m-%d").date())
        except ValueError as exc:
            raise ValueError(f"{name} must be a yyyy-MM-dd date, got {text!r}") from exc
    if parsed[1] <= parsed[0]:
        raise ValueError("valid_end must be later than train_end")
    return parsed[0], parsed[1]


def temporal_split(extract: DataFrame, train_end: str = "2018-09-28",
                   valid_end: str = "2018-09-29") -> DataFrame:
    """Label rows train / valid / test by ``t_dat``; NULL days are in no split."""
    check_boundaries(train_end, valid_end)
    t = F.col("t_dat")
    te = F.lit(train_end).cast("timestamp_ntz")
    ve = F.lit(valid_end).cast("timestamp_ntz")
    split = (F.when(t < te, F.lit("train"))
             .when((t >= te) & (t < ve), F.lit("valid"))
             .when(t >= ve, F.lit("test")))
    return extract.withColumn("split", split).where(F.col("split").isNotNull())


def split_counts(labelled: DataFrame) -> DataFrame:
    """Rows per split; all three splits appear, an empty one with 0."""
    spark = labelled.sparkSession
    names = spark.range(1).select(F.explode(F.array(*[F.lit(s) for s in S.SPLITS])).alias("split"))
    counts = labelled.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    return names.join(counts, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def split_frames(labelled: DataFrame) -> dict[str, DataFrame]:
    return {s: labelled.where(F.col("split") == s) for s in S.SPLITS}


def union_splits(*splits: DataFrame) -> DataFrame:
    """Concatenate splits by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), splits)


def empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)
