"""Distinct purchase keys of a stream that admits purchases only up to some days late.

A purchase is late if its day lies more than the allowed number of days
before the greatest day of all purchases with a smaller offset.  A watermark
moves only between micro-batches, so with one the batch size would decide
what is late.  Here the greatest day is carried exactly, within a batch and
from one to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine import schemas as S
from vitrine.operators.interactions import KEY
from vitrine.sources import decode as D
from vitrine.streaming.stages import _run
from vitrine.streaming.versions import read_versions, write_version

CHUNK_OFFSETS = 100_000
KEY_SCHEMA = "article_id int, customer_id string, t_dat date"


def with_latest_day(purchases: DataFrame, before=None, chunk: int = CHUNK_OFFSETS) -> DataFrame:
    """``purchases`` with ``latest_day``: the greatest ``t_dat`` of a smaller ``msg_offset``, or of ``before``.

    Offsets are cut into chunks.  Only a chunk's greatest day is carried to
    the next ones, so no task needs to see all purchases.
    """
    chunked = purchases.withColumn("chunk", F.floor(F.col("msg_offset") / chunk))
    earlier = F.max("day").over(Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    ends = (chunked.groupBy("chunk").agg(F.max("t_dat").alias("day"))
            .select("chunk", earlier.alias("earlier_day")))
    inside = F.max("t_dat").over(Window.partitionBy("chunk").orderBy("msg_offset").rangeBetween(Window.unboundedPreceding, -1))
    return (chunked.join(ends, "chunk").withColumn(
        "latest_day", F.greatest(inside, "earlier_day", F.lit(before).cast("date"))).drop("chunk", "earlier_day"))


def start_bounded_keys(spark: SparkSession, messages: DataFrame, store: str, checkpoint: str,
                       lateness_days: int = 7, trigger: str = "available") -> StreamingQuery:
    """Write each distinct (article, customer, day) key once, when a purchase of it is not late.

    ``messages`` must arrive in the order of their offsets; replayed ones
    change nothing.  A purchase without a day, or before which there is none
    with one, is never late.  New keys are compared only with earlier ones of
    days that could still be admitted, which bounds the state.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        days, keys = os.path.join(store, "days"), os.path.join(store, "keys")
        before = read_versions(session, days, "latest_day date", batch_id).agg(F.max("latest_day")).first()[0]
        # A batch may be one large file; its messages are decoded by all tasks.
        fields = D.message_fields(batch.repartition("msg_offset"), S.TRANSACTION_COLUMNS, keep=["msg_offset"])
        purchases = D.decode_purchases(fields).where(F.col("reason").isNull()).select("msg_offset", *KEY).persist()
        late = F.coalesce(F.col("t_dat") < F.date_sub("latest_day", lateness_days), F.lit(False))
        admitted = with_latest_day(purchases, before).where(~late).select(*KEY).distinct()
        known = read_versions(session, keys, KEY_SCHEMA, batch_id)
        if before is not None:
            known = known.where(F.col("t_dat").isNull() | (F.col("t_dat") >= F.date_sub(F.lit(before), lateness_days)))
        write_version(new_keys(admitted, known), keys, batch_id)
        write_version(purchases.agg(F.greatest(F.max("t_dat"), F.lit(before).cast("date")).alias("latest_day")),
                      days, batch_id)
        purchases.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, "bounded_keys")


def _same_key(a: DataFrame, b: DataFrame):
    return [a[c].eqNullSafe(b[c]) for c in KEY]


def new_keys(keys: DataFrame, known: DataFrame) -> DataFrame:
    """The keys that ``known`` lacks; NULL equals NULL."""
    return keys.join(known, _same_key(keys, known), "left_anti")


def read_admitted(spark: SparkSession, store: str) -> DataFrame:
    """All admitted keys."""
    return read_versions(spark, os.path.join(store, "keys"), KEY_SCHEMA).select(*KEY)


def admissions(keys: DataFrame, admitted: DataFrame) -> DataFrame:
    """Every key of the full result with ``admitted``: whether the bounded stream has it."""
    admitted = admitted.withColumn("admitted", F.lit(True))
    return keys.join(admitted, _same_key(keys, admitted), "left").select(
        *[keys[c] for c in KEY], F.coalesce("admitted", F.lit(False)).alias("admitted"))
