"""Streaming stages: ingest, distinct keys, expansion, enrichment, frequency.

Sinks:
* Parquet file sinks (exactly-once through their metadata log) chain the
  stages: a downstream stage reads its upstream's folder as a file stream.
* The expansion and the frequency filter write per-micro-batch folders keyed
  by batch id, so replays change nothing; the filter applies on read.

State: de-duplication keeps its state in the checkpoint (RocksDB when
configured), the expansion in a table of the purchases so far.  No watermark is set by default, so
late purchases are never dropped; ``lateness`` opts into a bounded state
for key de-duplication at the price of dropping keys older than it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine import schemas as S
from vitrine.operators.interactions import KEY, expansion_growth
from vitrine.session import COMPRESSION, is_complete
from vitrine.sources import decode as D
from vitrine.sources.topics import MESSAGE_KEY, Transport, stream_topic
from vitrine.streaming.versions import read_versions, write_version

MESSAGE_SCHEMA = "msg_offset bigint, topic_partition int, ingest_ts timestamp, value string"
EXPANDED = "expanded"
EXPANDED_SCHEMA = (f"article_id int, customer_id string, price {S.PRICE_TYPE}, "
                   "sales_channel_id int, t_dat date")


def _typed_schema(spark: SparkSession, kind: str) -> str:
    return {
        "transactions": "msg_offset bigint, t_dat date, customer_id string, article_id int, "
                        f"price {S.PRICE_TYPE}, sales_channel_id int, raw string, reason string, "
                        "outcome string",
    }[kind]


def _run(writer, trigger: str, name: str) -> StreamingQuery:
    if trigger == "available":
        writer = writer.trigger(availableNow=True)
    return writer.queryName(name).start()


def read_messages(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase messages landed as Parquet files, as a stream.

    ``max_files_per_trigger`` caps a micro-batch (useful to pace a backlog);
    by default each trigger takes what has arrived.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def decoded_purchases(messages: DataFrame, replay_window: str | None = None,
                      keys: list[str] | None = None) -> DataFrame:
    """Decode a purchase message stream, each message once across restarts.

    ``keys`` identify a message, by default its ``msg_offset``.  Only rejects
    keep their text.

    By default every offset seen stays in the de-duplication state, which
    is exact but grows with the log.  ``replay_window`` (e.g. ``"6 hours"``)
    bounds it: copies of a message carry its original ``ingest_ts``, so an
    offset is forgotten once the watermark on ``ingest_ts`` has passed it by
    that much, and a later copy is dropped as late.  A new message whose log
    time lags the newest one by more than the window would be dropped too,
    so the window must exceed the spread of arrival times across partitions.
    """
    keys = keys or ["msg_offset"]
    if replay_window:
        unique = (messages.withWatermark("ingest_ts", replay_window)
                  .dropDuplicatesWithinWatermark(keys))
    else:
        unique = messages.dropDuplicates(keys)
    decoded = D.decode_purchases(D.message_fields(unique, S.TRANSACTION_COLUMNS, keep=keys), keys)
    return decoded.withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw")))


def with_outcome(decoded: DataFrame) -> DataFrame:
    outcome = F.when(F.col("reason").isNull(), F.lit(D.ACCEPTED)).otherwise(F.lit(D.REJECTED))
    return decoded.withColumn(D.OUTCOME, outcome)


def start_purchase_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                          trigger: str = "available", replay_window: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append typed purchases and rejects (partitioned by outcome) as messages arrive."""
    messages = read_messages(spark, source, max_files_per_trigger)
    return start_message_ingest(messages, out, checkpoint, trigger, replay_window)


def start_topic_ingest(spark: SparkSession, topic: str, transport: Transport, out: str, checkpoint: str,
                       trigger: str = "available", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """``start_purchase_ingest`` for a topic whose offsets are unique only within a partition."""
    messages = stream_topic(spark, topic, transport, max_files_per_trigger=max_files_per_trigger)
    return start_message_ingest(messages, out, checkpoint, trigger, keys=MESSAGE_KEY)


def start_message_ingest(messages: DataFrame, out: str, checkpoint: str, trigger: str = "available",
                         replay_window: str | None = None, keys: list[str] | None = None) -> StreamingQuery:
    decoded = with_outcome(decoded_purchases(messages, replay_window, keys))
    writer = (decoded.writeStream.format("parquet").option("path", out).option("compression", COMPRESSION)
              .option("checkpointLocation", checkpoint).partitionBy(D.OUTCOME).outputMode("append"))
    return _run(writer, trigger, "purchase_ingest")


def read_ingested(spark: SparkSession, out: str, keys: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(transactions, rejects) written by ``start_purchase_ingest`` or ``start_topic_ingest``."""
    df, keys = spark.read.parquet(out), keys or ["msg_offset"]
    table = df.where(F.col(D.OUTCOME) == D.ACCEPTED).select(*keys, *S.TRANSACTION_COLUMNS)
    rejects = df.where(F.col(D.OUTCOME) == D.REJECTED).select(*keys, "raw", "reason")
    return table, rejects


def _file_stream(spark: SparkSession, schema, folder: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def typed_purchase_stream(spark: SparkSession, ingested: str, max_files: int | None = None) -> DataFrame:
    """Accepted purchases of an ingest folder, as a stream."""
    df = _file_stream(spark, _typed_schema(spark, "transactions"), ingested, max_files)
    return df.where(F.col(D.OUTCOME) == D.ACCEPTED).select("msg_offset", *S.TRANSACTION_COLUMNS)


def start_distinct_keys(spark: SparkSession, purchases: DataFrame, out: str, checkpoint: str,
                        lateness: str | None = None, trigger: str = "available") -> StreamingQuery:
    """Maintain distinct (article, customer, day) keys; exact unless ``lateness`` is set."""
    keys = purchases.select(*KEY)
    if lateness:
        keys = (keys.withColumn("_ts", F.col("t_dat").cast("timestamp"))
                .withWatermark("_ts", lateness).dropDuplicatesWithinWatermark(KEY).drop("_ts"))
    else:
        keys = keys.dropDuplicates(KEY)
    writer = (keys.writeStream.format("parquet").option("path", out).option("compression", COMPRESSION)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, trigger, "distinct_keys")


def start_expand(spark: SparkSession, purchases: DataFrame, store: str, checkpoint: str,
                 trigger: str = "available") -> StreamingQuery:
    """Stream expansion: each key meets every same-pair purchase on or after its day.

    Purchases are stored as they arrive, and each micro-batch adds the rows
    that its own purchases bring about, so none is ever late.  The stored
    purchases are the only state: a table that is read once for each batch,
    where a stream-stream join would hold each purchase in several state
    stores.  Large batches suit it best.

    A retried batch stores the same purchases again, but a finished
    expansion is never written twice, so a stage that follows sees a row once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        arrived, expanded = os.path.join(store, "purchases"), os.path.join(store, EXPANDED)
        if is_complete(spark, os.path.join(expanded, f"batch_id={batch_id}")):
            return
        write_version(batch.select(*S.EXPANDED_COLUMNS), arrived, batch_id)
        # Read in the caller's session, whose plans adapt to the sizes of the tables.
        new = read_versions(spark, arrived, EXPANDED_SCHEMA).where(F.col("batch_id") == batch_id)
        before = read_versions(spark, arrived, EXPANDED_SCHEMA, batch_id)
        write_version(expansion_growth(new, before), expanded, batch_id)

    writer = purchases.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, "expand")


def expanded_stream(spark: SparkSession, store: str, max_files: int | None = None) -> DataFrame:
    """The rows written by ``start_expand``, as a stream."""
    rows = _file_stream(spark, f"{EXPANDED_SCHEMA}, batch_id long", os.path.join(store, EXPANDED), max_files)
    return rows.select(*S.EXPANDED_COLUMNS)


def read_expanded(spark: SparkSession, store: str) -> DataFrame:
    """The rows written by ``start_expand`` so far."""
    return read_versions(spark, os.path.join(store, EXPANDED), EXPANDED_SCHEMA).select(*S.EXPANDED_COLUMNS)


def start_enrich(spark: SparkSession, expanded: DataFrame, article_meta: DataFrame,
                 customers: DataFrame, out: str, checkpoint: str,
                 trigger: str = "available") -> StreamingQuery:
    """Stream-static star join of arriving expanded purchases (dimensions loaded first)."""
    from vitrine.operators.interactions import enrich_transactions
    rows = enrich_transactions(expanded, article_meta, customers)
    writer = (rows.writeStream.format("parquet").option("path", out).option("compression", COMPRESSION)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, trigger, "enrich")


def interaction_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    return _file_stream(spark, schema, folder, max_files)


def start_frequent(spark: SparkSession, rows: DataFrame, store: str, checkpoint: str,
                   cutoff: str = "2020-09-08", trigger: str = "available") -> StreamingQuery:
    """Store arriving interaction rows and per-batch customer counts, keyed by batch id.

    A retried batch rewrites its own folders, so replays change nothing.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, os.path.join(store, "rows"), batch_id)
        counts = (batch.where(F.col("t_dat") < F.lit(cutoff).cast("date"))
                  .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
        write_version(counts, os.path.join(store, "counts"), batch_id)

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, "frequent")


def read_frequent(spark: SparkSession, store: str, row_schema, min_count: int = 5) -> DataFrame:
    """Filtered interaction rows: stored rows of customers whose running count reached the threshold."""
    rows_path, counts_path = os.path.join(store, "rows"), os.path.join(store, "counts")
    rows = spark.read.schema(row_schema).option("basePath", rows_path).parquet(rows_path)
    counts = spark.read.schema("customer_id string, n long").option("basePath", counts_path).parquet(counts_path)
    frequent = counts.groupBy("customer_id").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return rows.join(frequent.select("customer_id"), "customer_id", "left_semi").select(*S.INTERACTION_COLUMNS)


def start_feed_ingest(spark: SparkSession, kind: str, source: str, out: str, checkpoint: str,
                      base_url: str = "", trigger: str = "available",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Decode one feed topic (JSON messages) continuously into its typed table and rejects."""
    msgs = _file_stream(spark, "value string", source, max_files_per_trigger)
    if kind == "articles":
        decoded = D.decode_articles(D.message_fields(msgs, S.ARTICLE_COLUMNS))
    elif kind == "customers":
        decoded = D.decode_customers(D.message_fields(msgs, S.CUSTOMER_COLUMNS, case_insensitive=True))
    elif kind == "images":
        decoded = D.decode_images(D.message_fields(msgs, S.IMAGE_COLUMNS), base_url)
    else:
        raise ValueError(f"unknown feed {kind!r}")
    writer = (with_outcome(decoded).writeStream.format("parquet").option("path", out).option("compression", COMPRESSION)
              .option("checkpointLocation", checkpoint).partitionBy(D.OUTCOME).outputMode("append"))
    return _run(writer, trigger, f"{kind}_ingest")


def read_feed(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    df = spark.read.parquet(out)
    cols = [c for c in df.columns if c not in ("raw", "reason", D.OUTCOME)]
    return (df.where(F.col(D.OUTCOME) == D.ACCEPTED).select(*cols),
            df.where(F.col(D.OUTCOME) == D.REJECTED).select("raw", "reason"))
