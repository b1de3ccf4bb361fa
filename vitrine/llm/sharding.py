"""Cut a corpus into shards of bounded size by extendible hashing.

Every row has 64 hash bits.  A directory lists buckets by their leading bits;
a bucket over the byte limit is split on its next bit, and only such a bucket,
until every one fits.  The first half of the bits comes from the document id,
so copies of an id stay together as long as they fit; the second half comes
from the row's place in the input, so that not even a third of all rows with
one id can overfill a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import free_name
from vitrine.session import new_run_dir, save_table

SHARD_BYTES = 64 << 20
BITS_A_ROUND = 12
HASH_BITS = 64


def hash_bits(doc_id: Column) -> Column:
    """64 binary digits: 32 of the id's hash, then 32 of the row's place."""
    def digits(column: Column) -> Column:
        return F.substring(F.lpad(F.bin(F.xxhash64(column)), HASH_BITS, "0"), 1, HASH_BITS // 2)
    return F.concat(digits(doc_id), digits(F.monotonically_increasing_id()))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (its bucket's leading bits) and ``shard_bytes``.

    Sizes are those of the UTF-8 texts, 0 for NULL.  A shard exceeds ``limit``
    only if it is a single row that does.  ``docs`` must come from stored
    files, whose rows keep their places when a task runs again.  The added
    columns get a longer name where ``docs`` has one of theirs.
    """
    spark = docs.sparkSession
    shard, size = free_name(docs.columns, "shard"), free_name(docs.columns, "shard_bytes")
    coded = docs.select(F.struct("*").alias("row"), hash_bits(F.col(doc_id)).alias("bits"))
    sizes = coded.select("bits", F.coalesce(F.octet_length(F.col("row")[text]), F.lit(0))
                         .cast("long").alias("bytes"))
    depth, parts, open_cells = 0, [], None
    while depth < HASH_BITS:
        last = min(depth + BITS_A_ROUND, HASH_BITS)
        if open_cells is not None:
            sizes = sizes.join(open_cells, F.substring("bits", 1, depth) == F.col("open"), "left_semi")
        cells = save_table(sizes.groupBy(F.substring("bits", 1, last).alias("cell"))
                           .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")),
                           new_run_dir(spark, "shard-cells"))
        prefixes = F.transform(F.sequence(F.lit(depth + bool(depth)), F.lit(last)),
                               lambda d: F.substr(F.col("cell"), F.lit(1), d))
        buckets = cells.select("cell", "bytes", "n", F.explode(prefixes).alias("bucket"))
        fitting = buckets.groupBy("bucket").agg(F.sum("bytes").alias("total"), F.sum("n").alias("n")).where(
            (F.col("total") <= limit) | (F.col("n") == 1) | (F.length("bucket") == HASH_BITS))
        found = buckets.select("cell", "bucket").join(fitting.select("bucket", "total"), "bucket")
        directory = save_table(
            found.groupBy("cell").agg(F.min(F.struct(F.length("bucket"), "bucket", "total")).alias("b"))
            .select("cell", F.col("b.bucket").alias("shard"), F.col("b.total").alias("total")),
            new_run_dir(spark, "shard-directory"))
        parts.append(coded.join(directory, F.substring("bits", 1, last) == F.col("cell")).select(
            *[F.col("row")[c].alias(c) for c in docs.columns],
            F.col("shard").alias(shard), F.col("total").alias(size)))
        open_cells = cells.join(directory, "cell", "left_anti").select(F.col("cell").alias("open"))
        depth = last
        if open_cells.isEmpty():
            break
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def write_shards(sharded: DataFrame, path: str, shard: str = "shard") -> None:
    """Write each shard as one folder of Parquet files below ``path``."""
    sharded.repartition(shard).write.partitionBy(shard).parquet(path)
