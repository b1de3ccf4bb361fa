"""Find near copies among embedding vectors by hashing quantised random projections.

The projections of a unit vector on random normal directions differ from a
close vector's by little, so cut into steps of equal width they often agree.
Several projections together name a bucket, and several tables of buckets make
it likely that close vectors share one.  All vectors of a bucket are then
compared by their exact cosines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.words import free_name, mixed
from vitrine.session import new_run_dir, save_table

LEAST_COSINE = 0.93
STEP_WIDTH = 2.0
RECALL = 0.999
"""Least chance that two vectors at the bound share a bucket; closer ones have a higher one."""
UNRELATED_ROWS = 256
"""About so many unrelated vectors of the largest label meet a vector in each table."""
BLOCK_ROWS = 2048
SLICE_ROWS = 512
SEED = 20


def agreement(distance: float, width: float = STEP_WIDTH) -> float:
    """Chance that two points at this distance fall into the same step of one projection."""
    if distance <= 0:
        return 1.0
    steps = width / distance
    return (math.erf(steps / math.sqrt(2))
            - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-steps * steps / 2)))


def table_shape(rows: int, least_cosine: float) -> tuple[int, int]:
    """(projections of a table, tables) for labels of up to ``rows`` vectors.

    More rows take more projections, which keep buckets small, and then more
    tables, which keep the recall.
    """
    near, far = agreement(math.sqrt(max(0.0, 2 - 2 * least_cosine))), agreement(math.sqrt(2))
    projections = max(1, math.ceil(math.log(max(1, rows) / UNRELATED_ROWS) / -math.log(far)))
    missed = 1 - near ** projections
    return projections, 1 if missed <= 0 else max(1, math.ceil(math.log(1 - RECALL) / math.log(missed)))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """The equally long lists of a column as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def with_buckets(vectors: DataFrame, projections: int, tables: int) -> DataFrame:
    """``vectors`` with ``buckets``, the number of its bucket in each table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = {}
        for batch in batches:
            column = batch.column("vector")
            lengths = np.diff(column.offsets.to_numpy())
            buckets = np.zeros((len(lengths), tables), np.int32)
            for size in np.unique(lengths):
                if size not in directions:
                    rng = np.random.default_rng([SEED, size])
                    directions[size] = (rng.standard_normal((size, tables * projections)),
                                        rng.uniform(0, STEP_WIDTH, tables * projections))
                normals, shifts = directions[size]
                own = np.flatnonzero(lengths == size)
                steps = np.floor((_unit(_matrix(column.take(pa.array(own)), float)) @ normals + shifts) / STEP_WIDTH)
                steps = steps.astype(np.int64).view(np.uint64).reshape(len(own), tables, projections)
                codes = np.zeros((len(own), tables), np.uint64)
                for k in range(projections):
                    codes = mixed(codes + steps[:, :, k] + np.uint64(k + 1))
                buckets[own] = (codes >> np.uint64(32)).astype(np.uint32).view(np.int32)
            ends = np.arange(0, buckets.size + 1, tables, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, buckets.ravel())],
                                             names=[*batch.schema.names, "buckets"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{kinds}, buckets array<int>")


def _merge(roots: np.ndarray, members: np.ndarray) -> None:
    """Give everything that hangs together with ``members`` one root."""
    found = roots[members]
    if (found != found[0]).any():
        found = np.unique(found)
        roots[np.isin(roots, found)] = found[0]


def compare_bucket(group: pa.Table, least_cosine: float) -> pa.Table:
    """(node, links, root) of the vectors of one bucket, or of two of its blocks, that have links.

    ``links`` counts all copies of the vectors on the other end.  Pairs that
    an earlier table has in one bucket are left to that table.  ``root`` is a
    vector of the group that links lead to.
    """
    node, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
    low, high, table = (group[c][0].as_py() for c in ("low", "high", "table"))
    units, buckets = _unit(_matrix(group["vector"], float)), _matrix(group["buckets"], np.int32)
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    links, roots = np.zeros(len(node), np.int64), np.arange(len(node))
    for first in range(0, len(left), SLICE_ROWS):
        rows = left[first:first + SLICE_ROWS]
        linked = units[rows] @ units[right].T >= least_cosine
        if low == high:
            linked[np.arange(len(rows)), first + np.arange(len(rows))] = False
        rows, columns = rows[linked.any(axis=1)], right[linked.any(axis=0)]
        linked = linked[linked.any(axis=1)][:, linked.any(axis=0)]
        for k in range(table if len(rows) else 0):
            linked &= buckets[rows, k][:, None] != buckets[columns, k]
        links[rows] += linked @ copies[columns]
        if low != high:
            links[columns] += linked.T @ copies[rows]
        for row, others in zip(rows, linked):
            _merge(roots, np.append(columns[others], row))
    found = np.flatnonzero(links)
    return pa.table({"node": node[found], "links": links[found], "root": node[roots[found]]})


def bucket_links(nodes: DataFrame, tables: int, least_cosine: float) -> DataFrame:
    """(node, links, root) found in each bucket of each table.

    A bucket of many vectors is cut into blocks, and each pair of blocks is a
    task's group of its own, so a group is bounded however many close vectors
    there are.  Crowded buckets are few; stored, their table has a known size,
    so the vectors needn't move to join it.
    """
    key = ["label", "size", "table", "bucket"]
    cells = nodes.select("*", F.posexplode("buckets").alias("table", "bucket"))
    crowded = save_table(cells.groupBy(*key).count().where(F.col("count") > BLOCK_ROWS)
                         .select(*key, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")),
                         new_run_dir(nodes.sparkSession, "crowded-buckets"))
    blocks = F.coalesce("blocks", F.lit(1))
    pairs = (cells.join(crowded, key, "left")
             .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .drop("blocks", "other").repartition(*key, "low", "high"))
    return pairs.groupBy(*key, "low", "high").applyInArrow(
        lambda group: compare_bucket(group, least_cosine), "node long, links long, root long")


def near_copies(rows: DataFrame, row_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                least_cosine: float = LEAST_COSINE) -> tuple[DataFrame, str, str, str]:
    """``rows`` without its vectors, and the names of three new columns: links, component, kept.

    Two vectors of one label and length are linked if their cosine is at least
    ``least_cosine``; a link at that bound is found with a chance of 99.9 % or
    more, and none below it is made.  Links counts the other rows linked with
    a row; component is the smallest id that links lead to, its own included;
    kept marks the row that has this id.  Vectors that are NULL, empty, zero
    or hold a NULL or non-finite number, and rows without label, are linked
    with nothing.  Repeated rows are rows of their own.  An empty table gives
    an empty one.

    Equal vectors are compared once; 64-bit hashes tell them apart.
    """
    spark = rows.sparkSession
    usable = ((F.size(vector) > 0) & F.col(label).isNotNull() & F.exists(vector, lambda x: x != 0)
              & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    own = free_name(rows.columns, "node")
    rows = rows.withColumn(own, F.when(usable, F.xxhash64(label, vector)))
    nodes = save_table(
        rows.where(F.col(own).isNotNull())
        .select(F.col(own).alias("node"), F.col(label).alias("label"), F.size(vector).alias("size"),
                F.col(row_id).alias("id"), F.col(vector).alias("vector"))
        .groupBy("node", "label", "size")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.first("vector").alias("vector")),
        new_run_dir(spark, "vectors"))
    largest = nodes.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    projections, tables = table_shape(largest, least_cosine)
    hashed = save_table(with_buckets(nodes.drop("first_id"), projections, tables), new_run_dir(spark, "vector-buckets"))
    found = save_table(bucket_links(hashed, tables, least_cosine), new_run_dir(spark, "vector-links"))

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = (nodes.select("node", "copies", "first_id")
              .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(groups.withColumnRenamed("id", "node"), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    links, component, kept = (free_name(rows.columns, c) for c in ("n_links", "component_id", "kept"))
    placed = placed.join(first, "component").select(
        F.col("node").alias(own), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias(links),
        F.col("component_id").alias(component))
    result = (rows.drop(vector).join(placed, own, "left").drop(own)
              .withColumns({links: F.coalesce(links, F.lit(0).cast("long")), component: F.coalesce(component, row_id)})
              .withColumn(kept, F.col(row_id).eqNullSafe(F.col(component))))
    return result, links, component, kept
