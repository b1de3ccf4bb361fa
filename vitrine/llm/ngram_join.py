"""Join documents whose word n-gram sets have a Jaccard similarity over a bound.

Documents and n-grams form a sparse incidence matrix, and the overlaps of all
pairs are its product with its own transpose.  Three things keep that product
small without losing a pair:

* Equal sets are one row of the matrix.
* Each set enters with its rarest n-grams only.  Similar sets of sizes a and b
  share at least o = t / (1 + t) * (a + b) n-grams, so they share one of the
  first n - ceil(t * n) + 1 of either in any common order.  The order is by
  frequency, so passages that many documents hold come last.
* First, each set is compared with a few others only, its best matches among
  one head for each of its columns.  What that links is one component.  Sets
  that still share columns with other components are then compared with the
  least edited sets there.  The full product leaves out pairs within a
  component, so a large group of near copies never meets itself.

Pairs that share too little from their first common n-gram onward, given their
sizes, are discarded, then those that share too few of their rarest n-grams.
The others' overlaps are counted over the whole sets.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import as_links, connected_components, release_shuffles
from vitrine.llm.words import (distinct, free_name, mixed, return_memory, returning_memory, shingle_sets, split_words,
                               text_slices)
from vitrine.session import new_run_dir, save_table

SHINGLE_WORDS = 5
PERCENT = 75
FREQUENCY_BITS = 22
MEMBER_BITS = 24
SINGLE_MATCHES = 3
BLOCK_CELLS = 500_000
CELL = ("shingle", "set_code", "n", "place")
HEADS = tuple(f"head_{k}" for k in range(SINGLE_MATCHES))


def _set_code(codes: np.ndarray) -> int:
    """64 bits that stand for a whole set."""
    return int(mixed(np.array([codes.sum(dtype=np.uint64) + np.uint64(len(codes))]))[0].astype(np.int64))


def _slots(codes: np.ndarray, bits: int) -> np.ndarray:
    return codes >> np.uint64(64 - bits)


def shingle_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """A frequency level for each of 2 ** 22 groups of shingles, over all texts.

    The table has the same size for any corpus.  Tasks count on their own and
    their tables, compressed since most counts are small, are added in a tree.
    """
    @returning_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FREQUENCY_BITS, np.uint32)
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                codes = np.concatenate([*shingle_sets(split_words(part), size), np.zeros(0, np.uint64)])
                np.add.at(counts, _slots(codes, FREQUENCY_BITS), np.uint32(1))
        yield pa.RecordBatch.from_arrays([pa.array([np.minimum(counts, 65535).astype(np.uint16).tobytes()])], names=["counts"])

    def packed(table: np.ndarray) -> bytes:
        return zlib.compress(table.astype(np.uint32).tobytes(), 1)

    def unpacked(table: bytes) -> np.ndarray:
        return np.frombuffer(zlib.decompress(table), np.uint32)

    def added(a: bytes, b: bytes) -> bytes:
        return packed(unpacked(a) + unpacked(b))

    tables = texts.mapInArrow(count, "counts binary").rdd.map(lambda r: packed(np.frombuffer(r[0], np.uint16)))
    total = unpacked(tables.treeAggregate(packed(np.zeros(1)), added, added, depth=3)).astype(np.float32)
    levels = np.log2(1 + total, out=total)
    return np.resize((16 * levels).astype(np.uint16), 1 << FREQUENCY_BITS)


def incidence(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """``docs`` without its text, with ``set_code``, ``n_shingles`` and ``rarest`` shingles in order.

    Of the copies that one task meets, only the first has ``rarest``.
    """
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs.select(text), size))
    return_memory()
    others = [c for c in docs.columns if c != text]

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, seen = frequencies.value, set()
        for batch in batches:
            for first, part in text_slices(batch.column(0)):
                codes, sizes, rarest = [], [], []
                for shingles in shingle_sets(split_words(part), size):
                    n = len(shingles)
                    codes.append(_set_code(shingles) if n else None)
                    sizes.append(n)
                    if codes[-1] in seen:
                        shingles = shingles[:0]
                    seen.add(codes[-1])
                    order = np.argsort(level[_slots(shingles, FREQUENCY_BITS)], kind="stable")
                    rarest.append(shingles[order[:n - -(-percent * n // 100) + 1]].view(np.int64))
                ends = np.cumsum([0, *map(len, rarest)])
                rest = [c.slice(first, len(part)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays(
                    [*rest, pa.array(codes, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rarest)))],
                    names=[*others, "set_code", "n_shingles", "rarest"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.select(text, *others).mapInArrow(
        run, f"{kinds}, set_code long, n_shingles long, rarest array<long>")


def _members(codes: DataFrame) -> Broadcast:
    """A table of fixed size that has a bit for every code of a column, and for few others."""
    @returning_memory
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.zeros(1 << MEMBER_BITS, bool)
        for batch in batches:
            present[_slots(batch.column(0).to_numpy().view(np.uint64), MEMBER_BITS)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(present).tobytes()])], names=["bits"])

    bits = codes.mapInArrow(mark, "bits binary").rdd.map(lambda r: np.frombuffer(r[0], np.uint8))
    return codes.sparkSession.sparkContext.broadcast(
        bits.treeAggregate(np.zeros(1, np.uint8), np.bitwise_or, np.bitwise_or, depth=3))


def _heads(column: np.ndarray, order: int, sets: np.ndarray, sizes: np.ndarray, place: np.ndarray,
           percent: int) -> pa.Array:
    """For each cell the one set that stands for its column in this order, NULL if it can't be similar.

    ``column`` numbers the columns from 0, ascending.
    """
    rank = mixed(sets.view(np.uint64) + np.uint64(order))
    lowest = np.minimum.reduceat(rank, np.searchsorted(column, np.arange(column[-1] + 1))) if len(column) else rank
    head = np.flatnonzero(rank == lowest[column])[column]
    possible = (sets != sets[head]) & possible_pair(
        sizes, place, sizes[head], place[head], percent, np.minimum, np.maximum)
    return pa.array(sets[head], mask=~possible)


def shared_cells(rows: DataFrame, percent: int) -> DataFrame:
    """(shingle, set_code, n, place, heads...) of the rarest shingles that several sets have.

    The matrix is cut into blocks of columns.  Tasks send a block's cells as
    packed arrays, and one task sorts each block by column.  There it also
    picks the heads of each column, so the cells need not move for that.
    """
    cells = rows.agg(F.sum(F.size("rarest"))).first()[0] or 0
    blocks = max(1, -(-cells // BLOCK_CELLS))

    @returning_memory
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, sizes = (batch.column(k).to_numpy() for k in (0, 1))
            lists = batch.column(2)
            lengths = np.diff(lists.offsets.to_numpy())
            shingles = lists.flatten().to_numpy().view(np.uint64)
            owner = np.repeat(np.arange(len(sets)), lengths)
            place = (np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.uint32)
            block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            order = np.argsort(block, kind="stable")
            ends = np.searchsorted(block[order], np.arange(blocks + 1, dtype=np.uint64))
            packed = []
            for k in np.flatnonzero(np.diff(ends)):
                own = order[ends[k]:ends[k + 1]]
                counts = np.bincount(owner[own], minlength=len(sets))
                used = np.flatnonzero(counts)
                packed.append((k, *(x.tobytes() for x in (
                    sets[used], sizes[used].astype(np.uint32), counts[used].astype(np.uint32),
                    shingles[own], place[own]))))
            if packed:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*packed)], names=names)

    def match(block: pa.Table) -> pa.Table:
        sets, sizes, counts, shingles, place = (
            np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in column])
            for column, kind in zip(block.columns[1:], kinds))
        sets, sizes = np.repeat(sets, counts), np.repeat(sizes, counts)
        order = np.lexsort((sets, shingles))
        sets, sizes, shingles, place = (x[order] for x in (sets, sizes, shingles, place))
        new = np.ones(len(sets), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1])
        sets, sizes, shingles, place = (x[new] for x in (sets, sizes, shingles, place))
        again = np.zeros(len(sets) + 1, bool)
        again[1:-1] = shingles[1:] == shingles[:-1]
        keep = again[1:] | again[:-1]
        shingles, sets, sizes, place = (x[keep].astype(np.int64) for x in (shingles.view(np.int64), sets, sizes, place))
        column = np.cumsum(np.diff(shingles, prepend=shingles[:1]) != 0)
        heads = [_heads(column, k, sets, sizes, place, percent) for k in range(SINGLE_MATCHES)]
        return pa.table([*map(pa.array, (shingles, sets, sizes, place)), *heads], names=[*CELL, *HEADS])

    names = ["block", "sets", "sizes", "counts", "shingles", "places"]
    kinds = (np.int64, np.uint32, np.uint32, np.uint64, np.uint32)
    packed = rows.where(F.size("rarest") > 0).select("set_code", "n_shingles", "rarest").mapInArrow(
        pack, "block long, sets binary, sizes binary, counts binary, shingles binary, places binary")
    return packed.groupBy("block").applyInArrow(match, ", ".join(f"{c} long" for c in (*CELL, *HEADS)))


def _whole_sets(docs: DataFrame, text: str, size: int, members: Broadcast) -> DataFrame:
    """(set_code, n, shingles) of the sets marked in ``members``, computed anew from the texts."""
    @returning_memory
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, seen = np.resize(np.unpackbits(members.value), 1 << MEMBER_BITS), set()
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                found = {}
                for shingles in shingle_sets(split_words(part), size):
                    code = _set_code(shingles)
                    if (len(shingles) and code not in seen
                            and present[(code % (1 << 64)) >> (64 - MEMBER_BITS)]):
                        found[code] = shingles
                seen.update(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.int64()), pa.array([len(x) for x in found.values()], pa.int64()),
                     pa.array([x.tobytes() for x in found.values()], pa.binary())],
                    names=["set_code", "n", "shingles"])

    return docs.select(text).mapInArrow(find, "set_code long, n long, shingles binary")


def _rarest_parts(rows: DataFrame, members: Broadcast) -> DataFrame:
    """(set_code, n, shingles) with the stored rarest shingles of the sets marked in ``members``."""
    @returning_memory
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.resize(np.unpackbits(members.value), 1 << MEMBER_BITS).astype(bool)
        for batch in batches:
            own = batch.filter(pa.array(present[_slots(batch.column(0).to_numpy().view(np.uint64), MEMBER_BITS)]))
            parts = [x.values.to_numpy().tobytes() for x in own.column(2)]
            yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(parts, pa.binary())],
                                             names=["set_code", "n", "shingles"])

    return rows.where(F.size("rarest") > 0).select("set_code", "n_shingles", "rarest").mapInArrow(
        find, "set_code long, n long, shingles binary")


def _compared(pairs: DataFrame, sets: Callable[[Broadcast], DataFrame],
              close: Callable[[int, int, int], bool]) -> DataFrame:
    """The pairs (a, b) for which ``close`` holds, given the common shingles and both sizes.

    Only sets in a pair move: each a goes to its b, where they stream past
    that one set.
    """
    wanted = (pairs.select(F.col("a").alias("set_code"), F.col("b").alias("head"))
              .unionByName(pairs.select(F.col("b").alias("set_code"), F.col("b").alias("head"))).distinct().checkpoint())

    @returning_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, own, own_n = None, None, 0
        for batch in batches:
            a, b = batch.column(0), batch.column(1)
            keep = []
            for code, at, n, shingles in zip(a.to_pylist(), b.to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                shingles = np.frombuffer(shingles.as_buffer(), np.uint64)
                if code == at:
                    head, own, own_n = at, shingles.copy(), n
                    keep.append(False)
                    continue
                common = len(own) + len(shingles) - len(distinct(np.concatenate((own, shingles))))
                keep.append(close(common, own_n, n))
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ordered = (wanted.join(sets(_members(wanted.select("set_code"))), "set_code")
               .select("set_code", "head", "n", "shingles")
               .repartition("head").sortWithinPartitions("head", F.col("set_code") != F.col("head")))
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def similar(docs: DataFrame, text: str, size: int, percent: int, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set codes whose whole sets reach the bound."""
    return _compared(pairs, lambda members: _whole_sets(docs, text, size, members),
                     lambda common, n, other_n: 100 * common >= percent * (n + other_n - common))


def sharing_enough(rows: DataFrame, percent: int, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose rarest shingles overlap as much as similar sets' must."""
    return _compared(pairs, lambda members: _rarest_parts(rows, members),
                     lambda common, n, other_n: enough_common(common, n, other_n, percent, max))


def enough_common(common, n, other_n, percent: int, greatest: Callable):
    """Whether sets with so many common n-grams among the rarest of both can be similar.

    Up to where the first of the two rarest parts ends, all common n-grams are
    in both; beyond it lie at most ``percent`` % of that set.  Works on numbers
    and on columns.
    """
    return (100 * common + percent * greatest(n, other_n)) * (100 + percent) >= 100 * percent * (n + other_n)


def linked_components(docs: DataFrame, text: str = "text", size: int = SHINGLE_WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """``docs`` without its text, with ``set_code``, ``n_shingles`` and ``component``.

    Those names get an underscore where ``docs`` has them already.  Two documents are linked if their sets' intersection is at least
    ``percent`` % of their union; a component holds all that links reach, and
    its value is one of its set codes.  Texts of fewer than ``size`` words have
    their whole word sequence as the only n-gram.  Texts without words, NULL
    ones included, have no set, and a NULL component: they are linked with
    nothing.

    The result is components, not links: two documents of one component need
    not be similar themselves, and pairs within a component that is already
    found are never compared, so neither the links nor their number for each
    document can be had from here.
    """
    spark = docs.sparkSession
    names = [c for c in docs.columns if c != text]
    docs = docs.select(F.col(text).alias("text"), *[F.col(c).alias(f"own_{k}") for k, c in enumerate(names)])
    text = "text"
    rows = save_table(incidence(docs, text, size, percent), new_run_dir(spark, "incidence"))
    cells = save_table(shared_cells(rows, percent), new_run_dir(spark, "shared-shingles"))
    groups = connected_components(similar(docs, text, size, percent, best_matches(cells, percent)))
    release_shuffles(spark)
    cells = with_least_edited_heads(between_components(cells, groups), percent)
    found = similar(docs, text, size, percent, best_matches(cells, percent, filtered=False))
    groups = connected_components(found.unionByName(as_links(groups)))
    release_shuffles(spark)

    cells = between_components(cells, groups)
    others = cells.select("shingle", *[F.col(c).alias(f"other_{c}") for c in cells.columns if c != "shingle"])
    pairs = (cells.join(others, "shingle").where("component < other_component")
             .where(possible_pair(*map(F.col, ("n", "place", "other_n", "other_place")), percent, F.least, F.greatest))
             .select(F.col("set_code").alias("a"), F.col("other_set_code").alias("b")).distinct())
    more = similar(docs, text, size, percent, sharing_enough(rows, percent, pairs))
    groups = connected_components(more.unionByName(as_links(groups))).withColumnRenamed("id", "set_code")
    release_shuffles(spark)
    found = {"set_code": F.col("set_code"), "n_shingles": F.col("n_shingles"),
             "component": F.coalesce("component", "set_code")}
    return rows.join(groups, "set_code", "left").select(
        *[F.col(f"own_{k}").alias(c) for k, c in enumerate(names)],
        *[value.alias(free_name(names, name)) for name, value in found.items()])


def best_matches(cells: DataFrame, percent: int, filtered: bool = True) -> DataFrame:
    """Pairs (a, b) of each set and, for each order of heads, the head it shares most columns with.

    If ``filtered``, heads of less than half the columns that a similar set
    would share are left out.
    """
    enough = enough_common(2 * F.col("count"), F.col("n"), F.col("n"), percent, F.greatest) if filtered else F.lit(True)
    best = []
    for head in HEADS:
        counts = (cells.where(F.col(head).isNotNull()).groupBy("set_code", head)
                  .agg(F.count(F.lit(1)).alias("count"), F.first("n").alias("n"))
                  .where(enough))
        best.append(counts.groupBy("set_code").agg(F.max(F.struct("count", head)).alias("best"))
                    .select(F.col("set_code").alias("a"), F.col(f"best.{head}").alias("b")))
    return reduce(DataFrame.unionByName, best)


def _stored(cells: DataFrame) -> DataFrame:
    """``cells`` as a written table, whose compressed columns take a fraction of a checkpoint's rows."""
    return save_table(cells, new_run_dir(cells.sparkSession, "cells"))


def between_components(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """The cells of columns that still hold sets of different components, with those."""
    placed = _stored(cells.select(*CELL).join(groups.withColumnRenamed("id", "set_code"), "set_code", "left")
                     .withColumn("component", F.coalesce("component", "set_code")))
    ends = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return _stored(placed.join(ends.where("low < high").select("shingle"), "shingle"))


def with_least_edited_heads(cells: DataFrame, percent: int) -> DataFrame:
    """``cells`` with new heads, none from a cell's own component.

    The first head of a column is the set with the fewest rarer n-grams.  In a
    group of near copies that is the least edited one, which most others are
    similar to.  The other heads are arbitrary.
    """
    picks = [F.min(F.struct((F.lit(0) if k else F.col("place")).alias("edits"),
                            F.xxhash64("set_code", F.lit(k)).alias("rank"),
                            "set_code", "n", "place", "component")).alias(f"pick_{k}") for k in range(SINGLE_MATCHES)]
    heads = []
    for k, head in enumerate(HEADS):
        pick = F.col(f"pick_{k}")
        possible = (pick["component"] != F.col("component")) & possible_pair(
            F.col("n"), F.col("place"), pick["n"], pick["place"], percent, F.least, F.greatest)
        heads.append(F.when(possible, pick["set_code"]).alias(head))
    return _stored(cells.join(cells.groupBy("shingle").agg(*picks), "shingle")
                   .select(*CELL, "component", *heads))


def possible_pair(n, place, other_n, other_place, percent: int, least: Callable, greatest: Callable):
    """Whether two sets with a common n-gram can be similar, by their sizes and its places in them.

    Neither set has more n-grams in common with the other than those from
    their first common one onward.  Works on columns and on arrays, given
    the two functions for them.
    """
    left = least(n - place, other_n - other_place)
    return ((least(n, other_n) * 100 >= greatest(n, other_n) * percent)
            & (left * (100 + percent) >= (n + other_n) * percent))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id, NULL ids last.

    Rows without words all stay.  Of repeated ids the row with the smallest
    text hash stays, and of repeated rows one.
    """
    digest = F.xxhash64(text)
    found = linked_components(docs.select(F.col(doc_id).alias("id"), digest.alias("digest"),
                                          F.col(text).alias("text")), **options)
    kept = found.where("component is not null").groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "digest")).alias("kept"))
    worded = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    own = free_name(docs.columns, "digest")
    kept = kept.select(F.col("kept.id").alias(free_name([*docs.columns, own], "kept_id")),
                       F.col("kept.digest").alias(free_name([*docs.columns, own], "kept_digest")))
    rows = docs.where(worded).withColumn(own, digest)
    rows = rows.join(kept, F.col(doc_id).eqNullSafe(F.col(kept.columns[0]))
                     & (F.col(own) == F.col(kept.columns[1])), "left_semi")
    return (rows.dropDuplicates([doc_id, own]).select(*docs.columns)
            .unionByName(docs.where(~worded)))
