"""Mix sources to target weights by repeating or leaving out whole documents.

Every document of a source has the same expected number of copies, the
source's target over its size.  The whole part is taken as it is; the
fractional parts are settled by pivotal rounding: two documents at a time, one
gives expected words to the other, by chance in either direction, until one of
the two is certain.  A source's expected words never change on the way, so
what it takes misses its target by part of one small document.

The pairing runs as a reduction tree.  Groups of bounded size settle their own
documents and pass on their smallest few and the one left over; the groups of
the next level combine those, until one group for each source is left.  Only ids, sizes and chances move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import new_run_dir, save_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0
GROUP_ROWS = 50_000
PASSED_ON = 4
FAN_IN = 1_000


def word_count(text: Column) -> Column:
    """Words of a text as white space separates them; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, n_units, target) from rows (source, size, n_rows).

    Sources in code point order, NULL last, take ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``most_copies`` times its
    source's size; the excess goes to the others by weight.  The level that
    the uncapped ones reach is the highest of the levels found by capping the
    sources in the order in which they fill up.  There is one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
                                          F.count(F.lit(1)).alias("n_units"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most_copies)
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    return (sources.withColumn("level", level)
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "n_units", "target"))


def pair_off(words: np.ndarray, chance: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Chances after pairing the documents in order; all but one at most are 0 or 1."""
    chance = chance.copy()
    held = None
    for i in range(len(words)):
        if held is None:
            held = i
            continue
        gives, takes = chance[i] * words[i], (1 - chance[i]) * words[i]
        has, lacks = chance[held] * words[held], (1 - chance[held]) * words[held]
        up, down = min(lacks, gives), min(has, takes)
        if draws[i] * (up + down) < down:
            chance[held] = 1.0 if lacks <= gives else chance[held] + up / words[held]
            chance[i] = 0.0 if gives <= lacks else chance[i] - up / words[i]
        else:
            chance[held] = 0.0 if has <= takes else chance[held] - down / words[held]
            chance[i] = 1.0 if takes <= has else chance[i] + down / words[i]
        held = next((k for k in (i, held) if 0 < chance[k] < 1), None)
    return chance


def settle_last(words: np.ndarray, chance: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Settle every document, from the largest down.

    What one gains or loses by its draw, the next ones give or take, so that
    the words left over in the end are at most about the smallest document.
    """
    owed = 0.0
    out = np.empty(len(words))
    for i in range(len(words)):
        likely = min(1.0, max(0.0, chance[i] + owed / words[i]))
        out[i] = draws[i] < likely
        owed += (chance[i] - out[i]) * words[i]
    return out


def copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
           seed: int = 0, group_rows: int = GROUP_ROWS, **targets) -> DataFrame:
    """(source, doc_id, digest, size, n_rows, source_size, target, copies) per different document.

    Repeated rows (same source, id and text) are one document of ``n_rows``
    rows, all taken equally often.  Texts without words, NULL ones included,
    have size 0 and stay once.  The draws are hashes of ids and texts, so
    reruns agree.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(source).cast("string").alias("source"), F.col(doc_id).alias("doc_id"),
                       F.xxhash64(text).alias("digest"), word_count(F.col(text)).alias("size"))
    units = save_table(rows.groupBy("source", "doc_id", "digest", "size")
                       .agg(F.count(F.lit(1)).alias("n_rows")), new_run_dir(spark, "mix-units"))
    totals = source_targets(units, **targets)
    same = units["source"].eqNullSafe(totals["source"])
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    slots = F.ceil(F.col("n_units") / group_rows)
    state = (units.join(totals, same).drop(totals["source"])
             .withColumn("whole", F.floor(rate)).withColumn("chance", rate - F.col("whole"))
             .withColumn("slot", F.pmod(F.xxhash64("digest", "doc_id"), slots)))

    def pair(final: bool):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["words", "digest", "doc_key"], ascending=False, ignore_index=True)
            words, chance, draws = (group[c].to_numpy(float) for c in ("words", "chance", "draw"))
            paired = len(words) if final else max(0, len(words) - PASSED_ON)
            rule = settle_last if final else pair_off
            chance[:paired] = rule(words[:paired], chance[:paired], draws[:paired])
            return group.assign(chance=chance)
        return run

    settled, level, final = [state.where("chance = 0")], 0, False
    state = state.where("chance > 0")
    widest = int(totals.agg(F.max(F.ceil(F.col("n_units") / group_rows))).first()[0] or 1)
    while not final:
        final = level > 0 and widest == 1
        draw = F.xxhash64("digest", "doc_id", F.lit(seed), F.lit(level)) / float(1 << 64) + 0.5
        state = state.withColumns({"draw": draw, "words": F.col("size") * F.col("n_rows"),
                                   "doc_key": F.col("doc_id").cast("string")})
        state = state.withColumn("class", F.floor(F.log2("words")))
        groups = ["source"] if final else ["source", "class", "slot"]
        state = save_table(state.groupBy(*groups).applyInPandas(pair(final), state.schema),
                           new_run_dir(spark, f"mix-level-{level}"))
        settled.append(state.where("chance in (0, 1)").select(*settled[0].columns))
        state = state.where("chance > 0 and chance < 1").select(*settled[0].columns)
        if level or widest > 1:
            state = state.withColumn("slot", F.floor(F.col("slot") / FAN_IN))
            widest = -(-widest // FAN_IN)
        level += 1
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result.select("source", "doc_id", "digest", "size", "n_rows", "source_size", "target",
                         (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; columns as in ``docs``."""
    taken = copies(docs, doc_id, text, source, **options).where("copies > 0").select(
        F.col("source").alias("_source"), F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), "copies")
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(taken, F.col("row")[source].cast("string").eqNullSafe(F.col("_source"))
                       & F.col("row")[doc_id].eqNullSafe(F.col("_id"))
                       & (F.xxhash64(F.col("row")[text]) == F.col("_digest")))
    return (joined.select("row", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))
