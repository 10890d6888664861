"""Mixing sources to target weights, document by document.

Each source has a budget of words.  Whole copies of the source are taken while
they fit; what is left is a subset-sum problem, solved on the number of
documents of each exact length and not on documents: every length gives its
proportional share, the longest lengths fill up to the last few documents, and
a bounded-knapsack dynamic programme finds the counts that meet the rest.  A
seeded hash then chooses as many documents of each length, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagewise.llm.text import as_bytes

LOTS = 64
_PLAN = "source string, size bigint, source_size bigint, target double, copies int, more bigint"


def word_count(text: str | Column = "text") -> Column:
    """Column with the number of words, separated by ASCII white space, of a text column."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(text.split()) for text in texts.to_pylist()], pa.int64())

    return count(as_bytes(text))


def _ones(bits: int) -> np.ndarray:
    """Places of the ones in a whole number."""
    octets = np.frombuffer(bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8)
    some = np.flatnonzero(octets)
    row, place = np.nonzero(np.unpackbits(octets[some, None], axis=1, bitorder="little"))
    return 8 * some[row] + place


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of ``counts`` documents of each size to take so that the sizes add up to ``budget``, or just under."""
    sizes, counts = [int(x) for x in sizes], [int(x) for x in counts]
    total = sum(s * c for s, c in zip(sizes, counts, strict=True))
    budget = max(0, min(budget, total))
    take = [c * budget // total if s else 0 for s, c in zip(sizes, counts, strict=True)] if total else [0] * len(sizes)
    left = budget - sum(s * t for s, t in zip(sizes, take, strict=True))
    longest_first = sorted((i for i in range(len(sizes)) if sizes[i]), key=lambda i: -sizes[i])
    for i in longest_first:
        # leave room for two more of the longest, which the programme below fits exactly
        more = min(counts[i] - take[i], max(0, left - 2 * sizes[longest_first[0]]) // sizes[i])
        take[i] += more
        left -= more * sizes[i]
    # for every sum, the step that reached it first: its way back, however many steps there are
    reached, steps, within, first = 1, [], (1 << (left + 1)) - 1, np.zeros(left + 1, np.int32)
    for i in longest_first:
        lot, free = 1, counts[i] - take[i]
        while free and lot * sizes[i] <= left and not reached >> left & 1:
            lot = min(lot, free)
            further = reached << lot * sizes[i] & within
            new = further ^ (further & reached)
            if new:
                steps.append((i, lot))
                first[_ones(new)] = len(steps)
                reached |= new
            free, lot = free - lot, 2 * lot
    at = reached.bit_length() - 1
    while at:
        i, lot = steps[first[at] - 1]
        take[i] += lot
        at -= lot * sizes[i]
    return np.array(take, np.int64)


def targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Target of each source (source, source_size): weights dealt in source order, capped, the excess reshared.

    The caps that bind are those of the sources smallest for their weight, so
    one ordered pass over the sources finds the level at which the rest share.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    dealt = sources.withColumn("_weight", weight).withColumn("_cap", most * F.col("source_size"))
    by_need = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    level = ((share * F.sum("source_size").over(every) - F.sum("_cap").over(by_need) + F.col("_cap"))
             / (F.sum("_weight").over(every) - F.sum("_weight").over(by_need) + F.col("_weight")))
    dealt = dealt.withColumn("_level", level)
    shared = F.max(F.when(F.col("_level") <= F.col("_cap") / F.col("_weight"), F.col("_level"))).over(every)
    return dealt.select("source", "source_size",
                        F.least(F.col("_cap"), F.coalesce(shared * F.col("_weight"), "_cap")).alias("target"))


def mix(docs: DataFrame, size: str, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 42) -> DataFrame:
    """All rows of ``docs`` (doc_id, source and a column ``size``) with source_size, target and copies.

    Copies is how often the mix takes a document.  Sources, in code point order
    with null last, share ``share`` times all sizes by the repeated weights; none
    gets more than ``most`` times its own size, and no document more than
    ``most`` rounded up copies.  Documents of size 0 get the whole copies only.
    """
    lot = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(LOTS)).cast("int")
    counted = docs.select("source", F.col(size).alias("size"), lot.alias("lot")).groupBy("source", "size", "lot").count()
    lengths = counted.groupBy("source", "size").agg(F.sum("count").alias("n"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    wanted = targets(sources, weights, share, most).withColumnRenamed("source", "_source")
    known = lengths.join(wanted, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        whole, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        copies = int(target // whole) if whole else 0
        rows = rows.sort_values("size")
        more = fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), round(target - copies * whole))
        return rows.drop(columns="n").assign(copies=copies, more=more)

    # one group per source: its distinct lengths, not its documents
    chosen = known.groupBy("source").applyInPandas(plan, _PLAN)
    before = Window.partitionBy("source", "size").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counted.withColumn("ahead", F.coalesce(F.sum("count").over(before), F.lit(0)))
    lots = ahead.alias("a").join(
        chosen.alias("c"), F.expr("a.source <=> c.source AND a.size = c.size")).select(
        F.col("a.source").alias("_source"), F.col("a.size").alias("_size"), F.col("lot").alias("_lot"),
        F.col("ahead").alias("_ahead"), "source_size", "target", F.col("copies").alias("_whole"), F.col("more").alias("_more"))
    within = Window.partitionBy("source", size, "_mine").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    own = docs.withColumn("_mine", lot).withColumn("_rank", F.row_number().over(within))
    joined = own.join(lots, own["source"].eqNullSafe(lots["_source"]) & (own[size] == lots["_size"])
                      & (own["_mine"] == lots["_lot"]))
    copies = F.col("_whole") + (F.col("_ahead") + F.col("_rank") <= F.col("_more")).cast("int")
    return joined.select(*[own[c] for c in docs.columns], "source_size", "target", copies.alias("copies"))
