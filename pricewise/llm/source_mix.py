"""Mixing document sources to target shares of words by fitting exact length counts.

The documents of each source are counted by their exact length in words. Whole epochs are
taken first; for the rest of the budget each length gives its proportional share of
documents, and a bounded knapsack over the lengths still free fills what rounding left.
Only lengths and their counts meet in one task, never documents. Which documents of a length
are taken follows from a seeded hash of their doc_id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.llm.tables import read_corpus, stored
from pricewise.llm.text_hashing import mix

WORD = r"[^\x20\x09-\x0D]+"
#: Words left to the knapsack; the budget above it is filled length by length, in an order that the seed gives.
KNAPSACK_WORDS = 20_000
#: Hash ranges in which the documents of one source and length are counted before they are ranked.
HASH_RANGES = 1024
SEED = 17


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add the target of each source to its row (source, source_size).

    Weights go round the sources in code point order, null last. A target stops at ``most``
    times the source's size and the excess is shared again by weight: sources reach their limit in the
    order of limit over weight, so running sums give the level at which the rest is met.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = (totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
            .withColumn("limit", most * F.col("source_size")))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    met = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (min(share, most) * F.sum("source_size").over(everything) - met) / left)
    open_level = F.max(F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))).over(everything)
    return rows.select("source", "source_size", F.least("limit", F.coalesce(open_level * F.col("weight"), "limit")).alias("target"))


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = SEED) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to ``budget`` or just below.

    What proportional shares leave over goes through the lengths in a seeded order, so that neither short nor long documents come first.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    order = np.argsort(mix(lengths.astype(np.uint64) + mix(np.array([seed], np.uint64))))
    for reserve in (KNAPSACK_WORDS, 0):
        if left <= 2 * KNAPSACK_WORDS:
            break
        for i in order:
            more = min(int(counts[i] - taken[i]), max(0, left - reserve) // int(lengths[i]))
            taken[i] += more
            left -= more * int(lengths[i])
    if not 0 < left <= 2 * KNAPSACK_WORDS:
        return taken
    reached_by = np.full(left + 1, -1, np.int64)
    reached_by[0] = 0
    items: list[tuple[int, int]] = [(0, 0)]
    for i in order:
        free, size = min(int(counts[i] - taken[i]), left // int(lengths[i])), 1
        while free > 0 and reached_by[left] < 0:
            copies = min(size, free)
            step = copies * int(lengths[i])
            new = np.flatnonzero((reached_by[:left + 1 - step] >= 0) & (reached_by[step:] < 0)) + step
            reached_by[new] = len(items)
            items.append((i, copies))
            free, size = free - copies, size * 2
    at = int(np.flatnonzero(reached_by >= 0)[-1])
    while at:
        i, copies = items[reached_by[at]]
        taken[i] += copies
        at -= copies * int(lengths[i])
    return taken


def _plan(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Whole epochs and further documents of each length of one source."""
    rows = rows.sort_values("size")
    total, target = int(rows["source_size"].iloc[0]), int(round(rows["target"].iloc[0]))
    whole = target // total
    extra = fit_lengths(rows["size"].to_numpy(), rows["n"].to_numpy(), target - whole * total, seed)
    return rows[["key", "size"]].assign(whole=whole, extra=extra)


def mix_sources(docs: DataFrame, keep: list[str], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2, seed: int = SEED) -> DataFrame:
    """Decide how often each document is taken so that the sources meet their target shares.

    ``docs`` needs doc_id, source and text. Returns one row per document: document (a struct of
    the ``keep`` columns), size (words), source_size, target and copies. Documents without words
    have size 0 and are taken as often as their whole source is. Null sources are one source. Rows
    equal in doc_id, source and size are taken together, so a source can pass its target by such repeats.
    An empty table gives no rows. The same rows and seed give the same choice.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")
    rank = F.xxhash64(F.lit(seed), "doc_id").alias("rank")
    sized = docs.select(F.struct(*keep).alias("document"), "source", key, word_count(F.col("text")).alias("size"), rank)
    narrow = stored(sized.drop("document"))
    targets = stored(source_targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most).withColumn("key", key))

    part = F.shiftrightunsigned("rank", 64 - HASH_RANGES.bit_length() + 1)
    ranges = narrow.where("size > 0").groupBy("key", "size", part.alias("part")).agg(F.count("*").alias("n"))
    lengths = ranges.groupBy("key", "size").agg(F.sum("n").alias("n")).join(targets.drop("source"), "key")
    plan = stored(lengths.groupBy("key").applyInPandas(lambda rows: _plan(rows, seed), "key string, size long, whole long, extra long"))

    before = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = (ranges.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(plan, ["key", "size"])
            .where("before < extra and extra <= before + n").select("key", "size", "part", (F.col("extra") - F.col("before")).alias("nth")))
    nth = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("rank"))
    signed = F.when(F.col("rank") < 0, 1).otherwise(0)
    cuts = (narrow.withColumn("part", part).join(last, ["key", "size", "part"]).withColumn("at", nth).where("at = nth")
            .select("key", "size", F.col("rank").alias("cut"), signed.alias("cut_sign")))
    chosen = plan.join(cuts, ["key", "size"], "left")
    taken = F.when((signed < F.col("cut_sign")) | ((signed == F.col("cut_sign")) & (F.col("rank") <= F.col("cut"))), 1).otherwise(0)
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    return (sized.drop("source").join(F.broadcast(targets.drop("source")) if targets.count() < 10_000 else targets.drop("source"), "key")
            .join(chosen, ["key", "size"], "left")
            .select("document", "size", "source_size", "target", (F.coalesce("whole", epochs) + taken).cast("long").alias("copies")))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each row of ``documents`` by a 5 : 2 : 1 mix of 150% of the corpus."""
    mixed = mix_sources(read_corpus(spark, folder, "documents"), ["doc_id"])
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
