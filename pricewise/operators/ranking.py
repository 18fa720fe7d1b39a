"""Exact ranks and exact quantiles without funnelling a group through one task.

An unpartitioned window (``ROW_NUMBER() OVER (ORDER BY x)``) sends every row to a single
task, and Spark's ``percentile`` aggregate merges every distinct value of a group in one
buffer. Both break when one item, or one repeated value, holds a large share of the rows.
The operators here work on *key counts* instead:

1. Rows are collapsed to one count per value with a map-side combining ``groupBy``.
2. Each group's keys are cut into ``ranges`` value ranges at boundaries taken from a
   mergeable quantile sketch (``percentile_approx``). The boundaries only balance the
   work; results stay exact. They are checkpointed so that every use sees the same cut.
3. Range totals are prefix-summed per group (a table of at most ``ranges`` rows per
   group), and a window partitioned by ``(group, range)`` cumulates the keys inside
   each range. Every key then knows the 0-based rank of its first row.

Quantiles read the keys covering the target ranks; ranked values expand each key's run of
ranks, in bounded chunks spread over the cluster. Ranks of whole rows come from one range
partition of the rows and a count per range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.columns import clean_number, null_safe_join_condition
from pricewise.session import materialize, range_count

GROUP = "_grp"
VALUE = "_val"
WEIGHT = "_cnt"
START = "_start"
# Breaks ties between equal rows.
TIE_SEED = 17
# Ranks expanded from one run per output row before a round-robin spread.
RANK_CHUNK = 1 << 16
# Keys a group needs before it is cut into another value range (automatic cut only).
KEYS_PER_RANGE = 1 << 12


def _with_group_keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add a constant group key when ``by`` is empty so every step can group and join."""
    if by:
        return df, list(by)
    return df.withColumn(GROUP, F.lit(0)), [GROUP]


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Null-safe equi-join on ``keys`` that keeps one copy of each key column."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"{k}__r")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"{k}__r"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"{k}__r" for k in keys])


def key_offsets(keys: DataFrame, by: Sequence[str], order: Sequence[str], weight: str,
                ranges: int | None = None, accuracy: int = 1000) -> DataFrame:
    """Add ``_start``: total weight of the keys before each key in its group, in ``order``.

    ``keys`` holds one row per distinct ``(by, order)`` combination with a positive
    ``weight``; the first ``order`` column must be numeric (it drives the range cut).
    Without ``ranges``, each group is cut into at most one range per shuffle partition
    and about one per ``KEYS_PER_RANGE`` keys; an explicit ``ranges`` cuts every group
    into that many.
    """
    spark = keys.sparkSession
    auto = ranges is None
    ranges = ranges or range_count(spark)
    by = list(by)
    lead = order[0]
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        bounds = keys.groupBy(*by).agg(
            F.percentile_approx(F.col(lead), probs, accuracy).alias("_bounds"),
            F.count(F.lit(1)).alias("_keys"),
        )
        if auto:
            # A group gets about one range per KEYS_PER_RANGE keys: keep every step-th
            # bound, so small groups skip the cut and large ones keep all ranges.
            need = F.greatest(F.lit(1), F.ceil(F.col("_keys") / F.lit(KEYS_PER_RANGE)))
            step = F.ceil(F.lit(ranges) / need)
            bounds = bounds.withColumn(
                "_bounds", F.filter(F.col("_bounds"), lambda b, i: (i + 1) % step == 0))
        bounds = materialize(bounds.drop("_keys"))
        cut = _join_on(keys, bounds, by)
        cut = cut.withColumn(
            "_range", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(lead)))
        ).drop("_bounds")
    else:
        cut = keys.withColumn("_range", F.lit(0))
    totals = cut.groupBy(*by, "_range").agg(F.sum(weight).alias("_range_total"))
    before_range = Window.partitionBy(*by).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = totals.withColumn(
        "_range_start", F.coalesce(F.sum("_range_total").over(before_range), F.lit(0))
    ).drop("_range_total")
    within = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cut = cut.withColumn("_in_range", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    out = _join_on(cut, totals, [*by, "_range"])
    return out.withColumn(START, F.col("_range_start") + F.col("_in_range")).drop(
        "_range", "_range_start", "_in_range"
    )


def order_statistics(df: DataFrame, value: str, ranks: dict[str, Callable[[Column], Column]],
                     by: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Values at chosen 0-based ranks of each group's sorted non-NULL, non-NaN values.

    ``ranks`` maps an output name to a function of the group count ``n`` giving a 0-based
    rank; a rank outside ``0..n-1`` gives NULL. Returns one row per group with ``n``.
    """
    base, keys_by = _with_group_keys(df.select(*by, clean_number(value).alias(VALUE)), by)
    groups = base.groupBy(*keys_by).agg(F.count(VALUE).alias("n"))
    counts = (
        base.where(F.col(VALUE).isNotNull())
        .groupBy(*keys_by, VALUE)
        .agg(F.count(F.lit(1)).alias(WEIGHT))
    )
    located = key_offsets(counts, keys_by, [VALUE], WEIGHT, ranges)
    located = _join_on(located, groups.where(F.col("n") > 0), keys_by)
    n = F.col("n")
    covers = {
        name: (F.col(START) <= fn(n)) & (fn(n) < F.col(START) + F.col(WEIGHT))
        for name, fn in ranks.items()
    }
    any_hit = None
    for c in covers.values():
        any_hit = c if any_hit is None else any_hit | c
    picked = located.where(any_hit).groupBy(*keys_by).agg(
        *[F.max(F.when(c, F.col(VALUE))).alias(name) for name, c in covers.items()]
    )
    out = _join_on(groups, picked, keys_by, "left")
    return out.select(*[F.col(k) for k in by], "n", *ranks.keys())


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                    by: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Exact quantiles interpolated linearly at 0-based position ``(n-1)p``.

    Returns one row per group present in ``df`` with ``n`` (count of non-NULL, non-NaN
    values) and one column per entry of ``probs`` (NULL when ``n = 0``). Matches SQL
    ``percentile``/``quantile_cont`` but never holds a whole group in one task.
    """
    ranks: dict[str, Callable[[Column], Column]] = {}
    for name, p in probs.items():
        ranks[f"_{name}_lo"] = lambda n, p=p: F.floor((n - 1).cast("double") * F.lit(float(p)))
        ranks[f"_{name}_hi"] = lambda n, p=p: F.ceil((n - 1).cast("double") * F.lit(float(p)))
    stats = order_statistics(df, value, ranks, by, ranges)
    cols = [F.col(k) for k in by] + [F.col("n")]
    for name, p in probs.items():
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo_v, hi_v = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        cols.append(F.when(frac == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * frac).alias(name))
    return stats.select(*cols)


def expand_runs(df: DataFrame, start: str, count: str, out: str = "position",
                chunk: int = RANK_CHUNK) -> DataFrame:
    """One row per rank of each run ``start + 1 .. start + count``.

    A run is first cut into chunks of at most ``chunk`` ranks, the chunks are spread
    round-robin over the cluster, and only then expanded, so a run covering a third of
    all rows is expanded by many tasks.
    """
    other = [c for c in df.columns if c not in (start, count)]
    chunks = df.select(*other, start, count,
                       F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / chunk))).alias("_chunk"))
    spread = chunks.repartition(df.sparkSession.sparkContext.defaultParallelism)
    first = F.col(start) + F.col("_chunk") * chunk + 1
    last = F.least(F.col(start) + F.col(count), first + chunk - 1)
    return spread.select(*other, F.explode(F.sequence(first, last)).alias(out))


def number_rows(df: DataFrame, order: Sequence[str], out: str, ranges: int | None = None) -> DataFrame:
    """Add the 0-based place of each row in the order of the columns ``order``; equal rows take theirs in any order.

    Whole rows are shuffled once, into ``ranges`` ranges of the order (one per shuffle partition by default). A random
    number breaks ties, so a value that a third of the rows share is spread over several ranges. The sorted rows are
    stored, since their places must not change when a task runs again.
    """
    spark = df.sparkSession
    spread = df.withColumn("_tie", F.rand(TIE_SEED)).repartitionByRange(ranges or range_count(spark), *order, "_tie")
    rows = materialize(spread.sortWithinPartitions(*order).drop("_tie").withColumn("_id", F.monotonically_increasing_id()))
    # The id holds the partition above its lowest 33 bits and the place within it in these.
    rows = rows.withColumn("_part", F.shiftright("_id", 33))
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_range_total"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_range_total").over(earlier), F.lit(0)).alias("_first"))
    # One row per range.
    numbered = rows.join(F.broadcast(starts), "_part")
    return numbered.select(*df.columns, (F.col("_first") + F.col("_id").bitwiseAND((1 << 33) - 1)).alias(out))


def global_rank(df: DataFrame, value: str, by: Sequence[str] = (), position: str = "position",
                total: str = "total", ranges: int | None = None) -> DataFrame:
    """Every row with a present ``value`` plus its 1-based ``position`` in value order
    within its group and the group's row ``total``.

    Rows with equal values take consecutive positions in an arbitrary order; rows with a NULL or NaN value are dropped.
    """
    rows = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    placed = number_rows(rows, [*by, value], START, ranges)
    if by:
        # Stored first, so that the join can split a group that holds very many rows.
        groups = materialize(placed.groupBy(*by).agg(F.min(START).alias("_first"), F.count(F.lit(1)).alias(total)))
        placed = _join_on(placed, groups, by)
    else:
        placed = placed.withColumn("_first", F.lit(0)).withColumn(total, F.lit(placed.count()))
    return placed.select(*df.columns, (F.col(START) - F.col("_first") + 1).cast("bigint").alias(position), F.col(total).cast("bigint"))


def approx_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                     by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Quantiles from Spark's mergeable sketch: rank error at most ``n / accuracy``."""
    x = clean_number(value)
    names = list(probs)
    agg = df.groupBy(*by).agg(
        F.count(x).alias("n"),
        F.percentile_approx(x, [probs[k] for k in names], accuracy).alias("_q"),
    )
    return agg.select(
        *by, "n", *[F.col("_q")[i].cast("double").alias(k) for i, k in enumerate(names)]
    )


__all__ = [
    "approx_quantiles",
    "exact_quantiles",
    "global_rank",
    "key_offsets",
    "number_rows",
    "order_statistics",
    "null_safe_join_condition",
]
