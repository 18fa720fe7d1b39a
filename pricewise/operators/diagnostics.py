"""Distribution diagnostics: box-plot numbers, histograms, kernel densities and normal
probability plots, computed as Spark jobs instead of drawn.

None of these ships raw rows to the driver. Histograms and densities are aggregates;
probability plots rank value counts with distributed offsets and expand each value's
run of ranks in bounded chunks, so a value repeated on a third of the rows is still
spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.columns import clean_number, inv_norm_cdf
from pricewise.operators.ranking import START, exact_quantiles, expand_runs, key_offsets
from pricewise.operators.stats import attach

KDE_GRID = 200
# Beyond so many bandwidths a Gaussian kernel is zero in double precision.
KERNEL_REACH = 39.0


def stack_series(df: DataFrame, columns: dict[str, str | Column], value: str = "value") -> DataFrame:
    """Long form ``(series, value)`` of several numeric columns, missing values dropped."""
    cols = {k: (F.col(v) if isinstance(v, str) else v) for k, v in columns.items()}
    pairs = F.array(*[F.struct(F.lit(k).alias("series"), clean_number(c).alias(value))
                      for k, c in cols.items()])
    return df.select(F.inline(pairs)).where(F.col(value).isNotNull())


def box_stats(long: DataFrame, value: str = "value", by: Sequence[str] = ("series",), k: float = 1.5) -> DataFrame:
    """Per group: n, exact quartiles and median, whiskers and the number of outliers.

    Whiskers are the most extreme values inside the Tukey fences.
    """
    by = list(by)
    q = exact_quantiles(long, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    fences = q.select(*by, (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("_hi"))
    x = F.col(value)
    inside = (x >= F.col("_lo")) & (x <= F.col("_hi"))
    # One row per box: sent to the values, as a shuffle by group would bring each series into one task.
    whiskers = attach(long, F.broadcast(fences), by).groupBy(*by).agg(
        F.min(F.when(inside, x)).alias("lower_whisker"),
        F.max(F.when(inside, x)).alias("upper_whisker"),
        F.count_if(~inside).cast("bigint").alias("outliers"),
    )
    out = attach(q, whiskers, by)
    return out.select(*by, F.col("n").cast("bigint"), "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "outliers")


def auto_bin_count(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """Bin count of the 'auto' rule: the narrower of the Sturges and the Freedman-Diaconis
    widths, the latter floored at ``range / (2 sqrt(n))``."""
    rng = hi - lo
    if n <= 0 or rng <= 0:
        return 1
    sturges = rng / (math.log2(n) + 1.0)
    fd = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    width = min(sturges, max(fd, rng / (2.0 * math.sqrt(n))))
    if width <= 0:
        return 1
    return max(1, math.ceil(rng / width))


def histogram(df: DataFrame, value: str, bins: int | None = None) -> DataFrame:
    """Equal-width histogram with counts and densities, empty bins included.

    Bin ``i`` holds ``lower <= x < upper`` with edges ``min + i*range/k``; the last bin
    also holds the maximum. A constant column gives one bin of width one around it.
    """
    spark = df.sparkSession
    x = clean_number(value)
    values = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    q = exact_quantiles(values, "_x", {"q1": 0.25, "q3": 0.75})
    stats = attach(q, values.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"))).first()
    n = stats["n"]
    if not n:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint, density double")
    lo, hi = stats["lo"], stats["hi"]
    rng = hi - lo
    if rng == 0:
        k, left, width = 1, lo - 0.5, 1.0
    else:
        k = bins or auto_bin_count(n, lo, hi, stats["q1"], stats["q3"])
        left, width = lo, rng / k

    def edge(i: Column) -> Column:
        return F.lit(left) + i.cast("double") * F.lit(rng if rng else 1.0) / F.lit(float(k))

    guess = F.least(F.greatest(F.floor((F.col("_x") - F.lit(left)) / F.lit(width)) + 1, F.lit(1)), F.lit(k))
    # Correct the arithmetic guess against the exact edges, so ties at an edge go right.
    fixed = (
        F.when((F.col("_b") > 1) & (F.col("_x") < edge(F.col("_b") - 1)), F.col("_b") - 1)
        .when((F.col("_b") < k) & (F.col("_x") >= edge(F.col("_b"))), F.col("_b") + 1)
        .otherwise(F.col("_b"))
    )
    counts = (
        values.select("_x", guess.cast("int").alias("_b"))
        .select(fixed.cast("int").alias("bin"))
        .groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    )
    grid = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return out.select(
        "bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
        cnt.alias("count"), (cnt / (F.lit(float(n)) * F.lit(width))).alias("density"),
    )


def kde(df: DataFrame, value: str, gridsize: int = KDE_GRID, cut: float = 0.0) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth ``sd_samp * n^(-1/5)`` on a grid of
    ``gridsize`` points from ``min - cut*h`` to ``max + cut*h``.

    Equal values are counted first. Each distinct value then adds to the grid points within ``KERNEL_REACH`` bandwidths,
    and every task merges these into one sum per grid point.
    """
    spark = df.sparkSession
    x = clean_number(value)
    values = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    s = values.agg(F.count("_x").alias("n"), F.stddev_samp("_x").alias("sd"),
                   F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    schema = "point int, x double, density double"
    n, sd = s["n"], s["sd"]
    if not n or sd is None or sd == 0:
        return spark.createDataFrame([], schema)
    h = sd * n ** (-0.2)
    start, stop = s["lo"] - cut * h, s["hi"] + cut * h
    step = (stop - start) / (gridsize - 1) if gridsize > 1 else 0.0
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    place = lambda i: F.when(i == gridsize - 1, F.lit(stop)).otherwise(F.lit(start) + i * F.lit(step)) if gridsize > 1 else F.lit(start)
    first, last = F.lit(0), F.lit(gridsize - 1)
    if gridsize > 1:
        away = (F.col("_x") - start) / step
        first = F.greatest(F.ceil(away - KERNEL_REACH * h / step).cast("int"), first)
        last = F.least(F.floor(away + KERNEL_REACH * h / step).cast("int"), last)
    counts = values.groupBy("_x").agg(F.count(F.lit(1)).alias("_n"))
    near = counts.select("_x", "_n", F.explode(F.when(first <= last, F.sequence(first, last))).alias("_i"))
    kernel = F.exp(F.lit(-0.5) * F.pow((place(F.col("_i")) - F.col("_x")) / F.lit(h), 2))
    sums = near.groupBy("_i").agg(F.sum(F.col("_n") * kernel).alias("_sum"))
    grid = spark.range(gridsize).select(F.col("id").cast("int").alias("_i"))
    return grid.join(sums, "_i", "left").select((F.col("_i") + 1).alias("point"), place(F.col("_i")).alias("x"),
                                                (F.coalesce("_sum", F.lit(0.0)) * F.lit(norm)).alias("density"))


def ranked_values(long: DataFrame, value: str = "value", by: Sequence[str] = ("series",)) -> DataFrame:
    """Every present value with its 1-based ``position`` in ascending order within its
    group and the group size ``n``.

    Values are counted first; each distinct value gets the rank of its first copy from
    distributed offsets, and its run of ranks is expanded in bounded chunks.
    """
    by = list(by)
    counts = long.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt"))
    located = key_offsets(counts, by, [value], "_cnt")
    totals = counts.groupBy(*by).agg(F.sum("_cnt").alias("n"))
    located = attach(located, totals, by).select(*by, value, F.col("n").cast("bigint").alias("n"), START, "_cnt")
    return expand_runs(located, START, "_cnt", "position")


def plotting_position(position: Column, n: Column) -> Column:
    """Filliben's normal plotting positions: ``0.5^(1/n)`` at the top, its complement at
    the bottom, ``(i - 0.3175)/(n + 0.365)`` in between."""
    nd = n.cast("double")
    top = F.pow(F.lit(0.5), F.lit(1.0) / nd)
    return (
        F.when(position == n, top)
        .when(position == 1, F.lit(1.0) - top)
        .otherwise((position.cast("double") - 0.3175) / (nd + 0.365))
    )


def normal_qq_points(long: DataFrame, value: str = "value", by: Sequence[str] = ("series",)) -> DataFrame:
    """Sorted values paired with standard normal quantiles of their plotting positions."""
    ranked = ranked_values(long, value, by)
    return ranked.select(*by, F.col("position").cast("bigint"), F.col(value).alias("sample_value"),
                         inv_norm_cdf(plotting_position(F.col("position"), F.col("n"))).alias("theoretical"))


def normal_qq_fit(long: DataFrame, value: str = "value", by: Sequence[str] = ("series",)) -> DataFrame:
    """Per group: least-squares slope and intercept of the sorted values on the normal
    quantiles, their correlation, and the population skewness of the values."""
    by = list(by)
    # Unpacked from an array, each quantile is computed once and not again in every sum that uses it.
    point = F.struct("sample_value", "theoretical")
    pts = normal_qq_points(long, value, by).select(*by, F.inline(F.array(point)))
    fit = pts.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.regr_slope("sample_value", "theoretical").alias("slope"),
        F.regr_intercept("sample_value", "theoretical").alias("intercept"),
        F.corr("sample_value", "theoretical").alias("r"),
    )
    shape = long.groupBy(*by).agg(F.var_pop(value).alias("_m2"), F.skewness(value).alias("_g1"))
    out = attach(fit, shape, by)
    return out.select(*by, "n", "slope", "intercept", "r",
                      F.when(F.col("_m2") > 0, F.col("_g1")).alias("skewness"))
