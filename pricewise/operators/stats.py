"""Descriptive statistics: moments in both conventions, modes, ranges, group reports.

Two conventions coexist for spread and shape. Population statistics divide by ``n``
(``var_pop``, ``g1 = m3 / m2^1.5``, ``g2 = m4 / m2^2 - 3``); the sample convention divides
by ``n - 1`` and bias-adjusts shape (``G1``, ``G2``). Callers pick one explicitly; bare
``stddev``/``variance`` (sample statistics in Spark) are never used implicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.columns import clean_number
from pricewise.operators.ranking import _join_on, exact_quantiles
from pricewise.session import materialize


def attach(df: DataFrame, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add per-group statistics to every row.

    Whole-table statistics are a single row: it is computed once and added as literals,
    so the rows pass through one projection with no join. Grouped statistics are joined
    null-safely on ``by`` and adaptive execution picks the join strategy from their
    measured size.
    """
    if not by:
        return with_values(df, stats)
    return _join_on(df, stats, by, "left")


def with_values(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the columns of a one-row ``stats`` DataFrame to ``df`` as literals (NULL when
    ``stats`` has no row)."""
    row = stats.first()
    cols = [F.lit(row[f.name] if row is not None else None).cast(f.dataType).alias(f.name)
            for f in stats.schema.fields]
    return df.select("*", *cols)


def _shape(n: Column, m2: Column, g1: Column, g2: Column) -> dict[str, Column]:
    nd = n.cast("double")
    skew_adj = F.when(n > 2, g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))
    kurt_adj = F.when(n > 3, ((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3)))
    return {"skew_adj": skew_adj, "kurt_adj": kurt_adj}


def moment_columns(x: Column) -> list[Column]:
    """Aggregate expressions for count, mean, extremes, spread and shape of ``x``."""
    return [
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.var_pop(x).alias("var_pop"),
        F.var_samp(x).alias("var_samp"),
        F.stddev_pop(x).alias("sd_pop"),
        F.stddev_samp(x).alias("sd_samp"),
        F.skewness(x).alias("_g1"),
        F.kurtosis(x).alias("_g2"),
    ]


def finish_moments(agg: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Turn ``moment_columns`` output into the published statistics with NULL guards."""
    n = F.col("n")
    zero_spread = F.col("var_pop").isNull() | (F.col("var_pop") == 0)
    g1 = F.when(~zero_spread, F.col("_g1"))
    g2 = F.when(~zero_spread, F.col("_g2"))
    shape = _shape(n, F.col("var_pop"), g1, g2)
    return agg.select(
        *by,
        "n", "mean", "min", "max",
        (F.col("max") - F.col("min")).alias("price_range"),
        "var_pop", "var_samp", "sd_pop", "sd_samp",
        g1.alias("skew_pop"), shape["skew_adj"].alias("skew_adj"),
        g2.alias("kurt_pop"), shape["kurt_adj"].alias("kurt_adj"),
    )


def moments(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, min, max, range, population and sample spread, and shape in both
    conventions, over the present (non-NULL, non-NaN) values of ``value``."""
    x = clean_number(value)
    return finish_moments(df.groupBy(*by).agg(*moment_columns(x)), by)


def describe(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample sd, min, interpolated quartiles and max (the usual summary)."""
    x = clean_number(value)
    basic = df.groupBy(*by).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd_samp"),
        F.min(x).alias("min"), F.max(x).alias("max"),
    )
    quarts = exact_quantiles(df, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by).drop("n")
    return _join_on(basic, quarts, by) if by else with_values(basic, quarts)


def price_moments_table(df: DataFrame, value: str = "price") -> DataFrame:
    """One row: moments in both conventions plus interpolated quartiles."""
    m = moments(df, value)
    q = exact_quantiles(df, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    both = with_values(m, q)
    return both.select(
        F.col("n").cast("bigint"), "mean", "min", "max", "price_range", "q1", "median", "q3",
        "var_pop", "var_samp", "sd_pop", "sd_samp", "skew_pop", "skew_adj", "kurt_pop",
        "kurt_adj",
    )


def group_moments(df: DataFrame, value: str, by: Sequence[str], as_written: bool = False) -> DataFrame:
    """Per group: n, mean, range, population sd and variance, skewness and kurtosis.

    Shape uses the group's own mean and population sd. ``as_written=True`` measures
    every group's shape against the whole table's mean and sd instead.
    """
    x = clean_number(value)
    if not as_written:
        agg = df.groupBy(*by).agg(
            F.count(x).alias("n"), F.avg(x).alias("mean"),
            (F.max(x) - F.min(x)).alias("price_range"),
            F.stddev_pop(x).alias("sd_pop"), F.var_pop(x).alias("var_pop"),
            F.skewness(x).alias("_g1"), F.kurtosis(x).alias("_g2"),
        )
        spread = F.col("var_pop")
        ok = spread.isNotNull() & (spread > 0)
        return agg.select(
            *by, F.col("n").cast("bigint"), "mean", "price_range", "sd_pop", "var_pop",
            F.when(ok, F.col("_g1")).alias("skewness"),
            F.when(ok, F.col("_g2")).alias("kurtosis"),
        )
    glob = df.agg(F.avg(x).alias("_mu"), F.stddev_pop(x).alias("_sigma"))
    rows = attach(df.select(*by, x.alias("_x")), glob)
    d = F.col("_x") - F.col("_mu")
    agg = rows.groupBy(*by).agg(
        F.count("_x").alias("n"), F.avg("_x").alias("mean"),
        (F.max("_x") - F.min("_x")).alias("price_range"),
        F.stddev_pop("_x").alias("sd_pop"), F.var_pop("_x").alias("var_pop"),
        F.sum(d * d * d).alias("_s3"), F.sum(d * d * d * d).alias("_s4"),
        F.first("_sigma").alias("_sigma"),
    )
    nd = F.col("n").cast("double")
    s = F.col("_sigma")
    ok = (F.col("n") > 0) & (s > 0)
    return agg.select(
        *by, F.col("n").cast("bigint"), "mean", "price_range", "sd_pop", "var_pop",
        F.when(ok, F.col("_s3") / (nd * F.pow(s, 3))).alias("skewness"),
        F.when(ok, F.col("_s4") / (nd * F.pow(s, 4)) - 3).alias("kurtosis"),
    )


def modes(df: DataFrame, column: str, numeric: bool = False) -> DataFrame:
    """Every value tied for the highest frequency (NULL and NaN ignored) with its count.

    Counting is a map-side combining ``groupBy``, checkpointed once; the highest count
    is read from it and applied as a literal filter, so a very common value never lands
    in one task as raw rows.
    """
    x = clean_number(column) if numeric else F.col(column)
    counts = materialize(df.select(x.alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("frequency")
    ))
    top = counts.agg(F.max("frequency").alias("_top"))
    return attach(counts, top).where(F.col("frequency") == F.col("_top")).drop("_top")


def most_frequent(df: DataFrame, column: str) -> DataFrame:
    """The single most frequent value, NULL counting as a value of its own.

    Ties go to the smallest non-NULL value; NULL wins only when it alone has the top count.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("frequency"))
    # Order by count, then present before NULL, then the smaller value (negated order key).
    best = F.min_by(F.struct(F.col(column).alias("value"), F.col("frequency")),
                    F.struct(-F.col("frequency"), F.col(column).isNull(), F.col(column)))
    return counts.agg(best.alias("_b")).select("_b.value", "_b.frequency")


def mode_value(df: DataFrame, column: str) -> DataFrame:
    """One row: the most frequent non-NULL value, ties to the smallest (NULL if none)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("_freq")
    )
    return counts.agg(
        F.min_by(F.col(column), F.struct(-F.col("_freq"), F.col(column))).alias("mode")
    )


def modal_year(df: DataFrame, column: str = "month_yr", as_written: bool = False) -> DataFrame:
    """Most frequent two-digit year (the last two characters of the period text).

    By default rows are counted per year. ``as_written=True`` counts per whole period text
    and returns the distinct years of the busiest periods.
    """
    text = F.col(column)
    rows = df.where(text.isNotNull() & (F.length(text) >= 2))
    year = F.substring(text, -2, 2)
    if not as_written:
        counts = materialize(rows.groupBy(year.alias("year_2d")).agg(F.count(F.lit(1)).alias("frequency")))
        top = counts.agg(F.max("frequency").alias("_top"))
        return attach(counts, top).where(F.col("frequency") == F.col("_top")).drop("_top")
    per_period = materialize(rows.groupBy(text.alias("_period")).agg(F.count(F.lit(1)).alias("frequency")))
    top = per_period.agg(F.max("frequency").alias("_top"))
    best = attach(per_period, top).where(F.col("frequency") == F.col("_top"))
    return best.select(F.substring("_period", -2, 2).alias("year_2d"), "frequency").distinct()


def value_range(df: DataFrame, value: str, by: Sequence[str] = (), digits: int | None = None) -> DataFrame:
    """Minimum, maximum and their difference."""
    x = clean_number(value)
    agg = df.groupBy(*by).agg(F.min(x).alias("min"), F.max(x).alias("max"))
    rng = F.col("max") - F.col("min")
    if digits is not None:
        rng = F.round(rng, digits)
    return agg.withColumn("price_range", rng)
