"""Trends: yearly, monthly and seasonal means, cheapest month and market per item.

All are grouped aggregates with map-side partial aggregation; the groups (items,
markets, months, years) are few, so the final aggregates are tiny. Argmins use
``min_by`` over a struct so ties resolve deterministically without a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions.columns import clean_number, month_label

MONTHS = tuple(range(1, 13))


def calendar_parts(df: DataFrame, date_col: str = "price_date") -> DataFrame:
    """Add ``year``, ``month`` and the English ``month_label`` of a date column."""
    d = F.col(date_col)
    return df.withColumn("year", F.year(d)).withColumn("month", F.month(d)).withColumn(
        "month_label", month_label(d)
    )


def mean_by(df: DataFrame, keys: Sequence[str], value: str = "price",
            drop_null_keys: bool = True) -> DataFrame:
    """Row count ``n`` and ``mean_price`` per key combination (rows with a NULL key dropped)."""
    rows = df
    if drop_null_keys:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(clean_number(value)).alias("mean_price")
    )


def yearly_trend(df: DataFrame, date_col: str = "price_date", value: str = "price") -> DataFrame:
    """Mean price per calendar year of ``date_col``."""
    return mean_by(df.withColumn("year", F.year(date_col)), ["year"], value)


def monthly_seasonality(df: DataFrame, date_col: str = "price_date", value: str = "price") -> DataFrame:
    """Mean price per calendar month, pooling all years, with the month label."""
    rows = df.where(F.col(date_col).isNotNull()).withColumn("month", F.month(date_col))
    agg = mean_by(rows, ["month"], value)
    return agg.select("month", month_label(F.make_date(F.lit(2000), F.col("month"), F.lit(1))).alias("month_label"),
                      "n", "mean_price")


def seasonal_pivot(df: DataFrame, item_col: str = "spices", date_col: str = "price_date",
                   value: str = "price") -> DataFrame:
    """Item by calendar-month matrix of mean prices, always twelve columns ``m01..m12``.

    Written as twelve conditional averages in one aggregate: a single shuffle on the
    item, where ``pivot`` would aggregate twice, and a fixed schema with no job to
    discover the pivot values.
    """
    rows = df.where(F.col(date_col).isNotNull() & F.col(item_col).isNotNull())
    month, x = F.month(date_col), clean_number(value)
    return rows.groupBy(item_col).agg(*[F.avg(F.when(month == m, x)).alias(f"m{m:02d}") for m in MONTHS])


def seasonal_series(df: DataFrame, items: Sequence[str], item_col: str = "spices",
                    date_col: str = "price_date", value: str = "price") -> DataFrame:
    """Monthly means for the listed items (matched exactly); absent items give no rows."""
    rows = df.where(F.col(date_col).isNotNull() & F.col(item_col).isin(*items))
    return mean_by(rows.withColumn("month", F.month(date_col)), [item_col, "month"], value)


def cheapest_month(df: DataFrame, item_col: str = "spices", date_col: str = "price_date",
                   value: str = "price") -> DataFrame:
    """Per item, the calendar month with the lowest mean price (ties to the earlier month)."""
    rows = df.where(F.col(date_col).isNotNull()).withColumn("month", F.month(date_col))
    per_month = mean_by(rows, [item_col, "month"], value)
    best = F.min_by(F.struct("mean_price", "month"), F.struct("mean_price", "month"))
    return per_month.groupBy(item_col).agg(
        best.alias("_b"), F.count(F.lit(1)).cast("int").alias("months")
    ).select(item_col, F.col("_b.month").alias("month"), F.col("_b.mean_price").alias("mean_price"), "months")


def cheapest_location(df: DataFrame, item_col: str = "spices", location_col: str = "location",
                      value: str = "price") -> DataFrame:
    """Per item, the market with the lowest mean price (ties to the smallest name)."""
    per_loc = mean_by(df, [item_col, location_col], value)
    best = F.min_by(F.struct("mean_price", location_col), F.struct("mean_price", location_col))
    return per_loc.groupBy(item_col).agg(
        best.alias("_b"), F.count(F.lit(1)).cast("int").alias("markets")
    ).select(item_col, F.col(f"_b.{location_col}").alias(location_col),
             F.col("_b.mean_price").alias("mean_price"), "markets")


def ranked_means(df: DataFrame, key: str, value: str = "price") -> DataFrame:
    """Mean price per key with ``position`` 1 for the cheapest (ties by key).

    The per-key table is small (one row per market), so a single ordered window over it
    is cheap; the input rows themselves are only aggregated.
    """
    from pyspark.sql import Window

    means = mean_by(df, [key], value)
    w = Window.orderBy(F.col("mean_price").asc_nulls_last(), F.col(key))
    return means.withColumn("position", F.row_number().over(w).cast("int"))


def monthly_series(df: DataFrame, keys: Sequence[str] = ("spices", "location"),
                   date_col: str = "price_date", value: str = "price") -> DataFrame:
    """Per key combination and month: row count, mean, min and max price."""
    rows = df.where(F.col(date_col).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    x = clean_number(value)
    return rows.groupBy(*keys, F.trunc(date_col, "month").alias("period")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(x).alias("mean_price"),
        F.min(x).alias("min_price"), F.max(x).alias("max_price"),
    )


def spread_by(df: DataFrame, keys: Sequence[str], value: str = "price") -> DataFrame:
    """Per key: n, mean, population sd and variance, range and coefficient of variation."""
    x = clean_number(value)
    agg = df.groupBy(*keys).agg(
        F.count(x).cast("bigint").alias("n"), F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("sd_pop"), F.var_pop(x).alias("var_pop"),
        (F.max(x) - F.min(x)).alias("price_range"),
    )
    return agg.withColumn("cv", F.when(F.col("mean") != 0, F.col("sd_pop") / F.col("mean")))
