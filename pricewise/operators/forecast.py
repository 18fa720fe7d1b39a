"""Monthly price forecasts per item and market: linear trend plus monthly seasonality.

For every series (one item in one market) the model is

    y(t) = s[month(t)] + b * t + e

for the logarithm y of the monthly price, fitted by least squares with one level ``s`` per calendar month
and a common slope ``b``. The slope comes from deviations from the means of each calendar month, which equals the full regression.
Prices are therefore never negative. The 95% band counts the degrees of freedom that are left and
the errors of the level and the slope, so it widens with the distance from the data.

A series is one row with at most twelve calendar months in it, however many prices feed it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z_95 = 1.959963984540054


def month_index(period) -> Column:
    """Whole months since January 1970 of a first-of-month date."""
    return (F.year(period) - 1970) * 12 + F.month(period) - 1


def month_date(t: Column) -> Column:
    """The first day of the month with that index."""
    return F.make_date((F.floor(t / 12) + 1970).cast("int"), F.pmod(t, F.lit(12)).cast("int") + 1, F.lit(1))


def student_95(freedom: Column) -> Column:
    """The two-sided 95% quantile of Student's distribution, by its expansion around the normal one.

    Within 0.2% from three degrees of freedom on, 1% at two and 11% at one.
    """
    z, total = Z_95, F.lit(Z_95)
    terms = [(z**3 + z) / 4, (5 * z**5 + 16 * z**3 + 3 * z) / 96, (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
             (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160]
    for power, term in enumerate(terms, 1):
        total = total + F.lit(term) / F.pow(freedom, F.lit(power))
    return total


def fit_trend_season(series: DataFrame, keys: Sequence[str], period: str = "period", value: str = "y") -> DataFrame:
    """One row per series: ``slope``, ``spread`` (residual variance, NULL without degrees of freedom), ``freedom``, ``history_months``, means ``ybar``
    and ``tbar``, ``sxx`` (spread of the months behind the slope) and ``season``, a map from calendar month to n, ym and tm."""
    keys = list(keys)
    rows = series.where(F.col(value).isNotNull()).select(*keys, F.month(period).alias("_m"), month_index(F.col(period)).cast("double").alias("_t"), F.col(value).alias("_y"))
    # var_pop and covar_pop subtract means as they go, so large months and small changes don't cancel out.
    months = rows.groupBy(*keys, "_m").agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("ym"), F.avg("_t").alias("tm"), F.var_pop("_t").alias("xx"), F.covar_pop("_t", "_y").alias("xy"), F.var_pop("_y").alias("yy"))
    total = lambda c: F.sum(F.col("n") * F.col(c))
    fitted = months.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("_m", F.struct("n", "ym", "tm")))).alias("season"), F.sum("n").alias("history_months"), F.count(F.lit(1)).alias("_levels"),
        (total("ym") / F.sum("n")).alias("ybar"), (total("tm") / F.sum("n")).alias("tbar"), total("xx").alias("sxx"), total("xy").alias("_xy"), total("yy").alias("_yy"))
    sloped = F.col("sxx") > 0
    fitted = fitted.withColumn("slope", F.when(sloped, F.col("_xy") / F.col("sxx")).otherwise(0.0)).withColumn("freedom", F.col("history_months") - F.col("_levels") - sloped.cast("int"))
    left = F.greatest(F.col("_yy") - F.col("slope") * F.col("_xy"), F.lit(0.0))
    return fitted.withColumn("spread", F.when(F.col("freedom") > 0, left / F.col("freedom"))).drop("_levels", "_xy", "_yy")


def forecast(series: DataFrame, keys: Sequence[str], horizon: int = 12, period: str = "period", value: str = "y") -> DataFrame:
    """Forecast the ``horizon`` months after the last month of the whole table, for every series.

    ``series`` has the logarithm of one price per series and month. Returns ``price`` and its 95% band ``lower`` and ``upper``, and
    ``history_months``. The band is NULL when no degrees of freedom are left and for calendar months that the series
    never had, whose price follows the series' overall level.
    """
    keys = list(keys)
    last = series.where(F.col(value).isNotNull()).agg(F.max(month_index(F.col(period)))).first()[0] or 0
    future = fit_trend_season(series, keys, period, value).select("*", F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon))).alias("_t"))
    future = future.withColumn("_own", F.try_element_at("season", (F.pmod("_t", F.lit(12)) + 1).cast("int")))
    own, ahead = F.col("_own"), F.col("_t") - F.col("_own.tm")
    point = F.coalesce(own["ym"] + F.col("slope") * ahead, F.col("ybar") + F.col("slope") * (F.col("_t") - F.col("tbar")))
    error = F.sqrt(F.col("spread") * (1 + 1 / own["n"] + F.when(F.col("sxx") > 0, ahead * ahead / F.col("sxx")).otherwise(0.0)))
    reach = F.when(F.col("freedom") > 0, student_95(F.greatest("freedom", F.lit(1)))) * error
    return future.select(*keys, month_date(F.col("_t")).alias(period), F.exp(point).alias("price"), F.exp(point - reach).alias("lower"), F.exp(point + reach).alias("upper"),
                         F.col("history_months").cast("int").alias("history_months"))


def split_history(series: DataFrame, holdout: int, period: str = "period") -> tuple[DataFrame, DataFrame]:
    """The rows before the table's last ``holdout`` months, and those in them."""
    t = month_index(F.col(period))
    end = (series.agg(F.max(t)).first()[0] or 0) - holdout
    return series.where(t <= end), series.where(t > end)


def backtest(series: DataFrame, keys: Sequence[str], holdout: int = 12, period: str = "period", value: str = "y") -> DataFrame:
    """Forecast the table's last ``holdout`` months from earlier prices alone, and score that
    against a seasonal-naive forecast (the same month one year earlier), per series with a price in them.

    Returns ``months`` (held-out prices that both forecasts cover) and the mean absolute errors ``mae_model`` and ``mae_naive`` over them.
    """
    keys = list(keys)
    history, held = split_history(series, holdout, period)
    naive = series.select(*keys, F.add_months(period, 12).alias(period), F.exp(value).alias("_naive"))
    scored = (held.select(*keys, period, F.exp(value).alias("_actual")).join(forecast(history, keys, holdout, period, value), [*keys, period], "left")
              .join(naive, [*keys, period], "left"))
    both = F.col("price").isNotNull() & F.col("_naive").isNotNull()
    return scored.groupBy(*keys).agg(F.count_if(both).alias("months"), F.avg(F.when(both, F.abs(F.col("_actual") - F.col("price")))).alias("mae_model"),
                                     F.avg(F.when(both, F.abs(F.col("_actual") - F.col("_naive")))).alias("mae_naive"))
