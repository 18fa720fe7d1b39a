"""Jobs that look ahead: the mix-free price index, monthly forecasts, and the buying plans made from them.

All start from the same monthly prices: rows that occur once, unfilled, under one name per item and market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewise.operators import buying
from pricewise.operators import price_index as index
from pricewise.operators.forecast import backtest, forecast, split_history
from pricewise.operators.names import spelling_names
from pricewise.plans.prepare import unique_rows
from pricewise.plans.price_jobs import name_dictionary
from pricewise.session import materialize
from pricewise.sources.tables import read_prices

SERIES = ("spices", "location")
# Months ahead that are forecast and planned, and months held out to check them.
HORIZON = 12


def monthly_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The logarithm of the median price per item, market and month."""
    return materialize(index.monthly_prices(unique_rows(read_prices(spark, folder)), name_dictionary(spark, folder)))


def price_index(spark: SparkSession, folder: str) -> DataFrame:
    """The price level per month, 100 in the first one, whatever items and markets the month has prices for."""
    return index.price_index(monthly_prices(spark, folder))


def monthly_price_forecast(spark: SparkSession, folder: str, horizon: int = HORIZON) -> DataFrame:
    """Price per item and market in each month after the table's last one, with a 95% band."""
    return forecast(monthly_prices(spark, folder), SERIES, horizon)


def forecast_from(prices: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The same forecast from a given table of price rows, with names taken from these rows alone."""
    names = spelling_names(prices, "spices").unionByName(spelling_names(prices, "location"))
    return forecast(materialize(index.monthly_prices(unique_rows(prices), names)), SERIES, horizon)


def forecast_backtest(spark: SparkSession, folder: str, holdout: int = HORIZON) -> DataFrame:
    """Errors of the forecast over the table's last months, made from earlier prices alone, against last year's prices."""
    return backtest(monthly_prices(spark, folder), SERIES, holdout)


def purchase_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Where to buy each item in each month of the coming year, and what it saves."""
    return buying.purchase_plan(materialize(monthly_price_forecast(spark, folder)))


def stock_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each item to buy in each month of the coming year, and how much to store."""
    return buying.stock_plan(materialize(purchase_plan(spark, folder)))


def savings_backtest(spark: SparkSession, folder: str, holdout: int = HORIZON) -> DataFrame:
    """What the plan would have saved per item over the table's last months, had it been made before them."""
    history, held = split_history(monthly_prices(spark, folder), holdout)
    return buying.savings(materialize(buying.purchase_plan(materialize(forecast(history, SERIES, holdout)))), held)
