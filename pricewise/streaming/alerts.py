"""Price alerts: rows reported as they are loaded when their price is outside the range that was forecast for them.

Each arriving row is compared with the forecast of its item, market and month, a table that doesn't change while the
stream runs. No state is kept, and the order of arrival makes no difference. Reports are appended by Spark's file
sink, whose log of finished batches keeps a restart from losing or repeating any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewise.functions.columns import clean_number, parse_period
from pricewise.operators.names import plain_column


def price_alerts(rows: DataFrame, expected: DataFrame) -> DataFrame:
    """The rows whose price is below ``lower`` or above ``upper`` of their forecast, under its names.

    ``rows`` is a table or a stream of price rows with ``loaded_at``; spellings that differ from a forecast's names only in
    case, accents or white space belong to it. ``expected`` has one row per ``spices``, ``location`` and ``period`` with
    ``price`` and its band. Rows without a price, a date, a forecast or a band are not reported; repeated rows are,
    each time.
    """
    ranges = expected.where("lower is not null and upper is not null").select(
        plain_column("spices").alias("_item"), plain_column("location").alias("_market"), "spices", "location", "period",
        F.col("price").alias("expected"), "lower", "upper")
    arrived = rows.select(plain_column("spices").alias("_item"), plain_column("location").alias("_market"),
                          F.trunc(parse_period("month_yr"), "month").alias("period"), clean_number("price").alias("price"), "loaded_at")
    outside = (F.col("price") < F.col("lower")) | (F.col("price") > F.col("upper"))
    return arrived.join(ranges, ["_item", "_market", "period"]).where(outside).select(
        "spices", "location", "period", "price", "loaded_at", "expected", "lower", "upper")


def start_price_alerts(rows: DataFrame, expected: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Append the alerts of a stream of price rows to the Parquet table ``path``; returns the running query.

    ``available_now`` takes what has arrived and stops; otherwise the query runs with ``processing_time`` triggers.
    """
    writer = price_alerts(rows, expected).writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
