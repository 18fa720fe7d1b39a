"""Monthly mean price per item, kept up to date as price rows are loaded.

Rows may be loaded years after their period, and none is dropped for lateness, so the
aggregate runs without a watermark; its state is one running sum and count per
``(item, month)``, which stays small however many rows arrive (items times months).
The query runs in update mode: each micro-batch emits the groups it changed, and
``foreachBatch`` writes them to a ``batch=<id>`` folder with overwrite, so a replayed
batch replaces its own output. The current table is the latest emitted row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewise.functions.columns import clean_number, parse_period

KEYS = ("spices", "period")


def monthly_means_stream(prices: DataFrame) -> DataFrame:
    """Streaming aggregate: per item and month, the count and sum of present prices."""
    rows = prices.select(
        "spices", F.trunc(parse_period("month_yr"), "month").alias("period"),
        clean_number("price").alias("price"),
    ).where(F.col("spices").isNotNull() & F.col("period").isNotNull())
    return rows.groupBy(*KEYS).agg(F.count("price").alias("n"), F.sum("price").alias("price_sum"))


def _writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{path}/batch={batch_id}")
    return write


def start_monthly_means(prices: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the incremental aggregate writing changed groups under ``path``."""
    writer = (monthly_means_stream(prices).writeStream.outputMode("update")
              .foreachBatch(_writer(path)).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_means(spark: SparkSession, path: str) -> DataFrame:
    """The current monthly means: for every group, its row from the latest batch."""
    emitted = spark.read.parquet(path)
    latest = emitted.groupBy(*KEYS).agg(
        F.max_by(F.struct("n", "price_sum"), F.col("batch_id")).alias("_s"))
    n = F.col("_s.n").cast("bigint")
    return latest.select(*KEYS, n.alias("n"),
                         F.when(n > 0, F.col("_s.price_sum") / n).alias("mean_price"))


def batch_monthly_means(prices: DataFrame) -> DataFrame:
    """The same result computed in one batch, for checking the stream."""
    rows = prices.select(
        "spices", F.trunc(parse_period("month_yr"), "month").alias("period"),
        clean_number("price").alias("price"),
    ).where(F.col("spices").isNotNull() & F.col("period").isNotNull())
    return rows.groupBy(*KEYS).agg(F.count("price").cast("bigint").alias("n"), F.avg("price").alias("mean_price"))


# Reference SQL (DuckDB): the final table equals this one-batch aggregate over ``spice_prices``.
STREAM_ITEM_MONTHLY_MEANS_SQL = """
WITH r AS (
  SELECT spices,
         CASE WHEN regexp_full_match(month_yr, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              THEN try_strptime(month_yr, '%d-%m-%Y')::DATE END AS price_date,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM spice_prices)
SELECT spices, date_trunc('month', price_date)::DATE AS period, count(price)::BIGINT AS n, avg(price) AS mean_price
FROM r WHERE spices IS NOT NULL AND price_date IS NOT NULL GROUP BY 1, 2"""
