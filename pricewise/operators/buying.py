"""Buying advice from price forecasts: where and when to buy each item, and how much to store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Cost of storing an item for a month, as a share of its price.
STORAGE = 0.01


def purchase_plan(forecasts: DataFrame) -> DataFrame:
    """For each item and month, the market whose price is lowest even at the upper end of its band.

    Forecasts without a band are left out. ``saving_pct`` compares the price with the item's mean over all
    markets and months; ``month_rank`` orders the item's months from the cheapest on.
    """
    known = forecasts.where("upper is not null")
    best = F.min_by(F.struct("location", "price", "upper"), F.struct("upper", "location"))
    means = known.groupBy("spices").agg(F.avg("price").alias("_mean"))
    rank = F.row_number().over(Window.partitionBy("spices").orderBy("upper", "period"))  # an item has one row per future month
    return (known.groupBy("spices", "period").agg(best.alias("_best")).select("spices", "period", "_best.*").join(means, "spices")
            .select("spices", "period", "location", "price", "upper", (100 * (1 - F.col("price") / F.col("_mean"))).alias("saving_pct"), rank.alias("month_rank")))


def planned_purchases(plan: DataFrame) -> DataFrame:
    """Each unit that an item needs, one per month of the plan, with the month in which to buy it (``bought``).

    It is bought in that month or an earlier one, wherever price and storage together cost least; of equal costs the later one
    counts. ``factor`` is what storage multiplies the price by.
    """
    need = plan.select("spices", F.col("period").alias("need"), F.col("price").alias("direct"))
    options = plan.select("spices", F.col("period").alias("bought"), "location", "price").join(need, "spices").where("bought <= need")  # a year has at most 78 of them
    options = options.withColumn("factor", 1 + STORAGE * F.months_between("need", "bought"))
    cost = F.col("price") * F.col("factor")
    best = F.min_by(F.struct("bought", "location", "factor", cost.alias("cost")), F.struct(cost, -F.unix_date("bought")))
    return options.groupBy("spices", "need").agg(best.alias("_best"), F.first("direct").alias("direct")).select("spices", "need", "direct", "_best.*")


def stock_plan(plan: DataFrame) -> DataFrame:
    """How much to buy in each month of a purchase plan, and how much of it to keep for later months."""
    bought = planned_purchases(plan).groupBy("spices", F.col("bought").alias("period")).agg(F.count(F.lit(1)).alias("_units"), F.sum("cost").alias("cost"), F.sum("direct").alias("direct_cost"))
    so_far = Window.partitionBy("spices").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    rows = plan.select("spices", "period", "location").join(bought, ["spices", "period"], "left").withColumn("units", F.coalesce("_units", F.lit(0)).cast("int"))
    zero = lambda c: F.coalesce(c, F.lit(0.0)).alias(c)
    return rows.select("spices", "period", "location", "units", F.sum(F.col("units") - 1).over(so_far).cast("int").alias("stock"), zero("cost"), zero("direct_cost"))


def savings(plan: DataFrame, actual: DataFrame) -> DataFrame:
    """What a purchase plan would have cost per item at ``actual`` prices (``spices``, ``location``, ``period``, ``y``), and what buying each month would have.

    The usual price of a month is the mean over all markets that have one. Units without both prices are left out.
    """
    price = F.exp("y")
    own = actual.select("spices", "location", F.col("period").alias("bought"), price.alias("_price"))
    usual = actual.groupBy("spices", F.col("period").alias("need")).agg(F.avg(price).alias("_usual"))
    units = planned_purchases(plan).join(own, ["spices", "location", "bought"], "left").join(usual, ["spices", "need"], "left")
    paid = F.col("_price") * F.col("factor")
    both = paid.isNotNull() & F.col("_usual").isNotNull()
    summed = units.groupBy("spices").agg(F.count_if(both).cast("int").alias("units"), F.sum(F.when(both, paid)).alias("paid"), F.sum(F.when(both, F.col("_usual"))).alias("usual"))
    return summed.withColumn("saving_pct", 100 * (1 - F.col("paid") / F.col("usual")))
