"""Monthly prices per item and market, and an index of them that a changing mix doesn't move.

The logarithm of each monthly price is explained by one effect of its item-market pair and one of its month, fitted by
least squares. Taking the mean of its pair from each value leaves a linear system with one unknown per month. It is
solved by conjugate gradients: each step is one pass over the stored pairs, and only
one number per month comes to the driver.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions.columns import parse_period
from pricewise.operators.forecast import month_index
from pricewise.session import materialize

# White space of any kind, or nothing.
BLANK = r"^[\s\p{Z}]*$"


def monthly_prices(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``spices``, ``location``, ``period`` (first of the month) and ``y``, the logarithm of the median price.

    ``names`` maps spellings to names (``column_name``, ``spelling``, ``name``). Rows without a date, a name or a price above zero are left out.
    Equal prices are counted before the median is taken, so no task holds all rows of a common item.
    """
    for column in ("spices", "location"):
        own = names.where(F.col("column_name") == column).select(F.col("spelling").alias(column), F.col("name").alias(f"_{column}"))
        rows = rows.join(own, column).drop(column).withColumnRenamed(f"_{column}", column).where(~F.col(column).rlike(BLANK))
    period = F.trunc(parse_period("month_yr"), "month").alias("period")
    counted = rows.where("price > 0 and not isnan(price)").select("spices", "location", period, "price").where("period is not null").groupBy("spices", "location", "period", "price").count()
    return counted.groupBy("spices", "location", "period").agg(F.log(F.expr("percentile(price, 0.5, `count`)")).alias("y"))


def _passes(pairs: DataFrame, months: np.ndarray) -> tuple[Callable[[np.ndarray | None], np.ndarray], Callable[[np.ndarray], np.ndarray]]:
    """Two functions of one value per month, each a pass over all pairs."""

    def run(step: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], combine: Callable) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place = np.searchsorted(months, batch["t"].flatten().to_numpy())
                own = step(place, batch["y"].flatten().to_numpy(), np.diff(batch["t"].offsets.to_numpy()))
                yield pa.record_batch({"month": np.unique(place), "value": own[np.unique(place)]})

        out = np.zeros(len(months))
        for month, value in pairs.mapInArrow(partial, "month long, value double").groupBy("month").agg(combine("value")).collect():
            out[month] = value
        return out

    def centred(values: np.ndarray | None) -> np.ndarray:
        """Per month, the sum of what its values differ from the means of their pairs; without values, of y."""
        def step(place: np.ndarray, y: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            own = y if values is None else values[place]
            means = np.add.reduceat(own, np.cumsum(sizes) - sizes) / sizes
            return np.bincount(place, own - np.repeat(means, sizes), len(months))

        return run(step, F.sum)

    def smallest(values: np.ndarray) -> np.ndarray:
        """Per month, the smallest value of all months that share a pair with it."""
        def step(place: np.ndarray, y: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            out = np.full(len(months), np.inf)
            np.minimum.at(out, place, np.repeat(np.minimum.reduceat(values[place], np.cumsum(sizes) - sizes), sizes))
            return out

        return run(step, F.min)

    return centred, smallest


def price_index(monthly: DataFrame) -> DataFrame:
    """One row per month: ``period``, ``pairs`` (its number of values) and ``price_index``, 100 in the earliest month.

    Months are linked if a pair has values in both, or through further months; the index is NULL where no link leads to the earliest
    month. Multiplying all prices of one pair changes nothing. ``monthly`` has one row per pair and month, as ``monthly_prices`` gives.
    """
    spark = monthly.sparkSession
    value = F.struct(month_index(F.col("period")).cast("long").alias("t"), "y")
    pairs = materialize(monthly.groupBy("spices", "location").agg(F.collect_list(value).alias("own")).select(F.col("own.t").alias("t"), F.col("own.y").alias("y")))
    counts = sorted(tuple(r) for r in pairs.select(F.explode("t").alias("t")).groupBy("t").count().collect())
    schema = "period date, pairs bigint, price_index double"
    if not counts:
        return spark.createDataFrame([], schema)
    months, sizes = (np.array(x) for x in zip(*counts))
    centred, smallest = _passes(pairs, months)

    groups, before = smallest(np.arange(len(months), dtype=float)), None
    while before is None or (groups != before).any():
        groups, before = smallest(groups), groups

    effects, rest = np.zeros(len(months)), centred(None)
    goal, scaled = 1e-13 * max(1.0, np.abs(rest).max()), rest / sizes
    direction, size = scaled, rest @ scaled
    for _ in range(2 * len(months)):
        if np.abs(rest).max() <= goal or size == 0:
            break
        moved = centred(direction)
        step = size / (direction @ moved)
        effects, rest = effects + step * direction, rest - step * moved
        scaled = rest / sizes
        size, old = rest @ scaled, size
        direction = scaled + size / old * direction
    index = np.where(groups == groups[0], 100 * np.exp(effects - effects[0]), np.nan)
    return spark.createDataFrame([(datetime.date(1970 + t // 12, t % 12 + 1, 1), n, None if np.isnan(x) else x) for t, n, x in zip(months.tolist(), sizes.tolist(), index.tolist())], schema)
