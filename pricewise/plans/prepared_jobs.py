"""Jobs over the prepared price table: the stored preparation itself, its parameters and
checks, distribution diagnostics, power transforms, encodings and trends.

Every job starts from ``prepared_prices(spark, folder)``, which runs the preparation
(deduplicate, fit, apply) on ``spice_prices``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import PRICE_COLUMNS
from pricewise.operators import diagnostics as diag
from pricewise.operators import power, trends
from pricewise.operators.features import dummies, log_transform, one_hot
from pricewise.operators.profile import deal_rows, missing_profile
from pricewise.plans.prepare import (
    PREPARED_COLUMNS,
    apply_parameters,
    cap_column,
    parameters_frame,
    prepare,
    stored_fit,
    stored_prepared,
    stored_unique_rows,
)
from pricewise.sources.stored_tables import replace_stored
from pricewise.sources.tables import price_rows, read_prices

# Items followed by the seasonal series report.
SEASONAL_ITEMS = ("CORIANDER", "TURMERIC", "SAFFRON", "CARDAMOM(LARGE)", "CUMIN")
# Rows loaded from here on count as new.
NEW_SINCE = "2024-01-01 00:00:00"
# Text columns of the prepared table turned into indicators.
DUMMY_COLUMNS = ("spices", "location", "grade", "price_band")


def prepared_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared rows, from the stored prepared table of the current input snapshot."""
    prepared, _ = stored_prepared(read_prices(spark, folder))
    return prepared


# ---------------------------------------------------------------- the preparation

def prepare_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the price table and store it as ``prepared_prices`` in place of any old one; returns the stored table."""
    prepared, _ = prepare(read_prices(spark, folder))
    return replace_stored(prepared.select(*PREPARED_COLUMNS), folder, "prepared_prices")


def prepare_new_prices(spark: SparkSession, folder: str, cutoff: str = NEW_SINCE) -> DataFrame:
    """Prepare the rows loaded since ``cutoff`` with the values fitted on all earlier ones.

    The fitted values are stored as ``preparation_fit``, and used again as long as the earlier rows are the same. A new
    row that repeats any row of the table is left out.
    """
    prices = read_prices(spark, folder)
    since = F.lit(cutoff).cast(prices.schema["loaded_at"].dataType)
    params = stored_fit(price_rows(prices.where(F.col("loaded_at") < since)), folder)
    alone = deal_rows(price_rows(prices, ("loaded_at",)), PRICE_COLUMNS).groupBy(*PRICE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"), F.max("loaded_at").alias("_loaded"))
    return apply_parameters(alone.where((F.col("_copies") == 1) & (F.col("_loaded") >= since)), params)


def preparation_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """One row with every value the preparation fitted (for the current input snapshot)."""
    prepared, params = stored_prepared(read_prices(spark, folder))
    return parameters_frame(prepared, params)


def prepared_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values left in each column of the prepared table."""
    return missing_profile(prepared_prices(spark, folder), list(PREPARED_COLUMNS)).select("column_name", "missing")


def medium_band_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Markets with at least one prepared row in the medium band."""
    p = prepared_prices(spark, folder)
    return p.where(F.col("price_band") == "medium").select("location").distinct()


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of the price before and after capping, on the deduplicated rows."""
    prices = read_prices(spark, folder)
    _, params = stored_prepared(prices)
    kept = stored_unique_rows(prices)
    long = diag.stack_series(kept, {"price": "price",
                                    "price_capped": cap_column(F.col("price"), params.lo, params.hi)})
    names = spark.createDataFrame([("price",), ("price_capped",)], "series string")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return names.join(diag.box_stats(long, "value"), "series", "left").select(
        "series", zero("n"), "q1", "median", "q3", "lower_whisker", "upper_whisker", zero("outliers"))


# ---------------------------------------------------------------- transforms

def log_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Natural log of the capped price."""
    p = prepared_prices(spark, folder)
    return p.select("spices", "price_capped", log_transform(F.col("price_capped")).alias("log_price"))


def _fit_frame(values: DataFrame, fit: tuple, kind: str) -> DataFrame:
    """A one-row result ``(n, lambda, loglik)`` whose loglik is recomputed by Spark."""
    n, lm, ll = fit
    x = F.col("price_capped")
    if lm is None:
        return values.agg(F.count(x).cast("bigint").alias("n")).select(
            "n", F.lit(None).cast("double").alias("lambda"), F.lit(None).cast("double").alias("loglik"))
    if kind == "boxcox":
        y, j = power.boxcox_column(x, lm), F.sum(F.log(x))
    else:
        y, j = power.yeojohnson_column(x, lm), F.sum(F.signum(x) * F.log1p(F.abs(x)))
    agg = values.agg(F.count(x).cast("bigint").alias("n"), j.alias("_j"), F.var_pop(y).alias("_v"))
    loglik = F.lit(lm - 1.0) * F.col("_j") - F.lit(0.5) * F.col("n") * F.log(F.col("_v"))
    # Prefer the driver's stable evaluation when the direct variance loses precision.
    return agg.select("n", F.lit(float(lm)).alias("lambda"),
                      F.coalesce(F.lit(ll).cast("double"), loglik).alias("loglik"))


def _positive_capped(p: DataFrame) -> DataFrame:
    return p.select("price_capped").where(F.col("price_capped") > 0)


# Fitted powers of the capped price, per stored prepared table.
_POWERS: dict[tuple, tuple] = {}


def fitted_power(spark: SparkSession, folder: str, kind: str) -> tuple[DataFrame, tuple]:
    """The prepared rows and the ``(n, lambda, loglik)`` fit of ``kind`` ('boxcox' or
    'yeojohnson') on their capped price, fitted once per stored prepared table."""
    p = prepared_prices(spark, folder)
    key = (tuple(sorted(p.inputFiles())), kind)
    if key not in _POWERS:
        if kind == "boxcox":
            _POWERS[key] = power.fit_boxcox(_positive_capped(p), "price_capped")
        else:
            values = p.select("price_capped").where(F.col("price_capped").isNotNull())
            _POWERS[key] = power.fit_yeojohnson(values, "price_capped")
    return p, _POWERS[key]


def boxcox_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum-likelihood Box-Cox power of the positive capped prices."""
    p, fit = fitted_power(spark, folder, "boxcox")
    return _fit_frame(_positive_capped(p), fit, "boxcox")


def boxcox_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The capped price under its fitted Box-Cox power."""
    p, (_, lm, _) = fitted_power(spark, folder, "boxcox")
    p = p.select("spices", "price_capped")
    lit = F.lit(lm).cast("double")
    return p.select("spices", "price_capped", power.boxcox_column(F.col("price_capped"), lit).alias("price_boxcox"))


def yeojohnson_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson power of the capped prices."""
    p, fit = fitted_power(spark, folder, "yeojohnson")
    return _fit_frame(p.select("price_capped").where(F.col("price_capped").isNotNull()), fit, "yeojohnson")


def yeojohnson_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The capped price under its fitted Yeo-Johnson power."""
    p, (_, lm, _) = fitted_power(spark, folder, "yeojohnson")
    p = p.select("spices", "price_capped")
    lit = F.lit(lm).cast("double")
    return p.select("spices", "price_capped", power.yeojohnson_column(F.col("price_capped"), lit).alias("price_yj"))


# ---------------------------------------------------------------- encodings

def price_dummies(spark: SparkSession, folder: str, drop_first: bool = False) -> DataFrame:
    """The prepared rows with item, market, grade and band replaced by 0/1 indicators."""
    p = prepared_prices(spark, folder)
    return dummies(p, list(DUMMY_COLUMNS), drop_first=drop_first)


def one_hot_features(spark: SparkSession, folder: str) -> DataFrame:
    """Item, market and grade of each prepared row as one dense 0/1 vector."""
    p = prepared_prices(spark, folder).select("spices", "location", "grade")
    return one_hot(p, ["spices", "location", "grade"])


# ---------------------------------------------------------------- diagnostics

def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic-width histogram of the capped price."""
    p = prepared_prices(spark, folder).select("price_capped")
    return diag.histogram(p, "price_capped")


def price_kde(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of the capped price on 200 points."""
    p = prepared_prices(spark, folder).select("price_capped")
    return diag.kde(p, "price_capped")


def boxcox_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram and kernel density of the capped price before and after its Box-Cox transformation."""
    p, (_, lm, _) = fitted_power(spark, folder, "boxcox")
    x, power_used = F.col("price_capped"), F.lit(lm).cast("double")
    parts = []
    for series, values, used in (("original", x, F.lit(None).cast("double")), ("boxcox", power.boxcox_column(x, power_used), power_used)):
        rows = p.select(values.alias("x"))
        bins = diag.histogram(rows, "x").select(F.lit("bin").alias("kind"), F.col("bin").alias("point"), "lower", "upper", "density")
        curve = diag.kde(rows, "x", cut=3.0).select(F.lit("curve").alias("kind"), "point", F.col("x").alias("lower"), F.col("x").alias("upper"), "density")
        parts.append(bins.unionByName(curve).select(F.lit(series).alias("series"), "*", used.alias("lambda")))
    return parts[0].unionByName(parts[1])


def normal_qq_points(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted capped prices against standard normal quantiles."""
    p = prepared_prices(spark, folder)
    long = diag.stack_series(p, {"capped": "price_capped"})
    return diag.normal_qq_points(long, "value").select("position", "sample_value", "theoretical")


def normal_qq_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Probability-plot fit and skewness of the capped, log, Box-Cox and Yeo-Johnson prices."""
    p, (_, bc, _) = fitted_power(spark, folder, "boxcox")
    _, (_, yj, _) = fitted_power(spark, folder, "yeojohnson")
    p = p.select("price_capped")
    x = F.col("price_capped")
    series = {
        "capped": x,
        "log": log_transform(x),
        "boxcox": power.boxcox_column(x, F.lit(bc).cast("double")),
        "yeojohnson": power.yeojohnson_column(x, F.lit(yj).cast("double")),
    }
    long = diag.stack_series(p, series)
    fit = diag.normal_qq_fit(long, "value")
    names = spark.createDataFrame([(k,) for k in series], "series string")
    return names.join(fit, "series", "left").select("series", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                                                     "slope", "intercept", "r", "skewness")


# ---------------------------------------------------------------- trends

def yearly_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per calendar year."""
    t = trends.yearly_trend(prepared_prices(spark, folder))
    return t.select(F.col("year").cast("int"), "n", "mean_price")


def mean_price_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per item."""
    return trends.mean_by(prepared_prices(spark, folder), ["spices"])


def mean_price_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per market, cheapest first."""
    return trends.ranked_means(prepared_prices(spark, folder), "location").select(
        "location", "n", "mean_price", "position")


def monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per calendar month, pooling all years."""
    return trends.monthly_seasonality(prepared_prices(spark, folder)).select(
        F.col("month").cast("int"), "month_label", "n", "mean_price")


def seasonal_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Item by calendar-month matrix of mean prices."""
    return trends.seasonal_pivot(prepared_prices(spark, folder))


def seasonal_series(spark: SparkSession, folder: str, items: tuple[str, ...] = SEASONAL_ITEMS) -> DataFrame:
    """Monthly mean prices of the followed items."""
    return trends.seasonal_series(prepared_prices(spark, folder), items).select(
        "spices", F.col("month").cast("int"), "n", "mean_price")


def cheapest_month_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Per item, the calendar month with the lowest mean price."""
    return trends.cheapest_month(prepared_prices(spark, folder)).select(
        "spices", F.col("month").cast("int"), "mean_price", "months")


def cheapest_location_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Per item, the market with the lowest mean price."""
    return trends.cheapest_location(prepared_prices(spark, folder))


def yearly_trend_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per item and year."""
    p = prepared_prices(spark, folder).where(F.col("price_date").isNotNull())
    return trends.mean_by(p.withColumn("year", F.year("price_date")), ["spices", "year"]).select(
        "spices", F.col("year").cast("int"), "n", "mean_price")


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price series per item and market."""
    return trends.monthly_series(prepared_prices(spark, folder))


def yearly_change_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per item and year with the change from the item's previous year present.

    The window runs over the small per-item, per-year table, partitioned by item.
    """
    from pyspark.sql import Window

    p = prepared_prices(spark, folder).where(F.col("price_date").isNotNull())
    yearly = trends.mean_by(p.withColumn("year", F.year("price_date")), ["spices", "year"])
    prev = Window.partitionBy("spices").orderBy("year")
    before = F.lag("mean_price").over(prev)
    return yearly.select(
        "spices", F.col("year").cast("int"), "n", "mean_price",
        F.lag("year").over(prev).cast("int").alias("previous_year"),
        (F.col("mean_price") - before).alias("change"),
        F.when(before != 0, (F.col("mean_price") - before) / before).alias("change_pct"),
    )


def grade_premium_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per item and grade, relative to the item's mean over all grades.

    A premium above 1 marks a grade that costs more than the item's average lot.
    """
    p = prepared_prices(spark, folder).where(F.col("spices").isNotNull() & F.col("grade").isNotNull())
    by_grade = trends.mean_by(p, ["spices", "grade"])
    by_item = p.groupBy("spices").agg(F.avg("price").alias("item_mean"))
    joined = by_grade.join(by_item, "spices")
    return joined.select("spices", "grade", "n", "mean_price",
                         F.when(F.col("item_mean") != 0, F.col("mean_price") / F.col("item_mean")).alias("premium"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The prepared rows over a view named ``spice_prices``, and the jobs built on them.

_PREPARATION_STEPS = """WITH p AS (
  SELECT month_yr, spices, location, grade, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM spice_prices),
kept AS (SELECT month_yr, spices, location, grade, price FROM p
         GROUP BY month_yr, spices, location, grade, price HAVING count(*) = 1),
q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS med,
             quantile_cont(price, 0.75) AS q3 FROM kept),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi, med FROM q),
c AS (SELECT kept.*, CASE WHEN price > hi THEN hi WHEN price < lo THEN lo ELSE price END AS capped
      FROM kept, f),
e AS (SELECT min(capped) AS cmin, quantile_cont(capped, 0.25) AS cq1, avg(capped) AS cmean,
             max(capped) AS cmax FROM c),
b AS (SELECT c.*, CASE WHEN capped IS NULL THEN NULL WHEN capped <= cq1 THEN 'low'
                       WHEN capped <= cmean THEN 'medium' ELSE 'high' END AS band FROM c, e),
lm AS (SELECT location FROM kept WHERE location IS NOT NULL GROUP BY location
       ORDER BY count(*) DESC, location LIMIT 1),
bm AS (SELECT band FROM b WHERE band IS NOT NULL GROUP BY band ORDER BY count(*) DESC, band LIMIT 1),
filled AS (
  SELECT month_yr, spices, coalesce(location, (SELECT location FROM lm)) AS location, grade,
         coalesce(price, (SELECT med FROM f)) AS price,
         coalesce(capped, (SELECT cmean FROM e)) AS price_capped,
         coalesce(band, (SELECT band FROM bm)) AS price_band FROM b),
nm AS (SELECT min(price_capped) AS nmin, max(price_capped) AS nmax FROM filled)"""

PREPARED_PRICES_SQL = _PREPARATION_STEPS + """
SELECT month_yr, spices, location, grade, price, price_capped, price_band,
       CASE WHEN nmax > nmin THEN (price_capped - nmin) / (nmax - nmin) END AS price_norm,
       CASE WHEN regexp_full_match(month_yr, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
            THEN try_strptime(month_yr, '%d-%m-%Y')::DATE END AS price_date
FROM filled, nm"""


def _on_prepared(body: str) -> str:
    return f"WITH prepared AS ({PREPARED_PRICES_SQL})\n{body}"


PREPARE_PRICES_SQL = PREPARED_PRICES_SQL

# New rows with the values fitted on the rows loaded before them.
PREPARE_NEW_PRICES_SQL = _PREPARATION_STEPS.replace("FROM spice_prices)", f"FROM spice_prices WHERE loaded_at < TIMESTAMP '{NEW_SINCE}')") + f""",
alone AS (SELECT month_yr, spices, location, grade, price
          FROM (SELECT * REPLACE (CASE WHEN isnan(price) THEN NULL ELSE price END AS price) FROM spice_prices)
          GROUP BY month_yr, spices, location, grade, price HAVING count(*) = 1 AND max(loaded_at) >= TIMESTAMP '{NEW_SINCE}'),
banded AS (SELECT alone.*, least(greatest(price, lo), hi) AS capped FROM alone, f)
SELECT month_yr, spices, coalesce(location, (SELECT location FROM lm)) AS location, grade, coalesce(price, med) AS price,
       CASE WHEN price IS NULL THEN cmean ELSE capped END AS price_capped,
       CASE WHEN price IS NULL THEN (SELECT band FROM bm) WHEN capped <= cq1 THEN 'low' WHEN capped <= cmean THEN 'medium' ELSE 'high' END AS price_band,
       CASE WHEN nmax > nmin THEN (CASE WHEN price IS NULL THEN cmean ELSE capped END - nmin) / (nmax - nmin) END AS price_norm,
       CASE WHEN regexp_full_match(month_yr, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
            THEN try_strptime(month_yr, '%d-%m-%Y')::DATE END AS price_date
FROM banded, f, e, nm"""

PREPARATION_PARAMETERS_SQL = _PREPARATION_STEPS + """
SELECT (SELECT count(*) FROM kept)::BIGINT AS rows_kept, q.q1, q.q3, f.lo, f.hi,
       e.cmin AS capped_min, e.cq1 AS capped_q1, e.cmean AS capped_mean, e.cmax AS capped_max,
       f.med AS price_median, (SELECT location FROM lm) AS location_mode,
       (SELECT band FROM bm) AS band_mode, nm.nmin AS norm_min, nm.nmax AS norm_max
FROM q, f, e, nm"""

PREPARED_MISSING_COUNTS_SQL = _on_prepared("""
SELECT 'month_yr' AS column_name, count(*) FILTER (WHERE month_yr IS NULL)::BIGINT AS missing FROM prepared
UNION ALL SELECT 'spices', count(*) FILTER (WHERE spices IS NULL) FROM prepared
UNION ALL SELECT 'location', count(*) FILTER (WHERE location IS NULL) FROM prepared
UNION ALL SELECT 'grade', count(*) FILTER (WHERE grade IS NULL) FROM prepared
UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL OR isnan(price)) FROM prepared
UNION ALL SELECT 'price_capped', count(*) FILTER (WHERE price_capped IS NULL OR isnan(price_capped)) FROM prepared
UNION ALL SELECT 'price_band', count(*) FILTER (WHERE price_band IS NULL) FROM prepared
UNION ALL SELECT 'price_norm', count(*) FILTER (WHERE price_norm IS NULL OR isnan(price_norm)) FROM prepared
UNION ALL SELECT 'price_date', count(*) FILTER (WHERE price_date IS NULL) FROM prepared""")

MEDIUM_BAND_LOCATIONS_SQL = _on_prepared("SELECT DISTINCT location FROM prepared WHERE price_band = 'medium'")

LOG_PRICES_SQL = _on_prepared("""
SELECT spices, price_capped, CASE WHEN price_capped > 0 THEN ln(price_capped) END AS log_price FROM prepared""")

YEARLY_PRICE_TREND_SQL = _on_prepared("""
SELECT year(price_date)::INT AS year, count(*)::BIGINT AS n, avg(price) AS mean_price
FROM prepared WHERE price_date IS NOT NULL GROUP BY 1""")

MEAN_PRICE_BY_ITEM_SQL = _on_prepared("""
SELECT spices, count(*)::BIGINT AS n, avg(price) AS mean_price FROM prepared WHERE spices IS NOT NULL GROUP BY 1""")

MEAN_PRICE_BY_LOCATION_SQL = _on_prepared("""
SELECT location, count(*)::BIGINT AS n, avg(price) AS mean_price,
       (row_number() OVER (ORDER BY avg(price), location))::INT AS position
FROM prepared WHERE location IS NOT NULL GROUP BY location""")

MONTHLY_SEASONALITY_SQL = _on_prepared("""
SELECT month(price_date)::INT AS month, strftime(min(price_date), '%b') AS month_label,
       count(*)::BIGINT AS n, avg(price) AS mean_price
FROM prepared WHERE price_date IS NOT NULL GROUP BY 1""")

SEASONAL_PIVOT_SQL = _on_prepared("SELECT spices, " + ", ".join(
    f"avg(price) FILTER (WHERE month(price_date) = {m}) AS m{m:02d}" for m in range(1, 13)
) + " FROM prepared WHERE price_date IS NOT NULL AND spices IS NOT NULL GROUP BY spices")

SEASONAL_SERIES_SQL = _on_prepared("""
SELECT spices, month(price_date)::INT AS month, count(*)::BIGINT AS n, avg(price) AS mean_price
FROM prepared WHERE price_date IS NOT NULL
  AND spices IN ('CORIANDER', 'TURMERIC', 'SAFFRON', 'CARDAMOM(LARGE)', 'CUMIN') GROUP BY 1, 2""")

CHEAPEST_MONTH_BY_ITEM_SQL = _on_prepared("""
, m AS (SELECT spices, month(price_date) AS month, avg(price) AS mean_price FROM prepared
        WHERE price_date IS NOT NULL AND spices IS NOT NULL GROUP BY 1, 2)
SELECT spices, arg_min(month, (mean_price, month))::INT AS month, min(mean_price) AS mean_price,
       count(*)::INT AS months FROM m GROUP BY spices""").replace(")\n\n,", "),", 1)

CHEAPEST_LOCATION_BY_ITEM_SQL = _on_prepared("""
, m AS (SELECT spices, location, avg(price) AS mean_price FROM prepared
        WHERE spices IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2)
SELECT spices, arg_min(location, (mean_price, location)) AS location, min(mean_price) AS mean_price,
       count(*)::INT AS markets FROM m GROUP BY spices""").replace(")\n\n,", "),", 1)

YEARLY_TREND_BY_ITEM_SQL = _on_prepared("""
SELECT spices, year(price_date)::INT AS year, count(*)::BIGINT AS n, avg(price) AS mean_price
FROM prepared WHERE price_date IS NOT NULL AND spices IS NOT NULL GROUP BY 1, 2""")

MONTHLY_SERIES_SQL = _on_prepared("""
SELECT spices, location, date_trunc('month', price_date)::DATE AS period, count(*)::BIGINT AS n,
       avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM prepared WHERE price_date IS NOT NULL AND spices IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2, 3""")

BOX_STATS_SQL = """WITH p AS (
  SELECT month_yr, spices, location, grade, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM spice_prices),
kept AS (SELECT price FROM p GROUP BY month_yr, spices, location, grade, price HAVING count(*) = 1),
q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM kept),
s AS (SELECT 'price' AS series, price AS v FROM kept WHERE price IS NOT NULL
      UNION ALL
      SELECT 'price_capped', CASE WHEN price > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1)
                                  WHEN price < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1) ELSE price END
      FROM kept, q WHERE price IS NOT NULL),
b AS (SELECT series, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM s GROUP BY series)
SELECT b.series, n::BIGINT AS n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM b JOIN s ON b.series = s.series GROUP BY b.series, n, q1, median, q3"""

YEARLY_CHANGE_BY_ITEM_SQL = _on_prepared("""
, y AS (SELECT spices, year(price_date) AS year, count(*) AS n, avg(price) AS mean_price FROM prepared
        WHERE price_date IS NOT NULL AND spices IS NOT NULL GROUP BY 1, 2)
SELECT spices, year::INT AS year, n::BIGINT AS n, mean_price,
       (lag(year) OVER (PARTITION BY spices ORDER BY year))::INT AS previous_year,
       mean_price - lag(mean_price) OVER (PARTITION BY spices ORDER BY year) AS change,
       CASE WHEN lag(mean_price) OVER (PARTITION BY spices ORDER BY year) <> 0
            THEN (mean_price - lag(mean_price) OVER (PARTITION BY spices ORDER BY year))
                 / lag(mean_price) OVER (PARTITION BY spices ORDER BY year) END AS change_pct
FROM y""").replace(")\n\n,", "),", 1)

GRADE_PREMIUM_BY_ITEM_SQL = _on_prepared("""
, r AS (SELECT * FROM prepared WHERE spices IS NOT NULL AND grade IS NOT NULL),
g AS (SELECT spices, grade, count(*) AS n, avg(price) AS mean_price FROM r GROUP BY 1, 2),
i AS (SELECT spices, avg(price) AS item_mean FROM r GROUP BY 1)
SELECT g.spices, grade, n::BIGINT AS n, mean_price,
       CASE WHEN item_mean <> 0 THEN mean_price / item_mean END AS premium
FROM g JOIN i ON g.spices = i.spices""").replace(")\n\n,", "),", 1)

ONE_HOT_LEVEL_COUNT_SQL = _on_prepared("""
SELECT (SELECT count(DISTINCT spices) + max(CASE WHEN spices IS NULL THEN 1 ELSE 0 END) FROM prepared)
     + (SELECT count(DISTINCT location) + max(CASE WHEN location IS NULL THEN 1 ELSE 0 END) FROM prepared)
     + (SELECT count(DISTINCT grade) + max(CASE WHEN grade IS NULL THEN 1 ELSE 0 END) FROM prepared) AS levels""")
