"""Jobs over the raw price table: profiles, moments, modes, duplicates, outliers,
z-scores, bands, scaling, quantiles and the in-place SQL-style cleaning.

Each function takes the session and the folder holding ``spice_prices.parquet`` and
returns a DataFrame. Oracle SQL constants beside them state the same result in DuckDB
over a view named ``spice_prices``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import PRICE_COLUMNS
from pricewise.functions.columns import broken_columns, clean_number, month_label, parse_period
from pricewise.operators import outliers as out
from pricewise.operators import profile as prof
from pricewise.operators import stats
from pricewise.operators.features import bin_fixed, impute_blanks, minmax_scale
from pricewise.operators.names import spelling_names
from pricewise.operators.ranking import approx_quantiles, exact_quantiles, global_rank
from pricewise.operators.trends import spread_by
from pricewise.session import materialize, output_path
from pricewise.sources.stored_tables import replace_stored
from pricewise.sources.tables import declared_table, price_rows, read_prices, save_table

# Market counted by the row-count check.
MARKET = "Marrowgate"
# Items with fewer rows than this are rare.
MIN_ITEM_ROWS = 30
# Items with a lower estimate of their distinct prices get an exact count.
EXACT_BELOW = 50
# Most characters that the price table takes in its text columns.
TEXT_LENGTHS = {"month_yr": 20, "spices": 30, "location": 20, "grade": 10}


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_prices(spark, folder)


# ---------------------------------------------------------------- profiles and counts

def price_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: position, type, present, missing and blank counts, share missing, distinct values."""
    return prof.column_profile(_prices(spark, folder))


def variance_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Zero or near-zero variance screen of the five price columns."""
    return prof.variance_screen(_prices(spark, folder), list(PRICE_COLUMNS))


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct items and distinct markets, exact."""
    return prof.distinct_count(_prices(spark, folder), ["spices", "location"], ["items", "locations"])


def distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct item names."""
    return prof.distinct_values(_prices(spark, folder), "spices")


def location_row_count(spark: SparkSession, folder: str, market: str = MARKET) -> DataFrame:
    """All rows and the rows of one market."""
    df = _prices(spark, folder)
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.count_if(F.col("location") == F.lit(market)).cast("bigint").alias("matching"))


def duplicate_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Price values and market values occurring more than once, with their counts."""
    df = price_rows(_prices(spark, folder))
    prices = prof.duplicate_counts(df, ["price"]).select(
        F.lit("price").alias("column_name"), F.lit(None).cast("string").alias("value_text"),
        F.col("price").alias("value_num"), "copies")
    locations = prof.duplicate_counts(df, ["location"]).select(
        F.lit("location").alias("column_name"), F.col("location").alias("value_text"),
        F.lit(None).cast("double").alias("value_num"), "copies")
    return prices.unionByName(locations)


def rare_items(spark: SparkSession, folder: str, min_count: int = MIN_ITEM_ROWS) -> DataFrame:
    """Items with fewer than ``min_count`` rows."""
    return prof.rare_groups(_prices(spark, folder), ["spices"], min_count)


def repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each five-column price row occurring more than once, with its number of copies."""
    return prof.duplicate_counts(price_rows(_prices(spark, folder)), list(PRICE_COLUMNS))


def mark_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row, marked if its five price columns repeat those of a row loaded earlier."""
    return prof.flag_duplicates(price_rows(_prices(spark, folder), ("loaded_at",)), PRICE_COLUMNS, ["loaded_at"], "is_repeat")


def create_price_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the rows that keep the price table's rules in place of any old table, and apart from them the others.

    The table is declared in the session's catalog as ``price_table``, with its text lengths and required columns. Returns all rows with the
    columns whose rule they break.
    """
    checked = price_rows(_prices(spark, folder)).withColumn("broken", broken_columns(PRICE_COLUMNS, TEXT_LENGTHS))
    aside = replace_stored(checked.where(F.size("broken") > 0), folder, "price_table_rejects")
    kept = replace_stored(checked.where(F.size("broken") == 0).drop("broken"), folder, "price_table")
    declared_table(kept, "price_table", TEXT_LENGTHS)
    return kept.withColumn("broken", F.array().cast("array<string>")).unionByName(aside)


def name_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The name of every spelling of an item or market, stored as ``name_dictionary`` in place of any old one."""
    names = [spelling_names(_prices(spark, folder), c) for c in ("spices", "location")]
    return replace_stored(names[0].unionByName(names[1]), folder, "name_dictionary")


# ---------------------------------------------------------------- moments and modes

def price_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table moments in both conventions plus interpolated quartiles."""
    return stats.price_moments_table(_prices(spark, folder), "price")


def group_price_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and market: mean, range, population spread, skewness and kurtosis."""
    df = _prices(spark, folder).where(F.col("location").isNotNull() & F.col("month_yr").isNotNull())
    return stats.group_moments(df, "price", ["spices", "location"]).select(
        "spices", "location", "n", "mean", "price_range", "sd_pop", "var_pop", "skewness", "kurtosis")


def location_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Per market: population spread, range and coefficient of variation of prices."""
    df = _prices(spark, folder).where(F.col("location").isNotNull() & F.col("month_yr").isNotNull())
    return spread_by(df, ["location"]).select("location", "n", "mean", "sd_pop", "var_pop", "price_range", "cv")


def column_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Every most frequent value, ties kept, of price, item, period and market."""
    df = _prices(spark, folder)
    parts = [stats.modes(df, "price", numeric=True).select(
        F.lit("price").alias("column_name"), F.lit(None).cast("string").alias("value_text"),
        F.col("value").alias("value_num"), F.col("frequency").cast("bigint"))]
    for c in ("spices", "month_yr", "location"):
        parts.append(stats.modes(df, c).select(
            F.lit(c).alias("column_name"), F.col("value").alias("value_text"),
            F.lit(None).cast("double").alias("value_num"), F.col("frequency").cast("bigint")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def top_period_and_location(spark: SparkSession, folder: str) -> DataFrame:
    """The single most frequent period and market (NULL counted as a value)."""
    df = _prices(spark, folder)
    parts = [stats.most_frequent(df, c).select(F.lit(c).alias("column_name"), "value",
                                                F.col("frequency").cast("bigint"))
             for c in ("month_yr", "location")]
    return parts[0].unionByName(parts[1])


def modal_year(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent two-digit year of the period text, ties kept."""
    return stats.modal_year(_prices(spark, folder)).select("year_2d", F.col("frequency").cast("bigint"))


# ---------------------------------------------------------------- quantiles

def item_location_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles and median per item and market."""
    return exact_quantiles(_prices(spark, folder), "price", {"q1": 0.25, "median": 0.5, "q3": 0.75},
                           ["spices", "location"]).select(
        "spices", "location", F.col("n").cast("bigint"), "q1", "median", "q3")


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and median per item from a mergeable sketch."""
    q = approx_quantiles(_prices(spark, folder), "price", {"q25": 0.25, "q50": 0.5, "q75": 0.75},
                         ["spices"], accuracy=1000)
    return q.select("spices", F.col("n").cast("bigint"), "q25", "q50", "q75")


def approx_distinct_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct prices per item (HyperLogLog++, about 2% error) and exact rows.

    Items with a small estimate are counted exactly.
    """
    df = _prices(spark, folder).select("spices", clean_number("price").alias("price"))
    rough = materialize(df.groupBy("spices").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.approx_count_distinct("price", 0.02).alias("_rough")))
    few = rough.where(F.col("_rough") < EXACT_BELOW).select(F.col("spices").alias("_item"))
    exact = df.join(few, F.col("spices").eqNullSafe(F.col("_item")), "left_semi").groupBy("spices").agg(F.count_distinct("price").alias("_exact"))
    return stats.attach(rough, exact, ["spices"]).select("spices", "rows", F.coalesce("_exact", "_rough").cast("bigint").alias("distinct_prices"))


def approx_outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Per item Tukey fences from sketch quartiles and the count of prices outside them."""
    df = _prices(spark, folder)
    fences = out.iqr_fences(df, "price", 1.5, ["spices"], method="approx")
    x = clean_number("price")
    counted = stats.attach(df.select("spices", x.alias("_x")), fences.select("spices", "lower", "upper"),
                           ["spices"]).groupBy("spices").agg(
        F.count_if((F.col("_x") < F.col("lower")) | (F.col("_x") > F.col("upper"))).cast("bigint")
        .alias("outliers"))
    return stats.attach(fences, counted, ["spices"]).select(
        "spices", "n", "q1", "q3", "lower", "upper",
        F.when(F.col("n") > 0, F.col("outliers")).alias("outliers"))


# ---------------------------------------------------------------- outliers and ranks

def top_prices(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` highest prices, repeats included."""
    return out.top_k(_prices(spark, folder), "price", k)


def price_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every priced row with its position in price order and the number of priced rows."""
    return global_rank(_prices(spark, folder), "price")


def price_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, IQR and Tukey fences of the price."""
    return out.iqr_fences(_prices(spark, folder), "price")


def item_price_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and Tukey fences per item."""
    return out.iqr_fences(_prices(spark, folder), "price", by=["spices"])


def flag_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with a flag for prices outside the whole-table Tukey fences."""
    return out.flag_outliers(price_rows(_prices(spark, folder)), "price")


def outlier_count(spark: SparkSession, folder: str) -> DataFrame:
    """Outliers by the Tukey fences and by the skewed fences."""
    return out.count_outliers(_prices(spark, folder), "price")


def rank_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Prices on or beyond the rank-quartile fences with multiplier one."""
    return out.rank_iqr_outliers(_prices(spark, folder), "price", 1.0)


def price_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with the z-score of its price against the whole table."""
    return out.zscore(price_rows(_prices(spark, folder)), "price")


def zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose absolute price z-score exceeds 2.576."""
    return out.zscore_outliers(price_rows(_prices(spark, folder)), "price").select("spices", "price", "z_score")


def zscore_tail_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows beyond 2.576, 1.960 and 1.645 standard deviations."""
    return out.zscore_tail_counts(_prices(spark, folder), "price")


# ---------------------------------------------------------------- bands, scaling, calendar

def fixed_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every row banded Low / Medium / High at 100 and 150, Unknown without a price."""
    df = price_rows(_prices(spark, folder))
    return df.select("month_yr", "spices", "location", "price", bin_fixed(F.col("price")).alias("price_group"))


def build_scaled_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the price table with the min-max scaled price and return the stored copy."""
    scaled = minmax_scale(price_rows(_prices(spark, folder)), "price", "price_scaled")
    return save_table(scaled, output_path(spark, "scaled_prices"))


def build_standardized_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the price table with the standardised price and return the stored copy."""
    std = out.standardize(price_rows(_prices(spark, folder)), "price", "price_std")
    return save_table(std, output_path(spark, "standardized_prices"))


def item_scaled_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scaled price within each item."""
    df = price_rows(_prices(spark, folder)).select("spices", "location", "month_yr", "price")
    return minmax_scale(df, "price", "price_scaled", ["spices"])


def price_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with the parsed period date, year, month number and month label."""
    df = price_rows(_prices(spark, folder))
    d = parse_period("month_yr")
    return df.select(*PRICE_COLUMNS, d.alias("price_date")).select(
        "*", F.year("price_date").alias("year"), F.month("price_date").alias("month"),
        month_label("price_date").alias("month_label"))


def drop_grade_column(spark: SparkSession, folder: str) -> DataFrame:
    """The price table without its grade column, values unchanged."""
    return _prices(spark, folder).drop("grade")


def clean_prices_sql(spark: SparkSession, folder: str, min_count: int = MIN_ITEM_ROWS) -> DataFrame:
    """Delete rare items, fill blank grades with the modal grade, then delete rows without
    a market or period; the cleaned table is stored and returned."""
    df = price_rows(_prices(spark, folder))
    kept = prof.drop_rare_groups(df, ["spices"], min_count)
    filled = impute_blanks(kept, "grade")
    cleaned = filled.where(F.col("location").isNotNull() & F.col("month_yr").isNotNull())
    return save_table(cleaned.select(*PRICE_COLUMNS), output_path(spark, "cleaned_prices"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states one job's result over a view named ``spice_prices``.

_PRICES_CTE = """WITH p AS (
  SELECT month_yr, spices, location, grade,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price, loaded_at
  FROM spice_prices)
"""

DISTINCT_COUNTS_SQL = _PRICES_CTE + """
SELECT count(DISTINCT spices)::BIGINT AS items, count(DISTINCT location)::BIGINT AS locations FROM p"""

DISTINCT_ITEMS_SQL = "SELECT DISTINCT spices FROM spice_prices WHERE spices IS NOT NULL"

LOCATION_ROW_COUNT_SQL = """
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE location = 'Marrowgate')::BIGINT AS matching
FROM spice_prices"""

DUPLICATE_VALUE_COUNTS_SQL = _PRICES_CTE + """
SELECT 'price' AS column_name, NULL::VARCHAR AS value_text, price AS value_num, count(*)::BIGINT AS copies
FROM p GROUP BY price HAVING count(*) > 1
UNION ALL
SELECT 'location', location, NULL::DOUBLE, count(*)::BIGINT FROM p GROUP BY location HAVING count(*) > 1"""

RARE_ITEMS_SQL = """
SELECT spices, count(*)::BIGINT AS rows FROM spice_prices GROUP BY spices HAVING count(*) < 30"""

REPEATED_ROWS_SQL = _PRICES_CTE + """
SELECT month_yr, spices, location, grade, price, count(*)::BIGINT AS copies
FROM p GROUP BY month_yr, spices, location, grade, price HAVING count(*) > 1"""

PRICE_MOMENTS_SQL = _PRICES_CTE + """, s AS (
  SELECT count(price) AS n, avg(price) AS mean, min(price) AS mn, max(price) AS mx,
         quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
         quantile_cont(price, 0.75) AS q3, var_pop(price) AS var_pop, var_samp(price) AS var_samp,
         stddev_pop(price) AS sd_pop, stddev_samp(price) AS sd_samp
  FROM p), m AS (
  SELECT avg(power(price - s.mean, 2)) AS m2, avg(power(price - s.mean, 3)) AS m3,
         avg(power(price - s.mean, 4)) AS m4
  FROM p, s WHERE price IS NOT NULL), g AS (
  SELECT s.*, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS g1,
         CASE WHEN m2 > 0 THEN m4 / power(m2, 2) - 3 END AS g2 FROM s, m)
SELECT n::BIGINT AS n, mean, mn AS min, mx AS max, mx - mn AS price_range, q1, median, q3,
       var_pop, var_samp, sd_pop, sd_samp, g1 AS skew_pop,
       CASE WHEN n > 2 THEN g1 * sqrt(n * (n - 1.0)) / (n - 2) END AS skew_adj,
       g2 AS kurt_pop,
       CASE WHEN n > 3 THEN ((n + 1) * g2 + 6) * (n - 1.0) / ((n - 2.0) * (n - 3)) END AS kurt_adj
FROM g"""

GROUP_PRICE_REPORT_SQL = _PRICES_CTE + """, r AS (
  SELECT * FROM p WHERE location IS NOT NULL AND month_yr IS NOT NULL), s AS (
  SELECT spices, location, count(price) AS n, avg(price) AS mean, max(price) - min(price) AS price_range,
         stddev_pop(price) AS sd_pop, var_pop(price) AS var_pop
  FROM r GROUP BY spices, location), m AS (
  SELECT r.spices, r.location, sum(power(r.price - s.mean, 3)) AS s3, sum(power(r.price - s.mean, 4)) AS s4
  FROM r JOIN s ON r.spices IS NOT DISTINCT FROM s.spices AND r.location = s.location
  GROUP BY r.spices, r.location)
SELECT s.spices, s.location, s.n::BIGINT AS n, mean, price_range, sd_pop, var_pop,
       CASE WHEN sd_pop > 0 THEN s3 / (n * power(sd_pop, 3)) END AS skewness,
       CASE WHEN sd_pop > 0 THEN s4 / (n * power(sd_pop, 4)) - 3 END AS kurtosis
FROM s JOIN m ON s.spices IS NOT DISTINCT FROM m.spices AND s.location = m.location"""

LOCATION_VOLATILITY_SQL = _PRICES_CTE + """
SELECT location, count(price)::BIGINT AS n, avg(price) AS mean, stddev_pop(price) AS sd_pop,
       var_pop(price) AS var_pop, max(price) - min(price) AS price_range,
       CASE WHEN avg(price) <> 0 THEN stddev_pop(price) / avg(price) END AS cv
FROM p WHERE location IS NOT NULL AND month_yr IS NOT NULL GROUP BY location"""

COLUMN_MODES_SQL = _PRICES_CTE + """, c AS (
  SELECT 'price' AS column_name, NULL::VARCHAR AS value_text, price AS value_num, count(*) AS f
  FROM p WHERE price IS NOT NULL GROUP BY price
  UNION ALL SELECT 'spices', spices, NULL, count(*) FROM p WHERE spices IS NOT NULL GROUP BY spices
  UNION ALL SELECT 'month_yr', month_yr, NULL, count(*) FROM p WHERE month_yr IS NOT NULL GROUP BY month_yr
  UNION ALL SELECT 'location', location, NULL, count(*) FROM p WHERE location IS NOT NULL GROUP BY location)
SELECT column_name, value_text, value_num, f::BIGINT AS frequency FROM c
WHERE f = (SELECT max(f) FROM c c2 WHERE c2.column_name = c.column_name)"""

TOP_PERIOD_AND_LOCATION_SQL = """
(SELECT 'month_yr' AS column_name, month_yr AS value, count(*)::BIGINT AS frequency FROM spice_prices
 GROUP BY month_yr ORDER BY count(*) DESC, month_yr ASC NULLS LAST LIMIT 1)
UNION ALL
(SELECT 'location', location, count(*)::BIGINT FROM spice_prices
 GROUP BY location ORDER BY count(*) DESC, location ASC NULLS LAST LIMIT 1)"""

MODAL_YEAR_SQL = """WITH c AS (
  SELECT right(month_yr, 2) AS year_2d, count(*) AS f FROM spice_prices
  WHERE month_yr IS NOT NULL AND length(month_yr) >= 2 GROUP BY 1)
SELECT year_2d, f::BIGINT AS frequency FROM c WHERE f = (SELECT max(f) FROM c)"""

ITEM_LOCATION_QUANTILES_SQL = _PRICES_CTE + """
SELECT spices, location, count(price)::BIGINT AS n, quantile_cont(price, 0.25) AS q1,
       quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
FROM p GROUP BY spices, location"""

TOP_PRICES_SQL = _PRICES_CTE + """
SELECT (row_number() OVER (ORDER BY price DESC))::INT AS position, price
FROM p WHERE price IS NOT NULL ORDER BY price DESC LIMIT 5"""

PRICE_FENCES_SQL = _PRICES_CTE + """, q AS (
  SELECT count(price) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM p)
SELECT n::BIGINT AS n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q"""

ITEM_PRICE_FENCES_SQL = _PRICES_CTE + """, q AS (
  SELECT spices, count(price) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
  FROM p GROUP BY spices)
SELECT spices, n::BIGINT AS n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,
       q3 + 1.5 * (q3 - q1) AS upper FROM q"""

FLAG_PRICE_OUTLIERS_SQL = _PRICES_CTE + """, q AS (
  SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM p)
SELECT month_yr, spices, location, grade, price,
       coalesce(price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1), false) AS is_outlier
FROM p, q"""

OUTLIER_COUNT_SQL = _PRICES_CTE + """, q AS (
  SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM p)
SELECT count(*) FILTER (WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers,
       count(*) FILTER (WHERE price < 2 * q1 - 1.5 * q3 OR price > 2.5 * q3 - q1)::BIGINT AS outliers_as_written
FROM p, q WHERE price IS NOT NULL"""

RANK_IQR_OUTLIERS_SQL = _PRICES_CTE + """, r AS (
  SELECT price, row_number() OVER (ORDER BY price) AS rn, count(*) OVER () AS n FROM p WHERE price IS NOT NULL),
  ab AS (
  SELECT max(CASE WHEN rn = floor(0.25 * n) THEN price END) AS a,
         max(CASE WHEN rn = floor(0.75 * n) THEN price END) AS b FROM r)
SELECT price FROM r, ab WHERE price >= b + (b - a) OR price <= a - (b - a)"""

PRICE_ZSCORES_SQL = _PRICES_CTE + """, s AS (SELECT avg(price) AS mu, stddev_pop(price) AS sd FROM p)
SELECT month_yr, spices, location, grade, price,
       CASE WHEN sd > 0 THEN (price - mu) / sd END AS z_score FROM p, s"""

ZSCORE_OUTLIERS_SQL = _PRICES_CTE + """, s AS (SELECT avg(price) AS mu, stddev_pop(price) AS sd FROM p),
  z AS (SELECT spices, price, CASE WHEN sd > 0 THEN (price - mu) / sd END AS z_score FROM p, s)
SELECT spices, price, z_score FROM z WHERE abs(z_score) > 2.576"""

ZSCORE_TAIL_COUNTS_SQL = _PRICES_CTE + """, s AS (SELECT avg(price) AS mu, stddev_pop(price) AS sd FROM p),
  z AS (SELECT CASE WHEN sd > 0 THEN (price - mu) / sd END AS z FROM p, s)
SELECT count(*) FILTER (WHERE abs(z) > 2.576)::BIGINT AS beyond_2576,
       count(*) FILTER (WHERE abs(z) > 1.960)::BIGINT AS beyond_1960,
       count(*) FILTER (WHERE abs(z) > 1.645)::BIGINT AS beyond_1645 FROM z"""

FIXED_PRICE_BANDS_SQL = _PRICES_CTE + """
SELECT month_yr, spices, location, price,
       CASE WHEN price IS NULL THEN 'Unknown' WHEN price < 100 THEN 'Low'
            WHEN price < 150 THEN 'Medium' ELSE 'High' END AS price_group FROM p"""

BUILD_SCALED_TABLE_SQL = _PRICES_CTE + """, s AS (SELECT min(price) AS mn, max(price) AS mx FROM p)
SELECT month_yr, spices, location, grade, price,
       CASE WHEN mx > mn THEN (price - mn) / (mx - mn) END AS price_scaled FROM p, s"""

BUILD_STANDARDIZED_TABLE_SQL = _PRICES_CTE + """, s AS (SELECT avg(price) AS mu, stddev_pop(price) AS sd FROM p)
SELECT month_yr, spices, location, grade, price,
       CASE WHEN sd > 0 THEN (price - mu) / sd END AS price_std FROM p, s"""

ITEM_SCALED_PRICES_SQL = _PRICES_CTE + """, s AS (
  SELECT spices, min(price) AS mn, max(price) AS mx FROM p GROUP BY spices)
SELECT p.spices, location, month_yr, price,
       CASE WHEN mx > mn THEN (price - mn) / (mx - mn) END AS price_scaled
FROM p JOIN s ON p.spices IS NOT DISTINCT FROM s.spices"""

PRICE_DATE_SQL = """CASE WHEN regexp_full_match(month_yr, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
  THEN try_strptime(month_yr, '%d-%m-%Y')::DATE END"""

PRICE_CALENDAR_SQL = _PRICES_CTE + f""", d AS (
  SELECT month_yr, spices, location, grade, price, {PRICE_DATE_SQL} AS price_date FROM p)
SELECT *, year(price_date)::INT AS year, month(price_date)::INT AS month,
       strftime(price_date, '%b') AS month_label FROM d"""

DROP_GRADE_COLUMN_SQL = "SELECT month_yr, spices, location, price, loaded_at FROM spice_prices"

CLEAN_PRICES_SQL = _PRICES_CTE + """, rare AS (
  SELECT spices FROM p WHERE spices IS NOT NULL GROUP BY spices HAVING count(*) < 30),
  kept AS (SELECT * FROM p WHERE spices IS NULL OR spices NOT IN (SELECT spices FROM rare)),
  m AS (SELECT grade FROM kept WHERE grade IS NOT NULL AND grade <> '' GROUP BY grade
        ORDER BY count(*) DESC, grade LIMIT 1)
SELECT month_yr, spices, location,
       CASE WHEN grade = '' THEN (SELECT grade FROM m) ELSE grade END AS grade, price
FROM kept WHERE location IS NOT NULL AND month_yr IS NOT NULL"""

VARIANCE_SCREEN_SQL = _PRICES_CTE + """
SELECT 'month_yr' AS column_name, NULL::DOUBLE AS variance, count(DISTINCT month_yr)::BIGINT AS distinct_values,
       count(DISTINCT month_yr) <= 1 AS constant FROM p
UNION ALL SELECT 'spices', NULL, count(DISTINCT spices), count(DISTINCT spices) <= 1 FROM p
UNION ALL SELECT 'location', NULL, count(DISTINCT location), count(DISTINCT location) <= 1 FROM p
UNION ALL SELECT 'grade', NULL, count(DISTINCT grade), count(DISTINCT grade) <= 1 FROM p
UNION ALL SELECT 'price', var_pop(price), count(DISTINCT price),
       count(DISTINCT price) <= 1 OR coalesce(var_pop(price) <= 0, false) FROM p"""

PRICE_PROFILE_SQL = """WITH t AS (SELECT count(*) AS n FROM spice_prices), c AS (
  SELECT 1 AS position, 'month_yr' AS column_name, 'string' AS data_type,
         count(*) FILTER (WHERE month_yr IS NULL) AS nulls, count(*) FILTER (WHERE month_yr = '') AS blanks,
         count(DISTINCT month_yr) AS d FROM spice_prices
  UNION ALL SELECT 2, 'spices', 'string', count(*) FILTER (WHERE spices IS NULL),
         count(*) FILTER (WHERE spices = ''), count(DISTINCT spices) FROM spice_prices
  UNION ALL SELECT 3, 'location', 'string', count(*) FILTER (WHERE location IS NULL),
         count(*) FILTER (WHERE location = ''), count(DISTINCT location) FROM spice_prices
  UNION ALL SELECT 4, 'grade', 'string', count(*) FILTER (WHERE grade IS NULL),
         count(*) FILTER (WHERE grade = ''), count(DISTINCT grade) FROM spice_prices
  UNION ALL SELECT 5, 'price', 'double', count(*) FILTER (WHERE price IS NULL OR isnan(price)),
         count(*) FILTER (WHERE price = 0), count(DISTINCT CASE WHEN isnan(price) THEN NULL ELSE price END)
         FROM spice_prices
  UNION ALL SELECT 6, 'loaded_at', 'timestamp', count(*) FILTER (WHERE loaded_at IS NULL), NULL,
         count(DISTINCT loaded_at) FROM spice_prices)
SELECT position::INT AS position, column_name, data_type, (n - nulls)::BIGINT AS non_null, nulls::BIGINT AS nulls,
       CASE WHEN n > 0 THEN 100.0 * nulls / n END AS null_pct, blanks::BIGINT AS blanks,
       d::BIGINT AS distinct_values FROM c, t"""

MARK_REPEATED_ROWS_SQL = """
WITH p AS (SELECT month_yr, spices, location, grade, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, loaded_at
           FROM spice_prices)
SELECT *, row_number() OVER (PARTITION BY month_yr, spices, location, grade, price ORDER BY loaded_at) > 1 AS is_repeat
FROM p"""

CREATE_PRICE_TABLE_SQL = """
WITH p AS (SELECT month_yr, spices, location, grade, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
           FROM spice_prices)
SELECT *, list_filter([CASE WHEN month_yr IS NULL OR length(month_yr) > 20 THEN 'month_yr' END,
                       CASE WHEN spices IS NULL OR length(spices) > 30 THEN 'spices' END,
                       CASE WHEN location IS NULL OR length(location) > 20 THEN 'location' END,
                       CASE WHEN grade IS NULL OR length(grade) > 10 THEN 'grade' END,
                       CASE WHEN price IS NULL THEN 'price' END], lambda x: x IS NOT NULL) AS broken
FROM p"""
