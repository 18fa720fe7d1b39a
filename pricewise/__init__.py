"""pricewise: Spark-native profiling, cleaning and trend analytics for market price tables.

The package turns raw price observations (period text, item, market, grade, price) into
profiles, robust statistics, outlier reports, a cleaned and feature-engineered price table,
distribution diagnostics and seasonal trends. Every operator is a DataFrame-to-DataFrame
function built from Spark SQL expressions, so Catalyst plans it and the work is spread
over the cluster; only bounded results (a handful of fitted numbers or category levels)
ever reach the driver.

Subpackages:

- ``functions``: column expressions (NaN handling, period parsing, normal quantiles).
- ``operators``: reusable operators (statistics, ranks, quantiles, outliers, imputation,
  encoding, power transforms, diagnostics, trends, forecasting).
- ``sources``: readers and writers (Parquet tables, the landed CSV feed, catalog and JDBC).
- ``plans``: end-to-end jobs over the price tables, one function per report or table.
- ``streaming``: Structured Streaming versions of the feed load and the monthly means.
"""

PRICE_COLUMNS = ("month_yr", "spices", "location", "grade", "price")
