"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

import duckdb

from compare import check, compare
from pricewise.plans import feed_jobs, prepared_jobs, price_jobs
from pricewise.streaming import monthly_means

PAIRS = {
    "load_price_feed": (feed_jobs.load_price_feed, feed_jobs.LOAD_PRICE_FEED_SQL),
    "price_feed_rejects": (feed_jobs.price_feed_rejects, feed_jobs.PRICE_FEED_REJECTS_SQL),
    "feed_file_check": (feed_jobs.feed_file_check, feed_jobs.FEED_FILE_CHECK_SQL),
    "distinct_counts": (price_jobs.distinct_counts, price_jobs.DISTINCT_COUNTS_SQL),
    "distinct_items": (price_jobs.distinct_items, price_jobs.DISTINCT_ITEMS_SQL),
    "location_row_count": (price_jobs.location_row_count, price_jobs.LOCATION_ROW_COUNT_SQL),
    "duplicate_value_counts": (price_jobs.duplicate_value_counts, price_jobs.DUPLICATE_VALUE_COUNTS_SQL),
    "rare_items": (price_jobs.rare_items, price_jobs.RARE_ITEMS_SQL),
    "repeated_rows": (price_jobs.repeated_rows, price_jobs.REPEATED_ROWS_SQL),
    "mark_repeated_rows": (price_jobs.mark_repeated_rows, price_jobs.MARK_REPEATED_ROWS_SQL),
    "create_price_table": (price_jobs.create_price_table, price_jobs.CREATE_PRICE_TABLE_SQL),
    "price_moments": (price_jobs.price_moments, price_jobs.PRICE_MOMENTS_SQL),
    "group_price_report": (price_jobs.group_price_report, price_jobs.GROUP_PRICE_REPORT_SQL),
    "location_volatility": (price_jobs.location_volatility, price_jobs.LOCATION_VOLATILITY_SQL),
    "column_modes": (price_jobs.column_modes, price_jobs.COLUMN_MODES_SQL),
    "top_period_and_location": (price_jobs.top_period_and_location, price_jobs.TOP_PERIOD_AND_LOCATION_SQL),
    "modal_year": (price_jobs.modal_year, price_jobs.MODAL_YEAR_SQL),
    "item_location_quantiles": (price_jobs.item_location_quantiles, price_jobs.ITEM_LOCATION_QUANTILES_SQL),
    "top_prices": (price_jobs.top_prices, price_jobs.TOP_PRICES_SQL),
    "price_fences": (price_jobs.price_fences, price_jobs.PRICE_FENCES_SQL),
    "item_price_fences": (price_jobs.item_price_fences, price_jobs.ITEM_PRICE_FENCES_SQL),
    "flag_price_outliers": (price_jobs.flag_price_outliers, price_jobs.FLAG_PRICE_OUTLIERS_SQL),
    "outlier_count": (price_jobs.outlier_count, price_jobs.OUTLIER_COUNT_SQL),
    "rank_iqr_outliers": (price_jobs.rank_iqr_outliers, price_jobs.RANK_IQR_OUTLIERS_SQL),
    "price_zscores": (price_jobs.price_zscores, price_jobs.PRICE_ZSCORES_SQL),
    "zscore_outliers": (price_jobs.zscore_outliers, price_jobs.ZSCORE_OUTLIERS_SQL),
    "zscore_tail_counts": (price_jobs.zscore_tail_counts, price_jobs.ZSCORE_TAIL_COUNTS_SQL),
    "fixed_price_bands": (price_jobs.fixed_price_bands, price_jobs.FIXED_PRICE_BANDS_SQL),
    "build_scaled_table": (price_jobs.build_scaled_table, price_jobs.BUILD_SCALED_TABLE_SQL),
    "build_standardized_table": (price_jobs.build_standardized_table, price_jobs.BUILD_STANDARDIZED_TABLE_SQL),
    "item_scaled_prices": (price_jobs.item_scaled_prices, price_jobs.ITEM_SCALED_PRICES_SQL),
    "price_calendar": (price_jobs.price_calendar, price_jobs.PRICE_CALENDAR_SQL),
    "drop_grade_column": (price_jobs.drop_grade_column, price_jobs.DROP_GRADE_COLUMN_SQL),
    "clean_prices_sql": (price_jobs.clean_prices_sql, price_jobs.CLEAN_PRICES_SQL),
    "variance_screen": (price_jobs.variance_screen, price_jobs.VARIANCE_SCREEN_SQL),
    "price_profile": (price_jobs.price_profile, price_jobs.PRICE_PROFILE_SQL),
    "prepare_prices": (prepared_jobs.prepare_prices, prepared_jobs.PREPARE_PRICES_SQL),
    "prepare_new_prices": (prepared_jobs.prepare_new_prices, prepared_jobs.PREPARE_NEW_PRICES_SQL),
    "preparation_parameters": (prepared_jobs.preparation_parameters, prepared_jobs.PREPARATION_PARAMETERS_SQL),
    "prepared_missing_counts": (prepared_jobs.prepared_missing_counts, prepared_jobs.PREPARED_MISSING_COUNTS_SQL),
    "medium_band_locations": (prepared_jobs.medium_band_locations, prepared_jobs.MEDIUM_BAND_LOCATIONS_SQL),
    "log_prices": (prepared_jobs.log_prices, prepared_jobs.LOG_PRICES_SQL),
    "yearly_price_trend": (prepared_jobs.yearly_price_trend, prepared_jobs.YEARLY_PRICE_TREND_SQL),
    "mean_price_by_item": (prepared_jobs.mean_price_by_item, prepared_jobs.MEAN_PRICE_BY_ITEM_SQL),
    "mean_price_by_location": (prepared_jobs.mean_price_by_location, prepared_jobs.MEAN_PRICE_BY_LOCATION_SQL),
    "monthly_seasonality": (prepared_jobs.monthly_seasonality, prepared_jobs.MONTHLY_SEASONALITY_SQL),
    "seasonal_pivot": (prepared_jobs.seasonal_pivot, prepared_jobs.SEASONAL_PIVOT_SQL),
    "seasonal_series": (prepared_jobs.seasonal_series, prepared_jobs.SEASONAL_SERIES_SQL),
    "cheapest_month_by_item": (prepared_jobs.cheapest_month_by_item, prepared_jobs.CHEAPEST_MONTH_BY_ITEM_SQL),
    "cheapest_location_by_item": (prepared_jobs.cheapest_location_by_item,
                                  prepared_jobs.CHEAPEST_LOCATION_BY_ITEM_SQL),
    "yearly_trend_by_item": (prepared_jobs.yearly_trend_by_item, prepared_jobs.YEARLY_TREND_BY_ITEM_SQL),
    "monthly_series": (prepared_jobs.monthly_series, prepared_jobs.MONTHLY_SERIES_SQL),
    "box_stats": (prepared_jobs.box_stats, prepared_jobs.BOX_STATS_SQL),
    "yearly_change_by_item": (prepared_jobs.yearly_change_by_item, prepared_jobs.YEARLY_CHANGE_BY_ITEM_SQL),
    "grade_premium_by_item": (prepared_jobs.grade_premium_by_item, prepared_jobs.GRADE_PREMIUM_BY_ITEM_SQL),
}

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = PAIRS[name]
    path = f"{data_root}/{folder}"
    if not os.path.exists(f"{path}/spice_prices.parquet"):
        pytest.skip(f"no tables in {path}")
    problems = check(job(spark, path), sql, path, rel=1e-7, abs_tol=1e-7)
    assert not problems, problems


def test_monthly_means_batch_equals_reference(spark, small):
    from pricewise.sources.tables import read_prices

    df = monthly_means.batch_monthly_means(read_prices(spark, small))
    assert not check(df, monthly_means.STREAM_ITEM_MONTHLY_MEANS_SQL, small, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_preparation_is_the_preparation_of_the_loaded_rows(spark, data_root, folder):
    """The feed-prepared table equals the preparation SQL run over the feed-load SQL."""
    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in ("price_feed_lines", "feed_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    con.execute("CREATE VIEW spice_prices AS SELECT month_yr, spices, location, grade, price FROM ("
                + feed_jobs.LOAD_PRICE_FEED_SQL + ")")
    want = con.execute(prepared_jobs.PREPARE_PRICES_SQL).fetchall()
    names = [d[0] for d in con.description]
    got = feed_jobs.prepare_prices_from_feed(spark, path)
    assert got.columns == names
    assert len(want) > 0
    problems = compare([tuple(r) for r in got.collect()], want, rel=1e-7, abs_tol=1e-7)
    assert not problems, problems
