"""The preparation on a tiny hand-built table with known fitted values."""

from __future__ import annotations

import datetime as dt

import pytest

from pricewise.plans.prepare import fit_parameters, prepare, unique_rows

# Made-up price rows for the test: a repeated row (dropped entirely), a missing price,
# a missing location, an outlier and an impossible date.
ROWS = [
    ("01-01-2020", "CUMIN", "Pellmoor", "Bold", 10.0),
    ("01-01-2020", "CUMIN", "Pellmoor", "Bold", 10.0),
    ("1-2-2020", "CUMIN", "Pellmoor", "Bold", 20.0),
    ("01-03-2020", "CUMIN", "Ombrin", "", 30.0),
    ("01-04-2020", "CUMIN", None, "Bold", 40.0),
    ("31-02-2020", "CLOVE", "Ombrin", None, 50.0),
    ("01-05-2020", "CLOVE", "Ombrin", "Bold", 1000.0),
    ("01-06-2020", "CLOVE", "Pellmoor", "Bold", None),
    ("01-07-2020", "CLOVE", "Dunmere", "Bold", float("nan")),
]


@pytest.fixture(scope="module")
def prepared(spark):
    df = spark.createDataFrame(ROWS, "month_yr string, spices string, location string, grade string, price double")
    return prepare(df)


def test_parameters(prepared):
    _, p = prepared
    # Kept prices: 20, 30, 40, 50, 1000 and two missing.
    assert p.rows_kept == 7
    assert (p.q1, p.q3, p.price_median) == (30.0, 50.0, 40.0)
    assert (p.lo, p.hi) == (0.0, 80.0)
    assert (p.capped_min, p.capped_q1, p.capped_max) == (20.0, 30.0, 80.0)
    assert p.capped_mean == pytest.approx(44.0)
    assert p.location_mode == "Ombrin"
    # low: 20, 30; medium: 40; high: 50, 80 - the tie goes to the smaller string.
    assert p.band_mode == "high"


def test_rows(prepared):
    df, _ = prepared
    rows = {r.month_yr: r for r in df.collect()}
    assert "01-01-2020" not in rows
    assert rows["01-05-2020"].price_capped == 80.0 and rows["01-05-2020"].price_band == "high"
    assert rows["01-04-2020"].location == "Ombrin"
    assert rows["01-06-2020"].price == 40.0
    assert rows["01-06-2020"].price_capped == pytest.approx(44.0)
    assert rows["01-06-2020"].price_band == "high"
    assert rows["1-2-2020"].price_norm == 0.0 and rows["01-05-2020"].price_norm == 1.0
    assert rows["1-2-2020"].price_date == dt.date(2020, 2, 1)
    assert rows["31-02-2020"].price_date is None
    assert rows["01-03-2020"].grade == ""


def test_fit_on_empty_prices(spark):
    df = spark.createDataFrame([("01-01-2020", "X", None, None, None)],
                               "month_yr string, spices string, location string, grade string, price double")
    p = fit_parameters(unique_rows(df))
    assert p.rows_kept == 1 and p.q1 is None and p.capped_mean is None and p.band_mode is None
