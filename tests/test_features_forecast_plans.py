"""Encodings, bands, forecasts and plan shape."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pricewise.operators.features import bin_fixed, dummies, impute_blanks, one_hot
from pricewise.operators.forecast import backtest, forecast
from pricewise.plans import price_jobs


def test_fixed_bands_edges(spark):
    df = spark.createDataFrame([(99.99,), (100.0,), (149.99,), (150.0,), (None,)], "p double")
    got = [r.b for r in df.select(bin_fixed(F.col("p")).alias("b")).collect()]
    assert got == ["Low", "Medium", "Medium", "High", "Unknown"]


def test_one_hot_and_dummies(spark):
    df = spark.createDataFrame([("b", "x"), ("a", None), ("B", "x")], "item string, market string")
    rows = one_hot(df, ["item", "market"]).collect()
    # item levels B, a, b (code-point order); market levels x, then NULL.
    assert {(r.item, r.market): r.features for r in rows} == {
        ("b", "x"): [0.0, 0.0, 1.0, 1.0, 0.0],
        ("a", None): [0.0, 1.0, 0.0, 0.0, 1.0],
        ("B", "x"): [1.0, 0.0, 0.0, 1.0, 0.0],
    }
    d = dummies(df, ["item", "market"], drop_first=True)
    assert d.columns == ["item_a", "item_b"]
    full = dummies(df, ["item", "market"]).collect()
    assert sum(r["market_x"] for r in full) == 2


def test_impute_blanks_ignores_blank_mode(spark):
    df = spark.createDataFrame([("",), ("",), ("",), ("Bold",), (None,)], "g string")
    assert sorted(r.g or "-" for r in impute_blanks(df, "g").collect()) == ["-", "Bold", "Bold", "Bold", "Bold"]


def test_forecast_recovers_trend_and_season(spark):
    # Made-up noise-free monthly series of logarithms: a straight trend plus a fixed monthly pattern.
    season = [3.0, -1.0, 0.5, 2.0, -2.0, 1.0, 0.0, -0.5, 1.5, -3.0, 0.5, -2.0]
    rows = []
    for t in range(48):
        year, month = 2018 + t // 12, t % 12 + 1
        rows.append(("X", "M", dt.date(year, month, 1), 5.0 + 0.01 * t + 0.1 * season[month - 1]))
    series = spark.createDataFrame(rows, "spices string, location string, period date, y double")
    out = forecast(series, ["spices", "location"], 12).orderBy("period").collect()
    assert len(out) == 12 and out[0].period == dt.date(2022, 1, 1)
    for i, r in enumerate(out):
        t = 48 + i
        assert r.price == pytest.approx(math.exp(5.0 + 0.01 * t + 0.1 * season[i]), rel=1e-9) == pytest.approx(r.upper, rel=1e-5)
    score = backtest(series, ["spices", "location"], 12).first()
    assert score.mae_model < 1e-6 < score.mae_naive


def test_rank_plan_gathers_only_range_totals(spark, small):
    """The only single-partition exchange of a global rank carries the per-range totals
    (one row per value range), never the input rows."""
    plan = price_jobs.price_rank(spark, small)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "_range_total" in lines[i + 1], lines[i + 1]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_scans_prune_columns(spark, small):
    plan = price_jobs.location_row_count(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<location:string>" in plan


def test_thousands_of_levels(spark):
    df = spark.range(5000).selectExpr("concat('v', id) AS grade", "id")
    row = one_hot(df, ["grade"]).where("id = 4999").first()
    levels = sorted(f"v{i}" for i in range(5000))
    assert len(row.features) == 5000 and row.features.index(1.0) == levels.index("v4999") and sum(row.features) == 1
