"""Approximate quantiles, fences and distinct counts stay within their stated bounds."""

from __future__ import annotations

import math

import pytest

from compare import duck
from pricewise.plans import price_jobs

FOLDERS = ("sf0.001", "odd")


def _prices_by_item(folder):
    con = duck(folder)
    rows = con.execute("SELECT spices, price FROM spice_prices WHERE price IS NOT NULL AND NOT isnan(price)").fetchall()
    by = {}
    for item, price in rows:
        by.setdefault(item, []).append(price)
    return {k: sorted(v) for k, v in by.items()}


def _rank_ok(sorted_vals, v, p):
    n = len(sorted_vals)
    lo = sum(1 for x in sorted_vals if x < v) + 1
    hi = sum(1 for x in sorted_vals if x <= v)
    target = math.ceil(p * n)
    return hi >= lo and (lo - 0.01 * n <= target <= hi + 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_rank_bound(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = _prices_by_item(path)
    for r in price_jobs.approx_price_quantiles(spark, path).collect():
        vals = exact.get(r.spices, [])
        assert r.n == len(vals)
        if not vals:
            assert r.q25 is None
            continue
        assert r.q25 <= r.q50 <= r.q75
        for v, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            assert _rank_ok(vals, v, p), (r.spices, v, p)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_fences_count_their_outliers(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = _prices_by_item(path)
    for r in price_jobs.approx_outlier_fences(spark, path).collect():
        vals = exact.get(r.spices, [])
        if not vals:
            assert r.n == 0 and r.outliers is None
            continue
        assert _rank_ok(vals, r.q1, 0.25) and _rank_ok(vals, r.q3, 0.75)
        assert r.outliers == sum(1 for x in vals if x < r.lower or x > r.upper)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_ten_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    con = duck(path)
    exact = {k: (rows, d) for k, rows, d in con.execute(
        "SELECT spices, count(*), count(DISTINCT CASE WHEN isnan(price) THEN NULL ELSE price END) "
        "FROM spice_prices GROUP BY spices").fetchall()}
    for r in price_jobs.approx_distinct_prices(spark, path).collect():
        rows, d = exact[r.spices]
        assert r.rows == rows
        if d < 10:
            assert r.distinct_prices == d
        else:
            assert abs(r.distinct_prices - d) <= round(0.1 * d)
