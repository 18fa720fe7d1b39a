"""Power fits, histogram, density and probability plot against brute-force numpy."""

from __future__ import annotations

import math
import random
import statistics

import numpy as np
import pytest

from pricewise.functions.columns import inv_norm_cdf
from pricewise.operators import diagnostics as diag
from pricewise.operators import power

rnd = random.Random(11)
VALUES = [round(math.exp(rnd.gauss(5, 0.8)), 2) for _ in range(1500)] + [-3.0, 0.0, 0.0]


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame([(v,) for v in VALUES], "x double").repartition(4)


def _loglik_boxcox(l, x):
    x = x[x > 0]
    y = np.log(x) if l == 0 else np.expm1(l * np.log(x)) / l
    return (l - 1) * np.log(x).sum() - len(x) / 2 * np.log(y.var())


def _loglik_yeojohnson(l, x):
    pos = x >= 0
    y = np.empty_like(x)
    y[pos] = np.log1p(x[pos]) if l == 0 else np.expm1(l * np.log1p(x[pos])) / l
    y[~pos] = -np.log1p(-x[~pos]) if l == 2 else -np.expm1((2 - l) * np.log1p(-x[~pos])) / (2 - l)
    return (l - 1) * (np.sign(x) * np.log1p(np.abs(x))).sum() - len(x) / 2 * np.log(y.var())


@pytest.mark.parametrize("fit,loglik", [(power.fit_boxcox, _loglik_boxcox),
                                        (power.fit_yeojohnson, _loglik_yeojohnson)])
def test_power_fit_is_the_maximum(values, fit, loglik):
    n, lm, ll = fit(values, "x")
    x = np.array(VALUES)
    grid = np.arange(lm - 0.05, lm + 0.05, 0.0005)
    best = max(loglik(g, x) for g in grid)
    assert ll >= best - 1e-6 * abs(best)
    assert abs(ll - loglik(lm, x)) <= 1e-6 * abs(ll)


def test_constant_input_has_no_power(spark):
    df = spark.createDataFrame([(5.0,)] * 10, "x double")
    assert power.fit_boxcox(df, "x") == (10, None, None)


def test_histogram_matches_numpy_auto(values):
    got = diag.histogram(values, "x").orderBy("bin").collect()
    counts, edges = np.histogram(np.array(VALUES), bins="auto")
    assert [r["count"] for r in got] == list(counts)
    assert np.allclose([r.lower for r in got], edges[:-1])
    width = edges[1] - edges[0]
    assert np.allclose([r.density for r in got], counts / (len(VALUES) * width))


def test_kde_matches_brute_force(values):
    got = diag.kde(values, "x").orderBy("point").collect()
    x = np.array(VALUES)
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 200)
    dens = [np.exp(-0.5 * ((g - x) / h) ** 2).sum() / (len(x) * h * math.sqrt(2 * math.pi)) for g in grid]
    assert len(got) == 200
    assert np.allclose([r.x for r in got], grid)
    assert np.allclose([r.density for r in got], dens, rtol=1e-9)


def test_inverse_normal_cdf(spark):
    ps = [1e-12, 1e-5, 0.01, 0.2, 0.5, 0.7, 0.975, 0.99999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r.z for r in df.select(inv_norm_cdf("p").alias("z")).collect()]
    want = [statistics.NormalDist().inv_cdf(p) for p in ps]
    assert np.allclose(got, want, rtol=1e-12, atol=1e-12)


def test_qq_points_and_fit(spark):
    vals = [3.0, 1.0, 2.0, 2.0, 10.0]
    long = spark.createDataFrame([("s", v) for v in vals], "series string, value double")
    pts = diag.normal_qq_points(long).orderBy("position").collect()
    n = len(vals)
    pos = [1 - 0.5 ** (1 / n)] + [(i - 0.3175) / (n + 0.365) for i in range(2, n)] + [0.5 ** (1 / n)]
    assert [p.sample_value for p in pts] == sorted(vals)
    assert np.allclose([p.theoretical for p in pts], [statistics.NormalDist().inv_cdf(q) for q in pos])
    fit = diag.normal_qq_fit(long).first()
    t = np.array([p.theoretical for p in pts])
    slope, intercept = np.polyfit(t, sorted(vals), 1)
    assert fit.slope == pytest.approx(slope) and fit.intercept == pytest.approx(intercept)
    assert fit.r == pytest.approx(np.corrcoef(t, sorted(vals))[0, 1])


def test_box_stats_leave_values_where_they_are(spark):
    """The fences go to the values: a shuffle by series would bring all values of one into a single task."""
    long = spark.range(1000).selectExpr("if(id % 2 = 0, 'a', 'b') AS series", "cast(id AS double) AS value")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = diag.box_stats(long)
        assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()
        assert {(r.series, r.n, r.median, r.outliers) for r in out.collect()} == {("a", 500, 499.0, 0), ("b", 500, 500.0, 0)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_normal_quantiles_are_computed_once(spark):
    """Each quantile is unpacked from an array before the sums, which would otherwise compute it again each."""
    long = spark.range(100).selectExpr("'a' AS series", "cast(id AS double) AS value")
    out = diag.normal_qq_fit(long)
    assert "Generate inline" in out._jdf.queryExecution().executedPlan().toString()
    row = out.first()
    assert row.n == 100 and row.r > 0.9
