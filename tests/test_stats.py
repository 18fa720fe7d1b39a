"""Moments, modes and most-frequent values on small hand-built columns."""

from __future__ import annotations

import numpy as np
import pytest

from pricewise.operators import stats


def _col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {kind}")


def test_most_frequent_rules(spark):
    assert tuple(stats.most_frequent(_col(spark, [None, None, "b", "a", "a", "b"]), "c").first()) == ("a", 2)
    assert tuple(stats.most_frequent(_col(spark, [None, None, "a"]), "c").first()) == (None, 2)
    assert tuple(stats.most_frequent(_col(spark, ["", "", "z"]), "c").first()) == ("", 2)


def test_modes_keep_ties_and_skip_missing(spark):
    got = sorted(tuple(r) for r in stats.modes(_col(spark, [2.0, 2.0, 3.0, 3.0, float("nan"), None, None, None], "double"),
                                               "c", numeric=True).collect())
    assert got == [(2.0, 2), (3.0, 2)]


def test_moments_both_conventions(spark):
    xs = [1.0, 2.0, 2.0, 3.0, 10.0]
    m = stats.moments(_col(spark, xs + [None, float("nan")], "double"), "c").first()
    a = np.array(xs)
    n, mu = len(a), a.mean()
    m2, m3, m4 = ((a - mu) ** 2).mean(), ((a - mu) ** 3).mean(), ((a - mu) ** 4).mean()
    g1, g2 = m3 / m2 ** 1.5, m4 / m2 ** 2 - 3
    assert m.n == n and m.var_pop == pytest.approx(a.var()) and m.sd_samp == pytest.approx(a.std(ddof=1))
    assert m.skew_pop == pytest.approx(g1) and m.kurt_pop == pytest.approx(g2)
    assert m.skew_adj == pytest.approx(g1 * np.sqrt(n * (n - 1)) / (n - 2))
    assert m.kurt_adj == pytest.approx(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def test_constant_column_has_no_shape(spark):
    m = stats.moments(_col(spark, [4.0, 4.0, 4.0], "double"), "c").first()
    assert m.var_pop == 0 and m.skew_pop is None and m.kurt_adj is None


def test_group_moments_as_written_uses_table_mean(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 10.0), ("b", 14.0)], "g string, c double")
    own = {r.g: r for r in stats.group_moments(df, "c", ["g"]).collect()}
    glob = {r.g: r for r in stats.group_moments(df, "c", ["g"], as_written=True).collect()}
    assert own["a"].skewness == pytest.approx(0.0)
    a = np.array([1.0, 3.0, 10.0, 14.0])
    mu, s = a.mean(), a.std()
    assert glob["a"].skewness == pytest.approx(((np.array([1.0, 3.0]) - mu) ** 3).sum() / (2 * s ** 3))


def test_modal_year_counts_years_or_periods(spark):
    df = _col(spark, ["01-01-2019", "01-02-2019", "01-03-2020", "01-03-2020", None, "9"])
    assert sorted(tuple(r) for r in stats.modal_year(df, "c").collect()) == [("19", 2), ("20", 2)]
    assert [tuple(r) for r in stats.modal_year(df, "c", as_written=True).collect()] == [("20", 2)]


def test_variance_screen_text_as_written(spark):
    from pricewise.operators.profile import variance_screen

    df = spark.createDataFrame([("12abc", 1.0), ("x", 1.0), (" 4", 1.0), (None, 1.0)], "t string, p double")
    default = {r.column_name: r for r in variance_screen(df).collect()}
    assert default["t"].variance is None and default["t"].constant is False
    assert default["p"].constant is True
    loose = {r.column_name: r for r in variance_screen(df, as_written=True).collect()}
    assert loose["t"].variance == pytest.approx(np.var([12.0, 0.0, 4.0]))
