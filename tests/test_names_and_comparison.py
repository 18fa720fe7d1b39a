"""The name dictionary, the Box-Cox comparison and power fits far from the usual range."""

from __future__ import annotations

import numpy as np
import pytest

from pricewise.operators.names import spelling_names
from pricewise.operators.power import fit_boxcox
from pricewise.plans import prepared_jobs, price_jobs


def test_spellings_share_the_most_frequent_name(spark):
    # Made-up spellings of two markets, one without letters and a missing one.
    texts = ["Kōrmala"] * 2 + ["KORMALA "] * 2 + ["kor\u00a0mala", "Ombrin", " ", "", None]
    rows = spelling_names(spark.createDataFrame([(t,) for t in texts], "location string"), "location").collect()
    assert {r.spelling: (r.name, r.rows) for r in rows} == {
        "Kōrmala": ("KORMALA ", 2), "KORMALA ": ("KORMALA ", 2), "kor\u00a0mala": ("KORMALA ", 1), "Ombrin": ("Ombrin", 1), " ": ("", 1), "": ("", 1)}


def test_names_are_spellings_of_themselves(spark, small):
    rows = price_jobs.name_dictionary(spark, small).collect()
    own = {(r.column_name, r.spelling): r.name for r in rows}
    assert len(own) == len(rows) > 0 and all(own[c, name] == name for (c, _), name in own.items())


def test_comparison_densities_add_up(spark, small):
    rows = prepared_jobs.boxcox_comparison(spark, small).collect()
    for series in ("original", "boxcox"):
        bins = [r for r in rows if (r.series, r.kind) == (series, "bin")]
        assert sum(r.density * (r.upper - r.lower) for r in bins) == pytest.approx(1)
        assert sorted(r.point for r in rows if (r.series, r.kind) == (series, "curve")) == list(range(1, 201))


def test_power_of_a_narrow_range_is_enclosed(spark):
    x = 100 + np.random.RandomState(2).exponential(0.1, 500)
    n, power, best = fit_boxcox(spark.createDataFrame([(float(v),) for v in x], "x double"), "x")
    u, mean = np.log(x) - np.log(x).mean(), np.log(x).mean()
    score = lambda p: (p - 1) * np.log(x).sum() - n / 2 * (2 * p * mean + np.log(np.var(np.expm1(p * u) / p)))
    assert power < -100 and best >= max(score(p) for p in np.arange(-3000.5, 100, 1)) - 1e-3
