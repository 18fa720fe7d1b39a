"""Exact quantiles and ranks from distributed offsets, checked against plain Python."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewise.operators.ranking import exact_quantiles, global_rank, order_statistics


def _frame(spark, rows, partitions=3):
    return spark.createDataFrame(rows, "g string, x double").repartition(partitions)


def test_quantiles_match_numpy_with_a_hot_value(spark):
    rnd = random.Random(7)
    rows = [("a", 42.0)] * 400 + [("a", rnd.uniform(0, 100)) for _ in range(800)]
    rows += [("b", float(i)) for i in range(1, 11)] + [("c", None), ("c", float("nan")), (None, 3.0)]
    got = {r.g: r for r in exact_quantiles(_frame(spark, rows), "x", {"q1": 0.25, "med": 0.5, "q3": 0.75},
                                           ["g"], ranges=4).collect()}
    for g in ("a", "b"):
        xs = np.array([x for k, x in rows if k == g])
        assert got[g].n == len(xs)
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert abs(got[g][name] - np.quantile(xs, p)) < 1e-9
    assert got["c"].n == 0 and got["c"].q1 is None
    assert got[None].med == 3.0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=5))
def test_order_statistics_ignore_partitioning(spark, values, parts):
    rows = [("k", float(v)) for v in values]
    n = len(values)
    got = order_statistics(_frame(spark, rows, parts), "x", {"lo": lambda c: c * 0, "top": lambda c: c - 1},
                           ["g"], ranges=3).first()
    assert (got.lo, got.top) == (min(values), max(values))


def test_global_rank_is_a_permutation_in_value_order(spark):
    rnd = random.Random(3)
    rows = [("a", float(rnd.choice([1, 2, 2, 2, 3, 9]))) for _ in range(500)] + [("a", None)]
    ranked = global_rank(_frame(spark, rows), "x", ranges=3).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, 501))
    assert all(r.total == 500 for r in ranked)
    xs = [r.x for r in ranked]
    assert xs == sorted(xs)


def test_automatic_cut_sized_per_group(spark, monkeypatch):
    from pricewise.operators import ranking

    # A tiny per-range key budget, so the large group is cut and the small ones are not.
    monkeypatch.setattr(ranking, "KEYS_PER_RANGE", 50)
    rnd = random.Random(11)
    rows = [("big", float(rnd.randint(0, 2000))) for _ in range(3000)] + [("big", 7.0)] * 900
    rows += [("mid", float(i % 120)) for i in range(300)] + [("one", 5.0), (None, 1.0), (None, 2.0)]
    got = {r.g: r for r in exact_quantiles(_frame(spark, rows, 5), "x", {"q1": 0.25, "med": 0.5, "q3": 0.9},
                                           ["g"]).collect()}
    for g in ("big", "mid", "one", None):
        xs = np.array([x for k, x in rows if k == g])
        assert got[g].n == len(xs)
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.9)):
            assert abs(got[g][name] - np.quantile(xs, p)) < 1e-9
    ranked = global_rank(_frame(spark, rows, 5), "x", ["g"]).collect()
    for g in ("big", "mid"):
        mine = sorted((r.position, r.x) for r in ranked if r.g == g)
        assert [p for p, _ in mine] == list(range(1, len(mine) + 1))
        assert [x for _, x in mine] == sorted(x for k, x in rows if k == g)
