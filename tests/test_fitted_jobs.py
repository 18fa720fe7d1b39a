"""Jobs without a SQL statement of their result, checked by brute force in numpy.

The prepared rows come from DuckDB running the preparation SQL (which the prepared table
is itself checked against); fits, histograms and densities are then recomputed directly
from their definitions.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from compare import duck
from pricewise.plans import prepared_jobs

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    rows = duck(folder).execute(prepared_jobs.PREPARED_PRICES_SQL).fetchall()
    capped = np.array([r[5] for r in rows if r[5] is not None and not math.isnan(r[5])], dtype=float)
    return folder, capped


def _boxcox(x, lm):
    return np.log(x) if abs(lm) < 1e-12 else np.expm1(lm * np.log(x)) / lm


def _yeojohnson(x, lm):
    y = np.empty_like(x)
    pos = x >= 0
    y[pos] = np.log1p(x[pos]) if abs(lm) < 1e-12 else np.expm1(lm * np.log1p(x[pos])) / lm
    neg = ~pos
    m = 2.0 - lm
    y[neg] = -np.log1p(-x[neg]) if abs(m) < 1e-12 else -np.expm1(m * np.log1p(-x[neg])) / m
    return y


def _loglik(x, lm, kind):
    if kind == "boxcox":
        return (lm - 1) * np.log(x).sum() - len(x) / 2 * np.log(np.var(_boxcox(x, lm)))
    jac = (np.sign(x) * np.log1p(np.abs(x))).sum()
    return (lm - 1) * jac - len(x) / 2 * np.log(np.var(_yeojohnson(x, lm)))


def _best(x, kind):
    """Maximiser of the log-likelihood: a coarse grid, then two finer grids around it."""
    grid = np.arange(-5.0, 5.0001, 0.01)
    for step in (0.001, 0.00001):
        ll = np.array([_loglik(x, g, kind) for g in grid])
        top = grid[int(np.nanargmax(ll))]
        grid = np.arange(top - 20 * step, top + 20 * step + step / 2, step)
    ll = np.array([_loglik(x, g, kind) for g in grid])
    i = int(np.nanargmax(ll))
    return grid[i], ll[i]


@pytest.mark.parametrize("kind", ["boxcox", "yeojohnson"])
def test_power_fit_is_the_likelihood_maximum(spark, case, kind):
    folder, capped = case
    x = capped[capped > 0] if kind == "boxcox" else capped
    job = prepared_jobs.boxcox_fit if kind == "boxcox" else prepared_jobs.yeojohnson_fit
    row = job(spark, folder).first()
    assert row.n == len(x)
    if len(x) < 2 or np.all(x == x[0]):
        assert row["lambda"] is None and row.loglik is None
        return
    lm, top = _best(x, kind)
    close = abs(row["lambda"] - lm) <= 0.001
    as_good = _loglik(x, row["lambda"], kind) >= top - 1e-6 * abs(top)
    assert close or as_good, (row["lambda"], lm)
    assert math.isclose(row.loglik, _loglik(x, row["lambda"], kind), rel_tol=1e-7)


def test_boxcox_prices_apply_the_fit(spark, case):
    folder, _ = case
    lm = prepared_jobs.boxcox_fit(spark, folder).first()["lambda"]
    for r in prepared_jobs.boxcox_prices(spark, folder).collect():
        x = r.price_capped
        if lm is None or x is None or x <= 0:
            assert r.price_boxcox is None
        else:
            assert math.isclose(r.price_boxcox, float(_boxcox(np.array([x]), lm)[0]), rel_tol=1e-9, abs_tol=1e-9)


def test_histogram_by_its_rule(spark, case):
    folder, x = case
    got = prepared_jobs.price_histogram(spark, folder).orderBy("bin").collect()
    if len(x) == 0:
        assert got == []
        return
    n, lo, hi = len(x), x.min(), x.max()
    rng = hi - lo
    if rng == 0:
        k, edges = 1, np.array([lo - 0.5, lo + 0.5])
    else:
        q1, q3 = np.quantile(x, [0.25, 0.75])
        w = min(rng / (math.log2(n) + 1), max(2 * (q3 - q1) * n ** (-1 / 3), rng / (2 * math.sqrt(n))))
        k = max(1, math.ceil(rng / w))
        edges = lo + np.arange(k + 1) * (rng / k)
    counts = np.zeros(k, dtype=int)
    for v in x:
        i = min(int(np.searchsorted(edges, v, side="right")) - 1, k - 1)
        counts[max(i, 0)] += 1
    width = (edges[-1] - edges[0]) / k
    assert [r.bin for r in got] == list(range(1, k + 1))
    assert [r["count"] for r in got] == counts.tolist()
    for r, c, a, b in zip(got, counts, edges[:-1], edges[1:]):
        assert math.isclose(r.lower, a, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.upper, b, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.density, c / (n * width), rel_tol=1e-9, abs_tol=1e-12)


def test_kde_by_brute_force(spark, case):
    folder, x = case
    got = prepared_jobs.price_kde(spark, folder).orderBy("point").collect()
    h = np.std(x, ddof=1) * len(x) ** (-0.2) if len(x) > 1 else float("nan")
    if not h or math.isnan(h):
        assert got == []
        return
    grid = np.linspace(x.min(), x.max(), 200)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert [r.point for r in got] == list(range(1, 201))
    for r, g, d in zip(got, grid, dens):
        assert math.isclose(r.x, g, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.density, d, rel_tol=1e-7, abs_tol=1e-15)


# ---------------------------------------------------------------- indicator encoding

@pytest.mark.parametrize("folder_name", FOLDERS)
def test_dummies_decode_back_to_the_prepared_rows(spark, data_root, folder_name):
    """Exact round trip: each indicator block decodes to the original text value."""
    from collections import Counter

    folder = f"{data_root}/{folder_name}"
    coded = list(prepared_jobs.DUMMY_COLUMNS)
    source = prepared_jobs.prepared_prices(spark, folder)
    keep = [c for c in source.columns if c not in coded]
    original = [r.asDict() for r in source.collect()]
    levels = {c: sorted({r[c] for r in original if r[c] is not None}) for c in coded}
    out = prepared_jobs.price_dummies(spark, folder)
    assert out.columns[:len(keep)] == keep
    indicator_cols = out.columns[len(keep):]
    assert len(indicator_cols) == sum(len(v) for v in levels.values())
    blocks, i = {}, 0
    for c in coded:
        blocks[c] = list(zip(indicator_cols[i:i + len(levels[c])], levels[c]))
        i += len(levels[c])
    decoded = Counter()
    for r in out.collect():
        row = tuple(r[c] for c in keep)
        values = []
        for c in coded:
            hits = [level for name, level in blocks[c] if r[name] == 1]
            assert all(r[name] in (0, 1) for name, _ in blocks[c])
            assert len(hits) <= 1
            values.append(hits[0] if hits else None)
        decoded[row + tuple(values)] += 1
    assert decoded == Counter(tuple(r[c] for c in keep + coded) for r in original)


def test_yeojohnson_prices_apply_the_fit(spark, case):
    folder, _ = case
    lm = prepared_jobs.yeojohnson_fit(spark, folder).first()["lambda"]
    rows = prepared_jobs.yeojohnson_prices(spark, folder).collect()
    assert rows
    for r in rows:
        x = r.price_capped
        if lm is None or x is None or math.isnan(x):
            assert r.price_yj is None or math.isnan(r.price_yj)
        else:
            want = float(_yeojohnson(np.array([x]), lm)[0])
            assert math.isclose(r.price_yj, want, rel_tol=1e-9, abs_tol=1e-9), (x, r.price_yj, want)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_one_hot_decodes_back_to_the_prepared_rows(spark, data_root, folder_name):
    """Exact round trip: one 1.0 per block, at the position of the row's level (NULL last)."""
    from collections import Counter

    folder = f"{data_root}/{folder_name}"
    cols = ["spices", "location", "grade"]
    original = [tuple(r) for r in prepared_jobs.prepared_prices(spark, folder).select(*cols).collect()]
    levels = []
    for i in range(len(cols)):
        present = sorted({r[i] for r in original if r[i] is not None})
        levels.append(present + ([None] if any(r[i] is None for r in original) else []))
    decoded = Counter()
    for r in prepared_jobs.one_hot_features(spark, folder).collect():
        v, start, row = r.features, 0, []
        assert len(v) == sum(len(lv) for lv in levels)
        for lv in levels:
            block = v[start:start + len(lv)]
            assert sorted(block) == [0.0] * (len(lv) - 1) + [1.0]
            row.append(lv[block.index(1.0)])
            start += len(lv)
        assert tuple(row) == (r.spices, r.location, r.grade)
        decoded[tuple(row)] += 1
    assert decoded == Counter(original)
