"""Price index, forecasts and buying plans against dense least squares and plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from compare import duck
from pricewise.operators import buying
from pricewise.operators.forecast import student_95
from pricewise.operators.names import plain_spelling
from pricewise.operators.price_index import price_index
from pricewise.plans import buying_jobs

FOLDERS = ("sf0.001", "odd")
T_95 = {1: 12.7062, 2: 4.3027, 3: 3.1824, 5: 2.5706, 10: 2.2281, 30: 2.0423}


def month(t: int) -> dt.date:
    return dt.date(1970 + t // 12, t % 12 + 1, 1)


def monthly(folder: str) -> dict[tuple[str, str, int], float]:
    """The logarithm of the median price by item, market and month, from the definitions."""
    con, names = duck(folder), {}
    for column in ("spices", "location"):
        found = defaultdict(list)
        for text, n in con.execute(f"SELECT {column}, count(*) FROM spice_prices WHERE {column} IS NOT NULL GROUP BY 1").fetchall():
            found[plain_spelling(text)].append((-n, text))
        names[column] = {text: min(own)[1] for own in found.values() for _, text in own}
    prices = defaultdict(list)
    rows = con.execute("SELECT month_yr, spices, location, grade, CASE WHEN NOT isnan(price) THEN price END AS p FROM spice_prices GROUP BY ALL HAVING count(*) = 1").fetchall()
    for period, item, market, _, price in rows:
        parts = (period or "").split("-")
        if item is None or market is None or price is None or price <= 0 or [len(x) in (1, 2) for x in parts[:2]] != [True, True] or len(parts) != 3 or len(parts[2]) != 4 or not "".join(parts).isdigit():
            continue
        try:
            date = dt.date(int(parts[2]), int(parts[1]), int(parts[0]))
        except ValueError:
            continue
        key = names["spices"][item], names["location"][market]
        if all(name.strip() for name in key):
            prices[*key, (date.year - 1970) * 12 + date.month - 1].append(price)
    return {key: math.log(median(own)) for key, own in prices.items()}


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_monthly_prices(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    found = {(r.spices, r.location, (r.period.year - 1970) * 12 + r.period.month - 1): r.y for r in buying_jobs.monthly_prices(spark, folder).collect()}
    assert found == pytest.approx(monthly(folder), rel=1e-12)


def test_index_is_the_least_squares_solution(spark):
    """Prices made up for the test: pairs of very different length, and months that no pair links to the others."""
    rng = random.Random(5)
    data = {("a", str(p), t): rng.gauss(p, 1) for p in range(12) for t in range(480, 520) if rng.random() < (0.1 if p % 3 else 0.6)}
    data |= {("b", "x", 530): 4.0, ("b", "x", 531): 5.0, ("b", "y", 540): 1.0}
    months, pairs = sorted({k[2] for k in data}), sorted({k[:2] for k in data})
    design = np.zeros((len(data), len(months) + len(pairs)))
    for row, (item, market, t) in enumerate(data):
        design[row, months.index(t)] = design[row, len(months) + pairs.index((item, market))] = 1
    effects = np.linalg.lstsq(design, np.array(list(data.values())), rcond=None)[0]
    wanted = {month(t): (sum(k[2] == t for k in data), 100 * math.exp(effects[i] - effects[0]) if t < 530 else None) for i, t in enumerate(months)}
    for shift in (0.0, 3.0):  # the same constant on all logarithms of one pair changes nothing
        rows = [(i, m, month(t), y + shift * (m == "3")) for (i, m, t), y in data.items()]
        found = {r.period: (r.pairs, r.price_index) for r in price_index(spark.createDataFrame(rows, "spices string, location string, period date, y double").repartition(3)).collect()}
        assert found.keys() == wanted.keys()
        for period, (n, value) in wanted.items():
            assert found[period] == (n, None if value is None else pytest.approx(value, rel=1e-9))
    assert price_index(spark.createDataFrame([], "spices string, location string, period date, y double")).collect() == []


def test_student_quantiles(spark):
    rows = spark.createDataFrame([(n,) for n in T_95], "n int")
    for n, q in rows.select("n", student_95(rows.n)).collect():
        assert q == pytest.approx(T_95[n], rel=0.002 if n > 2 else 0.011 if n == 2 else 0.12)


def predicted(points: dict[int, float], last: int) -> dict[int, tuple[float, float | None]]:
    """Forecast logarithm and its standard error by a full regression on month indicators and the month's number; no error where it can't be told."""
    ts, ys = np.array(sorted(points)), np.array([points[t] for t in sorted(points)])
    seen = sorted({t % 12 for t in ts.tolist()})
    row = lambda t: [float(t % 12 == m) for m in seen] + [t - ts.mean()]
    design = np.array([row(t) for t in ts])
    if np.linalg.matrix_rank(design) < design.shape[1]:
        design = design[:, :-1]
    width = design.shape[1]
    inverse = np.linalg.inv(design.T @ design)
    coef = inverse @ design.T @ ys
    free = len(ts) - width
    variance = ((ys - design @ coef) ** 2).sum() / free if free else None
    out = {}
    for t in range(last + 1, last + 13):
        x = np.array(row(t)[:width])
        if t % 12 in seen:
            out[t] = x @ coef, None if variance is None else (math.sqrt(variance * (1 + x @ inverse @ x)), free)
        else:
            out[t] = ys.mean() + (coef[-1] * (t - ts.mean()) if width > len(seen) else 0), None
    return out


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_forecast_and_backtest_by_full_regressions(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    data = monthly(folder)
    series = defaultdict(dict)
    for (item, market, t), y in data.items():
        series[item, market][t] = y
    last = max(t for *_, t in data)
    found = {(r.spices, r.location, r.period): r for r in buying_jobs.monthly_price_forecast(spark, folder).collect()}
    assert len(found) == 12 * len(series)
    for key, points in series.items():
        for t, (y, error) in predicted(points, last).items():
            row = found[*key, month(t)]
            assert row.price == pytest.approx(math.exp(y), rel=1e-6)
            assert (row.upper is None) == (row.lower is None) == (error is None)
            if error and error[1] in T_95:
                assert math.log(row.upper) - math.log(row.price) == pytest.approx(T_95[error[1]] * error[0], rel=0.12 if error[1] == 1 else 0.011, abs=1e-6)
    scores = {(r.spices, r.location): r for r in buying_jobs.forecast_backtest(spark, folder).collect()}
    assert scores.keys() == {k for k, p in series.items() if max(p) > last - 12}
    for key, row in scores.items():
        history = {t: y for t, y in series[key].items() if t <= last - 12}
        ahead = predicted(history, last - 12) if history else {}
        both = [t for t in series[key] if t in ahead and t - 12 in history]
        assert row.months == len(both)
        if both:
            assert row.mae_model == pytest.approx(np.mean([abs(math.exp(series[key][t]) - math.exp(ahead[t][0])) for t in both]), rel=1e-6)
            assert row.mae_naive == pytest.approx(np.mean([abs(math.exp(series[key][t]) - math.exp(series[key][t - 12])) for t in both]), rel=1e-6)


def test_plans_by_plain_loops(spark):
    """Forecasts made up for the test, with ties, missing months and items without a band."""
    rng = random.Random(2)
    rows = []
    for item in "abcdef":
        for market in "xyz":
            for t in rng.sample(range(660, 672), rng.choice([1, 7, 12])):
                price = float(rng.choice([50, 100, 101, 102, 103, rng.randrange(90, 130)]))
                rows.append((item, market, month(t), price, None if item == "f" or rng.random() < 0.1 else price + rng.choice([5.0, 10.0])))
    plan = buying.purchase_plan(spark.createDataFrame(rows, "spices string, location string, period date, price double, upper double"))
    known = [r for r in rows if r[4] is not None]
    wanted = {}
    for item, period in {(r[0], r[2]) for r in known}:
        upper, market, price = min((r[4], r[1], r[3]) for r in known if (r[0], r[2]) == (item, period))
        mean = np.mean([r[3] for r in known if r[0] == item])
        wanted[item, period] = (market, price, upper, 100 * (1 - price / mean))
    ranks = {(i, p): 1 + sum((w[2], q) < (wanted[i, p][2], p) for (j, q), w in wanted.items() if j == i) for i, p in wanted}
    found = {(r.spices, r.period): r for r in plan.collect()}
    assert found.keys() == wanted.keys()
    for key, row in found.items():
        assert (row.location, row.price, row.upper, row.month_rank) == (*wanted[key][:3], ranks[key]) and row.saving_pct == pytest.approx(wanted[key][3])

    units, cost, direct, bought = Counter(), Counter(), Counter(), {}
    for item, need in wanted:
        months = lambda p: (need.year - p.year) * 12 + need.month - p.month
        best, _, period = min((wanted[i, p][1] * (1 + 0.01 * months(p)), months(p), p) for i, p in wanted if i == item and p <= need)
        units[item, period] += 1
        cost[item, period] += best
        direct[item, period] += wanted[item, need][1]
        bought[item, need] = period, 1 + 0.01 * months(period)
    for row in buying.stock_plan(plan).collect():
        key = row.spices, row.period
        so_far = sum(n for (i, p), n in units.items() if i == row.spices and p <= row.period) - sum(i == row.spices and p <= row.period for i, p in wanted)
        assert (row.location, row.units, row.stock) == (wanted[key][0], units[key], so_far)
        assert (row.cost, row.direct_cost) == (pytest.approx(cost[key]), pytest.approx(direct[key])) and row.cost <= row.direct_cost + 1e-9

    actual = {(i, m, month(t)): rng.uniform(3, 5) for i in "abcd" for m in "xyz" for t in range(660, 672) if rng.random() < 0.7}
    result = {r.spices: r for r in buying.savings(plan, spark.createDataFrame([(*k, y) for k, y in actual.items()], "spices string, location string, period date, y double")).collect()}
    assert result.keys() == {i for i, _ in wanted}
    for item, row in result.items():
        pairs = []
        for (own, need), (period, factor) in bought.items():
            price = actual.get((own, wanted[own, period][0], period))
            usual = [math.exp(y) for (i, _, p), y in actual.items() if (i, p) == (own, need)]
            if own == item and price is not None and usual:
                pairs.append((math.exp(price) * factor, np.mean(usual)))
        assert row.units == len(pairs)
        assert (row.paid, row.usual) == (tuple(pytest.approx(sum(x)) for x in zip(*pairs)) if pairs else (None, None))
