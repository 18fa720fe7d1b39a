"""Price alerts on history and arrivals made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from pricewise.plans.buying_jobs import forecast_from
from pricewise.session import materialize
from pricewise.streaming.alerts import start_price_alerts

SCHEMA = "month_yr string, spices string, location string, grade string, price double, loaded_at timestamp"
THEN = dt.datetime(2024, 1, 5)


def test_alerts_equal_a_plain_comparison(spark):
    months = [(y, m) for y in (2020, 2021, 2022, 2023) for m in range(1, 13)]
    history = [(f"1-{m}-{y}", item, "Pune", "G", 100.0 + m + (y * 7 + m * 3) % 5, THEN) for y, m in months for item in ("Café mix", "Clove")]
    history.append(("1-1-2020", "Seen once", "Pune", "G", 5.0, THEN))  # has no band
    expected = materialize(forecast_from(spark.createDataFrame(history, SCHEMA)))
    ranges = {(r.spices, r.period): r for r in expected.collect()}
    assert len(ranges) == 36 and ranges["Seen once", dt.date(2024, 3, 1)].upper is None

    names = {"CAFE  MIX": "Café mix", "Clove": "Clove", "clove ": "Clove", "Unknown": None, "Seen once": "Seen once", None: None}
    prices = (90.0, 104.0, 500.0, 500.0, 0.0, -1.0, float("nan"), None)
    rounds = [[(f"15-{m}-{y}", item, "PUNE", None, price, THEN) for y, m in part for item in names for price in prices]
              for part in ([(2024, 3)], [(2024, 12), (2025, 1)], [(2024, 3)])]
    rounds[0].append(("soon", "Clove", "Pune", "G", 900.0, THEN))
    work = tempfile.mkdtemp(prefix="alerts-")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{work}/prices/*")
    want = []
    for i, rows in enumerate(rounds):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{work}/prices/r{i}")
        start_price_alerts(stream, expected, f"{work}/alerts", f"{work}/ckpt").awaitTermination()
        for month, item, _, _, price, _ in rows:
            own = month != "soon" and ranges.get((names[item], dt.datetime.strptime(month, "%d-%m-%Y").date().replace(day=1)))
            if own and own.lower is not None and price is not None and (price < own.lower or price > own.upper):
                want.append((own.spices, own.period, price, own.price, own.lower, own.upper))
        got = [(r.spices, r.period, r.price, r.expected, r.lower, r.upper) for r in spark.read.parquet(f"{work}/alerts").collect()]
        assert sorted(got) == sorted(want) and want  # reported as soon as they arrive
