"""Duplicate marking against a brute-force window, on rows with NULL keys and copies."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pricewise.operators import profile


def _brute(df, cols, order_by):
    rest = [c for c in df.columns if c not in cols and c not in order_by]
    w = Window.partitionBy(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in order_by + rest])
    return df.withColumn("is_duplicate", F.row_number().over(w) > 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, str(v)) for v in r))


def test_flag_duplicates_small_cases(spark):
    # Made-up rows: a NULL key, a NULL ordering value, identical copies and ties in order.
    rows = [
        ("a", 1, "x"), ("a", 1, "x"), ("a", 2, "x"), ("a", None, "y"),
        (None, 5, "z"), (None, 5, "z"), (None, 3, "z"),
        ("b", 7, "q"), ("b", 7, "p"), ("c", 1, None),
    ]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = profile.flag_duplicates(df, ["k"], ["t"])
    assert got.columns == ["k", "t", "v", "is_duplicate"]
    assert _rows(got) == _rows(_brute(df, ["k"], ["t"]))
    unmarked = {(r.k, r.t, r.v) for r in got.where(~F.col("is_duplicate")).collect()}
    assert unmarked == {("a", None, "y"), (None, 3, "z"), ("b", 7, "p"), ("c", 1, None)}


def test_flag_duplicates_hot_key_matches_window(spark):
    rnd = random.Random(7)
    # One key holds about a third of the rows; many rows repeat exactly.
    rows = []
    for _ in range(3000):
        k = "hot" if rnd.random() < 0.35 else rnd.choice(["k1", "k2", "k3", None])
        rows.append((k, rnd.choice([None, 1.0, 2.0, 3.5]), rnd.choice(["g1", "g2", None])))
    df = spark.createDataFrame(rows, "k string, t double, g string")
    got = profile.flag_duplicates(df, ["k", "g"], ["t"])
    assert got.count() == len(rows)
    assert _rows(got) == _rows(_brute(df, ["k", "g"], ["t"]))


def test_copies_are_counted_in_parts_of_bounded_size(spark):
    rows = [(f"k{i % 70}", None if i % 3 else "g", float("nan") if i % 5 == 0 else -0.0 if i % 2 else 0.0) for i in range(1000)]
    df = spark.createDataFrame(rows, "k string, g string, x double")
    counted = profile.count_copies(df, df.columns, rows=100)
    assert counted.rdd.getNumPartitions() == 10
    key = lambda r: (r.k, r.g or "", str(r.x + 0.0), r._copies)
    plain = df.groupBy("k", "g", "x").count().withColumnRenamed("count", "_copies")
    assert sorted(map(key, counted.collect())) == sorted(map(key, plain.collect()))
