"""Nearest codes against the distances of all pairs."""

from __future__ import annotations

import random

from pricewise.llm.binary_search import nearest_codes, sign_codes


def test_same_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("pricewise.llm.binary_search.CODE_ROWS", 150)
    monkeypatch.setattr("pricewise.llm.binary_search.QUERY_ROWS", 20)
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(300)]
    codes = base + [base[0]] * 40 + [c ^ 1 << rng.randrange(64) for c in base[:100]]
    rows = [(i, c - 2**64 if c >> 63 else c) for i, c in enumerate(codes)]
    table = spark.createDataFrame([*rows, (None, 5), (999, None)], "id long, code long")
    found = nearest_codes(table.where("id % 7 = 0"), table, 6).collect()
    for i, code in enumerate(codes):
        if i % 7 == 0:
            best = sorted(((code ^ c).bit_count(), j) for j, c in enumerate(codes))[:6]
            assert sorted((r["rank"], r.distance, r.neighbour_id) for r in found if r.query_id == i) == [(k + 1, *b) for k, b in enumerate(best)]
    assert len(found) == 6 * len(range(0, len(codes), 7))


def test_few_codes_and_odd_vectors(spark):
    vectors = [(1, [1.0] * 64), (2, [0.0] * 64), (3, None), (4, [float("nan")] * 64), (5, [1.0]), (6, [-1.0] * 64)]
    codes = sign_codes(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    assert sorted((r.query_id, r.neighbour_id, r.distance) for r in nearest_codes(codes, codes).collect()) == [(1, 1, 0), (1, 6, 64), (6, 1, 64), (6, 6, 0)]
    assert nearest_codes(codes.limit(0), codes).collect() == []
