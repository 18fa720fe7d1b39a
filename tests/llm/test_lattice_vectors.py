"""Lattice hashing against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from pricewise.llm.lattice_vectors import near_vectors


@pytest.mark.parametrize("part_rows", [1024, 30])
def test_same_as_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr("pricewise.llm.lattice_vectors.PART_ROWS", part_rows)
    rng = np.random.RandomState(1)
    base = rng.normal(size=(150, 64))
    rows = [b for b in base] + [b + 0.15 * rng.normal(size=64) for b in np.repeat(base[:20], 6, 0)] + [2 * base[0]] * 40
    table = np.array(rows, np.float32)
    unit = table.astype(float) / np.linalg.norm(table.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    label = np.arange(len(rows))
    for _ in range(20):
        label = np.array([label[row].min() for row in linked])
    odd = [None, [], [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [1.0, 2.0]]
    data = [(i, v.tolist(), "x") for i, v in enumerate(table)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>, node string")).collect()}
    assert len(found) == len(data)
    assert [found[i].n_links for i in range(len(rows))] == (linked.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == label.tolist()
    assert all((found[1000 + i].n_links, found[1000 + i].component_id, found[1000 + i].kept) == (0, 1000 + i, True) for i in range(len(odd)))


def test_no_rows(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
