"""Source mixtures: targets against a plain resharing loop, counts against their limits."""

from __future__ import annotations

import random

import numpy as np

from pricewise.llm.source_mix import fit_lengths, mix_sources

SCHEMA = "doc_id long, source string, text string, size string"


def plain_targets(sizes: list[int]) -> list[float]:
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    left, targets, free = 1.5 * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        share = left / sum(weights[i] for i in free)
        over = {i for i in free if share * weights[i] > 2 * sizes[i]}
        for i in over or free:
            targets[i] = 2.0 * sizes[i] if over else share * weights[i]
        left -= sum(targets[i] for i in over)
        free = free - over if over else set()
    return targets


def test_targets_and_taken_words(spark):
    rng = random.Random(3)
    rows, sizes = [], {}
    for k, source in enumerate(["", "B", "a", "b", "é", None]):
        for _ in range([400, 3, 60, 100, 1, 30][k]):
            n = rng.choice([0, 1, 5, 40, 41, 300])
            rows.append((len(rows), source, " ".join(["w"] * n) if n else rng.choice([None, "", " \n"]), "x"))
            sizes[source] = sizes.get(source, 0) + n
    docs = spark.createDataFrame(rows, SCHEMA)
    run = lambda df: sorted((r.document.doc_id, r.document.source, r.size, r.source_size, r.target, r.copies) for r in mix_sources(df, ["doc_id", "source"]).collect())
    found = run(docs)
    assert found == run(docs.repartition(7)) and [r[0] for r in found] == list(range(len(rows)))
    for source, target in zip(sizes, plain_targets(list(sizes.values()))):
        own = [r for r in found if r[1] == source]
        assert all(r[3] == sizes[source] and abs(r[4] - target) < 1e-6 and 0 <= r[5] <= 2 for r in own)
        assert abs(sum(r[2] * r[5] for r in own) - target) <= 1 + min(r[2] for r in own if r[2]) * (len(own) < 50)


def test_no_rows_and_no_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), ["doc_id"]).collect() == []
    assert [r["size"] for r in mix_sources(spark.createDataFrame([(1, None, None, None)], SCHEMA), ["doc_id"]).collect()] == [0]


def test_fitted_lengths_fill_the_budget():
    rng = np.random.RandomState(2)
    for _ in range(50):
        lengths = np.unique(rng.randint(1, 3000, 40))
        counts = rng.randint(1, 30, len(lengths))
        budget = int(rng.randint(0, (lengths * counts).sum() + 1))
        taken = fit_lengths(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert 0 <= budget - (lengths * taken).sum() <= 5
    assert fit_lengths(np.array([7]), np.array([3]), 15).tolist() == [2]


def test_short_and_long_documents_alike():
    lengths = np.arange(1000, 3000)
    taken = fit_lengths(lengths, np.ones(2000, np.int64), int(lengths.sum()) // 2)
    assert int(lengths.sum()) // 2 - (lengths * taken).sum() in range(3)
    assert 0.4 < taken[:1000].mean() < 0.6 and 0.4 < taken[1000:].mean() < 0.6
    assert (taken != fit_lengths(lengths, np.ones(2000, np.int64), int(lengths.sum()) // 2, seed=3)).any()
