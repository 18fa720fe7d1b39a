"""The toxicity classifier on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np

from pricewise.llm import toxicity
from pricewise.llm.toxicity import drop_toxic, fit_toxicity, held_out, score_toxicity


def test_learns_marked_words_and_keeps_odd_rows(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(1500):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([5, 40, 200]))]
        toxic = rng.random() < 0.2
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["nasty", "VILE"]))
        rows.append((i, " ".join(words), rng.choice(["en", "de", None]), 7))
        labels.append((i, int(toxic)))
    rows += [(None, "w1", "en", 1), (2000, None, None, None), (2001, "", "fr", 2), (2002, "w1 " * 50_000 + "nasty", "en", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    known = spark.createDataFrame(labels + [(2000, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, known)
    scored = score_toxicity(docs.withColumn("apart", held_out(docs.doc_id)), model).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    truth = dict(labels)
    apart = [r for r in scored if r.apart and r.doc_id in truth]
    assert sum((r.score >= 0.5) == truth[r.doc_id] for r in apart) >= 0.97 * len(apart)
    assert next(r for r in scored if r.doc_id == 2002).rejected
    kept = drop_toxic(docs, known)
    assert kept.columns == docs.columns and {None, 2000, 2001} <= {r.doc_id for r in kept.collect()}


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert drop_toxic(docs, none).count() == 1
    assert drop_toxic(docs.limit(0), none).count() == 0


def test_learns_from_long_texts_in_many_parts(spark, monkeypatch):
    """Made-up insults that only texts of more than 20,000 characters hold."""
    monkeypatch.setattr(toxicity, "PART_TEXTS", 600)
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        long = i % 3 == 0
        words = [f"passage{rng.randrange(100, 400)}" for _ in range(1900 if long else 30)]
        toxic = long and rng.random() < 0.5
        if toxic:
            words[1000:] = [f"insult{rng.randrange(100, 140)}" for _ in words[1000:]]
        rows.append((i, " ".join(words), "en", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(4)
    models = [fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")) for _ in range(2)]
    assert np.array_equal(models[0].embeddings, models[1].embeddings)
    apart = score_toxicity(docs.where(held_out(docs.doc_id)), models[0]).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in apart) >= 0.95 * len(apart)
