"""Overlaps with test questions against a comparison of every pair of windows."""

from __future__ import annotations

import random
import re

import pytest

from pricewise.llm.benchmark_overlap import WINDOW, find_overlaps


def words(text: str | None) -> list[str]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))


def expected(text: str | None, items: list[tuple[str | None, str | None]]) -> tuple[int, list[str], int]:
    own, hit, found = words(text), set(), set()
    for name, question in items:
        asked = words(question)
        for at in range(max(0, len(asked) - WINDOW) + 1 if asked else 0):
            window = asked[at:at + WINDOW]
            for start in range(len(own) - len(window) + 1):
                if own[start:start + len(window)] == window:
                    hit.update(range(start, start + len(window)))
                    found.add(name)
    return len(own), sorted(x for x in found if x is not None), len(hit)


@pytest.mark.parametrize("part_words", [1 << 19, 120])
def test_same_as_all_pairs_of_windows(spark, part_words):
    """Questions and documents made up for the test."""
    rng = random.Random(8)
    some = lambda n: " ".join(rng.choice(["Is", "it", "7", "straße", "É", "x", "blue", "\U0001f600"]) for _ in range(n))
    items = [(str(i), some(rng.choice([3, 9, 10, 11, 25]))) for i in range(25)] + [(None, "a question without an id"), ("9", "Is it?"), ("30", None), ("31", "?!"), ("31", some(12))]
    texts = [None, "", "...", items[3][1], "a QUESTION, without; an\nid"]
    for _ in range(60):
        parts = [rng.choice([some(rng.randrange(30)), rng.choice(items)[1] or ""]) for _ in range(4)]
        texts.append(rng.choice([" ", "... ", "\n\x7f"]).join(parts).upper().replace("SS", "ß"))
    texts.append("word " * 400_000 + (items[4][1] or "") + " end")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string").repartition(3)
    found = {r.document.doc_id: r for r in find_overlaps(docs, spark.createDataFrame(items, "item_id string, text string"), ["doc_id", "items"], part_words).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row, short = found[i], (text or "").replace("word " * 399_000, "")
        size, names, hit = expected(short, items)
        assert (row.n_words - (399_000 if short != (text or "") else 0), row["items"], sum(p.last - p.first + 1 for p in row.passages)) == (size, names, hit)
        for p in row.passages:  # offsets point at the same words in the original
            assert len(words(text[p.start:p.stop])) == p.last - p.first + 1
            assert words(text[:p.start] + " ") == words(text)[:p.first]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    docs = spark.createDataFrame([(1, "some text")], "doc_id int, text string")
    assert [tuple(r)[1:] for r in find_overlaps(docs, none, ["doc_id"]).collect()] == [(2, [], [])]
    assert find_overlaps(docs.where("false"), none, ["doc_id"]).collect() == []
