"""Removed spans against a scan that remembers every string of 100 bytes."""

from __future__ import annotations

import hashlib
import random

from pricewise.llm.repeated_spans import SPAN, remove_repeats


def expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    seen: set[bytes] = set()
    out = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for s in range(len(data) - SPAN + 1):
            if data[s:s + SPAN] in seen:
                covered[s:s + SPAN] = b"\x01" * SPAN
            seen.add(data[s:s + SPAN])
        out[i] = (len(data), bytes(covered).replace(b"\x00", b" ").decode().count(" \x01") + covered.startswith(b"\x01"),
                  hashlib.sha256(bytes(b for b, c in zip(data, covered) if not c)).hexdigest())
    return out


def test_same_as_a_scan(spark):
    """Texts made up for the test."""
    rng = random.Random(9)
    text = lambda n: " ".join(rng.choice(["a", "é", "word", "passage", "of", "text", "1234"]) + str(rng.randrange(90)) for _ in range(n))
    passages = [text(n) for n in (12, 18, 25, 60, 200)]
    texts = [None, "", "short", "x" * 99, "x" * 100, "x" * 101, "x" * 1000, "ab" * 300, "b" + "ab" * 300, passages[4], passages[4], "é" * 120]
    long = text(165_000)  # over a megabyte, so that it is cut into windows
    texts += [long[900_000:1_100_000], long, "x" + long, long[:1_048_700]]
    for _ in range(120):
        parts = [rng.choice([*passages, text(rng.randrange(1, 80))]) for _ in range(rng.randrange(1, 6))]
        cut = rng.randrange(30)
        texts.append(rng.choice(["", " ", "\n"]).join(parts)[cut:])
    rng.shuffle(texts)
    rows = [(i * 2 - 50, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, n_spans string").repartition(6)
    found = {r.document.doc_id: (r.n_bytes, r.n_spans, r.kept_sha256) for r in remove_repeats(docs, ["doc_id", "n_spans"]).collect()}
    assert found == expected(rows)


def test_repeated_and_null_ids(spark):
    long = "some made-up words " * 3 + "".join(map(str, range(100)))
    schema = "doc_id int, text string"
    rows = [(1, long), (1, long), (None, long), (None, None)]
    found = sorted((r.document.doc_id or 9, r.text is None or len(r.text)) for r in remove_repeats(spark.createDataFrame(rows, schema), ["doc_id"]).collect())
    assert found == [(1, len(long)), (1, len(long)), (9, 0), (9, True)]
    assert remove_repeats(spark.createDataFrame([], schema), ["doc_id"]).collect() == []
