"""Alignments against whole texts encoded at once and a comparison of all pairs of tokens."""

from __future__ import annotations

import os
import random
from collections import Counter

from pricewise.llm.token_alignment import align_tokens, aligner


def spans(ids: list[int], tokens: list[bytes]) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(tokens[i])))
        at += len(tokens[i])
    return out


def expected(texts: list[str | None]) -> list[tuple]:
    both = aligner(os.environ["TOKENIZER_DIR"])
    rows, holders = [], Counter()
    for text in texts:
        a = spans(both.first.encode(" " + text, add_special_tokens=False).ids, both.first_bytes) if text else []
        b = spans(both.second.encode(text), both.second_bytes) if text else []
        whole = (" " + (text or "")).encode()
        if not all(b"".join(own[i] for i, *_ in x) == whole for x, own in ((a, both.first_bytes), (b, both.second_bytes))):
            a = b = []
        links = [(i, j) for i, start, stop in a for j, low, high in b if start < high and low < stop]
        shared = sorted({x[2] for x in a} & {x[2] for x in b})
        groups = [[",".join(str(i) for i, _, stop in side if low < stop <= high) for side in (a, b)] for low, high in zip([0, *shared], shared)]
        rows.append((len(a), len(b), links, ";".join("|".join(g) for g in groups), len(groups)))
        holders.update(set(links))
    best = {}
    for (i, _), n in holders.items():
        best[i] = max(n, best.get(i, 0))
    return [(a, b, n, len(links), sum(holders[x] == best[x[0]] for x in links), sum(holders[x] for x in links), groups) for a, b, links, groups, n in rows]


def test_same_as_whole_texts(spark):
    """Texts made up for the test, among them control strings and broken white space."""
    rng = random.Random(6)
    parts = [" ", " ", " ", "\n", "\t", "a", "the", "é", "\xa0", "　", "\x85", "<s>", "</s>", "<|endoftext|>", "'s", "...", "123", "\U0001f600", "\x00", "\x1c", "好", "​", "\r\n", "<0x41>", "İ", "unbelievable", "Straße"]
    texts = [None, "", " ", "  ", " a", "a ", "a  ", "\n ", "▁", "a▁b c", "x" * 3000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(400)]
    texts += [texts[-1]] * 3
    docs = spark.createDataFrame([(i, t, "g") for i, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(3)
    found = {r.document.doc_id: tuple(r)[1:] for r in align_tokens(docs, ["doc_id", "groups"]).collect()}
    assert [found[i] for i in range(len(texts))] == [(a, b, n, links, best, total, groups) for a, b, n, links, best, total, groups in expected(texts)]


def test_long_text(spark):
    text = "some words, repeated \n for very long; " * 60_000
    short = "some words, repeated \n for very long; " * 2
    row = align_tokens(spark.createDataFrame([(1, text)], "doc_id int, text string"), ["doc_id"]).first()
    both = aligner(os.environ["TOKENIZER_DIR"])
    once = len(both.second.encode(short)) - len(both.second.encode(short[:len(short) // 2]))
    assert abs(row.n_second - 60_000 * once) < 3 and row.groups.count("|") == row.n_groups


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id int, text string"), ["doc_id"]).collect() == []
