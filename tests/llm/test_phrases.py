"""Collocations against a plain count of every phrase, and counting filters against a dictionary."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from pricewise.llm.counting_filters import merge_counts, permute, read_filter, restore, write_filter
from pricewise.llm.phrases import collocations


def test_filters_keep_every_key_and_count():
    rng = np.random.default_rng(3)
    keys = np.concatenate([np.array([0, 1, 2**64 - 1], np.uint64), rng.integers(0, 2**64, 5000, np.uint64)])
    assert np.array_equal(restore(permute(keys)), keys)
    found, expected = {}, Counter()
    for shard in range(8):
        filters = []
        for task in range(3):
            values = np.unique(permute(rng.choice(keys, 900)))
            values = values[values >> np.uint64(61) == shard]
            counts = rng.choice([1, 2, 254, 255, 256, 10**12], len(values))
            if len(values):
                filters.append(read_filter(write_filter(values, counts, 3), shard, 3))
                assert np.array_equal(filters[-1][0], values)
            expected.update(dict(zip(values.tolist(), counts.tolist())))
        if filters:
            found |= dict(zip(*(part.tolist() for part in merge_counts(filters))))
    assert found == dict(expected)


def expected(rows: list[tuple[str | None, str | None]], least: int, covered: int, top: int) -> list[tuple]:
    f, n = Counter(), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for key, a in f.items():
        lang, words = key[0], key[1:]
        if a < least or len(words) < 2:
            continue
        longer = [b for other, b in f.items() if other[0] == lang and b >= least and len(other) > len(key)
                  and any(other[1 + i:1 + i + len(words)] == words for i in range(len(other) - len(words)))]
        if any(100 * b >= covered * a for b in longer):
            continue
        score, _, left, right = min((2000000 * a // (f[(lang, *words[:k])] + f[(lang, *words[k:])]), k, f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words)))
        out.append((lang, -score, -a, " ".join(words).encode(), left, right, n[lang]))
    ranks, listed = Counter(), []
    for lang, score, a, phrase, left, right, total in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            listed.append((lang, ranks[lang], phrase.decode(), -a, left, right, total, -score))
    return listed


def test_same_as_a_plain_count(spark):
    """Texts made up for the test: few words, so that phrases repeat, overlap and tie."""
    rng = random.Random(4)
    words = ["a", "A", "b", "é", "É", "the", "New", "york", "\x01", "\xa0", "z" * 80, "\U0001f600"]
    rows: list[tuple[str | None, str | None]] = [(None, None), ("en", ""), ("xx", "..,"), ("und", "a b a b"), ("en", "new york city " * 40), ("en", "a " * 300), ("xx", "over a million bytes " * 60000)]
    for _ in range(250):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ".", "\n", ", ", "\r\n"]) for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "en", "en", "de", None]), text))
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, count int").repartition(5)
    found = collocations(docs, least=6, top=70)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 6, 80, 70)


def test_nothing_to_find(spark):
    schema = "text string, lang string"
    assert collocations(spark.createDataFrame([], schema)).collect() == []
    assert collocations(spark.createDataFrame([("a b", "en"), (None, None)], schema)).collect() == []
