"""Piece lattices against an enumeration of all segmentations, and exact round trips."""

from __future__ import annotations

import pyarrow as pa
import pytest

from pricewise.llm.piece_lattice import decode_ids, default_model, encode_pieces, encode_texts, vocabulary


def all_segmentations(data: bytes, vocab, known: dict[bytes, int]) -> list[tuple[float, list[int]]]:
    if not data:
        return [(0.0, [])]
    out = []
    for k in range(1, len(data) + 1):
        piece = known.get(data[:k], int(vocab.byte_ids[data[0]]) if k == 1 else None)
        if piece is not None:
            out += [(vocab.scores[piece] + s, [piece, *rest]) for s, rest in all_segmentations(data[k:], vocab, known)]
    return out


def changed(ids: list[int], changes: list[dict]) -> list[int]:
    for c in sorted(changes, key=lambda c: -c["at"]):
        ids = ids[:c["at"]] + c["ids"] + ids[c["at"] + c["pieces"]:]
    return ids


@pytest.mark.parametrize("text", ["the end", "a  b\nc", "é▁x", " in", "aa aa", "\U0001f600"])
def test_n_best_as_enumerated(text):
    vocab = vocabulary(default_model())
    known = {p: i for i, p in enumerate(vocab.pieces) if p and i not in set(vocab.byte_ids.tolist())}
    best = sorted((s for s, _ in all_segmentations(b" " + text.encode(), vocab, known)), reverse=True)[:5]
    row = {k: v[0].as_py() for k, v in encode_texts(pa.array([text]), vocab, 5).items()}
    options = [(row["score"], row["ids"])] + [(r["score"], changed(row["ids"], r["changes"])) for r in row["runners_up"]]
    assert [s for s, _ in options] == pytest.approx(best)
    for score, ids in options:
        assert decode_ids(ids, vocab) == text and sum(vocab.scores[i] for i in ids) == pytest.approx(score)
    assert len({tuple(ids) for _, ids in options}) == len(options)


def test_round_trip_of_odd_rows(spark):
    texts = [None, "", " ", "   ", "x" * 5000, "word " * 3000, "\x00\t\r\n", "ß́ ▁▁", "word"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "word", None)]
    found = encode_pieces(spark.createDataFrame(rows, "doc_id int, text string, ids string").repartition(3)).collect()
    assert len(found) == len(rows) and all(r.exact for r in found)
    vocab = vocabulary(default_model())
    assert {r.doc_id: decode_ids(r.ids, vocab) for r in found} == {i: t or "" for i, t, _ in rows}
    assert encode_pieces(spark.createDataFrame([], "doc_id int, text string")).collect() == []
