"""N-best piece encoding of texts over a SentencePiece vocabulary, and exact decoding.

Pieces never continue over the start of a run of spaces, so a text is cut there and the lattice of
each distinct chunk is searched once per slice, and that of a common one once per worker. A forward Viterbi pass gives the best score from the
start of a chunk to every place in it. That score is an exact heuristic for a backward A* search,
which therefore finds the next best segmentations in order without detours. Chunks are independent, so the
n best segmentations of a text differ from its best one in the n - 1 chunks with the closest runner-up.

The vocabulary lists pieces by rank; scores are log probabilities under Zipf's law for that rank.
Bytes without a piece of their own fall back to byte pieces, so every text survives a round trip.
"""

from __future__ import annotations

import heapq
import itertools
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricewise.llm.tables import read_corpus
from pricewise.llm.text_hashing import mix, powers, slices, utf8_bytes

MODEL_FILE = "piece_bpe_32k.model"
N_BEST = 3
SPACE = 32
#: Chunks whose segmentations a worker remembers.
KNOWN = 200_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Vocabulary:
    """Pieces as UTF-8 bytes with real spaces, their scores, and a table of the hashes of all their prefixes."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [b""] * size
        self.byte_ids = np.zeros(256, np.int32)
        self.scores = np.zeros(size)
        found: dict[bytes, int] = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.byte_ids[value] = i
                self.pieces[i] = bytes([value])
                self.scores[i] = -np.log(size) * 3
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.pieces[i] = piece.replace("▁", " ").encode()
                self.scores[i] = -np.log(min(size, 2 - model.get_score(i)) * np.log(size))
                found[self.pieces[i]] = i
        prefixes = {p[:k]: -1 for p in found for k in range(1, len(p) + 1)} | found
        hashes = np.array([self._hash(p) for p in prefixes], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(list(prefixes.values()), np.int32)[order]
        self.longest = max(map(len, found))
        self.single = np.array([bytes([b]) in found for b in range(256)])
        self.lengths = np.array([len(p) for p in self.pieces])
        self.starts = np.cumsum([0, *self.lengths[:-1]])
        self.data = np.frombuffer(b"".join(self.pieces), np.uint8)
        self.known = Known()

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * int(_STEP) + byte + 1) % 2**64
        return value

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a run of pieces."""
        return self.data[_ranges(self.starts[ids], self.lengths[ids])]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the given ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _spread(frm: np.ndarray, to: np.ndarray, score: np.ndarray, level: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Best sum of scores to each node, and the edge it came by. Edges of a level only start at nodes of lower levels."""
    best, came = np.zeros(nodes), np.full(nodes, -1)
    order = np.lexsort((to, level))
    frm, to, score = frm[order], to[order], score[order]
    firsts = np.flatnonzero(np.r_[True, to[1:] != to[:-1]])
    cuts = np.flatnonzero(np.r_[True, np.diff(level[order[firsts]]) > 0, True])
    firsts = np.append(firsts, len(to))
    for a, b in zip(cuts[:-1], cuts[1:]):
        low, high = firsts[a], firsts[b]
        sums = best[frm[low:high]] + score[low:high]
        groups = firsts[a:b] - low
        top = np.maximum.reduceat(sums, groups)
        hit = np.flatnonzero(sums == np.repeat(top, np.diff(firsts[a:b + 1])))
        best[to[firsts[a:b]]] = top
        came[to[low + hit[::-1]]] = order[low + hit[::-1]]
    return best, came


class Lattice:
    """The piece lattices of many chunks. Each chunk has one node more than bytes."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray, vocab: Vocabulary):
        ends = np.cumsum(lengths)
        chunk = np.repeat(np.arange(len(lengths)), lengths)
        node = np.arange(len(data)) + chunk
        left = ends[chunk] - np.arange(len(data))
        frm, size, piece = [node], [np.ones(len(data), int)], [vocab.byte_ids[data]]
        keep = ~vocab.single[data]
        frm, size, piece = [frm[0][keep]], [size[0][keep]], [piece[0][keep]]
        at, value = np.arange(len(data)), np.zeros(len(data), np.uint64)
        for k in range(1, vocab.longest + 1):
            value = value * _STEP + data[at + k - 1] + np.uint64(1)
            spot = np.minimum(np.searchsorted(vocab.hashes, value), len(vocab.hashes) - 1)
            known = vocab.hashes[spot] == value
            at, value, spot = at[known], value[known], spot[known]
            whole = vocab.ids[spot] >= 0
            frm.append(node[at[whole]])
            size.append(np.full(whole.sum(), k))
            piece.append(vocab.ids[spot[whole]])
            more = left[at] > k
            at, value = at[more], value[more]
        self.frm, self.piece = np.concatenate(frm), np.concatenate(piece)
        self.to = self.frm + np.concatenate(size)
        self.score = vocab.scores[self.piece]
        self.first, self.last = ends - lengths + np.arange(len(lengths)), ends + np.arange(len(lengths))
        owner = np.repeat(np.arange(len(lengths)), lengths + 1)
        nodes = len(owner)
        self.forward, came = _spread(self.frm, self.to, self.score, self.to - self.first[owner[self.to]], nodes)
        backward, _ = _spread(self.to, self.frm, self.score, self.last[owner[self.frm]] - self.frm, nodes)

        path, at, own = [], self.last.copy(), np.arange(len(lengths))
        while len(own):
            path.append((own, came[at]))
            at = self.frm[came[at]]
            more = at > self.first[own]
            at, own = at[more], own[more]
        own, edges = np.concatenate([o for o, _ in path][::-1]), np.concatenate([e for _, e in path][::-1])
        order = np.argsort(own, kind="stable")
        self.best = self.piece[edges[order]]
        self.counts = np.bincount(own, minlength=len(lengths))
        self.at = np.cumsum(self.counts) - self.counts
        off = self.forward[self.frm] + self.score + backward[self.to]
        off[edges] = -np.inf
        runner_up = np.full(len(lengths), -np.inf)
        np.maximum.at(runner_up, owner[self.frm], off)
        self.total = self.forward[self.last]
        self.gap = self.total - runner_up
        self.by_end = np.argsort(self.to, kind="stable")
        self.end_cuts = np.searchsorted(self.to[self.by_end], np.arange(nodes + 1))
        self.found: dict[int, list[tuple[float, list[int]]]] = {}

    def n_best(self, chunk: int, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations of a chunk, by A* from its end: known suffix score plus exact best prefix score.

        The n best ways through a place end in its n best suffixes, so it is expanded n times at most.
        """
        if chunk not in self.found:
            out: list[tuple[float, list[int]]] = []
            queue = [(-self.total[chunk], self.last[chunk], 0, 0.0, None)]
            turn, left = itertools.count(1), Counter()
            while queue and len(out) < n:
                bound, node, _, behind, rest = heapq.heappop(queue)
                left[node] += 1
                if left[node] > n:
                    continue
                if node == self.first[chunk]:
                    ids = []
                    while rest:
                        ids.append(rest[0])
                        rest = rest[1]
                    out.append((-float(bound), ids))
                    continue
                for edge in self.by_end[self.end_cuts[node]:self.end_cuts[node + 1]]:
                    score = behind + self.score[edge]
                    heapq.heappush(queue, (round(-(score + self.forward[self.frm[edge]]), 9), self.frm[edge], next(turn), score, (int(self.piece[edge]), rest)))
            self.found[chunk] = out
        return self.found[chunk]


class Known:
    """Best segmentations of chunks that came up more than once, so that common words are searched once per worker and not once per slice."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.counts, self.at, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.total, self.gap = np.zeros((2, 0))
        self.options: dict[tuple[int, int], list[tuple[float, list[int]]]] = {}


class Segments:
    """The distinct chunks of a slice, those known from earlier slices included."""

    def __init__(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, vocab: Vocabulary):
        self.hashes, self.data, self.starts, self.lengths, self.vocab = hashes, data, starts, lengths, vocab
        known = self.known = vocab.known
        spot = np.searchsorted(known.hashes, hashes)
        hit = np.r_[known.hashes, np.uint64(0)][spot] == hashes
        hit &= spot < len(known.hashes)
        fresh, spot = np.flatnonzero(~hit), spot[hit]
        self.place = np.full(len(hashes), -1)
        self.place[fresh] = np.arange(len(fresh))
        self.counts, self.at = np.zeros((2, len(hashes)), np.int64)
        self.total, self.gap = np.zeros((2, len(hashes)))
        self.best = known.ids
        self.counts[hit], self.at[hit], self.total[hit], self.gap[hit] = known.counts[spot], known.at[spot], known.total[spot], known.gap[spot]
        if len(fresh):
            own = self.lattice = Lattice(data[_ranges(starts[fresh], lengths[fresh])], lengths[fresh], vocab)
            self.best = np.concatenate([known.ids, own.best])
            self.counts[fresh], self.at[fresh], self.total[fresh], self.gap[fresh] = own.counts, own.at + len(known.ids), own.total, own.gap

    def n_best(self, chunks: np.ndarray, n: int) -> dict[int, list[tuple[float, list[int]]]]:
        """The n best segmentations of each of some distinct chunks."""
        options, out = self.known.options, {}
        if len(options) > KNOWN // 4:
            options.clear()
        keys = dict(zip(chunks.tolist(), self.hashes[chunks].tolist()))
        again = np.array([c for c in keys if self.place[c] < 0 and (keys[c], n) not in options], np.int64)
        late = Lattice(self.data[_ranges(self.starts[again], self.lengths[again])], self.lengths[again], self.vocab) if len(again) else None
        places = dict(zip(again.tolist(), range(len(again))))
        for c, key in keys.items():
            if (key, n) not in options:
                options[key, n] = late.n_best(places[c], n) if c in places else self.lattice.n_best(self.place[c], n)
            out[c] = options[key, n]
        return out

    def remember(self, often: np.ndarray) -> None:
        """Keep the new chunks marked ``often``; once there are too many, only the marked ones of this slice stay."""
        known = self.known
        keep = often & (self.place >= 0)
        if len(known.hashes) + keep.sum() > KNOWN:
            keep, old = often, np.zeros(0, np.int64)
        else:
            old = np.arange(len(known.hashes))
        hashes = np.concatenate([known.hashes[old], self.hashes[keep]])
        order = np.argsort(hashes)
        joined = lambda name: np.concatenate([getattr(known, name)[old], getattr(self, name)[keep]])[order]
        counts, at, total, gap = (joined(name) for name in ("counts", "at", "total", "gap"))
        known.hashes, known.counts, known.total, known.gap = hashes[order], counts, total, gap
        known.ids, known.at = self.best[_ranges(at, counts)], np.cumsum(counts) - counts


def _closest(gaps: np.ndarray, n: int) -> np.ndarray:
    """Places of the n - 1 chunks of a text whose second best segmentation is closest to the best one."""
    close = np.argsort(gaps, kind="stable")[:n - 1] if len(gaps) < 4 * n else np.argpartition(gaps, n - 1)[:n - 1]
    return np.sort(close[np.isfinite(gaps[close])])


def _runners_up(lattice: Segments, chunks: np.ndarray, close: np.ndarray, found: dict[int, list[tuple[float, list[int]]]], n: int) -> list[dict]:
    """The segmentations of a text after its best one: score, and the pieces that replace others."""
    before = np.cumsum(lattice.counts[chunks]) - lattice.counts[chunks]
    total = float(lattice.total[chunks].sum())
    options = [[(option[0] - lattice.total[chunks[i]], rank, i, option[1]) for rank, option in enumerate(found[chunks[i]])] for i in close]
    ranked = sorted(itertools.product(*options), key=lambda own: (-sum(x[0] for x in own), [x[1] for x in own]))
    return [{"score": total + float(sum(x[0] for x in own)),
             "changes": [{"at": int(before[i]), "pieces": int(lattice.counts[chunks[i]]), "ids": ids} for _, rank, i, ids in own if rank]} for own in ranked[1:n]]


_RUNNERS_UP = pa.list_(pa.struct({"score": pa.float64(), "changes": pa.list_(pa.struct({"at": pa.int32(), "pieces": pa.int32(), "ids": pa.list_(pa.int32())}))}))


def encode_texts(text: pa.Array, vocab: Vocabulary, n: int = N_BEST) -> dict[str, pa.Array]:
    """Columns ids, score, runners_up and exact (whether decoding gives the text back) for each text."""
    data, offsets = utf8_bytes(text)
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], SPACE)
    offsets = offsets + np.r_[0, np.cumsum(filled)]
    space = data == SPACE
    first = space & ~np.r_[False, space[:-1]]
    first[offsets[:-1][filled]] = True
    starts = np.flatnonzero(first)
    rows = np.searchsorted(starts, offsets)
    lengths = np.diff(np.append(starts, len(data)))
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(np.arange(1, 257))[data] * power[:len(data)], out=sums[1:])
    hashes = (sums[starts + lengths] - sums[starts]) * inverse[starts] if len(starts) else np.zeros(0, np.uint64)
    distinct, chosen, chunks = np.unique(hashes, return_index=True, return_inverse=True)
    if not len(starts):
        none = pa.array([[]] * len(text), pa.list_(pa.int32()))
        return {"ids": none, "score": pa.array([0.0] * len(text)), "runners_up": pa.array([[]] * len(text), _RUNNERS_UP), "exact": pa.array([True] * len(text))}
    lattice = Segments(distinct, data, starts[chosen], lengths[chosen], vocab)
    ids = lattice.best[_ranges(lattice.at[chunks], lattice.counts[chunks])]
    ends = np.r_[0, np.cumsum(lattice.counts[chunks])][rows]
    scores = np.r_[0, np.cumsum(lattice.total[chunks])]
    decoded, sizes = vocab.decode(ids), np.r_[0, np.cumsum(vocab.lengths[ids])][ends]
    exact = [np.array_equal(decoded[a:b], data[c:d]) for a, b, c, d in zip(sizes[:-1], sizes[1:], offsets[:-1], offsets[1:])]
    own = [chunks[a:b] for a, b in zip(rows[:-1], rows[1:])]
    close = [_closest(lattice.gap[c], n) if n > 1 else c[:0] for c in own]
    found = lattice.n_best(np.unique(np.concatenate([c[k] for c, k in zip(own, close)])), n)
    runners_up = [_runners_up(lattice, c, k, found, n) if len(c) and n > 1 else [] for c, k in zip(own, close)]
    lattice.remember(np.bincount(chunks) > 1)
    return {"ids": pa.ListArray.from_arrays(ends.astype(np.int32), ids), "score": pa.array(scores[rows[1:]] - scores[rows[:-1]]),
            "runners_up": pa.array(runners_up, _RUNNERS_UP),
            "exact": pa.array(exact)}


def decode_ids(ids: list[int], vocab: Vocabulary) -> str:
    """The text of a segmentation."""
    return vocab.decode(np.array(ids, int)).tobytes()[1:].decode() if len(ids) else ""


def encode_pieces(docs: DataFrame, model_file: str | None = None, n: int = N_BEST) -> DataFrame:
    """The n best piece segmentations of each text.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per input row: doc_id, ids (best
    segmentation), score (its log probability), runners_up (score and changed pieces of the next ones, best first)
    and exact (whether decoding ids gives the text back). Null and empty texts have no pieces. Of equal scores
    either comes first, but the same text always gives the same result. An empty table gives no rows.
    """
    path = model_file or default_model()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch({"doc_id": part["doc_id"], **encode_texts(part["text"], vocabulary(path), n)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>, score double, "
                                                    "runners_up array<struct<score: double, changes: array<struct<at: int, pieces: int, ids: array<int>>>>>, exact boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each row of ``documents``."""
    return encode_pieces(read_corpus(spark, folder, "documents"))
