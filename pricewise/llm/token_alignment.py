"""How the tokens of two tokenizers lie over each other, and how common each pair of overlapping tokens is.

Both tokenizers work on stretches of text that no token crosses: words with the space before them. Each distinct stretch is
encoded and aligned once and kept in a bounded store, since most words are repeated. To align a stretch, the running ends of its tokens go into
one dictionary per tokenizer, from end to index. The sorted ends that both have cut the two id lists into groups, and links are
drawn inside each group.

How many documents link a pair of ids is counted in three steps: per block of documents, over all blocks, and back
to the blocks that hold the pair. No table of pairs is sent to all tasks.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, compress, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.llm.tables import packed, read_corpus, squeezed, stored, unpacked, unsqueezed

FIRST_FILE = "byte_bpe_50k.json"
SECOND_FILE = "piece_bpe_32k.model"
#: Characters of text in a block, and in a section of one text; a single longer text is a block of its own.
BLOCK = 1 << 23
SECTION = 1 << 20
#: Stretches kept in each of the two halves of the store.
KEPT = 100_000

_CUT = re.compile(r"(?<=\S)(?= .)", re.S)
_NEXT_CUT = re.compile(r"\S (?=.)", re.S)
_SPACE_BEFORE_SPACE = re.compile(r"\s ")


class Aligned(NamedTuple):
    """One stretch: token counts, groups as text (None if the tokens don't give the text back), and linked ids (first << 32 | second) as 64-bit integers."""

    first: int
    second: int
    n_groups: int
    groups: str | None
    links: bytes


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both tokenizers and the stretches that they have aligned before."""

    def __init__(self, folder: str):
        import sentencepiece
        import tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.first = tokenizers.Tokenizer.from_file(os.path.join(folder, FIRST_FILE))
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, SECOND_FILE))
        letters = _byte_letters()
        self.first_bytes = [bytes(letters.get(c, 0) for c in self.first.id_to_token(i) or "") for i in range(self.first.get_vocab_size())]
        pieces = ((i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size()))
        self.second_bytes = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.recent: dict[str, Aligned] = {}
        self.older: dict[str, Aligned] = {}

    def align(self, text: str, first: list[int], second: list[int]) -> Aligned:
        """Groups and links of one stretch, whose text has its leading space."""
        own, other = list(map(self.first_bytes.__getitem__, first)), list(map(self.second_bytes.__getitem__, second))
        if not b"".join(own) == b"".join(other) == text.encode():
            return Aligned(0, 0, 0, None, b"")
        lengths, others = list(map(len, own)), list(map(len, other))
        ends, other_ends = dict(zip(accumulate(lengths), count(1))), dict(zip(accumulate(others), count(1)))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends.keys() & other_ends.keys()):
            stop_i, stop_j = ends[end], other_ends[end]
            own, other = first[i:stop_i], second[j:stop_j]
            if len(own) == 1:
                links += [own[0] << 32 | y for y in other]
                groups.append(f"{own[0]}|{','.join(map(str, other))}")
            elif len(other) == 1:
                links += [x << 32 | other[0] for x in own]
                groups.append(f"{','.join(map(str, own))}|{other[0]}")
            else:  # the next token comes from the side that ends first; no two ends meet before the last ones
                for x, y in self._steps(lengths[i:stop_i], others[j:stop_j]):
                    links.append(own[x] << 32 | other[y])
                groups.append(f"{','.join(map(str, own))}|{','.join(map(str, other))}")
            i, j = stop_i, stop_j
        return Aligned(len(first), len(second), len(groups), ";".join(groups), array("q", links).tobytes())

    @staticmethod
    def _steps(lengths: list[int], others: list[int]) -> Iterator[tuple[int, int]]:
        """Indexes of overlapping tokens of one group, whose only shared end is the last one."""
        x = y = 0
        lead = lengths[0] - others[0]
        yield 0, 0
        while lead:
            if lead < 0:
                x += 1
                lead += lengths[x]
            else:
                y += 1
                lead -= others[y]
            yield x, y

    def __call__(self, stretches: list[str], often: list[bool]) -> list[Aligned]:
        """Align distinct stretches, given without their leading spaces, and keep those marked ``often``."""
        out = [self.recent.get(s) or self.older.get(s) for s in stretches]
        new = [i for i, known in enumerate(out) if known is None]
        codes = self.first.encode_batch_fast([" " + stretches[i] for i in new], add_special_tokens=False)
        for i, first, second in zip(new, codes, self.second.encode([stretches[i] for i in new], num_threads=1)):
            out[i] = self.align(" " + stretches[i], first.ids, second)
        for stretch, own in compress(zip(stretches, out), often):
            if len(self.recent) >= KEPT:
                self.older, self.recent = self.recent, {}
            if len(stretch) < 64:
                self.recent[stretch] = own
        return out


@lru_cache(maxsize=1)
def aligner(folder: str) -> Aligner:
    return Aligner(folder)


def stretches(text: str) -> Iterator[list[str]]:
    """Cut a text at each space that follows something other than white space; these spaces are left out."""
    start = 0
    while start < len(text):
        cut = _NEXT_CUT.search(text, start + SECTION)
        section = text[start:cut.start() + 1 if cut else len(text)]
        if section[:1] == " " or section[-1:] == " " or _SPACE_BEFORE_SPACE.search(section):
            yield [part[1:] for part in _CUT.split(" " + section)]
        else:
            yield section.split(" ")
        start += len(section) + 1


class _Numbers(dict):
    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the given ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _block(number: int, documents: pa.Array, texts: pa.Array, folder: str) -> pa.RecordBatch:
    """Align the texts of one block and count the documents that link each pair of ids."""
    numbers, parts, sizes = _Numbers(), [], []
    for text in texts:
        own = [np.fromiter(map(numbers.__getitem__, part), np.int32, len(part)) for part in stretches(text.as_py() or "")]
        parts += own
        sizes.append(sum(map(len, own)))
    words, sizes = np.concatenate([np.zeros(0, np.int32), *parts]), np.array(sizes, np.int64)
    aligned = aligner(folder)(list(numbers), (np.bincount(words, minlength=len(numbers)) > 1).tolist())
    good = np.array([x.groups is not None for x in aligned], bool)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    broken = np.bincount(owner[~good[words]], minlength=len(sizes)) > 0
    words, owner, sizes = words[~broken[owner]], owner[~broken[owner]], np.where(broken, 0, sizes)

    counts = np.array([len(x.links) // 8 for x in aligned], np.int64)
    pairs, links = np.unique(np.frombuffer(b"".join([x.links for x in aligned]), np.int64), return_inverse=True)
    linked = links[_ranges((np.cumsum(counts) - counts)[words], counts[words])]
    holders = np.unique(np.repeat(owner, counts[words]) * len(pairs) + linked) % max(1, len(pairs))
    return pa.record_batch({
        "block": [number], "documents": pa.ListArray.from_arrays([0, len(documents)], documents), "sizes": [packed(sizes)], "words": [packed(words)],
        "counts": [packed(np.array([x[:3] for x in aligned], np.int64).ravel())], "groups": [squeezed("\n".join([x.groups or "" for x in aligned]).encode())],
        "link_counts": [packed(counts)], "links": [packed(links)], "pairs": pa.array([pairs], pa.list_(pa.int64())),
        "holders": pa.array([np.bincount(holders, minlength=len(pairs))], pa.list_(pa.int64()))})


def _finished(block: pa.Table, known: pa.Table) -> pa.Table:
    """Add up what each document of a block holds, with the corpus-wide counts of its pairs."""
    row = {c: block[c][0] for c in block.column_names}
    sizes, words, link_counts, links = (unpacked(row[c].as_py()) for c in ("sizes", "words", "link_counts", "links"))
    count, best = np.zeros((2, int(links.max(initial=-1)) + 1), np.int64)
    count[known["place"].to_numpy()] = known["n"].to_numpy()
    best[known["place"].to_numpy()] = known["best"].to_numpy()
    stretch = np.repeat(np.arange(len(link_counts)), link_counts)
    sums = np.zeros((6, len(link_counts)), np.int64)
    sums[:3] = unpacked(row["counts"].as_py()).reshape(-1, 3).T
    sums[3] = link_counts
    np.add.at(sums[4], stretch, best[links])
    np.add.at(sums[5], stretch, count[links])
    ends = np.cumsum(sizes)
    groups, out = unsqueezed(row["groups"].as_py()).decode().split("\n"), {}
    for name, own in zip(("n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum"), sums):
        total = np.r_[0, np.cumsum(own[words])]
        out[name] = total[ends] - total[ends - sizes]
    texts = [";".join([groups[w] for w in words[a:b].tolist()]) for a, b in zip(ends - sizes, ends)]
    return pa.table({"document": row["documents"].values, **out, "groups": pa.array(texts, pa.string())})


def align_tokens(docs: DataFrame, keep: list[Column | str], folder: str | None = None) -> DataFrame:
    """Align the tokens of each text by two tokenizers, whose files are in ``folder`` (default: the one that TOKENIZER_DIR names).

    ``docs`` needs text. Each text is encoded with one space before it and without special tokens; their strings are plain
    text. Returns one row per input row: document (a struct of the ``keep`` columns), n_first and n_second (tokens), n_groups, n_links
    (pairs of overlapping tokens), n_best (links that no other link of the same first id beats in documents, ties included), count_sum
    (documents that hold the pair, added up over links) and groups: the ids between two shared ends as
    ``first,first|second``, joined by ``;``. Null and empty texts, and those that the tokens of either tokenizer don't give back byte by byte, have zeros and
    no groups. Repeated rows count as documents of their own; an empty table gives no rows.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    rows = docs.select(F.struct(*keep).alias("document"), F.col("text").cast("string").alias("text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            start = 0
            for stop, text in enumerate(batch["text"], 1):
                size += len(text.as_buffer() or b"") if text.is_valid else 0
                if size >= BLOCK:
                    waiting.append(batch.slice(start, stop - start))
                    yield joined(number, waiting)
                    number, waiting, size, start = number + 1, [], 0, stop
            waiting.append(batch.slice(start))
        if waiting:
            yield joined(number, waiting)

    def joined(number: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        return _block(number, pa.concat_arrays(table["document"].chunks), pa.concat_arrays(table["text"].chunks), folder) if len(table) else _block(number, batches[0]["document"], batches[0]["text"], folder)

    kind = rows.schema["document"].dataType.simpleString()
    state = stored(rows.mapInArrow(blocks, f"block long, documents array<{kind}>, sizes binary, words binary, counts binary, groups binary, link_counts binary, links binary, pairs array<long>, holders array<long>"))
    pairs = state.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "own")).select("block", "place", "own.*")
    counts = pairs.groupBy("pairs").agg(F.sum("holders").alias("n"))
    top = F.max("n").over(Window.partitionBy(F.shiftright("pairs", 32)))  # one id meets at most a whole vocabulary
    counts = stored(counts.select("pairs", "n", (F.col("n") == top).cast("long").alias("best")))
    known = pairs.drop("holders").join(counts, "pairs").select(F.col("block").alias("of"), "place", "n", "best")
    return (state.drop("pairs", "holders").groupBy("block").cogroup(known.groupBy("of"))
            .applyInArrow(_finished, f"document {kind}, n_first long, n_second long, n_groups long, n_links long, n_best long, count_sum long, groups string"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of each row of ``documents``, with a digest of its groups."""
    found = align_tokens(read_corpus(spark, folder, "documents"), ["doc_id"])
    digest = F.when(F.col("n_first") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("document.doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
