"""Passages of test questions and answers inside training documents.

Each run of ``WINDOW`` words of a question or answer is a pattern of one Aho-Corasick automaton whose letters are whole
words. A document is normalised in the same way and read once, whatever the number of patterns. Only
documents with a match are read again, to place the passages in the original text.

The automaton is built from at most ``PART_WORDS`` words of questions and sent to all tasks. A larger benchmark
is cut into parts, each with its own automaton, and what they find is put together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.tables import read_corpus, stored

WINDOW = 10
#: About half a KB of memory for each.
PART_WORDS = 1 << 19
#: Bytes of a text that are words of Python at a time.
SLICE = 1 << 20

# Digits, letters and all bytes over 127 make words; A-Z count as lower case.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_RUNS = "array<struct<first: long, last: long, start: long, stop: long>>"


def normalised(text: str | None) -> bytes:
    """The words of a text between spaces."""
    return (text or "").encode().translate(_WORDS)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Questions as normalised texts of limited length that overlap, so that each window lies in one of them whole."""
    for batch in batches:
        for name, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist()):
            words = normalised(text).split()
            cuts = range(0, max(1, len(words) - WINDOW + 1), SLICE // 64) if words else []
            own = [words[at:at + SLICE // 64 + WINDOW - 1] for at in cuts]
            yield pa.record_batch({"item": pa.array([name] * len(own), pa.string()), "words": pa.array([b" ".join(w).decode() for w in own], pa.string()), "size": pa.array([len(w) for w in own], pa.int64())})


@lru_cache(maxsize=1)
def _automaton(questions: Broadcast) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    """Numbers of the words of the questions, and the automaton; a pattern has its length and its items."""
    numbers: dict[bytes, int] = {}
    patterns: dict[tuple[int, ...], set[str | None]] = {}
    for item, text in questions.value:
        own = tuple(numbers.setdefault(word, len(numbers) + 1) for word in text.encode().split())
        for at in range(max(1, len(own) - WINDOW + 1)):
            patterns.setdefault(own[at:at + WINDOW], set()).add(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    automaton.add_word((len(numbers) + 1,), None)  # no text holds this letter; without any pattern there is no automaton
    for pattern, items in patterns.items():
        automaton.add_word(pattern, (len(pattern), items))
    automaton.make_automaton()
    return numbers, automaton


def _slices(data: bytes) -> Iterator[list[bytes]]:
    """The words of a long text, some at a time."""
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + SLICE) + 1 or len(data)
        yield data[start:stop].split()
        start = stop


def _located(text: bytes, data: bytes, runs: list[list[int]]) -> list[dict[str, int]]:
    """Character offsets of runs of words, both ends included, in the original text."""
    inside = np.frombuffer(data, np.uint8) != 32
    first, last = np.flatnonzero(inside & ~np.r_[False, inside[:-1]]), np.flatnonzero(inside & ~np.r_[inside[1:], False])
    out, at, characters = [], 0, 0
    for a, b in runs:
        start, stop = int(first[a]), int(last[b]) + 1
        characters += len(text[at:start].decode())
        length = len(text[start:stop].decode())
        out.append({"first": a, "last": b, "start": characters, "stop": characters + length})
        at, characters = stop, characters + length
    return out


def _scan(questions: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, automaton = _automaton(questions)
        for batch in batches:
            sizes, passages, found = [], [], []
            for text in batch["text"]:
                data = text.as_buffer().to_pybytes().translate(_WORDS) if text.is_valid else b""
                size, runs, items, search = 0, [], set(), automaton.iter(())
                for words in _slices(data):
                    search.set(tuple(map(numbers.get, words, repeat(0))))
                    size += len(words)
                    for end, (length, own) in search:
                        start = end - length + 1
                        while runs and runs[-1][1] >= start - 1:  # ends only grow, so runs are joined from the last one
                            start = min(start, runs.pop()[0])
                        runs.append([start, end])
                        items |= own
                sizes.append(size)
                passages.append(_located(text.as_buffer().to_pybytes(), data, runs) if runs else [])
                found.append(sorted(i for i in items if i is not None))
            yield pa.record_batch({"document": batch["document"], "n_words": pa.array(sizes, pa.int64()), "passages": pa.array(passages, pa.list_(pa.struct([(c, pa.int64()) for c in ("first", "last", "start", "stop")]))),
                                   "items": pa.array(found, pa.list_(pa.string()))})

    return scanned


def _joined(passages: list[dict[str, int]]) -> list[dict[str, int]]:
    """Runs of words from several scans, joined where they touch."""
    out: list[dict[str, int]] = []
    for own in sorted(passages, key=lambda run: run["first"]):
        if out and own["first"] <= out[-1]["last"] + 1:
            if own["last"] > out[-1]["last"]:
                out[-1] |= {"last": own["last"], "stop": own["stop"]}
        else:
            out.append(dict(own))
    return out


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = pa.array([_joined(own) for own in batch["passages"].to_pylist()], batch.schema.field("passages").type)
        yield batch.set_column(batch.schema.get_field_index("passages"), "passages", runs)


def find_overlaps(docs: DataFrame, questions: DataFrame, keep: list[Column | str], part_words: int = PART_WORDS) -> DataFrame:
    """Find every passage of ``questions`` (item_id, text) in ``docs`` (text and the ``keep`` columns).

    A passage is ``WINDOW`` consecutive words of an item, or all of a shorter one; case and what stands between words don't matter.
    Returns one row per document: document (a struct of the ``keep`` columns), n_words, passages (first and last word, and
    character offsets start and stop in the original text; overlapping and adjoining ones are one) and items (the distinct item_ids found, sorted as strings). A null text
    has no words. Words of an item without an id are found but not listed. Repeated documents get equal rows, and an empty table gives none.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*keep).alias("document"), F.col("text").cast("string").alias("text"))
    pieces = stored(questions.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")).mapInArrow(_pieces, "item string, words string, size long"))
    parts = -(-(pieces.agg(F.sum("size")).first()[0] or 0) // part_words) or 1
    if parts > 1:
        rows = stored(rows.withColumn("row", F.monotonically_increasing_id())).select(F.struct("document", "row").alias("document"), "text")
    kind = f"document {rows.schema['document'].dataType.simpleString()}, n_words long, passages {_RUNS}, items array<string>"
    scans = []
    for part in range(parts):
        own = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).select("item", "words").collect()
        scans.append(rows.mapInArrow(_scan(spark.sparkContext.broadcast([tuple(r) for r in own])), kind))
    if parts == 1:
        return scans[0]
    found = scans[0]
    for scan in scans[1:]:
        found = found.unionByName(scan)
    found = (found.groupBy(F.col("document.row").alias("row"))
             .agg(F.first("document.document").alias("document"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("passages")).alias("passages"),
                  F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).drop("row"))
    return found.mapInArrow(_put_together, found.schema)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each row of ``documents`` shares with ``benchmark``."""
    found = find_overlaps(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"), ["doc_id"])
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"] + 1)
    return found.select("document.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"))
