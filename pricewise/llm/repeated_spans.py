"""Exact removal of passages that occur earlier in the corpus.

Every string of ``SPAN`` bytes is assigned to its anchor, the short gram in it with the smallest
hash; neighbouring strings mostly share one. Equal strings have equal anchors, so whole runs of strings
are compared by one hash. Only where the runs around equal anchors differ (at the edges of a repeated
passage) are groups of ``GROUP`` neighbouring strings compared in the same way, by the core that they share
and the few bytes on both sides of it, and only where these differ the single strings. A shuffle carries
one row per run, about one for every 35 bytes, and never the strings themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.llm.tables import read_corpus, stored
from pricewise.llm.text_hashing import mix, powers, slices, utf8_bytes

SPAN = 100
#: Longer than common phrases, so that different passages seldom share an anchor.
GRAM = 32
#: Neighbouring strings compared at once; the bytes beside their core fit into one long.
GROUP = 8
#: Bytes worked on at once, which take about 75 times as much memory; longer texts are cut into windows.
SLICE = 1 << 20
_LETTERS = mix(np.arange(1, 257))


class SpanHashes:
    """Hashes of all grams and spans of a run of bytes, from prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * power[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` grams, the place of the smallest one; the leftmost of equal ones."""
    value, place, size = grams, np.arange(len(grams)), 1
    while size < width:
        step = min(size, width - size)
        right = value[step:] < value[:-step]
        place = np.where(right, place[step:], place[:-step])
        value = grams[place]
        size += step
    return place


def span_runs(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of span starts with one anchor: row, place, hash of the anchor, hash of the run.

    A place packs the start in the row, the offset of the anchor from there, and the number of spans.
    """
    if len(data) < SPAN:
        return {k: np.zeros(0, np.int64) for k in ("row", "place", "anchor", "run")}
    hashes = SpanHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    place = anchors(grams, SPAN - GRAM + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(place)]
    inside = at[:len(place)] + SPAN <= offsets[1:][row]
    new = np.r_[True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])] & inside
    first = np.flatnonzero(new)
    length = np.add.reduceat(inside.astype(np.int64), first) if len(first) else first
    row, place = row[first], place[first]
    shape = (place - first) * 256 + length
    run = mix(hashes.of(first, first + length + SPAN - 1) + shape.astype(np.uint64))
    return {"row": row, "place": (first - offsets[row]) * 65536 + shape, "anchor": grams[place].view(np.int64), "run": run.view(np.int64)}


def unpacked(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, offset of the anchor, and number of spans."""
    return places >> 16, places >> 8 & 255, places & 255


def _windows(part: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Bytes of some texts, where each text starts in them, its size, and the end of the span starts that belong here.

    A text over SLICE bytes comes in overlapping windows, so its start may lie before them.
    """
    data, offsets = utf8_bytes(part["text"])
    sizes = np.diff(offsets)
    if len(data) <= SLICE:
        yield data, offsets[:-1], sizes, len(data)
        return
    for at in range(0, len(data), SLICE):
        low = max(0, at - SPAN - 2 * GROUP)
        yield data[low:at + SLICE + 4 * SPAN], offsets[:1] - low, sizes, at + SLICE


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs; one that its own batch has seen before needs no comparison and has its place negated."""
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            whole, offsets = utf8_bytes(part["text"])
            for at in range(0, max(1, len(whole)), SLICE):
                data = whole[at:at + SLICE + SPAN - 1] if len(whole) > SLICE else whole
                found = span_runs(data, offsets if len(whole) <= SLICE else np.array([0, len(data)]))
                place, anchor, run = found["place"] + (at << 16), found["anchor"], found["run"]
                ids, keys = part["doc"].to_numpy()[found["row"]], part["row_key"].to_numpy()[found["row"]]
                order = np.lexsort((place, keys, ids, run, anchor))
                same = (np.diff(anchor[order]) == 0) & (np.diff(run[order]) == 0)
                lead = order[np.maximum.accumulate(np.where(np.r_[True, ~same], np.arange(len(order)), 0))] if len(order) else order
                again = np.zeros(len(order), bool)
                again[order] = (ids[order] != ids[lead]) | (keys[order] != keys[lead]) | (place[order] != place[lead])
                spread = mix(mix(ids.view(np.uint64)) + keys.view(np.uint64) + place.astype(np.uint64)).view(np.int64)
                yield pa.record_batch({"anchor": np.where(again, spread, anchor), "run": run, "doc": ids, "row_key": keys, "place": np.where(again, ~place, place)})


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of neighbouring spans in the listed runs: hash of the core, bytes to the left and right of it, start, first and last span."""
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            runs = part["runs"].flatten().to_numpy()
            owner = np.repeat(np.arange(len(part)), np.diff(part["runs"].offsets.to_numpy()))
            done = 0
            for data, starts, sizes, until in _windows(part):
                here = slice(None) if len(sizes) > 1 else (runs >> 16 >= done) & (runs >> 16 < until)
                done, row = until, owner[here]
                begin, anchor, length = unpacked(runs[here])
                before = -anchor % GROUP  # groups lie at fixed distances from the anchor
                count = -(-(before + length) // GROUP)
                each = np.repeat(np.arange(len(row)), count)
                start = (begin - before)[each] + GROUP * (np.arange(len(each)) - (np.cumsum(count) - count)[each])
                row = row[each]
                low, high = np.maximum(0, -start), np.minimum(GROUP - 1, sizes[row] - SPAN - start)
                sides = []
                for side in (0, SPAN):
                    own = np.zeros(len(start), np.int64)
                    for k in range(side, side + GROUP - 1):
                        inside = (start + k >= 0) & (start + k < sizes[row])
                        own = own << 8 | np.where(inside, data[np.clip(starts[row] + start + k, 0, len(data) - 1)], 0)
                    sides.append(own)
                core = SpanHashes(data).of(starts[row] + start + GROUP - 1, starts[row] + start + SPAN)
                yield pa.record_batch({"core": core.view(np.int64), "before": sides[0], "after": sides[1], "doc": part["doc"].to_numpy()[row],
                                       "row_key": part["row_key"].to_numpy()[row], "place": (start + GROUP) * 65536 + low * 256 + high})


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the bytes covered by the listed runs out of each text."""
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            size, removed, spans, kept, digest = [], [], [], [], []
            for text, runs in zip(part["text"], part["runs"]):
                data = memoryview(text.as_buffer() or b"") if text.is_valid else memoryview(b"")
                first = last = np.zeros(0, np.int64)
                if runs.is_valid:
                    start, _, length = unpacked(np.sort(runs.values.to_numpy()))
                    reach = np.maximum.accumulate(start + length + SPAN - 1)
                    new = np.r_[True, start[1:] > reach[:-1]]
                    first, last = start[new], reach[np.r_[new[1:], True]]
                rest = b"".join([data[a:b] for a, b in zip(np.r_[0, last], np.r_[first, len(data)])])
                size.append(len(data))
                spans.append(len(first))
                removed.append(len(data) - len(rest))
                kept.append(rest.decode(errors="ignore") if text.is_valid else None)
                digest.append(hashlib.sha256(rest).hexdigest())
            yield pa.record_batch({"document": part["document"], "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                                   "text": pa.array(kept, pa.string()), "kept_sha256": pa.array(digest, pa.string())})


def _listed(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc", "row_key").agg(F.collect_list("place").alias("runs"))


def _judged(rows: DataFrame, shared: str, whole: str) -> DataFrame:
    """Mark rows whose ``shared`` and ``whole`` values occur earlier, and first ones that share the former only with others."""
    place = F.struct("doc", "row_key", "place")
    within = Window.partitionBy(shared)
    return (rows.withColumn("repeated", F.min(place).over(Window.partitionBy(shared, whole)) < place)
            .withColumn("edge", ~F.col("repeated") & (F.min(whole).over(within) < F.max(whole).over(within))))


def remove_repeats(docs: DataFrame, keep: list[Column | str]) -> DataFrame:
    """Remove each byte covered by a string of SPAN bytes that also starts earlier.

    ``docs`` needs doc_id and text. Earlier means in a row with a smaller doc_id, or further left in the same
    text; strings are judged on the input, not on what is left. Returns one row per input row: document (a struct of the
    ``keep`` columns), n_bytes, n_removed, n_spans (maximal removed runs), text (what remains, without characters
    that a cut went through; null for a null text) and kept_sha256 (of all remaining bytes). Texts under SPAN bytes stay whole. A null
    doc_id comes last. Different texts under one doc_id count as documents of their own, in a fixed order; rows
    equal in doc_id and text are one document and get the same result. An empty table gives no rows.
    """
    rows = docs.select(F.struct(*keep).alias("document"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
                       F.xxhash64("text").alias("row_key"), "text")
    runs = _judged(rows.select("doc", "row_key", "text").mapInArrow(_runs, "anchor long, run long, doc long, row_key long, place long"), "anchor", "run")
    runs = stored(runs.where("repeated or edge or place < 0").select("doc", "row_key", F.when(F.col("place") < 0, F.bitwise_not(F.col("place"))).otherwise(F.col("place")).alias("place"),
                                                                     (F.col("edge") & (F.col("place") >= 0)).alias("edge")))
    # Both joins take the same columns, so that the texts are shuffled once and read twice.
    groups = (rows.join(_listed(runs.where("edge")), ["doc", "row_key"])
              .mapInArrow(_groups, "core long, before long, after long, doc long, row_key long, place long"))
    groups = _judged(groups.withColumn("sides", F.xxhash64("before", "after", F.col("place").bitwiseAND(65535))), "core", "sides").where("repeated or edge")
    first = F.shiftright("place", 16) - GROUP
    low, high = F.shiftright("place", 8).bitwiseAND(255), F.col("place").bitwiseAND(255)
    each = groups.where("edge").select("*", F.explode(F.sequence(low, high)).alias("k"))
    own = F.xxhash64("core", "k", F.expr(f"before & (shiftleft(1L, int(8 * ({GROUP - 1} - k))) - 1)"), F.expr(f"shiftright(after, int(8 * ({GROUP - 1} - k)))"))
    each = each.select(own.alias("span"), "doc", "row_key", ((first + F.col("k")) * 65536 + 1).alias("place"))
    each = each.withColumn("first", F.min(F.struct("doc", "row_key", "place")).over(Window.partitionBy("span"))).where(F.col("first") < F.struct("doc", "row_key", "place"))
    covered = (runs.where("not edge").select("doc", "row_key", "place")
               .unionByName(groups.where("repeated").select("doc", "row_key", ((first + low) * 65536 + high - low + 1).alias("place")))
               .unionByName(each.select("doc", "row_key", "place")))
    return rows.join(_listed(covered), ["doc", "row_key"], "left").mapInArrow(_removed, _schema(rows))


def _schema(rows: DataFrame) -> str:
    return f"document {rows.schema['document'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, text string, kept_sha256 string"


def repeated_span_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each row of ``documents``."""
    found = remove_repeats(read_corpus(spark, folder, "documents"), ["doc_id"])
    return found.select("document.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
