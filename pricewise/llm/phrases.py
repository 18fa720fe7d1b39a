"""Phrases whose words stand together more often than apart, counted exactly over a whole corpus.

Texts are read once and kept as blocks of word numbers. Phrases grow by one word at a time: a phrase can
only be frequent if the phrase without its last word and the one without its first word are, so each
block counts only those. It counts them in counting quotient filters, one for each shard of the key space.
Filters of one shard are merged over all blocks, and each block gets back the numbers of its frequent phrases.
A phrase's key packs the number of its beginning and that of its last word. Tables of words
or phrases are never sent to all tasks, and a shard has a fixed size whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.llm.counting_filters import merge_counts, permute, read_filter, restore, write_filter
from pricewise.llm.tables import packed, read_corpus, stored, unpacked
from pricewise.session import range_count

LEAST_COUNT = 30
LONGEST = 4
COVERED_PERCENT = 80
TOP = 2000

#: Words in the blocks of a task before they are written out.
BLOCK_WORDS = 1 << 22
#: Phrase occurrences per shard of the key space.
SHARD_SIZE = 1 << 20
#: Bytes of text that are words of Python at a time.
WINDOW = 1 << 20

# A byte that no UTF-8 text holds stands for the end of a piece.
_END = b"\xff"
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _BREAKS, bytes(range(97, 123)) + _END * len(_BREAKS))

_BLOCK = "block long, lang string, gaps binary, grams binary, spellings array<string>, counts array<long>"
_GROWN = "block long, gaps binary, grams binary, filters array<struct<shard: int, start: int, counters: binary>>"
_FREQUENT = "block long, places binary, ids binary, last binary, head array<long>, tail array<long>, id array<long>, n array<long>"


class _Numbers(dict):
    """Numbers words in the order in which they come; the end of a piece is number 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _windows(data: bytes) -> Iterator[bytes]:
    """Cut a text after white space or between pieces; one longer word stays whole."""
    start = 0
    while len(data) - start > WINDOW:
        stop = data.find(b" ", start + WINDOW) + 1
        if not stop:
            break
        yield data[start:stop]
        start = stop
    yield data[start:]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word numbers of the texts of each language, with the spelling and count of each number."""
    own, made, size = {}, TaskContext.get().partitionId() << 32, 0

    def written() -> Iterator[pa.RecordBatch]:
        nonlocal made
        for lang, (numbers, parts) in own.items():
            words = np.concatenate(parts)
            counts = np.bincount(words, minlength=len(numbers))[1:]
            yield pa.record_batch({"block": [made], "lang": [lang], "gaps": [packed(np.ones(len(words), np.uint8))], "grams": [packed(words)],
                                   "spellings": pa.array([[w.decode() for w in list(numbers)[1:]]], pa.list_(pa.string())), "counts": pa.array([counts], pa.list_(pa.int64()))})
            made += 1
        own.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            numbers, parts = own.setdefault(lang, (_Numbers({_END: 0}), []))
            data = text.as_buffer().to_pybytes().translate(_PLAIN) + _END if text.is_valid else _END
            for part in _windows(data.replace(_END, b" \xff ")):
                words = part.split()
                parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                size += len(words)
            size += 64  # so that very many languages don't pile up either
            if size > BLOCK_WORDS:
                yield from written()
                size = 0
    yield from written()


def _grow(word_bits: int, shard_bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """From the frequent phrases of a block to all those one word longer that may be frequent, with their counters."""

    def grown(block: pa.Table, frequent: pa.Table) -> pa.Table:
        schema = pa.schema([("block", pa.int64()), ("gaps", pa.binary()), ("grams", pa.binary()),
                            ("filters", pa.list_(pa.struct([("shard", pa.int32()), ("start", pa.int32()), ("counters", pa.binary())])))])
        if not len(block) or not len(frequent):
            return schema.empty_table()
        grams = unpacked(block["grams"][0].as_py())
        ids, last = np.full((2, int(grams.max(initial=0)) + 1), -1)
        for places, own, words in zip(*(frequent[c].to_pylist() for c in ("places", "ids", "last"))):
            ids[unpacked(places)], last[unpacked(places)] = unpacked(own), unpacked(words)
        keep = ids[grams] >= 0
        at, grams = np.cumsum(unpacked(block["gaps"][0].as_py()))[keep], grams[keep]
        ids, last = ids[grams], last[grams]
        if len(ids) and int(ids.max()).bit_length() + word_bits > 64:
            raise OverflowError("too many frequent words and phrases for a 64-bit key")
        joined = np.flatnonzero(np.diff(at) == 1)
        last = last[joined + 1]
        values, grams, counts = np.unique(permute(ids[joined].astype(np.uint64) << np.uint64(word_bits) | last.astype(np.uint64)), return_inverse=True, return_counts=True)
        shards = (values >> np.uint64(64 - shard_bits)).astype(np.int64)
        cuts = np.r_[np.flatnonzero(np.r_[True, np.diff(shards) > 0]) if len(shards) else [], len(shards)].astype(np.int64)
        filters = [{"shard": int(shards[a]), "start": int(a), "counters": write_filter(values[a:b], counts[a:b], shard_bits)} for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"block": block["block"][:1], "gaps": [packed(np.diff(at[joined], prepend=0))], "grams": [packed(grams)], "filters": [filters]}, schema)

    return grown


def _merge(word_bits: int, shard_bits: int, least: int) -> Callable[[pa.Table], pa.Table]:
    """Add up the filters of one shard; tell each block its frequent phrases, and list them once without a block."""

    def merged(filters: pa.Table) -> pa.Table:
        shard = filters["shard"][0].as_py()
        own = [read_filter(x, shard, shard_bits) for x in filters["counters"].to_pylist()]
        values, counts = merge_counts(own)
        values, counts = values[counts >= least], counts[counts >= least]
        ids = np.arange(len(values)) << shard_bits | shard
        keys = restore(values)
        heads, tails = keys >> np.uint64(word_bits), keys & np.uint64((1 << word_bits) - 1)
        rows = []
        for block, start, (mine, _) in zip(filters["block"].to_pylist(), filters["start"].to_pylist(), own):
            places = np.flatnonzero(np.isin(mine, values, assume_unique=True))
            if len(places):
                known = np.searchsorted(values, mine[places])
                rows.append({"block": block, "places": packed(start + places), "ids": packed(ids[known]), "last": packed(tails[known])})
        rows.append({"head": heads, "tail": tails, "id": ids, "n": counts})
        return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("places", pa.binary()), ("ids", pa.binary()), ("last", pa.binary())] + [(c, pa.list_(pa.int64())) for c in ("head", "tail", "id", "n")]))

    return merged


def _places(found: pa.Table) -> pa.Table:
    """Frequent words of one block, in one row."""
    ids = packed(found["id"].to_numpy())
    return pa.table({"block": found["block"][:1], "places": [packed(found["place"].to_numpy())], "ids": [ids], "last": [ids]})


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all words and phrases that occur at least ``least`` times in a language.

    ``docs`` needs lang and text; other columns are ignored. A-Z count as lower case. Pieces end at
    ``. , ; : ! ?`` and at line ends, and words are what spaces and tabs leave. A null text is empty and a null lang counts
    as ``und``. Returns (lang, words, count) and the number of words per language (lang, n).
    """
    blocks = stored(docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).mapInArrow(_blocks, _BLOCK))
    spelled = blocks.select("block", "lang", F.posexplode(F.arrays_zip("spellings", "counts")).alias("place", "word")).select("block", "lang", "place", "word.*")
    words = stored(spelled.groupBy("lang", F.col("spellings").alias("word")).agg(F.sum("counts").alias("count"))
                   .withColumn("part", F.spark_partition_id()).withColumn("turn", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    words = words.where(F.col("count") >= least)
    parts, turns, occurrences = words.agg(F.max("part") + 1, F.max("turn") + 1, F.sum("count")).first()
    parts, turns, occurrences = parts or 1, turns or 1, occurrences or 0
    words = words.withColumn("id", F.col("turn") * parts + F.col("part"))
    word_bits = (parts * turns).bit_length()
    shard_bits = max(6, (occurrences // SHARD_SIZE).bit_length())

    found = (spelled.join(words.select("lang", F.col("word").alias("spellings"), "id"), ["lang", "spellings"])
             .select("block", (F.col("place") + 1).cast("long").alias("place"), "id").groupBy("block").applyInArrow(_places, "block long, places binary, ids binary, last binary"))
    phrases = known = words.select("lang", F.array("word").alias("words"), "count", "id")
    state = blocks.select("block", "gaps", "grams")
    for _ in range(longest - 1):
        grown = stored(state.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_grow(word_bits, shard_bits), _GROWN))
        filters = grown.select("block", F.explode("filters").alias("own")).select("block", "own.*")
        merged = stored(filters.groupBy("shard").applyInArrow(_merge(word_bits, shard_bits, least), _FREQUENT))
        listed = merged.where("block is null").select(F.explode(F.arrays_zip("head", "tail", "id", "n")).alias("own")).select("own.*")
        known = stored(listed.join(known.select("lang", F.col("words").alias("before"), F.col("id").alias("head")), "head")
                       .join(words.select("word", F.col("id").alias("tail")), "tail")
                       .select("lang", F.concat("before", F.array("word")).alias("words"), F.col("n").alias("count"), "id"))
        phrases = phrases.unionByName(known)
        state, found = grown.drop("filters"), merged.where("block is not null").select("block", "places", "ids", "last")
    return phrases.drop("id"), totals


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose parts seldom occur without each other.

    Takes the columns and texts that ``frequent_phrases`` takes. A phrase that occurs a times is cut where that makes
    floor(2000000 * a / (l + r)) smallest, l and r being the counts of its two parts; of equal cuts the first one counts.
    Phrases of which a longer one holds ``covered_percent`` are left out. Returns lang, rank, phrase, a, l, r, n (words
    of the language) and score, ranked by score, a and phrase. Repeated texts count each time; an empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, least, longest)
    phrases = stored(phrases.select("lang", "words", F.array_join("words", " ").alias("phrase"), "count"))
    exact = "decimal(38,0)"
    size = F.size("words")
    part = phrases.select("lang", F.col("phrase").alias("part"), "count")
    cuts = (phrases.where(size > 1).select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"), F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("right"))
            .join(part.select("lang", F.col("part").alias("left"), F.col("count").alias("l")), ["lang", "left"])
            .join(part.select("lang", F.col("part").alias("right"), F.col("count").alias("r")), ["lang", "right"])
            .withColumn("score", F.expr(f"cast(a as {exact}) * 2000000 div (cast(l as {exact}) + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), w -> transform(sequence(1, size(words) - w + 1), s -> array_join(slice(words, s, w), ' '))))")
    longer = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    left = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.expr(f"longer is null or cast(longer as {exact}) * 100 < cast(a as {exact}) * {covered_percent}")))
    spread = range_count(docs.sparkSession)
    for parts in (spread, int(spread ** 0.5), 1):  # so that no task sorts all phrases of a common language
        order = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(parts))).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        left = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (left.join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of ``documents``."""
    return collocations(read_corpus(spark, folder, "documents"))
