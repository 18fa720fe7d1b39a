"""Toxicity scores from a convolutional text classifier over hashed words.

Words are hashed to embeddings; filters of several widths slide over the embeddings of a text
and only their highest answer counts, so an insult weighs the same in a short and a very long text.
The model learns from every labelled text, whole: in each pass, Spark tasks train copies of it on parts of the
texts, and the changes of all copies are averaged. Every text is scored whole inside Spark tasks. Each language gets
its own decision threshold, but neither the language nor any other column but the text is an input of the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.llm.tables import mark_likely, packed, read_corpus, stored, unpacked
from pricewise.llm.text_hashing import slices, utf8_bytes, word_hashes

#: Labelled texts, and bytes of them, that one copy of the model learns from in a pass, on average.
PART_TEXTS = 8_000
PART_BYTES = 1 << 26
#: Texts, and words from which on no further text is added, in one step of the training.
STEP_TEXTS = 32
STEP_WORDS = 1 << 17
#: One labelled text in so many only sets the thresholds.
JUDGED = 4
BUCKET_BITS = 18
#: Words in fewer labelled texts than this stay without an embedding of their own.
LEAST_TEXTS = 4
#: Numbers per word and filters per width, which are as many, so that all parameters fit into rows of one length.
EMBEDDING = FILTERS = 8
WIDTHS = (1, 2, 3)
EPOCHS = 6
#: Rate of the first pass; it falls evenly, so that the copies agree in the end.
RATE = 0.015
#: Labelled texts that a language needs for a threshold of its own.
LEAST_LANGUAGE_TEXTS = 100
#: Thresholds are told apart in steps of this part of a logit.
LOGIT_STEPS = 1000
#: Changes of parameters are added up as whole multiples of this part of one, so that their order doesn't matter.
CHANGE_STEPS = 1 << 20
HELD_OUT_FOLDS = 5


def _buckets(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of each word, and the number of words before each row."""
    words, before = word_hashes(*utf8_bytes(text))
    return (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), before


def _padded(words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers with empty places after each text, so that no filter reaches into the next one."""
    pad = max(WIDTHS)
    starts = before[:-1] + pad * np.arange(len(before) - 1)
    out = np.zeros(before[-1] + pad * (len(before) - 1) + pad, np.int32)
    out[np.arange(before[-1]) + np.repeat(pad * np.arange(len(before) - 1), np.diff(before))] = words
    return out, starts


@dataclass
class ConvolutionModel:
    """``places`` maps a hash bucket to its row of ``embeddings``; row 0 is the empty word."""

    places: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str | None, float]

    def answers(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, the answer of each filter at each place."""
        for bank in self.filters:
            own = (self.embeddings @ bank.transpose(1, 0, 2).reshape(EMBEDDING, -1)).reshape(-1, len(bank), FILTERS)
            n = len(words) - max(WIDTHS)
            yield sum(own[words[k:n + k], k] for k in range(len(bank)))

    def logits(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        """One value per text; texts without known words get the bias."""
        if len(before) < 2:
            return np.zeros(0)
        padded, starts = _padded(self.places[words], before)
        pooled = np.hstack([np.maximum.reduceat(a, starts) for a in self.answers(padded)])
        return np.maximum(pooled, 0) @ self.weights + self.bias


def _model(places: np.ndarray, values: np.ndarray, thresholds: dict[str | None, float] | None = None) -> ConvolutionModel:
    """The model whose parameters are the rows of ``values``: embeddings, filters, weights and the bias."""
    ends = len(values) - 1 - len(WIDTHS) - EMBEDDING * np.cumsum([0, *WIDTHS[::-1]])[::-1]
    filters = [values[a:b].reshape(-1, EMBEDDING, FILTERS) for a, b in zip(ends[:-1], ends[1:])]
    return ConvolutionModel(places, values[:ends[0]], filters, values[ends[-1]:-1].reshape(-1), float(values[-1, 0]), thresholds or {})


def _first_values(words: int, share: float) -> np.ndarray:
    """Parameters to start from, for that many known words and that share of toxic texts."""
    rng = np.random.RandomState(5)
    values = np.vstack([rng.normal(0, 0.1, (words + 1, EMBEDDING)), rng.normal(0, 0.3, (EMBEDDING * sum(WIDTHS) + len(WIDTHS) + 1, FILTERS))])
    values[0] = values[-1] = 0
    values[-1, 0] = np.log(share / (1 - share))
    return values.astype(np.float32)


class _Learner:
    """A copy of the model that learns by RMSprop, changing only the words that it meets."""

    def __init__(self, places: np.ndarray, start: np.ndarray, rate: float):
        self.places, self.start, self.values, self.rate = places, start, start.copy(), rate
        self.square, self.steps = np.zeros_like(start), 0
        self.others = np.arange(len(start) - 1 - len(WIDTHS) - EMBEDDING * sum(WIDTHS), len(start))

    def step(self, texts: list[np.ndarray], toxic: np.ndarray) -> None:
        before = np.cumsum([0, *map(len, texts)])
        padded, starts = _padded(self.places[np.concatenate(texts)], before)
        known, padded = np.unique(padded, return_inverse=True)  # the empty word comes first
        rows = np.r_[known, self.others]
        values = self.values[rows]
        slopes = np.zeros_like(values)
        model, slope = _model(self.places, values), _model(self.places, slopes)
        ends = np.append(starts[1:], len(padded) - max(WIDTHS))
        spots = [np.stack([a + answer[a:b].argmax(0) for a, b in zip(starts, ends)]) for answer in model.answers(padded)]
        pooled = np.hstack([sum((model.embeddings[padded[spot + k]] * bank[k].T).sum(2) for k in range(len(bank))) for spot, bank in zip(spots, model.filters)])
        active = np.maximum(pooled, 0)
        error = ((1 / (1 + np.exp(-np.clip(active @ model.weights + model.bias, -30, 30))) - toxic) / len(toxic)).astype(np.float32)
        back = error[:, None] * model.weights * (pooled > 0)
        slope.weights += active.T @ error
        slopes[-1, 0] = error.sum()
        for at, (spot, bank) in enumerate(zip(spots, model.filters)):
            own = back[:, at * FILTERS:(at + 1) * FILTERS]
            for k in range(len(bank)):
                words = padded[spot + k]
                slope.filters[at][k] += np.einsum("if,ifd->df", own, model.embeddings[words])
                np.add.at(slope.embeddings, words, own[:, :, None] * bank[k].T)
        slopes[0] = 0
        self.steps += 1
        square = self.square[rows] = 0.999 * self.square[rows] + 0.001 * slopes * slopes
        self.values[rows] = values - self.rate * slopes / (np.sqrt(square / (1 - 0.999**self.steps)) + 1e-7)

    def changes(self) -> pa.RecordBatch:
        """The rows of parameters that changed, and by how much."""
        place = np.flatnonzero((self.values != self.start).any(1))
        by = np.rint((self.values[place].astype(np.float64) - self.start[place]) * CHANGE_STEPS).astype(np.int64)
        return pa.record_batch({"place": place, **{f"by_{k}": by[:, k].copy() for k in range(FILTERS)}})


def _steps(texts: pa.Array) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Cut texts, given as packed words, into steps of the training: which texts, and the words of each."""
    start, size, words = 0, 0, []
    for end, own in enumerate(texts, 1):
        words.append(unpacked(own.as_py()))
        size += len(words[-1])
        if len(words) == STEP_TEXTS or size >= STEP_WORDS or end == len(texts):
            yield slice(start, end), words
            start, size, words = end, 0, []


def _improved(rows: DataFrame, places: np.ndarray, values: np.ndarray, seed: int, rate: float) -> np.ndarray:
    """The parameters after one pass over all rows: each changes by its mean change over the parts that changed it."""
    shared = rows.sparkSession.sparkContext.broadcast((places, values))

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, current = None, None
        for batch in batches:
            parts, toxic = batch["part"].to_numpy(), batch["toxic"].to_numpy().astype(np.float32)
            for own in np.split(np.arange(len(parts)), np.flatnonzero(np.diff(parts)) + 1):
                if not len(own):
                    continue
                if learner is None or parts[own[0]] != current:
                    if learner is not None:
                        yield learner.changes()
                    learner, current = _Learner(*shared.value, rate), parts[own[0]]
                own = np.random.RandomState(seed).permutation(own)
                for step, texts in _steps(batch["words"].take(pa.array(own))):
                    learner.step(texts, toxic[own[step]])
        if learner is not None:
            yield learner.changes()

    by = [f"by_{k}" for k in range(FILTERS)]
    changes = rows.select("part", "words", "toxic").mapInArrow(learned, "place long, " + ", ".join(f"{c} long" for c in by))
    mean = changes.groupBy("place").agg(*[(F.sum(c) / F.count(c) / CHANGE_STEPS).alias(c) for c in by]).toArrow()
    values = values.copy()
    values[mean["place"].to_numpy()] += np.stack([mean[c].to_numpy() for c in by], 1).astype(np.float32)
    shared.unpersist()
    return values


def _thresholds(rows: DataFrame, model: ConvolutionModel) -> dict[str | None, float]:
    """The cut with the best F1, half way to the next lower logit: of each language with enough texts, and under None of all texts."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step, texts in _steps(batch["words"]):
                logits = np.clip(shared.value.logits(np.concatenate(texts), np.cumsum([0, *map(len, texts)])), -30, 30)
                part = batch.slice(step.start, step.stop - step.start)
                yield pa.record_batch({"lang": part["lang"], "toxic": part["toxic"], "logit": np.rint(logits * LOGIT_STEPS).astype(np.int64)})

    logits = rows.select("words", "lang", "toxic").mapInArrow(judged, "lang string, toxic int, logit long").groupBy("lang", "logit").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    each = logits.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("all")).where("all or lang is not null").withColumn("lang", F.expr("if(all, null, lang)"))
    each = each.groupBy("all", "lang", "logit").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    group = Window.partitionBy("all", "lang")
    falling = group.orderBy(F.desc("logit"))
    cuts = each.select("all", "lang", "logit", F.lead("logit", 1).over(falling).alias("next"), F.sum("n").over(group).alias("texts"), F.sum("toxic").over(group).alias("toxic"),
                       F.sum("toxic").over(falling).alias("hits"), F.sum("n").over(falling).alias("above"))
    cuts = cuts.where(F.col("toxic") > 0).where(F.col("all") | (F.col("texts") >= LEAST_LANGUAGE_TEXTS))
    best = cuts.groupBy("all", "lang").agg(F.max_by(F.col("logit") + F.coalesce("next", F.col("logit") - 1), F.struct(F.col("hits") / (F.col("above") + F.col("toxic")), "logit")).alias("cut"))
    found = {r["lang"]: r["cut"] / 2 / LOGIT_STEPS for r in best.collect()}
    shared.unpersist()
    return found


def held_out(doc_id: Column) -> Column:
    """True for the fixed fifth of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def _packed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words, before = _buckets(part["text"])
            own = pa.array([packed(words[a:b]) for a, b in zip(before[:-1], before[1:])], pa.binary())
            yield pa.record_batch({"doc_id": part["doc_id"], "words": own, "lang": part["lang"], "turn": part["turn"]})


def _texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of this task hold each word."""
    texts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for own in batch["words"]:
            texts[np.unique(unpacked(own.as_py()))] += 1
    found = np.flatnonzero(texts)
    yield pa.record_batch({"word": found.astype(np.int32), "n": texts[found]})


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ConvolutionModel:
    """Learn from all labelled documents outside the held-out fifth, each with its whole text.

    Their words are stored once, dealt into parts by a hash, so that every run learns the same. With one label only, or none, every text
    scores as that label says (0 for none).
    """
    key = F.col("doc_id").cast("string").alias("doc_id")
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).where(~held_out(F.col("doc_id"))).select(key, F.col("toxic").cast("int").alias("toxic"))
    texts = mark_likely(docs.select(key, "text", "lang"), known, "doc_id").where("_likely")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-known.count() // PART_TEXTS), -(-size // PART_BYTES))
    # Texts and labels meet in the shuffle that deals the parts, so that no text is shuffled twice.
    words = texts.select("doc_id", "text", "lang", F.xxhash64("doc_id", "text").alias("turn")).mapInArrow(_packed_words, "doc_id string, words binary, lang string, turn long")
    both = words.unionByName(known, allowMissingColumns=True).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    both = both.repartition(4 * parts, "part").withColumn("toxic", F.max("toxic").over(Window.partitionBy("part", "doc_id")))
    rows = stored(both.where("words is not null and toxic is not null").drop("doc_id").sortWithinPartitions("part", "turn"))
    n, toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    share = float(np.clip((toxic or 0) / max(1, n), 1e-4, 1 - 1e-4))
    places = np.zeros(1 << BUCKET_BITS, np.int32)
    if toxic in (None, 0, n):
        alike = np.zeros_like(_first_values(0, share))
        alike[-1] = _first_values(0, share)[-1]
        return _model(places, alike)

    judged = F.pmod(F.shiftright("turn", 8), F.lit(JUDGED)) == 0
    learnt = rows.where(~judged)
    common = learnt.select("words").mapInArrow(_texts_with, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TEXTS).select("word").toArrow()
    common = np.sort(common["word"].to_numpy())
    places[common] = np.arange(1, len(common) + 1)
    values = _first_values(len(common), share)
    for seed in range(EPOCHS):
        values = _improved(learnt, places, values, seed, RATE * (1 - seed / EPOCHS))
    cuts = _thresholds(rows.where(judged), _model(places, values))
    middle = cuts.pop(None, 0.0)
    values[-1, 0] -= middle  # a score of 0.5 is the best cut over all languages
    return _model(places, values, {language: cut - middle for language, cut in cuts.items()})


def score_toxicity(docs: DataFrame, model: ConvolutionModel) -> DataFrame:
    """Add score (0 to 1) and rejected (score at or above the threshold of the row's language) to every row of ``docs``.

    ``docs`` needs text and lang; its other columns stay as they are, but must not be named score or
    rejected. Null, empty and wordless texts are scored by the bias alone. Unknown and null languages use
    the shared threshold. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                logits = shared.value.logits(*_buckets(part["text"]))
                cuts = np.array([shared.value.thresholds.get(x, 0.0) for x in part["lang"].to_pylist()])
                score = 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))
                yield part.append_column("score", pa.array(score)).append_column("rejected", pa.array(logits >= cuts))

    fields = [f for f in docs.schema.fields]
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in fields)
    return docs.mapInArrow(scored, f"{schema}, score double, rejected boolean")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score and prediction for each row of ``documents``, learnt from ``labels``."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang")
    scored = score_toxicity(docs, fit_toxicity(docs, read_corpus(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "rejected")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier doesn't reject, with their own columns."""
    work = docs.select(F.struct(*docs.columns).alias("document"), "text", "lang")
    return score_toxicity(work, fit_toxicity(docs, labels)).where("not rejected").select("document.*")
