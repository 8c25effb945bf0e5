"""Toxicity scores from a small convolutional text classifier trained with numpy.

A word's vector is the sum of a hashed word embedding and a hashed embedding of
the word's first letters, so inflected forms share what is learnt.  Filters of
several widths slide over the whole text, each keeps its strongest response, and
a logistic layer turns these into a score.  Every labelled document takes part in
the fit: they are dealt into shards, each task improves the shared model on its
shards, and the results are averaged a few times.  Every one also helps to set the
thresholds for rejecting documents per language, with the score of a model that
was fitted without it; language is no input of a score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow_groups import groups
from tidemark.llm.words import chunks, split_words
from tidemark.session import materialize

SLOTS = 1 << 16
STEM_BYTES = 4
WIDTHS = (1, 2, 3)
PAD = max(WIDTHS) - 1  # empty positions after each text, so that no filter spans two texts
#: Labelled documents in a shard, about.
SHARD = 10_000
#: Most labels (about 100 MB) that every task gets, so that no text is shuffled to find its label.
BROADCAST = 2_000_000
#: How often the shards' models are averaged, and passes over each shard in between.
ROUNDS, EPOCHS = 4, 2
#: Parts of the labels; each is scored by a model fitted on the others, to choose thresholds.
FOLDS = 3
#: Size of a word's vector, and filters of each width.
SIZE, COUNT = 8, 6
#: Steps in which scores are counted when a threshold is chosen.
GRID = 10_000


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding slots ``(positions, 2)`` of each text's words and stems, and where each text begins.

    Every text ends with ``PAD`` empty positions of slot 0.
    """
    words, stems = split_words(texts, stem_bytes=STEM_BYTES, bare=True)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    slots = np.zeros((len(words.key) + PAD * len(texts), 2), np.uint16)
    at = np.arange(len(words.key)) + PAD * text
    slots[at, 0] = 1 + words.key % np.uint64(SLOTS // 2 - 1)
    slots[at, 1] = SLOTS // 2 + stems % np.uint64(SLOTS // 2)
    return slots, words.bounds + PAD * np.arange(len(texts) + 1)


@dataclass
class TextFilters:
    """Embeddings, filters per width, and the logistic layer over their strongest responses."""

    embedding: np.ndarray            # (SLOTS, size); slot 0 stays zero
    filters: list[np.ndarray]        # per width: (width, size, count)
    shifts: list[np.ndarray]
    output: np.ndarray
    base: float

    def responses(self, slots: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        vectors = self.embedding[slots[:, 0]] + self.embedding[slots[:, 1]]
        found = []
        for width, weights, shift in zip(WIDTHS, self.filters, self.shifts):
            total = vectors @ weights[0] + shift
            for j in range(1, width):
                total[:-j] += vectors[j:] @ weights[j]
            found.append(total)
        return vectors, found

    def pooled(self, slots: np.ndarray, begins: np.ndarray) -> np.ndarray:
        return np.maximum(np.hstack([np.maximum.reduceat(r, begins[:-1]) for r in self.responses(slots)[1]]), 0)

    def score(self, slots: np.ndarray, begins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.pooled(slots, begins) @ self.output + self.base)))

    def rows(self) -> np.ndarray:
        """All parameters as rows of ``SIZE`` numbers, the embeddings first."""
        rest = np.concatenate([a.ravel() for a in (*self.filters, *self.shifts, self.output, np.array([self.base]))])
        return np.vstack([self.embedding, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)]).astype(np.float32)

    @classmethod
    def from_rows(cls, rows: np.ndarray) -> TextFilters:
        """A model of its own from what :meth:`rows` gave."""
        sizes = [w * SIZE * COUNT for w in WIDTHS] + [COUNT] * len(WIDTHS) + [COUNT * len(WIDTHS), 1]
        *parts, output, base, _ = np.split(rows[SLOTS:].ravel().copy(), np.cumsum(sizes))
        filters = [a.reshape(w, SIZE, COUNT) for w, a in zip(WIDTHS, parts)]
        return cls(rows[:SLOTS].copy(), filters, parts[len(WIDTHS):], output, float(base[0]))


def _initial(seen: np.ndarray, seed: int = 7) -> TextFilters:
    """Start from how much more often each slot occurs in toxic documents, in the first embedding coordinate.

    ``seen`` counts the documents of each label that hold a slot; all of them hold the empty slot 0.
    """
    rng = np.random.default_rng(seed)
    number = seen[:, :1]
    rate = (seen + 2 * seen.sum(0) / number.sum() + 0.5) / (number + 3)
    embedding = rng.normal(0, 0.05, (SLOTS, SIZE)).astype(np.float32)
    embedding[:, 0] = np.clip(np.log(rate[1] / rate[0]), -1, 4) / 2
    embedding[0] = 0
    filters = [rng.normal(0, 0.1, (w, SIZE, COUNT)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[0, 0, : COUNT // 2] += 1
    return TextFilters(embedding, filters, [np.full(COUNT, -0.3, np.float32) for _ in WIDTHS],
                       np.full(COUNT * len(WIDTHS), 0.1, np.float32), float(np.log(number[1, 0] / number[0, 0])))


def improve(model: TextFilters, docs: list[np.ndarray], labels: np.ndarray, batch: int = 32, rate: float = 0.03,
            seed: int = 7) -> None:
    """Adaptive gradient steps on the cross-entropy over all ``docs``, with a small penalty on the output layer.

    Only the strongest position of each filter carries a gradient, so a step back
    costs little beside the step forward.
    """
    rng = np.random.default_rng(seed)
    memory: dict = {}

    def move(name, value, gradient, at=slice(None)):
        memory.setdefault(name, np.full(value.shape, 1e-3, np.float32))[at] += gradient**2
        value[at] -= rate * gradient / np.sqrt(memory[name][at])

    base = np.array([model.base], np.float32)
    order = np.concatenate([rng.permutation(len(docs)) for _ in range(EPOCHS)])
    for chosen in np.split(order, range(batch, len(order), batch)):
        slots = np.concatenate([docs[i] for i in chosen])
        begins = np.concatenate([[0], np.cumsum([len(docs[i]) for i in chosen])])
        vectors, found = model.responses(slots)
        best = [np.stack([r[a:b].argmax(0) + a for a, b in zip(begins, begins[1:])]) for r in found]
        pooled = np.hstack([np.maximum(np.take_along_axis(r, b, 0), 0) for r, b in zip(found, best)])
        error = (1 / (1 + np.exp(-(pooled @ model.output + base))) - labels[chosen]) / len(chosen)
        back = error[:, None] * model.output * (pooled > 0)
        move("output", model.output, pooled.T @ error + 1e-4 * model.output)
        move("base", base, np.array([error.sum()]))
        touched, steps_back = [], []
        for k, width in enumerate(WIDTHS):
            own = back[:, k * COUNT:(k + 1) * COUNT]
            for j in range(width):
                at = np.minimum(best[k] + j, len(slots) - 1)
                gradient = np.einsum("bfd,bf->df", vectors[at], own)
                touched.append(slots[at].reshape(-1, 2))
                steps_back.append((own[:, :, None] * model.filters[k][j].T).reshape(-1, SIZE))
                move(("filter", k, j), model.filters[k][j], gradient)
            move(("shift", k), model.shifts[k], own.sum(0))
        rows = np.concatenate(touched)
        slot, where = np.unique(rows, return_inverse=True)
        total = np.zeros((len(slot), SIZE), np.float32)
        np.add.at(total, where.reshape(-1), np.repeat(np.concatenate(steps_back), 2, axis=0))
        total[slot == 0] = 0
        move("embedding", model.embedding, total, slot)
    model.base = float(base[0])


def _slot_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            slots, begins = word_slots(part.column("text"))
            rows = pa.array([slots[a:b].tobytes() for a, b in zip(begins, begins[1:])], pa.binary())
            names = [n for n in part.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([rows, *[part.column(n) for n in names]], ["slots", *names])


def _read(slots: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s, np.uint16).reshape(-1, 2) for s in slots.to_pylist()]


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic documents each slot occurs."""
    seen = np.zeros((2, SLOTS), np.int64)
    for batch in batches:
        for slots, toxic in zip(_read(batch.column("slots")), batch.column("toxic").to_pylist()):
            seen[int(toxic > 0), np.unique(slots)] += 1
    at = np.flatnonzero(seen.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[0, at]), pa.array(seen[1, at])], ["at", "clean", "toxic"])


def _improved_rows(shared, step: int):
    """The parameter rows that each shard changes, after its steps from the shared model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in groups(batches, ["shard"]):
            model = TextFilters.from_rows(shared.value)
            improve(model, _read(shard.column("slots")), (shard.column("toxic").to_numpy() > 0).astype(np.float32),
                    rate=0.03 / (1 + step), seed=step)
            rows = model.rows()
            at = np.flatnonzero((rows != shared.value).any(1))
            yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(rows[at, i]) for i in range(SIZE))],
                                             ["at", *(f"v{i}" for i in range(SIZE))])
    return run


_SCORES = "lang string, toxic int, cell long"


def _held_rows(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = TextFilters.from_rows(shared.value)
        for batch in batches:
            scores = [model.score(s, np.array([0, len(s)]))[0] for s in _read(batch.column("slots"))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("toxic"), pa.array(
                np.rint(np.array(scores) * GRID).astype(np.int64))], ["lang", "toxic", "cell"])
    return run


def _best_threshold(cells: list) -> float:
    """The threshold with the highest F1, in the middle of the gap between scores that it separates."""
    if not any(c.hits for c in cells):
        return 0.5
    cells = sorted(cells, key=lambda c: -c.cell)
    scores, number, hits = np.array([(c.cell / GRID, c.number, c.hits) for c in cells]).T
    at = int((2 * hits.cumsum() / (number.cumsum() + hits.sum())).argmax())
    return float((scores[at] + (scores[at + 1] if at + 1 < len(scores) else 0)) / 2)


def _thresholds(scores: DataFrame) -> dict[str | None, float]:
    """The best threshold over all ``scores(lang, toxic, cell)``, under None, and for each language with 20 toxic documents."""
    scored = materialize(scores.groupBy(
        "lang", "cell").agg(F.count("*").alias("number"), F.sum((F.col("toxic") > 0).cast("int")).alias("hits")))
    total = scored.groupBy("cell").agg(F.sum("number").alias("number"), F.sum("hits").alias("hits"))
    langs = [r.lang for r in scored.where("lang is not null").groupBy("lang").agg(F.sum("hits").alias("hits")).where("hits >= 20").collect()]
    own = defaultdict(list)
    for r in scored.where(F.col("lang").isin(langs)).collect():
        own[r.lang].append(r)
    return {None: _best_threshold(total.collect()), **{lang: _best_threshold(own[lang]) for lang in sorted(own)}}


def _fit(fitted: DataFrame) -> np.ndarray | None:
    """The parameter rows of a model fitted on ``fitted(slots, toxic, shard)``; None without both labels."""
    seen = np.zeros((2, SLOTS))
    for r in fitted.mapInArrow(_count_rows, "at long, clean long, toxic long").groupBy("at").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).collect():
        seen[:, r.at] = r.clean, r.toxic
    if not seen[:, 0].all():
        return None
    values = [f"v{i}" for i in range(SIZE)]
    model = _initial(seen).rows()
    for step in range(ROUNDS):
        shared = fitted.sparkSession.sparkContext.broadcast(model)
        changed = fitted.mapInArrow(_improved_rows(shared, step), ", ".join(
            ["at long", *(f"{v} float" for v in values)])).groupBy("at").agg(*(F.avg(v).cast("float").alias(v) for v in values)).toArrow()
        model = model.copy()
        model[changed.column("at").to_numpy()] = np.stack([changed.column(v).to_numpy() for v in values], 1)
    return model


def train(labelled: DataFrame, shard: int = SHARD) -> tuple[TextFilters | None, dict[str | None, float]]:
    """Fit on all of ``labelled(doc_id, text, lang, toxic)`` and choose rejection thresholds per language.

    Returns the model (None without both labels) and thresholds, under None for
    languages with fewer than 20 toxic documents.
    Only the model and counts reach the driver.
    """
    spark = labelled.sparkSession
    rows = labelled.where("toxic is not null").select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("lang").cast("string").alias("lang"),
        F.col("toxic").cast("int").alias("toxic"))
    shards = -(-rows.count() // shard) or 1
    rows = rows.select("*", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"))
    rows = materialize(rows.mapInArrow(_slot_rows, "slots binary, doc_id long, lang string, toxic int, fold long, shard long")
                       .repartition("shard").sortWithinPartitions("shard", "doc_id", "toxic", "lang"))
    model = _fit(rows.select("slots", "toxic", "shard"))
    if model is None:
        return None, {None: 0.5}
    scores = spark.createDataFrame([], _SCORES)
    for fold in range(FOLDS):
        others = _fit(rows.where(F.col("fold") != fold).select("slots", "toxic", "shard"))
        if others is not None:
            scores = scores.unionByName(rows.where(F.col("fold") == fold).select("slots", "lang", "toxic").mapInArrow(
                _held_rows(spark.sparkContext.broadcast(others)), _SCORES))
    return TextFilters.from_rows(model), _thresholds(scores)


def score_toxicity(docs: DataFrame, model: TextFilters | None, base_rate: float = 0.0, column: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``toxicity`` (or another name) from 0 to 1 computed from the whole text (null counts as empty).

    Without a model every score is ``base_rate``.  An existing column of that name is replaced.
    """
    docs = docs.drop(column)
    if model is None:
        return docs.withColumn(column, F.lit(float(base_rate)))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few MB, whatever the data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                scores = pa.array(shared.value.score(*word_slots(part.column("text"))), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, column])

    schema = docs.withColumn("text", F.col("text").cast("string")).schema.add(column, "double")
    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(run, schema)


def _labelled(docs: DataFrame, labels: DataFrame, hold_out: bool = True) -> DataFrame:
    """All labelled documents, with ``hold_out`` without the quarter that is kept for judging the scores.

    A document with several labels is toxic if one says so.
    """
    if hold_out:
        docs, labels = docs.where(~held_out()), labels.where(~held_out())
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if marks.count() <= BROADCAST:
        marks = F.broadcast(marks)
    return docs.select("doc_id", "text", "lang").join(marks, "doc_id")


def held_out() -> Column:
    """True for the quarter of documents that :func:`toxicity_scores` learns nothing from (crc32 of the id leaves 2 when divided by 4)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _limit(limits: dict[str | None, float]) -> Column:
    """The rejection threshold of each row's language."""
    limit = F.lit(limits[None])
    for lang, value in limits.items():
        if lang is not None:
            limit = F.when(F.col("lang") == lang, value).otherwise(limit)
    return limit


def toxicity_scores(spark, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from three quarters of the labels.

    ``predicted`` applies one threshold to all, ``rejected`` the one calibrated for the document's language.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model, limits = train(_labelled(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return score_toxicity(docs.select("doc_id", "text", "lang"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), (F.col("toxicity") >= _limit(limits)).cast("int").alias("rejected"))


def drop_toxic(spark, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose score, learnt from every label, stays below their language's threshold."""
    model, limits = train(_labelled(docs, spark.read.parquet(f"{folder}/labels.parquet"), hold_out=False))
    scored = score_toxicity(docs, model, column="toxicity_score_of_text")
    return scored.where(F.col("toxicity_score_of_text") < _limit(limits)).select(docs.columns)
