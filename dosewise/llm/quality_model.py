"""Quality classifier: random-indexing word vectors, pooled, and a small network.

Every word form has a random index vector with a few +1 and -1 entries. A word's
vector is the sum of the index vectors of its neighbours over the whole corpus,
scaled to unit length. Each task adds up the texts it reads; the sums are then
added cell by cell in Spark, in slices of the table. Word forms share a fixed
number of rows by hash, so the table never grows with the corpus.

A document is described by the mean and spread of its words' vectors. A network
with two layers, fitted in numpy on a bounded sample of labelled documents, turns
that into a probability; its temperature is set on documents left out of the fit.

Defined results: null and empty texts are scored like any other, from an all-zero
description; without labels every score is 0.5; repeated rows are scored alike.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.columns import per_text
from dosewise.llm.sampling import bounded_sample

ROWS = 1 << 13
WIDTH = 32
SLICES = 64
REACH = 2
TRAINING_DOCUMENTS = 8000
HIDDEN = 24
FORMS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")
# A fixed random table: each row's index vector is +1 in one column and -1 in another.
_RANDOM = np.random.default_rng(11)
_PLUS = _RANDOM.integers(0, WIDTH, ROWS)
_MINUS = (_PLUS + _RANDOM.integers(1, WIDTH, ROWS)) % WIDTH


class Forms:
    """Rows of the word table for the word forms of a text, by checksum."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        found = FORMS.findall(text or "")
        known = self.known
        if len(known) > 500_000:
            known.clear()
        for form in set(found):
            if form not in known:
                known[form] = zlib.crc32(form.encode("utf-8", "surrogatepass")) % ROWS
        return np.fromiter(map(known.__getitem__, found), np.int64, len(found))


def add_neighbours(table: np.ndarray, rows: np.ndarray) -> None:
    """Adds to each word's row the index vectors of the words up to ``REACH`` places away."""
    for step in range(1, REACH + 1):
        for words, others in ((rows[:-step], rows[step:]), (rows[step:], rows[:-step])):
            table += np.bincount(words * WIDTH + _PLUS[others], minlength=table.size)
            table -= np.bincount(words * WIDTH + _MINUS[others], minlength=table.size)


def word_vectors(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """The unit word vectors of a corpus, ``ROWS`` by ``WIDTH``. Every text counts."""
    size = ROWS * WIDTH // SLICES

    def count(batches):
        forms, table, held, waiting = Forms(), np.zeros(ROWS * WIDTH, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                rows = forms(text.as_py())
                held.append(rows)
                waiting += len(rows)
                if waiting > 1_000_000:
                    for rows in _joined(held):
                        add_neighbours(table, rows)
                    held, waiting = [], 0
        for rows in _joined(held):
            add_neighbours(table, rows)
        parts = [zlib.compress(table[i * size:(i + 1) * size].tobytes(), 1) for i in range(SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId() // 64] * SLICES, pa.int32()),
                                          pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())],
                                         names=["team", "slice", "cells"])

    def add(key, rows):
        total = np.zeros(size, np.int64)
        for cells in rows.column("cells"):
            total += np.frombuffer(zlib.decompress(cells.as_py()), np.int64)
        return pa.table({"team": pa.array([0], pa.int32()), "slice": pa.array([key[1].as_py()], pa.int32()),
                         "cells": pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())})

    # Sums of up to 64 tasks first, then of those, so that no task gathers a part from every other.
    schema = "team int, slice int, cells binary"
    rows = documents.select(text_column).mapInArrow(count, schema).groupBy("team", "slice").applyInArrow(add, schema)
    rows = rows.groupBy("team", "slice").applyInArrow(add, schema).collect()
    table = np.zeros((SLICES, size))
    for row in rows:
        table[row["slice"]] = np.frombuffer(zlib.decompress(row["cells"]), np.int64)
    table = table.reshape(ROWS, WIDTH)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _joined(texts: list[np.ndarray]) -> list[np.ndarray]:
    return [np.concatenate(texts)] if texts else []


def describe(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Mean and spread of a document's word vectors."""
    counts = np.bincount(rows, minlength=ROWS) if len(rows) > ROWS else None
    if not len(rows):
        return np.zeros(2 * WIDTH, np.float32)
    if counts is None:
        mine = vectors[rows]
        return np.concatenate([mine.mean(0), mine.std(0)])
    mean = counts @ vectors / len(rows)
    return np.concatenate([mean, np.sqrt(np.maximum(counts @ (vectors * vectors) / len(rows) - mean * mean, 0))])


@dataclass
class Network:
    """Two layers over standardised inputs, with a temperature for its logits."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((inputs - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(inputs) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def fit_network(inputs: np.ndarray, labels: np.ndarray, passes: int = 60, rate: float = 0.01) -> Network:
    """Fits by Adam on four fifths of the rows and sets the temperature on the rest."""
    rng = np.random.default_rng(7)
    order = rng.permutation(len(inputs))
    inputs, labels = inputs[order].astype(np.float64), labels[order].astype(np.float64)
    centre, scale = (inputs.mean(0), inputs.std(0) + 1e-3) if len(inputs) else (np.zeros(2 * WIDTH), np.ones(2 * WIDTH))
    layers = [rng.normal(0, (2 / len(centre)) ** 0.5, (len(centre), HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)]
    if len(set(labels.tolist())) < 2:
        layers[2][:] = 0
        return Network(centre, scale, layers)
    held = len(inputs) // 5
    x, y = (inputs[held:] - centre) / scale, labels[held:]
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(passes):
        for start in range(0, len(x), 128):
            a, b = x[start:start + 128], y[start:start + 128]
            hidden = np.maximum(a @ layers[0] + layers[1], 0)
            error = (_sigmoid(hidden @ layers[2] + layers[3][0]) - b) / len(a)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [a.T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], np.array([error.sum()])]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                layers[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    network = Network(centre, scale, layers)
    if held:
        logits = network.logits(inputs[:held])
        network.temperature = float(min(np.geomspace(0.5, 20, 60), key=lambda t: _loss(logits / t, labels[:held])))
    return network


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Word vectors from all ``documents``, the network from about ``limit`` of the labelled ones."""
    vectors = word_vectors(documents, text_column)
    shared = documents.sparkSession.sparkContext.broadcast(vectors)
    known = labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y"))
    known = bounded_sample(known.dropDuplicates(["id"]), "id", limit)
    forms = Forms()
    inputs = per_text(lambda text: (describe(shared.value, forms(text)).astype(np.float32).tobytes(),), {"x": "binary"})
    rows = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(known, "id")
            .select("y", inputs("text").x.alias("x")).collect())
    x = np.array([np.frombuffer(row.x, np.float32) for row in rows]).reshape(-1, 2 * WIDTH)
    return QualityModel(vectors, fit_network(x, np.array([row.y for row in rows], float)))


def quality(model: Broadcast) -> Callable[[Column], Column]:
    """Column function for a broadcast model: probability that a text is good, in a struct with field ``score``."""
    forms = Forms()

    def score(text):
        inputs = describe(model.value.vectors, forms(text))
        return (float(model.value.network.scores(inputs[None].astype(np.float64))[0]),)

    return per_text(score, {"score": "double"})
