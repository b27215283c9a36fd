"""Fit text classifiers on a bounded sample of labelled documents and score whole tables.

A model is any object with ``scores(texts: pa.Array) -> np.ndarray`` that gives one value from 0 to 1
for each text, empty and null ones included.
"""

from __future__ import annotations

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmatch.llm.batches import text_slices
from flowmatch.workers import ship_package

#: Labelled documents of each class that a model is fitted on, and the longest text among them.
SAMPLE_PER_CLASS = 1000
SAMPLE_TEXT_CHARS = 20_000


class Model(Protocol):
    def scores(self, texts: pa.Array) -> np.ndarray: ...


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS,
                    max_chars: int = SAMPLE_TEXT_CHARS) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of up to ``per_class`` documents of each class, chosen by a hash of doc_id.

    Documents without a label, a text or within ``labels`` more than once with label 1 anywhere count
    once, as label 1. Texts of over ``max_chars`` characters are not chosen.
    """
    known = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("is_one")))
    order = F.xxhash64("doc_id")
    # a few more than needed, since some have no usable text
    chosen = [known.filter(F.col("is_one") == value).orderBy(order, "doc_id").limit(2 * per_class)
              for value in (0, 1)]
    found = (docs.select("doc_id", F.col("text").cast("string"))
             .filter(F.char_length("text").between(1, max_chars))
             .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
             .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("is_one").alias("is_one")))
    parts = [found.filter(F.col("is_one") == value).orderBy(order, "doc_id").limit(per_class).toArrow()
             for value in (0, 1)]
    sample = pa.concat_tables(parts).combine_chunks()
    if not sample.num_rows:
        return pa.array([], pa.string()), np.zeros(0)
    return (pa.concat_arrays(sample.column("text").chunks).cast(pa.string()),
            sample.column("is_one").to_numpy().astype(np.float64))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score of every whole text; a null text scores like an empty one."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(shared.value.scores(part.column("text")), pa.float64())],
                names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(score, "doc_id bigint, score double"))


def keep_documents(docs: DataFrame, model: Model, label: int) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that the model gives ``label`` (1 from a score of 0.5)."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for part in text_slices(batches):
            yield part.filter(pa.array((shared.value.scores(part.column("text")) >= 0.5) == bool(label)))

    return docs.mapInArrow(keep, docs.schema)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of doc_id as text falls into ``fold`` of ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


class Adam:
    """Adaptive-moment steps over a dictionary of arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for k, slope in slopes.items():
            self.mean[k] += 0.1 * (slope - self.mean[k])
            self.square[k] += 0.001 * (slope * slope - self.square[k])
            self.weights[k] -= scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` (rows ``first[i]`` to ``first[i + 1]``); empty runs give 0."""
    kind = np.float32 if values.dtype == np.float32 else np.int64
    out = np.zeros((len(first) - 1, *values.shape[1:]), kind)
    full = np.diff(first) > 0
    if full.any():
        out[full] = np.add.reduceat(values, first[:-1][full], axis=0, dtype=kind)
    return out
