"""Toxicity scores by logistic regression over hashed word n-grams, trained with FTRL-proximal updates."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.hashing import BASE, U, list_array, mix, slices, text_buffer, word_hashes
from churnlab.llm.language import held_out
from churnlab.sources.tables import read_table

BITS = 22
SAMPLE = 12_000  # labelled documents to learn from, about
EPOCHS = 3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 6.0, 0.0
NEVER = -35.0  # the bias if nothing could be learned

_bytes = np.arange(256)
LETTERS = np.where((_bytes < 48) | ((_bytes > 57) & (_bytes < 65)) | ((_bytes > 90) & (_bytes < 97)) | ((_bytes > 122) & (_bytes < 128)),
                   32, _bytes).astype(np.uint8)


class Weights(NamedTuple):
    """The features that tell something, in ascending order, with their weights, and the bias."""
    features: np.ndarray
    values: np.ndarray
    bias: float


def text_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a batch with the hashed features of their texts, repeats included: first row, end row, the text of each
    feature (counted from the first row) and the features.

    Features are single words, pairs of neighbours and pairs with one word between them. ASCII punctuation separates words.
    """
    data, bounds = text_buffer(texts)
    for at, to in slices(bounds):
        words, _, first = word_hashes(LETTERS[data[bounds[at]:bounds[to]]], bounds[at:to + 1] - bounds[at])
        owner = np.repeat(np.arange(to - at), np.diff(first))
        owners, made = [owner], [mix(words + U(1))]
        for gap in (1, 2):
            same = owner[gap:] == owner[:-gap]
            owners.append(owner[gap:][same])
            made.append(mix(mix(words[:-gap] + U(gap + 1)) * BASE + words[gap:])[same])
        yield at, to, np.concatenate(owners), (np.concatenate(made) >> U(64 - BITS)).astype(np.int32)


def ftrl(rows: list[np.ndarray], labels: list[int], epochs: int = EPOCHS) -> Weights:
    """Logistic regression by FTRL-proximal updates over rows of distinct features.

    Each feature has its own learning rate, which falls with the gradients it has met, and a weight other than 0 only once
    its gradients add up to more than ``L1``. The bias has no such limit. Without rows every score is 0.
    """
    if not rows:
        return Weights(np.empty(0, np.int64), np.empty(0), NEVER)
    free = 1 << BITS  # the place of the bias
    z, n = np.zeros(free + 1), np.zeros(free + 1)

    def weights(i):
        over = np.sign(z[i]) * np.maximum(np.abs(z[i]) - np.where(i == free, 0, L1), 0)
        return -over / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    for _ in range(epochs):
        for row, label in zip(rows, labels):
            i = np.append(row, free)
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[i] += error - (np.sqrt(n[i] + error * error) - np.sqrt(n[i])) / ALPHA * w
            n[i] += error * error
    w = weights(np.arange(free + 1))
    used = np.flatnonzero(w[:-1])
    return Weights(used, w[used], float(w[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Weights:
    """Learn from documents (``doc_id``, ``text``) with a 0 or 1 in ``toxic`` of ``labels`` (``doc_id``, ``toxic``).

    Where there are more than about ``sample`` labelled documents, those with the smallest hashes of their ids are taken. Only
    they are told to all tasks, so no text is shuffled; their features, not their texts, meet in the one task that trains.
    A doc_id that repeats counts once. Rows with a NULL doc_id or label teach nothing.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    count = known.count()
    if count > sample:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(sample / count * (1 << 30)))

    def extract(batches):
        for batch in batches:
            for at, to, owner, features in text_features(batch.column(1)):
                both = np.unique((owner << BITS) | features)
                bounds = np.searchsorted(both >> BITS, np.arange(to - at + 1))
                yield pa.record_batch([batch.column(0).slice(at, to - at), batch.column(2).slice(at, to - at),
                                       list_array(both & ((1 << BITS) - 1), bounds)], ["doc_id", "toxic", "features"])

    def train(batches):
        rows, marks = [], []
        for batch in batches:
            rows += [np.array(x.values, np.int32) for x in batch.column(2)]
            marks += batch.column(1).to_pylist()
        learned = ftrl(rows, marks)
        yield pa.record_batch([pa.array([*learned.features, -1], pa.int64()), pa.array([*learned.values, learned.bias], pa.float64())], ["feature", "weight"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", "toxic")
    featured = chosen.mapInArrow(extract, "doc_id long, toxic int, features array<long>").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"), F.min("features").alias("features"))
    ordered = featured.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    learned = ordered.mapInArrow(train, "feature long, weight double").toPandas().sort_values("feature")
    if not len(learned):
        return ftrl([], [])
    return Weights(learned["feature"].to_numpy()[1:], learned["weight"].to_numpy()[1:], float(learned["weight"].iloc[0]))


def score_toxicity(docs: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on) for every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    A NULL or empty text has the score of the bias alone, which is that of a text without any telling word.
    """
    def score(batches):
        for batch in batches:
            for at, to, owner, features in text_features(batch.column(1)):
                table = np.zeros(1 << BITS, bool)
                table[weights.features] = True
                telling = np.unique((owner << BITS)[hit := table[features]] | features[hit])
                values = weights.values[np.searchsorted(weights.features, telling & ((1 << BITS) - 1))]
                total = np.bincount(telling >> BITS, values, minlength=to - at) + weights.bias
                chance = 1 / (1 + np.exp(-np.clip(total, NEVER, -NEVER)))
                yield pa.record_batch([batch.column(0).slice(at, to - at), pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))],
                                      ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones; ``held_out`` marks the other fifth of all documents."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    test = held_out(F.col("doc_id"))
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(~test)))
    return scored.select("doc_id", test.alias("held_out"), "score", "predicted")
