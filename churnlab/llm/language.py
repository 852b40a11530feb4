"""Language identification by rank-order profiles of letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.sources.tables import read_table

PROFILE_SIZE = 400
SAMPLE = 1000
UNKNOWN = "und"


class Profiles(NamedTuple):
    """The n-grams of all languages in ascending order of their codes, and each one's rank in each language
    (``PROFILE_SIZE`` where the language's profile lacks it)."""
    langs: list[str]
    codes: np.ndarray
    ranks: np.ndarray


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text the codes of its n-grams of 1 to 3 characters within lower-cased, space-padded words.

    A code holds up to three code points of 21 bits each, so different n-grams never share one.
    """
    for text in texts:
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        letter = letters()[points]
        after = np.concatenate([[False], letter[:-1]]) if len(letter) else letter
        chars = np.where(letter, points, 32)[letter | after].astype(np.int64)
        if not letter.any():
            yield np.empty(0, np.int64)
            continue
        chars = np.concatenate([[32], chars, [32] if letter[-1] else []]).astype(np.int64)
        pairs = (chars[:-1] << 21) | chars[1:]
        triples = ((pairs[:-1] << 21) | chars[2:])[chars[1:-1] != 32]
        yield np.concatenate([chars[chars != 32], pairs, triples])


def most_frequent(codes: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams in order of rank; equally frequent ones in order of their codes."""
    found, count = np.unique(codes, return_counts=True)
    return found[np.argsort(-count, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, sample: int = SAMPLE) -> Profiles:
    """Profiles of all languages in the labelled documents (``doc_id``, ``text``, ``lang``).

    Each language is learned from at most ``sample`` whole documents, chosen by a hash of doc_id. Rows without a
    label or text are passed over. Without any labelled row there are no languages and every prediction is ``und``.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(
        F.col("n") <= sample).select("doc_id").distinct()  # at most ``sample`` ids per language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist())
            grams = list(ngrams(batch.column(1).to_pylist()))
            for lang in sorted(set(langs)):
                codes, n = np.unique(np.concatenate([grams[i] for i in np.flatnonzero(langs == lang)]), return_counts=True)
                yield pa.record_batch([pa.array([str(lang)] * len(codes), pa.string()), pa.array(codes), pa.array(n)],
                                      ["lang", "code", "n"])

    counts = known.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text").mapInArrow(
        count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    rows = counts.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE).collect()
    langs, codes = sorted({r.lang for r in rows}), np.unique(np.array([r.code for r in rows], np.int64))
    ranks = np.full((len(codes) + 1, len(langs)), PROFILE_SIZE)
    for r in rows:
        ranks[np.searchsorted(codes, r.code), langs.index(r.lang)] = r.place - 1
    return Profiles(langs, codes, ranks)


def identify(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language whose profile lies nearest to the text's by summed out-of-place distance, and a score.

    The score is 1 for an equal profile and 0 for one that shares no n-gram. Equal distances go to the first
    language by name. A text without letters is ``und`` with score 0.
    """
    own = most_frequent(next(ngrams([text])))
    if not len(own) or not profiles.langs:
        return UNKNOWN, 0.0
    at = np.searchsorted(profiles.codes, own)
    at[profiles.codes[np.minimum(at, len(profiles.codes) - 1)] != own] = len(profiles.codes)
    ranks = profiles.ranks[at]
    away = np.abs(ranks - np.arange(len(own))[:, None])
    away[ranks == PROFILE_SIZE] = PROFILE_SIZE
    total = away.sum(axis=0)
    best = int(total.argmin())
    return profiles.langs[best], 1 - total[best] / (PROFILE_SIZE * len(own))


def detect_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs`` (only ``doc_id`` and ``text`` are read)."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identify(text.as_py(), profiles) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    found = detect_languages(docs, learn_profiles(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
