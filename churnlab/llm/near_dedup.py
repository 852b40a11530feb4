"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.components import connected_components
from churnlab.llm.hashing import (U, list_array, mix, outlines, shingles, slices, span_sums, text_buffer,
                                  word_hashes)
from churnlab.llm.linking import linked, tune_bands
from churnlab.llm.stored import stored
from churnlab.sources.tables import read_table

HASHES = 252
RECALL = 0.9995
SLICE = 1 << 18  # bytes of text signed at a time
GAMMA = U(0x9E3779B97F4A7C15)


def super_minhash(items: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signatures (sets x ``size``) of the sets that lie end to end in ``items``.

    In round j each item draws a random number in [j, j + 1) and puts it on the j-th place of its own random
    permutation, where the smallest number stays. The permutation spreads an item's numbers over different places,
    which lowers the variance against independent hashes. A set is done once all its places hold less than j,
    because later rounds only draw larger numbers; sets much larger than the signature end after one round.
    """
    count = np.diff(bounds)
    signature = np.full((len(count), size), np.inf)
    owner = np.repeat(np.arange(len(count)), count)
    state, places = mix(items + GAMMA), None
    for j in range(size):
        if not len(owner):
            break
        state = mix(state + GAMMA)
        value = j + (state >> U(11)) * 2.0**-53
        pick = j + (mix(state ^ GAMMA) % U(size - j)).astype(np.int64)
        if places is None:
            place = pick
        else:
            rows = np.arange(len(owner))
            place = places[rows, pick]
            places[rows, pick] = places[:, j]
        np.minimum.at(signature.reshape(-1), owner * size + place, value)
        live = (signature.max(axis=1) >= j + 1)[owner]
        if places is None and live.any():
            pick, places = pick[live], np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.uint16), (int(live.sum()), 1))
            places[np.arange(len(pick)), pick] = 0
        elif not live.all():
            places = places[live] if places is not None else None
        owner, state = owner[live], state[live]
    return signature


def with_places(outline: pa.StructArray, signature: np.ndarray) -> pa.StructArray:
    """Outlines with two more bits for each place of the signatures, in words of 64 places: first all low bits, then the high ones."""
    words = -(-signature.shape[1] // 64)
    marks = np.zeros((len(signature), 64 * words), np.uint64)
    marks[:, :signature.shape[1]] = mix(np.ascontiguousarray(signature).view(np.uint64))
    planes = [np.packbits((marks >> U(i) & U(1)).astype(bool), axis=1, bitorder="little").view(np.uint64) for i in (0, 1)]
    bits = np.column_stack([outline.field("bits").flatten().to_numpy().view(np.uint64).reshape(len(signature), -1), *planes])
    return pa.StructArray.from_arrays([outline.field("n"), list_array(bits.reshape(-1), np.arange(len(bits) + 1) * bits.shape[1])], ["n", "bits"])


def document_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a batch with the distinct shingles of their texts: first row, end row, items and set bounds."""
    data, bounds = text_buffer(texts)
    for at, to in slices(bounds, SLICE):
        hashes, _, first = word_hashes(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
        made, ends = shingles(hashes, first, size)
        sets = [np.unique(made[ends[i]:ends[i + 1]]) for i in range(to - at)]
        yield at, to, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id``, ``text``; others are ignored): ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest doc_id that links reach from it, and ``kept``, true for that document itself.

    Documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``percent`` hundredths. Equal sets are compared once. A document with fewer words has one shingle, its whole
    sequence; one without words or text has none and links with nothing. A NULL doc_id stays NULL and links
    nothing. Rows that repeat a doc_id share its component. Two documents just at the threshold miss each other in all
    bands with a probability below 1 - ``RECALL``; more alike ones meet with higher probability.
    """
    bands, rows = tune_bands(HASHES, percent / 100, RECALL)

    def sign(batches):
        for batch in batches:
            for at, to, items, ends in document_sets(batch.column(1), shingle_words):
                places = super_minhash(items, ends, HASHES)
                signature = places[:, :bands * rows].view(np.uint64)
                keys = np.zeros((to - at, bands), np.uint64) + np.arange(bands, dtype=np.uint64)
                for r in range(rows):
                    keys = mix(keys * GAMMA + signature[:, r::rows])
                marks = [span_sums(x, ends).view(np.int64) for x in (items, mix(items ^ GAMMA))]
                yield pa.record_batch([
                    batch.column(0).slice(at, to - at), pa.array(np.diff(ends)), pa.array(marks[0]), pa.array(marks[1]),
                    list_array(keys.reshape(-1), np.arange(to - at + 1) * bands), with_places(outlines(items, ends), places),
                ], ["doc_id", "n_shingles", "mark1", "mark2", "bands", "outline"])

    def gather(batches):
        for batch in batches:
            for at, to, items, ends in document_sets(batch.column(1), shingle_words):
                yield pa.record_batch([batch.column(0).slice(at, to - at), list_array(items, ends)], ["id", "items"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(
        sign, "doc_id long, n_shingles long, mark1 long, mark2 long, bands array<long>, "
        "outline struct<n: int, bits: array<long>>"))
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    # Equal sets, such as exact copies, are one class from here on, named by its smallest document.
    classes = filled.groupBy("mark1", "mark2").agg(F.min("doc_id").alias("id"))
    same = filled.select("doc_id", "mark1", "mark2").join(classes, ["mark1", "mark2"]).select(
        F.col("id").alias("a"), F.col("doc_id").alias("b")).where("a <> b")
    same = stored(same)
    buckets = filled.select("doc_id", F.explode("bands").alias("key")).join(
        same.select(F.col("b").alias("doc_id")), "doc_id", "left_anti").select("key", F.col("doc_id").alias("id"))

    def sets_of(ids: DataFrame) -> DataFrame:
        wanted = texts.join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
        return wanted.mapInArrow(gather, "id long, items array<long>")

    outlined = filled.select(F.col("doc_id").alias("id"), "outline").dropDuplicates(["id"])
    roots = connected_components(linked(buckets, outlined, sets_of, percent, HASHES).union(same))
    out = signed.select("doc_id", "n_shingles").join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("root", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by two-word shingles and a similarity of 0.8."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
