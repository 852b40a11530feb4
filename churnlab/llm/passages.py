"""Passages repeated across documents: word-for-word runs wherever they begin, and lines that are alike.

Lines are compared by MinHash banding, exact verification and connected components.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.components import connected_components
from churnlab.llm.hashing import (BASE, U, list_array, mix, outlines, shingles, slices, span_sums, text_buffer,
                                  word_hashes)
from churnlab.llm.linking import linked, small_side, tune_bands
from churnlab.llm.stored import stored
from churnlab.sources.tables import read_table

SHINGLE_WORDS = 5
HASHES = 16
RECALL = 0.999
MIN_WORDS = 50
PLACE = "id struct<doc_id: long, place: int>"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def paragraphs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Lines with words, for slices of a batch: text number, place of the line's first word among the text's words, word
    hashes of all and where each line's words begin."""
    data, bounds = text_buffer(texts)
    for at, to in slices(bounds):
        part, edges = data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at]
        cuts = np.union1d(edges, np.flatnonzero(part == 10) + 1)
        hashes, _, first = word_hashes(part, cuts)
        full = np.flatnonzero(np.diff(first))
        text = np.searchsorted(edges, cuts[full], "right") - 1
        place = first[full] - first[np.searchsorted(cuts, edges[text])]
        yield text + at, place.astype(np.int32), hashes, np.append(first[full], len(hashes))


def min_hashes(items: np.ndarray, bounds: np.ndarray, seed: int = 3) -> np.ndarray:
    """Signatures (sets x ``HASHES``) of non-empty sets: the smallest of each of several multiplicative hashes."""
    factors = np.random.default_rng(seed).integers(0, 2**63, (HASHES, 2), np.uint64) * U(2) + U(1)
    return np.stack([np.minimum.reduceat(items * a + b, bounds[:-1]) for a, b in factors], axis=1)


def distinct(items: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sets without repeated items."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((items, owner))
    items, owner = items[order], owner[order]
    new = np.ones(len(items), bool)
    new[1:] = (items[1:] != items[:-1]) | (owner[1:] != owner[:-1])
    return items[new], np.append(0, np.cumsum(np.bincount(owner[new], minlength=len(bounds) - 1)))


def over(join: Callable[[np.ndarray, np.ndarray], np.ndarray], values: np.ndarray, size: int) -> np.ndarray:
    """``join`` over each run of ``size`` neighbouring values, from joins of runs half as long, which may overlap."""
    n = 1
    while 2 * n <= size:
        values, n = join(values[:-n], values[n:]), 2 * n
    return values if n == size else join(values[:max(0, len(values) - size + n)], values[size - n:])


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    return over(lambda a, b: mix(a * BASE + b), hashes, size)


def anchors(hashes: np.ndarray, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of some runs of ``size`` words, chosen by their words alone: any ``least`` neighbouring words
    hold one, the run with the smallest hash among them."""
    if len(hashes) < least:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    keys, span = run_hashes(hashes, size), least - size + 1
    smallest = np.pad(over(np.minimum, keys, span), span - 1)
    chosen = np.flatnonzero(over(np.maximum, smallest, span) == keys)
    return chosen, keys[chosen]


def repeated_runs(texts: DataFrame, least: int) -> DataFrame:
    """Runs of at least ``least`` words that occur word for word before, in the order of doc_id and place.

    ``texts`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``place``, ``n_words``, ``first_doc_id``, ``first_place``. Where a
    run overlaps its first occurrence in the same text, only the words after that one are given, so that it stays.

    Anchors, half as long as the runs, tell where runs can repeat at all. All runs that hold an anchor lie in its context, the words
    up to half a run before and after it. Where an earlier anchor has the same context, the whole of it repeats; only the first
    anchor of each context is compared run by run with those of other contexts. So copies of a passage cost a row for each anchor.
    """
    size = (least + 1) // 2
    reach = least - size

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffer(batch.column(1))
            for at, to in slices(bounds):
                hashes, _, first = word_hashes(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
                places, keys = anchors(hashes, size, least)
                text = np.searchsorted(first, places, "right") - 1
                begin, end = np.maximum(places - reach, first[text]), np.minimum(places + size + reach, first[text + 1])
                whole = (places + size <= first[text + 1]) & (end - begin >= least)
                places, keys, text, begin, end = (x[whole] for x in (places, keys, text, begin, end))
                # Between texts lie as many blanks as a context can reach beyond either end.
                owner = np.searchsorted(first, np.arange(len(hashes)), "right") - 1
                marks = []
                for h in (hashes, mix(hashes ^ BASE)):
                    padded = np.zeros(len(hashes) + reach * (to - at + 1), np.uint64)
                    padded[np.arange(len(hashes)) + reach * (owner + 1)] = h
                    marks.append(run_hashes(padded, size + 2 * reach)[places + reach * text].view(np.int64))
                yield pa.record_batch([paragraph_ids(batch.column(0), text + at, (places - first[text]).astype(np.int32)), pa.array(keys.view(np.int64)),
                                       *map(pa.array, marks), pa.array((places - begin).astype(np.int32)), pa.array((end - begin).astype(np.int32))],
                                      ["id", "key", "mark1", "mark2", "before", "n_words"])

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffer(batch.column(1))
            for at, to in slices(bounds):
                hashes, _, first = word_hashes(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
                wanted = batch.column(2).slice(at, to - at)
                text = np.repeat(np.arange(to - at), wanted.value_lengths().to_numpy())
                place = first[text] + wanted.flatten().to_numpy()
                low, high = np.maximum(place - least + size, first[text]), np.minimum(place, first[text + 1] - least) + 1
                low, high = low[low < high], high[low < high]
                steps = np.bincount(low, minlength=len(hashes) + 1) - np.bincount(high, minlength=len(hashes) + 1)
                runs = np.flatnonzero(np.cumsum(steps))
                text = np.searchsorted(first, runs, "right") - 1
                marks = [run_hashes(h, least)[runs].view(np.int64) for h in (hashes, mix(hashes ^ BASE))]
                yield pa.record_batch([paragraph_ids(batch.column(0), text + at, (runs - first[text]).astype(np.int32)),
                                       *map(pa.array, marks)], ["id", "mark1", "mark2"])

    def repeats(later: DataFrame) -> DataFrame:
        """What lies after the first occurrence of ``n_words`` words from ``id`` on, which also stand at ``first``."""
        shared = F.when(F.col("id.doc_id") == F.col("first.doc_id"), F.greatest(
            F.lit(0), F.col("first.place") + F.col("n_words") - F.col("id.place"))).otherwise(0)
        return later.where("id <> first").withColumn("shared", shared).selectExpr(
            "id.doc_id", "id.place + shared as place", "n_words - shared as n_words", "first.doc_id as first_doc_id", "first.place + shared as first_place")

    # Most anchors stand alone. Finding them all a second time is cheaper than to write them down before that is known.
    all_anchors = texts.mapInArrow(anchor, f"{PLACE}, key long, mark1 long, mark2 long, before int, n_words int")
    several = stored(all_anchors.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    found = stored(all_anchors.join(small_side(several), "key", "left_semi"))
    contexts = stored(found.groupBy("mark1", "mark2").agg(F.min("id").alias("first"), F.min("key").alias("key"), F.count("*").alias("n")))
    again = found.join(small_side(contexts.where("n > 1").select("mark1", "mark2", "first")), ["mark1", "mark2"]).where("id <> first")
    # Contexts that overlap their first occurrence in the same text are left to the comparison run by run.
    close = (F.col("id.doc_id") == F.col("first.doc_id")) & (F.col("first.place") + F.col("n_words") > F.col("id.place"))
    moved = [F.struct(F.col(f"{c}.doc_id").alias("doc_id"), (F.col(f"{c}.place") - F.col("before")).alias("place")).alias(c) for c in ("id", "first")]
    copies = repeats(again.where(~close).select(*moved, "n_words"))

    often = contexts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    compared = contexts.join(often, "key").select("first.*").union(again.where(close).select(F.explode(F.array("id", "first")).alias("id")).select("id.*"))
    places = stored(compared.groupBy("doc_id").agg(F.collect_set("place").alias("places")))
    runs = stored(texts.join(places, "doc_id").mapInArrow(hash_runs, f"{PLACE}, mark1 long, mark2 long"))
    firsts = stored(runs.groupBy("mark1", "mark2").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return copies.union(repeats(runs.join(small_side(firsts), ["mark1", "mark2"]).withColumn("n_words", F.lit(least))))


def paragraph_ids(doc_ids: pa.Array, text: np.ndarray, place: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([doc_ids.take(pa.array(text)), pa.array(place)], ["doc_id", "place"])


def find_repeats(docs: DataFrame, percent: int = 80, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs`` (columns ``doc_id``, ``text``; others are ignored) that earlier text already holds.

    Two kinds of words count as repeated: those in a run of at least ``min_words`` words that occurs before word for
    word, wherever in a line it begins or ends; and those of a line with an earlier alike one. Lines are alike if their
    sets of five-word shingles have a Jaccard similarity of at least ``percent`` hundredths, or if their words are equal.
    Repeated words next to each other make a passage if they are at least ``min_words``; shorter ones, such as notices
    and greetings, are left alone. Returns per passage ``doc_id``, ``place``, its first word (from 0), ``n_words``, and
    ``first_doc_id`` and ``first_place``, where its beginning stands first in the order of doc_id.

    NULL and empty texts and rows without doc_id have no passages. Of rows that repeat a doc_id the words are numbered
    alike, and a passage is removed from all of them.
    """
    bands, rows = tune_bands(HASHES, percent / 100, RECALL)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, place, hashes, first in paragraphs(batch.column(1)):
                if not len(text):
                    continue
                items, ends = shingles(hashes, first, SHINGLE_WORDS)
                signature = min_hashes(items, ends)
                keys = np.zeros((len(text), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
                for r in range(rows):
                    keys = mix(keys * U(0x9E3779B97F4A7C15) + signature[:, r:bands * rows:rows])
                marks = [span_sums(x, ends).view(np.int64) for x in (items, mix(items ^ U(0x9E3779B97F4A7C15)))]
                n = np.diff(first)
                keyed = np.where(n >= SHINGLE_WORDS, bands, 0)  # shorter ones can only be equal
                yield pa.record_batch([
                    paragraph_ids(batch.column(0), text, place), pa.array(n.astype(np.int32)), pa.array(marks[0]),
                    pa.array(marks[1]), list_array(keys[n >= SHINGLE_WORDS].reshape(-1), np.append(0, np.cumsum(keyed))),
                    outlines(*distinct(items, ends)),
                ], ["id", "n_words", "mark1", "mark2", "bands", "outline"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2).to_pylist()
            for text, place, hashes, first in paragraphs(batch.column(1)):
                items, ends = shingles(hashes, first, SHINGLE_WORDS)
                chosen = [i for i, (t, p) in enumerate(zip(text, place, strict=True)) if p in wanted[t]]
                if chosen:
                    sets = [np.unique(items[ends[i]:ends[i + 1]]) for i in chosen]
                    yield pa.record_batch([paragraph_ids(batch.column(0), text[chosen], place[chosen]), list_array(
                        np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets])))], ["id", "items"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = stored(texts.mapInArrow(sign, f"{PLACE}, n_words int, mark1 long, mark2 long, bands array<long>, "
                                    "outline struct<n: int, bits: array<long>>"))
    # Equal paragraphs are one class from here on, named by the first of them.
    classes = stored(signed.groupBy("mark1", "mark2").agg(F.min("id").alias("first"), F.count("*").alias("n")))
    # Only those that occur once, or first, are compared with others.
    repeats = small_side(classes.where("n > 1").select("mark1", "mark2", "first"))
    ones = signed.select("id", "mark1", "mark2", "bands").where("size(bands) > 0").join(repeats, ["mark1", "mark2"], "left")
    buckets = ones.where("first is null or id = first").select("id", F.explode("bands").alias("key"))

    def sets_of(ids: DataFrame) -> DataFrame:
        places = ids.groupBy("id.doc_id").agg(F.collect_set("id.place").alias("places"))
        return texts.join(places, "doc_id").mapInArrow(gather, f"{PLACE}, items array<long>").dropDuplicates(["id"])

    roots = connected_components(linked(buckets, signed.select("id", "outline"), sets_of, percent))
    named = classes.join(roots.withColumnRenamed("id", "first"), "first", "left")
    repeated = stored(named.where("n > 1 or root is not null").select("mark1", "mark2", F.coalesce("root", "first").alias("root")))
    later = signed.select("id", "n_words", "mark1", "mark2").join(small_side(repeated), ["mark1", "mark2"]).where("id <> root").select(
        "id.*", "n_words", F.col("root.doc_id").alias("first_doc_id"), F.col("root.place").alias("first_place")).distinct()
    pieces = later.select("doc_id", "place", "n_words", "first_doc_id", "first_place").union(repeated_runs(texts, min_words))
    order = Window.partitionBy("doc_id").orderBy("place")
    reach = F.max(F.col("place") + F.col("n_words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("begins", F.coalesce(F.col("place") > reach, F.lit(True)).cast("int"))
    first = F.min_by(F.struct("first_doc_id", "first_place"), F.struct("place", "first_doc_id", "first_place"))
    return pieces.withColumn("passage", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "doc_id", "passage").agg(F.min("place").alias("place"), F.max(F.col("place") + F.col("n_words")).alias("end"),
                                 first.alias("first")).select(
        "doc_id", "place", (F.col("end") - F.col("place")).alias("n_words"), "first.*").where(F.col("n_words") >= min_words)


def without(text: str, gone: list[tuple[int, int]]) -> str:
    """A text without the given passages (first word, number of words), which do not overlap.

    Of the white space before and after a passage the one with more line breaks stays, at either end of the text the outer.
    """
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for place, n in sorted(gone):
        if place >= len(words):
            break
        end = min(place + n, len(words))
        before = text[words[place - 1][1] if place else 0:words[place][0]]
        after = text[words[end - 1][1]:words[end][0] if end < len(words) else len(text)]
        kept.append(text[at:words[place][0] - len(before)])
        if not place:
            kept.append(before)
        elif end == len(words):
            kept.append(after)
        else:
            kept.append(max(before, after, key=lambda gap: gap.count("\n")))
        at = words[end - 1][1] + len(after)
    return "".join(kept) + text[at:]


def remove_paragraphs(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """``docs`` without the passages listed in ``removals`` (``doc_id``, ``place``, ``n_words``); all columns stay as they are.

    A document of which nothing but white space would remain is left out. Texts without removals are not touched.
    """
    def strip(texts: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([without(t, [(r["place"], r["n_words"]) for r in g]) if t is not None and g is not None else None for t, g in zip(
            texts, gone, strict=True)], dtype=object)

    gone = removals.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set(F.struct("place", "n_words")).alias("__gone"))
    joined = docs.join(gone, docs["doc_id"] == F.col("__id"), "left")
    edited = F.col("__gone").isNotNull()
    # Only texts with removals go to Python.
    stripped = F.pandas_udf(strip, "string")(F.when(edited, docs["text"]), F.col("__gone"))
    cleaned = joined.withColumn("__text", stripped).where(~edited | F.col("__text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.select(*[F.when(edited, F.col("__text")).otherwise(docs[c]).alias(c) if c == "text" else docs[c]
                            for c in docs.columns])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that earlier text already holds, among all documents."""
    return find_repeats(read_table(spark, data_dir, "documents"))
