"""The corpus pipeline: from raw documents to the piece ids of a deduplicated mix of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.language import UNKNOWN, detect_languages, learn_profiles
from churnlab.llm.mixing import mix, repeat_documents
from churnlab.llm.near_dedup import near_duplicates
from churnlab.llm.passages import find_repeats, remove_paragraphs
from churnlab.llm.pieces import encode_documents
from churnlab.llm.stored import stored

LEAST_SCORE = 0.2  # texts in a learned language score above 0.4, also short ones


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages of the labelled ones; texts without letters or unlike all of them go."""
    found = detect_languages(docs, learn_profiles(docs))
    good = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(F.col("doc_id").alias("__id"))
    return docs.join(good.distinct(), docs["doc_id"] == F.col("__id"), "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    copies = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("__id")).distinct()
    rest = docs.join(copies, docs["doc_id"] == F.col("__id"), "left_anti")
    return rest.dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those of which nothing remains go."""
    return remove_paragraphs(docs, find_repeats(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that all sources hold about the same number of words, none over three times its own."""
    return repeat_documents(docs, mix(docs, [1]))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document of the mix."""
    return encode_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
