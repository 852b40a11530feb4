"""Selecting model inputs: features apart from the label, numeric columns only, the scoring month aligned to the
training columns, and saved scores kept at or below a ceiling.

All of these are projections and filters, so they add no shuffle of their own; column lists are resolved from
the schema on the driver and the filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.plans.preparation import SCORE_MONTH, TRAIN_MONTH
from churnlab.plans.runs import latest_run
from churnlab.sources.scores import RUN_KEY, best_scores
from churnlab.sources.snapshot import (CURRENT_ROWS_SQL, FEATURE_COLUMNS, KEY, LABEL, SNAPSHOT_COLUMNS, load_current,
                                      month, with_target)
from churnlab.sources.tables import read_table, table_path

# Columns that describe how a row was delivered rather than the customer; never model inputs.
DELIVERY_COLUMNS = ["loaded_at", "source_file"]


def features_of(df: DataFrame, label: str = "target") -> DataFrame:
    """Every column except the label; a frame without the label is returned as it is."""
    return df.drop(label)


def label_of(df: DataFrame, label: str = "target") -> DataFrame:
    return df.select(label)


def numeric_columns(df: DataFrame) -> DataFrame:
    """Only the columns of a numeric type, in their order."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)])


def align_to(df: DataFrame, template: DataFrame, excluded: list[str]) -> DataFrame:
    """``df`` with the columns of ``template`` (minus ``excluded``), in the template's order."""
    return df.select(*[c for c in template.columns if c not in excluded])


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = load_current(spark, table_path(data_dir, "monthly_snapshot"))
    return with_target(month(cur, TRAIN_MONTH)).where(F.col("target").isNotNull())


def feature_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature part of the labelled training month: everything except the 0/1 target and the class label."""
    return features_of(_train(spark, data_dir)).drop(LABEL)


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns of the labelled training month (the target included, strings and timestamps left out)."""
    return numeric_columns(_train(spark, data_dir))


def align_columns(spark: SparkSession, data_dir: str, excluded: list[str] = (LABEL, *DELIVERY_COLUMNS)) -> DataFrame:
    """The scoring month with exactly the training month's columns after dropping ``excluded``."""
    cur = load_current(spark, table_path(data_dir, "monthly_snapshot"))
    return align_to(month(cur, SCORE_MONTH), _train(spark, data_dir).drop("target"), list(excluded))


def filter_by_score(spark: SparkSession, data_dir: str, max_score: float = 0.5) -> DataFrame:
    """Scored customer-months of every run whose best usable score is at most ``max_score``, score dropped."""
    best = best_scores(read_table(spark, data_dir, "model_scores"))
    return best.where(F.col("score") <= F.lit(max_score)).drop("score")


def attach(df: DataFrame, extra: DataFrame, key: list[str]) -> DataFrame:
    """Bind ``extra``'s columns to ``df`` by ``key``, which must be unique in ``extra``; rows of ``df`` without a
    match get NULL. This is the distributed form of binding columns by row position: rows have no stable position
    across partitions, so they are matched by key (a shuffle join, or a broadcast when Spark sees a small side)."""
    return df.join(extra, key, "left")


def attach_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring month's current rows with the best usable score of the most recent run that scored that month
    attached by customer-month (NULL where the run has none)."""
    scores = read_table(spark, data_dir, "model_scores")
    # One row: the run id becomes a literal filter, which reaches the scan and skips other runs' row groups.
    run = latest_run(scores, SCORE_MONTH).first()
    chosen = F.col("run_id") == F.lit(run["run_id"]) if run is not None else F.lit(False)
    best = best_scores(scores.where(chosen)).select(*KEY, "score")
    cur = load_current(spark, table_path(data_dir, "monthly_snapshot"))
    return attach(month(cur, SCORE_MONTH), best, KEY)


def encode_strings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<column>_code``: 1-based ordinal codes in alphabetical order of each string column's values.

    MLlib's indexer finds the distinct values with one aggregation and keeps only them on the driver, so it suits
    categorical columns. NULL stays NULL.
    """
    if not columns:
        return df
    indexer = StringIndexer(inputCols=columns, outputCols=[f"_{c}_index" for c in columns],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    coded = indexer.fit(df).transform(df)
    for c in columns:
        coded = coded.withColumn(f"{c}_code", F.when(F.col(c).isNotNull(), F.col(f"_{c}_index").cast("int") + 1)) \
            .drop(f"_{c}_index")
    return coded


def numeric_matrix(df: DataFrame, columns: list[str], name: str = "features") -> DataFrame:
    """Assemble ``columns`` into one vector column; NULL cells become NaN."""
    cast = df.withColumns({c: F.col(c).cast("double") for c in columns})
    return VectorAssembler(inputCols=columns, outputCol=name, handleInvalid="keep").transform(cast)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training month as model input: the class label as an ordinal code and every numeric
    feature in one vector (returned as an array so it can be stored and compared)."""
    rows = encode_strings(_train(spark, data_dir), [LABEL])
    matrix = numeric_matrix(rows, FEATURE_COLUMNS)
    return matrix.select(*KEY, f"{LABEL}_code", vector_to_array("features").alias("features"))


# Reference SQL (DuckDB dialect).
_TRAIN = f"""WITH {CURRENT_ROWS_SQL},
train AS (SELECT * FROM cur WHERE foto_mes = {TRAIN_MONTH} AND target IS NOT NULL)"""
_NUMERIC = [n for n, k in SNAPSHOT_COLUMNS if k in ("int", "long", "double")]

FEATURE_LABEL_SPLIT_SQL = f"""{_TRAIN}
SELECT {", ".join(n for n, _ in SNAPSHOT_COLUMNS if n != LABEL)} FROM train"""

SELECT_NUMERIC_SQL = f"""{_TRAIN}
SELECT {", ".join(_NUMERIC)}, target FROM train"""

ALIGN_COLUMNS_SQL = f"""WITH {CURRENT_ROWS_SQL}
SELECT {", ".join(n for n, _ in SNAPSHOT_COLUMNS if n not in (LABEL, *DELIVERY_COLUMNS))}
FROM cur WHERE foto_mes = {SCORE_MONTH}"""

FILTER_BY_SCORE_SQL = f"""
SELECT {", ".join(RUN_KEY)} FROM model_scores WHERE numero_de_cliente <> 0
GROUP BY ALL HAVING max(CASE WHEN NOT isnan(score) THEN score END) <= 0.5"""

ENCODE_FEATURES_SQL = f"""{_TRAIN},
codes AS (SELECT {LABEL}, CAST(row_number() OVER (ORDER BY {LABEL}) AS INTEGER) AS code
          FROM (SELECT DISTINCT {LABEL} FROM train WHERE {LABEL} IS NOT NULL))
SELECT {", ".join(KEY)}, codes.code AS {LABEL}_code,
       [{", ".join(f"coalesce(CAST({c} AS DOUBLE), 'NaN'::DOUBLE)" for c in FEATURE_COLUMNS)}] AS features
FROM train LEFT JOIN codes USING ({LABEL})"""

ATTACH_COLUMNS_SQL = f"""WITH {CURRENT_ROWS_SQL},
run AS (SELECT run_id FROM model_scores WHERE foto_mes = {SCORE_MONTH} GROUP BY run_id
        ORDER BY max(scored_at) DESC, run_id DESC LIMIT 1),
best AS (SELECT numero_de_cliente, foto_mes, max(CASE WHEN NOT isnan(score) THEN score END) AS score
         FROM model_scores WHERE run_id = (SELECT run_id FROM run) AND numero_de_cliente <> 0 GROUP BY ALL)
SELECT {", ".join(n for n, _ in SNAPSHOT_COLUMNS)}, best.score
FROM cur LEFT JOIN best USING (numero_de_cliente, foto_mes) WHERE cur.foto_mes = {SCORE_MONTH}"""
