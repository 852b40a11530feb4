"""Saved model scores: one row per run and scored customer-month, joined to the labels they are judged by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.sources.snapshot import KEY, LABEL, PLACEHOLDER_CUSTOMER, nan_sql, target_expr

RUN_KEY = ["run_id", *KEY]


def best_scores(scores: DataFrame, keep_placeholder: bool = False) -> DataFrame:
    """One row per (run, customer, month) with its highest usable score (NULL and NaN ignored).

    Exact repeats and repeated customer-months collapse in one map-side-combined aggregation. Keys whose every
    score is unusable are kept with a NULL score.
    """
    df = scores if keep_placeholder else scores.where(F.col("numero_de_cliente") != PLACEHOLDER_CUSTOMER)
    usable = F.when(~F.isnan("score"), F.col("score"))
    return df.groupBy(*RUN_KEY).agg(F.max(usable).alias("score"))


def scored_rows(scores: DataFrame, current: DataFrame) -> DataFrame:
    """Usable scores of real customers joined to labelled current snapshot rows; ``reality`` is the 0/1 target.

    Also carries ``clase_ternaria`` for payoffs that depend on the churn class.
    """
    best = best_scores(scores).where(F.col("score").isNotNull())
    labels = (current.select(*KEY, LABEL).withColumn("reality", target_expr())
              .where(F.col("reality").isNotNull()))
    return best.join(labels, KEY, "inner")


# Reference SQL (DuckDB dialect) for the scored rows; follows the current-rows CTE.
SCORED_ROWS_SQL = f"""
best AS (
  SELECT run_id, numero_de_cliente, foto_mes, max(score) AS score
  FROM model_scores
  WHERE numero_de_cliente <> 0 AND score IS NOT NULL AND NOT {nan_sql('score')}
  GROUP BY ALL
),
scored AS (
  SELECT b.run_id, b.numero_de_cliente, b.foto_mes, b.score, c.target AS reality, c.clase_ternaria
  FROM best b JOIN cur c USING (numero_de_cliente, foto_mes)
  WHERE c.target IS NOT NULL
)"""
