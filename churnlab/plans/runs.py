"""Jobs over saved model runs: contact decisions, posterior decisions, the submission list and the run log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.operators.metrics import CONTACT_THRESHOLD, predict
from churnlab.session import job_folder, log_folder, materialize
from churnlab.sources.csv import write_csv
from churnlab.sources.scores import RUN_KEY, best_scores
from churnlab.sources.snapshot import nan_sql
from churnlab.sources.tables import read_table

SCORE_MONTH = 202011
# Characters allowed in run names, so that a name is safe as a file or folder name.
UNSAFE_NAME_CHARS = "[^A-Za-z0-9_+-]"


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def threshold_predict(spark: SparkSession, data_dir: str, threshold: float = CONTACT_THRESHOLD,
                      inclusive: bool = False) -> DataFrame:
    """0/1 contact decision per run and customer-month from its highest usable score (NULL if none)."""
    best = best_scores(_scores(spark, data_dir), keep_placeholder=True)
    return best.select(*RUN_KEY, "score", predict(F.col("score"), threshold, inclusive).alias("pred"))


def posterior_decision_expr(x1, x0, t: float, min_t: float):
    """First match wins: confident positive, confident negative, fallback positive, fallback negative, else NULL."""
    return (F.when(x1 >= F.lit(t), F.lit(1)).when(x0 >= F.lit(t), F.lit(0))
            .when(x1 >= F.lit(min_t), F.lit(1)).when(x0 >= F.lit(min_t), F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def posterior_decision(spark: SparkSession, data_dir: str, t: float = 0.8, min_t: float = 0.6) -> DataFrame:
    best = best_scores(_scores(spark, data_dir), keep_placeholder=True).where(F.col("score").isNotNull())
    x1, x0 = F.col("score"), F.lit(1.0) - F.col("score")
    return best.select(*RUN_KEY, x0.alias("x0"), x1.alias("x1"),
                       posterior_decision_expr(x1, x0, t, min_t).alias("decision"))


def latest_run(scores: DataFrame, foto_mes: int) -> DataFrame:
    """The run that scored ``foto_mes`` most recently (latest scoring time, then greatest run id)."""
    runs = scores.where(F.col("foto_mes") == F.lit(foto_mes)).groupBy("run_id").agg(
        F.max("scored_at").alias("_last"))
    return runs.orderBy(F.col("_last").desc(), F.col("run_id").desc()).limit(1).select("run_id")


def contact_list(spark: SparkSession, data_dir: str, threshold: float = CONTACT_THRESHOLD,
                 output: str | None = None) -> DataFrame:
    """Submission list of the latest run of the newest month, written as headed CSV (customer, Predicted)."""
    scores = _scores(spark, data_dir)
    # One row: the run id becomes a literal filter that reaches the scan.
    run = latest_run(scores, SCORE_MONTH).first()
    chosen = F.col("run_id") == F.lit(run["run_id"]) if run is not None else F.lit(False)
    rows = scores.where(chosen & (F.col("numero_de_cliente") > 0))
    usable = F.when(~F.isnan("score"), F.col("score"))
    best = rows.groupBy("numero_de_cliente").agg(F.max(usable).alias("score"))
    out = best.select("numero_de_cliente",
                      F.coalesce(predict(F.col("score"), threshold), F.lit(0)).alias("Predicted"))
    path = output or job_folder(spark, "contact_list")
    write_csv(out, path)
    return spark.read.schema("numero_de_cliente long, Predicted int").option("header", True).csv(path)


def contact_list_changes(spark: SparkSession, data_dir: str, threshold: float = CONTACT_THRESHOLD, output: str | None = None) -> DataFrame:
    """Who was kept, added or dropped between the two latest runs' contact lists for the newest month.

    How many customers each of the two runs contacts and leaves out is written beside it (``run_counts``).
    """
    scores = _scores(spark, data_dir).where(F.col("foto_mes") == SCORE_MONTH)
    runs = scores.groupBy("run_id").agg(F.max("scored_at").alias("_last")).orderBy(F.desc("_last"), F.desc("run_id")).limit(2).collect()
    new, old = ([r["run_id"] for r in runs] + [None, None])[:2]
    best = best_scores(scores.where(F.col("run_id").isin([r for r in (new, old) if r is not None]) & (F.col("numero_de_cliente") > 0)))
    counts = best.groupBy("run_id").agg(F.count_if(F.col("score") > threshold).alias("contacted"),
                                        F.count_if(~F.coalesce(F.col("score") > threshold, F.lit(False))).alias("left_out"))
    counts.write.parquet(os.path.join(output or job_folder(spark, "contact_list_changes"), "run_counts"))
    both = best.groupBy("numero_de_cliente").agg(F.max(F.when(F.col("run_id") == F.lit(new), F.col("score"))).alias("new_score"),
                                                 F.max(F.when(F.col("run_id") == F.lit(old), F.col("score"))).alias("old_score"))
    on_new, on_old = (F.coalesce(F.col(c) > threshold, F.lit(False)) for c in ("new_score", "old_score"))
    change = F.when(on_new & on_old, "kept").when(on_new, "added").when(on_old, "dropped")
    return both.select("numero_de_cliente", change.alias("change"), "new_score", "old_score").where("change IS NOT NULL")


def run_name_expr(created, model, positives):
    """``yyyy-MM-dd_HH-mm-ss_<model>_positives_<n>`` with unsafe characters replaced by '-'."""
    name = F.concat_ws("_", F.date_format(created, "yyyy-MM-dd_HH-mm-ss"), model, F.lit("positives"),
                       positives.cast("string"))
    return F.regexp_replace(name, UNSAFE_NAME_CHARS, "-")


def run_log_sink(spark: SparkSession, data_dir: str, threshold: float = CONTACT_THRESHOLD,
                 output: str | None = None) -> DataFrame:
    """Write each run's decisions partitioned by run and append one record per run to the run log of this data folder; return these records."""
    scores = _scores(spark, data_dir).distinct()
    best = best_scores(scores, keep_placeholder=True).withColumn("pred", predict(F.col("score"), threshold))
    runs = scores.groupBy("run_id").agg(F.min("scored_at").alias("created"), F.min("model").alias("model"))
    positives = (best.where(F.col("pred") == 1).groupBy("run_id")
                 .agg(F.countDistinct("numero_de_cliente").alias("positives")))
    log = (runs.join(positives, "run_id", "left").fillna(0, ["positives"])
           .withColumn("positives", F.col("positives").cast("long")))
    log = log.select("run_id", run_name_expr(F.col("created"), F.col("model"), F.col("positives")).alias("run_name"),
                     "created", "model", "positives")
    root = output or job_folder(spark, "run_log_sink")
    best.write.mode("overwrite").partitionBy("run_id").parquet(os.path.join(root, "predictions"))
    log = materialize(log)
    log.write.mode("append").parquet(os.path.join(output or log_folder(spark, "run_log_sink", data_dir), "run_log"))
    return log


# Reference SQL (DuckDB dialect).
_BEST_ALL = f"""
SELECT run_id, numero_de_cliente, foto_mes, max(CASE WHEN NOT {nan_sql('score')} THEN score END) AS score
FROM model_scores GROUP BY ALL"""

THRESHOLD_PREDICT_SQL = f"""
SELECT run_id, numero_de_cliente, foto_mes, score,
       CASE WHEN score IS NULL THEN NULL WHEN score > 0.031::DOUBLE THEN 1 ELSE 0 END AS pred
FROM ({_BEST_ALL})"""

POSTERIOR_DECISION_SQL = f"""
SELECT run_id, numero_de_cliente, foto_mes, 1 - score AS x0, score AS x1,
       CASE WHEN score >= 0.8::DOUBLE THEN 1 WHEN 1 - score >= 0.8::DOUBLE THEN 0
            WHEN score >= 0.6::DOUBLE THEN 1 WHEN 1 - score >= 0.6::DOUBLE THEN 0 END AS decision
FROM ({_BEST_ALL}) WHERE score IS NOT NULL"""

CONTACT_LIST_SQL = f"""
WITH run AS (SELECT run_id FROM model_scores WHERE foto_mes = 202011 GROUP BY run_id
             ORDER BY max(scored_at) DESC, run_id DESC LIMIT 1)
SELECT numero_de_cliente,
       CASE WHEN max(CASE WHEN NOT {nan_sql('score')} THEN score END) > 0.031::DOUBLE THEN 1 ELSE 0 END AS Predicted
FROM model_scores WHERE run_id = (SELECT run_id FROM run) AND numero_de_cliente > 0
GROUP BY numero_de_cliente"""

CONTACT_LIST_CHANGES_SQL = f"""
WITH s AS (SELECT * FROM model_scores WHERE foto_mes = 202011),
r AS (SELECT run_id, row_number() OVER (ORDER BY max(scored_at) DESC, run_id DESC) AS n FROM s GROUP BY run_id),
b AS (SELECT numero_de_cliente, n, max(CASE WHEN NOT {nan_sql('score')} THEN score END) AS score FROM s JOIN r USING (run_id)
      WHERE n <= 2 AND numero_de_cliente > 0 GROUP BY ALL),
j AS (SELECT numero_de_cliente, max(score) FILTER (WHERE n = 1) AS new_score, max(score) FILTER (WHERE n = 2) AS old_score FROM b GROUP BY 1)
SELECT numero_de_cliente, CASE WHEN new_score > 0.031::DOUBLE AND old_score > 0.031::DOUBLE THEN 'kept'
       WHEN new_score > 0.031::DOUBLE THEN 'added' ELSE 'dropped' END AS change, new_score, old_score
FROM j WHERE new_score > 0.031::DOUBLE OR old_score > 0.031::DOUBLE"""

RUN_LOG_SINK_SQL = f"""
WITH b AS ({_BEST_ALL}),
p AS (SELECT run_id, count(DISTINCT numero_de_cliente) AS positives FROM b WHERE score > 0.031::DOUBLE
      GROUP BY run_id),
r AS (SELECT run_id, min(scored_at) AS created, min(model) AS model FROM model_scores GROUP BY run_id)
SELECT r.run_id,
       regexp_replace(strftime(r.created, '%Y-%m-%d_%H-%M-%S') || '_' || r.model || '_positives_'
                      || coalesce(p.positives, 0), '[^A-Za-z0-9_+-]', '-', 'g') AS run_name,
       r.created, r.model, coalesce(p.positives, 0) AS positives
FROM r LEFT JOIN p USING (run_id)"""
