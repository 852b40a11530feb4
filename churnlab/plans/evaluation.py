"""Jobs that judge saved model runs against the churn labels of the months they scored.

Each job reads the saved scores and the monthly snapshot from a data folder (``<name>.parquet`` per table),
builds the scored rows once and evaluates every run in the same aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.operators import metrics as M
from churnlab.session import materialize
from churnlab.sources.scores import SCORED_ROWS_SQL, scored_rows
from churnlab.sources.snapshot import CHURN_LATER, CURRENT_ROWS_SQL, LABEL, load_current
from churnlab.sources.tables import read_table, table_path

RUN = ["run_id"]


def load_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    current = load_current(spark, table_path(data_dir, "monthly_snapshot"))
    return scored_rows(read_table(spark, data_dir, "model_scores"), current)


def load_scored_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored rows written once to the checkpoint folder, for jobs that read them several times (bucket
    edges, per-bucket windows, bucket totals): each read then scans the small copy instead of re-joining the
    scores with the deduplicated snapshot."""
    return materialize(load_scored(spark, data_dir))


def _decided(spark: SparkSession, data_dir: str, threshold: float = M.CONTACT_THRESHOLD) -> DataFrame:
    scored = load_scored(spark, data_dir)
    return scored.withColumn("pred", M.predict(F.col("score"), threshold))


def threshold_profit_sweep(spark: SparkSession, data_dir: str, steps: int = 100) -> DataFrame:
    """Which contact threshold earns the most, per run: confusion cells and profit at t = k / 100, k = 1..99.

    ``best`` marks the most profitable threshold of each run (the lowest one on ties).
    """
    swept = M.threshold_sweep(load_scored(spark, data_dir), RUN, steps=steps)
    swept = swept.withColumn("gain", M.gain_expr())
    swept = M.flag_first_best(swept, RUN, F.col("gain"))
    return swept.select("run_id", "threshold", "tp", "fp", "tn", "fn", "gain", "best")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_counts(_decided(spark, data_dir), RUN)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual x predicted cross-tabulation per run with row-normalised rates, accuracy and error rate."""
    cells = M.confusion_counts(_decided(spark, data_dir), RUN)
    long = cells.select("run_id", F.inline(F.array(
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")))),
        ((F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))).alias("accuracy"))
    row_total = F.sum("n").over(Window.partitionBy("run_id", "actual"))
    return long.select("run_id", "actual", "predicted", F.col("n").cast("long").alias("n"),
                       F.try_divide(F.col("n").cast("double"), row_total).alias("rate"),
                       "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error"))


def fbeta(spark: SparkSession, data_dir: str, beta: float = 2.0) -> DataFrame:
    cells = M.confusion_counts(_decided(spark, data_dir), RUN)
    return cells.select("run_id", M.fbeta_expr(beta).alias("f_beta"))


def campaign_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = M.confusion_counts(_decided(spark, data_dir), RUN)
    return cells.select("run_id", "tp", "fp", M.gain_expr().alias("gain"))


def thresholded_fbeta_metric(spark: SparkSession, data_dir: str, threshold: float = 0.025,
                             beta: float = 2.0) -> DataFrame:
    """F-beta at a fixed threshold as a selection metric: higher is better, undefined counts as 0."""
    cells = M.confusion_counts(_decided(spark, data_dir, threshold), RUN)
    return cells.select("run_id", F.coalesce(M.fbeta_expr(beta), F.lit(0.0)).alias("metric"))


def gain_at_threshold(spark: SparkSession, data_dir: str, thresholds=(0.02, 0.031, 0.05)) -> DataFrame:
    """Profit of contacting rows scored above each threshold; only late churners (``BAJA+2``) pay off."""
    scored = load_scored(spark, data_dir).withColumn("_eligible", F.col(LABEL) == F.lit(CHURN_LATER))
    aggs = []
    for i, t in enumerate(thresholds):
        above = F.col("score") > F.lit(float(t))
        aggs += [F.count_if(above).alias(f"c{i}"), F.count_if(above & F.col("_eligible")).alias(f"h{i}")]
    agg = scored.groupBy("run_id").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"c{i}").alias("contacted"),
                              F.col(f"h{i}").alias("hits")) for i, t in enumerate(thresholds)])
    long = agg.select("run_id", F.inline(rows))
    gain = F.lit(M.HIT_PROFIT) * F.col("hits") - F.lit(M.FALSE_ALARM_COST) * (F.col("contacted") - F.col("hits"))
    return long.select("run_id", "threshold", F.col("contacted").cast("long").alias("contacted"),
                       gain.cast("long").alias("gain"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_points(load_scored_once(spark, data_dir), RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(load_scored_once(spark, data_dir), RUN)


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.youden_cutoffs(load_scored_once(spark, data_dir), RUN)


def max_auc_threshold(spark: SparkSession, data_dir: str, steps: int = 100) -> DataFrame:
    """Grid threshold with the best AUC of 0/1 predictions per run; 0.5 when no threshold beats 0.5."""
    # runs x steps rows, read twice below (the best threshold and the value at 0.5)
    swept = materialize(M.threshold_sweep(load_scored(spark, data_dir), RUN, steps=steps))
    swept = swept.withColumn("auc", M.hard_auc_expr())
    best = M.flag_first_best(swept, RUN, F.coalesce(F.col("auc"), F.lit(-1.0))).where("best")
    fallback = F.coalesce(F.col("auc"), F.lit(0.0)) <= F.lit(0.5)
    at_half = swept.where(F.col("threshold") == F.lit(0.5)).select("run_id", F.col("auc").alias("_auc_half"))
    out = best.join(at_half, RUN, "left")
    return out.select("run_id", F.when(fallback, F.lit(0.5)).otherwise(F.col("threshold")).alias("threshold"),
                      F.when(fallback, F.col("_auc_half")).otherwise(F.col("auc")).alias("auc"))


def min_fn_threshold(spark: SparkSession, data_dir: str, steps: int = 100) -> DataFrame:
    """False negatives across the threshold grid; ``chosen`` marks the first threshold with the fewest."""
    swept = M.threshold_sweep(load_scored(spark, data_dir), RUN, steps=steps)
    chosen = M.flag_first_best(swept, RUN, F.col("fn"), name="chosen", highest=False)
    return chosen.select("run_id", "threshold", "fn", "chosen")


def outcome_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored, labelled row tagged TP, FP, TN or FN at the contact threshold."""
    d = _decided(spark, data_dir)
    p, a = F.col("pred"), F.col("reality")
    tag = (F.when((p == 1) & (a == 1), "TP").when((p == 1) & (a == 0), "FP")
           .when((p == 0) & (a == 0), "TN").when((p == 0) & (a == 1), "FN"))
    return d.select("run_id", "numero_de_cliente", "foto_mes", "pred", F.col("reality").alias("true"),
                    tag.alias("result_type"))


def overfit_report(spark: SparkSession, data_dir: str, train_month: int = 202007, val_month: int = 202009,
                   beta: float = 2.0) -> DataFrame:
    """Training-month runs against validation-month runs: F2, hard AUC and gain on both, with their gaps."""
    d = _decided(spark, data_dir).where(F.col("foto_mes").isin(train_month, val_month))
    d = d.withColumn("_g", F.lit(1))
    return M.split_metrics(d, ["_g"], "foto_mes", train_month, val_month, beta).drop("_g")


# Reference SQL (DuckDB dialect) stating what each job returns, written by brute force over the threshold grid.
_SCORED = f"WITH {CURRENT_ROWS_SQL},{SCORED_ROWS_SQL}"
_GRID = "grid AS (SELECT CAST(k AS DOUBLE) / 100 AS threshold FROM range(1, 100) t(k))"
_CELLS = """
SELECT run_id,
       count(*) FILTER (WHERE score > 0.031::DOUBLE AND reality = 1) AS tp,
       count(*) FILTER (WHERE score > 0.031::DOUBLE AND reality = 0) AS fp,
       count(*) FILTER (WHERE score <= 0.031::DOUBLE AND reality = 0) AS tn,
       count(*) FILTER (WHERE score <= 0.031::DOUBLE AND reality = 1) AS fn
FROM scored GROUP BY run_id"""
_SWEEP = f"""{_SCORED}, {_GRID},
sweep AS (
  SELECT s.run_id, g.threshold,
         count(*) FILTER (WHERE s.score > g.threshold AND s.reality = 1) AS tp,
         count(*) FILTER (WHERE s.score > g.threshold AND s.reality = 0) AS fp,
         count(*) FILTER (WHERE s.score <= g.threshold AND s.reality = 0) AS tn,
         count(*) FILTER (WHERE s.score <= g.threshold AND s.reality = 1) AS fn
  FROM scored s, grid g GROUP BY ALL
)"""

THRESHOLD_PROFIT_SWEEP_SQL = f"""{_SWEEP}
SELECT run_id, threshold, tp, fp, tn, fn, 48750 * tp - 1250 * fp AS gain,
       row_number() OVER (PARTITION BY run_id ORDER BY 48750 * tp - 1250 * fp DESC, threshold) = 1 AS best
FROM sweep"""

CONFUSION_COUNTS_SQL = f"{_SCORED} {_CELLS}"

CONFUSION_MATRIX_SQL = f"""{_SCORED}, cells AS ({_CELLS}),
long AS (
  SELECT run_id, 1 AS actual, 1 AS predicted, tp AS n, tp + fp + tn + fn AS rows, tp + tn AS ok FROM cells
  UNION ALL SELECT run_id, 0, 1, fp, tp + fp + tn + fn, tp + tn FROM cells
  UNION ALL SELECT run_id, 0, 0, tn, tp + fp + tn + fn, tp + tn FROM cells
  UNION ALL SELECT run_id, 1, 0, fn, tp + fp + tn + fn, tp + tn FROM cells
)
SELECT run_id, actual, predicted, n,
       n / nullif(sum(n) OVER (PARTITION BY run_id, actual), 0) AS rate,
       ok / rows AS accuracy, 1 - ok / rows AS error
FROM long"""

FBETA_SQL = f"""{_SCORED}, cells AS ({_CELLS})
SELECT run_id, 5.0 * tp / nullif(5.0 * tp + 4.0 * fn + fp, 0) AS f_beta FROM cells"""

CAMPAIGN_GAIN_SQL = f"""{_SCORED}, cells AS ({_CELLS})
SELECT run_id, tp, fp, 48750 * tp - 1250 * fp AS gain FROM cells"""

THRESHOLDED_FBETA_METRIC_SQL = f"""{_SCORED}
SELECT run_id, coalesce(5.0 * tp / nullif(5.0 * tp + 4.0 * fn + fp, 0), 0) AS metric FROM (
  SELECT run_id,
         count(*) FILTER (WHERE score > 0.025::DOUBLE AND reality = 1) AS tp,
         count(*) FILTER (WHERE score > 0.025::DOUBLE AND reality = 0) AS fp,
         count(*) FILTER (WHERE score <= 0.025::DOUBLE AND reality = 1) AS fn
  FROM scored GROUP BY run_id)"""

GAIN_AT_THRESHOLD_SQL = f"""{_SCORED},
t AS (SELECT unnest([0.02::DOUBLE, 0.031::DOUBLE, 0.05::DOUBLE]) AS threshold)
SELECT s.run_id, t.threshold, count(*) FILTER (WHERE s.score > t.threshold) AS contacted,
       sum(CASE WHEN s.score > t.threshold THEN
                CASE WHEN s.clase_ternaria = 'BAJA+2' THEN 48750 ELSE -1250 END ELSE 0 END)::BIGINT AS gain
FROM scored s, t GROUP BY ALL"""

ROC_CURVE_SQL = f"""{_SCORED},
tot AS (SELECT run_id, sum(reality) AS p, count(*) - sum(reality) AS n FROM scored GROUP BY run_id),
cut AS (SELECT DISTINCT run_id, score AS cutoff FROM scored)
SELECT c.run_id, c.cutoff,
       (SELECT count(*) FROM scored s WHERE s.run_id = c.run_id AND s.score >= c.cutoff AND s.reality = 1)
         / nullif(t.p, 0) AS tpr,
       (SELECT count(*) FROM scored s WHERE s.run_id = c.run_id AND s.score >= c.cutoff AND s.reality = 0)
         / nullif(t.n, 0) AS fpr
FROM cut c JOIN tot t USING (run_id)
UNION ALL
SELECT run_id, 'infinity'::DOUBLE, CASE WHEN p > 0 THEN 0.0 END, CASE WHEN n > 0 THEN 0.0 END FROM tot"""

ROC_AUC_SQL = f"""{_SCORED},
pos AS (SELECT run_id, score FROM scored WHERE reality = 1),
neg AS (SELECT run_id, score FROM scored WHERE reality = 0),
tot AS (SELECT run_id, count(*) FILTER (WHERE reality = 1) AS positives,
               count(*) FILTER (WHERE reality = 0) AS negatives FROM scored GROUP BY run_id),
wins AS (SELECT p.run_id, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
         FROM pos p JOIN neg n USING (run_id) GROUP BY p.run_id)
SELECT t.run_id, CASE WHEN t.positives > 0 AND t.negatives > 0 THEN w.w / (t.positives * t.negatives) END AS auc,
       t.positives, t.negatives
FROM tot t LEFT JOIN wins w USING (run_id)"""

YOUDEN_THRESHOLD_SQL = f"""{_SCORED},
cut AS (SELECT DISTINCT run_id, score AS cutoff FROM scored),
cells AS (
  SELECT c.run_id, c.cutoff,
         count(*) FILTER (WHERE s.score >= c.cutoff AND s.reality = 1) AS tp,
         count(*) FILTER (WHERE s.score >= c.cutoff AND s.reality = 0) AS fp,
         count(*) FILTER (WHERE s.score < c.cutoff AND s.reality = 0) AS tn,
         count(*) FILTER (WHERE s.score < c.cutoff AND s.reality = 1) AS fn
  FROM cut c JOIN scored s USING (run_id) GROUP BY ALL
)
SELECT run_id, cutoff, tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       tp, fp, tn, fn
FROM cells
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY coalesce(tp / nullif(tp + fn, 0), 0)
                           + coalesce(tn / nullif(tn + fp, 0), 0) DESC, cutoff) = 1"""

MAX_AUC_THRESHOLD_SQL = f"""{_SWEEP},
a AS (SELECT run_id, threshold, (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc FROM sweep),
top AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY coalesce(auc, -1) DESC,
                                                                         threshold) = 1)
SELECT b.run_id, CASE WHEN coalesce(b.auc, 0) <= 0.5 THEN 0.5 ELSE b.threshold END AS threshold,
       CASE WHEN coalesce(b.auc, 0) <= 0.5 THEN h.auc ELSE b.auc END AS auc
FROM top b LEFT JOIN (SELECT run_id, auc FROM a WHERE threshold = 0.5) h USING (run_id)"""

MIN_FN_THRESHOLD_SQL = f"""{_SWEEP}
SELECT run_id, threshold, fn, row_number() OVER (PARTITION BY run_id ORDER BY fn, threshold) = 1 AS chosen
FROM sweep"""

OUTCOME_TAGS_SQL = f"""{_SCORED}
SELECT run_id, numero_de_cliente, foto_mes, CASE WHEN score > 0.031::DOUBLE THEN 1 ELSE 0 END AS pred,
       reality AS "true",
       CASE WHEN score > 0.031::DOUBLE THEN CASE WHEN reality = 1 THEN 'TP' ELSE 'FP' END
            ELSE CASE WHEN reality = 0 THEN 'TN' ELSE 'FN' END END AS result_type
FROM scored"""

OVERFIT_REPORT_SQL = f"""{_SCORED},
c AS (
  SELECT foto_mes,
         count(*) FILTER (WHERE score > 0.031::DOUBLE AND reality = 1) AS tp,
         count(*) FILTER (WHERE score > 0.031::DOUBLE AND reality = 0) AS fp,
         count(*) FILTER (WHERE score <= 0.031::DOUBLE AND reality = 0) AS tn,
         count(*) FILTER (WHERE score <= 0.031::DOUBLE AND reality = 1) AS fn
  FROM scored WHERE foto_mes IN (202007, 202009) GROUP BY foto_mes
),
m AS (
  SELECT foto_mes, tp, fp, tn, fn, 5.0 * tp / nullif(5.0 * tp + 4.0 * fn + fp, 0) AS f2,
         (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc, (48750 * tp - 1250 * fp)::DOUBLE AS gain
  FROM c
)
SELECT t.f2 AS train_f2_score, v.f2 AS val_f2_score, abs(t.f2 - v.f2) AS f2_score_diff,
       t.auc AS train_auc, v.auc AS val_auc, abs(t.auc - v.auc) AS auc_diff,
       t.gain AS train_gain, v.gain AS val_gain, abs(t.gain - v.gain) AS gain_diff,
       v.tp AS val_tp, v.fp AS val_fp, v.tn AS val_tn, v.fn AS val_fn
FROM (SELECT * FROM m WHERE foto_mes = 202007) t, (SELECT * FROM m WHERE foto_mes = 202009) v"""
