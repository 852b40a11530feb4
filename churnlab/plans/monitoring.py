"""Watching models and deliveries: scores beside the data they were made from, runs against each other, calibrated
probabilities, and months in which a column arrived broken."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.metrics import CONTACT_THRESHOLD, FALSE_ALARM_COST, HIT_PROFIT
from churnlab.operators.ranking import quantile_bucket
from churnlab.plans.evaluation import load_scored, load_scored_once
from churnlab.session import job_folder, materialize
from churnlab.sources.scores import RUN_KEY, SCORED_ROWS_SQL
from churnlab.sources.snapshot import CURRENT_ROWS_SQL, FEATURE_COLUMNS, KEY, latest_per_key, nan_sql
from churnlab.sources.tables import read_table

SHOWN = ["loaded_at", "mcuentas_saldo", "mpasivos_margen"]
SURE = 1.96  # standard errors beyond which two runs really differ
TASK_ROWS = 50_000  # snapshot rows whose values one task counts


def scores_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved score with the snapshot row as it was known when the run scored, and whether that row has been restated since.

    All snapshot columns as known then (``known_*``) are written as one table, from which a model can be audited or trained again
    without knowledge of the future; a few of them are returned. Versions loaded after the scoring only reach ``current_*``.
    """
    scores = read_table(spark, data_dir, "model_scores").where("numero_de_cliente > 0")
    runs = scores.groupBy(*RUN_KEY).agg(F.min("scored_at").alias("scored_at"), F.max(F.when(~F.isnan("score"), F.col("score"))).alias("score"))
    versions = latest_per_key(read_table(spark, data_dir, "monthly_snapshot").where("numero_de_cliente > 0"), [*KEY, "loaded_at"])
    times = versions.groupBy(*KEY).agg(F.collect_set("loaded_at").alias("times"))
    placed = runs.join(times, KEY, "left").select(
        *RUN_KEY, "scored_at", "score", F.array_max(F.filter("times", lambda t: t <= F.col("scored_at"))).alias("known_loaded_at"),
        F.array_max("times").alias("current_loaded_at"))
    status = F.when(F.col("current_loaded_at").isNull(), "missing").when(F.col("known_loaded_at").isNull(), "late").when(
        F.col("current_loaded_at") > F.col("known_loaded_at"), "restated").otherwise("unchanged")

    def version(prefix: str, columns: list[str]) -> DataFrame:
        return versions.select(*KEY, *[F.col(c).alias(f"{prefix}_{c}") for c in columns])

    joined = placed.withColumn("status", status).join(
        version("known", [c for c in versions.columns if c not in KEY]), [*KEY, "known_loaded_at"], "left").join(
        version("current", SHOWN), [*KEY, "current_loaded_at"], "left")
    path = job_folder(spark, "scores_as_known")
    joined.write.parquet(path)
    return spark.read.schema(joined.schema).parquet(path).select(
        *RUN_KEY, "scored_at", "score", "status", *[f"{when}_{c}" for when in ("known", "current") for c in SHOWN])


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two runs with scored customers in common, what each would have earned on these, and which is really better.

    Customers on whom all runs decide and earn the same are counted together first, so the pairs of runs are made once for
    each pattern of earnings and not for each customer.
    """
    earning = F.when(F.col("score") > CONTACT_THRESHOLD, F.when(F.col("reality") == 1, HIT_PROFIT).otherwise(-FALSE_ALARM_COST)).otherwise(0).cast("long")
    earned = load_scored(spark, data_dir).select(*KEY, F.struct("run_id", earning.alias("earning")).alias("run"))
    patterns = earned.groupBy(*KEY).agg(F.sort_array(F.collect_list("run")).alias("runs")).groupBy("runs").agg(F.count("*").alias("n"))
    pairs = patterns.select("n", "runs", F.explode("runs").alias("a")).select("n", "a", F.explode("runs").alias("b")).where("a.run_id < b.run_id")
    gap = F.col("a.earning") - F.col("b.earning")
    sums = pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        F.sum("n").alias("compared"), F.sum(F.col("n") * F.col("a.earning")).alias("gain_a"), F.sum(F.col("n") * F.col("b.earning")).alias("gain_b"),
        F.sum(F.col("n") * gap).alias("gaps"), F.sum((F.col("n") * gap * gap).cast("decimal(28)")).alias("squares"))
    # The square root of n times the sample deviation, from whole numbers, so that equal runs give exactly 0.
    gaps = F.col("gaps").cast("decimal(19)")
    spread = F.col("compared").cast("decimal(12)") * F.col("squares").cast("decimal(25)") - gaps * gaps
    error = F.when(F.col("compared") > 1, F.sqrt(spread.cast("double") / (F.col("compared") - 1)))
    better = F.when(F.abs(F.col("gain_a") - F.col("gain_b")) > SURE * F.col("std_error"),
                    F.when(F.col("gain_a") > F.col("gain_b"), F.col("run_a")).otherwise(F.col("run_b")))
    return sums.withColumn("std_error", error).select("run_a", "run_b", "compared", "gain_a", "gain_b", "std_error", better.alias("better"))


def pooled(customers: list[int], churners: list[int]) -> list[int]:
    """The first position of each position's block, after joining neighbours until the churners' share rises from block to block."""
    blocks: list[list[int]] = []  # first position, customers, churners
    for i, (n, k) in enumerate(zip(customers, churners, strict=True)):
        blocks.append([i, n, k])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            _, n, k = blocks.pop()
            blocks[-1][1] += n
            blocks[-1][2] += k
    ends = [b[0] for b in blocks[1:]] + [len(customers)]
    return [b[0] for b, end in zip(blocks, ends, strict=True) for _ in range(b[0], end)]


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn probability behind every score of every run: the rising function of the score with the least squared error.

    Scores are pooled within ranges first and the blocks that remain within the run afterwards, which gives the same function. Their
    churn shares are different fractions in rising order, so n customers leave no more than about n^(2/3) blocks for one task.
    """
    counts = load_scored_once(spark, data_dir).groupBy("run_id", "score").agg(
        F.count("*").alias("customers"), F.sum("reality").cast("long").alias("churners"))

    def pool(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("score", ignore_index=True)
        first = pooled(pdf["customers"].tolist(), pdf["churners"].tolist())
        return pdf.assign(block=pdf["score"].to_numpy()[first])

    schema = "run_id string, score double, customers long, churners long"
    ranged = quantile_bucket(materialize(counts), ["run_id"], "score")
    local = materialize(ranged.groupBy("run_id", "_bucket").applyInPandas(lambda pdf: pool(pdf.drop(columns="_bucket")), f"{schema}, block double"))
    blocks = local.groupBy("run_id", F.col("block").alias("score")).agg(F.sum("customers").alias("customers"), F.sum("churners").alias("churners"))
    final = materialize(blocks.groupBy("run_id").applyInPandas(pool, f"{schema}, block double"))
    shares = final.groupBy("run_id", "block").agg((F.sum("churners") / F.sum("customers")).alias("calibrated"))
    found = final.select("run_id", F.col("score").alias("part"), "block").join(shares, ["run_id", "block"]).drop("block")
    return local.withColumnRenamed("block", "part").join(found, ["run_id", "part"]).select("run_id", "score", "customers", "churners", "calibrated")


def month_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric column in every month as delivered, and whether it arrived broken: with one value or none at all in this month,
    though it varies in another. Values are counted once per month and column before anything else is computed, by tasks of about
    ``TASK_ROWS`` rows each, so that a task needs no more memory for a larger snapshot."""
    delivered = read_table(spark, data_dir, "monthly_snapshot").where("numero_de_cliente > 0")
    rows = delivered.repartition(math.ceil(delivered.count() / TASK_ROWS) or 1, *KEY).distinct()
    columns = [c for c, kind in rows.dtypes if kind in ("int", "double") and c not in KEY]
    value = [F.when(~F.isnan(F.col(c).cast("double")) & (F.abs(F.col(c).cast("double")) < float("inf")), F.col(c).cast("double") + 0.0).alias(c) for c in columns]
    counts = rows.select("foto_mes", *value).unpivot("foto_mes", columns, "column", "value").groupBy("foto_mes", "column", "value").agg(F.count("*").alias("n"))
    known = F.col("value").isNotNull()
    report = materialize(counts.groupBy("foto_mes", "column").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.when(F.col("value") == 0, F.col("n"))), F.lit(0)).alias("zeros"), F.count("value").alias("distinct_values"),
        (F.sum(F.col("value") * F.col("n")) / F.sum(F.when(known, F.col("n")))).alias("mean"), F.min("value").alias("minimum"), F.max("value").alias("maximum")))
    varied = report.groupBy("column").agg(F.max("distinct_values").alias("most"))
    return report.join(varied, "column").select(
        "foto_mes", "column", "rows", "missing", "zeros", "distinct_values", "mean", "minimum", "maximum",
        ((F.col("distinct_values") <= 1) & (F.col("most") > 1)).alias("broken"))


# Reference SQL (DuckDB dialect).
SCORES_AS_KNOWN_SQL = f"""
WITH s AS (SELECT run_id, numero_de_cliente, foto_mes, min(scored_at) AS scored_at, max(score) FILTER (WHERE NOT {nan_sql('score')}) AS score
           FROM model_scores WHERE numero_de_cliente > 0 GROUP BY ALL),
v AS (SELECT numero_de_cliente, foto_mes, loaded_at, mcuentas_saldo, mpasivos_margen FROM monthly_snapshot
      QUALIFY row_number() OVER (PARTITION BY numero_de_cliente, foto_mes, loaded_at ORDER BY source_file DESC) = 1),
k AS (SELECT s.*, v.loaded_at, v.mcuentas_saldo, v.mpasivos_margen FROM s ASOF LEFT JOIN v
      ON s.numero_de_cliente = v.numero_de_cliente AND s.foto_mes = v.foto_mes AND s.scored_at >= v.loaded_at),
c AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY loaded_at DESC) = 1)
SELECT k.run_id, k.numero_de_cliente, k.foto_mes, k.scored_at, k.score,
       CASE WHEN c.loaded_at IS NULL THEN 'missing' WHEN k.loaded_at IS NULL THEN 'late' WHEN c.loaded_at > k.loaded_at THEN 'restated' ELSE 'unchanged' END AS status,
       k.loaded_at AS known_loaded_at, k.mcuentas_saldo AS known_mcuentas_saldo, k.mpasivos_margen AS known_mpasivos_margen,
       c.loaded_at AS current_loaded_at, c.mcuentas_saldo AS current_mcuentas_saldo, c.mpasivos_margen AS current_mpasivos_margen
FROM k LEFT JOIN c USING (numero_de_cliente, foto_mes)"""

RUN_COMPARISON_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {SCORED_ROWS_SQL},
e AS (SELECT run_id, numero_de_cliente, foto_mes, CASE WHEN score <= 0.031 THEN 0 WHEN reality = 1 THEN 48750 ELSE -1250 END AS earned FROM scored),
p AS (SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS compared, sum(a.earned)::BIGINT AS gain_a, sum(b.earned)::BIGINT AS gain_b,
             sqrt(count(*)) * stddev_samp(a.earned - b.earned) AS std_error
      FROM e a JOIN e b ON a.numero_de_cliente = b.numero_de_cliente AND a.foto_mes = b.foto_mes AND a.run_id < b.run_id GROUP BY ALL)
SELECT *, CASE WHEN abs(gain_a - gain_b) > 1.96 * std_error THEN CASE WHEN gain_a > gain_b THEN run_a ELSE run_b END END AS better FROM p"""

MONTH_QUALITY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM monthly_snapshot WHERE numero_de_cliente > 0),
v AS (""" + " UNION ALL ".join(
    f"SELECT foto_mes, '{c}' AS \"column\", CASE WHEN NOT {nan_sql(c)} AND NOT isinf({c}::DOUBLE) THEN {c}::DOUBLE END AS v FROM r" for c in FEATURE_COLUMNS) + """),
m AS (SELECT foto_mes, "column", count(*) AS rows, count(*) - count(v) AS missing, count(*) FILTER (WHERE v = 0) AS zeros,
             count(DISTINCT v + 0.0) AS distinct_values, avg(v) AS mean, min(v) AS minimum, max(v) AS maximum FROM v GROUP BY ALL)
SELECT *, distinct_values <= 1 AND max(distinct_values) OVER (PARTITION BY "column") > 1 AS broken FROM m"""
