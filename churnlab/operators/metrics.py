"""Evaluation of scored rows: confusion cells, F-beta, campaign profit, threshold sweeps, ROC and AUC.

Every function takes a scored table and grouping columns (a run, a fold, a parameter setting), so all groups are
evaluated in one aggregation. Threshold sweeps score once: each row is reduced to the index of the highest grid
threshold it clears, counted per group, and the grid is accumulated from those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.operators.ranking import prefix_sums

# Campaign payoffs: profit of contacting a customer who would churn, cost of contacting one who would not.
HIT_PROFIT = 48750
FALSE_ALARM_COST = 1250
# Default contact threshold on the churn probability.
CONTACT_THRESHOLD = 0.031


def predict(score: Column, threshold: float, inclusive: bool = False) -> Column:
    """0/1 decision: ``score > threshold`` (``>=`` when inclusive); NULL or NaN scores give NULL."""
    hit = score >= F.lit(float(threshold)) if inclusive else score > F.lit(float(threshold))
    return F.when(score.isNull() | F.isnan(score), F.lit(None).cast("int")).otherwise(hit.cast("int"))


def confusion_aggs(pred: str = "pred", actual: str = "reality") -> list[Column]:
    """tp, fp, tn, fn counted by value, so a single predicted class still yields all four cells."""
    p, a = F.col(pred), F.col(actual)
    return [F.count_if((p == 1) & (a == 1)).alias("tp"), F.count_if((p == 1) & (a == 0)).alias("fp"),
            F.count_if((p == 0) & (a == 0)).alias("tn"), F.count_if((p == 0) & (a == 1)).alias("fn")]


def confusion_counts(df: DataFrame, by: list[str], pred: str = "pred", actual: str = "reality") -> DataFrame:
    return df.groupBy(*by).agg(*confusion_aggs(pred, actual))


def fbeta_expr(beta: float = 2.0, tp: str = "tp", fp: str = "fp", fn: str = "fn") -> Column:
    """(1 + b^2) tp / ((1 + b^2) tp + b^2 fn + fp); NULL when the denominator is 0."""
    b2 = float(beta) ** 2
    num = F.lit(1.0 + b2) * F.col(tp)
    return F.try_divide(num, num + F.lit(b2) * F.col(fn) + F.col(fp))


def gain_expr(tp: str = "tp", fp: str = "fp", hit: int = HIT_PROFIT, cost: int = FALSE_ALARM_COST) -> Column:
    return (F.lit(hit) * F.col(tp) - F.lit(cost) * F.col(fp)).cast("long")


def hard_auc_expr(tp: str = "tp", fp: str = "fp", tn: str = "tn", fn: str = "fn") -> Column:
    """AUC of 0/1 predictions: the mean of sensitivity and specificity."""
    tpr = F.try_divide(F.col(tp).cast("double"), F.col(tp) + F.col(fn))
    tnr = F.try_divide(F.col(tn).cast("double"), F.col(tn) + F.col(fp))
    return (tpr + tnr) / F.lit(2.0)


def grid_index(score: Column, steps: int = 100, inclusive: bool = False) -> Column:
    """Number of grid thresholds k / steps (k = 1 .. steps - 1) that ``score`` clears.

    Computed from ``ceil(score * steps)`` and corrected by comparing against the exact double thresholds, so a
    score equal to a threshold is classified exactly as ``score > k / steps`` would classify it.
    """
    s = F.lit(float(steps))
    c = F.ceil(score * s).cast("int") - 1 if not inclusive else F.floor(score * s).cast("int")
    up = (c + 1).cast("double") / s
    at = c.cast("double") / s
    if inclusive:
        c = F.when(up <= score, c + 1).when(at > score, c - 1).otherwise(c)
    else:
        c = F.when(up < score, c + 1).when(at >= score, c - 1).otherwise(c)
    return F.greatest(F.lit(0), F.least(F.lit(steps - 1), c))


def threshold_sweep(df: DataFrame, by: list[str], score: str = "score", actual: str = "reality",
                    steps: int = 100, inclusive: bool = False) -> DataFrame:
    """Confusion cells at every threshold k / steps, k = 1 .. steps - 1, per group, from one scoring pass.

    Rows are counted per (group, grid index, class); a dense grid per group is accumulated from the top down.
    The work after the first aggregation is bounded by groups x steps.
    """
    counts = (df.withColumn("_k", grid_index(F.col(score), steps, inclusive))
              .groupBy(*by, "_k")
              .agg(F.count_if(F.col(actual) == 1).alias("_pos"), F.count_if(F.col(actual) == 0).alias("_neg")))
    # One row per group holding at most ``steps`` counts, expanded to the dense grid: the counts are read once.
    per_group = counts.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("_k", F.struct("_pos", "_neg")))).alias("_m"))
    grid = per_group.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
    dense = grid.select(*by, "_k", F.coalesce(F.col("_m")[F.col("_k")]["_pos"], F.lit(0)).alias("_pos"),
                        F.coalesce(F.col("_m")[F.col("_k")]["_neg"], F.lit(0)).alias("_neg"))
    down = Window.partitionBy(*by).orderBy(F.col("_k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*by)
    swept = dense.select(
        *by, "_k",
        F.sum("_pos").over(down).alias("tp"), F.sum("_neg").over(down).alias("fp"),
        F.sum("_pos").over(whole).alias("_p"), F.sum("_neg").over(whole).alias("_n"))
    return (swept.where(F.col("_k") >= 1)
            .select(*by, (F.col("_k").cast("double") / F.lit(float(steps))).alias("threshold"),
                    F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
                    (F.col("_n") - F.col("fp")).cast("long").alias("tn"),
                    (F.col("_p") - F.col("tp")).cast("long").alias("fn")))


def flag_first_best(df: DataFrame, by: list[str], metric: Column, order: str = "threshold",
                    name: str = "best", highest: bool = True) -> DataFrame:
    """Flag the single row per group with the best ``metric``, the lowest ``order`` on ties."""
    m = metric.desc() if highest else metric.asc()
    w = Window.partitionBy(*by).orderBy(m, F.col(order).asc())
    return df.withColumn(name, F.row_number().over(w) == 1)


def roc_points(df: DataFrame, by: list[str], score: str = "score", actual: str = "reality") -> DataFrame:
    """TPR and FPR at every distinct score cut-off (predict positive when score >= cut-off), plus +infinity."""
    counts = (df.groupBy(*by, score)
              .agg(F.count_if(F.col(actual) == 1).alias("_pos"), F.count_if(F.col(actual) == 0).alias("_neg")))
    cum = prefix_sums(counts, by, score, {"_pos": "_cpos", "_neg": "_cneg"}, descending=True)
    totals = counts.groupBy(*by).agg(F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    points = cum.join(totals, by, "left").select(
        *by, F.col(score).cast("double").alias("cutoff"),
        F.try_divide(F.col("_cpos").cast("double"), F.col("_p")).alias("tpr"),
        F.try_divide(F.col("_cneg").cast("double"), F.col("_n")).alias("fpr"))
    top = totals.select(*by, F.lit(float("inf")).alias("cutoff"),
                        F.when(F.col("_p") > 0, F.lit(0.0)).alias("tpr"),
                        F.when(F.col("_n") > 0, F.lit(0.0)).alias("fpr"))
    return points.unionByName(top)


def roc_auc(df: DataFrame, by: list[str], score: str = "score", actual: str = "reality") -> DataFrame:
    """Exact AUC: P(random positive outscores random negative), ties counting one half (Mann-Whitney).

    For each distinct score, positives there beat all negatives strictly below and tie with negatives at it.
    """
    counts = (df.groupBy(*by, score)
              .agg(F.count_if(F.col(actual) == 1).alias("_pos"), F.count_if(F.col(actual) == 0).alias("_neg")))
    below = prefix_sums(counts, by, score, {"_neg": "_neg_below"}, inclusive=False)
    pairs = F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / F.lit(2.0))
    agg = below.groupBy(*by).agg(F.sum(pairs).alias("_wins"), F.sum("_pos").cast("long").alias("positives"),
                                 F.sum("_neg").cast("long").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*by, auc.alias("auc"), "positives", "negatives")


def youden_cutoffs(df: DataFrame, by: list[str], score: str = "score", actual: str = "reality") -> DataFrame:
    """Per group, the distinct-score cut-off (predict score >= c) maximising sensitivity + specificity."""
    counts = (df.groupBy(*by, score)
              .agg(F.count_if(F.col(actual) == 1).alias("_pos"), F.count_if(F.col(actual) == 0).alias("_neg")))
    cum = prefix_sums(counts, by, score, {"_pos": "tp", "_neg": "fp"}, descending=True)
    totals = counts.groupBy(*by).agg(F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    cells = cum.join(totals, by, "left").select(
        *by, F.col(score).alias("cutoff"), F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
        (F.col("_n") - F.col("fp")).cast("long").alias("tn"), (F.col("_p") - F.col("tp")).cast("long").alias("fn"))
    cells = cells.withColumn("sensitivity", F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")))
    cells = cells.withColumn("specificity", F.try_divide(F.col("tn").cast("double"), F.col("tn") + F.col("fp")))
    youden = F.coalesce(F.col("sensitivity"), F.lit(0.0)) + F.coalesce(F.col("specificity"), F.lit(0.0))
    best = flag_first_best(cells, by, youden, order="cutoff", name="_best")
    return best.where("_best").select(*by, "cutoff", "sensitivity", "specificity", "tp", "fp", "tn", "fn")


def split_metrics(df: DataFrame, by: list[str], split: str, train_value, val_value, beta: float = 2.0,
                  pred: str = "pred", actual: str = "reality") -> DataFrame:
    """The 13-value overfitting report: F-beta, hard AUC and gain on both parts, absolute gaps, validation cells.

    One conditional aggregation over the split column.
    """
    p, a, s = F.col(pred), F.col(actual), F.col(split)
    cells = []
    for tag, value in (("train", train_value), ("val", val_value)):
        on = s == F.lit(value)
        cells += [F.count_if(on & (p == 1) & (a == 1)).alias(f"{tag}_tp"),
                  F.count_if(on & (p == 1) & (a == 0)).alias(f"{tag}_fp"),
                  F.count_if(on & (p == 0) & (a == 0)).alias(f"{tag}_tn"),
                  F.count_if(on & (p == 0) & (a == 1)).alias(f"{tag}_fn")]
    agg = df.groupBy(*by).agg(*cells)
    out = agg
    for tag in ("train", "val"):
        out = out.withColumn(f"{tag}_f2_score", fbeta_expr(beta, f"{tag}_tp", f"{tag}_fp", f"{tag}_fn"))
        out = out.withColumn(f"{tag}_auc", hard_auc_expr(f"{tag}_tp", f"{tag}_fp", f"{tag}_tn", f"{tag}_fn"))
        out = out.withColumn(f"{tag}_gain", gain_expr(f"{tag}_tp", f"{tag}_fp").cast("double"))
    for m in ("f2_score", "auc", "gain"):
        out = out.withColumn(f"{m}_diff", F.abs(F.col(f"train_{m}") - F.col(f"val_{m}")))
    return out.select(*by, "train_f2_score", "val_f2_score", "f2_score_diff", "train_auc", "val_auc", "auc_diff",
                      "train_gain", "val_gain", "gain_diff", "val_tp", "val_fp", "val_tn", "val_fn")
