"""Churn model jobs: trees, boosted trees, hold-out and cross-validated evaluation, importances, leaf features,
the contact list, adversarial drift models, grid search and tuning trials.

Training uses the labelled current rows of the training month; scoring uses the current rows of the newest month.
"""

from __future__ import annotations

import json
import math
import os

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.operators import boosting as B
from churnlab.operators import metrics as MT
from churnlab.operators import models as MD
from churnlab.operators.ranking import hash_order, rank_by_hash
from churnlab.plans.preparation import random_split, stratified_folds
from churnlab.plans.trials import METRICS, PARAMS, best_complete_trial, mean_fold_metrics, median_band
from churnlab.session import job_folder, log_folder, materialize
from churnlab.sources.csv import write_csv
from churnlab.sources.snapshot import CHURN_LATER, KEY, LABEL, load_current, month, with_target
from churnlab.sources.tables import read_table, table_path

TRAIN_MONTH = 202009
SCORE_MONTH = 202011
REFIT_THRESHOLD = 0.031
TREE_THRESHOLD = 0.025


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_current(spark, table_path(data_dir, "monthly_snapshot"))


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_target(month(_current(spark, data_dir), TRAIN_MONTH)).where(F.col("target").isNotNull())


def _labelled_vectors(spark: SparkSession, data_dir: str, extra: list[str] = ()) -> tuple[DataFrame, list[str]]:
    train = _train(spark, data_dir)
    feats = MD.model_features(train)
    # Checkpointed once: every fit and evaluation reuses the vectors instead of re-running the snapshot plan.
    return materialize(MD.assemble(train, feats, [*KEY, "target", LABEL, *extra])), feats


def _write_json(spark: SparkSession, path: str, record: dict) -> None:
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "record string").coalesce(1) \
        .write.mode("append").text(path)


def decision_tree(spark: SparkSession, data_dir: str, threshold: float = TREE_THRESHOLD, seed: int = 1) -> DataFrame:
    """Three-class tree (depth 8) on the training month; contacts scoring-month rows with P(BAJA+2) > 0.025."""
    train = with_target(month(_current(spark, data_dir), TRAIN_MONTH)).where(F.col(LABEL).isNotNull())
    feats = MD.model_features(train)
    vec = MD.assemble(train, feats, [*KEY, LABEL])
    indexer = StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="alphabetAsc").fit(vec)
    model = DecisionTreeClassifier(maxDepth=8, minInstancesPerNode=1, seed=seed).fit(indexer.transform(vec))
    late = indexer.labels.index(CHURN_LATER)
    score = MD.assemble(month(_current(spark, data_dir), SCORE_MONTH), feats, ["numero_de_cliente"])
    p = vector_to_array(F.col("probability"))[late]
    return model.transform(score).select("numero_de_cliente", p.alias("p_baja2"),
                                         (p > F.lit(threshold)).cast("int").alias("Predicted"))


def _score_month(spark: SparkSession, data_dir: str, feats: list[str]) -> DataFrame:
    return MD.assemble(month(_current(spark, data_dir), SCORE_MONTH), feats, ["numero_de_cliente"])


def boosted_trees(spark: SparkSession, data_dir: str, threshold: float = TREE_THRESHOLD) -> DataFrame:
    """Boosted trees (depth 5, rate 1, 10 rounds) on the training month, scoring the newest month."""
    vec, feats = _labelled_vectors(spark, data_dir)
    model = MD.gbt(10, 5, 1.0).fit(vec)
    scored = model.transform(_score_month(spark, data_dir, feats))
    prob = MD.positive_probability()
    return scored.select("numero_de_cliente", prob.alias("probability"),
                         (prob > F.lit(threshold)).cast("int").alias("pred"))


def leaf_features(spark: SparkSession, data_dir: str, trees: int = 10, depth: int = 10) -> DataFrame:
    """Ten boosted trees fitted on the training month give both months one leaf-index feature per tree."""
    vec, feats = _labelled_vectors(spark, data_dir)
    model = MD.gbt(trees, depth, 1.0).fit(vec).setLeafCol("leaves")
    both = _current(spark, data_dir).where(F.col("foto_mes").isin(TRAIN_MONTH, SCORE_MONTH))
    rows = MD.assemble(both, feats, KEY)
    leaves = vector_to_array(F.col("leaves"))
    return model.transform(rows).select(*KEY, *[leaves[i].cast("int").alias(f"leaf_{i + 1:02d}")
                                                for i in range(trees)])


def holdout_evaluate(spark: SparkSession, data_dir: str, threshold: float = TREE_THRESHOLD) -> DataFrame:
    """Fit on a seeded random 70% of the training month; F2, hard AUC and gain on both parts and their gaps."""
    vec, _ = _labelled_vectors(spark, data_dir)
    split = random_split(vec, 0.7, 17)
    model = MD.gbt(10, 2, 0.3).fit(split.where(F.col("split") == "train"))
    scored = model.transform(split).withColumn("pred", (MD.positive_probability() > F.lit(threshold)).cast("int"))
    scored = scored.withColumn("reality", F.col("target")).withColumn("_g", F.lit(1))
    return MT.split_metrics(scored, ["_g"], "split", "train", "test").drop("_g")


def cv_learning_curve(spark: SparkSession, data_dir: str, k: int = 10, rounds: int = 20) -> DataFrame:
    """Per iteration, mean and sample deviation over folds of training and validation log-loss."""
    vec, _ = _labelled_vectors(spark, data_dir)
    folded = materialize(stratified_folds(vec, k, 1))

    def run(f):
        def job():
            tr, va = folded.where(F.col("fold") != f), folded.where(F.col("fold") == f)
            m = MD.gbt(rounds, 3, 0.3).fit(tr)
            # MLlib reports twice the usual log-loss (labels coded -1/+1); halve it.
            return [x / 2 for x in m.evaluateEachIteration(tr)], [x / 2 for x in m.evaluateEachIteration(va)]
        return job

    curves = MD.fit_all([run(f) for f in range(1, k + 1)])
    rows = [(f, i + 1, tr[i], va[i]) for f, (tr, va) in enumerate(curves, start=1) for i in range(rounds)]
    df = spark.createDataFrame(rows, "fold int, iteration int, train double, val double")
    agg = df.groupBy("iteration").agg(F.avg("train").alias("train_mean"), F.stddev_samp("train").alias("train_sd"),
                                      F.avg("val").alias("val_mean"), F.stddev_samp("val").alias("val_sd"))
    w = Window.orderBy("val_mean", "iteration")
    return agg.withColumn("best", F.row_number().over(w) == 1).orderBy("iteration")


def boosted_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised importances of a depth-5, 20-round boosted model; rank 1 is the most important."""
    vec, feats = _labelled_vectors(spark, data_dir)
    model = MD.gbt(20, 5, 0.1).fit(vec)
    rows = [(f, v) for f, v in MD.importance_table(model, feats) if v > 0]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.withColumn("rank", F.rank().over(Window.orderBy(F.col("importance").desc())).cast("int"))


def forest_importance(spark: SparkSession, data_dir: str, seed: int = 3, top: int = 10) -> DataFrame:
    """Random forest (100 trees) permutation importance on 30% held-out rows, with impurity importance.

    Each feature is permuted across held-out rows by a seeded rank join; all permuted copies are scored in one
    pass, so the work is held-out rows x features.
    """
    train = _train(spark, data_dir)
    feats = MD.model_features(train)
    split = random_split(train.select(*KEY, "target", *[MD.filled(c) for c in feats]), 0.7, seed)
    model = RandomForestClassifier(labelCol="target", numTrees=100, seed=seed).fit(
        MD.assemble(split.where(F.col("split") == "train"), feats, ["target"]))
    held = split.where(F.col("split") == "test").drop("split")
    base_acc = model.transform(MD.assemble(held, feats, ["target"])).select(
        F.avg((F.col("prediction") == F.col("target")).cast("double"))).first()[0]
    ranked = rank_by_hash(held, [], hash_order(seed, *KEY), name="_i")
    long = ranked.select("_i", F.explode(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).alias("v"))
                                                   for c in feats])).alias("_x")).select("_i", "_x.f", "_x.v")
    perm = rank_by_hash(long.select("_i", "f"), ["f"], F.md5(F.concat_ws("|", F.lit(str(seed + 1)), F.col("f"),
                                                                    F.col("_i").cast("string"))), name="_j")
    moved = perm.join(long.withColumnRenamed("_i", "_j").withColumnRenamed("v", "_pv"), ["f", "_j"])
    copies = ranked.join(moved.select("_i", F.col("f").alias("_perm"), "_pv"), "_i")
    swapped = copies.select("target", "_perm", *[F.when(F.col("_perm") == c, F.col("_pv")).otherwise(F.col(c)).alias(c)
                                                 for c in feats])
    acc = model.transform(MD.assemble(swapped, feats, ["target", "_perm"])).groupBy("_perm").agg(
        F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("_acc"))
    gini = spark.createDataFrame(MD.importance_table(model, feats), "_perm string, gini double")
    out = acc.join(gini, "_perm").select(F.col("_perm").alias("feature"),
                                         (F.lit(base_acc) - F.col("_acc")).alias("accuracy_decrease"), "gini")
    w = Window.orderBy(F.col("accuracy_decrease").desc(), F.col("gini").desc(), "feature")
    return out.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)


def churn_contact_list(spark: SparkSession, data_dir: str, threshold: float = REFIT_THRESHOLD,
                       output: str | None = None, rounds: int = 50, depth: int = 3, rate: float = 0.1) -> DataFrame:
    """Train on the training month, score the newest month and write the contact list (headed CSV) with a run
    record of the parameters and positive counts on both months."""
    vec, feats = _labelled_vectors(spark, data_dir)
    model = MD.gbt(rounds, depth, rate, seed=1).fit(vec)
    prob = MD.positive_probability()
    scored = model.transform(_score_month(spark, data_dir, feats)).select(
        "numero_de_cliente", (prob > F.lit(threshold)).cast("int").alias("Predicted"))
    root = output or job_folder(spark, "churn_contact_list")
    write_csv(scored, os.path.join(root, "contact_list"))
    train_pos = model.transform(vec).where(prob > F.lit(threshold)).count()
    contacts = spark.read.schema("numero_de_cliente long, Predicted int").option("header", True).csv(
        os.path.join(root, "contact_list"))
    _write_json(spark, os.path.join(root, "run_log"), {
        "model": "boosted_trees", "rounds": rounds, "max_depth": depth, "learning_rate": rate, "seed": 1,
        "threshold": threshold, "train_positives": train_pos,
        "test_positives": contacts.where("Predicted = 1").count()})
    return contacts


FEATURES_AT_ONCE = 5  # left-out features whose models grow side by side


def _folded_months(spark: SparkSession, data_dir: str, k: int = 10) -> tuple[DataFrame, B.Bins]:
    """Current rows of both months with ``is_train`` and their fold, and the bins of their features."""
    cur = _current(spark, data_dir).where(F.col("foto_mes").isin(TRAIN_MONTH, SCORE_MONTH))
    feats = MD.model_features(cur)
    rows = cur.select(*KEY, (F.col("foto_mes") == TRAIN_MONTH).cast("int").alias("is_train"), *feats)
    folded = materialize(stratified_folds(rows, k, 1, label="is_train"))
    return folded, B.find_bins(folded, feats, 32)


def _adversarial_cv(folded: DataFrame, bins: B.Bins, k: int, left_out: list[int] = (-1,)) -> tuple[list[float | None], list[B.Booster]]:
    """k-fold out-of-fold AUC of month-telling boosted trees (depth 2, 10 rounds) without each of the features numbered in ``left_out``
    (-1: with all), and their models.

    All models grow in the same passes over the rows.
    """
    how = B.Settings(0.3, num_leaves=4, max_depth=2, min_data_in_leaf=1, min_gain_to_split=1e-6)  # less is rounding
    models = [B.Booster(how, part=f, without=i) for i in left_out for f in range(1, k + 1)]
    rows = B.grow(B.binned_rows(folded, bins, models, "is_train", part=F.col("fold")), bins, models, 10)
    own = F.array(*[F.col("margins")[F.lit(n * k - 1) + F.col("part")] for n in range(len(left_out))])
    scored = rows.select(F.col("target").alias("reality"), F.posexplode(own).alias("left_out", "score"))
    auc = {r["left_out"]: r["auc"] for r in MT.roc_auc(scored, ["left_out"]).collect()}
    return [auc.get(n) for n in range(len(left_out))], models


def adversarial_validation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How well boosted trees tell the training month from the scoring month (cross-validated AUC), and the
    fold-averaged importance of every feature in doing so."""
    folded, bins = _folded_months(spark, data_dir, k)
    (auc,), models = _adversarial_cv(folded, bins, k)
    mean = sum(B.importances(m, len(bins.features)) for m in models)
    return spark.createDataFrame([(f, float(v), auc) for f, v in zip(bins.features, mean / (mean.sum() or 1.0))],
                                 "feature string, importance double, auc double")


def drift_ablation(spark: SparkSession, data_dir: str, k: int = 10, top: int = 20) -> DataFrame:
    """Refit the month classifier without each of the ``top`` most important features; the lowest AUC marks
    the main source of drift. ``auc_norm`` rescales the AUCs to 0..1."""
    folded, bins = _folded_months(spark, data_dir, k)
    _, models = _adversarial_cv(folded, bins, k)
    mean = sum(B.importances(m, len(bins.features)) for m in models)
    order = sorted(range(len(mean)), key=lambda i: (-mean[i], bins.features[i]))[:top]
    rows = []
    for at in range(0, len(order), FEATURES_AT_ONCE):
        some = order[at:at + FEATURES_AT_ONCE]
        rows += zip([bins.features[i] for i in some], _adversarial_cv(folded, bins, k, some)[0])
    df = spark.createDataFrame(rows, "feature string, auc double")
    known = [auc for _, auc in rows if auc is not None] or [0.0]
    lo, hi = min(known), max(known)
    norm = F.when(F.lit(hi > lo), (F.col("auc") - F.lit(lo)) / F.lit(hi - lo if hi > lo else 1.0))
    return df.withColumn("auc_norm", norm).orderBy(F.col("auc").desc(), "feature")


def _fold_metric_rows(scored: DataFrame, setting: dict, fold: int) -> DataFrame:
    m = MT.split_metrics(scored.withColumn("_g", F.lit(1)), ["_g"], "_part", "train", "val").drop("_g")
    return m.select(F.lit(fold).alias("fold"), *[F.lit(setting[p]).alias(p) for p in PARAMS], "*")


def grid_search_cv(spark: SparkSession, data_dir: str, k: int = 5, output: str | None = None,
                   threshold: float = TREE_THRESHOLD) -> DataFrame:
    """Five-fold grid search over depth {2, 3} x rounds {10, 20} x rate {0.3, 0.7} (alpha = gamma = 0).

    One 20-round model per (fold, depth, rate) also yields the 10-round model, its first ten trees. Fold
    metrics and mean metrics are written; ``chosen`` marks the setting picked near the median F2 gap.
    """
    vec, _ = _labelled_vectors(spark, data_dir)
    folded = materialize(stratified_folds(vec, k, 1))
    combos = [(f, d, e) for f in range(1, k + 1) for d in (2, 3) for e in (0.3, 0.7)]

    def run(f, d, e):
        def job():
            return MD.gbt(20, d, e).fit(folded.where(F.col("fold") != f))
        return job

    models = MD.fit_all([run(*c) for c in combos])
    parts = []
    for (f, d, e), m in zip(combos, models):
        part = folded.withColumn("_part", F.when(F.col("fold") == f, "val").otherwise("train"))
        for rounds in (10, 20):
            scored = MD.staged_probability(m, part, rounds).withColumn(
                "pred", (F.col("probability") > F.lit(threshold)).cast("int")).withColumn("reality", F.col("target"))
            setting = {"max_depth": d, "nrounds": rounds, "alpha": 0.0, "gamma": 0.0, "eta": e}
            parts.append(_fold_metric_rows(scored, setting, f))
    folds = parts[0]
    for p in parts[1:]:
        folds = folds.unionByName(p)
    root = output or job_folder(spark, "grid_search_cv")
    folds.withColumn("study", F.lit("grid")).write.mode("overwrite").parquet(os.path.join(root, "fold_metrics"))
    means = mean_fold_metrics(spark.read.parquet(os.path.join(root, "fold_metrics")))
    pick = median_band(means, ["study"]).select(*PARAMS, F.lit(True).alias("chosen"))
    out = means.join(pick, PARAMS, "left").fillna(False, ["chosen"]).select(*PARAMS, *METRICS, "chosen")
    out = out.withColumn("max_depth", F.col("max_depth").cast("int")).withColumn("nrounds", F.col("nrounds").cast("int"))
    write_csv(out.orderBy("gain_diff"), os.path.join(root, "mean_metrics"), single_file=True)
    return out


MAX_ROUNDS = 9999  # far beyond the round at which early stopping ends any search


def cross_validated_trial(spark: SparkSession, folded: DataFrame, k: int, params: dict, patience: int,
                          cap: int = MAX_ROUNDS, threshold: float = REFIT_THRESHOLD) -> dict:
    """Fold gains at the best iteration under early stopping on the summed validation gain.

    ``params`` are settings of the booster and ``max_bin``. The models of all folds grow side by side, tree by tree, until the
    stop rule fires or the cap is reached.
    """
    size = len(folded.select("features").first()[0])
    unpacked = materialize(folded.select("fold", "target", LABEL, vector_to_array("features").alias("values")))
    rows = materialize(unpacked.select("fold", "target", LABEL, *[F.nullif(F.col("values")[i], F.lit(MD.MISSING_VALUE)).alias(f"x{i}") for i in range(size)]))
    bins = B.find_bins(rows, [f"x{i}" for i in range(size)], params.get("max_bin") or 255)
    models = [B.Booster(B.settings_of(params), part=f) for f in range(1, k + 1)]
    profit = F.when(F.col(LABEL) == CHURN_LATER, MT.HIT_PROFIT).otherwise(-MT.FALSE_ALARM_COST)
    B.grow(B.binned_rows(rows, bins, models, "target", part=F.col("fold"), profit=profit), bins, models, cap, threshold, patience)
    best, gains = B.best_profits(models)
    return {"best_iteration": best, "fold_gains": gains, "gain": sum(gains), "rounds": len(models[0].trees)}


def champion_refit(spark: SparkSession, data_dir: str, threshold: float = REFIT_THRESHOLD,
                   output: str | None = None) -> DataFrame:
    """Refit each study's best complete trial on the whole training month with all its parameters and its best iteration count,
    count positives on both months, write the contact list and append the run to the run log."""
    champs = best_complete_trial(read_table(spark, data_dir, "tuning_trials")).collect()
    train = _train(spark, data_dir)
    feats = MD.model_features(train)
    train = materialize(train.select("target", *feats))
    score = materialize(month(_current(spark, data_dir), SCORE_MONTH).select("numero_de_cliente", *feats))
    root = output or job_folder(spark, "champion_refit")

    def run(c):
        def job():
            params = c["params"].asDict()
            bins = B.find_bins(train, feats, params["max_bin"] or 255)
            model = B.Booster(B.settings_of(params))
            rows = B.binned_rows(train, bins, [model], "target")
            if abs(model.base) < B.NEVER:
                B.grow(rows, bins, [model], int(c["best_iteration"]))
            return bins, model
        return job

    fits = MD.fit_all([run(c) for c in champs])
    rows = []
    predicted = (F.col("probability") > F.lit(threshold)).cast("int").alias("Predicted")
    for c, (bins, m) in zip(champs, fits):
        train_pos = B.score(train, bins, [m], ["target"]).select(predicted).where("Predicted = 1").count()
        contacts = materialize(B.score(score, bins, [m], ["numero_de_cliente"]).select("numero_de_cliente", predicted))
        study_dir = os.path.join(root, "runs", f"study={c['study']}")
        write_csv(contacts, os.path.join(study_dir, "contact_list"))
        test_pos = contacts.where("Predicted = 1").count()
        name = f"{c['study']}_trial-{c['trial_id']}_gain_{c['gain']:.2f}".replace("/", "-")
        _write_json(spark, os.path.join(output or log_folder(spark, "champion_refit", data_dir), "run_log"), {
            "run_name": name, "study": c["study"], "trial_id": c["trial_id"], "rounds": c["best_iteration"],
            "params": {**m.settings._asdict(), "max_bin": c["params"]["max_bin"] or 255}, "threshold": threshold,
            "train_positives": train_pos, "test_positives": test_pos})
        rows.append((c["study"], int(c["trial_id"]), int(train_pos), int(test_pos), name))
    return spark.createDataFrame(rows, "study string, trial_id long, train_positives long, test_positives long, "
                                       "run_name string")


CATEGORICAL_CODES = ["active_quarter", "cliente_vip", "internet", "tcuentas"]


def binned_boosted_trees(spark: SparkSession, data_dir: str, rate: float = 0.097, max_rounds: int = 200,
                         output: str | None = None) -> DataFrame:
    """Histogram-binned boosting (36 bins, at least 100 rows per leaf, depth 3) with four categorical codes,
    class-balancing weights and early stopping on the validation log-loss of a stratified 20% part.

    Returns the validation rows with the probability of the model cut at its best round; the round count is
    written to the job's run record.
    """
    train = _train(spark, data_dir)
    feats = MD.model_features(train)
    parts = random_split(train, 0.2, 1, by=["target"], first="val", rest="fit")
    vec = materialize(MD.assemble(parts, feats, [*KEY, "target", "split"], categorical=CATEGORICAL_CODES))
    fit = vec.where(F.col("split") == "fit")
    counts = {r["target"]: r["count"] for r in fit.groupBy("target").count().collect()}
    n = sum(counts.values())
    weights = {t: n / (2.0 * c) for t, c in counts.items()}
    weighted = fit.withColumn("weight", F.when(F.col("target") == 1, F.lit(weights.get(1, 1.0)))
                              .otherwise(F.lit(weights.get(0, 1.0))))
    patience = math.floor(50 + 5 / rate)
    model = MD.gbt(max_rounds, 3, rate, max_bins=36, min_rows=100, weight="weight").fit(weighted)
    val = vec.where(F.col("split") == "val").withColumn("weight", F.lit(1.0))
    curve = [-x for x in model.evaluateEachIteration(val)]
    best, _ = MD.patience_stop(curve, patience)
    root = output or job_folder(spark, "binned_boosted_trees")
    _write_json(spark, os.path.join(root, "run_log"), {"best_rounds": best, "patience": patience,
                                                        "learning_rate": rate, "max_rounds": max_rounds})
    return MD.staged_probability(model, val, best).select("numero_de_cliente", "probability")
