"""Preparation jobs: labels, class counts, category shares, row indices, splits, folds, samples and weights.

Every random choice comes from an md5 hash of a seed and the row key, so it does not depend on partitioning or
row order, and exact split sizes come from hash ranks computed with bucketed windows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.operators.ranking import hash_order, rank_by_hash, row_numbers
from churnlab.operators.sampling import attach_totals, smote
from churnlab.session import materialize
from churnlab.sources.snapshot import CURRENT_ROWS_SQL, KEY, LABEL, load_current, month, with_target
from churnlab.sources.tables import table_path

TRAIN_MONTH = 202009
SCORE_MONTH = 202011


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_current(spark, table_path(data_dir, "monthly_snapshot"))


def _labelled(spark: SparkSession, data_dir: str, foto_mes: int = TRAIN_MONTH) -> DataFrame:
    return with_target(month(_current(spark, data_dir), foto_mes)).where(F.col("target").isNotNull())


def binarize_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 churn target of every current row, compared by value (NULL label gives NULL)."""
    return with_target(_current(spark, data_dir)).select(*KEY, "target")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows per month and churn class; a missing label is its own class."""
    return (_current(spark, data_dir).groupBy("foto_mes", LABEL)
            .agg(F.count(F.lit(1)).alias("n")))


def category_shares(spark: SparkSession, data_dir: str, column: str = "cproductos",
                    foto_mes: int = TRAIN_MONTH) -> DataFrame:
    """Count, share of all rows and a ``value (count)`` label per category; NULL is a category."""
    counts = month(_current(spark, data_dir), foto_mes).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    counts = attach_totals(counts, [], [F.sum("n").alias("_total")])
    label = F.format_string("%s (%d)", F.coalesce(F.col(column).cast("string"), F.lit("NULL")), F.col("n"))
    return counts.select(column, "n", (F.col("n") / F.col("_total")).alias("share"), label.alias("label"))


def tagged_union(spark: SparkSession, data_dir: str, train_month: int = TRAIN_MONTH,
                 score_month: int = SCORE_MONTH) -> DataFrame:
    """Training and scoring months stacked with ``is_train`` 1 / 0, the label left out, all rows kept."""
    cur = _current(spark, data_dir).drop(LABEL)
    train = month(cur, train_month).withColumn("is_train", F.lit(1))
    test = month(cur, score_month).withColumn("is_train", F.lit(0))
    return train.unionByName(test)


def tagged_union_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_union(spark, data_dir).select(*KEY, "is_train")


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1-based index of current rows ordered by month, then customer.

    Numbers are assigned within each month by bucketed windows, and month offsets come from month counts.
    """
    cur = materialize(_current(spark, data_dir).select(*KEY))
    within = row_numbers(cur, ["foto_mes"], ["numero_de_cliente"], name="_i")
    sizes = cur.groupBy("foto_mes").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("foto_mes").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("foto_mes", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = within.join(offsets, "foto_mes")
    return out.select((F.col("_i") + F.col("_off")).cast("long").alias("index"), *KEY)


def share_of(n: Column, p: float) -> Column:
    """``floor(p * n)`` in decimal arithmetic, where 0.7 of 90 is 63."""
    return F.floor(n * F.lit(Decimal(str(p))))


def random_split(df: DataFrame, p: float, seed: int, key: list[str] = KEY, by: list[str] | None = None,
                 first: str = "train", rest: str = "test") -> DataFrame:
    """Exactly ``floor(p * n)`` rows (per ``by`` group) labelled ``first`` and the rest ``rest``, chosen by the
    seeded key hash only."""
    by = by or []
    ranked = rank_by_hash(df, by, hash_order(seed, *key), total="_n")
    cut = share_of(F.col("_n"), p)
    return ranked.withColumn("split", F.when(F.col("_rank") < cut, F.lit(first)).otherwise(F.lit(rest))) \
        .drop("_rank", "_n")


def random_split_job(spark: SparkSession, data_dir: str, p: float = 0.7, seed: int = 17) -> DataFrame:
    return random_split(_labelled(spark, data_dir), p, seed).select(*KEY, "split")


def ordered_split(spark: SparkSession, data_dir: str, p: float = 0.7) -> DataFrame:
    """The first ``floor(p * n)`` rows in (month, customer) order are 'train', the rest 'test'."""
    idx = row_index(spark, data_dir)
    idx = attach_totals(idx, [], [F.count(F.lit(1)).alias("_n")])
    split = F.when(F.col("index") <= share_of(F.col("_n"), p), "train").otherwise("test")
    return idx.select(*KEY, split.alias("split"))


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 1) -> DataFrame:
    """Within each class of size c exactly ``floor(0.2 c)`` rows are 'test'."""
    split = random_split(_labelled(spark, data_dir), test_share, seed, by=["target"], first="test", rest="train")
    return split.select(*KEY, "target", "split")


def stratified_folds(df: DataFrame, k: int, seed: int, key: list[str] = KEY, label: str = "target") -> DataFrame:
    """Fold 1..k per row: the seeded hash rank within the row's class, modulo k, so each class is spread as
    evenly as possible (every fold gets floor(c / k) or ceil(c / k) rows of a class of size c)."""
    ranked = rank_by_hash(df, [label], hash_order(seed, *key))
    return ranked.withColumn("fold", (F.col("_rank") % k + 1).cast("int")).drop("_rank")


def stratified_folds_job(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    return stratified_folds(_labelled(spark, data_dir), k, seed).select(*KEY, "target", "fold")


def sample_rows(df: DataFrame, n: int, seed: int, key: list[str] = KEY) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: the ``n`` smallest seeded key hashes (a top-k, merged from per-task top-k)."""
    return df.withColumn("_h", hash_order(seed, *key)).orderBy("_h").limit(n).drop("_h")


def sample_fill(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 5,
                foto_mes: int = SCORE_MONTH) -> DataFrame:
    cols = ["mcuentas_saldo", "Visa_msaldototal", "ctrx_quarter"]
    picked = sample_rows(month(_current(spark, data_dir), foto_mes).select(*KEY, *cols), n, seed)
    return picked.select(*KEY, *[F.coalesce(c, F.lit(0)).cast(picked.schema[c].dataType).alias(c) for c in cols])


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights n / (2 n1) for positives and n / (2 n0) for negatives, so both classes weigh n / 2."""
    df = _labelled(spark, data_dir).select(*KEY, "target")
    df = attach_totals(df, [], [F.count(F.lit(1)).alias("_n"), F.sum("target").alias("_n1")])
    n, n1 = F.col("_n").cast("double"), F.col("_n1").cast("double")
    w = F.when(F.col("target") == 1, n / (F.lit(2.0) * n1)).otherwise(n / (F.lit(2.0) * (n - n1)))
    return df.select(*KEY, "target", w.alias("weight"))


def split_balance(spark: SparkSession, data_dir: str, val_share: float = 0.2) -> DataFrame:
    """Size share and positive rate per split; validation is the ``floor(0.2 n)`` smallest md5 of the customer."""
    df = _labelled(spark, data_dir).select(*KEY, "target")
    ranked = rank_by_hash(df, [], F.md5(F.col("numero_de_cliente").cast("string")), total="_n")
    ranked = ranked.withColumn("split", F.when(F.col("_rank") < F.floor(F.col("_n") * F.lit(val_share)), "val")
                               .otherwise("train"))
    agg = ranked.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("target").alias("_pos"),
                                      F.first("_n").alias("_n"))
    return agg.select("split", "rows",
                      F.bround(F.lit(100.0) * F.col("rows") / F.col("_n"), 2).alias("size_pct"),
                      F.bround(F.lit(100.0) * F.col("_pos") / F.col("rows"), 2).alias("positive_pct"))


# Reference SQL (DuckDB dialect) for the preparation jobs.
_CUR = f"WITH {CURRENT_ROWS_SQL}"

BINARIZE_TARGET_SQL = f"{_CUR} SELECT numero_de_cliente, foto_mes, target FROM cur"

CLASS_COUNTS_SQL = f"{_CUR} SELECT foto_mes, clase_ternaria, count(*) AS n FROM cur GROUP BY ALL"

CATEGORY_SHARES_SQL = f"""{_CUR},
c AS (SELECT cproductos, count(*) AS n FROM cur WHERE foto_mes = 202009 GROUP BY ALL)
SELECT cproductos, n, n / sum(n) OVER () AS share,
       coalesce(CAST(cproductos AS VARCHAR), 'NULL') || ' (' || n || ')' AS label
FROM c"""

TAGGED_UNION_SQL = f"""{_CUR}
SELECT numero_de_cliente, foto_mes, CASE WHEN foto_mes = 202009 THEN 1 ELSE 0 END AS is_train
FROM cur WHERE foto_mes IN (202009, 202011)"""

ROW_INDEX_SQL = f"""{_CUR}
SELECT row_number() OVER (ORDER BY foto_mes, numero_de_cliente) AS index, numero_de_cliente, foto_mes FROM cur"""

ORDERED_SPLIT_SQL = f"""{_CUR}
SELECT numero_de_cliente, foto_mes,
       CASE WHEN row_number() OVER (ORDER BY foto_mes, numero_de_cliente) <= floor(0.7 * count(*) OVER ())
            THEN 'train' ELSE 'test' END AS split
FROM cur"""

CLASS_WEIGHTS_SQL = f"""{_CUR}, l AS (SELECT * FROM cur WHERE foto_mes = 202009 AND target IS NOT NULL)
SELECT numero_de_cliente, foto_mes, target,
       CASE WHEN target = 1 THEN count(*) OVER () / (2.0 * sum(target) OVER ())
            ELSE count(*) OVER () / (2.0 * (count(*) OVER () - sum(target) OVER ())) END AS weight
FROM l"""

SPLIT_BALANCE_SQL = f"""{_CUR}, l AS (SELECT * FROM cur WHERE foto_mes = 202009 AND target IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY md5(CAST(numero_de_cliente AS VARCHAR))) AS rn,
             count(*) OVER () AS n FROM l),
s AS (SELECT CASE WHEN rn <= floor(0.2 * n) THEN 'val' ELSE 'train' END AS split, target, n FROM r)
SELECT split, count(*) AS rows, round_even(100.0 * count(*) / any_value(n), 2) AS size_pct,
       round_even(100.0 * sum(target) / count(*), 2) AS positive_pct
FROM s GROUP BY split"""

SAMPLE_FILL_SQL = f"""{_CUR}
SELECT numero_de_cliente, foto_mes, coalesce(mcuentas_saldo, 0) AS mcuentas_saldo,
       coalesce(Visa_msaldototal, 0) AS Visa_msaldototal, coalesce(ctrx_quarter, 0) AS ctrx_quarter
FROM cur WHERE foto_mes = 202011
ORDER BY md5('5|' || CAST(numero_de_cliente AS VARCHAR) || '|' || CAST(foto_mes AS VARCHAR))
LIMIT 1000"""

_HASH = "md5('{seed}|' || CAST(numero_de_cliente AS VARCHAR) || '|' || CAST(foto_mes AS VARCHAR))"
_LAB = f"{_CUR}, l AS (SELECT * FROM cur WHERE foto_mes = 202009 AND target IS NOT NULL)"

RANDOM_SPLIT_SQL = f"""{_LAB}
SELECT numero_de_cliente, foto_mes,
       CASE WHEN row_number() OVER (ORDER BY {_HASH.format(seed=17)}) <= floor(0.7 * count(*) OVER ())
            THEN 'train' ELSE 'test' END AS split
FROM l"""

STRATIFIED_SPLIT_SQL = f"""{_LAB}
SELECT numero_de_cliente, foto_mes, target,
       CASE WHEN row_number() OVER (PARTITION BY target ORDER BY {_HASH.format(seed=1)})
                 <= floor(0.2 * count(*) OVER (PARTITION BY target)) THEN 'test' ELSE 'train' END AS split
FROM l"""

STRATIFIED_FOLDS_SQL = f"""{_LAB}
SELECT numero_de_cliente, foto_mes, target,
       CAST((row_number() OVER (PARTITION BY target ORDER BY {_HASH.format(seed=1)}) - 1) % 10 + 1 AS INTEGER) AS fold
FROM l"""


SMOTE_COLUMNS = ["mcuentas_saldo", "mpasivos_margen", "ctrx_quarter", "cproductos", "cliente_edad"]


def smote_job(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Oversample churners of the training month with interpolated synthetic rows until the classes balance."""
    df = _labelled(spark, data_dir).select(
        "numero_de_cliente", "target", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SMOTE_COLUMNS])
    out = smote(df, "target", SMOTE_COLUMNS, k, seed, keep=["numero_de_cliente"])
    return out.select("numero_de_cliente", "target", "is_synthetic", *SMOTE_COLUMNS)


def per_fold_apply(df: DataFrame, k: int, seed: int, fn, label: str = "target") -> DataFrame:
    """Call ``fn(fold, train, validation)`` for each of k stratified folds and stack the returned frames.

    The folded table is checkpointed once, so each call reads it instead of recomputing the folds.
    """
    folded = materialize(stratified_folds(df, k, seed, label=label))
    parts = [fn(f, folded.where(F.col("fold") != f).drop("fold"), folded.where(F.col("fold") == f).drop("fold"))
             for f in range(1, k + 1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_balance(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    """Rows and positive share of every fold's training and validation part, through ``per_fold_apply``."""
    def summary(fold, train, val):
        tagged = train.withColumn("part", F.lit("train")).unionByName(val.withColumn("part", F.lit("val")))
        return tagged.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.sum("target").alias("positives")) \
            .select(F.lit(fold).alias("fold"), "part", "rows", F.col("positives").cast("long").alias("positives"))
    return per_fold_apply(_labelled(spark, data_dir).select(*KEY, "target"), k, seed, summary)


FOLD_BALANCE_SQL = f"""WITH f AS ({STRATIFIED_FOLDS_SQL}),
g AS (SELECT DISTINCT fold AS k FROM f)
SELECT CAST(g.k AS INTEGER) AS fold, CASE WHEN f.fold = g.k THEN 'val' ELSE 'train' END AS part, count(*) AS rows,
       sum(f.target)::BIGINT AS positives
FROM g, f GROUP BY ALL"""
