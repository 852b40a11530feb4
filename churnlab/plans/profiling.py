"""Profiling jobs on snapshot columns: central tendency, histograms, kernel density, box statistics,
correlations, a caller's per-column aggregate and normal Q-Q points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.functions.distributions import norm_ppf_col
from churnlab.operators import profile as P
from churnlab.operators.drift import long_values
from churnlab.operators.moments import pairwise_correlations
from churnlab.operators.ranking import expand_ranks, value_ranks
from churnlab.session import materialize
from churnlab.sources.snapshot import CURRENT_ROWS_SQL, FEATURE_COLUMNS, load_current, month, nan_sql
from churnlab.sources.tables import table_path

TRAIN_MONTH = 202009
TEST_COLUMNS = ["mcuentas_saldo", "mpasivos_margen", "ctrx_quarter", "cliente_edad"]
CORRELATION_COLUMNS = ["mcuentas_saldo", "mpasivos_margen", "mrentabilidad", "ctrx_quarter", "cproductos",
                       "cliente_edad", "mpayroll", "Visa_msaldototal"]


def _month(spark: SparkSession, data_dir: str, foto_mes: int | None = TRAIN_MONTH) -> DataFrame:
    cur = load_current(spark, table_path(data_dir, "monthly_snapshot"))
    return month(cur, foto_mes) if foto_mes is not None else cur


def central_tendency(spark: SparkSession, data_dir: str, column: str = "mcuentas_saldo") -> DataFrame:
    long = materialize(long_values(_month(spark, data_dir), [column], null_as=0.0))
    return P.central_tendency(long, ["feature"]).drop("feature")


def histogram(spark: SparkSession, data_dir: str, column: str = "ctrx_quarter", width: float = 10.0) -> DataFrame:
    long = long_values(_month(spark, data_dir, None), [column], null_as=None)
    return P.fixed_histogram(long, [], width)


def kernel_density(spark: SparkSession, data_dir: str, column: str = "cliente_edad") -> DataFrame:
    long = materialize(long_values(_month(spark, data_dir), [column], null_as=None))
    return P.gaussian_kde(long, ["feature"]).select("x", "density")


def box_stats(spark: SparkSession, data_dir: str, columns: list[str] = TEST_COLUMNS) -> DataFrame:
    # Quartiles, whiskers and outliers each read the values; they read one written copy of the long form.
    long = materialize(long_values(_month(spark, data_dir), columns, null_as=None))
    return P.box_stats(long, ["feature"]).select("feature", "lower_hinge", "median", "upper_hinge", "lower_whisker",
                                                 "upper_whisker", "outliers")


def column_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    long = long_values(_month(spark, data_dir), FEATURE_COLUMNS, null_as=None)
    return P.equal_bins(long, ["feature"], bins)


def correlation_matrix(spark: SparkSession, data_dir: str, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    return P.correlation_pairs(_month(spark, data_dir), columns)


def per_column_apply(df: DataFrame, columns: list[str], aggregate: Callable[[Column], Column],
                     name: str = "value") -> DataFrame:
    """Apply a caller's aggregate to every column and stack the results, one row per column, in one pass over
    the long form (grouped by column, combined map-side)."""
    # NULL cells stay in the long form, so a column that is NULL throughout still gets its row.
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], columns, "feature", "value")
    return long.groupBy("feature").agg(aggregate(F.col("value")).alias(name))


def per_column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every numeric snapshot column in the training month, as an example caller aggregate."""
    return per_column_apply(_month(spark, data_dir), FEATURE_COLUMNS, F.avg, "mean")


def qq_points(spark: SparkSession, data_dir: str, columns: list[str] = ("mcuentas_saldo", "ctrx_quarter")) -> DataFrame:
    """Normal Q-Q points of standardised columns, with the line through the quartiles on every row."""
    long = materialize(long_values(_month(spark, data_dir), list(columns), null_as=None, drop_nan=False))
    moments = long.groupBy("feature").agg(F.avg("value").alias("_m"), F.stddev_samp("value").alias("_s"))
    std = long.join(moments, "feature").select("feature", ((F.col("value") - F.col("_m")) / F.col("_s")).alias("value"))
    ranks = value_ranks(std, ["feature"], "value")
    quart = P.interpolated_quantiles(ranks, ["feature"], {"q1": 0.25, "q3": 0.75})
    z1, z3 = -0.6744897501960817, 0.6744897501960817
    line = quart.select("feature", "n", ((F.col("q3") - F.col("q1")) / F.lit(z3 - z1)).alias("slope"), "q1")
    line = line.withColumn("intercept", F.col("q1") - F.col("slope") * F.lit(z1))
    pts = expand_ranks(ranks.join(line, "feature"))
    a = F.when(F.col("n") <= 10, F.lit(3.0 / 8.0)).otherwise(F.lit(0.5))
    theo = norm_ppf_col((F.col("i") - a) / (F.col("n") + 1 - 2 * a))
    return pts.select("feature", F.col("i").cast("long").alias("i"), theo.alias("theoretical"),
                      F.col("value").alias("sample"), "slope", "intercept")


def correlated_columns(spark: SparkSession, data_dir: str, cutoff: float = 0.8,
                       features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Columns to drop: in each pair with |r| above the cut-off, the one with the larger mean absolute
    correlation (the later column on ties). Correlations are pairwise complete, built from one distributed
    pass of co-moment sums."""
    # One row per column pair; written once because the selection below reads it four times.
    pairs = materialize(pairwise_correlations(_month(spark, data_dir), features))
    order = {c: i for i, c in enumerate(features)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    both = pairs.select("a", "b", "r").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "r"))
    mean_abs = both.groupBy("a").agg(F.avg(F.abs("r")).alias("mean_abs")).withColumnRenamed("a", "feature")
    high = pairs.where(F.abs("r") > F.lit(cutoff))
    high = high.join(mean_abs.withColumnRenamed("feature", "a").withColumnRenamed("mean_abs", "ma"), "a") \
        .join(mean_abs.withColumnRenamed("feature", "b").withColumnRenamed("mean_abs", "mb"), "b")
    later_a = pos[F.col("a")] > pos[F.col("b")]
    named = F.when(F.col("ma") > F.col("mb"), F.col("a")).when(F.col("mb") > F.col("ma"), F.col("b")) \
        .when(later_a, F.col("a")).otherwise(F.col("b"))
    picked = high.select(named.alias("feature")).distinct()
    return picked.join(mean_abs, "feature").select("feature", "mean_abs")


# Reference SQL (DuckDB dialect).
_CUR = f"WITH {CURRENT_ROWS_SQL}"

CENTRAL_TENDENCY_SQL = f"""{_CUR},
v AS (SELECT coalesce(mcuentas_saldo, 0) AS x FROM cur WHERE foto_mes = 202009
      AND (mcuentas_saldo IS NULL OR NOT {nan_sql('mcuentas_saldo')})),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS i, count(*) OVER () AS n FROM v),
c AS (SELECT x, count(*) AS k FROM v GROUP BY x)
SELECT any_value(n) AS n, avg(x) AS mean,
       avg(x) FILTER (WHERE i > floor(n * 0.05) AND i <= n - floor(n * 0.05)) AS trimmed_mean,
       median(x) AS median,
       (SELECT list_sort(list(x)) FROM c WHERE k = (SELECT max(k) FROM c)) AS modes, min(x) AS min, max(x) AS max
FROM r"""

HISTOGRAM_SQL = f"""{_CUR},
v AS (SELECT CAST(ctrx_quarter AS DOUBLE) AS x FROM cur WHERE ctrx_quarter IS NOT NULL)
SELECT floor(x / 10) * 10 AS lower, floor(x / 10) * 10 + 10 AS upper, count(*) AS count,
       count(*) / (any_value((SELECT count(*) FROM v)) * 10.0) AS density
FROM v GROUP BY floor(x / 10)"""

BOX_STATS_SQL = f"""{_CUR},
wide AS (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in TEST_COLUMNS)} FROM cur WHERE foto_mes = 202009),
long AS (SELECT feature, value FROM wide UNPIVOT (value FOR feature IN ({", ".join(TEST_COLUMNS)}))
         WHERE NOT {nan_sql('value')}),
r AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS i,
             count(*) OVER (PARTITION BY feature) AS n FROM long),
f AS (SELECT feature, any_value(n) AS n, floor((any_value(n) + 3) / 2) / 2 AS n4 FROM r GROUP BY feature),
h AS (SELECT r.feature,
             (max(value) FILTER (WHERE i = floor(f.n4)) + max(value) FILTER (WHERE i = ceil(f.n4))) / 2 AS lower_hinge,
             median(value) AS median,
             (max(value) FILTER (WHERE i = floor(f.n + 1 - f.n4)) + max(value) FILTER (WHERE i = ceil(f.n + 1 - f.n4))) / 2
               AS upper_hinge
      FROM r JOIN f USING (feature) GROUP BY r.feature),
w AS (SELECT l.feature, any_value(lower_hinge) AS lower_hinge, any_value(h.median) AS median,
             any_value(upper_hinge) AS upper_hinge,
             min(value) FILTER (WHERE value >= lower_hinge - 1.5 * (upper_hinge - lower_hinge)) AS lower_whisker,
             max(value) FILTER (WHERE value <= upper_hinge + 1.5 * (upper_hinge - lower_hinge)) AS upper_whisker
      FROM long l JOIN h USING (feature) GROUP BY l.feature)
SELECT w.feature, lower_hinge, median, upper_hinge, lower_whisker, upper_whisker,
       (SELECT count(*) FROM long l WHERE l.feature = w.feature AND (l.value < lower_whisker OR l.value > upper_whisker))
         AS outliers
FROM w"""

COLUMN_HISTOGRAMS_SQL = f"""{_CUR},
wide AS (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS)} FROM cur WHERE foto_mes = 202009),
long AS (SELECT feature, value FROM wide UNPIVOT (value FOR feature IN ({", ".join(FEATURE_COLUMNS)}))
         WHERE NOT {nan_sql('value')}),
rng AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM long GROUP BY feature HAVING min(value) < max(value)),
b AS (SELECT feature, CAST(least(9, floor((value - lo) / ((hi - lo) / 10))) AS INTEGER) AS bin, count(*) AS c
      FROM long JOIN rng USING (feature) GROUP BY ALL),
g AS (SELECT feature, lo, hi, CAST(unnest(range(0, 10)) AS INTEGER) AS bin FROM rng)
SELECT g.feature, g.bin, g.lo + g.bin * ((g.hi - g.lo) / 10) AS lower, coalesce(b.c, 0) AS count
FROM g LEFT JOIN b USING (feature, bin)"""

CORRELATION_MATRIX_SQL = f"""{_CUR}, m AS (SELECT * FROM cur WHERE foto_mes = 202009)
{" UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN count(*) >= 2 AND stddev_samp({a}) * stddev_samp({b}) > 0 THEN "
    f"covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END AS r, count(*) AS n FROM m "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND NOT {nan_sql(a)} AND NOT {nan_sql(b)}"
    for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i + 1:])}"""

PER_COLUMN_MEAN_SQL = f"""{_CUR},
wide AS (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS)} FROM cur WHERE foto_mes = 202009)
SELECT feature, avg(value) AS mean FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURE_COLUMNS)}))
GROUP BY feature"""

_POS = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(FEATURE_COLUMNS))

CORRELATED_COLUMNS_SQL = f"""{_CUR},
wide AS (SELECT row_number() OVER () AS rid, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS)}
         FROM cur WHERE foto_mes = 202009),
long AS (SELECT rid, feature, value, CASE feature {_POS} END AS pos
         FROM wide UNPIVOT (value FOR feature IN ({", ".join(FEATURE_COLUMNS)})) WHERE NOT {nan_sql('value')}),
pr AS (SELECT x.feature AS a, y.feature AS b, x.pos AS pa, y.pos AS pb,
              CASE WHEN count(*) >= 2 AND stddev_samp(x.value) * stddev_samp(y.value) > 0
                   THEN covar_samp(x.value, y.value) / (stddev_samp(x.value) * stddev_samp(y.value)) END AS r
       FROM long x JOIN long y ON x.rid = y.rid AND x.pos < y.pos GROUP BY ALL),
ma AS (SELECT f, avg(abs(r)) AS mean_abs FROM (SELECT a AS f, r FROM pr UNION ALL SELECT b, r FROM pr) GROUP BY f),
named AS (SELECT DISTINCT CASE WHEN x.mean_abs > y.mean_abs THEN pr.a WHEN y.mean_abs > x.mean_abs THEN pr.b
                               ELSE pr.b END AS feature
          FROM pr JOIN ma x ON x.f = pr.a JOIN ma y ON y.f = pr.b WHERE abs(pr.r) > 0.8)
SELECT feature, mean_abs FROM named JOIN ma ON ma.f = named.feature"""
