"""Density of many values, samples by smallest hashes, fingerprints of rows, and logs that go on."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from churnlab.operators import profile as P
from churnlab.operators import unsupervised as U
from churnlab.plans import runs
from churnlab.streaming.snapshot_merge import fingerprint


def test_binned_density_stays_within_its_error(spark):
    v = np.random.default_rng(2).gamma(2.0, 3.0, 3000)
    long = spark.createDataFrame([(float(x),) for x in v], "value double").withColumn("feature", F.lit("x"))
    exact, binned = ({r["x"]: r["density"] for r in P.gaussian_kde(long, ["feature"], cells=c).collect()} for c in (32_768, 400))
    h = 0.9 * min(v.std(ddof=1), np.subtract(*np.quantile(v, [0.75, 0.25])) / 1.34) * len(v) ** -0.2
    bound = ((v.max() - v.min()) / 399 / h) ** 2 / 8 * 0.4 / h
    off = np.abs(np.array([exact[x] for x in sorted(exact)]) - [binned[x] for x in sorted(binned)])
    assert len(exact) == len(binned) == 512 and 0 < off.max() <= bound


def test_samples_do_not_depend_on_partitions(spark):
    df = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") * 1.5).alias("a"), F.col("id").cast("double").alias("b"))
    one, many = (U.isolation_samples(df.repartition(n), ["a", "b"], ["k"], 7, 64, 3) for n in (1, 9))
    for tree in range(7):
        rows = [set(map(tuple, s.loc[s["_tree"] == tree, ["a", "b"]].to_numpy())) for s in (one, many)]
        assert len(rows[0]) == 64 and rows[0] == rows[1]
    assert len({frozenset(one.loc[one["_tree"] == t, "b"]) for t in range(7)}) == 7
    assert abs(one["b"].mean() - 2500) < 300
    assert len(U.isolation_samples(df.limit(10), ["a", "b"], ["k"], 3, 64, 3)) == 30


def test_fingerprints_tell_microseconds_apart(spark):
    times = [dt.datetime(2020, 1, 1, 0, 0, 0, us) for us in (1000, 1001, 1000)]
    df = spark.createDataFrame([(t,) for t in times], "loaded_at timestamp")
    assert df.select(fingerprint(df).alias("f")).distinct().count() == 2


def test_run_log_grows_by_a_record_per_run_and_call(spark, sf0001, tmp_path):
    first = runs.run_log_sink(spark, sf0001, output=str(tmp_path)).count()
    again = runs.run_log_sink(spark, sf0001, output=str(tmp_path)).count()
    assert first == again and spark.read.parquet(str(tmp_path / "run_log")).count() == 2 * first
