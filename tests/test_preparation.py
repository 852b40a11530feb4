"""Feature and preparation jobs against DuckDB statements of the same results."""

import pytest
from churnlab.plans import preparation as P


def test_split_sizes_do_not_depend_on_partitioning(spark, sf001):
    base = {r["numero_de_cliente"]: r["split"] for r in P.random_split_job(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r["numero_de_cliente"]: r["split"] for r in P.random_split_job(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again
