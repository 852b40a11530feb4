"""NaN and infinity handling for double columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def is_infinite(c: Column) -> Column:
    return (c == F.lit(POS_INF)) | (c == F.lit(NEG_INF))


def clean_nonfinite(c: Column) -> Column:
    """NaN becomes 0 and +/-infinity NULL; NULL and finite values pass unchanged."""
    return F.when(F.isnan(c), F.lit(0.0)).when(is_infinite(c), F.lit(None).cast("double")).otherwise(c)


def nan_count(c: Column) -> Column:
    return F.count_if(F.isnan(c))


def inf_count(c: Column) -> Column:
    return F.count_if(is_infinite(c))
