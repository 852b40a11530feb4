"""Bucketed running sums and row numbers against plain NumPy, on random values with ties and a hot value."""

import numpy as np
import pytest

from churnlab.operators.ranking import prefix_sums, row_numbers


def _rows(seed):
    rng = np.random.default_rng(seed)
    n = 600
    values = rng.integers(0, 50, n).astype(float)
    values[: n // 3] = 7.0                    # one value holds a third of the rows
    groups = rng.integers(0, 3, n)
    weights = rng.integers(1, 5, n)
    return [(int(g), float(v), int(w), i) for i, (g, v, w) in enumerate(zip(groups, values, weights))]


@pytest.mark.parametrize("seed,inclusive,buckets", [(1, True, 4), (2, False, 4), (3, True, 256)])
def test_prefix_sums_match_numpy(spark, seed, inclusive, buckets):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "g int, v double, w long, id int")
    got = {r["id"]: r["cum"] for r in prefix_sums(df, ["g"], "v", {"w": "cum"}, inclusive=inclusive,
                                                   buckets=buckets).collect()}
    for g, v, w, i in rows:
        same = [x for x in rows if x[0] == g]
        expected = sum(x[2] for x in same if (x[1] <= v if inclusive else x[1] < v))
        assert got[i] == expected, (i, got[i], expected)


def test_row_numbers_are_dense_and_ordered(spark):
    rows = _rows(4)
    df = spark.createDataFrame(rows, "g int, v double, w long, id int")
    out = row_numbers(df, ["g"], ["v", "id"], buckets=4).collect()
    for g in {r[0] for r in rows}:
        mine = sorted((r["v"], r["id"], r["index"]) for r in out if r["g"] == g)
        assert [m[2] for m in mine] == list(range(1, len(mine) + 1))
