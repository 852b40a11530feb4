"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ["monthly_snapshot", "model_scores", "fold_metrics", "tuning_trials", "value_frequencies"]


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is None else "", x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


TIED_KEYS_SQL = """
SELECT numero_de_cliente, foto_mes FROM (
  SELECT * FROM monthly_snapshot WHERE numero_de_cliente <> 0
  QUALIFY rank() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY loaded_at DESC, source_file DESC) = 1)
GROUP BY ALL HAVING count(*) > 1"""


def tied_keys(data_dir):
    """Customer-months whose latest load holds several different rows; which one is current is left open."""
    return set(duck(data_dir, TIED_KEYS_SQL)[1])


def assert_same(df, data_dir, sql, tol=1e-7, key=None, skip_keys=None):
    """Spark result and DuckDB result hold the same rows (order-free), columns matched by name.

    ``skip_keys`` leaves out rows whose (numero_de_cliente, foto_mes) is in the set.
    """
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if skip_keys:
        i, j = cols.index("numero_de_cliente"), cols.index("foto_mes")
        got = [r for r in got if (r[i], r[j]) not in skip_keys]
        expected = [r for r in expected if (r[i], r[j]) not in skip_keys]
    assert len(got) == len(expected), (len(got), len(expected))
    idx = [cols.index(k) for k in key] if key is not None else list(range(len(cols)))

    def sort(r):
        return _key([r[i] for i in idx])

    got.sort(key=sort)
    expected.sort(key=sort)
    for g, e in zip(got, expected):
        assert _close(g, e, tol), (g, e)
