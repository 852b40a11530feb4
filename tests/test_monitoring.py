"""Scores as known, run comparison, calibration and the month report against SQL and plain Python."""

import math
import random
from collections import defaultdict

import pytest

from churnlab.plans import monitoring
from churnlab.plans.evaluation import load_scored
from churnlab.sources.tables import read_table
from helpers import assert_same, tied_keys


def test_scores_as_known(spark, sf001):
    assert_same(monitoring.scores_as_known(spark, sf001), sf001, monitoring.SCORES_AS_KNOWN_SQL, skip_keys=tied_keys(sf001))


@pytest.mark.parametrize("job,sql", [(monitoring.run_comparison, monitoring.RUN_COMPARISON_SQL),
                                     (monitoring.month_quality_report, monitoring.MONTH_QUALITY_REPORT_SQL)], ids=["runs", "months"])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, key=job(spark, sf001).columns[:2])


def rising(rows):
    """Isotonic regression by its definition: the largest over all starts of the smallest mean up to any end."""
    out = []
    for i in range(len(rows)):
        out.append(max(min(sum(k for _, k in rows[a:b]) / sum(n for n, _ in rows[a:b]) for b in range(i + 1, len(rows) + 1)) for a in range(i + 1)))
    return out


def test_pooling_gives_the_best_rising_function():
    assert monitoring.pooled([1, 1, 1], [1, 0, 1]) == [0, 0, 2]
    rng = random.Random(3)
    for _ in range(50):
        rows = [(n, rng.randint(0, n)) for n in rng.choices(range(1, 5), k=12)]
        first = monitoring.pooled(*map(list, zip(*rows)))
        share = {b: sum(k for (_, k), f in zip(rows, first) if f == b) / sum(n for (n, _), f in zip(rows, first) if f == b) for b in set(first)}
        assert [share[b] for b in first] == pytest.approx(rising(rows))


def test_calibration_by_ranges_equals_pooling_at_once(spark, sf001):
    scored = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in load_scored(spark, sf001).collect():
        cell = scored[r.run_id][r.score]
        cell[0] += 1
        cell[1] += r.reality
    got = {(r.run_id, r.score): (r.customers, r.churners, r.calibrated) for r in monitoring.score_calibration(spark, sf001).collect()}
    assert len(got) == sum(map(len, scored.values()))
    for run, cells in scored.items():
        order = sorted(cells)
        first = monitoring.pooled([cells[s][0] for s in order], [cells[s][1] for s in order])
        total = defaultdict(lambda: [0, 0])
        for s, b in zip(order, first):
            total[b][0] += cells[s][0]
            total[b][1] += cells[s][1]
        for s, b in zip(order, first):
            assert got[run, s] == (*cells[s], pytest.approx(total[b][1] / total[b][0]))


def test_month_report_gives_each_task_few_rows(spark, sf001, monkeypatch):
    plans = []
    monkeypatch.setattr(monitoring, "materialize", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    monkeypatch.setattr(monitoring, "TASK_ROWS", 500)
    rows = read_table(spark, sf001, "monthly_snapshot").where("numero_de_cliente > 0").count()
    monitoring.month_quality_report(spark, sf001)
    assert f", {math.ceil(rows / 500)}), REPARTITION_BY_NUM" in plans[0]
