"""Strengths of teams and players against a plain solver, calibration, and the quarter-by-quarter backtest."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from compare import data_dir, duck
from skirmish.ml import strengths
from skirmish.plans import ratings
from skirmish.plans.form import compute_match_features

TEAM_RESULTS_SQL = """
  SELECT DISTINCT match_id, [CASE WHEN radiant_win THEN radiant_team_id ELSE dire_team_id END] AS winners,
         [CASE WHEN radiant_win THEN dire_team_id ELSE radiant_team_id END] AS losers
  FROM (SELECT match_id, radiant_team_id, dire_team_id, radiant_win FROM match_index UNION ALL
        SELECT match_id, radiant_team_id, dire_team_id, radiant_win FROM match_listings)
  WHERE match_id IS NOT NULL AND radiant_win IS NOT NULL AND radiant_team_id <> dire_team_id"""

PLAYER_RESULTS_SQL = """
  WITH sides AS (
    SELECT match_id, radiant_win,
           list_sort(list_distinct([p.account_id FOR p IN players IF p.isRadiant AND p.account_id IS NOT NULL])) AS r,
           list_sort(list_distinct([p.account_id FOR p IN players IF NOT p.isRadiant AND p.account_id IS NOT NULL])) AS d
    FROM match_docs WHERE radiant_win IS NOT NULL)
  SELECT DISTINCT match_id, CASE WHEN radiant_win THEN r ELSE d END AS winners, CASE WHEN radiant_win THEN d ELSE r END AS losers
  FROM sides WHERE len(r) = 5 AND len(d) = 5 AND len(list_intersect(r, d)) = 0"""


def newton_strengths(results):
    """The exact solution by Newton's method on a dense matrix."""
    ids = sorted({t for _, w, l in results for t in (*w, *l)})
    at = {t: i for i, t in enumerate(ids)}
    x = np.zeros((len(results), len(ids)))
    for row, (_, winners, losers) in enumerate(results):
        x[row, [at[w] for w in winners]], x[row, [at[l] for l in losers]] = 1, -1
    s = np.zeros(len(ids))
    for _ in range(30):
        miss = 1 / (1 + np.exp(x @ s))
        s += np.linalg.solve(x.T @ (x * (miss * (1 - miss))[:, None]) + np.eye(len(s)), x.T @ miss - s)
    return dict(zip(ids, s.tolist()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,name", [(ratings.team_strengths_job, TEAM_RESULTS_SQL, "team_id"),
                                          (ratings.player_impact_job, PLAYER_RESULTS_SQL, "account_id")])
def test_strengths_match_exact_solver(spark, scale, job, sql, name):
    results = duck(data_dir(scale)).sql(sql).fetchall()
    exact = newton_strengths(results)
    found = {r[name]: r for r in job(spark, data_dir(scale)).collect()}
    assert found.keys() == exact.keys()
    played = Counter(i for _, w, l in results for i in (*w, *l))
    won = Counter(i for _, w, _ in results for i in w)
    for i, r in found.items():
        assert (r.results, r.wins) == (played[i], won[i])
        assert math.isclose(r.win_chance, 1 / (1 + math.exp(-exact[i])), rel_tol=5e-4)


def test_strengths_of_one_result_and_none(spark):
    one = spark.createDataFrame([(1, [5], [6])], "match_id long, winners array<long>, losers array<long>")
    found = {r.team: r.win_chance for r in strengths.win_chances(spark, one, "team").collect()}
    exact = newton_strengths([(1, [5], [6])])
    assert found == {i: pytest.approx(1 / (1 + math.exp(-s)), rel=1e-4) for i, s in exact.items()}
    assert strengths.win_chances(spark, one.limit(0), "team").collect() == []


def test_backtest_ignores_later_quarters(spark):
    features = compute_match_features(spark, data_dir("sf0.01")).cache()
    whole = {r.quarter_start: r for r in ratings.walk_forward(spark, features).collect()}
    cut = sorted(whole)[len(whole) // 2]
    early = features.where(features.start_time < int(dt.datetime(cut.year, cut.month, 1, tzinfo=dt.timezone.utc).timestamp()))
    part = {r.quarter_start: r for r in ratings.walk_forward(spark, early).collect()}
    assert part.keys() == {q for q in whole if q < cut}
    for q, r in part.items():
        assert r[:4] == whole[q][:4]
        assert all(a == b or math.isclose(a, b, abs_tol=1e-9) for a, b in zip(r[4:], whole[q][4:]))
    quarters = sorted(whole)
    for before, q in zip(quarters, quarters[1:]):
        assert whole[q].train_rows == whole[before].train_rows + whole[before].test_rows
    assert all(r.area_under_roc > 0.7 for r in whole.values() if r.train_rows >= 500 and r.test_rows >= 200)
    assert ratings.walk_forward(spark, features.limit(0)).collect() == []


def test_tasks_of_the_strengths_fit_dont_follow_shuffle_partitions(spark, monkeypatch):
    tasks = []

    class Recorded(strengths.LogisticRegression):
        def fit(self, dataset, *args):
            tasks.append(dataset.rdd.getNumPartitions())
            return super().fit(dataset, *args)

    monkeypatch.setattr(strengths, "LogisticRegression", Recorded)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        results = spark.range(200).selectExpr("array(id % 7) AS winners", "array(7 + id % 5) AS losers")
        assert strengths.fit_strengths(spark, results).count() == 12
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tasks[0] <= spark.sparkContext.defaultParallelism
