"""What was known before a match: expected results as SQL, and later matches that change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duck
from skirmish.operators.asof import latest_before
from skirmish.operators.expected import scheduled_features
from skirmish.operators.form import form_before
from skirmish.plans import form, form_sql, rosters
from skirmish.sources.tables import read_table

CASES = [(form.pre_match_features_job, form_sql.PRE_MATCH_FEATURES_SQL), (form.hero_pairings_job, form_sql.HERO_PAIRINGS_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, job, sql):
    assert assert_same_rows(job(spark, data_dir(scale)), duck(data_dir(scale)), sql)


def test_latest_before_looks_back_over_chunks(spark):
    events = [(1, 5, 1, "a"), (1, 25, 2, "b"), (1, 25, 4, "c"), (2, 3, 9, "x")]
    asked = [(1, 5, 1), (1, 5, 2), (1, 25, 4), (1, 25, 5), (1, 990, 0), (2, 3, 9), (3, 50, 1), (None, 50, 1)]
    found = latest_before(spark.createDataFrame([(*r, i) for i, r in enumerate(asked)], "k long, start_time long, match_id long, i int"),
                          spark.createDataFrame(events, "k long, start_time long, match_id long, v string"), "k", ["v"], chunk_seconds=10)
    assert {r.i: r.v for r in found.collect()} == {1: "a", 2: "b", 3: "c", 4: "c"}


def test_later_matches_never_change_a_matchup(spark):
    tables = data_dir("sf0.01")
    sides, matchups = rosters.sides(spark, tables), read_table(spark, tables, "matchups")
    rows = form.player_rows(spark, tables)
    now = scheduled_features(sides, matchups, rows)
    # All matchups are scheduled after the last match: the form is the latest one.
    latest = {r.matchup_id: r for r in rosters.matchup_features_job(spark, tables).collect()}
    found = {r.matchup_id: r for r in now.collect()}
    assert latest and all(found[m] == r for m, r in latest.items())
    later = rows.withColumn("start_time", F.lit(4_000_000_000)).withColumn("kills", F.lit(99).cast("long"))
    assert {r.matchup_id: r for r in scheduled_features(sides, matchups, rows.unionByName(later)).collect()} == found
    half = matchups.withColumn("scheduled_at", F.timestamp_seconds(F.lit(1_735_689_600)))
    early = rows.where("start_time < 1735689600")
    assert sorted(scheduled_features(sides, half, rows).collect()) == sorted(scheduled_features(sides, matchups, early).collect())


def test_form_before_sums_earlier_rows_over_chunks(spark):
    rows = spark.createDataFrame([(1, 5, 1, 4), (1, 25, 2, 8), (1, 25, 2, 8), (1, 25, 4, 0), (2, 3, 9, 7)],
                                 "account_id long, start_time long, match_id long, kills long")
    asked = [(1, 5, 1), (1, 5, 2), (1, 25, 2), (1, 25, 4), (1, 990, 0), (1, 990, 0), (2, 3, 9), (3, 50, 1), (None, 50, 1)]
    found = form_before(rows, spark.createDataFrame([(*r, i) for i, r in enumerate(asked)],
                                                    "account_id long, start_time long, match_id long, i int"), ["kills"], chunk_seconds=10)
    assert {r.i: r.kills_avg for r in found.collect()} == {1: 4.0, 2: 4.0, 3: 20 / 3, 4: 5.0, 5: 5.0}


def test_players_are_not_looked_up_again_and_again(spark):
    plan = form.pre_match_features_job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 14
