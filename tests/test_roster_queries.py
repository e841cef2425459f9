"""Roster and matchup jobs against SQL statements of their expected results."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, data_dir, duck
from skirmish.plans import rosters, rosters_sql

CASES = [
    (rosters.current_members_job, rosters_sql.CURRENT_MEMBERS_SQL),
    (rosters.top_members_job, rosters_sql.TOP_MEMBERS_SQL),
    (rosters.matchup_sides_job, rosters_sql.MATCHUP_SIDES_SQL),
    (rosters.rostered_player_form_job, rosters_sql.ROSTERED_PLAYER_FORM_SQL),
    (rosters.matchup_features_job, rosters_sql.MATCHUP_FEATURES_SQL),
    (rosters.strict_matchup_features_job, rosters_sql.STRICT_MATCHUP_FEATURES_SQL),
    (rosters.matchup_readiness_job, rosters_sql.MATCHUP_READINESS_SQL),
    (rosters.new_team_ids_job, rosters_sql.NEW_TEAM_IDS_SQL),
    (rosters.new_team_members_job, rosters_sql.NEW_TEAM_MEMBERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_rosters_stores_and_reruns_empty(spark, scale, scratch):
    tables = data_dir(scale)
    first = rosters.refresh_rosters_job(spark, tables, scratch)
    assert_same_rows(first, duck(tables), rosters_sql.REFRESH_ROSTERS_SQL,
                     ["team_id", "rank", "account_id", "games_played"])
    stored = spark.read.parquet(f"{scratch}/rosters")
    assert_same_rows(stored, duck(tables), rosters_sql.REFRESH_ROSTERS_SQL,
                     ["team_id", "rank", "account_id", "games_played"])
    again = rosters.refresh_rosters_job(spark, tables, scratch)
    assert again.isEmpty()
    assert spark.read.parquet(f"{scratch}/rosters").count() == stored.count()


def test_roster_ties_go_to_list_position(spark):
    """Eight members; a tie on games played goes to the earlier position."""
    from skirmish.operators.rosters import top_members

    rows = [(1, 0, 18, 99, False), (1, 1, 17, 98, None), (1, 2, 16, 10, True),
            (1, 3, 15, 50, True), (1, 4, 14, 40, True), (1, 5, 13, 30, True),
            (1, 6, 12, 20, True), (1, 7, 11, 10, True)]
    df = spark.createDataFrame(rows, "team_id long, member_pos int, account_id long, "
                                     "games_played int, is_current_team_member boolean")
    got = [r.account_id for r in top_members(df.orderBy("member_pos", ascending=False))
           .orderBy("rank").collect()]
    assert got == [15, 14, 13, 12, 16]
