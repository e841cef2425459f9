"""Small hand-worked cases for form, lineups and matchups."""

from __future__ import annotations

from skirmish import schemas
from skirmish.operators import form as fo
from skirmish.operators import lineups as lu
from skirmish.operators import rosters as ro


def _history(spark, null_player_in_103=True):
    """Players 1-10 over matches 101-104; 1-5 are Radiant in even matches;
    Radiant wins the first two.  Player 3 is anonymous in match 103."""
    docs = []
    for m in range(1, 5):
        players = []
        for a in range(1, 11):
            radiant = (a <= 5) == (m % 2 == 0)
            account = None if (null_player_in_103 and m == 3 and a == 3) else a
            players.append({"account_id": account, "kills": a * m, "deaths": a + m,
                            "assists": 2 * m, "gold_per_min": 100 * a + 10 * m,
                            "radiant_win": m <= 2, "isRadiant": radiant})
        docs.append((100 + m, 1000 * m, players))
    return spark.createDataFrame(docs, schemas.MATCH_FORM)


def test_form_and_lineups(spark):
    rows = fo.player_rows(_history(spark))
    assert rows.count() == 39
    prior = fo.prior_form(rows)
    assert prior.count() == 29
    feats = {r.match_id: r for r in lu.match_features(prior).collect()}
    assert sorted(feats) == [102, 104]
    assert feats[102].radiant_win is True and feats[104].radiant_win is False
    assert feats[102].kills_avg == [6, 7, 8, 9, 10, 1, 2, 3, 4, 5]
    assert feats[104].kills_avg == [12, 14, 16, 18, 20, 2, 4, 4.5, 8, 10]
    assert feats[104].deaths_avg == [8, 9, 10, 11, 12, 3, 4, 4.5, 6, 7]
    assert feats[104].assists_avg == [4, 4, 4, 4, 4, 4, 4, 3, 4, 4]
    assert feats[104].gold_per_min_avg == [620, 720, 820, 920, 1020, 120, 220, 315, 420, 520]


def test_player_order_and_copies(spark):
    docs = _history(spark)
    shuffled = docs.selectExpr("match_id", "start_time", "reverse(players) AS players")
    a = lu.match_features(fo.prior_form(fo.player_rows(docs))).collect()
    b = lu.match_features(fo.prior_form(fo.player_rows(shuffled))).collect()
    assert sorted(a) == sorted(b)
    twice = docs.unionByName(docs.where("match_id = 104"))
    rows = fo.player_rows(twice)
    assert rows.count() == 49
    feats = lu.match_features(fo.prior_form(rows)).collect()
    assert [r.match_id for r in feats] == [102]


def test_six_against_four_needs_strict_to_go(spark):
    docs = _history(spark, null_player_in_103=False)
    flipped = docs.selectExpr(
        "match_id", "start_time",
        "transform(players, p -> IF(match_id = 104 AND p.account_id = 6, "
        "named_struct('account_id', p.account_id, 'kills', p.kills, 'deaths', p.deaths, "
        "'assists', p.assists, 'gold_per_min', p.gold_per_min, 'radiant_win', p.radiant_win, "
        "'isRadiant', true), p)) AS players")
    prior = fo.prior_form(fo.player_rows(flipped))
    assert 104 in [r.match_id for r in lu.match_features(prior).collect()]
    assert 104 not in [r.match_id for r in lu.match_features(prior, strict=True).collect()]


def test_matchup_latest_form(spark):
    rows = fo.player_rows(_history(spark))
    members = spark.createDataFrame(
        [(1, a - 1, a, 10, True) for a in range(1, 6)] + [(2, a - 6, a, 10, True)
                                                         for a in range(6, 11)],
        "team_id long, member_pos int, account_id long, games_played int, "
        "is_current_team_member boolean")
    matchups = spark.createDataFrame([(7, 1, 2), (7, 1, 2)],
                                     "matchup_id long, radiant_team_id long, dire_team_id long")
    sides = ro.matchup_sides(matchups, ro.top_members(members))
    got = ro.matchup_features(rows, sides).collect()
    assert len(got) == 1
    assert got[0].kills_avg == [15, 17.5, 20, 22.5, 25, 2.5, 5, 7, 10, 12.5]
    extra = spark.createDataFrame([(1, 5, 99, 50, True)], members.schema)
    sides = ro.matchup_sides(matchups, ro.top_members(members.unionByName(extra)))
    assert ro.matchup_features(rows, sides).count() == 0


def test_current_form_after_a_match_is_prior_form_at_the_next(spark):
    rows = fo.player_rows(_history(spark))
    current = {(r.account_id, r.match_id): r.kills_avg for r in fo.current_form(rows).collect()}
    prior = {(r.account_id, r.match_id): r.kills_avg for r in fo.prior_form(rows).collect()}
    order = sorted({m for _, m in current})
    for (player, match), avg in prior.items():
        earlier = [m for m in order if m < match and (player, m) in current]
        assert current[(player, earlier[-1])] == avg


def test_latest_form_from_last_chunk_equals_full_history(spark):
    from compare import data_dir
    from skirmish.sources.tables import read_table

    docs = read_table(spark, data_dir("odd"), "match_docs", schemas.MATCH_FORM)
    rows = fo.player_rows(docs)
    for chunk in (3600, fo.WEEK, 10 ** 12):
        full = fo.latest_form(fo.current_form(rows, chunk_seconds=chunk,
                                              keep=("account_id", "match_id", "start_time")))
        last = fo.latest_current_form(rows, chunk_seconds=chunk).select(full.columns)
        assert full.exceptAll(last).isEmpty() and last.exceptAll(full).isEmpty()
        # Too many players to broadcast: the join shuffles instead.
        wide = fo.latest_current_form(rows, chunk_seconds=chunk, players=10 ** 9)
        wide = wide.select(full.columns)
        assert full.exceptAll(wide).isEmpty() and wide.exceptAll(full).isEmpty()
