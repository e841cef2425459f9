"""Line-ups and form as they were known before a match began."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skirmish.functions.lineup import order_by_side, side_struct
from skirmish.operators import form as fo
from skirmish.operators.asof import latest_before
from skirmish.schemas import STATS

TEAM_SIZE = 5


def line_ups(documents: DataFrame, team_size: int = TEAM_SIZE) -> DataFrame:
    """``team_id, start_time, match_id, line_up``: sides whose player rows name exactly ``team_size`` players."""
    def side(team: str, radiant: bool) -> Column:
        complete = lambda p: reduce(and_, [p[f].isNotNull() for f in ("account_id", *STATS, "radiant_win")])
        here = F.filter("players", lambda p: (p["isRadiant"] == radiant) & complete(p))
        return F.struct(F.col(team).alias("team_id"), F.array_sort(F.array_distinct(
            F.transform(here, lambda p: p["account_id"]))).alias("players"))

    # A side moves as one row, and equal sides of copies are combined before they move.
    sides = documents.select(*fo.ORDER, F.inline(F.array(side("radiant_team_id", True), side("dire_team_id", False))))
    sides = fo.drop_incomplete(sides).groupBy("team_id", *fo.ORDER).agg(
        F.array_distinct(F.flatten(F.collect_set("players"))).alias("line_up"))
    return sides.where(F.size("line_up") == team_size)


def known_form(players: DataFrame, player_rows: DataFrame, key: Sequence[str], entries: int = 2 * TEAM_SIZE) -> DataFrame:
    """One row per ``key`` whose ``players`` (key, account_id, is_radiant, start_time,
    match_id) have ``entries`` averages over their rows strictly before that time."""
    found = fo.form_before(player_rows, players.select(*dict.fromkeys(["account_id", *fo.ORDER, *key, "is_radiant"])))
    grouped = found.groupBy(*key).agg(F.collect_list(side_struct()).alias("_lineup"))
    return grouped.where(F.size("_lineup") == entries).select(
        *key, *[order_by_side(F.col("_lineup"), s).alias(f"{s}_avg") for s in STATS])


def pre_match_features(listed: DataFrame, documents: DataFrame) -> DataFrame:
    """Features of listed matches (match_id, start_time, both team ids, radiant_win)
    from each team's latest earlier line-up and its players' form at that moment.

    Who really played, and anything later, never matters.  Matches of a team without
    an earlier line-up are left out.
    """
    key = ["match_id", "start_time", "radiant_team_id", "dire_team_id", "radiant_win"]
    listed = listed.select(*key).dropna().distinct()
    side = lambda team, radiant: F.struct(F.col(team).alias("team_id"), F.lit(radiant).alias("is_radiant"))
    sides = listed.select(*key, F.inline(F.array(side("radiant_team_id", 1), side("dire_team_id", 0))))
    expected = latest_before(sides, line_ups(documents), "team_id", ["line_up"])
    players = expected.select(*key, "is_radiant", F.explode("line_up").alias("account_id"))
    return known_form(players, fo.player_rows(documents), key)


def scheduled_features(sides: DataFrame, matchups: DataFrame, player_rows: DataFrame) -> DataFrame:
    """Features of upcoming matchups from the rosters' form when the matchup is
    scheduled: matches from that second on never change them."""
    when = matchups.groupBy("matchup_id").agg(F.unix_seconds(F.min("scheduled_at")).alias("start_time"))
    # No match has this id, so a match that starts in the same second doesn't count as earlier.
    players = sides.select("matchup_id", "account_id", "is_radiant").join(when, "matchup_id").withColumn(
        "match_id", F.lit(-(1 << 63)).cast("long"))
    return known_form(players, fo.rows_of(player_rows, players), ["matchup_id"])
