"""Team rosters and upcoming matchups.

A team's roster is its five current members with the most games played,
ties going to the earlier position in the team's member list.  Matchups pair
a Radiant roster with a Dire roster; their features are the rostered
players' latest current form, laid out like match features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skirmish.operators import form as fo
from skirmish.operators import lineups as lu
from skirmish.operators.joins import BROADCAST_ROWS
from skirmish.schemas import STATS


def current_members(members: DataFrame) -> DataFrame:
    """Members whose current-member flag is true (false and null both go)."""
    return members.where(F.col("is_current_team_member") == F.lit(True))


def top_members(members: DataFrame, k: int = 5) -> DataFrame:
    """Each team's ``k`` current members with the most games; ties go to the
    lower ``member_pos``.  The rank filter is planned as a group limit that
    also runs before the shuffle, so a huge member list never moves whole."""
    w = Window.partitionBy("team_id").orderBy(F.desc("games_played"), F.asc("member_pos"))
    ranked = current_members(members).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "team_id", F.col("rank").cast("int").alias("rank"), "account_id", "games_played")


def distinct_matchups(matchups: DataFrame) -> DataFrame:
    """Repeated matchup rows count once (rows sharing an id are copies)."""
    return matchups.dropDuplicates(["matchup_id"])


def matchup_sides(matchups: DataFrame, rosters: DataFrame) -> DataFrame:
    """Both rosters of each matchup stacked and tagged by side (1 Radiant,
    0 Dire); a player on both rosters appears twice.  Each matchup's two team
    ids are stacked first, so the rosters are joined once."""
    m = distinct_matchups(matchups).where(
        F.col("radiant_team_id").isNotNull() & F.col("dire_team_id").isNotNull())
    teams = m.select("matchup_id", F.explode(F.array(
        F.struct(F.lit(1).alias("is_radiant"), F.col("radiant_team_id").alias("team_id")),
        F.struct(F.lit(0).alias("is_radiant"), F.col("dire_team_id").alias("team_id")),
    )).alias("side")).select("matchup_id", "side.is_radiant", "side.team_id")
    return teams.join(rosters.select("team_id", "account_id"), "team_id").select(
        "matchup_id", "is_radiant", "account_id")


def _rostered(rows: DataFrame, sides: DataFrame) -> tuple[DataFrame, int]:
    ids = sides.select("account_id").distinct()
    n = ids.limit(BROADCAST_ROWS + 1).count()
    if n <= BROADCAST_ROWS:
        return rows.join(F.broadcast(ids), "account_id", "left_semi"), n
    return rows.join(ids, "account_id", "left_semi"), n


def rostered_rows(rows: DataFrame, sides: DataFrame) -> DataFrame:
    """Player rows of rostered players only, selected before any window.  The
    rostered ids are broadcast when their count is small, so a busy player's
    rows are filtered where they are read rather than shuffled together."""
    return _rostered(rows, sides)[0]


def rostered_latest_form(rows: DataFrame, sides: DataFrame,
                         stats: Sequence[str] = STATS) -> DataFrame:
    """Latest current form (ties kept) of every rostered player."""
    selected, players = _rostered(rows, sides)
    return fo.latest_current_form(selected, stats, players=players)


def matchup_features(rows: DataFrame, sides: DataFrame, team_size: int = 5,
                     strict: bool = False, stats: Sequence[str] = STATS) -> DataFrame:
    """One row per matchup whose sides hold exactly ``2 * team_size`` latest
    form entries, with the averages in side-then-player order."""
    latest = rostered_latest_form(rows, sides, stats).select(
        "account_id", *[f"{s}_avg" for s in stats])
    entries = sides.join(latest, "account_id")
    full = lu.complete_lineups(entries, "matchup_id", team_size, strict)
    return lu.collect_lineups(full, "matchup_id", stats, outcomes=False)


def matchup_readiness(matchups: DataFrame, sides: DataFrame, latest: DataFrame,
                      team_size: int = 5) -> DataFrame:
    """Per matchup: roster sizes, latest-form entries, blocking players, and
    whether exactly ``2 * team_size`` entries exist."""
    per_player = latest.groupBy("account_id").agg(F.count(F.lit(1)).alias("latest_rows"))
    entries = (sides.join(per_player, "account_id", "left")
               .withColumn("latest_rows", F.coalesce("latest_rows", F.lit(0))))
    per_matchup = entries.groupBy("matchup_id").agg(
        F.count(F.when(F.col("is_radiant") == 1, 1)).alias("radiant_players"),
        F.count(F.when(F.col("is_radiant") == 0, 1)).alias("dire_players"),
        F.sum("latest_rows").alias("entries"),
        F.count(F.when(F.col("latest_rows") != 1, 1)).alias("blocking"))
    ids = distinct_matchups(matchups).select("matchup_id")
    out = ids.join(per_matchup, "matchup_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "matchup_id",
        F.coalesce("radiant_players", zero).alias("radiant_players"),
        F.coalesce("dire_players", zero).alias("dire_players"),
        F.coalesce("entries", zero).alias("entries"),
        F.coalesce("blocking", zero).alias("blocking"),
        (F.coalesce("entries", zero) == 2 * team_size).alias("ready"))


def new_team_ids(snapshots: DataFrame) -> DataFrame:
    """Teams of the latest list that appear in no earlier list.

    A team is new exactly when its earliest listing is the latest list, so
    this is one per-team aggregate compared with the one-row global maximum.
    """
    per_team = snapshots.groupBy("team_id").agg(F.min("listed_at").alias("_first"))
    latest = snapshots.agg(F.max("listed_at").alias("_latest"))
    return (per_team.join(F.broadcast(latest), per_team["_first"] == latest["_latest"])
            .select("team_id"))


def members_of_teams(members: DataFrame, team_ids: DataFrame) -> DataFrame:
    """The member lists of the given teams (each row once)."""
    return members.join(team_ids.select("team_id").distinct(), "team_id", "left_semi")


def head_to_head(matchups: DataFrame, listings: DataFrame) -> DataFrame:
    """Earlier results between the two teams of each matchup.

    ``listings`` are listed matches with both teams, the winner's side and the
    start time; a match listed several times counts once per reported winner.
    """
    won = F.col("radiant_win")
    results = listings.where((F.col("radiant_team_id") != F.col("dire_team_id")) & won.isNotNull()
                             & F.col("match_id").isNotNull()).select(
        "match_id", F.when(won, F.col("radiant_team_id")).otherwise(F.col("dire_team_id")).alias("winner"),
        F.when(won, F.col("dire_team_id")).otherwise(F.col("radiant_team_id")).alias("loser"), "start_time")
    pairs = (results.groupBy("match_id", "winner", "loser").agg(F.max("start_time").alias("start_time"))
             .groupBy("winner", "loser").agg(F.count(F.lit(1)).alias("wins"), F.max("start_time").alias("last")))
    upcoming = matchups.select("matchup_id", "radiant_team_id", "dire_team_id").dropDuplicates(["matchup_id"])
    r, d = pairs.alias("r"), pairs.alias("d")
    return (upcoming.alias("m")
            .join(r, (F.col("r.winner") == F.col("m.radiant_team_id")) & (F.col("r.loser") == F.col("m.dire_team_id")), "left")
            .join(d, (F.col("d.winner") == F.col("m.dire_team_id")) & (F.col("d.loser") == F.col("m.radiant_team_id")), "left")
            .select("matchup_id", F.coalesce("r.wins", F.lit(0)).alias("radiant_team_wins"),
                    F.coalesce("d.wins", F.lit(0)).alias("dire_team_wins"),
                    F.greatest("r.last", "d.last").alias("last_met")))
