"""Jobs over team lists, member lists and upcoming matchups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.operators import form as fo
from skirmish.operators import rosters as ro
from skirmish.operators.expected import scheduled_features
from skirmish.plans.form import player_rows
from skirmish.session import run_dir
from skirmish.sources.sinks import write_by_key, write_stage
from skirmish.sources.tables import read_table
from skirmish.sources.versions import current_table, replace_table


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "team_members")


def sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both rosters of every upcoming matchup, tagged by side."""
    rosters = ro.top_members(_members(spark, tables_dir))
    return ro.matchup_sides(read_table(spark, tables_dir, "matchups"), rosters)


def current_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team members whose current-member flag is true."""
    return ro.current_members(_members(spark, tables_dir)).select(
        "team_id", "member_pos", "account_id", "games_played")


def top_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's starting five."""
    return ro.top_members(_members(spark, tables_dir))


def matchup_sides_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both rosters of every upcoming matchup, tagged by side."""
    return sides(spark, tables_dir)


def rostered_player_form_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full current-form history of rostered players, computed for them only."""
    rows = ro.rostered_rows(player_rows(spark, tables_dir), sides(spark, tables_dir))
    return fo.current_form(rows, keep=("account_id", "match_id", "start_time"))


def matchup_features_job(spark: SparkSession, tables_dir: str,
                         strict: bool = False) -> DataFrame:
    """Both rosters' latest form per upcoming matchup, laid out like match features."""
    return ro.matchup_features(player_rows(spark, tables_dir), sides(spark, tables_dir),
                               strict=strict)


def strict_matchup_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matchup features of matchups with five latest-form entries per side."""
    return matchup_features_job(spark, tables_dir, strict=True)


def matchup_readiness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each matchup can be scored, and how many rostered players block it."""
    s = sides(spark, tables_dir)
    latest = ro.rostered_latest_form(player_rows(spark, tables_dir), s)
    return ro.matchup_readiness(read_table(spark, tables_dir, "matchups"), s, latest)


def new_team_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams of the latest team list that no earlier list held."""
    return ro.new_team_ids(read_table(spark, tables_dir, "team_snapshots"))


def new_team_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member lists of the new teams, current and former members alike."""
    new = ro.new_team_ids(read_table(spark, tables_dir, "team_snapshots"))
    return ro.members_of_teams(_members(spark, tables_dir), new).select(
        "team_id", "member_pos", "account_id", "games_played", "is_current_team_member")


def refresh_rosters(spark: SparkSession, snapshots: DataFrame, members: DataFrame,
                    store_dir: str) -> DataFrame:
    """Pick and store the starting five of every team new in the latest list.

    Teams count as known when an earlier list or the stored team list
    (``<store_dir>/teams``) holds them.  Rosters are written first, one
    folder per team replacing that team's earlier roster
    (``<store_dir>/rosters``); only then is the stored team list replaced by
    the latest list, so an interrupted run is simply repeated.
    """
    teams_dir, rosters_dir = f"{store_dir}/teams", f"{store_dir}/rosters"
    cols = snapshots.columns
    latest_time = snapshots.agg(F.max("listed_at").alias("_latest"))
    at_latest = snapshots["listed_at"] == latest_time["_latest"]
    latest_list = snapshots.join(F.broadcast(latest_time), at_latest).select(*cols)
    known = snapshots.join(F.broadcast(latest_time), at_latest, "left_anti").select("team_id")
    stored_list = current_table(spark, teams_dir)
    if stored_list is not None:
        known = known.unionByName(stored_list.select("team_id"))
    new = latest_list.select("team_id").distinct().join(known, "team_id", "left_anti")
    rosters = ro.top_members(ro.members_of_teams(members, new))
    # Materialise this run's rosters (also the returned result) before the
    # stored team list they were derived from is replaced.
    staged = f"{store_dir}/runs/{uuid.uuid4().hex[:12]}"
    write_stage(rosters, staged)
    written = spark.read.parquet(staged)
    if not written.isEmpty():
        write_by_key(written, ["team_id"], rosters_dir)
    replace_table(latest_list, teams_dir)
    return written


def refresh_rosters_job(spark: SparkSession, tables_dir: str,
                        store_dir: str | None = None) -> DataFrame:
    """Store the starting five of every new team, then the latest team list."""
    store_dir = store_dir or run_dir(spark, "roster_store")
    return refresh_rosters(spark, read_table(spark, tables_dir, "team_snapshots"),
                           _members(spark, tables_dir), store_dir)


def matchup_head_to_head_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the teams of each upcoming matchup have met, and who won."""
    columns = ["match_id", "radiant_team_id", "dire_team_id", "radiant_win", "start_time"]
    listed = read_table(spark, tables_dir, "match_index").select(*columns).union(
        read_table(spark, tables_dir, "match_listings").select(*columns))
    return ro.head_to_head(read_table(spark, tables_dir, "matchups"), listed)


def scheduled_matchup_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both rosters' form at each matchup's scheduled time, laid out like match features."""
    return scheduled_features(sides(spark, tables_dir), read_table(spark, tables_dir, "matchups"), player_rows(spark, tables_dir))
