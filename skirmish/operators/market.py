"""Bookmakers' odds beside the model's forecasts of the same matchups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DECIMAL_ODDS = r"^[0-9]+(\.[0-9]+)?$"


def plain_name(name: Column) -> Column:
    """A name without case, outer white space and the length of its gaps; accents stay."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))


def current_names(snapshots: DataFrame) -> DataFrame:
    """``team_id, name``: the distinct plain names in the latest team list."""
    latest = snapshots.agg(F.max("listed_at").alias("_latest"))
    return snapshots.join(F.broadcast(latest), F.col("listed_at") == F.col("_latest")).where(
        "team_id IS NOT NULL").select("team_id", plain_name(F.col("name")).alias("name")).distinct()


def forecast_sides(matchups: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Both sides of every forecast matchup: its team, the other team, and the model's chance."""
    both = matchups.select("matchup_id", "radiant_team_id", "dire_team_id").distinct().join(forecasts, "matchup_id")
    p = F.col("probability")
    side = lambda radiant, team, other, chance: F.struct(
        F.lit(radiant).alias("is_radiant"), F.col(team).alias("team_id"), F.col(other).alias("other_id"),
        chance.alias("model_chance"))
    return both.select("matchup_id", F.inline(F.array(
        side(1, "radiant_team_id", "dire_team_id", p), side(0, "dire_team_id", "radiant_team_id", 1 - p))))


def against_forecasts(odds: DataFrame, snapshots: DataFrame, matchups: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row per odds row and side of a forecast matchup that a team of that name plays.

    A name can fit several teams and a team several matchups: ``fits`` counts the
    rows of an odds row, and only 1 is a sure link.  ``market_chance`` is the
    reciprocal of decimal odds, bookmaker's margin included.
    """
    teams = current_names(snapshots)
    named = odds.withColumn("name", plain_name(F.col("team_name"))).join(teams, "name")
    sides = forecast_sides(matchups, forecasts)
    listed = named.select("url", F.col("team_id").alias("other_id"), F.lit(True).alias("_listed")).distinct()
    line = F.expr(f"CASE WHEN money_line RLIKE r'{DECIMAL_ODDS}' THEN try_cast(money_line AS DOUBLE) END")
    market = F.when(line > 1, 1 / line)
    linked = named.join(sides, "team_id").join(listed, ["url", "other_id"], "left")
    return linked.select(
        "url", "row_pos", "matchup_id", "is_radiant", "team_id",
        F.count(F.lit(1)).over(Window.partitionBy("url", "row_pos")).alias("fits"),
        F.coalesce("_listed", F.lit(False)).alias("opponent_listed"), market.alias("market_chance"), "model_chance",
        (F.col("model_chance") - market).alias("edge"))
