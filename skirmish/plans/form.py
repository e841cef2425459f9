"""Jobs over match documents: player rows, form, and per-match features.

Every job takes a session and the folder of landed tables and returns a
DataFrame; jobs that keep a table also take the folder to write it to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.functions.lineup import feature_array, label, widen_slots
from skirmish.operators import form as fo
from skirmish.operators import lineups as lu
from skirmish.operators import splits
from skirmish.operators.drafts import hero_pairings, hero_picks
from skirmish.operators.expected import pre_match_features
from skirmish.schemas import MATCH_HEROES, MATCH_TEAMS, STATS
from skirmish.session import run_dir
from skirmish.sources.sinks import write_stage
from skirmish.sources.tables import match_docs, read_table


def player_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean player rows of every stored match document."""
    return fo.player_rows(match_docs(spark, tables_dir))


def player_match_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per player element of every stored document."""
    return player_rows(spark, tables_dir).select(*fo.PLAYER_ROW_COLUMNS)


def previous_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player row with the stats of the player's previous match."""
    return fo.previous_stats(player_rows(spark, tables_dir))


def prior_form_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leak-free form: averages over each player's strictly earlier matches."""
    return fo.prior_form(player_rows(spark, tables_dir))


def current_form_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasting form: averages up to and including each match."""
    return fo.current_form(player_rows(spark, tables_dir))


def match_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (match, outcome, start time) among player rows that have a history."""
    return lu.match_outcomes(prior_form_job(spark, tables_dir))


def match_lineup_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players with history per match and side, and whether ten remain."""
    sizes = lu.lineup_sizes(prior_form_job(spark, tables_dir))
    return sizes.withColumn("complete", F.col("players") == 10)


def compute_match_features(spark: SparkSession, tables_dir: str,
                           strict: bool = False) -> DataFrame:
    """Match features computed from the landed documents, without writing them."""
    prior = fo.prior_form_collapsed(player_rows(spark, tables_dir))
    return lu.match_features(prior, strict=strict, weight="copies")


def match_features_job(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Compute the match-features table, write it, and return the written table."""
    out_dir = out_dir or run_dir(spark, "match_features")
    write_stage(compute_match_features(spark, tables_dir), out_dir)
    return spark.read.parquet(out_dir)


def strict_match_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match features of matches with exactly five players with history per side."""
    return compute_match_features(spark, tables_dir, strict=True)


def wide_match_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty named feature columns and a numeric label per match feature row."""
    f = compute_match_features(spark, tables_dir)
    return f.select("match_id", "start_time", label().alias("label"), *widen_slots(STATS))


def assemble_feature_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match feature row as a label and its forty values in training order."""
    f = compute_match_features(spark, tables_dir)
    return f.select("match_id", label().alias("label"), feature_array(STATS).alias("features"))


def hash_train_test_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 70/30 assignment of feature rows by a hash of the match id."""
    f = compute_match_features(spark, tables_dir)
    return splits.hash_split(f.select("match_id", label().alias("label")))


def random_train_test_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random 70/30 assignment of feature rows."""
    f = compute_match_features(spark, tables_dir)
    return splits.random_split(f.select("match_id", label().alias("label")))


def last_played_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's latest start time and number of player rows."""
    return fo.last_played(player_rows(spark, tables_dir))


def latest_player_form_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's current form at their latest start time, ties kept."""
    return fo.latest_current_form(player_rows(spark, tables_dir))


def latest_player_form_single_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One latest-form row per player: the means over all the player's rows."""
    return fo.latest_form_single(player_rows(spark, tables_dir))


def conflicting_match_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches whose player rows report both outcomes, with row counts of each."""
    counts = player_rows(spark, tables_dir).groupBy("match_id").agg(
        F.count(F.when(F.col("radiant_win"), 1)).alias("true_rows"),
        F.count(F.when(~F.col("radiant_win"), 1)).alias("false_rows"))
    return counts.where((F.col("true_rows") > 0) & (F.col("false_rows") > 0))


def player_form_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each player's latest match moved their averages."""
    return fo.form_drift(player_rows(spark, tables_dir))


def team_form_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean prior form of the five players of each side of a match."""
    teams = read_table(spark, tables_dir, "match_docs").select("match_id", "radiant_team_id", "dire_team_id")
    return fo.side_form(prior_form_job(spark, tables_dir), teams)


def pre_match_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every listed match from what was known before it began."""
    columns = ["match_id", "start_time", "radiant_team_id", "dire_team_id", "radiant_win"]
    listed = read_table(spark, tables_dir, "match_index").select(*columns).union(
        read_table(spark, tables_dir, "match_listings").select(*columns))
    return pre_match_features(listed, read_table(spark, tables_dir, "match_docs", MATCH_TEAMS))


def hero_pairings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each pair of heroes wins side by side and against each other in every patch."""
    return hero_pairings(hero_picks(read_table(spark, tables_dir, "match_docs", MATCH_HEROES)))
