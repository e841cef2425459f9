"""From player form to one feature row per match.

A match qualifies when exactly ``2 * team_size`` of its player rows have a
history (``strict`` also asks for ``team_size`` per side).  Its averages are
laid out Dire first, then Radiant, each side by account id, and the match
gets one row per distinct outcome its players report.

Scaling.  Rows are shuffled once by match id.  Identical rows (copies of a
document) can arrive collapsed into one row with a copy count, so a match
stored an enormous number of times moves as about ten rows.  Row counts per
match come from a window over that shuffle, and only matches with exactly
ten rows are collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skirmish.functions.lineup import order_by_side, side_struct
from skirmish.schemas import STATS


def lineup_sizes(form: DataFrame, key: str = "match_id") -> DataFrame:
    """Per match: rows with history, and how many on each side."""
    return form.groupBy(key).agg(
        F.count(F.lit(1)).alias("players"),
        F.count(F.when(F.col("is_radiant") == 1, 1)).alias("radiant_players"),
        F.count(F.when(F.col("is_radiant") == 0, 1)).alias("dire_players"),
    )


def complete_lineups(form: DataFrame, key: str = "match_id", team_size: int = 5,
                     strict: bool = False, weight: str | None = None) -> DataFrame:
    """Keep the form rows of matches with exactly ``2 * team_size`` rows
    (each row counting ``weight`` times when rows carry a copy count).

    The counts are windows over the same ``key`` shuffle that the following
    collection uses, so the form is computed once.  A window only streams a
    large group through a spillable buffer; it never gathers it into an array.
    """
    w = Window.partitionBy(key)
    n = F.col(weight) if weight else F.lit(1)
    sized = form.select("*", F.sum(n).over(w).alias("_players"),
                        F.sum(n * F.col("is_radiant")).over(w).alias("_radiant"))
    cond = F.col("_players") == 2 * team_size
    if strict:
        cond = cond & (F.col("_radiant") == team_size)
    return sized.where(cond).drop("_players", "_radiant")


def collect_lineups(form: DataFrame, key: str = "match_id",
                    stats: Sequence[str] = STATS, outcomes: bool = True,
                    weight: str | None = None) -> DataFrame:
    """One row per match with its stat arrays; with ``outcomes`` one row per
    distinct outcome its rows report, with the match's start time.  Rows with
    a ``weight`` count repeat that many times in the arrays."""
    entry = side_struct(stats)
    if weight:
        entry = F.struct(entry.alias("e"), F.col(weight).cast("int").alias("n"))
    aggs = [F.collect_list(entry).alias("_lineup")]
    if outcomes:
        aggs += [F.collect_set("radiant_win").alias("_outcomes"),
                 F.min("start_time").alias("start_time")]
    grouped = form.groupBy(key).agg(*aggs)
    lineup = F.col("_lineup")
    if weight:
        lineup = F.flatten(F.transform(lineup, lambda x: F.array_repeat(x.getField("e"),
                                                                         x.getField("n"))))
    arrays = [order_by_side(lineup, s).alias(f"{s}_avg") for s in stats]
    if not outcomes:
        return grouped.select(key, *arrays)
    return grouped.select(key, F.explode("_outcomes").alias("radiant_win"), "start_time", *arrays)


def match_features(prior: DataFrame, team_size: int = 5, strict: bool = False,
                   stats: Sequence[str] = STATS, weight: str | None = None) -> DataFrame:
    """Prior form rows to one feature row per complete match and outcome;
    ``weight`` names a copy-count column when identical rows were collapsed."""
    return collect_lineups(complete_lineups(prior, "match_id", team_size, strict, weight),
                           "match_id", stats, weight=weight)


def match_outcomes(prior: DataFrame) -> DataFrame:
    """Distinct (match, outcome, start time) among rows with a history."""
    return prior.select("match_id", "radiant_win", "start_time").distinct()
