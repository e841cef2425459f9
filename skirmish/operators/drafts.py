"""How heroes do together and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hero_picks(matches: DataFrame) -> DataFrame:
    """Distinct picks: match, patch (null is a patch too), outcome, side and hero, and whether the pick won."""
    p = F.explode("players").alias("p")
    picks = matches.select("match_id", "patch", "radiant_win", p).select(
        "match_id", "patch", "radiant_win", "p.isRadiant", "p.hero_id")
    known = picks.dropna(subset=["match_id", "radiant_win", "isRadiant", "hero_id"]).distinct()
    return known.withColumn("won", (F.col("radiant_win") == F.col("isRadiant")).cast("int"))


def hero_pairings(picks: DataFrame) -> DataFrame:
    """Per patch, pair of heroes and whether they were on one side: pairings, how many
    the first hero won, and both heroes' share of won picks in the patch.

    Picks meet inside one match and outcome, where every hero occurs once or twice.
    """
    a, b = picks.alias("a"), picks.alias("b")
    met = a.join(b, (F.col("a.match_id") == F.col("b.match_id")) & F.col("a.patch").eqNullSafe(F.col("b.patch"))
                 & (F.col("a.radiant_win") == F.col("b.radiant_win")) & (F.col("a.hero_id") < F.col("b.hero_id")))
    pairs = met.groupBy(F.col("a.patch"), F.col("a.hero_id"), F.col("b.hero_id").alias("other_hero_id"),
                        (F.col("a.isRadiant") == F.col("b.isRadiant")).alias("same_side")).agg(
        F.count(F.lit(1)).alias("pairings"), F.sum("a.won").alias("wins"))
    shares = picks.groupBy("patch", "hero_id").agg(F.avg("won").alias("share"))
    for hero, name in (("hero_id", "hero_win_share"), ("other_hero_id", "other_win_share")):
        one = shares.select(F.col("patch").alias("_patch"), F.col("hero_id").alias("_hero"), F.col("share").alias(name))
        pairs = pairs.join(one, F.col("patch").eqNullSafe(F.col("_patch")) & (F.col(hero) == F.col("_hero"))).drop("_patch", "_hero")
    return pairs
