"""Strengths of teams or players from results (a penalised Bradley-Terry model).

A result is a row with the arrays ``winners`` and ``losers``: one team each, or
all players of a side.  A side is as strong as its members together.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.functions.ordering import with_global_position

SIDE = 5


def match_results(matches: DataFrame) -> DataFrame:
    """Distinct results between teams; rows without a winner or with one team give none."""
    won = F.col("radiant_win")
    radiant, dire = F.array("radiant_team_id"), F.array("dire_team_id")
    known = matches.where("match_id IS NOT NULL AND radiant_win IS NOT NULL AND radiant_team_id <> dire_team_id")
    return known.select("match_id", F.when(won, radiant).otherwise(dire).alias("winners"),
                        F.when(won, dire).otherwise(radiant).alias("losers")).distinct()


def lineup_results(matches: DataFrame) -> DataFrame:
    """Distinct results between line-ups of five different known players each."""
    def side(radiant: bool) -> Column:
        here = F.filter("players", lambda p: (p["isRadiant"] == radiant) & p["account_id"].isNotNull())
        return F.array_sort(F.array_distinct(F.transform(here, lambda p: p["account_id"])))

    won = F.col("radiant_win")
    sides = matches.where(won.isNotNull()).select("match_id", "radiant_win", side(True).alias("r"), side(False).alias("d"))
    full = sides.where((F.size("r") == SIDE) & (F.size("d") == SIDE) & ~F.arrays_overlap("r", "d"))
    return full.select("match_id", F.when(won, F.col("r")).otherwise(F.col("d")).alias("winners"),
                       F.when(won, F.col("d")).otherwise(F.col("r")).alias("losers")).distinct()


def _members(results: DataFrame, *keep: str) -> DataFrame:
    """One row per member of a result: ``id``, and ``won`` as 1 or 0."""
    return results.select(*keep, F.explode(F.concat(
        F.transform("winners", lambda x: F.struct(x.alias("id"), F.lit(1).alias("won"))),
        F.transform("losers", lambda x: F.struct(x.alias("id"), F.lit(0).alias("won"))))).alias("m")).select(*keep, "m.*")


def records(results: DataFrame) -> DataFrame:
    """``id, results, wins``: how many results each one is in, and how many they won."""
    return _members(results).groupBy("id").agg(F.count(F.lit(1)).alias("results"), F.sum("won").alias("wins"))


def fit_strengths(spark: SparkSession, results: DataFrame) -> DataFrame:
    """``id, strength``: the strengths s that maximise the likelihood of the results,
    with chance 1 / (1 + exp(L - W)) each for the summed strengths W and L of winners
    and losers, less half the sum of all squared strengths.

    That is a logistic regression without intercept, in which a result is a row with
    +1 for winners and -1 for losers, and its mirror image with the other label.  Only
    the vector of strengths, one number for each id, passes the driver.
    """
    sides = ["winners", "losers"]
    ids = _members(results).select("id").distinct()
    numbered = with_global_position(ids, ["id"], "at", start=0).cache()
    n_ids = numbered.count()
    if not n_ids:
        return spark.createDataFrame([], "id long, strength double")
    repeated = results.groupBy(*sides).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    vector = F.udf(lambda members, label: Vectors.sparse(
        n_ids, {m["at"]: 1.0 if m["won"] == label else -1.0 for m in members}), VectorUDT())
    rows = (_members(repeated, *sides, "weight").join(numbered, "id")
            .groupBy(*sides, "weight").agg(F.collect_list(F.struct("at", "won")).alias("members"))
            .withColumn("label", F.explode(F.array(F.lit(0), F.lit(1))))
            .select("label", "weight", vector("members", "label").alias("features"))).cache()
    total = rows.agg(F.sum("weight")).first()[0]
    # The regression minimises the mean loss, hence the penalty is divided by the number of results;
    # every result is there twice.
    # Every task returns a whole vector of strengths at every step, so there are as many tasks as can run at once.
    model = LogisticRegression(family="binomial", fitIntercept=False, standardization=False, weightCol="weight",
                               regParam=2 / total, elasticNetParam=0.0, maxIter=1000, tol=1e-12).fit(
                                   rows.coalesce(spark.sparkContext.defaultParallelism))
    strengths = spark.createDataFrame([(i, float(s)) for i, s in enumerate(model.coefficients.toArray())],
                                      "at long, strength double")
    rows.unpersist()
    return numbered.join(strengths, "at").select("id", "strength")


def win_chances(spark: SparkSession, results: DataFrame, name: str) -> DataFrame:
    """Records and ``win_chance``, the chance against an average opponent, of every ``name``."""
    return records(results).join(fit_strengths(spark, results), "id").select(
        F.col("id").alias(name), "results", "wins", (1 / (1 + F.exp(-F.col("strength")))).alias("win_chance"))
