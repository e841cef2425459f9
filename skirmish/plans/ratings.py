"""Jobs that rate teams and players, and judge forecasts over time."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skirmish.functions.lineup import feature_array, label
from skirmish.ml import model as wm
from skirmish.ml import strengths as st
from skirmish.plans.form import compute_match_features
from skirmish.session import run_dir
from skirmish.sources.sinks import write_stage
from skirmish.sources.tables import read_table

# Match documents narrowed to who played on which side.
SIDES = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("radiant_win", T.BooleanType()),
    T.StructField("players", T.ArrayType(T.StructType([
        T.StructField("account_id", T.LongType()), T.StructField("isRadiant", T.BooleanType())])))])
RESULT_COLUMNS = ["match_id", "radiant_team_id", "dire_team_id", "radiant_win"]


def _rated(spark: SparkSession, results: DataFrame, name: str) -> DataFrame:
    staged = run_dir(spark, "results")
    write_stage(results, staged)
    return st.win_chances(spark, spark.read.parquet(staged), name)


def team_strengths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's chance against an average team, rated by whom it has beaten and lost to."""
    listed = read_table(spark, tables_dir, "match_index").select(*RESULT_COLUMNS).union(
        read_table(spark, tables_dir, "match_listings").select(*RESULT_COLUMNS))
    return _rated(spark, st.match_results(listed), "team_id")


def player_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's chance to win beside average team-mates, rated by the sides they were on."""
    documents = read_table(spark, tables_dir, "match_docs", SIDES)
    return _rated(spark, st.lineup_results(documents), "account_id")


def walk_forward(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Forecast each calendar quarter of match features (UTC) with a model fitted on
    all earlier quarters.

    One row per quarter whose earlier rows hold both labels.  Rows are stored by
    quarter, so a fit reads earlier quarters only.  Quarters are few; the fits and
    the sorts behind the areas run on the cluster.
    """
    rows_dir = run_dir(spark, "quarters")
    quarter = F.trunc(F.timestamp_seconds("start_time").cast("date"), "quarter")
    rows = features.select(quarter.alias("quarter_start"), label().alias("label"),
                           array_to_vector(feature_array()).alias("features"))
    rows.write.partitionBy("quarter_start").parquet(rows_dir)
    rows = spark.read.schema(rows.schema).parquet(rows_dir)
    quarters = rows.groupBy("quarter_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("won")).orderBy("quarter_start").collect()
    found, earlier, earlier_won = [], 0, 0
    for q in quarters:
        if 0 < earlier_won < earlier:
            train = rows.where(F.col("quarter_start") < F.lit(q.quarter_start)).select("label", "features")
            tested = wm.score(wm.fit_win_model(train), rows.where(F.col("quarter_start") == F.lit(q.quarter_start))).select(
                "label", "probability", "prediction").cache()
            area = wm.area_under_roc(tested) if 0 < q.won < q.n else None
            found.append((q.quarter_start, earlier, q.n, q.won / q.n, area, wm.accuracy(tested).first()[0]))
            tested.unpersist()
        earlier, earlier_won = earlier + q.n, earlier_won + q.won
    return spark.createDataFrame(found, "quarter_start date, train_rows long, test_rows long, radiant_win_share double, "
                                        "area_under_roc double, accuracy double")


def walk_forward_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the win model, trained on earlier quarters only, would have forecast each quarter."""
    return walk_forward(spark, compute_match_features(spark, tables_dir))
