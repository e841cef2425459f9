"""Physical-plan properties of the main jobs, and independence from input
partitioning."""

from __future__ import annotations

import re

from compare import data_dir
from skirmish import schemas
from skirmish.operators import form as fo
from skirmish.plans import bands, form, rosters
from skirmish.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_match_features_plan(spark):
    plan = _plan(form.compute_match_features(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scans = re.findall(r"ReadSchema: (struct<[^\n]*)", plan)
    assert scans and all("personaname" not in s and "hero_id" not in s for s in scans)
    # Player rows move once by (player, chunk) and once by match; the rest is
    # the small per-chunk totals.
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    big = [s for s in shuffles if "_chunk" in s or s.startswith("match_id")]
    assert len(big) <= 3, shuffles


def test_matchup_features_select_rostered_players_before_windows(spark):
    plan = _plan(rosters.matchup_features_job(spark, data_dir("sf0.01")))
    form_window = plan.find("windowspecdefinition(account_id")
    assert form_window > 0
    below = plan[form_window:]
    assert "LeftSemi" in below, "player rows are not cut to rostered players first"


def test_rating_range_pushes_filter_to_scan(spark):
    plan = _plan(bands.rating_bands_job(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<match_id:bigint,avg_mmr:int>" in plan
    from skirmish.operators.bands import rating_range

    public = read_table(spark, data_dir("sf0.01"), "public_matches").select("match_id", "avg_mmr")
    plan = _plan(rating_range(public, 6000, 9001))
    assert "GreaterThanOrEqual(avg_mmr,6000), LessThan(avg_mmr,9001)" in plan


def test_form_does_not_depend_on_partitioning(spark):
    docs = read_table(spark, data_dir("odd"), "match_docs", schemas.MATCH_FORM)
    one = fo.prior_form(fo.player_rows(docs.coalesce(1)))
    many = fo.prior_form(fo.player_rows(docs.repartition(13)))
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()
    one = fo.current_form(fo.player_rows(docs.coalesce(1)))
    many = fo.current_form(fo.player_rows(docs.repartition(5, "match_id")))
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_changing_a_match_never_changes_its_own_or_earlier_form(spark):
    from pyspark.sql import functions as F

    docs = read_table(spark, data_dir("odd"), "match_docs", schemas.MATCH_FORM)
    pick = docs.where(F.col("match_id").isNotNull()).orderBy("start_time").limit(1).collect()[0]
    changed = docs.withColumn("players", F.when(
        F.col("match_id") == pick.match_id,
        F.transform("players", lambda p: p.withField("kills", p.kills + 1000)))
        .otherwise(F.col("players")))
    before = fo.prior_form(fo.player_rows(docs)).where(
        F.col("start_time") <= pick.start_time)
    after = fo.prior_form(fo.player_rows(changed)).where(
        F.col("start_time") <= pick.start_time)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_form_reads_the_documents_once(spark):
    df = form.compute_match_features(spark, data_dir("sf0.01"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


def test_form_keeps_no_hash_table_of_player_rows(spark):
    plan = _plan(form.compute_match_features(spark, data_dir("sf0.01")))
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", plan)
    # Only per-chunk totals and whole matches are grouped; player rows are sorted, which can spill.
    assert keys and not [k for k in keys if "start_time" in k]
