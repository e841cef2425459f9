"""A key holding most rows is spread over many tasks, not one."""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from skirmish.operators import form as fo
from skirmish.sources.sinks import _spread


@contextlib.contextmanager
def _no_coalescing(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _tasks_holding(df, cond):
    counts = (df.where(cond).groupBy(F.spark_partition_id().alias("p")).count().collect())
    return {r.p: r["count"] for r in counts}


def test_hot_key_write_is_split(spark):
    rows = spark.range(20000).select(
        F.when(F.col("id") < 18000, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 50))
        .alias("band"), F.col("id").alias("match_id"))
    with _no_coalescing(spark):
        spread = _tasks_holding(_spread(rows, ["band"], ["match_id"]), F.col("band") == "hot")
        plain = _tasks_holding(_spread(rows, ["band"], []), F.col("band") == "hot")
    assert len(plain) == 1
    assert len(spread) >= 4 and max(spread.values()) < 18000 / 2


def test_busy_player_history_is_windowed_in_many_tasks(spark):
    # One made-up player with 6,000 matches over about two years, plus a few others.
    rows = spark.range(6300).select(
        F.col("id").alias("match_id"),
        (F.lit(1_700_000_000) + F.col("id") * 10_000).alias("start_time"),
        F.when(F.col("id") < 6000, F.lit(1)).otherwise(F.col("id")).cast("long").alias("account_id"),
        (F.col("id") % 7).alias("kills"), (F.col("id") % 5).alias("deaths"),
        (F.col("id") % 3).alias("assists"), (F.col("id") % 11).alias("gold_per_min"),
        F.lit(True).alias("radiant_win"), F.lit(1).alias("is_radiant"))
    with _no_coalescing(spark):
        sums = fo.running_sums(rows)
        tasks = _tasks_holding(sums, F.col("account_id") == 1)
    assert len(tasks) >= 4 and max(tasks.values()) < 6000 / 2
    form = fo.current_form(rows).where("account_id = 1").orderBy("start_time").collect()
    running = 0
    for i, r in enumerate(form):
        running += i % 7
        assert r.kills_avg == running / (i + 1)


def test_massively_copied_document_moves_as_one_row_per_player(spark):
    from compare import data_dir
    from skirmish import schemas
    from skirmish.operators import lineups as lu
    from skirmish.sources.tables import read_table

    docs = read_table(spark, data_dir("sf0.001"), "match_docs", schemas.MATCH_FORM)
    hot = docs.where(F.size("players") == 10).orderBy(F.desc("start_time")).limit(1)
    hot_id = hot.first().match_id
    # 3,000 made-up copies of one stored document.
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(3000))).alias("_x")).drop("_x")
    heavy = docs.unionByName(copies)
    collapsed = fo.prior_form_collapsed(fo.player_rows(heavy)).where(F.col("match_id") == hot_id)
    assert collapsed.count() <= 10
    assert collapsed.agg(F.max("copies")).first()[0] >= 3000
    plain = fo.prior_form(fo.player_rows(heavy))
    want = lu.match_features(plain)
    got = lu.match_features(fo.prior_form_collapsed(fo.player_rows(heavy)), weight="copies")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert got.where(F.col("match_id") == hot_id).isEmpty()
