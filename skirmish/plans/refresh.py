"""Keeping the written match-features table correct as documents land late.

A document that lands late changes the prior form of its players from its
own match onwards, so every later match of those players gets new features,
and its own match can gain, lose or change a feature row.  The refresh finds
exactly those matches, recomputes them from the full histories of the
players taking part in them, and writes a new version of the table's blocks
(of start time) that hold them; every other match keeps its rows.  One append
to ``commits`` then makes those versions current and records the ``landed_at``
cutoff processed.  A refresh that stops earlier changes nothing and is simply
run again.

The late players, the affected matches and the players in them each take a scan of
all documents to find and are used several times, so they are checkpointed.  So are
the new rows: sorting a table into ranges reads it twice, and would otherwise
compute them twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skirmish.operators import form as fo
from skirmish.operators import lineups as lu
from skirmish.operators.joins import join_small
from skirmish.schemas import MATCH_FEATURES, MATCH_FORM_LANDED
from skirmish.session import run_dir, shared_dir
from skirmish.sources.sinks import append_table
from skirmish.sources.tables import read_table
from skirmish.sources.versions import append_log, new_version, read_log

FEATURE_COLUMNS = MATCH_FEATURES.fieldNames()
TABLE_SCHEMA = T.StructType([*MATCH_FEATURES.fields, T.StructField("time_block", T.LongType()),
                             T.StructField("version", T.StringType())])
# One row per block that a refresh replaced, and one without a block.
COMMITS = "version string, time_block bigint, cutoff timestamp"
BLOCK_SECONDS = 30 * 24 * 3600


def _block(df: DataFrame) -> DataFrame:
    return df.withColumn("time_block", F.floor(F.col("start_time") / BLOCK_SECONDS))


def _commits(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_log(spark, f"{table_dir}/commits", COMMITS)


def _distinct_blocks(rows: DataFrame) -> list[int]:
    """The blocks of ``rows``: one number for every 30 days."""
    return [r["time_block"] for r in rows.select("time_block").distinct().collect()]


def stored_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as last committed: each block's rows in its latest version."""
    current = (_commits(spark, table_dir).where("time_block IS NOT NULL")
               .groupBy("time_block").agg(F.max("version").alias("version")))
    # One row for every 30 days.
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{table_dir}/features").join(
        F.broadcast(current), ["time_block", "version"], "left_semi")


def _landed_until(docs: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return docs.where(F.col("landed_at") <= F.lit(cutoff))


def recorded_cutoff(spark: SparkSession, table_dir: str) -> dt.datetime | None:
    """The landing cutoff the table was last brought up to, if any."""
    return _commits(spark, table_dir).agg(F.max("cutoff")).first()[0]


def late_players(late_rows: DataFrame) -> DataFrame:
    """``account_id, _since``: each player's earliest late ``(start_time, match_id)``."""
    return late_rows.groupBy("account_id").agg(F.min(F.struct(*fo.ORDER)).alias("_since"))


def affected_matches(all_rows: DataFrame, since: DataFrame) -> DataFrame:
    """Matches holding a row of a late player at or after that player's earliest late row."""
    hit = join_small(all_rows, since, "account_id").where(
        F.struct(*fo.ORDER) >= F.col("_since"))
    return hit.select("match_id").distinct()


def _changed_blocks(spark: SparkSession, landed: DataFrame, done: dt.datetime,
                    table_dir: str) -> tuple[DataFrame, list[int]]:
    """The new rows of every block with an affected match, and those blocks."""
    all_rows = fo.player_rows(landed)
    since = late_players(fo.player_rows(landed.where(F.col("landed_at") > F.lit(done)))).checkpoint()
    changed = affected_matches(all_rows, since).checkpoint()
    players = join_small(all_rows, changed, "match_id", "left_semi").select("account_id").distinct().checkpoint()
    history = join_small(all_rows, players, "account_id", "left_semi")
    fresh = join_small(lu.match_features(fo.prior_form_collapsed(history), weight="copies"),
                       changed, "match_id", "left_semi")
    blocks = _distinct_blocks(_block(join_small(all_rows, changed, "match_id", "left_semi").select("start_time")))
    unchanged = join_small(stored_features(spark, table_dir).where(F.col("time_block").isin(blocks)),
                           changed, "match_id", "left_anti")
    columns = [*FEATURE_COLUMNS, "time_block"]
    return unchanged.select(*columns).unionByName(_block(fresh).select(*columns)), blocks


def refresh_match_features(spark: SparkSession, docs: DataFrame, table_dir: str,
                           cutoff: dt.datetime | None = None) -> DataFrame:
    """Bring ``<table_dir>/features`` up to ``cutoff`` (default: the newest
    ``landed_at``) and return the table.  The first run builds it whole."""
    if cutoff is None:
        cutoff = docs.agg(F.max("landed_at").alias("m")).first()["m"]
    done = recorded_cutoff(spark, table_dir)
    if done is not None and cutoff is not None and cutoff <= done:
        return stored_features(spark, table_dir).select(*FEATURE_COLUMNS)
    landed = _landed_until(docs, cutoff)
    shared_dir(spark)  # where checkpoints go
    if done is None:
        rows = _block(lu.match_features(fo.prior_form_collapsed(fo.player_rows(landed)), weight="copies")).checkpoint()
        blocks = _distinct_blocks(rows)
    else:
        rows, blocks = _changed_blocks(spark, landed, done, table_dir)
        rows = rows.checkpoint()
    version = new_version()
    order = ["time_block", "match_id"]
    append_table(rows.withColumn("version", F.lit(version)).repartitionByRange(*order).sortWithinPartitions(*order),
                 f"{table_dir}/features", ["time_block", "version"])
    append_log(spark.createDataFrame([(version, block, cutoff) for block in [*blocks, None]], COMMITS),
               f"{table_dir}/commits")
    return stored_features(spark, table_dir).select(*FEATURE_COLUMNS)


def refresh_match_features_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the written match-features table up to the newest landed document."""
    docs = read_table(spark, tables_dir, "match_docs", MATCH_FORM_LANDED)
    return refresh_match_features(spark, docs, table_dir or run_dir(spark, "match_features"))
