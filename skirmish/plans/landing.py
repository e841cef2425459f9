"""Landing raw JSON folders as the tables that every other job reads.

A raw folder holds what the acquisition tools wrote:

* ``matches``: match documents, one JSON object per line, in any number of files;
* ``members``: one ``<team_id>.json`` per team, an array of its members;
* ``index``: one ``pro_matches_<batch_no>.json`` per batch, an array of listings.

Nothing in readable files is dropped or merged: repeated documents stay repeated,
and nulls, text and microseconds stay as they are.  What can't be read lands
nowhere; its file is named in the table ``unreadable``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skirmish import schemas
from skirmish.operators.sync import file_name
from skirmish.session import run_dir
from skirmish.sources import files
from skirmish.sources.sinks import write_stage
from skirmish.sources.tables import read_table, table_path

BROKEN = "_broken"


def _match_lines(spark: SparkSession, path: str) -> DataFrame:
    """Match documents with their file and, where a line can't be read, its text."""
    schema = T.StructType([*schemas.MATCH_DOC.fields, T.StructField(BROKEN, T.StringType())])
    lines = spark.read.text(path).where("trim(value) <> ''")
    parsed = F.from_json("value", schema, {"columnNameOfCorruptRecord": BROKEN})
    return lines.select(parsed.alias("doc"), F.col("_metadata.file_path").alias("file_path")).select("doc.*", "file_path")


def land_raw_json(spark: SparkSession, raw_dir: str, tables_dir: str) -> None:
    """Write the tables ``match_docs``, ``team_members``, ``match_index`` and
    ``unreadable`` (folder, file) from the raw folders below ``raw_dir``."""
    def land(rows: DataFrame, name: str) -> None:
        write_stage(rows.select(*schemas.TABLES[name].fieldNames()), table_path(tables_dir, name))

    matches = _match_lines(spark, f"{raw_dir}/matches")
    members = files.read_array_files(spark, f"{raw_dir}/members", files.MEMBER_FILE)
    index = files.read_array_files(spark, f"{raw_dir}/index", files.LISTING_FILE)
    land(matches.where(F.col(BROKEN).isNull()), "match_docs")
    land(files.member_rows(members), "team_members")
    land(files.index_rows(index), "match_index")

    aside = [(name, rows.select(F.lit(name).alias("folder"), file_name(F.col("file_path")).alias("file")))
             for name, rows in (("matches", matches.where(F.col(BROKEN).isNotNull())),
                                ("members", members.where("items IS NULL")), ("index", index.where("items IS NULL")))]
    unreadable = aside[0][1].unionByName(aside[1][1]).unionByName(aside[2][1]).distinct()
    write_stage(unreadable, table_path(tables_dir, "unreadable"))


def landed_players(matches: DataFrame) -> DataFrame:
    """One row per element of ``players`` with the match's own fields; a document
    without players gives one row."""
    p = F.col("player")
    return matches.select("match_id", "start_time", "radiant_win", "source_file", "landed_at",
                          F.posexplode_outer("players").alias("player_pos", "player")).select(
        "match_id", "start_time", "radiant_win", "source_file", "landed_at", "player_pos",
        *[p.getField(f).alias(f) for f in ("account_id", "personaname", *schemas.STATS)],
        p.getField("radiant_win").alias("player_radiant_win"), p.getField("isRadiant").cast("int").alias("is_radiant"))


def land_raw_json_job(spark: SparkSession, raw_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Land the raw JSON folders; the players of all landed match documents."""
    tables_dir = tables_dir or run_dir(spark, "landed")
    land_raw_json(spark, raw_dir, tables_dir)
    return landed_players(read_table(spark, tables_dir, "match_docs"))
