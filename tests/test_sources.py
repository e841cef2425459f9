"""File readers: round trips through JSON files written by the tests."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from compare import data_dir
from skirmish import schemas
from skirmish.operators import form as fo
from skirmish.sources import files, sinks
from skirmish.sources.tables import read_table


def test_match_documents_round_trip(spark, scratch):
    docs = read_table(spark, data_dir("sf0.001"), "match_docs", schemas.MATCH_FORM)
    rows = docs.where(F.col("match_id").isNotNull()).limit(25).collect()
    for i, r in enumerate(rows):
        with open(os.path.join(scratch, f"{i}.json"), "w") as fh:
            json.dump(r.asDict(recursive=True), fh, indent=2)
    back = files.read_matches(spark, scratch)
    want = fo.player_rows(spark.createDataFrame(rows, schemas.MATCH_FORM))
    got = fo.player_rows(back)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_member_lists_keep_team_and_position(spark, scratch):
    members = read_table(spark, data_dir("sf0.001"), "team_members").collect()
    by_team = {}
    for r in sorted(members, key=lambda r: (r.team_id, r.member_pos)):
        by_team.setdefault(r.team_id, []).append(
            {"account_id": r.account_id, "name": r.name, "games_played": r.games_played,
             "wins": r.wins, "is_current_team_member": r.is_current_team_member})
    for team, lst in by_team.items():
        with open(os.path.join(scratch, f"{team}.json"), "w") as fh:
            json.dump(lst, fh)
    # A deliberately broken file, made up for the test: it yields no rows.
    with open(os.path.join(scratch, "999.json"), "w") as fh:
        fh.write('[{"account_id": 1, "games_played": "many"')
    back = files.read_member_lists(spark, scratch)
    got = sorted((r.team_id, r.member_pos, r.account_id, r.games_played) for r in back.collect())
    want = sorted((r.team_id, r.member_pos, r.account_id, r.games_played) for r in members)
    assert got == want


def test_index_batches_and_stored_files(spark, scratch):
    index = os.path.join(scratch, "index")
    os.makedirs(index)
    with open(os.path.join(index, "0.json"), "w") as fh:
        json.dump([{"match_id": 10}, {"match_id": 11}, {"match_id": 10}], fh)
    with open(os.path.join(index, "1.json"), "w") as fh:
        json.dump([{"match_id": 13}], fh)
    rows = sorted((r.batch_no, r.match_id) for r in files.read_match_index(spark, index).collect())
    assert rows == [(0, 10), (0, 10), (0, 11), (1, 13)]
    stored = os.path.join(scratch, "stored")
    os.makedirs(stored)
    for name in ("10.json", "13.json", "11 (1).json", "x.json", "12.txt"):
        with open(os.path.join(stored, name), "w") as fh:
            fh.write("{}")
    ids = sorted(r.match_id for r in files.stored_file_ids(spark, stored).collect())
    assert ids == [10, 13]
    missing = files.read_snapshot(spark, os.path.join(scratch, "none.json"),
                                  schemas.TEAM_SNAPSHOT)
    assert missing.count() == 0 and missing.schema == schemas.TEAM_SNAPSHOT


def test_concatenated_documents(spark, scratch):
    # A made-up dump file whose last document is cut off on purpose.
    with open(os.path.join(scratch, "from6000to6001"), "w") as fh:
        fh.write('{"match_id":1,"t":"}{"}{"match_id":2}{"match_id":3}{"match_id":')
    out = files.read_concatenated_json(spark, scratch)
    docs = sorted((r.doc_pos, r.doc.match_id) for r in out.where("NOT is_tail").collect())
    assert docs == [(0, 1), (1, 2), (2, 3)]
    assert [r.tail for r in out.where("is_tail").collect()] == ['{"match_id":']


def test_spark_json_reader_edge_cases(spark, scratch):
    """Spark's own reader stops after the first back-to-back object and turns
    a top-level array into rows; a cut-off array gives nothing when malformed
    records are dropped."""
    path = os.path.join(scratch, "a.json")
    with open(path, "w") as fh:
        fh.write('{"a":1,"t":"}{"}{"a":2}{"a":3}')
    assert spark.read.schema("a long, t string").json(path).count() == 1
    with open(path, "w") as fh:
        fh.write('[{"a":1},{"a":2}]')
    assert spark.read.schema("a long").json(path).count() == 2
    with open(path, "w") as fh:
        fh.write('[{"a":1},{"a":')
    assert spark.read.schema("a long").option("mode", "DROPMALFORMED").json(path).count() == 0


def test_folders_of_many_keys_are_written_by_many_tasks(spark, scratch):
    sinks.write_by_key(spark.range(60).withColumn("key", F.col("id") % 30), ["key"], f"{scratch}/out")
    written = [name for _, _, names in os.walk(f"{scratch}/out") for name in names if name.startswith("part-")]
    assert len(written) == 30
    assert len({name.split("-")[1] for name in written}) > 1
