"""Streaming jobs on small staged inputs built by the tests: restarts add
nothing, first-seen wins, and failed pages are retried."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from skirmish import schemas
from skirmish.streaming import jobs


def _stage(spark, rows, schema, folder, stamp):
    df = spark.createDataFrame(rows, schema)
    df.coalesce(1).write.parquet(folder)
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (stamp, stamp))


def _doc(mid, landed, name):
    player = {"account_id": 1, "kills": 1, "deaths": 1, "assists": 1, "gold_per_min": 1,
              "radiant_win": True, "isRadiant": True}
    full = {f.name: player.get(f.name) for f in schemas.PLAYER.fields}
    return (mid, 100, None, None, None, None, True, [full], None, None, None, None,
            f"pro_matches_data/{name}", landed)


def test_promote_is_exactly_once_across_runs(spark, scratch):
    t = dt.datetime(2025, 1, 1)
    _stage(spark, [_doc(1, t, "1.json"), _doc(1, t, "1.json")], schemas.MATCH_DOC,
           f"{scratch}/staging/a", 1_000_001)

    def run():
        return jobs.promote_staged(spark, f"{scratch}/staging/*", f"{scratch}/shared",
                                   f"{scratch}/ckpt", schemas.MATCH_DOC)

    assert run().count() == 2
    assert run().count() == 2
    _stage(spark, [_doc(2, t, "2.json")], schemas.MATCH_DOC, f"{scratch}/staging/b", 1_000_002)
    assert sorted(r.match_id for r in run().collect()) == [1, 1, 2]


def test_unique_matches_first_seen_wins(spark, scratch):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    _stage(spark, [_doc(1, late, "1 (1).json"), _doc(1, early, "1.json"), _doc(2, early, "2.json")],
           schemas.MATCH_DOC, f"{scratch}/staging/a", 1_000_001)

    def run():
        return jobs.unique_matches(spark, f"{scratch}/staging/*", f"{scratch}/out",
                                   f"{scratch}/ckpt", schemas.MATCH_DOC)

    first = {r.match_id: (r.landed_at, r.source_file) for r in run().collect()}
    assert first == {1: (early, "pro_matches_data/1.json"), 2: (early, "pro_matches_data/2.json")}
    _stage(spark, [_doc(2, late, "2.json"), _doc(3, late, "3.json")], schemas.MATCH_DOC,
           f"{scratch}/staging/b", 1_000_002)
    second = {r.match_id: r.landed_at for r in run().collect()}
    assert second == {1: early, 2: early, 3: late}
    assert run().count() == 3


def test_visited_ledger_records_first_success_once(spark, scratch):
    table = '<table class="odds-data"><tr><td>1</td><td>Team</td></tr></table>'
    url = "https://x.test/en/odds/match/e-sports/dota-2/cup"
    t0 = dt.datetime(2025, 1, 1)
    _stage(spark, [(url, "<p>later</p>", t0), ("https://x.test/en/rtn", "<a href='x'>", t0)],
           schemas.ODDS_PAGE, f"{scratch}/staging/a", 1_000_001)
    ledger = spark.createDataFrame([("https://x.test/other",)], "url_name string")

    def run():
        return jobs.visited_ledger(spark, f"{scratch}/staging/*", ledger, f"{scratch}/store",
                                   f"{scratch}/ckpt", schemas.ODDS_PAGE)

    assert run().count() == 0
    _stage(spark, [(url, table, t0 + dt.timedelta(days=1))], schemas.ODDS_PAGE,
           f"{scratch}/staging/b", 1_000_002)
    assert [r.url_name for r in run().collect()] == [url]
    _stage(spark, [(url, table, t0 + dt.timedelta(days=2))], schemas.ODDS_PAGE,
           f"{scratch}/staging/c", 1_000_003)
    assert [r.url_name for r in run().collect()] == [url]
    odds = spark.read.parquet(f"{scratch}/store/odds")
    assert odds.where(F.col("team_name") == "Team").count() == 1


def test_band_documents_split_each_file_once(spark, scratch):
    t = dt.datetime(2025, 1, 1)
    # A made-up dump file that ends in a deliberately cut-off document.
    content = '{"match_id":1,"players":[]}{"match_id":2,"t":"}{"}{"match_id":'
    _stage(spark, [("p/from6000to6001", t, content)], schemas.BAND_DUMP,
           f"{scratch}/staging/a", 1_000_001)
    for _ in range(2):
        split = jobs.band_documents(spark, f"{scratch}/staging/*", f"{scratch}/split",
                                    f"{scratch}/ckpt", schemas.BAND_DUMP)
    docs = split.where(~F.col("is_tail"))
    assert sorted(r.doc_pos for r in docs.collect()) == [0, 1]
    tails = split.where("is_tail").collect()
    assert [(r.offset, r.text) for r in tails] == [(len(content) - len('{"match_id":'),
                                                    '{"match_id":')]


def test_promote_can_clear_promoted_files_from_staging(spark, scratch):
    t = dt.datetime(2025, 1, 1)

    def run():
        return jobs.promote_staged(spark, f"{scratch}/staging/*", f"{scratch}/shared",
                                   f"{scratch}/ckpt", schemas.MATCH_DOC, clean=True)

    def staged(folder):
        return [n for n in os.listdir(f"{scratch}/staging/{folder}") if n.endswith(".parquet")]

    _stage(spark, [_doc(5, t, "5.json")], schemas.MATCH_DOC, f"{scratch}/staging/a", 1_000_001)
    run()
    # Spark removes a batch's files when the next batch starts, so the files
    # of the first run go once more files have landed and been promoted.
    _stage(spark, [_doc(6, t, "6.json")], schemas.MATCH_DOC, f"{scratch}/staging/b", 1_000_002)
    out = run()
    assert sorted(r.match_id for r in out.collect()) == [5, 6]
    for _ in range(40):
        if not staged("a"):
            break
        time.sleep(0.5)
    assert staged("a") == []
