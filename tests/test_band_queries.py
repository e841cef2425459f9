"""Rating-band and band-dump jobs: expected-result SQL, and a plain-Python splitter
for the dump files."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from compare import assert_same_rows, data_dir, duck
from skirmish.functions.concatenated_json import BATCH_CHARS, split_batches, split_values
from skirmish.plans import bands, bands_sql
from skirmish.sources.versions import current_table

CASES = [
    (bands.rating_bands_job, bands_sql.RATING_BANDS_SQL),
    (bands.band_grid_counts_job, bands_sql.BAND_GRID_COUNTS_SQL),
    (bands.public_in_rating_range_job, bands_sql.PUBLIC_IN_RATING_RANGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_grid_has_516_bands_and_edges(spark):
    from pyspark.sql import functions as F

    from skirmish.functions.bands import band_from, band_grid, band_to

    assert band_grid(spark).count() == 516
    ratings = [4999, 5000, 5499, 5500, 5549, 5999, 6000, 6499, 6500, 9499, 9500]
    df = spark.createDataFrame([(r,) for r in ratings], "r int")
    got = [(x.f, x.t) for x in df.select(band_from(F.col("r")).alias("f"),
                                          band_to(F.col("r")).alias("t")).collect()]
    assert got == [(None, None), (5000, 5001), (5499, 5500), (5500, 5550), (5500, 5550),
                   (5950, 6000), (6000, 6100), (6400, 6500), (6500, 9500), (6500, 9500),
                   (None, None)]


def test_splitter_edge_cases():
    # Made-up dump contents, cut off on purpose to exercise the tail handling.
    values, tail = split_values('{"a":1,"t":"}{"}{"a":2} {"a":3}')
    assert [json.loads(v)["a"] for _, v in values] == [1, 2, 3] and tail is None
    values, tail = split_values('{"a":1}{"a":')
    assert len(values) == 1 and tail == 7
    assert split_values("") == ([], None)


def test_documents_of_large_dumps_leave_in_bounded_batches():
    # Made-up dump contents, the last one cut off on purpose.
    document = '{"t":"' + "x" * (BATCH_CHARS // 4) + '"}'
    contents = [document * 6, None, document * 3 + '{"t":']
    batch = pa.RecordBatch.from_pydict({"path": ["a", "b", "c"], "landed_at": pa.array([1, 2, 3], pa.timestamp("us", "UTC")),
                                        "content": contents})
    out = list(split_batches(iter([batch])))
    assert max(sum(map(len, b["text"].to_pylist())) for b in out) < 2 * BATCH_CHARS
    rows = [r for b in out for r in b.to_pylist()]
    assert [(r["path"], r["doc_pos"], r["is_tail"]) for r in rows] == [
        *[("a", i, False) for i in range(6)], *[("c", i, False) for i in range(3)], ("c", 3, True)]
    assert all(r["text"] == document for r in rows[:-1]) and rows[-1]["offset"] == 3 * len(document)


def _python_documents(con):
    """Every complete document of every dump file, split and parsed in plain Python."""
    out = []
    for path, content in con.sql("SELECT path, content FROM band_dumps").fetchall():
        decoder, pos = json.JSONDecoder(), 0
        i = 0
        while True:
            while pos < len(content) and content[pos] in " \t\r\n":
                pos += 1
            if pos >= len(content):
                break
            try:
                doc, pos = decoder.raw_decode(content, pos)
            except ValueError:
                break
            players = doc.get("players") if isinstance(doc, dict) else None
            out.append((path, i, doc.get("match_id"), doc.get("start_time"),
                        doc.get("radiant_win"), len(players) if isinstance(players, list) else 0))
            i += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_band_dumps_matches_python_splitter(spark, scale, scratch):
    from collections import Counter

    tables = data_dir(scale)
    got = bands.parse_band_dumps_job(spark, tables, f"{scratch}/tails")
    cols = ["path", "doc_pos", "match_id", "start_time", "radiant_win", "player_count"]
    rows = Counter(tuple(r[c] for c in cols) for r in got.collect())
    assert rows == Counter(_python_documents(duck(tables)))
    tails = spark.read.parquet(f"{scratch}/tails")
    assert tails.where("offset < 0").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sweep_progress_and_missing(spark, scale):
    tables = data_dir(scale)
    con = duck(tables)
    docs = _python_documents(con)
    con.execute("CREATE TABLE docs(path VARCHAR, doc_pos INT, match_id BIGINT, start_time BIGINT,"
                " radiant_win BOOLEAN, player_count INT)")
    if docs:
        con.executemany("INSERT INTO docs VALUES (?, ?, ?, ?, ?, ?)", docs)
    progress_sql = """
    WITH c AS (SELECT arg_max(mmr_from, created_date) AS m FROM band_cursor),
    grid AS (SELECT unnest(range(6000, (SELECT m FROM c))) AS band_from),
    listed AS (SELECT avg_mmr AS band_from, count(DISTINCT match_id) AS listed
               FROM public_matches WHERE avg_mmr IS NOT NULL GROUP BY 1),
    landed AS (SELECT CAST(regexp_extract(path, 'from(-?[0-9]+)to(-?[0-9]+)$', 1) AS INT)
                        AS band_from,
                      count(DISTINCT match_id) AS landed, count(*) AS copies FROM docs
               WHERE regexp_matches(path, 'from(-?[0-9]+)to(-?[0-9]+)$')
                 AND CAST(regexp_extract(path, 'from(-?[0-9]+)to(-?[0-9]+)$', 2) AS INT)
                   = CAST(regexp_extract(path, 'from(-?[0-9]+)to(-?[0-9]+)$', 1) AS INT) + 1
               GROUP BY 1)
    SELECT CAST(band_from AS INT) AS band_from, coalesce(listed, 0) AS listed,
           coalesce(landed, 0) AS landed, coalesce(copies, 0) AS copies
    FROM grid LEFT JOIN listed USING (band_from) LEFT JOIN landed USING (band_from)"""
    assert_same_rows(bands.band_sweep_progress_job(spark, tables), con, progress_sql)
    missing_sql = """
    WITH c AS (SELECT coalesce((SELECT arg_max(mmr_from, created_date) FROM band_cursor), 6000) m)
    SELECT match_id, max(avg_mmr) AS avg_mmr FROM public_matches
    WHERE avg_mmr >= 6000 AND avg_mmr < (SELECT m FROM c)
      AND match_id NOT IN (SELECT match_id FROM docs WHERE match_id IS NOT NULL)
    GROUP BY match_id"""
    assert_same_rows(bands.public_missing_documents_job(spark, tables), con, missing_sql)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_resume_band_sweep_then_nothing(spark, scale, scratch):
    tables = data_dir(scale)
    out = bands.resume_band_sweep_job(spark, tables, scratch)
    assert_same_rows(out, duck(tables), bands_sql.RESUME_BAND_SWEEP_SQL)
    cursor = current_table(spark, f"{scratch}/cursor").collect()
    assert [(r.mmr_from, r.mmr_to) for r in cursor] == [(9001, 9002)]
    again = bands.resume_band_sweep_job(spark, tables, scratch)
    assert again.count() == 0
    assert spark.read.parquet(f"{scratch}/bands").count() == out.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_band_public_matches_written_per_band(spark, scale, scratch):
    tables = data_dir(scale)
    con = duck(tables)
    docs = _python_documents(con)
    landed = {r[0]: r[1] for r in con.sql("SELECT path, landed_at FROM band_dumps").fetchall()}
    best = {}
    for path, pos, mid, start, _, _ in docs:
        if mid is None:
            continue
        key = (-landed[path].timestamp(), pos, path)
        if mid not in best or key < best[mid][0]:
            best[mid] = (key, start)
    rating = dict(con.sql("SELECT match_id, max(avg_mmr) FROM public_matches "
                          "WHERE avg_mmr IS NOT NULL GROUP BY 1").fetchall())
    from skirmish.functions.bands import BAND_TIERS

    def band(r):
        for lo, hi, w in BAND_TIERS:
            if lo <= r < hi:
                f = lo + (r - lo) // w * w
                return f"from{f}to{f + w}"
        return None

    want = sorted((band(rating[m]), m, rating[m], s) for m, (_, s) in best.items()
                  if m in rating and band(rating[m]))
    out = bands.band_public_matches_job(spark, tables, f"{scratch}/bands")
    got = sorted(tuple(r) for r in out.select("band", "match_id", "avg_mmr", "start_time").collect())
    assert got == want
    again = bands.band_public_matches_job(spark, tables, f"{scratch}/bands")
    assert sorted(tuple(r) for r in again.collect()) == got


def test_resume_band_sweep_after_a_stop(spark, scratch):
    from skirmish.sources.tables import read_table

    tables = data_dir("sf0.01")
    public = read_table(spark, tables, "public_matches")
    cursor = read_table(spark, tables, "band_cursor")
    first = bands.resume_band_sweep(spark, public, cursor, scratch, stop=7000, bands_per_step=250)
    assert [tuple(r)[:2] for r in current_table(spark, f"{scratch}/cursor").collect()] == [(7000, 7001)]
    rest = bands.resume_band_sweep(spark, public, cursor, scratch, bands_per_step=250)
    assert first.where("band_from >= 7000").isEmpty() and rest.where("band_from < 7000").isEmpty()
    assert_same_rows(first.unionByName(rest), duck(tables), bands_sql.RESUME_BAND_SWEEP_SQL)


def test_sweep_reports_follow_the_stored_cursor(spark):
    import datetime as dt

    from skirmish.operators.bands import missing_public_documents, sweep_progress

    public = spark.createDataFrame(
        [(1, 5999), (2, 6000), (3, 9000), (4, 9200), (4, 9200), (5, None), (6, 9600)],
        "match_id long, avg_mmr int")
    cursor = spark.createDataFrame([(9500, 9501, dt.datetime(2026, 1, 1))],
                                   "mmr_from int, mmr_to int, created_date timestamp")
    docs = spark.createDataFrame([("x/from9000to9001", 3), ("x/from9000to9001", 3)],
                                 "path string, match_id long")
    progress = {r.band_from: (r.listed, r.landed, r.copies)
                for r in sweep_progress(public, docs, cursor).collect()}
    assert len(progress) == 3500 and min(progress) == 6000 and max(progress) == 9499
    assert progress[6000] == (1, 0, 0) and progress[9000] == (1, 1, 2)
    assert progress[9200] == (1, 0, 0)
    missing = sorted(r.match_id for r in missing_public_documents(public, docs, cursor).collect())
    assert missing == [2, 4]
    empty = spark.createDataFrame([], cursor.schema)
    assert sweep_progress(public, docs, empty).count() == 0
    assert missing_public_documents(public, docs, empty).count() == 0
