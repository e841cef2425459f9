"""Expected results, as SQL in the DuckDB dialect, of the index and document-store jobs."""

STORED_IDS_CTE = """
stored AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(string_split(source_file, '/')[-1],
                                          '^([0-9]+)\\.json$', 1) AS BIGINT) AS match_id
  FROM match_docs
  WHERE regexp_matches(string_split(source_file, '/')[-1], '^([0-9]+)\\.json$')
)"""

STORED_DOCUMENT_IDS_SQL = "WITH " + STORED_IDS_CTE + """
SELECT match_id FROM stored WHERE match_id IS NOT NULL"""

MISSING_MATCH_DOCUMENTS_SQL = "WITH " + STORED_IDS_CTE + """
SELECT DISTINCT match_id FROM match_index
WHERE match_id NOT IN (SELECT match_id FROM stored WHERE match_id IS NOT NULL)"""

UNSEEN_FEED_MATCHES_SQL = """
SELECT match_id, page_no, start_time, radiant_team_id, dire_team_id, radiant_win
FROM match_listings WHERE match_id NOT IN (SELECT match_id FROM match_index)"""

HIGH_WATER_GAP_SQL = """
SELECT (SELECT min(match_id) FROM match_listings) AS lowest_feed_id,
       (SELECT max(match_id) FROM match_index) AS high_water,
       coalesce((SELECT min(match_id) FROM match_listings)
                > (SELECT max(match_id) FROM match_index), true) AS gap"""

FEED_PAGES_TO_HIGH_WATER_SQL = """
WITH pages AS (SELECT page_no, min(match_id) AS low FROM match_listings GROUP BY page_no),
stop AS (SELECT min(page_no) AS stop FROM pages
         WHERE low <= (SELECT max(match_id) FROM match_index))
SELECT match_id, page_no FROM match_listings
WHERE ((SELECT stop FROM stop) IS NULL OR page_no <= (SELECT stop FROM stop))
  AND match_id NOT IN (SELECT match_id FROM match_index)"""

SYNC_MATCH_INDEX_SQL = """
SELECT match_id, page_no, CAST((SELECT count(DISTINCT batch_no) FROM match_index) AS INTEGER)
       AS batch_no
FROM match_listings WHERE match_id NOT IN (SELECT match_id FROM match_index)"""

DUPLICATE_MATCH_DOCUMENTS_SQL = """
SELECT match_id, count(*) AS copies, count(DISTINCT landed_at) AS versions,
       coalesce(bool_or(radiant_win) AND bool_or(NOT radiant_win), false) AS outcome_conflict
FROM match_docs GROUP BY match_id HAVING count(*) > 1"""

INGEST_MATCH_DOCUMENTS_SQL = """
WITH usable AS (
  SELECT * FROM match_docs
  WHERE match_id IS NOT NULL AND start_time IS NOT NULL AND players IS NOT NULL
    AND len(players) > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY landed_at DESC, source_file, start_time DESC,
                              CASE WHEN radiant_win THEN 0 WHEN NOT radiant_win THEN 1 ELSE 2 END,
                              len(players) DESC) AS rn,
         count(*) OVER (PARTITION BY match_id) AS copies
  FROM usable
)
SELECT match_id, start_time, radiant_win, landed_at, source_file,
       CAST(len(players) AS INTEGER) AS player_count, copies
FROM ranked WHERE rn = 1"""

SYNC_MATCHES_SQL = """
WITH all_ids AS (SELECT match_id FROM match_index UNION SELECT match_id FROM match_listings),
usable AS (SELECT DISTINCT match_id FROM match_docs
           WHERE match_id IS NOT NULL AND start_time IS NOT NULL AND players IS NOT NULL
             AND len(players) > 0)
SELECT match_id FROM all_ids WHERE match_id NOT IN (SELECT match_id FROM usable)"""
