"""Expected results, as SQL in the DuckDB dialect, of the rating-band jobs over public matches."""

BANDED_CTE = """
banded AS (
  SELECT match_id, avg_mmr,
    CAST(CASE WHEN avg_mmr >= 5000 AND avg_mmr < 5500 THEN avg_mmr
              WHEN avg_mmr >= 5500 AND avg_mmr < 6000 THEN 5500 + ((avg_mmr - 5500) // 50) * 50
              WHEN avg_mmr >= 6000 AND avg_mmr < 6500 THEN 6000 + ((avg_mmr - 6000) // 100) * 100
              WHEN avg_mmr >= 6500 AND avg_mmr < 9500 THEN 6500 END AS INTEGER) AS band_from,
    CAST(CASE WHEN avg_mmr >= 5000 AND avg_mmr < 5500 THEN 1
              WHEN avg_mmr >= 5500 AND avg_mmr < 6000 THEN 50
              WHEN avg_mmr >= 6000 AND avg_mmr < 6500 THEN 100
              WHEN avg_mmr >= 6500 AND avg_mmr < 9500 THEN 3000 END AS INTEGER) AS width
  FROM public_matches
)"""

RATING_BANDS_SQL = "WITH " + BANDED_CTE + """
SELECT match_id, avg_mmr, band_from, band_from + width AS band_to,
       'from' || band_from || 'to' || (band_from + width) AS band
FROM banded WHERE band_from IS NOT NULL"""

BAND_GRID_COUNTS_SQL = "WITH " + BANDED_CTE + """,
tiers(lo, hi, width) AS (VALUES (5000, 5500, 1), (5500, 6000, 50), (6000, 6500, 100),
                                (6500, 9500, 3000)),
grid AS (
  SELECT CAST(g.b AS INTEGER) AS band_from, CAST(g.b + width AS INTEGER) AS band_to
  FROM tiers, LATERAL (SELECT unnest(range(lo, hi, width)) AS b) g
),
counts AS (SELECT band_from, count(*) AS matches FROM banded
           WHERE band_from IS NOT NULL GROUP BY band_from)
SELECT 'from' || grid.band_from || 'to' || grid.band_to AS band, grid.band_from, grid.band_to,
       coalesce(counts.matches, 0) AS matches
FROM grid LEFT JOIN counts USING (band_from)"""

PUBLIC_IN_RATING_RANGE_SQL = """
SELECT row_number() OVER (ORDER BY avg_mmr DESC, match_id) AS pos, match_id, avg_mmr
FROM public_matches WHERE avg_mmr >= 6000 AND avg_mmr < 9001"""

RESUME_BAND_SWEEP_SQL = """
WITH start AS (SELECT coalesce((SELECT arg_max(mmr_from, created_date) FROM band_cursor), 6000)
                      AS c)
SELECT DISTINCT avg_mmr AS band_from, avg_mmr + 1 AS band_to, match_id, avg_mmr
FROM public_matches
WHERE avg_mmr >= (SELECT c FROM start) AND avg_mmr < 9001"""
