"""Expected results, as SQL in the DuckDB dialect, of the league-link jobs.

DuckDB's regular expressions have no back-references, so an href is taken
with its quotes and the quotes are cut off afterwards.
"""

LINKS_CTE = """
index_pages AS (
  SELECT url, fetched_at,
    regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', ' ', 'g'),
                   '(?is)<script\\b.*?</script\\s*>', ' ', 'g') AS visible
  FROM odds_pages WHERE suffix(url, '/en/rtn')
),
anchors AS (
  SELECT url, fetched_at,
    list_transform(
      regexp_extract_all(visible, '(?is)<a\\b[^>]*?\\bhref\\s*=\\s*("[^"]*"|''[^'']*'')', 1),
      lambda h: h[2:-2]) AS hrefs
  FROM index_pages
),
links AS (
  SELECT url AS page_url, fetched_at,
         list_filter(hrefs, lambda h: contains(h, '/en/odds/match/e-sports/dota-2/')) AS hrefs
  FROM anchors
),
league_links AS (
  SELECT page_url, fetched_at, CAST(generate_subscripts(hrefs, 1) - 1 AS INTEGER) AS link_pos,
         unnest(hrefs) AS href
  FROM links
),
league_urls AS (
  SELECT DISTINCT regexp_replace(page_url, '/en/rtn$', '') || href AS url,
         string_split(href, '/')[-1] AS league
  FROM league_links
)"""

LEAGUE_LINKS_SQL = "WITH " + LINKS_CTE + "\nSELECT * FROM league_links"

LEAGUE_URLS_TO_VISIT_SQL = "WITH " + LINKS_CTE + """
SELECT url, league FROM league_urls WHERE url NOT IN (SELECT url_name FROM url_ledger)"""

SKIPPED_LEAGUE_URLS_SQL = "WITH " + LINKS_CTE + """
SELECT url FROM league_urls WHERE url IN (SELECT url_name FROM url_ledger)"""
