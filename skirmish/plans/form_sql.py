"""Expected results, as SQL in the DuckDB dialect, of the form and feature jobs.

Each constant states, over the landed tables registered as views under their
own names, what the job of the same name returns.  The test suite runs them
in DuckDB and compares with the Spark jobs.
"""

PLAYER_ROWS_CTE = """
player_exploded AS (
  SELECT match_id, start_time, unnest(players) AS p FROM match_docs
),
player_rows AS (
  SELECT match_id, start_time, p.account_id AS account_id, p.kills AS kills,
         p.deaths AS deaths, p.assists AS assists, p.gold_per_min AS gold_per_min,
         p.radiant_win AS radiant_win, CAST(p.isRadiant AS INTEGER) AS is_radiant
  FROM player_exploded
  WHERE match_id IS NOT NULL AND start_time IS NOT NULL AND p.account_id IS NOT NULL
    AND p.kills IS NOT NULL AND p.deaths IS NOT NULL AND p.assists IS NOT NULL
    AND p.gold_per_min IS NOT NULL AND p.radiant_win IS NOT NULL AND p.isRadiant IS NOT NULL
)"""

FORM_CTE = PLAYER_ROWS_CTE + """,
peer_groups AS (
  SELECT account_id, start_time, match_id, count(*) AS n,
         sum(kills) AS k, sum(deaths) AS d, sum(assists) AS a, sum(gold_per_min) AS g
  FROM player_rows GROUP BY account_id, start_time, match_id
),
running AS (
  SELECT *,
    sum(n) OVER w AS n_incl, sum(k) OVER w AS k_incl, sum(d) OVER w AS d_incl,
    sum(a) OVER w AS a_incl, sum(g) OVER w AS g_incl
  FROM peer_groups
  WINDOW w AS (PARTITION BY account_id ORDER BY start_time, match_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
prior_form AS (
  SELECT r.match_id, r.account_id, r.start_time, r.is_radiant, r.radiant_win,
    CAST(g.k_incl - g.k AS DOUBLE) / (g.n_incl - g.n) AS kills_avg,
    CAST(g.d_incl - g.d AS DOUBLE) / (g.n_incl - g.n) AS deaths_avg,
    CAST(g.a_incl - g.a AS DOUBLE) / (g.n_incl - g.n) AS assists_avg,
    CAST(g.g_incl - g.g AS DOUBLE) / (g.n_incl - g.n) AS gold_per_min_avg
  FROM player_rows r JOIN running g USING (account_id, start_time, match_id)
  WHERE g.n_incl - g.n > 0
),
current_form AS (
  SELECT r.match_id, r.account_id, r.start_time, r.is_radiant,
    CAST(g.k_incl AS DOUBLE) / g.n_incl AS kills_avg,
    CAST(g.d_incl AS DOUBLE) / g.n_incl AS deaths_avg,
    CAST(g.a_incl AS DOUBLE) / g.n_incl AS assists_avg,
    CAST(g.g_incl AS DOUBLE) / g.n_incl AS gold_per_min_avg
  FROM player_rows r JOIN running g USING (account_id, start_time, match_id)
)"""

FEATURES_CTE = FORM_CTE + """,
lineup_sizes AS (
  SELECT match_id, count(*) AS players,
         count(*) FILTER (WHERE is_radiant = 1) AS radiant_players,
         count(*) FILTER (WHERE is_radiant = 0) AS dire_players
  FROM prior_form GROUP BY match_id
),
lineups AS (
  SELECT match_id,
    list(kills_avg ORDER BY is_radiant, account_id) AS kills_avg,
    list(deaths_avg ORDER BY is_radiant, account_id) AS deaths_avg,
    list(assists_avg ORDER BY is_radiant, account_id) AS assists_avg,
    list(gold_per_min_avg ORDER BY is_radiant, account_id) AS gold_per_min_avg
  FROM prior_form
  WHERE match_id IN (SELECT match_id FROM lineup_sizes WHERE players = 10)
  GROUP BY match_id
),
match_outcomes AS (SELECT DISTINCT match_id, radiant_win FROM prior_form),
match_start AS (SELECT match_id, min(start_time) AS start_time FROM prior_form GROUP BY match_id),
match_features AS (
  SELECT l.match_id, o.radiant_win, s.start_time, l.kills_avg, l.deaths_avg,
         l.assists_avg, l.gold_per_min_avg
  FROM lineups l JOIN match_outcomes o USING (match_id) JOIN match_start s USING (match_id)
),
labelled AS (
  SELECT *, CASE WHEN radiant_win THEN 1.0 ELSE 0.0 END AS label,
    CAST(CAST(('0x' || left(md5('777:' || CAST(match_id AS VARCHAR)), 8)) AS UBIGINT) % 100
         AS INTEGER) AS bucket
  FROM match_features
)"""

PLAYER_MATCH_ROWS_SQL = "WITH " + PLAYER_ROWS_CTE + """
SELECT match_id, start_time, account_id, kills, deaths, assists, gold_per_min,
       radiant_win, is_radiant FROM player_rows"""

PRIOR_FORM_SQL = "WITH " + FORM_CTE + "\nSELECT * FROM prior_form"

CURRENT_FORM_SQL = "WITH " + FORM_CTE + "\nSELECT * FROM current_form"

MATCH_OUTCOMES_SQL = "WITH " + FORM_CTE + """
SELECT DISTINCT match_id, radiant_win, start_time FROM prior_form"""

MATCH_LINEUP_SIZES_SQL = "WITH " + FEATURES_CTE + """
SELECT match_id, players, radiant_players, dire_players, players = 10 AS complete
FROM lineup_sizes"""

MATCH_FEATURES_SQL = "WITH " + FEATURES_CTE + "\nSELECT * FROM match_features"

STRICT_MATCH_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT f.* FROM match_features f JOIN lineup_sizes s USING (match_id)
WHERE s.radiant_players = 5 AND s.dire_players = 5"""

WIDE_MATCH_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT match_id, start_time, label,
""" + ",\n".join(f"  {s}_avg[{i + 1}] AS {s}_{i}"
                 for s in ("kills", "deaths", "assists", "gold_per_min") for i in range(10)) + """
FROM labelled"""

ASSEMBLE_FEATURE_VECTORS_SQL = "WITH " + FEATURES_CTE + """
SELECT match_id, label,
  list_concat(list_concat(kills_avg, deaths_avg), list_concat(assists_avg, gold_per_min_avg))
    AS features
FROM labelled"""

HASH_TRAIN_TEST_SPLIT_SQL = "WITH " + FEATURES_CTE + """
SELECT match_id, label, bucket, bucket < 70 AS is_train FROM labelled"""

LAST_PLAYED_SQL = "WITH " + PLAYER_ROWS_CTE + """
SELECT account_id, max(start_time) AS last_start_time, count(*) AS matches
FROM player_rows GROUP BY account_id"""

LATEST_PLAYER_FORM_SQL = "WITH " + FORM_CTE + """
SELECT c.account_id, c.match_id, c.start_time, c.kills_avg, c.deaths_avg, c.assists_avg,
       c.gold_per_min_avg
FROM current_form c
JOIN (SELECT account_id, max(start_time) AS start_time FROM current_form GROUP BY account_id) m
  USING (account_id, start_time)"""

LATEST_PLAYER_FORM_SINGLE_SQL = "WITH " + PLAYER_ROWS_CTE + """
SELECT account_id, arg_max(match_id, (start_time, match_id)) AS match_id,
       max(start_time) AS start_time,
       avg(kills) AS kills_avg, avg(deaths) AS deaths_avg, avg(assists) AS assists_avg,
       avg(gold_per_min) AS gold_per_min_avg
FROM player_rows GROUP BY account_id"""

CONFLICTING_MATCH_OUTCOMES_SQL = "WITH " + PLAYER_ROWS_CTE + """
SELECT match_id, count(*) FILTER (WHERE radiant_win) AS true_rows,
       count(*) FILTER (WHERE NOT radiant_win) AS false_rows
FROM player_rows GROUP BY match_id
HAVING count(*) FILTER (WHERE radiant_win) > 0 AND count(*) FILTER (WHERE NOT radiant_win) > 0"""

PREVIOUS_STATS_SQL = "WITH " + PLAYER_ROWS_CTE + """
SELECT *,
  lag(kills) OVER w AS kills_lag, lag(deaths) OVER w AS deaths_lag,
  lag(assists) OVER w AS assists_lag, lag(gold_per_min) OVER w AS gold_per_min_lag
FROM player_rows
WINDOW w AS (PARTITION BY account_id
             ORDER BY start_time, match_id, kills, deaths, assists, gold_per_min,
                      radiant_win, is_radiant)"""

PRE_MATCH_FEATURES_SQL = """
WITH listed AS (
  SELECT DISTINCT match_id, start_time, radiant_team_id, dire_team_id, radiant_win
  FROM (SELECT match_id, start_time, radiant_team_id, dire_team_id, radiant_win FROM match_index UNION ALL
        SELECT match_id, start_time, radiant_team_id, dire_team_id, radiant_win FROM match_listings)
  WHERE match_id + start_time + radiant_team_id + dire_team_id IS NOT NULL AND radiant_win IS NOT NULL),
played AS (
  SELECT match_id, start_time, p.account_id AS account_id, p.kills AS kills, p.deaths AS deaths, p.assists AS assists,
         p.gold_per_min AS gold_per_min, CASE WHEN p.isRadiant THEN radiant_team_id ELSE dire_team_id END AS team_id
  FROM (SELECT *, unnest(players) AS p FROM match_docs)
  WHERE match_id + start_time + p.account_id + p.kills + p.deaths + p.assists + p.gold_per_min IS NOT NULL
    AND p.radiant_win IS NOT NULL AND p.isRadiant IS NOT NULL),
line_ups AS (
  SELECT match_id, start_time, team_id, list(DISTINCT account_id) AS line_up FROM played
  WHERE team_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT account_id) = 5),
sides AS (SELECT *, radiant_team_id AS team_id, 1 AS is_radiant FROM listed UNION ALL
          SELECT *, dire_team_id, 0 FROM listed),
latest AS (
  SELECT s.match_id, s.start_time, radiant_team_id, dire_team_id, radiant_win, is_radiant,
         arg_max(line_up, (u.start_time, u.match_id)) AS line_up
  FROM sides s JOIN line_ups u ON u.team_id = s.team_id AND (u.start_time, u.match_id) < (s.start_time, s.match_id)
  GROUP BY ALL),
expected AS (SELECT * EXCLUDE (line_up), unnest(line_up) AS account_id FROM latest),
form AS (
  SELECT e.*, avg(kills) AS k, avg(deaths) AS d, avg(assists) AS a, avg(gold_per_min) AS g
  FROM expected e JOIN played p ON p.account_id = e.account_id AND (p.start_time, p.match_id) < (e.start_time, e.match_id)
  GROUP BY ALL)
SELECT match_id, start_time, radiant_team_id, dire_team_id, radiant_win,
       list(k ORDER BY is_radiant, account_id) AS kills_avg, list(d ORDER BY is_radiant, account_id) AS deaths_avg,
       list(a ORDER BY is_radiant, account_id) AS assists_avg, list(g ORDER BY is_radiant, account_id) AS gold_per_min_avg
FROM form GROUP BY match_id, start_time, radiant_team_id, dire_team_id, radiant_win HAVING count(*) = 10"""

HERO_PAIRINGS_SQL = """
WITH picks AS (
  SELECT DISTINCT match_id, patch, radiant_win, p.isRadiant AS side, p.hero_id AS hero_id
  FROM (SELECT match_id, patch, radiant_win, unnest(players) AS p FROM match_docs)
  WHERE match_id IS NOT NULL AND radiant_win IS NOT NULL AND p.isRadiant IS NOT NULL AND p.hero_id IS NOT NULL),
shares AS (SELECT patch, hero_id, avg(CAST(side = radiant_win AS INTEGER)) AS share FROM picks GROUP BY ALL),
pairs AS (
  SELECT a.patch, a.hero_id, b.hero_id AS other_hero_id, a.side = b.side AS same_side, count(*) AS pairings,
         count(*) FILTER (a.side = a.radiant_win) AS wins
  FROM picks a JOIN picks b ON a.match_id = b.match_id AND a.patch IS NOT DISTINCT FROM b.patch
       AND a.radiant_win = b.radiant_win AND a.hero_id < b.hero_id
  GROUP BY ALL)
SELECT p.*, x.share AS hero_win_share, y.share AS other_win_share
FROM pairs p JOIN shares x ON x.patch IS NOT DISTINCT FROM p.patch AND x.hero_id = p.hero_id
             JOIN shares y ON y.patch IS NOT DISTINCT FROM p.patch AND y.hero_id = p.other_hero_id"""
