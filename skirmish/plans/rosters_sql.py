"""Expected results, as SQL in the DuckDB dialect, of the roster and matchup jobs."""

from skirmish.plans.form_sql import FORM_CTE

ROSTER_CTE = """
rosters AS (
  SELECT team_id, account_id, games_played, rank FROM (
    SELECT team_id, account_id, games_played,
           CAST(row_number() OVER (PARTITION BY team_id
                                   ORDER BY games_played DESC, member_pos ASC) AS INTEGER) AS rank
    FROM team_members WHERE is_current_team_member
  ) WHERE rank <= 5
),
distinct_matchups AS (
  SELECT DISTINCT matchup_id, radiant_team_id, dire_team_id FROM matchups
),
sides AS (
  SELECT m.matchup_id, 1 AS is_radiant, r.account_id
  FROM distinct_matchups m JOIN rosters r ON r.team_id = m.radiant_team_id
  WHERE m.dire_team_id IS NOT NULL
  UNION ALL
  SELECT m.matchup_id, 0 AS is_radiant, r.account_id
  FROM distinct_matchups m JOIN rosters r ON r.team_id = m.dire_team_id
  WHERE m.radiant_team_id IS NOT NULL
)"""

MATCHUP_CTE = FORM_CTE + "," + ROSTER_CTE + """,
latest_form AS (
  SELECT c.* FROM current_form c
  JOIN (SELECT account_id, max(start_time) AS start_time FROM current_form GROUP BY account_id) m
    USING (account_id, start_time)
),
entries AS (
  SELECT s.matchup_id, s.is_radiant, s.account_id, l.kills_avg, l.deaths_avg, l.assists_avg,
         l.gold_per_min_avg
  FROM sides s JOIN latest_form l USING (account_id)
),
entry_sizes AS (
  SELECT matchup_id, count(*) AS n, count(*) FILTER (WHERE is_radiant = 1) AS r
  FROM entries GROUP BY matchup_id
),
matchup_features AS (
  SELECT matchup_id,
    list(kills_avg ORDER BY is_radiant, account_id) AS kills_avg,
    list(deaths_avg ORDER BY is_radiant, account_id) AS deaths_avg,
    list(assists_avg ORDER BY is_radiant, account_id) AS assists_avg,
    list(gold_per_min_avg ORDER BY is_radiant, account_id) AS gold_per_min_avg
  FROM entries
  WHERE matchup_id IN (SELECT matchup_id FROM entry_sizes WHERE n = 10)
  GROUP BY matchup_id
)"""

CURRENT_MEMBERS_SQL = """
SELECT team_id, member_pos, account_id, games_played FROM team_members
WHERE is_current_team_member"""

TOP_MEMBERS_SQL = "WITH " + ROSTER_CTE + "\nSELECT team_id, rank, account_id, games_played FROM rosters"

MATCHUP_SIDES_SQL = "WITH " + ROSTER_CTE + "\nSELECT matchup_id, is_radiant, account_id FROM sides"

ROSTERED_PLAYER_FORM_SQL = "WITH " + FORM_CTE + "," + ROSTER_CTE + """
SELECT account_id, match_id, start_time, kills_avg, deaths_avg, assists_avg, gold_per_min_avg
FROM current_form WHERE account_id IN (SELECT account_id FROM sides)"""

MATCHUP_FEATURES_SQL = "WITH " + MATCHUP_CTE + "\nSELECT * FROM matchup_features"

STRICT_MATCHUP_FEATURES_SQL = "WITH " + MATCHUP_CTE + """
SELECT f.* FROM matchup_features f JOIN entry_sizes s USING (matchup_id) WHERE s.r = 5"""

MATCHUP_READINESS_SQL = "WITH " + MATCHUP_CTE + """,
per_player AS (SELECT account_id, count(*) AS latest_rows FROM latest_form GROUP BY account_id),
per_entry AS (
  SELECT s.matchup_id, s.is_radiant, coalesce(p.latest_rows, 0) AS latest_rows
  FROM sides s LEFT JOIN per_player p USING (account_id)
),
agg AS (
  SELECT matchup_id, count(*) FILTER (WHERE is_radiant = 1) AS radiant_players,
         count(*) FILTER (WHERE is_radiant = 0) AS dire_players,
         sum(latest_rows) AS entries, count(*) FILTER (WHERE latest_rows <> 1) AS blocking
  FROM per_entry GROUP BY matchup_id
)
SELECT m.matchup_id, coalesce(a.radiant_players, 0) AS radiant_players,
       coalesce(a.dire_players, 0) AS dire_players, coalesce(a.entries, 0) AS entries,
       coalesce(a.blocking, 0) AS blocking, coalesce(a.entries, 0) = 10 AS ready
FROM (SELECT DISTINCT matchup_id FROM matchups) m LEFT JOIN agg a USING (matchup_id)"""

NEW_TEAM_IDS_SQL = """
SELECT DISTINCT team_id FROM team_snapshots
WHERE listed_at = (SELECT max(listed_at) FROM team_snapshots)
  AND team_id NOT IN (SELECT team_id FROM team_snapshots
                      WHERE listed_at <> (SELECT max(listed_at) FROM team_snapshots))"""

NEW_TEAM_MEMBERS_SQL = """
SELECT team_id, member_pos, account_id, games_played, is_current_team_member
FROM team_members WHERE team_id IN (""" + NEW_TEAM_IDS_SQL + ")"

REFRESH_ROSTERS_SQL = "WITH " + ROSTER_CTE + """
SELECT team_id, rank, account_id, games_played FROM rosters
WHERE team_id IN (""" + NEW_TEAM_IDS_SQL + ")"
