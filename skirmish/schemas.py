"""Declared schemas of the raw tables.

Every read declares its schema so that no job pays for inference, and the
narrow variants let the Parquet reader fetch only the nested player fields a
job uses instead of the whole player struct.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The four per-player statistics that make up a player's form, in feature order.
STATS = ("kills", "deaths", "assists", "gold_per_min")

_PLAYER_FULL_FIELDS = [
    ("account_id", T.LongType()), ("player_slot", T.IntegerType()), ("hero_id", T.IntegerType()),
    ("kills", T.LongType()), ("deaths", T.LongType()), ("assists", T.LongType()),
    ("gold_per_min", T.LongType()), ("radiant_win", T.BooleanType()), ("isRadiant", T.BooleanType()),
    ("personaname", T.StringType()), ("last_hits", T.IntegerType()), ("denies", T.IntegerType()),
    ("xp_per_min", T.IntegerType()), ("hero_damage", T.LongType()), ("net_worth", T.LongType()),
    ("level", T.IntegerType()),
]

PLAYER = T.StructType([T.StructField(n, t) for n, t in _PLAYER_FULL_FIELDS])

# The player fields the form computation reads.
PLAYER_FORM = T.StructType([T.StructField(n, t) for n, t in _PLAYER_FULL_FIELDS
                            if n in ("account_id", "kills", "deaths", "assists",
                                     "gold_per_min", "radiant_win", "isRadiant")])

MATCH_DOC = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("start_time", T.LongType()),
    T.StructField("duration", T.IntegerType()), T.StructField("league_id", T.LongType()),
    T.StructField("radiant_team_id", T.LongType()), T.StructField("dire_team_id", T.LongType()),
    T.StructField("radiant_win", T.BooleanType()), T.StructField("players", T.ArrayType(PLAYER)),
    T.StructField("patch", T.IntegerType()), T.StructField("radiant_score", T.IntegerType()),
    T.StructField("dire_score", T.IntegerType()), T.StructField("replay_url", T.StringType()),
    T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType()),
])

# Match documents narrowed to what the form and feature jobs read.
MATCH_FORM = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("start_time", T.LongType()),
    T.StructField("players", T.ArrayType(PLAYER_FORM)),
])

# Match documents narrowed for incremental jobs, which also need the landing time.
MATCH_FORM_LANDED = T.StructType([*MATCH_FORM.fields, T.StructField("landed_at", T.TimestampType())])

# Match documents narrowed to the form fields and the teams.
MATCH_TEAMS = T.StructType([*MATCH_FORM.fields, T.StructField("radiant_team_id", T.LongType()),
                            T.StructField("dire_team_id", T.LongType())])

# Match documents narrowed to the heroes picked.
MATCH_HEROES = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("patch", T.IntegerType()),
    T.StructField("radiant_win", T.BooleanType()), T.StructField("players", T.ArrayType(T.StructType([
        T.StructField("hero_id", T.IntegerType()), T.StructField("isRadiant", T.BooleanType())])))])

# The match-features table.
MATCH_FEATURES = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("radiant_win", T.BooleanType()),
    T.StructField("start_time", T.LongType()),
    *[T.StructField(f"{s}_avg", T.ArrayType(T.DoubleType())) for s in STATS],
])

# A public match document as written into rating-band dump files.
BAND_PLAYER = T.StructType([T.StructField(n, t) for n, t in _PLAYER_FULL_FIELDS[:10]])
BAND_DOC = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("start_time", T.LongType()),
    T.StructField("duration", T.IntegerType()), T.StructField("radiant_win", T.BooleanType()),
    T.StructField("players", T.ArrayType(BAND_PLAYER)),
])

_LISTING_TAIL = [
    T.StructField("start_time", T.LongType()), T.StructField("duration", T.IntegerType()),
    T.StructField("radiant_team_id", T.LongType()), T.StructField("radiant_name", T.StringType()),
    T.StructField("dire_team_id", T.LongType()), T.StructField("dire_name", T.StringType()),
    T.StructField("league_id", T.LongType()), T.StructField("league_name", T.StringType()),
    T.StructField("radiant_win", T.BooleanType()),
]

MATCH_LISTING = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), *_LISTING_TAIL,
])

MATCH_INDEX = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("batch_no", T.IntegerType()),
    *_LISTING_TAIL,
])

TEAM_SNAPSHOT = T.StructType([
    T.StructField("team_id", T.LongType()), T.StructField("listed_at", T.TimestampType()),
    T.StructField("name", T.StringType()), T.StructField("tag", T.StringType()),
    T.StructField("rating", T.DoubleType()), T.StructField("wins", T.IntegerType()),
    T.StructField("losses", T.IntegerType()), T.StructField("last_match_time", T.LongType()),
    T.StructField("logo_url", T.StringType()),
])

TEAM_MEMBER = T.StructType([
    T.StructField("team_id", T.LongType()), T.StructField("member_pos", T.IntegerType()),
    T.StructField("account_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("games_played", T.IntegerType()), T.StructField("wins", T.IntegerType()),
    T.StructField("is_current_team_member", T.BooleanType()),
])

MATCHUP = T.StructType([
    T.StructField("matchup_id", T.LongType()), T.StructField("radiant_team_id", T.LongType()),
    T.StructField("dire_team_id", T.LongType()), T.StructField("scheduled_at", T.TimestampType()),
    T.StructField("league_id", T.LongType()), T.StructField("best_of", T.IntegerType()),
])

PUBLIC_MATCH = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("avg_mmr", T.IntegerType()),
    T.StructField("num_mmr", T.IntegerType()), T.StructField("start_time", T.LongType()),
    T.StructField("lobby_type", T.IntegerType()), T.StructField("game_mode", T.IntegerType()),
    T.StructField("duration", T.IntegerType()),
])

BAND_DUMP = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

ODDS_PAGE = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

URL_LEDGER = T.StructType([
    T.StructField("url_name", T.StringType()), T.StructField("created_date", T.TimestampType()),
])

BAND_CURSOR = T.StructType([
    T.StructField("mmr_from", T.IntegerType()), T.StructField("mmr_to", T.IntegerType()),
    T.StructField("created_date", T.TimestampType()),
])

TABLES = {
    "match_docs": MATCH_DOC,
    "match_listings": MATCH_LISTING,
    "match_index": MATCH_INDEX,
    "team_snapshots": TEAM_SNAPSHOT,
    "team_members": TEAM_MEMBER,
    "matchups": MATCHUP,
    "public_matches": PUBLIC_MATCH,
    "band_dumps": BAND_DUMP,
    "odds_pages": ODDS_PAGE,
    "url_ledger": URL_LEDGER,
    "band_cursor": BAND_CURSOR,
}

ODDS_COLUMNS = ("time", "team_name", "money_line", "handicap", "total_1", "total_2")

ODDS_ROW = T.StructType([
    T.StructField("league", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("row_pos", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in ODDS_COLUMNS],
])
