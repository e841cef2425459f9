"""Band profiles against plain medians, odds beside forecasts against a plain
reading of the rules, and raw files with made-up matches."""

from __future__ import annotations

import json
import os
import re
import statistics
from collections import Counter

import pytest

from compare import data_dir
from skirmish.operators.bands import band_documents, parsed_documents
from skirmish.operators.market import against_forecasts
from skirmish.plans import bands, landing
from skirmish.schemas import STATS
from skirmish.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles_match_plain_medians(spark, scale):
    tables = data_dir(scale)
    docs = parsed_documents(bands.split_band_dumps(spark, tables))
    groups = {}
    for r in band_documents(read_table(spark, tables, "public_matches"), docs).collect():
        groups.setdefault(r.band, []).append(r.doc.players or [])
    found = bands.rating_band_profiles_job(spark, tables).collect()
    assert {r.band for r in found} == set(groups)
    for r in found:
        players = [p for match in groups[r.band] for p in match]
        assert (r.matches, r.players) == (len(groups[r.band]), len(players))
        for stat in STATS:
            values = [p[stat] for p in players if p is not None and p[stat] is not None]
            assert r[f"{stat}_median"] == (statistics.median(values) if values else None)
            assert r[f"{stat}_mean"] == (pytest.approx(statistics.fmean(values)) if values else None)


def test_ambiguous_and_repeated_names(spark):
    """Two made-up teams share a name but for case and gaps; a list names one of them twice."""
    teams = spark.createDataFrame([(1, "Élan  Vital"), (1, "élan vital "), (2, "ÉLAN VITAL"), (3, "Elan Vital"), (4, None), (5, "Other")],
                                  "team_id long, name string").selectExpr("*", "timestamp'2026-01-01' AS listed_at")
    matchups = spark.createDataFrame([(10, 1, 2), (10, 1, 2), (11, 5, 3)], "matchup_id long, radiant_team_id long, dire_team_id long")
    forecasts = spark.createDataFrame([(10, 0.6), (11, 0.7)], "matchup_id long, probability double")
    lines = spark.createDataFrame([("u", 0, " élan vital", "2.00"), ("u", 1, "Other", "1."), ("u", 2, "Nobody", "3")],
                                  "url string, row_pos int, team_name string, money_line string")
    found = {tuple(r)[1:9] for r in against_forecasts(lines, teams, matchups, forecasts).collect()}
    assert found == {(0, 10, 1, 1, 2, True, 0.5, 0.6), (0, 10, 0, 2, 2, True, 0.5, 0.4), (1, 11, 1, 5, 1, False, None, 0.7)}


def test_raw_files_land_and_broken_ones_are_named(spark, scratch):
    raw = f"{scratch}/raw"
    match = {"match_id": 5, "players": [{"kills": 3, "isRadiant": True}, None], "landed_at": "2026-01-02T03:04:05.678901Z",
             "source_file": "pro/5.json"}
    files = {"matches/5.json": json.dumps(match), "matches/6.json": '{"match_id": 6, "players"', "matches/7.json": '{"match_id": 7}\n{"match_id": 7}',
             "members/31.json": json.dumps([{"account_id": 1, "name": "}{\n"}, {"account_id": 1}]), "members/32.json": "[]",
             "members/33.json": '{"account_id": 1}', "index/pro_matches_4.json": '[{"match_id": 8}, {"match_id": 8}]',
             "index/3.json": '[{"match_id": 9}]', "index/pro_matches_5.json": "[{"}
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{raw}/{name}"), exist_ok=True)
        with open(f"{raw}/{name}", "w", encoding="utf-8") as f:
            f.write(content)
    players = landing.land_raw_json_job(spark, raw, f"{scratch}/tables").collect()
    assert Counter((r.match_id, r.player_pos, r.kills, r.is_radiant) for r in players) == Counter(
        [(5, 0, 3, 1), (5, 1, None, None), (7, None, None, None), (7, None, None, None)])
    assert {r.landed_at.microsecond for r in players if r.match_id == 5} == {678901}
    read = lambda name: sorted(map(tuple, read_table(spark, f"{scratch}/tables", name).collect()))
    assert [r[:4] for r in read("team_members")] == [(31, 0, 1, "}{\n"), (31, 1, 1, None)]
    assert [r[:2] for r in read("match_index")] == [(8, 4), (8, 4), (9, 3)]
    aside = spark.read.parquet(f"{scratch}/tables/unreadable.parquet").collect()
    assert {tuple(r) for r in aside} == {("matches", "6.json"), ("members", "33.json"), ("index", "pro_matches_5.json")}
