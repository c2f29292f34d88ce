"""Profiles of a league small enough to work out by hand; all its players are made up for these tests."""

import os

import pytest

from dugout.plans import jobs, profiles
from dugout.plans.build import CareerBuild, Rules
from dugout.sources import files, schemas

RULES = Rules(id_corrections=[], war_corrections=[], two_way=[("star", "Pitching Star"), ("ace", "Batting Ace")])

ROWS = {
    "people": [
        {"playerID": p, "nameFirst": p.title(), "nameLast": "Case", "birthYear": 1890, "bats": "L", "throws": "R", "line_no": i}
        for i, p in enumerate(["star", "ace", "closer", "veteran", "rookie"])
    ],
    "batting": [
        {"playerID": "star", "yearID": 1921, "teamID": "AAA", "G": 600, "AB": 2000, "R": 300, "H": 600, "doubles": 100, "triples": 20, "HR": 50, "RBI": 310, "SB": 40, "BB": 200, "SO": 150, "HBP": 5, "SH": 6, "SF": None},
        {"playerID": "ace", "yearID": 1925, "teamID": "AAA", "G": 200, "AB": 400, "R": 30, "H": 80, "doubles": 10, "triples": 1, "HR": 2, "RBI": 25, "SB": 3, "BB": 20, "SO": 90},
        {"playerID": "veteran", "yearID": None, "teamID": "NEG", "G": 500, "AB": 0},
        {"playerID": "rookie", "yearID": 1930, "teamID": "AAA", "G": 499, "AB": 10},
    ],
    "pitching": [
        {"playerID": "star", "yearID": 1922, "teamID": "AAA", "W": 20, "L": 10, "G": 60, "GS": 50, "SV": 2, "IPouts": 901, "ER": 100, "H": 300, "BB": 110, "SO": 250},
        {"playerID": "ace", "yearID": 1926, "teamID": "AAA", "W": 90, "L": 60, "G": 160, "GS": 150, "SV": 1, "IPouts": 3000, "ER": 333, "H": 900, "BB": 300, "SO": 800},
        {"playerID": "closer", "yearID": 1927, "teamID": "AAA", "W": 20, "L": 21, "G": 300, "GS": 0, "SV": 100, "IPouts": 900, "ER": 90, "H": 280, "BB": 99, "SO": 310},
    ],
    "war_bat": [
        {"player_ID": "star", "name_common": "Star Case", "mlb_ID": 7, "year_ID": 1921, "WAR": 30.25, "line_no": 0},
        {"player_ID": "ace", "name_common": "Ace Case", "mlb_ID": 8, "year_ID": 1925, "WAR": 1.5, "line_no": 1},
    ],
    "war_pit": [
        {"player_ID": "star", "name_common": "Star Case", "mlb_ID": 7, "year_ID": 1922, "WAR": 12.5, "line_no": 0},
        {"player_ID": "ace", "name_common": "Ace Case", "mlb_ID": 8, "year_ID": 1926, "WAR": 40.0, "line_no": 1},
    ],
    "teams": [{"teamID": "AAA", "yearID": y, "name": "Aces", "line_no": y} for y in range(1920, 1931)],
    "allstar_full": [{"playerID": "star", "yearID": 1933, "gameNum": 0}, {"playerID": "rookie", "yearID": 1933, "gameNum": 0}],
    "hall_of_fame": [{"playerID": p, "yearid": 1950, "inducted": "Y", "category": "Player"} for p in ("star", "ace")],
    "flagged_teams": [{"teamID": "NEG"}],
}


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("league"))
    for name, schema in schemas.TABLES.items():
        rows = [tuple(row.get(f.name) for f in schema.fields) for row in ROWS.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_two_way_copies_keep_the_statistics_of_their_role_only(spark, league):
    shared = {
        "birthYear": 1890, "birthCountry": None, "birthCity": None, "birthState": None, "handedness": "BL/TR",
        "primaryTeam": "Aces", "isNegroLeague": False, "mvp": 0, "cy": 0, "roy": 0, "hof": True,
    }
    batting = ["G", "AB", "R", "H", "D", "T", "HR", "RBI", "BB", "SO", "SB", "BA", "SLG"]
    pitching = ["W", "L", "SV", "IP", "GS_pit", "GR", "SO_pit", "ERA"]
    pitcher = shared | dict.fromkeys(batting) | {
        "id": "star_alt", "name": "Pitching Star", "role": "starter", "primaryPos": "SP", "positionsPlayed": ["SP"], "mlbID": 7, "WAR": 12.5,
        "firstYear": 1921, "lastYear": 1922, "PA": 2211, "W": 20, "L": 10, "SV": 2, "IP": 300.3, "GS_pit": 50, "GR": 10, "SO_pit": 250,
        "BB_pit": 110, "ERA": 3.0, "allStars": 1,
    }
    batter = shared | dict.fromkeys(pitching) | {
        "id": "ace_alt", "name": "Batting Ace", "role": "position", "primaryPos": "OF", "positionsPlayed": ["OF", "1B"], "mlbID": 8, "WAR": 1.5,
        "firstYear": 1925, "lastYear": 1926, "G": 200, "PA": 420, "AB": 400, "R": 30, "H": 80, "D": 10, "T": 1, "HR": 2, "RBI": 25, "BB": 20,
        "SO": 90, "SB": 3, "BA": 0.2, "SLG": 0.245, "BB_pit": 300, "allStars": 0,
    }
    copies = {r.id: r.asDict() for r in CareerBuild(spark, league, RULES).variants.select(*schemas.PROFILE_COLUMNS).collect()}
    assert copies == {"star_alt": pitcher, "ace_alt": batter}


def test_rows_are_exported_by_block_then_by_list_then_by_id(spark, league):
    rows = profiles.export_order(spark, league, RULES).orderBy("rank").collect()
    assert [(r.rank, r.id, r.block, r.variant_index) for r in rows] == [
        (1, "star", 0, None), (2, "veteran", 0, None), (3, "ace", 1, None), (4, "closer", 2, None), (5, "star_alt", 3, 0), (6, "ace_alt", 3, 1)]


def test_pool_summary_counts_each_column(spark, league):
    assert profiles.pool_summary(spark, league, RULES).first().asDict() == {
        "players": 4, "missing_war": 2, "missing_first_year": 1, "flagged": 1, "inducted": 2, "allstar_players": 1, "exported": 6}


def test_compared_statistics_are_those_of_the_export(spark, league):
    build = CareerBuild(spark, league, RULES)
    for role, columns in profiles.COMPARED.items():
        own = [[tuple(r) for r in rows.where(f"role = '{role}'").select("id", *columns).orderBy("id").collect()] for rows in (build.statistics, build.profiles)]
        assert own[0] == own[1]


def test_era_indexes_compare_with_the_league_season(spark, league):
    # In 1921, 1925 and 1926 each league season has one player, who is its average.
    rows = {r.playerID: r for r in jobs.era_adjusted_careers(spark, league).collect()}
    assert rows.keys() == {"star", "ace", "closer", "rookie"}  # the veteran has no season
    assert rows["star"][1:] == pytest.approx((100, 100, 100)) and rows["closer"].BA_index is None and rows["rookie"].BA_index is None


def test_folders_with_unfinished_exports_only_are_an_error(spark, scratch):
    out = os.path.join(scratch, "export")
    os.makedirs(os.path.join(out, "run-000000001-stopped"))  # what an interrupted first run leaves behind
    with pytest.raises(FileNotFoundError, match="no complete output"):
        files.read_json_lines(spark, out, schemas.PROFILE)
    files.write_json_lines(spark.createDataFrame([], schemas.PROFILE), out)
    assert files.read_json_lines(spark, out, schemas.PROFILE).count() == 0


def test_rows_without_a_season_are_set_aside(spark, league, scratch):
    quarantine = os.path.join(scratch, "quarantine")
    facts = {(r.source, r.playerID): (r.yearID, r.teamID, r.G, r.placeable) for r in jobs.season_facts_ingest(spark, league, quarantine).collect()}
    assert len(facts) == 7
    assert facts["batting", "star"] == (1921, "AAA", 600, True)
    assert facts["pitching", "closer"] == (1927, "AAA", 300, True)
    assert facts["batting", "veteran"] == (None, "NEG", 500, False)
    assert [(r.source, r.playerID, r.G) for r in spark.read.parquet(quarantine).collect()] == [("batting", "veteran", 500)]
