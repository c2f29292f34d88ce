"""Operators on small hand-built tables that exercise the rules one at a time."""

from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from dugout.operators import biography, careers, cohorts, corrections, honours, linkage, positions, ranking, teams
from dugout.session import is_bounded
from dugout.sources import schemas


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def bat(spark, rows):
    return frame(spark, schemas.BATTING, rows)


def pit(spark, rows):
    return frame(spark, schemas.PITCHING, rows)


def pool_of(spark, batting_rows, pitching_rows):
    b = careers.career_totals(bat(spark, batting_rows), {"G": "G"})
    p = cohorts.pitcher_totals(pit(spark, pitching_rows))
    return {r.playerID: r.role for r in cohorts.qualified_pool(b, p).collect()}


def test_position_threshold_and_pitcher_rules(spark):
    batting = [{"playerID": "a", "G": 499}, {"playerID": "b", "G": 250}, {"playerID": "b", "G": 250}]
    pitching = [
        {"playerID": "s1", "G": 200, "GS": 100}, {"playerID": "x1", "G": 201, "GS": 100},
        {"playerID": "r1", "G": 300, "GS": 149}, {"playerID": "x2", "G": 198, "GS": 99},
        {"playerID": "x3", "G": 0, "GS": 0}, {"playerID": "s2", "G": 150, "GS": None},
        {"playerID": "s2", "G": 50, "GS": 100},
    ]
    assert pool_of(spark, batting, pitching) == {"b": "position", "s1": "starter", "r1": "reliever", "s2": "starter"}


def test_pitching_role_wins_over_position(spark):
    roles = pool_of(spark, [{"playerID": "t", "G": 600}], [{"playerID": "t", "G": 600, "GS": 0}])
    assert roles == {"t": "reliever"}


def test_batting_rates_and_null_sums(spark):
    rows = [{"playerID": "p", "yearID": 2000, "teamID": "A", "G": 10, "AB": 400, "H": 120, "doubles": 20,
             "triples": 5, "HR": 10, "BB": 40, "SF": 3},
            {"playerID": "z", "yearID": None, "teamID": "A", "G": 1, "AB": 0, "H": 1}]
    lines = {r.playerID: r for r in careers.career_batting_lines(bat(spark, rows)).collect()}
    assert (lines["p"].PA, lines["p"].BA, lines["p"].SLG) == (443, 0.3, 0.45)
    assert lines["p"].HBP == 0 and lines["p"].RBI == 0
    assert lines["z"].BA is None and lines["z"].SLG is None


def test_pitching_rates_use_rounded_innings(spark):
    rows = [{"playerID": "a", "G": 1, "IPouts": 1, "ER": 1}, {"playerID": "b", "G": 1, "IPouts": 0, "ER": 2},
            {"playerID": "c", "G": 2, "GS": 1, "IPouts": 9, "ER": 0}]
    lines = {r.playerID: r for r in careers.career_pitching_lines(pit(spark, rows)).collect()}
    assert (lines["a"].IP, lines["a"].ERA) == (0.3, 30.0)
    assert (lines["b"].IP, lines["b"].ERA) == (0.0, None)
    assert (lines["c"].IP, lines["c"].GR) == (3.0, 1)


def test_positions_list_and_primary(spark):
    rows = [{"playerID": "p", "POS": "LF", "G": 4, "InnOuts": 1}, {"playerID": "p", "POS": "CF", "G": 6},
            {"playerID": "p", "POS": "1B", "G": 10}, {"playerID": "p", "POS": "C", "G": 9},
            {"playerID": "q", "POS": "SS", "G": 5, "InnOuts": 10}, {"playerID": "q", "POS": "2B", "G": 5,
                                                                    "InnOuts": 10}]
    f = frame(spark, schemas.FIELDING, rows)
    s = {r.playerID: r for r in positions.position_summary(positions.position_totals(f)).collect()}
    assert s["p"].positionsPlayed == ["1B", "OF"] and s["p"].primaryPos == "OF"
    assert s["q"].primaryPos == "2B" and s["q"].positionsPlayed == []


def test_team_name_lookup_rules(spark):
    t = frame(spark, schemas.TEAMS, [
        {"teamID": "BOS", "yearID": 1990, "name": "Old", "line_no": 1},
        {"teamID": "BOS", "yearID": 1990, "name": "New", "line_no": 5},
        {"teamID": "NUL", "yearID": 1990, "name": None, "line_no": 2},
    ])
    keys = spark.createDataFrame([("BOS", 1990), ("NUL", 1990), ("XXX", 1990)], "teamID string, yearID long")
    got = {r.teamID: (r.matched, r.name) for r in teams.name_team_seasons(keys, t, "teamID", "yearID").collect()}
    assert got == {"BOS": (True, "New"), "NUL": (True, None), "XXX": (False, "XXX")}


def test_primary_team_prefers_batting_and_breaks_ties_by_code(spark):
    b = bat(spark, [{"playerID": "x", "yearID": 2000, "teamID": "BOS", "G": 5},
                    {"playerID": "x", "yearID": 2001, "teamID": "ATL", "G": 5},
                    {"playerID": "x", "yearID": None, "teamID": "CHI", "G": 50}])
    p = pit(spark, [{"playerID": "x", "yearID": 2000, "teamID": "NYA", "G": 400}])
    tenures = teams.team_tenure(b, "batting").unionByName(teams.team_tenure(p, "pitching"))
    main = teams.main_team(tenures).collect()
    assert [(r.teamID, r.lastYear) for r in main] == [("ATL", 2001)]


def test_allstar_award_and_hall_counts(spark):
    a = frame(spark, schemas.ALLSTAR_FULL, [{"playerID": "p", "yearID": 1960}, {"playerID": "p", "yearID": 1960},
                                            {"playerID": "p", "yearID": 1961}])
    assert honours.allstar_counts(a).collect()[0].allStars == 2
    w = frame(spark, schemas.AWARDS_PLAYERS, [{"playerID": "p", "awardID": "Most Valuable Player"},
                                              {"playerID": "p", "awardID": "Most Valuable Player"},
                                              {"playerID": "p", "awardID": "most valuable player"},
                                              {"playerID": "q", "awardID": "Gold Glove"}])
    got = {r.playerID: (r.mvp, r.cy, r.roy) for r in honours.award_counts(w).collect()}
    assert got == {"p": (2, 0, 0), "q": (0, 0, 0)}
    h = frame(spark, schemas.HALL_OF_FAME, [{"playerID": "p", "inducted": "Y", "category": "Player"},
                                            {"playerID": "p", "inducted": "Y", "category": "Player"},
                                            {"playerID": "m", "inducted": "Y", "category": "Manager"}])
    assert [(r.playerID, r.times) for r in honours.hall_of_fame_inductees(h).collect()] == [("p", 2)]


def test_country_code_lookup_before_truncation(spark):
    codes = spark.createDataFrame([("USA", "USA"), ("D.R.", "DOM"), ("MÉX", "MEX")], "country string, code string")
    values = spark.createDataFrame([("D.R.",), ("México",), ("Austria",), ("",), (None,), (" USA",)], "c string")
    got = {r.c: r.code for r in biography.country_code(values, "c", codes).collect()}
    assert got == {"D.R.": "DOM", "México": "MÉX", "Austria": "AUS", "": None, None: None, " USA": " US"}


def war_rows(spark, rows):
    return frame(spark, schemas.WAR, rows)


def cascade_for(spark, people_rows, bat_rows, pit_rows):
    people = frame(spark, schemas.PEOPLE, people_rows)
    names = biography.player_full_names(biography.first_people_rows(people))
    fids = linkage.foreign_ids(linkage.foreign_summary(war_rows(spark, bat_rows)),
                               linkage.foreign_summary(war_rows(spark, pit_rows)))
    links = linkage.link_players(linkage.people_players(names), linkage.tier_candidates(fids))
    return {r.playerID: r for r in linkage.resolve_cascades(links).collect()}


def test_all_null_values_count_as_matched_and_sum_decimally(spark):
    people = [{"playerID": "a01", "nameFirst": "Al", "nameLast": "A", "line_no": 1},
              {"playerID": "b01", "nameFirst": "Bo", "nameLast": "B", "line_no": 2}]
    bat_rows = [{"player_ID": "a01", "WAR": None, "line_no": 1}, {"player_ID": "a01", "WAR": None, "line_no": 2},
                {"player_ID": "b01", "WAR": 0.1, "line_no": 3}, {"player_ID": "b01", "WAR": 0.05, "line_no": 4},
                {"player_ID": "zzz", "name_common": "al a", "WAR": 9.0, "line_no": 5}]
    c = cascade_for(spark, people, bat_rows, [])
    assert (c["a01"].WAR_bat, c["a01"].war_tier) == (0.0, "exact")
    assert c["b01"].WAR_bat == 0.15
    assert linkage.role_value(F.lit("position"), F.lit(0.15), F.lit(None)) is not None


def test_namesakes_first_candidate_for_id_smallest_for_value(spark):
    # Two made-up players whose IDs match nothing; both foreign IDs carry their name.
    people = [{"playerID": "smithjo01", "nameFirst": "Jo", "nameLast": "Smith", "birthYear": 1900, "line_no": 1},
              {"playerID": "smithjo02", "nameFirst": "JO", "nameLast": "smith ", "birthYear": 1950, "line_no": 2}]
    bat_rows = [{"player_ID": "b01", "name_common": "Jo Smith", "mlb_ID": 7, "WAR": 1.0, "line_no": 1},
                {"player_ID": "a01", "name_common": "jo smith", "mlb_ID": 8, "WAR": 2.0, "line_no": 2}]
    c = cascade_for(spark, people, bat_rows, [])
    for pid in ("smithjo01", "smithjo02"):
        assert (c[pid].mlbID, c[pid].id_tier, c[pid].name_candidates) == (7, "name", 2)
        assert (c[pid].WAR_bat, c[pid].war_tier) == (2.0, "name")


def test_name_tier_uses_first_row_while_exact_tier_skips_null_ids(spark):
    people = [{"playerID": "p01", "nameFirst": "Ann", "nameLast": "Lee", "line_no": 1},
              {"playerID": "q01", "nameFirst": "Cy", "nameLast": "Ray", "line_no": 2}]
    bat_rows = [{"player_ID": "p01", "name_common": "Ann Lee", "mlb_ID": None, "WAR": 1.0, "line_no": 1},
                {"player_ID": "p01", "name_common": "Ann Lee", "mlb_ID": 7, "WAR": 1.0, "line_no": 2},
                {"player_ID": "x.01", "name_common": "Cy Ray", "mlb_ID": None, "WAR": 1.0, "line_no": 3},
                {"player_ID": "x.01", "name_common": "Cy Ray", "mlb_ID": 9, "WAR": 1.0, "line_no": 4}]
    c = cascade_for(spark, people, bat_rows, [])
    assert (c["p01"].mlbID, c["p01"].id_tier) == (7, "exact")
    assert c["q01"].mlb_name is None and c["q01"].mlbID is None


def test_one_sided_tier_keeps_other_side_null(spark):
    people = [{"playerID": "s01", "nameFirst": "Sam", "nameLast": "Starter", "line_no": 1}]
    bat_rows = [{"player_ID": "s01", "WAR": 3.0, "line_no": 1}]
    pit_rows = [{"player_ID": "zz9", "name_common": "Sam Starter", "WAR": 5.0, "line_no": 1}]
    c = cascade_for(spark, people, bat_rows, pit_rows)
    assert (c["s01"].WAR_bat, c["s01"].WAR_pit, c["s01"].war_tier) == (3.0, None, "exact")


def test_empty_names_match_empty_names(spark):
    people = [{"playerID": "nn01", "line_no": 1}]
    bat_rows = [{"player_ID": "x2", "WAR": 2.0, "line_no": 1}, {"player_ID": "x1", "WAR": 1.0, "line_no": 2}]
    c = cascade_for(spark, people, bat_rows, [])
    assert (c["nn01"].WAR_bat, c["nn01"].war_tier) == (1.0, "name")


def test_stripped_and_truncated_value_tiers(spark):
    people = [{"playerID": "odayda01", "nameFirst": "Dan", "nameLast": "ODay", "line_no": 1},
              {"playerID": "burneaj01", "nameFirst": "AJ", "nameLast": "Burnett", "line_no": 2}]
    bat_rows = [{"player_ID": "o'dayda01", "name_common": "Dan O'Day", "WAR": 1.5, "line_no": 1},
                {"player_ID": "burnea.01", "name_common": "A.J. Burnett", "WAR": 2.5, "line_no": 2}]
    c = cascade_for(spark, people, bat_rows, [])
    assert (c["odayda01"].WAR_bat, c["odayda01"].war_tier) == (1.5, "stripped")
    assert (c["burneaj01"].WAR_bat, c["burneaj01"].war_tier) == (2.5, "truncated")


def test_overrides_replace_and_never_add(spark):
    table = spark.createDataFrame([("a", 1), ("b", None)], "playerID string, mlbID long")
    fixes = corrections.pairs_frame(spark, [("a", 9), ("nobody", 5), ("a", 10)], "playerID", "mlbID",
                                    table.schema["mlbID"].dataType)
    got = {r.playerID: (r.mlbID, r.corrected) for r in corrections.apply_overrides(
        table, fixes, "playerID", "mlbID").collect()}
    assert got == {"a": (10, True), "b": (None, False)}


def test_global_rank_matches_sorted_order(spark):
    rows = [(i % 4, f"id{(i * 7919) % 1000:04d}") for i in range(1000)]
    df = spark.createDataFrame(rows, "block int, id string").repartition(7)
    ranked = ranking.global_rank(df, [F.col("block"), F.col("id")]).collect()
    expected = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert {(r.block, r.id): r["rank"] for r in ranked} == expected


def test_seeded_sample_is_stable_and_short_inputs_return_all(spark):
    df = spark.createDataFrame([(f"p{i}",) for i in range(4)], "id string")
    assert sorted(r.id for r in ranking.seeded_sample(df, 10, 42, "id").collect()) == ["p0", "p1", "p2", "p3"]
    big = spark.createDataFrame([(f"p{i}",) for i in range(500)], "id string")
    first = [r.id for r in ranking.seeded_sample(big, 10, 42, "id").collect()]
    again = [r.id for r in ranking.seeded_sample(big.repartition(5), 10, 42, "id").collect()]
    assert len(set(first)) == 10 and first == again


def test_span_by_source_reports_the_side_setting_each_end(spark):
    batting = [{"playerID": "t", "yearID": 1990, "G": 1}, {"playerID": "t", "yearID": 2000, "G": 1},
               {"playerID": "b", "yearID": 1991, "G": 1}, {"playerID": "b", "yearID": 1991, "G": 1},
               {"playerID": "x", "yearID": 1995, "G": 1}, {"playerID": "x", "yearID": 2000, "G": 1},
               {"playerID": "n", "yearID": None, "G": 1}]
    pitching = [{"playerID": "t", "yearID": 1990, "G": 1, "IPouts": 0, "stint": 1},
                {"playerID": "t", "yearID": 1998, "G": 1, "IPouts": 0, "stint": 1},
                {"playerID": "x", "yearID": 1992, "G": 1, "IPouts": 0, "stint": 1},
                {"playerID": "x", "yearID": 2000, "G": 1, "IPouts": 0, "stint": 1},
                {"playerID": "p", "yearID": 1980, "G": 1, "IPouts": 0, "stint": 1},
                {"playerID": "p", "yearID": None, "G": 1, "IPouts": 0, "stint": 1}]
    got = {r.playerID: tuple(r)[1:] for r in careers.career_span_by_source(bat(spark, batting), pit(spark, pitching)).collect()}

    def side(b, p, bound):
        if bound is None:
            return None
        return "both" if b == bound == p else ("batting" if b == bound else "pitching")

    expected = {}
    for pid in {r["playerID"] for r in batting + pitching}:
        by = [r["yearID"] for r in batting if r["playerID"] == pid and r["yearID"] is not None]
        py = [r["yearID"] for r in pitching if r["playerID"] == pid and r["yearID"] is not None]
        bf, bl = (min(by), max(by)) if by else (None, None)
        pf, pl = (min(py), max(py)) if py else (None, None)
        first = min(by + py) if by + py else None
        last = max(by + py) if by + py else None
        expected[pid] = (bf, bl, pf, pl, first, last, side(bf, pf, first), side(bl, pl, last))
    assert got == expected
    assert got["t"][6:] == ("both", "batting") and got["x"][6:] == ("pitching", "both")
    assert got["n"] == (None,) * 8


def test_shared_external_ids_lists_every_holder(spark):
    rows = [("a", 1, "exact"), ("b", 1, "name"), ("c", 2, "exact"), ("d", None, None),
            ("e", 3, "truncated"), ("f", 3, "name"), ("g", 3, "name")]
    # A hot ID: many players with the same empty name all resolve to one namesake's ID.
    rows += [(f"h{i:03d}", 9, "name") for i in range(300)]
    cascade = spark.createDataFrame(rows, "playerID string, mlbID long, id_tier string")
    got = {r.playerID: (r.mlbID, r.tier, r.sharing) for r in linkage.shared_external_ids(cascade).collect()}
    holders = {}
    for pid, mlb, _ in rows:
        if mlb is not None:
            holders.setdefault(mlb, []).append(pid)
    expected = {pid: (mlb, tier, len(holders[mlb])) for pid, mlb, tier in rows
                if mlb is not None and len(holders[mlb]) >= 2}
    assert got == expected
    assert "c" not in got and got["h000"] == (9, "name", 300)


def test_empty_key_players_match_through_the_bounded_broadcast(spark):
    # Many players share the empty key; candidates are unique per (kind, key).
    players = [(f"p{i:03d}", True, "name", "") for i in range(200)]
    players += [("a", True, "name", "ann lee"), ("b", False, "exact", "b"), ("c", True, "name", "nobody"),
                ("d", True, "stripped", "")]
    cands = [("name", "", 7, 3, None, None), ("name", "ann lee", 8, 1, 1.5, None),
             ("exact", "b", 9, 1, None, 2.0), ("exact", "", 10, 1, None, None)]
    expanded = spark.createDataFrame(players, "playerID string, in_people boolean, kind string, key string")
    candidates = spark.createDataFrame(
        cands, "kind string, key string, mlb long, id_candidates long, bat double, pit double")
    got = linkage.match_keys(expanded, candidates)
    cols = ["playerID", "in_people", "kind", "key", "mlb", "id_candidates", "bat", "pit"]
    brute = sorted((p[0], p[1], p[2], p[3], *c[2:]) for p in players for c in cands if (p[2], p[3]) == c[:2])
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == brute
    assert len(brute) == 202
    assert "BroadcastHashJoin" in got._jdf.queryExecution().executedPlan().toString()


def test_foreign_summary_takes_the_first_name_and_id_over_rows_that_differ(spark):
    war = spark.createDataFrame(
        [("a", None, None, 0.1, 1), ("a", "Ann B", 7, 0.2, 3), ("a", "ANN B", None, None, 2),
         ("a", "Ann B", 7, 0.3, 5), ("a", "Ann B", 8, 0.1, 4), ("b", "Bo", None, None, 6)],
        "player_ID string, name_common string, mlb_ID long, WAR double, line_no long")
    got = {r.player_ID: tuple(r)[1:] for r in linkage.foreign_summary(war).collect()}
    assert got == {"a": (0.7, "ANN B", None, None, 1, 7, 3, 5), "b": (0.0, "Bo", "Bo", None, 6, None, None, 1)}


def test_a_short_list_of_corrections_is_known_to_be_small(spark):
    fixes = corrections.pairs_frame(spark, [("a", 9)], "playerID", "mlbID", LongType())
    assert is_bounded(fixes) and fixes.collect() == [("a", 9, 0)]
    assert corrections.pairs_frame(spark, [], "playerID", "mlbID", LongType()).count() == 0
