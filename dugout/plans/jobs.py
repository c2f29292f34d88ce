"""Jobs: each reads the tables of ``base_dir`` and returns the DataFrame of one result.

The functions are thin compositions of the operators; every one of them takes the
Spark session and the folder holding the input tables, plus optional parameters.
Jobs that must leave output behind (profiles, quarantine tables, reports) write it
under the shared work folder named by ``spark.checkpoint.dir`` unless a location is
given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.text import norm_name, strip_id, trunc_id
from dugout.operators import (biography, careers, cohorts, corrections, crosswalk, eras, evidence, honours, linkage,
                              positions, quality, ranking, spelling, teammates, teams)
from dugout.plans.build import CareerBuild, Rules
from dugout.session import new_work_dir, stored
from dugout.sources.tables import Tables, read_people, read_table

FACT_TABLES = ["batting", "pitching", "fielding"]


# ---- ingest --------------------------------------------------------------------------
def people_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """People rows with declared types and null tokens turned into nulls."""
    return read_people(spark, base_dir).select(
        "playerID", "nameFirst", "nameLast", "birthYear", "birthCountry", "birthCity", "birthState",
        "bats", "throws", "line_no")


def season_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    parts = [
        getattr(t, name).select(
            F.lit(name).alias("source"), "playerID", "yearID", "stint", "teamID", "G",
            careers.placeable(getattr(t, name)).alias("placeable"))
        for name in FACT_TABLES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def season_facts_ingest(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """All batting, pitching and fielding rows with a placeable flag; rows that cannot be
    placed in a team season are also written to a quarantine table."""
    facts = season_facts(spark, base_dir)
    target = quarantine_dir or new_work_dir(spark, "quarantine/season_facts")
    facts.where(~F.col("placeable")).write.parquet(target)
    return facts


# ---- cohort and careers --------------------------------------------------------------
def qualified_pool(spark: SparkSession, base_dir: str, rules: Rules | None = None) -> DataFrame:
    """Qualifying players, one role each."""
    r = rules or Rules()
    t = Tables(spark, base_dir)
    bat = careers.career_totals(t.batting, {"G": "G"})
    return cohorts.qualified_pool(bat, cohorts.pitcher_totals(t.pitching), min_games=r.min_batting_games,
                                  starter_rate=r.starter_rate, min_starts=r.min_starts,
                                  min_relief_games=r.min_relief_games)


def qualification_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seasons in which players entered or left the pool or changed role."""
    t = Tables(spark, base_dir)
    return cohorts.qualification_history(t.batting, t.pitching)


def position_qualifiers(spark: SparkSession, base_dir: str, min_games: int = 500) -> DataFrame:
    t = Tables(spark, base_dir)
    return cohorts.position_qualifiers(careers.career_totals(t.batting, {"G": "G"}), min_games)


def pitcher_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return cohorts.pitcher_roles(cohorts.pitcher_totals(t.pitching))


def role_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.role_counts(qualified_pool(spark, base_dir))


def career_batting_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return careers.career_batting_lines(Tables(spark, base_dir).batting)


def career_pitching_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return careers.career_pitching_lines(Tables(spark, base_dir).pitching)


def career_span(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return careers.career_span(t.batting, t.pitching)


def career_span_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span per side (batting, pitching), the combined span and the side setting each end."""
    t = Tables(spark, base_dir)
    return careers.career_span_by_source(t.batting, t.pitching)


def season_batting_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return careers.season_batting_lines(Tables(spark, base_dir).batting).select(
        "playerID", "yearID", "G", "AB", "H", "HR", "BB", "BA")


def team_season_batting(spark: SparkSession, base_dir: str) -> DataFrame:
    return careers.team_season_batting(Tables(spark, base_dir).batting).select(
        "teamID", "yearID", "players", "AB", "R", "H", "HR")


def era_cohort(spark: SparkSession, base_dir: str, from_year: int = 1920, to_year: int = 1950) -> DataFrame:
    """Pool players whose career overlaps [from_year, to_year]."""
    t = Tables(spark, base_dir)
    span = careers.career_span(t.batting, t.pitching)
    j = qualified_pool(spark, base_dir).join(span, "playerID", "inner")
    return j.where((F.col("firstYear") <= to_year) & (F.col("lastYear") >= from_year)).select(
        "playerID", "role", "firstYear", "lastYear")


def batting_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batting totals by league, team and season at every level of detail."""
    return careers.batting_report(Tables(spark, base_dir).batting)


def era_adjusted_careers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Career rates relative to the league averages of the seasons played."""
    t = Tables(spark, base_dir)
    return eras.era_adjusted_careers(t.batting, t.pitching)


def career_date_check(spark: SparkSession, base_dir: str, from_year: int = 1920, to_year: int = 1950) -> DataFrame:
    """Career spans and the era filter beside debut and final-game dates from a second source."""
    t = Tables(spark, base_dir)
    return eras.career_date_check(careers.career_span(t.batting, t.pitching), t.debuts, from_year, to_year)


def players_per_span(spark: SparkSession, base_dir: str, sketches: DataFrame | None = None) -> DataFrame:
    """About how many players fielded in each span of seasons, read from stored ``sketches`` of the seasons.

    Without any they are made from the fielding table and written first."""
    if sketches is None:
        sketches = stored(eras.season_sketches(Tables(spark, base_dir).fielding), "season_sketches")
    return eras.players_per_span(sketches)


# ---- biography -----------------------------------------------------------------------
def player_full_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return CareerBuild(spark, base_dir).full_names


def handedness_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return biography.handedness_codes(CareerBuild(spark, base_dir).people_first)


def birth_country_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all spellings as they stand in people, the empty one included."""
    return biography.birth_country_codes(read_table(spark, base_dir, "people"), Tables(spark, base_dir).country_codes)


def player_biography(spark: SparkSession, base_dir: str) -> DataFrame:
    return CareerBuild(spark, base_dir).biography


# ---- linkage -------------------------------------------------------------------------
def war_foreign_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    from dugout.operators.linkage import war_foreign_totals as totals
    b = CareerBuild(spark, base_dir)
    return totals(b.bat_summary, b.pit_summary)


def foreign_id_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match keys of every foreign ID: stripped, truncated and normalised name."""
    f = CareerBuild(spark, base_dir).foreign_ids
    name = F.when(F.col("WAR_bat").isNotNull(), F.col("bat_name")).otherwise(F.col("pit_name"))
    return f.select("player_ID", strip_id(F.col("player_ID")).alias("stripped"),
                    trunc_id(F.col("player_ID")).alias("truncated"), norm_name(name).alias("name_key"))


def unlinked_foreign_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign IDs that no people player matches by any key, with their totals."""
    b = CareerBuild(spark, base_dir)
    totals = b.bat_summary.withColumn("source", F.lit("bat")).unionByName(b.pit_summary.withColumn("source", F.lit("pit")))
    return crosswalk.unlinked_foreign_ids(totals.select("source", "player_ID", "name", "total", "rows"), b.full_names)


def player_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-to-one links between people players and foreign IDs; birth years tell namesakes apart."""
    players, foreign = named_players(spark, base_dir), named_foreign_ids(spark, base_dir)
    return crosswalk.player_crosswalk(players, foreign)


def named_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, name_key, truncated, year) of each people player: match keys and birth year."""
    b = CareerBuild(spark, base_dir)
    people = b.people_first.select("playerID", F.col("birthYear").alias("year"))
    return b.full_names.join(people, "playerID").select(
        F.col("playerID").alias("id"), norm_name(F.col("fullName")).alias("name_key"),
        trunc_id(F.col("playerID")).alias("truncated"), "year")


def named_foreign_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same of each foreign ID, born in the earliest year that its seasons and ages allow."""
    t = Tables(spark, base_dir)
    ages = t.war_bat.select("player_ID", "year_ID", "age").unionByName(t.war_pit.select("player_ID", "year_ID", "age"))
    born = ages.groupBy("player_ID").agg(F.min(F.col("year_ID") - F.col("age")).alias("year"))
    return foreign_id_keys(spark, base_dir).join(born, "player_ID").select(
        F.col("player_ID").alias("id"), "name_key", "truncated", "year")


def name_link_candidates(spark: SparkSession, base_dir: str, edits: int = 2) -> DataFrame:
    """Players and foreign IDs without an equal ID whose names are at most ``edits`` edits apart."""
    players, foreign = (side(spark, base_dir).select("id", F.col("name_key").alias("name"), "year") for side in (named_players, named_foreign_ids))
    pairs = spelling.near_names(players.join(foreign.select("id"), "id", "left_anti"), foreign.join(players.select("id"), "id", "left_anti"), edits)
    return pairs.toDF("playerID", "foreign_ID", "distance")


def scored_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between people players and foreign IDs by name, birth year and team seasons, each with its probability."""
    t = Tables(spark, base_dir)
    sides = []
    for named, tables, columns in (
        (named_players, (t.batting, t.pitching), ["playerID", "teamID", "yearID"]),
        (named_foreign_ids, (t.war_bat, t.war_pit), ["player_ID", "team_ID", "year_ID"]),
    ):
        rows = named(spark, base_dir)
        seasons = [table.select(*columns).toDF("id", "team", "season") for table in tables]
        sides.append(evidence.persons(rows.select("id", F.col("name_key").alias("name")), rows.select("id", "year"), seasons[0].unionByName(seasons[1])))
    return evidence.scored_links(*sides)


def hall_of_fame_standards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Career and peak value of every pool player beside the mean inductee at the position."""
    t = Tables(spark, base_dir)
    pool = pool_positions(spark, base_dir).select("playerID", F.col("primaryPos").alias("position")).join(
        qualified_pool(spark, base_dir), "playerID")
    values = crosswalk.career_and_peak(t.war_bat, linkage.WAR_DECIMAL).withColumn("pitching", F.lit(False)).unionByName(
        crosswalk.career_and_peak(t.war_pit, linkage.WAR_DECIMAL).withColumn("pitching", F.lit(True)))
    linked = player_crosswalk(spark, base_dir).select("playerID", F.col("foreign_ID").alias("player_ID"))
    inducted = honours.hall_of_fame_inductees(t.hall_of_fame).select("playerID", F.lit(True).alias("_hof"))
    players = (
        pool.withColumn("pitching", F.col("role") != "position")
        .join(linked, "playerID", "left").join(values, ["player_ID", "pitching"], "left").join(inducted, "playerID", "left")
        .withColumn("score", (F.col("career") + F.col("peak")) / 2).withColumn("hof", F.coalesce("_hof", F.lit(False)))
    )
    standards = players.where("hof").groupBy("position").agg(F.avg("score").alias("standard"))
    return players.join(standards, "position", "left").select(
        "playerID", "role", "position", *[F.col(c).cast("double").alias(c) for c in ("career", "peak", "score", "standard")], "hof")


def mlb_id_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    c = CareerBuild(spark, base_dir).people_cascade
    return c.select("playerID", F.col("mlb_exact").alias("mlbID"))


def mlb_id_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    c = CareerBuild(spark, base_dir).people_cascade
    return c.where(F.col("mlb_exact").isNull() & F.col("mlb_name").isNotNull()).select(
        "playerID", F.col("mlb_name").alias("mlbID"))


def mlb_id_by_truncated_key(spark: SparkSession, base_dir: str) -> DataFrame:
    c = CareerBuild(spark, base_dir).people_cascade
    return c.where(F.col("mlb_exact").isNull() & F.col("mlb_name").isNull()
                   & F.col("mlb_truncated").isNotNull()).select("playerID", F.col("mlb_truncated").alias("mlbID"))


def mlb_id_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    c = CareerBuild(spark, base_dir).people_cascade
    return c.select("playerID", "mlbID", F.col("id_tier").alias("tier"))


def ambiguous_name_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    c = CareerBuild(spark, base_dir).people_cascade
    return c.where((F.col("id_tier") == "name") & (F.col("name_candidates") >= 2)).select(
        "playerID", F.col("name_candidates").alias("candidates"), "mlbID")


def linkage_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """People players whose external ID, as resolved by the ID cascade, is shared with
    other players, with the tier that assigned it and the number of players sharing it."""
    return linkage.shared_external_ids(CareerBuild(spark, base_dir).people_cascade)


def war_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    c = CareerBuild(spark, base_dir).people_cascade
    return c.select("playerID", F.col("bat_exact").alias("WAR_bat"), F.col("pit_exact").alias("WAR_pit"))


def _war_tier(spark: SparkSession, base_dir: str, tier: str, earlier: list[str]) -> DataFrame:
    c = CareerBuild(spark, base_dir).people_cascade
    cond = F.col(f"bat_{tier}").isNotNull() | F.col(f"pit_{tier}").isNotNull()
    for e in earlier:
        cond = cond & F.col(f"bat_{e}").isNull() & F.col(f"pit_{e}").isNull()
    return c.where(cond).select("playerID", F.col(f"bat_{tier}").alias("WAR_bat"),
                                F.col(f"pit_{tier}").alias("WAR_pit"))


def war_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return _war_tier(spark, base_dir, "name", ["exact"])


def war_by_stripped_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return _war_tier(spark, base_dir, "stripped", ["exact", "name"])


def war_by_truncated_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return _war_tier(spark, base_dir, "truncated", ["exact", "name", "stripped"])


def war_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    c = CareerBuild(spark, base_dir).people_cascade
    return c.select("playerID", "WAR_bat", "WAR_pit", F.col("war_tier").alias("tier"))


def match_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.match_audit(CareerBuild(spark, base_dir).people_cascade)


def role_war(spark: SparkSession, base_dir: str) -> DataFrame:
    return CareerBuild(spark, base_dir).role_war


def one_sided_war(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pool players whose value cascade matched only the other role's side."""
    b = CareerBuild(spark, base_dir)
    j = b.pool.join(b.cascade.select("playerID", "WAR_bat", "WAR_pit", "war_tier"), "playerID", "inner")
    pitcher = F.col("role").isin("starter", "reliever")
    own = F.when(pitcher, F.col("WAR_pit")).otherwise(F.col("WAR_bat"))
    other = F.when(pitcher, F.col("WAR_bat")).otherwise(F.col("WAR_pit"))
    return j.where(F.col("war_tier").isNotNull() & own.isNull()).select(
        "playerID", "role", F.col("war_tier").alias("tier"), other.alias("other"))


def id_corrections_applied(spark: SparkSession, base_dir: str, corrections_list=None) -> DataFrame:
    rules = Rules() if corrections_list is None else Rules(id_corrections=list(corrections_list))
    return CareerBuild(spark, base_dir, rules).id_corrected.select("playerID", "mlbID", "corrected")


def war_corrections_applied(spark: SparkSession, base_dir: str, corrections_list=None) -> DataFrame:
    rules = Rules() if corrections_list is None else Rules(war_corrections=list(corrections_list))
    return CareerBuild(spark, base_dir, rules).war_corrected.select("playerID", "WAR", "corrected")


def correction_audit_of(b: CareerBuild) -> DataFrame:
    return corrections.correction_audit(
        {"mlbID": b.id_corrections_frame(), "WAR": b.war_corrections_frame(), "variant": b.two_way_frame()},
        b.pool)


def correction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return correction_audit_of(CareerBuild(spark, base_dir))


def career_war_leaders(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    b = CareerBuild(spark, base_dir)
    valued = b.war_corrected.where(F.col("WAR").isNotNull()).join(b.pool, "playerID", "inner")
    top = ranking.top_k(valued.select("playerID", "role", "WAR"), k, [F.desc("WAR"), F.asc("playerID")])
    return top.select("playerID", "role", "WAR", F.col("rank").cast("int"))


def approx_war_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per role: n exact, p50 and p90 approximate (values of the set, rank error 1/accuracy)."""
    w = CareerBuild(spark, base_dir).role_war.where(F.col("WAR").isNotNull())
    return w.groupBy("role").agg(
        F.count("WAR").alias("n"),
        F.percentile_approx("WAR", 0.5, accuracy).alias("p50"),
        F.percentile_approx("WAR", 0.9, accuracy).alias("p90"),
    )


# ---- positions and teams --------------------------------------------------------------
def position_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return CareerBuild(spark, base_dir).position_totals


def positions_played(spark: SparkSession, base_dir: str) -> DataFrame:
    return positions.positions_played(CareerBuild(spark, base_dir).position_summary)


def primary_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return positions.primary_position(CareerBuild(spark, base_dir).position_summary)


def pool_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    b = CareerBuild(spark, base_dir)
    return positions.pool_positions(qualified_pool(spark, base_dir), b.position_summary)


def team_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return teams.team_tenure(t.batting, "batting").unionByName(teams.team_tenure(t.pitching, "pitching"))


def _primary_team(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    tenures = teams.team_tenure(t.batting, "batting").unionByName(teams.team_tenure(t.pitching, "pitching"))
    return teams.primary_team(tenures, t.teams)


def primary_team(spark: SparkSession, base_dir: str) -> DataFrame:
    return _primary_team(spark, base_dir).select("playerID", "teamID", "primaryTeam")


def team_name_fallbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pool players whose main team key has no team row, so the code stands in."""
    p = _primary_team(spark, base_dir).where(~F.col("matched"))
    return qualified_pool(spark, base_dir).join(p, "playerID", "inner").select("playerID", "teamID", "lastYear")


def team_year_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return teams.team_year_names(t.batting, t.pitching, t.teams)


def team_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's unbroken runs of seasons with a team, under the team's name at the time."""
    t = Tables(spark, base_dir)
    return teams.team_timeline(teammates.memberships(t.batting, t.pitching), t.teams)


def teammate_distance(spark: SparkSession, base_dir: str, start: str | None = None) -> DataFrame:
    """How many teammates link each player to ``start`` (default: the largest playerID), and through whom."""
    t = Tables(spark, base_dir)
    members = teammates.memberships(t.batting, t.pitching)
    return teammates.teammate_distance(members, start or members.agg(F.max("playerID")).first()[0])


def flagged_league_players(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = t.batting.select("playerID", "teamID").unionByName(t.pitching.select("playerID", "teamID"))
    return teams.flagged_players(rows, t.flagged_teams)


# ---- honours --------------------------------------------------------------------------
def hall_of_fame_inductees(spark: SparkSession, base_dir: str) -> DataFrame:
    return honours.hall_of_fame_inductees(Tables(spark, base_dir).hall_of_fame)


def allstar_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return honours.allstar_counts(Tables(spark, base_dir).allstar_full)


def award_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return honours.award_counts(Tables(spark, base_dir).awards_players)


def pool_honours(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return honours.pool_honours(qualified_pool(spark, base_dir), honours.allstar_counts(t.allstar_full),
                                honours.award_counts(t.awards_players),
                                honours.hall_of_fame_inductees(t.hall_of_fame))


# ---- data quality -----------------------------------------------------------------------
def orphan_fact_rows(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Fact rows whose player has no people row: the rows themselves are written to a
    quarantine table per source, and the counts per table and player are taken from
    what was written, so each fact table is anti-joined once."""
    t = Tables(spark, base_dir)
    sources = ["batting", "pitching", "fielding", "awards_players", "allstar_full", "hall_of_fame"]
    people = read_table(spark, base_dir, "people")
    target = quarantine_dir or new_work_dir(spark, "quarantine/orphan_rows")
    orphans = quality.orphan_rows_by_source({n: getattr(t, n) for n in sources}, people)
    for name, rows in orphans.items():
        rows.write.parquet(f"{target}/{name}")
    written = {name: spark.read.schema(getattr(t, name).schema).parquet(f"{target}/{name}") for name in sources}
    return quality.orphan_counts(quality.tagged_players(written))


def duplicate_people_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_people_ids(read_table(spark, base_dir, "people"))


def namesake_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.namesake_candidates(CareerBuild(spark, base_dir).full_names)


def ghost_team_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.ghost_team_codes({n: getattr(t, n) for n in FACT_TABLES}, t.teams)


def repeated_stints(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.repeated_stints({"batting": t.batting, "pitching": t.pitching})


def approx_distinct_players_per_year(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    f = Tables(spark, base_dir).fielding
    return f.where(F.col("yearID").isNotNull()).groupBy("yearID").agg(
        F.approx_count_distinct("playerID", rsd).cast("double").alias("players"))


__all__ = [name for name in dir() if not name.startswith("_")]
