"""Team tenure, main team and its period name, team-season names, league flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.session import small_side


def team_tenure(facts: DataFrame, source: str) -> DataFrame:
    """Games and last season per (playerID, teamID) over rows with known team and year."""
    placed = facts.where(F.col("teamID").isNotNull() & F.col("yearID").isNotNull())
    return placed.groupBy("playerID", "teamID").agg(
        F.coalesce(F.sum("G"), F.lit(0)).alias("G"), F.max("yearID").alias("lastYear"),
    ).select(F.lit(source).alias("source"), "playerID", "teamID", "G", "lastYear")


def team_names(teams: DataFrame) -> DataFrame:
    """One row per (teamID, yearID): the name of the row with the largest line_no."""
    return teams.groupBy("teamID", "yearID").agg(F.max_by("name", "line_no").alias("name"))


def _names_side(teams: DataFrame) -> DataFrame:
    names = team_names(teams).select(
        F.col("teamID").alias("_tid"), F.col("yearID").alias("_yid"), F.col("name").alias("_name"),
        F.lit(True).alias("_matched"))
    return small_side(names)


def name_team_seasons(keys: DataFrame, teams: DataFrame, team_col: str, year_col: str) -> DataFrame:
    """Attach matched and name to (team, year) keys: the exact team row's name (null if
    that name is null), or the teamID itself when no team row has the key."""
    names = _names_side(teams)
    j = keys.join(names, (keys[team_col] == names["_tid"]) & (keys[year_col] == names["_yid"]), "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    return j.withColumns({
        "matched": matched,
        "name": F.when(matched, F.col("_name")).otherwise(F.col(team_col)),
    }).drop("_tid", "_yid", "_name", "_matched")


def tenure_rank(batting: Column, games: Column, team: Column, last_year: Column) -> Column:
    """A tenure as a struct whose smallest value, per player, is the main team's: batting before
    pitching, then most games, then the smaller teamID."""
    return F.struct(F.when(batting, F.lit(0)).otherwise(F.lit(1)).alias("src"), (-games).alias("g"),
                    team.alias("teamID"), last_year.alias("lastYear"))


def main_team(tenures: DataFrame) -> DataFrame:
    """Per player, the team of the preferred source (batting if any batting tenure)
    with most games, ties to the smaller teamID; with that team's lastYear."""
    ranked = tenures.select(
        "playerID",
        tenure_rank(F.col("source") == "batting", F.col("G"), F.col("teamID"), F.col("lastYear")).alias("_k"),
    )
    best = ranked.groupBy("playerID").agg(F.min("_k").alias("_k"))
    return best.select("playerID", F.col("_k.teamID").alias("teamID"), F.col("_k.lastYear").alias("lastYear"))


def primary_team(tenures: DataFrame, teams: DataFrame) -> DataFrame:
    """(playerID, teamID, lastYear, matched, primaryTeam) for every player with tenure."""
    named = name_team_seasons(main_team(tenures), teams, "teamID", "lastYear")
    return named.withColumnRenamed("name", "primaryTeam")


def team_year_names(batting: DataFrame, pitching: DataFrame, teams: DataFrame) -> DataFrame:
    """Every (teamID, yearID) used by batting or pitching with its period name."""
    keys = (
        batting.select("teamID", "yearID").unionByName(pitching.select("teamID", "yearID"))
        .where(F.col("teamID").isNotNull() & F.col("yearID").isNotNull())
        .distinct()
    )
    return name_team_seasons(keys, teams, "teamID", "yearID").select("teamID", "yearID", "matched", "name")


def flag_team_rows(levels: DataFrame, flagged_teams: DataFrame) -> DataFrame:
    """Add _flagged to rows whose teamID is listed (exact match)."""
    listed = flagged_teams.select(F.col("teamID").alias("_ft")).distinct().withColumn("_hit", F.lit(True))
    side = small_side(listed)
    j = levels.join(side, levels["teamID"] == side["_ft"], "left")
    return j.withColumn("_flagged", F.coalesce(F.col("_hit"), F.lit(False))).drop("_ft", "_hit")


def flagged_players(levels: DataFrame, flagged_teams: DataFrame) -> DataFrame:
    """(playerID, flagged): true if any row has a listed teamID, whatever the year."""
    return flag_team_rows(levels, flagged_teams).groupBy("playerID").agg(
        F.bool_or("_flagged").alias("flagged"))


def last_names(keys: DataFrame, teams: DataFrame) -> DataFrame:
    """(teamID, yearID, name) for each key: the team's name in its latest row up to that year.

    The name is null if that row's is, and the teamID itself if the team has no row so far.  Keys
    and team rows of a team are put in order together, and each key takes the last row before it."""
    known = team_names(teams).select("teamID", "yearID", F.lit(0).alias("key"), F.struct("name").alias("row"))
    asked = keys.select("teamID", "yearID", F.lit(1).alias("key")).distinct()
    so_far = Window.partitionBy("teamID").orderBy("yearID", "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = known.unionByName(asked, allowMissingColumns=True).withColumn("row", F.last("row", ignorenulls=True).over(so_far))
    name = F.when(F.col("row").isNull(), F.col("teamID")).otherwise(F.col("row.name"))
    return rows.where("key = 1").select("teamID", "yearID", name.alias("name"))


def team_timeline(members: DataFrame, teams: DataFrame) -> DataFrame:
    """Unbroken runs of seasons of each player with a team, under the team's name at the run's end.

    ``members`` has distinct (playerID, teamID, yearID).  In a run the year less its number in order
    stays the same.  Names are looked up once for each team and last year, not for each player."""
    in_order = Window.partitionBy("playerID", "teamID").orderBy("yearID")
    numbered = members.withColumn("run", F.col("yearID") - F.row_number().over(in_order))
    runs = numbered.groupBy("playerID", "teamID", "run").agg(
        F.min("yearID").alias("first_year"), F.max("yearID").alias("last_year"), F.count(F.lit(1)).alias("seasons"))
    names = last_names(runs.select("teamID", F.col("last_year").alias("yearID")), teams).withColumnsRenamed({"yearID": "last_year", "name": "team_name"})
    return runs.join(names, ["teamID", "last_year"]).select("playerID", "teamID", "first_year", "last_year", "seasons", "team_name")
