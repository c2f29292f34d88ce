"""Distances between players over the teams they shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.session import stored


def memberships(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Distinct (playerID, teamID, yearID) over both tables, where team and year are known."""
    keys = ["playerID", "teamID", "yearID"]
    rows = batting.select(*keys).unionByName(pitching.select(*keys))
    return rows.where("teamID is not null and yearID is not null").distinct()


def teammate_distance(members: DataFrame, start: str) -> DataFrame:
    """(playerID, distance, via): steps from ``start`` over teammates, for all whom it reaches.

    A breadth-first search that goes from players to the team seasons they belong to and on to the
    players of those, so teammates are never paired up.  Each team season is entered once, from its
    least player of the step before, who is ``via``.  Every step joins only the players and seasons
    it reaches first, and only the question whether there are any comes to the driver."""
    season = ["teamID", "yearID"]
    members = stored(members, "teammates/members")
    here = members.where(F.col("playerID") == start).select("playerID", F.lit(0).alias("distance"), F.lit(None).cast("string").alias("via")).distinct()
    reached = here = stored(here, "teammates/reached")
    entered = None
    distance = 0
    while not here.isEmpty():
        distance += 1
        seasons = members.join(here.select("playerID"), "playerID").groupBy(*season).agg(F.min("playerID").alias("via"))
        if entered is not None:
            seasons = seasons.join(entered, season, "left_anti")
        seasons = stored(seasons, "teammates/seasons")
        entered = seasons.select(*season) if entered is None else entered.unionByName(seasons.select(*season))
        met = members.join(seasons, season).groupBy("playerID").agg(F.min("via").alias("via"))
        new = met.join(reached, "playerID", "left_anti").select("playerID", F.lit(distance).alias("distance"), "via")
        here = stored(new, "teammates/reached")
        reached = reached.unionByName(here)
    return reached
