"""Cohort selection: which players qualify, and in which single role."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.numeric import sum0

ROLE_ORDER = ["position", "starter", "reliever"]


def pitcher_role(g: Column, gs: Column, starter_rate: float = 0.5, min_starts: int = 100,
                 min_relief_games: int = 300) -> Column:
    """'starter' when GS/G >= rate and GS >= min_starts; 'reliever' when GS/G < rate and
    G >= min_relief_games; null otherwise or when G is 0."""
    started = gs.cast("double") >= g.cast("double") * F.lit(starter_rate)
    return (
        F.when((g > 0) & started & (gs >= min_starts), F.lit("starter"))
        .when((g > 0) & ~started & (g >= min_relief_games), F.lit("reliever"))
    )


def pitcher_totals(pitching: DataFrame) -> DataFrame:
    """Career pitching games and starts per playerID (nulls add 0)."""
    return pitching.groupBy("playerID").agg(sum0("G").alias("G"), sum0("GS").alias("GS"))


def pitcher_roles(pitching_totals: DataFrame, **rule) -> DataFrame:
    """Classified career pitchers with their G and GS sums."""
    return (
        pitching_totals.withColumn("role", pitcher_role(F.col("G"), F.col("GS"), **rule))
        .where(F.col("role").isNotNull())
        .select("playerID", "role", "G", "GS")
    )


def position_qualifiers(batting_totals: DataFrame, min_games: int = 500) -> DataFrame:
    """Players with at least min_games career batting games (batting_totals has G)."""
    return batting_totals.where(F.col("G") >= min_games).select("playerID", "G")


def qualified_pool(batting_games: DataFrame, pitching_totals: DataFrame, min_games: int = 500,
                   **rule) -> DataFrame:
    """One role per qualifying player; a pitching role wins over 'position'.

    batting_games has (playerID, G), pitching_totals (playerID, G, GS), both one row per
    player.  Both are hash-partitioned by playerID, so the outer join adds no shuffle.
    """
    bat = batting_games.select("playerID", F.col("G").alias("_Gb"))
    pit = pitching_totals.select("playerID", F.col("G").alias("_Gp"), F.col("GS").alias("_GSp"))
    both = bat.join(pit, "playerID", "full")
    role = F.coalesce(
        pitcher_role(F.col("_Gp"), F.col("_GSp"), **rule),
        F.when(F.col("_Gb") >= min_games, F.lit("position")),
    )
    return both.select("playerID", role.alias("role")).where(F.col("role").isNotNull())


def qualification_history(batting: DataFrame, pitching: DataFrame, min_games: int = 500, **rule) -> DataFrame:
    """The seasons after which a player's role, judged by all rows so far, is another one.

    Facts are summed per player and season before the running sums, so a window holds a
    player's seasons only.  Rows without a season count before all others."""
    sides = batting.select("playerID", "yearID", F.col("G").alias("G_bat")).unionByName(
        pitching.select("playerID", "yearID", F.col("G").alias("G_pit"), F.col("GS").alias("GS_pit")), allowMissingColumns=True)
    counts = ["G_bat", "G_pit", "GS_pit"]
    seasons = sides.groupBy("playerID", "yearID").agg(*[sum0(c).alias(c) for c in counts])
    by_season = Window.partitionBy("playerID").orderBy(F.asc_nulls_first("yearID"))
    so_far = seasons.select("playerID", "yearID", *[F.sum(c).over(by_season).alias(c) for c in counts])
    role = F.coalesce(pitcher_role(F.col("G_pit"), F.col("GS_pit"), **rule), F.when(F.col("G_bat") >= min_games, F.lit("position")))
    judged = so_far.withColumn("role", role).withColumn("previous_role", F.lag("role").over(by_season))
    return judged.where(~F.col("role").eqNullSafe(F.col("previous_role"))).select("playerID", "yearID", "previous_role", "role", *counts)


def role_counts(pool: DataFrame) -> DataFrame:
    """Number of pool players per role, largest first."""
    return pool.groupBy("role").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "role")


def role_block(role: Column) -> Column:
    """Export block of a pool row: 0 position, 1 starter, 2 reliever."""
    return (
        F.when(role == "position", F.lit(0)).when(role == "starter", F.lit(1))
        .when(role == "reliever", F.lit(2))
    )
