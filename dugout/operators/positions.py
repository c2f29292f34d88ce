"""Fielding positions: career totals per position, main position, positions played."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.numeric import sum0
from dugout.functions.text import clean_position


def position_totals(fielding: DataFrame) -> DataFrame:
    """Career games (G_pos) and outs (Inn) per (playerID, cleaned POS); nulls add 0."""
    return fielding.groupBy("playerID", clean_position("POS").alias("POS")).agg(
        sum0("G").alias("G_pos"), sum0("InnOuts").alias("Inn"))


def position_summary(totals: DataFrame, min_games: int = 10) -> DataFrame:
    """Per player: primaryPos (most games, then most outs, then smallest POS) and the
    sorted list of positions with at least min_games games (possibly empty).

    A player has at most a few dozen positions, so the list is bounded; both values
    come from one aggregate with no sort of the fact rows.
    """
    return totals.groupBy("playerID").agg(
        F.min(F.struct((-F.col("G_pos")).alias("g"), (-F.col("Inn")).alias("i"), F.col("POS").alias("p")))
        ["p"].alias("primaryPos"),
        F.sort_array(F.collect_set(F.when(F.col("G_pos") >= min_games, F.col("POS")))).alias("positionsPlayed"),
    )


def primary_position(summary: DataFrame) -> DataFrame:
    return summary.select("playerID", "primaryPos")


def positions_played(summary: DataFrame) -> DataFrame:
    return summary.where(F.size("positionsPlayed") > 0).select("playerID", "positionsPlayed")


def pool_positions(pool: DataFrame, summary: DataFrame) -> DataFrame:
    """Main position and list per pool player; starters get SP/[SP], relievers RP/[RP],
    position players their fielding values ([] when they have none)."""
    j = pool.select("playerID", "role").join(summary, "playerID", "left")
    role = F.col("role")
    return j.select(
        "playerID", "role",
        F.when(role == "starter", F.lit("SP")).when(role == "reliever", F.lit("RP"))
        .otherwise(F.col("primaryPos")).alias("primaryPos"),
        F.when(role == "starter", F.array(F.lit("SP"))).when(role == "reliever", F.array(F.lit("RP")))
        .otherwise(F.coalesce(F.col("positionsPlayed"), F.array().cast("array<string>")))
        .alias("positionsPlayed"),
    )
