"""Honours: all-star seasons, award counts, hall-of-fame inductions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Award names counted per player, compared exactly (case-sensitive, no trimming).
AWARD_NAMES = {"mvp": "Most Valuable Player", "cy": "Cy Young Award", "roy": "Rookie of the Year"}


def allstar_counts(allstar: DataFrame) -> DataFrame:
    """Distinct all-star seasons per player; two games in one year count once."""
    return allstar.groupBy("playerID").agg(F.count_distinct("yearID").alias("allStars"))


def award_counts(awards: DataFrame) -> DataFrame:
    """Rows per player whose awardID is exactly each counted award; repeats count."""
    return awards.groupBy("playerID").agg(
        *[F.count_if(F.col("awardID") == name).cast("long").alias(out) for out, name in AWARD_NAMES.items()])


def hall_of_fame_inductees(hall: DataFrame) -> DataFrame:
    """Players with an induction row as a player; times = number of such rows."""
    inducted = hall.where((F.col("inducted") == "Y") & (F.col("category") == "Player"))
    return inducted.groupBy("playerID").agg(F.count(F.lit(1)).alias("times"))


def pool_honours(pool: DataFrame, allstars: DataFrame, awards: DataFrame, inductees: DataFrame) -> DataFrame:
    """Honour fields for every pool player, defaulting to 0 and false."""
    j = (
        pool.select("playerID")
        .join(allstars, "playerID", "left")
        .join(awards, "playerID", "left")
        .join(inductees.select("playerID", F.lit(True).alias("_hof")), "playerID", "left")
    )
    zero = F.lit(0).cast("long")
    return j.select(
        "playerID",
        F.coalesce("allStars", zero).alias("allStars"),
        F.coalesce("mvp", zero).alias("mvp"),
        F.coalesce("cy", zero).alias("cy"),
        F.coalesce("roy", zero).alias("roy"),
        F.coalesce("_hof", F.lit(False)).alias("hof"),
    )
