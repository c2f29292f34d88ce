"""Career and season aggregates over fact tables.

Facts are always aggregated before they are joined to anything, and every aggregate
is a hash aggregate with a map-side partial step, so a player who holds a large share
of the rows is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.numeric import div_or_null, round_scaled_half_even, sum0

# Career batting sums: output name -> batting column.
BATTING_MEASURES = {
    "G": "G", "AB": "AB", "R": "R", "H": "H", "D": "doubles", "T": "triples", "HR": "HR",
    "RBI": "RBI", "BB": "BB", "SO": "SO", "SB": "SB", "HBP": "HBP", "SF": "SF", "SH": "SH",
}
# Career pitching sums: output name -> pitching column.
PITCHING_MEASURES = {
    "W": "W", "L": "L", "SV": "SV", "IPouts": "IPouts", "ER": "ER", "G_pit": "G",
    "GS_pit": "GS", "H_pit": "H", "BB_pit": "BB", "SO_pit": "SO",
}


def placeable(df: DataFrame) -> Column:
    """A fact row can be placed in a team season when both yearID and teamID are known."""
    return df["yearID"].isNotNull() & df["teamID"].isNotNull()


def team_level(facts: DataFrame, measures: dict[str, str]) -> DataFrame:
    """One row per (playerID, teamID, placeable) with the measure sums (nulls add 0)
    and the smallest and largest known yearID.

    This is the one aggregate a profile build takes over each fact table: career
    totals, career span, team tenure and team flags are all re-aggregated from it, so
    each fact table is scanned and its raw rows shuffled once.
    """
    return facts.groupBy(
        "playerID", "teamID", placeable(facts).alias("placeable")
    ).agg(
        *[sum0(src).alias(out) for out, src in measures.items()],
        F.min("yearID").alias("minYear"),
        F.max("yearID").alias("maxYear"),
    )


def career_totals(facts: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Career sums per playerID over all rows, repeats included; nulls add 0."""
    return facts.groupBy("playerID").agg(*[sum0(src).alias(out) for out, src in measures.items()])


def with_batting_rates(totals: DataFrame) -> DataFrame:
    """Add PA = AB+BB+HBP+SF+SH, BA = H/AB and SLG = (H+D+2T+3HR)/AB, rates rounded
    half to even to three decimals and null when AB is 0."""
    t = totals
    return t.withColumns({
        "PA": t["AB"] + t["BB"] + t["HBP"] + t["SF"] + t["SH"],
        "BA": round_scaled_half_even(div_or_null(t["H"], t["AB"]), 3),
        "SLG": round_scaled_half_even(
            div_or_null(t["H"] + t["D"] + 2 * t["T"] + 3 * t["HR"], t["AB"]), 3),
    })


def with_pitching_rates(totals: DataFrame) -> DataFrame:
    """Add IP = IPouts/3 to one decimal (x.3, x.7), ERA = 9*ER/IP on that rounded IP to
    two decimals (null at IP 0) and GR = G_pit - GS_pit."""
    ip = round_scaled_half_even(F.col("IPouts") / F.lit(3.0), 1)
    return totals.withColumn("IP", ip).withColumns({
        "ERA": round_scaled_half_even(div_or_null(9 * F.col("ER"), F.col("IP")), 2),
        "GR": F.col("G_pit") - F.col("GS_pit"),
    })


BATTING_LINE_COLUMNS = ["playerID", "G", "AB", "R", "H", "D", "T", "HR", "RBI", "BB", "SO", "SB",
                        "HBP", "SF", "SH", "PA", "BA", "SLG"]
PITCHING_LINE_COLUMNS = ["playerID", "W", "L", "SV", "IPouts", "ER", "G_pit", "GS_pit", "H_pit",
                         "BB_pit", "SO_pit", "IP", "ERA", "GR"]


def career_batting_lines(batting: DataFrame) -> DataFrame:
    """Career batting totals and rates per playerID over every batting row."""
    return with_batting_rates(career_totals(batting, BATTING_MEASURES)).select(*BATTING_LINE_COLUMNS)


def career_pitching_lines(pitching: DataFrame) -> DataFrame:
    """Career pitching totals and rates per playerID over every pitching row."""
    return with_pitching_rates(career_totals(pitching, PITCHING_MEASURES)).select(*PITCHING_LINE_COLUMNS)


def career_span(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """First and last known season per playerID over batting and pitching together."""
    years = batting.select("playerID", "yearID").unionByName(pitching.select("playerID", "yearID"))
    return years.groupBy("playerID").agg(
        F.min("yearID").alias("firstYear"), F.max("yearID").alias("lastYear"))


def _span_side(bat: Column, pit: Column, bound: Column) -> Column:
    """Which side reaches ``bound``: 'both', 'batting', 'pitching', or null without a bound."""
    return (F.when(bound.isNull(), F.lit(None).cast("string"))
            .when((bat == bound) & (pit == bound), F.lit("both"))
            .when(bat == bound, F.lit("batting"))
            .otherwise(F.lit("pitching")))


def career_span_by_source(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """First and last known season per playerID for batting and pitching separately,
    the combined span, and which side sets each end of it.

    One aggregate over the tagged union of both tables, so each is shuffled once and
    combined map-side like career_span.
    """
    years = batting.select("playerID", "yearID", F.lit(True).alias("_bat")).unionByName(
        pitching.select("playerID", "yearID", F.lit(False).alias("_bat")))
    is_bat, year = F.col("_bat"), F.col("yearID")
    agg = years.groupBy("playerID").agg(
        F.min(F.when(is_bat, year)).alias("bat_first"),
        F.max(F.when(is_bat, year)).alias("bat_last"),
        F.min(F.when(~is_bat, year)).alias("pit_first"),
        F.max(F.when(~is_bat, year)).alias("pit_last"),
    )
    first = F.least("bat_first", "pit_first")
    last = F.greatest("bat_last", "pit_last")
    return agg.select(
        "playerID", "bat_first", "bat_last", "pit_first", "pit_last",
        first.alias("firstYear"), last.alias("lastYear"),
        _span_side(F.col("bat_first"), F.col("pit_first"), first).alias("first_from"),
        _span_side(F.col("bat_last"), F.col("pit_last"), last).alias("last_from"),
    )


def season_batting_lines(batting: DataFrame) -> DataFrame:
    """Batting totals and average per (playerID, yearID), stints added up."""
    seasons = batting.where(F.col("yearID").isNotNull()).groupBy("playerID", "yearID").agg(
        *[sum0(c).alias(c) for c in ["G", "AB", "H", "HR", "BB"]])
    return seasons.withColumn("BA", round_scaled_half_even(div_or_null(F.col("H"), F.col("AB")), 3))


def team_season_batting(batting: DataFrame) -> DataFrame:
    """Roster size and batting sums per (teamID, yearID)."""
    return batting.where(placeable(batting)).groupBy("teamID", "yearID").agg(
        F.count_distinct("playerID").alias("players"),
        *[sum0(c).alias(c) for c in ["AB", "R", "H", "HR"]],
    )


REPORT_KEYS = ["lgID", "teamID", "yearID"]


def batting_report(batting: DataFrame) -> DataFrame:
    """Batting sums and players for every combination of league, team and season, down to the grand total.

    ``level`` names the columns a row is about, so a null in the data stays apart from a column left
    out.  Rows are first summed per player and team season; only those sums are repeated for the eight
    levels."""
    sums = ["AB", "R", "H", "HR"]
    rows = batting.groupBy(*REPORT_KEYS, "playerID").agg(*[sum0(c).alias(c) for c in sums])
    kept = [F.when(F.grouping(c) == 0, F.lit(c)) for c in REPORT_KEYS]
    report = rows.cube(*REPORT_KEYS).agg(
        F.concat_ws("+", *kept).alias("level"), F.count_distinct("playerID").alias("players"), *[F.sum(c).alias(c) for c in sums])
    level = F.when(F.col("level") == "", F.lit("all")).otherwise(F.col("level"))
    return report.select(level.alias("level"), *REPORT_KEYS, "players", *sums, round_scaled_half_even(div_or_null(F.col("H"), F.col("AB")), 3).alias("BA"))
