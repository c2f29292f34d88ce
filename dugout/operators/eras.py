"""Careers against their times: league averages, dates from a second source, players of a span of seasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.numeric import div_or_null, sum0

# 2 ** 14 slots estimate distinct players with a standard error of 0.8 %.
SKETCH_LOG_SLOTS = 14


def _against_league(facts: DataFrame, base: dict[str, Column], over: str) -> DataFrame:
    """Career sums of ``base`` per player, and for each but ``over`` the sum expected from the
    league season's average per ``over`` (0 where the league season has none of it)."""
    league = ["lgID", "yearID"]
    rows = facts.where(F.col("yearID").isNotNull()).groupBy("playerID", *league).agg(*[sum0(e).alias(n) for n, e in base.items()])
    totals = rows.groupBy(*league).agg(*[F.sum(n).alias(f"all_{n}") for n in base]).withColumnsRenamed({"lgID": "_lg", "yearID": "_year"})
    joined = rows.join(totals, F.col("lgID").eqNullSafe(F.col("_lg")) & (F.col("yearID") == F.col("_year")))
    expected = lambda n: F.coalesce(F.col(over) * div_or_null(F.col(f"all_{n}"), F.col(f"all_{over}")), F.lit(0.0))
    values = [n for n in base if n != over]
    return joined.groupBy("playerID").agg(
        *[F.sum(n).alias(n) for n in values], *[F.sum(expected(n)).alias(f"expected_{n}") for n in values])


def era_adjusted_careers(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Career rates as a percentage of what the league averages of the same seasons would give.

    BA_index and SLG_index compare hits and total bases per at-bat, ERA_index earned runs per out;
    100 is average and more is better.  Facts are summed per player and league season before they
    meet the league totals."""
    known = lambda c: F.coalesce(c, F.lit(0))
    bases = known("H") + known("doubles") + 2 * known("triples") + 3 * known("HR")
    bat = _against_league(batting, {"AB": F.col("AB"), "H": F.col("H"), "TB": bases}, "AB")
    pit = _against_league(pitching, {"IPouts": F.col("IPouts"), "ER": F.col("ER")}, "IPouts")
    index = lambda a, b: 100 * div_or_null(F.col(a), F.col(b))
    return bat.join(pit, "playerID", "full").select(
        "playerID", index("H", "expected_H").alias("BA_index"), index("TB", "expected_TB").alias("SLG_index"),
        index("expected_ER", "ER").alias("ERA_index"))


def known_date(text: Column) -> Column:
    """The calendar date that a text is, written exactly as YYYY-MM-DD; null for anything else."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def overlaps(first: Column, last: Column, from_year: int, to_year: int) -> Column:
    return (first <= to_year) & (last >= from_year)


def career_date_check(span: DataFrame, debuts: DataFrame, from_year: int = 1920, to_year: int = 1950) -> DataFrame:
    """Each player's span of seasons beside the first and last game date of ``debuts``.

    The gaps are seasons minus dates in years; era_differs tells whether the career overlaps
    [from_year, to_year] by one source only.  Null where a part is unknown."""
    dates = debuts.groupBy("playerID").agg(
        F.min(known_date(F.col("debut"))).alias("debut"), F.max(known_date(F.col("finalGame"))).alias("finalGame"))
    both = span.join(dates, "playerID", "full")
    years = [F.col("firstYear"), F.col("lastYear"), F.year("debut").cast("long"), F.year("finalGame").cast("long")]
    differs = overlaps(*years[:2], from_year, to_year) != overlaps(*years[2:], from_year, to_year)
    return both.select(
        "playerID", "firstYear", "lastYear", "debut", "finalGame", (years[0] - years[2]).alias("first_gap"), (years[1] - years[3]).alias("last_gap"),
        F.when(F.size(F.array_compact(F.array(*years))) == len(years), differs).alias("era_differs"))


def season_sketches(fielding: DataFrame) -> DataFrame:
    """(yearID, players): for each season a sketch of its players that can be merged with others."""
    return fielding.where(F.col("yearID").isNotNull()).groupBy("yearID").agg(F.hll_sketch_agg("playerID", SKETCH_LOG_SLOTS).alias("players"))


def players_per_span(sketches: DataFrame) -> DataFrame:
    """(from_year, to_year, players) for every pair of seasons, from the sketches of the seasons alone.

    For each first season the later sketches are merged one after the other.  There is one sketch of
    16 KB for each season, which bounds the broadcast side."""
    years = sketches.agg(F.sort_array(F.collect_list("yearID")).alias("years"))
    starts = years.select("years", F.posexplode("years").alias("at", "from_year"))
    later = F.explode(F.slice("years", F.col("at") + 1, F.size("years")))
    spans = starts.select("from_year", later.alias("to_year")).repartition("from_year")
    merged = F.hll_union_agg("players").over(Window.partitionBy("from_year").orderBy("to_year"))
    own = F.broadcast(sketches.withColumnRenamed("yearID", "to_year"))
    return spans.join(own, "to_year").select("from_year", "to_year", F.hll_sketch_estimate(merged).cast("double").alias("players"))
