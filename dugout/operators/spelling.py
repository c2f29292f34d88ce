"""Names that are spelt almost alike, found by the stretches they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stand for "any birth year" and "birth year unknown" beside the known years.
ANY_YEAR, NO_YEAR = -1, -2


def _stretches(length: Column, edits: int) -> list[tuple[Column, Column]]:
    """Start and length of the edits + 1 stretches that a text of ``length`` characters is cut into."""
    cut = [F.floor(length * i / (edits + 1)).cast("int") for i in range(edits + 2)]
    return [(a, b - a) for a, b in zip(cut, cut[1:])]


def own_stretches(name: Column, edits: int) -> Column:
    """The stretches of a name, each with the name's length and its number."""
    n = F.length(name)
    return F.array(*[
        F.struct(n.alias("n"), F.lit(i).alias("i"), F.substring(name, start + 1, size).alias("part"))
        for i, (start, size) in enumerate(_stretches(n, edits))])


def sought_stretches(name: Column, edits: int) -> Column:
    """Where the stretches of any name at most ``edits`` edits away may stand in this one.

    Of edits + 1 stretches one is left whole.  The edits before it shift it and those after it
    make up for the difference of the lengths, so it moves only a little."""
    found = []
    for difference in range(-edits, edits + 1):  # this name's length less the other's
        n = F.length(name) - difference
        for i, (start, size) in enumerate(_stretches(n, edits)):
            for shift in range(-((edits - difference) // 2), (edits + difference) // 2 + 1):
                at = start + shift
                fits = (n >= 0) & (at >= 0) & (at + size <= F.length(name))
                found.append(F.when(fits, F.struct(n.alias("n"), F.lit(i).alias("i"), F.substring(name, at + 1, size).alias("part"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def near_names(left: DataFrame, right: DataFrame, edits: int = 2) -> DataFrame:
    """(left_id, right_id, distance) for every pair of names at most ``edits`` edits apart.

    Both sides have (id, name, year).  Empty names never pair up; known years must be at most one
    apart, an unknown year rules nothing out.  Pairs meet on a stretch of the name together with
    the year, so only names that share one are compared."""
    year = F.col("year").cast("long")
    left_years = F.when(year.isNull(), F.array(F.lit(ANY_YEAR).cast("long"))).otherwise(
        F.array(year - 1, year, year + 1, F.lit(NO_YEAR).cast("long")))
    right_years = F.array(F.coalesce(year, F.lit(NO_YEAR).cast("long")), F.lit(ANY_YEAR).cast("long"))
    sides = []
    for side, names, years, parts in (("left", left, left_years, sought_stretches), ("right", right, right_years, own_stretches)):
        known = names.where(F.col("name") != "").select(F.col("id").alias(f"{side}_id"), F.col("name").alias(f"{side}_name"), years.alias("years"))
        keyed = known.withColumn("key", F.explode(parts(F.col(f"{side}_name"), edits)))
        sides.append(keyed.select(f"{side}_id", f"{side}_name", "key.*", F.explode("years").alias("year")))
    met = sides[0].join(sides[1], ["n", "i", "part", "year"])
    distance = F.levenshtein("left_name", "right_name", edits)
    return met.select("left_id", "right_id", distance.alias("distance")).where("distance >= 0").distinct()
