"""Links between players and foreign IDs by the weight of evidence, learned without known links.

Pairs that share some evidence are compared field by field.  Expectation-maximisation over the counts
of agreement patterns then tells how often each agreement occurs among true links and among chance
pairs; the ratio of both is its weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.session import stored

FIELDS = ["name_level", "birth_level", "season_level"]
# Number of levels of each field; the highest one is full agreement.
LEVELS = {"name_level": 3, "birth_level": 3, "season_level": 4}


def persons(names: DataFrame, born: DataFrame, seasons: DataFrame) -> DataFrame:
    """(id, name, year, seasons) from (id, name), (id, year) and rows of (id, team, season).

    Team seasons are made distinct map-side, so a person with very many rows costs no more than
    the different seasons."""
    known = seasons.where("team is not null and season is not null")
    gathered = known.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("season", "team"))).alias("seasons"))
    return names.join(born, "id", "left").join(gathered, "id", "left")


def _code(kind: str, *parts: Column) -> Column:
    """A number for the combination of ``parts``; null if one of them is."""
    known = parts[0].isNotNull()
    for part in parts[1:]:
        known = known & part.isNotNull()
    return F.when(known, F.xxhash64(F.lit(kind), *parts))


def _keys(near_years: bool) -> Column:
    """What two records must share to be compared: the name and a birth year or outer team season; or the
    birth year and both outer seasons, or one of them and a word of the name.

    Birth year and one season are not enough.  Teams stay as many while players grow in number, so
    ever more players would share these, and pairs would grow with their square."""
    name, year = F.when(F.col("name") != "", F.col("name")), F.col("year").cast("long")
    first, last = (F.element_at("seasons", i) for i in (1, -1))
    given, family = (F.substring_index(name, " ", i) for i in (1, -1))
    keys = [_code("name-year", name, year + i) for i in ((-1, 0, 1) if near_years else (0,))]
    keys += [_code("name-first", name, first), _code("name-last", name, last),
             _code("year-outer", year, F.when(first != last, first), last),
             _code("family-first", year, first, family), _code("family-last", year, last, family),
             _code("given-only", year, F.when(first == last, first), given)]
    return F.array_distinct(F.array_compact(F.array(*keys)))


def _alone(rows: DataFrame) -> DataFrame:
    """(id, key) of those whose first or last team season nobody else born in their year has as such.

    So records can be linked that have no word of the name in common, at most one pair for each key."""
    year = F.col("year").cast("long")
    ends = [_code(kind, year, F.element_at("seasons", i)) for kind, i in (("alone-first", 1), ("alone-last", -1))]
    shared = rows.select("id", F.explode(F.array_compact(F.array(*ends))).alias("key"))
    return shared.groupBy("key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).where("n = 1").select("id", "key")


def compared_pairs(players: DataFrame, foreign: DataFrame) -> DataFrame:
    """(playerID, foreign_ID, and a level for each of FIELDS) of the pairs that share a key; null if one side is unknown.

    Pairs are found by IDs and keys alone; what is compared joins them afterwards.  The joins are asked for by
    a hint, as the optimizer takes the keys to be as small as the compressed files they come from."""
    season_codes = F.transform("seasons", lambda s: F.xxhash64(s["season"].cast("long"), s["team"]))
    sides, keys = [], []
    for side, rows, near in (("p", players, True), ("f", foreign, False)):
        rows = stored(rows.withColumn("seasons", F.when(F.size("seasons") > 0, season_codes)), "persons")
        shared = rows.select("id", F.explode(_keys(near)).alias("key")).unionByName(_alone(rows))
        keys.append(shared.withColumnRenamed("id", f"{side}_id"))
        sides.append(rows.select(*[F.col(c).alias(f"{side}_{c}") for c in ("id", "name", "year", "seasons")]))
    met = keys[0].join(keys[1].hint("merge"), "key").select("p_id", "f_id").distinct()
    name = F.when((F.col("p_name") != "") & (F.col("f_name") != ""), F.when(F.col("p_name") == F.col("f_name"), 2)
                  .when(F.levenshtein("p_name", "f_name", 2) >= 0, 1).otherwise(0))
    apart = F.abs(F.col("p_year") - F.col("f_year"))
    birth = F.when(apart == 0, 2).when(apart == 1, 1).when(apart > 1, 0)
    share = F.size(F.array_intersect("p_seasons", "f_seasons")) / F.least(F.size("p_seasons"), F.size("f_seasons"))
    season = F.when(share >= 0.8, 3).when(share >= 0.4, 2).when(share > 0, 1).when(share == 0, 0)
    levels = dict(zip(FIELDS, (name, birth, F.when(F.col("p_seasons").isNotNull() & F.col("f_seasons").isNotNull(), season))))
    pairs = met.join(sides[0].hint("merge"), "p_id").join(sides[1].hint("merge"), "f_id")
    return pairs.select(F.col("p_id").alias("playerID"), F.col("f_id").alias("foreign_ID"), *[c.alias(n) for n, c in levels.items()])


def agreement_weights(patterns: list[tuple], rounds: int = 200) -> tuple[float, dict[str, list[float]]]:
    """Log odds of a link before any evidence, and the log weight of each level of each field.

    ``patterns`` holds (level of each of FIELDS..., number of pairs).  A null level says nothing and
    weighs nothing.  Starts from the guess that full agreement is usual among links."""
    total = sum(p[-1] for p in patterns)
    share = 0.5
    link = {f: [0.1 / (n - 1)] * (n - 1) + [0.9] for f, n in LEVELS.items()}
    chance = {f: [0.9 / (n - 1)] * (n - 1) + [0.1] for f, n in LEVELS.items()}
    for _ in range(rounds if total else 0):
        counts = {f: [[0.5] * n, [0.5] * n] for f, n in LEVELS.items()}
        links = 0.0
        for *levels, n in patterns:
            own, other = share, 1 - share
            for field, level in zip(FIELDS, levels):
                if level is not None:
                    own, other = own * link[field][level], other * chance[field][level]
            part = own / (own + other)
            links += n * part
            for field, level in zip(FIELDS, levels):
                if level is not None:
                    counts[field][0][level] += n * part
                    counts[field][1][level] += n * (1 - part)
        share = min(max(links / total, 1e-6), 1 - 1e-6)
        link, chance = ({f: [c / sum(counts[f][side]) for c in counts[f][side]] for f in LEVELS} for side in (0, 1))
    weights = {f: [math.log(a / b) for a, b in zip(link[f], chance[f])] for f in LEVELS}
    return math.log(share / (1 - share)), weights


def scored_links(players: DataFrame, foreign: DataFrame) -> DataFrame:
    """(playerID, foreign_ID, probability) for the links that are likelier than not, each ID at most once.

    Both sides come from ``persons``.  The chance of a link takes its rivals into account: all pairs of
    the player or of the foreign ID and "no link at all" share one certainty.  So of two equally good
    partners neither passes one half.  Only the counts of agreement patterns come to the driver."""
    pairs = stored(compared_pairs(players, foreign), "compared_pairs")
    patterns = pairs.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("n")).collect()  # at most 80 rows
    start, weights = agreement_weights([tuple(p) for p in patterns])
    evidence = F.lit(start)
    for field in FIELDS:
        by_level = F.array(*[F.lit(w) for w in weights[field]])
        evidence = evidence + F.coalesce(F.get(by_level, F.col(field)), F.lit(0.0))
    odds = pairs.select("playerID", "foreign_ID", F.exp(evidence).alias("odds"))
    rivals = [odds.groupBy(side).agg(F.sum("odds").alias(f"{side}_odds")) for side in ("playerID", "foreign_ID")]
    weighed = odds.join(rivals[0], "playerID").join(rivals[1], "foreign_ID")
    chance = F.col("odds") / (1 + F.greatest("playerID_odds", "foreign_ID_odds"))
    return weighed.select("playerID", "foreign_ID", chance.alias("probability")).where("probability > 0.5")
