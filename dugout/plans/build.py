"""The career-profile build: shared intermediate plans over one folder of tables.

``CareerBuild`` names every intermediate result of the profile job once.  Jobs that
need several of them (the profile itself, the reports) reuse the same DataFrame
objects, so each fact table is scanned once per plan and identical exchanges are
reused by Spark.  Every per-player table is keyed and hash-partitioned by playerID,
which lets the final assembly join them without re-shuffling the large side.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from dugout.operators import biography, careers, cohorts, corrections, honours, linkage, positions, teams
from dugout.session import list_frame, small_side, stored
from dugout.sources.schemas import PROFILE, PROFILE_COLUMNS
from dugout.sources.tables import Tables

# Default caller lists.  Corrections replace a pool player's value; two-way entries
# add an opposite-role copy of a pool player's profile.  Unknown IDs are reported.
DEFAULT_ID_CORRECTIONS = [("quorvad01", 910000001), ("nobody01", 910000002)]
DEFAULT_WAR_CORRECTIONS = [("quorvad01", 12.3), ("nobody01", 1.0)]
DEFAULT_TWO_WAY = [("quorvad01", "Vadim Quorrel"), ("nobody01", "Nobody")]

# Statistics blanked on a two-way copy, by the role of the copy.
BATTING_BLANKED = ["G", "AB", "R", "H", "D", "T", "HR", "RBI", "BB", "SO", "SB", "BA", "SLG"]
PITCHING_BLANKED = ["W", "L", "SV", "IP", "GS_pit", "GR", "SO_pit", "ERA"]


VARIANT_SUFFIX = "_alt"


def variant_id(player_id: Column) -> Column:
    """The id of a player's two-way copy."""
    return F.concat(player_id, F.lit(VARIANT_SUFFIX))


@dataclass
class Rules:
    """Thresholds and caller-supplied lists of a profile build."""

    min_batting_games: int = 500
    starter_rate: float = 0.5
    min_starts: int = 100
    min_relief_games: int = 300
    min_position_games: int = 10
    id_corrections: list = field(default_factory=lambda: list(DEFAULT_ID_CORRECTIONS))
    war_corrections: list = field(default_factory=lambda: list(DEFAULT_WAR_CORRECTIONS))
    two_way: list = field(default_factory=lambda: list(DEFAULT_TWO_WAY))


class CareerBuild:
    """Lazily built intermediate plans of the profile job for one input folder."""

    def __init__(self, spark: SparkSession, base_dir: str, rules: Rules | None = None,
                 tables: Tables | None = None):
        self.spark = spark
        self.rules = rules or Rules()
        self.t = tables or Tables(spark, base_dir)

    # ---- facts -------------------------------------------------------------
    @cached_property
    def bat_levels(self) -> DataFrame:
        """Batting per (playerID, teamID, placeable), with the league flag."""
        levels = careers.team_level(self.t.batting, careers.BATTING_MEASURES)
        return teams.flag_team_rows(levels, self.t.flagged_teams)

    @cached_property
    def pit_levels(self) -> DataFrame:
        """Pitching per (playerID, teamID, placeable), with the league flag."""
        levels = careers.team_level(self.t.pitching, careers.PITCHING_MEASURES)
        return teams.flag_team_rows(levels, self.t.flagged_teams)

    @cached_property
    def careers(self) -> DataFrame:
        """One row per player with batting or pitching rows: batting line, pitching
        line, span, league flag and role (null when the player does not qualify).

        One aggregate over the batting and pitching team-level rows together: the
        result is hash-partitioned by playerID, so the joins that attach the feature
        tables need no further shuffle of the pool side.  A side's sums are null when
        the player has no rows on that side.  The main team (mainTeam, and mainTeamYear, the
        last season there) comes from the same aggregate.
        """
        r = self.rules
        sides = self.bat_levels.withColumn("_bat", F.lit(True)).unionByName(
            self.pit_levels.withColumn("_bat", F.lit(False)), allowMissingColumns=True)
        totals = sides.groupBy("playerID").agg(
            *[F.sum(c).alias(c) for c in [*careers.BATTING_MEASURES, *careers.PITCHING_MEASURES]],
            F.min("minYear").alias("firstYear"),
            F.max("maxYear").alias("lastYear"),
            F.coalesce(F.bool_or("_flagged"), F.lit(False)).alias("flagged"),
            F.min(F.when(F.col("placeable"), teams.tenure_rank(
                F.col("_bat"), F.when(F.col("_bat"), F.col("G")).otherwise(F.col("G_pit")),
                F.col("teamID"), F.col("maxYear")))).alias("_main"),
        )
        lines = careers.with_pitching_rates(careers.with_batting_rates(totals))
        role = F.coalesce(
            cohorts.pitcher_role(F.col("G_pit"), F.col("GS_pit"), r.starter_rate, r.min_starts,
                                 r.min_relief_games),
            F.when(F.col("G") >= r.min_batting_games, F.lit("position")),
        )
        return lines.select(
            "playerID", *careers.BATTING_LINE_COLUMNS[1:], *careers.PITCHING_LINE_COLUMNS[1:],
            "firstYear", "lastYear", "flagged", role.alias("role"),
            F.col("_main.teamID").alias("mainTeam"), F.col("_main.lastYear").alias("mainTeamYear"))

    @cached_property
    def pool_careers(self) -> DataFrame:
        """The careers of the qualifying players."""
        return self.careers.where(F.col("role").isNotNull())

    def store_pool_careers(self) -> None:
        """Write the qualifying players' careers to a work folder.  Profiles and linkage both start from them,
        and without this would each sum the season rows."""
        self.pool_careers = stored(self.pool_careers, "pool_careers")

    @cached_property
    def pool(self) -> DataFrame:
        """(playerID, role) of the qualifying players."""
        return self.pool_careers.select("playerID", "role")

    @cached_property
    def span(self) -> DataFrame:
        return self.careers.select("playerID", "firstYear", "lastYear")

    @cached_property
    def flagged(self) -> DataFrame:
        return self.careers.select("playerID", "flagged")

    # ---- people ------------------------------------------------------------
    @cached_property
    def people_first(self) -> DataFrame:
        return biography.first_people_rows(self.t.people)

    @cached_property
    def full_names(self) -> DataFrame:
        return biography.player_full_names(self.people_first)

    @cached_property
    def biography(self) -> DataFrame:
        return biography.player_biography(self.people_first, self.t.country_codes)

    # ---- linkage -----------------------------------------------------------
    @cached_property
    def bat_summary(self) -> DataFrame:
        return linkage.foreign_summary(self.t.war_bat)

    @cached_property
    def pit_summary(self) -> DataFrame:
        return linkage.foreign_summary(self.t.war_pit)

    @cached_property
    def foreign_ids(self) -> DataFrame:
        return linkage.foreign_ids(self.bat_summary, self.pit_summary)

    @cached_property
    def candidates(self) -> DataFrame:
        return linkage.tier_candidates(self.foreign_ids)

    def store_candidates(self) -> None:
        """Write the match candidates to a work folder.  The linkage reads them twice, and without this would
        derive them from the value tables each time."""
        self.candidates = stored(self.candidates, "match_candidates")

    @cached_property
    def cascade(self) -> DataFrame:
        """Both cascades for every people player and for players known only from the
        facts (their external ID links by equal ID only)."""
        people_side = linkage.people_players(self.full_names)
        players = linkage.with_outside_players(people_side, self.careers.select("playerID"))
        return linkage.resolve_cascades(linkage.link_players(players, self.candidates))

    @cached_property
    def pool_cascade(self) -> DataFrame:
        """Both cascades for the pool only: the rows that ``cascade`` has for its players."""
        named = self.full_names.select("playerID", "fullName", F.lit(True).alias("_named"))
        # The hint keeps the names, which are estimated by the compressed people file, from being broadcast.
        players = self.pool.select("playerID").join(named.hint("merge"), "playerID", "left").select(
            "playerID", "fullName", F.col("_named").isNotNull().alias("in_people"))
        return linkage.resolve_cascades(linkage.link_players(players, self.candidates))

    @cached_property
    def people_cascade(self) -> DataFrame:
        """Both cascades for every people player (the linkage reports' universe)."""
        players = linkage.people_players(self.full_names)
        return linkage.resolve_cascades(linkage.link_players(players, self.candidates))

    @cached_property
    def role_war(self) -> DataFrame:
        """(playerID, role, WAR) for the pool, before corrections."""
        j = self.pool.join(self.pool_cascade.select("playerID", "WAR_bat", "WAR_pit"), "playerID", "left")
        return j.select("playerID", "role",
                        linkage.role_value(F.col("role"), F.col("WAR_bat"), F.col("WAR_pit")).alias("WAR"))

    def id_corrections_frame(self) -> DataFrame:
        return corrections.pairs_frame(self.spark, self.rules.id_corrections, "playerID", "mlbID", LongType())

    def war_corrections_frame(self) -> DataFrame:
        return corrections.pairs_frame(self.spark, self.rules.war_corrections, "playerID", "WAR", DoubleType())

    def two_way_frame(self) -> DataFrame:
        rows = [(pid, name, i) for i, (pid, name) in enumerate(self.rules.two_way)]
        listed = list_frame(self.spark, rows, "playerID string, name string, list_index int")
        return listed.groupBy("playerID").agg(
            F.min_by("name", "list_index").alias("name"), F.min("list_index").alias("variant_index"))

    @cached_property
    def id_corrected(self) -> DataFrame:
        """(playerID, mlbID, corrected) for the pool."""
        base = self.pool.select("playerID").join(self.pool_cascade.select("playerID", "mlbID"), "playerID", "left")
        return corrections.apply_overrides(base, self.id_corrections_frame(), "playerID", "mlbID")

    @cached_property
    def war_corrected(self) -> DataFrame:
        """(playerID, WAR, corrected) for the pool."""
        return corrections.apply_overrides(
            self.role_war.select("playerID", "WAR"), self.war_corrections_frame(), "playerID", "WAR")

    # ---- positions and teams -------------------------------------------------
    @cached_property
    def position_totals(self) -> DataFrame:
        return positions.position_totals(self.t.fielding)

    @cached_property
    def position_summary(self) -> DataFrame:
        return positions.position_summary(self.position_totals, self.rules.min_position_games)

    @cached_property
    def pool_positions(self) -> DataFrame:
        return positions.pool_positions(self.pool, self.position_summary)

    # ---- honours -----------------------------------------------------------
    @cached_property
    def allstars(self) -> DataFrame:
        return honours.allstar_counts(self.t.allstar_full)

    @cached_property
    def awards(self) -> DataFrame:
        return honours.award_counts(self.t.awards_players)

    @cached_property
    def inductees(self) -> DataFrame:
        return honours.hall_of_fame_inductees(self.t.hall_of_fame)

    @cached_property
    def pool_honours(self) -> DataFrame:
        return honours.pool_honours(self.pool, self.allstars, self.awards, self.inductees)

    # ---- assembly ----------------------------------------------------------
    @cached_property
    def assembled(self) -> DataFrame:
        """Pool rows joined once to every per-player feature table, before defaults
        and corrections.  Each feature table is an aggregate keyed by playerID."""
        pool = teams.name_team_seasons(self.pool_careers, self.t.teams, "mainTeam", "mainTeamYear")
        return (
            pool.withColumnRenamed("name", "primaryTeam").drop("matched", "mainTeam", "mainTeamYear")
            .join(self.biography, "playerID", "left")
            .join(self.position_summary, "playerID", "left")
            .join(self.pool_cascade.select("playerID", "mlbID", "WAR_bat", "WAR_pit", "bat_equal", "pit_equal"),
                  "playerID", "left")
            .join(self.allstars, "playerID", "left")
            .join(self.awards, "playerID", "left")
            .join(self.inductees.select("playerID", F.lit(True).alias("_hof")), "playerID", "left")
        )

    @cached_property
    def pool_rows(self) -> DataFrame:
        """One 44-field profile per pool player, plus the equal-ID value totals used by
        the two-way copies."""
        a = self.assembled.withColumn(
            "WAR", linkage.role_value(F.col("role"), F.col("WAR_bat"), F.col("WAR_pit")))
        a = corrections.apply_overrides(a, self.id_corrections_frame(), "playerID", "mlbID").drop("corrected")
        a = corrections.apply_overrides(a, self.war_corrections_frame(), "playerID", "WAR").drop("corrected")
        role = F.col("role")
        zero = F.lit(0).cast("long")
        fields = {
            "id": F.col("playerID"),
            "primaryPos": F.when(role == "starter", F.lit("SP")).when(role == "reliever", F.lit("RP"))
            .otherwise(F.col("primaryPos")),
            "positionsPlayed": F.when(role == "starter", F.array(F.lit("SP")))
            .when(role == "reliever", F.array(F.lit("RP")))
            .otherwise(F.coalesce(F.col("positionsPlayed"), F.array().cast("array<string>"))),
            "isNegroLeague": F.col("flagged"),
            "allStars": F.coalesce("allStars", zero),
            "mvp": F.coalesce("mvp", zero),
            "cy": F.coalesce("cy", zero),
            "roy": F.coalesce("roy", zero),
            "hof": F.coalesce("_hof", F.lit(False)),
            "GS_pit": F.col("GS_pit"),
        }
        return a.select(*[fields.get(c, F.col(c)).alias(c) for c in PROFILE_COLUMNS],
                        F.col("bat_equal").alias("_wb"), F.col("pit_equal").alias("_wp"))

    @cached_property
    def pool_profiles(self) -> DataFrame:
        """One 44-field profile per pool player (no two-way copies)."""
        return self.pool_rows.select(*PROFILE_COLUMNS)

    @cached_property
    def variants(self) -> DataFrame:
        """Opposite-role copies of listed two-way pool players, with variant_index."""
        listed = self.two_way_frame().withColumnRenamed("name", "_listed_name")
        base = self.pool_rows.join(small_side(listed), F.col("id") == listed["playerID"], "inner")
        to_pitcher = F.col("role") == "position"
        out = []
        for c in PROFILE_COLUMNS:
            if c == "id":
                e = variant_id(F.col("id"))
            elif c == "name":
                e = F.col("_listed_name")
            elif c == "role":
                e = F.when(to_pitcher, F.lit("starter")).otherwise(F.lit("position"))
            elif c == "primaryPos":
                e = F.when(to_pitcher, F.lit("SP")).otherwise(F.lit("OF"))
            elif c == "positionsPlayed":
                e = F.when(to_pitcher, F.array(F.lit("SP"))).otherwise(F.array(F.lit("OF"), F.lit("1B")))
            elif c == "WAR":
                e = linkage.round_binary_half_even(
                    F.when(to_pitcher, F.col("_wp")).otherwise(F.col("_wb")), 1)
            elif c in BATTING_BLANKED:
                e = F.when(to_pitcher, F.lit(None)).otherwise(F.col(c))
            elif c in PITCHING_BLANKED:
                e = F.when(to_pitcher, F.col(c)).otherwise(F.lit(None))
            else:
                e = F.col(c)
            out.append(e.cast(PROFILE[c].dataType).alias(c))
        return base.select(*out, F.col("variant_index"), F.col("id").alias("owner"))

    @cached_property
    def profiles(self) -> DataFrame:
        """Pool profiles plus two-way copies: the exported rows."""
        return self.pool_profiles.unionByName(self.variants.select(*PROFILE_COLUMNS))

    @cached_property
    def statistics(self) -> DataFrame:
        """(id, role) and the career statistics of every exported row, without its other fields.
        A two-way copy has the statistics of its own role only."""
        own = self.careers.where(F.col("role").isNotNull())
        stats = [*BATTING_BLANKED, *PITCHING_BLANKED]
        copies = own.join(small_side(self.two_way_frame().select("playerID")), "playerID")
        other_role = F.when(F.col("role") == "position", F.lit("starter")).otherwise(F.lit("position"))
        return own.select(F.col("playerID").alias("id"), "role", *stats).unionByName(
            copies.select(variant_id(F.col("playerID")).alias("id"), other_role.alias("role"), *stats))

    @cached_property
    def owned_profiles(self) -> DataFrame:
        """Exported rows with owner, the pool player each row belongs to."""
        return self.pool_profiles.withColumn("owner", F.col("id")).unionByName(
            self.variants.select(*PROFILE_COLUMNS, "owner"))

    @cached_property
    def export_keys(self) -> DataFrame:
        """(id, block, variant_index) of every exported row."""
        pool_rows = self.pool.select(
            F.col("playerID").alias("id"), cohorts.role_block(F.col("role")).alias("block"),
            F.lit(None).cast("int").alias("variant_index"))
        variant_rows = self.pool.join(self.two_way_frame(), "playerID").select(
            variant_id(F.col("playerID")).alias("id"), F.lit(3).alias("block"), F.col("variant_index").cast("int"))
        return pool_rows.unionByName(variant_rows)
