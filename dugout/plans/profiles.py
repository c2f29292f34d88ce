"""Profile jobs: build, export, read back, audit, look up, sample, order and upsert.

``career_profiles`` is the flagship: it builds one 44-field profile per qualifying
player plus two-way copies, writes them as JSON lines (as the newest run in the output folder),
writes the match, correction and pool reports next to them, and returns the profiles
read back from the written files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import linkage, quality, ranking, similarity
from dugout.plans.build import BATTING_BLANKED, PITCHING_BLANKED, VARIANT_SUFFIX, CareerBuild, Rules
from dugout.plans.jobs import correction_audit_of
from dugout.session import new_work_dir, small_side, stored
from dugout.sources import files, schemas
from dugout.sources.csv_tables import csv_tables
from dugout.sources.tables import Tables


def pool_summary_of(b: CareerBuild) -> DataFrame:
    """One row: pool size, missing values and first years, flag and honour counts, and
    the number of exported rows."""
    a = b.assembled
    raw_war = linkage.role_value(F.col("role"), F.col("WAR_bat"), F.col("WAR_pit"))
    stats = a.agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(raw_war.isNull()).alias("missing_war"),
        F.count_if(F.col("firstYear").isNull()).alias("missing_first_year"),
        F.count_if(F.col("flagged")).alias("flagged"),
        F.count_if(F.coalesce("_hof", F.lit(False))).alias("inducted"),
        F.count_if(F.coalesce("allStars", F.lit(0)) > 0).alias("allstar_players"),
    )
    listed = b.two_way_frame().select("playerID")
    copies = b.pool.join(small_side(listed), "playerID", "left_semi").agg(F.count(F.lit(1)).alias("_v"))
    return stats.crossJoin(copies).select(
        *[F.col(c).cast("long") for c in ["players", "missing_war", "missing_first_year", "flagged",
                                          "inducted", "allstar_players"]],
        (F.col("players") + F.col("_v")).cast("long").alias("exported"),
    )


def default_output(spark: SparkSession) -> str:
    """A folder of its own for each run, so that a later run leaves earlier results readable."""
    return new_work_dir(spark, "career_profiles") + "/profiles"


def reports_dir(output_dir: str) -> str:
    return output_dir.rstrip("/") + "_reports"


def build_and_write(spark: SparkSession, base_dir: str, output_dir: str, rules: Rules | None = None,
                    tables: Tables | None = None) -> None:
    """Compute the profiles, write them as JSON lines, and write the reports beside them.

    The tables shared by the profile and the reports (the per-player careers, the linkage
    result and the assembled pool) are persisted for the duration of the
    job, in memory spilling to disk, and released afterwards; a lost executor's blocks
    are recomputed from their lineage.
    """
    b = CareerBuild(spark, base_dir, rules, tables)
    b.store_candidates()
    b.pool_cascade = b.cascade  # the match report needs every player's links
    shared = [df.persist(StorageLevel.MEMORY_AND_DISK)
              for df in (b.careers, b.cascade, b.assembled)]
    try:
        files.write_json_lines(b.profiles.select(*schemas.PROFILE_COLUMNS), output_dir)
        reports = reports_dir(output_dir)
        files.write_json_lines(quality.match_audit(b.cascade.where(F.col("in_people"))),
                               f"{reports}/match_audit")
        files.write_json_lines(correction_audit_of(b), f"{reports}/correction_audit")
        files.write_json_lines(pool_summary_of(b), f"{reports}/pool_summary")
    finally:
        for df in shared:
            df.unpersist()


def read_profiles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Exported profiles read back with the declared 44-field schema."""
    return files.read_json_lines(spark, output_dir, schemas.PROFILE)


def career_profiles(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                    rules: Rules | None = None) -> DataFrame:
    """Build, export and return the career profiles (read back from the export)."""
    out = output_dir or default_output(spark)
    build_and_write(spark, base_dir, out, rules)
    return read_profiles(spark, out)


def profile_rebuild_restart(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rerun the export over whatever an earlier, possibly interrupted, run left behind.

    Each run has a folder of its own that readers follow once it is complete, so the result
    is the rows of one clean run."""
    out = output_dir or default_output(spark)
    return career_profiles(spark, base_dir, out).select("id", "role", "mlbID", "WAR")


def missing_id_audit(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                     report_dir: str | None = None) -> DataFrame:
    """Exported rows whose external ID is absent, null or zero, read from the export.

    Builds the export first when ``output_dir`` holds none; the number of listed rows is
    written as a one-row report.
    """
    out = output_dir or default_output(spark)
    if output_dir is None:
        build_and_write(spark, base_dir, out)
    listed = missing_ids(read_profiles(spark, out))
    target = report_dir or reports_dir(out) + "/missing_id_count"
    files.write_json_lines(listed.agg(F.count(F.lit(1)).alias("listed")), target)
    return listed


def missing_ids(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.coalesce(F.col("mlbID"), F.lit(0)) == 0).select("id", "name")


def two_way_variants(spark: SparkSession, base_dir: str, rules: Rules | None = None) -> DataFrame:
    """The opposite-role copies of the listed two-way players, built from their rows only."""
    rules = rules or Rules()
    tables = Tables(spark, base_dir).for_players([player for player, _ in rules.two_way])
    v = CareerBuild(spark, base_dir, rules, tables).variants
    return v.select("id", "name", "role", "primaryPos", "positionsPlayed", "WAR", "PA", "BB_pit")


def export_order(spark: SparkSession, base_dir: str, rules: Rules | None = None) -> DataFrame:
    """Write order of the export: block (0 position, 1 starter, 2 reliever, 3 copies),
    index in the two-way list, then id; rank is the 1-based position."""
    keys = CareerBuild(spark, base_dir, rules).export_keys
    order = [F.col("block").asc(), F.col("variant_index").asc_nulls_first(), F.col("id").asc()]
    return ranking.global_rank(keys, order).select("id", "block", "variant_index", "rank")


def pool_summary(spark: SparkSession, base_dir: str, rules: Rules | None = None) -> DataFrame:
    return pool_summary_of(CareerBuild(spark, base_dir, rules))


def profiles_of(spark: SparkSession, base_dir: str, ids: list[str], rules: Rules | None = None) -> DataFrame:
    """The exported profiles with the given ids, built from their players' rows only."""
    players = sorted({*ids, *(i.removesuffix(VARIANT_SUFFIX) for i in ids)})
    tables = Tables(spark, base_dir).for_players(players)
    return CareerBuild(spark, base_dir, rules, tables).profiles.where(F.col("id").isin(ids))


def player_lookup(spark: SparkSession, base_dir: str, player_id: str = "quorvad01", rules: Rules | None = None,
                  export_dir: str | None = None) -> DataFrame:
    """One exported profile by exact id (no row when absent), read from the export at
    ``export_dir`` or else built for that player alone."""
    if export_dir:
        found = read_profiles(spark, export_dir).where(F.col("id") == player_id)
    else:
        found = profiles_of(spark, base_dir, [player_id], rules)
    return found.select("id", "name", "role", "primaryTeam", "mlbID", "WAR", "G")


def pool_sample(spark: SparkSession, base_dir: str, n: int = 10, seed: int = 42, rules: Rules | None = None,
                export_dir: str | None = None) -> DataFrame:
    """A seeded sample of ``n`` profiles, from the export at ``export_dir`` or else built for
    the sampled ids alone.  Only those ``n`` ids come to the driver."""
    if export_dir:
        sample = ranking.seeded_sample(read_profiles(spark, export_dir), n, seed, "id")
    else:
        keys = CareerBuild(spark, base_dir, rules).export_keys.select("id")
        sample = profiles_of(spark, base_dir, [r.id for r in ranking.seeded_sample(keys, n, seed, "id").collect()], rules)
    return sample.select("id", "name", "role", "primaryPos", "primaryTeam", "mlbID", "WAR")


def profiles_from_csv(spark: SparkSession, csv_dir: str, base_dir: str, output_dir: str | None = None,
                      rules: Rules | None = None) -> DataFrame:
    """``career_profiles`` of a folder of CSV files; ``base_dir`` holds the country codes and
    the flagged teams."""
    out = output_dir or default_output(spark)
    build_and_write(spark, base_dir, out, rules, csv_tables(spark, csv_dir, base_dir))
    return read_profiles(spark, out)


def release_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Profiles that two exports do not share: id, change (added, removed or changed), the
    names of the differing fields, and WAR in each.  Null equals null."""
    old, new = before.withColumn("_in", F.lit(True)).alias("old"), after.withColumn("_in", F.lit(True)).alias("new")
    both = old.join(new, F.col("old.id") == F.col("new.id"), "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in schemas.PROFILE_COLUMNS]))
    change = (F.when(F.col("old._in").isNull(), "added").when(F.col("new._in").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return both.select(
        F.coalesce("old.id", "new.id").alias("id"), change.alias("change"),
        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("fields"),
        F.col("old.WAR").alias("WAR_before"), F.col("new.WAR").alias("WAR_after"),
    ).where(F.col("change").isNotNull())


# Statistics by which the profiles of a role are compared: those that a two-way copy of the role keeps.
COMPARED = {"position": BATTING_BLANKED, "starter": PITCHING_BLANKED, "reliever": PITCHING_BLANKED}


def similar_players(spark: SparkSession, base_dir: str, k: int = 5, rules: Rules | None = None,
                    export_dir: str | None = None) -> DataFrame:
    """The k profiles of the same role that are nearest by career statistics, for each exported profile.

    Each statistic counts as its rank within the role, from 0 to 1.  Profiles come from the export at
    ``export_dir``, or else their statistics are computed alone."""
    rows = read_profiles(spark, export_dir) if export_dir else CareerBuild(spark, base_dir, rules).statistics
    points = stored(similarity.percentile_features(rows, COMPARED), "similar_players")
    return similarity.nearest_rows(points, k).select("id", "rank", F.col("group").alias("role"), "similar_id", "distance")
