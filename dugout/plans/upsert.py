"""Profile table maintained by key as new season rows arrive.

The stored table is merge-on-read: partition ``version=<n>`` holds the rows written
by the n-th update, with a ``deleted`` marker, and the current table is the latest
version of each id with deleted rows dropped.  An update recomputes only the players
touched by the new fact rows: every input that is per player (facts, people,
honours) is first restricted to those players with a semi join, while the value
tables stay whole because linkage candidates come from all foreign IDs.  It then
writes one new version holding the recomputed rows, plus deletion markers for rows
of touched players that no longer exist (a player who stops qualifying, or a
two-way copy that is no longer made).  Untouched rows are never rewritten.  A
version is written with dynamic partition overwrite, so retrying a failed update
replaces its partial version instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from dugout.plans.build import CareerBuild, Rules
from dugout.session import small_side, stored
from dugout.sources.schemas import PROFILE, PROFILE_COLUMNS
from dugout.sources.tables import PER_PLAYER_TABLES, Tables

# Schema of the stored table: a profile, the pool player it belongs to, the deletion
# marker and the version (partition) that wrote it.
STORED = StructType([*PROFILE.fields, StructField("owner", StringType(), True),
                     StructField("deleted", BooleanType(), True), StructField("version", LongType(), True)])


def _write_version(rows: DataFrame, table_dir: str, version: int) -> None:
    (
        rows.withColumn("version", F.lit(version).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(table_dir)
    )


def stored_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(table_dir)


def current_profiles(spark: SparkSession, table_dir: str, below: int | None = None,
                     owners: DataFrame | None = None, columns: list[str] | None = None) -> DataFrame:
    """Latest live row per id, with its owner; only versions below ``below`` if given.

    owners: (owner) of the players whose rows are wanted; columns: the fields wanted beside the id.
    What is not wanted is left out before the versions of an id are brought together."""
    versions = stored_versions(spark, table_dir)
    if below is not None:
        versions = versions.where(F.col("version") < below)
    if owners is not None:
        versions = versions.join(owners, "owner", "left_semi")
    payload = [c for c in versions.columns if c not in ("id", "version")] if columns is None else [*columns, "deleted"]
    latest = versions.groupBy("id").agg(F.max_by(F.struct(*payload), "version").alias("_r"))
    return latest.select("id", "_r.*").where(~F.col("deleted")).drop("deleted")


def _owned_profiles(build: CareerBuild) -> DataFrame:
    """The build's profiles with their owners.  The pool's careers and rows are written to work folders first,
    since linkage, profiles, two-way copies and the search for deleted rows all start from them."""
    build.store_pool_careers()
    build.pool_rows = stored(build.pool_rows, "pool_rows")
    return build.owned_profiles


def create_profile_table(build: CareerBuild, table_dir: str) -> None:
    """Write the build's profiles as version 0 of a new table.  ``build.candidates`` then holds the stored
    match candidates, which updates can take over."""
    build.store_candidates()
    _write_version(_owned_profiles(build).withColumn("deleted", F.lit(False)), table_dir, 0)


def compact_profile_table(spark: SparkSession, table_dir: str, new_dir: str) -> None:
    """Write the current profiles as the only version of a new table at ``new_dir``.

    It keeps the number of the latest version, so updates go on with the next one. The old
    table stays as it is for those who still read it.
    """
    live = current_profiles(spark, table_dir).withColumn("deleted", F.lit(False))
    _write_version(live, new_dir, latest_version(spark, table_dir))


def latest_version(spark: SparkSession, table_dir: str) -> int:
    """The highest stored version; 0 when no version holds rows (an empty first build)."""
    latest = stored_versions(spark, table_dir).agg(F.max("version")).first()[0]
    return 0 if latest is None else latest


def touched_players(new_rows: list[DataFrame]) -> DataFrame:
    """Distinct playerIDs of newly arrived fact rows."""
    ids = None
    for df in new_rows:
        part = df.select("playerID")
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def restricted_to(full: Tables, touched: DataFrame) -> Tables:
    """``full`` with only the touched players' rows in the per-player tables."""
    return _holding_only(full, stored(touched.select("playerID").distinct(), "touched_players"))


def _holding_only(full: Tables, players: DataFrame) -> Tables:
    near, few = full.holding(players), small_side(players)
    own = {name: getattr(near, name).join(few, "playerID", "left_semi") for name in PER_PLAYER_TABLES}
    return Tables(full.spark, full.base_dir, {**near.overrides, **own})


def upsert_profiles(spark: SparkSession, table_dir: str, full: Tables, touched: DataFrame,
                    rules: Rules | None = None, version: int | None = None,
                    candidates: DataFrame | None = None) -> None:
    """Bring the stored table to the profiles of ``full`` for the touched players.

    full: the complete inputs after the new rows arrived; touched: (playerID) of the
    players with new rows; version: the version to write (default: one past the
    latest).  Writing a given version again replaces it, which makes an update that
    is retried under the same version idempotent.  candidates: the match candidates of a
    build over the same value tables; without them they are derived from those tables again.

    If ``full`` is a ``PlayerParts``, only the parts of the touched players are read. While
    the touched IDs are few enough to broadcast, the facts are not shuffled before they are summed.
    """
    players = stored(touched.select("playerID").distinct(), "touched_players")
    restricted = _holding_only(full, players)
    if version is None:
        version = latest_version(spark, table_dir) + 1
    # Spark compares the partitionings of a union's sides, which fails when adaptive execution has
    # coalesced the two sides of a join below it differently, as it does for a few players.
    setting = "spark.sql.unionOutputPartitioning"
    usual = spark.conf.get(setting, "true")
    spark.conf.set(setting, "false")
    try:
        build = CareerBuild(spark, full.base_dir, rules, tables=restricted)
        if candidates is None:
            build.store_candidates()
        else:
            build.candidates = candidates
        fresh = _owned_profiles(build)
        # A retry must see the rows that its first try deleted, so its own version is left out.
        owners = small_side(players.select(F.col("playerID").alias("owner")))
        before = current_profiles(spark, table_dir, below=version, owners=owners)
        gone = before.join(fresh.select("id"), "id", "left_anti").select(
            *[F.col(c) for c in PROFILE_COLUMNS], "owner")
        rows = fresh.withColumn("deleted", F.lit(False)).unionByName(gone.withColumn("deleted", F.lit(True)))
        _write_version(rows, table_dir, version)
    finally:
        spark.conf.set(setting, usual)
