"""Stored career profiles kept current while season rows arrive as a stream.

The stream carries season rows of the three fact tables under one schema, tagged by
``fact`` (batting, pitching or fielding; columns of the other tables are null).  The
profile table is the merge-on-read table of ``dugout.plans.upsert``: version 0 is
built from the inputs as they stood when the stream started, and micro-batch n
writes version n + 1.

Each micro-batch first stores its rows as partition ``batch_id=<n>`` of the arrived
rows table, then brings the profiles of the players it touched up to date from the
base facts plus every row arrived so far; untouched profiles are not rewritten.
Both writes replace their partition, so when Spark replays a batch after a failure
the replay overwrites what the failed attempt left.  The checkpoint records which
files each batch consumed, so a restarted query resumes where it stopped without
losing or re-adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dugout.plans.build import CareerBuild, Rules
from dugout.plans.upsert import create_profile_table, current_profiles, upsert_profiles
from dugout.sources.files import path_exists
from dugout.sources.schemas import BATTING, FIELDING, PITCHING
from dugout.sources.tables import Tables
from dugout.streaming.arrivals import FILES_A_BATCH

FACT_SCHEMAS = {"batting": BATTING, "pitching": PITCHING, "fielding": FIELDING}


def _season_row_schema() -> StructType:
    fields = [StructField("fact", StringType(), True)]
    seen = {"fact"}
    for schema in FACT_SCHEMAS.values():
        for f in schema.fields:
            if f.name not in seen:
                fields.append(f)
                seen.add(f.name)
    return StructType(fields)


# Schema of the stream: the fact tag, then every column of batting, pitching and
# fielding once (a name shared by several tables has the same type in each).
SEASON_ROWS = _season_row_schema()
# Schema of the arrived rows table: the stream's rows and the micro-batch that stored them.
ARRIVED_ROWS = StructType([*SEASON_ROWS.fields, StructField("batch_id", LongType(), True)])


def as_season_rows(fact: str, rows: DataFrame) -> DataFrame:
    """Rows of one fact table in the stream's schema."""
    cols = []
    for f in SEASON_ROWS.fields:
        if f.name == "fact":
            cols.append(F.lit(fact).alias("fact"))
        elif f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def with_arrivals(spark: SparkSession, base: Tables, arrived: DataFrame) -> Tables:
    """The inputs of ``base`` with the arrived season rows added to each fact table."""
    facts = {}
    for name, schema in FACT_SCHEMAS.items():
        cols = [f.name for f in schema.fields]
        facts[name] = getattr(base, name).unionByName(arrived.where(F.col("fact") == name).select(*cols))
    return Tables(spark, base.base_dir, {**base.overrides, **facts})


def refresh_batch(base: Tables, arrived_dir: str, table_dir: str, rules: Rules | None = None):
    """foreachBatch function: store the batch's rows, then update the touched profiles."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(arrived_dir)
        )
        if not path_exists(spark, arrived_dir):
            return  # only empty batches so far: nothing arrived, nothing to update
        stored = spark.read.schema(ARRIVED_ROWS).parquet(arrived_dir)
        arrived = stored.where(F.col("batch_id") <= batch_id)
        touched = stored.where(F.col("batch_id") == batch_id).select("playerID").distinct()
        upsert_profiles(spark, table_dir, with_arrivals(spark, base.holding(touched), arrived), touched, rules,
                        version=batch_id + 1)

    return apply


def refresh_profiles(spark: SparkSession, base: Tables, source_dir: str, state_dir: str,
                     rules: Rules | None = None, max_files_per_trigger: int = FILES_A_BATCH) -> DataFrame:
    """Consume every season-row file now available in ``source_dir`` into the profile
    table under ``state_dir`` and return the current profiles (with their owner).

    ``base`` holds the inputs as they stood before the first arrival (as ``PlayerParts``,
    a micro-batch reads only the parts of the players it touches); the profile
    table is built from it once, the first time ``state_dir`` is used.  Rerunning with
    the same ``state_dir`` picks up only files that arrived since the last run.
    """
    table_dir = f"{state_dir}/profiles"
    if not path_exists(spark, f"{table_dir}/version=0"):
        create_profile_table(CareerBuild(spark, base.base_dir, rules, tables=base), table_dir)
    stream = (
        spark.readStream.schema(SEASON_ROWS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(refresh_batch(base, f"{state_dir}/arrived", table_dir, rules))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_profiles(spark, table_dir)
