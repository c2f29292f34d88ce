"""Changes of the qualified pool, reported while batting and pitching rows arrive as streams.

Spark's state store keeps each player's games and starts.  A micro-batch hands on the new sums
of the players it touched; where they give another role than the player's last event, a new event
is written.  Each batch writes a folder of its own, which counts once it is complete, so a batch
that Spark repeats after a failure neither repeats nor renumbers an event.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dugout.functions.numeric import sum0
from dugout.operators.cohorts import pitcher_role
from dugout.sources.files import complete_folders
from dugout.sources.schemas import BATTING, PITCHING
from dugout.streaming.arrivals import arriving_rows

EVENTS = StructType([StructField("playerID", StringType(), True), StructField("event_no", LongType(), True),
                     StructField("previous_role", StringType(), True), StructField("role", StringType(), True)])


def written_events(spark: SparkSession, events_dir: str) -> DataFrame:
    """All events of complete batches."""
    folders = complete_folders(spark, events_dir, "batch-")
    return spark.read.schema(EVENTS).parquet(*folders) if folders else spark.createDataFrame([], EVENTS)


def new_events(totals: DataFrame, events: DataFrame, min_games: int = 500, **rule) -> DataFrame:
    """The events of the players in ``totals`` (playerID, G_bat, G_pit, GS_pit) whose role is no longer
    that of their last event.

    The events are compressed so well that Spark would broadcast millions of them, hence the hint."""
    role = F.coalesce(pitcher_role(F.col("G_pit"), F.col("GS_pit"), **rule), F.when(F.col("G_bat") >= min_games, F.lit("position")))
    latest = events.groupBy("playerID").agg(F.max(F.struct("event_no", "role")).alias("last"))
    judged = totals.select("playerID", role.alias("role")).join(latest.hint("merge"), "playerID", "left")
    return judged.where(~F.col("role").eqNullSafe(F.col("last.role"))).select(
        "playerID", (F.coalesce("last.event_no", F.lit(0)) + 1).alias("event_no"), F.col("last.role").alias("previous_role"), "role")


def report_batch(events_dir: str, **rule):
    """foreachBatch function that writes a batch's new events, unless an earlier attempt has finished."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"batch-{batch_id:09d}-"
        if not complete_folders(spark, events_dir, name):
            events = new_events(batch, written_events(spark, events_dir), **rule)
            (events.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
             .parquet(f"{events_dir.rstrip('/')}/{name}{uuid.uuid4().hex}"))

    return write


def qualification_changes(spark: SparkSession, batting: str, pitching: str, state_dir: str,
                          max_files_per_trigger: int = 1, **rule) -> DataFrame:
    """(playerID, event_no, previous_role, role): each time a player entered or left the pool or changed role.

    Consumes the files now available at ``batting`` and ``pitching`` (folders of Parquet files, or one
    file) and returns all events so far.  A later call with the same ``state_dir`` goes on with the files
    that arrived since.  A row counts when it arrives, whatever its season."""
    games = arriving_rows(spark, batting, BATTING, max_files_per_trigger).select("playerID", F.col("G").alias("G_bat"))
    starts = arriving_rows(spark, pitching, PITCHING, max_files_per_trigger).select("playerID", F.col("G").alias("G_pit"), F.col("GS").alias("GS_pit"))
    rows = games.unionByName(starts, allowMissingColumns=True)
    totals = rows.groupBy("playerID").agg(*[sum0(c).alias(c) for c in ("G_bat", "G_pit", "GS_pit")])
    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(report_batch(f"{state_dir}/events", **rule))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return written_events(spark, f"{state_dir}/events")
