"""Career batting totals kept current while batting rows arrive as a stream.

The stream is a Structured Streaming aggregation by playerID.  Spark keeps the
running sums in its state store and, through the checkpoint, knows which input files
each micro-batch consumed, so a restarted query resumes where it stopped without
losing or re-adding rows.  Each micro-batch emits the new totals of the players it
touched (update mode); ``foreachBatch`` stores them as partition ``batch_id=<n>`` of
the totals table, overwriting that partition if Spark replays the batch after a
failure.  The current totals are the latest stored row of each player.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dugout.functions.numeric import div_or_null, round_scaled_half_even, sum0
from dugout.session import work_dir
from dugout.sources.files import path_exists
from dugout.sources.schemas import BATTING
from dugout.sources.tables import table_path
from dugout.streaming.arrivals import FILES_A_BATCH, arriving_rows

MEASURES = ["G", "AB", "H", "HR", "BB", "HBP", "SF", "SH"]
# Schema of the stored totals table: the running sums and the micro-batch that wrote them.
TOTALS = StructType([StructField("playerID", StringType(), True),
                     *[StructField(c, LongType(), True) for c in MEASURES],
                     StructField("batch_id", LongType(), True)])


def running_totals(batting_stream: DataFrame) -> DataFrame:
    """Streaming career sums per playerID (nulls add 0)."""
    return batting_stream.groupBy("playerID").agg(*[sum0(c).alias(c) for c in MEASURES])


def store_batch(totals_dir: str):
    """foreachBatch writer: the batch's updated totals as partition batch_id=<n>."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(totals_dir)
        )

    return write


def run_stream(spark: SparkSession, source: str, checkpoint_dir: str, totals_dir: str,
               max_files_per_trigger: int = FILES_A_BATCH) -> None:
    """Consume every file now available at ``source`` (a folder of Parquet files, or
    one Parquet file) and stop."""
    stream = arriving_rows(spark, source, BATTING, max_files_per_trigger)
    query = (
        running_totals(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(store_batch(totals_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replaced_files(spark: SparkSession, source: str, checkpoint_dir: str) -> DataFrame:
    """Names of files that the stream has read and that are now gone or rewritten.

    Their rows are in the totals, so what stands in their place would count twice or never.
    """
    log = f"{checkpoint_dir}/sources/0"
    if not path_exists(spark, log):
        return spark.createDataFrame([], "name string")
    name = lambda path: F.element_at(F.split(path, "/"), -1).alias("name")
    entry = F.col("value")
    read = spark.read.text(log).where(entry.startswith("{")).select(
        name(F.get_json_object(entry, "$.path")), F.get_json_object(entry, "$.timestamp").cast("long").alias("changed"))
    present = spark.read.format("binaryFile").load(source).select(
        name(F.col("path")), F.unix_millis("modificationTime").alias("changed"))
    return read.join(present, ["name", "changed"], "left_anti").select("name")


def current_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Latest stored totals per player with PA and BA (no rows before the first
    non-empty micro-batch)."""
    if path_exists(spark, totals_dir):
        stored = spark.read.schema(TOTALS).parquet(totals_dir)
    else:
        stored = spark.createDataFrame([], TOTALS)
    latest = stored.groupBy("playerID").agg(
        F.max_by(F.struct(*MEASURES), "batch_id").alias("_t")).select("playerID", "_t.*")
    return latest.select(
        "playerID", "G", "AB", "H", "HR",
        (F.col("AB") + F.col("BB") + F.col("HBP") + F.col("SF") + F.col("SH")).alias("PA"),
        round_scaled_half_even(div_or_null(F.col("H"), F.col("AB")), 3).alias("BA"),
    )


def latest_state(spark: SparkSession, source: str) -> tuple[str, int]:
    """The folder of a source's states and the number of the latest one. Each rewrite of the source starts a new state."""
    states, number = work_dir(spark, "streaming/career_batting/" + hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]), 1
    while path_exists(spark, f"{states}/state-{number + 1}"):
        number += 1
    return states, number


def streaming_career_batting(spark: SparkSession, base_dir: str, source: str | None = None,
                             state_dir: str | None = None, max_files_per_trigger: int = FILES_A_BATCH) -> DataFrame:
    """Stream the batting rows of ``source`` (default: the folder's batting table) into
    the totals table and return the current totals.

    The state folder defaults to one per source path under the shared work folder, so
    a rerun over the same source resumes from its checkpoint.  Sources only grow: if files
    that were read are gone or rewritten, a run without ``state_dir`` counts everything
    anew in a new state folder, from which later runs resume, and one with it raises ValueError.
    """
    src = source or table_path(base_dir, "batting")
    states, number = latest_state(spark, src)
    root = state_dir or f"{states}/state-{number}"
    if not replaced_files(spark, src, f"{root}/checkpoint").isEmpty():
        if state_dir:
            raise ValueError(f"files of {src} that are already counted were replaced; use a new state folder")
        root = f"{states}/state-{number + 1}"
    run_stream(spark, src, f"{root}/checkpoint", f"{root}/totals", max_files_per_trigger)
    return current_totals(spark, f"{root}/totals")
