"""Parquet files that arrive over time, as a stream of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dugout.sources.files import is_file


# Files that one micro-batch takes in at most.  Each batch has the fixed cost of its tasks and of what
# is done after it, so a batch for each file would make many small files expensive.
FILES_A_BATCH = 1000


def arriving_rows(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int = FILES_A_BATCH) -> DataFrame:
    """The rows of the files at ``source``: a folder of Parquet files, or one Parquet file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)
