"""Session-level helpers: the shared work folder and checked-size broadcasts."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for tables a job writes, under the cluster's shared checkpoint folder.

    The location comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory); a job never falls back to a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it names the shared folder for job output")
    return f"{base.rstrip('/')}/dugout/{name}"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A work folder that no other run has, so that results already returned stay readable."""
    return work_dir(spark, f"{name}/{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written to a work folder of its own and read again, so that later steps do not repeat
    its plan and a lost executor costs no rerun."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint directory at spark.checkpoint.dir when needed."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark, "checkpoints"))


# Largest side broadcast on purpose: the dimension and rule tables are a few kilobytes.
BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Size of df as the optimizer estimates it from file and relation statistics
    (no job is run).  For a Parquet scan it is derived from the files' sizes.  A frame
    made from a Python list carries no statistics and estimates as unknown (the largest
    long), so it never passes the check."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


# Allowance for decompression.  A scan's estimate is its compressed file size, and
# dictionary- and run-length-encoded Parquet columns, text above all, can decode to
# several times that in memory.  The estimate is multiplied by this factor before it is
# compared, so a side passes only if even a tenfold expansion stays under the limit.
DECOMPRESSION_ALLOWANCE = 10


def list_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A caller's list as a DataFrame.  It is handed over as an Arrow table, so its size is known and a
    short list can be broadcast; a frame made from the list itself would shuffle whatever it is joined to."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows)) or [()] * len(fields)
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields))


def is_bounded(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when the estimated size of df, allowing for decompression, is at most
    max_bytes."""
    return estimated_bytes(df) * DECOMPRESSION_ALLOWANCE <= max_bytes


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """df marked for broadcast when its size is checked to be small; otherwise df
    unchanged, and the planner picks a shuffle join."""
    return F.broadcast(df) if is_bounded(df, max_bytes) else df


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join with a broadcast of ``small`` behind a size check."""
    return big.join(small_side(small, max_bytes), on, how)
