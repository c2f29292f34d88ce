"""Ordering operators: a distributed global rank, top-k and a seeded sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_rank(df: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """1-based rank of every row in ``order`` without moving all rows to one task.

    Rows are range-partitioned and sorted within partitions; the per-partition row
    number comes from monotonically_increasing_id and each partition's offset from a
    count per partition (one small row per partition, broadcast back).  The sorted
    table is checkpointed to the shared checkpoint folder so both uses see the same
    partitioning.  Ties in ``order`` should be broken by a unique column.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = sorted_df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    j = numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part", "left")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return j.withColumn(rank_col, F.coalesce(F.col("_off"), F.lit(0)) + local + 1).drop("_mid", "_part", "_off")


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank (a bounded top-k: each task
    keeps k rows, the final merge sees at most k rows per task)."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def seeded_sample(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """min(n, rows) distinct rows chosen by a seeded hash of ``key``: the same seed and
    input give the same rows, and any n rows are equally likely over seeds."""
    score = F.xxhash64(F.lit(seed), F.col(key))
    return df.orderBy(score, F.col(key)).limit(n)
