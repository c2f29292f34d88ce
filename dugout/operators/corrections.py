"""Caller-supplied corrections and the audit of which ones found their player."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from dugout.session import is_bounded, list_frame, small_side


def pairs_frame(spark: SparkSession, pairs, key: str, value: str, value_type: DataType) -> DataFrame:
    """A (key, value, list_index) DataFrame from a list of pairs, keeping list order."""
    rows = [(k, v, i) for i, (k, v) in enumerate(pairs)]
    return list_frame(spark, rows, f"{key} string, {value} {value_type.simpleString()}, list_index int")


def latest_per_key(corrections: DataFrame, key: str, value: str) -> DataFrame:
    """One correction per key; a later list entry wins, as in a dictionary."""
    return corrections.groupBy(key).agg(F.max_by(value, "list_index").alias(value))


def apply_overrides(table: DataFrame, corrections: DataFrame, key: str, column: str) -> DataFrame:
    """Replace ``column`` for listed keys, even where a value exists; adds ``corrected``.

    Keys not in ``table`` add no rows.  corrections has (key, column, list_index).
    """
    fixes = latest_per_key(corrections, key, column).select(
        F.col(key).alias("_ck"), F.col(column).alias("_cv"))
    side = small_side(fixes)
    j = table.join(side, table[key] == side["_ck"], "left")
    corrected = F.col("_ck").isNotNull()
    return j.withColumns({
        column: F.when(corrected, F.col("_cv")).otherwise(F.col(column)),
        "corrected": corrected,
    }).drop("_ck", "_cv")


def correction_audit(lists: dict[str, DataFrame], pool: DataFrame) -> DataFrame:
    """(target, key, applied) per list entry; applied = the key is a pool player.

    lists maps a target name to a DataFrame with a playerID column.  The entries are
    few, so they are broadcast to find their players in the pool; unknown keys stay.
    """
    entries = None
    for target, df in lists.items():
        part = df.select(F.lit(target).alias("target"), F.col("playerID").alias("key")).distinct()
        entries = part if entries is None else entries.unionByName(part)
    keys = entries.select(F.col("key").alias("playerID")).distinct()
    found = pool.select("playerID").join(F.broadcast(keys) if is_bounded(keys) else keys,
                                         "playerID", "left_semi")
    found = found.select(F.col("playerID").alias("_found"))
    j = entries.join(found, entries["key"] == found["_found"], "left")
    return j.select("target", "key", F.col("_found").isNotNull().alias("applied"))
