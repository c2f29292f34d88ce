"""Per-player tables stored in parts by player, so that an update of some players reads only their parts.

A part is a partition folder that holds all rows of the players whose hash falls on it.
``PlayerParts`` reads the tables back and can be passed wherever the jobs take ``Tables``.
An update first looks up which parts its players fall on. Spark then lists and reads only
those folders. Within a file the rows are sorted by player, so the scan can also skip row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from dugout.sources.tables import PER_PLAYER_TABLES, Tables

PARTS = 256


def part_of(player: Column, parts: int) -> Column:
    """Number of the part that holds the player's rows."""
    return F.pmod(F.xxhash64(player), F.lit(parts)).cast("int")


def parts_path(folder: str, name: str, parts: int) -> str:
    """Where a table's parts lie. Their number is in the name, so that no reader assumes another one."""
    return f"{folder.rstrip('/')}/{name}-in-{parts}-parts.parquet"


def write_player_parts(tables: Tables, folder: str, parts: int = PARTS) -> None:
    """Write the per-player tables to ``folder``, which must not hold any yet.

    Rows are dealt to tasks by part. Adaptive execution splits a part that is far larger than
    the others, such as that of a player with a tenth of all rows, over several tasks and files.
    """
    for name in PER_PLAYER_TABLES:
        rows = getattr(tables, name).withColumn("part", part_of(F.col("playerID"), parts))
        (
            rows.hint("rebalance", "part")
            .sortWithinPartitions("part", "playerID")
            .write.partitionBy("part")
            .parquet(parts_path(folder, name, parts))
        )


class PlayerParts(Tables):
    """The tables of ``base_dir``, with the per-player ones read from the parts in ``folder``."""

    def __init__(self, spark: SparkSession, base_dir: str, folder: str, parts: int = PARTS):
        self.parts = parts
        self.stored = {name: self._stored(spark, base_dir, folder, name) for name in PER_PLAYER_TABLES}
        super().__init__(spark, base_dir, {name: rows.drop("part") for name, rows in self.stored.items()})

    def _stored(self, spark: SparkSession, base_dir: str, folder: str, name: str) -> DataFrame:
        columns = getattr(Tables(spark, base_dir), name).schema
        schema = StructType([*columns.fields]).add("part", IntegerType())
        return spark.read.schema(schema).parquet(parts_path(folder, name, self.parts))

    def holding(self, players: DataFrame) -> Tables:
        """Only the parts on which ``players`` fall. At most ``parts`` numbers come to the driver."""
        touched = players.select(part_of(F.col("playerID"), self.parts).alias("part")).distinct().collect()
        own = F.col("part").isin([r.part for r in touched])
        return Tables(self.spark, self.base_dir, {name: rows.where(own).drop("part") for name, rows in self.stored.items()})
