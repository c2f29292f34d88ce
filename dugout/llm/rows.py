"""Keys and small settings that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def row_key(id_col: str, text_col: str) -> Column:
    """Key of a row that is never null: equal only for rows with equal id and equal text.

    Structs compare their null fields as equal, so rows without an id keep a usable key and
    two texts under one id stay apart.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"))


def without_rows(docs: DataFrame, dropped: DataFrame, key: Column, once: bool = False) -> DataFrame:
    """The rows of `docs` whose `key` is not among the keys that `dropped`, a table of one column, holds.

    With `once`, one row stays of those with equal keys.
    """
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))  # apart from the columns of `docs`, whatever their names
    left = rows.join(dropped.toDF("key").distinct(), "key", "left_anti")
    if once:
        left = left.withColumn("nth", F.row_number().over(Window.partitionBy("key").orderBy("key"))).where("nth = 1")
    return left.select("row.*")


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder, so that a lost executor costs no rerun."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder:
            raise ValueError("set spark.checkpoint.dir to a folder that every node can reach")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def shared_folder(spark: SparkSession) -> str:
    """The folder of spark.checkpoint.dir, which the driver and all executors reach."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that every node can reach")
    return folder.rstrip("/")
