"""CSV and JSON-lines sources and sinks.

* ``read_csv_table`` loads a headered CSV file with a declared schema.  Every field
  is read as text and bound by header name (a schema given to the CSV reader binds by
  position, which silently shifts columns when a file has more or reordered columns),
  null tokens become nulls, and numbers are cast through a fractional type so that
  values such as ``123.0`` load as integers.
* ``write_json_lines`` writes a DataFrame as JSON lines with explicit nulls, each time to
  a new numbered folder inside the given one.  Nothing older is deleted: a failed write
  leaves the previous output in place, and results read from it stay valid.
* ``read_json_lines`` reads the newest complete output back with a declared schema.
* ``current_run`` names the folder that readers use; older ones may be removed by hand.
* ``path_exists`` and ``is_file`` ask the path's own file system (local, HDFS or an
  object store, through Hadoop), not the machine running the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from dugout.functions.text import NULL_TOKENS, null_tokens_to_null


def _typed(name: str, kind) -> Column:
    text = null_tokens_to_null(F.col(f"`{name}`"))
    if isinstance(kind, StringType):
        return text.alias(name)
    if isinstance(kind, LongType):
        return text.try_cast("double").try_cast("long").alias(name)
    if isinstance(kind, DoubleType):
        return text.try_cast("double").alias(name)
    if isinstance(kind, BooleanType):
        return text.try_cast("boolean").alias(name)
    return text.try_cast(kind).alias(name)


def read_csv_table(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Load a headered CSV (comma separated, UTF-8, BOM and CRLF accepted) with a
    declared schema, selecting the schema's columns by header name.  A quote inside a
    quoted value is written twice.  ``multi_line`` accepts line breaks inside quoted
    values, at the cost that a file can no longer be split between tasks."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("nullValue", None)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(path)
    )
    # A UTF-8 byte order mark can survive in the first header name.
    for c in raw.columns:
        if c.startswith("\ufeff"):
            raw = raw.withColumnRenamed(c, c.lstrip("\ufeff"))
    return raw.select(*[_typed(f.name, f.dataType) for f in schema.fields])


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write JSON lines with explicit nulls as the newest run under ``path``.

    Spark marks the run's folder as complete after all of its files are in place, and
    readers only follow complete runs."""
    runs = _runs(df.sparkSession, path)
    number = int(runs[0].split("-")[1]) + 1 if runs else 1
    (
        df.write.option("ignoreNullFields", False)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .json(f"{path.rstrip('/')}/run-{number:09d}-{uuid.uuid4().hex}")
    )


def _runs(spark: SparkSession, path: str, start: str = "run-") -> list[str]:
    """Names of the run folders under ``path``, newest first, complete or not."""
    hpath, fs = _hadoop_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted((n for n in names if n.startswith(start)), reverse=True)


def complete_folders(spark: SparkSession, path: str, start: str) -> list[str]:
    """The folders under ``path`` whose names begin with ``start`` and whose write has finished, newest first."""
    folders = [f"{path.rstrip('/')}/{name}" for name in _runs(spark, path, start)]
    return [folder for folder in folders if path_exists(spark, f"{folder}/_SUCCESS")]


def current_run(spark: SparkSession, path: str) -> str:
    """The newest complete run under ``path``; ``path`` itself when it holds plain files.

    Raises FileNotFoundError when runs were started there and none has finished."""
    runs = _runs(spark, path)
    for name in runs:
        run = f"{path.rstrip('/')}/{name}"
        if path_exists(spark, f"{run}/_SUCCESS"):
            return run
    if runs:
        raise FileNotFoundError(f"{path} holds no complete output, only that of {len(runs)} runs that did not finish")
    return path


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a file rather than a folder."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current JSON lines of write_json_lines, or plain files, with a declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(current_run(spark, path))


__all__ = ["NULL_TOKENS", "complete_folders", "current_run", "is_file", "path_exists", "read_csv_table", "read_json_lines", "write_json_lines"]
