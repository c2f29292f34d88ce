"""A folder of CSV files as the input tables of the profile jobs.

Every file has a header line, and columns are found by name.  An empty field is null and a
quoted empty one an empty text; quotes inside text are doubled, and text may hold line
breaks.  A table may be one file or a folder of part files.  Because of the line breaks a
file is read by one task, so large tables should come in many part files.  Tables whose
rows have an order (``line_no``) take it from the file: part files count by name.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from dugout.sources import schemas
from dugout.sources.tables import Tables, clean_people

FILES = {
    "people": "People.csv", "batting": "Batting.csv", "pitching": "Pitching.csv", "fielding": "Fielding.csv",
    "war_bat": "war_bat.csv", "war_pit": "war_pit.csv", "teams": "Teams.csv", "awards_players": "AwardsPlayers.csv",
    "allstar_full": "AllstarFull.csv", "hall_of_fame": "HallOfFame.csv",
}
# Column names of the tables whose CSV header differs.
HEADERS = {"batting": {"doubles": "2B", "triples": "3B"}}
# What the CSV reader puts in place of an empty field.  It differs from every text, so that
# a quoted empty field stays an empty text.
_NO_VALUE = "\x01no value\x01"
_ROW_BITS = 33  # of monotonically_increasing_id, for the row within its partition


def _typed(header: str, kind) -> Column:
    text = F.col(f"`{header}`")
    if isinstance(kind, LongType):  # also numbers such as 88.0
        return F.coalesce(text.try_cast("long"), text.try_cast("double").try_cast("long"))
    return text.try_cast(kind)


def _with_file_order(raw: DataFrame) -> DataFrame:
    """``raw`` with line_no ascending in file order.  A file is never split, so rows of one
    file are numbered in their order within one partition."""
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    names = sorted(unquote(path.rsplit("/", 1)[-1]) for path in raw.inputFiles())
    rows = raw.select("*", F.col("_metadata.file_name").alias("_file"), row.alias("_row"))
    if len(names) < 2:
        return rows.withColumn("line_no", F.col("_row"))
    order = raw.sparkSession.createDataFrame(list(enumerate(names)), "_nth long, _file string")
    return rows.join(F.broadcast(order), "_file").withColumn("line_no", F.shiftleft("_nth", _ROW_BITS) + F.col("_row"))


def read_csv_rows(spark: SparkSession, path: str, schema: StructType, headers: dict[str, str] | None = None) -> DataFrame:
    """The columns of ``schema`` from a CSV file or folder, text unchanged."""
    headers = headers or {}
    raw = spark.read.options(header=True, escape='"', multiLine=True, nullValue=_NO_VALUE, encoding="UTF-8").csv(path)
    if "line_no" in schema.fieldNames():
        raw = _with_file_order(raw.drop("line_no"))
    return raw.select(*[_typed(headers.get(f.name, f.name), f.dataType).alias(f.name) for f in schema.fields])


def csv_tables(spark: SparkSession, csv_dir: str, base_dir: str) -> Tables:
    """The tables of ``csv_dir``; the country codes and flagged teams come from ``base_dir``."""
    read = {
        name: read_csv_rows(spark, f"{csv_dir.rstrip('/')}/{file}", schemas.TABLES[name], HEADERS.get(name))
        for name, file in FILES.items()
    }
    return Tables(spark, base_dir, {**read, "people": clean_people(read["people"])})
