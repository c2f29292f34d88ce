"""Readers for the input tables of a folder, with declared schemas.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.  Columns
are bound by name against the declared schema in ``schemas``; the column pruning and
filter pushdown of the Parquet scan are left to Catalyst, so a job that needs two
columns reads two columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.text import null_tokens_to_null
from dugout.sources import schemas

# Tables whose rows belong to one player each.
PER_PLAYER_TABLES = ["people", "batting", "pitching", "fielding", "awards_players", "allstar_full",
                     "hall_of_fame"]

# Text columns of people in which null tokens are turned into nulls.
PEOPLE_TEXT = ["nameFirst", "nameLast", "birthCountry", "birthCity", "birthState", "bats", "throws"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, columns selected by name."""
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    return df.select(*[F.col(f.name) for f in schema.fields])


def clean_people(raw: DataFrame) -> DataFrame:
    """People rows with null tokens in the text columns turned into nulls; one row per
    input row, repeated rows kept."""
    return raw.select(
        "playerID",
        *[null_tokens_to_null(c).alias(c) for c in ["nameFirst", "nameLast"]],
        "birthYear",
        *[null_tokens_to_null(c).alias(c) for c in ["birthCountry", "birthCity", "birthState",
                                                    "bats", "throws"]],
        "line_no",
    )


def read_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """The people table as the profile jobs see it: declared schema, null tokens cleaned."""
    return clean_people(read_table(spark, base_dir, "people"))


class Tables:
    """Lazily opened input tables of one folder.

    Each property returns the same DataFrame object on every access, so a plan that
    uses a table several times shares one scan node and Spark can reuse exchanges
    built on it.  ``overrides`` replaces tables by DataFrames with the same columns
    (people already cleaned), for example a filtered subset of the facts.
    """

    def __init__(self, spark: SparkSession, base_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.overrides = dict(overrides or {})

    def _read(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.base_dir, name)

    def holding(self, players: DataFrame) -> Tables:
        """Tables that hold all rows of ``players`` and maybe others; here simply all rows.
        Stores that can leave out other players' rows unread do so."""
        return self

    def for_players(self, player_ids: list[str]) -> Tables:
        """The same tables with only the listed players' rows; the filter reaches the scans.
        The value tables stay whole, because players are linked to them by several keys."""
        own = {name: getattr(self, name).where(F.col("playerID").isin(player_ids)) for name in PER_PLAYER_TABLES}
        return Tables(self.spark, self.base_dir, {**self.overrides, **own})

    @cached_property
    def people(self) -> DataFrame:
        if "people" in self.overrides:
            return self.overrides["people"]
        return clean_people(read_table(self.spark, self.base_dir, "people"))

    @cached_property
    def batting(self) -> DataFrame:
        return self._read("batting")

    @cached_property
    def pitching(self) -> DataFrame:
        return self._read("pitching")

    @cached_property
    def fielding(self) -> DataFrame:
        return self._read("fielding")

    @cached_property
    def war_bat(self) -> DataFrame:
        return self._read("war_bat")

    @cached_property
    def war_pit(self) -> DataFrame:
        return self._read("war_pit")

    @cached_property
    def teams(self) -> DataFrame:
        return self._read("teams")

    @cached_property
    def awards_players(self) -> DataFrame:
        return self._read("awards_players")

    @cached_property
    def allstar_full(self) -> DataFrame:
        return self._read("allstar_full")

    @cached_property
    def hall_of_fame(self) -> DataFrame:
        return self._read("hall_of_fame")

    @cached_property
    def debuts(self) -> DataFrame:
        return self._read("debuts")

    @cached_property
    def country_codes(self) -> DataFrame:
        return self._read("country_codes")

    @cached_property
    def flagged_teams(self) -> DataFrame:
        return self._read("flagged_teams")
