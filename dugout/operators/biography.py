"""Biography: one people row per player, display names, handedness, country codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.text import full_name, handedness
from dugout.session import join_small

PEOPLE_FIELDS = ["nameFirst", "nameLast", "birthYear", "birthCountry", "birthCity", "birthState",
                 "bats", "throws"]


def first_people_rows(people: DataFrame) -> DataFrame:
    """One row per playerID: its people row with the smallest line_no.

    An aggregate (min_by) rather than a window, so the rows of one player are combined
    map-side and no sort is needed.  Rows sharing a line_no are copies, so the choice
    among them does not matter.
    """
    first = people.groupBy("playerID").agg(
        F.min_by(F.struct(*PEOPLE_FIELDS, "line_no"), "line_no").alias("_row"))
    return first.select("playerID", "_row.*")


def player_full_names(first_rows: DataFrame) -> DataFrame:
    return first_rows.select("playerID", full_name("nameFirst", "nameLast").alias("fullName"))


def handedness_codes(first_rows: DataFrame) -> DataFrame:
    return first_rows.select("playerID", handedness("bats", "throws").alias("handedness"))


def country_code(values: DataFrame, column: str, codes: DataFrame, out: str = "code") -> DataFrame:
    """Attach a three-letter code to a birth-country column.

    Null or empty gives null; then the exact spelling in ``codes`` (country, code);
    otherwise the first three characters, upper-cased.  The lookup comes first, so a
    spelling missing from the table is truncated even if its truncation is listed.
    The code table is broadcast after a check of its size.
    """
    lookup = codes.select(F.col("country").alias("_country"), F.col("code").alias("_code"))
    joined = join_small(values, lookup, values[column] == lookup["_country"], "left")
    value = F.col(column)
    code = (
        F.when(value.isNull() | (value == ""), F.lit(None).cast("string"))
        .when(F.col("_country").isNotNull(), F.col("_code"))
        .otherwise(F.upper(F.substring(value, 1, 3)))
    )
    return joined.withColumn(out, code).drop("_country", "_code")


def birth_country_codes(people: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per distinct birthCountry spelling (null included) with its code."""
    spellings = people.select("birthCountry").distinct()
    return country_code(spellings, "birthCountry", codes).select("birthCountry", "code")


def player_biography(first_rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Name, birth data, handedness and country code per player."""
    bio = first_rows.select(
        "playerID",
        full_name("nameFirst", "nameLast").alias("name"),
        "birthYear", "birthCountry", "birthCity", "birthState",
        handedness("bats", "throws").alias("handedness"),
    )
    coded = country_code(bio, "birthCountry", codes, out="_cc")
    return coded.select("playerID", "name", "birthYear", F.col("_cc").alias("birthCountry"),
                        "birthCity", "birthState", "handedness")
