"""Exact duplicates by progressive refinement: length, then a hash of the start, then the full digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.rows import row_key, without_rows

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def suspects(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of the rows whose length and start another row shares.

    Only (id, length, hash of the first characters) is shuffled. Lower-casing A-Z keeps the
    length in bytes, so that the length needs no normalised text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(
        F.col(id_col).alias("id"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(normalised(F.substring(text, 1, PREFIX_CHARS))).alias("start"),
    )
    lengths = slim.groupBy("n_bytes").agg(F.count("*").alias("n")).where("n > 1").select("n_bytes")
    same_length = slim.join(lengths, "n_bytes")
    starts = same_length.groupBy("n_bytes", "start").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return same_length.join(starts, ["n_bytes", "start"]).select("id")


def grouped_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The columns of `duplicate_groups`, and the row key of each row as `row`."""
    passed = suspects(docs, id_col, text_col).distinct().select(F.struct("id").alias("key"), F.lit(True).alias("suspect"))
    digests = docs.select(
        row_key(id_col, text_col).alias("row"),
        F.struct(F.col(id_col).alias("id")).alias("key"),
        F.sha2(F.encode(normalised(F.col(text_col)), "UTF-8"), 256).alias("text_sha256"),
    )
    rows = digests.join(passed, "key", "left").drop("key")
    groups = (
        rows.where("suspect")
        .groupBy("text_sha256")
        .agg(F.max("row").alias("keep"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    found = rows.join(groups, "text_sha256", "left").withColumn("keep", F.coalesce("keep", "row"))
    return found.select(
        "row",
        F.col("row.id").alias("id"),
        F.col("keep.id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("row") == F.col("keep")).alias("kept"),
        "text_sha256",
    )


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of
    equal texts the row with the largest id stays; a null id stays only if no other has one.
    Repeated ids with equal texts are members of one group, and each row is returned; rows that
    repeat id and text to the letter are marked alike. Other columns of `docs` are ignored. Digests are taken where the text is read, so no text is
    shuffled, and only the digests of rows that passed both cheaper levels are grouped.
    """
    return grouped_rows(docs, id_col, text_col).drop("row")


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that stay: one row per group of equal texts, with all its columns."""
    dropped = grouped_rows(docs, id_col, text_col).where("not kept").select("row")
    return without_rows(docs, dropped, row_key(id_col, text_col), once=True)
