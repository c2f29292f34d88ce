"""Allow and block rules for URLs, matched through hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASH_PREFIX_HEX = 8


def url_host(url: Column) -> Column:
    """What stands after the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules (verdict, host, path) as a table."""
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with host, path, rule and verdict; one row per row of `pages`.

    A rule fits its host and all subdomains when the URL's path starts with the rule's path.
    The longest fitting rule wins, then the longer host, then `block`. A URL without a
    fitting rule has a null rule and the verdict `default`, as unlisted URLs are not filtered.
    Null URLs and URLs without `://` have an empty host and path and fit no rule. Columns of
    `pages` named host, path, rule or verdict are replaced.

    Each URL is expanded to its host suffixes, each with the path prefixes whose length some
    rule has. The expressions meet the rules on the first 32 bits of their SHA-256, and the
    full digest confirms a match.
    """
    expression = lambda host, path: F.sha2(F.concat(host, F.lit("\n"), path), 256)
    listed = (
        rules.where("host is not null and path is not null")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("digest", expression(F.col("host"), F.col("path")))
        .select(
            F.substring("digest", 1, HASH_PREFIX_HEX).alias("bucket"),
            F.col("digest").alias("rule_digest"),
            F.struct(
                (F.length("host") + F.length("path")).alias("length"),
                F.length("host").alias("host_length"),
                "verdict",
                F.concat("host", "path").alias("rule"),
            ).alias("found"),
        )
    )
    # At most one number for each length of a path, however many rules there are.
    lengths = sorted(r[0] for r in rules.where("path is not null").select(F.length("path")).distinct().collect())

    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    row = F.struct(*own) if own else F.struct(F.lit(0))
    judged = pages.select(row.alias("row"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.array_distinct(F.array(*[F.substring("path", 1, n) for n in lengths] or [F.lit("")]))
    urls = judged.select("host", "path").distinct()
    expanded = (
        urls.select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .withColumn("prefix", F.explode("prefixes"))
        .select("host", "path", expression(F.col("suffix"), F.col("prefix")).alias("digest"))
    )
    best = (
        expanded.withColumn("bucket", F.substring("digest", 1, HASH_PREFIX_HEX))
        .join(listed, "bucket")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max("found").alias("found"))
    )
    return judged.join(best, ["host", "path"], "left").select(
        *[F.col("row").getField(c).alias(c) for c in own], "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict")
    )
