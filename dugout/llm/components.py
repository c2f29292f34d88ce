"""Connected components of a table of links, by spreading least labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.rows import checkpointed


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of `links` (a, b): the label is the least node it is linked to at any distance.

    First every node goes to its least neighbour, which leaves few links of groups that are
    linked many times over. Labels then spread over what is left.
    """
    links = checkpointed(links.select("a", "b").where("a != b"))
    both = links.union(links.select("b", "a"))
    nearest = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("label")))
    side = lambda own: nearest.select(F.col("node").alias(own), F.col("label").alias(f"to_{own}"))
    left = links.join(side("a"), "a").join(side("b"), "b").where("to_a != to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
    far = spread_labels(left.distinct()).select(F.col("node").alias("label"), F.col("label").alias("far"))
    return nearest.join(far, "label", "left").select("node", F.coalesce("far", "label").alias("label"))


def spread_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of `links` (a, b): the label is the least node it is linked to at any distance.

    Each step takes the least label among a node's neighbours and then the label of that
    label, so chains shorten by half. Every step is written to the checkpoint folder, and only
    the number of changes comes to the driver.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("label")))
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        spread = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("far"))
        step = checkpointed(spread.join(jump, "label", "left").select("node", "old", F.coalesce("far", "label").alias("label")))
        labels = step.select("node", "label")
        if step.where("old != label").isEmpty():
            return labels
