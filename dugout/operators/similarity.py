"""Percentile features and the nearest rows by them, without comparing all pairs."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that are compared with each other in one leaf of a tree, and the trees that each row stands in.
LEAF_ROWS = 1000
TREES = 12
# Rows whose features place the splits of the trees; they come to the driver.
SAMPLE_ROWS = 100_000

FOUND = "id string, similar_id string, distance double"


def percentile_features(rows: DataFrame, features: dict[str, list[str]], group: str = "role", id_col: str = "id") -> DataFrame:
    """(id, group, vector): for each feature the share of the group's known values that are smaller, 0.5 if null.

    ``features`` names the feature columns of each value of ``group``; rows of other groups are
    left out.  Equal values are counted before they are ranked, so a running sum passes over the
    different values of a feature, not over the rows.
    """
    column, entry = F.col(group), lambda i, c: F.struct(F.lit(i).alias("feature"), F.col(c).cast("double").alias("value"))
    entries = F.coalesce(*[F.when(column == g, F.array(*[entry(i, c) for i, c in enumerate(names)])) for g, names in features.items()])
    values = rows.select(F.col(id_col).alias("id"), column.alias("role"), F.explode(entries).alias("f")).select("id", "role", "f.*")
    counts = values.where(F.col("value").isNotNull()).groupBy("role", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("role", "feature")
    smaller = F.sum("n").over(own.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    shares = counts.select("role", "feature", "value", (smaller / F.sum("n").over(own)).alias("share"))
    ranked = values.join(shares, ["role", "feature", "value"], "left")
    place = F.struct("feature", F.coalesce("share", F.lit(0.5)).alias("share"))
    return ranked.groupBy("id", "role").agg(F.sort_array(F.collect_list(place)).alias("places")).select(
        "id", F.col("role").alias("group"), F.col("places.share").alias("vector"))


def split_planes(sample: np.ndarray, depth: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Directions and thresholds of a binary tree of planes, each halving the sample rows that reach it."""
    planes = np.zeros((2**depth - 1, sample.shape[1])), np.zeros(2**depth - 1)
    node = np.zeros(len(sample), np.int64)
    for place in range(2**depth - 1):
        own = sample[node == place]
        if len(own) >= 2:
            a, b = own[random.choice(len(own), 2, replace=False)]
            planes[0][place] = a - b
            planes[1][place] = np.median(own @ (a - b))
        node = np.where(node == place, 2 * place + 1 + (sample @ planes[0][place] > planes[1][place]), node)
    return planes


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    values = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def leaf_numbers(vectors: np.ndarray, planes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The leaf that each vector falls into."""
    directions, thresholds = planes
    node = np.zeros(len(vectors), np.int64)
    for _ in range(int(np.log2(len(thresholds) + 1))):
        node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, directions[node]) > thresholds[node])
    return node


def planted(batches, forests: dict[str, list[tuple[np.ndarray, np.ndarray]]]):
    """(id, group, vector) to one row for each tree of the group: (id, group, vector, tree, leaf)."""
    for batch in batches:
        groups = np.array(batch["group"].to_pylist(), object)
        for group in set(groups):
            rows = batch.filter(pa.array(groups == group))
            vectors = matrix(rows["vector"])
            for tree, planes in enumerate(forests[group]):
                numbers = [pa.array(np.full(len(vectors), tree, np.int32)), pa.array(leaf_numbers(vectors, planes))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *numbers], [*rows.schema.names, "tree", "leaf"])


def nearest_in_leaf(rows: pa.Table, k: int) -> pa.Table:
    """The k nearest other rows of each row, by distance and then by id.

    A matrix product gives all squared distances up to rounding.  Only the pairs that may be among
    the k nearest by them are measured exactly and sorted."""
    rows = rows.sort_by("id")
    ids, vectors = rows["id"], matrix(rows["vector"])
    squares, k = (vectors**2).sum(axis=1), min(k, len(vectors) - 1)
    rounding = 1e-9 * (1 + squares.max())
    found = []
    for first in range(0, len(vectors), 128):
        part = vectors[first : first + 128]
        rough = squares[first : first + 128, None] + squares - 2 * (part @ vectors.T)
        own = np.arange(len(part))
        rough[own, first + own] = np.inf
        farthest = np.partition(rough, max(k - 1, 0), axis=1)[:, [max(k - 1, 0)]]
        row, near = np.nonzero(rough <= farthest + rounding)
        distance = np.sqrt(((part[row] - vectors[near]) ** 2).sum(axis=1))
        order = np.lexsort((near, distance, row))
        order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]  # row is ascending before and after
        found.append((first + row[order], near[order], distance[order]))
    own, near, distance = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"id": ids.take(pa.array(own)), "similar_id": ids.take(pa.array(near)), "distance": distance})


def nearest_rows(points: DataFrame, k: int = 5, leaf_rows: int = LEAF_ROWS, trees: int = TREES) -> DataFrame:
    """(id, group, rank, similar_id, distance): for each point about the k nearest others of its group.

    ``points`` has (id, group, vector), ids being unique.  Groups of at most ``leaf_rows`` rows
    are searched whole.  Larger ones are cut into leaves by random planes, several times over,
    and each row is compared with the rows of its leaves; the distances named are always exact.
    """
    sizes = {r["group"]: r["n"] for r in points.groupBy("group").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample_share = min(1.0, SAMPLE_ROWS / max(sum(sizes.values()), 1))
    chosen = points.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(sample_share * 1_000_000)).limit(2 * SAMPLE_ROWS)
    large = [g for g, n in sizes.items() if n > leaf_rows]
    sample = {g: [] for g in large}
    for row in chosen.where(F.col("group").isin(large)).select("group", "vector").collect() if large else []:
        sample[row["group"]].append(row["vector"])
    random = np.random.default_rng(5)
    whole = [(np.zeros((0, 1)), np.zeros(0))]
    depth = lambda g: int(np.ceil(np.log2(sizes[g] / leaf_rows)))
    forests = {g: [split_planes(np.array(sample[g]), depth(g), random) for _ in range(trees)] if g in large else whole for g in sizes}
    leaves = points.mapInArrow(partial(planted, forests=forests), "id string, group string, vector array<double>, tree int, leaf long")

    # Many equal rows can overfill a leaf; it is then dealt out at random.
    leaf = ["group", "tree", "leaf"]
    full = leaves.groupBy(leaf).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 2 * leaf_rows)
    part = F.pmod(F.xxhash64("id", "tree"), F.coalesce(F.ceil(F.col("n") / leaf_rows), F.lit(1)))
    dealt = leaves.join(full, leaf, "left").withColumn("part", part).select("id", "vector", *leaf, "part")
    # A leaf is little data and much work, so tasks are cut by the number of leaves, not by their size.
    tasks = max(points.sparkSession.sparkContext.defaultParallelism, sum(sizes.values()) * trees // (20 * leaf_rows))
    dealt = dealt.repartition(tasks, *leaf, "part")

    def compared(rows: pa.Table) -> pa.Table:
        return nearest_in_leaf(rows, k)

    found = dealt.groupBy(*leaf, "part").applyInArrow(compared, FOUND)
    by_distance = Window.partitionBy("id").orderBy("distance", "similar_id")
    best = found.dropDuplicates(["id", "similar_id"]).withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
    return best.join(points.select("id", "group"), "id").select("id", "group", "rank", "similar_id", "distance")
