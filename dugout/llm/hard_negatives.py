"""Hard negatives: rows of another label that score nearly as high against an anchor as its positives.

All rows are compared with all anchors, block by block. Each vector is summed up by the mean and
the deviation of its segments. For two vectors, the product of the means plus or minus that of the
deviations bounds a segment's part of their inner product. The bounds are refined from long to short
segments, and only pairs that may still count are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these shares of the positive's score, in hundredths.
SCORE_BAND = (30, 90)
#: Components of a segment, from the first bounds to the last.
SEGMENTS = (16, 4)
#: Rows and anchors that a task compares at once.
BLOCK_ROWS, BLOCK_ANCHORS = 20_000, 2_000
_ROWS_AT_ONCE, _ANCHORS_AT_ONCE = 4_096, 256


class Vectors(NamedTuple):
    """Rows by ascending id, with their labels and vectors."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    def part(self, rows) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows])


def read_vectors(table: pa.Table) -> tuple[Vectors, np.ndarray]:
    """The vectors of (id, label, vector), one for each id, and the rows they stand in.

    Of rows that repeat an id, that with the least label and then the least vector counts.
    """
    ids = table["id"].to_numpy()
    values = table["vector"].combine_chunks()
    values = (values.flatten() if isinstance(values, pa.Array) else pa.concat_arrays([c.flatten() for c in values.chunks])).to_numpy()
    values = values.reshape(len(ids), -1)
    labels = table["label"].to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    if len(ids) > 1 and (ids[order][1:] == ids[order][:-1]).any():
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], labels[i], values[i].tolist())))
        order = order[np.r_[True, np.diff(ids[order]) != 0]]
    return Vectors(ids[order], labels[order], values[order]), order


def summaries(values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every segment, times the root of its length, so that products are parts of a score."""
    starts = np.arange(0, values.shape[1], length)
    size = np.diff(np.r_[starts, values.shape[1]])
    total = np.add.reduceat(values, starts, axis=1)
    squares = np.add.reduceat(values * values, starts, axis=1)
    return total / np.sqrt(size), np.sqrt(np.maximum(squares - total * total / size, 0))


def scores_within(anchors: Vectors, rows: Vectors, wanted: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The scores of the `wanted` pairs that lie between `least` and `most` of their anchor; -inf elsewhere."""
    result = np.full(wanted.shape, -np.inf)
    slack = 1e-9 * (1 + np.abs(anchors.values).max(initial=0) * np.abs(rows.values).max(initial=0) * rows.values.shape[1])
    for length in SEGMENTS:
        a, r = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
        if not len(a):
            return result
        (mean_a, spread_a), (mean_r, spread_r) = summaries(anchors.values[a], length), summaries(rows.values[r], length)
        centre, radius = mean_a @ mean_r.T, spread_a @ spread_r.T + slack
        wanted[np.ix_(a, r)] &= (centre + radius >= least[a, None]) & (centre - radius <= most[a, None])
    a, r = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
    exact = anchors.values[a] @ rows.values[r].T
    fits = wanted[np.ix_(a, r)] & (exact >= least[a, None]) & (exact <= most[a, None])
    result[np.ix_(a, r)] = np.where(fits, exact, -np.inf)
    return result


class Best:
    """The best rows found so far for each of some searches: higher scores first, then smaller ids."""

    def __init__(self, searches: int, size: int):
        self.scores = np.full((searches, size), -np.inf)
        self.ids = np.zeros((searches, size), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of more rows, whose ids ascend; -inf is no score."""
        size = self.scores.shape[1]
        if scores.shape[1] > size:
            last = -np.partition(-scores, size - 1, axis=1)[:, size - 1]
        else:
            last = np.full(len(scores), -np.inf)
        search, row = np.nonzero((scores >= np.maximum(last, self.scores[:, -1])[:, None]) & (scores > -np.inf))
        kept, place = np.nonzero(self.scores > -np.inf)
        owner = np.r_[kept, search]
        value, number = np.r_[self.scores[kept, place], scores[search, row]], np.r_[self.ids[kept, place], ids[row]]
        order = np.lexsort((number, -value, owner))
        owner = owner[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        order, owner, rank = order[rank < size], owner[rank < size], rank[rank < size]
        self.scores[:] = -np.inf
        self.scores[owner, rank], self.ids[owner, rank] = value[order], number[order]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(search, id, score) of all that was found."""
        search, place = np.nonzero(self.scores > -np.inf)
        return search, self.ids[search, place], self.scores[search, place]


def parts(rows: Vectors) -> Iterator[Vectors]:
    for first in range(0, len(rows.ids), _ROWS_AT_ONCE):
        yield rows.part(slice(first, first + _ROWS_AT_ONCE))


def block_positives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """(anchor_id, id, score): for each anchor the best rows of its label in the block."""
    found = []
    if rows.num_rows and anchors.num_rows:
        others, (own, _) = read_vectors(rows)[0], read_vectors(anchors)
        by_label = np.argsort(own.labels, kind="stable")
        for first in range(0, len(by_label), _ANCHORS_AT_ONCE):
            some = own.part(by_label[first : first + _ANCHORS_AT_ONCE])
            best = Best(len(some.ids), POSITIVES)
            for part in parts(others):
                wanted = (some.labels[:, None] == part.labels) & (some.ids[:, None] != part.ids)
                best.add(scores_within(some, part, wanted, best.scores[:, -1], np.full(len(some.ids), np.inf)), part.ids)
            search, ids, scores = best.rows()
            found.append((some.ids[search], ids, scores))
    anchor, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
    return pa.table({"anchor_id": anchor, "id": ids, "score": scores.astype(float)})


def block_negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """(anchor_id, positive_id, positive_score, id, score): for each positive the best rows of other labels within its band."""
    found = []
    if rows.num_rows and anchors.num_rows:
        others, (own, order) = read_vectors(rows)[0], read_vectors(anchors)
        positives = [anchors["positives"][int(i)].as_py() for i in order]
        for first in range(0, len(own.ids), _ANCHORS_AT_ONCE):
            some, theirs = own.part(slice(first, first + _ANCHORS_AT_ONCE)), positives[first : first + _ANCHORS_AT_ONCE]
            anchor = np.repeat(np.arange(len(theirs)), [len(p) for p in theirs])
            positive = np.array([p["id"] for own_positives in theirs for p in own_positives], np.int64)
            value = np.array([p["score"] for own_positives in theirs for p in own_positives], float)
            least, most = (share * value / 100 for share in SCORE_BAND)
            lowest, highest = np.full(len(theirs), np.inf), np.full(len(theirs), -np.inf)
            best = Best(len(positive), NEGATIVES)
            np.maximum.at(highest, anchor, most)
            for part in parts(others):
                lowest[:] = np.inf
                np.minimum.at(lowest, anchor, np.maximum(least, best.scores[:, -1]))
                slack = 1e-9 * np.abs(highest)
                scores = scores_within(some, part, some.labels[:, None] != part.labels, lowest - slack, highest + slack)[anchor]
                low, high = (share * value for share in SCORE_BAND)
                inside = (100 * scores >= low[:, None]) & (100 * scores <= high[:, None])
                best.add(np.where(inside, scores, -np.inf), part.ids)
            search, ids, scores = best.rows()
            found.append((some.ids[anchor[search]], positive[search], value[search], ids, scores))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
    return pa.table({name: column.astype(float if "score" in name else np.int64) for name, column in zip(names, columns, strict=True)})


def compared(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """`compare` applied to every block of rows with every block of anchors, each pair of blocks in a group of its own.

    Vectors of unlike length never share a group.
    """
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    length = F.size("vector").alias("length")
    left = rows.select("*", length, place(blocks[0]).alias("row_block"), each(blocks[1]).alias("anchor_block"))
    fresh = [F.col(c).alias(c) for c in anchors.columns]  # both sides may come from one table
    right = anchors.select(*fresh, length, place(blocks[1]).alias("anchor_block"), each(blocks[0]).alias("row_block"))
    keys = ["length", "row_block", "anchor_block"]
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(compare, schema)


def first_rows(found: DataFrame, search: list[str], size: int) -> DataFrame:
    """The first `size` rows of each search over all blocks, with their rank."""
    in_order = Window.partitionBy(search).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= size)


def hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that `anchors` is true for.

    A row's score is its inner product with the anchor; higher scores come first, equal ones by
    smaller id. An anchor's positives are its first five other rows of the same label. For each,
    the first ten rows of other labels are returned whose score is 30 to 90 % of the positive's;
    rank counts them from 1. With fewer such rows all are returned, with none the positive is
    absent. Every row is compared with every anchor, and the result is exact for vectors of
    integers whose scores stay below 2**46.

    Ids must be integers. Rows with a null id, label or vector, or with a null or non-finite
    component, take no part, nor do empty vectors. Of rows that repeat an id, one takes part.
    Vectors of unlike length are never compared. Other columns are ignored.
    """
    label = F.col(label_col).cast("long")
    vector = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    named = rows.select(F.col(id_col).cast("long").alias("id"), label.alias("label"), vector.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    valid = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    own = valid.where("anchor").drop("anchor")
    size = valid.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, size.rows // BLOCK_ROWS + 1), size.anchors // BLOCK_ANCHORS + 1
    others = valid.drop("anchor")

    positives = compared(others, own, blocks, block_positives, "anchor_id long, id long, score double")
    positives = first_rows(positives, ["anchor_id"], POSITIVES).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    schema = "anchor_id long, positive_id long, positive_score double, id long, score double"
    negatives = compared(others, own.join(positives, "id"), blocks, block_negatives, schema)
    return first_rows(negatives, ["anchor_id", "positive_id", "positive_score"], NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
