"""A linear text classifier on hashed indicators: Naive Bayes support vectors.

Indicators are scaled by class log-count ratios, and a linear hinge-loss model is fitted by
dual coordinate descent. The model is fitted on a bounded sample of labelled texts; features
are taken from texts on the executors in both fitting and scoring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Indicators are hashed to this many numbers.
FEATURES = 1 << 18
#: The most labelled texts that a model is fitted on; of more, those with the least hash of their id are taken.
SAMPLE_TEXTS = 12_000

#: From a text column to pairs (text number, indicator number), each pair once, ordered by text.
Extractor = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]


class Model(NamedTuple):
    """score = 1 / (1 + exp(-(slope * (sum of the weights of a text's indicators + bias) + shift)))."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def distinct_pairs(owner: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs, ordered by owner."""
    pairs = np.sort(owner.astype(np.int64) * FEATURES + features.astype(np.int64))
    pairs = pairs[np.r_[True, pairs[1:] != pairs[:-1]]] if len(pairs) else pairs
    return pairs // FEATURES, pairs % FEATURES


def log_count_ratios(texts: list[np.ndarray], positive: np.ndarray) -> np.ndarray:
    """log of the share of each indicator among the positive texts over that among the others, with add-one counts."""
    counts = np.ones((2, FEATURES))
    for features, label in zip(texts, positive.astype(int), strict=True):
        counts[label, features] += 1
    counts /= np.array([[(~positive).sum() + 2], [positive.sum() + 2]])
    return np.log(counts[1] / counts[0])


def dual_coordinate_descent(
    texts: list[np.ndarray], scale: np.ndarray, positive: np.ndarray, cost: float = 0.1, rounds: int = 12
) -> tuple[np.ndarray, float]:
    """Weights and bias of the L2-regularised hinge-loss model on the scaled indicators.

    Each step solves for one text's dual variable, which stays between 0 and its cost. The
    classes have the same total cost. The constant term is one more indicator.
    """
    sign = np.where(positive, 1.0, -1.0)
    most = cost * len(texts) / 2 / np.where(positive, max(positive.sum(), 1), max((~positive).sum(), 1))
    weights, bias = np.zeros(FEATURES), 0.0
    dual = np.zeros(len(texts))
    values = [scale[features] for features in texts]
    norm = np.array([value @ value + 1 for value in values])
    random = np.random.default_rng(7)
    for _ in range(rounds):
        for i in random.permutation(len(texts)):
            margin = sign[i] * (weights[texts[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - margin / norm[i], 0.0), most[i])
            if change := (new - dual[i]) * sign[i]:
                weights[texts[i]] += change * values[i]
                bias += change
                dual[i] = new
    return weights * scale, bias


def calibrated(margins: np.ndarray, positive: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve through held-back margins, with targets kept off 0 and 1."""
    target = np.where(positive, (positive.sum() + 1) / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    curve = np.array([1.0, 0.0])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        gradient = x.T @ (chance - target) + 1e-3 * (curve - [1, 0])
        curvature = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
        curve = curve - np.clip(np.linalg.solve(curvature, gradient), -1, 1)
    return float(max(curve[0], 1e-3)), float(curve[1])


def extract_rows(batches: Iterator[pa.RecordBatch], extract: Extractor) -> Iterator[pa.RecordBatch]:
    """(label, text) to (label, features)."""
    for batch in batches:
        lists = [np.zeros(0, np.int32)] * batch.num_rows
        for owner, features in extract(batch.column(1)):
            opens = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else []
            for text, own in zip(owner[opens] if len(owner) else [], np.split(features, opens[1:]), strict=False):
                lists[text] = own.astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.int32()))], ["label", "features"])


def fit(docs: DataFrame, labels: DataFrame, extract: Extractor, id_col: str, text_col: str, sample: int = SAMPLE_TEXTS) -> Model:
    """The model of `labels` (id, label 0 or 1) on the texts of `docs`.

    Rows without a label are left out. At most `sample` labelled texts are used, one for each
    id, however often it repeats. With one class only, or none, every text gets the share of
    positive labels (0.5 if there are none).
    """
    chosen = labels.where("id is not null and label is not null").orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    row = F.struct(F.col("label").cast("int").alias("label"), "text")
    single = texts.groupBy("id").agg(F.min_by(row, F.struct(F.xxhash64("text"), "label")).alias("row"))
    rows = single.select("row.label", "row.text").mapInArrow(
        lambda batches: extract_rows(batches, extract), "label int, features array<int>"
    )
    table = rows.toArrow()  # at most `sample` rows
    positive = table["label"].to_numpy() == 1
    features = [np.asarray(x.values) for x in table["features"]] if len(table) else []
    if not 0 < positive.sum() < len(positive):
        share = (positive.sum() + 1) / (len(positive) + 2)
        return Model(np.zeros(FEATURES, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    order = np.random.default_rng(11).permutation(len(features))
    back = order[: max(len(order) // 5, 1)] if len(order) >= 50 else order
    used = order[len(back) :] if len(order) >= 50 else order
    part = [features[i] for i in used]
    scale = log_count_ratios(part, positive[used])
    weights, bias = dual_coordinate_descent(part, scale, positive[used])
    margins = np.array([weights[features[i]].sum() + bias for i in back])
    return Model(weights.astype(np.float32), bias, *calibrated(margins, positive[back]))


def score_texts(batches: Iterator[pa.RecordBatch], model: Model, extract: Extractor) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, score)."""
    for batch in batches:
        total = np.full(batch.num_rows, model.bias)
        for owner, features in extract(batch.column(1)):
            total += np.bincount(owner, model.weights[features], minlength=batch.num_rows)
        score = 1 / (1 + np.exp(-np.clip(model.slope * total + model.shift, -30, 30)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["id", "score"])


def score(docs: DataFrame, model: Model, extract: Extractor, id_col: str, text_col: str) -> DataFrame:
    """(id, score) for each row of `docs`."""
    sources = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return sources.mapInArrow(
        lambda batches: score_texts(batches, shared.value, extract), f"id {sources.schema['id'].dataType.simpleString()}, score double"
    )
