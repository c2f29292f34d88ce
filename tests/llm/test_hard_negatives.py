"""Hard negatives against all pairs, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.llm import hard_negatives


def expected(rows, every):
    """Brute force over all pairs."""
    found = set()
    dot = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True))
    for i, label, vector in rows:
        if i % every:
            continue
        scored = sorted((-dot(vector, v), j, other) for j, other, v in rows if j != i)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            band = [(-s, j) for s, j, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score]
            found |= {(i, positive, n, j, -score, s) for n, (s, j) in enumerate(band[:10], 1)}
    return found


@pytest.mark.parametrize(("dimensions", "spread", "copies"), [(21, 9, 0), (8, 2, 60), (1, 5, 0)])
def test_mined_rows_equal_all_pairs(spark, monkeypatch, dimensions, spread, copies):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 4)
    random = np.random.default_rng(dimensions)
    centres = random.integers(-spread, spread + 1, (4, dimensions))
    rows = [(i, int(random.integers(3)), (centres[i % 4] + random.integers(-spread, spread + 1, dimensions)).tolist()) for i in range(240)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(copies)]  # ties
    odd = [(2000, None, [1] * dimensions), (2100, 1, None), (2200, 1, [None] * dimensions), (None, 1, [1] * dimensions), (2300, 1, []), (2301, 1, [1] * 50)]
    table = spark.createDataFrame([(*r, 0, "x") for r in [*rows, *odd, rows[5]]], "vec_id long, label long, embedding array<long>, id long, score string")
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, 20)
    assert hard_negatives.hard_negatives(table.where("false"), F.col("vec_id") == 0).count() == 0


def test_rows_with_nan_take_no_part(spark):
    rows = [(0, 0, [1.0, 2.0]), (1, 0, [2.0, 2.0]), (2, 1, [1.0, 1.0]), (3, 1, [float("nan"), 1.0]), (4, 1, [float("inf"), 1.0])]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 6.0, 3.0)]


@pytest.mark.parametrize("length", hard_negatives.SEGMENTS)
def test_segment_bounds_hold(length):
    a, b = np.random.default_rng(length).normal(size=(2, 50, 37))
    (mean_a, spread_a), (mean_b, spread_b) = hard_negatives.summaries(a, length), hard_negatives.summaries(b, length)
    assert (np.abs(a @ b.T - mean_a @ mean_b.T) <= spread_a @ spread_b.T + 1e-9).all()
