"""Connected components against a search in memory."""

import random

import pytest

from dugout.llm.components import component_labels


def least_reachable(links):
    label = {x: x for link in links for x in link}
    while changed := [(a, b) for a, b in links if label[a] != label[b]]:
        for a, b in changed:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("shape", ["chain", "star", "random", "none", "loops"])
def test_labels_equal_the_least_reachable_node(spark, shape):
    rng = random.Random(5)
    links = {
        "chain": [(i + 1, i) for i in range(40)],
        "star": [(i, j) for i in range(60, 100) for j in range(8)],
        "random": [(rng.randrange(150), rng.randrange(150)) for _ in range(110)],
        "none": [],
        "loops": [(3, 3), (4, 5), (5, 4), (4, 5)],
    }[shape]
    links = [(a, b) for a, b in links if a != b or shape == "loops"]
    rows = component_labels(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.label for r in rows} == least_reachable([(a, b) for a, b in links if a != b]) and len(rows) == len({r.node for r in rows})
