"""Edited benchmark passages against an alignment of every text with every item; all texts are made up here."""

import numpy as np
import pytest

from dugout.llm import decontamination


def best_score(item, text):
    """Textbook local alignment: 1 for a word in common, -1 for another, a missing or an added one."""
    row, best = [0] * (len(text) + 1), 0
    for a in item:
        new = [0]
        for j, b in enumerate(text, 1):
            new.append(max(0, row[j] - 1, new[-1] - 1, row[j - 1] + (1 if a == b else -1)))
        row, best = new, max(best, *new)
    return best / len(item)


@pytest.mark.parametrize(("seed", "vocabulary"), [(1, 3000), (2, 40), (3, 8)])
def test_found_items_equal_all_alignments(spark, seed, vocabulary):
    random = np.random.default_rng(seed)
    word = lambda n: [f"w{i}" for i in random.integers(0, vocabulary, n)]
    items = {i: word(int(random.choice([3, 4, 5, 9, 16, 30]))) for i in range(30)}
    texts = {}
    for i, item in items.items():
        edited = []
        for a in item:
            edited += random.choice([0, 1, 2, 3], p=[0.75, 0.1, 0.05, 0.1]) * [f"x{random.integers(9)}"] or [a]
        texts[i] = word(40) + edited + word(40)
        texts[100 + i] = word(80)
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{name} long, text string")
    found = {(r.id, r.item_id): r.score for r in decontamination.benchmark_matches(frame(texts, "doc_id"), frame(items, "item_id")).collect()}
    want = {(t, i): s for t, text in texts.items() for i, item in items.items() if (s := best_score(item, text)) >= 0.5}
    assert found == pytest.approx(want)


def test_copies_with_an_added_word_after_every_second_are_found(spark):
    items = {n: [f"n{n}w{i}" for i in range(n)] for n in (16, 40)} | {5: ["five", "short", "words", "stand", "here"]}
    texts = {n: [w for i, a in enumerate(items[n]) for w in ([a, "more"] if i % 2 and i < n - 1 else [a])] for n in (16, 40)}
    texts |= {5: ["so", "five", "short", "other", "stand", "here", "now"], 6: ["long"] * 300_000 + items[16]}
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{name} long, text string")
    found = {(r.id, r.item_id) for r in decontamination.benchmark_matches(frame(texts, "doc_id"), frame(items, "item_id")).collect()}
    assert found == {(16, 16), (40, 40), (5, 5), (6, 16)}
    none = frame(texts, "doc_id").where("false")
    assert decontamination.benchmark_matches(none, frame(items, "item_id")).count() == 0
