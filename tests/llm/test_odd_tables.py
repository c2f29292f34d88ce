"""Every text operator on tables with clashing columns, on empty tables, and on control characters; all rows are made up here."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dugout.llm import decontamination, exact_dedup, licenses, line_dedup, linear, near_dedup, quality, toxicity, url_filters

CLASHING = ["key", "row", "runs", "found", "_key", "_nth", "nth", "id", "label", "class", "copy", "node", "words", "kept", "score"]
LINES = "\n".join(f"line {i} of a run that two texts share, word for word" for i in range(12))


def documents(spark, texts):
    schema = "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in CLASHING)
    return spark.createDataFrame([(i, t, *CLASHING) for i, t in enumerate(texts)], schema)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2) for i in range(6)], "id long, label int")


def filters(spark, labels):
    """The operators that give rows of documents back."""
    items = spark.createDataFrame([(1, "a benchmark item that no text here holds")], "item_id long, text string")
    return {
        "line_dedup": lambda docs: line_dedup.remove_repeated_lines(docs),
        "exact_dedup": exact_dedup.without_duplicates,
        "near_dedup": near_dedup.without_near_duplicates,
        "decontamination": lambda docs: decontamination.without_benchmark_texts(docs, items),
        "toxicity": lambda docs: toxicity.without_toxic_texts(docs, labels, 1.1),
    }


@pytest.mark.parametrize("name", ["line_dedup", "exact_dedup", "near_dedup", "decontamination", "toxicity"])
def test_columns_of_any_name_come_back(spark, labels, name):
    docs = documents(spark, [LINES, None, "", "\x7f", f"start\n{LINES}", "six words that stand here alone"])
    kept = filters(spark, labels)[name](docs)
    assert kept.columns[: len(docs.columns)] == docs.columns
    rows = kept.collect()
    assert rows and all([r[c] for c in CLASHING] == CLASHING for r in rows)
    assert filters(spark, labels)[name](docs.where("false")).count() == 0


def test_urls_keep_columns_of_any_name(spark):
    pages = documents(spark, ["http://a.com/x"]).withColumnRenamed("text", "url").withColumn("host", F.lit("old"))
    row = url_filters.judge_urls(pages, url_filters.rule_table(spark, [("block", "com", "/")])).first()
    assert [row[c] for c in CLASHING] == CLASHING and (row.host, row.verdict) == ("a.com", "block")
    assert url_filters.judge_urls(pages.where("false"), url_filters.rule_table(spark, [])).count() == 0


@pytest.mark.parametrize("scores", [quality.quality_scores, toxicity.toxicity_scores])
def test_texts_of_control_characters_are_scored(spark, labels, scores):
    texts = ["\x7f", "a \x7f b", "\x00\x01", "\t\x7f\n", "", None, "plain words", "long " * 400_000]
    docs = documents(spark, texts)
    got = {r.id: r.score for r in scores(docs, labels).collect()}
    assert got.keys() == set(range(len(texts))) and all(0 <= s <= 1 for s in got.values())
    one_class = labels.where("label = 1")
    assert len({round(r.score, 9) for r in scores(docs, one_class).collect()}) == 1
    assert scores(docs.where("false"), labels).count() == 0
    assert licenses.license_spans(docs).count() == len(texts)


def test_quality_learns_a_label_that_hangs_on_one_word(spark):
    random = np.random.default_rng(2)
    texts = [" ".join(random.choice(["alpha", "gamma", "delta", "omega"], 30)) + (" lucid" if i % 2 else " murky") for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(i, i % 2) for i in range(300)], "id long, label int")
    got = {r.id: r.score for r in quality.quality_scores(docs, known).collect()}
    assert np.mean([(got[i] >= 0.5) == i % 2 for i in range(300, 400)]) >= 0.95


def test_coordinate_descent_reaches_the_least_hinge_loss():
    random = np.random.default_rng(6)
    texts = [np.unique(random.integers(0, 6, 3)) for _ in range(40)]
    positive = np.array([0 in t or (1 in t and 2 in t) for t in texts])
    scale = np.ones(linear.FEATURES)
    rows = np.array([[*np.isin(range(6), t), 1.0] for t in texts])
    sign = np.where(positive, 1, -1)
    cost = 0.1 * len(texts) / 2 / np.where(positive, positive.sum(), (~positive).sum())
    loss = lambda w: w @ w / 2 + cost @ np.maximum(0, 1 - sign * (rows @ w))
    weights, bias = linear.dual_coordinate_descent(texts, scale, positive, rounds=400)
    fitted = np.r_[weights[:6], bias]
    w, best = np.zeros(7), np.inf
    for step in range(1, 40_000):  # plain subgradient descent as the slow way
        w = w - (w - (cost * sign * (sign * (rows @ w) < 1)) @ rows) / (10 + step)
        best = min(best, loss(w))
    assert loss(fitted) <= best + 1e-3


def test_words_and_shapes_are_parted_at_the_same_characters():
    column = pa.array([bytes(range(1, 128)).decode(), "a\x7fb", ""])
    owners = {int(o) for owner, _ in quality.word_and_shape_ngrams(column) for o in owner}
    assert owners == {0, 1}
