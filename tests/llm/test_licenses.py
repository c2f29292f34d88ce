"""Licence scans against brute force on small texts made up here."""

import random

import numpy as np
import pytest

from dugout.llm import licenses
from dugout.llm.license_texts import LICENSE_NAMES, LICENSE_TEXTS


@pytest.mark.parametrize("seed", range(60))
def test_matching_statistics_equal_all_common_runs(seed):
    random.seed(seed)
    name, *texts = ([random.choice("abc") for _ in range(random.randint(0, 9))] for _ in range(4))
    document = [random.choice("abcd") for _ in range(30)]
    automaton = licenses.build_automaton({"name": " ".join(name)}, {str(n): " ".join(t) for n, t in enumerate(texts)})
    hashes = next(licenses.hashed_words([" ".join(document)]))
    known = np.flatnonzero(np.isin(hashes, automaton.vocabulary))
    opens = np.r_[True, np.diff(known) != 1][: len(known)]
    found = licenses.matching_statistics(np.searchsorted(automaton.vocabulary, hashes[known]), opens, automaton)
    runs = {tuple(t[i:j]) for t in (name, *texts) for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    for at, state, size in zip(known.tolist(), *found, strict=True):
        assert size == max(n for n in range(1, at + 2) if tuple(document[at - n + 1 : at + 1]) in runs)
        run = document[at - size + 1 : at + 1]
        assert set(automaton.places[state]) == {
            (n, end) for n, t in enumerate(texts) for end in range(size - 1, len(t)) if t[end - size + 1 : end + 1] == run
        }
        ends_in_name = 0 < len(name) <= size and run[-len(name) :] == name
        assert ends_in_name == any(length <= size for length, _ in automaton.names[state])


def test_names_and_texts_are_found_in_odd_rows(spark):
    edited = LICENSE_TEXTS["apache"].replace("required", "needed").replace("obtain", "get")
    long = "plain words " * 300_000 + "MIT\n LICENSE, mit license"
    rows = [(1, "x " + LICENSE_TEXTS["mit"]), (2, edited), (3, "the mit  License; mit xlicense"), (4, None), (5, ""), (None, long), (3, "mit")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, spans int, n_words int")
    found = {(r.id, r.n_words): [(s.label, s.named, s.first_word, s.last_word) for s in r.spans] for r in licenses.license_spans(docs).collect()}
    assert len(found) == len(rows)
    assert [s for (i, _), s in found.items() if i == 1] == [[("mit", False, 1, 163)]]
    assert [s for (i, _), s in found.items() if i == 2] == [[("apache", True, 3, 4), ("apache", False, 0, 85)]]
    assert found[3, 5] == [("mit", True, 1, 2)] and found[3, 1] == found[4, 0] == found[5, 0] == []
    assert found[None, 600_004] == [("mit", True, 600_000, 600_001), ("mit", True, 600_002, 600_003)]
    assert licenses.license_spans(docs.where("false")).count() == 0


def test_chains_join_near_runs_and_count_overlaps_once():
    run = licenses.Run
    assert licenses.chained([run(0, 0, 10), run(12, 11, 8), run(500, 0, 6)]) == [(0, 19, 18), (500, 505, 6)]
    assert licenses.chained([run(0, 0, 10), run(8, 8, 10)]) == [(0, 17, 18)]
    assert licenses.chained([]) == []


def test_every_text_covers_itself_whole(spark):
    docs = spark.createDataFrame(list(enumerate(LICENSE_TEXTS.values())), "doc_id long, text string")
    found = {r.id: {s.label for s in r.spans if s.cover == 1.0 and not s.named} for r in licenses.license_spans(docs).collect()}
    assert all(label in found[i] for i, label in enumerate(LICENSE_TEXTS)) and set(LICENSE_NAMES) <= set(LICENSE_TEXTS)
