"""Text quality as labels mark it, from the words and from how they are written and repeated."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dugout.llm import linear
from dugout.llm.words import Texts, byte_classes, find_words, mixed, ngrams, text_chunks

LONGEST_NGRAM = 3
#: Words themselves count alone and in pairs.
LONGEST_PHRASE = 2
_SPACED = byte_classes(b" ")
_REPEATED = np.uint64(0x5265706561746564)


def _shape_classes() -> np.ndarray:
    """Small letters and all other scripts become `a`, capitals `A`, digits `0`; what parts words is 0 as in `_SPACED`."""
    table = np.arange(256, dtype=np.uint8)
    table[97:123], table[65:91], table[48:58], table[128:] = ord("a"), ord("A"), ord("0"), ord("a")
    table[_SPACED == 0] = 0
    return table


_SHAPES = _shape_classes()


def word_and_shape_ngrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The runs of one to three word shapes in each text, and its words and pairs of words.

    A shape is the word with its letters and digits replaced by their kind and with runs of
    one character shortened to one, such as `Aa,` for `Hello,`. A word that repeats the one
    before it has a shape of its own.
    """
    for texts in text_chunks(column):
        kinds = _SHAPES[texts.data]
        changes = np.ones(len(kinds), bool)
        changes[1:] = kinds[1:] != kinds[:-1]
        changes[texts.bounds[:-1][texts.bounds[:-1] < len(kinds)]] = True
        bounds = np.r_[0, np.cumsum(changes)][texts.bounds]
        shapes = find_words(Texts(texts.first, texts.last, kinds[changes], bounds), np.arange(256, dtype=np.uint8))
        words = find_words(texts, _SPACED)
        again = np.zeros(len(words.hashes), bool)
        again[1:] = words.hashes[1:] == words.hashes[:-1]
        shapes.hashes[again] = _REPEATED
        owner = texts.first + np.repeat(np.arange(len(bounds) - 1), np.diff(shapes.bounds))
        owners, features = [], []
        kinds_of_runs = [(shapes, n, n) for n in range(1, LONGEST_NGRAM + 1)] + [(words, n, -n) for n in range(1, LONGEST_PHRASE + 1)]
        for runs, n, salt in kinds_of_runs:
            hashes, whole = ngrams(runs, n)
            owners.append(owner[: len(hashes)][whole])
            features.append(mixed(hashes[whole] + np.uint64(salt % 2**64)) % np.uint64(linear.FEATURES))
        yield linear.distinct_pairs(np.concatenate(owners), np.concatenate(features))


def quality_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = linear.SAMPLE_TEXTS
) -> DataFrame:
    """(id, score) for each row of `docs`: the chance that its text has the label 1.

    `labels` has the columns id and label. Only the text is an input of the score. Null counts
    as empty, and empty texts get the score of a text without indicators. Repeated rows get
    equal scores; other columns of `docs` are ignored. At most `sample` labelled texts are
    used to fit the model.
    """
    model = linear.fit(docs, labels, word_and_shape_ngrams, id_col, text_col, sample)
    return linear.score(docs, model, word_and_shape_ngrams, id_col, text_col)
