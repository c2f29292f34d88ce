"""Toxicity of texts after disguised words have been restored.

Disguises are leetspeak (`1d10t`), spacing (`i d i o t`) and repetition (`idiooot`). A noisy
channel explains them: each written character may stand for several letters, which makes a
lattice, and a character language model of the corpus chooses the path.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm import linear
from dugout.llm.rows import row_key, without_rows
from dugout.llm.words import PLAIN_WORDS, Texts, byte_classes, find_words, mixed, span_hashes, text_chunks

#: The letters that a character may stand for.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Longer runs of characters, repetitions aside, are keys or addresses; longer rows of spaced characters are several words.
LONGEST_WORD = 32
#: Longer rows of spaced characters are decoded in pieces of this many.
PIECE_CHARACTERS = 256
#: Stems of these lengths are indicators beside the whole word, so that inflected words count.
STEM_BYTES = (5, 7)
#: Indicators say whether a word or stem stands in the text at least this often.
TIMES = (1, 2, 4)

#: A spaced word has at least this many single characters in a row.
SPACED_CHARACTERS = 4

_REPETITION = re.compile(r"(.)\1{3,}", re.DOTALL)
_LEET_BYTES = np.zeros(256, bool)
_LEET_BYTES[list("".join(LEET).encode())] = True
_SYMBOLS = _LEET_BYTES.copy()
_SYMBOLS[48:58] = False
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[list(b" .*_-")] = True
#: Leet characters are part of a written word, all other punctuation parts words.
_WRITTEN = byte_classes(bytes(c for c in range(33, 127) if not chr(c).isalnum() and not _LEET_BYTES[c]))

_CODES = np.full(256, 27, np.int64)  # 0 parts words, 1 to 26 are letters, 27 is any other character of a word
_CODES[:128] = 0
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODE_COUNT = 28


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) to (code, times): the runs of three characters in the partition."""
    counts = np.zeros(_CODE_COUNT**3, np.int64)
    for batch in batches:
        for texts in text_chunks(batch.column(0)):
            codes = _CODES[texts.data]
            runs = (codes[:-2] * _CODE_COUNT + codes[1:-1]) * _CODE_COUNT + codes[2:]
            counts += np.bincount(runs, minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["code", "times"])


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """log chance of a character after the two before it, counted over all texts."""
    rows = docs.select(text_col).mapInArrow(count_trigrams, "code long, times long").groupBy("code").agg(F.sum("times"))
    counts = np.full(_CODE_COUNT**3, 0.1)
    for code, times in rows.collect():  # at most 28 ** 3 rows
        counts[code] += times
    counts = counts.reshape(_CODE_COUNT, _CODE_COUNT, _CODE_COUNT)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def decode_word(written: str, model: np.ndarray) -> str:
    """The likeliest letters behind a disguised word, by Viterbi search over its lattice.

    A run of three or more equal characters stands for one or two letters; separators stand for
    nothing. A character that stands for no letter keeps its place. What is too long for one word
    may be parted after any letter.
    """
    runs = [(m[1], len(m[0])) for m in re.finditer(r"(.)\1*", re.sub(r"[ .*_-]", "", written.lower()), re.DOTALL)]
    ends = ("",)
    if len(runs) > LONGEST_WORD:
        ends = ("", " ")
        runs = [run for character, times in runs for run in ([(character, 1)] * 2 if times == 2 else [(character, times)])]
    paths = {(0, 0): (0.0, "")}  # the last two codes: score and letters so far
    code = lambda letter: ord(letter) - 96 if "a" <= letter <= "z" else 27
    for character, times in runs:
        lengths = (times,) if times < 3 else (1, 2)
        step: dict[tuple[int, int], tuple[float, str]] = {}
        for (first, second), (score, letters) in paths.items():
            for letter in LEET.get(character, character):
                for length in lengths:
                    last, value = (first, second), score
                    for _ in range(length):
                        value += float(model[last[0], last[1], code(letter)])
                        last = last[1], code(letter)
                    for end in ends:
                        if end:
                            last, value = (last[1], 0), value + float(model[last[0], last[1], 0])
                        if last not in step or value > step[last][0]:
                            step[last] = value, letters + letter * length + end
        paths = step
    return max((score + float(model[first, second, 0]), letters) for (first, second), (score, letters) in paths.items())[1]


def disguised_spans(texts: Texts) -> np.ndarray:
    """Start and end bytes of what may be disguised words, in order.

    Signs are letters and leet characters in one word, three equal letters, and single
    characters in a row with one separator between each two.
    """
    data = texts.data
    words = find_words(texts, _WRITTEN)
    if len(data) < 3 or not len(words.starts):
        return np.zeros((0, 2), np.int64)
    whole = np.column_stack([words.starts, words.ends])
    tail = np.arange(len(whole))
    while len(tail := tail[_SYMBOLS[data[whole[tail, 1] - 1]] & (whole[tail, 1] > whole[tail, 0])]):
        whole[tail, 1] -= 1  # punctuation after the word
    letter = _CODES[data] > 0
    equal = np.zeros(len(data), bool)  # from the third equal letter on
    equal[2:] = letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])

    def count(marks: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(marks, dtype=np.int32)]
        return total[whole[:, 1]] - total[whole[:, 0]]

    more = count(equal)
    marked = (count(letter) > 0) & (count(_LEET_BYTES[data]) > 0) | (more > 0)
    whole = whole[marked & (whole[:, 1] - whole[:, 0] - more <= LONGEST_WORD)]

    single = words.ends - words.starts == 1
    linked = single[:-1] & single[1:] & (words.starts[1:] - words.ends[:-1] == 1) & _SEPARATORS[data[words.ends[:-1]]]
    inner = words.bounds[1:-1]
    linked[inner[(inner > 0) & (inner <= len(linked))] - 1] = False
    edges = np.diff(np.r_[0, linked.astype(np.int8), 0])
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    row = last - first + 1 >= SPACED_CHARACTERS
    pieces = [(a, min(a + PIECE_CHARACTERS - 1, z)) for f, z in zip(first[row].tolist(), last[row].tolist(), strict=True) for a in range(f, z + 1, PIECE_CHARACTERS)]
    first, last = np.array(pieces, np.int64).reshape(-1, 2).T
    spaced = np.column_stack([words.starts[first], words.ends[last]])

    spans = np.concatenate([whole, spaced])
    spans = spans[np.lexsort((-spans[:, 1], spans[:, 0]))]
    reach = np.r_[0, np.maximum.accumulate(spans[:, 1])[:-1]] if len(spans) else spans[:, 0]
    return spans[spans[:, 0] >= reach]


def restored_texts(texts: Texts, decode: Callable[[str], str]) -> Texts:
    """The texts with every disguised word replaced by its restored form; all else stays.

    Words of which less than a fifth are letters, such as numbers and keys, stay too.
    """
    spans = disguised_spans(texts)
    data, parts, at = texts.data.tobytes(), [], 0
    grown = np.zeros(len(spans) + 1, np.int64)
    for i, (start, end) in enumerate(spans.tolist()):
        word = data[start:end].decode(errors="replace")
        if end - start > LONGEST_WORD:
            word = _REPETITION.sub(r"\1\1\1", word)
        new = decode(word).encode() if 5 * sum(map(str.isalpha, word)) >= len(word.replace(" ", "")) else data[start:end]
        parts += [data[at:start], new]
        at = end
        grown[i + 1] = grown[i] + len(new) - (end - start)
    if not parts:
        return texts
    bounds = texts.bounds + grown[np.searchsorted(spans[:, 0], texts.bounds)]
    return Texts(texts.first, texts.last, np.frombuffer(b"".join([*parts, data[at:]]), np.uint8), bounds)


def restored_text(text: str, model: np.ndarray) -> str:
    """One text with its disguised words restored."""
    new = [restored_texts(texts, partial(decode_word, model=model)) for texts in text_chunks(pa.array([text]))]
    return new[0].data.tobytes().decode()


def word_indicators(column: pa.Array, model: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words and stems of each restored text, with how often they stand there."""
    decode = lru_cache(maxsize=100_000)(partial(decode_word, model=model))
    for texts in text_chunks(column):
        texts = restored_texts(texts, decode)
        words = find_words(texts)
        owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        kinds, owners = [words.hashes], [owner]
        folded = PLAIN_WORDS[texts.data]
        for n in STEM_BYTES:
            long = np.flatnonzero(words.ends - words.starts > n)
            kinds.append(mixed(span_hashes(folded, words.starts[long], words.starts[long] + n) + np.uint64(n)))
            owners.append(owner[long])
        kind, text = np.concatenate(kinds) % np.uint64(linear.FEATURES), np.concatenate(owners)
        pairs = np.sort(text * linear.FEATURES + kind.astype(np.int64))
        opens = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]]) if len(pairs) else np.zeros(0, np.int64)
        times = np.diff(np.r_[opens, len(pairs)])
        pairs = pairs[opens]
        often = [pairs[times >= n] for n in TIMES]
        owners = np.concatenate(often) // linear.FEATURES
        features = np.concatenate([mixed((p % linear.FEATURES + n * linear.FEATURES).astype(np.uint64)) for n, p in zip(TIMES, often, strict=True)])
        owner, feature = linear.distinct_pairs(owners, features % np.uint64(linear.FEATURES))
        yield owner + texts.first, feature


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = linear.SAMPLE_TEXTS
) -> DataFrame:
    """(id, score) for each row of `docs`: the chance that its text is toxic.

    `labels` has the columns id and label, 1 for toxic. Only the text is an input of the score.
    The character model counts all texts; the classifier is fitted on at most `sample` labelled
    ones. Null counts as empty, and an empty text gets the score of a text without words.
    Repeated rows get equal scores; other columns of `docs` are ignored.
    """
    return scored(docs, labels, F.col(id_col), id_col, text_col, sample)


def scored(docs: DataFrame, labels: DataFrame, key: Column, id_col: str, text_col: str, sample: int) -> DataFrame:
    """(id, score) for each row of `docs`, where id is its `key`."""
    extract = partial(word_indicators, model=character_model(docs, text_col))
    model = linear.fit(docs, labels, extract, id_col, text_col, sample)
    return linear.score(docs.select(key.alias("key"), text_col), model, extract, "key", text_col)


def without_toxic_texts(
    docs: DataFrame, labels: DataFrame, threshold: float, id_col: str = "doc_id", text_col: str = "text", sample: int = linear.SAMPLE_TEXTS
) -> DataFrame:
    """The rows of `docs` whose toxicity score is below `threshold`, with all their columns."""
    key = row_key(id_col, text_col)
    toxic = scored(docs, labels, key, id_col, text_col, sample).where(F.col("score") >= threshold)
    return without_rows(docs, toxic.select("id"), key)
