"""Licence names and licence texts inside documents, found with a generalised suffix automaton.

The automaton accepts every run of words of every name and licence text. Reading a document
through it gives, for each word, the longest run ending there that stands in any of them (the
matching statistics). Names are read off those runs, and long runs are chained, text by text,
into the spans that a licence text covers.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.license_texts import LICENSE_NAMES, LICENSE_TEXTS
from dugout.llm.words import Words, find_words, text_chunks

#: Shorter runs of words are no evidence of a licence text, unless they are the whole of it.
LEAST_RUN = 5
#: Runs of one chain are at most this many words apart, in the document and in the licence text.
LARGEST_GAP = 30
#: The least share of a licence text's words that a chain must cover.
LEAST_COVER = 0.5

SPAN = "struct<label:string,named:boolean,first_word:bigint,last_word:bigint,cover:double>"


class Automaton(NamedTuple):
    """The suffix automaton of some word sequences, and what its states stand for."""

    vocabulary: np.ndarray  # word hashes, ascending
    steps: list[dict[int, int]]  # word number to next state, by state
    links: list[int]  # the state of the longest suffix that stands elsewhere too
    lengths: list[int]  # of the longest run of each state
    names: list[tuple[tuple[int, str], ...]]  # length and label of the names that end in the state's runs
    places: list[tuple[tuple[int, int], ...]]  # (text number, end) of the runs of the state
    labels: list[str]  # of the licence texts
    sizes: list[int]  # words of the licence texts
    shortest: int  # words of the shortest run that matters


def hashed_words(texts: list[str]) -> Iterator[np.ndarray]:
    for chunk in text_chunks(pa.array(texts, pa.string())):
        words = find_words(chunk)
        yield from np.split(words.hashes, words.bounds[1:-1])


def build_automaton(names: Mapping[str, str], texts: Mapping[str, str]) -> Automaton:
    """The automaton of all `names` and `texts`, built word by word. Those without a word are left out."""
    sequences = [s for s in hashed_words([*names.values(), *texts.values()])]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *sequences]))
    steps, links, lengths = [{}], [-1], [0]
    ends: list[list[tuple[int, int]]] = [[]]

    def add_state(length: int, link: int, step: dict[int, int]) -> int:
        steps.append(step)
        links.append(link)
        lengths.append(length)
        ends.append([])
        return len(steps) - 1

    def split(state: int, word: int, longer: int) -> int:
        """A state of its own for the runs of `longer` that end a run of `state` plus `word`."""
        copy = add_state(lengths[state] + 1, links[longer], dict(steps[longer]))
        links[longer] = copy
        while state >= 0 and steps[state].get(word) == longer:
            steps[state][word] = copy
            state = links[state]
        return copy

    def extend(last: int, word: int) -> int:
        known = steps[last].get(word)
        if known is not None:
            return known if lengths[known] == lengths[last] + 1 else split(last, word, known)
        new, state = add_state(lengths[last] + 1, 0, {}), last
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = links[state]
        if state >= 0:
            next_state = steps[state][word]
            links[new] = next_state if lengths[next_state] == lengths[state] + 1 else split(state, word, next_state)
        return new

    whole = []
    for number, sequence in enumerate(sequences):
        state = 0
        for place, word in enumerate(np.searchsorted(vocabulary, sequence).tolist()):
            state = extend(state, word)
            ends[state].append((number, place))
        whole.append(state)

    # A run stands wherever a longer one that it ends does, so places go up the links, names down.
    by_length = sorted(range(1, len(steps)), key=lengths.__getitem__)
    for state in reversed(by_length):
        if links[state] > 0:
            ends[links[state]] += ends[state]
    own: list[tuple[tuple[int, str], ...]] = [()] * len(steps)
    for label, state, sequence in zip(names, whole, sequences, strict=False):
        if len(sequence):
            own[state] += ((len(sequence), label),)
    for state in by_length:
        own[state] += own[links[state]]
    sizes = [len(s) for s in sequences[len(names) :]]
    places = [tuple((n - len(names), at) for n, at in own_ends if n >= len(names)) for own_ends in ends]
    runs = [len(s) for s in sequences[: len(names)] if len(s)] + [min(LEAST_RUN, n) for n in sizes if n]
    return Automaton(vocabulary, steps, links, lengths, own, places, list(texts), sizes, min(runs, default=1))


def matching_statistics(words: np.ndarray, opens: np.ndarray, automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """For each word the automaton's state and the length of the longest known run that ends there.

    `words` are vocabulary numbers; no run reaches back over a place marked in `opens`.
    """
    steps, links, lengths = automaton.steps, automaton.links, automaton.lengths
    states, sizes = [], []
    state = size = 0
    for word, fresh in zip(words.tolist(), opens.tolist(), strict=True):
        if fresh:
            state = size = 0
        while (step := steps[state].get(word)) is None:
            state = links[state]
            size = lengths[state]
        state, size = step, size + 1
        states.append(state)
        sizes.append(size)
    return np.array(states, np.int64), np.array(sizes, np.int64)


class Run(NamedTuple):
    """A run of words that a document shares with a licence text."""

    start: int  # in the document
    place: int  # in the licence text
    size: int


def chained(runs: list[Run]) -> list[tuple[int, int, int]]:
    """(first word, last word, words covered) of the best chains of runs, without overlap.

    In a chain, runs follow each other in the document as in the licence text, each at most
    LARGEST_GAP words after the one before. Overlapping parts count once.
    """
    runs = sorted(set(runs))
    best: list[tuple[int, int]] = []  # words covered up to a run, and the run before it
    near = 0
    reach = max((run.size for run in runs), default=0) + LARGEST_GAP
    for i, run in enumerate(runs):
        while runs[near].start < run.start - reach:
            near += 1
        options = [(run.size, -1)]
        for j in range(near, i):
            before = runs[j]
            gaps = run.start - before.start - before.size, run.place - before.place - before.size
            new = run.size + min(0, *gaps)
            if max(gaps) <= LARGEST_GAP and run.place > before.place and run.start > before.start and new > 0:
                options.append((best[j][0] + new, j))
        best.append(max(options))
    chains, used = [], set()
    for i in sorted(range(len(runs)), key=lambda i: (-best[i][0], i)):
        path = [i]
        while (before := best[path[-1]][1]) >= 0:
            path.append(before)
        if used.isdisjoint(path):
            chains.append((runs[path[-1]].start, runs[i].start + runs[i].size - 1, best[i][0]))
        used.update(path)
    kept: list[tuple[int, int, int]] = []
    for chain in chains:
        if all(chain[1] < other[0] or chain[0] > other[1] for other in kept):
            kept.append(chain)
    return sorted(kept)


def found_spans(words: Words, automaton: Automaton) -> Iterator[tuple[int, tuple]]:
    """(text number, span) for every name and every covered licence text, texts in order."""
    vocabulary = automaton.vocabulary
    if not len(vocabulary) or not len(words.hashes):
        return
    number = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[number] == words.hashes)
    if not len(known):
        return
    owner = np.searchsorted(words.bounds, known, "right") - 1
    opens = np.r_[True, (np.diff(known) != 1) | (np.diff(owner) != 0)]
    first = np.flatnonzero(opens)
    long = np.repeat(np.diff(np.r_[first, len(known)]) >= automaton.shortest, np.diff(np.r_[first, len(known)]))
    known, owner, opens = known[long], owner[long], opens[long]
    states, sizes = matching_statistics(number[known], opens, automaton)

    place = known - words.bounds[owner]
    named = np.array([bool(n) for n in automaton.names])
    ended = np.r_[opens[1:] | (sizes[1:] != sizes[:-1] + 1), True] if len(sizes) else opens
    least = min([LEAST_RUN, *[n for n in automaton.sizes if n]])
    runs: dict[tuple[int, int], list[Run]] = {}
    for i in np.flatnonzero(named[states] | (ended & (sizes >= least))).tolist():
        text, at, size = int(owner[i]), int(place[i]), int(sizes[i])
        for length, label in automaton.names[states[i]]:
            if length <= size:
                yield text, (label, True, at - length + 1, at, 1.0)
        if ended[i]:
            for licence, end in automaton.places[states[i]]:
                if size >= min(LEAST_RUN, automaton.sizes[licence]):
                    runs.setdefault((text, licence), []).append(Run(at - size + 1, end - size + 1, size))
    for (text, licence), own in runs.items():
        for start, last, covered in chained(own):
            cover = min(covered / automaton.sizes[licence], 1.0)
            if cover >= LEAST_COVER:
                yield text, (automaton.labels[licence], False, start, last, cover)


def scan_texts(batches: Iterator[pa.RecordBatch], automaton: Automaton) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, n_words, spans)."""
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            words = find_words(texts)
            spans: list[list[dict]] = [[] for _ in range(texts.last - texts.first)]
            for text, (label, named, first, last, cover) in found_spans(words, automaton):
                spans[text].append({"label": label, "named": named, "first_word": first, "last_word": last, "cover": cover})
            kind = pa.list_(pa.struct([("label", pa.string()), ("named", pa.bool_()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("cover", pa.float64())]))
            ids = batch.column(0).slice(texts.first, texts.last - texts.first)
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(words.bounds), pa.int64()), pa.array(spans, kind)], ["id", "n_words", "spans"])


def license_spans(
    docs: DataFrame, names: Mapping[str, str] = LICENSE_NAMES, texts: Mapping[str, str] = LICENSE_TEXTS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of `docs`: id, n_words and spans, an array of (label, named, first_word, last_word, cover).

    Words are runs of letters, digits and non-ASCII characters, compared without regard to A-Z
    or a-z; they count from 0. A span with `named` is a place of a name of `names`, word for
    word; all places are listed. The others are stretches in which runs of at least five words
    of a licence text follow each other, with `cover` the share of its words they hold, from
    0.5 on. Texts are read whole, whatever their length. Null counts as empty, an empty text has
    no words and no spans, repeated rows give equal rows, and other columns are ignored.
    """
    automaton = build_automaton(names, texts)
    sources = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {sources.schema['id'].dataType.simpleString()}, n_words long, spans array<{SPAN}>"
    return sources.mapInArrow(lambda batches: scan_texts(batches, automaton), schema)
