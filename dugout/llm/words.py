"""Word hashes of text columns, computed on Arrow buffers without a Python string per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on together up to this many bytes; a longer text is worked on alone.
CHUNK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = np.ones((2, 0), np.uint64)


def byte_classes(separators: bytes = b"") -> np.ndarray:
    """A table from byte to folded byte: 0 parts words, A-Z are lower-cased.

    Control characters and the space always part words. Without `separators` all other ASCII
    characters but letters and digits do so too.
    """
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[:33] = 0
    table[127] = 0
    apart = separators or bytes(c for c in range(33, 127) if not chr(c).isalnum())
    table[list(apart)] = 0
    return table


PLAIN_WORDS = byte_classes()


class Texts(NamedTuple):
    """Some rows of a text column: their range and their UTF-8 bytes with the bounds of each text."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """The words of some texts: hashes, the word range of each text, and where each word stands."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a column in order, in runs of about `limit` bytes; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield Texts(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, one for each input value."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of the multiplier and of its inverse modulo 2**64; kept for texts of usual length."""
    global _powers
    if _powers.shape[1] >= n:
        return _powers
    size = max(n, CHUNK_BYTES * 2)
    table = np.empty((2, size), np.uint64)
    for row, base in zip(table, (_MULTIPLIER, _INVERSE), strict=True):
        row[0] = 1
        row[1:] = base
        np.multiply.accumulate(row, out=row)
    if size <= CHUNK_BYTES * 2:
        _powers = table
    return table


def span_sums(folded: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends of byte spans to sums that are equal for equal spans.

    Equal spans have equal sums wherever they stand, in every process.
    """
    power = _powers_up_to(len(folded))
    total = np.zeros(len(folded) + 1, np.uint64)
    np.cumsum(folded * power[0, : len(folded)], out=total[1:])
    return lambda starts, ends: (total[ends] - total[starts]) * power[1][starts]


def span_hashes(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Well-spread hashes of byte spans, equal for equal spans."""
    return mixed(span_sums(folded)(starts, ends))


def find_words(texts: Texts, table: np.ndarray = PLAIN_WORDS) -> Words:
    """All words of the texts; a word ends where its text ends."""
    n = len(texts.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts.bounds), np.int64), none, none)
    folded = table[texts.data]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = folded != 0
    cut = np.zeros(n + 1, bool)
    cut[texts.bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (cut[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (cut[1:] | ~inside[2:])) + 1
    return Words(span_hashes(folded, starts, ends), np.searchsorted(starts, texts.bounds), starts, ends)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of n words, and which of them lie within one text."""
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    hashes = words.hashes[:count].copy()
    for i in range(1, n):
        hashes = hashes * np.uint64(_MULTIPLIER) + words.hashes[i : count + i]
    whole = np.ones(count + n, bool)
    for i in range(1, n):
        whole[np.maximum(words.bounds[1:] - i, 0)] = False
    whole = whole[:count]
    return mixed(hashes), whole
