"""Benchmark passages in training texts: rare n-gram seeds, then Smith-Waterman alignment.

An alignment that scores `least` of an item's n words breaks off less often than it goes on: it
holds at least least * n - 1 pairs of neighbouring words of the item. So it must hold one of the
item's rarest pairs, if as many are looked for as it can lack, and one more. Frequent pairs are
never looked for, and no good alignment is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dugout.llm.rows import row_key, without_rows
from dugout.llm.words import find_words, mixed, ngrams, text_chunks

SEED_WORDS = 2
#: Shorter items are no evidence.
SHORTEST_ITEM = 3
LEAST_SCORE = 0.5
#: Test items are searched for in blocks of about this many characters, so that a block fits every task.
BLOCK_CHARS = 8_000_000
_FILTER_BITS = 22
#: Words and seed hits that are worked on together.
_FILTER_WORDS, _ALIGNED_WORDS, _HITS = 1 << 18, 1 << 14, 1 << 20


class Seeds(NamedTuple):
    """The seeds of one block of test items."""

    ids: list  # of the items
    words: np.ndarray  # of all items
    bounds: np.ndarray  # of the words of each item
    grams: np.ndarray  # distinct n-grams, ascending
    use: np.ndarray  # n-gram number, item number and place in the item, by n-gram number


def item_blocks(items: DataFrame, id_col: str, text_col: str, limit: int = BLOCK_CHARS) -> Iterator[list[Row]]:
    """The items in blocks of about `limit` characters; only one block is in memory at a time."""
    block, size = [], 0
    for row in items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").toLocalIterator():
        block.append(row)
        size += len(row.text)
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def block_seeds(block: list[Row]) -> Seeds:
    """Every n-gram of every item of the block."""
    words, grams, use = [], [], []
    for texts in text_chunks(pa.array([row.text for row in block])):
        found = find_words(texts)
        hashes, _ = ngrams(found, SEED_WORDS)
        for i, (first, last) in enumerate(zip(found.bounds[:-1], found.bounds[1:], strict=True)):
            words.append(found.hashes[first:last])
            own = hashes[first : last - SEED_WORDS + 1] if last - first >= SHORTEST_ITEM else hashes[:0]
            grams.append(own)
            use.append(np.column_stack([np.full(len(own), texts.first + i), np.arange(len(own))]))
    distinct, number = np.unique(np.concatenate(grams), return_inverse=True)
    use = np.column_stack([number, np.concatenate(use)]).astype(np.int64)
    bounds = np.cumsum([0, *map(len, words)])
    return Seeds([row.id for row in block], np.concatenate(words), bounds, distinct, use[np.argsort(number, kind="stable")])


def count_grams(batches: Iterator[pa.RecordBatch], grams: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(text) to (number, times) of the n-grams of `grams` that the partition holds."""
    find, times = seed_finder(grams), np.zeros(len(grams), np.int64)
    for batch in batches:
        for texts in text_chunks(batch.column(0)):
            times += np.bincount(find(*ngrams(find_words(texts), SEED_WORDS))[1], minlength=len(grams))
    seen = np.flatnonzero(times)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(times[seen])], ["number", "times"])


def rarest_seeds(seeds: Seeds, times: np.ndarray, least: float) -> Seeds:
    """The seeds without each item's most frequent n-grams, as many as a good alignment must hold less one."""
    number, item, place = seeds.use.T
    order = np.lexsort((place, times[number], item))
    rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    words = np.diff(seeds.bounds)[item[order]]
    held = np.maximum(np.ceil(least * words - 1e-9).astype(np.int64) - 1, 1)
    use = seeds.use[np.sort(order[rank < words - held])]
    kept, number = np.unique(use[:, 0], return_inverse=True)
    return seeds._replace(grams=seeds.grams[kept], use=np.column_stack([number, use[:, 1:]]))


def seed_finder(grams: np.ndarray):
    """A function from hashes to the places of those in `grams`, and their numbers there."""
    mask = np.uint64((1 << _FILTER_BITS) - 1)
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[(grams & mask).astype(np.int64)] = True

    def find(hashes: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(maybe[(hashes & mask).astype(np.int64)] & whole)
        number = np.minimum(np.searchsorted(grams, hashes[at]), len(grams) - 1)
        hit = grams[number] == hashes[at]
        return at[hit], number[hit]

    return find


def local_alignments(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the best Smith-Waterman score of an item within a text, and the word of the text after which it ends.

    A word in common counts 1; another word, a missing one and an added one cost 1 each.
    """
    texts = np.ascontiguousarray(texts.T)
    column = np.arange(len(texts) + 1, dtype=np.int32)[:, None]
    row = np.zeros((len(texts) + 1, len(items)), np.int32)
    best, end = np.zeros((2, len(items)), np.int64)
    for word in items.T:
        step = np.maximum(row - 1, 0)
        np.maximum(step[1:], row[:-1] + 2 * (texts == word).astype(np.int32) - 1, out=step[1:])
        step += column
        row = np.maximum.accumulate(step, axis=0, out=step)
        row -= column
        top = row.max(axis=0)
        better = np.flatnonzero(top > best)
        best[better], end[better] = top[better], row[:, better].argmax(axis=0)
    return best, end


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, in one row."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def runs_within(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Neighbours whose sizes add up to `limit` at most; a larger one stands alone."""
    total, first = np.cumsum(sizes), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(total, total[first] - sizes[first] + limit, "right")))
        yield slice(first, last)
        first = last


def may_align(item: np.ndarray, left: np.ndarray, right: np.ndarray, seeds: Seeds, hashes: np.ndarray, least: float) -> np.ndarray:
    """Whether each item has enough words in common with the words `left` to `right` to reach the score `least`.

    An alignment pairs each word of the item with another equal word of the text, so neither
    side has fewer equal words than the score. Different words may share a slot, which only
    lets more pass.
    """
    result = np.zeros(len(item), bool)
    lengths = seeds.bounds[item + 1] - seeds.bounds[item]
    mask = np.uint64((1 << _FILTER_BITS) - 1)
    slots = np.zeros(1 << _FILTER_BITS, bool)

    def in_common(own: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        slots[others] = True
        total = np.r_[0, np.cumsum(slots[own])]
        slots[others] = False
        ends = np.cumsum(sizes)
        return total[ends] - total[ends - sizes]

    for part in runs_within(right - left + lengths, _FILTER_WORDS):
        salt = mixed(np.arange(1, len(item[part]) + 1, dtype=np.uint64))
        slot = lambda words, sizes, salt=salt: (mixed(words ^ np.repeat(salt, sizes)) & mask).astype(np.int64)
        width = right[part] - left[part]
        of_text = slot(hashes[spread(left[part], width)], width)
        of_item = slot(seeds.words[spread(seeds.bounds[item[part]], lengths[part])], lengths[part])
        common = np.minimum(in_common(of_item, of_text, lengths[part]), in_common(of_text, of_item, width))
        result[part] = common >= least * lengths[part]
    return result


def aligned_passages(item: np.ndarray, left: np.ndarray, right: np.ndarray, seeds: Seeds, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score of each item within the words `left` to `right`, 1 for a whole copy, and the word after which it ends."""
    lengths, widths = seeds.bounds[item + 1] - seeds.bounds[item], right - left
    order = np.lexsort((widths, lengths))
    score, end = np.zeros(len(item)), np.zeros(len(item), np.int64)
    for same_length in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for part in runs_within(widths[same_length], _ALIGNED_WORDS):
            rows = same_length[part]
            n, width = int(lengths[rows[0]]), int(widths[rows].max())
            texts = np.zeros((len(rows), width), np.uint64)  # no word has the hash 0
            texts[np.arange(width) < widths[rows, None]] = hashes[spread(left[rows], widths[rows])]
            best, last = local_alignments(seeds.words[seeds.bounds[item[rows], None] + np.arange(n)], texts)
            score[rows], end[rows] = best / n, left[rows] + last
    return score, end


def find_items(batches: Iterator[pa.RecordBatch], seeds: Seeds, least: float) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, item, score, first_word, last_word) for each text and item with a good alignment."""
    find = seed_finder(seeds.grams)
    opens = np.searchsorted(seeds.use[:, 0], np.arange(len(seeds.grams) + 1))
    for batch in batches:
        rows, items, scores, firsts, lasts = [], [], [], [], []
        for texts in text_chunks(batch.column(1)):
            words = find_words(texts)
            hits, numbers = find(*ngrams(words, SEED_WORDS))
            times = opens[numbers + 1] - opens[numbers]
            found: dict[tuple[int, int], tuple[float, int, int]] = {}
            for part in runs_within(times, _HITS):
                at = np.repeat(hits[part], times[part])
                item, place = seeds.use[spread(opens[numbers[part]], times[part]), 1:].T
                owner = np.searchsorted(words.bounds, at, "right") - 1
                # Hits of one item whose copies would start within an item's length are one passage.
                start = at - place
                order = np.lexsort((start, item, owner))
                owner, item, start = owner[order], item[order], start[order]
                length = seeds.bounds[item + 1] - seeds.bounds[item]
                apart = np.r_[True, (np.diff(owner) != 0) | (np.diff(item) != 0) | (np.diff(start) > length[1:])]
                first = np.flatnonzero(apart)
                last = np.r_[first[1:], len(start)] - 1
                owner, item, length = owner[first], item[first], length[first]
                # A good alignment has at most this many added or missing words.
                slack = ((1 - least) * length).astype(np.int64) + 1
                left = np.maximum(start[first] - slack, words.bounds[owner])
                right = np.minimum(start[last] + length + slack, words.bounds[owner + 1])
                likely = may_align(item, left, right, seeds, words.hashes, least)
                owner, item, length, left, right = (x[likely] for x in (owner, item, length, left, right))
                score, end = aligned_passages(item, left, right, seeds, words.hashes)
                for i in np.flatnonzero(score >= least):
                    key = int(owner[i]), int(item[i])
                    if score[i] > found.get(key, (0,))[0]:
                        after = int(end[i] - words.bounds[owner[i]])
                        found[key] = float(score[i]), max(after - int(length[i]), 0), after - 1
            for (o, i), (score, begin, end) in found.items():
                rows.append(texts.first + o)
                items.append(seeds.ids[i])
                scores.append(score)
                firsts.append(begin)
                lasts.append(end)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array(items, pa.int64()),
                pa.array(scores, pa.float64()),
                pa.array(firsts, pa.int64()),
                pa.array(lasts, pa.int64()),
            ],
            ["id", "item_id", "score", "first_word", "last_word"],
        )


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    least: float = LEAST_SCORE,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row for each text and test item that it holds: id, item_id, score, first_word, last_word.

    The score is that of the best local alignment of the item's words, 1 for a whole exact
    copy; `least` is the lowest that counts. first_word and last_word say about where it stands.
    Words are compared without case and punctuation. A text is aligned with an item wherever it
    has one of the item's rarer pairs of words, counted over all texts, unless they have too few
    words in common for the score. Items of fewer than three words are too short to be evidence and are never found;
    neither are null texts. Rows with a null id are matched too. Item ids must be integers;
    repeated rows match each.

    Items are taken in blocks of bounded size, and all texts are read twice for each block.
    """
    sources = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = sources.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, item_id long, score double, first_word long, last_word long"
    result = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, item_id_col, item_text_col):
        seeds = block_seeds(block)
        if not len(seeds.grams):
            continue
        counted = sources.select("text").mapInArrow(lambda batches, grams=seeds.grams: count_grams(batches, grams), "number long, times long")
        counts = counted.groupBy("number").agg(F.sum("times").alias("times")).toArrow()  # at most one row for each n-gram of the block
        times = np.zeros(len(seeds.grams), np.int64)
        times[counts["number"].to_numpy()] = counts["times"].to_numpy()
        seeds = rarest_seeds(seeds, times, least)
        result = result.union(sources.mapInArrow(lambda batches, seeds=seeds: find_items(batches, seeds, least), schema))
    return result


def without_benchmark_texts(docs: DataFrame, items: DataFrame, least: float = LEAST_SCORE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that hold no test item, with all their columns."""
    key = row_key(id_col, text_col)
    hit = benchmark_matches(docs.select(key.alias("key"), text_col), items, least, "key", text_col)
    return without_rows(docs, hit.select("id"), key)
