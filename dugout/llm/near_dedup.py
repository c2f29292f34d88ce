"""Near duplicates by Order MinHash sketches and a banded alignment of the candidates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.components import component_labels
from dugout.llm.rows import checkpointed, without_rows
from dugout.llm.words import Words, find_words, mixed, ngrams, text_chunks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: So many that two texts with an alignment of 0.9 meet in some bucket without the texts that only
#: share a passage with them, even if thousands share 70 % of it.
SKETCHES = 40
#: Stands for a missing id and comes after all others.
NO_ID = (1 << 63) - 1
_POSITION = np.uint64((1 << 32) - 1)
_LARGEST = np.uint64((1 << 64) - 1)


def occurrence_numbers(keys: np.ndarray) -> np.ndarray:
    """For each key, how many equal keys stand before it."""
    numbers = np.zeros(len(keys), np.uint64)
    ordered = np.sort(keys)
    repeated_keys = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated_keys):
        return numbers
    at = np.minimum(np.searchsorted(repeated_keys, keys), len(repeated_keys) - 1)
    repeated = np.flatnonzero(repeated_keys[at] == keys)
    repeated = repeated[np.argsort(keys[repeated], kind="stable")]
    opens = np.flatnonzero(np.r_[True, keys[repeated][1:] != keys[repeated][:-1]])
    sizes = np.diff(np.r_[opens, len(repeated)])
    numbers[repeated] = np.arange(len(repeated)) - np.repeat(opens, sizes)
    return numbers


def order_sketches(words: Words, k: int = SHINGLE_WORDS, sketches: int = SKETCHES) -> np.ndarray:
    """A row of sketches for each text; all 0 for a text of fewer than `k` words.

    The runs of k words are labelled with their occurrence number. Each sketch takes the two
    labelled runs with the least hashes and joins them in text order. So it agrees for two texts
    only if both hold the same two runs in the same order.
    """
    result = np.zeros((len(words.bounds) - 1, sketches), np.uint64)
    grams, whole = ngrams(words, k)
    counts = np.maximum(np.diff(words.bounds) - k + 1, 0)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return result
    counts = counts[filled]
    starts = np.cumsum(counts) - counts
    owner = np.repeat(mixed(np.arange(1, len(filled) + 1, dtype=np.uint64)), counts)
    grams = grams[whole]
    labelled = grams + occurrence_numbers(grams ^ owner) * np.uint64(0x9E3779B97F4A7C15)
    place = (np.arange(len(grams)) - np.repeat(starts, counts)).astype(np.uint64) & _POSITION
    for j in range(sketches):
        seed = np.uint64(mixed(np.array([j + 1], np.uint64))[0])
        ranked = (mixed(labelled ^ seed) & ~_POSITION) | place
        least = (np.minimum.reduceat(ranked, starts) & _POSITION).astype(np.int64)
        ranked[starts + least] = _LARGEST
        second = np.where(counts > 1, (np.minimum.reduceat(ranked, starts) & _POSITION).astype(np.int64), least)
        left, right = labelled[starts + np.minimum(least, second)], labelled[starts + np.maximum(least, second)]
        result[filled, j] = mixed(left + mixed(right + seed))
    return result


def copy_hashes(words: Words) -> np.ndarray:
    """For each text a hash of its words in their order."""
    place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.bounds[:-1], np.diff(words.bounds)).astype(np.uint64)
    total = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(mixed(words.hashes + mixed(place + np.uint64(1))), out=total[1:])
    return (total[words.bounds[1:]] - total[words.bounds[:-1]]).view(np.int64)


def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, text_hash) to (id, text_hash, copy, n_words, buckets); the buckets are the sketches."""
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            words = find_words(texts)
            counts = np.diff(words.bounds)
            buckets = order_sketches(words)
            size = np.where(counts >= SHINGLE_WORDS, buckets.shape[1], 0)
            lists = pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum(size)], pa.int32()), pa.array(buckets[size > 0].ravel().view(np.int64))
            )
            rows = [column.slice(texts.first, texts.last - texts.first) for column in (batch.column(0), batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [*rows, pa.array(copy_hashes(words)), pa.array(counts, pa.int64()), lists], ["id", "text_hash", "copy", "n_words", "buckets"]
            )


def word_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) to (node, words): four bytes for each word."""
    for batch in batches:
        for texts in text_chunks(batch.column(0)):
            words = find_words(texts)
            data = (words.hashes >> np.uint64(32)).astype(np.uint32)
            sequences = pa.Array.from_buffers(
                pa.binary(), len(words.bounds) - 1, [None, pa.py_buffer((words.bounds * 4).astype(np.int32)), pa.py_buffer(data)]
            )
            yield pa.RecordBatch.from_arrays([pa.array(copy_hashes(words)), sequences], ["node", "words"])


def _aligned_short(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Rows of the alignment as the bits of one integer: a 0 bit is a step of the common length."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    whole = (1 << len(a)) - 1
    row, within = whole, (1 << 2 * band + 1) - 1
    for j, word in enumerate(b.tolist()):
        if hit := places.get(word):
            hit &= row & (within << j - band if j > band else within >> band - j)
            row = (row + hit | row - hit) & whole
    return len(a) - row.bit_count()


def _aligned_long(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """The same with a numpy row that moves along the diagonal, so that memory follows the band."""
    padded = np.full(len(a) + 3 * band + 2, -1, np.int64)
    padded[band : band + len(a)] = a
    row = np.zeros(2 * band + 2, np.int64)
    for j, word in enumerate(b.tolist()):
        if j >= len(a) + band:
            break
        step = row[:-1] + (padded[j : j + 2 * band + 1] == word)
        np.maximum(step, row[1:], out=step)
        np.maximum.accumulate(step, out=row[:-1])
        row[-1] = row[-2]
    return int(row.max())


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of the words of both sequences that a banded alignment pairs up; 0 if it is surely below `least`.

    Words pair up in order, at most `band` places off the diagonal. The band is as wide as
    texts of that similarity can need, so it loses no pairing that matters. The words in common
    without regard to order are an upper bound that dismisses most other candidates.
    """
    total = len(a) + len(b)
    if not total:
        return 1.0
    if 2 * min(len(a), len(b)) < least * total:
        return 0.0
    words, counts_a = np.unique(a, return_counts=True)
    others, counts_b = np.unique(b, return_counts=True)
    _, left, right = np.intersect1d(words, others, assume_unique=True, return_indices=True)
    if 2 * np.minimum(counts_a[left], counts_b[right]).sum() < least * total:
        return 0.0
    band = int((1 - least) * total) + 1
    if max(len(a), len(b)) <= 8192:
        return 2 * _aligned_short(a, b, band) / total
    narrow = 64
    while narrow < band:  # pairings in a narrower band are a lower bound
        if (found := 2 * _aligned_long(a, b, narrow) / total) >= least:
            return found
        narrow *= 8
    return 2 * _aligned_long(a, b, band) / total


def verify_pairs(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """(a, b, words_a, words_b) to the pairs (a, b) that are similar enough."""
    for batch in batches:
        sides = [[np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(i)] for i in (2, 3)]
        similar = pa.array([similarity(a, b, least) >= least for a, b in zip(*sides, strict=True)], pa.bool_())
        yield batch.select([0, 1]).filter(similar)


def classified_rows(docs: DataFrame, id_col: str, text_col: str, least: float) -> DataFrame:
    """The columns of `near_duplicates`, and text_hash of the row's text."""
    known_id = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    sources = docs.select(known_id.alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    sketched = checkpointed(sources.mapInArrow(sketch_texts, "id long, text_hash long, copy long, n_words long, buckets array<long>"))
    # Texts with equal words are one node, named by the hash of their words.
    nodes = sketched.where(F.size("buckets") > 0).select(F.col("copy").alias("node"), "n_words", "buckets").dropDuplicates(["node"])
    members = nodes.select("node", "n_words", F.explode("buckets").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min(F.struct("node", "n_words")).alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    shorter, longer = F.least("n_words", "centre.n_words"), F.greatest("n_words", "centre.n_words")
    pairs = checkpointed(
        members.join(centres, "bucket")
        .where((F.col("node") != F.col("centre.node")) & (2 * shorter >= least * (shorter + longer)))
        .select(F.col("node").alias("a"), F.col("centre.node").alias("b"))
        .distinct()
    )

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sequences = sources.select("text").mapInArrow(word_sequences, "node long, words binary").join(wanted, "node", "left_semi").dropDuplicates(["node"])
    side = lambda own, words: pairs.join(sequences.withColumnRenamed("node", own), own).select("a", "b", F.col("words").alias(words))
    links = checkpointed(
        side("a", "words_a")
        .join(side("b", "words_b"), ["a", "b"])
        .mapInArrow(lambda batches: verify_pairs(batches, least), pairs.schema)
    )

    labels = component_labels(links)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    linked = labels.join(degree, "node").select(F.col("node").alias("copy"), "label", "links")
    rows = sketched.select("id", "copy", "text_hash").join(linked, "copy", "left").withColumn("class", F.coalesce("label", "copy"))
    row = F.struct("id", "copy", "text_hash")
    classes = rows.groupBy("class").agg(F.count("*").alias("class_size"), F.min(row).alias("first"))
    known = lambda value: F.when(value != NO_ID, value)
    return rows.join(classes, "class").select(
        known(F.col("id")).alias("id"),
        known(F.col("first.id")).alias("class_id"),
        "class_size",
        F.coalesce("links", F.lit(0)).alias("links"),
        (row == F.col("first")).alias("kept"),
        "text_hash",
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """One row per row of `docs`: id, class_id, class_size, links and kept.

    Two texts are linked when at least `least` of their words pair up in order; a class holds
    all texts that links connect. Words are compared without case, punctuation and white
    space. class_id is the least id of the class and `kept` marks the row that has it; links
    counts the verified links of the row's text. Texts with equal words are one class from the
    start, so are all texts without a word, and texts of fewer than five words have no other
    class. Ids must be integers. Rows that repeat an id are judged each by its text; rows that
    repeat id and text are marked alike. Rows without an id are dropped if their class has an
    id, else kept with a null class_id.

    In every bucket of equal sketches, each text becomes a candidate with the bucket's first
    text only. So a bucket of n texts makes n - 1 pairs. Two texts that a dissimilar first text
    keeps apart in one bucket meet in another. Of pairs in which every tenth of 120 words
    differs, all were found alone, and 97 % where 3,000 other texts shared 70 % of the words.
    """
    return classified_rows(docs, id_col, text_col, least).drop("text_hash")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """The rows of `docs` that `near_duplicates` keeps, with all their columns; of rows that repeat id and text, one."""
    dropped = classified_rows(docs, id_col, text_col, least).where("not kept").select(F.struct("id", "text_hash"))
    key = F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"))
    return without_rows(docs, dropped, key, once=True)
