"""SentencePiece encodings drawn without replacement, and their decoding.

All segmentations of a text into pieces form a lattice. Gumbel noise on their log chances makes
the k largest perturbed values a sample of k distinct segmentations. An A* search finds these
without listing the others: what is left after each choice on a path has an exact perturbed
bound, and the largest bound is opened next. The noise is a hash of the row's key and the place,
so a row gets the same segmentations in every run and partition.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from dugout.llm.words import CHUNK_BYTES, Texts, mixed, span_hashes, span_sums, text_chunks

SAMPLES = 2
#: Ways that leave a path after its chance has fallen by e to the power of this wait until all others are drawn.
NEGLIGIBLE = 40.0
#: A task keeps the lattices of the words it has met up to this many arcs, then starts afresh.
KEPT_ARCS = 4_000_000
#: The vocabulary's table has two to the power of this many slots.
SLOT_BITS = 20
_PLACE = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """Pieces as the bytes that they stand for, with a space for the word mark."""

    sums: np.ndarray  # of the pieces' bytes, ordered by slot
    ids: np.ndarray  # in the same order
    slots: np.ndarray  # number of the first piece of each slot, or that of no piece
    crowd: int  # most pieces in one slot
    scores: np.ndarray  # log chance by id
    texts: pa.Array  # by id
    byte_ids: np.ndarray  # id of the piece for each single byte
    longest: int
    alone: np.ndarray  # bytes that stand in no piece of two or more bytes


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """The pieces of a .model file.

    A BPE file has ranks in place of log chances; the chance of a piece then falls with its
    rank as word frequencies do, in inverse proportion.
    """
    model = SentencePieceProcessor(model_file=path)
    count = model.get_piece_size()
    usual = [i for i in range(count) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    texts, byte_ids = [b""] * count, np.zeros(256, np.int64)
    for i in range(count):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:5], 16)
            texts[i], byte_ids[value] = bytes([value]), i
    for i in usual:
        texts[i] = model.id_to_piece(i).replace("▁", " ").encode()
    scores = np.array([model.get_score(i) for i in range(count)])
    if (scores == np.round(scores)).all():
        scores = -np.log(np.clip(-scores, 0, count) + 2)
    scores[byte_ids] = scores[usual].min() - 1
    joined = np.frombuffer(b"".join(texts[i] for i in usual), np.uint8)
    ends = np.cumsum([len(texts[i]) for i in usual])
    starts = np.r_[0, ends[:-1]]
    sums = span_sums(joined)(starts, ends)
    order = np.argsort(slot_numbers(sums))
    taken, first, crowd = np.unique(slot_numbers(sums[order]), return_index=True, return_counts=True)
    slots = np.full(1 << SLOT_BITS, -1, np.int32)
    slots[taken] = first
    alone = np.ones(256, bool)
    alone[list({byte for i in usual if len(texts[i]) > 1 for byte in texts[i]})] = False
    alone[128:] = False
    pieces = pa.array(texts, pa.large_binary())
    return Vocabulary(sums[order], np.array(usual)[order], slots, int(crowd.max()), scores, pieces, byte_ids, max(map(len, texts)), alone)


def slot_numbers(sums: np.ndarray) -> np.ndarray:
    """The slot of the vocabulary's table in which to look for a span with this sum."""
    return (sums * _PLACE >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def find_pieces(sums: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Which of the spans with these sums are pieces, and the ids of those."""
    number = vocabulary.slots[slot_numbers(sums)]
    maybe = np.flatnonzero(number >= 0)
    number, wanted = number[maybe], sums[maybe]
    last = len(vocabulary.sums) - 1
    for _ in range(vocabulary.crowd - 1):
        number = np.minimum(number + (vocabulary.sums[number] != wanted), last)
    hit = vocabulary.sums[number] == wanted
    return maybe[hit], vocabulary.ids[number[hit]]


class Lattice(NamedTuple):
    """All ways through some words. The arcs that leave one node stand together."""

    start: np.ndarray  # first node of each word
    opens: np.ndarray  # first arc of each node, and the count of all arcs
    reach: np.ndarray  # node plus the chance of its arcs up to this one
    target: np.ndarray  # node where the arc ends; -1 at the end of a word
    piece: np.ndarray
    log_chance: np.ndarray  # of the arc among all ways on from its node


def build_lattice(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary, sharpness: float) -> Lattice:
    """The lattice of the words data[starts:ends], with chances from a backward sum over all ways."""
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(sizes)), sizes)
    flat = data[np.arange(len(word)) + (starts - first)[word]]
    left = (first + sizes)[word] - np.arange(len(word))  # bytes up to the end of the word
    at, nth, size, piece = [], [], [], []
    counts = np.zeros(len(flat), np.int64)  # arcs that leave each place
    covered = np.zeros(len(flat), bool)
    characters = np.flatnonzero((flat & 0xC0) != 0x80)
    character_size = np.diff(np.r_[characters, len(flat)])
    size_at = np.zeros(len(flat), np.int64)
    size_at[characters] = character_size

    def add(places: np.ndarray, n: int, pieces: np.ndarray) -> None:
        at.append(places)
        nth.append(counts[places])
        size.append(np.full(len(places), n))
        piece.append(pieces)
        counts[places] += 1

    places = np.arange(len(flat))
    span_sum = span_sums(flat)
    for n in range(1, vocabulary.longest + 1):
        places = places[left[places] >= n]
        if not len(places):
            break
        hit, pieces = find_pieces(span_sum(places, places + n), vocabulary)
        add(places[hit], n, pieces)
        covered[places[hit]] |= size_at[places[hit]] == n
    # A character without a piece of its own is written as its bytes.
    bare = np.flatnonzero(~np.repeat(covered[characters], character_size))
    add(bare, 1, vocabulary.byte_ids[flat[bare]])

    # Nodes stand by their distance from the end of the word, so that the sums can go backwards.
    nodes = np.flatnonzero(counts)
    distance = left[nodes]
    order = np.argsort(distance.astype(np.uint16) if len(distance) and distance.max() < 1 << 16 else distance, kind="stable")
    nodes, distance = nodes[order], distance[order]
    counts = counts[nodes]
    opens = np.cumsum(counts) - counts
    slot = np.zeros(len(flat), np.int64)
    slot[nodes] = opens
    at, nth = np.concatenate(at), np.concatenate(nth)
    slot = slot[at] + nth
    target, ordered = np.empty(len(at), np.int64), np.empty(len(at), np.int64)
    target[slot] = at + word[at] + np.concatenate(size)  # one more node for the end of each word
    ordered[slot] = np.concatenate(piece)
    piece = ordered
    node = nodes + word[nodes]
    rank = np.full(len(flat) + len(sizes), -1)
    rank[node] = np.arange(len(node))
    score = vocabulary.scores[piece] * sharpness
    beyond = np.zeros(len(rank))
    for low, high in zip(*(lambda cut: (cut[:-1], cut[1:]))(np.r_[np.flatnonzero(np.r_[True, distance[1:] != distance[:-1]]), len(opens)]), strict=True):
        arcs = slice(opens[low], opens[high] if high < len(opens) else len(at))
        score[arcs] += beyond[target[arcs]]
        beyond[node[low:high]] = np.logaddexp.reduceat(score[arcs], opens[low:high] - opens[low])
    log_chance = score - np.repeat(beyond[node], counts)
    total = np.cumsum(np.exp(log_chance))
    reach = np.minimum(total - np.repeat(np.r_[0, total[opens[1:] - 1]], counts), 1)
    reach[np.r_[opens[1:], len(at)] - 1] = 1
    reach += np.repeat(np.arange(len(opens)), counts)
    return Lattice(rank[first + np.arange(len(sizes))], np.r_[opens, len(at)], reach, rank[target], piece, log_chance)


class GrowingArray:
    """An array with room to take up more values without copying the earlier ones each time."""

    def __init__(self, dtype: type):
        self.room, self.size = np.empty(0, dtype), 0

    def extend(self, values: np.ndarray) -> np.ndarray:
        """Take up the values and return the whole array."""
        size = self.size + len(values)
        if size > len(self.room):
            room = np.empty(max(size, 2 * len(self.room)), self.room.dtype)
            room[: self.size] = self.room[: self.size]
            self.room = room
        self.room[self.size : size] = values
        self.size = size
        return self.room[:size]


class GrowingLattice:
    """A lattice to which words are added at the end."""

    def __init__(self):
        self.parts = Lattice(*map(GrowingArray, (np.int64, np.int64, np.float64, np.int32, np.int32, np.float64)))

    def extend(self, more: Lattice) -> Lattice:
        """Take up the words of `more` and return the whole lattice."""
        own = self.parts
        nodes, arcs = max(own.opens.size - 1, 0), own.target.size
        own.opens.size = nodes  # the count of arcs at the end gives way to the next node
        return Lattice(
            own.start.extend(more.start + nodes),
            own.opens.extend(more.opens + arcs),
            own.reach.extend(more.reach + nodes),
            own.target.extend(np.where(more.target < 0, -1, more.target + nodes)),
            own.piece.extend(more.piece),
            own.log_chance.extend(more.log_chance),
        )


class KnownWords:
    """The lattice of the words met so far, so that a frequent word is worked out once."""

    def __init__(self, vocabulary: Vocabulary, sharpness: float):
        self.vocabulary, self.sharpness = vocabulary, sharpness
        self.forget()

    def forget(self) -> None:
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.growing, self.lattice = GrowingLattice(), None

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each hash the word's number in the lattice, and whether the word is known."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.numbers[at], self.hashes[at] == hashes

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The numbers of the words data[starts:ends] in `lattice`, which takes up the new ones."""
        if self.lattice and len(self.lattice.target) > KEPT_ARCS:
            self.forget()
        hashes = span_hashes(data, starts, ends)
        numbers, known = self.find(hashes)
        if known.all():
            return numbers
        new = np.flatnonzero(~known)
        distinct, example, which = np.unique(hashes[new], return_index=True, return_inverse=True)
        example = new[example]
        added = build_lattice(data, starts[example], ends[example], self.vocabulary, self.sharpness)
        count = len(self.hashes)
        self.lattice = self.growing.extend(added)
        numbers[new] = which + count
        merged = np.r_[self.hashes, distinct]
        order = np.argsort(merged, kind="stable")
        self.hashes, self.numbers = merged[order], np.r_[self.numbers, np.arange(count, count + len(distinct))][order]
        return numbers


def uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, fixed by the keys, and far enough from both ends to be added to a rank."""
    return np.clip((mixed(keys + _PLACE) >> np.uint64(11)).astype(np.float64) / (1 << 53), 1e-9, 1 - 1e-9)


def chosen_arcs(lattice: Lattice, node: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """For each node the arc in whose share of the chances the number falls; longer pieces, mostly likelier, come first."""
    arc, least = lattice.opens[node + 1] - 1, lattice.opens[node]
    aim = node + chance
    moving = np.flatnonzero(arc > least)
    while len(moving):
        moving = moving[lattice.reach[arc[moving] - 1] >= aim[moving]]
        arc[moving] -= 1
        moving = moving[arc[moving] > least[moving]]
    return arc


def random_paths(lattice: Lattice, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One independent path through each of the given words: all arcs in order, and where each word's begin."""
    active, node, steps = np.arange(len(words)), lattice.start[words], []
    length = np.zeros(len(words), np.int64)
    while len(active):
        chosen = chosen_arcs(lattice, node, uniform(keys[active] + np.uint64(len(steps))))
        steps.append((active, chosen))
        length[active] += 1
        node = lattice.target[chosen]
        on = node >= 0
        active, node = active[on], node[on]
    begins = np.r_[0, np.cumsum(length)]
    path = np.empty(begins[-1], np.int64)
    for step, (active, chosen) in enumerate(steps):
        path[begins[active] + step] = chosen
    return path, begins


def distinct_paths(lattice: Lattice, fresh: list[tuple[np.ndarray, np.ndarray]], first: int, last: int, key: np.uint64) -> list[tuple[np.ndarray, float, float]]:
    """Up to len(fresh) distinct paths through the words first to last: arcs, log chance and inclusion score.

    `fresh` has independent paths, from which a new path takes all words after the one where it
    leaves its parent. The inclusion score is the chance to be in the sample, given the largest
    perturbed value outside it; it is 1 if there is no other segmentation.
    """
    samples: list[tuple[np.ndarray, float]] = []
    bounds: list[tuple[float, int, int, tuple[int, ...]]] = []
    waiting: list[tuple[int, float, int, tuple[int, ...], set[int]]] = []

    def open_the_rest() -> None:
        """Bound the unlikeliest ways too, which the paths so far have passed over."""
        for parent, value, begin, taken, opened in waiting:
            path = samples[parent][0]
            before = np.r_[0, np.cumsum(lattice.log_chance[path])]
            for place in sorted(set(range(begin, len(path))) - opened):
                node = _origin(lattice, path[place])
                known = taken if place == begin else (int(path[place]),)
                others = np.setdiff1d(np.arange(lattice.opens[node], lattice.opens[node + 1]), known)
                if len(others):
                    noise = uniform(key + _PLACE * np.array([place + 1], np.uint64) + np.uint64((parent + 1) << 40))[0]
                    perturbed = before[place] + np.logaddexp.reduce(lattice.log_chance[others]) - np.log(-np.log(noise))
                    heapq.heappush(bounds, (float(np.logaddexp(-value, -perturbed)), parent, place, known))
        waiting.clear()

    def add(path: np.ndarray, value: float, begin: int, taken: tuple[int, ...]) -> None:
        """Take the path, and bound what leaves it at each place from `begin` on."""
        steps = lattice.log_chance[path]
        near = 256
        while True:  # the chances fall along the path, mostly soon
            fall = np.cumsum(-steps[begin : begin + near])
            if fall[-1] >= NEGLIGIBLE or begin + near >= len(steps):
                break
            near *= 4
        count = int(np.searchsorted(fall, NEGLIGIBLE)) + 1
        near_steps = steps[begin : begin + count]
        before = steps[:begin].sum() - fall[:count] - near_steps
        rest = -np.expm1(near_steps)
        node = _origin(lattice, path[begin])
        others = lattice.opens[node + 1] - lattice.opens[node] - len(taken)
        rest[0] = max(1 - np.exp(lattice.log_chance[list(taken)]).sum(), 0) if others else 0
        open_places = np.flatnonzero(rest > 1e-12)
        noise = uniform(key + _PLACE * (open_places + begin + 1).astype(np.uint64) + np.uint64((len(samples) + 1) << 40))
        perturbed = before[open_places] + np.log(rest[open_places]) - np.log(-np.log(noise))
        perturbed = -np.logaddexp(-value, -perturbed)
        for i in np.argsort(-perturbed)[: len(fresh) + 1]:
            place = int(open_places[i]) + begin
            heapq.heappush(bounds, (-float(perturbed[i]), len(samples), place, taken if place == begin else (int(path[place]),)))
        waiting.append((len(samples), value, begin, taken, set((open_places + begin).tolist())))
        samples.append((path, float(steps.sum())))

    arcs, begins = fresh[0]
    path = arcs[begins[first] : begins[last]]
    if not len(path):
        return [(path, 0.0, 1.0)]
    add(path, float(-np.log(-np.log(uniform(np.array([key]))[0]))), 0, (int(path[0]),))
    while len(samples) < len(fresh):
        if not bounds:
            open_the_rest()
        if not bounds:
            break
        value, parent, place, taken = heapq.heappop(bounds)
        arcs, begins = fresh[len(samples)]
        path = samples[parent][0]
        node = _origin(lattice, path[place])
        others = [arc for arc in range(lattice.opens[node], lattice.opens[node + 1]) if arc not in taken]
        chance = lattice.log_chance[others]
        chance = np.cumsum(np.exp(chance - chance.max()))
        draws = uniform(key + np.arange(1, 3, dtype=np.uint64) + np.uint64((len(samples) + 1) << 50))
        turn = [others[min(int(np.searchsorted(chance, draws[0] * chance[-1])), len(others) - 1)]]
        while (node := lattice.target[turn[-1]]) >= 0:
            draws = uniform(draws.view(np.uint64))
            turn.append(int(np.searchsorted(lattice.reach, node + draws[0])))
        word = first + int((lattice.target[path[:place]] < 0).sum()) + 1
        add(np.concatenate([path[:place], turn, arcs[begins[word] : begins[last]]]), -value, place, (*taken, turn[0]))
    outside = -bounds[0][0] if bounds else -np.inf
    return [(path, chance, float(-np.expm1(-np.exp(min(chance - outside, 50.0))))) for path, chance in samples]


def _origin(lattice: Lattice, arc: int) -> int:
    """The node that the arc leaves."""
    return int(np.searchsorted(lattice.opens, arc, "right")) - 1


def marked_words(texts: Texts, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with a space before each text, where words begin, and the word range of each text.

    A word starts at a space that follows another character, and beside every byte that joins
    no piece. No piece crosses these places.
    """
    filled = np.diff(texts.bounds) > 0
    data = np.insert(texts.data, texts.bounds[:-1][filled], 32)
    bounds = texts.bounds + np.r_[0, np.cumsum(filled)]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
    alone = vocabulary.alone[data]
    cut[:-1] |= alone
    cut[1:] |= alone
    cut[bounds] = True
    starts = np.flatnonzero(cut)
    return data, starts, np.searchsorted(starts, bounds)


def decode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> tuple[pa.Buffer, np.ndarray]:
    """The bytes that piece ids stand for, one after the other, and the bounds of each piece."""
    _, offsets, data = vocabulary.texts.take(pieces).buffers()
    return data or pa.py_buffer(b""), np.frombuffer(offsets, np.int64)[: len(pieces) + 1] if len(pieces) else np.zeros(1, np.int64)


def sample_batches(batches: Iterator[pa.RecordBatch], path: str, samples: int, sharpness: float) -> Iterator[pa.RecordBatch]:
    """(id, key, text) to (id, nth, pieces, log_chance, inclusion, decodes)."""
    vocabulary = load_vocabulary(path)
    known = KnownWords(vocabulary, sharpness)
    for batch in batches:
        keys = batch.column(1).to_numpy().view(np.uint64)
        for texts in text_chunks(batch.column(2), CHUNK_BYTES // 2):
            if not len(texts.data):
                texts = texts._replace(data=np.zeros(0, np.uint8))
            data, starts, bounds = marked_words(texts, vocabulary)
            ends, starts = starts[1:], starts[:-1]
            row_keys = mixed(keys[texts.first : texts.last])
            fresh = [(np.zeros(0, np.int64), np.zeros(1, np.int64))] * samples
            if len(starts):
                words = known.look_up(data, starts, ends)
                counts = np.diff(bounds)
                place = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
                word_keys = mixed(np.repeat(row_keys, counts) + _PLACE * place.astype(np.uint64))
                fresh = [random_paths(known.lattice, words, mixed(word_keys + np.uint64(n))) for n in range(samples)]
            rows, nth, pieces, chances, inclusion = [], [], [], [], []
            for row, key in enumerate(row_keys):
                first, last = bounds[row], bounds[row + 1]
                found = distinct_paths(known.lattice, fresh, first, last, key) if last > first else [(np.zeros(0, np.int64), 0.0, 1.0)]
                for n, (arcs, chance, score) in enumerate(found, 1):
                    pieces.append(known.lattice.piece[arcs] if len(arcs) else arcs)
                    rows.append(texts.first + row)
                    nth.append(n)
                    chances.append(chance)
                    inclusion.append(score)
            bounds = np.r_[0, np.cumsum([len(p) for p in pieces])]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(pieces).astype(np.int32)))
            decoded, ends = decode_pieces(lists.values, vocabulary)
            source = pa.py_buffer(texts.data)
            decodes = []
            for row, begin, end in zip(rows, ends[bounds[:-1]].tolist(), ends[bounds[1:]].tolist(), strict=True):
                own = slice(*texts.bounds[row - texts.first : row - texts.first + 2].tolist())
                decodes.append(decoded[min(begin + 1, end) : end].equals(source[own]))  # without the space before the text
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(nth, pa.int32()), lists, pa.array(chances), pa.array(inclusion), pa.array(decodes)],
                ["id", "nth", "pieces", "log_chance", "inclusion", "decodes"],
            )


def sampled_segmentations(
    docs: DataFrame, model: str, samples: int = SAMPLES, sharpness: float = 1.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Up to `samples` distinct segmentations of each whole text, one row for each.

    Columns: id, nth (from 1, by perturbed chance), pieces (ids of the model at the path
    `model`, which every node has), log_chance, inclusion (the chance to be sampled, for
    weights) and decodes (whether the pieces give the text back). A higher `sharpness` favours
    likely segmentations. A text with fewer segmentations has them all. Null and empty texts
    have one, without pieces. The row's key is its id: repeated rows and rows without an id
    get what their key gives. Other columns are ignored.
    """
    sources = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text"))
    return sources.mapInArrow(
        lambda batches: sample_batches(batches, model, samples, sharpness),
        f"id {sources.schema['id'].dataType.simpleString()}, nth int, pieces array<int>, log_chance double, inclusion double, decodes boolean",
    )


def decoded_texts(encoded: DataFrame, model: str, pieces_col: str = "pieces") -> DataFrame:
    """`encoded` with a column text, decoded from the piece ids; null pieces give null.

    Bytes that are no UTF-8 become replacement characters. A column named text is replaced.
    """
    own = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(pieces_col))
            texts = [decode_pieces(p.values, vocabulary)[0].to_pybytes()[1:].decode(errors="replace") if p.is_valid else None for p in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return own.mapInArrow(decode, StructType([*own.schema.fields, StructField("text", StringType())]))
