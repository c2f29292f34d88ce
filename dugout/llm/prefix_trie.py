"""The trie of all beginnings that conversations share, and what storing each beginning once saves.

Conversations are sorted by their turns, so that those with a common beginning stand together.
The longest common prefixes (LCP) of neighbours then hold the whole trie: a node is a stretch of
neighbours whose LCPs are at least its depth. A sparse table of range minima over the LCPs lets
every node search its stretch to both sides by itself.

Each partition of the sorted table is worked on alone. Only nodes that reach over the edge of a
partition are put together afterwards; there are no more of them than partitions times turns of
the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.rows import checkpointed

#: Bytes that stand for the content of a turn.
KEY_BYTES = 16
#: Conversations of one partition, of which only the turns' keys and sizes are in memory.
PARTITION_ROWS = 100_000
#: Nodes over partition edges are broadcast up to this number, at about 50 bytes each.
BROADCAST_NODES = 200_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = (
    "key binary, part int, depth long, id long, parent_key binary, parent_id long, n_members long, "
    "n_children long, n_leaves long, saved_bytes long, ends_sha256 string, ends string"
)


def turn_sequences(turns: DataFrame, members: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(id, path, sizes) for each conversation: the keys of its turns in one binary value, and the bytes of their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    content = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(
        F.col(turn_col).isNotNull(), F.col(turn_col), role, F.left(text, F.lit(40)), content.alias("key"), F.octet_length(text).cast("long").alias("size")
    )
    rows = turns.select(F.col(id_col).cast("long").alias("id"), turn.alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col(members.columns[0]).cast("long").alias("id")), allowMissingColumns=True)
    own = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return own.select("id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.size").alias("sizes"))


def sorted_sequences(sequences: DataFrame) -> DataFrame:
    """The sequences with `part`, their partition, in an order that runs on from partition to partition.

    Equal sequences are dealt out by id, so that many copies of a conversation fill several partitions.
    """
    sequences = checkpointed(sequences)
    least = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(least, sequences.count() // PARTITION_ROWS + 1)
    dealt = sequences.repartitionByRange(parts, "path", "id").sortWithinPartitions("path", "id")
    return checkpointed(dealt.withColumn("part", F.spark_partition_id()))


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths share from the start."""
    cells = [np.frombuffer(x, np.uint64).reshape(-1, 2) for x in (a, b)]
    n = min(map(len, cells))
    differ = np.flatnonzero((cells[0][:n] != cells[1][:n]).any(axis=1))
    return int(differ[0]) if len(differ) else n


def ends_of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, path) of the partition's first and last row."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = first or batch.slice(0, 1)
            last = batch.slice(batch.num_rows - 1, 1)
    if first:
        yield from (first, last)


def edge_prefixes(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition the turns shared with the row before its first and with the row after its last; -1 if there is none.

    The driver holds two paths at a time.
    """
    ends = rows.select("part", "path").mapInArrow(ends_of_partition, "part int, path binary")
    shared: dict[int, tuple[int, int]] = {}
    before = None
    for i, row in enumerate(ends.toLocalIterator()):
        if i % 2 == 0:
            common = -1 if before is None else common_turns(bytes(before.path), bytes(row.path))
            if before is not None:
                shared[before.part] = shared[before.part][0], common
            shared[row.part] = common, -1
        before = row
    return shared


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: row k holds the minimum of every 2**k neighbours, by the first of them."""
    table = [values]
    while 2 ** len(table) <= len(values):
        last, half = table[-1], 2 ** (len(table) - 1)
        table.append(np.minimum(last[:-half], last[half:]))
    return table


def last_within(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """For each place the last one after it that all LCPs on the way, `depth` or more, lead to."""
    at = at.copy()
    for k in range(len(table) - 1, -1, -1):
        fits = at + 2**k < len(table[0])
        fits[fits] = table[k][at[fits] + 1] >= depth[fits]
        at[fits] += 2**k
    return at


def first_within(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The same to the other side: the first place before it."""
    at = at.copy()
    for k in range(len(table) - 1, -1, -1):
        fits = at - 2**k >= 0
        fits[fits] = table[k][at[fits] - 2**k + 1] >= depth[fits]
        at[fits] -= 2**k
    return at


def minima_between(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum of each stretch from `first` to `last`."""
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    result = np.empty(len(first), table[0].dtype)
    for k in np.unique(level):
        own = level == k
        result[own] = np.minimum(table[k][first[own]], table[k][last[own] - 2**k + 1])
    return result


def neighbour_prefixes(cells: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The turns that each path shares with the one before it; -1 for the first."""
    starts = np.cumsum(lengths) - lengths
    shared = np.minimum(lengths[1:], lengths[:-1])
    compared = np.flatnonzero(shared)
    n = shared[compared]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    differ = (cells[np.repeat(starts[1:][compared], n) + within] != cells[np.repeat(starts[:-1][compared], n) + within]).any(axis=1)
    if len(n):
        shared[compared] = np.minimum.reduceat(np.where(differ, within, np.repeat(n, n)), np.cumsum(n) - n)
    return np.r_[-1, shared]


def prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """Keys of the path's beginnings of 0 to `depth` turns."""
    digest, keys = hashlib.md5(usedforsecurity=False), []
    for n in range(depth + 1):
        keys.append(digest.copy().digest())
        digest.update(path[n * KEY_BYTES : (n + 1) * KEY_BYTES])
    return keys


def partition_nodes(batches: Iterator[pa.RecordBatch], shared: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """(id, path, sizes, part) to the trie's nodes in the partition, each with its counts within the partition.

    Nodes that reach over an edge of the partition have a key; so have they as parents.
    """
    rows = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
    if rows is None:
        return
    ids, part = rows["id"].to_numpy(), rows["part"][0].as_py()
    before, after = shared[part]
    paths = rows["path"].to_pylist()
    lengths = np.array([len(path) // KEY_BYTES for path in paths], np.int64)
    cells = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    sizes = np.concatenate([np.zeros(0, np.int64), *(chunk.flatten().to_numpy() for chunk in rows["sizes"].chunks)])
    n = len(ids)
    lcp = neighbour_prefixes(cells, lengths)
    minima = range_minima(lcp)

    # A conversation opens a node for every depth beyond what it shares with the one before.
    opened = lengths - lcp
    offset = np.r_[0, np.cumsum(opened)]
    first = np.repeat(np.arange(n), opened)
    depth = np.arange(offset[-1]) - np.repeat(offset[:-1] - lcp - 1, opened)
    last = last_within(minima, first, depth)
    members = last - first + 1
    least = minima_between(range_minima(ids), first, last)

    inner = np.flatnonzero(depth > 0)
    holder = first_within(minima, first[inner], depth[inner] - 1)
    parent = np.full(len(depth), -1)
    parent[inner] = offset[holder] + depth[inner] - 1 - (lcp[holder] + 1)

    # Nodes of a subtree follow each other. What began in an earlier partition is counted there.
    new = ~((first == 0) & (depth <= before))
    text_bytes = np.zeros(len(depth), np.int64)
    text_bytes[inner] = sizes[(np.cumsum(lengths) - lengths)[first[inner]] + depth[inner] - 1]
    saved = np.r_[0, np.cumsum((members - new) * text_bytes)]
    closes = np.r_[0, np.cumsum(np.r_[lcp[1:], after] < lengths)]
    own_end = offset[last + 1]
    children = np.bincount(parent[inner][new[inner]], minlength=len(depth))

    over_end = (last == n - 1) & (depth <= after)
    over = ~new | over_end
    keys = {True: prefix_keys(paths[-1], after), False: prefix_keys(paths[0], before)}
    key = [keys[bool(end)][d] if crosses else None for crosses, end, d in zip(over, over_end, depth.tolist(), strict=True)]

    # Equal conversations stand together; the node of their full length ends them all.
    copy = np.r_[False, (lcp[1:] == lengths[1:]) & (lengths[1:] == lengths[:-1])]
    opens = np.flatnonzero(~copy)
    closed = dict(zip(opens.tolist(), np.r_[opens[1:], n].tolist(), strict=True))
    ends: list[str | None] = [None] * len(depth)
    for node in np.flatnonzero(depth == lengths[first]).tolist():
        ends[node] = ",".join(map(str, ids[first[node] : closed[int(first[node])]].tolist()))
    digests = [None if crosses else NO_ENDS if text is None else hashlib.sha256(text.encode()).hexdigest() for crosses, text in zip(over, ends, strict=True)]

    known_parent = np.where(parent >= 0, least[parent], 0)
    over_parent = (parent >= 0) & over[parent]
    table = pa.table(
        {
            "key": pa.array(key, pa.binary()),
            "part": pa.array(np.full(len(depth), part), pa.int32()),
            "depth": depth,
            "id": least,
            "parent_key": pa.array([key[p] if crosses else None for p, crosses in zip(parent.tolist(), over_parent, strict=True)], pa.binary()),
            "parent_id": pa.array(known_parent, mask=over_parent | (parent < 0)),
            "n_members": members,
            "n_children": children,
            "n_leaves": closes[last + 1] - closes[first],
            "saved_bytes": saved[own_end] - saved[:-1],
            "ends_sha256": pa.array(digests, pa.string()),
            "ends": pa.array([text if crosses else None for crosses, text in zip(over, ends, strict=True)], pa.string()),
        }
    )
    yield from table.to_batches(max_chunksize=10_000)


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, part, ends), sorted by key and part, to (key, ends_sha256) of all ends of a key; one row at a time is in memory."""
    key, digest = None, None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])
    for batch in batches:
        for next_key, ends in zip(batch.column(0), batch.column(2), strict=True):
            if next_key.as_py() != key:
                if digest:
                    yield row()
                key, digest = next_key.as_py(), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.as_py().encode())
    if digest:
        yield row()


def prefix_nodes(
    turns: DataFrame, members: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one at depth 0 on.

    id is the least id of the conversations that begin so and parent_id that of the beginning
    one turn shorter (null at depth 0); n_members counts the conversations, n_children the
    different next turns and n_leaves the beginnings below, or this one, that no turn follows.
    saved_bytes is what storing every text once saves below here: for each beginning the UTF-8
    bytes of its last text times its conversations but one. ends_sha256 is the SHA-256 of the
    ids, ascending and joined by commas, of the conversations that end here.

    Turns are ordered by `turn_col`, null first, and those with equal numbers by role and text.
    A null role or text counts as empty. Repeated turns count as often as they stand. Ids must be
    integers; turns without one are left out. `members`, a table of ids, adds conversations
    without turns, which end at depth 0. Without any conversation the result is empty. A
    conversation may be long, but 100 bytes for each of its turns have to fit into a task.
    """
    rows = sorted_sequences(turn_sequences(turns, members, id_col, turn_col, role_col, text_col))
    shared = edge_prefixes(rows)
    nodes = rows.mapInArrow(partial(partition_nodes, shared=shared), NODE)
    parts = checkpointed(nodes.where("key is not null"))
    ends = parts.where("ends is not null").select("key", "part", "ends").repartition("key").sortWithinPartitions("key", "part")
    total = parts.groupBy("key").agg(
        F.min("depth").alias("depth"), F.min("id").alias("id"), F.min("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in ("n_members", "n_children", "n_leaves", "saved_bytes")],
    )
    total = checkpointed(total.join(ends.mapInArrow(joined_digests, "key binary, ends_sha256 string"), "key", "left"))
    parents = total.select(F.col("key").alias("parent_key"), F.col("id").alias("over_id"))
    if total.count() <= BROADCAST_NODES:
        parents = F.broadcast(parents)
    columns = ["depth", "id", "parent_key", "parent_id", "n_members", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    whole = nodes.where("key is null").select(columns).unionByName(
        total.withColumns({"parent_id": F.lit(None).cast("long"), "ends_sha256": F.coalesce("ends_sha256", F.lit(NO_ENDS))}).select(columns))
    return whole.join(parents, "parent_key", "left").select(
        "id", "depth", F.coalesce("parent_id", "over_id").alias("parent_id"), *columns[4:])
