"""The trie of conversation beginnings against a dictionary of all prefixes, on turns made up here."""

import collections
import hashlib
import random

import pytest

from dugout.llm import prefix_trie


def expected_nodes(conversations):
    """Brute force: every prefix of every conversation with its members."""
    members = collections.defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    children = collections.Counter(path[:-1] for path in members if path)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        rows.add((
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path],
            sum(not children[p] for p in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize(("seed", "choices", "partitions"), [(1, "ab", 7), (2, "abcdé", 3), (3, "a", 5), (4, "ab", 40)])
def test_nodes_equal_all_prefixes(spark, seed, choices, partitions):
    random.seed(seed)
    conversations = {i * 7 - 50: [(random.choice(["user", ""]), random.choice(choices) * 3) for _ in range(random.choice([0, 1, 2, 3, 5]))] for i in range(60)}
    conversations |= {1000 + i: [("user", "a"), ("user", "b")] for i in range(40)}  # one conversation, many times
    rows = [(i, n, role or None, text, 0, "x") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no id", 0, "x")], "conv_id long, turn long, role string, text string, part int, key string")
    members = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = [tuple(r) for r in prefix_trie.prefix_nodes(turns, members).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len(found) == len(set(found)) and set(found) == expected_nodes(conversations)


def test_null_and_repeated_turns_are_kept_in_order(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {tuple(r) for r in prefix_trie.prefix_nodes(turns).collect()}
    assert found == expected_nodes({1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")], 2: [("", "")]})
    assert prefix_trie.prefix_nodes(turns.where("false")).count() == 0


def test_very_long_conversations_have_a_node_for_each_turn(spark):
    turns = spark.range(30_000).selectExpr("id % 2 as conv_id", "id as turn", "'user' as role", "if(id < 20000, 'x', string(id)) as text")
    found = {(r.depth, r.n_members) for r in prefix_trie.prefix_nodes(turns).collect()}
    assert found == {(d, 2) for d in range(10_001)} | {(d, 1) for d in range(10_001, 15_001)}
