"""The prefix trie against a plain walk over every prefix. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from walletflow.llm.prefix_trie import end_digests, ends, prefix_trie, turn_lists

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """``conv_id, depth, parent, n_convs, n_children, n_leaves, saved, ended`` of every node."""
    through, ended, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            through[tuple(turns[:depth])].add(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
        ended[tuple(turns)].append(conv)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = set()
    for node, members in list(through.items()):
        subtree = list(below(node))
        digest = hashlib.sha256(",".join(map(str, sorted(ended[node]))).encode()).hexdigest() if ended[node] else None
        rows.add((min(members), len(node), min(through[node[:-1]]) if node else None, len(members), len(children[node]),
                  sum(not children[n] for n in subtree),
                  sum((len(through[n]) - 1) * len(n[-1][1]) for n in subtree if n), digest))
    return rows


def built_trie(paths) -> set[tuple]:
    found = prefix_trie(paths).join(end_digests(ends(paths)), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    assert len(found) == len(set(map(tuple, found)))
    return set(map(tuple, found))


def test_nodes_equal_plain_walk(spark):
    draw = random.Random(5)
    conversations = {}
    for conv in range(120):
        opening = conversations[draw.randrange(conv)][:draw.randrange(6)] if conv else []
        conversations[conv] = opening + [("user", draw.choice(["hi", "hé", "", "ok 😀"])) for _ in range(draw.randrange(4))]
    conversations[500] = [("user", f"turn {i}") for i in range(70)]
    conversations[501] = conversations[500][:40] + [("assistant", "other")]
    conversations[502] = list(conversations[500])
    rows = [(c, i, r, t, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    found = built_trie(turn_lists(spark.createDataFrame(rows, SCHEMA).repartition(5)))
    assert found == plain_trie({c: turns for c, turns in conversations.items() if turns})


def test_many_copies_and_conversations_without_turns(spark):
    lists = turn_lists(spark.createDataFrame([(i, 0, "user", "same", "x") for i in range(1800)], SCHEMA))
    nothing = spark.createDataFrame([(7000, []), (7001, [])], "conv_id long, turns array<string>")
    expected = {i: [("user", "same")] for i in range(1800)} | {7000: [], 7001: []}
    assert built_trie(lists.unionByName(nothing).repartition(7)) == plain_trie(expected)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, 0, "user", "a", "x"), (1, None, None, None, "x"), (1, 0, "user", "a", "x"), (2, None, "", "", None),
            (2, 5, "user", "a", None), (None, 0, "user", "a", None), (3, 1, "ab", "c", None), (4, 1, "a", "bc", None)]
    expected = {1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", ""), ("user", "a")], 3: [("ab", "c")], 4: [("a", "bc")]}
    assert built_trie(turn_lists(spark.createDataFrame(rows, SCHEMA))) == plain_trie(expected)
    assert built_trie(turn_lists(spark.createDataFrame([], SCHEMA))) == set()
