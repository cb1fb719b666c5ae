"""The trie equals one built by walking every conversation; the chats are made up for the test."""

import hashlib
import random

from tokodata.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def plain_trie(conversations):
    """conversations: id -> list of (role, text)."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, members in nodes.items():
        under = [x for x in nodes if x[: len(node)] == node]
        ends = sorted(c for c in members if len(conversations[c]) == len(node))
        rows.append(
            (
                min(members),
                len(node),
                min(nodes[node[:-1]]) if node else None,
                len(members),
                sum(len(x) == len(node) + 1 for x in under),
                sum(not any(y[: len(x)] == x and len(y) > len(x) for y in under) for x in under),
                sum((len(nodes[x]) - 1) * len(x[-1][1]) for x in under if x),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


def trie_of(spark, conversations, run_dir, turns=None):
    rows = [(c, k, *turn, "x") for c, said in conversations.items() for k, turn in enumerate(said)]
    turns = turns or spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in conversation_trie(ids, turns, str(run_dir)).collect()), key=str)


def test_trie_equals_a_plain_one(spark, tmp_path):
    rng = random.Random(4)
    said = [("user", "hi"), ("user", "héllo 😀"), ("assistant", "hi"), ("", "")]
    chats = {k: [rng.choice(said) for _ in range(rng.randint(0, 6))] for k in range(-3, 150)}
    assert trie_of(spark, chats, tmp_path) == plain_trie(chats)


def test_long_copies_and_nested_beginnings(spark, tmp_path):
    long = [("user", str(k)) for k in range(60)]
    chats = {k: long for k in range(30)} | {100 + k: long[: k * 9] for k in range(5)} | {7: [*long, ("user", "")]}
    assert trie_of(spark, chats, tmp_path) == plain_trie(chats)


def test_one_conversation_and_none(spark, tmp_path):
    for k, chats in enumerate(({5: []}, {5: [("user", "a")]}, {5: [("user", "a")] * 3, 9: [("user", "a")] * 3})):
        assert trie_of(spark, chats, tmp_path / str(k)) == plain_trie(chats)
    assert trie_of(spark, {}, tmp_path / "none") == []


def test_null_turns_come_first_and_null_texts_are_empty(spark, tmp_path):
    rows = [(1, 0, "user", None, "x"), (1, None, None, "a", "x"), (2, 3, "", "a", "x"), (None, 1, "user", "b", "x")]
    chats = {1: [("", "a"), ("user", "")], 2: [("", "a")]}
    assert trie_of(spark, chats, tmp_path, spark.createDataFrame(rows, SCHEMA)) == plain_trie(chats)
