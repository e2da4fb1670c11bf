"""The prefix tree against one built from dictionaries."""

from __future__ import annotations

import hashlib
import random

import pytest

from retailscope.llm import prefix_tree as tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[b]) - 1) * len(b[-1][1]) for b in below if b)
        leaves = sum(not any(o[:-1] == b for o in members if o) for b in below)
        ended = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(b) == len(node) + 1 for b in below)
        digest = hashlib.sha256(ended.encode()).hexdigest()
        rows.add((min(ids), len(node), parent, len(ids), children, leaves, saved, digest))
    return rows


def made_up_conversations(rnd: random.Random, n: int) -> dict[int, list[tuple[str, str]]]:
    """Invented chats that branch off one another."""
    found: dict[int, list[tuple[str, str]]] = {}
    for conv_id in rnd.sample(range(-50, 5 * n), n):
        start = rnd.choice([*found.values(), []])
        turns = start[: rnd.randint(0, len(start))] + [(rnd.choice(["user", "bot"]), rnd.choice(["", "a", "é𝄞", "long text"])) for _ in range(rnd.randint(0, 3))]
        found[conv_id] = turns if rnd.random() < 0.8 else start
    return found


@pytest.mark.parametrize(("cells", "shard_bytes"), [(1 << 20, 8 << 20), (12, 200), (1, 60)])
def test_matches_dictionaries(spark, monkeypatch, cells, shard_bytes):
    rnd = random.Random(cells)
    conversations = made_up_conversations(rnd, 70)
    conversations[10_001] = [("user", "a")] * 40
    conversations[10_002] = [("user", "a")] * 39 + [("user", "b")]
    rows = [(c, t, role, text, "x", "y") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    monkeypatch.setattr(tree, "SHARD_BYTES", shard_bytes)
    ids = spark.createDataFrame([(c, "z") for c in conversations], "conv_id long, text string")
    whole = tree._shard_nodes

    def in_blocks(shard, before):
        tree.CELLS = cells
        return whole(shard, before)

    monkeypatch.setattr(tree, "_shard_nodes", in_blocks)
    got = tree.prefix_tree(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == brute_force(conversations)


def test_missing_values_ties_and_empty_tables(spark):
    rows = [(1, None, "user", None), (1, 2, None, "b"), (1, 2, "a", "b"), (2, 0, "user", ""), (2, 1, "", "b"), (None, 0, "user", "x")]
    rows += [(3, 7, "user", "x" * 300_000), (3, 7, "user", "x" * 300_000)]
    columns = "conv_id long, turn long, role string, text string"
    got = tree.prefix_tree(spark.createDataFrame(rows, columns)).collect()
    long = ("user", "x" * 300_000)
    expected = {1: [("user", ""), ("", "b"), ("a", "b")], 2: [("user", ""), ("", "b")], 3: [long, long]}
    assert {tuple(r) for r in got} == brute_force(expected)
    assert tree.prefix_tree(spark.createDataFrame([], columns)).collect() == []


def test_paths_sort_like_their_bytes():
    rnd = random.Random(2)
    turns = [rnd.randbytes(16) + bytes(8) for _ in range(3)]
    paths = list({b"".join(rnd.choices(turns, k=rnd.choice([0, 1, 3, 9, 30]))) for _ in range(400)} | {turns[0] * 50, turns[0] * 51})
    assert [paths[i] for i in tree.path_order(paths)] == sorted(paths)
