"""The trie against one built in plain Python, on short conversations made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ferry.llm import prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for key in sorted(conversations):
        for depth in range(len(conversations[key]) + 1):
            members[tuple(conversations[key][:depth])].append(key)
    rows = []
    for node, keys in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(k) for k in keys if len(conversations[k]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((keys[0], len(node), parent, len(keys), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def by_text(rows) -> list:
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize(("conversations", "turns"), [(4096, 1 << 18), (3, 1 << 18), (7, 4)])
def test_trie_matches_plain_python(spark, monkeypatch, conversations, turns):
    """Shared and equal conversations, empty ones, NULL roles, texts and turns, clashing extra columns, any shard size."""
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", conversations)
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", turns)
    chosen = random.Random(5)
    held = {}
    for key in range(-3, 60):
        opening = held[chosen.choice(list(held))] if held and chosen.random() < 0.7 else []
        held[key] = opening[: chosen.randrange(12)] + [(chosen.choice(["user", ""]), chosen.choice(["hé", "ho", "", "more"])) for _ in range(chosen.randrange(4))]
    rows = [(key, place or None, role or None, text or None, 1) for key, turns in held.items() for place, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn int, role string, text string, n_convs int").repartition(3)
    ids = spark.createDataFrame([(k,) for k in held], "conv_id long")
    assert by_text(prefix_trie.build_trie(frame, ids).collect()) == by_text(plain_trie(held))


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.build_trie(empty).collect() == []
