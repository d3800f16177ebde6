"""Fingerprints and their links against plain Python versions, on texts made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from ferry.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance:
                    group[a] = min(group[a], group[b])
    return group


def test_text_fingerprint(monkeypatch):
    chosen = random.Random(1)
    texts = ["", " \t\n", "One", "one two\x0bthree", "one two three four", "ÀB c d E\x1cf g h　i"]
    texts += [" ".join(chosen.choice("ab Cd eé F ghij") for _ in range(n)) for n in (9, 60, 700)]
    for size in (1 << 20, 1, 16):
        monkeypatch.setattr(simhash, "PIECE_BYTES", size)
        assert [simhash.text_fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_fingerprints_within_four_bits_share_a_key():
    chosen = np.random.default_rng(2)
    one = chosen.integers(0, 1 << 64, 3000, np.uint64)
    flips = np.array([sum(1 << int(b) for b in chosen.choice(64, 4, replace=False)) for _ in one], np.uint64)
    held = [set(zip(rows.tolist(), keys.tolist(), strict=True)) for keys, rows in map(simhash.fuzzy_keys, (one, one ^ flips))]
    assert {row for row, _ in held[0] & held[1]} == set(range(len(one)))
    assert len(held[0]) < 34 * len(one)


@pytest.mark.parametrize("block", [20_000, 40])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, block):
    """Chains around one fingerprint fill its keys beyond a block; others stand alone."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    chosen = random.Random(3)
    prints = [chosen.getrandbits(64) for _ in range(60)]
    for _ in range(200):
        prints.append(prints[0] ^ sum(1 << b for b in chosen.sample(range(64), chosen.randrange(1, 9))))
    signed = [(p - (p >> 63 << 64),) for p in set(prints)]
    found = simhash.near_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    linked = {p: p for (p,) in signed}
    while True:
        before = dict(linked)
        for r in found:
            linked[r.a] = linked[r.b] = min(linked[r.a], linked[r.b])
        if linked == before:
            break
    assert linked == groups({p: p % (1 << 64) for p in linked}, 4)


def test_group_near_copies(spark):
    """NULL, empty, blank and repeated texts, a repeated id, and an extra column named like a result."""
    base = " ".join(f"word{i * i % 97}" for i in range(400))
    texts = [base, base.upper(), base + " end", "other text here now", None, "", "  ", "other text here now", base.replace("word4", "x")]
    rows = [(i + 5, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (5, base, "y")], "doc_id long, text string, component_id string").repartition(3)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    want = groups(prints, 4)
    got = sorted(tuple(r) for r in simhash.group_near_copies(docs).collect())
    assert got == sorted((i, f"{prints[i]:016x}", want[i]) for i in [*prints, 5])
    assert simhash.group_near_copies(docs.limit(0)).collect() == []
