"""Fingerprints and their groups against plain counting and comparison of all pairs."""

import re

import numpy as np
import pytest
import xxhash

from kestrel.llm import fingerprints
from tests.llm.corpus import COLUMNS, odd_rows, sampled_rows


def plain_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + n]).encode(), 42) for k in range(max(1, len(words) - n + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(points):
    root = list(range(len(points)))
    for i, p in enumerate(points):
        for j in range(i):
            if (p ^ points[j]).bit_count() <= 3 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def scattered(n, seed=1):
    """Random fingerprints, chains and dense groups."""
    draw = np.random.default_rng(seed)
    points = draw.integers(0, 2**64, n, dtype=np.uint64)
    for k in range(n // 3, n):
        flips = draw.integers(0, 64, draw.integers(1, 6)).astype(np.uint64)
        near = points[k - 1] if k % 3 else points[k % 7]
        points[k] = near ^ np.bitwise_xor.reduce(np.uint64(1) << flips)
    return np.unique(points)


@pytest.mark.parametrize("kind", ["odd", "sampled"])
def test_documents_equal_all_pairs(spark, sf0001, kind):
    rows = odd_rows() if kind == "odd" else sampled_rows(sf0001)
    if kind == "odd":
        rows += [rows[8], (None, rows[8][1], "web"), (None, "text that no other row has at all", "web")]
    prints = [plain_fingerprint(text, 3) for _, text, _ in rows]
    groups = plain_groups(prints)
    least = {}
    for (i, _, _), g in zip(rows, groups):
        least[g] = min((x for x in (i, least.get(g)) if x is not None), default=None)
    docs = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 fingerprint", "2 component")
    got = fingerprints.similar_documents(docs, words=3).collect()
    want = [(i, f"{p:016x}", least[g]) for (i, _, _), p, g in zip(rows, prints, groups)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_tree_finds_all_groups(monkeypatch):
    monkeypatch.setattr(fingerprints, "LEAF", 8)
    for seed in range(4):
        points = scattered(500, seed)
        assert fingerprints.near_groups(points, 3).tolist() == plain_groups(points.tolist())


@pytest.mark.parametrize("shard", [16, 100])
def test_shards_and_blocks_lose_no_link(spark, monkeypatch, shard):
    monkeypatch.setattr(fingerprints, "SHARD", shard)
    points = scattered(700)
    distinct = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    at = {int(p): k for k, p in enumerate(points.view(np.int64))}
    found = np.array([(at[r.a], at[r.b]) for r in fingerprints.links(distinct, 3).collect()])
    root = np.arange(len(points))
    fingerprints.join_roots(root, *found.T)
    assert root.tolist() == plain_groups(points.tolist())


def test_more_parts_for_more_fingerprints():
    assert [len(fingerprints.shard_rings(n, 3)) for n in (10, 10**8, 10**9, 10**12)] == [4, 4, 10, 20]


def test_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    assert fingerprints.similar_documents(docs).collect() == []
