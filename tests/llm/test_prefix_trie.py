"""The trie of conversations against plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from kestrel.llm.prefix_trie import prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, depth int, key string"


def in_order(rows):
    """The turns of each conversation."""
    told = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, (role or "", text or "")))
    return {conv: tuple(t[2] for t in sorted(turns, key=lambda t: t[:2])) for conv, turns in told.items()}


def plain_trie(told):
    members = defaultdict(list)
    for conv, turns in told.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)

    out = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        keys = [(len(child), min(members[child])) for child in below[node]]
        ids = ",".join(map(str, sorted(c for c in members[node] if told[c] == node)))
        out[len(node), min(members[node])] = (
            min(members[node[:-1]]) if node else None, len(members[node]), len(keys),
            sum(out[k][3] for k in keys) or 1, saved + sum(out[k][4] for k in keys), hashlib.sha256(ids.encode()).hexdigest(),
        )
    return out


def found(trie):
    rows = trie.collect()
    out = {(r.depth, r.conv_id): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(out) == len(rows)
    return out


def made_up_turns():
    """Chat turns invented for the test: shared openings, copies, one very long conversation."""
    draw, rows = random.Random(4), []
    for conv in range(-3, 120):
        for turn in range(draw.choice([1, 2, 3, 5, 8])):
            rows.append((conv * 700, turn, "user" if turn % 2 == 0 else "assistant", draw.choice(["yes", "no", "é" * 9]), 1, "k"))
    rows += [(5, t, "user", f"line {t % 3}", 1, "k") for t in range(150)] + [(6, t, "user", f"line {t % 3}", 1, "k") for t in range(140)]
    rows += [(7000 + c, t, "user", "hello " * 2000, 1, "k") for c in range(40) for t in range(4)]
    return rows


@pytest.mark.parametrize("alone", [0, 300, 10**6])
def test_nodes_equal_plain_prefixes(spark, alone):
    rows = [r for r in made_up_turns() if alone or r[0] not in (5, 6)]  # without them, no depth is a job of its own for long
    assert found(prefix_trie(spark.createDataFrame(rows, COLUMNS), alone)) == plain_trie(in_order(rows))


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "first", 1, None), (1, 0, None, None, 1, None), (1, 0, None, None, 1, None), (2, 3, "user", "first", 1, None),
        (3, -2, "", "", 1, None), (None, 1, "user", "no conversation", 1, None), (4, 1, "us", "er:x", 1, None), (8, 1, "user", ":x", 1, None),
    ]
    turns = spark.createDataFrame(rows, COLUMNS)
    assert found(prefix_trie(turns)) == plain_trie(in_order(rows))
    assert prefix_trie(turns.filter("conv_id > 100")).collect() == []
