"""Repeated byte strings against a dictionary of all windows."""

import random

import numpy as np
import pytest

from kestrel.llm import repeats
from tests.llm.corpus import COLUMNS, odd_rows, sampled_rows


def plainly(rows, length):
    seen, out = set(), {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - length + 1):
            window = data[s : s + length]
            if window in seen:
                gone[s : s + length] = True
            seen.add(window)
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(data) else 0
        out[i] = (len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone]))
    return out


@pytest.mark.parametrize("hot", [1, 10**9])
@pytest.mark.parametrize("kind", ["odd", "sampled", "edges"])
def test_equals_dictionary_of_windows(spark, sf0001, kind, hot, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_ANCHOR", hot)
    monkeypatch.setattr(repeats, "HOT_SAMPLE", 0.5)
    monkeypatch.setattr(repeats, "SHARD_CONTEXTS", 50)
    if kind == "edges":  # passages cut at every place around the limit
        draw = random.Random(4)
        letters = lambda n: "".join(draw.choice("ab \né") for _ in range(n))
        passage = letters(300)
        rows = [(i, letters(40) + passage[a : a + n] + letters(40), "s") for i, (a, n) in enumerate((a, n) for a in (0, 1, 90) for n in range(60, 200, 7))]
        rows += [(500 + i, "ab" * 150, "s") for i in range(2)] + [(600, "x" * 99, "s"), (601, "x" * 100, "s"), (602, "x" * 101, "s")]
    else:
        rows = odd_rows() if kind == "odd" else sampled_rows(sf0001)
    got = repeats.without_repeats(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == plainly(rows, 100)


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], COLUMNS)).collect() == []


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_suffix_order_and_match_lengths(letters):
    draw = np.random.default_rng(letters)
    for n in (1, 5, 9, 60, 700):
        text = draw.integers(0, letters, n, dtype=np.uint8)
        text = np.concatenate([text, text[: n // 2], np.zeros(1, np.uint8)])
        data = text.tobytes()
        order = repeats.suffix_order(text)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        lengths, heads = repeats.match_lengths(text, order)
        for a, b in zip(order, order[1:]):
            same = next((k for k in range(len(data)) if data[a + k : a + k + 1] != data[b + k : b + k + 1] or b + k >= len(data)), 0)
            assert lengths[b] == same
        assert heads <= len(data)
