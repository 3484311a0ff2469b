"""Item cosines against a comparison of all pairs, and what they shuffle."""

import numpy as np
import pytest

from kestrel.operators import item_cosines as cosines


@pytest.mark.parametrize("pairs_at_once", [500_000, 7])
def test_cosines_equal_all_pairs_without_a_shuffle_of_pairs(spark, monkeypatch, pairs_at_once):
    monkeypatch.setattr(cosines, "PAIRS_AT_ONCE", pairs_at_once)
    monkeypatch.setattr(cosines, "RATINGS_IN_ROW", 5)
    draw = np.random.default_rng(11)
    table = np.where(draw.random((40, 25)) < 0.2, draw.integers(1, 6, (40, 25)), 0)
    table[3] = 4  # somebody rated everything
    rows = [(f"u{u}", f"b{b}", float(table[u, b])) for u, b in zip(*np.nonzero(table))]
    found = cosines.item_cosines(spark.createDataFrame(rows, "user string, item string, r double"), "user", "item", "r")
    got = {(r.a, r.b): r.similarity for r in found.collect()}
    unit = table / np.sqrt((table**2).sum(0))
    want = {(f"b{a}", f"b{b}"): unit[:, a] @ unit[:, b] for a in range(25) for b in range(25) if f"b{a}" < f"b{b}"}
    assert got == pytest.approx(want) and found.count() == len(want)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
