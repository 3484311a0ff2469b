"""Near duplicates against a comparison of all pairs of sets."""

import re

import numpy as np
import pytest

from kestrel.llm import near_dedup
from kestrel.llm.components import components
from kestrel.llm.storage import written
from tests.llm.corpus import COLUMNS, odd_rows, sampled_rows

UPPER = {c: c + 32 for c in range(65, 91)}


def plain_sets(rows, n):
    out = {}
    for i, t, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(UPPER))
        out[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    return out


def plain_components(sets, percent):
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("words", [4, 5])
@pytest.mark.parametrize("kind", ["odd", "sampled", "chains"])
def test_components_equal_all_pairs(spark, sf0001, kind, words):
    if kind == "chains":  # each text differs from the next by a few words, the ends by many
        draw = np.random.default_rng(3)
        rows, text = [], [f"w{k}" for k in range(200)]
        for i in range(60):
            rows.append((1000 - i, " ".join(text), "s"))
            text[draw.integers(200)] = f"new{i}"
        rows += [(2000 + i, " ".join(f"k{k}" for k in range(i, i + 12)), "s") for i in range(30)]
    else:
        rows = odd_rows() if kind == "odd" else sampled_rows(sf0001)
    sets = plain_sets(rows, words)
    want = plain_components(sets, 80)
    docs = spark.createDataFrame(rows, COLUMNS)
    got = near_dedup.near_duplicates(docs, words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_large_group_around_one_text_is_not_compared_pair_by_pair(spark, monkeypatch):
    """Each copy is like the original, which is not the smallest doc_id, but unlike the others."""
    text = [f"w{k}" for k in range(150)]
    rows = [(1000, " ".join(text), "s")]
    draw = np.random.default_rng(5)
    for i in range(150):  # made-up near copies with three words replaced
        copy = list(text)
        for at in draw.choice(np.arange(5, 145), 3, replace=False):
            copy[at] = f"new{i}-{at}"
        rows.append((i, " ".join(copy), "s"))
    compared = []

    def counted(df, name):
        out = written(df, name)
        if name == "pairs":
            compared.append(out.count())
        return out

    monkeypatch.setattr(near_dedup, "written", counted)
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.component_id for r in got} == {0}
    assert sum(compared[1:]) < 2 * len(rows)  # after those that share a band with its leader


def test_keeps_columns_and_survives_empty_tables(spark):
    docs = spark.createDataFrame(odd_rows(), COLUMNS).selectExpr("*", "1 component_id", "2 a")
    assert near_dedup.without_near_copies(docs).columns == docs.columns
    assert near_dedup.near_duplicates(docs.filter("doc_id < 0")).collect() == []


def test_register_agreement_estimates_similarity():
    draw = np.random.default_rng(2)
    for size, share in ((2000, 0.8), (2000, 0.5), (2000, 0.0), (100, 0.8)):
        common = round(2 * size * share / (1 + share))
        agree = []
        for _ in range(40):
            pool = draw.integers(0, 2**63, 2 * size - common, dtype=np.uint64)
            sets = np.concatenate([pool[:size], pool[size - common :]])
            r = near_dedup.registers(sets, np.repeat([0, 1], size), 2)
            agree.append((r[0] == r[1]).mean())
        assert (np.mean(agree) - near_dedup.CHANCE) / (1 - near_dedup.CHANCE) == pytest.approx(share, abs=0.04)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 40)] + [(300, 299), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, **{100 + i: 100 for i in range(1, 40)}, 300: 299}
