"""Mixing, quality rules and exact deduplication against plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kestrel.llm import exact_dedup, host_rules, mixing
from tests.llm.corpus import COLUMNS, odd_rows, sampled_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["odd", "sampled"])
def rows(request, sf0001):
    return odd_rows() if request.param == "odd" else sampled_rows(sf0001)


def test_fuse_filter_has_no_false_negatives():
    draw = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 10, 1000, 60_000):
        keys = draw.integers(0, 2**63, n, dtype=np.uint64)
        made = exact_dedup.FuseFilter.build(keys)
        assert made.holds(keys).all()
        others = draw.integers(0, 2**63, 20_000, dtype=np.uint64)
        assert made.holds(others).mean() < 0.01
        if n > 1000:
            assert len(made.slots) < 1.3 * n


def test_exact_groups(spark, rows):
    texts = defaultdict(list)
    for i, t, _ in rows:
        texts[t or ""].append(i)
    want = {i: (max(texts[t or ""]), len(texts[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _ in rows}
    docs = spark.createDataFrame(rows, COLUMNS)
    for arrived in (None, spark.createDataFrame([(r[0],) for r in rows[::3]], "doc_id long")):
        got = {r.doc_id: (r.keep_id, r.group_size, r.digest.hex()) for r in exact_dedup.duplicate_groups(docs, arrived).collect()}
        assert got == want
    kept = sorted(r.doc_id for r in exact_dedup.without_copies(docs).collect())
    assert kept == sorted({w[0] for w in want.values()})


def test_texts_that_share_a_digest_stay_apart(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id long, text string")
    digested = docs.selectExpr("doc_id", "X'00' digest")
    split = exact_dedup.differing_texts(docs, digested, exact_dedup.exact_buckets(digested))
    assert {(r.text, r.keep_id, r.copies) for r in split.collect()} == {("a", 3, 2), ("b", 2, 1)}


def _measures(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines), len(lines) - len(set(lines)), len(covered))


def test_measures(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    got = {r.doc_id: tuple(r.measures) for r in host_rules.with_measures(docs, ["doc_id"]).collect()}
    assert got == {i: _measures(t) for i, t, _ in rows}


def test_bad_hosts_lose_their_doubtful_documents_only(spark):
    prose = " ".join(f"word{i}" for i in range(80))
    marked = prose + " ###" * 20
    rows = [(i, marked if i % 10 else prose, "junk") for i in range(60)] + [(100 + i, prose if i % 10 else marked, "fine") for i in range(60)]
    rows += [(200, prose, None), (201, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 measures", "2 document", "3 host")
    kept = host_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(0, 60, 10)} | set(range(100, 160)) | {200}
    assert host_rules.keep_good_documents(docs.filter("doc_id < 0")).collect() == []


def test_noisy_documents_go_at_mixed_hosts(spark):
    words = [f"word{i}" for i in range(80)]
    clean, noisy, slight = " ".join(words), " $$$ ".join(words), " ".join(words) + " #" * 10
    rows = [(100 * host + i, noisy if i % 7 == 0 else clean, f"mixed{host}") for host in range(3) for i in range(100)]
    rows += [(300 + i, slight if i == 0 else clean, "tidy") for i in range(100)]
    want = {i for i, text, _ in rows if text != noisy}
    docs = spark.createDataFrame(rows, COLUMNS)
    assert {r.doc_id for r in host_rules.keep_good_documents(docs).collect()} == want
    measured = host_rules.with_measures(docs, ["doc_id", "source"])
    judged = host_rules.judged(measured, host_rules.host_rates(measured)).collect()
    assert {r.doc_id for r in judged if r.kept} == want and not any(r.base_failed for r in judged)


def test_mix_meets_targets(spark, rows):
    rows = [*rows, (None, "a row without an id", "unnumbered")]
    sizes = {i: len(WORD.findall(t or "")) for i, t, _ in rows}
    source = defaultdict(int)
    for i, _, s in rows:
        source[s] += sizes[i]
    order = sorted(source, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + k % 3 for k, s in enumerate(order)}
    target, open_, left = {}, set(order), sum(source.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 3 * source[s]}
        for s in over or open_:
            target[s] = 3 * source[s] if over else weight[s] * level
            left -= target[s]
        open_ -= over or open_
    docs = spark.createDataFrame(rows, COLUMNS)
    got = mixing.fair_queue(docs).collect()
    assert len(got) == len(rows)
    taken, longest = defaultdict(int), defaultdict(int)
    for r in got:
        assert (r.size, r.source_size) == (sizes[r.doc_id], source[r.source]) and 0 <= r.copies <= 3
        assert r.target == pytest.approx(target[r.source])
        taken[r.source] += r.size * r.copies
        longest[r.source] = max(longest[r.source], r.size)
    for s in order:
        assert target[s] - longest[s] - 1e-6 <= taken[s] <= target[s] + 1e-6
    mixed = mixing.mixed_documents(docs.selectExpr("*", "1 finish", "2 copies"))
    times = Counter(r.doc_id for r in mixed.collect())
    assert times == Counter({r.doc_id: r.copies for r in got if r.copies})
    assert mixing.fair_queue(docs.filter("doc_id < 0")).collect() == []
