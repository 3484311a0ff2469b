"""The filter audit against plain sets of failing documents."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from kestrel.llm import filter_audit
from tests.llm.corpus import COLUMNS, odd_rows, sampled_rows


def failing(rows):
    """Row numbers that fail each filter."""
    out = {letter: set() for letter in "ABCDE"}
    for k, (i, text, _) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        if len(words) < 50:
            out["A"].add(k)
        if 100 * len(set(words)) < 65 * len(words):
            out["B"].add(k)
        if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text):
            out["C"].add(k)
        if re.search("[#$%&*|]", text):
            out["D"].add(k)
    least = {}
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    out["E"] = {k for k, (i, text, _) in enumerate(rows) if i is not None and least[text or ""] < i}
    return out


def plain_audit(rows, labels):
    fails = failing(rows)
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    out, shapley = {}, Counter()
    for part in {s or "" for _, _, s in rows}:
        inside = {k for k, r in enumerate(rows) if (r[2] or "") == part}
        for order in permutations("ABCDE"):
            left = set(inside)
            for step, letter in enumerate(order, 1):
                mine = fails[letter] & inside
                gone = left & mine
                rest = set().union(*(fails[x] for x in "ABCDE" if x != letter))
                redundant = len(mine - left)
                left -= gone
                shapley[part, letter] += len(gone)
                ids = [rows[k][0] for k in gone]
                out[part, "".join(order), step] = [len(left), len(gone), redundant, len(mine - rest), sum(i in good for i in ids), sum(i in toxic for i in ids)]
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


@pytest.mark.parametrize("kind", ["odd", "sampled"])
def test_counts_equal_plain_sets(spark, sf0001, kind):
    rows = odd_rows() if kind == "odd" else sampled_rows(sf0001)
    if kind == "odd":
        rows += [(None, rows[8][1], "web"), (None, None, None), rows[3], (rows[8][0], "another text under the same id", "web")]
    labels = [(i, (k // 2) % 2, k % 3 % 2) for k, i in enumerate({r[0] for r in rows if r[0] is not None}) if k % 5] + [(None, 1, 1), (3, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 part", "2 digest", "3 A", "4 toxic")
    got = filter_audit.audited(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    found = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in got}
    assert found == plain_audit(rows, labels)
    assert len(got) == len(found)


def test_small_ranges_give_the_same_counts(spark, sf0001):
    docs = spark.createDataFrame(sampled_rows(sf0001), COLUMNS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    whole = sorted(filter_audit.audited(docs, labels).collect())
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert sorted(filter_audit.audited(docs, labels).collect()) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert filter_audit.audited(docs.filter("doc_id < 0"), labels).collect() == []


def test_merges_of_sorted_lists():
    draw = np.random.default_rng(1)
    for sizes in ([0, 0], [0, 5], [40, 3, 17], [1, 1, 1, 1], [200, 200]):
        lists = [np.sort(draw.choice(300, n, replace=False)) for n in sizes]
        assert filter_audit.merged(lists).tolist() == sorted(set().union(*(x.tolist() for x in lists)))
        assert filter_audit.outside(lists[0], lists[1])[0].tolist() == sorted(set(lists[0].tolist()) - set(lists[1].tolist()))
