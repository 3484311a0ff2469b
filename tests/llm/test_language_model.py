"""Language-model scores: exact word frequencies, normalised classes and
better held-out likelihood than the frequencies alone."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kestrel.llm import language_model as lm
from tests.llm.corpus import COLUMNS, odd_rows, sampled_rows

UPPER = {c: c + 32 for c in range(65, 91)}


@pytest.mark.parametrize("known", [40, 1 << 18])
@pytest.mark.parametrize("kind", ["odd", "sampled"])
def test_base_scores_and_held_out_gain(spark, sf0001, kind, known, monkeypatch):
    monkeypatch.setattr(lm, "KNOWN_WORDS", known)
    rows = odd_rows() if kind == "odd" else sampled_rows(sf0001)
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(UPPER)), None] for i, t, _ in rows}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    n, v = sum(counts.values()), len(counts)
    got = lm.scored(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(got) == len(rows)
    for r in got:
        ws = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(ws), sum(w in counts for w in ws), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws))
        assert r.score < 0
    if kind == "sampled":
        assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)


def test_class_model_learns_normalised_probabilities():
    draw = np.random.default_rng(3)
    after = draw.dirichlet(np.full(lm.CLASSES, 0.2), lm.CLASSES)
    trigrams = np.zeros((lm.CLASSES**2, lm.CLASSES))
    for context in range(lm.CLASSES**2):
        trigrams[context] = draw.multinomial(50, after[context % lm.CLASSES])
    table = lm.train(trigrams)
    assert np.allclose((10**table).sum(1), 1)
    unigram = np.log10(trigrams.sum(0) / trigrams.sum() + 1e-12)
    assert (trigrams * table).sum() > 0.8 * (trigrams * unigram).sum()


def test_frequent_words_are_predicted_from_the_words_before(spark, monkeypatch):
    monkeypatch.setattr(lm, "OWN_VECTORS", 50)
    draw = random.Random(4)
    stems = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnr"]
    pair = {f"{s}ing": f"{t}est" for s, t in zip(stems, draw.sample(stems, len(stems)))}  # one class each side
    common = " ".join(f"common{k}" for k in range(lm.OWN)) + " "  # these take the classes for single words
    text = lambda pairs: common * 3 + " ".join(f"{a} {b}" for a, b in pairs)
    rows = [(i, text(draw.choices(list(pair.items()), k=100)), "made up") for i in range(700)]
    held = [i for i in range(700, 800) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    usual = draw.choices(list(pair.items()), k=100)
    seconds = [b for _, b in usual]
    rows += [(held[0], text(usual), "made up"), (held[1], text(zip((a for a, _ in usual), seconds[1:] + seconds[:1])), "made up")]
    got = {r.doc_id: r for r in lm.scored(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()}
    assert got[held[0]].base_score == pytest.approx(got[held[1]].base_score)
    assert got[held[0]].score > got[held[1]].score + 50


def test_empty_table(spark):
    assert lm.scored(spark.createDataFrame([], COLUMNS)).collect() == []
