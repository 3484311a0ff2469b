"""Piece segmentation against an enumeration of all segmentations."""

import os
from hashlib import sha256

import pytest

from kestrel.llm import pieces
from kestrel.sources.tables import read_table
from tests.llm.corpus import COLUMNS, odd_rows, sampled_rows

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(MODEL)


def all_scores(model, text):
    if not text:
        return [0.0]
    out = []
    for k in range(1, min(len(text), model.longest) + 1):
        piece = text[:k]
        if piece in model.pieces or k == 1:
            cost = model.pieces[piece][1] if piece in model.pieces else model.unknown
            out += [cost + s for s in all_scores(model, text[k:])]
    return sorted(out, reverse=True)


def edited(packed, edits):
    ids = list(memoryview(packed).cast("i"))
    for at, length, new in sorted(edits, reverse=True):
        ids[at : at + length] = new
    return ids


@pytest.mark.parametrize("text", ["", "a", "the cat", "wörter  x", "a\nb\0c", "in on at", "☃ ▁x", " the"])
def test_n_best_of_a_text_are_the_best_of_all(model, text):
    score = {i: s for i, s in model.pieces.values()}
    want = all_scores(model, model.prefix + text if text else "")
    for n in (1, 2, 5, 9):
        [(packed, best)] = model.encode([text], n)
        assert [s for s, _ in best] == pytest.approx(want[:n])
        found = [edited(packed, edits) for _, edits in best]
        assert len({tuple(f) for f in found}) == len(found)
        for ids, (s, _) in zip(found, best):
            assert model.decode(ids) == text
            if all(i in score for i in ids):
                assert sum(score[i] for i in ids) == pytest.approx(s)


@pytest.mark.parametrize("kind", ["odd", "sampled"])
def test_round_trip(spark, sf0001, kind):
    rows = odd_rows() if kind == "odd" else sampled_rows(sf0001)
    docs = spark.createDataFrame(rows, COLUMNS)
    back = {r.doc_id: r.text for r in pieces.decoded(pieces.encoded(docs, MODEL), MODEL).collect()}
    assert back == {i: t or "" for i, t, _ in rows}
    assert pieces.encoded(docs.filter("doc_id < 0"), MODEL).collect() == []


def test_words_searched_together_equal_words_searched_singly(model):
    words = {" the", " theory", "☃", " a☃b", " " + "ab" * 20, " " + "on" * 60, "\n", " 漢字x", " \t."}
    model.forget()
    model.learn(words)
    together = {w: (model.ids[i], model.scores[i], model.losses[i]) for w, i in model.known.items()}
    model.forget()
    for word in words:
        model._learn_singly(word)
    assert together == {w: (model.ids[i], model.scores[i], model.losses[i]) for w, i in model.known.items()}


def test_report_holds_the_model_in_one_worker_a_task(spark, sf0001):
    report = pieces.piece_report(spark, sf0001)
    assert report._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf0001, "documents").collect()}
    assert {r.doc_id: r.decoded_sha256 for r in report.collect()} == {i: sha256(t.encode()).hexdigest() for i, t in texts.items()}
