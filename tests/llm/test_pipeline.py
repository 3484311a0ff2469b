"""The corpus pipeline from documents to pieces."""

import corpus_pipeline
from kestrel.llm.pieces import decoded
from kestrel.llm.storage import written
from kestrel.sources.tables import read_table


def test_stages_hand_on_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns
        now = docs.count()
        assert 0 < now <= before or name == "mix sources"
        before = now
    ids = docs.select("doc_id").collect()
    pieces = corpus_pipeline.encode_pieces(spark, docs, sf0001)
    assert sorted(r.doc_id for r in pieces.collect()) == sorted(r.doc_id for r in ids)


def test_pieces_decode_to_the_documents(spark, sf0001):
    import os

    pieces = corpus_pipeline.run(spark, sf0001)
    texts = {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").collect()}
    back = decoded(pieces, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert back and all(r.text == texts[r.doc_id] for r in back)
