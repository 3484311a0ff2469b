"""Binary token records: exact ids, offsets and checksums."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm import token_records
from tests.llm.corpus import COLUMNS, odd_rows, sampled_rows

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPACED = ["a  b", "a   b c", " lead", "trail ", "trail  ", "a \n b", "a\n\n  b\t c", "x  y", "x  y", "　 z", "nul\0 byte", "it's we'll 'd", " ", "a\x1c b", "<|endoftext|> a"]


@pytest.mark.parametrize("kind", ["odd", "sampled"])
def test_files_give_back_the_tokenizers_ids(spark, sf0001, tmp_path, kind, monkeypatch):
    rows = odd_rows() + [(5000 + i, t, "s") for i, t in enumerate(SPACED)] if kind == "odd" else sampled_rows(sf0001)
    monkeypatch.setattr(token_records, "FILE_BYTES", 20_000)
    plain = Tokenizer.from_file(TOKENIZER)
    want, start = {}, 0
    for i, t, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        want[i] = (start, ids.tobytes())
        start += len(ids)
    records = token_records.write_records(spark.createDataFrame(rows[::-1], COLUMNS), str(tmp_path / "out"), TOKENIZER)
    assert records.files.count() > 3
    assert {r.doc_id: (r.start, bytes(r.ids)) for r in token_records.read_records(records).collect()} == want


def test_words_give_the_ids_of_whole_texts():
    plain, encoder = Tokenizer.from_file(TOKENIZER), token_records.WordEncoder(TOKENIZER)
    texts = ["x \u00a0 \u00a0 y", "x \u00a0 \u00a0\nfoo bar", "foo \u00a0", "foo \u00a0b", "x\u3000 y", "a <|endoftext|> b", "a<|endoftext|> b", "foo bar\n y"]
    for batch in (texts, texts[::-1], *([t] for t in texts)):
        want = [plain.encode(t, add_special_tokens=False).ids for t in batch]
        assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(batch)] == want


def test_empty_table(spark, tmp_path):
    records = token_records.write_records(spark.createDataFrame([], COLUMNS), str(tmp_path / "out"), TOKENIZER)
    assert token_records.read_records(records).collect() == []


def test_damage_is_noticed():
    record = token_records.framed(b"some ids")
    assert bytes(token_records.unframed(b"xx" + record, 2)) == b"some ids"
    for at in range(len(record)):
        broken = bytearray(record)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            token_records.unframed(bytes(broken), 0)
    crc = zlib.crc32(b"some ids")
    assert token_records.masked_crc(b"some ids") == (((crc >> 15) | (crc << 17) & 0xFFFFFFFF) + 0xA282EAD8) % 2**32
