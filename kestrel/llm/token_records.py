"""Write token ids as length-delimited binary records, and read them back.

A data file is a sequence of records, one per document::

    uint64 length | uint32 masked CRC of the length | payload | uint32 masked CRC of the payload

with all numbers little-endian.  The payload holds the ids as 16-bit numbers
if every id fits, otherwise as 32-bit numbers.  Beside each data file lies an
index of byte offsets, so that readers can fetch records in any order.  A
masked checksum is the CRC-32 rotated right by 15 bits plus a constant, since
checksums of data that itself holds checksums are weak.
"""

from __future__ import annotations

import itertools
import math
import os
import re
import struct
import sys
import types
import uuid
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import written
from kestrel.sources.tables import output_root, read_table

FILE_BYTES = 32 << 20
CACHED_WORDS = 1_000_000
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("tokens", "<u8")])
_WIDE_SPACE = re.compile(r"[^\S\0-\x7F]")


def worker_state() -> dict:
    """A dictionary that lives as long as the Python worker process, which
    Spark reuses for many tasks; functions sent to it are unpickled each time."""
    module = sys.modules.setdefault("kestrel_worker_state", types.ModuleType("kestrel_worker_state"))
    return vars(module).setdefault("kept", {})


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframed(data, offset: int) -> memoryview:
    """The payload of the record at ``offset``; raises ValueError if damaged."""
    head = bytes(data[offset : offset + 12])
    if len(head) < 12 or masked_crc(head[:8]) != struct.unpack_from("<I", head, 8)[0]:
        raise ValueError(f"damaged record length at byte {offset}")
    end = offset + 12 + struct.unpack_from("<Q", head)[0]
    payload = memoryview(data)[offset + 12 : end]
    check = bytes(data[end : end + 4])
    if len(check) < 4 or masked_crc(payload) != struct.unpack("<I", check)[0]:
        raise ValueError(f"damaged record at byte {offset}")
    return payload


class Numbers(dict):
    """Numbers keys from 0 in the order in which they are first looked up."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, one space-separated word at a
    time, and remembers the words.

    The tokenizer joins a space only to other white space before it, so the
    words' ids make up the text's ids.  Texts with several spaces in a row, with
    spaces at an end, with white space beyond ASCII (a no-break space between
    spaces is one token) or with a special token are encoded whole.  New words go
    to the tokenizer strung together, and its ids are cut wherever one starts
    with a space."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for piece, i in vocabulary.items() if piece.startswith("Ġ")]] = True
        self._forget()

    def _forget(self):
        self.words, self.ids, self.bounds = Numbers(), np.zeros(0, self.dtype), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]):
        """Append the ids of newly numbered words; a word without a space before it
        starts a new string."""
        if words:
            starts = [0, *(i for i, w in enumerate(words) if i and w[0] != " "), len(words)]
            strings = self._encode(["".join(words[i:j]) for i, j in itertools.pairwise(starts)])
            ids = np.concatenate(strings)
            cut = self.opens[ids]
            cut[np.cumsum([0, *map(len, strings[:-1])])] = True
            if np.count_nonzero(cut) != len(words):
                raise ValueError(f"the tokenizer gave {np.count_nonzero(cut)} word starts for {len(words)} words")
            self.bounds = np.concatenate([self.bounds[:-1], np.flatnonzero(cut) + len(self.ids), [len(self.ids) + len(ids)]])
            self.ids = np.concatenate([self.ids, ids])

    def _packed(self, numbers: np.ndarray) -> bytes:
        """The ids of consecutive words."""
        first = self.bounds[numbers]
        sizes = self.bounds[numbers + 1] - first
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(first - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()

    def _needs_whole(self, text: str) -> bool:
        return (
            "  " in text or "\0" in text or text.startswith(" ") or text.endswith(" ")
            or not text.isascii() and _WIDE_SPACE.search(text) is not None
            or any(token in text for token in self.special)
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as ``dtype``."""
        if max(len(self.words), len(self.ids) // 8) > CACHED_WORDS:
            self._forget()
        whole = [i for i, t in enumerate(texts) if self._needs_whole(t)]
        out = dict(zip(whole, (ids.tobytes() for ids in self._encode([texts[i] for i in whole])), strict=True))
        known, numbers = len(self.words), {}
        for i, text in enumerate(texts):
            if i not in out:
                parts = text.replace(" ", "\0 ").split("\0") if text else []
                numbers[i] = np.fromiter(map(self.words.__getitem__, parts), np.int64, len(parts))
        self._learn(list(itertools.islice(reversed(self.words), len(self.words) - known))[::-1])
        return [out[i] if i in out else self._packed(numbers[i]) for i in range(len(texts))]


def word_encoder(tokenizer_file: str) -> WordEncoder:
    kept = worker_state()
    if tokenizer_file not in kept:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        kept[tokenizer_file] = WordEncoder(tokenizer_file)
    return kept[tokenizer_file]


class RecordFiles(NamedTuple):
    """``files`` has one row per data file in doc_id order: ``path``, ``documents``,
    ``tokens`` and ``first_token`` (ids in all files before it)."""

    files: DataFrame
    id_bytes: int


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> RecordFiles:
    """Encode all texts and write them in ascending doc_id order.

    ``end_id`` is appended to every document, so null and empty texts give
    records of one id.  ``folder`` must be a new one on storage that all
    executors share.  A task writes files under names of its own and reports
    them when they are complete, so a repeated task can't mix with the first
    try.  Rows that repeat a doc_id give a record each."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / FILE_BYTES))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def write(batches):
        encoder, path, out = word_encoder(tokenizer_file), None, None
        end, offset, tokens, index = np.array([end_id], encoder.dtype).tobytes(), 0, 0, []
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for at in range(0, len(ids), 500):
                for doc_id, payload in zip(ids[at : at + 500], encoder.encode(batch.column(1).slice(at, 500).to_pylist()), strict=True):
                    if out is None:
                        first = doc_id
                        store, place = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
                        store.create_dir(place, recursive=True)
                        path = f"{place}/{uuid.uuid4().hex}"
                        out = store.open_output_stream(f"{path}.records")
                    record = framed(payload + end)
                    count = len(payload) // encoder.dtype.itemsize + 1
                    index.append((doc_id, offset, count))
                    out.write(record)
                    offset, tokens = offset + len(record), tokens + count
        if out is not None:
            out.close()
            with store.open_output_stream(f"{path}.index") as side:
                side.write(np.array(index, INDEX).tobytes())
            yield pa.RecordBatch.from_pylist([{"name": os.path.basename(path), "first_id": first, "documents": len(index), "tokens": tokens, "id_bytes": encoder.dtype.itemsize}])

    ordered = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    made = written(ordered.mapInArrow(write, "name string, first_id long, documents long, tokens long, id_bytes long"), "record-files")
    before = Window.orderBy("first_id", "name").rowsBetween(Window.unboundedPreceding, -1)
    files = made.select(
        F.concat(F.lit(f"{folder}/"), "name").alias("path"), "first_id", "documents", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token")
    )
    width = made.agg(F.max("id_bytes")).first()[0] or 2
    return RecordFiles(written(files, "record-files").repartition(spark.sparkContext.defaultParallelism * 4, "path"), width)


def read_records(records: RecordFiles) -> DataFrame:
    """``doc_id``, ``start`` (ids before the document) and ``ids``, packed as 32-bit
    little-endian numbers, for every record; checksums are verified."""
    kind = np.dtype(f"<u{records.id_bytes}")

    def read(batches):
        for batch in batches:
            for file in batch.to_pylist():
                store, place = fs.FileSystem.from_uri(file["path"] if "://" in file["path"] or file["path"].startswith("file:") else f"file://{file['path']}")
                with store.open_input_stream(f"{place}.index") as side:
                    index = np.frombuffer(side.read(), INDEX)
                starts = file["first_token"] + np.cumsum(index["tokens"]).astype(np.int64) - index["tokens"].astype(np.int64)
                with store.open_input_file(f"{place}.records") as data:
                    size = data.size()
                    for at in range(0, len(index), 1000):
                        part = index[at : at + 1000]
                        low, high = int(part["offset"][0]), int(index["offset"][at + 1000]) if at + 1000 < len(index) else size
                        block = data.read_at(high - low, low)
                        ids = [np.frombuffer(unframed(block, int(o) - low), kind).astype("<u4").tobytes() for o in part["offset"]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(part["doc_id"]), pa.array(starts[at : at + 1000]), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"]
                        )

    return records.files.select("path", "first_token").mapInArrow(read, "doc_id long, start long, ids binary")


def record_report(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into record files, read these back, and tell where
    each document lies and the checksum of its ids."""
    folder = f"{output_root(spark)}/kestrel/corpus/token-records-{uuid.uuid4().hex}"
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = read_records(write_records(read_table(spark, root, "documents"), folder, tokenizer_file))
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
