"""Encode texts into SentencePiece pieces, with the N best segmentations, and
decode them again.

All ways to cut a word into pieces form a lattice.  A forward Viterbi pass
gives the best score of every prefix; going backwards from the end, these are
the exact cost of what is left, so an A-star search finds the best, second
best, ... segmentation without detours.  No piece crosses from a word into the
space after it, so a text's N best segmentations differ from the best one only
in the N - 1 words with the smallest loss, and only these are searched.
"""

from __future__ import annotations

import heapq
import itertools
import math
import os
import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.token_records import Numbers, worker_state
from kestrel.sources.tables import read_table

CACHED_WORDS = 500_000
LONG_WORD = 48
"""Words up to this length go through the lattice together, longer ones singly."""
CHARACTER_BITS = 21
_WORDS = re.compile(" *[^ \n]+|\n| +")


class PieceModel:
    """Pieces of a SentencePiece model file with their log-probabilities.

    A unigram model brings these along.  A BPE model only has an order of
    merges; its pieces get the probabilities of Zipf's law for their rank.
    Characters without a piece are spelled in bytes."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        kinds = proto.ModelProto.SentencePiece
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave the text as it is can be decoded exactly")
        plain = [(i, p) for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        zipf = model.trainer_spec.model_type == proto.TrainerSpec.BPE
        total = math.log(sum(1 / (r + 2.7) for r in range(len(plain))))
        self.pieces = {
            p.piece.replace("▁", " "): (i, -math.log(rank + 2.7) - total if zipf else p.score) for rank, (i, p) in enumerate(plain)
        }
        if any(" " in p.lstrip(" ") or "\n" in p for p in self.pieces):
            raise ValueError("pieces that span several words are not supported")
        self.begun: dict[str, float | None] = {text[:k]: None for text in self.pieces for k in range(1, len(text))}
        self.begun.update((text, score) for text, (_, score) in self.pieces.items())
        self._index_beginnings()
        self.prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self.longest = max(map(len, self.pieces))
        self.unknown = min(s for _, s in self.pieces.values()) - 10
        self.byte = [0] * 256
        decoded = [b""] * len(model.pieces)
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                self.byte[int(p.piece[1:-1], 16)] = i
                decoded[i] = bytes([int(p.piece[1:-1], 16)])
        for text, (i, _) in self.pieces.items():
            decoded[i] = text.encode()
        self.letters = np.frombuffer(b"".join(decoded), np.uint8)
        self.bounds = np.cumsum([0, *map(len, decoded)])
        self.forget()

    def _index_beginnings(self):
        """Number the beginnings of pieces; an edge leads from one and a character
        to the next longer one."""
        number = {"": 0} | {text: i for i, text in enumerate(self.begun, 1)}
        edges = np.array([number[text[:-1]] << CHARACTER_BITS | ord(text[-1]) for text in self.begun], np.int64)
        order = np.argsort(edges)
        self.edges, self.reached = edges[order], order + 1
        self.cost = np.array([-math.inf if score is None else score for score in self.begun.values()])[order]
        self.piece = np.array([self.pieces[text][0] if text in self.pieces else -1 for text in self.begun], np.int32)[order]

    def forget(self):
        self.known = Numbers()
        self.searched: dict[tuple[str, int], list[tuple[float, list[int]]]] = {}
        self.ids: list[bytes] = []
        self.scores = np.zeros(1 << 12)
        self.losses = np.zeros(1 << 12)
        self.sizes = np.zeros(1 << 12, np.int64)

    def forward(self, word: str) -> tuple[list[float], list[float], list[int]]:
        """Best and second-best score of every prefix, and where the best one's
        last piece starts."""
        begun, size = self.begun, len(word)
        best, second, back = [-math.inf] * (size + 1), [-math.inf] * (size + 1), [0] * (size + 1)
        best[0] = 0.0
        for start in range(size):
            top, next_ = best[start], second[start]
            for end in range(start + 1, size + 1):
                cost = begun.get(word[start:end], math.inf)
                if cost is None or cost == math.inf:
                    if end == start + 1:  # a character without a piece is spelled in bytes
                        score = top + self.unknown
                        if score > best[end]:
                            best[end], second[end], back[end] = score, max(best[end], next_ + self.unknown), start
                        elif score > second[end]:
                            second[end] = score
                    if cost is None:
                        continue
                    break  # no piece begins like this
                score = top + cost
                if score > best[end]:
                    other = next_ + cost
                    second[end] = other if other > best[end] else best[end]
                    best[end], back[end] = score, start
                elif score > second[end]:
                    second[end] = score
        return best, second, back

    def _spelled(self, piece: str) -> list[int]:
        found = self.pieces.get(piece)
        return [found[0]] if found else [self.byte[b] for b in piece.encode()]

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations (score, ids) of a word, best first.  Of equally
        good beginnings the longest is taken up first, so that ties (a letter
        repeated many times) don't multiply the search."""
        best, _, _ = self.forward(word)
        order = itertools.count()
        queue = [(0.0, len(word), next(order), 0.0, None)]
        found = []
        while queue and len(found) < n:
            _, end, _, behind, path = heapq.heappop(queue)
            if end == 0:
                ids = []
                while path is not None:
                    piece, path = path
                    ids += self._spelled(piece)
                found.append((behind, ids))
                continue
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                if piece in self.pieces or start == end - 1:
                    score = behind + (self.pieces[piece][1] if piece in self.pieces else self.unknown)
                    heapq.heappush(queue, (round(best[-1] - best[start] - score, 6), start, next(order), score, (piece, path)))
        return found

    def _forward_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """:meth:`forward` for many words at once, longest first: best and second-best
        scores of the words, and the last piece of every prefix and its start.
        A character spelled in bytes is piece -1."""
        longest = len(words[0])
        letters = np.array(words, f"U{longest}").view(np.uint32).reshape(len(words), longest).T.astype(np.int64)
        lengths = np.array([len(w) for w in words])
        reaching = np.searchsorted(-lengths, -np.arange(longest + 1), "right")
        best = np.full((longest + 1, len(words)), -math.inf)
        second, back, last = best.copy(), np.zeros(best.shape, np.int8), np.full(best.shape, -1, np.int32)
        best[0] = 0.0
        for start in range(longest):
            at, node = np.arange(reaching[start + 1]), 0
            for end in range(start + 1, longest + 1):
                inside = np.searchsorted(at, reaching[end])
                at, node = at[:inside], node if end == start + 1 else node[:inside]
                if not len(at):
                    break
                wanted = node << CHARACTER_BITS | letters[end - 1, at]
                edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
                there = self.edges[edge] == wanted
                cost, piece = np.where(there, self.cost[edge], -math.inf), np.where(there, self.piece[edge], -1)
                if end == start + 1:
                    cost[piece < 0] = self.unknown
                score, old = best[start, at] + cost, best[end, at]
                better = score > old
                second[end, at] = np.where(better, np.maximum(old, second[start, at] + cost), np.maximum(second[end, at], score))
                won = at[better]
                best[end, won], back[end, won], last[end, won] = score[better], start, piece[better]
                at, node = at[there], self.reached[edge[there]]
        column = np.arange(len(words))
        return best[lengths, column], second[lengths, column], back, last

    def _keep(self, words: list[str], ids: list[bytes], best, second):
        at = list(map(self.known.__getitem__, words))
        self.ids += [b""] * (len(self.known) - len(self.ids))
        if len(self.ids) > len(self.scores):
            self.scores, self.losses, self.sizes = (np.resize(x, 2 * len(self.ids)) for x in (self.scores, self.losses, self.sizes))
        for i, packed in zip(at, ids, strict=True):
            self.ids[i] = packed
        self.scores[at], self.losses[at] = best, np.subtract(best, second)
        self.sizes[at] = [len(i) // 4 for i in ids]

    def _learn_singly(self, word: str):
        best, second, back = self.forward(word)
        cuts, end = [], len(word)
        while end:
            cuts.append((back[end], end))
            end = back[end]
        ids = np.array([i for a, b in reversed(cuts) for i in self._spelled(word[a:b])], np.int32).tobytes()
        self._keep([word], [ids], best[-1:], second[-1:])

    def learn(self, words: Collection[str]):
        """Find and remember the best segmentation of each of these words."""
        singly = [w for w in words if len(w) > LONG_WORD]
        short = sorted((w for w in words if len(w) <= LONG_WORD), key=len, reverse=True)
        for first in range(0, len(short), 20_000):
            some = short[first : first + 20_000]
            best, second, back, last = self._forward_all(some)
            column, end, pieces, used = np.arange(len(some)), np.array([len(w) for w in some]), [], []
            while end.any():
                used.append(end > 0)
                pieces.append(last[end, column])
                end = back[end, column]
            pieces, used = np.array(pieces[::-1]).T, np.array(used[::-1]).T
            plain = ~((pieces < 0) & used).any(axis=1)
            packed, edges = pieces[used].tobytes(), np.concatenate([[0], np.cumsum(used.sum(axis=1))]) * 4
            at = np.flatnonzero(plain)
            ids = [packed[a:b] for a, b in zip(edges[at].tolist(), edges[at + 1].tolist(), strict=True)]
            self._keep([some[i] for i in at], ids, best[at], second[at])
            singly += [some[i] for i in np.flatnonzero(~plain)]
        for word in singly:
            self._learn_singly(word)

    def words(self, text: str) -> list[str]:
        """The words of a text, each with the space before it, and its line ends."""
        text = self.prefix + text if text else ""
        if "  " in text or "\0" in text:
            return _WORDS.findall(text)
        return [w for w in text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if w]

    def encode(self, texts: list[str], n: int) -> list[tuple[bytes, list[tuple[float, list[tuple[int, int, list[int]]]]]]]:
        """For each text the packed ids of the best segmentation, and the ``n`` best as
        (score, edits); an edit (position, length, ids) replaces ids of the best one."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        split = [self.words(text) for text in texts]
        known = len(self.known)
        places = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in split]
        self.learn(list(itertools.islice(reversed(self.known), len(self.known) - known))[::-1])
        return [self._n_best_of(words, at, n) for words, at in zip(split, places, strict=True)]

    def _n_best_of(self, words: list[str], places: np.ndarray, n: int):
        packed = b"".join(map(self.ids.__getitem__, places.tolist()))
        score = float(self.scores[places].sum())
        losses = self.losses[places]
        ends = np.cumsum(self.sizes[places])
        near = np.argpartition(losses, n - 2)[: n - 1] if 1 < n <= len(words) else np.arange(len(words) if n > 1 else 0)
        ranked = [(0.0, [])]
        for k in sorted(near[np.isfinite(losses[near])].tolist()):
            if (words[k], n) not in self.searched:
                self.searched[words[k], n] = self.n_best(words[k], n)
            best, *others = self.searched[words[k], n]
            size = int(self.sizes[places[k]])
            options = [(0.0, [])] + [(best[0] - s, [(int(ends[k]) - size, size, ids)]) for s, ids in others]
            ranked = heapq.nsmallest(n, ((a + b, x + y) for a, x in ranked for b, y in options), key=lambda r: r[0])
        return packed, [(score - loss, edits) for loss, edits in ranked]

    def decode(self, ids) -> str:
        ids = np.asarray(ids, np.int64)
        first = self.bounds[ids]
        sizes = self.bounds[ids + 1] - first
        places = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        text = self.letters[places].tobytes().decode(errors="replace")
        return text.removeprefix(self.prefix)

    def decode_column(self, column: pa.ListArray) -> pa.Array:
        """The text of each list of ids; a null list gives an empty text."""
        ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)
        ids = column.flatten().to_numpy()
        return pa.array([self.decode(ids[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)], pa.string())


def piece_model(model_file: str) -> PieceModel:
    kept = worker_state()
    if model_file not in kept:
        kept[model_file] = PieceModel(model_file)
    return kept[model_file]


ENCODED = "doc_id long, ids array<int>, n_best array<struct<score: double, edits: array<struct<at: int, length: int, ids: array<int>>>>>"


def encoded(docs: DataFrame, model_file: str, n: int = 4, decode: bool = False) -> DataFrame:
    """``doc_id``, ``ids`` (the best segmentation) and ``n_best``: log-probability and
    edits of the ``n`` best segmentations of each whole text, best first.

    Null and empty texts have no ids and one empty segmentation; repeated rows
    are encoded alike; texts with fewer segmentations list fewer.  With ``decode``,
    ``decoded`` is the text that the ids decode to; the same worker finds it, so that
    no second one holds the model and its words."""
    names = ["doc_id", "ids", "n_best", *["decoded"] * decode]

    def encode(batches):
        model = piece_model(model_file)
        edit = pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
        kind = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(edit))]))
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                rows = model.encode([t or "" for t in batch.column(1).to_pylist()], n)
                ends = np.cumsum([0, *(len(r[0]) // 4 for r in rows)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(r[0] for r in rows), np.int32)))
                best = [[dict(score=s, edits=[dict(at=a, length=k, ids=i) for a, k, i in e]) for s, e in r[1]] for r in rows]
                back = [model.decode_column(ids)] if decode else []
                yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(best, kind), *back], names)

    return docs.select("doc_id", "text").mapInArrow(encode, f"{ENCODED}, decoded string" if decode else ENCODED)


def decoded(pieces: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` for ``doc_id`` and ``ids``; undoes :func:`encoded` exactly."""

    def decode(batches):
        model = piece_model(model_file)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                yield pa.RecordBatch.from_arrays([batch.column(0), model.decode_column(batch.column(1))], ["doc_id", "text"])

    return pieces.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def piece_report(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents, their N best scores, and a checksum of the text
    that the pieces decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encoded(read_table(spark, root, "documents"), model_file, decode=True)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), F.col("n_best.score").alias("scores"), "ids", "n_best",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
