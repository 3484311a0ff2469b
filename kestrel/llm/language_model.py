"""Score texts with a log-bilinear language model.

A class model gives every word a first probability: its class from the classes
of the two words before it, then the word by its share of the class.  The most
frequent words are classes of their own, the others are grouped by their ending.
It is log-bilinear (position-weighted context vectors times target vectors),
trained by noise-contrastive estimation on the corpus's class trigrams, and
normalised.

Every word that occurs often enough also has vectors of its own, as context and
as target, whose product corrects the first probability.  So vocabulary and
model grow with the corpus.  Tasks train these vectors by noise-contrastive
estimation on all training texts, each on its share, and the changes are then
combined per word.  The estimation keeps the corrected probabilities near a sum
of one; they are not normalised again.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import written
from kestrel.llm.textblock import mix, text_blocks
from kestrel.sources.tables import read_table

OWN, ENDINGS = 32, 32
CLASSES = OWN + ENDINGS + 1
"""The last class is the end of a text; it also stands before the first word."""
END = np.int64(0x656E64)
KNOWN_WORDS = 1 << 18
"""Most frequent words whose counts every task receives, besides all words with
vectors of their own; the others are joined."""
PENDING_WORDS = 1_000_000
OWN_VECTORS = 100
"""Occurrences in the training texts from which a word has vectors of its own.
Every task holds these vectors, about 200 bytes a word."""
SIZE = 16
NOISE, SHARED = 16, 64
"""Noise words for each real word, and how many neighbouring words share them."""
STEP_WORDS = SHARED * 128
BLOCK_WORDS = 256
TRUST = 20
"""Occurrences at which a task's share of the texts settles half of a word's vectors."""


def held_out():
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def word_tokens(column):
    """Per block of texts: word hashes, their ending classes, and where each
    text's words begin.  Upper-case A-Z counts as lower case."""
    for block in text_blocks(column, lower=True, size=1 << 20):  # larger blocks merge more equal words at once
        starts, ends, edges = block.words()
        tail = block.data[ends - 1].astype(np.uint64) * np.uint64(256) + block.data[np.maximum(ends - 2, starts)]
        yield block.hash(starts, ends).view(np.int64), (mix(tail) % np.uint64(ENDINGS)).astype(np.int64) + OWN, edges


def word_counts(training: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` (class) and ``times`` over all training texts, the
    end of each text included."""

    def count(batches):
        words, endings, times, held = [], [], [], 0

        def summed():
            word, first, back = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
            return word, np.concatenate(endings)[first], np.bincount(back, weights=np.concatenate(times)).astype(np.int64)

        for batch in batches:
            for word, ending, edges in word_tokens(batch.column(0)):
                word, first, number = np.unique(np.append(word, END), return_index=True, return_counts=True)
                number[word == END] += len(edges) - 2
                words.append(word)
                endings.append(np.append(ending, CLASSES - 1)[first])
                times.append(number)
                held += len(word)
                if held > PENDING_WORDS:
                    words, endings, times = [[x] for x in summed()]
                    held = len(words[0])
                    if held > PENDING_WORDS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(x[0]) for x in (words, endings, times)], ["word", "ending", "times"])
                        words, endings, times, held = [], [], [], 0
        if words:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in summed()], ["word", "ending", "times"])

    found = training.select("text").mapInArrow(count, "word long, ending long, times long")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("times").alias("times"))


class KnownWords(NamedTuple):
    """The most frequent words, sorted by hash."""

    word: np.ndarray
    times: np.ndarray
    label: np.ndarray
    row: np.ndarray
    """Place among the words with vectors; their number stands for none."""

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.word, words), max(len(self.word) - 1, 0))
        return at, self.word[at] == words if len(self.word) else np.zeros(len(words), bool)

    def classes(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at, known = self.find(words)
        return np.where(known, self.label[at], endings) if len(self.word) else endings

    def own_words(self) -> np.ndarray:
        return self.word[self.times >= OWN_VECTORS]

    def rows(self, at: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Vector rows for what ``find`` gave."""
        none = int((self.times >= OWN_VECTORS).sum())
        return np.where(found, self.row[at], none) if len(self.word) else np.full(len(at), none)


def known_words(counts: DataFrame) -> KnownWords:
    own = counts.filter(F.col("times") >= OWN_VECTORS).count()
    table = counts.select("word", "ending", "times").orderBy(F.desc("times"), "word").limit(max(KNOWN_WORDS, own)).toArrow()
    top = np.column_stack([table[c].to_numpy() for c in table.column_names]).astype(np.int64)
    label = top[:, 1].copy()
    words = np.flatnonzero(top[:, 0] != END)[:OWN]
    label[words] = np.arange(len(words))
    order = np.argsort(top[:, 0])
    has = top[order, 2] >= OWN_VECTORS
    return KnownWords(top[order, 0], top[order, 2], label[order], np.where(has, np.cumsum(has) - 1, has.sum()))


def _before(tokens: np.ndarray, edges: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens with an end after each text, and the tokens one and two places
    before each; texts don't see each other."""
    label = np.insert(tokens, edges[1:], end)
    first = edges[:-1] + np.arange(len(edges) - 1)
    one = np.append(end, label[:-1])
    two = np.append([end, end], label[:-2])[: len(label)]
    one[first] = end
    two[first] = end
    two[(first + 1)[first + 1 < len(label)]] = end
    return label, one, two


def _contexts(classes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all tokens with an end after each text, and the number of the
    context (the two classes before) of each."""
    label, one, two = _before(classes, edges, CLASSES - 1)
    return label, two * CLASSES + one


def class_trigrams(training: DataFrame, known: KnownWords) -> np.ndarray:
    """How often each class follows each context in the training texts."""
    cells = CLASSES**3

    def count(batches):
        total = np.zeros(cells, np.int64)
        for batch in batches:
            for word, ending, edges in word_tokens(batch.column(0)):
                label, context = _contexts(known.classes(word, ending), edges)
                total += np.bincount(context * CLASSES + label, minlength=cells)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "times"])

    found = training.select("text").mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    table = np.zeros(cells)
    table[found["cell"].to_numpy()] = found["times"].to_numpy()
    return table.reshape(CLASSES**2, CLASSES)


def train(trigrams: np.ndarray, size: int = 24, noise: int = 20, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Log10-probabilities of every class after every context.

    Noise-contrastive estimation: tell real next classes from ``noise`` times as
    many draws by class frequency.  As the table holds all contexts and
    classes, the expected loss over the noise is exact and nothing is drawn."""
    draw = np.random.default_rng(1)
    total = max(trigrams.sum(), 1.0)
    real = trigrams / total
    share = (trigrams.sum(0) + 1) / (trigrams.sum() + CLASSES)
    false = noise * real.sum(1, keepdims=True) * share
    two, one = np.divmod(np.arange(CLASSES**2), CLASSES)
    weights = {
        "context": draw.normal(0, 0.1, (CLASSES, size)), "near": np.ones(size), "far": np.full(size, 0.5),
        "target": draw.normal(0, 0.1, (CLASSES, size)), "bias": np.log(share),
    }
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        w = weights
        near, far = w["context"][one], w["context"][two]
        query = near * w["near"] + far * w["far"]
        score = query @ w["target"].T + w["bias"]
        is_real = 1 / (1 + np.exp(np.clip(np.log(noise * share) - score, -50, 50)))
        slope = real * (1 - is_real) - false * is_real
        back = slope @ w["target"]
        context = np.zeros_like(w["context"])
        np.add.at(context, one, back * w["near"])
        np.add.at(context, two, back * w["far"])
        slopes = {"context": context, "near": (back * near).sum(0), "far": (back * far).sum(0), "target": slope.T @ query, "bias": slope.sum(0)}
        for k, g in slopes.items():  # Adam
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            pace = rate * (1 - step / (steps + 1))
            w[k] = w[k] + pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-9)
    score = (weights["context"][one] * weights["near"] + weights["context"][two] * weights["far"]) @ weights["target"].T + weights["bias"]
    score -= score.max(1, keepdims=True)
    return (score - np.log(np.exp(score).sum(1, keepdims=True))) / np.log(10)


class WordVectors:
    """Vectors by word row: as context one place before (``near``), as context two
    places before (``far``) and as target.  The last row stands for all words
    without vectors and adds nothing.  The last element of ``near`` is fixed, which
    makes that of ``target`` the word's bias."""

    def __init__(self, words: np.ndarray):
        """Context vectors start from the word's hash, the same in every task, so
        that changes made apart refer to the same directions; targets start at zero."""
        self.tables = np.zeros((3, len(words) + 1, SIZE), np.float32)
        for k in range(2 * SIZE):
            cells = mix(words.view(np.uint64) + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % 2**64))
            self.tables[k // SIZE, :-1, k % SIZE] = (cells / 2.0**64 - 0.5) * 0.6
        self.tables[0, :, -1], self.tables[1, :, -1] = 0.3, 0

    def query(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        return np.take(self.tables[0], one, axis=0) + np.take(self.tables[1], two, axis=0)

    def corrections(self, word: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """What the vectors add to the natural logarithm of each word's probability."""
        return np.einsum("ij,ij->i", self.query(one, two), np.take(self.tables[2], word, axis=0))


class WordTrainer:
    """Noise-contrastive training of word vectors on a stream of texts.

    ``odds`` holds, by context and class, the logarithm of the class model's
    probability over the class's share of the corpus.  As noise words are drawn
    by frequency, their own frequencies cancel out."""

    def __init__(self, vectors: WordVectors, odds: np.ndarray, rate: float = 0.1):
        self.vectors, self.odds, self.rate = vectors, odds.astype(np.float32).ravel(), rate
        self.square = np.full(vectors.tables.shape[:2], 1e-2, np.float32)
        self.seen = np.zeros(vectors.tables.shape[1], np.int64)
        self.draw = np.random.default_rng(1)

    def _move(self, part: int, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Sum the slopes of each row and take one step (AdaGrad, one pace a row)."""
        keys = np.sort((rows << 32) | np.arange(len(rows)))
        order, rows = keys & 0xFFFFFFFF, keys >> 32
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        times = np.diff(np.append(first, len(rows)))
        total, rows = np.take(slopes, order[first], axis=0), rows[first]
        many = times > 1
        if many.any():
            total[many] = np.add.reduceat(np.take(slopes, order[np.repeat(many, times)], axis=0), np.cumsum(times[many]) - times[many], axis=0)
        if rows[-1] == len(self.seen) - 1:
            total, rows = total[:-1], rows[:-1]
        square = self.square[part, rows] + np.einsum("ij,ij->i", total, total) / SIZE
        self.square[part, rows] = square
        self.vectors.tables[part, rows] += total * (self.rate / np.sqrt(square))[:, None]

    def learn(self, word: np.ndarray, one: np.ndarray, two: np.ndarray, label: np.ndarray, context: np.ndarray) -> None:
        """Rows of the words and of the two words before each, their classes and class contexts."""
        self.seen += np.bincount(word, minlength=len(self.seen))
        for start in range(0, len(word), STEP_WORDS):
            part = slice(start, start + STEP_WORDS)
            noise = self.draw.integers(0, len(word), (-(-len(word[part]) // SHARED), NOISE))
            self._step(word[part], one[part], two[part], label[part], context[part] * CLASSES, word[noise], label[noise])

    def _step(self, word, one, two, label, cell, noise, noise_label) -> None:
        n, groups, level = len(word), len(noise), np.float32(np.log(NOISE))
        query = np.zeros((groups * SHARED, SIZE), np.float32)
        query[:n] = self.vectors.query(one, two)
        own, other = np.take(self.vectors.tables[2], word, axis=0), self.vectors.tables[2][noise]
        miss = 1 / (1 + np.exp(np.einsum("ij,ij->i", query[:n], own) + self.odds[cell + label] - level))

        cells = np.zeros(groups * SHARED, np.int64)
        cells[:n] = cell
        grouped = query.reshape(groups, SHARED, SIZE)
        score = grouped @ other.transpose(0, 2, 1)
        score += np.take(self.odds, cells.reshape(groups, SHARED, 1) + noise_label[:, None])
        taken = 1 / (1 + np.exp(level - score))
        taken.reshape(-1, NOISE)[n:] = 0

        back = miss[:, None] * own - (taken @ other).reshape(-1, SIZE)[:n]
        back[:, -1] = 0
        away = (taken.transpose(0, 2, 1) @ grouped).reshape(-1, SIZE)
        self._move(0, one, back)
        self._move(1, two, back)
        self._move(2, np.concatenate([word, noise.ravel()]), np.concatenate([miss[:, None] * query[:n], -away]))


def word_rows(known: KnownWords, word: np.ndarray, ending: np.ndarray, edges: np.ndarray):
    """For all tokens and text ends: vector rows of the token and of the two
    before it, its class and its class context."""
    at, found = known.find(word)
    label, context = _contexts(np.where(found, known.label[at], ending) if len(known.word) else ending, edges)
    return *_before(known.rows(at, found), edges, int(known.rows(*known.find(np.array([END])))[0])), label, context


def word_vectors(training: DataFrame, known: KnownWords, odds: np.ndarray) -> WordVectors:
    """Train the vectors in every partition of the texts and combine the changes.

    A share in which a word occurs n times has moved its vectors by about
    n / (n + TRUST) of the way, so the changes of rare words nearly add up and
    those of frequent words are averaged."""
    words = known.own_words()

    def learn(batches):
        trainer = WordTrainer(WordVectors(words), odds)
        for batch in batches:
            for block in word_tokens(batch.column(0)):
                trainer.learn(*word_rows(known, *block))
        rows = np.flatnonzero(trainer.seen[:-1])
        change = (trainer.vectors.tables[:, rows] - WordVectors(words[rows]).tables[:, :-1]).astype(np.float16)
        cuts = np.flatnonzero(np.diff(rows // BLOCK_WORDS, prepend=-1))
        for start, stop in zip(cuts, np.append(cuts[1:], len(rows))):
            part = slice(start, stop)
            cells = [[int(rows[start] // BLOCK_WORDS)], [rows[part].tobytes()], [trainer.seen[rows[part]].tobytes()], [change[:, part].tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(cells[0], pa.int64()), *(pa.array(c, pa.binary()) for c in cells[1:])], ["block", "rows", "seen", "change"])

    def combine(batches):
        sums = {}
        for batch in batches:
            for r in batch.to_pylist():
                total, seen = sums.setdefault(r["block"], (np.zeros((3, BLOCK_WORDS, SIZE)), np.zeros(BLOCK_WORDS)))
                at, times = np.frombuffer(r["rows"], np.int64) % BLOCK_WORDS, np.frombuffer(r["seen"], np.int64)
                total[:, at] += np.frombuffer(r["change"], np.float16).reshape(3, -1, SIZE) * (times + float(TRUST))[:, None]
                seen[at] += times
        for block, (total, seen) in sums.items():
            change = (total / (seen + TRUST)[:, None]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([change.tobytes()], pa.binary())], ["block", "change"])

    vectors = WordVectors(words)
    if len(words):
        changes = training.select("text").mapInArrow(learn, "block long, rows binary, seen binary, change binary")
        for batch in changes.repartition("block").mapInArrow(combine, "block long, change binary").toArrow().to_batches():
            for block, change in zip(batch.column(0), batch.column(1)):
                start = block.as_py() * BLOCK_WORDS
                stop = min(start + BLOCK_WORDS, len(words))
                vectors.tables[:, start:stop] += np.frombuffer(change.as_buffer(), np.float32).reshape(3, BLOCK_WORDS, SIZE)[:, : stop - start]
    return vectors


def scored(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (smoothed word frequencies) and ``score`` (the
    model), both log10-probabilities of the whole text and its end.

    Null and empty texts consist of their end.  Rows that repeat a doc_id count
    as texts of their own in training and must not occur in the result's
    input, where words are summed by doc_id.  Words never seen in training
    share what their class sets aside for one unseen word."""
    training = docs.filter(~held_out())
    counts = written(word_counts(training), "word-counts")
    known = known_words(counts)
    model = train(class_trigrams(training, known))

    own = np.zeros(CLASSES, bool)
    own[:OWN] = own[-1] = True
    totals = np.zeros((CLASSES, 2))
    for r in counts.groupBy("ending").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("words")).collect():
        totals[r.ending] += r.times, r.words
    single = own[known.label] & (known.word != END)
    endings = counts.join(F.broadcast(docs.sparkSession.createDataFrame([(int(w),) for w in known.word[single]], "word long")), "word")
    for r in endings.collect():
        totals[r.ending] -= r.times, 1
        totals[known.label[np.searchsorted(known.word, r.word)]] += r.times, 1
    all_tokens, all_words = totals.sum(0)
    within = np.log10(totals.sum(1) + 1)
    vectors = word_vectors(training, known, (model - within + np.log10((10**within).sum())) * np.log(10))

    def score(batches):
        names = ["doc_id", "held_out", "n_tokens", "n_known", "counted", "classed", "rare"]
        logs = np.log10(known.times + 1.0)
        for batch in batches:
            done = 0
            for word, ending, edges in word_tokens(batch.column(2)):
                n = len(edges) - 1
                *rows, label, context = word_rows(known, word, ending, edges)
                bounds = edges + np.arange(n + 1)
                tokens = np.insert(word, edges[1:], END)
                at, found = known.find(tokens)
                sums = [np.zeros(len(tokens) + 1) for _ in range(3)]
                np.cumsum(found, out=sums[0][1:])
                np.cumsum(np.where(found, logs[at], 0.0) if len(logs) else np.zeros(len(tokens)), out=sums[1][1:])
                np.cumsum(model[context, label] - within[label] + vectors.corrections(*rows) / np.log(10), out=sums[2][1:])
                of = [s[bounds[1:]] - s[bounds[:-1]] for s in sums]
                rare = np.flatnonzero(~found)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds).astype(np.int32)), pa.array(tokens[rare]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, n), batch.column(1).slice(done, n), pa.array(np.diff(bounds)), pa.array(of[0].astype(np.int64)), pa.array(of[1]), pa.array(of[2]), lists], names
                )
                done += n

    rows = docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, counted double, classed double, rare array<long>"
    )
    rows = written(rows, "word-scores")
    rare = rows.select("doc_id", F.explode("rare").alias("word")).join(counts, "word").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("times") + 1.0)).alias("more_counted")
    )
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    return rows.join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(all_tokens)).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(all_tokens + all_words + 1))).alias("base_score"),
        (counted + F.col("classed")).alias("score"),
    )


def score_report(spark: SparkSession, root: str) -> DataFrame:
    """Model and word-frequency scores of all documents."""
    return scored(read_table(spark, root, "documents"))
