"""Remove long byte strings that already occur earlier in the corpus.

Every window of ``length`` bytes picks an anchor in itself: the gram with the
smallest hash.  Equal windows pick equal anchors, so only windows with a
common anchor need comparing.  Neighbouring windows with one anchor form a
run, whose bytes are its context.  Equal contexts are first reduced to the
earliest.  Contexts that share an anchor but differ are indexed together: a
run-length compressed Burrows-Wheeler transform keeps the match length only at
the heads of its runs, a pass over the text carries the lengths on from there,
and matches of ``length`` bytes or more are marked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.keyed import fast_uniform
from kestrel.llm.storage import written
from kestrel.llm.textblock import text_blocks
from kestrel.sources.tables import read_table

GRAM = 24
SHARD_RUNS = 250_000
SHARD_CONTEXTS = 5_000
HOT_SAMPLE = 0.02
HOT_ANCHOR = 20
"""An anchor seen this often in the sample has its windows dealt out singly."""

RUNS = "doc_id long, start long, windows long, anchor long, context long"


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :]) if width > span else x


def anchored_runs(column, doc_ids: np.ndarray, length: int, hot: np.ndarray | None):
    """Runs of windows with one anchor, as arrays (doc_id, start, windows,
    anchor hash, context hash).  Runs at hot anchors are cut into single
    windows, with the window itself as the anchor."""
    for block in text_blocks(column):
        size = len(block.data)
        if size < length:
            continue
        at = np.arange(size - GRAM + 1)
        grams = block.hash(at, at + GRAM)
        ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        chosen = (_sliding_minimum(ranked, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = np.zeros(len(chosen) + 1, np.int64)
        long = np.flatnonzero(np.diff(block.bounds) >= length)
        np.add.at(inside, block.bounds[long], 1)
        np.add.at(inside, block.bounds[long + 1] - length + 1, -1)
        valid = np.cumsum(inside)[:-1] > 0
        edge = np.ones(len(chosen), bool)
        edge[1:] = (chosen[1:] != chosen[:-1]) | ~valid[:-1]
        edge[block.bounds[long]] = True
        starts = np.flatnonzero(edge & valid)
        ends = np.append(starts[1:], size)
        row = np.searchsorted(block.bounds, starts, "right") - 1
        windows = np.minimum(ends, block.bounds[row + 1] - length + 1) - starts
        anchor = grams[chosen[starts]].view(np.int64)
        if hot is not None and len(hot):
            busy = hot[np.minimum(np.searchsorted(hot, anchor), len(hot) - 1)] == anchor
            times = np.where(busy, windows, 1)
            first = np.repeat(np.cumsum(times) - times, times)
            starts = np.repeat(starts, times) + (np.arange(times.sum()) - first)
            row, busy = np.repeat(row, times), np.repeat(busy, times)
            windows, anchor = np.where(busy, 1, np.repeat(windows, times)), np.repeat(anchor, times)
            anchor = np.where(busy, block.hash(starts, starts + length).view(np.int64), anchor)
        context = block.raw_hash(starts, starts + windows + length - 1).view(np.int64)
        yield doc_ids[block.first_row + row], starts - block.bounds[row], windows, anchor, context


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows begin a new combination of keys."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _first_of_equal(rows: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Sort runs by anchor, context, document and start; mark the first of each
    group of equal contexts."""
    doc, start, windows, anchor, context = rows
    order = np.lexsort((start, doc, context, anchor))
    rows = [x[order] for x in rows]
    return rows, _groups(rows[3], rows[4])


def _closed(doc, start, windows) -> list[np.ndarray]:
    """Repeated windows, neighbours joined; they need no anchor any more."""
    order = np.lexsort((start, doc))
    doc, start, windows = doc[order], start[order], windows[order]
    new = np.ones(len(doc), bool)
    if len(doc):
        new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + windows[:-1])
    at = np.flatnonzero(new)
    total = np.add.reduceat(windows, at) if len(at) else windows
    return [doc[at], start[at], total, np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)]


def _batch(columns: list[np.ndarray], open_: np.ndarray) -> pa.RecordBatch:
    names = ["doc_id", "start", "windows", "anchor", "context"]
    made = [pa.array(c) for c in columns]
    made[3] = pa.array(columns[3], mask=~open_)
    return pa.RecordBatch.from_arrays(made, names)


def _combined(rows: list[np.ndarray], open_: np.ndarray) -> pa.RecordBatch:
    closed = _closed(*(x[~open_] for x in rows[:3]))
    both = [np.concatenate([x[open_], y]) for x, y in zip(rows, closed, strict=True)]
    return _batch(both, np.arange(len(both[0])) < open_.sum())


def runs(docs: DataFrame, length: int, hot: np.ndarray | None = None) -> DataFrame:
    """The runs of all texts.  Contexts repeated within a batch are reduced to
    the first before they are shuffled; the others come back with a null
    ``anchor``, as windows to remove."""

    def scan(batches):
        for batch in batches:
            found = list(anchored_runs(batch.column(1), batch.column(0).to_numpy(), length, hot))
            if found:
                yield _combined(*_first_of_equal([np.concatenate(x) for x in zip(*found, strict=True)]))

    return docs.select("doc_id", "text").mapInArrow(scan, RUNS)


def hot_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """Anchors common in a sample of texts.  They only decide how the work is
    dealt out, never the result; their number is bounded by the inverse of
    their share of all anchors."""
    sample = runs(docs.filter(fast_uniform("anchors", F.col("doc_id")) < HOT_SAMPLE), length)
    times = sample.filter("anchor is not null").groupBy("anchor").agg(F.countDistinct("context").alias("contexts"))
    return np.sort(np.array([r.anchor for r in times.filter(F.col("contexts") >= HOT_ANCHOR).select("anchor").collect()], np.int64))


def _resolve(table: pa.Table) -> pa.Table:
    """Within a shard of anchors: later copies of a context are repeated; the
    first ones stay open if their anchor has other contexts too."""
    rows, first = _first_of_equal([table[c].to_numpy() for c in ("doc_id", "start", "windows", "anchor", "context")])
    group = np.cumsum(_groups(rows[3])) - 1
    contexts = np.bincount(group, weights=first, minlength=1)
    mixed = first & (contexts[group] > 1)
    wanted = mixed | ~first
    return pa.Table.from_batches([_combined([x[wanted] for x in rows], mixed[wanted])])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling.  The first keys hold seven symbols of
    nine bits, with 0 for the end of the text; only suffixes that still tie are
    sorted again."""
    n = len(text)
    padded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)])
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = (key << np.uint64(9)) | padded[k : k + n]
    order = np.argsort(key, kind="stable")
    new = _groups(key[order])
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    at = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = at
    span = 7
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(tied):
        who = order[tied]
        after = rank[np.minimum(who + span, n)]
        again = np.argsort(rank[who] * (n + 1) + after + 1)
        who, after, before = who[again], after[again], rank[who][again]
        order[tied] = who
        new = _groups(before, after)
        rank[who] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        span *= 2
    return order


def _common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and at ``b``."""
    n, matched = len(text), np.zeros(len(a), np.int64)
    going = np.arange(len(a))
    while len(going):
        x, y = a[going] + matched[going], b[going] + matched[going]
        fits = (x < n) & (y < n)
        going, x, y = going[fits], x[fits], y[fits]
        going = going[text[x] == text[y]]
        matched[going] += 1
    return matched


def match_lengths(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, int]:
    """For every position, how long it matches the suffix before it in suffix
    order, and the number of runs in the Burrows-Wheeler transform.

    Inside a run the suffix one byte earlier has the same neighbour, so its
    match is one byte longer.  Lengths are therefore compared only at the heads
    of the runs and carried on from there in text order."""
    n = len(text)
    before = text[order - 1].astype(np.int64)
    before[order == 0] = -1
    heads = np.flatnonzero(_groups(before))
    at = order[heads]
    neighbour = order[np.maximum(heads - 1, 0)]
    length = _common_prefix(text, at, neighbour)
    length[heads == 0] = 0
    sampled = np.zeros(n, np.int64)
    sampled[at] = length + at
    last = np.zeros(n, np.int64)
    last[at] = at
    last = np.maximum.accumulate(last)
    return sampled[last] - np.arange(n), len(heads)


def repeated_windows(contexts: list[bytes], windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows (context number, offset) that also start earlier, for contexts in
    corpus order, each holding ``windows[i]`` windows."""
    text = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8)
    sizes = np.array([len(c) + 1 for c in contexts])
    begins = np.cumsum(sizes) - sizes
    context = np.repeat(np.arange(len(contexts)), sizes)
    offset = np.arange(len(text)) - begins[context]
    order = suffix_order(text)
    lengths, _ = match_lengths(text, order)
    new = lengths[order] < length
    new[0] = True
    at = np.flatnonzero(new)
    earliest = np.minimum.reduceat(order, at)[np.cumsum(new) - 1]
    later = np.sort(order[order != earliest])
    later = later[offset[later] < windows[context[later]]]
    return context[later], offset[later]


def _index(length: int):
    def index(table: pa.Table) -> pa.Table:
        doc, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
        order = np.lexsort((start, doc))
        texts = table["bytes"].take(pa.array(order)).to_pylist()
        context, offset = repeated_windows(texts, table["windows"].to_numpy()[order], length)
        doc, start = doc[order][context], start[order][context] + offset
        found = _closed(doc, start, np.ones(len(doc), np.int64))
        return pa.table({"doc_id": found[0], "start": found[1], "windows": found[2]})

    return index


def _contexts(length: int):
    def cut(batches):
        for batch in batches:
            doc, start, windows, anchor, out = [], [], [], [], []
            for i, text, wanted in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                data = text.encode()
                for run in wanted:
                    doc.append(i)
                    start.append(run["start"])
                    windows.append(run["windows"])
                    anchor.append(run["anchor"])
                    out.append(data[run["start"] : run["start"] + run["windows"] + length - 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(windows, pa.int64()), pa.array(anchor, pa.int64()), pa.array(out, pa.binary())],
                ["doc_id", "start", "windows", "anchor", "bytes"],
            )

    return cut


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``text`` and ``windows``: the runs of windows (``start``, ``windows``)
    of each text that also start earlier, in a document with a smaller doc_id
    or further left in the same one.  Null where there are none."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = runs(texts, length, hot_anchors(texts, length))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(2 * size / (length - GRAM + 2) / SHARD_RUNS))
    dealt = found.withColumn("shard", F.when(F.col("anchor").isNull(), F.lit(None)).otherwise(F.pmod("anchor", F.lit(shards))))
    found = written(dealt, "window-runs")
    solved = written(found.filter("anchor is not null").groupBy("shard").applyInArrow(_resolve, RUNS), "solved-runs")
    mixed = solved.filter("anchor is not null")
    shards = max(1, math.ceil(mixed.count() / SHARD_CONTEXTS))
    wanted = mixed.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("runs"))
    contexts = texts.join(wanted, "doc_id").select("doc_id", "text", "runs").mapInArrow(
        _contexts(length), "doc_id long, start long, windows long, anchor long, bytes binary"
    )
    indexed = contexts.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(
        _index(length), "doc_id long, start long, windows long"
    )
    plain = found.filter("anchor is null").unionByName(solved.filter("anchor is null"), allowMissingColumns=True)
    every = plain.select("doc_id", "start", "windows").unionByName(indexed)
    spans = every.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("windows"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "windows")


def _cut(data: bytes, windows: list[dict], length: int) -> tuple[bytes, int]:
    """What is left of a text, and the number of maximal removed runs."""
    kept, end, spans = [], 0, 0
    for start, stop in sorted((w["start"], w["start"] + w["windows"] + length - 1) for w in windows):
        if start > end or not spans:
            kept.append(data[end:start])
            spans += 1
        end = max(end, stop)
    return b"".join(kept) + data[end:], spans


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept``, the bytes left once every repeated window is gone.

    Texts are UTF-8 bytes (a cut may fall inside a character); null counts as
    empty; texts shorter than ``length`` stay whole.  Rows must have distinct
    doc_ids, since these say which copy is earlier."""

    def cut(batches):
        for batch in batches:
            rows = []
            for text, windows in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data = text.encode()
                left, spans = _cut(data, windows, length) if windows else (data, 0)
                rows.append((len(data), len(data) - len(left), spans, left))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    return repeated_spans(docs, length).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that repeat earlier 100-byte strings."""
    cleaned = without_repeats(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
