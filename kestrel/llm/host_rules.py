"""Quality rules that judge a document together with its host.

A document that breaks a hard rule (too short, mostly repeated phrases) goes
at once.  The softer rules misfire on single documents, so the host decides how
strict they are: failures are summed per host, the rates are shrunk towards the
corpus by an empirical beta prior, and compared with the corpus rate.  At hosts
that fail as often as the corpus, or more often, the limits hold as they stand;
the better a host's record, the further its documents may exceed them.  The
``source`` column is the host.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.storage import written
from kestrel.llm.textblock import SPACE, mix, per_document, text_blocks
from kestrel.sources.tables import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _keyed(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one document."""
    return mix(hashes ^ (rows.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)))


def _measure(column) -> np.ndarray:
    """One row of MEASURES per text."""
    parts = [np.zeros((0, len(MEASURES)), np.int64)]
    for block in text_blocks(column):
        n = len(block.bounds) - 1
        starts, ends, edges = block.words()
        n_words = np.diff(edges)
        row = np.repeat(np.arange(n), n_words)
        points = np.zeros(len(block.data) + 1, np.int64)
        np.cumsum((block.data & 0xC0) != 0x80, out=points[1:])
        symbols = per_document(_SYMBOL[block.data], block.bounds)

        cuts = np.union1d(np.flatnonzero(block.data == 10) + 1, block.bounds)
        line_start, line_end = cuts[:-1], cuts[1:]
        line_end = line_end - (block.data[line_end - 1] == 10) if len(line_start) else line_end
        worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
        line_row = np.searchsorted(block.bounds, line_start[worded], "right") - 1
        lines = np.bincount(line_row, minlength=n)
        keys = _keyed(block.hash(line_start[worded], line_end[worded]), line_row)
        first = np.unique(keys, return_index=True)[1]
        repeated_lines = lines - np.bincount(line_row[first], minlength=n)

        word = block.hash(starts, ends)
        covered = np.zeros(len(word), bool)
        at = np.flatnonzero(row[2:] == row[:-2]) if len(word) > 2 else np.zeros(0, np.int64)
        if len(at):
            window = mix(word[at] + mix(word[at + 1] + mix(word[at + 2])))
            _, which, times = np.unique(_keyed(window, row[at]), return_inverse=True, return_counts=True)
            again = at[times[which] > 1]
            covered[again] = covered[again + 1] = covered[again + 2] = True
        parts.append(np.column_stack([
            n_words, per_document(points[ends] - points[starts], edges), symbols, lines, repeated_lines, per_document(covered, edges),
        ]))
    return np.concatenate(parts)


def with_measures(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` and the counts in MEASURES of each text, as a
    struct named ``measures`` (last, so other columns may have any name)."""
    kind = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])
    rows = docs.select(*[F.col(c) for c in columns], F.col("text").alias("measured text"))
    schema = T.StructType([*docs.select(*columns).schema, T.StructField("measures", kind)])

    def measure(batches):
        for batch in batches:
            counts = _measure(batch.column(batch.num_columns - 1))
            struct = pa.StructArray.from_arrays([pa.array(counts[:, i]) for i in range(len(MEASURES))], MEASURES)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], struct], [*batch.schema.names[:-1], "measures"])

    return rows.mapInArrow(measure, schema)


def breaks_hard_rule(m: Column) -> Column:
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def breaks_soft_rule(m: Column, leeway: Column | None = None) -> Column:
    """Symbols for a tenth of the words, three in ten lines repeated, or words
    of a mean length below 2 or above 15.

    ``leeway`` multiplies the limits, each taken as a ratio without an upper
    bound (repeated to other lines, words to letters after their first), so
    that every rule can be broken at any leeway."""
    leeway = F.lit(1) if leeway is None else leeway
    return (
        (10 * m["n_symbols"] > leeway * m["n_words"])
        | (7 * m["n_dup_lines"] > leeway * 3 * (m["n_lines"] - m["n_dup_lines"]))
        | (m["n_words"] > leeway * (m["word_chars"] - m["n_words"]))
        | (m["word_chars"] > leeway * 15 * m["n_words"])
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """``source``, ``documents``, ``failures``, ``failure_rate`` and ``leeway`` per host.

    The prior's mean is the corpus rate; its strength comes from the spread of
    the hosts' rates beyond what chance gives hosts of their sizes (method of
    moments), at least one document's worth.  The leeway is how many times better
    the odds of a sound document are than in the corpus, at least 1.  A null
    source is a host."""
    m = F.col("measures")
    hosts = measured.groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum((breaks_hard_rule(m) | breaks_soft_rule(m)).cast("long")).alias("failures"),
    )
    total = hosts.agg(F.sum("documents").alias("n"), F.sum("failures").alias("f"), F.count(F.lit(1)).alias("hosts"),
                      F.sum(F.col("failures") * F.col("failures") / F.col("documents")).alias("squares"))
    mean = F.col("f") / F.col("n")
    noise = mean * (1 - mean)
    between = F.greatest((F.col("squares") - F.col("n") * mean * mean - (F.col("hosts") - 1) * noise) / F.col("n"), F.lit(1e-9))
    prior = total.select(mean.alias("mean"), F.greatest(noise / between - 1, F.lit(1.0)).alias("strength"))
    rate = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("documents") + F.col("strength"))
    better = (1 - rate) * F.col("mean") / F.greatest(rate * (1 - F.col("mean")), F.lit(1e-9))
    return hosts.crossJoin(F.broadcast(prior)).select(
        "source", "documents", "failures", rate.alias("failure_rate"), F.greatest(better, F.lit(1.0)).alias("leeway")
    )


def judged(measured: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add ``base_failed``, the host's ``failure_rate`` and ``kept``."""
    verdicts = hosts.select(F.col("source").alias("host"), F.col("failure_rate").alias("host_rate"), "leeway")
    m = F.col("measures")
    return measured.join(verdicts, F.col("source").eqNullSafe(F.col("host")), "left").withColumns({
        "base_failed": breaks_hard_rule(m),
        "kept": ~breaks_hard_rule(m) & ~breaks_soft_rule(m, F.col("leeway")),
    })


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass; texts are read twice, never shuffled.

    Null and empty texts have no words and go; repeated rows are judged alike;
    an empty table stays empty."""
    hosts = written(host_rates(with_measures(docs, ["source"])), "hosts")
    leeways = hosts.select(F.col("source").alias("host"), "leeway")
    packed = with_measures(docs.select(F.struct("*").alias("document"), "source", "text"), ["document", "source"])
    m = F.col("measures")
    passing = packed.filter(~breaks_hard_rule(m))
    doubtful = passing.filter(breaks_soft_rule(m)).join(leeways, F.col("source").eqNullSafe(F.col("host")))
    sound = doubtful.filter(~breaks_soft_rule(m, F.col("leeway"))).select(*passing.columns)
    return passing.filter(~breaks_soft_rule(m)).unionByName(sound).select("document.*")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    measured = written(with_measures(read_table(spark, root, "documents"), ["doc_id", "source"]), "measures")
    return judged(measured, host_rates(measured)).select(
        "doc_id", *[F.col("measures")[m].alias(m) for m in MEASURES], "base_failed", "kept", "source", "host_rate"
    )
