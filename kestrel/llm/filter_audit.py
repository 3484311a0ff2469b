"""What each quality filter removes, alone and after others.

Filters overlap, so what one of them removes depends on those before it.  The
audit tries all orders.  It keeps, per part of the corpus and range of
documents, a sorted list of those that fail each filter.  Galloping merges of
these lists give the sizes of all unions, sizes add up over the ranges, and
every count for every order is a difference between two unions.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import written
from kestrel.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
LISTS = "part string, first_id long, last_id long, n_docs long, lists array<array<int>>"


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails, a null text being an empty one:
    A too few words, B too many repeated ones, C too many capitals, D symbols."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, filters: dict[str, Column], repeats: str) -> DataFrame:
    """``part``, ``doc_id`` and a boolean column per filter; ``repeats`` names a
    further filter, which a text fails if it also stands under a smaller doc_id.

    The first document of each text is found by digest, and documents are
    matched with these firsts by doc_id, so a text with very many copies is no
    heavy key.  Without a doc_id a document comes before or after no other."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    checked = docs.select(F.coalesce("source", F.lit("")).alias("part"), "doc_id", digest.alias("digest"), *(c.alias(n) for n, c in filters.items()))
    checked = written(checked, "filter-failures")
    firsts = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    found = checked.join(firsts, ["doc_id", "digest"], "left")
    return found.select("part", "doc_id", *filters, (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias(repeats))


def failing_lists(failed: DataFrame, columns: list[str]) -> DataFrame:
    """Per part and range of documents, one sorted list for each boolean column.

    Lists hold places within the range, counted from 0 in the order of doc_id,
    so rows without a doc_id or with a repeated one are documents too.  Parts
    are cut into ranges wherever a batch ends, so a large part is dealt to many
    tasks and no task holds more than a batch."""

    def listed(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column(0)
            new = np.flatnonzero(np.asarray(pa.compute.not_equal(part[1:], part[:-1]))) + 1
            edges = np.concatenate([[0], new, [len(part)]])
            flags = [np.asarray(column.fill_null(False)) for column in batch.columns[2:]]
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                lists = [np.flatnonzero(flag[start:end]).astype(np.int32) for flag in flags]
                row = [part[start].as_py(), batch.column(1)[start].as_py(), batch.column(1)[end - 1].as_py(), end - start, lists]
                yield pa.RecordBatch.from_pylist([dict(zip(["part", "first_id", "last_id", "n_docs", "lists"], row))], schema)

    schema = pa.schema([("part", pa.string()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("n_docs", pa.int64()), ("lists", pa.list_(pa.list_(pa.int32())))])
    rows = failed.select("part", "doc_id", *columns).repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    return rows.mapInArrow(listed, LISTS)


def outside(ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``ids`` are not among ``others``, and where they belong there."""
    at = np.searchsorted(others, ids)
    new = np.ones(len(ids), bool)
    inner = at < len(others)
    new[inner] = others[at[inner]] != ids[inner]
    return ids[new], at[new]


def merged(lists: list[np.ndarray]) -> np.ndarray:
    """The union of sorted lists: the shorter ones gallop through the longest."""
    union, *rest = sorted(lists, key=len, reverse=True)
    for ids in rest:
        new, at = outside(ids, union)
        union = np.insert(union, at, new)
    return union


def union_sizes(lists: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """Per part and set of filters (``failed``, their letters): ``n``, the documents
    that fail any of them, and how many of these carry each mark.  The empty
    set stands for all documents of the part."""
    subsets = [s for k in range(1, len(filters) + 1) for s in combinations(range(len(filters)), k)]

    def measured(batches):
        for batch in batches:
            for part, n_docs, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                ids = [x.values.to_numpy() for x in row.values]
                marked = ids[len(filters) :]
                sizes = [(part, "", n_docs, *(len(x) for x in marked))]
                for subset in subsets:
                    union = merged([ids[k] for k in subset])
                    sizes.append((part, "".join(filters[k] for k in subset), len(union), *(len(x) - len(outside(x, union)[0]) for x in marked)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*sizes)], ["part", "failed", "n", *marks])

    sizes = lists.select("part", "n_docs", "lists").mapInArrow(measured, f"part string, failed string, n long, {', '.join(m + ' long' for m in marks)}")
    return sizes.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ["n", *marks]))


def every_order(sizes: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's
    filter does there to documents that earlier ones left."""
    known = F.map_from_entries(F.collect_list(F.struct("failed", F.struct("n", *marks))))
    parts = sizes.groupBy("part").agg(known.alias("sizes"))
    orders = F.explode(F.lit(["".join(p) for p in permutations(filters)]))
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(filters))))
    rows = parts.select("part", "sizes", orders.alias("filter_order")).select("*", steps.alias("step"))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))

    def size(letters: Column, what: str = "n") -> Column:
        key = F.array_join(F.array_sort(F.split(letters, "")), "")
        return F.when(F.length(letters) > 0, F.col("sizes")[key][what]).otherwise(0)

    before, after = F.substring("filter_order", F.lit(1), F.col("step") - 1), F.substring("filter_order", F.lit(1), F.col("step"))
    removed = size(after) - size(before)
    others = F.replace(F.lit(filters), letter, F.lit(""))
    counted = rows.select(
        "part", "filter_order", "step", letter.alias("_filter"),
        (F.col("sizes")[""]["n"] - size(after)).alias("kept"),
        removed.alias("removed"),
        (size(letter) - removed).alias("redundant"),
        (size(F.lit(filters)) - size(others)).alias("unique_fails"),
        *((size(after, m) - size(before, m)).alias(f"{m}_lost") for m in marks),
    )
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "_filter"))).drop("_filter")


def audited(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit of the text filters and of repeated texts (E) for each ``source``.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic.
    A null source is the part named by the empty string.  Each row of ``docs``
    counts, also those that repeat a doc_id; a document is good or toxic if any
    label says so.  Texts of any length are judged whole.  An empty table gives
    no rows."""
    marks = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    filters = text_filters(F.col("text"))
    failed = failures(docs, filters, "E")
    judged = labels.groupBy("doc_id").agg(*(F.max(c).alias(f"_{m}") for m, c in marks.items()))
    flagged = failed.join(judged, "doc_id", "left").withColumnsRenamed({f"_{m}": m for m in marks})
    letters = "".join([*filters, "E"])
    lists = failing_lists(flagged, [*letters, *marks])
    return every_order(union_sizes(lists, letters, list(marks)), letters, list(marks))


def filter_report(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source, in every order."""
    return audited(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
