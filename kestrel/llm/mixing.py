"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents that starts over when it runs
out.  A document's virtual finish time is the number of words its source has
sent by then, divided by the source's weight; taking documents in order of
finish time until the budget is spent gives every source its weighted share.

Everything is a DataFrame plan: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.keyed import fast_uniform
from kestrel.llm.storage import written
from kestrel.operators.windows import bucketed_running_sum
from kestrel.sources.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"
QUEUE_BUCKET = 4096


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words (0 for null)."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights=(1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """One row per source with its weight, size, target and cut-off time.

    Sources in code-point order (null last) take ``weights`` in turn and share
    a budget of all words.  A target stops at ``max_epochs`` times its source's
    size and the excess goes to the others by weight, so there is one virtual
    time ``cutoff`` with ``target = min(weight * cutoff, max_epochs * size)``.
    Sources are visited in the order in which they fill up; the cut-off is
    where the first source that doesn't fill up would stop.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    full = F.lit(float(max_epochs)) * F.col("source_size")
    filling = Window.orderBy(F.col("_fills"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    solved = (
        weighted.withColumn("_fills", full / F.col("weight"))
        .withColumn("_level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("cutoff", F.max(F.when(F.col("_level") <= F.col("_fills"), F.col("_level"))).over(everything))
    )
    return solved.select(
        "source", "weight", "source_size", "source_docs", "cutoff", F.least(F.col("weight") * F.col("cutoff"), full).alias("target")
    )


def fair_queue(docs: DataFrame, weights=(1, 2, 3), max_epochs: int = 3, seed: str = "mix") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``weight``, ``target``, ``first_finish`` (virtual finish
    time of its first copy), ``epoch_time`` (virtual time of one pass through
    its source) and ``copies``.  A copy is taken if it finishes by the cut-off,
    so a source stays within one document of its target.

    The shuffle is a keyed draw, so reruns agree.  Queues are summed in
    buckets of the draw, hence a source with most of the rows is spread over
    many tasks.  Repeated rows are separate documents; documents without words
    finish with the one before them; an empty table gives no rows.
    """
    sizes = written(document_sizes(docs), "mix-sizes")
    targets = source_targets(sizes, weights, max_epochs)
    queued = (
        sizes.withColumn("_draw", fast_uniform(seed, F.col("doc_id")))
        .join(F.broadcast(targets) if _few_sources(sizes) else targets, sizes["source"].eqNullSafe(targets["source"]))
        .drop(targets["source"])
        .withColumn("_queue", F.xxhash64(F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    )
    buckets = F.greatest(F.lit(1), F.ceil(F.col("source_docs") / QUEUE_BUCKET))
    summed = bucketed_running_sum(queued, "_queue", ["_draw", "doc_id"], "size", F.floor(F.col("_draw") * buckets), "_sent")
    finish = F.col("_sent") / F.col("weight")
    epoch = F.col("source_size") / F.col("weight")
    copies = F.when(epoch == 0, F.lit(1)).otherwise(F.floor((F.col("cutoff") * (1 + 1e-12) - finish) / epoch) + 1)
    return summed.withColumns({"first_finish": finish, "epoch_time": epoch}).withColumn(
        "copies", F.least(F.greatest(copies, F.lit(0)), F.lit(max_epochs)).cast("int")
    ).select("doc_id", "source", "size", "source_size", "weight", "target", "first_finish", "epoch_time", "copies")


def _few_sources(sizes: DataFrame, most: int = 100_000) -> bool:
    """Whether the table of sources is small enough to send to every task."""
    return sizes.select("source").distinct().limit(most + 1).count() <= most


def mixed_documents(docs: DataFrame, weights=(1, 2, 3), max_epochs: int = 3, seed: str = "mix") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken,
    range-sorted by virtual finish time and cut off at the budget.  Rows that
    repeat a doc_id, or have none, share one place in the queue."""
    places = fair_queue(docs, weights, max_epochs, seed).groupBy("doc_id").agg(
        F.min("first_finish").alias("first"), F.max("epoch_time").alias("epoch"), F.max("copies").alias("copies")
    )
    times = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda e: F.col("first") + e * F.col("epoch"))
    taken = places.filter("copies > 0").select("doc_id", F.explode(times).alias("finish"))
    mixed = docs.alias("d").join(taken.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")))
    return mixed.orderBy("t.finish", "t.doc_id").select("d.*")


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix of all documents takes from each document."""
    queue = fair_queue(read_table(spark, root, "documents"))
    return queue.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source", "copies")
