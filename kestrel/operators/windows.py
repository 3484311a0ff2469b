"""Window operators.  Every window is partitioned by a key; none runs over an
unpartitioned frame of raw rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import output_root


def _cols(xs):
    return [F.col(x) if isinstance(x, str) else x for x in ([xs] if isinstance(xs, (str, Column)) else xs)]


def row_index(df: DataFrame, order, keys=(), name: str = "i") -> DataFrame:
    """1-based position within each group (ordering must end in a unique key);
    without groups the distributed ``global_row_index`` numbers the frame."""
    if not keys:
        return global_row_index(df, order, name)
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w))


def rank_by(df: DataFrame, scores: dict[str, list], keys=()) -> DataFrame:
    """Ordinal rank under each score; ties never share a rank."""
    out = df
    for name, order in scores.items():
        out = out.withColumn(name, F.row_number().over(Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))))
    return out


def share_of_group(df: DataFrame, keys, value: str, name: str = "share") -> DataFrame:
    total = F.sum(F.col(value)).over(Window.partitionBy(*_cols(keys)))
    return df.withColumn(name, F.try_divide(F.col(value).cast("double"), total))


def running_sum(df: DataFrame, keys, order, value: str, name: str = "running") -> DataFrame:
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(value).over(w))


def moving_average(df: DataFrame, keys, order, value: str, n: int, name: str = "moving_avg") -> DataFrame:
    """Mean of this row and the ``n-1`` rows before it; null until ``n`` rows exist.
    The frame counts rows, not time."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order)).rowsBetween(-(n - 1), 0)
    return df.withColumn(name, F.when(F.count(F.lit(1)).over(w) == n, F.avg(F.col(value).cast("double")).over(w)))


def fill_down(df: DataFrame, cols: list[str], order, keys=()) -> DataFrame:
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def segment_by_marker(df: DataFrame, keys, order, text: str, pattern: str, name: str = "section") -> DataFrame:
    """Section number = running count of lines matching ``pattern``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(F.coalesce(F.col(text).rlike(pattern), F.lit(False)).cast("int")).over(w))


def latest_rows(df: DataFrame, keys, date: str) -> DataFrame:
    """Every row on each key's greatest ``date``, ties included (null dates never win)."""
    w = Window.partitionBy(*_cols(keys))
    return df.withColumn("_latest", F.max(date).over(w)).filter(F.col(date) == F.col("_latest")).drop("_latest")


def bucketed_running_sum(rows: DataFrame, keys, order, value: str, bucket: Column, name: str = "running") -> DataFrame:
    """Inclusive running sum of ``value`` in ``order`` within ``keys``.

    Rows are windowed per ``(keys, bucket)`` and each bucket adds the total of
    the earlier buckets of its key, taken from a small per-bucket aggregate;
    so a key holding a large share of the rows is still spread over many
    tasks.  ``bucket`` must not decrease along ``order`` (for example the day
    or month of a timestamp, or a range of a sorted value)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    b = rows.withColumn("_b", bucket)
    totals = b.groupBy(*keys, "_b").agg(F.sum(value).alias("_bt"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_b", F.coalesce(F.sum("_bt").over(wb), F.lit(0)).alias("_off"))
    wr = Window.partitionBy(*keys, "_b").orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    return b.join(offsets, keys + ["_b"]).withColumn(name, F.col("_off") + F.sum(value).over(wr)).drop("_b", "_off")


def streak_lengths(df: DataFrame, keys, order, hit: Column, bucket: Column | None = None) -> DataFrame:
    """Hit counts between consecutive misses, before the first and after the last.

    ``m`` misses give ``m + 1`` streaks, empty ones included.  A row's streak
    number is 1 plus the misses strictly before it, from a running count
    (bucketed by ``bucket`` when given, so a very long history is split over
    tasks); a miss closes its streak.  Every number from 1 to misses + 1 is
    listed per key, and hits are counted per number.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_cols = _cols(order)
    flagged = df.select(*keys, *order_cols, hit.cast("boolean").alias("_hit")).withColumn(
        "_miss", (~F.col("_hit")).cast("int")
    )
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
        running = flagged.withColumn("_run", F.sum("_miss").over(w))
    else:
        running = bucketed_running_sum(flagged, keys, order_cols, "_miss", bucket, "_run")
    numbered = running.withColumn("_streak", (F.col("_run") - F.col("_miss") + 1).cast("int"))
    hits = numbered.filter("_hit").groupBy(*keys, "_streak").agg(F.count(F.lit(1)).cast("int").alias("length"))
    streaks = flagged.groupBy(*keys).agg(F.sum("_miss").alias("_m")).select(
        *keys, F.explode(F.sequence(F.lit(1), (F.col("_m") + 1).cast("int"))).alias("_streak")
    )
    return streaks.join(hits, keys + ["_streak"], "left").select(
        *keys, F.col("_streak").alias("streak"), F.coalesce("length", F.lit(0)).cast("int").alias("length")
    )


def bucketed_row_number(df: DataFrame, keys, order, bucket: Column, name: str = "i") -> DataFrame:
    """1-based position in ``order`` within ``keys`` (order must end in a unique
    key), numbered per ``(keys, bucket)`` plus the sizes of earlier buckets.
    ``bucket`` must not decrease along ``order``; a uniform draw scaled to a
    few hundred buckets, or a value range, spreads a large group over tasks."""
    one = df.withColumn("_one", F.lit(1))
    return bucketed_running_sum(one, keys, order, "_one", bucket, name).drop("_one")


def global_row_index(df: DataFrame, order, name: str = "row_id") -> DataFrame:
    """1-based position over the whole frame in ``order`` (ending in a unique
    key), without a single-partition window.

    The frame is range-partitioned by the sort, so partition ids follow the
    order; each row gets its position inside its partition, and each
    partition the row count of the partitions before it, from a one-row-per-
    partition table.  The sorted rows are written once and read twice: sorting
    them again could cut the partitions elsewhere."""
    path = f"{output_root(df.sparkSession)}/kestrel/row-index/{uuid.uuid4().hex}"
    df.orderBy(*_cols(order)).withColumns(
        {"_pid": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}
    ).write.parquet(path)
    ordered = df.sparkSession.read.parquet(path)
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    wp = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(wp), F.lit(0)).alias("_off"))
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local).cast("long"))
        .drop("_pid", "_mono", "_off")
    )


def ytd_average(df: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """One row per key: the mean of ``value`` since 1 January of the year of
    the key's latest ``date`` (not a running mean).  The latest date comes
    from an aggregate joined back, not from a window over the key's rows."""
    latest = df.groupBy(key).agg(F.max(date).alias("_latest"))
    start = F.trunc(F.col("_latest"), "year")
    return (
        df.join(latest, key)
        .filter(F.col(date) >= start)
        .groupBy(key, F.year("_latest").alias("year"))
        .agg(F.count(value).alias("n"), F.avg(value).alias("ytd_mean"))
    )
