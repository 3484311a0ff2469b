"""Resamples and samples of exact size, and bootstrap intervals from them.

A group's rows are dealt to parts of bounded size.  A draw of n rows first
draws how many of them come from each part, then each part draws its rows.  So
no draw is ever gathered in one task, and only sums are shuffled.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.keyed import fast_uniform
from kestrel.sources.tables import stored

ROWS_IN_PART = 50_000
RESAMPLES_AT_ONCE = 50
SUMS = ["n_in", "sum_in", "n_out", "sum_out"]


def _group(keys: list[str]) -> Column:
    """One text for the values of all keys, null ones too."""
    return F.to_json(F.struct(*keys)) if keys else F.lit("{}")


def resampled_sums(rows: DataFrame, reps: int, seed: int, take: Column | None = None) -> DataFrame:
    """``group``, ``replicate``, and the count and sum of ``y`` inside and outside the flag.

    ``rows`` has ``group``, a unique ``key``, ``y`` and a boolean ``flag``.  Each of
    ``reps`` resamples of a group draws as many rows as the group has, with
    replacement.  With ``take``, an aggregate over the group's rows, it draws that
    many without replacement (all, if there are fewer).  The same seed draws the
    same rows again."""
    whole = take is None
    parts = F.ceil(F.col("n") / ROWS_IN_PART)
    sized = rows.join(rows.groupBy("group").agg(F.count(F.lit(1)).alias("n")), "group")
    dealt = sized.select("group", "key", "y", "flag", F.floor(fast_uniform(seed, "key") * parts).cast("int").alias("part"))
    sizes = dealt.groupBy("group", "part").agg(F.count(F.lit(1)).alias("size")).groupBy("group")
    sizes = sizes.agg(F.array_sort(F.collect_list(F.struct("part", "size"))).alias("sizes"), F.sum("size").alias("take"))
    if not whole:
        sizes = sizes.drop("take").join(rows.groupBy("group").agg(take.cast("long").alias("take")), "group")
    runs = sizes.withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(reps - 1), F.lit(RESAMPLES_AT_ONCE))))

    def shares(batches):
        for frame in batches:
            for group, sizes_, n, first in zip(frame["group"], frame["sizes"], frame["take"], frame["first"]):
                part, size = np.array([(s["part"], s["size"]) for s in sizes_]).T
                draw = np.random.default_rng([seed, first, crc32(group.encode())])
                count = min(RESAMPLES_AT_ONCE, reps - first)
                if whole:
                    drawn = draw.multinomial(n, size / size.sum(), count)
                else:
                    drawn = draw.multivariate_hypergeometric(size, min(n, size.sum()), count, method="marginals")
                yield pd.DataFrame({"group": group, "part": part, "first": first, "drawn": list(drawn.T)})

    def sums(key, members: pd.DataFrame, drawn: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values(["key", "y"])
        y, flag = members["y"].to_numpy(), members["flag"].to_numpy()
        draw, found = np.random.default_rng([seed, key[1], crc32(key[0].encode()), 1]), []
        for first, counts in drawn.sort_values("first")[["first", "drawn"]].itertuples(index=False):
            for k, count in enumerate(counts):
                at = draw.integers(0, len(y), count) if whole else draw.choice(len(y), count, replace=False, shuffle=False)
                inside, values = flag[at], y[at]
                n, total = inside.sum(), values[inside].sum()
                found.append((key[0], first + k, n, total, count - n, values[~inside].sum()))
        return pd.DataFrame(found, columns=["group", "replicate", *SUMS])

    drawn = runs.mapInPandas(shares, "group string, part int, first int, drawn array<long>")
    partial = dealt.groupBy("group", "part").cogroup(drawn.groupBy("group", "part")).applyInPandas(
        sums, "group string, replicate int, n_in long, sum_in double, n_out long, sum_out double"
    )
    return partial.groupBy("group", "replicate").agg(*(F.sum(c).alias(c) for c in SUMS))


def _interval(value: str, level: float) -> list[Column]:
    ends = F.percentile(value, F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2)))
    return [ends[0].alias("ci_low"), ends[1].alias("ci_high")]


def _rows(df: DataFrame, value: Column, flag: Column, key: str, keys: list[str]) -> DataFrame:
    rows = df.select(*keys, _group(keys).alias("group"), F.col(key).alias("key"), value.cast("double").alias("y"), flag.cast("boolean").alias("flag"))
    return rows.filter("y is not null and flag is not null")


def bootstrap_mean_ci(df: DataFrame, col: str, key: str, keys=(), reps: int = 1000, level: float = 0.95, seed: int = 11) -> DataFrame:
    """Per group: ``n``, ``mean``, the percentile interval of resampled means, and
    ``margin``, half its width.  ``key`` names a unique column."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows = _rows(df, F.col(col), F.lit(True), key, keys)
    means = resampled_sums(rows.drop(*keys), reps, seed).withColumn("_mean", F.col("sum_in") / F.col("n_in"))
    ends = means.groupBy("group").agg(*_interval("_mean", level))
    point = rows.groupBy("group", *keys).agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"))
    margin = (F.col("ci_high") - F.col("ci_low")) / 2
    return point.join(ends, "group").select(*keys, "n", "mean", "ci_low", "ci_high", margin.alias("margin"))


def bootstrap_diff_ci(df: DataFrame, col: str, group: Column, key: str, reps: int = 1000, level: float = 0.95, seed: int = 13) -> DataFrame:
    """One row for mean(group) - mean(others): ``n_in``, ``n_out``, ``diff`` and the
    percentile interval of its resamples.

    Rows of both sides are drawn together, so their shares vary; a resample
    without one of the sides is drawn again.  Nulls if a side is empty."""
    rows = stored(_rows(df, F.col(col), group, key, []), "bootstrap-rows")
    inside, outside = F.when(F.col("flag"), F.col("y")), F.when(~F.col("flag"), F.col("y"))
    point = rows.agg(F.count(inside).alias("n_in"), F.count(outside).alias("n_out"), (F.avg(inside) - F.avg(outside)).alias("diff"))
    complete, wanted = None, reps
    sides = point.first()
    while wanted and sides["n_in"] and sides["n_out"]:
        more = stored(resampled_sums(rows, wanted, seed).filter("n_in > 0 and n_out > 0"), "resamples")
        complete = more if complete is None else complete.unionByName(more)
        wanted, seed = wanted - more.count(), seed + 1
    if complete is None:
        return point.select("*", F.lit(None).cast("double").alias("ci_low"), F.lit(None).cast("double").alias("ci_high"))
    diffs = complete.select((F.col("sum_in") / F.col("n_in") - F.col("sum_out") / F.col("n_out")).alias("_diff"))
    return point.crossJoin(F.broadcast(diffs.agg(*_interval("_diff", level))))


def ci_coverage(df: DataFrame, flag: Column, key: str, n: int, intervals: int, reps: int = 1000, level: float = 0.95, seed: int = 17) -> DataFrame:
    """Do intervals keep their promise?  One row per repeated sample of ``n`` rows
    (all, if there are fewer) drawn without replacement: the share of ``flag`` in
    it, its bootstrap interval, and whether this ``covers`` the table's share ``p``."""
    rows = _rows(df, flag.cast("int"), F.lit(True), key, []).select("key", "y", "flag")
    truth = rows.agg(F.avg("y").alias("p"))
    drawn = rows.withColumn("sample", F.explode(F.sequence(F.lit(1), F.lit(intervals)))).withColumn("_u", fast_uniform(seed, "sample", "key"))
    place = F.row_number().over(Window.partitionBy("sample").orderBy("_u", "key"))  # each task passes on n rows a sample
    samples = drawn.withColumn("_place", place).filter(F.col("_place") <= n).withColumn("group", F.col("sample").cast("string"))
    samples = stored(samples.select("sample", "group", "key", "y", "flag"), "samples")
    shares = resampled_sums(samples.drop("sample"), reps, seed).withColumn("_share", F.col("sum_in") / F.col("n_in"))
    ends = shares.groupBy("group").agg(*_interval("_share", level))
    point = samples.groupBy("sample", "group").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("sample_p"))
    covers = (F.col("ci_low") < F.col("p")) & (F.col("p") < F.col("ci_high"))
    return point.join(ends, "group").crossJoin(F.broadcast(truth)).select("sample", "n", "sample_p", "ci_low", "ci_high", "p", covers.alias("covers"))
