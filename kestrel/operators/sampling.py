"""Sampling and splitting with keyed draws, so every choice is reproducible and
independent of partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.keyed import keyed_uniform
from kestrel.operators.windows import bucketed_row_number


def _cols(xs):
    return [xs] if isinstance(xs, str) else list(xs)


def sample_n(df: DataFrame, n: int, key, seed: int) -> DataFrame:
    """Exactly ``n`` rows without replacement (all rows if fewer)."""
    return df.withColumn("_u", keyed_uniform(seed, *_cols(key))).orderBy("_u", *_cols(key)).limit(n).drop("_u")


def entity_sample(df: DataFrame, entity: str, modulus: int, seed: int) -> DataFrame:
    """All rows of about one entity in ``modulus``, chosen by hash; no shuffle."""
    return df.filter(keyed_uniform(seed, entity) < 1.0 / modulus)


def train_test_split(df: DataFrame, keys, test: float, seed: int, name: str = "split") -> DataFrame:
    """A seeded, disjoint holdout as a ``split`` column."""
    return df.withColumn(name, F.when(keyed_uniform(seed, *_cols(keys)) < test, F.lit("test")).otherwise(F.lit("train")))


def _numbered_in_group(df: DataFrame, group, key, seed: int, buckets: int) -> DataFrame:
    """Rows numbered from 1 in keyed-draw order within ``group``, per range of
    the draw, plus the group size."""
    drawn = df.withColumn("_u", keyed_uniform(seed, *_cols(key)))
    numbered = bucketed_row_number(drawn, _cols(group), ["_u", *_cols(key)], F.floor(F.col("_u") * buckets), "_r")
    sizes = df.groupBy(*_cols(group)).agg(F.count(F.lit(1)).alias("_size"))
    return numbered.join(sizes, _cols(group)).drop("_u")


def stratified_sample(df: DataFrame, strata, fraction: float, key, seed: int, buckets: int = 256) -> DataFrame:
    """The same fraction (rounded) from every stratum, by a keyed draw."""
    numbered = _numbered_in_group(df, strata, key, seed, buckets)
    return numbered.filter(F.col("_r") <= F.round(F.col("_size") * fraction)).drop("_r", "_size")


def stratified_split(df: DataFrame, label: str, key, test: float, seed: int, buckets: int = 256) -> DataFrame:
    """Holdout keeping class proportions: the first ``round(test * n)`` rows of
    each class by a keyed draw are test."""
    numbered = _numbered_in_group(df, label, key, seed, buckets)
    split = F.when(F.col("_r") <= F.round(F.col("_size") * test), F.lit("test")).otherwise(F.lit("train"))
    return numbered.withColumn("split", split).drop("_r", "_size")


def balance_classes(df: DataFrame, label: str, key, seed: int, buckets: int = 256) -> DataFrame:
    """Downsample every class to the size of the smallest by a keyed draw: the
    rows of each class are numbered in draw order (per range of the draw, so
    a large class is numbered by many tasks) and the first ``m`` are kept."""
    smallest = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).agg(F.min("_n").alias("_m"))
    drawn = df.withColumn("_u", keyed_uniform(seed, *_cols(key)))
    numbered = bucketed_row_number(drawn, [label], ["_u", *_cols(key)], F.floor(F.col("_u") * buckets), "_r")
    return numbered.crossJoin(F.broadcast(smallest)).filter(F.col("_r") <= F.col("_m")).drop("_r", "_m", "_u")


def normal_draw(seed, key, mean: float = 0.0, sd: float = 1.0) -> Column:
    """Normal draw by Box-Muller on two keyed uniforms."""
    u1 = keyed_uniform(f"{seed}a", *_cols(key))
    u2 = keyed_uniform(f"{seed}b", *_cols(key))
    return F.lit(mean) + F.lit(sd) * F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)


def categorical_draw(seed, key, weights: dict) -> Column:
    """Weighted categorical draw by cumulative thresholds on a keyed uniform."""
    u = keyed_uniform(seed, *_cols(key))
    total = float(sum(weights.values()))
    expr, cum = None, 0.0
    for value, w in weights.items():
        cum += w / total
        expr = F.when(u <= cum, F.lit(value)) if expr is None else expr.when(u <= cum, F.lit(value))
    return expr.otherwise(F.lit(list(weights)[-1]))


def synthesize_uniform(df: DataFrame, cols: list[str], n: int, seed: int = 6) -> DataFrame:
    """``n`` rows whose columns draw independently and uniformly from each
    column's distinct values (not weighted by frequency).  Each column's
    distinct values are numbered once with a distributed row index and looked
    up by ``floor(u * k)``."""
    from kestrel.operators.windows import global_row_index

    spark = df.sparkSession
    out = spark.range(n).withColumnRenamed("id", "row_id")
    for c in cols:
        values = global_row_index(df.select(c).filter(F.col(c).isNotNull()).distinct(), [c], f"_{c}_i")
        k = values.agg(F.count(F.lit(1)).alias(f"_{c}_k"))
        out = out.crossJoin(F.broadcast(k)).withColumn(
            f"_{c}_i", (F.floor(keyed_uniform(seed, F.lit(c), "row_id") * F.col(f"_{c}_k")) + 1).cast("long")
        ).join(values, f"_{c}_i", "left").drop(f"_{c}_i", f"_{c}_k")
    return out.select("row_id", *cols)
