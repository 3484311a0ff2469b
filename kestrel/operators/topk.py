"""Sorts, limits and top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, order: list[tuple[str, bool]]) -> DataFrame:
    """Sort on several keys in mixed directions, nulls last."""
    return df.orderBy(*[F.asc_nulls_last(c) if asc else F.desc_nulls_last(c) for c, asc in order])


def top_n(df: DataFrame, order, n: int) -> DataFrame:
    """The first ``n`` rows in ``order``: a partial top-k per task, no full sort."""
    return df.orderBy(*order).limit(n)


def top_n_with_ties(df: DataFrame, col: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``col`` plus every row tied with the n-th."""
    cut = df.orderBy(F.desc(col)).limit(n).agg(F.min(col).alias("_cut"))
    return df.crossJoin(F.broadcast(cut)).filter(F.col(col) >= F.col("_cut")).drop("_cut")


def top_per_group(df: DataFrame, keys, order, n: int = 1) -> DataFrame:
    """Top ``n`` rows per group without ties; Spark applies the limit partially
    before the shuffle (window group limit)."""
    w = Window.partitionBy(*([keys] if isinstance(keys, str) else keys)).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def every_nth(df: DataFrame, order: str, step: int, offset: int = 0, keys=()) -> DataFrame:
    """Every ``step``-th row (from ``offset``) in ``order`` within each group."""
    from kestrel.operators.windows import row_index

    numbered = row_index(df, [order], keys, "_i").withColumn("_i", F.col("_i") - 1)
    return numbered.filter(F.pmod(F.col("_i") - offset, F.lit(step)) == 0).drop("_i")
