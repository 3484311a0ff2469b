"""Joins and set operations that need more than ``DataFrame.join``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import normalize_name


def lookup_join(df: DataFrame, col: str, mapping: dict, default=None, name: str | None = None) -> DataFrame:
    """Replace a key by its value in a small literal mapping (a map column, no
    join); keys absent from the mapping take ``default``."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    value = F.coalesce(F.try_element_at(m, F.col(col)), F.lit(default)) if default is not None else F.try_element_at(m, F.col(col))
    return df.withColumn(name or col, value)


def name_match_join(a: DataFrame, b: DataFrame, a_name: str, b_name: str, b_id: str,
                    overrides: DataFrame | None = None) -> DataFrame:
    """Left join on the trimmed, lower-cased, space-collapsed name.  An
    ``overrides`` table ``(name, pin)`` pins an ambiguous name to one id of
    ``b``; other matches of a pinned name are dropped."""
    left = a.withColumn("_k", normalize_name(a_name))
    right = b.select(normalize_name(b_name).alias("_k"), b_id).distinct()
    j = left.join(right, "_k", "left")
    if overrides is not None:
        pins = overrides.select(normalize_name("name").alias("_k"), F.col("pin"))
        j = j.join(pins, "_k", "left").filter(F.col("pin").isNull() | (F.col(b_id) == F.col("pin"))).drop("pin")
    return j.drop("_k")


def union_by_name(frames: list[DataFrame], source_col: str | None = None, sources: list[str] | None = None) -> DataFrame:
    """Append frames by column name, keeping duplicates; absent columns are null;
    an optional column tags each row with its source."""
    if source_col:
        frames = [f.withColumn(source_col, F.lit(s)) for f, s in zip(frames, sources or range(len(frames)))]
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), frames)


def key_intersect(a: DataFrame, b: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct keys present on both sides."""
    return a.select(*cols).intersect(b.select(*cols))


def key_except(a: DataFrame, b: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct keys only in ``a``; an empty result proves ``a`` is a subset."""
    return a.select(*cols).subtract(b.select(*cols))
