"""Reshaping between long and wide forms."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot(df: DataFrame, ids: list[str], cols: list[str], name: str = "variable", value: str = "value",
            drop_nulls: bool = False) -> DataFrame:
    """Wide to long: one row per id and listed column."""
    out = df.unpivot(ids, cols, name, value)
    return out.filter(F.col(value).isNotNull()) if drop_nulls else out


def unpivot_groups(df: DataFrame, ids: list[str], pattern: str, index: str = "i") -> DataFrame:
    """Paired columns such as ``dec_1, opp_1, dec_2, opp_2`` become one row per
    index with one column per stem (``dec``, ``opp``).  ``pattern`` captures the
    stem and the index, e.g. ``r"^(\\w+?)_(\\d+)$"``."""
    rx = re.compile(pattern)
    groups: dict[str, dict[str, str]] = {}
    for c in df.columns:
        m = rx.match(c)
        if m and c not in ids:
            groups.setdefault(m.group(2), {})[m.group(1)] = c
    stems = sorted({s for g in groups.values() for s in g})
    structs = [
        F.struct(F.lit(int(i) if i.isdigit() else i).alias(index), *[(F.col(g[s]) if s in g else F.lit(None)).alias(s) for s in stems])
        for i, g in sorted(groups.items(), key=lambda kv: (len(kv[0]), kv[0]))
    ]
    return df.select(*ids, F.inline(F.array(*structs)))


def pivot(df: DataFrame, index: list[str], column: str, value: str, values: list, fill=None, agg: str = "avg") -> DataFrame:
    """Long to wide over an explicit value list; repeated cells are averaged
    (or combined with ``agg``) and missing cells take ``fill``."""
    fn = getattr(F, agg)
    wide = df.groupBy(*index).pivot(column, values).agg(fn(value))
    return wide.fillna(fill, subset=[str(v) for v in values]) if fill is not None else wide


def crosstab(df: DataFrame, row: str, column: str, values: list) -> DataFrame:
    """Zero-filled two-way counts over an explicit column list, with row totals."""
    wide = df.groupBy(row).pivot(column, values).count().fillna(0, subset=[str(v) for v in values])
    return wide.withColumn("total", sum((F.col(str(v)) for v in values), F.lit(0)))


def collapse_buckets(df: DataFrame, ids: list[str], groups: dict[str, list[str]], name: str = "band", value: str = "value") -> DataFrame:
    """Sum many bracket columns into a few named bands, returned in long form."""
    summed = df.select(*ids, *[sum((F.coalesce(F.col(c), F.lit(0)) for c in cols), F.lit(0)).alias(band) for band, cols in groups.items()])
    return summed.unpivot(ids, list(groups), name, value)
