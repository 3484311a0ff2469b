"""Keyed, partition-independent pseudo-random numbers.

``F.rand`` depends on how rows are laid out across partitions, so a re-run
after an executor loss or a repartition can redraw it.  Every random choice
in this library is instead a pure function of a seed and the row's keys:
the first 13 hex digits of ``md5(seed|key1|key2...)`` read as an integer
and mapped into the open interval (0, 1).  The same value is available in
DuckDB, which lets oracle queries reproduce samples exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**52)


def keyed_uniform(seed, *keys) -> Column:
    """Uniform draw in (0, 1) determined by ``seed`` and the key columns."""
    parts = [F.lit(str(seed))] + [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(_SCALE)


def keyed_bucket(seed, n: int, *keys) -> Column:
    """Integer bucket in ``[0, n)`` from the keyed draw."""
    return F.floor(keyed_uniform(seed, *keys) * F.lit(n)).cast("int")


def keyed_uniform_sql(seed, *key_sql: str) -> str:
    """The same draw written as DuckDB SQL, for oracle queries."""
    keys = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in key_sql)
    return (
        f"((('0x' || substr(md5('{seed}' || '|' || {keys}), 1, 13))::BIGINT + 0.5)"
        f" / {int(_SCALE)}.0)"
    )


def fast_uniform(seed, *keys) -> Column:
    """Uniform draw in (0, 1) from a 64-bit xxhash of the seed and keys.

    Cheaper than ``keyed_uniform`` for draws repeated over rows x replicates
    (bootstrap, permutation and sampling replicates), where no SQL engine has
    to reproduce the value; it is still independent of partitioning."""
    parts = [F.lit(str(seed))] + [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(*parts)
    return (F.pmod(h, F.lit(2**52)).cast("double") + F.lit(0.5)) / F.lit(_SCALE)
