"""Date series and dated observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_series(df: DataFrame, start: str, periods: int, name: str = "date") -> DataFrame:
    """``periods`` consecutive days from each row's ``start`` date."""
    days = F.sequence(F.col(start), F.date_add(F.col(start), periods - 1))
    return df.withColumn(name, F.explode(days))


def pairs_to_series(df: DataFrame, key: str, col: str, value: str = "value") -> DataFrame:
    """An array of ``[epoch_ms, value]`` pairs becomes one dated row per pair,
    keeping the pair's position."""
    exploded = df.select(key, F.posexplode(col).alias("pos", "_p"))
    ts = F.timestamp_millis(F.get("_p", 0).cast("long"))
    return exploded.select(key, "pos", ts.alias("ts"), F.to_date(ts).alias("date"), F.get("_p", 1).cast("double").alias(value))
