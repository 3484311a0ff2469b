"""Writers: Parquet and CSV sinks, convert-once copies, and JSON metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.sources.scans import csv_scan
from kestrel.sources.tables import path_exists


def parquet_sink(df: DataFrame, path: str, by=None) -> DataFrame:
    """Overwrite ``path`` with ``df`` (optionally one folder per key) and return
    the written table read back, which also cuts the lineage for later steps."""
    writer = df.write.mode("overwrite")
    if by:
        writer = writer.partitionBy(*([by] if isinstance(by, str) else by))
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def csv_sink(df: DataFrame, path: str, compression: str | None = None) -> None:
    """CSV with a header line that ``csv_scan`` reads back unchanged.

    Numbers, dates and times are written in their exact text form.  Null is
    written as nothing and empty text as a pair of quotes, so a table needs
    two columns or more to hold nulls.  Files end after a million rows, for a
    file with line breaks in its text is read by one task."""
    if len(df.columns) < 2:
        raise ValueError("a CSV file with one column cannot hold nulls")
    writer = df.select(*(F.col(f"`{c}`").cast("string").alias(c) for c in df.columns)).write.mode("overwrite").option("header", True)
    writer = writer.option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if compression:
        writer = writer.option("compression", compression)
    writer.option("maxRecordsPerFile", 1_000_000).csv(path)


def convert_once(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    force: bool = False,
) -> DataFrame:
    """Write ``source`` to a Parquet copy at ``target`` unless one exists.

    An existing copy is reused untouched unless ``force`` is set, so running
    twice gives the same rows as running once.  The source is never changed.
    """
    if force or not path_exists(spark, target):
        source.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def csv_to_parquet(
    spark: SparkSession,
    src: str,
    dst: str,
    schema: StructType | str,
    force: bool = False,
    sep: str = ",",
) -> DataFrame:
    """Header CSV (plain or compressed) with a declared schema, converted once."""
    return convert_once(spark, csv_scan(spark, src, schema, sep), dst, force)


def metrics_sink(df: DataFrame, path: str) -> DataFrame:
    """Store run parameters and metrics as JSON and load them back."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
