"""Readers for the delivered file formats."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def csv_scan(
    spark: SparkSession,
    path,
    schema: StructType | str | None = None,
    sep: str = ",",
    null_values: str | None = None,
) -> DataFrame:
    """CSV with a header line, plain or compressed; declared types, or inference when no schema.

    Text comes back as it stands: quotes are doubled inside quoted text, which
    may hold line breaks, and white space is kept.  Nothing between two
    separators is null, as is ``null_values``; a pair of quotes is empty text.
    Values that do not fit their declared type become null."""
    reader = (
        spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        # The reader takes text equal to this for null, so without null values it is one that no file holds.
        .option("nullValue", uuid.uuid4().hex if null_values is None else null_values)
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    text = reader.schema(StructType([StructField(f.name, StringType()) for f in fields])).csv(path)
    return text.select(*(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in fields))


def parquet_scan(spark: SparkSession, paths, columns=None, glob: str | None = None) -> DataFrame:
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.parquet(*([paths] if isinstance(paths, str) else paths))
    return df.select(*columns) if columns else df


def jsonl_scan(spark: SparkSession, path, schema: StructType | str) -> DataFrame:
    """Newline-delimited JSON with a declared schema; filters applied by callers
    are evaluated while the file splits are read."""
    return spark.read.schema(schema).json(path)


def json_document_scan(spark: SparkSession, path, schema: StructType | str | None = None) -> DataFrame:
    """Whole JSON documents (one per file), for nested records."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def text_lines_scan(spark: SparkSession, path) -> DataFrame:
    """One row per line of text files: ``file``, ``line_no`` from 1 within the file,
    ``total_no`` from 1 through all files in the order of their names, and ``line``.

    Large files are read by several tasks.  Each numbers the lines of its piece,
    and a count of the lines in every piece before it gives the rest.  A line
    ends with a line feed, or a carriage return and line feed."""
    place = {"file": "_metadata.file_path", "_start": "_metadata.file_block_start"}
    lines = spark.read.option("lineSep", "\n").text(path).select("value", *(F.col(c).alias(n) for n, c in place.items()), F.monotonically_increasing_id().alias("_id"))
    pieces = lines.groupBy("file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("file", "_start").rowsBetween(Window.unboundedPreceding, -1)  # a row for each piece of a file
    in_file = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.select("file", "_start", "_first", *(F.coalesce(F.sum("_n").over(w), F.lit(0)).alias(n) for n, w in (("_all", before), ("_own", in_file))))
    number = F.col("_id") - F.col("_first") + 1
    text = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    return lines.join(placed, ["file", "_start"]).select("file", (F.col("_own") + number).alias("line_no"), (F.col("_all") + number).alias("total_no"), text.alias("line"))


def labeled_files_scan(spark: SparkSession, root: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """One row per file below ``root``, labelled by its parent folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return files.select(
        F.element_at(F.split("path", "/"), -2).alias("folder"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.decode("content", encoding).alias("raw"),
    )
