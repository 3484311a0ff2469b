"""Intermediate tables of the corpus operators, kept on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from kestrel.sources.tables import output_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared checkpoint folder and
    read it back, which cuts its lineage and survives lost executors."""
    path = f"{output_root(df.sparkSession)}/kestrel/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
