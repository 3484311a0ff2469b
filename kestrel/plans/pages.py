"""Web-page jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.html import first_elements
from kestrel.sources.tables import read_table


def page_headline_records(spark: SparkSession, root: str) -> DataFrame:
    """Title, main heading and first advertisement of every page."""
    fields = {"title": "title", "heading": "h1", "ad_text": ".ad"}
    return first_elements(read_table(spark, root, "pages"), "html", fields, "page_id")
