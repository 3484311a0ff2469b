"""Clean, deduplicate, mix and tokenise a corpus of documents.

Each stage takes (spark, docs, root) and returns a DataFrame; it is written as
Parquet and read again as the next stage's ``docs``.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.exact_dedup import without_copies
from kestrel.llm.host_rules import keep_good_documents
from kestrel.llm.mixing import mixed_documents
from kestrel.llm.near_dedup import without_near_copies
from kestrel.llm.pieces import encoded
from kestrel.llm.storage import written
from kestrel.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return keep_good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return without_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of near duplicates (five-word shingles, 0.8)."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's share; a document may be taken up to three times."""
    return mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the mix into pieces, with alternative segmentations."""
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mix sources", mix_sources),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
