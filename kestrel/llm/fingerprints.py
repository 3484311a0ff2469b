"""Near duplicates by SimHash fingerprints and vantage-point trees.

A text's fingerprint has the bits that are set in over half of its shingles'
hashes, so texts that share most shingles differ in few bits.  Fingerprints
within three bits are linked.

They are found by their Hamming distances to vantage points.  By the triangle
inequality, two fingerprints that differ in r bits lie in rings around a vantage
point that are at most r apart.  Three differing bits leave at least one of four
parts of the fingerprint alone.  Over that part r is 0, and both lie in the same
ring around every vantage point.  So each fingerprint goes to one shard for each
part, and within a shard a vantage-point tree over all bits prunes the search.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.storage import written
from kestrel.sources.tables import read_table

BITS = 64
SEED = 42
SHARD = 4096
"""Fingerprints that a task compares at a time; larger shards are dealt out in blocks."""
LEAF = 256
HASHES = 1 << 16
VANTAGE = [int(v) for v in np.random.default_rng(64).integers(-(2**63), 2**63, 32)]


def fingerprint(text: str | None, words: int) -> int:
    """SimHash over the text's shingles, repeats included; 0 without words."""
    plain = re.sub(rb"[\x20\x09-\x0D]+", b" ", (text or "").encode().lower()).strip(b" ")
    if not plain:
        return 0
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(plain)]])
    n = max(1, len(starts) - words + 1)
    starts, ends = starts[:n], ends[-n:]
    ones = np.zeros(BITS, np.int64)
    for k in range(0, n, HASHES):
        spans = zip(starts[k : k + HASHES].tolist(), ends[k : k + HASHES].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(plain[a:b], SEED) for a, b in spans), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each document."""

    def sign(batches):
        for batch in batches:
            found = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, fingerprint long")


def shard_rings(n: int, radius: int) -> list[Column]:
    """For each tree, the rings in which a fingerprint lies around the vantage points.

    The bits are cut into more parts than may differ, and a tree looks at the
    parts that a pair may have in common.  There are as many parts and vantage
    points as make shards small for ``n`` fingerprints."""
    parts = radius + 1
    while 2 ** (BITS * (parts - radius) // parts) * SHARD < n:
        parts += 1
    levels = 1
    while 7**levels * SHARD < n:  # a ring holds about a seventh of what reaches it
        levels += 1
    edges = [BITS * k // parts for k in range(parts + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    trees = []
    for tree, equal in enumerate(combinations(masks, parts - radius)):
        mask = int(np.uint64(sum(equal)).astype(np.int64))
        rings = F.lit(tree).cast("long")
        for vantage in VANTAGE[:levels]:
            rings = F.xxhash64(rings, F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(vantage)).bitwiseAND(F.lit(mask))))
        trees.append(rings)
    return trees


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]``; a group's root is its smallest member."""
    while (apart := root[a] != root[b]).any():
        a, b = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def near_groups(points: np.ndarray, radius: int) -> np.ndarray:
    """For distinct fingerprints, the first member of each one's group of linked ones."""
    root = np.arange(len(points))

    def search(queries: np.ndarray, tree: np.ndarray) -> None:
        if not len(queries) or not len(tree) or (root[queries] == root[tree[0]]).all() and (root[tree] == root[tree[0]]).all():
            return
        if len(tree) <= LEAF:
            for k in range(0, len(queries), LEAF):
                some = queries[k : k + LEAF]
                q, t = np.nonzero(np.bitwise_count(points[some, None] ^ points[tree]) <= radius)
                join_roots(root, some[q], tree[t])
            return
        vantage = points[tree[len(tree) // 2]]
        to_tree, to_queries = (np.bitwise_count(points[x] ^ vantage).astype(int) for x in (tree, queries))
        ring = min(int(np.median(to_tree)), to_tree.max() - 1)
        inside = to_tree <= ring
        search(queries[to_queries <= ring + radius], tree[inside])
        search(queries[to_queries > ring - radius], tree[~inside])

    search(root.copy(), root.copy())
    return root


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits of each
    other, over others where these are linked already.

    Members of a shard beyond its size are dealt out in blocks, and every two
    blocks meet in one task.  A task returns at most one link a member."""

    def linked(table: pa.Table) -> pa.Table:
        points = np.unique(table.column("fingerprint").to_numpy())
        root = near_groups(points.view(np.uint64), radius)
        more = root != np.arange(len(root))
        return pa.table({"a": points[root[more]], "b": points[more]})

    placed = distinct.select("fingerprint", F.explode(F.array(*shard_rings(distinct.count(), radius))).alias("shard"))
    sizes = written(placed.groupBy("shard").count().filter("count > 1"), "shard-sizes")
    blocks = F.ceil(F.col("count") / SHARD)
    own = F.pmod(F.xxhash64(F.lit("block"), "fingerprint"), blocks)
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda x: (x != F.col("own")) | (F.col("count") <= SHARD))
    members = placed.join(sizes, "shard").withColumn("own", own).select("fingerprint", "shard", "own", F.explode(others).alias("other"))
    met = members.select("fingerprint", "shard", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return met.groupBy("shard", "low", "high").applyInArrow(linked, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, radius: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``radius`` bits.  Upper-case A-Z counts
    as lower case.  A text with fewer words than a shingle is one shingle.
    Texts without words, null ones too, have fingerprint zero and are linked like
    any other.  Rows without a doc_id connect others but name no component.
    Long texts are hashed whole, a block of shingles at a time."""
    signed = written(fingerprints(docs, words), "fingerprints")
    distinct = written(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    joined = components(written(links(distinct, radius), "fingerprint-links"))
    grouped = distinct.join(joined, F.col("fingerprint") == F.col("node"), "left")
    grouped = written(grouped.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "fingerprint-groups")
    least = written(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "least-ids")
    named = written(grouped.join(least, "component").select("fingerprint", "component_id"), "named-fingerprints")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return signed.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles nearly agree."""
    return similar_documents(read_table(spark, root, "documents"), words=3)
