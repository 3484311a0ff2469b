"""Exact deduplication of arriving batches against immutable snapshots.

A snapshot is a table of exact buckets: one row per distinct text with its
digest, the document to keep and the number of copies.  Buckets are dealt to
shards by digest and every shard has a static binary fuse filter, about nine
bits for each text.  An arriving batch is first grouped on its own; the filters
then screen its digests, and only those that may be known are joined with the
snapshot.  Texts that share a digest are compared byte by byte.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import written
from kestrel.llm.textblock import mix
from kestrel.sources.tables import read_table

SHARD_TEXTS = 50_000


class FuseFilter:
    """Three-wise binary fuse filter over distinct 64-bit keys, 8 bits a slot.

    A key's three slots lie in consecutive segments; the filter holds it if
    their XOR is its fingerprint.  It has no false negatives and one false
    positive in 256."""

    def __init__(self, seed: int, segment: int, segments: int, slots: np.ndarray):
        self.seed, self.segment, self.segments, self.slots = seed, segment, segments, slots

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
        h = mix(keys + np.uint64(seed))
        first = ((h >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
        inside = np.uint64(segment - 1)
        second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & inside)
        third = (first + np.uint64(2 * segment)) ^ (h & inside)
        return np.stack([first, second, third]).astype(np.int64), (h ^ (h >> np.uint64(32))).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Peel keys that are alone in a slot, round by round, then fill the
        slots in reverse, so that each key's own slot is set last."""
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment = 1 << int(math.log(n) / math.log(3.33) + 2.25)
        slots_wanted = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        segments = max(1, math.ceil(slots_wanted / segment) - 2)
        size = (segments + 2) * segment
        for seed in range(1, 1000):
            places, prints = cls._places(keys, seed, segment, segments)
            degree = np.bincount(places.ravel(), minlength=size)
            holder = np.bincount(places.ravel(), weights=np.tile(np.arange(len(keys), dtype=float), 3), minlength=size)
            rounds, left = [], len(keys)
            while left:
                alone = np.flatnonzero(degree == 1)
                peeled, which = np.unique(holder[alone].astype(np.int64), return_index=True)
                if not len(peeled):
                    break
                rounds.append((peeled, alone[which]))
                gone = places[:, peeled].ravel()
                degree -= np.bincount(gone, minlength=size)
                holder -= np.bincount(gone, weights=np.tile(peeled.astype(float), 3), minlength=size)
                left -= len(peeled)
            if not left:
                slots = np.zeros(size, np.uint8)
                for peeled, own in reversed(rounds):
                    slots[own] = 0
                    slots[own] = prints[peeled] ^ np.bitwise_xor.reduce(slots[places[:, peeled]], axis=0)
                return cls(seed, segment, segments, slots)
        raise RuntimeError("no seed let the filter be peeled")

    def holds(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys, self.seed, self.segment, self.segments)
        return np.bitwise_xor.reduce(self.slots[places], axis=0) == prints


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of each text (null counts as empty)."""
    return docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))


def exact_buckets(digested: DataFrame) -> DataFrame:
    """Group a batch on its own: the largest doc_id and the copies per digest."""
    return digested.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))


def _key():
    """The first 8 bytes of a digest as a long."""
    return F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long")


def snapshot_filters(snapshot: DataFrame, shards: int) -> DataFrame:
    """One filter per shard of an immutable snapshot."""

    def build(table: pa.Table) -> pa.Table:
        made = FuseFilter.build(table["key"].to_numpy().view(np.uint64))
        return pa.table({
            "shard": pa.array([table["shard"][0].as_py()], pa.int64()), "seed": pa.array([made.seed], pa.int64()),
            "segment": pa.array([made.segment], pa.int64()), "segments": pa.array([made.segments], pa.int64()),
            "slots": pa.array([made.slots.tobytes()], pa.binary()),
        })

    keyed = snapshot.select(_key().alias("key")).withColumn("shard", F.pmod("key", F.lit(shards)).cast("long"))
    return keyed.groupBy("shard").applyInArrow(build, "shard long, seed long, segment long, segments long, slots binary")


def possibly_known(batch: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The rows of a batch's buckets that the snapshot's filters let through."""

    def screen(new: pa.Table, held: pa.Table) -> pa.Table:
        if not held.num_rows or not new.num_rows:
            return new.select(["digest", "keep_id", "copies"]).slice(0, 0)
        f = held.to_pylist()[0]
        known = FuseFilter(f["seed"], f["segment"], f["segments"], np.frombuffer(f["slots"], np.uint8))
        return new.filter(pa.array(known.holds(new["key"].to_numpy().view(np.uint64)))).select(["digest", "keep_id", "copies"])

    keyed = batch.withColumn("key", _key()).withColumn("shard", F.pmod("key", F.lit(shards)).cast("long"))
    return keyed.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(screen, "digest binary, keep_id long, copies long")


def merged(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """The snapshot that follows once ``batch`` (exact buckets) has arrived."""
    shards = max(1, math.ceil(snapshot.count() / SHARD_TEXTS))
    filters = written(snapshot_filters(snapshot, shards), "fuse-filters")
    seen = possibly_known(batch, filters, shards)
    both = written(
        seen.alias("b").join(snapshot.alias("s"), "digest").select(
            "digest", F.greatest("b.keep_id", "s.keep_id").alias("keep_id"), (F.col("b.copies") + F.col("s.copies")).alias("copies")
        ),
        "known-texts",
    )
    new = snapshot.unionByName(batch).join(both.select("digest"), "digest", "left_anti")
    return new.unionByName(both)


def differing_texts(docs: DataFrame, digested: DataFrame, buckets: DataFrame) -> DataFrame:
    """Compare the bytes of all texts that share a digest; returns the exact
    groups (``digest``, ``text``, ``keep_id``, ``copies``) of digests that stand for
    more than one text.  Copies are combined before they are shuffled."""
    shared = digested.join(buckets.filter("copies > 1").select("digest"), "digest", "left_semi")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(shared, "doc_id")
    groups = texts.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    several = groups.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    return groups.join(several.select("digest"), "digest", "left_semi")


def duplicate_groups(docs: DataFrame, arrived: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    ``arrived`` marks a later batch by its doc_ids (``doc_id``); by default the
    upper half of the id range is a batch that meets a snapshot of the rest.
    The split changes the work, not the result.  Of equal texts the largest
    doc_id stays.  Null counts as empty text; rows that repeat a doc_id count
    as copies; an empty table gives no rows.
    """
    digested = written(digests(docs), "digests")
    if arrived is None:
        low, high = digested.agg(F.min("doc_id"), F.max("doc_id")).first()
        older = F.coalesce(F.col("doc_id") <= ((low or 0) + (high or 0)) // 2, F.lit(True))
        old, new = digested.filter(older), digested.filter(~older)
    else:
        old, new = digested.join(arrived, "doc_id", "left_anti"), digested.join(arrived, "doc_id", "left_semi")
    buckets = written(merged(written(exact_buckets(old), "snapshot"), exact_buckets(new)), "snapshot")
    found = digested.join(buckets, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest"
    )
    split = written(differing_texts(docs, digested, buckets), "digest-collisions")
    if split.isEmpty():
        return found
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(digested, "doc_id").join(split, ["digest", "text"])
    apart = texts.select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest"
    )
    return found.join(split.select("digest").distinct(), "digest", "left_anti").unionByName(apart)


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text no later document repeats."""
    dropped = duplicate_groups(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    groups = duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
