"""Which openings do conversations share?  A trie of their turns.

A node is a distinct sequence of first turns.  The trie is found by peeling:
from the greatest depth upwards, the conversations that end at a depth join the
nodes that survive from below, equal sequences merge, and each node loses its
last turn and goes on to the next depth.  A node's totals are complete when it
is found, since all that lies below it has been merged into it by then.

Few conversations are very long.  One task peels these down to the depth that
many reach; from there on, each depth is one grouping of all nodes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import written

TURNS_IN_A_TASK = 10_000
"""The longest conversations, so many turns in all, are peeled by one task."""
PATH = "array<struct<key:binary,n_bytes:bigint>>"
TOTALS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def marked(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``mark`` (a digest of role and text) and ``n_bytes`` of
    the text, so that texts need not be shuffled.  Nulls count as empty text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    return turns.select("conv_id", "turn", F.substring(F.unhex(digest), 1, 16).alias("mark"), F.octet_length(text).cast("long").alias("n_bytes"))


def paths(marks: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (its number of turns) and ``path``: for each depth, a key
    of the turns so far and the size of the last one."""

    def chained(batches):
        for batch in batches:
            rows = []
            for conv, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                key, path = b"", []
                for turn in turns or []:
                    key = hashlib.sha256(key + turn["mark"]).digest()[:16]
                    path.append({"key": key, "n_bytes": turn["n_bytes"]})
                rows.append({"conv_id": conv, "depth": len(path), "path": path})
            yield pa.RecordBatch.from_pylist(rows, schema)

    path = pa.list_(pa.struct([("key", pa.binary()), ("n_bytes", pa.int64())]))
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("path", path)])
    told = marks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "mark", "n_bytes"))).alias("turns"))
    known = conversations.select("conv_id").filter("conv_id is not null").distinct()
    return known.join(told, "conv_id", "left").mapInArrow(chained, f"conv_id long, depth int, path {PATH}")


def common_depth(found: DataFrame, turns_in_a_task: int) -> int:
    """The smallest depth below which the conversations that go deeper have few turns in all."""
    total, last = 0, 0
    for depth, n in found.groupBy("depth").count().orderBy(F.desc("depth")).toLocalIterator():
        total += depth * n
        if total > turns_in_a_task:
            return depth
    return last


def peeled_alone(longest: DataFrame, stop: int) -> DataFrame:
    """Peel a few long conversations in one task: the nodes deeper than ``stop``,
    and as rows with a ``path`` those that survive to be merged there."""

    def peel(batches):
        ended = defaultdict(list)
        for batch in batches:
            for conv, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ended[len(path)].append({"path": path, "conv_id": conv, "n_convs": 1, "n_children": 0, "n_leaves": 0, "saved_tokens": 0})
        alive, rows = [], []
        for depth in range(max(ended, default=stop), stop, -1):
            nodes = {}
            for one in alive + ended.pop(depth, []):
                node = nodes.setdefault(one["path"][depth - 1]["key"], one)
                if node is not one:
                    node["conv_id"] = min(node["conv_id"], one["conv_id"])
                    for total in TOTALS[1:]:
                        node[total] += one[total]
            alive = list(nodes.values())
            for key, node in nodes.items():
                node["n_leaves"] = max(node["n_leaves"], 1)
                node["saved_tokens"] += (node["n_convs"] - 1) * node["path"][depth - 1]["n_bytes"]
                parent = node["path"][depth - 2]["key"] if depth > 1 else b""
                rows.append({"depth": depth, "key": key, "parent": parent} | {c: node[c] for c in TOTALS})
                node["n_children"] = 1
            if len(rows) > 10_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        rows += [{"depth": stop, "path": node.pop("path")[:stop]} | node for node in alive]
        yield pa.RecordBatch.from_pylist(rows, schema)

    path = pa.list_(pa.struct([("key", pa.binary()), ("n_bytes", pa.int64())]))
    schema = pa.schema([("depth", pa.int32()), ("key", pa.binary()), ("parent", pa.binary()), *((c, pa.int64()) for c in TOTALS), ("path", path)])
    columns = f"depth int, key binary, parent binary, {', '.join(c + ' long' for c in TOTALS)}, path {PATH}"
    return longest.select("conv_id", "path").coalesce(1).mapInArrow(peel, columns)


def key_at(place: int) -> Column:
    """The key at a place of ``path``, counted from its end; no turns have an empty key."""
    return F.coalesce(F.try_element_at("path", F.lit(place))["key"], F.lit(b""))


def merged(arriving: DataFrame) -> DataFrame:
    """The nodes of one depth from the conversations that end there and the nodes from below."""
    sums = [F.sum(c).alias(c) for c in TOTALS[1:]]
    nodes = arriving.groupBy(key_at(-1).alias("key")).agg(F.min("conv_id").alias("conv_id"), *sums, F.any_value("path").alias("path"))
    last = F.coalesce(F.try_element_at("path", F.lit(-1))["n_bytes"], F.lit(0))
    return nodes.select(
        F.size("path").alias("depth"), "key", F.when(F.size("path") > 0, key_at(-2)).alias("parent"), "conv_id", "n_convs", "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * last).alias("saved_tokens"),
        "path",
    )


def ends(found: DataFrame) -> DataFrame:
    """``key`` of each node at which conversations end, and ``ends_sha256`` of their ids.

    The ids of a node are first joined in pieces.  A task reads these in order
    and holds one at a time, for a digest needs its text from end to end."""

    def digested(batches):
        key, digest = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if now != key:
                    done += [(key, digest.hexdigest())] if digest else []
                    key, digest = now, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])

    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = found.groupBy(key_at(-1).alias("key"), F.shiftright("conv_id", 10).alias("piece")).agg(ids.alias("ids"))
    in_order = pieces.repartition("key").sortWithinPartitions("key", "piece").select("key", "ids")
    return in_order.mapInArrow(digested, "key binary, ends_sha256 string")


def trie(marks: DataFrame, conversations: DataFrame, turns_in_a_task: int = TURNS_IN_A_TASK) -> DataFrame:
    """The trie of marked turns; see ``prefix_trie``."""
    found = written(paths(marks, conversations), "conversation-paths")
    stop = common_depth(found, turns_in_a_task)
    alone = written(peeled_alone(found.filter(F.col("depth") > stop), stop), "trie-nodes")
    levels, surviving = [alone.filter("path is null")], alone.filter("path is not null")
    for depth in range(stop, -1, -1):
        new = [F.lit(n).cast("long").alias(c) for c, n in zip(TOTALS[1:], (1, 0, 0, 0))]
        ended = found.filter(F.col("depth") == depth).select("conv_id", *new, "path")
        level = written(merged(surviving.select(*TOTALS, "path").unionByName(ended)), "trie-nodes")
        surviving = level.filter("depth > 0").withColumns({"n_children": F.lit(1).cast("long"), "path": F.slice("path", 1, F.col("depth") - 1)})
        levels.append(level)
    nodes = reduce(DataFrame.unionByName, levels).drop("path")
    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.join(above, "parent", "left").join(ends(found), "key", "left")
    return placed.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *TOTALS[1:],
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def prefix_trie(turns: DataFrame, turns_in_a_task: int = TURNS_IN_A_TASK) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  A
    node is named by its ``depth`` and ``conv_id``, the smallest that starts
    with it; ``parent_conv_id`` names its parent, null for the root.  ``n_convs``
    start with it, ``n_children`` nodes follow it, ``n_leaves`` end its subtree.
    ``saved_tokens`` is what its subtree saves if shared texts are kept once,
    in bytes.  ``ends_sha256`` digests the ids that end here.

    Turns are ordered by ``turn``, null first, and ties by content; repeated rows
    are turns of their own.  Rows without a conv_id belong to no conversation
    and are left out.  Texts of any length count whole, but one task holds the
    digests of a conversation's turns.  An empty table has no nodes."""
    return trie(marked(turns), turns, turns_in_a_task)
