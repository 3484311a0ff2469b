"""Format preference pairs: one prompt and two masked completions.

A pair holds a chosen and a rejected conversation.  What both say up to the
first difference is rendered once as the prompt; the rest of each becomes a
completion, with the ranges that a model should learn from.  Everything is a
DataFrame plan: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    """The turn's text; control marks inside it are broken up by a space."""
    return F.concat(F.regexp_replace(F.coalesce(turn["text"], F.lit("")), r"<\|im_", "<| im_"), F.lit(CLOSE))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def _learned(turns: Column) -> Column:
    """Ranges (start, length) in code points of what the assistant says, its
    closing mark included."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_header(turn))
        size = F.length(_body(turn))
        own = F.when(turn["role"] == "assistant", F.array(F.struct(start.alias("start"), size.alias("length")))).otherwise(F.array().cast("array<struct<start:int,length:int>>"))
        return F.struct((start + size).alias("at"), F.concat(state["spans"], own).alias("spans"))

    return F.aggregate(turns, empty, step, lambda state: state["spans"])


def preference_pairs(turns: DataFrame) -> DataFrame:
    """One row per pair for ``turns`` of ``pair_id``, ``side`` ("chosen" or
    "rejected"), ``turn``, ``role`` and ``text``.

    Returns ``pair_id``, ``common_turns``, ``prompt``, ``chosen``, ``rejected`` and the
    ranges ``chosen_learned`` and ``rejected_learned``.  Rows may come in any
    order; exact repeats count once, and different texts for one turn follow
    each other in text order.  Null roles and texts count as empty.  A side
    that is missing or says no more than the prompt gives an empty completion.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = turns.filter(F.col("side").isin("chosen", "rejected")).groupBy("pair_id").agg(
        *[F.sort_array(F.collect_set(F.when(F.col("side") == side, said))).alias(side) for side in ("chosen", "rejected")]
    )
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    differs = F.array_position(same, F.lit(False))
    cut = sides.withColumn("common", F.when(differs == 0, F.size(same)).otherwise(differs - 1).cast("int"))
    rest = lambda side: F.slice(F.col(side), F.col("common") + 1, F.greatest(F.size(side) - F.col("common"), F.lit(0)))
    return cut.select(
        "pair_id",
        F.col("common").alias("common_turns"),
        _rendered(F.slice("chosen", F.lit(1), F.col("common"))).alias("prompt"),
        _rendered(rest("chosen")).alias("chosen"),
        _rendered(rest("rejected")).alias("rejected"),
        _learned(rest("chosen")).alias("chosen_learned"),
        _learned(rest("rejected")).alias("rejected_learned"),
    )
