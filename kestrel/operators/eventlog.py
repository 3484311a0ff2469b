"""Event-log analytics: service records rebuilt from raw state events, stage
durations, utilisation, queue lengths, throughput, state transitions and
batching rules.

Time-ordered running quantities over a whole log (queue length, gaps between
arrivals) are computed as bucketed prefix sums: rows are windowed within
``(key, time bucket)`` partitions and bucket offsets come from a window over
the small per-bucket summary, so no single task sorts a whole log.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import minutes_between
from kestrel.operators.windows import bucketed_row_number, bucketed_running_sum
from kestrel.sources.tables import stored


def _cols(xs):
    return [xs] if isinstance(xs, str) else list(xs)


def service_intervals(
    events: DataFrame,
    entity: str = "ticket_id",
    ts: str = "event_ts",
    state: str = "state",
    stage: str = "level",
    resource: str = "technician",
    channel: str = "channel",
) -> DataFrame:
    """One record per entity from its state events, in any arrival order:
    the earliest time of each state, stage and resource from the start event
    (stage from the arrival when never started), channel from the arrival,
    and wait, service and lead minutes."""
    s = F.col(state)
    start_info = F.when(s == "started", F.struct(F.col(ts).alias("t"), F.col(stage).alias("stage"), F.col(resource).alias("res")))
    arrive_info = F.when(s == "arrived", F.struct(F.col(ts).alias("t"), F.col(stage).alias("stage"), F.col(channel).alias("ch")))
    agg = events.groupBy(entity).agg(
        F.min(F.when(s == "arrived", F.col(ts))).alias("arrived"),
        F.min(F.when(s == "started", F.col(ts))).alias("started"),
        F.min(F.when(s == "finished", F.col(ts))).alias("finished"),
        F.min(start_info).alias("_s"),
        F.min(arrive_info).alias("_a"),
    )
    return agg.select(
        entity,
        F.coalesce(F.col("_s.stage"), F.col("_a.stage")).alias(stage),
        F.col("_a.ch").alias(channel),
        F.col("_s.res").alias(resource),
        "arrived",
        "started",
        "finished",
        minutes_between("started", "arrived").alias("wait_min"),
        minutes_between("finished", "started").alias("service_min"),
        minutes_between("finished", "arrived").alias("lead_min"),
    )


def stage_durations(visits: DataFrame, stage: str = "level") -> DataFrame:
    return visits.groupBy(stage).agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.count("finished").alias("n_finished"),
        F.avg("wait_min").alias("mean_wait"),
        F.max("wait_min").alias("max_wait"),
        F.avg("service_min").alias("mean_service"),
        F.max("service_min").alias("max_service"),
        F.avg(F.when(F.col("finished").isNotNull(), F.col("lead_min"))).alias("mean_lead"),
        F.median(F.when(F.col("finished").isNotNull(), F.col("lead_min"))).alias("median_lead"),
        F.max(F.when(F.col("finished").isNotNull(), F.col("lead_min"))).alias("max_lead"),
    )


def resource_utilization(visits: DataFrame, horizon_min: float, resource: str = "technician") -> DataFrame:
    """Busy minutes of finished service per resource over the horizon, plus a
    total row (resource null) whose utilisation divides by horizon x resources."""
    served = visits.filter(F.col("started").isNotNull() & F.col(resource).isNotNull())
    done = F.col("finished").isNotNull()
    per = served.groupBy(resource).agg(
        F.count_if(done).alias("n_served"),
        F.coalesce(F.sum(F.when(done, F.col("service_min"))), F.lit(0.0)).alias("busy_min"),
    )
    total = per.agg(
        F.lit(None).cast("string").alias(resource),
        F.sum("n_served").cast("long").alias("n_served"),
        F.sum("busy_min").alias("busy_min"),
        F.count(F.lit(1)).alias("_k"),
    )
    return per.select(resource, "n_served", "busy_min", (F.col("busy_min") / horizon_min).alias("utilization")).unionByName(
        total.select(resource, "n_served", "busy_min", (F.col("busy_min") / (F.lit(horizon_min) * F.col("_k"))).alias("utilization"))
    )


def throughput_backlog(visits: DataFrame, days: int, stage: str = "level") -> DataFrame:
    arrived, started, finished = (F.col(c).isNotNull() for c in ("arrived", "started", "finished"))
    out = visits.groupingSets([[stage], []], stage).agg(
        F.count_if(arrived).alias("arrivals"),
        F.count_if(finished).alias("completions"),
        F.count_if(arrived & ~started).alias("waiting"),
        F.count_if(started & ~finished).alias("in_service"),
    )
    return out.select(
        stage, "arrivals", "completions", (F.col("arrivals") / days).alias("arrivals_per_day"),
        (F.col("completions") / days).alias("completions_per_day"), "waiting", "in_service",
        (F.col("waiting") + F.col("in_service")).alias("backlog"),
    )


def queue_length(
    visits: DataFrame, horizon_start, horizon_end, interval_min: int, stage: str = "level"
) -> DataFrame:
    """Exact peak of the waiting queue and its mean and max sampled every
    ``interval_min`` minutes, per stage and overall (stage null).

    A ticket waits from arrival until start, or until the horizon end.  The
    exact queue changes only at event times: deltas are summed per instant
    and accumulated with a day-bucketed prefix sum.  Samples use a
    difference array over sample indices (one row per stage and sample)."""
    end_lit = F.lit(horizon_end).cast("timestamp_ntz")
    start_lit = F.lit(horizon_start).cast("timestamp_ntz")
    w = visits.filter(F.col("arrived").isNotNull()).select(
        stage, "arrived", F.coalesce("started", end_lit).alias("_end")
    )
    both = w.select(F.col(stage).alias("_k"), "arrived", "_end").unionByName(
        w.select(F.lit(None).cast(visits.schema[stage].dataType).alias("_k"), "arrived", "_end")
    )
    key = F.coalesce(F.col("_k").cast("string"), F.lit("all"))
    events = both.select(key.alias("_key"), F.col("_k"), F.col("arrived").alias("t"), F.lit(1).alias("d")).unionByName(
        both.select(key.alias("_key"), F.col("_k"), F.col("_end").alias("t"), F.lit(-1).alias("d"))
    )
    per_instant = events.groupBy("_key", "_k", "t").agg(F.sum("d").alias("d"))
    running = bucketed_running_sum(per_instant, ["_key"], "t", "d", F.to_date("t"), "q")
    peak = running.groupBy("_key", "_k").agg(F.max("q").cast("long").alias("peak"))

    total_min = (horizon_end - horizon_start).total_seconds() / 60.0
    n_samples = int(-(-total_min // interval_min))
    first_k = F.ceil(minutes_between("arrived", start_lit) / interval_min)
    end_k = F.ceil(minutes_between("_end", start_lit) / interval_min)
    diff = both.select(key.alias("_key"), "_k", F.greatest(first_k, F.lit(0)).cast("long").alias("s"), F.least(end_k, F.lit(n_samples)).cast("long").alias("e")).filter(F.col("s") < F.col("e"))
    marks = diff.select("_key", "_k", F.col("s").alias("k"), F.lit(1).alias("d")).unionByName(
        diff.select("_key", "_k", F.col("e").alias("k"), F.lit(-1).alias("d"))
    ).groupBy("_key", "_k", "k").agg(F.sum("d").alias("d"))
    keys_df = both.select(key.alias("_key"), "_k").distinct()
    grid = keys_df.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_samples - 1).cast("long"))))
    ws = Window.partitionBy("_key").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    sampled = (
        grid.join(marks.drop("_k"), ["_key", "k"], "left")
        .withColumn("q", F.sum(F.coalesce("d", F.lit(0))).over(ws))
        .groupBy("_key", "_k")
        .agg(F.avg("q").alias("sampled_mean"), F.max("q").cast("long").alias("sampled_max"))
    )
    return peak.join(sampled.drop("_k"), ["_key"]).select(F.col("_k").alias(stage), "peak", "sampled_mean", "sampled_max")


def transition_matrix(events: DataFrame, key: str, order: list, state: str) -> DataFrame:
    """Counts and row-normalised probabilities of consecutive states per key."""
    w = Window.partitionBy(key).orderBy(*order)
    pairs = events.select(F.col(state).alias("from_state"), F.lead(state).over(w).alias("to_state")).filter(
        F.col("to_state").isNotNull()
    )
    counts = pairs.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("from_state")))


def state_occupancy(events: DataFrame, state: str, stage: str) -> DataFrame:
    """Share of events in each state, per stage and over all stages (stage null)."""
    counts = events.groupingSets([[stage, state], [state]], stage, state).agg(F.count(F.lit(1)).alias("n"))
    totals = F.sum("n").over(Window.partitionBy(F.coalesce(F.col(stage).cast("string"), F.lit("\u0000all"))))
    return counts.select(stage, state, "n", (F.col("n") / totals).alias("share"))


def previous_value(df: DataFrame, keys, order: list[str], value: str, bucket: Column, name: str = "prev") -> DataFrame:
    """``lag(value)`` in ``order`` within ``keys`` using ``(keys, bucket)``
    partitions; the first row of a bucket takes the last value of the nearest
    earlier non-empty bucket."""
    keys = _cols(keys)
    b = df.withColumn("_b", bucket)
    last_per_bucket = b.groupBy(*keys, "_b").agg(F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).alias("_m"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    carry = last_per_bucket.select(*keys, "_b", F.lag(F.col("_m._v")).over(wb).alias("_carry"))
    wr = Window.partitionBy(*keys, "_b").orderBy(*order)
    return (
        b.join(carry, keys + ["_b"])
        .withColumn(name, F.coalesce(F.lag(value).over(wr), F.col("_carry")))
        .drop("_b", "_carry")
    )


ROWS_IN_BLOCK = 4096


def batch_by_size_or_wait(arrivals: DataFrame, key: str, ts: str, tie: str, size: int, wait_min: float) -> DataFrame:
    """Batches that open at a ticket and take following tickets while they hold
    fewer than ``size`` and arrive at most ``wait_min`` after the first.

    Where a batch starts depends on all batches before it, but it starts at most
    ``size`` tickets after the last one.  So a block of consecutive tickets is
    entered at one of its first tickets, and is worked out for each of these at
    once: where would the first batch of the next block start?  Following these
    few numbers from block to block gives the true entries, and each block then
    lists its batches.  A log without any pause is spread over many tasks."""
    width = max(ROWS_IN_BLOCK, size)
    wait = np.timedelta64(round(wait_min * 60_000_000), "us")
    numbered = bucketed_row_number(arrivals.select(key, ts, tie), key, [ts, tie], F.date_trunc("hour", ts), "_i")
    block, place = F.floor((F.col("_i") - 1) / width), (F.col("_i") - 1) % width
    # A block also sees the tickets that its last batch may take from the next one.
    seen_by = F.when((place < size) & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))
    rows = stored(numbered.select(key, ts, "_i", F.explode(seen_by).alias("_block")), "ticket-blocks")

    def next_starts(tickets: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
        """Arrivals of a block, where a batch would start next after each, and the block's own number of tickets."""
        tickets = tickets.sort_values("_i")
        times = tickets[ts].to_numpy().astype("datetime64[us]")
        own = int(((tickets["_i"] - 1) // width == tickets["_block"]).sum())
        return times, np.minimum(np.arange(len(times)) + size, np.searchsorted(times, times + wait, side="right")), own

    def entries_of_next(tickets: pd.DataFrame) -> pd.DataFrame:
        _, following, own = next_starts(tickets)
        leaves = []
        for at in range(size):
            while at < own:
                at = following[at]
            leaves.append(int(at - own))
        return pd.DataFrame({key: tickets[key].iloc[:1], "_block": tickets["_block"].iloc[:1], "_next": [leaves]})

    def entered(blocks):
        now, entry = None, 0
        for frame in blocks:
            entries = []
            for k, leaves in zip(frame[key], frame["_next"]):
                now, entry = k, entry if k == now else 0
                entries.append(entry)
                entry = leaves[entry] if entry < size else entry
            yield frame[[key, "_block"]].assign(_entry=entries)

    def batches(tickets: pd.DataFrame) -> pd.DataFrame:
        times, following, own = next_starts(tickets)
        starts, at = [], int(tickets["_entry"].iloc[0])
        while at < own:
            starts.append(at)
            at = following[at]
        ends = following[starts].astype(int)
        sizes = ends - np.array(starts, int)
        first = times[starts]
        full = np.where(sizes == size, times[ends - 1], first + wait)
        return pd.DataFrame({key: tickets[key].iloc[0], "_block": tickets["_block"].iloc[0], "size": sizes, "first_arrival": first, "closes_at": full, "_at": starts})

    leaves = rows.groupBy(key, "_block").applyInPandas(entries_of_next, f"{key} long, _block long, _next array<int>")
    entries = leaves.repartition(key).sortWithinPartitions(key, "_block").mapInPandas(entered, f"{key} long, _block long, _entry int")
    found = rows.join(entries, [key, "_block"]).groupBy(key, "_block").applyInPandas(
        batches, f"{key} long, _block long, size int, first_arrival timestamp_ntz, closes_at timestamp_ntz, _at int"
    )
    counted = bucketed_row_number(found, key, ["_block", "_at"], F.col("_block"), "batch")
    return counted.select(key, F.col("batch").cast("long"), "size", "first_arrival", "closes_at")


def next_scheduled_slot(ts: Column, hours: list[int]) -> Column:
    """The first daily slot strictly after ``ts`` (today's or tomorrow's first)."""
    from kestrel.functions.dates import at_time_ntz

    d = F.to_date(ts)
    today = [at_time_ntz(d, h) for h in hours]
    tomorrow = at_time_ntz(F.date_add(d, 1), min(hours))
    cands = F.array(*today, tomorrow)
    return F.array_min(F.filter(cands, lambda x: x > ts))


def running_occupancy(events: DataFrame, key: str, order: list, state: str, states: list[str]) -> DataFrame:
    """For every event of an entity, in order: the share of the entity's events
    so far (this one and the first included) spent in each listed state.
    Windows run per entity, so a long-lived entity's history is its own group."""
    ordered = Window.partitionBy(key).orderBy(*order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    step = F.row_number().over(ordered)
    shares = {f"share_{s}": F.sum((F.col(state) == s).cast("int")).over(upto) / step for s in states}
    return events.withColumn("step", step).withColumns(shares)
