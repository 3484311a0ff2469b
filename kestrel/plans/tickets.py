"""Service-desk jobs over the raw ticket event log (1 January to 31 March 2024):
service records, stage durations, technician utilisation, queue profile,
throughput, state transitions and occupancy, arrival batching and dispatch
waves.  Exact repeated rows count once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.dates import minutes_between
from kestrel.operators import eventlog
from kestrel.sources.sinks import parquet_sink
from kestrel.sources.tables import job_path, read_table

HORIZON_START = datetime(2024, 1, 1)
HORIZON_END = datetime(2024, 4, 1)
HORIZON_MIN = (HORIZON_END - HORIZON_START).total_seconds() / 60.0
DAYS = 91
STATE_ORDER = ["arrived", "started", "finished"]
WAVE_HOURS = [8, 17]


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticket_log").distinct()


def records(spark: SparkSession, root: str) -> DataFrame:
    return eventlog.service_intervals(events(spark, root))


def ticket_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and write one service record per ticket."""
    return parquet_sink(records(spark, root), job_path(spark, root, "ticket_intervals", "records"))


def ticket_stage_durations(spark: SparkSession, root: str) -> DataFrame:
    return eventlog.stage_durations(records(spark, root))


def technician_utilization(spark: SparkSession, root: str) -> DataFrame:
    return eventlog.resource_utilization(records(spark, root), HORIZON_MIN)


def queue_length_profile(spark: SparkSession, root: str) -> DataFrame:
    return eventlog.queue_length(records(spark, root), HORIZON_START, HORIZON_END, 60)


def throughput_backlog(spark: SparkSession, root: str) -> DataFrame:
    return eventlog.throughput_backlog(records(spark, root), DAYS)


def ticket_state_transitions(spark: SparkSession, root: str) -> DataFrame:
    ev = events(spark, root).withColumn("_so", F.array_position(F.array(*[F.lit(s) for s in STATE_ORDER]), F.col("state")))
    return eventlog.transition_matrix(ev, "ticket_id", ["event_ts", "_so"], "state")


def ticket_state_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return eventlog.state_occupancy(events(spark, root), "state", "level")


def ticket_batches_size_or_wait(spark: SparkSession, root: str) -> DataFrame:
    arrived = records(spark, root).filter(F.col("arrived").isNotNull()).select("level", "arrived", "ticket_id")
    return eventlog.batch_by_size_or_wait(arrived, "level", "arrived", "ticket_id", size=15, wait_min=45)


def next_dispatch_wave(spark: SparkSession, root: str) -> DataFrame:
    arrived = records(spark, root).filter(F.col("arrived").isNotNull())
    wave = eventlog.next_scheduled_slot(F.col("arrived"), WAVE_HOURS)
    return arrived.select("ticket_id", "arrived", wave.alias("wave")).withColumn(
        "wait_min", minutes_between("wave", "arrived")
    )
