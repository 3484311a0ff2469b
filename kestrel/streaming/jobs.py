"""Structured Streaming jobs over arriving table files.

Each job reads its table folder as a file stream (some files per micro-batch),
keeps its progress in a checkpoint below the session's shared output folder,
and writes every micro-batch under a folder named by the batch id, so a batch
that is replayed after a restart overwrites its own output and changes
nothing.  Running a job again resumes from the checkpoint; with
``trigger(availableNow=True)`` it processes what has arrived and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import truncate_hour_ntz, utc_date_from_epoch
from kestrel.plans.movies import latest_rating, rating_checks, valid_rating
from kestrel.sources.tables import is_folder, job_path, path_exists, table_path

RATINGS_SCHEMA = "user_id long, movie_id long, rating float, ts long"
TICKET_SCHEMA = (
    "ticket_id long, event_ts timestamp_ntz, level long, state string, technician string, channel string"
)


FILES_PER_BATCH = 64


def table_stream(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """A table's files under ``root`` read as a stream, up to FILES_PER_BATCH in a
    micro-batch, whether the table is a single file or a folder of part files."""
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    path = table_path(root, name)
    return files.parquet(path) if is_folder(spark, path) else files.option("pathGlobFilter", f"{name}.parquet").parquet(root)


# State holds every distinct row, so it is kept on disk; memory only caches it.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run(spark: SparkSession, stream_writer, checkpoint: str) -> None:
    """Process what has arrived.  A checkpoint keeps the kind of state store it began with."""
    earlier = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for name, value in earlier.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _latest_emission(path: str, spark: SparkSession, keys: list[str]) -> DataFrame:
    """Rows written by update-mode batches: per key, the row of the latest batch."""
    rows = spark.read.parquet(path)
    # one row per key and batch: the per-key window holds one row per micro-batch
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.desc("batch"))
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch")


# --------------------------------------------------------------------------
# keyed upsert of clean ratings
# --------------------------------------------------------------------------


def upsert_ratings_batch(batch: DataFrame, batch_id: int, movies: DataFrame, target: str, quarantine: str) -> None:
    """Validate one micro-batch, quarantine its invalid rows with a reason, and
    merge its valid rows into the keyed target.

    The target is merge-on-read: each batch adds its rows, already reduced to
    the latest per key, as the folder ``batch=<id>``; the current table is the
    latest row per key over all folders, which is the same for any split of
    the input into batches and for any replay of a batch."""
    checked = rating_checks(batch, movies)
    (
        checked.filter(F.col("reason").isNotNull())
        .write.mode("overwrite")
        .parquet(f"{quarantine}/batch={batch_id}")
    )
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    latest_rating(valid).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    """Current state of the keyed target: latest ts, then rating, per key."""
    rows = spark.read.schema(RATINGS_SCHEMA).parquet(target) if path_exists(spark, target) else spark.createDataFrame([], RATINGS_SCHEMA)
    return latest_rating(rows).select("user_id", "movie_id", "rating", "ts")


def compact_upserted(spark: SparkSession, target: str, compacted: str) -> DataFrame:
    """Rewrite the merge-on-read target as one row per key and return it."""
    read_upserted(spark, target).write.mode("overwrite").parquet(compacted)
    return spark.read.schema(RATINGS_SCHEMA).parquet(compacted)


def ratings_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    base = job_path(spark, root, "ratings_stream_upsert", "")
    target, quarantine, checkpoint = f"{base}target", f"{base}quarantine", f"{base}checkpoint"
    movies = spark.read.parquet(f"{root.rstrip('/')}/movies.parquet").select("movie_id")
    stream = table_stream(spark, root, "ratings", RATINGS_SCHEMA)
    _run(
        spark,
        stream.writeStream.foreachBatch(lambda df, bid: upsert_ratings_batch(df, bid, movies, target, quarantine)),
        checkpoint,
    )
    return compact_upserted(spark, target, f"{base}current")


# --------------------------------------------------------------------------
# incremental aggregates
# --------------------------------------------------------------------------


def _write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def ratings_daily_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean of valid ratings per UTC day, updated per micro-batch.

    Exact repeats are removed by streaming deduplication over the whole row;
    no watermark is set, so rows with old timestamps still count in their
    own day.  Update mode emits each touched day's full aggregate."""
    base = job_path(spark, root, "ratings_daily_stream_counts", "")
    out, checkpoint = f"{base}days", f"{base}checkpoint"
    stream = table_stream(spark, root, "ratings", RATINGS_SCHEMA)
    daily = (
        stream.filter(valid_rating("rating"))
        .dropDuplicates(["user_id", "movie_id", "rating", "ts"])
        .groupBy(utc_date_from_epoch("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum(F.col("rating").cast("double")).alias("_sum"))
    )
    _run(spark, daily.writeStream.outputMode("update").foreachBatch(lambda df, bid: _write_batch(df, bid, out)), checkpoint)
    latest = _latest_emission(out, spark, ["day"])
    return latest.select("day", "n_ratings", (F.col("_sum") / F.col("n_ratings")).alias("mean_rating"))


def ticket_hourly_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals and completions per hour and level, updated per micro-batch;
    exact repeated rows are dropped within the stream and late rows count in
    their own hour."""
    base = job_path(spark, root, "ticket_hourly_stream_counts", "")
    out, checkpoint = f"{base}hours", f"{base}checkpoint"
    stream = table_stream(spark, root, "ticket_log", TICKET_SCHEMA)
    hourly = (
        stream.dropDuplicates(["ticket_id", "event_ts", "level", "state", "technician", "channel"])
        .filter(F.col("state").isin("arrived", "finished"))
        .groupBy(truncate_hour_ntz("event_ts").alias("hour"), "level")
        .agg(
            F.count_if(F.col("state") == "arrived").alias("arrivals"),
            F.count_if(F.col("state") == "finished").alias("completions"),
        )
    )
    _run(spark, hourly.writeStream.outputMode("update").foreachBatch(lambda df, bid: _write_batch(df, bid, out)), checkpoint)
    return _latest_emission(out, spark, ["hour", "level"]).select("hour", "level", "arrivals", "completions")
