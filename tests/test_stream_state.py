"""Running counts keep their state on disk."""

from pathlib import Path

from kestrel.sources.tables import job_path
from kestrel.streaming import jobs


def test_state_on_disk_and_settings_restored(spark, tmp_path):
    rows = [(1, 1, 4.0, 86_400), (1, 1, 4.0, 86_400), (2, 1, 3.0, 86_401), (2, 1, 3.3, 86_402), (2, 1, 5.0, 5)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating float, ts long").write.parquet(f"{tmp_path}/ratings.parquet")
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    counts = {str(r.day): (r.n_ratings, r.mean_rating) for r in jobs.ratings_daily_stream_counts(spark, str(tmp_path)).collect()}
    assert counts == {"1970-01-01": (1, 5.0), "1970-01-02": (2, 3.5)}
    assert spark.conf.get(name, None) == before
    checkpoint = job_path(spark, str(tmp_path), "ratings_daily_stream_counts", "checkpoint").removeprefix("file:")
    assert "RocksDBStateStoreProvider" in Path(checkpoint, "offsets", "0").read_text()
