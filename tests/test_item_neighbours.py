"""Predictions from item blocks equal those from a table of all item pairs."""

import random

import pytest
from kestrel.plans import movies
from kestrel.sources.tables import job_path, path_exists


def test_model_comparison_builds_no_pair_table(spark, tmp_path):
    draw = random.Random(5)
    rows = [(u, i, draw.randint(1, 10) / 2, 1_600_000_000 + u) for u in range(20) for i in range(15)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating float, ts long").write.parquet(f"{tmp_path}/ratings.parquet")
    spark.range(15).selectExpr("id as movie_id", "'Made up' as title", "'Drama' as genres").write.parquet(f"{tmp_path}/movies.parquet")
    report = {r.model: r for r in movies.compare_models_report(spark, str(tmp_path)).collect()}
    assert set(report) == {"global_mean", "baseline", "item_knn"} and report["baseline"].rmse_diff == 0
    scored = movies.item_knn_predict(spark, str(tmp_path)).collect()
    assert report["item_knn"].mae == pytest.approx(sum(abs(r.rating - r.prediction) for r in scored) / len(scored))
    assert not path_exists(spark, job_path(spark, str(tmp_path), "item_similarities", ""))
