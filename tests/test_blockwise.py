"""Block-wise products against plain ones, and the jobs that are built on them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import recommend
from kestrel.plans import movies

VECTOR = "array<struct<at:bigint,value:double>>"


def test_unrated_items_fill_short_lists(spark):
    draw = np.random.default_rng(2)
    rows = [(u, i, float(draw.integers(1, 6))) for u in range(8) for i in range(12) if i < 10 or u == 0]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    catalogue = spark.range(20).withColumnRenamed("id", "movie_id")
    model = recommend.fit_als(ratings, 2, 2, 0.1)
    got = recommend.factor_top_n(model, ratings.select("user_id", "movie_id"), 10, candidates=catalogue).collect()
    lists = {u: [(r.movie_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.user_id == u] for u in range(8)}
    assert len(lists[0]) == 8 and all(len(lists[u]) == 10 for u in range(1, 8))
    assert [i for i, s in lists[1] if s == 0] == list(range(12, 20))
    assert all(s == 0 for i, s in lists[0])


def test_holdout_counts_add_up(spark, sf0001):
    """Withheld ratings are found or missed, and all movies fall in one of four groups."""
    clean = movies.load_clean(spark, sf0001)
    rows = {r.n: r for r in movies.holdout_topn_eval(spark, sf0001).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    sizes = clean.groupBy("user_id").count().select(F.least("count", F.lit(2)).alias("held"), "count")
    assert rows[1].tp + rows[1].fn == pytest.approx(sizes.agg(F.avg("held")).first()[0], abs=0.2)
    for n, r in rows.items():
        assert 0 <= r.tp <= min(n, 2) and r.tp + r.fp <= n + 1e-9
        assert n == 1 or r.tp >= rows[n - 1].tp
        assert r.tp + r.fn == pytest.approx(rows[1].tp + rows[1].fn)
        assert r.tp + r.fp + r.fn + r.tn == pytest.approx(rows[1].tp + rows[1].fp + rows[1].fn + rows[1].tn)


def test_neighbours_ratings_are_dealt_by_user_alone(spark):
    """Ratings of all neighbours together are many times the input, so they are not shuffled one by one."""
    draw = np.random.default_rng(3)
    rows = [(u, i, float(draw.integers(1, 6))) for u in range(12) for i in range(15) if draw.random() < 0.6]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    recs = recommend.user_knn_recommend(ratings, 3, 2)
    plan = recs._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning(user_id" in line and "movie_id" in line.split("hashpartitioning", 1)[1].split(")")[0]]
    seen = {(u, i) for u, i, _ in rows}
    assert recs.count() and not seen & {(r.user_id, r.movie_id) for r in recs.collect()}


@pytest.mark.parametrize("most_paired", [0, 4, 300])
def test_item_scores_do_not_depend_on_how_raters_are_treated(spark, most_paired):
    draw = np.random.default_rng(4)
    r = np.where(draw.random((9, 12)) < 0.4, draw.integers(1, 6, (9, 12)), 0).astype(float)
    rows = [(f"u{u}", f"b{i:02}", float(r[u, i])) for u, i in zip(*np.nonzero(r))]
    got = recommend.item_item_top_n(spark.createDataFrame(rows, "user_id string, business_id string, r double"), 3, rating="r", most_paired=most_paired)
    a = r / np.maximum(np.sqrt((r**2).sum(0)), 1e-300)
    scores = r @ (a.T @ a) / np.maximum(r.sum(1), 1)[:, None]
    want = {}
    for u in range(9):
        best = sorted((-round(scores[u, i], 9), i) for i in range(12) if not r[u, i] and scores[u, i] > 0)[:3]
        want |= {(f"u{u}", rank, f"b{i:02}"): scores[u, i] for rank, (_, i) in enumerate(best, 1)}
    assert {(x.user_id, x["rank"], x.business_id): x.score for x in got.collect()} == pytest.approx(want, rel=1e-12)
