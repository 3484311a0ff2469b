"""Jobs that weigh one choice against another, against plain Python."""

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.plans import movies, payroll, reviews
from kestrel.plans.oracle import reference_sql
from tests.compare import assert_same_rows, duckdb_rows


def plain_ranking(group, column, k):
    ranked = group.assign(_p=group[column].round(9)).sort_values(["_p", "movie_id"], ascending=[False, True])
    liked = (ranked.rating >= 4).tolist()
    top = liked[:k]
    gain = sum(1 / math.log2(p + 2) for p, hit in enumerate(top) if hit)
    best = sum(1 / math.log2(p + 2) for p in range(min(len(top), sum(liked))))
    return sum(top) / len(top), sum(top) / sum(liked), gain / best


def test_gain_by_activity(spark, sf0001):
    train, test = (t.toPandas() for t in movies.load_split(spark, sf0001))
    rows = movies.hybrid_genome_rerank(spark, sf0001).toPandas().merge(test, on=["user_id", "movie_id"])
    n_train = Counter(train.user_id)
    want = defaultdict(list)
    for user, group in rows.groupby("user_id"):
        if (group.rating >= 4).any():
            reached = max(m for m in (0, 1, 10, 100, 1000) if m <= n_train[user])
            for k in (5, 10, 20):
                want[reached, k].append(plain_ranking(group, "pred_scaled", k) + plain_ranking(group, "hybrid", k))
    got = {(r.min_ratings, r.k): r for r in movies.hybrid_gain_by_activity(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    names = [f"{m}_{e}" for e in ("prediction", "hybrid") for m in ("precision", "recall", "ndcg")]
    for key, users in want.items():
        assert got[key].n_users == len(users)
        assert [got[key][n] for n in names] == pytest.approx(pd.DataFrame(users).mean().tolist())


def test_diversity_against_accuracy(spark, sf0001):
    _, test = movies.load_split(spark, sf0001)
    liked = defaultdict(set)
    for r in test.filter("rating >= 4").collect():
        liked[r.user_id].add(r.movie_id)
    got = {r.version: r for r in movies.diversity_accuracy_tradeoff(spark, sf0001).collect()}
    picked = movies.diversity_rerank_top10(spark, sf0001).toPandas()
    genres = {r.movie_id: set(r.genres.split("|")) - {"", "(no genres listed)"} for r in spark.read.parquet(f"{sf0001}/movies.parquet").collect()}

    def distance(a, b):
        return 1 - len(a & b) / len(a | b) if a | b else 0.0

    measured = []
    for user, group in picked.groupby("user_id"):
        if liked[user]:
            ids = group.movie_id.tolist()
            pairs = [distance(genres[a], genres[b]) for i, a in enumerate(ids) for b in ids[:i]]
            hits = len(liked[user] & set(ids))
            measured.append((hits / 10, hits / len(liked[user]), sum(pairs) / max(1, len(pairs)), group.score.mean()))
    means = pd.DataFrame(measured).mean().tolist()
    assert list(got["reranked"])[1:5] == pytest.approx(means) and got["reranked"].n_users == len(measured)
    base = movies.list_diversity(spark, sf0001).filter(F.col("user_id").isin([u for u, m in liked.items() if m])).agg(F.avg("diversity"), F.avg("mean_score"), F.count("*")).first()
    assert (got["base"].diversity, got["base"].mean_score, got["base"].n_users) == pytest.approx(tuple(base))
    # the order of scores decides the base list, so no other list scores higher
    assert got["base"].mean_score >= got["reranked"].mean_score


def test_diversity_reads_written_lists(spark, sf0001):
    compared = movies.diversity_accuracy_tradeoff(spark, sf0001)
    assert "MapInPandas" not in compared._jdf.queryExecution().executedPlan().toString()


def test_diversity_without_liked_movies(spark, tmp_path):
    spark.createDataFrame([(u, m, 3.0, 1) for u in range(6) for m in range(6) if u != m], movies.RATINGS_SCHEMA).write.parquet(f"{tmp_path}/ratings.parquet")
    spark.createDataFrame([(m, f"Film {m}", "Drama") for m in range(6)], "movie_id long, title string, genres string").write.parquet(f"{tmp_path}/movies.parquet")
    got = {tuple(r) for r in movies.diversity_accuracy_tradeoff(spark, str(tmp_path)).collect()}
    assert got == {(version, None, None, None, None, 0) for version in ("base", "reranked")}


def test_nested_samples(spark):
    # one user holds most rows
    sizes = {1: 3000, 2: 10, 3: 11, 4: 1}
    rows = spark.createDataFrame([(u, m, 3.0) for u, n in sizes.items() for m in range(n)], "user_id long, movie_id long, rating double")
    drawn = movies.nested_user_samples(rows, [10, 25, 50, 100]).collect()
    assert len(drawn) == sum(sizes.values()) == len({(r.user_id, r.movie_id) for r in drawn})
    for percent in (10, 25, 50, 100):
        held = Counter(r.user_id for r in drawn if r.percent <= percent)
        assert held == {u: -(-n * percent // 100) for u, n in sizes.items()}


def test_factorisation_learns_from_more_rows(spark, sf001):
    train, test = movies.load_split(spark, sf001)
    curve = sorted(movies.als_cost_quality_curve(spark, sf001).collect())
    assert [r.fraction for r in curve] == [0.1, 0.25, 0.5, 1.0]
    assert all(a.coverage <= b.coverage and a.n_train < b.n_train for a, b in zip(curve, curve[1:]))
    known = test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(train.select("movie_id").distinct(), "movie_id", "left_semi")
    assert curve[-1].n_train == train.count() and curve[-1].coverage == pytest.approx(known.count() / test.count())
    mean = train.agg(F.avg("rating")).first()[0]
    assert curve[-1].rmse < test.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).first()[0]
    assert all(r.fit_seconds > 0 for r in curve)


def test_linked_payroll_tables(spark, sf0001, tmp_path):
    def rows(df):
        return Counter(tuple(r) for r in df.select("agency_name", "title_description", "fiscal_year", "base_salary").collect())

    raw = spark.read.parquet(f"{sf0001}/payroll.parquet")
    # a repeated row, and one without agency, title and salary
    odd = raw.limit(1).union(raw.limit(1)).withColumns({c: F.lit(None).cast("string") for c in ("agency_name", "title_description", "base_salary")})
    raw.union(raw.limit(5)).union(odd).write.parquet(f"{tmp_path}/payroll.parquet")
    for root in (sf0001, str(tmp_path), str(tmp_path)):
        view = payroll.payroll_linked_tables(spark, root, "linked_payroll_test")
        typed = payroll.typed_payroll(spark.read.parquet(f"{root}/payroll.parquet"))
        assert rows(view) == rows(typed)
        got = view.toPandas()
        assert sorted(got.payroll_id) == list(range(1, len(got) + 1)) and got.loaded_at.nunique() == 1
        for key, name in (("agency_id", "agency_name"), ("title_id", "title_description")):
            pairs = got[[key, name]].drop_duplicates()
            assert sorted(pairs[key]) == list(range(1, len(pairs) + 1)) and pairs[name].nunique(dropna=False) == len(pairs)


def test_stars_by_grade(spark, tmp_path, data_root):
    def table(name, schema, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")

    table("businesses", "business_id string, name string", [("b1", " Blue  Door"), ("b2", "Twin"), ("b3", "Twin"), ("b4", "Chain"), ("b5", "Unseen"), ("b6", "New Place")])
    table("inspections", "camis long, dba string, inspection_date string, grade string", [
        (1, "BLUE DOOR", "01/10/2020", "B"), (1, "BLUE DOOR", "01/10/2020", "B"), (1, "BLUE DOOR", "06/01/2020", None), (1, "BLUE DOOR", "01/10/2021", "A"),
        (2, "TWIN", "01/10/2020", "A"), (3, "CHAIN", "01/10/2020", "A"), (4, "CHAIN", "01/10/2020", "A"), (6, "NEW PLACE", "01/01/1900", None),
    ])
    table("reviews", "review_id string, business_id string, stars double, review_date string", [
        ("r1", "b1", 1.0, "2020-01-09 23:59:59"), ("r2", "b1", 2.0, "2020-01-10 00:00:00"), ("r3", "b1", 4.0, "2020-12-31 10:00:00"),
        ("r3", "b1", 4.0, "2020-12-31 10:00:00"), ("r4", "b1", 5.0, "2021-01-10 09:00:00"), ("r5", "b2", 1.0, "2021-01-10 09:00:00"),
        ("r6", "b4", 1.0, "2021-01-10 09:00:00"), ("r7", "b5", 1.0, "2021-01-10 09:00:00"), ("r8", "b6", 3.0, "2021-01-10 09:00:00"),
    ])
    got = {tuple(r) for r in reviews.stars_by_grade_in_force(spark, str(tmp_path)).collect()}
    assert got == {(None, 2, 2, 2.0), ("B", 1, 2, 3.0), ("A", 1, 1, 5.0)}
    whole = f"{data_root}/sf0.1"
    found = reviews.stars_by_grade_in_force(spark, whole).toPandas()
    assert len(found) > 1
    assert_same_rows(found, duckdb_rows(whole, reference_sql()["stars_by_grade_in_force"]))
