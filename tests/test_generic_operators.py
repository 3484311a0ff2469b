"""Generic reshaping, aggregate, top-k and sampling operators on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import aggregates, reshape, sampling, stats, topk


def test_unpivot_groups_pairs_columns(spark):
    df = spark.createDataFrame([(1, "W", 5, "L", 7)], "id int, dec_1 string, opp_1 int, dec_2 string, opp_2 int")
    got = [tuple(r) for r in reshape.unpivot_groups(df, ["id"], r"^(\w+?)_(\d+)$").orderBy("i").collect()]
    assert got == [(1, 1, "W", 5), (1, 2, "L", 7)]


def test_crosstab_zero_fills_and_totals(spark):
    df = spark.createDataFrame([("x", "A"), ("x", "A"), ("y", "B")], "r string, c string")
    got = {r.r: (r.A, r.B, r.C, r.total) for r in reshape.crosstab(df, "r", "c", ["A", "B", "C"]).collect()}
    assert got == {"x": (2, 0, 0, 2), "y": (0, 1, 0, 1)}


def test_top_n_with_ties_keeps_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([9, 8, 8, 8, 3])], "id int, v int")
    assert topk.top_n_with_ties(df, "v", 2).count() == 4


def test_every_nth(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "t int")
    assert [r.t for r in topk.every_nth(df, "t", 5).orderBy("t").collect()] == [0, 5]


def test_latest_non_null_and_string_agg(spark):
    df = spark.createDataFrame([(1, "B", 1), (1, None, 3), (1, "A", 2), (2, None, 1)], "k int, g string, d int")
    got = {r.k: (r.g, r.d) for r in aggregates.latest_non_null(df, "k", "g", "d").collect()}
    assert got == {1: ("A", 2), 2: (None, None)}
    assert aggregates.string_agg(df, "k", "g").filter("k = 1").first().g == "A, B"


def test_balance_and_samples_are_exact_and_stable(spark):
    df = spark.createDataFrame([(i, "a" if i % 4 else "b") for i in range(200)], "id int, c string")
    bal = sampling.balance_classes(df, "c", "id", 3)
    counts = {r.c: r["count"] for r in bal.groupBy("c").count().collect()}
    assert counts == {"a": 50, "b": 50}
    s1 = {r.id for r in sampling.sample_n(df, 17, "id", 9).collect()}
    s2 = {r.id for r in sampling.sample_n(df.repartition(7), 17, "id", 9).collect()}
    assert len(s1) == 17 and s1 == s2


def test_normal_draw_moments(spark):
    df = spark.range(20000)
    m = df.select(sampling.normal_draw(1, "id", 10.0, 2.0).alias("x")).agg(F.avg("x"), F.stddev("x")).first()
    assert m[0] == pytest.approx(10.0, abs=0.1)
    assert m[1] == pytest.approx(2.0, abs=0.1)


def test_stratified_split_keeps_proportions(spark):
    df = spark.createDataFrame([(i, "a" if i % 5 else "b") for i in range(500)], "id int, c string")
    out = sampling.stratified_split(df, "c", "id", 0.2, 4)
    got = {(r.c, r.split): r["count"] for r in out.groupBy("c", "split").count().collect()}
    assert got == {("a", "test"): 80, ("a", "train"): 320, ("b", "test"): 20, ("b", "train"): 80}


def test_bucketed_qq_positions_equal_plain(spark):
    rows = [(i, "F" if i % 3 else "M", float((i * 37) % 101)) for i in range(300)]
    df = spark.createDataFrame(rows, "seqn long, g string, x double")
    plain = sorted(tuple(r) for r in stats.qq_points(df, "x", ["g"], "seqn").collect())
    bucketed = sorted(tuple(r) for r in stats.qq_points(df, "x", ["g"], "seqn", bucket_width=7.0).collect())
    assert plain == bucketed


def test_spearman_and_shape_summary(spark):
    xs = [1, 2, 2, 3, 5, 8, 8, 8, 9, 12]
    ys = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, y double")

    def avg_rank(v):
        order = sorted(v)
        return [np.mean([i + 1 for i, o in enumerate(order) if o == a]) for a in v]

    want = np.corrcoef(avg_rank(xs), avg_rank(ys))[0, 1]
    assert stats.spearman(df, "x", "y").first().rho == pytest.approx(want)
    assert stats.spearman(df, "x", "y", bucket_width=3.0).first().rho == pytest.approx(want)


def test_trimmed_mean_cuts_by_rank(spark):
    # twenty rows: two go on each side, of the three ones only two
    groups = {"a": [1, 1, 1, 2, 3, 5, 5, 5, 6, 7, 8, 9, 10, 11, 12, 13, 20, 21, 500, 900], "b": [4, 4, 4], None: [-3, 2, 2.5, 7], "c": [8]}
    df = spark.createDataFrame([(g, float(x)) for g, xs in groups.items() for x in xs] + [("a", None)], "g string, x double")
    for r in aggregates.shape_summary(df, "x", "g").collect():
        xs = np.array(sorted(groups[r.g]), float)
        cut = len(xs) // 10
        assert (r.n, r.mean, r.median) == (len(xs), pytest.approx(xs.mean()), np.median(xs))
        assert r.trimmed_mean == pytest.approx(xs[cut : len(xs) - cut].mean())
        assert r.mad == pytest.approx(1.4826 * np.median(np.abs(xs - np.median(xs))))
        if xs.min() == xs.max():
            assert r.skew is None and r.kurtosis is None
        else:
            z = (xs - xs.mean()) / xs.std(ddof=1)
            assert (r.skew, r.kurtosis) == pytest.approx(((z**3).mean(), (z**4).mean() - 3))
        assert (r.se is None) if len(xs) == 1 else r.se == pytest.approx(xs.std(ddof=1) / np.sqrt(len(xs)))
    assert aggregates.shape_summary(df, "x").first().n == 28


def test_rank_correlation_within_groups(spark):
    rows = [(1, 1.0, 2.0, 5.0), (1, 2.0, 2.0, 5.0), (1, 3.0, 9.0, 5.0), (2, 1.0, 3.0, 1.0), (2, 2.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "k int, x double, y double, z double")
    got = {r.k: (r.n, r.xy, r.xz) for r in stats.spearman_within(df, "k", "x", {"xy": "y", "xz": "z"}).collect()}
    assert got == {1: (3, pytest.approx(np.corrcoef([1, 2, 3], [1.5, 1.5, 3])[0, 1]), None), 2: (2, pytest.approx(-1), pytest.approx(1))}


def test_small_aggregates_and_calendar(spark):
    import datetime as dt

    from kestrel.functions.dates import calendar_features
    from kestrel.operators.windows import ytd_average

    df = spark.createDataFrame([(1, dt.date(2023, 12, 31), 2.0), (1, dt.date(2024, 1, 2), 4.0), (1, dt.date(2024, 3, 1), 6.0),
                                (2, dt.date(2022, 5, 5), 1.0)], "k int, d date, v double")
    ytd = {r.k: (r.year, r.n, r.ytd_mean) for r in ytd_average(df, "k", "d", "v").collect()}
    assert ytd == {1: (2024, 2, 5.0), 2: (2022, 1, 1.0)}
    g = aggregates.global_agg(df, "v").first()
    assert (g.n, g.sum, g.min, g.max) == (4, 13.0, 1.0, 6.0)
    assert aggregates.count_distinct(df, ["k", "d"]).first().n_k == 2
    feats = df.select(*[c.alias(n) for n, c in calendar_features("d").items()]).filter("k = 1").orderBy("d").first()
    assert (feats.day_offset, feats.day_of_week, feats.weekend) == (364, 1, True)
    lists = spark.createDataFrame([(["a", "b"],), (["a"],)], "tags array<string>")
    assert {r.value: r.n for r in aggregates.explode_counts(lists, "tags").collect()} == {"a": 2, "b": 1}
