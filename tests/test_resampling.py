"""Resamples have their exact size, and intervals agree with normal theory."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import resampling, stats
from kestrel.plans import reviews, survey


def test_resamples_have_the_size_of_their_group(spark, monkeypatch):
    monkeypatch.setattr(resampling, "ROWS_IN_PART", 40)
    rows = spark.range(500).select(
        F.when(F.col("id") < 130, "a").otherwise("b").alias("group"), F.col("id").alias("key"), F.col("id").cast("double").alias("y"), (F.col("id") % 3 == 0).alias("flag")
    )
    got = resampling.resampled_sums(rows, 120, 5).collect()
    assert sorted((r.group, r.replicate) for r in got) == [(g, k) for g in "ab" for k in range(120)]
    assert all(r.n_in + r.n_out == {"a": 130, "b": 370}[r.group] for r in got)
    means = [(r.sum_in + r.sum_out) / 370 for r in got if r.group == "b"]
    spread = np.arange(130, 500).std() / np.sqrt(370)
    assert np.mean(means) == pytest.approx(314.5, abs=4 * spread / np.sqrt(120))
    assert np.std(means) == pytest.approx(spread, rel=0.3)
    assert sorted(resampling.resampled_sums(rows.repartition(7), 120, 5).collect()) == sorted(got)


def test_draws_without_replacement(spark, monkeypatch):
    monkeypatch.setattr(resampling, "ROWS_IN_PART", 40)
    rows = spark.range(300).selectExpr("'' as group", "id as key", "cast(1 << int(id % 30) as double) as y", "id < 120 as flag")
    got = resampling.resampled_sums(rows, 70, 3, take=F.count_if("flag")).collect()
    assert len(got) == 70 and all(r.n_in + r.n_out == 120 for r in got) and len({r.sum_in for r in got}) > 60
    everything = resampling.resampled_sums(rows, 5, 3, take=F.max(F.lit(1000))).collect()
    assert {(r.n_in, r.n_out, r.sum_in + r.sum_out) for r in everything} == {(120, 180, 10.0 * (2**30 - 1))}


def test_permutations_do_not_multiply_rows(spark):
    df = spark.range(1000).selectExpr("id", "cast(id % 17 as double) as y", "id % 3 = 0 as g")
    plan = stats.permutation_test(df, "y", F.col("g"), "id", reps=1000)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_samples_do_not_multiply_rows(spark):
    df = spark.range(1000).selectExpr("id", "cast(id as double) as y")
    found = stats.sampling_distribution(df, "y", "id", size=1000, reps=60)
    assert {(r.sample_mean) for r in found.collect()} == {499.5}
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()


def test_mean_intervals(spark):
    ys = np.random.default_rng(1).normal(2000, 500, 400)
    df = spark.createDataFrame([(k, None if k % 2 else "g", float(y)) for k, y in enumerate(ys)] + [(999, "g", None)], "id long, grp string, y double")
    for r in resampling.bootstrap_mean_ci(df, "y", "id", ["grp"], reps=400).collect():
        own = ys[::2] if r.grp else ys[1::2]
        half = 1.96 * own.std(ddof=1) / np.sqrt(200)
        assert (r.n, r.mean) == (200, pytest.approx(own.mean()))
        assert abs(r.ci_low - own.mean() + half) < half / 2 and abs(r.ci_high - own.mean() - half) < half / 2


def test_difference_drawn_again_when_a_side_is_missing(spark):
    df = spark.createDataFrame([(1, 5.0, True), (2, 1.0, False), (3, 2.0, False)], "id long, y double, g boolean")
    r = resampling.bootstrap_diff_ci(df, "y", F.col("g"), "id", reps=200).first()
    assert (r.n_in, r.n_out, r.diff) == (1, 2, 3.5) and 3 <= r.ci_low <= r.ci_high <= 4
    r = resampling.bootstrap_diff_ci(df.filter("g"), "y", F.col("g"), "id").first()
    assert (r.n_in, r.n_out, r.diff, r.ci_low, r.ci_high) == (1, 0, None, None, None)


def test_diet_jobs_keep_their_tolerance(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/diet_survey.parquet").filter("special_diet in ('Yes', 'No')").toPandas()
    kcal = rows[rows.total_kcal.notna()]
    yes, no = (kcal[kcal.special_diet == s].total_kcal for s in ("Yes", "No"))
    se = np.sqrt(yes.var() / len(yes) + no.var() / len(no))
    r = survey.kcal_diet_difference_ci(spark, sf001).first()
    assert (r.n_yes, r.n_no, r.diff) == (len(yes), len(no), pytest.approx(yes.mean() - no.mean()))
    assert abs(r.ci_low - r.diff + 1.96 * se) < 0.98 * se and abs(r.ci_high - r.diff - 1.96 * se) < 0.98 * se

    samples = survey.diet_interval_coverage(spark, sf001).collect()
    p = (rows.special_diet == "Yes").mean()
    assert sorted(s["sample"] for s in samples) == list(range(1, 51))
    draw = np.random.default_rng(2)
    for s in samples:
        low, high = np.percentile(draw.binomial(60, s.sample_p, 20_000) / 60, [2.5, 97.5])
        assert s.n == 60 and s.p == pytest.approx(p) and s.covers == (s.ci_low < p < s.ci_high)
        assert abs(s.ci_low - low) <= 2 / 60 and abs(s.ci_high - high) <= 2 / 60
    assert np.mean([s.sample_p for s in samples]) == pytest.approx(p, abs=4 * np.sqrt(p * (1 - p) / 3000))


def test_elimination_equals_refitting(spark, sf001):
    traits = reviews._sentiment(spark, sf001).toPandas()
    traits["review_year"] = traits.review_date.str[:4].astype(int)
    names = ["useful", "funny", "cool", "review_year", "n_words", "n_pos", "n_neg"]
    got = {r.term: r for r in reviews.review_stars_backward_elimination(spark, sf001).collect()}
    assert set(got) == {"intercept", *names}
    active, dropped = list(names), 0
    while True:
        x = np.column_stack([np.ones(len(traits)), *(traits[n] - traits[n].mean() for n in active)])
        beta, sse, *_ = np.linalg.lstsq(x, traits.stars, rcond=None)
        error = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sse[0] / (len(x) - x.shape[1]))
        t = dict(zip(active, beta[1:] / error[1:]))
        weakest = min(active, key=lambda n: abs(t[n]))
        if got[weakest].dropped_in is None:
            break
        dropped += 1
        assert (got[weakest].dropped_in, got[weakest].t) == (dropped, pytest.approx(t[weakest])) and got[weakest].p_value > 0.05
        active.remove(weakest)
    for name, b, e in zip(active, beta[1:], error[1:]):
        assert (got[name].estimate, got[name].std_error, got[name].dropped_in) == (pytest.approx(b), pytest.approx(e), None)
        assert got[name].p_value <= 0.05
    offset = sum(b * traits[n].mean() for n, b in zip(active, beta[1:]))
    assert got["intercept"].estimate == pytest.approx(beta[0] - offset)


def test_residuals_add_up(spark):
    df = spark.createDataFrame([(float(k), 3.0 + 2 * k + (-1) ** k) for k in range(10)], "x double, y double")
    out = stats.regression_residuals(df, "y", {"intercept": 3.0, "x": 2.0}, {"intercept": F.lit(1.0), "x": F.col("x")})
    assert {(abs(r.residual), r.sse) for r in out.collect()} == {(1.0, 10.0)}


def test_trend_equals_weighted_parabolas(spark, sf001):
    told = reviews._sentiment(spark, sf001).toPandas()
    x = (told.review_date.str[:10].astype("datetime64[s]") - np.datetime64("1970-01-01")).dt.days.to_numpy()
    got = reviews.review_sentiment_trend(spark, sf001).collect()
    assert sum(r.n_reviews for r in got) == len(told)
    months = sorted(r.month for r in got)
    assert len(months) == (months[-1].year - months[0].year) * 12 + months[-1].month - months[0].month + 1
    for r in got[::7]:
        g = (r.month - type(r.month)(1970, 1, 1)).days
        d = np.abs(x - g)
        h = np.sort(d)[int(0.75 * len(x)) - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0)
        fit = np.polyfit((x - g) / h, told.polarity, 2, w=np.sqrt(w))
        assert r.trend == pytest.approx(fit[2], rel=1e-6)


def test_trend_needs_three_places(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 2.0), (5.0, 4.0)], "x double, y double")
    grid = spark.createDataFrame([(0.0,), (2.0,)], "g double")
    assert {r.trend for r in stats.smooth_trend(df, "x", "y", grid, span=1).collect()} == {None}
