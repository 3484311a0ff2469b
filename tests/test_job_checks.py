"""Jobs checked against direct computations on the sf0.01 tables with pandas
and NumPy (for results that need distribution functions or sequential rules
that SQL cannot state)."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from kestrel.functions import distributions as D
from kestrel.plans import payroll, reviews, survey, tickets


def _table(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def test_multiple_regression_matches_least_squares(spark, sf001):
    d = _table(sf001, "diet_survey").dropna(subset=["total_kcal", "special_diet"])
    levels = sorted(d["special_diet"].unique())
    x = np.column_stack([np.ones(len(d)), d["age"], (d["gender"] == "Male").astype(float)]
                        + [(d["special_diet"] == lv).astype(float) for lv in levels[1:]])
    y = d["total_kcal"].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    n, p = x.shape
    s2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * s2)
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    got = {r.term: r for r in survey.kcal_multiple_regression(spark, sf001).collect()}
    names = ["intercept", "age", "Male"] + levels[1:]
    for i, name in enumerate(names):
        assert got[name].estimate == pytest.approx(beta[i], rel=1e-6)
        assert got[name].std_error == pytest.approx(se[i], rel=1e-6)
        assert got[name].p_value == pytest.approx(D.t_sf_two_sided(beta[i] / se[i], n - p), rel=1e-6, abs=1e-12)
        assert got[name].r2 == pytest.approx(r2, rel=1e-9)


def test_qq_points_and_normal_tail(spark, sf001):
    d = _table(sf001, "diet_survey").dropna(subset=["total_kcal"])
    got = survey.kcal_qq_points(spark, sf001).toPandas()
    for g, grp in d.groupby("gender"):
        grp = grp.sort_values(["total_kcal", "seqn"]).reset_index(drop=True)
        n = len(grp)
        a = 3 / 8 if n <= 10 else 0.5
        want = [NormalDist().inv_cdf((i - a) / (n + 1 - 2 * a)) for i in range(1, n + 1)]
        mine = got[got.gender == g].sort_values("i")
        assert mine["seqn"].tolist() == grp["seqn"].tolist()
        assert np.allclose(mine["theoretical"], want)
    tail = {r.gender: r for r in survey.kcal_normal_tail(spark, sf001).collect()}
    for g, grp in d.groupby("gender"):
        m, s = grp.total_kcal.mean(), grp.total_kcal.std(ddof=1)
        assert tail[g].observed_share == pytest.approx((grp.total_kcal > 3000).mean())
        assert tail[g].normal_share == pytest.approx(1 - NormalDist(m, s).cdf(3000))


def test_welch_t_test_by_hand(spark, sf001):
    d = _table(sf001, "diet_survey").dropna(subset=["total_kcal"])
    w = d[d.day_of_week.isin([1, 7])].total_kcal
    k = d[~d.day_of_week.isin([1, 7])].total_kcal
    v1, v2 = w.var(ddof=1) / len(w), k.var(ddof=1) / len(k)
    t = (w.mean() - k.mean()) / math.sqrt(v1 + v2)
    df = (v1 + v2) ** 2 / (v1**2 / (len(w) - 1) + v2**2 / (len(k) - 1))
    r = survey.kcal_welch_t_test(spark, sf001).first()
    assert (r.n_weekend, r.n_weekday) == (len(w), len(k))
    assert r.t == pytest.approx(t) and r.df == pytest.approx(df)
    assert r.p_value == pytest.approx(D.t_sf_two_sided(t, df))
    half = D.t_quantile(0.975, df) * math.sqrt(v1 + v2)
    assert r.ci_low == pytest.approx(w.mean() - k.mean() - half)


def test_sampling_distribution_laws(spark, sf001):
    d = _table(sf001, "diet_survey").dropna(subset=["total_kcal"]).total_kcal
    means = survey.kcal_sampling_distribution(spark, sf001).toPandas().sample_mean
    n_pop = len(d)
    assert len(means) == 2000
    assert abs(means.mean() - d.mean()) <= 3 * d.std(ddof=0) / math.sqrt(50 * 2000)
    fpc = math.sqrt((n_pop - 50) / (n_pop - 1))
    expected_sd = d.std(ddof=0) / math.sqrt(50) * fpc
    assert abs(means.std(ddof=1) - expected_sd) <= 0.1 * expected_sd


def test_synthetic_payroll_tolerances(spark, sf001):
    typed = payroll.typed_payroll(spark.read.parquet(f"{sf001}/payroll.parquet")).toPandas()
    out = payroll.salary_synthetic_empirical(spark, sf001, n=20000).toPandas()
    assert out.row_id.is_unique and len(out) == 20000
    for c in ["agency_name", "pay_basis", "leave_status"]:
        observed = typed[c].dropna().value_counts(normalize=True)
        drawn = out[c].value_counts(normalize=True)
        for value, p in observed.items():
            tol = 0.01 + 3 * math.sqrt(p * (1 - p) / len(out))
            assert abs(drawn.get(value, 0.0) - p) <= tol, (c, value)
    lo, hi = typed.base_salary.min(), typed.base_salary.max()
    assert out.base_salary.between(lo, hi).all()
    assert abs(out.base_salary.mean() - (lo + hi) / 2) <= 0.01 * (lo + hi) / 2


def _records(root):
    e = _table(root, "ticket_log").drop_duplicates()
    def first(state):
        return e[e.state == state].groupby("ticket_id").event_ts.min()

    return pd.DataFrame({"arrived": first("arrived"), "started": first("started")}).join(
        e[e.state == "arrived"].sort_values("event_ts").groupby("ticket_id")["level"].first().rename("a_level"), how="left"
    ).join(e[e.state == "started"].sort_values("event_ts").groupby("ticket_id")["level"].first().rename("s_level"), how="left")


def test_queue_profile_by_brute_force(spark, sf001):
    r = _records(sf001)
    r["level"] = r.s_level.fillna(r.a_level)
    r = r[r.arrived.notna()]
    end = pd.Timestamp("2024-04-01")
    r["wait_end"] = r.started.fillna(end)
    got = {row.level: row for row in tickets.queue_length_profile(spark, sf001).collect()}
    samples = pd.date_range("2024-01-01", periods=2184, freq="60min")
    for lv in [1, 2, None]:
        sub = r if lv is None else r[r.level == lv]
        a, w = np.sort(sub.arrived.values), np.sort(sub.wait_end.values)
        instants = np.unique(np.concatenate([a, w]))
        q = np.searchsorted(a, instants, side="right") - np.searchsorted(w, instants, side="right")
        s = np.searchsorted(a, samples.values, side="right") - np.searchsorted(w, samples.values, side="right")
        assert got[lv].peak == q.max()
        assert got[lv].sampled_max == s.max() and got[lv].sampled_mean == pytest.approx(s.mean())


def test_batches_by_brute_force(spark, sf001):
    r = _records(sf001)
    r["level"] = r.s_level.fillna(r.a_level)
    r = r[r.arrived.notna()].reset_index().sort_values(["level", "arrived", "ticket_id"])
    want = []
    for lv, grp in r.groupby("level"):
        first, count, n = None, 0, 0
        for t in grp.arrived:
            if first is not None and count < 15 and (t - first) <= pd.Timedelta(minutes=45):
                count += 1
                want[-1] = (lv, n, count, first)
            else:
                n += 1
                first, count = t, 1
                want.append((lv, n, 1, t))
    got = [(r.level, r.batch, r.size, pd.Timestamp(r.first_arrival)) for r in
           tickets.ticket_batches_size_or_wait(spark, sf001).orderBy("level", "batch").collect()]
    assert got == want


def test_density_grid_by_brute_force(spark, sf001):
    b = _table(sf001, "businesses")
    got = reviews.business_density_grid(spark, sf001).toPandas()
    h, n = 0.05, len(b)
    sample = got.sample(200, random_state=1) if len(got) > 200 else got
    for _, g in sample.iterrows():
        dx, dy = g.lon - b.longitude.values, g.lat - b.latitude.values
        near = (np.abs(dx) <= 0.2 + 1e-9) & (np.abs(dy) <= 0.2 + 1e-9)
        want = np.exp(-(dx[near] ** 2 + dy[near] ** 2) / (2 * h * h)).sum() / (2 * math.pi * h * h * n)
        assert g.density == pytest.approx(want, rel=1e-6)


def test_survey_regression_matches_sandwich(spark, sf001):
    d = _table(sf001, "diet_survey")
    d = d[d.total_kcal.notna() & (d.weight_day1 > 0) & d.special_diet.notna()].reset_index(drop=True)
    levels = sorted(d.special_diet.unique())
    x = np.column_stack([np.ones(len(d)), d.age, (d.gender == "Male").astype(float)]
                        + [(d.special_diet == lv).astype(float) for lv in levels[1:]])
    y, w = d.total_kcal.to_numpy(), d.weight_day1.to_numpy()
    xtwx = x.T @ (x * w[:, None])
    beta = np.linalg.solve(xtwx, x.T @ (w * y))
    scores = x * (w * (y - x @ beta))[:, None]
    meat = np.zeros((x.shape[1], x.shape[1]))
    totals = pd.DataFrame(scores).groupby([d.sdmvstra, d.sdmvpsu]).sum()
    for _, grp in totals.groupby(level=0):
        nh = len(grp)
        if nh > 1:
            dev = grp.to_numpy() - grp.to_numpy().mean(axis=0)
            meat += nh / (nh - 1) * dev.T @ dev
    inv = np.linalg.inv(xtwx)
    se = np.sqrt(np.diag(inv @ meat @ inv))
    got = {r.term: r for r in survey.kcal_survey_regression(spark, sf001).collect()}
    for i, name in enumerate(["intercept", "age", "Male"] + levels[1:]):
        assert got[name].estimate == pytest.approx(beta[i], rel=1e-6)
        assert got[name].std_error == pytest.approx(se[i], rel=1e-6)


def _latest_inspections(root):
    d = _table(root, "inspections").drop_duplicates()
    d = d[d.inspection_date != "01/01/1900"].copy()
    d["visit"] = pd.to_datetime(d.inspection_date, format="%m/%d/%Y")
    return d


def test_chi_square_and_rank_sum_by_hand(spark, sf001):
    from kestrel.plans import inspections

    d = _latest_inspections(sf001)
    graded = d[d.grade.isin(["A", "B", "C"])].sort_values(["camis", "visit", "grade"])
    latest = graded.groupby("camis").tail(1)
    boros = ["Bronx", "Brooklyn", "Manhattan", "Queens", "Staten Island"]
    tab = pd.crosstab(latest[latest.boro.isin(boros)].boro, latest[latest.boro.isin(boros)].grade).reindex(
        index=boros, columns=["A", "B", "C"], fill_value=0).to_numpy(dtype=float)
    exp = tab.sum(1, keepdims=True) * tab.sum(0, keepdims=True) / tab.sum()
    stat = float(np.where(exp > 0, (tab - exp) ** 2 / np.where(exp > 0, exp, 1), 0).sum())
    dof = ((tab.sum(1) > 0).sum() - 1) * ((tab.sum(0) > 0).sum() - 1)
    r = inspections.grade_boro_chi_square(spark, sf001).first()
    assert (r.n, r.df) == (int(tab.sum()), dof)
    assert r.statistic == pytest.approx(stat) and r.p_value == pytest.approx(D.chi2_sf(stat, dof))

    last = d.groupby("camis").visit.transform("max")
    on_latest = d[d.visit == last].groupby("camis").agg(score=("score", "max"), boro=("boro", "max")).dropna(subset=["score"])
    both = on_latest[on_latest.boro.isin(["Manhattan", "Brooklyn"])]
    ranks = both.score.rank(method="average")
    n1, n2 = int((both.boro == "Manhattan").sum()), int((both.boro == "Brooklyn").sum())
    w = ranks[both.boro == "Manhattan"].sum() - n1 * (n1 + 1) / 2
    t = both.score.value_counts().to_numpy(dtype=float)
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - (t**3 - t).sum() / (n * (n - 1))))
    z = (w - n1 * n2 / 2 - math.copysign(0.5, w - n1 * n2 / 2)) / sigma
    r = inspections.score_rank_sum_test(spark, sf001).first()
    assert (r.n1, r.n2) == (n1, n2) and r.w == pytest.approx(w) and r.z == pytest.approx(z)
