"""Operators checked on small rows built here, against brute-force answers.
All rows below are made up for the tests."""

import datetime as dt
import itertools
import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.functions import distributions as D
from kestrel.functions.text import clean_money, word_tokens
from kestrel.operators import eventlog, recommend, stats
from kestrel.operators.windows import streak_lengths


def test_streaks_of_hits_and_misses(spark):
    # H M M H H -> 1, 0, 2 ; a key ending in a miss gets a final empty streak
    rows = [(1, i, h) for i, h in enumerate([1, 0, 0, 1, 1])] + [(2, i, h) for i, h in enumerate([0, 1, 0])]
    df = spark.createDataFrame(rows, "k int, t int, h int")
    out = streak_lengths(df, "k", ["t"], F.col("h") == 1).orderBy("k", "streak").collect()
    got = {(r.k, r.streak): r.length for r in out}
    assert got == {(1, 1): 1, (1, 2): 0, (1, 3): 2, (2, 1): 0, (2, 2): 1, (2, 3): 0}


def test_clean_money_variants(spark):
    df = spark.createDataFrame([("$85,000.00",), (" 85,000.00 ",), ("85000",), ("",), (None,), ("abc",)], "m string")
    got = [r[0] for r in df.select(clean_money("m")).collect()]
    assert got == [85000.0, 85000.0, 85000.0, None, None, None]


def test_word_tokens_keep_inner_apostrophes(spark):
    df = spark.createDataFrame([("Don't STOP, café's   best!",)], "t string")
    assert df.select(word_tokens("t")).first()[0] == ["don't", "stop", "café's", "best"]


def test_unseen_top_n_works_out_its_inputs_once(spark):
    rows = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            rows.add(len(frame))
            yield frame

    # a user without an id, one that comes twice, and one that has seen nothing
    users = spark.createDataFrame([(1, 0.0), (2, 1.0), (2, 1.0), (None, 0.0)], "user_id long, offset double")
    items = spark.createDataFrame([(10, 3.0), (11, 2.0), (12, 1.0)], "movie_id long, item_score double")
    seen = spark.createDataFrame([(1, 10)], "user_id long, movie_id long")
    inputs = [df.mapInPandas(counted, df.schema) for df in (users, items)]
    got = recommend.unseen_top_n(inputs[0], seen, inputs[1], 1).collect()
    assert sorted((r.user_id or 0, r.movie_id) for r in got) == [(0, 10), (1, 11), (2, 10), (2, 10)]
    assert rows.value == 7


def test_unseen_top_n_matches_brute_force(spark):
    rnd = random.Random(3)
    users = [(u, rnd.uniform(2, 4)) for u in range(1, 30)]
    items = [(i, round(rnd.uniform(-2, 2), 1)) for i in range(1, 60)]  # rounded: many ties
    seen = [(u, i) for u in range(1, 30) for i in range(1, 60) if rnd.random() < 0.3]
    out = recommend.unseen_top_n(
        spark.createDataFrame(users, "user_id long, offset double"),
        spark.createDataFrame(seen, "user_id long, movie_id long"),
        spark.createDataFrame(items, "movie_id long, item_score double"),
        5, 0.5, 5.0,
    ).collect()
    got = {}
    for r in out:
        got.setdefault(r.user_id, []).append((r.rank, r.movie_id))
    seen_set = set(seen)
    for u, off in users:
        cands = [(round(min(max(off + s, 0.5), 5.0), 9), i) for i, s in items if (u, i) not in seen_set]
        best = sorted(cands, key=lambda x: (-x[0], x[1]))[:5]
        assert [i for _, i in sorted(got.get(u, []))] == [i for _, i in best]


def test_unseen_top_n_does_not_score_every_item_for_every_user(spark):
    """Clipped scores tie from one in five items to nearly all of them."""
    n_items = 300_000
    items = spark.range(n_items).select(F.col("id").alias("movie_id"), (F.pmod(F.col("id") * 7919, F.lit(n_items)) / n_items).alias("item_score"))
    users = spark.range(4000).select(F.col("id").alias("user_id"), (4.2 + F.col("id") / 5000).alias("offset"))
    seen = users.select("user_id", F.explode(F.sequence(F.lit(0), F.lit(n_items - 1), F.lit(50_000))).alias("movie_id"))
    seconds = []
    for some in (users.filter("user_id < 40"), users):
        started = time.perf_counter()
        got = recommend.unseen_top_n(some, seen, items, 3, 0.5, 5.0).orderBy("user_id", "rank").toPandas()
        seconds.append(time.perf_counter() - started)
    assert seconds[1] < 4 * seconds[0]
    score = np.arange(n_items) * 7919 % n_items / n_items
    for user in (0, 1999, 3999):
        tied = [i for i in np.flatnonzero(np.round(np.minimum(4.2 + user / 5000 + score, 5.0), 9) == 5.0).tolist() if i % 50_000]
        assert got[got.user_id == user].movie_id.tolist() == tied[:3]


def test_blend_of_odd_pairs(spark):
    # a repeated pair, missing ids, and pairs without a vector, a profile or a direction
    preds = spark.createDataFrame(
        [(1, 10, 5.0), (1, 10, 5.0), (1, 11, 0.5), (1, 12, 5.0), (2, 10, 5.0), (3, 10, 5.0), (None, 10, 5.0), (1, None, 5.0), (1, 13, None)],
        "user_id long, movie_id long, prediction double",
    )
    profiles = spark.createDataFrame([(1, [1.0, 0.0]), (3, [0.0, 0.0])], "user_id long, profile array<double>")
    vectors = spark.createDataFrame([(10, [3.0, 4.0]), (12, [-1.0, 0.0]), (13, [2.0, 0.0])], "movie_id long, vector array<double>")
    blended = recommend.hybrid_rerank(preds, profiles, vectors)
    got = {(r.user_id, r.movie_id): (r.pred_scaled, r.genome_cosine, r.hybrid and round(r.hybrid, 12)) for r in blended.collect()}
    assert got == {
        (1, 10): (1.0, 0.6, 0.88), (1, 11): (0.0, None, 0.0), (1, 12): (1.0, 0.0, 0.7), (2, 10): (1.0, None, 1.0), (3, 10): (1.0, None, 1.0),
        (None, 10): (1.0, None, 1.0), (1, None): (1.0, None, 1.0), (1, 13): (None, 1.0, None),
    }
    assert blended.count() == 9


def test_blend_sends_no_profile_to_items(spark):
    """Pairs meet the item vectors first, since many items have none."""
    preds = spark.createDataFrame([(1, 10, 5.0)], "user_id long, movie_id long, prediction double")
    profiles = spark.createDataFrame([(1, [1.0, 0.0])], "user_id long, profile array<double>")
    vectors = spark.createDataFrame([(10, [3.0, 4.0])], "movie_id long, vector array<double>")
    plan = recommend.hybrid_rerank(preds, profiles, vectors)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert ["user_id" in line for line in joins] == [True, False]


def test_rank_sum_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [("a", rnd.randint(0, 20)) for _ in range(40)] + [("b", rnd.randint(3, 25)) for _ in range(35)] + [("c", 1)]
    df = spark.createDataFrame(rows, "g string, v long")
    r = stats.rank_sum_test(df, "v", "g", "a", "b").first()
    vals = sorted(v for g, v in rows if g in "ab")
    ranks = {}
    for v in set(vals):
        pos = [i + 1 for i, x in enumerate(vals) if x == v]
        ranks[v] = sum(pos) / len(pos)
    n1, n2 = 40, 35
    w = sum(ranks[v] for g, v in rows if g == "a") - n1 * (n1 + 1) / 2
    ties = sum(c**3 - c for c in (vals.count(v) for v in set(vals)))
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1))))
    d = w - n1 * n2 / 2
    z = (d - math.copysign(0.5, d)) / sigma
    assert r.w == pytest.approx(w)
    assert r.z == pytest.approx(z)
    assert r.p_value == pytest.approx(2 * min(D.normal_cdf(z), 1 - D.normal_cdf(z)))


def test_distribution_tails_against_tables():
    # two-sided t critical values and chi-square upper tails from standard tables
    assert D.t_sf_two_sided(2.228, 10) == pytest.approx(0.05, abs=2e-4)
    assert D.t_sf_two_sided(1.96, 1e7) == pytest.approx(0.05, abs=1e-4)
    assert D.chi2_sf(3.841, 1) == pytest.approx(0.05, abs=2e-4)
    assert D.chi2_sf(15.507, 8) == pytest.approx(0.05, abs=2e-4)
    assert D.t_quantile(0.975, 10) == pytest.approx(2.228, abs=1e-3)


def test_chi_square_by_hand(spark):
    rows = [("x", "A")] * 10 + [("x", "B")] * 20 + [("y", "A")] * 30 + [("y", "B")] * 5
    df = spark.createDataFrame(rows, "a string, b string")
    r = stats.chi_square_test(df, "a", "b", ["x", "y", "z"], ["A", "B"]).first()
    obs = np.array([[10, 20], [30, 5]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    assert r.statistic == pytest.approx(((obs - exp) ** 2 / exp).sum())
    assert r.df == 1


def test_survey_mean_matches_numpy(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        h = rnd.randint(1, 4)
        rows.append((i, rnd.uniform(1000, 3000), rnd.choice(["Yes", "No", None]), rnd.uniform(1, 5), h, rnd.randint(1, 2)))
    df = spark.createDataFrame(rows, "id long, y double, d string, w double, h long, psu long")
    got = {r.d: (r.mean, r.se) for r in stats.survey_mean(df, "y", "d", "w", "h", "psu").collect()}
    for dom in ["Yes", "No", None]:
        idx = [r for r in rows if r[2] == dom]
        sw = sum(r[3] for r in idx)
        m = sum(r[3] * r[1] for r in idx) / sw
        totals = {}
        for r in rows:
            z = r[3] * (r[1] - m) / sw if r[2] == dom else 0.0
            totals[(r[4], r[5])] = totals.get((r[4], r[5]), 0.0) + z
        var = 0.0
        for h in {k[0] for k in totals}:
            t = [v for k, v in totals.items() if k[0] == h]
            if len(t) > 1:
                var += len(t) / (len(t) - 1) * sum((x - sum(t) / len(t)) ** 2 for x in t)
        assert got[dom][0] == pytest.approx(m)
        assert got[dom][1] == pytest.approx(math.sqrt(var))


def _brute_batches(times, size, wait):
    out, first, count = [], None, 0
    for t in times:
        if first is not None and count < size and (t - first) <= dt.timedelta(minutes=wait):
            count += 1
            out[-1] = (first, count)
        else:
            first, count = t, 1
            out.append((t, 1))
    return out


def test_batches_match_sequential_rule(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    times = sorted(t0 + dt.timedelta(minutes=rnd.choice([0, 1, 2, 3, 50, 0, 1])) * 1 for _ in range(1))
    times, t = [], t0
    for _ in range(120):
        t = t + dt.timedelta(minutes=rnd.choice([0, 0, 1, 2, 5, 30, 60, 600]))
        times.append(t)
    rows = [(1, x, i) for i, x in enumerate(times)]
    df = spark.createDataFrame(rows, "level long, arrived timestamp_ntz, ticket_id long")
    got = eventlog.batch_by_size_or_wait(df, "level", "arrived", "ticket_id", 15, 45).orderBy("batch").collect()
    want = _brute_batches(times, 15, 45)
    assert [(r.first_arrival, r.size) for r in got] == want
    assert [r.batch for r in got] == list(range(1, len(want) + 1))


@pytest.mark.parametrize("size,wait", [(15, 45), (3, 2), (1, 45), (40, 9)])
def test_batches_of_a_log_without_pauses(spark, monkeypatch, size, wait):
    monkeypatch.setattr(eventlog, "ROWS_IN_BLOCK", 20)
    rnd = random.Random(size)
    rows, want = [], []
    for level in (1, 2):
        times = [dt.datetime(2024, 1, 1)]
        while len(times) < 400 + level:
            times.append(times[-1] + dt.timedelta(minutes=rnd.choice([0, 0, 1, 2, 5, 8])))
        rows += [(level, t, k) for k, t in enumerate(times)]
        open_batch = []
        for t in [*times, None]:
            if open_batch and (t is None or len(open_batch) == size or t - open_batch[0] > dt.timedelta(minutes=wait)):
                closes = open_batch[-1] if len(open_batch) == size else open_batch[0] + dt.timedelta(minutes=wait)
                want.append((level, 1 + sum(w[0] == level for w in want), len(open_batch), open_batch[0], closes))
                open_batch = []
            open_batch.append(t)
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "level long, arrived timestamp_ntz, ticket_id long")
    got = eventlog.batch_by_size_or_wait(df, "level", "arrived", "ticket_id", size, wait).collect()
    assert sorted(tuple(r) for r in got) == want


def test_queue_peak_matches_brute_force(spark):
    rnd = random.Random(9)
    t0 = dt.datetime(2024, 1, 1)
    end = dt.datetime(2024, 1, 4)
    visits = []
    for i in range(80):
        a = t0 + dt.timedelta(minutes=rnd.randint(0, 3 * 24 * 60 - 1))
        s = None if rnd.random() < 0.1 else a + dt.timedelta(minutes=rnd.choice([0, 5, 60, 300]))
        visits.append((i, 1 + i % 2, a, s))
    df = spark.createDataFrame(visits, "ticket_id long, level long, arrived timestamp_ntz, started timestamp_ntz")
    got = {r.level: r for r in eventlog.queue_length(df, t0, end, 60).collect()}

    def queue_at(t, lv):
        return sum(1 for _, l, a, s in visits if (lv is None or l == lv) and a <= t < (s or end))

    for lv in (1, 2, None):
        instants = {a for _, l, a, s in visits if lv is None or l == lv} | {s for _, l, a, s in visits if s and (lv is None or l == lv)}
        assert got[lv].peak == max(queue_at(t, lv) for t in instants)
        samples = [queue_at(t0 + dt.timedelta(minutes=60 * k), lv) for k in range(72)]
        assert got[lv].sampled_max == max(samples)
        assert got[lv].sampled_mean == pytest.approx(sum(samples) / len(samples))


def test_diversity_rerank_matches_greedy(spark):
    sets = {1: ["a", "b"], 2: ["a"], 3: ["c"], 4: [], 5: ["b", "c"]}
    cands = [(7, r, i, s) for r, (i, s) in enumerate([(1, 5.0), (2, 4.9), (3, 4.5), (4, 4.5), (5, 4.0)], start=1)]
    cdf = spark.createDataFrame(cands, "user_id long, rank int, movie_id long, score double")
    sdf = spark.createDataFrame([(k, v) for k, v in sets.items()], "movie_id long, _set array<string>")
    got = [r.movie_id for r in recommend.diversity_rerank(cdf, sdf, n=3, weight=0.25).orderBy("rank").collect()]

    def jd(a, b):
        u = set(a) | set(b)
        return 0.0 if not u else 1 - len(set(a) & set(b)) / len(u)

    chosen, pool = [], [c[2] for c in cands]
    score = {c[2]: c[3] for c in cands}
    while len(chosen) < 3:
        best = max(pool, key=lambda i: (score[i] + (0.25 * sum(jd(sets[i], sets[j]) for j in chosen) / len(chosen) if chosen else 0), -pool.index(i)))
        chosen.append(best)
        pool.remove(best)
    assert got == chosen


def test_ranking_metrics_by_hand(spark):
    # one user, items ranked 1..4 by prediction; relevant: first and third
    rows = [(1, 10, 5.0, 4.0), (1, 11, 4.0, 2.0), (1, 12, 3.0, 4.5), (1, 13, 2.0, 1.0)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, prediction double, rating double")
    r = {x.k: x for x in recommend.ranking_metrics(df, [2, 5]).collect()}
    assert r[2].precision == pytest.approx(0.5)
    assert r[2].recall == pytest.approx(0.5)
    assert r[2].ndcg == pytest.approx(1.0 / (1 + 1 / math.log2(3)))
    assert r[5].precision == pytest.approx(0.5)  # kk = min(5, 4) = 4
    assert r[5].ndcg == pytest.approx((1 + 1 / math.log2(4)) / (1 + 1 / math.log2(3)))


def test_item_knn_by_hand(spark):
    train = [(1, 10, 5.0), (1, 11, 3.0), (2, 10, 4.0), (2, 11, 4.0), (2, 12, 2.0), (3, 12, 5.0)]
    tdf = spark.createDataFrame(train, "user_id long, movie_id long, rating double")
    pairs = spark.createDataFrame([(3, 10), (1, 12), (9, 99)], "user_id long, movie_id long")
    got = {(r.user_id, r.movie_id): r for r in recommend.item_knn_predict(tdf, pairs, k=20).collect()}
    # sim(10, 12) over user 2 only: 4*2 / (4 * 2) = 1
    assert got[(3, 10)].prediction == pytest.approx(5.0) and got[(3, 10)].actual_k == 1
    # user 1 rated 10 and 11; sim(12,10)=1, sim(12,11)=1 (user 2 only)
    assert got[(1, 12)].prediction == pytest.approx(4.0) and got[(1, 12)].actual_k == 2
    assert got[(9, 99)].impossible and got[(9, 99)].prediction == pytest.approx(sum(r[2] for r in train) / len(train))


def test_permutation_p_value_near_exact(spark):
    rows = [(i, float(v), i % 3 == 0) for i, v in enumerate([3, 5, 6, 2, 8, 9, 1, 4, 7, 10, 2, 6])]
    df = spark.createDataFrame(rows, "id long, y double, g boolean")
    r = stats.permutation_test(df, "y", F.col("g"), "id", reps=1000).first()
    ys = [x[1] for x in rows]
    n1 = sum(1 for x in rows if x[2])
    obs = np.mean([x[1] for x in rows if x[2]]) - np.mean([x[1] for x in rows if not x[2]])
    diffs = []
    for comb in itertools.combinations(range(len(ys)), n1):
        a = [ys[i] for i in comb]
        b = [ys[i] for i in range(len(ys)) if i not in comb]
        diffs.append(np.mean(a) - np.mean(b))
    diffs = np.array(diffs)
    exact = min(1.0, 2 * min((diffs <= obs + 1e-9).mean(), (diffs >= obs - 1e-9).mean()))
    assert r.observed == pytest.approx(obs)
    assert abs(r.p_value - exact) < 0.05


def test_salted_pairs_equal_plain_pairs(spark):
    rnd = random.Random(17)
    rows = {(u, i): float(rnd.randint(1, 5)) for u in range(6) for i in range(12) if rnd.random() < (0.9 if u == 0 else 0.3)}
    df = spark.createDataFrame([(u, i, r) for (u, i), r in rows.items()], "user_id long, movie_id long, rating double")
    salted = recommend.co_rated_pairs(df, hot_rows=4, salts=3)
    got = sorted(tuple(r) for r in salted.collect())
    want = sorted(
        (u, i, j, rows[(u, i)], rows[(u, j)]) for (u, i) in rows for (v, j) in rows if u == v and i < j
    )
    assert got == want


def test_user_knn_matches_brute_force(spark):
    rnd = random.Random(21)
    rows = {(u, i): float(rnd.randint(1, 5)) for u in range(1, 13) for i in range(1, 16) if rnd.random() < 0.5}
    df = spark.createDataFrame([(u, i, r) for (u, i), r in rows.items()], "user_id long, movie_id long, rating double")
    got = {(r.user_id, r.rank): (r.movie_id, r.prediction) for r in recommend.user_knn_recommend(df, 3, 2).collect()}
    users = sorted({u for u, _ in rows})
    items = sorted({i for _, i in rows})
    mean = {u: np.mean([r for (v, _), r in rows.items() if v == u]) for u in users}
    vec = {u: np.array([rows[(u, i)] - mean[u] if (u, i) in rows else 0.0 for i in items]) for u in users}

    def cos(a, b):
        na, nb = np.linalg.norm(a), np.linalg.norm(b)
        return 0.0 if na == 0 or nb == 0 else round(float(a @ b / (na * nb)), 9)

    for u in users:
        sims = sorted(((cos(vec[u], vec[v]), v) for v in users if v != u), key=lambda t: (-t[0], t[1]))
        neigh = [(s, v) for s, v in sims if s > 0][:3]
        preds = []
        for i in items:
            if (u, i) in rows:
                continue
            terms = [(s, rows[(v, i)] - mean[v]) for s, v in neigh if (v, i) in rows]
            if terms:
                preds.append((round(mean[u] + sum(s * c for s, c in terms) / sum(abs(s) for s, _ in terms), 9), i))
        best = sorted(preds, key=lambda t: (-t[0], t[1]))[:2]
        for rank, (p, i) in enumerate(best, start=1):
            assert got[(u, rank)][0] == i
            assert got[(u, rank)][1] == pytest.approx(p, abs=1e-6)


def test_running_occupancy(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (1, 4, "a"), (2, 1, "b")]
    df = spark.createDataFrame(rows, "k int, t int, s string")
    got = {(r.k, r.step): (r.share_a, r.share_b) for r in eventlog.running_occupancy(df, "k", ["t"], "s", ["a", "b"]).collect()}
    assert got[(1, 1)] == (1.0, 0.0) and got[(1, 2)] == (0.5, 0.5)
    assert got[(1, 4)] == (0.75, 0.25) and got[(2, 1)] == (0.0, 1.0)
