"""Statistical inference and regression.

Spark computes sufficient statistics (counts, sums, cross-products, cluster
totals) with ordinary aggregates; distribution tails are applied to the few
aggregated rows through Arrow-batched UDFs.  Resampling is keyed, so a
replicate is a pure function of ``(seed, replicate, row key)`` and survives
re-execution of lost tasks unchanged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.distributions import (
    chi2_sf_udf,
    normal_cdf_udf,
    normal_quantile_udf,
    t_sf_two_sided,
    t_two_sided_p_udf,
    t_quantile_udf,
)
from kestrel.operators.resampling import resampled_sums
from kestrel.operators.windows import bucketed_row_number, bucketed_running_sum

Z95 = 1.959963984540054


def _cols(xs):
    if xs is None:
        return []
    return [xs] if isinstance(xs, str) else list(xs)


# --------------------------------------------------------------------------
# intervals and margins
# --------------------------------------------------------------------------


def mean_ci(df: DataFrame, col: str, keys=(), z: float = 1.96) -> DataFrame:
    """Mean with ``mean -/+ z sd / sqrt(n)`` per group; sd and bounds null when n = 1."""
    agg = df.groupBy(*_cols(keys)).agg(
        F.count(col).alias("n"), F.avg(col).alias("mean"), F.stddev_samp(col).alias("sd")
    )
    sd = F.when(F.col("n") > 1, F.col("sd"))
    half = F.lit(z) * sd / F.sqrt("n")
    return agg.select(*_cols(keys), "n", "mean", sd.alias("sd"), (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high"))


def proportion_margin(df: DataFrame, flag: Column, keys=(), z: float = 1.96, target: float = 0.01) -> DataFrame:
    """Share ``p`` of rows with ``flag``, margin ``z sqrt(p(1-p)/n)`` and the
    smallest n giving a margin of at most ``target``."""
    agg = df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias("n"), F.avg(flag.cast("double")).alias("p"))
    var = F.col("p") * (1 - F.col("p"))
    need = F.ceil(F.lit(z * z) * var / F.lit(target * target) - F.lit(1e-9))
    return agg.select(
        *_cols(keys),
        "n",
        "p",
        (F.lit(z) * F.sqrt(var / F.col("n"))).alias("margin"),
        F.greatest(need, F.lit(1)).cast("long").alias("n_for_1pct"),
    )


def normal_tail(df: DataFrame, col: str, threshold: float, keys=()) -> DataFrame:
    agg = df.groupBy(*_cols(keys)).agg(
        F.count(col).alias("n"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("sd"),
        F.avg((F.col(col) > threshold).cast("double")).alias("observed_share"),
    )
    z = (F.lit(float(threshold)) - F.col("mean")) / F.col("sd")
    return agg.select(*_cols(keys), "n", "mean", "sd", "observed_share", (1 - normal_cdf_udf(z)).alias("normal_share"))


# --------------------------------------------------------------------------
# descriptive statistics
# --------------------------------------------------------------------------


def quantile_exact(col: str, p: float) -> Column:
    """Linear interpolation at position 1 + p(n-1) of the sorted values."""
    return F.percentile(F.col(col), F.lit(p))


def describe(df: DataFrame, col: str, keys=()) -> DataFrame:
    """Count, mean, sd, min, quartiles, IQR and max; exact interpolated quantiles."""
    agg = df.groupBy(*_cols(keys)).agg(
        F.count(col).alias("n"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("sd"),
        F.min(col).alias("min"),
        F.percentile(F.col(col), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max(col).alias("max"),
    )
    return agg.select(
        *_cols(keys), "n", "mean", "sd", F.col("min").cast("double").alias("min"),
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"), F.col("max").cast("double").alias("max"),
    )


def boxplot_stats(df: DataFrame, col: str, keys=()) -> DataFrame:
    """Quartiles, whiskers at the most extreme values within 1.5 IQR, outlier count.

    Two aggregates: quartiles per group, then a join back to the rows for the
    conditional min, max and count (a broadcast-sized per-group table)."""
    keys = _cols(keys)
    q = df.groupBy(*keys).agg(F.percentile(F.col(col), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q")).select(
        *keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    qr = q.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "q1", "median", "q3")
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    j = df.select(*keys, col).join(qr, cond) if keys else df.select(col).crossJoin(qr)
    v = F.col(col)
    return j.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(v >= lo_fence, v)).cast("double").alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).cast("double").alias("upper_whisker"),
        F.count_if((v < lo_fence) | (v > hi_fence)).alias("n_outliers"),
    )


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Counts and density in ``bins`` equal-width bins over [min, max]; bins are
    closed on the left, the last also on the right; empty bins are listed."""
    rng = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    raw = F.floor((F.col(col) - F.col("lo")) / width).cast("int") + 1
    b = F.when(width == 0, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    counted = df.select(col).filter(F.col(col).isNotNull()).crossJoin(F.broadcast(rng)).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = rng.select("lo", "hi", "n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w2 = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return grid.join(counted, "bin", "left").select(
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * w2).alias("lower"),
        (F.col("lo") + F.col("bin") * w2).alias("upper"),
        F.coalesce("count", F.lit(0)).alias("count"),
        F.try_divide(F.coalesce("count", F.lit(0)).cast("double"), F.col("n") * w2).alias("density"),
    )


def pearson_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every ordered pair, diagonal included: complete-pair count and correlation
    (null when a variance is 0), all in one aggregate."""
    aggs, pairs = [], []
    for x in cols:
        for y in cols:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xv, yv = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
            tag = f"{x}__{y}"
            aggs += [F.count_if(both).alias(f"n_{tag}"), F.corr(xv, yv).alias(f"r_{tag}"),
                     F.var_pop(xv).alias(f"vx_{tag}"), F.var_pop(yv).alias(f"vy_{tag}")]
            pairs.append((x, y, tag))
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n_{t}").alias("n"),
            F.when((F.col(f"vx_{t}") > 0) & (F.col(f"vy_{t}") > 0), F.col(f"r_{t}")).alias("r"),
        )
        for x, y, t in pairs
    ]
    return one.select(F.explode(F.array(*rows)).alias("_p")).select("_p.*")


def qq_points(df: DataFrame, col: str, keys, order_key: str, bucket_width: float | None = None) -> DataFrame:
    """Sorted values against normal quantiles at ``(i - a) / (n + 1 - 2a)``,
    ``a = 3/8`` for n <= 10, else 1/2.  With ``bucket_width`` the positions are
    numbered per value range, so one large group is spread over tasks."""
    keys = _cols(keys)
    rows = df.filter(F.col(col).isNotNull()).select(*keys, order_key, col)
    if bucket_width:
        ranked = bucketed_row_number(rows, keys, [col, order_key], F.floor(F.col(col) / bucket_width), "i")
    else:
        ranked = rows.withColumn("i", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(col), F.col(order_key))))
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranked = ranked.join(sizes, keys) if keys else ranked.crossJoin(sizes)
    a = F.when(F.col("_n") <= 10, F.lit(3.0 / 8.0)).otherwise(F.lit(0.5))
    p = (F.col("i") - a) / (F.col("_n") + 1 - 2 * a)
    return ranked.select(*keys, F.col("i").cast("long").alias("i"), order_key, F.col(col).alias("sample"),
                         normal_quantile_udf(p).alias("theoretical"))


# --------------------------------------------------------------------------
# two-sample tests
# --------------------------------------------------------------------------


def welch_t_test(df: DataFrame, value: str, group: Column, level: float = 0.95) -> DataFrame:
    """Unequal-variance t test of group ``true`` minus group ``false``."""
    g = group.cast("boolean")
    agg = df.agg(
        F.count(F.when(g, F.col(value))).alias("n1"),
        F.count(F.when(~g, F.col(value))).alias("n2"),
        F.avg(F.when(g, F.col(value))).alias("m1"),
        F.avg(F.when(~g, F.col(value))).alias("m2"),
        F.var_samp(F.when(g, F.col(value))).alias("v1"),
        F.var_samp(F.when(~g, F.col(value))).alias("v2"),
    )
    se2 = F.col("v1") / F.col("n1") + F.col("v2") / F.col("n2")
    dof = se2 * se2 / (
        F.pow(F.col("v1") / F.col("n1"), 2) / (F.col("n1") - 1) + F.pow(F.col("v2") / F.col("n2"), 2) / (F.col("n2") - 1)
    )
    base = agg.select("n1", "n2", (F.col("m1") - F.col("m2")).alias("diff"), F.sqrt(se2).alias("se"), dof.alias("df"))
    tq = t_quantile_udf(F.lit(1 - (1 - level) / 2), F.col("df"))
    t = F.col("diff") / F.col("se")
    return base.select(
        "n1", "n2", "diff", t.alias("t"), "df", t_two_sided_p_udf(t, F.col("df")).alias("p_value"),
        (F.col("diff") - tq * F.col("se")).alias("ci_low"), (F.col("diff") + tq * F.col("se")).alias("ci_high"),
    )


def rank_sum_test(df: DataFrame, value: str, group: str, first, second, correct: bool = True,
                  bucket_width: float | None = None) -> DataFrame:
    """Wilcoxon rank-sum test of ``first`` against ``second`` with mid-ranks,
    tie correction and (by default) a continuity correction of 0.5.

    Rows are counted per distinct value first; mid-ranks come from prefix
    sums over the distinct values (bucketed by value range when
    ``bucket_width`` is given), so the ranking never sorts raw rows."""
    rows = df.filter(F.col(group).isin(first, second) & F.col(value).isNotNull())
    per_value = rows.groupBy(value).agg(
        F.count_if(F.col(group) == first).alias("c1"), F.count(F.lit(1)).alias("t")
    )
    bucket = F.floor(F.col(value) / bucket_width) if bucket_width else F.lit(0)
    ranked = bucketed_running_sum(per_value, [], [value], "t", bucket, "_through").withColumn(
        "_before", F.col("_through") - F.col("t")
    )
    mid = F.col("_before") + (F.col("t") + 1) / 2.0
    agg = ranked.agg(
        F.sum("c1").alias("n1"),
        (F.sum("t") - F.sum("c1")).alias("n2"),
        F.sum(F.col("c1") * mid).alias("r1"),
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("ties"),
    )
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    big_n = n1 + n2
    w_stat = F.col("r1") - n1 * (n1 + 1) / 2
    mean = n1 * n2 / 2
    sigma = F.sqrt(n1 * n2 / 12 * ((big_n + 1) - F.col("ties") / (big_n * (big_n - 1))))
    d = w_stat - mean
    corr = F.signum(d) * 0.5 if correct else F.lit(0.0)
    z = (d - corr) / sigma
    return agg.select(
        F.col("n1").cast("long").alias("n1"), F.col("n2").cast("long").alias("n2"), w_stat.alias("w"), z.alias("z"),
        (2 * F.least(normal_cdf_udf(z), 1 - normal_cdf_udf(z))).alias("p_value"),
    )


def chi_square_test(df: DataFrame, a: str, b: str, a_levels: list, b_levels: list, correct: bool = False) -> DataFrame:
    """Chi-square test of independence on the full ``a_levels x b_levels`` grid
    (zero cells kept).  df counts only rows and columns with a count.  With
    ``correct`` a 2x2 table gets Yates' continuity correction."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(x, y) for x in a_levels for y in b_levels], f"{a} string, {b} string")
    counts = df.filter(F.col(a).isin(a_levels) & F.col(b).isin(b_levels)).groupBy(a, b).agg(F.count(F.lit(1)).alias("o"))
    cells = grid.join(counts, [a, b], "left").select(a, b, F.coalesce("o", F.lit(0)).cast("double").alias("o"))
    ra = Window.partitionBy(a)
    cb = Window.partitionBy(b)
    tot = Window.partitionBy()
    cells = cells.select(a, b, "o", F.sum("o").over(ra).alias("_r"), F.sum("o").over(cb).alias("_c"), F.sum("o").over(tot).alias("_n"))
    e = F.col("_r") * F.col("_c") / F.col("_n")
    yates = correct and len(a_levels) == 2 and len(b_levels) == 2
    dev = F.greatest(F.abs(F.col("o") - e) - 0.5, F.lit(0.0)) if yates else F.abs(F.col("o") - e)
    agg = cells.agg(
        F.max("_n").cast("long").alias("n"),
        F.sum(F.when(e > 0, dev * dev / e).otherwise(F.lit(0.0))).alias("statistic"),
        F.count_distinct(F.when(F.col("_r") > 0, F.col(a))).alias("_ra"),
        F.count_distinct(F.when(F.col("_c") > 0, F.col(b))).alias("_cb"),
    )
    dof = ((F.col("_ra") - 1) * (F.col("_cb") - 1)).cast("int")
    return agg.select("n", "statistic", dof.alias("df"), chi2_sf_udf(F.col("statistic"), dof.cast("double")).alias("p_value"))


# --------------------------------------------------------------------------
# resampling
# --------------------------------------------------------------------------

def permutation_test(df: DataFrame, value: str, group: Column, key: str, reps: int = 1000, seed: int = 23) -> DataFrame:
    """Label-shuffle test of mean(group) - mean(not group), group sizes kept.

    Each replicate draws the rows of group one without replacement, and only its
    sums are shuffled.  p = min(1, 2 * smaller tail)."""
    rows = df.filter(F.col(value).isNotNull()).select(
        F.lit("").alias("group"), F.col(key).alias("key"), F.col(value).cast("double").alias("y"), group.cast("boolean").alias("flag")
    )
    inside, outside = F.when(F.col("flag"), F.col("y")), F.when(~F.col("flag"), F.col("y"))
    stats = rows.agg(
        F.count_if("flag").alias("n1"), F.count(F.lit(1)).alias("n"), F.sum("y").alias("total"), (F.avg(inside) - F.avg(outside)).alias("observed")
    )
    sums = resampled_sums(rows.fillna(False, ["flag"]), reps, seed, take=F.count_if("flag")).select((F.col("sum_in") + F.col("sum_out")).alias("_s1"))
    j = sums.crossJoin(F.broadcast(stats))
    diff = F.try_divide("_s1", "n1") - F.try_divide(F.col("total") - F.col("_s1"), F.col("n") - F.col("n1"))
    tol = F.lit(1e-9) * F.greatest(F.abs("observed"), F.lit(1.0))
    res = j.agg(
        F.first("observed").alias("observed"),
        F.count(F.lit(1)).cast("int").alias("reps"),
        F.avg((diff <= F.col("observed") + tol).cast("double")).alias("_lo"),
        F.avg((diff >= F.col("observed") - tol).cast("double")).alias("_hi"),
    )
    return res.select("observed", "reps", F.least(F.lit(1.0), 2 * F.least("_lo", "_hi")).alias("p_value"))


def sampling_distribution(df: DataFrame, col: str, key: str, size: int, reps: int, seed: int = 31) -> DataFrame:
    """Mean of each of ``reps`` samples of ``size`` rows drawn without replacement
    (all rows, if there are fewer)."""
    rows = df.filter(F.col(col).isNotNull()).select(
        F.lit("").alias("group"), F.col(key).alias("key"), F.col(col).cast("double").alias("y"), F.lit(True).alias("flag")
    )
    sums = resampled_sums(rows, reps, seed, take=F.max(F.lit(size)))
    return sums.select((F.col("replicate") + 1).alias("replicate"), (F.col("sum_in") / F.col("n_in")).alias("sample_mean"))


# --------------------------------------------------------------------------
# regression
# --------------------------------------------------------------------------


def simple_regression(df: DataFrame, y: str, x: str, keys=(), overall: bool = True) -> DataFrame:
    """Least squares of ``y`` on ``x`` per group, plus (optionally) one row with
    null keys over all rows, from one grouping-sets aggregate."""
    keys = _cols(keys)
    rows = df.filter(F.col(y).isNotNull() & F.col(x).isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("slope"),
        F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).alias("intercept"),
        F.regr_r2(F.col(y).cast("double"), F.col(x).cast("double")).alias("r2"),
    ]
    per = rows.groupBy(*keys).agg(*aggs) if keys else rows.agg(*aggs)
    if keys and overall:
        per = per.unionByName(rows.agg(*aggs).select(*[F.lit(None).cast(rows.schema[k].dataType).alias(k) for k in keys], "*"))
    return per


def design_moments(df: DataFrame, y: str, terms: dict[str, Column], weight: Column | None = None) -> DataFrame:
    """One-row aggregate of n, sum(w), X'WX, X'Wy and y'Wy for the given terms."""
    names = list(terms)
    w = weight if weight is not None else F.lit(1.0)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(w).alias("sw"), F.sum(w * F.col(y) * F.col(y)).alias("yy")]
    for i, a in enumerate(names):
        aggs.append(F.sum(w * terms[a] * F.col(y)).alias(f"xy_{i}"))
        for j in range(i, len(names)):
            aggs.append(F.sum(w * terms[a] * terms[names[j]]).alias(f"xx_{i}_{j}"))
    aggs.append(F.sum(w * F.col(y)).alias("sy"))
    return df.agg(*aggs)


def _unpack(m, p):
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        xty[i] = m[f"xy_{i}"] or 0.0
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = m[f"xx_{i}_{j}"] or 0.0
    return xtx, xty


def ols(df: DataFrame, y: str, terms: dict[str, Column]) -> DataFrame:
    """Ordinary least squares from one distributed cross-product aggregate; the
    p x p system is solved on the aggregated moments.  Returns estimate, SE,
    t, two-sided p (n - p df), R² and adjusted R² per term."""
    spark = df.sparkSession
    names = list(terms)
    p = len(names)
    m = design_moments(df, y, terms).first().asDict()
    n = m["n"]
    xtx, xty = _unpack(m, p)
    inv = np.linalg.pinv(xtx)
    beta = inv @ xty
    sse = m["yy"] - 2 * beta @ xty + beta @ xtx @ beta
    sst = m["yy"] - m["sy"] ** 2 / n
    dfree = n - p
    s2 = sse / dfree if dfree > 0 else float("nan")
    se = np.sqrt(np.maximum(np.diag(inv) * s2, 0))
    r2 = 1 - sse / sst if sst > 0 else float("nan")
    adj = 1 - (1 - r2) * (n - 1) / dfree if dfree > 0 else float("nan")
    rows = []
    for i, name in enumerate(names):
        t = beta[i] / se[i] if se[i] > 0 else float("nan")
        rows.append((name, float(beta[i]), float(se[i]), float(t), float(t_sf_two_sided(t, dfree)), float(r2), float(adj)))
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, t double, p_value double, r2 double, adj_r2 double"
    )


def survey_regression(df: DataFrame, y: str, terms: dict[str, Column], weight: str, stratum: str, psu: str) -> DataFrame:
    """Weighted least squares with a design-based (linearised sandwich)
    covariance: clusters nest in strata, cluster score totals are centred
    within their stratum and scaled by n_h / (n_h - 1)."""
    spark = df.sparkSession
    names = list(terms)
    p = len(names)
    m = design_moments(df, y, terms, F.col(weight)).first().asDict()
    xtx, xty = _unpack(m, p)
    inv = np.linalg.pinv(xtx)
    beta = inv @ xty
    resid = F.col(y) - sum((F.lit(float(beta[i])) * terms[a] for i, a in enumerate(names)), F.lit(0.0))
    scores = df.select(stratum, psu, *[(F.col(weight) * terms[a] * resid).alias(f"s{i}") for i, a in enumerate(names)])
    totals = scores.groupBy(stratum, psu).agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(p)])
    wh = Window.partitionBy(stratum)
    centred = totals.select(
        stratum,
        F.count(F.lit(1)).over(wh).alias("_nh"),
        *[(F.col(f"s{i}") - F.avg(f"s{i}").over(wh)).alias(f"d{i}") for i in range(p)],
    ).filter(F.col("_nh") > 1)
    fac = F.col("_nh") / (F.col("_nh") - 1)
    meat_aggs = [F.sum(fac * F.col(f"d{i}") * F.col(f"d{j}")).alias(f"m_{i}_{j}") for i in range(p) for j in range(i, p)]
    mm = centred.agg(*meat_aggs).first().asDict()
    meat = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            meat[i, j] = meat[j, i] = mm[f"m_{i}_{j}"] or 0.0
    cov = inv @ meat @ inv
    se = np.sqrt(np.maximum(np.diag(cov), 0))
    n_strata_psu = centred.agg(F.count(F.lit(1)).alias("c"), F.count_distinct(stratum).alias("h")).first()
    dfree = max(int(n_strata_psu["c"]) - int(n_strata_psu["h"]), 1)
    rows = []
    for i, name in enumerate(names):
        t = beta[i] / se[i] if se[i] > 0 else float("nan")
        rows.append((name, float(beta[i]), float(se[i]), float(t), float(t_sf_two_sided(t, dfree)), dfree))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t double, p_value double, df int")


def survey_mean(df: DataFrame, y: str, by: str, weight: str, stratum: str, psu: str) -> DataFrame:
    """Weighted domain means with linearised standard errors.

    For domain d: m = sum(w y)/sum(w) over its rows; scores
    z = w (y - m) / sum(w) on domain rows and 0 elsewhere; cluster totals are
    taken over all respondents so clusters without domain rows count as 0;
    variance = sum over strata of n_h/(n_h-1) * sum of squared deviations of
    cluster totals from their stratum mean.  Strata with one cluster add 0.
    """
    dom = F.coalesce(F.col(by).cast("string"), F.lit("\u0000null"))
    base = df.select(dom.alias("_d"), F.col(by).alias(by), F.col(y).cast("double").alias("_y"), F.col(weight).cast("double").alias("_w"), stratum, psu)
    est = base.groupBy("_d").agg(
        F.first(by, ignorenulls=True).alias(by), F.count(F.lit(1)).alias("n"),
        (F.sum(F.col("_w") * F.col("_y")) / F.sum("_w")).alias("mean"), F.sum("_w").alias("_sw"),
    )
    clusters = base.select(stratum, psu).distinct()
    # every cluster x domain cell: domains are few (levels of a category)
    cells = clusters.crossJoin(F.broadcast(est.select("_d")))
    scored = base.join(F.broadcast(est.select("_d", "mean", "_sw")), "_d").select(
        stratum, psu, "_d", (F.col("_w") * (F.col("_y") - F.col("mean")) / F.col("_sw")).alias("_z")
    )
    totals = scored.groupBy(stratum, psu, "_d").agg(F.sum("_z").alias("_t"))
    full = cells.join(totals, [stratum, psu, "_d"], "left").withColumn("_t", F.coalesce("_t", F.lit(0.0)))
    wh = Window.partitionBy("_d", stratum)
    dev = full.select(
        "_d", F.count(F.lit(1)).over(wh).alias("_nh"), (F.col("_t") - F.avg("_t").over(wh)).alias("_dev")
    )
    var = dev.groupBy("_d").agg(
        F.sum(F.when(F.col("_nh") > 1, F.col("_nh") / (F.col("_nh") - 1) * F.col("_dev") * F.col("_dev")).otherwise(0.0)).alias("_v")
    )
    return est.join(var, "_d").select(by, "n", "mean", F.sqrt("_v").alias("se"))


def stratified_rates(df: DataFrame, group: str, stratum: str, outcome: Column) -> DataFrame:
    """Counts and rates per (group, stratum) and per group over all strata
    (stratum null), from one grouping-sets aggregate."""
    return (
        df.groupingSets([[group, stratum], [group]], group, stratum)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(outcome).alias("n_event"))
        .withColumn("rate", F.try_divide(F.col("n_event").cast("double"), F.col("n")))
    )


def average_ranks(df: DataFrame, col: str, name: str, bucket_width: float | None = None) -> DataFrame:
    """Average rank of every value (ties share the mean of their positions).

    Rows are counted per distinct value and positions come from a prefix sum
    over the distinct values (bucketed by value range when ``bucket_width`` is
    given), so the raw rows are never sorted in one task."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_t")).filter(F.col(col).isNotNull())
    if bucket_width:
        bucket = F.floor(F.col(col) / bucket_width)
    else:
        bucket = F.lit(0)
    run = bucketed_running_sum(counts, [], [col], "_t", bucket, "_through")
    ranks = run.select(col, (F.col("_through") - F.col("_t") + (F.col("_t") + 1) / 2.0).alias(name))
    return df.join(ranks, col, "left")


def spearman(df: DataFrame, x: str, y: str, bucket_width: float | None = None) -> DataFrame:
    """Correlation of average ranks on complete pairs."""
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(x, y)
    ranked = average_ranks(average_ranks(rows, x, "_rx", bucket_width), y, "_ry", bucket_width)
    return ranked.agg(F.corr("_rx", "_ry").alias("rho"))


def spearman_within(df: DataFrame, keys, x: str, others: dict[str, str]) -> DataFrame:
    """Per group: ``n`` and, for each name in ``others``, the rank correlation of
    ``x`` with that column.  Equal values share the mean of their ranks; a
    correlation is null when a side has one value only.  Groups are ranked by
    windows, so each one should fit a task."""
    keys = _cols(keys)
    ranks = {}
    for c in dict.fromkeys([x, *others.values()]):
        equal = F.count(F.lit(1)).over(Window.partitionBy(*keys, c))
        ranks[f"_rank_{c}"] = F.rank().over(Window.partitionBy(*keys).orderBy(c)) + (equal - 1) / 2
    ranked = df.select(*keys, *(r.alias(name) for name, r in ranks.items()))

    def correlation(c: str) -> Column:
        varies = (F.min(f"_rank_{x}") < F.max(f"_rank_{x}")) & (F.min(f"_rank_{c}") < F.max(f"_rank_{c}"))
        rho = F.try_divide(F.covar_pop(f"_rank_{x}", f"_rank_{c}"), F.stddev_pop(f"_rank_{x}") * F.stddev_pop(f"_rank_{c}"))
        return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), rho)))

    return ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *(correlation(c).alias(name) for name, c in others.items()))


# --------------------------------------------------------------------------
# more resampling, residuals, model selection and smoothing
# --------------------------------------------------------------------------


def regression_residuals(df: DataFrame, y: str, coefficients: dict[str, float], terms: dict[str, Column]) -> DataFrame:
    """Predictions and residuals from fitted coefficients, and their sum of
    squares as a column over all rows."""
    pred = sum((F.lit(float(coefficients[t])) * terms[t] for t in coefficients), F.lit(0.0))
    out = df.withColumn("prediction", pred).withColumn("residual", F.col(y) - F.col("prediction"))
    sse = out.agg(F.sum(F.col("residual") ** 2).alias("sse"))
    return out.crossJoin(F.broadcast(sse))


def backward_elimination(df: DataFrame, y: str, terms: dict[str, Column], alpha: float = 0.05,
                         keep: tuple[str, ...] = ("intercept",)) -> DataFrame:
    """Drop the term with the highest p-value until none is above ``alpha``.

    One row per term: ``dropped_in``, the round that dropped it (null for terms of
    the final model), and its estimate, standard error, t and p-value from the
    last fit that held it.  The cross products are aggregated once over the
    data; every model is solved from them.  For exact results they are taken
    of terms less their mean and over their spread."""
    names = list(terms)
    spread = df.agg(*(f(terms[name]).alias(f"{k}_{what}") for k, name in enumerate(names) for what, f in (("mean", F.avg), ("sd", F.stddev_pop)))).first()
    centre = np.array([spread[f"{k}_mean"] or 0.0 for k in range(len(names))])
    scale = np.array([spread[f"{k}_sd"] or 1.0 for k in range(len(names))])
    constant = names.index("intercept") if "intercept" in names and "intercept" in keep else None
    if constant is None:
        centre[:] = 0
    else:
        centre[constant], scale[constant] = 0, 1
    back = np.diag(1 / scale)
    if constant is not None:
        back[constant] -= centre / scale
    scaled = {name: (term - float(c)) / float(w) for (name, term), c, w in zip(terms.items(), centre, scale)}
    moments = design_moments(df, y, scaled).first().asDict()
    xtx, xty = _unpack(moments, len(names))
    active, dropped, rows = list(range(len(names))), 0, []
    while active:
        inverse = np.linalg.pinv(xtx[np.ix_(active, active)])
        beta = inverse @ xty[active]
        freedom = moments["n"] - len(active)
        sse = moments["yy"] - 2 * beta @ xty[active] + beta @ xtx[np.ix_(active, active)] @ beta
        own = back[np.ix_(active, active)]
        beta, inverse = own @ beta, own @ inverse @ own.T
        error = np.sqrt(np.maximum(np.diag(inverse) * sse / freedom, 0)) if freedom > 0 else np.full(len(active), np.nan)
        with np.errstate(divide="ignore", invalid="ignore"):
            t = beta / error
        fitted = {k: (names[k], *map(float, (b, e, x, t_sf_two_sided(x, freedom) if freedom > 0 else np.nan))) for k, b, e, x in zip(active, beta, error, t)}
        weak = [k for k in active if names[k] not in keep and fitted[k][4] > alpha]
        if not weak:
            rows += [(*fit, None) for fit in fitted.values()]
            break
        dropped += 1
        worst = max(weak, key=lambda k: fitted[k][4])
        rows.append((*fitted[worst], dropped))
        active.remove(worst)
    return df.sparkSession.createDataFrame(rows, "term string, estimate double, std_error double, t double, p_value double, dropped_in int")


def smooth_trend(df: DataFrame, x: str, y: str, grid: DataFrame, span: float = 0.75) -> DataFrame:
    """``grid`` (a column ``g``) with ``trend``: a parabola fitted around each ``g``.

    The q-th nearest row, q being ``span`` times their number rounded down, is at
    distance h; a row at distance d < h has weight (1 - (d/h)^3)^3.  The trend is
    the value at ``g``, or null if fewer than three different ``x`` have weight.
    Rows are first summed up per ``x``, of which there should be far fewer than
    rows (days, say); every ``g`` then looks at these sums."""
    rows = df.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).filter("_x is not null and _y is not null")
    sums = rows.groupBy("_x").agg(F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_y"))
    nearest = F.floor(span * F.sum("_n").over(Window.partitionBy("g")))
    distance = F.abs(F.col("_x") - F.col("g"))
    upto = F.sum("_n").over(Window.partitionBy("g").orderBy("_d"))
    seen = grid.select("g").crossJoin(F.broadcast(sums)).withColumn("_d", distance).withColumns({"_through": upto, "_q": nearest})
    radius = F.min(F.when(F.col("_through") >= F.col("_q"), F.col("_d"))).over(Window.partitionBy("g"))
    weighted = seen.withColumn("_h", radius).filter("_d < _h").withColumn("_w", F.pow(1 - F.pow(F.col("_d") / F.col("_h"), 3), 3))
    u = (F.col("_x") - F.col("g")) / F.col("_h")
    moments = [F.sum(F.col("_w") * F.col("_n") * F.pow(u, k)).alias(f"s{k}") for k in range(5)]
    products = [F.sum(F.col("_w") * F.col("_y") * F.pow(u, k)).alias(f"t{k}") for k in range(3)]
    m = weighted.groupBy("g").agg(F.count(F.lit(1)).alias("_k"), *moments, *products)

    def determinant(a: str, b: str, c: str) -> Column:
        """Of the normal equations, with a, b, c as their first column."""
        s1, s2, s3, s4 = (F.col(f"s{k}") for k in range(1, 5))
        return F.col(a) * (s2 * s4 - s3 * s3) - F.col(b) * (s1 * s4 - s2 * s3) + F.col(c) * (s1 * s3 - s2 * s2)

    trend = F.when(F.col("_k") >= 3, F.try_divide(determinant("t0", "t1", "t2"), determinant("s0", "s1", "s2")))
    return grid.join(m.select("g", trend.alias("trend")), "g", "left")
