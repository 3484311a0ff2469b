"""Grouped aggregates beyond a plain ``groupBy().agg()``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.windows import bucketed_running_sum
from kestrel.sources.tables import stored


def _cols(xs):
    return [xs] if isinstance(xs, str) else list(xs)


def group_agg(df: DataFrame, keys, value: str) -> DataFrame:
    """Count, sum, mean, median and sample sd per group."""
    return df.groupBy(*_cols(keys)).agg(
        F.count(value).alias("n"), F.sum(value).alias("sum"), F.avg(value).alias("mean"),
        F.median(value).alias("median"), F.stddev_samp(value).alias("sd"),
    )


def group_leaderboard(df: DataFrame, key: str, value: str, min_count: int, n: int) -> DataFrame:
    """Groups with at least ``min_count`` rows, the ``n`` highest by mean; ties to
    more rows, then the smaller key."""
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean")).filter(F.col("n") >= min_count)
    return per.orderBy(F.desc("mean"), F.desc("n"), F.asc(key)).limit(n)


def conditional_agg(df: DataFrame, keys, conditions: dict[str, Column]) -> DataFrame:
    """Count and rate of rows meeting each named condition, per group."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, cond in conditions.items():
        aggs += [F.count_if(cond).alias(f"{name}_n"), F.avg(F.coalesce(cond, F.lit(False)).cast("double")).alias(f"{name}_rate")]
    return df.groupBy(*_cols(keys)).agg(*aggs)


def value_counts(df: DataFrame, col: str, keep_null: bool = True) -> DataFrame:
    """Frequency and proportion of each value."""
    rows = df if keep_null else df.filter(F.col(col).isNotNull())
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.count(F.lit(1)).alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select(col, "n", (F.col("n") / F.col("_t")).alias("proportion"))


def string_agg(df: DataFrame, keys, col: str, sep: str = ", ") -> DataFrame:
    """Sorted, distinct, non-null values joined into one string per group."""
    return df.groupBy(*_cols(keys)).agg(F.array_join(F.array_sort(F.collect_set(col)), sep).alias(col))


def latest_non_null(df: DataFrame, key, col: str, order: str) -> DataFrame:
    """Most recent non-null value of ``col`` and its ``order`` value per key."""
    latest = F.max(F.when(F.col(col).isNotNull() & F.col(order).isNotNull(), F.struct(F.col(order).alias("at"), F.col(col).alias("v"))))
    return df.groupBy(*_cols(key)).agg(latest.alias("_l")).select(*_cols(key), F.col("_l.v").alias(col), F.col("_l.at").alias(order))


def flag_rates(df: DataFrame, key: str, flags: list[str]) -> DataFrame:
    """True, false, total and rate per group and flag, and the sd of each flag's
    rate across groups."""
    long = df.select(key, F.explode(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).cast("boolean").alias("v")) for f in flags])).alias("_f"))
    per = long.groupBy(key, "_f.flag").agg(
        F.count_if(F.col("_f.v")).alias("n_true"), F.count_if(~F.col("_f.v")).alias("n_false"), F.count("_f.v").alias("n"),
    ).withColumn("rate", F.col("n_true") / F.col("n"))
    return per.withColumn("rate_sd", F.stddev_samp("rate").over(Window.partitionBy("flag")))


def category_ratio(df: DataFrame, key: str, col: str, a, b, top: int) -> DataFrame:
    """Count of ``a`` over count of ``b`` in the ``top`` largest groups; null when
    there is no ``b``."""
    per = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(col) == a).alias("n_a"), F.count_if(F.col(col) == b).alias("n_b")
    )
    return per.orderBy(F.desc("n"), F.asc(key)).limit(top).withColumn("ratio", F.try_divide(F.col("n_a").cast("double"), F.col("n_b")))


def _ranked_values(rows: DataFrame) -> DataFrame:
    """For each distinct ``x`` of a ``group``: how many rows hold it (``copies``), the
    last rank they take (``through``), and the size of the group (``n``).

    ``rows`` has some ``copies`` of each ``x``.  These are counted first and the counts
    summed in ranges of the value, so a group with a large share of the rows is
    ranked by many tasks."""
    counts = rows.groupBy("group", "x").agg(F.sum("copies").alias("copies"))
    magnitude = F.signum("x") * F.floor(F.log1p(F.abs("x")) * 64)
    ranked = bucketed_running_sum(counts, "group", ["x"], "copies", magnitude, "through")
    return ranked.join(counts.groupBy("group").agg(F.sum("copies").alias("n")), "group")


def _median() -> Column:
    """Mean of the values on the two middle ranks, which are one if ``n`` is odd."""
    middle = [F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1]
    holds = sum(((rank <= F.col("through")) & (rank > F.col("through") - F.col("copies"))).cast("int") for rank in middle)
    return F.sum(F.col("x") * holds) / 2


def shape_summary(df: DataFrame, col: str, keys=(), trim: float = 0.1) -> DataFrame:
    """Centre, spread and shape of a column per group, nulls left out.

    ``trimmed_mean`` leaves out the ``floor(trim * n)`` smallest and as many largest
    rows, so of equal values only as many go as needed.  ``mad`` is 1.4826 times
    the median distance from the median, ``se`` the standard error of the mean.
    ``skew`` and ``kurtosis`` (above that of a normal) use the sample standard
    deviation, and are null if all values are equal."""
    keys = _cols(keys)
    named = df.select(*keys, (F.to_json(F.struct(*keys)) if keys else F.lit("{}")).alias("group"), F.col(col).cast("double").alias("x")).filter("x is not null")
    ranked = stored(_ranked_values(named.select("group", "x", F.lit(1).alias("copies"))), "ranked-values")
    cut = F.floor(F.col("n") * trim)
    kept = F.greatest(F.lit(0), F.least("through", F.col("n") - cut) - F.greatest(F.col("through") - F.col("copies"), cut))
    middle = ranked.groupBy("group").agg(_median().alias("median"), (F.sum(F.col("x") * kept) / F.sum(kept)).alias("trimmed_mean"))
    distances = ranked.join(middle, "group").select("group", F.abs(F.col("x") - F.col("median")).alias("x"), "copies")
    spread = _ranked_values(distances).groupBy("group").agg((1.4826 * _median()).alias("mad"))
    n = F.col("n")
    moments = named.groupBy("group", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"), F.skewness("x").alias("_skew"), F.kurtosis("x").alias("_kurtosis"),
        (F.min("x") < F.max("x")).alias("_varies"),
    )
    varies = F.col("_varies")
    return moments.join(middle, "group").join(spread, "group").select(
        *keys, "n", "mean", "sd", "median", "trimmed_mean", "mad",
        F.when(varies, F.col("_skew") * F.pow((n - 1) / n, 1.5)).alias("skew"),
        F.when(varies, (F.col("_kurtosis") + 3) * F.pow((n - 1) / n, 2) - 3).alias("kurtosis"),
        (F.col("sd") / F.sqrt(n)).alias("se"),
    )


def global_agg(df: DataFrame, col: str) -> DataFrame:
    """Count, sum, mean, min and max of a column over the whole table."""
    return df.agg(
        F.count(col).alias("n"), F.sum(col).alias("sum"), F.avg(col).alias("mean"), F.min(col).alias("min"), F.max(col).alias("max")
    )


def count_distinct(df: DataFrame, cols: list[str], keys=()) -> DataFrame:
    """Exact distinct counts of each column, overall or per group."""
    aggs = [F.count_distinct(c).alias(f"n_{c}") for c in cols]
    return df.groupBy(*_cols(keys)).agg(*aggs) if keys else df.agg(*aggs)


def explode_counts(df: DataFrame, col: str, name: str = "value") -> DataFrame:
    """Frequency of each element of a list column (an element repeated in one
    list counts each time)."""
    return df.select(F.explode(col).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("n"))
