"""Business-review jobs: restaurant ingestion, category tags and TF-IDF,
content-based and item-item recommendations, business similarity, review
tokens and lexicon sentiment, leaderboards, cross-validated rating models and
a kernel density of business locations.

Rows that are equal in review_id are copies, so one row per review_id is kept.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import parse_utc_timestamp
from kestrel.functions.text import normalize_name, split_list, word_tokens
from kestrel.operators import recommend as rec
from kestrel.operators import stats
from kestrel.operators import text as tx
from kestrel.operators.item_cosines import item_cosines
from kestrel.operators.windows import bucketed_row_number, global_row_index
from kestrel.plans.inspections import visit_grade_in_force
from kestrel.sources.scans import csv_scan
from kestrel.sources.sinks import csv_sink, parquet_sink
from kestrel.sources.tables import job_path, read_table

REVIEWS = "review_id string, user_id string, business_id string, stars double, review_date string"
BUSINESSES = "business_id string, name string, categories string"
RESTAURANT_MARKERS = ["Restaurants", "Food"]
# Lexicon of positive review words.
POSITIVE = ["good", "great", "nice", "friendly", "fresh", "tasty", "excellent", "amazing", "love", "best"]
# Lexicon of negative review words.
NEGATIVE = ["bad", "awful", "slow", "rude", "cold", "dirty", "terrible", "bland", "hate", "worst"]


def distinct_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews").dropDuplicates(["review_id"])


def restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Businesses whose category list holds a restaurant marker, with their
    remaining tags; places left with no tag are dropped."""
    biz = read_table(spark, root, "businesses", BUSINESSES).select("business_id", "name", split_list("categories", ",").alias("_items"))
    markers = F.array(*[F.lit(m) for m in RESTAURANT_MARKERS])
    tags = F.filter("_items", lambda t: ~t.isin(RESTAURANT_MARKERS))
    return biz.filter(F.arrays_overlap("_items", markers)).select("business_id", "name", tags.alias("tags")).filter(
        F.size("tags") > 0
    )


def restaurant_reviews_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Keep reviews of restaurants, drop repeats, parse dates; write the review
    and restaurant tables for later jobs."""
    rest = parquet_sink(restaurants(spark, root), job_path(spark, root, "restaurant_reviews_ingest", "restaurants"))
    kept = read_table(spark, root, "reviews", REVIEWS).join(rest.select("business_id"), "business_id", "left_semi")
    rv = kept.dropDuplicates(["review_id"]).select("review_id", "user_id", "business_id", "stars", parse_utc_timestamp("review_date").alias("review_ts"))
    return parquet_sink(rv, job_path(spark, root, "restaurant_reviews_ingest", "reviews"))


def restaurant_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    rest = restaurants(spark, root)
    n = rest.agg(F.count(F.lit(1)).alias("_N"))
    per_tag = rest.select("business_id", F.explode(F.array_distinct("tags")).alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_businesses")
    )
    return per_tag.crossJoin(F.broadcast(n)).select("tag", "n_businesses", (F.col("n_businesses") / F.col("_N")).alias("share"))


def _tfidf(spark: SparkSession, root: str) -> DataFrame:
    rest = restaurants(spark, root)
    terms = rest.select("business_id", F.explode(F.transform("tags", lambda t: F.lower(t))).alias("term"))
    return tx.tfidf(terms, "business_id", "term")


def restaurant_tag_tfidf(spark: SparkSession, root: str) -> DataFrame:
    return _tfidf(spark, root)


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    """r(u, b): mean stars of a user's reviews of a business."""
    return distinct_reviews(spark, root).groupBy("user_id", "business_id").agg(F.avg("stars").alias("r"))


def business_cosine_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine between zero-filled business columns of r(u, b) for all pairs with a common reviewer."""
    return item_cosines(_ratings(spark, root), "user_id", "business_id", "r").toDF("business_a", "business_b", "similarity")


def item_item_recommend_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Unseen businesses scored by ``sum sim(b, c) r(u, b) / sum r(u, b)``."""
    return rec.item_item_top_n(_ratings(spark, root), 3, "user_id", "business_id", "r")


def content_recommend_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Unseen restaurants ranked by cosine between a user's liked-tag profile
    (mean TF-IDF vector of liked restaurants) and each restaurant's vector.

    Profiles are built with aggregates over ``(user, term)``; the scoring
    against every restaurant runs in tasks against restaurant vectors shipped
    in bounded chunks, so users and restaurants sharing a popular tag are
    never paired as rows."""

    weights = _tfidf(spark, root)
    terms = global_row_index(weights.select("term").distinct(), ["term"], "idx").withColumn("idx", F.col("idx") - 1)
    weights = weights.join(terms, "term")
    reviews = distinct_reviews(spark, root).select("user_id", "business_id", "stars")
    liked = reviews.filter(F.col("stars") >= 4).join(weights.select("business_id").distinct(), "business_id", "left_semi")
    liked = liked.select("user_id", "business_id").distinct()
    n_liked = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("_k"))
    profile = liked.join(weights, "business_id").groupBy("user_id", "idx").agg(F.sum("weight").alias("_s")).join(
        n_liked, "user_id"
    ).select("user_id", "idx", (F.col("_s") / F.col("_k")).alias("value"))
    items = weights.select("business_id", "idx", F.col("weight").alias("value"))
    seen = reviews.select("user_id", "business_id").distinct()
    return rec.sparse_cosine_top_n(profile, items, seen, 3, user="user_id", item="business_id")


def review_tokens(spark: SparkSession, root: str) -> DataFrame:
    return tx.tokens(distinct_reviews(spark, root), "review_id", word_tokens("text"))


def _sentiment(spark: SparkSession, root: str) -> DataFrame:
    words = word_tokens("text")
    return distinct_reviews(spark, root).select(
        "review_id", "business_id", "review_date", "stars", "useful", "funny", "cool", F.size(words).alias("n_words"),
        tx.lexicon_counts(words, POSITIVE).alias("n_pos"), tx.lexicon_counts(words, NEGATIVE).alias("n_neg"),
    ).withColumn("polarity", F.col("n_pos") - F.col("n_neg"))


def review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return _sentiment(spark, root).select(
        "review_id", *[F.col(c).cast("int") for c in ("n_words", "n_pos", "n_neg", "polarity")]
    )


def sentiment_by_stars(spark: SparkSession, root: str) -> DataFrame:
    return _sentiment(spark, root).groupBy("stars").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("polarity").alias("mean_polarity"),
        F.avg(((F.col("n_pos") + F.col("n_neg")) > 0).cast("double")).alias("scored_share"),
    )


def business_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    per = distinct_reviews(spark, root).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars")
    ).filter(F.col("n_reviews") >= 20)
    order = [F.desc("mean_stars"), F.desc("n_reviews"), F.asc("business_id")]
    top = per.orderBy(*order).limit(10)
    names = read_table(spark, root, "businesses").select("business_id", "name")
    # ten rows: ranking them needs no partitioning
    return top.join(names, "business_id", "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "business_id", "name", "n_reviews", "mean_stars"
    )


def business_density_grid(spark: SparkSession, root: str, h: float = 0.05, reach: float = 0.2, step: float = 0.01) -> DataFrame:
    """Gaussian kernel density of business locations on a 0.01-degree grid.

    Each business is exploded to the grid points within ``reach`` in both
    axes (a fixed 41 x 41 stencil), and contributions are summed per point,
    so the work grows with the number of businesses, never with a dense grid."""
    pts = read_table(spark, root, "businesses").select("longitude", "latitude")
    n = pts.agg(F.count(F.lit(1)).alias("_n"))
    k = int(round(reach / step))
    offsets = F.sequence(F.lit(-k - 1), F.lit(k + 1))
    cells = pts.select(
        "longitude", "latitude",
        F.explode(offsets).alias("_i"),
    ).select(
        "longitude", "latitude", "_i", F.explode(offsets).alias("_j"),
    )
    gx = F.round(F.floor(F.col("longitude") / step) + F.col("_i"))
    gy = F.round(F.floor(F.col("latitude") / step) + F.col("_j"))
    grid = cells.select("longitude", "latitude", gx.cast("long").alias("_gx"), gy.cast("long").alias("_gy"))
    dx = F.col("_gx") * step - F.col("longitude")
    dy = F.col("_gy") * step - F.col("latitude")
    inside = grid.filter((F.abs(dx) <= reach + 1e-9) & (F.abs(dy) <= reach + 1e-9))
    kern = F.exp(-(dx * dx + dy * dy) / (2 * h * h))
    dens = inside.groupBy("_gx", "_gy").agg(F.sum(kern).alias("_s")).crossJoin(F.broadcast(n))
    return dens.select(
        F.round(F.col("_gx") * step, 2).alias("lon"), F.round(F.col("_gy") * step, 2).alias("lat"),
        (F.col("_s") / (2 * math.pi * h * h * F.col("_n"))).alias("density"),
    )


# --------------------------------------------------------------------------
# cross-validated rating models
# --------------------------------------------------------------------------

FOLD_SEED = 2024
N_FOLDS = 5


def numbered_id(df: DataFrame, col: str, name: str) -> DataFrame:
    """Number the distinct values of a string id, for MLlib models that need
    32-bit integer ids."""
    ids = global_row_index(df.select(col).distinct(), [col], name)
    return df.join(ids.withColumn(name, F.col(name).cast("int")), col)


def review_model_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold RMSE and MAE of the global mean, the bias baseline (clipped to
    [1, 5]), item neighbours (cosine over common raters, k 20) and a biased
    factor model, on mean stars per (user, business).  Folds come from a keyed
    draw with seed ``FOLD_SEED``; the folds and fold metrics are written."""
    from kestrel.functions.keyed import keyed_bucket
    from kestrel.sources.sinks import metrics_sink

    ratings = _ratings(spark, root)
    ratings = numbered_id(ratings, "user_id", "_uid")
    ratings = numbered_id(ratings, "business_id", "_bid").withColumn(
        "fold", keyed_bucket(FOLD_SEED, N_FOLDS, "user_id", "business_id")
    )
    ratings = parquet_sink(ratings, job_path(spark, root, "review_model_cross_validation", "folds"))
    per_fold = []
    for f in range(N_FOLDS):
        train, test = ratings.filter(F.col("fold") != f), ratings.filter(F.col("fold") == f)
        pairs = test.select("_uid", "_bid", "r")
        base = rec.bias_baseline(train, pairs, 1.0, 5.0, user="_uid", item="_bid", rating="r")
        knn = rec.item_knn_predict(train, pairs, 20, user="_uid", item="_bid", rating="r")
        mf = rec.biased_factorization(train, pairs, factors=10, lo=1.0, hi=5.0, user="_uid", item="_bid", rating="r")
        for name, df, p in (("global_mean", base, "mu"), ("baseline", base, "prediction"), ("item_knn", knn, "prediction"),
                            ("biased_mf", mf, "prediction")):
            e = F.col("r") - F.col(p)
            per_fold.append(df.agg(F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae")).select(
                F.lit(name).alias("model"), F.lit(f).alias("fold"), "rmse", "mae"))
    folds = reduce(lambda a, b: a.unionByName(b), per_fold)
    folds = metrics_sink(folds, job_path(spark, root, "review_model_cross_validation", "fold_metrics"))
    summary = folds.groupBy("model").agg(
        F.avg("rmse").alias("rmse_mean"), F.stddev_pop("rmse").alias("rmse_sd"),
        F.avg("mae").alias("mae_mean"), F.stddev_pop("mae").alias("mae_sd"),
    )
    # one row per model: a handful of rows
    return summary.withColumn("rank", F.row_number().over(Window.orderBy("rmse_mean", "model")).cast("int"))


def reviews_csv_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Hand the review table over as compressed CSV files and load these back:
    every row as it was, with its quotes, line breaks and empty texts."""
    reviews = read_table(spark, root, "reviews")
    path = job_path(spark, root, "reviews_csv_exchange", "reviews")
    csv_sink(reviews, path, compression="gzip")
    return csv_scan(spark, path, reviews.schema)


def business_sentiment_progression(spark: SparkSession, root: str, size: int = 80) -> DataFrame:
    """How the sentiment of each business's reviews develops, in blocks of 80
    reviews.  Reviews are numbered per month, so that one business with many
    of them is numbered by several tasks."""
    month = F.substring("review_date", 1, 7)
    numbered = bucketed_row_number(_sentiment(spark, root), "business_id", ["review_date", "review_id"], month, "_place")
    return numbered.groupBy("business_id", F.floor(F.col("_place") / size).cast("int").alias("block")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.col("n_pos") + F.col("n_neg")).cast("long").alias("n_scored"),
        F.sum("polarity").cast("long").alias("sentiment"),
    )


def review_stars_backward_elimination(spark: SparkSession, root: str) -> DataFrame:
    """Which traits of a review explain its stars?  Drops the weakest term of a
    regression until all that remain are significant, and writes each review's
    prediction and residual under the final model."""
    traits = _sentiment(spark, root).withColumn("review_year", F.substring("review_date", 1, 4).cast("int"))
    names = ["useful", "funny", "cool", "review_year", "n_words", "n_pos", "n_neg"]
    terms = {"intercept": F.lit(1.0)} | {name: F.col(name).cast("double") for name in names}
    fit = stats.backward_elimination(traits, "stars", terms)
    final = {r.term: r.estimate for r in fit.filter("dropped_in is null").collect()}
    explained = stats.regression_residuals(traits, "stars", final, terms)
    parquet_sink(explained.select("review_id", "stars", "prediction", "residual"), job_path(spark, root, "review_stars_backward_elimination", "residuals"))
    p_value = F.when(F.col("p_value") < 1e-12, 0.0).otherwise(F.col("p_value"))
    return fit.select("term", "dropped_in", "estimate", "std_error", "t", p_value.alias("p_value"))


def review_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """How does the sentiment of reviews move over the years?  A smooth trend with
    a value for the first day of each month, months without reviews included."""
    day = F.to_date(F.substring("review_date", 1, 10))
    told = _sentiment(spark, root).select(day.alias("day"), F.unix_date(day).alias("x"), "polarity")
    ends = told.agg(F.trunc(F.min("day"), "month").alias("low"), F.trunc(F.max("day"), "month").alias("high"))
    months = ends.select(F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("month")).withColumn("g", F.unix_date("month").cast("double"))
    counts = told.groupBy(F.trunc("day", "month").alias("month")).agg(F.count(F.lit(1)).alias("n_reviews"))
    trend = stats.smooth_trend(told, "x", "polarity", months)
    return trend.join(counts, "month", "left").select("month", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), "trend")


def stars_by_grade_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Do guests give fewer stars while a restaurant has a worse inspection grade?
    Stars by the grade in force on the day of the review, over the places whose
    name one business and one inspected restaurant share.

    A restaurant's visits travel as one short list, so each review finds its
    latest earlier visit without being joined to every visit."""
    only = lambda ids: F.when(F.count_distinct(ids) == 1, F.min(ids)).alias(ids)
    businesses = read_table(spark, root, "businesses").groupBy(normalize_name("name").alias("_name")).agg(only("business_id"))
    inspected = read_table(spark, root, "inspections").groupBy(normalize_name("dba").alias("_name")).agg(only("camis"))
    places = businesses.join(inspected, "_name").filter("business_id is not null and camis is not null")
    visits = visit_grade_in_force(spark, root).groupBy("camis").agg(F.collect_list(F.struct("visit_date", "grade_in_force")).alias("_visits"))
    history = places.join(visits, "camis", "left").select("business_id", "_visits")
    day = F.to_date(F.substring("review_date", 1, 10))
    reviews = distinct_reviews(spark, root).select("business_id", "stars", day.alias("_day")).join(history, "business_id")
    latest = F.array_max(F.filter("_visits", lambda v: v["visit_date"] <= F.col("_day")))
    return reviews.groupBy(latest["grade_in_force"].alias("grade")).agg(
        F.count_distinct("business_id").alias("n_places"), F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars")
    )
