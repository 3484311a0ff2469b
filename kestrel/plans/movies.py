"""Movie-rating jobs: validation and cleaning of raw ratings, the keyed holdout,
bias baselines, top-N lists and their evaluation, tag-genome vectors, and
time-ordered summaries.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
raw tables, and returns a DataFrame.  Jobs that the data team runs to
produce tables also write them below the session's shared output folder.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import epoch_of_date, utc_date_from_epoch, utc_timestamp_from_epoch
from kestrel.functions.keyed import keyed_uniform
from kestrel.functions.vectors import genre_set
from kestrel.operators import recommend as rec
from kestrel.operators.cleaning import dedupe_latest
from kestrel.operators.quality import compare_tables
from kestrel.operators.stats import spearman_within
from kestrel.operators.windows import bucketed_row_number, streak_lengths
from kestrel.sources.catalog import inline_table
from kestrel.sources.sinks import convert_once, metrics_sink, parquet_sink
from kestrel.sources.tables import input_version, job_path, materialize, read_table

RATINGS_SCHEMA = "user_id long, movie_id long, rating float, ts long"
LIKE = 4.0
LO, HI = 0.5, 5.0


# --------------------------------------------------------------------------
# validation, cleaning and the holdout
# --------------------------------------------------------------------------


def valid_rating(col: Column | str = "rating") -> Column:
    """Not null and a multiple of 0.5 from 0.5 to 5.0."""
    c = F.col(col) if isinstance(col, str) else col
    doubled = c.cast("double") * 2
    return c.isNotNull() & (c >= LO) & (c <= HI) & (doubled == F.floor(doubled))


def rating_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Raw ratings with ``reason``: the first failing rule among null_rating,
    bad_rating and unknown_movie, or null for a valid row."""
    known = movies.select("movie_id", F.lit(True).alias("_known"))
    r = ratings.join(known, "movie_id", "left")
    reason = (
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~valid_rating("rating"), F.lit("bad_rating"))
        .when(F.col("_known").isNull(), F.lit("unknown_movie"))
    )
    return r.select("user_id", "movie_id", "rating", "ts", reason.alias("reason"))


def clean_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id) of valid ratings of known movies: the row
    with the greatest ts, then the greatest rating."""
    valid = ratings.filter(valid_rating("rating")).join(movies.select("movie_id"), "movie_id", "left_semi")
    return latest_rating(valid)


def latest_rating(valid: DataFrame) -> DataFrame:
    """Latest (greatest ts, then greatest rating) of valid ratings per pair.

    A valid rating is a whole number of half stars (1..10 halves), so
    ``ts * 16 + halves`` orders rows by ts, then rating, in one long: its
    ``max`` runs as a hash aggregate with map-side combining, where a
    ``max(struct)`` would need a sort-based aggregate."""
    packed = F.col("ts") * 16 + (F.col("rating") * 2).cast("long")
    agg = valid.groupBy("user_id", "movie_id").agg(F.max(packed).alias("_p"))
    return agg.select(
        "user_id", "movie_id",
        (F.pmod(F.col("_p"), F.lit(16)) / 2.0).cast("float").alias("rating"),
        F.floor(F.col("_p") / 16).cast("long").alias("ts"),
    )


def is_test(user: str = "user_id", item: str = "movie_id") -> Column:
    """Keyed 80/20 holdout: test when (user*31 + item) mod 5 = 0."""
    return F.pmod(F.col(user) * 31 + F.col(item), F.lit(5)) == 0


def with_split(clean: DataFrame) -> DataFrame:
    return clean.withColumn("split", F.when(is_test(), F.lit("test")).otherwise(F.lit("train")))


def load_clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean ratings of the tables in ``root``, computed once per version
    of the raw ratings and movies and then read back by every job, so the
    dedupe of the largest table is not repeated for each branch of a plan."""
    version = input_version(spark, root, ["ratings", "movies"])
    path = job_path(spark, root, "clean_ratings", f"v{version}")
    clean = clean_ratings(read_table(spark, root, "ratings"), read_table(spark, root, "movies"))
    return materialize(spark, clean, path)


def load_split(spark: SparkSession, root: str):
    clean = load_clean(spark, root)
    return clean.filter(~is_test()), clean.filter(is_test())


# --------------------------------------------------------------------------
# ingestion jobs
# --------------------------------------------------------------------------


def ratings_clean(spark: SparkSession, root: str) -> DataFrame:
    """Validate, quarantine invalid rows with a reason, and write the clean table."""
    checked = rating_checks(read_table(spark, root, "ratings"), read_table(spark, root, "movies"))
    parquet_sink(checked.filter(F.col("reason").isNotNull()), job_path(spark, root, "ratings_clean", "quarantine"))
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    return parquet_sink(latest_rating(valid), job_path(spark, root, "ratings_clean", "clean"))


def ratings_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each data rule of the raw ratings table, all five rules listed."""
    ratings = read_table(spark, root, "ratings")
    known = read_table(spark, root, "movies").select("movie_id", F.lit(True).alias("_known"))
    per_rule = ratings.join(known, "movie_id", "left").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.col("rating").isNotNull() & ~valid_rating("rating")).alias("bad_rating"),
        F.count_if(F.col("_known").isNull()).alias("unknown_movie"),
    )
    # one shuffle of the raw rows gives both distinct counts: distinct pairs are
    # the groups, distinct rows the distinct (rating, ts) structs within them
    per_pair = ratings.groupBy("user_id", "movie_id").agg(F.count_distinct(F.struct("rating", "ts")).alias("_rows"))
    distinct = per_pair.agg(F.count(F.lit(1)).alias("_distinct_pairs"), F.sum("_rows").alias("_distinct_rows"))
    one = per_rule.crossJoin(distinct)
    rules = [
        ("null_rating", F.col("null_rating")),
        ("bad_rating", F.col("bad_rating")),
        ("unknown_movie", F.col("unknown_movie")),
        ("repeated_row", F.col("total_rows") - F.col("_distinct_rows")),
        ("repeated_pair", F.col("total_rows") - F.col("_distinct_pairs")),
    ]
    stacked = one.select(
        "total_rows",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), v.alias("violations")) for r, v in rules])).alias("_r"),
    )
    return stacked.select("_r.rule", F.col("_r.violations").cast("long").alias("violations"), "total_rows")


def ratings_to_parquet_once(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Copy the delivered ratings, read with the declared schema, to Parquet once;
    an existing copy is reused unless ``force``."""
    source = spark.read.schema(RATINGS_SCHEMA).parquet(f"{root.rstrip('/')}/ratings.parquet")
    return convert_once(spark, source, job_path(spark, root, "ratings_to_parquet_once", "ratings"), force)


def rating_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Keyed disjoint split of the clean ratings; writes train and test tables."""
    split = with_split(load_clean(spark, root)).select("user_id", "movie_id", "rating", "split")
    written = parquet_sink(split, job_path(spark, root, "rating_train_test_split", "ratings"), by="split")
    return written.select("user_id", "movie_id", "rating", "split")


def movie_ratings_views(spark: SparkSession, root: str) -> DataFrame:
    """Load ratings and movies as catalog tables, define a joined view and a view
    of rated rows, list the views, and return the rated view."""
    from kestrel.sources.catalog import load_external_table

    db = "kestrel_movies"
    location = job_path(spark, root, "movie_ratings_views", "tables")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    load_external_table(spark, f"{db}.ratings", read_table(spark, root, "ratings"), f"{location}/ratings")
    load_external_table(spark, f"{db}.movies", read_table(spark, root, "movies"), f"{location}/movies")
    spark.sql(
        f"""CREATE OR REPLACE TEMP VIEW movie_ratings_joined AS
        SELECT r.user_id, r.movie_id, m.title, r.rating, r.ts
        FROM {db}.ratings r JOIN {db}.movies m ON r.movie_id = m.movie_id"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMP VIEW movie_ratings_rated AS
        SELECT * FROM movie_ratings_joined WHERE rating IS NOT NULL"""
    )
    listed = {t.name for t in spark.catalog.listTables() if t.tableType == "TEMPORARY"}
    assert {"movie_ratings_joined", "movie_ratings_rated"} <= listed
    return spark.table("movie_ratings_rated").select(
        "user_id", "movie_id", "title", "rating", utc_timestamp_from_epoch("ts").alias("rated_at")
    )


# --------------------------------------------------------------------------
# descriptive reports
# --------------------------------------------------------------------------


def matrix_density(spark: SparkSession, root: str) -> DataFrame:
    return rec.matrix_density(load_clean(spark, root))


def liked_coverage(spark: SparkSession, root: str) -> DataFrame:
    return rec.liked_coverage(load_clean(spark, root), LIKE)


def rating_activity_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return rec.activity_percentiles(load_clean(spark, root), "user_id")


def prune_interactions(spark: SparkSession, root: str) -> DataFrame:
    pruned = rec.prune_interactions(load_clean(spark, root), top_items=2000, min_user=20, min_item=5)
    return pruned.select("user_id", "movie_id", "rating")


def cold_start_report(spark: SparkSession, root: str) -> DataFrame:
    train, test = load_split(spark, root)
    return rec.cold_start_report(train, test)


def movie_genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue movies and clean ratings per genre; ratings are summed per
    movie before the genre explode, so the explode multiplies movies, not rows."""
    movies = read_table(spark, root, "movies")
    genres = movies.select("movie_id", F.explode(genre_set("genres")).alias("genre"))
    per_movie = load_clean(spark, root).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("rating").cast("double")).alias("_s")
    )
    j = genres.join(per_movie, "movie_id", "left")
    return j.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_ratings"),
        F.try_divide(F.sum("_s"), F.sum("_n")).alias("mean_rating"),
    )


def daily_rating_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Daily clean-rating counts and their 7-row moving average.  The window
    runs over one row per day (a calendar-sized frame), not over ratings."""
    daily = load_clean(spark, root).groupBy(utc_date_from_epoch("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings")
    )
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return daily.select(
        "day",
        "n_ratings",
        F.when(F.count(F.lit(1)).over(w) == 7, F.avg("n_ratings").over(w)).alias("moving_avg"),
    )


def movie_ytd_average(spark: SparkSession, root: str) -> DataFrame:
    """Per movie, mean clean rating since 1 January of its latest rating's year."""
    clean = load_clean(spark, root)
    latest = clean.groupBy("movie_id").agg(F.max("ts").alias("_latest"))
    year = F.year(utc_date_from_epoch("_latest"))
    start = epoch_of_date(F.make_date(year, F.lit(1), F.lit(1)))
    bounds = latest.select("movie_id", year.alias("year"), start.alias("_start"))
    return (
        clean.join(bounds, "movie_id")
        .filter(F.col("ts") >= F.col("_start"))
        .groupBy("movie_id", "year")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("ytd_mean"))
        .select("movie_id", F.col("year").cast("int"), "n", "ytd_mean")
    )


def like_streaks(spark: SparkSession, root: str) -> DataFrame:
    clean = load_clean(spark, root)
    # 30-day buckets of ts split a long rating history over tasks
    month = F.floor(F.col("ts") / F.lit(30 * 86400))
    return streak_lengths(clean, "user_id", ["ts", "movie_id"], F.col("rating") >= LIKE, bucket=month)


# --------------------------------------------------------------------------
# bias baseline and its evaluations
# --------------------------------------------------------------------------


def bias_baseline_vs_mean(spark: SparkSession, root: str) -> DataFrame:
    """Does a user-and-movie bias baseline beat the global mean on the holdout?"""
    train, test = load_split(spark, root)
    scored = rec.bias_baseline(train, test, LO, HI)
    e_mean = F.col("rating") - F.col("mu")
    e_base = F.col("rating") - F.col("prediction")
    m = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(e_mean * e_mean)).alias("rmse_mean"),
        F.avg(F.abs(e_mean)).alias("mae_mean"),
        F.sqrt(F.avg(e_base * e_base)).alias("rmse_base"),
        F.avg(F.abs(e_base)).alias("mae_base"),
    )
    rows = F.array(
        F.struct(F.lit("global_mean").alias("model"), F.col("rmse_mean").alias("rmse"), F.col("mae_mean").alias("mae")),
        F.struct(F.lit("baseline").alias("model"), F.col("rmse_base").alias("rmse"), F.col("mae_base").alias("mae")),
    )
    return m.select("n_test", "rmse_mean", F.explode(rows).alias("_m")).select(
        "_m.model",
        "n_test",
        "_m.rmse",
        "_m.mae",
        (100.0 * (1.0 - F.col("_m.rmse") / F.col("rmse_mean"))).alias("gain_pct"),
    )


def baseline_impute_popular(spark: SparkSession, root: str) -> DataFrame:
    """Fill each user's missing ratings of the 50 most-rated movies with the
    rounded bias baseline fitted on all clean ratings."""
    clean = load_clean(spark, root)
    popular = (
        clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), F.asc("movie_id")).limit(50)
    ).select("movie_id")
    # the 50 popular ids are a bounded list: every user gets one row per id
    popular_ids = [r["movie_id"] for r in popular.collect()]
    grid = clean.select("user_id").distinct().withColumn("movie_id", F.explode(F.array(*[F.lit(i) for i in popular_ids])))
    scored = rec.bias_baseline(clean, grid, 1.0, 5.0).join(clean.select("user_id", "movie_id", "rating"), ["user_id", "movie_id"], "left")
    return scored.select(
        "user_id",
        "movie_id",
        F.coalesce(F.col("rating").cast("double"), F.bround("prediction", 0)).alias("rating"),
        F.col("rating").isNull().alias("imputed"),
    )


def _test_predictions(spark: SparkSession, root: str):
    train, test = load_split(spark, root)
    return train, test, rec.bias_baseline(train, test, LO, HI)


def ranking_metrics_at_k(spark: SparkSession, root: str) -> DataFrame:
    _, _, preds = _test_predictions(spark, root)
    out = rec.ranking_metrics(preds, [5, 10, 20], LIKE)
    return out.select(F.col("k").cast("int"), "precision", "recall", "ndcg", "n_users")


def _train_top_n(train: DataFrame, n: int, for_users: DataFrame | None = None) -> DataFrame:
    """Best ``n`` stand-in scores per train user (of ``for_users``, if given) among
    movies with a train rating that the user has not rated in train."""
    mu, um, im = rec.bias_terms(train)
    if for_users is not None:
        um = um.join(for_users, "user_id", "left_semi")
    users = um.select("user_id", F.col("_user_mean").alias("offset"))
    items = im.crossJoin(F.broadcast(mu)).select("movie_id", (F.col("_item_mean") - F.col("mu")).alias("item_score"))
    return rec.unseen_top_n(users, train.select("user_id", "movie_id"), items, n, LO, HI)


def _movie_sets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies").select("movie_id", genre_set("genres").alias("_set"))


def list_diversity(spark: SparkSession, root: str) -> DataFrame:
    train, _ = load_split(spark, root)
    top = _train_top_n(train, 10)
    return rec.list_diversity(top, _movie_sets(spark, root))


def diversity_rerank_top10(spark: SparkSession, root: str) -> DataFrame:
    train, _ = load_split(spark, root)
    pool = _train_top_n(train, 200)
    return rec.diversity_rerank(pool, _movie_sets(spark, root), n=10, weight=0.25)


def catalog_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    train, test = load_split(spark, root)
    top = _train_top_n(train, 10)
    relevant = test.filter(F.col("rating") >= LIKE).select("user_id", "movie_id")
    rel_counts = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rel"))
    hits = relevant.join(top.select("user_id", "movie_id"), ["user_id", "movie_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_hits")
    )
    per_user = rel_counts.join(hits, "user_id", "left").select(
        (F.coalesce("_hits", F.lit(0)) / 10.0).alias("p"), (F.coalesce("_hits", F.lit(0)) / F.col("_rel")).alias("r")
    )
    return per_user.agg(
        F.avg("p").alias("precision_at_10"), F.avg("r").alias("recall_at_10"), F.count(F.lit(1)).alias("n_users")
    )


def diversity_accuracy_tradeoff(spark: SparkSession, root: str) -> DataFrame:
    """Does reranking for genre diversity cost accuracy?  Precision, recall,
    diversity and mean score of the top tens before and after, over the users
    who liked a held-out movie and have a candidate.

    The liked movies, the candidates and the lists are each written once, since
    several steps read them."""
    train, test = load_split(spark, root)

    def written(df: DataFrame, table: str) -> DataFrame:
        return parquet_sink(df, job_path(spark, root, "diversity_accuracy_tradeoff", table))

    relevant = written(test.filter(F.col("rating") >= LIKE).select("user_id", "movie_id"), "relevant")
    n_relevant = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("_relevant"))
    pool = written(_train_top_n(train, 200, n_relevant), "candidates")
    sets = _movie_sets(spark, root)

    def measured(version: str, top: DataFrame) -> DataFrame:
        top = written(top, version)
        hits = relevant.join(top, ["user_id", "movie_id"], "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("_hits"))
        users = rec.list_diversity(top, sets).join(n_relevant, "user_id").join(hits, "user_id", "left").fillna(0, ["_hits"])
        return users.agg(
            F.avg(F.col("_hits") / 10).alias("precision_at_10"), F.avg(F.col("_hits") / F.col("_relevant")).alias("recall_at_10"),
            F.avg("diversity").alias("diversity"), F.avg("mean_score").alias("mean_score"), F.count(F.lit(1)).alias("n_users"),
        ).select(F.lit(version).alias("version"), "*")

    reranked = rec.diversity_rerank(pool, sets, n=10, weight=0.25)
    return measured("base", pool.filter("rank <= 10")).unionByName(measured("reranked", reranked))


def recommendations_wide(spark: SparkSession, root: str) -> DataFrame:
    train, _ = load_split(spark, root)
    top = _train_top_n(train, 3)
    titles = read_table(spark, root, "movies").select("movie_id", "title")
    wide = rec.recommendations_wide(top, titles, 3)
    users = train.select("user_id").distinct()
    return users.join(wide, "user_id", "left")


# --------------------------------------------------------------------------
# tag genome
# --------------------------------------------------------------------------


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    return rec.tag_vectors(read_table(spark, root, "tag_genome"))


def genome_tag_vectors(spark: SparkSession, root: str) -> DataFrame:
    return _vectors(spark, root).select("movie_id", "vector", F.col("n_tags").cast("int"))


def _profiles(train: DataFrame, vectors: DataFrame) -> DataFrame:
    liked = train.filter(F.col("rating") >= LIKE)
    return rec.user_profiles(liked, vectors, min_liked=3)


def user_genome_profiles(spark: SparkSession, root: str) -> DataFrame:
    train, _ = load_split(spark, root)
    return _profiles(train, _vectors(spark, root))


def hybrid_genome_rerank(spark: SparkSession, root: str) -> DataFrame:
    """Blend scaled baseline predictions with profile-to-movie tag cosine.  Writes
    the blended scores, and a report of their number and of the users among
    them that have a profile."""
    train, _, preds = _test_predictions(spark, root)
    vectors = _vectors(spark, root)
    profiles = _profiles(train, vectors)
    blended = parquet_sink(rec.hybrid_rerank(preds, profiles, vectors, 0.7, LO, HI), job_path(spark, root, "hybrid_genome_rerank", "scores"))
    known = blended.select("user_id").distinct().join(profiles, "user_id", "left_semi")
    report = blended.agg(F.count(F.lit(1)).alias("rows_blended")).crossJoin(known.agg(F.count(F.lit(1)).alias("users_with_profile")))
    metrics_sink(report, job_path(spark, root, "hybrid_genome_rerank", "report"))
    return blended


def hybrid_rank_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Does the blend rank a user's held-out movies closer to the user's own
    ratings than the prediction alone?  Rank correlations of both, for users with
    three held-out movies or more."""
    _, test = load_split(spark, root)
    rounded = {c: F.round(c, 9) for c in ("pred_scaled", "hybrid")}
    rated = hybrid_genome_rerank(spark, root).withColumns(rounded).join(test.select("user_id", "movie_id", "rating"), ["user_id", "movie_id"])
    return spearman_within(rated, "user_id", "rating", {"rho_prediction": "pred_scaled", "rho_hybrid": "hybrid"}).filter("n >= 3")


def hybrid_gain_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Does the blend help users with few ratings more than active ones?  Ranking
    quality of the prediction and of the blend, by the power of ten that a
    user's number of training ratings reaches."""
    train, test = load_split(spark, root)
    rated = hybrid_genome_rerank(spark, root).join(test.select("user_id", "movie_id", "rating"), ["user_id", "movie_id"])
    measures = ("precision", "recall", "ndcg")

    def ranked(column: str, ending: str) -> DataFrame:
        per_user = rec.user_ranking_metrics(rated, [5, 10, 20], LIKE, prediction=column)
        return per_user.withColumnsRenamed({m: f"{m}_{ending}" for m in measures})

    both = ranked("pred_scaled", "prediction").join(ranked("hybrid", "hybrid"), ["user_id", "k"])
    activity = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    reached = F.pow(F.lit(10), F.length(F.col("_n").cast("string")) - 1).cast("long")
    classed = both.join(activity, "user_id", "left").withColumn("min_ratings", F.coalesce(reached, F.lit(0).cast("long")))
    means = [F.avg(f"{m}_{ending}").alias(f"{m}_{ending}") for m in measures for ending in ("prediction", "hybrid")]
    return classed.groupBy("min_ratings", "k").agg(F.count(F.lit(1)).alias("n_users"), *means)


# --------------------------------------------------------------------------
# factorisation and neighbour models
# --------------------------------------------------------------------------

ALS_RANK, ALS_ITER, ALS_REG = 10, 10, 0.05
GRID = [(r, reg, 10) for r in (10, 20) for reg in (0.05, 0.10, 0.20)]


def als_holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Fit ALS (rank 10, 10 iterations, reg 0.05) on training ratings, score the
    held-out ratings of known users and movies, and write the training table,
    the predictions and a JSON record of parameters, counts and RMSE."""
    train, test = load_split(spark, root)
    train = parquet_sink(train, job_path(spark, root, "als_holdout_predictions", "train"))
    model = rec.fit_als(train, ALS_RANK, ALS_ITER, ALS_REG)
    preds = rec.als_predict(model, test).select("user_id", "movie_id", "rating", "prediction")
    preds = parquet_sink(preds, job_path(spark, root, "als_holdout_predictions", "predictions"))
    mu = train.agg(F.avg("rating").alias("_mu"))
    e, e0 = F.col("rating") - F.col("prediction"), F.col("rating") - F.col("_mu")
    scored = preds.crossJoin(F.broadcast(mu)).agg(
        F.count(F.lit(1)).alias("scored_rows"), F.sqrt(F.avg(e * e)).alias("rmse"), F.sqrt(F.avg(e0 * e0)).alias("rmse_train_mean")
    )
    counts = train.agg(F.count(F.lit(1)).alias("train_rows")).crossJoin(test.agg(F.count(F.lit(1)).alias("test_rows")))
    metrics = counts.crossJoin(scored).select(
        F.lit(ALS_RANK).alias("rank"), F.lit(ALS_ITER).alias("max_iter"), F.lit(ALS_REG).alias("reg_param"), "*",
        (F.col("test_rows") - F.col("scored_rows")).alias("cold_rows"),
    )
    metrics_sink(metrics, job_path(spark, root, "als_holdout_predictions", "metrics"))
    return preds


def nested_user_samples(train: DataFrame, percents: list[int], seed: str = "user-share") -> DataFrame:
    """Training rows with ``percent``, the smallest of ``percents`` (which end in
    100) whose sample holds the row.  A sample takes that share of each user's
    rows, rounded up, by a keyed draw, so larger samples contain smaller ones."""
    drawn = train.withColumn("_draw", keyed_uniform(seed, "user_id", "movie_id"))
    placed = bucketed_row_number(drawn, "user_id", ["_draw", "movie_id"], F.floor(F.col("_draw") * 16), "_place")
    sizes = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    # place <= ceil(n * percent / 100), in whole numbers
    within = [F.when((F.col("_place") - 1) * 100 < F.col("_n") * p, F.lit(p)) for p in sorted(percents)]
    return placed.join(sizes, "user_id").select(*train.columns, F.coalesce(*within).alias("percent"))


def als_cost_quality_curve(spark: SparkSession, root: str, percents: tuple[int, ...] = (10, 25, 50, 100)) -> DataFrame:
    """Does the factorisation need all ratings?  Its error, coverage and fitting
    time when it learns from a growing share of each user's training ratings.

    Errors are compared on the test pairs that even the smallest sample covers."""
    train, test = load_split(spark, root)
    rows = nested_user_samples(train.select("user_id", "movie_id", "rating"), list(percents))
    rows = parquet_sink(rows, job_path(spark, root, "als_cost_quality_curve", "samples"))
    # a user or movie is covered from the smallest sample that holds one of its rows
    known = {key: rows.groupBy(key).agg(F.min("percent").alias(f"_{key}")) for key in ("user_id", "movie_id")}
    pairs = test.select("user_id", "movie_id", "rating").join(known["user_id"], "user_id", "left").join(known["movie_id"], "movie_id", "left")
    covered_from = F.when(F.col("_user_id").isNotNull() & F.col("_movie_id").isNotNull(), F.greatest("_user_id", "_movie_id"))
    pairs = pairs.select("user_id", "movie_id", "rating", covered_from.alias("percent"))
    pairs = parquet_sink(pairs, job_path(spark, root, "als_cost_quality_curve", "pairs"))
    shared = pairs.filter(F.col("percent") == min(percents))
    error = F.col("rating") - F.col("prediction")
    results = []
    for percent in percents:
        started = time.perf_counter()
        model = rec.fit_als(rows.filter(F.col("percent") <= percent), ALS_RANK, ALS_ITER, ALS_REG)
        seconds = time.perf_counter() - started
        rmse = rec.als_predict(model, shared).agg(F.sqrt(F.avg(error * error))).first()[0]
        results.append((percent, rmse, seconds))
    fits = inline_table(spark, results, "_percent int, rmse double, fit_seconds double")
    inside = F.when(F.col("percent") <= F.col("_percent"), F.lit(1))
    sizes = rows.groupBy("percent").count().join(F.broadcast(fits), F.col("percent") <= F.col("_percent")).groupBy("_percent").agg(F.sum("count").alias("n_train"))
    # a handful of counts per percent is all that meets the list of fits
    counts = pairs.groupBy("percent").count().crossJoin(F.broadcast(fits.select("_percent")))
    coverage = counts.groupBy("_percent").agg((F.coalesce(F.sum(inside * F.col("count")), F.lit(0)) / F.sum("count")).alias("coverage"))
    return fits.join(sizes, "_percent").join(coverage, "_percent", "left").select(
        (F.col("_percent") / 100).alias("fraction"), "n_train", "coverage", "rmse", "fit_seconds"
    )


def als_top_ten_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Top ten unseen catalogue movies per user from ALS fitted on all clean ratings."""
    clean = load_clean(spark, root)
    model = rec.fit_als(clean, ALS_RANK, ALS_ITER, ALS_REG)
    movies = read_table(spark, root, "movies").select("movie_id", "title")
    top = rec.factor_top_n(model, clean.select("user_id", "movie_id"), 10, candidates=movies)
    return top.join(movies, "movie_id").select("user_id", "rank", "movie_id", "title", "score")


def als_grid_search_resumable(spark: SparkSession, root: str, results_path: str | None = None) -> DataFrame:
    """Tune ALS on the training ratings of a tenth of users (user_id mod 10 = 0),
    validating on a fifth of them; each finished setting is appended to
    a results table of this version of the raw tables, settings already recorded
    there are skipped on restart, and the
    best setting is refitted on all training rows to write test predictions."""
    version = input_version(spark, root, ["ratings", "movies"])
    path = results_path or job_path(spark, root, "als_grid_search_resumable", f"settings-v{version}")
    train, test = load_split(spark, root)
    tuning = train.filter(F.pmod(F.col("user_id"), F.lit(10)) == 0)
    is_val = F.pmod(F.floor(F.col("user_id") / 10) + F.floor(F.col("movie_id") / 5), F.lit(5)) == 0
    fit_rows, val_rows = tuning.filter(~is_val), tuning.filter(is_val)
    schema = "rank int, reg_param double, max_iter int, val_rmse double"
    from kestrel.sources.tables import path_exists

    def recorded():
        """Settings with a finished result; a setting without one is fitted again."""
        if not path_exists(spark, path):
            return set()
        rows = spark.read.schema(schema).parquet(path).filter(F.col("val_rmse").isNotNull()).collect()
        return {(r["rank"], round(r["reg_param"], 6), r["max_iter"]) for r in rows}

    done = recorded()
    for rank, reg, iters in GRID:
        if (rank, round(reg, 6), iters) in done:
            continue
        model = rec.fit_als(fit_rows, rank, iters, reg)
        err = F.col("rating") - F.col("prediction")
        rmse = rec.als_predict(model, val_rows).agg(F.sqrt(F.avg(err * err)).alias("val_rmse"))
        row = rmse.select(F.lit(rank).alias("rank"), F.lit(float(reg)).alias("reg_param"), F.lit(iters).alias("max_iter"), "val_rmse")
        row.write.mode("append").parquet(path)
    finished = spark.read.schema(schema).parquet(path).filter(F.col("val_rmse").isNotNull())
    results = dedupe_latest(finished, ["rank", "reg_param", "max_iter"], ["val_rmse"], keep=[])
    best = results.orderBy(F.asc_nulls_last("val_rmse"), "rank", "reg_param").limit(1)
    b = best.first()
    model = rec.fit_als(train, b["rank"], b["max_iter"], b["reg_param"])
    parquet_sink(
        rec.als_predict(model, test).select("user_id", "movie_id", "rating", "prediction"),
        job_path(spark, root, "als_grid_search_resumable", "best_predictions"),
    )
    flag = best.select("rank", "reg_param", "max_iter", F.lit(True).alias("best"))
    return results.join(flag, ["rank", "reg_param", "max_iter"], "left").select(
        "rank", "reg_param", "max_iter", "val_rmse", F.coalesce("best", F.lit(False)).alias("best")
    )


def biased_factorization(spark: SparkSession, root: str) -> DataFrame:
    train, test = load_split(spark, root)
    out = rec.biased_factorization(train, test.select("user_id", "movie_id", "rating"), factors=20, lo=LO, hi=HI)
    return out.select("user_id", "movie_id", "rating", "prediction")


def item_knn_predict(spark: SparkSession, root: str) -> DataFrame:
    train, test = load_split(spark, root)
    out = rec.item_knn_predict(train, test.select("user_id", "movie_id", "rating"), k=20)
    return out.select("user_id", "movie_id", "rating", "prediction", "actual_k", "impossible")


def compare_models_report(spark: SparkSession, root: str) -> DataFrame:
    """Global mean, bias baseline and item neighbours scored on every test pair,
    side by side with differences from the baseline; written as a metrics file."""
    train, test = load_split(spark, root)
    pairs = test.select("user_id", "movie_id", "rating")
    base = rec.bias_baseline(train, pairs, LO, HI)
    knn = rec.item_knn_predict(train, pairs, k=20).select("user_id", "movie_id", F.col("prediction").alias("p_knn"))
    j = base.join(knn, ["user_id", "movie_id"])
    r = F.col("rating").cast("double")
    m = j.agg(
        *[
            expr
            for name, p in (("global_mean", F.col("mu")), ("baseline", F.col("prediction")), ("item_knn", F.col("p_knn")))
            for expr in (F.sqrt(F.avg((r - p) ** 2)).alias(f"{name}__rmse"), F.avg(F.abs(r - p)).alias(f"{name}__mae"))
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("model"), F.col(f"{n}__rmse").alias("rmse"), F.col(f"{n}__mae").alias("mae"))
            for n in ("global_mean", "baseline", "item_knn")
        ]
    )
    out = m.select("baseline__rmse", "baseline__mae", F.explode(rows).alias("_m")).select(
        "_m.model", "_m.rmse", "_m.mae",
        (F.col("_m.rmse") - F.col("baseline__rmse")).alias("rmse_diff"),
        (100 * (F.col("_m.rmse") - F.col("baseline__rmse")) / F.col("baseline__rmse")).alias("rmse_diff_pct"),
        (F.col("_m.mae") - F.col("baseline__mae")).alias("mae_diff"),
        (100 * (F.col("_m.mae") - F.col("baseline__mae")) / F.col("baseline__mae")).alias("mae_diff_pct"),
    )
    return metrics_sink(out, job_path(spark, root, "compare_models_report", "metrics"))


USER_KNN_NEIGHBOURS = 25
USER_KNN_TOP = 5
FOLD_SEED, WITHHOLD_SEED, N_FOLDS, WITHHELD = 41, 43, 5, 2


def user_knn_topn(spark: SparkSession, root: str) -> DataFrame:
    """User-based recommendations from clean ratings: ratings centred per user,
    the 25 most cosine-similar users as neighbours, predicted ratings for the
    movies the neighbours rated, and the best five unseen movies per user."""
    return rec.user_knn_recommend(load_clean(spark, root), USER_KNN_NEIGHBOURS, USER_KNN_TOP)


def holdout_topn_eval(spark: SparkSession, root: str) -> DataFrame:
    """Users are split into five folds by a keyed draw.  For each fold, two
    ratings of every test user (the two smallest keyed draws) are withheld,
    user-based top-N lists are built from the rest, and confusion counts for
    N = 1..5 are averaged over the fold's users; the result averages the folds.

    tp: withheld movies in the top N; fp: other listed movies; fn: withheld
    movies not listed; tn: the remaining movies the user had not rated.  Users
    whose every rating is withheld get no list and count with their misses."""
    from functools import reduce

    clean = load_clean(spark, root).select("user_id", "movie_id", "rating")
    clean = clean.withColumns({
        "fold": F.floor(keyed_uniform(FOLD_SEED, "user_id") * N_FOLDS).cast("int"),
        "_u": keyed_uniform(WITHHOLD_SEED, "user_id", "movie_id"),
    })
    w = Window.partitionBy("user_id").orderBy("_u", "movie_id")
    clean = clean.withColumn("_pos", F.row_number().over(w))
    clean = parquet_sink(clean, job_path(spark, root, "holdout_topn_eval", "folds"))
    n_items = clean.select("movie_id").distinct().agg(F.count(F.lit(1)).alias("_items"))
    per_fold = []
    for f in range(N_FOLDS):
        withheld = (F.col("fold") == f) & (F.col("_pos") <= WITHHELD)
        train = clean.filter(~withheld)
        held = clean.filter(withheld).select("user_id", "movie_id")
        test_users = held.select("user_id").distinct()
        recs = rec.user_knn_recommend(
            train.select("user_id", "movie_id", "rating"), USER_KNN_NEIGHBOURS, USER_KNN_TOP, for_users=test_users
        )
        hits = recs.join(held.withColumn("_hit", F.lit(1)), ["user_id", "movie_id"], "left")
        rated = train.join(test_users, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("_rated"))
        grid = test_users.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(USER_KNN_TOP))))
        counts = grid.join(hits, (grid.user_id == hits.user_id) & (hits.rank <= grid.n), "left").groupBy(grid.user_id, "n").agg(
            F.count(hits.movie_id).alias("_listed"), F.count(hits._hit).alias("tp")
        )
        n_held = held.groupBy("user_id").agg(F.count(F.lit(1)).alias("_held"))
        per_user = counts.join(n_held, "user_id").join(rated, "user_id", "left").fillna(0, ["_rated"]).crossJoin(F.broadcast(n_items)).select(
            "n", F.col("tp").cast("double").alias("tp"), (F.col("_listed") - F.col("tp")).cast("double").alias("fp"),
            (F.col("_held") - F.col("tp")).cast("double").alias("fn"),
            (F.col("_items") - F.col("_rated") - F.col("_listed") - F.col("_held") + F.col("tp")).cast("double").alias("tn"),
        )
        per_fold.append(per_user.groupBy("n").agg(*[F.avg(c).alias(c) for c in ("tp", "fp", "fn", "tn")]).withColumn("fold", F.lit(f)))
    folds = reduce(lambda a, b: a.unionByName(b), per_fold)
    out = folds.groupBy("n").agg(*[F.avg(c).alias(c) for c in ("tp", "fp", "fn", "tn")])
    return out.select(
        "n", "tp", "fp", "fn", "tn",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def ratings_stratified_sample(spark: SparkSession, root: str, share: float = 0.1, seed: str = "stratified") -> DataFrame:
    """A tenth of the clean ratings of every rating value, the same ones on every
    run.  Rows are numbered in buckets of a keyed draw, so that one common
    rating value is spread over many tasks."""
    clean = load_clean(spark, root).select("user_id", "movie_id", "rating", "ts")
    drawn = clean.withColumn("_draw", keyed_uniform(seed, "user_id", "movie_id"))
    placed = bucketed_row_number(drawn, "rating", ["_draw", "user_id", "movie_id"], F.floor(F.col("_draw") * 1000), "_place")
    sizes = clean.groupBy("rating").agg(F.round(F.count(F.lit(1)) * share).alias("_take"))
    return placed.join(F.broadcast(sizes), "rating").filter("_place <= _take").select("user_id", "movie_id", "rating", "ts")


def rating_load_comparison(spark: SparkSession, root: str, earlier_until: str = "2024-01-01") -> DataFrame:
    """Which clean ratings a load has that the load of ``earlier_until`` (UTC) did
    not have, or had otherwise.  ``same_rating`` marks those that a user gave
    again with the same stars."""
    ratings, movies = read_table(spark, root, "ratings"), read_table(spark, root, "movies")
    earlier = clean_ratings(ratings.filter(F.col("ts") < epoch_of_date(F.lit(earlier_until).cast("date"))), movies)
    columns = ["user_id", "movie_id", "rating", "ts"]
    changes = compare_tables(earlier.select(columns), clean_ratings(ratings, movies).select(columns), ["user_id", "movie_id"])
    same = F.when(F.col("status") == "changed", F.col("old_rating") == F.col("new_rating"))
    return changes.select("user_id", "movie_id", "status", "old_rating", "new_rating", "old_ts", "new_ts", same.alias("same_rating"))
