"""Laws the learned jobs must satisfy on the sf0.01 tables."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.plans import movies, reviews


def _rmse(df, pred):
    e = F.col("rating") - F.col(pred)
    return df.agg(F.sqrt(F.avg(e * e))).first()[0]


def test_als_holdout_beats_train_mean(spark, sf001):
    preds = movies.als_holdout_predictions(spark, sf001)
    train, _ = movies.load_split(spark, sf001)
    mu = train.agg(F.avg("rating")).first()[0]
    assert preds.count() > 0
    assert _rmse(preds, "prediction") < _rmse(preds.withColumn("_mu", F.lit(mu)), "_mu")


def test_biased_factorization_beats_train_mean(spark, sf001):
    preds = movies.biased_factorization(spark, sf001)
    train, test = movies.load_split(spark, sf001)
    mu = train.agg(F.avg("rating")).first()[0]
    assert preds.count() == test.count()
    assert _rmse(preds, "prediction") < _rmse(preds.withColumn("_mu", F.lit(mu)), "_mu")


def test_top_ten_lists_obey_their_laws(spark, sf001):
    top = movies.als_top_ten_recommendations(spark, sf001)
    clean = movies.load_clean(spark, sf001)
    assert top.join(clean, ["user_id", "movie_id"], "left_semi").count() == 0
    w = Window.partitionBy("user_id").orderBy("rank")
    checks = top.withColumn("_prev", F.lag("score").over(w)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    assert checks.filter(F.col("_prev") < F.col("score")).count() == 0
    assert checks.agg(F.max("rank")).first()[0] == 10
    assert checks.filter(F.col("rank") > F.col("_n")).count() == 0


def test_cross_validation_ranks_models(spark, sf001):
    out = reviews.review_model_cross_validation(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in out] == [1, 2, 3, 4]
    assert sorted(r.rmse_mean for r in out) == [r.rmse_mean for r in out]
