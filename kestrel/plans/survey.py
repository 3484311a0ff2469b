"""Dietary-recall survey jobs: energy intake described, compared and modelled,
unweighted and with the survey design (weights, strata, clusters)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.dates import is_weekend_code
from kestrel.operators import resampling, stats
from kestrel.sources.tables import read_table


def _intake(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "diet_survey").filter(F.col("total_kcal").isNotNull())


def _weekend():
    return is_weekend_code("day_of_week")


def kcal_mean_ci_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return stats.mean_ci(_intake(spark, root), "total_kcal", ["gender", "day_of_week"])


def kcal_normal_tail(spark: SparkSession, root: str) -> DataFrame:
    return stats.normal_tail(_intake(spark, root), "total_kcal", 3000.0, ["gender"])


def kcal_boxplot_stats(spark: SparkSession, root: str) -> DataFrame:
    out = stats.boxplot_stats(_intake(spark, root), "total_kcal", ["special_diet"])
    return out.select("special_diet", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def kcal_qq_points(spark: SparkSession, root: str) -> DataFrame:
    # 50-kcal value ranges number each gender's sorted intakes in parallel
    out = stats.qq_points(_intake(spark, root), "total_kcal", ["gender"], "seqn", bucket_width=50.0)
    return out.select("gender", "i", "seqn", "sample", "theoretical")


def kcal_pearson_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.pearson_matrix(read_table(spark, root, "diet_survey"), ["total_kcal", "age", "weight_day1"])


def kcal_simple_regression_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return stats.simple_regression(_intake(spark, root), "total_kcal", "age", ["gender"])


def kcal_welch_t_test(spark: SparkSession, root: str) -> DataFrame:
    out = stats.welch_t_test(_intake(spark, root), "total_kcal", _weekend())
    return out.select(
        F.col("n1").alias("n_weekend"), F.col("n2").alias("n_weekday"), "diff", "t", "df", "p_value", "ci_low", "ci_high"
    )


def kcal_permutation_test(spark: SparkSession, root: str) -> DataFrame:
    return stats.permutation_test(_intake(spark, root), "total_kcal", _weekend(), "seqn", reps=1000)


def kcal_bootstrap_ci(spark: SparkSession, root: str) -> DataFrame:
    return resampling.bootstrap_mean_ci(_intake(spark, root), "total_kcal", "seqn", ["gender"], reps=1000)


def kcal_sampling_distribution(spark: SparkSession, root: str) -> DataFrame:
    return stats.sampling_distribution(_intake(spark, root), "total_kcal", "seqn", size=50, reps=2000)


def diet_rate_margins(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "diet_survey").filter(F.col("special_diet").isin("Yes", "No"))
    return stats.proportion_margin(rows, F.col("special_diet") == "Yes", ["gender"])


def _diet_terms(rows: DataFrame, levels: list[str]) -> dict:
    terms = {"intercept": F.lit(1.0), "age": F.col("age").cast("double"), "Male": (F.col("gender") == "Male").cast("double")}
    for lv in levels[1:]:
        terms[lv] = (F.col("special_diet") == lv).cast("double")
    return terms


def kcal_multiple_regression(spark: SparkSession, root: str) -> DataFrame:
    """OLS of intake on age, gender (baseline Female) and special-diet status
    (baseline: the first level in byte order)."""
    rows = _intake(spark, root).filter(F.col("special_diet").isNotNull())
    levels = sorted(r[0] for r in rows.select("special_diet").distinct().collect())
    return stats.ols(rows, "total_kcal", _diet_terms(rows, levels))


def kcal_survey_means(spark: SparkSession, root: str) -> DataFrame:
    rows = _intake(spark, root).filter(F.col("weight_day1") > 0)
    return stats.survey_mean(rows, "total_kcal", "special_diet", "weight_day1", "sdmvstra", "sdmvpsu")


def kcal_survey_regression(spark: SparkSession, root: str) -> DataFrame:
    """Design-weighted least squares of intake on age, gender and diet status,
    with linearised (sandwich) standard errors over strata and clusters."""
    rows = _intake(spark, root).filter((F.col("weight_day1") > 0) & F.col("special_diet").isNotNull())
    levels = sorted(r[0] for r in rows.select("special_diet").distinct().collect())
    return stats.survey_regression(rows, "total_kcal", _diet_terms(rows, levels), "weight_day1", "sdmvstra", "sdmvpsu")


def _answered_diet(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "diet_survey").filter(F.col("special_diet").isin("Yes", "No"))


def kcal_diet_difference_ci(spark: SparkSession, root: str) -> DataFrame:
    """Do people on a special diet eat less?  Difference of the mean intakes with
    its bootstrap interval."""
    out = resampling.bootstrap_diff_ci(_answered_diet(spark, root), "total_kcal", F.col("special_diet") == "Yes", "seqn")
    return out.select(F.col("n_in").alias("n_yes"), F.col("n_out").alias("n_no"), "diff", "ci_low", "ci_high")


def diet_interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many of 50 intervals, each from 60 respondents, contain the share of all
    respondents that are on a diet?"""
    return resampling.ci_coverage(_answered_diet(spark, root), F.col("special_diet") == "Yes", "seqn", n=60, intervals=50)
