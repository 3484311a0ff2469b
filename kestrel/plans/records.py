"""Jobs over text records: tournament crosstable reports and nested prize documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.records import opponent_average, parse_crosstable, player_games
from kestrel.operators.windows import bucketed_running_sum
from kestrel.sources.scans import text_lines_scan
from kestrel.sources.tables import job_path, read_table

NAME = "struct<en: string>"
LAUREATE = (
    f"knownName {NAME}, fullName {NAME}, gender string, birth struct<date: string, place: struct<city: {NAME}, country: {NAME}>>, "
    f"prizes array<struct<awardYear: string, category: {NAME}, portion: string, motivation: {NAME}>>"
)


def _players(spark: SparkSession, root: str) -> DataFrame:
    """Players of all reports; repeated lines count once."""
    lines = read_table(spark, root, "report_lines").dropDuplicates(["file_id", "line_no"])
    return parse_crosstable(lines.withColumn("line", F.regexp_replace("line", r"\r$", "")), file="file_id")


def tournament_report_parse(spark: SparkSession, root: str) -> DataFrame:
    """Players of every tournament report with their points, ratings and the mean
    rating of the opponents they met."""
    return opponent_average(_players(spark, root), "file_id").select(
        "file_id", "pair", "name", "state", "player_id", "pre_rating", "post_rating", "total_points", "games", "opponent_avg", "rounds"
    )


def tournament_rating_performance(spark: SparkSession, root: str) -> DataFrame:
    """Who scored above or below what the ratings predict?  Counts games between
    players who both had a rating before the tournament."""
    players = _players(spark, root)
    rated = players.filter("pre_rating is not null")
    own = rated.select("file_id", "pair", "name", F.col("pre_rating").alias("own"))
    other = rated.select("file_id", F.col("pair").alias("opponent"), F.col("pre_rating").alias("theirs"))
    games = player_games(players, "file_id").join(own, ["file_id", "pair"]).join(other, ["file_id", "opponent"])
    expected = 1 / (1 + F.pow(F.lit(10.0), (F.col("theirs") - F.col("own")) / 400))
    per = games.groupBy("file_id", "pair", "name").agg(
        F.count(F.lit(1)).cast("int").alias("n_games"), F.sum("points").alias("actual_score"), F.sum(expected).alias("expected_score")
    )
    return per.withColumn("diff", F.col("actual_score") - F.col("expected_score"))


def _laureates(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are one complete JSON object; others are skipped."""
    docs = read_table(spark, root, "prize_documents")
    whole = docs.filter(F.col("body").rlike(r"^\s*\{") & F.try_parse_json("body").isNotNull())
    return whole.select("doc_id", F.from_json("body", LAUREATE).alias("d")).select("doc_id", "d.*")


def laureate_json_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per laureate and prize; laureates without a prize keep one row."""
    rows = _laureates(spark, root).withColumn("prize", F.explode_outer("prizes"))
    return rows.select(
        "doc_id", F.col("knownName.en").alias("known_name"), F.col("fullName.en").alias("full_name"), "gender",
        F.col("birth.date").alias("birth_date"), F.col("birth.place.city.en").alias("birth_city"), F.col("birth.place.country.en").alias("birth_country"),
        F.col("prize.awardYear").try_cast("int").alias("award_year"), F.col("prize.category.en").alias("category"),
        F.col("prize.portion").alias("portion"), F.col("prize.motivation.en").alias("motivation"),
    )


def laureate_gender_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Men per woman among all laureates (null country) and in the five birth
    countries with the most laureates."""
    people = _laureates(spark, root).select("gender", F.col("birth.place.country.en").alias("birth_country"))
    counts = [F.count_if(F.coalesce(F.col("gender") == g, F.lit(False))).alias(n) for g, n in (("male", "n_male"), ("female", "n_female"))]
    countries = people.filter("birth_country is not null").groupBy("birth_country").agg(F.count(F.lit(1)).alias("n"), *counts)
    top = countries.orderBy(F.desc("n"), "birth_country").limit(5).drop("n")
    both = people.agg(*counts).select(F.lit(None).cast("string").alias("birth_country"), "n_male", "n_female").unionByName(top)
    return both.withColumn("male_to_female", F.try_divide(F.col("n_male").cast("double"), F.col("n_female")))


def report_text_import(spark: SparkSession, root: str) -> DataFrame:
    """Tournament reports loaded from plain text files, with the line number
    through all of them and the page on which each line stands; a page begins
    with a heading line."""
    lines = read_table(spark, root, "report_lines").dropDuplicates(["file_id", "line_no"])
    path = job_path(spark, root, "report_text_import", "text")
    lines.orderBy("file_id", "line_no").select("line").write.mode("overwrite").text(path)
    read = text_lines_scan(spark, path).select(F.col("total_no").alias("line_no"), "line")
    heading = read.withColumn("_heading", F.col("line").rlike("^ *Pair").cast("int")).withColumn("_text", F.lit(0))
    paged = bucketed_running_sum(heading, "_text", ["line_no"], "_heading", F.floor(F.col("line_no") / 10_000), "page")
    return paged.select("line_no", "page", "line")
