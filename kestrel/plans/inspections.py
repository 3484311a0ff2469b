"""Restaurant inspection jobs: typing the raw extract, per-restaurant summaries
of the latest visit and grade, tests of grade and score against borough, and
name matching against reviewed businesses.

A visit is ``(camis, inspection_date)``; the date '01/01/1900' marks a
restaurant that was never inspected.  Exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.keyed import keyed_uniform
from kestrel.functions.text import empty_to_null, normalize_name, parse_mdy, trim_all, upper_trim
from kestrel.operators import stats
from kestrel.operators.windows import latest_rows, moving_average
from kestrel.sources.sinks import parquet_sink
from kestrel.sources.tables import job_path, read_table

INSPECTIONS = (
    "camis long, dba string, boro string, cuisine string, inspection_date string, action string, violation_code string,"
    " critical_flag string, score long, grade string, grade_date string, inspection_type string, record_date string"
)
NEVER_INSPECTED = "01/01/1900"
BOROUGHS = ["Bronx", "Brooklyn", "Manhattan", "Queens", "Staten Island"]
LETTER_GRADES = ["A", "B", "C"]


def visit_date(col: str = "inspection_date"):
    return F.when(F.col(col) != NEVER_INSPECTED, parse_mdy(col))


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with exact repeats removed, plus the parsed visit date ``visit``."""
    return read_table(spark, root, "inspections").distinct().withColumn("visit", visit_date())


def has_code():
    return empty_to_null("violation_code").isNotNull()


def inspections_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Type the raw extract and write it: dates parsed, the never-inspected
    sentinel and empty strings as null, ``critical`` as a boolean."""
    raw = read_table(spark, root, "inspections", INSPECTIONS).distinct()
    text = lambda name: F.when(F.col(name) != "", F.col(name))
    typed = raw.select(
        F.col("camis").cast("long"),
        empty_to_null(trim_all("dba")).alias("dba"),
        text("boro").alias("boro"),
        text("cuisine").alias("cuisine"),
        visit_date().alias("inspection_date"),
        text("violation_code").alias("violation_code"),
        F.when(F.col("critical_flag") == "Critical", F.lit(True))
        .when(F.col("critical_flag") == "Not Critical", F.lit(False))
        .alias("critical"),
        F.col("score").cast("long"),
        text("grade").alias("grade"),
        parse_mdy("grade_date").alias("grade_date"),
        text("inspection_type").alias("inspection_type"),
        parse_mdy("record_date").alias("record_date"),
    )
    return parquet_sink(typed, job_path(spark, root, "inspections_ingest", "inspections"))


def restaurant_summary(rows: DataFrame) -> DataFrame:
    """One row per restaurant from distinct rows with a parsed ``visit``."""
    graded = F.when(F.col("visit").isNotNull() & F.col("grade").isin(LETTER_GRADES),
                    F.struct(F.col("visit"), F.col("grade"), parse_mdy("grade_date").alias("grade_date"), F.col("boro")))
    agg = rows.groupBy("camis").agg(
        F.max(upper_trim("dba")).alias("dba"),
        F.max("visit").alias("last_visit"),
        F.max(graded).alias("_g"),
        F.count_distinct("visit").alias("n_visits"),
        F.count_if(F.col("visit").isNotNull()).alias("violation_rows"),
        F.count_if(has_code()).alias("n_violations"),
        F.count_if(F.col("critical_flag") == "Critical").alias("n_critical"),
        F.max("boro").alias("_boro"),
    )
    return agg.select(
        "camis", "dba", "last_visit", F.col("_g.grade").alias("latest_grade"), F.col("_g.grade_date").alias("latest_grade_date"),
        "n_visits", "violation_rows", "n_violations", "n_critical",
        F.coalesce(F.col("_g.boro"), F.col("_boro")).alias("boro"),
    )


def restaurant_latest_summary(spark: SparkSession, root: str) -> DataFrame:
    return restaurant_summary(distinct_rows(spark, root)).drop("boro")


def latest_visit_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = distinct_rows(spark, root).filter(F.col("visit").isNotNull())
    latest = latest_rows(rows, "camis", "visit")
    return latest.select(
        "camis", F.col("visit").alias("inspection_date"), "violation_code", "critical_flag", F.col("score").cast("long"), "grade"
    )


def grade_boro_chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test of independence of borough and latest letter grade."""
    s = restaurant_summary(distinct_rows(spark, root)).filter(F.col("latest_grade").isNotNull())
    return stats.chi_square_test(s, "boro", "latest_grade", BOROUGHS, LETTER_GRADES)


def grade_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled counts of latest grade per borough with row totals."""
    s = restaurant_summary(distinct_rows(spark, root)).filter(F.col("latest_grade").isNotNull())
    wide = s.groupBy("boro").pivot("latest_grade", LETTER_GRADES).count().fillna(0, subset=LETTER_GRADES)
    return wide.select(
        "boro", *[F.col(g).cast("long").alias(g.lower()) for g in LETTER_GRADES],
        sum((F.col(g) for g in LETTER_GRADES), F.lit(0)).cast("long").alias("total"),
    )


def latest_scores(rows: DataFrame) -> DataFrame:
    """Score of each restaurant's latest visit (left out when null), with its boro."""
    latest = latest_rows(rows.filter(F.col("visit").isNotNull()), "camis", "visit")
    return latest.groupBy("camis").agg(F.max("score").alias("score"), F.max("boro").alias("boro")).filter(
        F.col("score").isNotNull()
    )


def score_rank_sum_test(spark: SparkSession, root: str) -> DataFrame:
    """Wilcoxon rank-sum test of latest scores, Manhattan against Brooklyn."""
    scores = latest_scores(distinct_rows(spark, root))
    # 10-point score ranges number the distinct scores in parallel
    return stats.rank_sum_test(scores, "score", "boro", "Manhattan", "Brooklyn", bucket_width=10)


def critical_share_by_cuisine(spark: SparkSession, root: str) -> DataFrame:
    rows = distinct_rows(spark, root).filter(has_code())
    return rows.groupBy("cuisine").agg(
        F.count(F.lit(1)).alias("n_violations"), F.count_if(F.col("critical_flag") == "Critical").alias("n_critical")
    ).withColumn("critical_rate", F.col("n_critical") / F.col("n_violations"))


def visit_score_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant, mean score of each scored visit and the five before it."""
    visits = distinct_rows(spark, root).filter(F.col("visit").isNotNull() & F.col("score").isNotNull())
    per_visit = visits.groupBy("camis", "visit").agg(F.max("score").cast("long").alias("score"))
    out = moving_average(per_visit, "camis", "visit", "score", 6)
    return out.select("camis", F.col("visit").alias("inspection_date"), "score", "moving_avg")


def critical_rate_reversal(spark: SparkSession, root: str) -> DataFrame:
    """Critical rates of chain and independent restaurants, per borough and
    overall; a chain is a trimmed upper-cased name that several restaurants with
    violations share."""
    rows = distinct_rows(spark, root).filter(has_code()).withColumn("_name", upper_trim("dba"))
    chains = rows.groupBy("_name").agg(F.count_distinct("camis").alias("_k")).select(
        "_name", (F.col("_k") > 1).alias("chain")
    )
    tagged = rows.join(chains, "_name")
    out = stats.stratified_rates(tagged, "chain", "boro", F.col("critical_flag") == "Critical")
    return out.select(
        "chain", "boro", F.col("n").alias("n_violations"), F.col("n_event").alias("n_critical"), "rate"
    )


def business_inspection_match(spark: SparkSession, root: str) -> DataFrame:
    """Businesses matched to inspected restaurants by normalised name; a chain
    name matches every restaurant that carries it, and unmatched businesses
    keep one row with null camis."""
    biz = read_table(spark, root, "businesses").select("business_id", normalize_name("name").alias("_k"))
    names = read_table(spark, root, "inspections").select(normalize_name("dba").alias("_k"), "camis").distinct()
    return biz.join(names, "_k", "left").select("business_id", F.col("camis").cast("long"))


def inspection_cohort_comparison(spark: SparkSession, root: str, n_controls: int | None = None, seed: int = 7) -> DataFrame:
    """Listed restaurants (latest grade C) against a keyed sample of controls
    with a better latest grade: latest-visit violation rows, critical rows and
    critical share per cohort.

    Controls are the restaurants with the smallest keyed draw among the
    non-listed ones, as many as there are listed restaurants unless
    ``n_controls`` is given; listed restaurants are removed with an anti-join.
    """
    rows = distinct_rows(spark, root)
    summary = restaurant_summary(rows).filter(F.col("latest_grade").isNotNull())
    listed = summary.filter(F.col("latest_grade") == "C").select("camis")
    pool = summary.join(listed, "camis", "left_anti").select("camis")
    n = n_controls if n_controls is not None else listed.count()
    # top-n by a keyed draw: a partial top-k per task, bounded by n
    controls = pool.withColumn("_u", keyed_uniform(seed, "camis")).orderBy("_u", "camis").limit(n).select("camis")
    cohorts = listed.withColumn("cohort", F.lit("listed")).unionByName(controls.withColumn("cohort", F.lit("control")))
    latest = latest_rows(rows.filter(F.col("visit").isNotNull()), "camis", "visit")
    per = latest.join(cohorts, "camis").groupBy("cohort", "camis").agg(
        F.count_if(has_code()).alias("violations"), F.count_if(F.col("critical_flag") == "Critical").alias("critical")
    )
    return per.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_restaurants"),
        F.avg("violations").alias("mean_violations"),
        F.avg("critical").alias("mean_critical"),
        F.try_divide(F.sum("critical").cast("double"), F.sum("violations")).alias("critical_share"),
    )


def visit_grade_in_force(spark: SparkSession, root: str) -> DataFrame:
    """The letter grade in force at every visit: its own, or else the last known
    one of the restaurant, with the date of the visit that gave it."""
    own = F.max(F.when(F.col("grade").isin(LETTER_GRADES), F.col("grade"))).alias("own_grade")
    visits = distinct_rows(spark, root).filter("visit is not null").groupBy("camis", F.col("visit").alias("visit_date")).agg(own)
    so_far = Window.partitionBy("camis").orderBy("visit_date").rowsBetween(Window.unboundedPreceding, 0)
    given = F.when(F.col("own_grade").isNotNull(), F.struct("own_grade", "visit_date"))
    known = visits.withColumn("_known", F.last(given, ignorenulls=True).over(so_far))
    return known.select("camis", "visit_date", "own_grade", F.col("_known.own_grade").alias("grade_in_force"), F.col("_known.visit_date").alias("graded_on"))


def violation_rates_by_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """How often a cuisine's visits cite each violation, and how much that rate
    varies between cuisines."""
    rows = distinct_rows(spark, root).filter("visit is not null")
    cited = rows.filter("violation_code is not null").select("camis", "visit", "cuisine", "violation_code").distinct()
    visits = rows.select("camis", "visit", "cuisine").distinct().groupBy("cuisine").agg(F.count(F.lit(1)).alias("visits"))
    times = cited.groupBy("cuisine", "violation_code").agg(F.count(F.lit(1)).alias("n_true"))
    # both sides are short catalogues: every cuisine is listed with every code
    every = visits.crossJoin(times.select("violation_code").distinct()).join(times, ["cuisine", "violation_code"], "left")
    counted = every.withColumn("n_true", F.coalesce("n_true", F.lit(0))).withColumn("rate", F.col("n_true") / F.col("visits"))
    spread = counted.groupBy("violation_code").agg(F.stddev_samp("rate").alias("rate_sd"))
    return counted.join(spread, "violation_code").select(
        "cuisine", "violation_code", "n_true", (F.col("visits") - F.col("n_true")).alias("n_false"), "rate", "rate_sd"
    )
