"""Payroll jobs: typing the text extract, salary reports per agency, title and
borough, overtime rates, money-text validation and a synthetic look-alike table.

Money text loses '$', ',' and surrounding white space; empty text is null.  A
base salary of 1.00 or less is a placeholder and becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.keyed import keyed_uniform
from kestrel.functions.text import clean_money, enforce_domain, parse_mdy, trim_all, upper_trim
from kestrel.operators import stats
from kestrel.operators.aggregates import shape_summary
from kestrel.operators.quality import check_constraints
from kestrel.operators.reshape import collapse_buckets
from kestrel.sources.catalog import reload_table
from kestrel.sources.sinks import parquet_sink
from kestrel.sources.tables import job_path, read_table

LEAVE_STATUSES = ["ACTIVE", "CEASED", "ON LEAVE", "SEASONAL", "ON SEPARATION LEAVE"]
MONEY_COLUMNS = ["base_salary", "regular_hours", "regular_gross_paid", "ot_hours", "total_ot_paid"]
ANNUAL = "per Annum"


def base_salary(col: str = "base_salary"):
    v = clean_money(col)
    return F.when(v > 1.0, v)


def typed_payroll(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("fiscal_year").cast("long"),
        "agency_name",
        upper_trim("title_description").alias("title_description"),
        "work_location_borough",
        enforce_domain("leave_status", LEAVE_STATUSES).alias("leave_status"),
        "pay_basis",
        parse_mdy("agency_start_date").alias("agency_start_date"),
        base_salary().alias("base_salary"),
        *[clean_money(c).alias(c) for c in MONEY_COLUMNS[1:]],
    )


def annual_rows(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "payroll")
    return raw.select(
        "agency_name", "fiscal_year", "work_location_borough", upper_trim("title_description").alias("title"),
        base_salary().alias("salary"), "pay_basis",
    ).filter((F.col("pay_basis") == ANNUAL) & F.col("salary").isNotNull())


def payroll_clean(spark: SparkSession, root: str) -> DataFrame:
    typed = typed_payroll(read_table(spark, root, "payroll"))
    return parquet_sink(typed, job_path(spark, root, "payroll_clean", "payroll"))


def payroll_linked_tables(spark: SparkSession, root: str, schema: str = "kestrel_payroll") -> DataFrame:
    """Load the payroll as three tables linked by serial ids (agency, title and
    payroll), replacing an earlier load, and read it back through the view
    ``payroll_named``.  Raises ValueError, before the view is made, when an id
    repeats or a reference leads nowhere."""
    location = job_path(spark, root, "payroll_linked_tables", "tables")
    typed = typed_payroll(read_table(spark, root, "payroll"))

    def names(table: str, name: str) -> DataFrame:
        return reload_table(spark, schema, table, typed.select(name).distinct(), location, f"{table}_id", [name], loaded_at=None)

    agency, title = names("agency", "agency_name"), names("title", "title_description")
    linked = typed
    for table, name in ((agency, "agency_name"), (title, "title_description")):
        renamed = table.withColumnRenamed(name, "_name")
        linked = linked.join(renamed, F.col(name).eqNullSafe(F.col("_name"))).drop(name, "_name")
    payroll = reload_table(spark, schema, "payroll", linked, location, "payroll_id", ["fiscal_year", "agency_id", "title_id"])

    links = {"agency_id": agency, "title_id": title}
    found = check_constraints(payroll, not_null=["payroll_id", *links], unique=["payroll_id"], foreign=links)
    for key, table in links.items():
        found = found.unionByName(check_constraints(table, not_null=[key], unique=[key]))
    broken = [r["rule"] for r in found.filter("violations > 0").collect()]
    if broken:
        raise ValueError(f"payroll tables break {', '.join(broken)}")
    spark.sql(
        f"""CREATE OR REPLACE VIEW {schema}.payroll_named AS
        SELECT p.payroll_id, p.agency_id, a.agency_name, p.title_id, t.title_description, p.fiscal_year, p.base_salary, p.loaded_at
        FROM {schema}.payroll p JOIN {schema}.agency a ON p.agency_id = a.agency_id JOIN {schema}.title t ON p.title_id = t.title_id"""
    )
    return spark.table(f"{schema}.payroll_named")


def payroll_agency_report(spark: SparkSession, root: str) -> DataFrame:
    rows = annual_rows(spark, root)
    return rows.groupBy("agency_name", "fiscal_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("salary").alias("mean_salary"),
        F.median("salary").alias("median_salary"),
        F.stddev_samp("salary").alias("sd_salary"),
    ).withColumn("sd_salary", F.when(F.col("n") > 1, F.col("sd_salary")))


def payroll_title_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    per = annual_rows(spark, root).groupBy("title").agg(
        F.count(F.lit(1)).alias("n"), F.avg("salary").alias("mean_salary")
    ).filter(F.col("n") >= 50)
    top = per.orderBy(F.desc("mean_salary"), F.desc("n"), F.asc("title")).limit(10)
    # ten rows: ranking them needs no partitioning
    w = Window.orderBy(F.desc("mean_salary"), F.desc("n"), F.asc("title"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "title", "n", "mean_salary")


def payroll_overtime_rates(spark: SparkSession, root: str) -> DataFrame:
    rows = typed_payroll(read_table(spark, root, "payroll"))
    ot = F.col("ot_hours") > 0
    return rows.groupBy("agency_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ot).alias("n_overtime"),
        F.sum("total_ot_paid").alias("total_ot_paid"),
        F.avg(F.when(ot, F.col("ot_hours"))).alias("mean_ot_hours"),
    ).select(
        "agency_name", "n_rows", "n_overtime", (F.col("n_overtime") / F.col("n_rows")).alias("overtime_rate"),
        "total_ot_paid", "mean_ot_hours",
    )


def salary_histogram(spark: SparkSession, root: str) -> DataFrame:
    return stats.histogram(annual_rows(spark, root), "salary", 20)


def salary_describe_by_borough(spark: SparkSession, root: str) -> DataFrame:
    out = stats.describe(annual_rows(spark, root), "salary", ["work_location_borough"])
    return out.withColumn("sd", F.when(F.col("n") > 1, F.col("sd")))


def payroll_invalid_money(spark: SparkSession, root: str) -> DataFrame:
    """Per money or hours column: null, empty and invalid text, and placeholders."""
    raw = read_table(spark, root, "payroll")
    aggs = []
    for c in MONEY_COLUMNS:
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(trim_all(v) == "").alias(f"{c}__empty"),
            F.count_if(v.rlike(r"[^0-9.\-$, ]")).alias(f"{c}__invalid"),
            (F.count_if(clean_money(c) <= 1.0) if c == "base_salary" else F.lit(0).cast("long")).alias(f"{c}__placeholder"),
        ]
    one = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"), F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__empty").alias("n_empty"),
                F.col(f"{c}__invalid").alias("n_invalid"), F.col(f"{c}__placeholder").alias("n_placeholder"),
            )
            for c in MONEY_COLUMNS
        ]
    )
    return one.select(F.explode(rows).alias("_r")).select("_r.*")


def synthesize_empirical(df: DataFrame, categorical: list[str], numeric: list[str], n: int | None = None, seed: int = 5) -> DataFrame:
    """``n`` rows whose columns are drawn independently: categories at their
    observed shares (non-null values), numbers uniform over the observed range.

    Each category's cumulative share table is small (one row per distinct
    value) and is joined as a broadcast range lookup on the keyed uniform of
    ``(seed, column, row_id)``; no input row is copied."""
    spark = df.sparkSession
    total = df.count() if n is None else n
    out = spark.range(total).withColumnRenamed("id", "row_id")
    for c in categorical:
        freq = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_k"))
        w = Window.orderBy(c).rowsBetween(Window.unboundedPreceding, 0)
        cum = freq.select(
            F.col(c).alias(f"_{c}_v"),
            ((F.sum("_k").over(w) - F.col("_k")) / F.sum("_k").over(Window.partitionBy())).alias(f"_{c}_lo"),
            (F.sum("_k").over(w) / F.sum("_k").over(Window.partitionBy())).alias(f"_{c}_hi"),
        )
        u = keyed_uniform(seed, F.lit(c), "row_id")
        out = out.withColumn(f"_{c}_u", u).join(
            F.broadcast(cum), (F.col(f"_{c}_u") > F.col(f"_{c}_lo")) & (F.col(f"_{c}_u") <= F.col(f"_{c}_hi")), "left"
        ).withColumnRenamed(f"_{c}_v", c).drop(f"_{c}_u", f"_{c}_lo", f"_{c}_hi")
    for c in numeric:
        rng = df.agg(F.min(c).alias(f"_{c}_min"), F.max(c).alias(f"_{c}_max"))
        u = keyed_uniform(seed, F.lit(c), "row_id")
        out = out.crossJoin(F.broadcast(rng)).withColumn(
            c, F.col(f"_{c}_min") + u * (F.col(f"_{c}_max") - F.col(f"_{c}_min"))
        ).drop(f"_{c}_min", f"_{c}_max")
    return out.select("row_id", *categorical, *numeric)


def salary_synthetic_empirical(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    typed = typed_payroll(read_table(spark, root, "payroll"))
    return synthesize_empirical(typed, ["agency_name", "pay_basis", "leave_status"], ["base_salary"], n)


def payroll_pay_components(spark: SparkSession, root: str) -> DataFrame:
    """Regular and overtime hours, pay, hourly pay and share of pay per agency and
    year, from the paired columns of the payroll rows."""
    part = lambda name, hours, pay: F.struct(F.lit(name).alias("component"), clean_money(hours).alias("hours"), clean_money(pay).alias("pay"))
    pairs = F.array(part("regular", "regular_hours", "regular_gross_paid"), part("overtime", "ot_hours", "total_ot_paid"))
    long = read_table(spark, root, "payroll").select("agency_name", F.col("fiscal_year").cast("long"), F.explode(pairs).alias("p"))
    sums = long.groupBy("agency_name", "fiscal_year", "p.component").agg(
        F.coalesce(F.sum("p.hours"), F.lit(0.0)).alias("hours"), F.coalesce(F.sum("p.pay"), F.lit(0.0)).alias("pay")
    )
    both = F.sum("pay").over(Window.partitionBy("agency_name", "fiscal_year"))
    return sums.withColumns({"pay_per_hour": F.try_divide("pay", "hours"), "pay_share": F.try_divide(F.col("pay"), both)})


def overtime_pay_shape(spark: SparkSession, root: str) -> DataFrame:
    """Typical overtime pay per agency, with measures that a few extreme payments
    do not distort."""
    paid = read_table(spark, root, "payroll").select("agency_name", clean_money("total_ot_paid").alias("paid")).filter("paid > 0")
    return shape_summary(paid, "paid", ["agency_name"])


SALARY_LIMITS = [10_000, 20_000, 30_000, 40_000, 50_000, 75_000, 100_000, 150_000]
INCOME_BANDS = {"low": 50_000, "mid": 100_000, "high": None}  # each below its limit


def agency_income_bands(spark: SparkSession, root: str) -> DataFrame:
    """How many annual salaries of each agency and year are low, middle and high.

    Writes the counts of all brackets, one column each, and adds them up to bands."""
    edges = [None, *SALARY_LIMITS, None]
    bracket = {f"from_{low or 0}": (F.col("salary") >= (low or 0)) & (F.lit(high is None) | (F.col("salary") < (high or 0))) for low, high in zip(edges, edges[1:])}
    keys = ["agency_name", "fiscal_year"]
    wide = annual_rows(spark, root).groupBy(*keys).agg(*(F.count_if(c).alias(name) for name, c in bracket.items()))
    wide = parquet_sink(wide, job_path(spark, root, "agency_income_bands", "brackets"))
    groups, low = {}, 0
    for band, high in INCOME_BANDS.items():
        groups[band] = [f"from_{x}" for x in (0, *SALARY_LIMITS) if x >= low and (high is None or x < high)]
        low = high
    bands = collapse_buckets(wide.withColumn("_all", sum(F.col(c) for c in bracket)), [*keys, "_all"], groups, value="n")
    return bands.select(*keys, "band", "n", (F.col("n") / F.col("_all")).alias("share"))
