"""Further operators on small made-up rows, checked against direct answers."""

from pyspark.sql import functions as F

from kestrel.functions.text import extract_labeled_number, format_money, replace_first, split_to_columns
from kestrel.operators import joins, sampling, series
from kestrel.operators.windows import global_row_index


def test_global_row_index_is_contiguous_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(13)
    got = [(r.v, r.row_id) for r in global_row_index(df, ["v"]).collect()]
    assert sorted(got) == [(v, v + 1) for v in range(5000)]


def test_lookup_and_name_match_joins(spark):
    df = spark.createDataFrame([(1, "a"), (2, "z")], "id int, code string")
    got = dict((r.id, r.code) for r in joins.lookup_join(df, "code", {"a": "alpha"}, default="other").collect())
    assert got == {1: "alpha", 2: "other"}
    a = spark.createDataFrame([(1, " Corner  Cafe "), (2, "Solo")], "id int, name string")
    b = spark.createDataFrame([(10, "corner cafe"), (11, "CORNER CAFE"), (12, "solo")], "bid int, dba string")
    pins = spark.createDataFrame([("corner cafe", 11)], "name string, pin int")
    got = sorted(tuple(r) for r in joins.name_match_join(a, b, "name", "dba", "bid", pins).select("id", "bid").collect())
    assert got == [(1, 11), (2, 12)]
    assert joins.key_except(b.select("bid"), spark.createDataFrame([(10,)], "bid int"), ["bid"]).count() == 2


def test_text_helpers(spark):
    df = spark.createDataFrame([("a-b-c", "PHQ-9=2;GAD7:9")], "s string, scores string")
    row = df.select(
        replace_first("s", "-", "+").alias("r"), *split_to_columns("s", "-", ["x", "y", "z", "w"]),
        extract_labeled_number("scores", "PHQ-?9").alias("phq"), extract_labeled_number("scores", "GAD-?7").alias("gad"),
        format_money(F.lit(85000.0)).alias("m"),
    ).first()
    assert (row.r, row.x, row.z, row.w, row.phq, row.gad, row.m) == ("a+b-c", "a", "c", None, 2, 9, "$85,000.00")


def test_series_helpers(spark):
    import datetime as dt

    df = spark.createDataFrame([(1, dt.date(2023, 12, 30))], "k int, start date")
    assert [r.date for r in series.date_series(df, "start", 3).collect()] == [dt.date(2023, 12, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 1)]
    # made-up price pairs: [epoch ms, value]
    p = spark.createDataFrame([("x", [[1704067200000.0, 10.5], [1704153600000.0, 11.0]])], "coin string, prices array<array<double>>")
    got = [(str(r.date), r.value) for r in series.pairs_to_series(p, "coin", "prices").orderBy("pos").collect()]
    assert got == [("2024-01-01", 10.5), ("2024-01-02", 11.0)]


def test_synthesize_uniform_draws_from_domain(spark):
    df = spark.createDataFrame([(c,) for c in ["x"] * 90 + ["y"] * 9 + ["z"]], "c string")
    out = sampling.synthesize_uniform(df, ["c"], 3000)
    counts = {r.c: r["count"] for r in out.groupBy("c").count().collect()}
    assert set(counts) == {"x", "y", "z"} and all(850 < v < 1150 for v in counts.values())
