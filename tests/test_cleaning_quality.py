"""Cleaning, data-quality, reshaping and window operators on small made-up rows."""
from kestrel.operators import  reshape
from kestrel.operators.windows import fill_down, moving_average, segment_by_marker


def test_reshaping(spark):
    wide = spark.createDataFrame([(1, 2.0, None), (2, 3.0, 4.0)], "id int, m1 double, m2 double")
    long = reshape.unpivot(wide, ["id"], ["m1", "m2"], drop_nulls=True)
    assert long.count() == 3
    back = reshape.pivot(long, ["id"], "variable", "value", ["m1", "m2"], fill=0.0)
    assert sorted(tuple(r) for r in back.collect()) == [(1, 2.0, 0.0), (2, 3.0, 4.0)]
    bands = reshape.collapse_buckets(spark.createDataFrame([(1, 1, 2, 3)], "id int, a int, b int, c int"), ["id"],
                                     {"low": ["a", "b"], "high": ["c"]})
    assert sorted((r.band, r.value) for r in bands.collect()) == [("high", 3), ("low", 3)]


def test_window_helpers(spark):
    df = spark.createDataFrame([(1, 1, "Chapter 1", None), (1, 2, "text", 5), (1, 3, "Chapter 2", None), (1, 4, "more", None)],
                               "k int, t int, line string, v int")
    seg = {r.t: r.section for r in segment_by_marker(df, "k", "t", "line", "^Chapter").collect()}
    assert seg == {1: 1, 2: 1, 3: 2, 4: 2}
    filled = {r.t: r.v for r in fill_down(df, ["v"], "t", "k").collect()}
    assert filled == {1: None, 2: 5, 3: 5, 4: 5}
    ma = {r.t: r.moving_avg for r in moving_average(spark.createDataFrame([(1, t, float(t)) for t in range(1, 5)], "k int, t int, x double"),
                                                     "k", "t", "x", 3).collect()}
    assert ma == {1: None, 2: None, 3: 2.0, 4: 3.0}
