"""Sources and sinks round-trip small tables through fresh temporary folders.
File contents below are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kestrel.sources import scans, sinks


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_csv_and_parquet_round_trips(spark, tmp_path):
    df = spark.createDataFrame([(1, "a, quoted", 2.5), (2, None, None)], "id int, name string, x double")
    sinks.csv_sink(df, str(tmp_path / "csv"), compression="gzip")
    back = scans.csv_scan(spark, str(tmp_path / "csv"), schema="id int, name string, x double")
    assert _rows(back, ["id", "name", "x"]) == _rows(df, ["id", "name", "x"])
    written = sinks.parquet_sink(df, str(tmp_path / "pq"), by="id")
    assert _rows(written, ["id", "name", "x"]) == _rows(df, ["id", "name", "x"])
    only_one = scans.parquet_scan(spark, str(tmp_path / "pq" / "id=1"), columns=["name"])
    assert [r.name for r in only_one.collect()] == ["a, quoted"]


def test_csv_keeps_every_text(spark, tmp_path):
    texts = ["", None, " x ", 'say "hi", ok', "a\r\nb\nc\rd", "back\\slash\\", '\\"', '"', '""', "é,;\t", "\n", "#c", "\\N", "null", "x" * 200_000]
    rows = [(t, k, 0.1 * k if k else None, dt.datetime(2024, 1, 1, 5, 6, 7, k), t) for k, t in enumerate(texts)] * 2 + [(None,) * 5]
    df = spark.createDataFrame(rows, "t string, k long, x double, at timestamp_ntz, u string")
    sinks.csv_sink(df, str(tmp_path / "csv"), compression="gzip")
    back = scans.csv_scan(spark, str(tmp_path / "csv"), df.schema)
    assert back.schema == df.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    with pytest.raises(ValueError):
        sinks.csv_sink(df.select("t"), str(tmp_path / "one"))


def test_convert_once_reuses_unless_forced(spark, tmp_path):
    src = tmp_path / "src.csv"
    src.write_text("user_id,movie_id,rating,ts\n1,2,4.5,100\n1,2,4.5,100\n")
    target = str(tmp_path / "copy")
    schema = "user_id long, movie_id long, rating float, ts long"
    first = sinks.csv_to_parquet(spark, str(src), target, schema)
    assert first.count() == 2
    src.write_text("user_id,movie_id,rating,ts\n9,9,1.0,1\n")
    assert sinks.csv_to_parquet(spark, str(src), target, schema).count() == 2
    assert _rows(sinks.csv_to_parquet(spark, str(src), target, schema, force=True), ["user_id"]) == [(9,)]


def test_json_scans(spark, tmp_path):
    (tmp_path / "lines.jsonl").write_text('{"id": 1, "v": "a"}\n{"id": 2, "v": "b"}\n')
    lines = scans.jsonl_scan(spark, str(tmp_path / "lines.jsonl"), "id long, v string").filter(F.col("id") > 1)
    assert _rows(lines, ["id", "v"]) == [(2, "b")]
    doc = {"books": [{"title": "One", "year": 2001}, {"title": "Two", "year": 2002}]}
    (tmp_path / "doc.json").write_text(json.dumps(doc, indent=2))
    d = scans.json_document_scan(spark, str(tmp_path / "doc.json"))
    books = d.select(F.posexplode("books").alias("pos", "b")).select("pos", "b.title")
    assert _rows(books, ["pos", "title"]) == [(0, "One"), (1, "Two")]


def test_lines_are_numbered_across_pieces_of_files(spark, tmp_path):
    files = {"a.txt": "first\r\nsec\rond\n\n" + "é line\n" * 3000, "b.txt": "\r\r\nlast without end"}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    want = [(name, k, line) for name, text in files.items() for k, line in enumerate(text.removesuffix("\n").replace("\r\n", "\n").split("\n"), 1)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        lines = scans.text_lines_scan(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 1
        rows = sorted(lines.collect(), key=lambda r: r.total_no)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.file.rsplit("/", 1)[-1], r.line_no, r.line) for r in rows] == want
    assert [r.total_no for r in rows] == list(range(1, len(want) + 1))


def test_labeled_file_scans(spark, tmp_path):
    for folder, name, text in [("spam", "a", "win cash"), ("ham", "b", "café at noon")]:
        (tmp_path / "mail" / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "mail" / folder / name).write_bytes(text.encode("latin-1"))
    files = scans.labeled_files_scan(spark, str(tmp_path / "mail"))
    assert _rows(files, ["folder", "file_name", "raw"]) == [("ham", "b", "café at noon"), ("spam", "a", "win cash")]


def test_metrics_round_trip(spark, tmp_path):
    m = spark.createDataFrame([(10, 0.05, 0.81)], "rank int, reg double, rmse double")
    back = sinks.metrics_sink(m, str(tmp_path / "metrics"))
    assert _rows(back, ["rank", "reg", "rmse"]) == [(10, 0.05, 0.81)]
