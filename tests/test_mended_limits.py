"""Row numbering, streams over folders, wide label sets and record jobs."""

import json
import re
import shutil
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kestrel.operators.recommend import diversity_rerank
from kestrel.operators.windows import global_row_index
from kestrel.plans import movies, records
from kestrel.plans.reviews import numbered_id
from kestrel.streaming import jobs


def test_row_index_loses_no_row(spark):
    rows = spark.range(3_000_000).select(F.xxhash64("id").alias("k"), F.md5(F.col("id").cast("string")).alias("a"), "id")
    got = global_row_index(rows, ["k"]).agg(F.count(F.lit(1)), F.countDistinct("row_id"), F.min("row_id"), F.max("row_id")).first()
    assert tuple(got) == (3_000_000, 3_000_000, 1, 3_000_000)


def test_many_string_ids_get_numbers_of_their_own(spark):
    rows = spark.range(130_000).select(F.md5(F.col("id").cast("string")).alias("name"))
    assert numbered_id(rows, "name", "n").agg(F.countDistinct("n")).first()[0] == 130_000


def test_more_labels_than_a_long_has_bits(spark):
    sets = spark.createDataFrame([(i, [f"g{i}", f"g{i + 1}"]) for i in range(100)], "movie_id long, _set array<string>")
    pool = spark.createDataFrame([(1, r + 1, 70 + r, 1.0) for r in range(3)], "user_id long, rank int, movie_id long, score double")
    assert [r.movie_id for r in diversity_rerank(pool, sets, n=3).orderBy("rank").collect()] == [70, 72, 71]


@pytest.mark.parametrize("job", ["ratings_stream_upsert", "ratings_daily_stream_counts"])
def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path, job, monkeypatch):
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 1)
    spark.read.parquet(f"{sf0001}/ratings.parquet").repartition(4).write.parquet(f"{tmp_path}/ratings.parquet")
    shutil.copy(f"{sf0001}/movies.parquet", tmp_path / "movies.parquet")
    run = getattr(jobs, job)
    whole = {tuple(r)[:2] for r in run(spark, sf0001).collect()}
    parts = {tuple(r)[:2] for r in run(spark, str(tmp_path)).collect()}
    again = {tuple(r)[:2] for r in run(spark, str(tmp_path)).collect()}
    assert whole and parts == whole == again


def test_stratified_sample_keeps_shares(spark, sf0001):
    clean = Counter(r.rating for r in movies.load_clean(spark, sf0001).collect())
    drawn = movies.ratings_stratified_sample(spark, sf0001).collect()
    got = Counter(r.rating for r in drawn)
    assert all(abs(got[r] - n / 10) <= 0.5 for r, n in clean.items())
    assert sorted(drawn) == sorted(movies.ratings_stratified_sample(spark, sf0001).collect())


def test_tournament_performance(spark, sf001):
    lines = {(r["file_id"], r["line_no"]): r["line"].rstrip("\r") for r in pq.read_table(f"{sf001}/report_lines.parquet").to_pylist()}
    rating, games = {}, defaultdict(list)
    for (file, no), line in lines.items():
        if re.match(r"\s*\d+\s*\|", line):
            pair, _, _, *cells = (c.strip() for c in line.split("|"))
            if m := re.search(r"R:\s*(\d+)", lines[file, no + 1]):
                rating[file, int(pair)] = int(m[1])
            games[file, int(pair)] = [(c[0], int(c[1:])) for c in cells if re.match(r"[WDL]\s*\d+$", c)]
    want = {}
    for (file, pair), played in games.items():
        met = [(r, rating[file, o]) for r, o in played if (file, o) in rating and (file, pair) in rating]
        if met:
            actual = sum({"W": 1, "D": 0.5, "L": 0}[r] for r, _ in met)
            want[file, pair] = (len(met), actual, sum(1 / (1 + 10 ** ((o - rating[file, pair]) / 400)) for _, o in met))
    got = {(r.file_id, r.pair): (r.n_games, r.actual_score, r.expected_score) for r in records.tournament_rating_performance(spark, sf001).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_laureates(spark, sf001):
    people = []
    for r in pq.read_table(f"{sf001}/prize_documents.parquet").to_pylist():
        try:
            people.append((r["doc_id"], json.loads(r["body"])))
        except (ValueError, TypeError):
            pass
    rows = records.laureate_json_flatten(spark, sf001).collect()
    assert Counter(r.doc_id for r in rows) == Counter({i: max(1, len(p.get("prizes") or ())) for i, p in people})
    ratio = {r.birth_country: (r.n_male, r.n_female) for r in records.laureate_gender_ratio(spark, sf001).collect()}
    genders = Counter(p.get("gender") for _, p in people)
    assert len(ratio) == 6 and ratio[None] == (genders["male"], genders["female"])
