"""Report and document parsing on small inputs written here; names, ids and
ratings below are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from kestrel.operators import records

REPORT = """-----------------------------------------------------------------------------------------
 Pair | Player Name                     |Total|Round|Round|Round|
 Num  | USCF ID / Rtg (Pre->Post)       | Pts |  1  |  2  |  3  |
-----------------------------------------------------------------------------------------
    1 | ANNA PLAYER                     |2.5  |W   2|D   3|B    |
   ON | 10000001 / R: 1500   ->1520     |N:2  |W    |B    |     |
-----------------------------------------------------------------------------------------
    2 | BORIS EXAMPLE                   |1.0  |L   1|H    |W   3|
   MI | 10000002 / R: 1400P12->1410P15  |     |B    |     |W    |
-----------------------------------------------------------------------------------------
    3 | CARLA SAMPLE                    |0.5  |U    |D   1|L   2|
   MI | 10000003 / R: 1600   ->1590     |     |     |W    |B    |
-----------------------------------------------------------------------------------------
"""


@pytest.fixture()
def lines(spark):
    rows = [("r1.txt", i + 1, ln) for i, ln in enumerate(REPORT.splitlines())]
    return spark.createDataFrame(rows, "file string, line_no int, line string")


def test_parse_players_and_rounds(lines):
    players = {r.pair: r for r in records.parse_crosstable(lines).collect()}
    assert players[1].name == "ANNA PLAYER" and players[1].state == "ON"
    assert players[2].pre_rating == 1400 and players[2].post_rating == 1410
    assert players[1].total_points == 2.5
    assert [(r.round, r.result, r.opponent) for r in players[2].rounds] == [(1, "L", 1), (2, "H", None), (3, "W", 3)]
    assert [(r.round, r.result, r.opponent) for r in players[3].rounds] == [(1, "U", None), (2, "D", 1), (3, "L", 2)]


def test_opponent_average_skips_unplayed_rounds(lines):
    players = records.parse_crosstable(lines)
    got = {r.pair: (r.opponent_avg, r.games) for r in records.opponent_average(players).collect()}
    assert got[1] == (pytest.approx((1400 + 1600) / 2), 2)
    assert got[2] == (pytest.approx((1500 + 1600) / 2), 2)
    assert got[3] == (pytest.approx((1500 + 1400) / 2), 2)


def test_elo_performance(lines):
    players = records.parse_crosstable(lines)
    got = {r.pair: r for r in records.elo_performance(players).collect()}
    def e(own, opp):
        return 1 / (1 + 10 ** ((opp - own) / 400))

    assert got[1].actual == 1.5
    assert got[1].expected == pytest.approx(e(1500, 1400) + e(1500, 1600))


def test_json_flatten_keeps_documents_without_records(spark):
    docs = spark.createDataFrame(
        [('{"id": 1, "name": {"en": "x"}, "items": [{"year": 2001, "cat": {"en": "a"}}, {"year": 2003}]}',),
         ('{"id": 2, "items": []}',)],
        "doc string",
    )
    schema = "id long, name struct<en string>, items array<struct<year int, cat struct<en string>>>"
    from pyspark.sql.types import _parse_datatype_string

    out = records.json_flatten(docs, "doc", _parse_datatype_string(schema), "items")
    rows = sorted((tuple(r) for r in out.collect()), key=lambda t: (t[0], t[2] or 0))
    assert out.columns == ["id", "name_en", "items_year", "items_cat_en"]
    assert rows == [(1, "x", 2001, "a"), (1, "x", 2003, None), (2, None, None, None)]
