"""Record extraction from semi-structured text and nested documents: multi-line
tournament crosstables, opponent ratings, Elo performance and JSON flattening.

Inputs are tables of lines or documents, so many files are parsed in parallel;
every step is a column expression, an explode or a per-file window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Round results that are games against an opponent, and their points.
GAME_POINTS = {"W": 1.0, "D": 0.5, "L": 0.0}
# Round results without a game and the points they carry (bye, half-point bye,
# forfeit win, forfeit loss, unplayed).
NO_GAME_POINTS = {"B": 1.0, "H": 0.5, "X": 1.0, "F": 0.0, "U": 0.0}


def _trim(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_crosstable(lines: DataFrame, file: str = "file", line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Players of multi-line crosstable reports.

    Each player takes two lines between dashed rules: ``pair | name | total |
    round cells...`` and ``state | id / R: pre->post | ... | colours``.  Rules
    and header lines are dropped, each player line is paired with the line
    after it (a window per file), and each round cell is parsed by itself, so
    a bye or forfeit never shifts later rounds.  Provisional suffixes such as
    ``P12`` are dropped from ratings.

    Returns ``file, pair, name, state, player_id, pre_rating, post_rating,
    total_points, rounds`` where ``rounds`` is an array of ``(round, result,
    opponent)``.
    """
    body = lines.filter(~F.col(line).rlike(r"^\s*-+\s*$") & (_trim(F.col(line)) != ""))
    w = Window.partitionBy(file).orderBy(line_no)
    paired = body.select(file, line_no, F.col(line).alias("a"), F.lead(line).over(w).alias("b"))
    players = paired.filter(F.col("a").rlike(r"^\s*\d+\s*\|"))
    a = F.split(F.col("a"), r"\|")
    b = F.split(F.col("b"), r"\|")
    cells = F.slice(a, F.lit(4), F.greatest(F.size(a) - 3, F.lit(0)))
    rounds = F.filter(
        F.transform(
            cells,
            lambda c, i: F.struct(
                (i + 1).cast("int").alias("round"),
                F.nullif(F.regexp_extract(c, r"^\s*([A-Z])", 1), F.lit("")).alias("result"),
                F.nullif(F.regexp_extract(c, r"(\d+)\s*$", 1), F.lit("")).try_cast("int").alias("opponent"),
            ),
        ),
        lambda r: r["result"].isNotNull(),
    )
    id_field = F.get(b, 1)
    return players.select(
        file,
        _trim(F.get(a, 0)).try_cast("int").alias("pair"),
        _trim(F.get(a, 1)).alias("name"),
        _trim(F.get(b, 0)).alias("state"),
        F.regexp_extract(id_field, r"^\s*(\d+)", 1).alias("player_id"),
        F.regexp_extract(id_field, r"R:\s*(\d+)", 1).try_cast("int").alias("pre_rating"),
        F.regexp_extract(id_field, r"->\s*(\d+)", 1).try_cast("int").alias("post_rating"),
        _trim(F.get(a, 2)).try_cast("double").alias("total_points"),
        rounds.alias("rounds"),
    )


def player_games(players: DataFrame, file: str = "file") -> DataFrame:
    """One row per played round: player, opponent, result and points."""
    g = players.select(file, "pair", F.explode("rounds").alias("r")).select(file, "pair", "r.round", "r.result", "r.opponent")
    points = F.create_map(*[x for k, v in GAME_POINTS.items() for x in (F.lit(k), F.lit(v))])
    return g.filter(F.col("opponent").isNotNull() & F.col("result").isin(list(GAME_POINTS))).withColumn(
        "points", points[F.col("result")]
    )


def opponent_average(players: DataFrame, file: str = "file") -> DataFrame:
    """Mean pre-rating of each player's opponents over played rounds; players
    with no game keep a null average."""
    games = player_games(players, file)
    opp = players.select(file, F.col("pair").alias("opponent"), F.col("pre_rating").alias("_opp_rating"))
    per = games.join(opp, [file, "opponent"]).groupBy(file, "pair").agg(
        F.avg("_opp_rating").alias("opponent_avg"), F.count(F.lit(1)).alias("games")
    )
    return players.join(per, [file, "pair"], "left").withColumn("games", F.coalesce("games", F.lit(0)))


def elo_performance(players: DataFrame, file: str = "file") -> DataFrame:
    """Actual points minus Elo-expected points over played games, with the
    expected score ``1 / (1 + 10^((opponent - own) / 400))``; ratings are not
    updated."""
    games = player_games(players, file)
    own = players.select(file, "pair", F.col("pre_rating").alias("_own"))
    opp = players.select(file, F.col("pair").alias("opponent"), F.col("pre_rating").alias("_opp"))
    j = games.join(own, [file, "pair"]).join(opp, [file, "opponent"])
    expected = 1.0 / (1.0 + F.pow(F.lit(10.0), (F.col("_opp") - F.col("_own")) / 400.0))
    per = j.groupBy(file, "pair").agg(F.sum("points").alias("actual"), F.sum(expected).alias("expected"))
    return per.withColumn("performance", F.col("actual") - F.col("expected"))


def flatten_struct(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct fields become top-level columns named by their path."""
    def walk(schema: StructType, prefix: list[str]):
        for f in schema.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, StructType):
                yield from walk(f.dataType, path)
            else:
                yield path

    cols = [F.col("`" + "`.`".join(p) + "`").alias(sep.join(p)) for p in walk(df.schema, [])]
    return df.select(*cols)


def json_flatten(docs: DataFrame, text: str, schema: StructType, record_path: str, keep: list[str] | None = None) -> DataFrame:
    """Documents held as JSON text, parsed with a declared schema: the record
    list at ``record_path`` becomes one row per record (documents with an
    empty or absent list keep one row of nulls), and nested objects become
    flat columns.  Absent fields are null."""
    parsed = docs.select(*(keep or []), F.from_json(text, schema).alias("_d"))
    top = [f.name for f in schema.fields if f.name != record_path]
    rows = parsed.select(
        *(keep or []),
        *[F.col(f"_d.{n}").alias(n) for n in top],
        F.explode_outer(f"_d.{record_path}").alias(record_path),
    )
    flat = flatten_struct(rows)
    rec_type = schema[record_path].dataType
    assert isinstance(rec_type, ArrayType)
    return flat
