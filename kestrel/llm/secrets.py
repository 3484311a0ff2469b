"""Find secrets: known formats by pattern, unknown ones by their randomness.

Keys and passwords look like draws from an alphabet; words, paths and dates do
not.  Every long token that mixes letters and digits has its encoding inferred
(hex, base 32, base 36, base 62 or 64) and takes three tests against
uniform random draws: a chi-square test of the symbol counts, a runs test
around the middle of the alphabet, and a test of serial correlation.  How high
a token must score depends on its length: the same tests run on decoys, equally
long pieces of the surrounding words, and the threshold of each length class
is the lowest one at which decoys pass at most a tenth as often as tokens.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import written
from kestrel.sources.tables import read_table

KINDS = ["assign", "access", "hex", "random"]
FALSE_DISCOVERIES = 0.1
LEAST_SCORE = 0.01
SCORE_STEPS = 100

_ASSIGN = re.compile(
    "([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]+")
_LONG_HEX = re.compile("[0-9a-f]{24}")
LEAST_TOKEN = 20
"""Characters of a token that is tested, padding included."""
_TOKEN = re.compile("[A-Za-z0-9+/_-]{14,}(?:={1,6}(?![A-Za-z0-9+/_=-]))?")
"""An equals sign is padding only at the end; elsewhere it parts a name from its value."""
_ALPHABETS = [
    ("hex", "0123456789abcdef"),
    ("hex", "0123456789ABCDEF"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base36", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base62", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base64", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/"),
    ("base64", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_"),
]


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the known formats; a match that is too short is dropped whole."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if _LONG_HEX.search(text):
        found += [("hex", *m.span()) for m in _HEX.finditer(text) if len(m[0]) >= 24]
    return found


def inferred_encoding(token: str) -> tuple[str, str] | None:
    """Name and alphabet of the smallest encoding that holds the token."""
    symbols = set(token.rstrip("="))
    return next(((name, letters) for name, letters in _ALPHABETS if symbols <= set(letters)), None)


def _upper_normal(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(token: str, letters: str) -> float:
    """How well the token passes for uniform draws from ``letters``: the smallest
    p-value of the three tests, times three (Bonferroni), at most 1."""
    token = token.rstrip("=")
    place = {c: i for i, c in enumerate(letters)}
    values = [place[c] for c in token if c in place]
    n, k = len(values), len(letters)
    if n < 8:
        return 0.0
    counts = [0] * k
    for v in values:
        counts[v] += 1
    chi = sum((c - n / k) ** 2 for c in counts) * k / n
    # cube-root approximation of the chi-square tail; its mean and variance hold for sparse counts too
    uniform = _upper_normal(((chi / (k - 1)) ** (1 / 3) - (1 - 2 / (9 * (k - 1)))) / math.sqrt(2 / (9 * (k - 1)) * (1 - 1 / n)))

    high = [v >= k / 2 for v in values]
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    alternating = 2 * _upper_normal(abs(runs - 1 - (n - 1) / 2) / math.sqrt((n - 1) / 4))

    mean = (k - 1) / 2
    spread = (k * k - 1) / 12
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:], strict=False)) / spread
    correlated = 2 * _upper_normal(abs(serial) / math.sqrt(n - 1))
    return min(1.0, 3 * min(uniform, alternating, correlated))


def _decoy(text: str, start: int, end: int, letters: str) -> str | None:
    """As many symbols of the same alphabet from the words before the token, or
    after it; the case is ignored where the alphabet has only one."""
    fold = str.lower if "a" in letters and "A" not in letters else str.upper if "a" not in letters else str
    allowed, need = set(letters), end - start
    for piece in (text[max(0, start - 12 * need) : start], text[end : end + 12 * need]):
        symbols = [c for c in fold(piece) if c in allowed]
        if len(symbols) >= need:
            return "".join(symbols[:need])
    return None


def _length_class(n: int) -> int:
    return min(12, int(2 * math.log2(n)))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (pattern spans) and ``tokens`` (start, end, encoding,
    length class, score, the decoy's score) of each whole text."""

    def find(batches):
        for batch in batches:
            base, tokens = [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                spans = pattern_spans(text)
                base.append([dict(kind=k, start=s, end=e) for k, s, e in spans])
                own = []
                for m in _TOKEN.finditer(text):
                    token = m[0]
                    if len(token) < LEAST_TOKEN or not any(c.isdigit() for c in token) or not any(c.isalpha() for c in token) or any(s < m.end() and m.start() < e for _, s, e in spans):
                        continue
                    if encoding := inferred_encoding(token):
                        decoy = _decoy(text, *m.span(), encoding[1])
                        own.append(dict(
                            start=m.start(), end=m.end(), encoding=encoding[0], length_class=_length_class(len(token)),
                            score=randomness(token, encoding[1]), decoy=randomness(decoy, encoding[1]) if decoy else None,
                        ))
                tokens.append(own)
            span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
            token = pa.struct([
                ("start", pa.int64()), ("end", pa.int64()), ("encoding", pa.string()), ("length_class", pa.int64()), ("score", pa.float64()), ("decoy", pa.float64())
            ])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(base, pa.list_(span)), pa.array(tokens, pa.list_(token))], ["doc_id", "base", "tokens"]
            )

    return docs.select("doc_id", "text").mapInArrow(
        find,
        "doc_id long, base array<struct<kind string, start long, end long>>, "
        "tokens array<struct<start long, end long, encoding string, length_class long, score double, decoy double>>",
    )


def thresholds(scanned: DataFrame) -> DataFrame:
    """``length_class`` and ``least``, the lowest score (in hundredths) from which up
    decoys pass at most FALSE_DISCOVERIES times as often as tokens."""
    step = lambda c: F.floor(F.col(c) * SCORE_STEPS)
    tokens = scanned.select(F.explode("tokens").alias("t")).select("t.*")
    counts = tokens.select("length_class", F.explode(F.array(
        F.struct(step("score").alias("step"), F.lit(1).alias("token"), F.lit(0).alias("decoy")),
        F.struct(step("decoy").alias("step"), F.lit(0).alias("token"), F.lit(1).alias("decoy")),
    )).alias("s")).select("length_class", "s.*").filter("step is not null").groupBy("length_class", "step").agg(
        F.sum("token").alias("tokens"), F.sum("decoy").alias("decoys")
    )
    # the table has at most 13 x 101 rows, whatever the input
    above = counts.alias("a").join(counts.alias("b"), (F.col("a.length_class") == F.col("b.length_class")) & (F.col("b.step") >= F.col("a.step")))
    passing = above.groupBy("a.length_class", "a.step").agg(F.sum("b.tokens").alias("tokens"), F.sum("b.decoys").alias("decoys"))
    good = passing.filter((F.col("decoys") <= FALSE_DISCOVERIES * F.col("tokens")) & (F.col("step") >= LEAST_SCORE * SCORE_STEPS))
    return good.groupBy("length_class").agg((F.min("step") / SCORE_STEPS).alias("least"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``found``: spans of known formats, and all spans with
    those that the randomness tests add (kind ``random``), by start.

    Positions count code points, the end is exclusive.  Null and empty texts
    have no spans; repeated rows are scanned alike."""
    scanned = written(scan(docs), "secret-candidates")
    limits = {r.length_class: r.least for r in thresholds(scanned).collect()}
    limit = F.create_map(*[F.lit(x) for pair in {-1: 2.0, **limits}.items() for x in pair]).cast("map<bigint,double>")
    random = F.transform(
        F.filter("tokens", lambda t: t["score"] >= F.coalesce(F.try_element_at(limit, t["length_class"]), F.lit(2.0))),
        lambda t: F.struct(F.lit("random").alias("kind"), t["start"].alias("start"), t["end"].alias("end")),
    )

    def by_start(spans):
        rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
        keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
        return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return scanned.select("doc_id", by_start(F.col("base")).alias("base"), by_start(F.concat("base", random)).alias("found"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    told = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return secret_spans(read_table(spark, root, "documents")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(told("base").cast("binary"), 256).alias("base_sha256"), told("found").alias("spans"), count("random").alias("n_random"),
    )
