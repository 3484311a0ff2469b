"""Secret scans.  All credentials here are made up for the tests."""

import base64
import random
import re

from kestrel.llm import secrets
from tests.llm.corpus import COLUMNS, odd_rows, sampled_rows


def plain_spans(text):
    out = []
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for m in re.finditer(pattern, lowered):
        out += [(m.start(), 0, m.end(), "assign")] * (len(m[2]) >= 6)
    for m in re.finditer("AKIA[A-Z0-9]+", text):
        out += [(m.start(), 1, m.end(), "access")] * (len(m[0]) >= 20)
    for m in re.finditer("[0-9a-f]+", text):
        out += [(m.start(), 2, m.end(), "hex")] * (len(m[0]) >= 24)
    return [(k, s, e) for s, _, e, k in sorted(out)]


def test_patterns_and_randomness(spark, sf0001):
    draw = random.Random(6)
    key = lambda n: base64.b64encode(draw.randbytes(n)).decode()
    rows = odd_rows() + [(10_000 + i, t, s) for i, t, s in sampled_rows(sf0001)]
    prose = "The river runs past fields and old houses until it meets the grey sea at the end of a long day of walking. " * 3
    planted = {}
    for i in range(60):
        planted[20_000 + i] = key(30)
        rows.append((20_000 + i, f"é {prose} {planted[20_000 + i]} {prose}", "s"))
        rows.append((30_000 + i, f"{prose} see/reports/2024/annual-summary-of-fields-{i} and chapter_one_section_{i} {prose}", "s"))
    rows += [(1, 'PassWord" : "hunter2222" token=ab secret=token = abcdefgh api_key=\'xyz123\'', "s"), (2, "AKIA" + "A1" * 8 + " AKIAAKIA " + "0f" * 12 + " " + "0f" * 11, "s")]
    got = {r.doc_id: r for r in secrets.secret_spans(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert len(got) == len({r[0] for r in rows})
    texts = {i: t or "" for i, t, _ in rows}
    for i, r in got.items():
        assert [tuple(s) for s in r.base] == plain_spans(texts[i])
        assert set(r.base) <= set(r.found)
    found = sum(planted[i] in {texts[i][s.start : s.end] for s in got[i].found} for i in planted)
    assert found >= 0.8 * len(planted)
    assert not any(s.kind == "random" for i in range(60) for s in got[30_000 + i].found)


def test_values_after_a_name_are_tokens(spark):
    draw = random.Random(8)
    prose = "The river runs past fields and old houses until it meets the grey sea at the end of a long day of walking. " * 3
    forms = ["AWS_SECRET_ACCESS_KEY={}", "AUTH={}", "https://example.org/files?sig={}&page=2", "export SIGNING_MATERIAL_2024_B={}"]
    rows, planted = [], {}
    for i in range(80):
        planted[i] = base64.b64encode(draw.randbytes(30 - i % 2)).decode()
        rows.append((i, f"{prose}\n{forms[i % 4].format(planted[i])}\n{prose}", "s"))
    got = {r.doc_id: {rows[r.doc_id][1][s.start : s.end] for s in r.found} for r in secrets.secret_spans(spark.createDataFrame(rows, COLUMNS)).collect()}
    for form in range(4):
        assert sum(planted[i] in got[i] for i in range(form, 80, 4)) >= 16


def test_random_tokens_pass_the_battery():
    draw = random.Random(7)
    for name, letters in secrets._ALPHABETS:
        scores = [secrets.randomness("".join(draw.choices(letters, k=40)), letters) for _ in range(400)]
        assert sum(s < 0.05 for s in scores) <= 0.1 * len(scores), name
        assert secrets.randomness(letters[0] * 40, letters) < 1e-6
        assert secrets.randomness((letters[0] + letters[-1]) * 20, letters) < 1e-3


def test_empty_table(spark):
    assert secrets.secret_spans(spark.createDataFrame([], COLUMNS)).collect() == []
