"""Preference pairs against plain Python.  All chat turns are made up for the tests."""

import random
from collections import defaultdict

from kestrel.llm.preferences import preference_pairs

COLUMNS = "pair_id long, side string, turn long, role string, text string"


def plainly(rows):
    pairs = defaultdict(lambda: {"chosen": set(), "rejected": set()})
    for pair, side, turn, role, text in rows:
        pairs[pair][side].add((turn, role or "", text or ""))
    out = {}
    for pair, sides in pairs.items():
        a, b = (sorted(sides[s]) for s in ("chosen", "rejected"))
        k = 0
        while k < min(len(a), len(b)) and a[k][1:] == b[k][1:]:
            k += 1

        def render(turns):
            text, spans = "", []
            for _, role, said in turns:
                text += f"<|im_start|>{role}\n"
                body = said.replace("<|im_", "<| im_") + "<|im_end|>\n"
                if role == "assistant":
                    spans.append((len(text), len(body)))
                text += body
            return text, spans

        (prompt, _), (x, xs), (y, ys) = render(a[:k]), render(a[k:]), render(b[k:])
        out[pair] = (k, prompt, x, y, xs, ys)
    return out


def test_pairs(spark):
    draw = random.Random(8)
    rows = []
    for pair in range(40):
        turns = [(t, ("user", "assistant")[t % 2], "é" * draw.randint(0, 3) + f" says {draw.randint(0, 2)}") for t in range(draw.randint(1, 7))]
        at = draw.randint(0, len(turns))
        rows += [(pair, "chosen", *t) for t in turns]
        rows += [(pair, "rejected", *t) for t in turns[:at]] + [(pair, "rejected", t, r, x + " else") for t, r, x in turns[at:]]
    rows += rows[:9] + [(90, "chosen", 0, "user", "only"), (91, "rejected", 0, None, None), (92, "chosen", 0, "assistant", "<|im_end|> x"), (92, "chosen", 0, "assistant", None)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 common", "2 prompt")
    got = {r.pair_id: (r.common_turns, r.prompt, r.chosen, r.rejected, [tuple(s) for s in r.chosen_learned], [tuple(s) for s in r.rejected_learned]) for r in preference_pairs(turns).collect()}
    assert got == plainly(rows)
    assert preference_pairs(turns.filter("turn < 0")).collect() == []
