"""A small made-up corpus with odd rows, shared by the tests of this folder."""

import random

import pyarrow.parquet as pq

COLUMNS = "doc_id long, text string, source string"


def odd_rows() -> list[tuple]:
    """Null, empty, blank and very long texts, copies, near copies, repeated
    lines and passages; all text is invented for the tests."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(60)
    base = prose(300)
    texts = [None, "", " \t\n", "one", "two words", prose(49), prose(50), prose(60), base, base, base]
    for k in range(12):
        words = base.split(" ")
        for at in draw.sample(range(300), 1 + k):
            words[at] = word()
        texts.append(" ".join(words))
    texts += [prose(40) + " " + passage + "\n" + prose(30) for _ in range(5)]
    texts += ["same line here\n" * 20 + prose(60), "a b c " * 60, "x" * 5000, "no spaces" + "é" * 400, prose(9000), "A b C d E", "a B c D e"]
    texts += ["#$% " * 30 + prose(100), "line\n\n\nline\n line\nline", "a\x0bb\x0cc\rd e"]
    sources = ["web", "news", None, "wiki", "web"]
    return [(i * 3, t, sources[i % 5]) for i, t in enumerate(texts)]


def sampled_rows(root: str) -> list[tuple]:
    table = pq.read_table(f"{root}/documents.parquet", columns=["doc_id", "text", "source"])
    return [tuple(r.values()) for r in table.to_pylist()]
