"""Text of chosen elements in web pages.

Each page is read once, from left to right, in Arrow batches; expressions
cannot follow nested tags.  An element ends at its own end tag, which is found
with a stack of the open elements of each name.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# A comment or declaration; a tag, whose quoted values may hold ">"; or text.
_PART = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^'">]++|"[^"]*+"|'[^']*+')*+|[^>]*+)>"""
    r"""|(?P<text>[^<]++|<)""",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=>/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?+""")
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.I) for name in ("script", "style")}


def _classes(attributes: str) -> list[str]:
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() == "class":
            return "".join(values).split()
    return []


def element_texts(page: str, wanted: list[str]) -> list[list[str | None]]:
    """For each wanted kind, a tag name or '.' and a class, the texts of its elements in order.

    Comments and the content of scripts and styles count neither as text nor as
    tags.  Tags within an element are dropped, character references decoded, and
    each run of white space is one space.  An element without an end tag gives
    None.  Class names are matched with their case, tag names without."""
    found: list[list[str | None]] = [[] for _ in wanted]
    classes = any(kind.startswith(".") for kind in wanted)
    texts, stacks, at = [], defaultdict(list), 0
    while at < len(page):
        part = _PART.match(page, at)
        at = part.end()
        if part["text"]:
            texts.append(part["text"])
        elif part["name"]:
            name = part["name"].lower()
            if not part["end"]:
                names = {name} | ({f".{c}" for c in _classes(part["rest"])} if classes else set())
                places = [(k, len(found[k])) for k, kind in enumerate(wanted) if kind in names]
                for k, _ in places:
                    found[k].append(None)
                stacks[name].append((places, len(texts)))
                if name in _RAW:
                    at = _RAW[name].search(page, at).start()
            elif stacks[name]:
                places, start = stacks[name].pop()
                for k, place in places:
                    found[k][place] = " ".join(unescape("".join(texts[start:])).split())
    return found


def _elements(html: str, fields: dict[str, str]) -> Column:
    """A struct with the texts of each field's elements."""
    names, wanted = list(fields), list(fields.values())

    @F.pandas_udf(StructType([StructField(name, ArrayType(StringType())) for name in names]))
    def read(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([element_texts(page or "", wanted) for page in pages], columns=names)

    return read(F.col(html))


def html_extract(pages: DataFrame, html: str, fields: dict[str, str], key: str) -> DataFrame:
    """Records that a page repeats: the n-th element of each field makes the n-th
    record.  ``fields`` maps columns to a tag name or '.' and a class."""
    texts = pages.select(key, _elements(html, fields).alias("_all"))
    records = texts.select(key, F.posexplode(F.arrays_zip(*(F.col(f"_all.{c}") for c in fields))).alias("record", "_one"))
    return records.select(key, (F.col("record") + 1).alias("record"), *(F.col(f"_one.{c}") for c in fields))


def first_elements(pages: DataFrame, html: str, fields: dict[str, str], key: str) -> DataFrame:
    """One row per page with the text of the first element of each field; null
    if there is none or it has no end tag."""
    texts = pages.select(key, _elements(html, fields).alias("_all"))
    return texts.select(key, *(F.get(f"_all.{c}", F.lit(0)).alias(c) for c in fields))
