"""String column expressions: normalisation, money parsing, word extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_all(col) -> Column:
    """Trim every kind of white space (``F.trim`` removes only spaces)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def normalize_name(col) -> Column:
    """Trimmed, lower-cased, inner runs of white space collapsed to one space."""
    return F.lower(F.regexp_replace(trim_all(col), r"\s+", " "))


def upper_trim(col) -> Column:
    return F.upper(trim_all(col))


def empty_to_null(col) -> Column:
    c = _c(col)
    return F.when(trim_all(c) != "", c)


def sentinel_to_null(col, tokens=("", "-", "missing", "n/a")) -> Column:
    """Turn the listed placeholder tokens (after trimming) into null."""
    c = _c(col)
    return F.when(~trim_all(c).isin(list(tokens)), c)


def clean_money(col) -> Column:
    """'$85,000.00', ' 85,000.00 ', '85000' -> 85000.0; empty or bad text -> null."""
    stripped = trim_all(F.regexp_replace(_c(col), r"[$,]", ""))
    return F.when(stripped != "", stripped.try_cast("double"))


def enforce_domain(col, allowed, other: str = "UNKNOWN") -> Column:
    """Trimmed upper-case value when it is in ``allowed``; else ``other`` (null too)."""
    v = upper_trim(col)
    return F.when(v.isin(list(allowed)), v).otherwise(F.lit(other))


def parse_mdy(col) -> Column:
    """'MM/DD/YYYY' text to a date; empty or malformed text becomes null."""
    c = empty_to_null(col)
    return F.to_date(F.try_to_timestamp(c, F.lit("MM/dd/yyyy")))


def word_tokens(col) -> Column:
    """Lower-cased words: runs of Unicode letters or digits, inner apostrophes kept."""
    return F.regexp_extract_all(
        F.lower(_c(col)), F.lit(r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)*"), 0
    )


def ascii_words(col) -> Column:
    """Lower-cased runs of the letters a-z; every other character separates words."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit("[a-z]+"), 0)


def split_list(col, sep: str = ",") -> Column:
    """Split on ``sep``, trim each item and drop empty items."""
    items = F.transform(F.split(_c(col), sep), lambda x: trim_all(x))
    return F.filter(items, lambda x: x != "")


def replace_first(col, pattern: str, replacement: str) -> Column:
    """Replace only the first match of ``pattern`` (an anchored lazy prefix
    keeps everything before it); a null stays null."""
    return F.regexp_replace(_c(col), "^(.*?)" + pattern, "$1" + replacement)


def split_to_columns(col, sep: str, names: list[str]) -> list[Column]:
    """Split text into named fields; extra pieces are dropped and missing
    ones are null."""
    parts = F.split(_c(col), sep)
    return [F.get(parts, i).alias(n) for i, n in enumerate(names)]


def extract_labeled_number(col, label_pattern: str) -> Column:
    """The integer after a label in mixed spellings such as ``PHQ9:9`` or
    ``PHQ-9=2``: ``label_pattern`` matches the label, then an optional
    separator of ``:``, ``=`` or spaces precedes the number."""
    return F.nullif(F.regexp_extract(_c(col), f"(?i){label_pattern}\\s*[:=]?\\s*(-?\\d+)", 1), F.lit("")).try_cast("long")


def format_money(col, decimals: int = 2) -> Column:
    """Currency text such as ``$85,000.00``."""
    return F.concat(F.lit("$"), F.format_number(_c(col), decimals))


def format_percent(col, decimals: int = 1) -> Column:
    """A share as percent text such as ``13.3%``."""
    return F.concat(F.format_number(_c(col) * 100, decimals), F.lit("%"))


def format_ratio(num, den, sep: str = "/") -> Column:
    return F.concat_ws(sep, _c(num).cast("string"), _c(den).cast("string"))
