"""Date and time column expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date_from_epoch(col) -> Column:
    """UTC calendar date of epoch seconds, computed arithmetically."""
    return F.date_from_unix_date(F.floor(_c(col) / F.lit(SECONDS_PER_DAY)).cast("int"))


def epoch_of_date(col) -> Column:
    """Epoch seconds of a date's UTC midnight."""
    return F.unix_date(_c(col)).cast("long") * F.lit(SECONDS_PER_DAY)


def utc_timestamp_from_epoch(col) -> Column:
    return F.timestamp_seconds(_c(col))


def parse_utc_timestamp(col, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Naive timestamp text read as UTC, whatever the session time zone."""
    return F.try_to_timestamp(F.concat(_c(col), F.lit(" +0000")), F.lit(fmt + " Z"))


def minutes_between(end, start) -> Column:
    """Minutes from ``start`` to ``end`` (timestamps without time zone), as double;
    wall-clock arithmetic, so no daylight-saving shift enters."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(60_000_000.0)


def truncate_hour_ntz(col) -> Column:
    """Start of the hour of a timestamp without time zone, kept without time zone."""
    c = _c(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def at_time_ntz(date_col, hour: int, minute: int = 0) -> Column:
    """The given wall-clock time on a date, as a timestamp without time zone."""
    d = _c(date_col)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(hour), F.lit(minute), F.lit(0))


def is_weekend_code(col) -> Column:
    """Day codes 1 (Sunday) and 7 (Saturday) are the weekend."""
    return _c(col).isin(1, 7)


def calendar_features(col) -> dict[str, Column]:
    """Start of year, day of year offset (0 on 1 January), day-of-week code
    (1 = Sunday) and weekend flag of a date column."""
    c = _c(col)
    start = F.trunc(c, "year")
    dow = F.dayofweek(c)
    return {"year_start": start, "day_offset": F.datediff(c, start), "day_of_week": dow, "weekend": is_weekend_code(dow)}
