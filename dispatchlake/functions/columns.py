"""Column expressions used across loaders and marts.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.  Every parse is a ``try_`` form: bad
text gives null and the row stays, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp-family result files write local wall-clock time in this layout.
TS_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Decimal number text: optional sign, digits with optional fraction, optional exponent.
NUMBER_TEXT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Calendar and rank files write dates day first, with one or two digits.
DAY_FIRST_FORMAT = "d/M/yyyy"
# Hours between the result files' clock and the stored timestamps.
DEFAULT_SHIFT_HOURS = 4


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces (tabs and inner blanks stay)."""
    return F.trim(_col(c))


def bus_key(c: str | Column) -> Column:
    """Bus name made joinable regardless of padding and case."""
    return F.lower(F.trim(_col(c)))


def plant_type(c: str | Column) -> Column:
    """Plant type: the name up to its first dot, or the whole name."""
    return F.substring_index(_col(c), ".", 1)


def scenario_number_literal(c: str | Column) -> Column:
    """Second piece of a hydrology label split at every single space, as an
    integer; null when there is no second piece or it is not a number."""
    return F.get(F.split(_col(c), " "), 1).try_cast("bigint")


def scenario_number_trailing(c: str | Column) -> Column:
    """Digits that end the trimmed hydrology label, as an integer."""
    return F.nullif(F.regexp_extract(F.trim(_col(c)), r"(\d+)$", 1), F.lit("")).try_cast("bigint")


def parse_number(c: str | Column) -> Column:
    """Trimmed decimal text as a double; anything else (``****``, empty) is null."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(NUMBER_TEXT_PATTERN), t.try_cast("double"))


def truncate_to_long(c: str | Column) -> Column:
    """A double truncated toward zero; null when null or out of range."""
    return _col(c).try_cast("bigint")


def shift_timestamp(c: str | Column, hours: int = DEFAULT_SHIFT_HOURS) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` wall-clock text and move it back ``hours``.

    The text is trimmed and cut to 19 characters, so fractional seconds are
    dropped.  The result is a zone-free timestamp: the session time zone and
    daylight-saving rules never change it.
    """
    t = F.substring(F.trim(_col(c)), 1, 19)
    parsed = F.when(t.rlike(TS_TEXT_PATTERN), t.try_cast("timestamp_ntz"))
    return parsed - F.make_dt_interval(hours=F.lit(hours))


def parse_day_first_date(c: str | Column) -> Column:
    """Day-first ``d/M/yyyy`` text (padded or not) as a date; invalid is null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(text, DAY_FIRST_FORMAT))


def calendar_year(c: str | Column) -> Column:
    """Calendar year of a date (not the hydrological year of the calendar)."""
    return F.year(_col(c))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``; null when either is null or the divisor is zero."""
    return F.try_divide(_col(num), _col(den))
