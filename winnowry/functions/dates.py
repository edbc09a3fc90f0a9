"""Parse dates from string columns. These expressions never raise on malformed strings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_DATE = date(2000, 1, 1)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"

# In Spark's regular expressions, \d matches only ASCII digits.
ISO_DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"

# Supported date formats: name -> (regex, replacement that orders the groups as year-month-day).
DATE_FORMATS = {
    "dashed": ("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", "$1-$2-$3"),
    "slashed": ("([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", "$1-$2-$3"),
    "day_first": ("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "$3-$2-$1"),
    "compact": ("([0-9]{4})([0-9]{2})([0-9]{2})", "$1-$2-$3"),
    "with_time": (
        "([0-9]{4})-([0-9]{2})-([0-9]{2})[T ][0-9]{2}:[0-9]{2}(?s:.*)",
        "$1-$2-$3",
    ),
}


def matches_iso_date_pattern(text: Column | str) -> Column:
    """Check that the string matches ``dddd-dd-dd`` exactly, whether or not it is a valid date."""
    return F.rlike(text, F.lit(rf"\A{ISO_DATE_PATTERN}\z"))


def parse_day(text: Column | str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string as a date. Return null for invalid dates, including year 0."""
    column = F.col(text) if isinstance(text, str) else text
    return F.when(
        F.rlike(column, F.lit(rf"\A(?!0000){ISO_DATE_PATTERN}\z")), column
    ).try_cast("date")


def is_in_date_range(
    date_col: str, max_date: date, min_date: date = MIN_DATE
) -> Column:
    """Check that a date is between ``min_date`` and ``max_date``, inclusive."""
    return F.expr(
        f"`{date_col}` >= DATE'{min_date}' AND `{date_col}` <= DATE'{max_date}'"
    )


def run_timestamp(run_date: date) -> Column:
    """Return the timestamp for rows written by a run: the start of ``run_date``."""
    return F.expr(f"TIMESTAMP_NTZ'{run_date}'")


def to_microseconds(timestamp_col: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to epoch microseconds, regardless of the session time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, `{timestamp_col}`)")


def from_microseconds(micros_col: str) -> Column:
    return F.expr(f"timestampadd(MICROSECOND, `{micros_col}`, {_EPOCH})")


def _allow_outer_whitespace(pattern: str) -> str:
    return rf"\A[ \t\r\n]*+{pattern}[ \t\r\n]*+\z"


def detect_date_format(text: str) -> Column:
    """Return the name of the matching date format, or ``unknown``. Surrounding whitespace is ignored."""
    format_matches = [
        F.when(F.rlike(text, F.lit(_allow_outer_whitespace(pattern))), name)
        for name, (pattern, _) in DATE_FORMATS.items()
    ]
    return F.coalesce(*format_matches, F.lit("unknown"))


def parse_date_with_format(text: str, format_col: str) -> Column:
    """Parse a date in the format named by ``format_col``, or null if invalid. Times and time zones are ignored."""
    normalized_dates = [
        F.when(
            F.col(format_col) == name,
            F.regexp_replace(text, _allow_outer_whitespace(pattern), replacement),
        )
        for name, (pattern, replacement) in DATE_FORMATS.items()
    ]
    return F.coalesce(*normalized_dates).try_cast("date")
