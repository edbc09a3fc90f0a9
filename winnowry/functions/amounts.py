"""Parse monetary amounts from string columns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 4
AMOUNT_TYPE = f"decimal(18,{SCALE})"
TOTAL_TYPE = f"decimal(28,{SCALE})"

# Spark's cast alone would also accept tabs, line breaks and non-ASCII digits.
# The first alternative is a fast path for the common case; the second is much slower to match.
_NUMBER_PATTERN = r"\A(?:[0-9.]+\z| *[+-]?[0-9.]+(?:[eE][+-]?[0-9]+)? *\z)"

# Cap these exponents so the cast avoids computing a huge power of ten. The value still rounds to zero or overflows.
_HUGE_EXPONENT_PATTERN = r"([eE][+-]?)0*+[0-9]{6,}"


def parse_amount(text: str) -> Column:
    """Parse a string column as a decimal amount, or null if invalid. Allows a sign, exponent and surrounding spaces."""
    is_short = F.octet_length(text) < len("1e100000")
    capped_text = F.when(is_short, F.col(text)).otherwise(
        F.regexp_replace(text, _HUGE_EXPONENT_PATTERN, r"$1\99999")
    )
    return F.when(F.rlike(text, F.lit(_NUMBER_PATTERN)), capped_text).try_cast(
        AMOUNT_TYPE
    )


def normalize_amount_text(text: str) -> Column:
    """Normalize an amount with a currency symbol or commas to a string that :func:`parse_amount` accepts.

    Return null for any other input, including ``1,234``, where the comma could be a decimal or thousands separator.
    """
    number_sql = rf"regexp_extract(`{text}`, r'\A *(?:R?\$ *)?([+-]?[0-9.,]+) *\z')"
    return F.expr(
        rf"""CASE WHEN NOT contains(`{text}`, ',') AND NOT contains(`{text}`, '$') THEN NULL
                  WHEN {number_sql} RLIKE r'\A[+-]?(\d+|\d{{1,3}}(\.\d\d\d){{1,4}}),\d\d?\z'
                       THEN replace(replace({number_sql}, '.'), ',', '.')
                  WHEN {number_sql} RLIKE r'\A[+-]?\d{{1,3}}(,\d\d\d){{1,4}}\.\d\d?\z' THEN replace({number_sql}, ',')
                  WHEN {number_sql} RLIKE r'\A[+-]?\d+(\.\d\d?)?\z' THEN {number_sql} END"""
    )


def amount_literal(value: Decimal | None) -> Column:
    """Return an amount literal, or null if the value is None or overflows ``AMOUNT_TYPE``."""
    return F.lit(None if value is None else str(value)).try_cast(AMOUNT_TYPE)


def to_unscaled(amount_col: str) -> Column:
    """Convert an amount to its unscaled value for exact integer arithmetic."""
    return F.expr(f"CAST(`{amount_col}` * {10**SCALE} AS BIGINT)")


def from_unscaled(unscaled_value: int) -> Decimal:
    return Decimal(f"{unscaled_value}E-{SCALE}")
